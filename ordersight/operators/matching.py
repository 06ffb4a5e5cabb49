"""Repeat rates of two groups of people, compared among people with alike first baskets.

Every treated person is compared with all controls whose propensity score lies within a caliper.
People with one score are a single row, and the controls within the caliper are counted as a
difference of running totals, so no treated person is ever paired with a control.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.numeric import percent
from ordersight.operators.experiments import CONTROL, TREATMENT
from ordersight.operators.propensity import MISSING_LABEL, logistic_scores
from ordersight.operators.ranking import sums_within
from ordersight.operators.repeat import repeat_flags
from ordersight.operators.spine import distinct_rows
from ordersight.sources.outputs import materialize


def basket_scores(history: DataFrame, items: DataFrame, treatment: str = TREATMENT, control: str = CONTROL, max_iter: int = 200) -> DataFrame:
    """Per person of either group: ``treated``, ``repeat_90d`` and ``score``, the chance of being
    treated given the first order's state, main category and number of lines.

    Takes a history with ``first_category``.
    """
    people = repeat_flags(history, keep=("first_order_id", "first_state", "first_category"))
    people = people.where(F.col("first_payment_type").isin(treatment, control))
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")
    lines = distinct_rows(lines).groupBy(F.col("order_id").alias("first_order_id")).agg(F.count(F.lit(1)).alias("lines"))
    label = lambda c: F.coalesce(c, F.lit(MISSING_LABEL)).alias(f"_{c}")
    facts = people.join(lines, "first_order_id", "left").select(
        (F.col("first_payment_type") == treatment).alias("treated"),
        (F.col("first_payment_type") == treatment).cast("double").alias("_label"),
        "repeat_90d",
        label("first_state"),
        label("first_category"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("_lines"),
    )
    facts = materialize(facts, "first-baskets")  # the fit reads them many times
    arms = facts.agg(F.count_distinct("treated")).first()[0]
    if arms < 2:
        return facts.select("treated", "repeat_90d", F.when(F.col("treated"), 1.0).otherwise(0.0).alias("score"))
    scored = logistic_scores(facts, "_label", ["_first_state", "_first_category"], ["_lines"], max_iter)
    return scored.select("treated", "repeat_90d", "score")


def matched_effect(people: DataFrame, caliper: float = 0.01, slices: int | None = None) -> DataFrame:
    """Repeat-rate difference after matching, on one row.

    Takes ``treated``, ``repeat_90d`` and ``score`` per person. Each treated person is compared with
    the mean of all controls whose score differs by at most ``caliper``; those without any are left
    out. The interval is that of Abadie and Imbens for matching with replacement: a control that
    serves many treated people adds to the variance by the square of its weight.
    """
    count = lambda treated: F.count(F.when(F.col("treated") == treated, 1))
    repeaters = lambda treated: F.coalesce(F.sum(F.when(F.col("treated") == treated, F.col("repeat_90d"))), F.lit(0))
    levels = people.groupBy("score").agg(count(True).alias("nt"), repeaters(True).alias("xt"), count(False).alias("nc"), repeaters(False).alias("xc"))
    levels = sums_within(materialize(levels, "scores"), "score", caliper, ["nc", "xc"], slices)
    levels = levels.withColumn("rate", F.try_divide(F.col("near_xc").cast("double"), F.col("near_nc").cast("double")))
    weight = F.coalesce(F.try_divide(F.col("nt").cast("double"), F.col("near_nc").cast("double")), F.lit(0.0))
    levels = levels.withColumns({"use": weight, "use2": F.coalesce(F.try_divide(weight, F.col("near_nc").cast("double")), F.lit(0.0))})
    levels = sums_within(materialize(levels, "score-windows"), "score", caliper, ["use", "use2"], slices)

    matched = F.col("near_nc") > 0
    squares = F.col("xt") * F.pow(1 - F.col("rate"), 2) + (F.col("nt") - F.col("xt")) * F.pow("rate", 2)
    reused = F.col("nc") * F.greatest(F.pow("near_use", 2) - F.col("near_use2"), F.lit(0.0)) * F.col("rate") * (1 - F.col("rate"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    one = levels.agg(
        zero(F.sum("nt")).alias("treated"),
        zero(F.sum("nc")).alias("controls"),
        (percent(F.sum("xt"), F.sum("nt")) - percent(F.sum("xc"), F.sum("nc"))).alias("raw_diff_pp"),
        zero(F.sum(F.when(matched, F.col("nt")))).alias("matched_treated"),
        F.sum(F.when(matched, F.col("xt") - F.col("nt") * F.col("rate"))).alias("_difference"),
        F.sum(F.when(matched, squares)).alias("_squares"),
        F.sum(F.when(matched, reused)).alias("_reused"),
    )
    m = F.nullif(F.col("matched_treated").cast("double"), F.lit(0.0))
    one = one.withColumn("_mean", F.col("_difference") / m)
    half = 1.959964 * F.sqrt(F.greatest(F.col("_squares") - m * F.pow("_mean", 2), F.lit(0.0)) + F.col("_reused")) / m
    return one.select(
        "treated",
        "controls",
        "raw_diff_pp",
        "matched_treated",
        (100 * F.col("_mean")).alias("matched_diff_pp"),
        (100 * (F.col("_mean") - half)).alias("ci_low_pp"),
        (100 * (F.col("_mean") + half)).alias("ci_high_pp"),
    )
