"""A randomised follow-up test of recent first-time buyers: assignment and readout.

The group that a person gets depends on a hash of their id alone, so it never changes. Those
assigned are kept in a table that only grows: each run adds a part with the people who are new and
then a marker. A part without a marker, left by a stopped run, is not read, and nothing is deleted.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.numeric import money, money_double
from ordersight.operators.experiments import two_arm_statistics
from ordersight.sources.outputs import list_names, new_version, touch

ASSIGNMENTS = "person string, as_of_date date, first_order_date date, first_payment_type string, first_state string, arm string"
DELIVERED = "delivered"
Z_95 = 1.959964


def random_arm(person: str = "person") -> Column:
    """'treatment' or 'control' with a chance of one half each, from a hash of the person's id."""
    return F.when(F.substring(F.sha2(F.col(person), 256), 1, 1) < "8", "treatment").otherwise("control")


def recent_first_buyers(history: DataFrame, from_days: int = 14, to_days: int = 56, keep: Sequence[str] = ()) -> DataFrame:
    """People with exactly one order, delivered, that lies ``from_days`` to ``to_days`` calendar days
    before the latest order of anyone, each with the arm that they get. ``keep`` names further
    columns of the history that are constant per person."""
    as_of = history.agg(F.max(F.to_date("ts"))).scalar()
    people = history.groupBy("person").agg(
        F.sum("orders").alias("orders"),
        *[F.any_value(c).alias(c) for c in ("first_ts", "first_status", "first_payment_type", "first_state", *keep)],
    )
    people = people.where((F.col("orders") == 1) & (F.col("first_status") == DELIVERED) & F.col("person").isNotNull())
    people = people.select(
        "person",
        as_of.alias("as_of_date"),
        F.to_date("first_ts").alias("first_order_date"),
        "first_payment_type",
        "first_state",
        random_arm().alias("arm"),
        *keep,
    )
    return people.where(F.datediff("as_of_date", "first_order_date").between(from_days, to_days))


def assigned(spark: SparkSession, folder: str) -> DataFrame:
    """Everyone assigned so far, once each."""
    parts = [os.path.join(folder, "parts", name) for name in list_names(spark, os.path.join(folder, "_parts"))]
    return spark.read.schema(ASSIGNMENTS).parquet(*parts) if parts else spark.createDataFrame([], ASSIGNMENTS)


def assign(people: DataFrame, folder: str) -> DataFrame:
    """Add those of ``people`` who are not in the table yet, and return the whole table. Earlier
    assignments stand as they are. One run at a time may write to a folder."""
    spark = people.sparkSession
    new = people.join(assigned(spark, folder).select("person"), "person", "left_anti").select(*spark.createDataFrame([], ASSIGNMENTS).columns)
    version = new_version()
    new.write.mode("errorifexists").parquet(os.path.join(folder, "parts", version))
    touch(spark, os.path.join(folder, "_parts", version))
    return assigned(spark, folder)


def people_to_read_out(history: DataFrame, horizon_days: int = 90) -> DataFrame:
    """People whose first order was delivered and who were observed for ``horizon_days`` since."""
    end = history.agg(F.max(F.to_date("ts"))).scalar()
    first = history.where((F.col("order_seq") == F.col("orders")) & (F.col("first_status") == DELIVERED) & F.col("person").isNotNull())
    first = first.select("person", end.alias("as_of_date"), F.to_date("first_ts").alias("first_order_date"), "first_payment_type", "first_state", random_arm().alias("arm"))
    return first.where(F.datediff("as_of_date", "first_order_date") >= horizon_days)


def outcomes(history: DataFrame, assignments: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Per assigned person: ``arm``, ``repeat_90d``, and ``spent`` and ``paid_orders`` over the paid
    orders that followed the first within ``horizon_days`` calendar days."""
    within = F.datediff("day", F.to_date("first_ts")).between(0, horizon_days)
    zero = F.lit(0).cast("decimal(18,2)")
    people = history.where(within).groupBy("person").agg(
        (F.sum("orders") > 1).cast("int").alias("repeat_90d"),
        (F.coalesce(F.sum("paid"), zero) - F.coalesce(F.any_value(money("first_paid")), zero)).alias("spent"),
        (F.sum("paid_orders") - F.any_value(F.col("first_paid").isNotNull().cast("int"))).alias("paid_orders"),
    )
    return assignments.select("person", "arm").join(people, "person")


def followup_readout(people: DataFrame, min_lift_pp: float = 1.0, alpha: float = 0.05) -> DataFrame:
    """The test on one row: repeat rates, the mean amount paid per later order as a guardrail, and
    whether to ship. Takes the rows of :func:`outcomes`.

    People, not orders, are the independent units of the guardrail's interval (delta method). It
    holds unless the treatment's mean is lower beyond chance.
    """
    columns = []
    for i, arm in enumerate(("treatment", "control"), 1):
        of = lambda c: F.coalesce(F.sum(F.when(F.col("arm") == arm, c)), F.lit(0))
        s, k = F.col("spent").cast("double"), F.col("paid_orders").cast("double")
        columns += [F.count(F.when(F.col("arm") == arm, 1)).alias(f"n{i}"), of(F.col("repeat_90d")).cast("long").alias(f"x{i}")]
        columns += [money_double(of(F.col("spent"))).alias(f"s{i}"), of(F.col("paid_orders")).cast("double").alias(f"k{i}")]
        columns += [of(s * s).alias(f"ss{i}"), of(s * k).alias(f"sk{i}"), of(k * k).alias(f"kk{i}")]
    one = people.agg(*columns)
    for i in (1, 2):
        value = F.try_divide(F.col(f"s{i}"), F.col(f"k{i}"))
        spread = F.col(f"ss{i}") - 2 * value * F.col(f"sk{i}") + value * value * F.col(f"kk{i}")
        rate = F.try_divide(F.col(f"x{i}").cast("double"), F.col(f"n{i}").cast("double"))
        one = one.withColumns({f"p{i}": rate, f"value{i}": value, f"v{i}": F.try_divide(F.greatest(spread, F.lit(0.0)), F.pow(f"k{i}", 2))})
    half = Z_95 * F.sqrt(F.col("v1") + F.col("v2"))
    difference = F.col("value1") - F.col("value2")
    one = two_arm_statistics(one.withColumns({"value_low": difference - half, "value_high": difference + half}), alpha)
    holds = F.col("value_high") >= 0
    ship = (F.col("diff_pp") >= min_lift_pp) & (F.col("p_value") < alpha) & holds
    return one.select(
        "n1", "x1", "n2", "x2", "diff_pp", "p_value", "value1", "value2", "value_low", "value_high",
        holds.alias("guardrail_holds"), F.coalesce(ship, F.lit(False)).alias("ship"),
    )


def bootstrap_guardrail(people: DataFrame, replicates: int = 1000, level: float = 0.95) -> DataFrame:
    """Interval for the difference in the mean amount paid per later order, by a Poisson bootstrap
    over people: ``value_diff``, ``value_low`` and ``value_high`` on one row.

    In every replicate a person counts 0, 1, 2, ... times, drawn from a hash of their id and the
    replicate's number. All replicates are summed up in one pass, and any partitioning gives the same
    result. Takes the rows of :func:`outcomes`.
    """
    chances, limits = math.exp(-1), []
    for times in range(1, 12):  # more occur once in 10 ** 9 draws
        limits.append(chances if not limits else limits[-1] + chances)
        chances /= times
    draw = F.pmod(F.xxhash64("person", "replicate"), F.lit(1 << 40)) / float(1 << 40)
    times = F.size(F.filter(F.array(*map(F.lit, limits)), lambda x: x <= F.col("draw")))
    paying = people.where("paid_orders > 0").select("person", "arm", "spent", "paid_orders")
    drawn = paying.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates)))).withColumn("draw", draw)
    drawn = drawn.withColumn("times", F.when(F.col("replicate") == 0, 1).otherwise(times))  # 0: the people as they are
    mean = lambda arm: F.try_divide(
        F.sum(F.when(F.col("arm") == arm, F.col("spent") * F.col("times"))).cast("double"),
        F.sum(F.when(F.col("arm") == arm, F.col("paid_orders") * F.col("times"))).cast("double"),
    )
    means = drawn.groupBy("replicate").agg((mean("treatment") - mean("control")).alias("difference"))
    again = F.when(F.col("replicate") > 0, F.col("difference"))
    return means.agg(
        F.max(F.when(F.col("replicate") == 0, F.col("difference"))).alias("value_diff"),
        F.percentile(again, F.lit((1 - level) / 2)).alias("value_low"),
        F.percentile(again, F.lit((1 + level) / 2)).alias("value_high"),
    )
