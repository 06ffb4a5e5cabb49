"""Cohort retention and time-to-repeat analyses over the order history, by day or by order.

A cohort is the calendar month of a person's first kept order. Offsets count month
starts crossed. Retention is "ordered in that month", not "still around", and empty cells
have no row. Segments (``by``) must be constant per person, such as first_state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.dates import month_offset
from ordersight.functions.numeric import money, money_double, normal_sf, round_half_away, rounded_percent, rounded_ratio


def cohort_activity(spine: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (person, cohort_month, month_offset): the months each person ordered in.

    The de-duplication is partially aggregated before the shuffle, so a heavy buyer's
    many orders collapse to a few rows per task first.
    """
    return spine.select(
        *by, "person", "cohort_month", month_offset("cohort_month", "order_month").alias("month_offset")
    ).distinct()


def cohort_sizes(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """New people per cohort month: the persons with a row at offset 0."""
    return (
        activity.filter(F.col("month_offset") == 0)
        .groupBy(*by, "cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )


def cohort_retention(spine: DataFrame, max_offset: int = 6, by: Sequence[str] = ()) -> DataFrame:
    """Active people and percent of cohort per (cohort_month, month_offset 0..max_offset).

    The cohort size is the offset-0 cell of the same cohort, taken with a window over the
    cell table (at most max_offset + 1 rows per cohort), so no join back is needed.
    """
    act = cohort_activity(spine, by).filter(F.col("month_offset").between(0, max_offset))
    cells = act.groupBy(*by, "cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    cohort = Window.partitionBy(*by, "cohort_month")
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active"))).over(cohort)
    return cells.select(
        *by,
        "cohort_month",
        size.cast("long").alias("cohort_size"),
        "month_offset",
        F.col("active").cast("long").alias("active"),
        rounded_percent("active", size, 2).alias("retention_pct"),
    )


def retention_matrix(retention: DataFrame, max_offset: int = 6) -> DataFrame:
    """One row per cohort, one column per offset "0".."max_offset"; missing cells stay NULL.

    The offsets are listed up front, so the pivot needs no job to discover them.
    """
    offsets = list(range(max_offset + 1))
    wide = (
        retention.groupBy("cohort_month", "cohort_size")
        .pivot("month_offset", offsets)
        .agg(F.first("retention_pct"))
    )
    return wide.select(
        "cohort_month", "cohort_size", *[F.col(f"`{k}`").cast("double").alias(str(k)) for k in offsets]
    )


def retention_curve(
    retention: DataFrame,
    min_cohort_size: int = 500,
    offsets: Sequence[int] = tuple(range(1, 7)),
    by: Sequence[str] = (),
) -> DataFrame:
    """Unweighted mean of the rounded retention percentages of cohorts with at least
    ``min_cohort_size`` people, per offset; one row per offset, always.

    Missing cells are skipped rather than counted as 0, so months a young cohort has not
    reached yet do not pull the mean down, but true zero cells are skipped too. The
    percentages are summed as decimals so the result does not depend on row order, and the
    mean itself is not rounded.
    One global aggregate yields one row even on empty input; it is then unpivoted. With
    segments (``by``, taken from a segmented retention) there is one curve per segment
    that has any cell.
    """
    large = F.col("cohort_size") >= min_cohort_size
    aggs = [F.count_distinct(F.when(large, F.col("cohort_month"))).alias("n_cohorts")]
    for k in offsets:
        pct = F.when(large & (F.col("month_offset") == k), F.col("retention_pct").cast("decimal(10,2)"))
        aggs.append(F.try_divide(F.sum(pct).cast("double"), F.count(pct).cast("double")).alias(f"m{k}"))
    one = retention.groupBy(*by).agg(*aggs) if by else retention.agg(*aggs)
    stacked = F.stack(
        F.lit(len(offsets)), *[x for k in offsets for x in (F.lit(int(k)).cast("long"), F.col(f"m{k}"))]
    ).alias("month_offset", "avg_retention_pct")
    return one.select(*by, stacked, F.col("n_cohorts").cast("long").alias("n_cohorts"))


def cohort_revenue(spine: DataFrame, max_offset: int = 6) -> DataFrame:
    """Orders and revenue per (cohort_month, month_offset 0..max_offset), in total and per
    cohort member (2 decimals)."""
    cells = (
        spine.select("person", "orders", "paid", "cohort_month", month_offset("cohort_month", "order_month").alias("month_offset"))
        .filter(F.col("month_offset").between(0, max_offset))
        .groupBy("cohort_month", "month_offset")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(money("paid")).alias("_rev"),
            F.count_distinct("person").alias("_people"),
        )
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("_people"))).over(Window.partitionBy("cohort_month"))
    rev = F.coalesce(money_double("_rev"), F.lit(0.0))
    return cells.select(
        "cohort_month",
        "month_offset",
        size.cast("long").alias("cohort_size"),
        F.col("orders").cast("long").alias("orders"),
        round_half_away(rev, 2).alias("revenue"),
        rounded_ratio(F.coalesce("_rev", F.lit(0)), size, 2).alias("revenue_per_person"),
    )


def repeat_rate_by_cohort(flags: DataFrame) -> DataFrame:
    """Per cohort month: people, 90-day repeaters and the rate. Takes repeat flags that
    carry cohort_month."""
    g = flags.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("repeat_90d").cast("long").alias("repeaters_90d")
    )
    return g.select(
        "cohort_month",
        "customers",
        "repeaters_90d",
        rounded_percent("repeaters_90d", "customers", 2).alias("repeat_rate_pct"),
    )


def second_order_times(spine: DataFrame) -> DataFrame:
    """One row per person: first_payment_type, ``t`` (calendar days from the first order to
    the second) and ``event`` (1). Without a second order, ``event`` is 0 and ``t`` runs to
    the date of the latest order of anyone, a scalar subquery.
    """
    end_day = spine.agg(F.max(F.to_date("ts"))).scalar()
    people = spine.groupBy("person").agg(
        F.any_value("first_payment_type").alias("first_payment_type"),
        F.min(F.to_date("first_ts")).alias("first_day"),
        F.min(F.when(F.col("order_seq") >= 2, F.to_date("ts"))).alias("second_day"),
    )
    return people.select(
        "first_payment_type",
        F.when(F.col("second_day").isNotNull(), F.datediff("second_day", "first_day"))
        .otherwise(F.datediff(end_day, F.col("first_day")))
        .cast("long")
        .alias("t"),
        F.col("second_day").isNotNull().cast("long").alias("event"),
    )


def time_to_second_order(spine: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of calendar days from a person's first order to the second.

    People reduce to one row per distinct day before the curve is drawn, a table bounded by
    the calendar.
    """
    per_t = second_order_times(spine).groupBy("t").agg(F.count(F.lit(1)).alias("_n"), F.sum("event").alias("events"))
    later = Window.orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, 0)
    with_risk = per_t.select("t", "events", F.sum("_n").over(later).alias("at_risk")).filter(F.col("events") > 0)
    upto = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    factor = F.lit(1.0) - F.col("events").cast("double") / F.col("at_risk").cast("double")
    return with_risk.select(
        F.col("t").alias("day"),
        F.col("at_risk").cast("long").alias("at_risk"),
        F.col("events").cast("long").alias("events"),
        F.product(factor).over(upto).alias("survival"),
    )


def second_order_logrank(spine: DataFrame, arms: tuple[str, str] = ("credit_card", "boleto")) -> DataFrame:
    """Log-rank test of whether two groups, by first payment type, return equally fast.

    One row: people, second orders and expected second orders of each group, chi-square and
    its p-value; both are NULL where the test has no variance.
    """
    times = second_order_times(spine).where(F.col("first_payment_type").isin(*arms))
    in_arm = [F.col("first_payment_type") == a for a in arms]
    per_t = times.groupBy("t").agg(
        *[F.count(F.when(a, 1)).alias(f"c{i}") for i, a in enumerate(in_arm, 1)],
        *[F.count(F.when(a & (F.col("event") == 1), 1)).alias(f"e{i}") for i, a in enumerate(in_arm, 1)],
    )
    later = Window.orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, 0)
    risk = per_t.select("*", *[F.sum(f"c{i}").over(later).alias(f"n{i}") for i in (1, 2)])
    risk = risk.withColumns({"n": F.expr("n1 + n2"), "d": F.expr("e1 + e2")})
    zero = lambda c: F.coalesce(c, F.lit(0))
    one = risk.agg(
        *[zero(F.sum(f"c{i}")).alias(f"people{i}") for i in (1, 2)],
        *[zero(F.sum(f"e{i}")).alias(f"events{i}") for i in (1, 2)],
        *[F.coalesce(F.sum(F.expr(f"d * n{i} / n")), F.lit(0.0)).alias(f"expected{i}") for i in (1, 2)],
        F.sum(F.when(F.col("n") > 1, F.expr("d * (n1 / n) * (n2 / n) * (n - d) / nullif(n - 1, 0)"))).alias("_v"),
    )
    one = one.withColumn("chi2", F.when(F.col("_v") > 0, F.expr("power(events1 - expected1, 2) / nullif(_v, 0)")))
    one = one.withColumn("_root", F.sqrt("chi2")).withColumn("p_value", 2.0 * normal_sf("_root"))
    return one.drop("_v", "_root")
