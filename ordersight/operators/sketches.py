"""Approximate counts and quantiles from fixed-size sketches.

These keep a bounded state per group however many rows arrive, so they suit dashboards
over very large or continuously growing order data where an exact distinct count would
have to shuffle every (group, person) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketch; the rank error is about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_people(spine: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct persons ordering in each month (HyperLogLog++ per month).
    Person ids are compared as exact text."""
    return spine.groupBy("order_month").agg(
        F.greatest(F.approx_count_distinct("person", rsd), F.lit(1)).cast("long").alias("people_estimate")
    )


def approx_cohort_sizes(spine: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated new persons per cohort month: a distinct-count sketch over the persons
    whose first order falls in the month, however often they ordered."""
    return spine.groupBy("cohort_month").agg(
        F.greatest(F.approx_count_distinct("person", rsd), F.lit(1)).cast("long").alias("size_estimate")
    )


def approx_repeat_gap_quantiles(spine_days: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per order number from 2 on: exact count and sketched median and 90th percentile of
    days since the previous order. Each quantile is an observed gap, not interpolated."""
    gaps = spine_days.filter(F.col("order_seq") >= 2).select(
        "order_seq", F.datediff("day", "prev_order_day").cast("long").alias("gap")
    )
    q = F.percentile_approx("gap", [0.5, 0.9], accuracy)
    return gaps.groupBy("order_seq").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q")).select(
        "order_seq",
        "n_orders",
        F.col("_q")[0].cast("long").alias("median_gap"),
        F.col("_q")[1].cast("long").alias("p90_gap"),
    )
