"""Repeat purchase: per-person flags and repeat rates by group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.dates import calendar_days
from ordersight.functions.numeric import percent, rounded_percent


def repeat_flags(spine: DataFrame, horizon_days: int = 90, keep: Sequence[str] = ()) -> DataFrame:
    """One row per person: first_payment_type and repeat_90d.

    repeat_90d is 1 when the person has a second or later order 0 to ``horizon_days``
    calendar days after the first order's date, both ends inclusive. People observed for
    less than the horizon stay in the table with whatever they have so far; the rate
    built on it is therefore biased low for the latest cohorts.

    ``keep`` names further per-person columns of the spine (constant per person, such as
    first_state or cohort_month) to carry along.
    """
    within = (F.col("order_seq") >= 2) & calendar_days("first_ts", "ts").between(0, horizon_days)
    extra = [F.any_value(c).alias(c) for c in keep]
    return spine.groupBy("person").agg(
        F.any_value("first_payment_type").alias("first_payment_type"),
        *extra,
        F.max(F.when(within, 1).otherwise(0)).cast("int").alias("repeat_90d"),
    )


def repeat_rate(flags: DataFrame, arm: str = "first_payment_type", by: Sequence[str] = ()) -> DataFrame:
    """People, 90-day repeaters and repeat rate (percent, 2 decimals) per group.

    The NULL group is kept as a group of its own.
    """
    g = flags.groupBy(*by, arm).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("repeat_90d").cast("long").alias("repeaters_90d"),
    )
    return g.select(
        *by,
        arm,
        "customers",
        "repeaters_90d",
        rounded_percent("repeaters_90d", "customers", 2).alias("repeat_rate_pct"),
    )


def arm_mix(rates: DataFrame, arm: str = "first_payment_type") -> DataFrame:
    """Each group's share of all people, unrounded. Group counts are small, so the total
    comes from a scalar subquery rather than a window over one partition."""
    total = rates.agg(F.sum("customers")).scalar()
    return rates.select(arm, "customers", percent("customers", total).alias("share_pct"))
