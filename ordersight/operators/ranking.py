"""Ranks, running totals and exact percentiles over any number of groups.

A window without a partition key puts all rows into one task. Here rows are range-partitioned by
the sort key instead, summed up inside each slice, and shifted by the totals of the slices before
it. Only that table of slices, whose size is the partition count, is read in one task. Rows with
equal values are summed up first, so ties never spread over a border and a frequent value is one
row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.numeric import money_double, round_half_away, rounded_percent
from ordersight.sources.outputs import materialize


def running_totals(rows: DataFrame, order: Sequence[Column | str], sums: Sequence[str], slices: int | None = None) -> DataFrame:
    """Add ``before_<name>`` for each column in ``sums``: its sum over all rows that come earlier
    in ``order``, 0 for the first. No two rows may be equal in ``order``.

    ``slices`` is the number of range partitions (default: the session's shuffle partitions).
    """
    n = slices or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    earlier = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero_if_none = lambda c: F.coalesce(c, F.lit(0))
    sliced = rows.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id())
    sliced = materialize(sliced.select("*", *[zero_if_none(F.sum(c).over(earlier)).alias(f"before_{c}") for c in sums]), "slices")
    totals = sliced.groupBy("_slice").agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("_slice", *[zero_if_none(F.sum(f"_{c}").over(before)).alias(f"_{c}") for c in sums])
    return sliced.join(shifts, "_slice").select(*rows.columns, *[(F.col(f"before_{c}") + F.col(f"_{c}")).alias(f"before_{c}") for c in sums])


def rank_many_with_shares(totals: DataFrame, value: str, rank_name: str, pct_name: str, cum_name: str, slices: int | None = None) -> DataFrame:
    """Rank groups by ``value``, with shares, like :func:`~ordersight.operators.revenue.rank_with_shares`,
    for as many groups as there may be: one row each in ``totals``."""
    totals = materialize(totals, "group-totals")
    levels = totals.groupBy(value).agg(F.count(F.lit(1)).alias("groups"), F.sum(value).alias("amount"))
    levels = running_totals(levels, [F.desc_nulls_last(value)], ["groups", "amount"], slices).withColumnRenamed(value, "_value")
    grand = totals.agg(F.sum(value)).scalar()
    ranked = totals.join(levels, totals[value].eqNullSafe(levels["_value"]))
    return ranked.select(
        (F.col("before_groups") + 1).cast("int").alias(rank_name),
        *[c for c in totals.columns if c != value],
        round_half_away(money_double(value), 2).alias(value),
        rounded_percent(F.col(value), grand, 1).alias(pct_name),
        rounded_percent(F.col("before_amount") + F.coalesce("amount", F.lit(0)), grand, 1).alias(cum_name),
    )


def exact_percentiles(rows: DataFrame, value: str, shares: Mapping[str, float], by: str, count: str = "rows", slices: int | None = None) -> DataFrame:
    """Exact percentiles of ``value`` per group: one row per value of ``by``, NULL included, with
    the number of rows and a column for each of ``shares``.

    The percentile for share q of n sorted values lies at place q * (n - 1), counted from 0, and is
    interpolated between its two neighbours. Rows without a value are left out.
    """
    levels = rows.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("n"))
    levels = materialize(running_totals(levels, [F.asc_nulls_first(by), F.col(value)], ["n"], slices), "value-places")
    groups = levels.groupBy(F.col(by).alias("_by")).agg(F.sum("n").alias("_total"), F.min("before_n").alias("_start"))
    placed = levels.join(groups, levels[by].eqNullSafe(groups["_by"])).withColumn("_first", F.col("before_n") - F.col("_start"))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_first") <= place) & (place < F.col("_first") + F.col("n")), F.col(value)))

    def percentile(share: float) -> Column:
        place = F.lit(share) * (F.col("_total") - 1)
        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + (high - low) * F.max(place - F.floor(place))

    return placed.groupBy(by).agg(F.max("_total").alias(count), *[percentile(q).alias(name) for name, q in shares.items()])


def sums_within(rows: DataFrame, at: str, width: float, sums: Sequence[str], slices: int | None = None) -> DataFrame:
    """Add ``near_<name>`` for each column in ``sums``: its sum over all rows whose ``at`` differs
    by at most ``width``. ``at`` is distinct and not NULL.

    Each sum is the difference of two running totals, so no row is paired with its neighbours.
    """
    place = lambda shift, kind: F.struct((F.col(at) + shift).alias("place"), F.lit(kind).alias("kind"))
    points = rows.select(at, *sums, F.inline(F.array(place(-width, 0), place(0.0, 1), place(width, 2))))
    points = points.select(at, "place", "kind", *[F.when(F.col("kind") == 1, F.col(c)).otherwise(F.lit(0)).alias(c) for c in sums])
    points = running_totals(points, ["place", "kind", at], sums, slices)
    sign = F.col("kind") - 1
    near = points.groupBy(at).agg(*[F.sum(sign * F.col(f"before_{c}")).alias(f"near_{c}") for c in sums])
    return rows.join(near, at)
