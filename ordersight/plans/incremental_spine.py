"""An order spine that is kept current as loads arrive.

The spine is stored in buckets of people. A run takes the shop_orders rows loaded since the
last one, renumbers the orders of the people they belong to, and writes new versions of these
people's buckets only. All other buckets stay as they are and are not read.

State lives in one folder:

* ``parts/run=<n>/attempt=<id>/bucket=<b>``: the buckets that run n wrote;
* ``current/run=<n>/attempt=<id>``: where the newest version of every bucket is after run n;
* ``_runs/<n>-<id>-<loaded_at>``: the mark that run n is complete, with the last load time that
  it took. It is made after all else, so nobody reads what a stopped run leaves behind, and the
  next run takes the same rows again.

Nothing is deleted: earlier versions of a bucket stay until someone removes them. One run at a
time may write to a folder.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators.spine import SPINE_COLUMNS, enrich_orders, order_spine
from ordersight.plans.incremental import committed_runs, mark_run, rows_loaded_since, state_part
from ordersight.sources.outputs import materialize
from ordersight.sources.tables import read_order_table

ENRICHED_COLUMNS = SPINE_COLUMNS[:7]
_SPINE = (
    "order_id string, person string, state string, order_status string, ts timestamp_ntz, paid double, payment_type string, "
    "order_month date, order_seq bigint, first_ts timestamp_ntz, cohort_month date, first_payment_type string, first_state string"
)
_CURRENT = "bucket int, buckets int, run int, attempt string"
FILTER_BITS = 26


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("person"), F.lit(buckets)).cast("int")


def _likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``, and a few others.

    A filter of fixed size is sent to all rows, so that most of the others never enter a shuffle.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(1 << FILTER_BITS)) + 1
    place = F.bitmap_bit_position(bit).cast("int")
    block = F.bitmap_bucket_number(bit)
    blocks = wanted.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(place.cast("long")).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(blocks), block == F.col("_block"))
    return found.where(F.getbit(byte, place % 8) == 1).select(rows.columns)


def stored_buckets(spark: SparkSession, state_dir: str) -> dict[int, tuple[int, int, str]]:
    """For each bucket that has orders: the number of buckets, and the run and attempt that
    wrote its newest version. There are no more entries than buckets."""
    runs = committed_runs(spark, state_dir)
    if not runs:
        return {}
    run, attempt, _ = runs[-1]
    rows = spark.read.schema(_CURRENT).parquet(state_part(state_dir, "current", run, attempt)).collect()
    return {r.bucket: (r.buckets, r.run, r.attempt) for r in rows}


def _read(spark: SparkSession, state_dir: str, stored: dict[int, tuple[int, int, str]]) -> DataFrame:
    paths = [os.path.join(state_part(state_dir, "parts", run, attempt), f"bucket={b}") for b, (_, run, attempt) in stored.items()]
    return spark.read.schema(_SPINE).parquet(*paths) if paths else spark.createDataFrame([], _SPINE)


def current_spine(spark: SparkSession, state_dir: str) -> DataFrame:
    """The order spine as of the last complete run."""
    return _read(spark, state_dir, stored_buckets(spark, state_dir))


def refresh_order_spine(
    spark: SparkSession, tables_dir: str, state_dir: str, until: datetime | None = None, buckets: int = 1024
) -> DataFrame:
    """Take the shop_orders rows loaded after the last complete run, and at or before ``until``
    when given, into the stored spine; returns the refreshed spine.

    However the rows are cut into loads, the result is that of ``order_spine`` over all of them.
    A late row may become a person's first order; all orders of that person then change. Rows
    that were loaded before count once. ``buckets`` holds for a new folder; later runs keep to it.
    """
    runs = committed_runs(spark, state_dir)
    orders, processed_to = rows_loaded_since(read_order_table(spark, tables_dir, "shop_orders"), runs[-1][2] if runs else None, until)
    if processed_to is None:
        return current_spine(spark, state_dir)
    run, attempt = len(runs) + 1, uuid.uuid4().hex
    stored = stored_buckets(spark, state_dir)
    buckets = next((n for n, _, _ in stored.values()), buckets)

    # Only the customers and payments of the new orders are shuffled, not the whole tables.
    def of_new_orders(table: str, key: str) -> DataFrame:
        likely = _likely_among(read_order_table(spark, tables_dir, table), orders, key)
        # An inner join: the optimizer would do a semi-join before the filter.
        return likely.join(orders.select(key).distinct(), key)

    customers, payments = of_new_orders("customers", "customer_id"), of_new_orders("order_payments", "order_id")
    new = materialize(enrich_orders(orders, customers, payments).withColumn("bucket", _bucket(buckets)), "new-orders")
    touched = {r.bucket for r in new.select("bucket").distinct().collect()}

    before = _read(spark, state_dir, {b: at for b, at in stored.items() if b in touched})
    people = new.select(F.col("person").alias("_person"), F.lit(True).alias("touched")).distinct()
    # Stored, as the touched and the other people's orders are read at different times.
    before = materialize(before.join(people, F.col("person").eqNullSafe(F.col("_person")), "left").drop("_person"), "marked-orders")
    theirs = before.where("touched").select(ENRICHED_COLUMNS).union(new.select(ENRICHED_COLUMNS))
    others = before.where("touched is null").select(SPINE_COLUMNS)
    after = order_spine(theirs.distinct()).union(others).withColumn("bucket", _bucket(buckets))
    # Ranges keep a bucket in few files and cut one with a very heavy buyer into several.
    after.repartitionByRange("bucket", "order_id").write.partitionBy("bucket").parquet(state_part(state_dir, "parts", run, attempt))

    stored |= {b: (buckets, run, attempt) for b in touched}
    current = spark.createDataFrame([(b, *at) for b, at in stored.items()], _CURRENT)
    current.coalesce(1).write.parquet(state_part(state_dir, "current", run, attempt))
    mark_run(spark, state_dir, run, attempt, processed_to)
    return _read(spark, state_dir, stored)
