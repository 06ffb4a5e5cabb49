"""Streaming order ingestion and running reports.

The order stream is ``shop_orders`` rows arriving roughly in ``loaded_at`` order, with
copies of a row possibly re-sent in later batches and rows loaded up to 120 days after
purchase. Copies are dropped by order_id, with no watermark: files may land in any order
without losing a row. Keep that state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``) when there are many orders.

Per-day counts are kept in Spark's state store. Monthly revenue needs each order's payments, so it is
computed per micro-batch from the batch's orders and their payment rows only, committed
through :mod:`ordersight.streaming.commits` and summed on read. Per-person repeat state is
committed the same way: each micro-batch adds its people's two earliest orders, and the two
earliest of all of them are a person's state. A restart resumes from the checkpoint and a
replayed batch is never committed twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersight.functions.dates import calendar_days, month_start
from ordersight.functions.numeric import money, money_double, round_half_away
from ordersight.operators.spine import CANCELLED, collapse_payments
from ordersight.sources.tables import ORDER_TABLES, ddl_schema
from ordersight.streaming.commits import commit_batch, compact, read_committed

ORDER_COLUMNS = [c for c, _ in ORDER_TABLES["shop_orders"]]


def read_order_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order rows landing as Parquet files in ``landing_dir``, typed by name."""
    reader = spark.readStream.schema(ddl_schema("shop_orders"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select(*ORDER_COLUMNS)


def drop_resent_copies(orders: DataFrame) -> DataFrame:
    """One row per order_id, whatever the order in which files land.

    Every order id seen stays in the state store. A watermark would bound that state, but
    it would also drop, without an error, all new orders of a file that lands late.
    """
    return orders.dropDuplicates(["order_id"])


def ingest_orders(orders: DataFrame, sink_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append distinct order rows to a Parquet table; the file sink's log and the
    checkpoint make restarts neither lose nor repeat rows."""
    writer = (
        drop_resent_copies(orders)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


@contextmanager
def _kept_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Kept orders of one micro-batch, held while it is processed: each use of a batch would
    otherwise read its files and look up its copies again."""
    kept = batch.filter(
        F.col("order_status").isNotNull()
        & (F.col("order_status") != CANCELLED)
        & F.col("order_purchase_timestamp").isNotNull()
    ).select("order_id", "customer_id", "order_purchase_timestamp")
    kept.persist()
    try:
        yield kept
    finally:
        kept.unpersist()


def _with_customers(kept: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders matched to their customer rows."""
    cust = customers.select("customer_id", "customer_unique_id", "customer_state").join(
        kept.select("customer_id").distinct(), "customer_id", "left_semi"
    ).dropDuplicates()
    return kept.join(cust, "customer_id", "inner")


def daily_orders_stream(
    orders: DataFrame,
    customers: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a running count of kept orders per purchase day.

    The counts live in Spark's state store, one per calendar day, and stay open for late
    rows of any day. Each micro-batch commits the days it changed; a day's current count is
    its latest committed value.
    """
    ids = customers.select("customer_id").distinct()
    kept = orders.filter(
        F.col("order_status").isNotNull()
        & (F.col("order_status") != CANCELLED)
        & F.col("order_purchase_timestamp").isNotNull()
    ).join(ids, "customer_id", "left_semi")
    counts = (
        drop_resent_copies(kept)
        .groupBy(F.to_date("order_purchase_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, batch_id, sink_dir)

    return (
        counts.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("update")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


DAILY_SCHEMA = "day date, orders bigint"


def _latest_per_day(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day").agg(
        F.max_by("orders", "batch_id").cast("long").alias("orders"), F.max("batch_id").alias("batch_id")
    )


def daily_orders_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current per-day kept-order counts: each day's latest committed value."""
    return _latest_per_day(read_committed(spark, sink_dir, DAILY_SCHEMA)).drop("batch_id")


def compact_daily_orders(spark: SparkSession, sink_dir: str) -> int | None:
    """Fold the committed daily updates into one snapshot."""
    return compact(spark, sink_dir, DAILY_SCHEMA, _latest_per_day)


def monthly_revenue_stream(
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep orders and exact revenue per purchase month from the order stream joined to
    payments; only the batch's orders' payment rows are read and collapsed."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        with _kept_once(batch) as kept:
            pay = collapse_payments(payments.join(kept.select("order_id"), "order_id", "left_semi"))
            paid = _with_customers(kept, customers).join(pay, "order_id", "left")
            monthly = paid.groupBy(month_start("order_purchase_timestamp").alias("order_month")).agg(
                F.count(F.lit(1)).alias("orders"),
                F.sum(money("paid")).alias("revenue"),
            )
            commit_batch(monthly, batch_id, sink_dir)

    return (
        drop_resent_copies(orders)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


MONTHLY_SCHEMA = "order_month date, orders bigint, revenue decimal(28,2)"


def _monthly_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy("order_month").agg(
        F.sum("orders").cast("long").alias("orders"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.max("batch_id").alias("batch_id"),
    )


def compact_monthly_revenue(spark: SparkSession, sink_dir: str) -> int | None:
    """Fold the committed monthly partial sums into one snapshot."""
    return compact(spark, sink_dir, MONTHLY_SCHEMA, _monthly_sums)


def monthly_revenue_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current per-month orders and revenue (2 decimals)."""
    parts = read_committed(spark, sink_dir, MONTHLY_SCHEMA)
    return parts.groupBy("order_month").agg(
        F.sum("orders").cast("long").alias("orders"),
        round_half_away(money_double(F.sum("revenue")), 2).alias("revenue"),
    )


# Per-person state: the two earliest orders seen so far, by (purchase time, order id).
PERSON_SCHEMA = "person string, order_id string, ts timestamp_ntz"


def two_earliest_orders(orders: DataFrame) -> DataFrame:
    """Each person's two earliest orders, one row per order; copies of an order count once.

    Takes ``person``, ``order_id``, ``ts`` and possibly ``batch_id``. Applied to its own output
    together with later orders, it gives the same rows as over all of them. A heavy buyer's
    orders are cut to two in every task before they meet.
    """
    latest = [F.max("batch_id").alias("batch_id")] if "batch_id" in orders.columns else []
    once = orders.groupBy("person", "order_id").agg(F.min("ts").alias("ts"), *latest)
    place = F.row_number().over(Window.partitionBy("person").orderBy("ts", "order_id"))
    return once.withColumn("_place", place).where("_place <= 2").drop("_place")


def repeat_flags_stream(
    orders: DataFrame,
    customers: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep each person's first and second order current as orders arrive out of time
    order.

    The state per person is only the two earliest orders seen, which is all the 90-day
    flag needs: the second order in time order is the earliest candidate for a repeat.
    A later-arriving earlier order simply displaces them. Re-sent copies need no memory of
    all order ids, since an order is among the two earliest once. The first order's payment
    type is looked up when the result is read, so the payments table is not re-read for
    every micro-batch.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        with _kept_once(batch) as kept:
            rows = _with_customers(kept, customers).select(
                F.col("customer_unique_id").alias("person"), "order_id", F.col("order_purchase_timestamp").alias("ts")
            )
            commit_batch(two_earliest_orders(rows), batch_id, sink_dir)

    return (
        orders.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def compact_repeat_flags(spark: SparkSession, sink_dir: str) -> int | None:
    """Fold the committed per-person orders into one snapshot."""
    return compact(spark, sink_dir, PERSON_SCHEMA, two_earliest_orders)


def repeat_flags_result(spark: SparkSession, sink_dir: str, payments: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Each person's current state as first_payment_type and repeat_90d."""
    people = two_earliest_orders(read_committed(spark, sink_dir, PERSON_SCHEMA).drop("batch_id")).groupBy("person").agg(
        F.min(F.struct("ts", "order_id")).alias("first"),
        F.when(F.count(F.lit(1)) == 2, F.max("ts")).alias("second_ts"),
    )
    pay = collapse_payments(payments).select("order_id", "payment_type")
    flag = F.when(calendar_days("first_ts", "second_ts").between(0, horizon_days), 1).otherwise(0)
    return (
        people.select("person", F.col("first.order_id").alias("order_id"), F.col("first.ts").alias("first_ts"), "second_ts")
        .join(pay, "order_id", "left")
        .select("person", F.col("payment_type").alias("first_payment_type"), flag.cast("int").alias("repeat_90d"))
    )
