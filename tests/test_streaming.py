"""Streaming jobs survive restarts, drop re-sent copies and count late rows."""

import os

from pyspark.sql import functions as F

from ordersight.operators import spine as sp
from ordersight.streaming import orders as so
from tests.fixtures import edge_tables


def _land(df, landing, k):
    df.coalesce(1).write.parquet(os.path.join(landing, f"load={k:04d}"))


def test_restart_and_copies(spark, scratch_dir):
    t = edge_tables(spark)
    orders = t["shop_orders"]
    landing = os.path.join(scratch_dir, "landing")
    # First load: the January orders; a copy of o01 is re-sent in the second load.
    jan = orders.filter(F.month("order_purchase_timestamp") == 1)
    _land(jan, landing, 1)
    daily_sink = os.path.join(scratch_dir, "daily")
    daily_ckpt = os.path.join(scratch_dir, "daily_ckpt")
    ingest_sink = os.path.join(scratch_dir, "clean")
    ingest_ckpt = os.path.join(scratch_dir, "clean_ckpt")

    def run():
        stream = so.read_order_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=1)
        so.daily_orders_stream(stream, t["customers"], daily_sink, daily_ckpt).awaitTermination()
        stream = so.read_order_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=1)
        so.ingest_orders(stream, ingest_sink, ingest_ckpt).awaitTermination()

    run()
    # The rest arrives later, with a re-sent copy of o01 and an earlier (late) order.
    rest = orders.filter(F.month("order_purchase_timestamp") != 1).unionByName(orders.filter(F.col("order_id") == "o01"))
    _land(rest, landing, 2)
    run()  # restarts from the saved progress
    run()  # nothing new: no change

    clean = spark.read.parquet(ingest_sink)
    assert clean.count() == orders.distinct().count()
    assert clean.groupBy("order_id").count().filter("count > 1").count() == 0

    spine = sp.spine_from_tables(orders, t["customers"], t["order_payments"])
    want = spine.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).cast("long").alias("orders"))
    got = so.daily_orders_result(spark, daily_sink)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    # Compacting changes nothing, and later loads still add to the right days.
    assert so.compact_daily_orders(spark, daily_sink) is not None
    got = so.daily_orders_result(spark, daily_sink)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    extra = orders.filter(F.col("order_id") == "o02").withColumn("order_id", F.lit("o13"))
    _land(extra, landing, 3)
    run()
    feb1 = [r.orders for r in so.daily_orders_result(spark, daily_sink).collect() if str(r.day) == "2024-02-01"]
    assert feb1 == [3]


def test_monthly_and_flags_compaction(spark, scratch_dir):
    t = edge_tables(spark)
    landing = os.path.join(scratch_dir, "landing")
    _land(t["shop_orders"].filter(F.col("order_id") <= "o05"), landing, 1)
    _land(t["shop_orders"].filter(F.col("order_id") > "o05"), landing, 2)
    stream = so.read_order_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=1)
    monthly_sink = os.path.join(scratch_dir, "monthly")
    so.monthly_revenue_stream(
        stream, t["customers"], t["order_payments"], monthly_sink, os.path.join(scratch_dir, "m_ckpt")
    ).awaitTermination()
    before = so.monthly_revenue_result(spark, monthly_sink).orderBy("order_month").collect()
    so.compact_monthly_revenue(spark, monthly_sink)
    after = so.monthly_revenue_result(spark, monthly_sink).orderBy("order_month").collect()
    assert before == after
    assert [(str(r.order_month), r.orders, r.revenue) for r in after] == [
        ("2024-01-01", 3, 120.0), ("2024-02-01", 4, 175.0), ("2024-03-01", 1, 30.0), ("2024-05-01", 1, 25.0)
    ]
    flags_sink = os.path.join(scratch_dir, "flags")
    stream = so.read_order_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=1)
    so.repeat_flags_stream(stream, t["customers"], flags_sink, os.path.join(scratch_dir, "f_ckpt")).awaitTermination()
    so.compact_repeat_flags(spark, flags_sink)
    flags = {r.person: (r.first_payment_type, r.repeat_90d)
             for r in so.repeat_flags_result(spark, flags_sink, t["order_payments"]).collect()}
    assert flags == {"A": ("credit_card", 1), "B": ("boleto", 1), "C": ("credit_card", 1),
                     "D": ("boleto", 0), "E": (None, 0)}


def test_a_heavy_buyer_leaves_two_orders_a_batch(spark):
    rows = spark.range(1000).selectExpr(
        "concat('heavy', id div 1000) person", "string(id % 500) order_id", "timestamp_ntz'2024-01-01' + make_dt_interval(id % 500) ts", "id % 3 batch_id"
    )
    found = so.two_earliest_orders(rows.repartition(4))
    assert [(r.order_id, r.ts.day) for r in found.orderBy("ts").collect()] == [("0", 1), ("1", 2)]
    # Tasks cut the buyer's orders before they are sent to one.
    assert found._jdf.queryExecution().executedPlan().toString().count("WindowGroupLimit") == 2
