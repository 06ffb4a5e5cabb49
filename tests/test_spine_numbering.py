"""Sliced order numbering equals a plain per-person row_number, heavy buyers included."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ordersight.operators import spine as sp
from tests.fixtures import edge_tables


def test_heavy_buyer_numbering(spark):
    # Made-up history: one reseller with 6000 orders over 400 days, several at the same
    # instant, plus 2000 light buyers; order ids are not in time order.
    heavy = spark.range(6000).select(
        F.format_string("%08x", (F.col("id") * 7919) % 100003).alias("order_id"),
        F.lit("reseller").alias("person"),
        F.lit("SP").alias("state"),
        F.lit("delivered").alias("order_status"),
        (F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")
         + F.make_dt_interval(F.col("id") % 400, (F.col("id") * 13) % 24, F.lit(0), F.lit(0))).alias("ts"),
        F.lit(10.0).alias("paid"),
        F.when(F.col("id") % 3 == 0, "boleto").otherwise("credit_card").alias("payment_type"),
    )
    light = spark.range(4000).select(
        F.format_string("l%07d", "id").alias("order_id"),
        F.format_string("p%04d", F.col("id") % 2000).alias("person"),
        F.lit("RJ").alias("state"),
        F.lit("shipped").alias("order_status"),
        (F.lit("2023-03-01 12:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.col("id") % 37)).alias("ts"),
        F.lit(None).cast("double").alias("paid"),
        F.lit(None).cast("string").alias("payment_type"),
    )
    enriched = heavy.unionByName(light)
    got = sp.spine_with_days(enriched)
    w = Window.partitionBy("person").orderBy("ts", "order_id")
    want = enriched.select(
        "order_id",
        F.row_number().over(w).cast("long").alias("order_seq"),
        F.to_date(F.lag("ts").over(w)).alias("prev_order_day"),
        F.first("payment_type").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "first_payment_type"
        ),
    )
    cols = ["order_id", "order_seq", "prev_order_day", "first_payment_type"]
    assert got.select(*cols).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*cols)).count() == 0


def test_hot_person_on_one_day_spans_slices(spark):
    # Made-up history: one account holds a third of all orders, every one on the same
    # day and many at the same second, beside 2000 ordinary people.
    hot = spark.range(3000).select(
        F.format_string("h%06d", (F.col("id") * 4999) % 3001).alias("order_id"),
        F.lit("bulk").alias("person"),
        F.lit("MG").alias("state"),
        F.lit("delivered").alias("order_status"),
        (F.lit("2023-05-05 08:00:00").cast("timestamp_ntz")
         + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.col("id") % 50).cast("decimal(18,6)"))).alias("ts"),
        F.lit(5.0).alias("paid"),
        F.when(F.col("id") == 2999, "voucher").otherwise("boleto").alias("payment_type"),
    )
    others = spark.range(6000).select(
        F.format_string("o%07d", "id").alias("order_id"),
        F.format_string("q%04d", F.col("id") % 2000).alias("person"),
        F.lit("RJ").alias("state"),
        F.lit("delivered").alias("order_status"),
        (F.lit("2023-04-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.col("id") % 61)).alias("ts"),
        F.lit(1.0).alias("paid"),
        F.lit("credit_card").alias("payment_type"),
    )
    # Orders whose person is unknown form one group of their own.
    unknown = spark.range(2500).select(
        F.format_string("u%06d", "id").alias("order_id"),
        F.lit(None).cast("string").alias("person"),
        F.lit("BA").alias("state"),
        F.lit("delivered").alias("order_status"),
        (F.lit("2023-02-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.col("id") % 90)).alias("ts"),
        F.lit(2.0).alias("paid"),
        F.lit("debit_card").alias("payment_type"),
    )
    enriched = hot.unionByName(others).unionByName(unknown)
    ranged = enriched.repartitionByRange(8, "person", "ts", "order_id")
    assert ranged.filter(F.col("person") == "bulk").select(F.spark_partition_id()).distinct().count() > 1
    assert ranged.filter(F.col("person").isNull()).select(F.spark_partition_id()).distinct().count() > 1
    got = sp.spine_with_days(enriched, slices=8)
    w = Window.partitionBy("person").orderBy("ts", "order_id")
    want = enriched.select(
        "order_id",
        F.row_number().over(w).cast("long").alias("order_seq"),
        F.to_date(F.lag("ts").over(w)).alias("prev_order_day"),
        F.first("payment_type").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "first_payment_type"
        ),
        F.first("ts").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("first_ts"),
    )
    cols = ["order_id", "order_seq", "prev_order_day", "first_payment_type", "first_ts"]
    assert got.select(*cols).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*cols)).count() == 0


def test_numbered_orders_meet_the_corrections_without_a_shuffle(spark):
    tables = edge_tables(spark)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    enriched = sp.enrich_orders(tables["shop_orders"], tables["customers"], tables["order_payments"])
    spark.conf.set(limit, "-1")  # as if every table were large
    try:
        plan = sp.order_spine(enriched)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
