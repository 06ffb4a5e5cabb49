"""Values worked out by hand where a rounding or a lost row would show."""

import datetime as dt
import os
import subprocess
import sys
import textwrap

from pyspark.sql import functions as F

from ordersight.functions import rounded_percent, rounded_ratio
from ordersight.operators import experiments as ex
from ordersight.operators import retention as rt
from ordersight.operators import revenue as rv
from ordersight.streaming import orders as so
from tests.fixtures import edge_tables


def test_halves_round_away_from_zero(spark):
    rows = [("148.23", 162, 0.92), ("-148.23", 162, -0.92), ("1.00", 3, 0.33), ("0.00", 5, 0.0), ("1.00", 0, None), (None, 4, None)]
    found = spark.createDataFrame(rows, "part string, whole long, expected double")
    found = found.select("expected", rounded_ratio(F.col("part").cast("decimal(18,2)"), F.col("whole"), 2).alias("r")).collect()
    assert all(r.r == r.expected for r in found)
    assert spark.range(1).select(rounded_percent(F.lit(23), F.lit(4000), 2)).first()[0] == 0.58


def test_growth_from_80_to_81_is_1_3_percent(spark):
    orders = spark.createDataFrame([(dt.date(2024, 1, 1), 80.0), (dt.date(2024, 2, 1), 81.0)], "order_month date, paid double")
    found = rv.monthly_revenue(orders).orderBy("order_month").collect()
    assert [r.mom_growth_pct for r in found] == [None, 1.3]


def test_mean_of_the_retention_curve_is_not_rounded(spark):
    cells = [(dt.date(2024, m, 1), 600, 1, pct) for m, pct in ((1, 1.0), (2, 2.0), (3, 2.0))]
    cells.append((dt.date(2024, 4, 1), 10, 1, 90.0))  # too small a cohort
    retention = spark.createDataFrame(cells, "cohort_month date, cohort_size long, month_offset long, retention_pct double")
    found = {r.month_offset: r for r in rt.retention_curve(retention, min_cohort_size=500).collect()}
    assert abs(found[1].avg_retention_pct - 5 / 3) < 1e-15 and found[1].n_cohorts == 3


def test_a_file_that_lands_out_of_load_order_is_not_lost(spark, scratch_dir):
    """Orders loaded on four days land as days 1, 3, 2 and 4, with a restart in between."""
    t = edge_tables(spark)
    one = t["shop_orders"].where("order_id = 'o01'")
    landing = os.path.join(scratch_dir, "landing")
    customers = t["customers"]

    def land(n):
        day = dt.datetime(2024, 6, 1) + dt.timedelta(days=30 * n)
        rows = one.withColumn("loaded_at", F.lit(day.isoformat(sep=" ")).cast("timestamp_ntz"))
        new = [rows.withColumn("order_id", F.lit(f"n{n}-{i}")) for i in range(3)]
        new[0].union(new[1]).union(new[2]).union(one).coalesce(1).write.parquet(os.path.join(landing, f"load={n:04d}"))

    def run():
        stream = lambda: so.read_order_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=1)
        so.ingest_orders(stream(), os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "c1")).awaitTermination()
        so.daily_orders_stream(stream(), customers, os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "c2")).awaitTermination()

    land(1), run(), land(3), run(), land(2), land(4), run()
    ids = sorted(r.order_id for r in spark.read.parquet(os.path.join(scratch_dir, "clean")).collect())
    assert ids == ["n1-0", "n1-1", "n1-2", "n2-0", "n2-1", "n2-2", "n3-0", "n3-1", "n3-2", "n4-0", "n4-1", "n4-2", "o01"]
    assert [r.orders for r in so.daily_orders_result(spark, os.path.join(scratch_dir, "daily")).collect()] == [13]


def test_incremental_refresh_in_another_time_zone(data_root, scratch_dir):
    """The operating system's zone differs from the session's; a second run takes the rest."""
    code = f"""
        from datetime import datetime
        from pyspark.sql import SparkSession
        from ordersight.plans import from_tables, incremental
        spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
                 .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC").getOrCreate())
        spark.sparkContext.setCheckpointDir({scratch_dir!r} + "/checkpoints")
        tables, state = {data_root!r} + "/sf0.01", {scratch_dir!r} + "/state"
        incremental.refresh_cohort_retention(spark, tables, state, until=datetime(2023, 6, 30, 22, 30))
        found = incremental.refresh_cohort_retention(spark, tables, state)
        expected = from_tables.cohort_retention(spark, tables).select(found.columns)
        assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
    """
    env = os.environ | {"TZ": "America/Sao_Paulo", "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", textwrap.dedent(code)], env=env, check=True, timeout=300)




def test_ship_decision_needs_lift_significance_and_guardrail(spark):
    rows = [(1.0, 0.01, True), (0.99, 0.01, False), (2.0, 0.05, False), (None, 0.01, False), (2.0, None, False)]
    readout = spark.createDataFrame(rows, "diff_pp double, p_value double, expected boolean")
    found = sorted(map(str, ex.ship_decision(readout).collect()))
    assert found == sorted(map(str, readout.withColumnRenamed("expected", "ship").collect()))
    assert ex.ship_decision(readout, guardrail=False).where("ship").count() == 0
