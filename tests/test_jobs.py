"""Batch jobs: outputs equal the direct reports, reruns converge, copies round-trip."""

import os

import pytest
from pyspark.sql import functions as F

from ordersight.operators import experiments as ex
from ordersight.operators import retention as rt
from ordersight.plans import from_tables as ft
from ordersight.plans import jobs
from ordersight.sources.outputs import publish, read_published
from ordersight.sources.tables import ORDER_TABLES, read_order_table, read_table_at


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_round_trip(spark, sf, scratch_dir):
    out = jobs.export_order_tables(spark, sf, scratch_dir)
    counts = {r.table_name: r.rows_written for r in out.collect()}
    assert set(counts) == set(ORDER_TABLES)
    for name in ORDER_TABLES:
        original = read_order_table(spark, sf, name)
        path = os.path.join(scratch_dir, name)
        version = sorted(p for p in os.listdir(path) if p.startswith("v="))[-1]
        back = read_table_at(spark, os.path.join(path, version), name, fmt="csv")
        assert counts[name] == original.count()
        assert _same(original, back), name


def test_export_keeps_empty_text_apart_from_null(spark, scratch_dir):
    # Made-up rows: one empty city and one NULL city.
    df = spark.createDataFrame(
        [("c1", "p1", "01234", "", "SP"), ("c2", "p2", "00001", None, None)],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string",
    )
    path = publish(df, scratch_dir, "customers", fmt="csv")
    back = read_table_at(spark, path, "customers", fmt="csv")
    assert _same(df, back)


def test_ingest_laws(spark, sf, scratch_dir):
    rows = {r.table_name: r for r in jobs.ingest_order_tables(spark, sf, scratch_dir).collect()}
    assert len(rows) == 5
    for r in rows.values():
        assert r.rows_read >= r.rows_distinct >= r.rows_written
        assert r.rows_distinct == r.rows_written + r.rows_quarantined
    assert rows["customers"].rows_quarantined == 0 and rows["products"].rows_quarantined == 0
    orders = read_order_table(spark, sf, "shop_orders").distinct()
    bad = orders.filter(F.col("order_status").isNull() | F.col("order_purchase_timestamp").isNull()).count()
    assert rows["shop_orders"].rows_quarantined == bad
    reasons = read_published(spark, scratch_dir, "shop_orders_quarantine")
    assert reasons.filter(F.col("quarantine_reason").isNull()).count() == 0


def test_report_run_and_readout(spark, sf, scratch_dir):
    counts = {r.report_name: r.rows for r in jobs.order_reports_job(spark, sf, scratch_dir).collect()}
    assert counts["q1_monthly_revenue"] == ft.monthly_revenue(spark, sf).count()
    assert counts["q5_cohort_matrix"] == ft.retention_matrix(spark, sf).count()
    saved = jobs.read_retention_report(spark, scratch_dir)
    assert _same(saved, ft.cohort_retention(spark, sf))
    readout = jobs.experiment_readout_job(spark, sf, scratch_dir)
    direct = ft.experiment_readout(spark, sf).drop("p1", "p2")
    assert readout.columns == direct.columns
    assert readout.collect() == direct.collect()
    curve = jobs.chart_data_job(spark, sf, scratch_dir, min_cohort_size=50)
    assert _same(curve, rt.retention_curve(ft.cohort_retention(spark, sf), min_cohort_size=50))
    intervals = read_published(spark, scratch_dir, "payment_intervals")
    assert _same(intervals, ex.wilson_intervals(ft.repeat_rate_by_payment(spark, sf)))


def test_refresh_rerun_is_identical(spark, sf, scratch_dir):
    first = jobs.full_refresh_run(spark, sf, scratch_dir).collect()
    # A stopped run: a written but unpublished version is never read.
    os.makedirs(os.path.join(scratch_dir, "q1_monthly_revenue", "v=99999999999999999999-stopped"))
    second = jobs.full_refresh_run(spark, sf, scratch_dir).collect()
    assert sorted(first) == sorted(second)
    assert len(first) == 10
    q1 = read_published(spark, scratch_dir, "q1_monthly_revenue", fmt="csv").count()
    assert q1 == ft.monthly_revenue(spark, sf).count()
