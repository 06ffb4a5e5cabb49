"""Batch jobs: ingest, the report run, the experiment run, the chart-data run and the
full refresh that chains them.

Each job reads its inputs by column name, builds its plan once, writes every output as a
new published version (see :mod:`ordersight.sources.outputs`) and returns a small table
of what it wrote. Reruns and restarts after a stop recompute from the inputs and publish
identical contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.numeric import money
from ordersight.operators import experiments as ex
from ordersight.operators import repeat as rp
from ordersight.operators import retention as rt
from ordersight.operators import revenue as rv
from ordersight.operators import spine as sp
from ordersight.sources.outputs import publish, published_path, read_published, shared_work_dir
from ordersight.sources.tables import ORDER_TABLES, bind_columns, read_order_table, read_table_at

# Natural key order of each saved report; a leading "-" sorts that column descending.
REPORT_ORDER = {
    "q1_monthly_revenue": ["order_month"],
    "q2_repeat_gap": ["order_seq"],
    "q3_state_leaderboard": ["rev_rank", "state"],
    "q4_daily_orders_ma": ["day"],
    "q5_cohort_retention": ["cohort_month", "month_offset"],
    "q5_cohort_matrix": ["cohort_month"],
    "q6_repeat_by_payment": ["-customers", "first_payment_type"],
}

RETENTION_SCHEMA = "cohort_month date, cohort_size bigint, month_offset bigint, active bigint, retention_pct double"
# Counts may be saved as decimals such as 1522.0, so they are read as doubles first.
REPEAT_REPORT_SCHEMA = "first_payment_type string, customers double, repeaters_90d double, repeat_rate_pct double"


def _counts(spark: SparkSession, rows: list[tuple[str, int]], name_col: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, rows bigint")


def _stored_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spine over numbered orders that are stored once, so every report starts from
    these rows instead of recomputing the joins and windows."""
    orders, customers, payments = (
        read_order_table(spark, tables_dir, n) for n in ("shop_orders", "customers", "order_payments")
    )
    return sp.spine_from_tables(orders, customers, payments)


def build_reports(spine: DataFrame) -> dict[str, DataFrame]:
    """The seven named reports from one spine; the matrix is derived from the long
    retention report."""
    retention = rt.cohort_retention(spine)
    return {
        "q1_monthly_revenue": rv.monthly_revenue(spine),
        "q2_repeat_gap": rv.repeat_gap(spine),
        "q3_state_leaderboard": rv.revenue_leaderboard(spine, "state"),
        "q4_daily_orders_ma": rv.daily_orders_ma(spine),
        "q5_cohort_retention": retention,
        "q5_cohort_matrix": rt.retention_matrix(retention),
        "q6_repeat_by_payment": rp.repeat_rate(rp.repeat_flags(spine)),
    }


def order_reports_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the seven reports as headed CSV files in key order; returns (report_name, rows)."""
    out_dir = out_dir or shared_work_dir(spark, "reports")
    spine = _stored_spine(spark, tables_dir)
    rows = []
    for name, report in build_reports(spine).items():
        keys = [F.desc(k[1:]) if k.startswith("-") else F.col(k) for k in REPORT_ORDER[name]]
        publish(report.orderBy(*keys), out_dir, name, fmt="csv", single_file=True)
        rows.append((name, read_published(spark, out_dir, name, fmt="csv").count()))
    return _counts(spark, rows, "report_name")


def read_repeat_report(spark: SparkSession, reports_dir: str) -> DataFrame:
    """The saved repeat-by-payment report with whole-number counts."""
    raw = read_published(spark, reports_dir, "q6_repeat_by_payment", fmt="csv", schema=REPEAT_REPORT_SCHEMA)
    return raw.select(
        "first_payment_type",
        F.col("customers").cast("long").alias("customers"),
        F.col("repeaters_90d").cast("long").alias("repeaters_90d"),
        "repeat_rate_pct",
    )


def read_retention_report(spark: SparkSession, reports_dir: str) -> DataFrame:
    return read_published(spark, reports_dir, "q5_cohort_retention", fmt="csv", schema=RETENTION_SCHEMA)


def _ensure_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    if published_path(spark, out_dir, "q6_repeat_by_payment") is None or published_path(
        spark, out_dir, "q5_cohort_retention"
    ) is None:
        order_reports_job(spark, tables_dir, out_dir)


def experiment_readout_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    treatment: str = ex.TREATMENT,
    control: str = ex.CONTROL,
    alpha: float = 0.05,
    power: float = 0.80,
) -> DataFrame:
    """Compute the two-arm readout from the saved repeat report and publish it."""
    out_dir = out_dir or shared_work_dir(spark, "experiment")
    _ensure_reports(spark, tables_dir, out_dir)
    rates = read_repeat_report(spark, out_dir)
    readout = ex.readout_from_rates(rates, treatment=treatment, control=control, alpha=alpha, power=power)
    publish(readout, out_dir, "experiment_readout", single_file=True)
    return read_published(spark, out_dir, "experiment_readout").drop("p1", "p2")


def chart_data_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_cohort_size: int = 500
) -> DataFrame:
    """Publish the retention curve and the payment-type intervals from the saved
    reports; returns the curve."""
    out_dir = out_dir or shared_work_dir(spark, "charts")
    _ensure_reports(spark, tables_dir, out_dir)
    curve = rt.retention_curve(read_retention_report(spark, out_dir), min_cohort_size=min_cohort_size)
    publish(curve.orderBy("month_offset"), out_dir, "retention_curve", single_file=True)
    intervals = ex.wilson_intervals(read_repeat_report(spark, out_dir))
    publish(intervals.orderBy(F.desc("customers")), out_dir, "payment_intervals", single_file=True)
    return read_published(spark, out_dir, "retention_curve")


def full_refresh_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reports, then experiment, then chart data; one row per output with its row count.

    Every stage reruns from the tables and publishes a complete new version, so running
    again or after a stop at any point converges to the same outputs.
    """
    out_dir = out_dir or shared_work_dir(spark, "refresh")
    reports = order_reports_job(spark, tables_dir, out_dir).collect()
    experiment_readout_job(spark, tables_dir, out_dir)
    chart_data_job(spark, tables_dir, out_dir)
    rows = [(r.report_name, r.rows) for r in reports]
    for name in ("experiment_readout", "retention_curve", "payment_intervals"):
        rows.append((name, read_published(spark, out_dir, name).count()))
    return _counts(spark, rows, "output_name")


def _quarantine(name: str, distinct: DataFrame, order_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a table's distinct rows into (clean, quarantined with a reason)."""
    if name == "shop_orders":
        reason = (
            F.when(F.col("order_status").isNull(), F.lit("null_status"))
            .when(F.col("order_purchase_timestamp").isNull(), F.lit("null_purchase_time"))
        )
        tagged = distinct.withColumn("quarantine_reason", reason)
        return (
            tagged.filter(F.col("quarantine_reason").isNull()).drop("quarantine_reason"),
            tagged.filter(F.col("quarantine_reason").isNotNull()),
        )
    if name in ("order_items", "order_payments"):
        clean = distinct.join(order_ids, "order_id", "left_semi")
        bad = distinct.join(order_ids, "order_id", "left_anti").withColumn("quarantine_reason", F.lit("unknown_order"))
        return clean, bad
    return distinct, distinct.limit(0).withColumn("quarantine_reason", F.lit(None).cast("string"))


MONEY_COLUMNS = ("price", "freight_value", "payment_value")


def _exact_money(df: DataFrame) -> DataFrame:
    """Store money columns as exact cents."""
    return df.select(*[money(c).alias(c) if c in MONEY_COLUMNS else F.col(c) for c in df.columns])


def ingest_order_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Bind the raw tables by name, drop exact repeats, set unusable rows aside with a
    reason and publish clean typed tables; returns per-table row counts."""
    out_dir = out_dir or shared_work_dir(spark, "ingest")
    raw = {n: read_order_table(spark, tables_dir, n, fmt) for n in ORDER_TABLES}
    order_ids = raw["shop_orders"].select("order_id").distinct()
    rows = []
    for name, df in raw.items():
        distinct = df.dropDuplicates()
        clean, bad = _quarantine(name, distinct, order_ids)
        publish(_exact_money(bind_columns(clean, name)), out_dir, name)
        publish(bad, out_dir, f"{name}_quarantine")
        written = read_published(spark, out_dir, name).count()
        quarantined = read_published(spark, out_dir, f"{name}_quarantine").count()
        rows.append((name, df.count(), written + quarantined, quarantined, written))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_distinct bigint, rows_quarantined bigint, rows_written bigint"
    )


def export_order_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy every raw table, repeats included, to a headed text folder of its own and
    check the row count read back; returns (table_name, rows_written)."""
    out_dir = out_dir or shared_work_dir(spark, "export")
    rows = []
    for name in ORDER_TABLES:
        df = read_order_table(spark, tables_dir, name)
        path = publish(df, out_dir, name, fmt="csv")
        back = read_table_at(spark, path, name, fmt="csv").count()
        expected = df.count()
        if back != expected:
            raise RuntimeError(f"export of {name} read back {back} rows, expected {expected}")
        rows.append((name, back))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")
