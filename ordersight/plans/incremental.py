"""Incremental refresh of cohort retention from newly loaded order rows.

State lives in one folder:

* ``activity/run=<n>/attempt=<id>``: the distinct (person, order_month) pairs of kept
  orders first seen in run n;
* ``cells/run=<n>/attempt=<id>``: the retention cells (cohort_month, month_offset,
  active) after run n;
* ``_runs/<n>-<id>-<loaded_at>``: the commit marker of run n, holding the last load
  time it processed. It is created only after the run's outputs are written.

A run reads shop_orders rows loaded after the last committed load time, keeps them by
the spine's rules, and finds the people they touch. For those people only, it compares
their cohort cells before and after adding the new activity, and merges the difference
into the saved cells. A late row that moves a person's first order to an earlier month
therefore moves the person to the right cohort. Uncommitted attempts from a stopped run
are ignored and nothing is deleted, so a restart converges to the full-run result.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.dates import month_offset, month_start
from ordersight.functions.numeric import rounded_percent
from ordersight.operators.spine import kept_orders
from ordersight.sources.outputs import list_names, touch
from ordersight.sources.tables import read_order_table

_ACTIVITY = "person string, order_month date"
_CELLS = "cohort_month date, month_offset bigint, active bigint"
_STAMP = "%Y%m%dT%H%M%S%f"


def committed_runs(spark: SparkSession, state_dir: str) -> list[tuple[int, str, datetime]]:
    """Number, attempt and last load time of every complete run, in order."""
    out = []
    for name in list_names(spark, os.path.join(state_dir, "_runs")):
        run, attempt, stamp = name.split("-", 2)
        out.append((int(run), attempt, datetime.strptime(stamp, _STAMP)))
    return sorted(out)


def state_part(state_dir: str, kind: str, run: int, attempt: str) -> str:
    return os.path.join(state_dir, kind, f"run={run:08d}", f"attempt={attempt}")


def _committed_activity(spark: SparkSession, state_dir: str) -> DataFrame:
    paths = [state_part(state_dir, "activity", r, a) for r, a, _ in committed_runs(spark, state_dir)]
    if not paths:
        return spark.createDataFrame([], _ACTIVITY)
    return spark.read.schema(_ACTIVITY).parquet(*paths)


def _cells_of(activity: DataFrame, max_offset: int) -> DataFrame:
    """Retention cells of a set of people from their full (person, order_month) activity.

    The same pair can be stored by several runs, so the activity is made distinct first.
    """
    activity = activity.distinct()
    cohort = activity.groupBy("person").agg(F.min("order_month").alias("cohort_month"))
    per = activity.join(cohort, "person").select(
        "person", "cohort_month", month_offset("cohort_month", "order_month").alias("month_offset")
    )
    return (
        per.filter(F.col("month_offset").between(0, max_offset))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )


def cells_to_report(cells: DataFrame) -> DataFrame:
    """Saved cells in the cohort_retention layout."""
    size = cells.filter(F.col("month_offset") == 0).select("cohort_month", F.col("active").alias("cohort_size"))
    return cells.join(size, "cohort_month", "inner").select(
        "cohort_month",
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.col("month_offset").cast("long").alias("month_offset"),
        F.col("active").cast("long").alias("active"),
        rounded_percent("active", "cohort_size", 2).alias("retention_pct"),
    )


def current_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The retention report as of the last committed run."""
    runs = committed_runs(spark, state_dir)
    if not runs:
        return cells_to_report(spark.createDataFrame([], _CELLS))
    run, attempt, _ = runs[-1]
    return cells_to_report(spark.read.schema(_CELLS).parquet(state_part(state_dir, "cells", run, attempt)))


def _zone_free(time: datetime) -> Column:
    """The same clock time in any session: a datetime literal would shift with the zones of
    the operating system and the session."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def rows_loaded_since(orders: DataFrame, last: datetime | None, until: datetime | None = None) -> tuple[DataFrame, datetime | None]:
    """The rows loaded after ``last`` and no later than ``until``, and the latest load time
    among them, None if there are none."""
    rows = orders
    if last is not None:
        rows = rows.filter(F.col("loaded_at") > _zone_free(last))
    if until is not None:
        rows = rows.filter(F.col("loaded_at") <= _zone_free(until))
    latest = rows.agg(F.max("loaded_at")).first()[0]
    if latest is None and last is None and until is None and not orders.isEmpty():
        raise ValueError("shop_orders has no load times (loaded_at)")
    return rows if latest is None else rows.filter(F.col("loaded_at") <= _zone_free(latest)), latest


def mark_run(spark: SparkSession, state_dir: str, run: int, attempt: str, processed_to: datetime) -> None:
    """Declare a run complete; all of its output must be written by then."""
    touch(spark, os.path.join(state_dir, "_runs", f"{run:08d}-{attempt}-{processed_to.strftime(_STAMP)}"))


def refresh_cohort_retention(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str,
    until: datetime | None = None,
    max_offset: int = 6,
) -> DataFrame:
    """Process shop_orders rows loaded after the last committed run (and at or before
    ``until`` when given), merge them into the saved cells and commit; returns the
    refreshed report."""
    runs = committed_runs(spark, state_dir)
    last = runs[-1][2] if runs else None
    run = runs[-1][0] + 1 if runs else 1
    orders = read_order_table(spark, tables_dir, "shop_orders")
    customers = read_order_table(spark, tables_dir, "customers")
    new_rows, processed_to = rows_loaded_since(orders, last, until)
    if processed_to is None:
        return current_report(spark, state_dir)

    new_act = kept_orders(new_rows, customers).select("person", month_start("ts").alias("order_month")).distinct()
    attempt = uuid.uuid4().hex
    act_path = state_part(state_dir, "activity", run, attempt)
    new_act.write.mode("errorifexists").parquet(act_path)
    new_act = spark.read.schema(_ACTIVITY).parquet(act_path)

    affected = new_act.select("person").distinct()
    before = _committed_activity(spark, state_dir).join(affected, "person", "left_semi").distinct()
    after = before.unionByName(new_act).distinct()
    delta = (
        _cells_of(after, max_offset)
        .unionByName(_cells_of(before, max_offset).withColumn("active", -F.col("active")))
    )
    if runs:
        prev = spark.read.schema(_CELLS).parquet(state_part(state_dir, "cells", runs[-1][0], runs[-1][1]))
    else:
        prev = spark.createDataFrame([], _CELLS)
    merged = (
        prev.unionByName(delta.select("cohort_month", "month_offset", F.col("active").cast("long")))
        .groupBy("cohort_month", "month_offset")
        .agg(F.sum("active").cast("long").alias("active"))
        .filter(F.col("active") > 0)
    )
    merged.write.mode("errorifexists").parquet(state_part(state_dir, "cells", run, attempt))
    mark_run(spark, state_dir, run, attempt, processed_to)
    return current_report(spark, state_dir)
