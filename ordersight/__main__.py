"""Command line: run a job against a folder of order tables.

    python -m ordersight refresh --tables /data/extract --out /shared/reports
    spark-submit --py-files ordersight.zip ordersight/__main__.py reports --tables ... --out ...

The session comes from the launcher (master, memory and spark.checkpoint.dir are set
there); ``--size-to-input`` sizes shuffle partitions from the tables' bytes first.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from ordersight.plans import incremental, incremental_spine, jobs
from ordersight.session import apply_scale_settings

REFRESHES = {"incremental": incremental.refresh_cohort_retention, "spine": incremental_spine.refresh_order_spine}
JOBS = {
    "ingest": jobs.ingest_order_tables,
    "reports": jobs.order_reports_job,
    "experiment": jobs.experiment_readout_job,
    "charts": jobs.chart_data_job,
    "refresh": jobs.full_refresh_run,
    "export": jobs.export_order_tables,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordersight", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=[*JOBS, *REFRESHES])
    parser.add_argument("--tables", required=True, help="folder holding the order tables")
    parser.add_argument("--out", required=True, help="output folder (state folder for incremental and spine)")
    parser.add_argument("--until", help="incremental and spine only: last load time to take, ISO format")
    parser.add_argument("--size-to-input", action="store_true", help="size shuffles from the input bytes")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ordersight-{args.job}").getOrCreate()
    if args.size_to_input:
        apply_scale_settings(spark, args.tables)
    if args.job in REFRESHES:
        until = datetime.fromisoformat(args.until) if args.until else None
        result = REFRESHES[args.job](spark, args.tables, args.out, until=until)
    else:
        result = JOBS[args.job](spark, args.tables, args.out)
    result.show(100, truncate=False)


if __name__ == "__main__":
    main()
