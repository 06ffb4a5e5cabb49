"""Choosing where the order tables come from.

Under a root folder, a real extract in ``data_real/`` is preferred over the fallback
synthetic one in ``data/``. Within the chosen folder a database (``orders.db``, a
SQLite file or a folder of them) is preferred over headed text folders (one per table), and those over Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordersight.sources.database import read_sqlite_tables, sqlite_tables_in
from ordersight.sources.outputs import path_exists
from ordersight.sources.tables import ORDER_TABLES, load_order_tables

PREFERRED_DIRS = ("data_real", "data")
DATABASE_FILE = "orders.db"
REQUIRED = ("customers", "shop_orders", "order_payments")


def choose_order_source(spark: SparkSession, root: str) -> tuple[str, str]:
    """Return (kind, location): kind is 'database', 'csv' or 'parquet'."""
    for sub in PREFERRED_DIRS:
        folder = os.path.join(root, sub)
        if not path_exists(spark, folder):
            continue
        db = os.path.join(folder, DATABASE_FILE)
        if path_exists(spark, db) and set(REQUIRED) <= sqlite_tables_in(db):
            return "database", db
        if all(path_exists(spark, os.path.join(folder, t)) or path_exists(spark, os.path.join(folder, f"{t}.csv"))
               for t in REQUIRED):
            return "csv", folder
        if all(path_exists(spark, os.path.join(folder, f"{t}.parquet")) for t in REQUIRED):
            return "parquet", folder
    raise FileNotFoundError(f"no order tables under {root}/{{{','.join(PREFERRED_DIRS)}}}")


def load_preferred_tables(spark: SparkSession, root: str) -> tuple[str, str, dict[str, DataFrame]]:
    """Load the order tables from the preferred source; returns (kind, location, tables)."""
    kind, location = choose_order_source(spark, root)
    if kind == "database":
        present = sqlite_tables_in(location)
        names = tuple(n for n in ORDER_TABLES if n in present)
        return kind, location, read_sqlite_tables(spark, location, names)
    names = tuple(
        n for n in ORDER_TABLES
        if path_exists(spark, os.path.join(location, n)) or path_exists(spark, os.path.join(location, f"{n}.{kind}"))
    )
    return kind, location, load_order_tables(spark, location, names, fmt=kind)
