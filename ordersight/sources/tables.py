"""Typed access to the marketplace order tables.

Columns are bound by name and cast to the declared types, so extra columns in a file are
ignored and a missing required column fails early with a clear message. Ids stay text,
times stay zone-free and money stays a double until an operator sums it as a decimal.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of each raw order table, in file order.
ORDER_TABLES: dict[str, list[tuple[str, str]]] = {
    "customers": [
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "string"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ],
    "shop_orders": [
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "timestamp_ntz"),
        ("order_approved_at", "timestamp_ntz"),
        ("loaded_at", "timestamp_ntz"),
    ],
    "order_items": [
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "timestamp_ntz"),
        ("price", "double"),
        ("freight_value", "double"),
    ],
    "order_payments": [
        ("order_id", "string"),
        ("payment_sequential", "int"),
        ("payment_type", "string"),
        ("payment_installments", "int"),
        ("payment_value", "double"),
    ],
    "products": [
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_title", "string"),
        ("product_photos_qty", "int"),
        ("product_weight_g", "bigint"),
    ],
}

# Columns an operator cannot work without; the others may be absent and become NULL.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "customer_unique_id", "customer_state"),
    "shop_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "order_items": ("order_id", "order_item_id", "product_id", "price", "freight_value"),
    "order_payments": ("order_id", "payment_sequential", "payment_type", "payment_value"),
    "products": ("product_id", "product_category_name"),
}


def ddl_schema(name: str) -> str:
    """The declared schema of a table as a DDL string, for typed text reads."""
    return ", ".join(f"`{c}` {t}" for c, t in ORDER_TABLES[name])


def bind_columns(df: DataFrame, name: str, strict: bool = False) -> DataFrame:
    """Select a table's declared columns by name and cast them to their types.

    A missing required column raises ``ValueError``. A missing optional column becomes a
    typed NULL unless ``strict`` is set, in which case it raises as well.
    """
    present = {c.lower(): c for c in df.columns}
    required = REQUIRED_COLUMNS[name]
    cols = []
    for col, typ in ORDER_TABLES[name]:
        src = present.get(col.lower())
        if src is None:
            if strict or col in required:
                raise ValueError(f"table {name!r} lacks required column {col!r}")
            cols.append(F.lit(None).cast(typ).alias(col))
        else:
            cols.append(F.col(f"`{src}`").cast(typ).alias(col))
    return df.select(*cols)


def read_table_at(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored at ``path`` (a file or folder) and bind its columns."""
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        from ordersight.sources.outputs import CSV_OPTIONS

        df = spark.read.options(**CSV_OPTIONS).schema(ddl_schema(name)).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return bind_columns(df, name)


def read_order_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table stored as ``{base_dir}/{name}.{fmt}`` or as a folder ``{base_dir}/{name}``."""
    path = os.path.join(base_dir, f"{name}.{fmt}")
    if not _exists(spark, path):
        path = os.path.join(base_dir, name)
    return read_table_at(spark, path, name, fmt)


def load_order_tables(
    spark: SparkSession, base_dir: str, names: tuple[str, ...] | None = None, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Read several order tables from one folder, keyed by table name."""
    return {n: read_order_table(spark, base_dir, n, fmt) for n in (names or tuple(ORDER_TABLES))}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))
