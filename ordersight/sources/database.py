"""Reading the order tables from a relational database with parallel range reads.

Server databases go through Spark's JDBC reader partitioned on a numeric column. A
SQLite database, for which Spark ships no JDBC driver, is read by a Python data source that
splits each table into ``rowid`` ranges, one per partition; every executor opens the
file read-only and scans only its range, so the file must sit on storage all executors
can see.

A SQLite file takes one writer at a time. A large database may therefore be a folder of
files, ``{folder}/{table}/*.db``, that together hold each table's rows.
"""

from __future__ import annotations

import os
import sqlite3
import sys
from contextlib import closing
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType, TimestampNTZType

from ordersight.sources.tables import ORDER_TABLES, bind_columns, ddl_schema

SOURCE_NAME = "ordersight_sqlite"


def _open_read_only(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _files_of(path: str, table: str) -> list[str]:
    """The files that hold a table: the database file itself, or those in the table's folder."""
    if not os.path.isdir(path):
        return [path]
    folder = os.path.join(path, table)
    return [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".db")]


class RowidRanges(InputPartition):
    """The (file, first rowid, last rowid) ranges that one task reads."""

    def __init__(self, ranges: list[tuple[str, int, int]]):
        self.ranges = ranges


class SqliteTableReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.table = options["table"]
        self.parts = int(options.get("numPartitions", "4"))
        self.schema = schema

    def partitions(self):
        spans = []
        for path in _files_of(self.path, self.table):
            with closing(_open_read_only(path)) as con:
                lo, hi = con.execute(f'SELECT min(rowid), max(rowid) FROM "{self.table}"').fetchone()
            if lo is not None:
                spans.append((path, lo, hi))
        step = max(1, -(-sum(hi - lo + 1 for _, lo, hi in spans) // self.parts))
        found, room = [[]], step
        for path, lo, hi in spans:
            while lo <= hi:
                if not room:
                    found.append([])
                    room = step
                last = min(lo + room - 1, hi)
                found[-1].append((path, lo, last))
                room -= last - lo + 1
                lo = last + 1
        return [RowidRanges(ranges) for ranges in found]

    def read(self, partition: RowidRanges):
        names = [f.name for f in self.schema.fields]
        is_time = [isinstance(f.dataType, TimestampNTZType) for f in self.schema.fields]
        cols = ", ".join(f'"{n}"' for n in names)
        for path, lo, hi in partition.ranges:
            with closing(_open_read_only(path)) as con:
                for row in con.execute(f'SELECT {cols} FROM "{self.table}" WHERE rowid BETWEEN ? AND ?', (lo, hi)):
                    yield tuple(
                        datetime.fromisoformat(v) if t and isinstance(v, str) else v for v, t in zip(row, is_time)
                    )


class SqliteTableSource(DataSource):
    """Options: path (the database file or folder), table, schema (DDL), numPartitions."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return self.options["schema"]

    def reader(self, schema: StructType) -> DataSourceReader:
        return SqliteTableReader(self.options, schema)


def register_sqlite_source(spark: SparkSession) -> None:
    """Register the SQLite source. Its classes travel to the Python workers by value, so
    executors need no installed copy of this package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(SqliteTableSource)


def read_sqlite_table(spark: SparkSession, db_path: str, name: str, num_partitions: int = 4) -> DataFrame:
    """Read one order table from a SQLite file, or a folder of them, in ``num_partitions`` parts
    with equally many rowids."""
    register_sqlite_source(spark)
    df = (
        spark.read.format(SOURCE_NAME)
        .option("path", db_path)
        .option("table", name)
        .option("schema", ddl_schema(name))
        .option("numPartitions", str(num_partitions))
        .load()
    )
    return bind_columns(df, name)


def read_sqlite_tables(
    spark: SparkSession, db_path: str, names: tuple[str, ...] | None = None, num_partitions: int = 4
) -> dict[str, DataFrame]:
    return {n: read_sqlite_table(spark, db_path, n, num_partitions) for n in (names or tuple(ORDER_TABLES))}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read one order table from a server database in ``num_partitions`` ranges of a
    numeric column, then bind its columns by name."""
    df = spark.read.jdbc(
        url,
        name,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    return bind_columns(df, name)


def sqlite_tables_in(db_path: str) -> set[str]:
    """Names of the tables a SQLite database holds (read on the driver; a catalogue lookup)."""
    if os.path.isdir(db_path):
        return {t for t in os.listdir(db_path) if os.path.isdir(os.path.join(db_path, t)) and _files_of(db_path, t)}
    with closing(_open_read_only(db_path)) as con:
        return {r[0] for r in con.execute("SELECT name FROM sqlite_master WHERE type = 'table'")}
