"""Versioned, atomically published outputs.

A job writes each output into a fresh folder ``{out}/{name}/v={version}`` and only then
publishes it by creating an empty marker ``{out}/{name}/_published/{stamp}-{version}``.
Readers take the newest marker. A run that stops half-way leaves an unpublished folder
that nobody reads, reruns never append to an earlier version, and nothing is deleted.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ordersight.session import setting

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    p, fs = _jvm_path(spark, path)
    fs.create(p, False).close()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, as named by ``spark.checkpoint.dir``.

    Only a local session without one gets a temporary folder of its own; a cluster
    session without a shared folder is an error.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return str(base)
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        named = tempfile.mkdtemp(prefix="ordersight-")
    sc.setCheckpointDir(named)
    return str(sc.getCheckpointDir() or named)


def shared_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for ``job`` under the session's checkpoint folder.

    The cluster names its shared folder in ``spark.checkpoint.dir``. Only a local
    session without one gets a temporary folder of its own.
    """
    return os.path.join(ensure_checkpoint_dir(spark), "ordersight", job, uuid.uuid4().hex)


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    out_dir: str,
    name: str,
    fmt: str = "parquet",
    single_file: bool = False,
    version: str | None = None,
) -> str:
    """Write ``df`` as a new version of output ``name`` and publish it; returns its path."""
    spark = df.sparkSession
    version = version or new_version()
    target = os.path.join(out_dir, name, f"v={version}")
    data = df.coalesce(1) if single_file else df
    writer = data.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(target)
    else:
        writer.format(fmt).save(target)
    touch(spark, os.path.join(out_dir, name, "_published", version))
    return target


def published_path(spark: SparkSession, out_dir: str, name: str) -> str | None:
    """Path of the newest published version of ``name``, or None."""
    markers = list_names(spark, os.path.join(out_dir, name, "_published"))
    if not markers:
        return None
    return os.path.join(out_dir, name, f"v={markers[-1]}")


def read_published(
    spark: SparkSession, out_dir: str, name: str, fmt: str = "parquet", schema: str | None = None
) -> DataFrame:
    """Read the newest published version of ``name``."""
    path = published_path(spark, out_dir, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name!r} in {out_dir}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(path)
    return reader.format(fmt).load(path)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and read it
    back: later stages start from stored rows (with file statistics) instead of
    replaying the lineage, including after a lost executor. What was shuffled for them is
    removed at once, not when the driver next collects its garbage."""
    spark = df.sparkSession
    path = shared_work_dir(spark, job)
    with setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
