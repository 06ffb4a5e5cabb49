"""Session settings sized to the input.

At scale the defaults are wrong in both directions: 200 shuffle partitions is far too
few for terabytes, and a fixed large number wastes tasks on small inputs. Reports shuffle a
few narrow columns, so these settings give each partition its target size of that share of
the input, with an upper bound that the driver can keep track of, and let
adaptive execution coalesce small partitions, split skewed ones in joins, and pick
broadcast joins from runtime sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIB = 1024 * 1024
MOST_PARTITIONS = 50_000


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a SQL setting another value for what is stored inside the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the files under ``paths``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            total += int(fs.getContentSummary(p).getLength())
    return total


def scale_settings(total_input_bytes: int, target_partition_bytes: int = 256 * MIB, shuffled_share: float = 0.1) -> dict[str, str]:
    """SQL settings for a job reading ``total_input_bytes`` of Parquet."""
    partitions = min(MOST_PARTITIONS, max(200, math.ceil(shuffled_share * total_input_bytes / target_partition_bytes)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
    }


def apply_scale_settings(spark: SparkSession, *table_paths: str) -> dict[str, str]:
    """Size the session for the tables under ``table_paths``; returns what was set."""
    settings = scale_settings(input_bytes(spark, *table_paths))
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
