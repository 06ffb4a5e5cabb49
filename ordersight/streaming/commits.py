"""Exactly-once commits of micro-batch results written from ``foreachBatch``.

A micro-batch can be replayed after a restart. Each batch's rows go to a fresh folder
``parts/batch=<id>/attempt=<uuid>`` and are then committed by creating the marker
``_commits/<id>-<uuid>``. A replayed batch whose marker already exists writes nothing,
and readers only read committed attempts, so every batch counts exactly once and no
folder is ever deleted.

Parts accumulate one per batch, so a long-running stream compacts them: all committed
parts up to some batch are folded into a snapshot, published by the marker
``_snapshots/<id>-<uuid>``; readers then take the newest snapshot plus later parts.
The fold must give the same answer when applied again to its own output together with
later parts, as sums and "latest by batch" do.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.sources.outputs import list_names, touch


def _committed(spark: SparkSession, sink_dir: str) -> dict[int, str]:
    out: dict[int, str] = {}
    for name in list_names(spark, os.path.join(sink_dir, "_commits")):
        batch, attempt = name.split("-", 1)
        out.setdefault(int(batch), attempt)
    return out


def commit_batch(df: DataFrame, batch_id: int, sink_dir: str) -> None:
    """Write ``df`` as the result of micro-batch ``batch_id`` unless it is already committed."""
    spark = df.sparkSession
    prefix = f"{batch_id:020d}-"
    if any(n.startswith(prefix) for n in list_names(spark, os.path.join(sink_dir, "_commits"))):
        return
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(os.path.join(sink_dir, "parts", f"batch={batch_id:020d}", f"attempt={attempt}"))
    touch(spark, os.path.join(sink_dir, "_commits", prefix + attempt))


def _latest_snapshot(spark: SparkSession, sink_dir: str) -> tuple[int, str] | None:
    names = list_names(spark, os.path.join(sink_dir, "_snapshots"))
    if not names:
        return None
    upto, attempt = names[-1].split("-", 1)
    return int(upto), os.path.join(sink_dir, "snapshots", f"upto={upto}", f"attempt={attempt}")


def read_committed(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """The newest snapshot (if any) and all committed batch results after it, with a
    ``batch_id`` column."""
    full = f"{schema}, batch_id bigint"
    snap = _latest_snapshot(spark, sink_dir)
    after = snap[0] if snap else -1
    paths = [
        (b, os.path.join(sink_dir, "parts", f"batch={b:020d}", f"attempt={a}"))
        for b, a in sorted(_committed(spark, sink_dir).items())
        if b > after
    ]
    frames = [spark.read.schema(full).parquet(snap[1])] if snap else []
    frames += [spark.read.schema(schema).parquet(p).withColumn("batch_id", F.lit(b).cast("long")) for b, p in paths]
    if not frames:
        return spark.createDataFrame([], full)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def compact(
    spark: SparkSession, sink_dir: str, schema: str, fold: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Fold everything committed so far into a new snapshot; returns the last batch it
    covers. ``fold`` maps rows with ``batch_id`` to rows of the same schema."""
    committed = _committed(spark, sink_dir)
    if not committed:
        return None
    upto = max(committed)
    snap = _latest_snapshot(spark, sink_dir)
    if snap and snap[0] >= upto:
        return snap[0]
    folded = fold(read_committed(spark, sink_dir, schema).filter(F.col("batch_id") <= upto))
    attempt = uuid.uuid4().hex
    folded.write.mode("errorifexists").parquet(
        os.path.join(sink_dir, "snapshots", f"upto={upto:020d}", f"attempt={attempt}")
    )
    touch(spark, os.path.join(sink_dir, "_snapshots", f"{upto:020d}-{attempt}"))
    return upto
