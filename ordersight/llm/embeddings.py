"""Near-duplicate vectors: random hyperplanes, exact cosine, connected components.

In each of several tables, a vector's bucket is the signs of its products with random
hyperplanes. Vectors at a small angle agree on most signs and so share a bucket in at least
one table, where their cosine is worked out exactly. The number of hyperplanes follows the
number of vectors, which keeps buckets at one size, and the number of tables follows from
the chance that a pair right at the threshold is to be found.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.components import components
from ordersight.sources.outputs import materialize

IN_BUCKET = 100
BLOCK = 1_000
ROWS_A_CALL = 5_000


def tables_and_planes(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """How many tables of how many hyperplanes find a pair at the threshold with a chance of
    ``recall``, at about ``IN_BUCKET`` vectors a bucket."""
    planes = max(1, math.ceil(math.log2(max(vectors, 2) / IN_BUCKET)))
    agree = (1 - math.acos(threshold) / math.pi) ** planes
    return math.ceil(math.log(1 - recall) / math.log(1 - agree)), planes


def _buckets(unit: np.ndarray, tables: int, planes: int, seed: int) -> np.ndarray:
    """Each vector's bucket in each table."""
    normals = np.random.default_rng(seed).standard_normal((tables * planes, unit.shape[1]))
    signs = (unit @ normals.T > 0).reshape(len(unit), tables, planes)
    return signs @ (1 << np.arange(planes, dtype=np.int64))


def _unit(vectors: np.ndarray) -> np.ndarray:
    x = np.stack(vectors).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps very large and very small vectors in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches within the block."""
    roots, before = ids.copy(), None
    while before is None or (roots != before).any():
        before = roots
        roots = np.where(linked, roots[None, :], roots[:, None]).min(axis=1)
    return roots


def similar_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.995,
    seed: int = 11,
) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and label their components.

    Returns a row per input row: ``key``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest key reachable by links, itself included) and ``kept``
    (whether that is its own). No link below the threshold is ever made; a pair right at it
    is found with a chance of ``recall``, a closer one with a larger chance.

    A vector that is null or empty, all zero, or holds a null or a non-finite component
    links with nothing, and neither do vectors of different lengths. Equal vectors are
    compared once and counted as often as they occur. Other columns are ignored; an empty
    table gives no rows.
    """
    v = F.col("vector")
    sound = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    #: Two hashes of the whole vector stand for it.
    same = [F.when(F.col("sound"), F.xxhash64(F.lit(i), v)).alias(f"same{i}") for i in (1, 2)]
    rows = rows.select("id", "vector", *same)
    members = rows.select("id", "same1", "same2")
    distinct = rows.where(F.col("same1").isNotNull()).groupBy("same1", "same2")
    distinct = materialize(distinct.agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("vector").alias("vector")), "vectors")
    vectors_found = distinct.count()
    tables, planes = tables_and_planes(vectors_found, threshold, recall)

    def place(batches):
        for batch in batches:
            for _, part in batch.groupby(batch["vector"].map(len)):
                found = _buckets(_unit(part["vector"].to_numpy()), tables, planes, seed)
                yield pd.DataFrame({"id": part["id"], "n": part["n"], "vector": part["vector"], "buckets": list(found)})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links in each of some buckets, or pairs of blocks of a bucket."""
        rows = rows.sort_values("place", kind="stable")
        columns = {c: rows[c].to_numpy() for c in ("id", "n", "half", "table", "low", "high")}
        vectors, buckets = rows["vector"].to_numpy(), np.stack(rows["buckets"])
        ends = np.append(np.flatnonzero(np.diff(rows["place"].to_numpy())) + 1, len(rows))
        found = [np.zeros((3, 0), np.int64)]
        for start, end in zip(np.append(0, ends[:-1]), ends):
            if end - start > 1:
                found.append(compare_bucket(vectors[start:end], buckets[start:end], **{c: x[start:end] for c, x in columns.items()}))
        return pd.DataFrame(dict(zip(("id", "links", "root"), np.concatenate(found, axis=1))))

    def compare_bucket(vectors, buckets, id, n, half, table, low, high) -> np.ndarray:
        unit = _unit(vectors)
        near = unit @ unit.T >= threshold
        np.fill_diagonal(near, False)
        if low[0] != high[0]:
            near &= half[:, None] != half[None, :]  # each half is compared with itself elsewhere
        a, b = np.nonzero(near)
        seen = (buckets[a, : table[0]] == buckets[b, : table[0]]).any(axis=1)  # in an earlier table
        near[a[seen], b[seen]] = False
        linked = near.any(axis=1)
        near, id = near[np.ix_(linked, linked)], id[linked]
        return np.stack([id, near @ n[linked], _roots(near, id)]) if len(id) else np.zeros((3, 0), np.int64)

    placed = distinct.select("id", "n", "vector").mapInPandas(place, "id long, n long, vector array<double>, buckets array<long>")
    placed = placed.select("id", "n", "vector", "buckets", F.size("vector").alias("size"), F.posexplode("buckets").alias("table", "bucket"))
    placed = materialize(placed, "vector-buckets")
    bucket = ["size", "table", "bucket"]
    # A full bucket is cut into blocks, and every two blocks are compared in a task of their own.
    full = placed.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    placed = placed.join(full, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("half", F.pmod(F.xxhash64("id"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.withColumn("low", F.least("half", "other")).withColumn("high", F.greatest("half", "other"))
    # Buckets are small and many, so each call takes some of them.
    placed = placed.withColumn("place", F.xxhash64(*bucket, "low", "high"))
    calls = F.pmod("place", F.lit(1 + vectors_found * tables // ROWS_A_CALL))
    found = placed.groupBy("size", calls.alias("call")).applyInPandas(compare, "id long, links long, root long")
    found = materialize(found, "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select("id", "root"), "id", "root").withColumnRenamed("node", "id")
    classes = distinct.select("same1", "same2", "id", "n").join(links, "id", "left").join(groups, "id", "left")
    classes = classes.select("same1", "same2", "n", "links", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return members.join(classes, ["same1", "same2"], "left").select(
        F.col("id").alias(key),
        F.coalesce(F.col("n") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
