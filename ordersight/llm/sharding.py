"""Sharding by a hierarchical weighted hash tree.

Shards hang on racks, racks on regions. A document descends level by level: each child
draws a number from the document's key and its own name, scaled by the weight below it, and
the smallest draw wins. A child's draw depends on nothing but itself, so when weights
change, documents move only into or out of the subtrees whose weights changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

Tree = dict[str, dict[str, dict[int, float]]]


def regular_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 4) -> Tree:
    """A tree of equal shards, filled region by region. When all regions are full, one more
    shard opens a region of its own, so it takes rows only into itself."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(f"region{rack // racks_per_region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def _draw(key: Column, name: Column, weight: Column) -> Column:
    """An exponential draw with rate ``weight``: the smallest of several wins in proportion."""
    u = (F.shiftrightunsigned(F.xxhash64(key, name), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(u) / weight


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard (int) that a key belongs to; nodes without weight take nothing."""
    children: dict[str, dict[str, float]] = {"": {}}
    for region, racks in tree.items():
        for rack, leaves in racks.items():
            place = children.setdefault(region, {})
            place[f"{region}/{rack}"] = sum(leaves.values())
            children[f"{region}/{rack}"] = {str(s): w for s, w in leaves.items()}
        children[""][region] = sum(children[region].values())
    below = F.create_map(
        *[
            x
            for node, kids in children.items()
            for x in (
                F.lit(node),
                F.array(*[F.struct(F.lit(k).alias("name"), F.lit(float(w)).alias("weight")) for k, w in kids.items() if w > 0]),
            )
        ]
    )
    node = F.lit("")
    for _ in range(3):
        draws = F.transform(below[node], lambda c: F.struct(_draw(key, c["name"], c["weight"]).alias("draw"), c["name"].alias("name")))
        node = F.array_min(draws)["name"]
    return node.cast("int")


def number_slots(placed: DataFrame, key: str = "doc_id", shard: str = "shard", buckets: int = 256) -> DataFrame:
    """Adds ``slot``: a gapless number from 0 within each shard.

    A shard can hold more rows than one task should sort, so each is cut into ``buckets`` by
    the key's hash; rows are numbered inside their bucket and shifted by the rows of the
    buckets before it. The shifts are at most shards x buckets rows, which bounds their
    broadcast. Rows with a null key share one bucket.
    """
    placed = placed.withColumn("_bucket", F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(buckets)))
    before = W.partitionBy(shard).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    shifts = (
        placed.groupBy(shard, "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    )
    inside = F.row_number().over(W.partitionBy(shard, "_bucket").orderBy(key))
    return (
        placed.withColumn("_inside", inside)
        .join(F.broadcast(shifts), [shard, "_bucket"])
        .withColumn("slot", (F.col("_shift") + F.col("_inside") - 1).cast("long"))
        .drop("_bucket", "_inside", "_shift")
    )


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document into one of ``shards`` equal shards.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 16 for its header; a null text
    has none), ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``, the shard that the
    document would have if there were one more. Texts are read once and never shuffled.
    Repeated rows land in one shard with slots of their own; a null key is a key like any
    other. Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key),
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        shard_of(F.col(key), regular_tree(shards)).alias("shard"),
        shard_of(F.col(key), regular_tree(shards + 1)).alias("grown_shard"),
    )
    return number_slots(placed, key)
