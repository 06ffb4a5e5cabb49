"""Mixing sources to target weights by hierarchical budgeting.

A token budget flows down a tree of domains, languages and sources. At each node it is
split among the children by weight. A child that cannot use its share, because even
``max_epochs`` passes over everything below it are too few tokens, leaves the rest to its
siblings; only when the whole family is short does its parent's family get it.

Each source then reads its documents in seeded epochs, every epoch in an order of its own,
and stops when its budget is used up: whole passes first, then a prefix of the next one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ordersight.llm.words import word_count
from ordersight.sources.outputs import materialize

LEVELS = ("domain", "language", "origin")
SLICE_BITS = 12


def text_form(text: Column) -> Column:
    """The domain of a document by its length: notes, articles or long reads."""
    chars = F.length(F.coalesce(text, F.lit("")))
    return F.when(chars < 1_000, "note").when(chars < 10_000, "article").otherwise("long_read")


def _split_budget(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each family's ``budget`` among its nodes by ``weight``, none above ``capacity``.

    Nodes are taken by rising capacity per weight. The level that the money reaches is the
    highest of (what is left) / (weight that is left) along that order.
    """
    family = W.partitionBy(*parents)
    before = family.orderBy(F.col("capacity") / F.col("weight"), *LEVELS[: len(parents)]).rowsBetween(W.unboundedPreceding, -1)
    used = F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    gone = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.col("budget") - used) / (F.sum("weight").over(family) - gone)
    return (
        nodes.withColumn("_level", level)
        .withColumn("budget", F.least(F.col("capacity"), F.max("_level").over(family) * F.col("weight")))
        .drop("_level")
    )


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, float], share: float, max_epochs: int) -> DataFrame:
    """Token budget of each leaf of (domain, language, origin, tokens).

    ``weights`` maps a path such as ``"article"``, ``"article/en"`` or ``"article/en/news"``
    to its weight among its siblings; others weigh 1. The whole budget is ``share`` of all
    tokens. Leaves without tokens, or below a weight of 0, get nothing and are left out.
    """
    given = F.create_map(*[x for k, w in {"": 1.0, **weights}.items() for x in (F.lit(k), F.lit(float(w)))])
    tree = leaves.where(F.col("tokens") > 0)
    for i in range(len(LEVELS)):
        tree = tree.withColumn(f"_w{i}", F.coalesce(given[F.concat_ws("/", *LEVELS[: i + 1])], F.lit(1.0)))
    tree = tree.where((F.col("_w0") > 0) & (F.col("_w1") > 0) & (F.col("_w2") > 0))
    tree = tree.withColumn("_capacity", F.col("tokens").cast("double") * max_epochs)
    above = tree.agg((F.sum("tokens") * F.lit(float(share))).alias("budget")).withColumn("root", F.lit("all"))
    tree = tree.withColumn("root", F.lit("all"))
    path = ["root"]
    for i, level in enumerate(LEVELS):
        nodes = tree.groupBy(*path, level).agg(F.sum("_capacity").alias("capacity"), F.max(f"_w{i}").alias("weight"))
        above = _split_budget(nodes.join(above, path), path).select(*path, level, "budget")
        path = [*path, level]
    return tree.join(above, path).select(*LEVELS, "tokens", F.floor(F.col("budget") + 1e-6).cast("long").alias("budget"))


def mix_documents(
    docs: DataFrame,
    weights: Mapping[str, float],
    share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 17,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    origin: str = "source",
) -> DataFrame:
    """Draw documents so that their tokens (words) follow the target weights.

    Returns a row for each time a document is read: ``document`` (a struct of all input
    columns), ``epoch`` (from 0), ``domain`` and ``take_tokens``, how many of its first tokens
    belong to the mix: all of them, but for the one document in which a source's budget ends.

    A null language or source counts as the empty name. Documents without words are never
    drawn. Rows with equal keys share their place in the order. An empty table gives no rows.

    No source is ever sorted as a whole: its last epoch is cut into slices of the shuffled
    order, and only the slice in which the budget ends is ordered row by row.
    """
    place = [
        text_form(F.col(text)).alias("domain"),
        F.coalesce(F.col(language), F.lit("")).alias("language"),
        F.coalesce(F.col(origin), F.lit("")).alias("origin"),
    ]
    sizes = materialize(docs.select(F.col(key).alias("key"), *place, word_count(F.col(text)).alias("n")), "mix-sizes")
    leaves = sizes.groupBy(*LEVELS).agg(F.sum("n").alias("tokens"))
    budgets = leaf_budgets(leaves, weights, share, max_epochs).withColumn("epochs", F.expr("budget div tokens"))
    budgets = materialize(budgets.withColumn("rest", F.expr("budget % tokens")), "mix-budgets")

    draw = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("key"))
    order = sizes.where("n > 0").join(budgets.where("rest > 0"), list(LEVELS)).withColumn("draw", draw)
    order = order.withColumn("slice", F.shiftright("draw", 64 - SLICE_BITS))
    before = W.partitionBy(*LEVELS).orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    slices = order.groupBy(*LEVELS, "slice", "rest").agg(F.sum("n").alias("in_slice"))
    slices = slices.withColumn("start", F.coalesce(F.sum("in_slice").over(before), F.lit(0)))
    last = slices.where("start < rest and start + in_slice >= rest").select(*LEVELS, "slice", "start")
    upto = W.partitionBy(*LEVELS, "slice").orderBy("draw").rangeBetween(W.unboundedPreceding, 0)
    ends = (
        order.join(last, [*LEVELS, "slice"])
        .withColumn("end", F.col("start") + F.sum("n").over(upto))
        .where("end >= rest")
        .groupBy(*LEVELS)
        .agg(F.min(F.struct("draw", (F.col("n") - F.col("end") + F.col("rest")).alias("take"))).alias("last"))
    )
    plan = materialize(budgets.join(ends, list(LEVELS), "left").select(*LEVELS, "epochs", "last"), "mix-plan")

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col(key).alias("key"), *place)
    rows = rows.join(plan, list(LEVELS)).withColumn("draw", draw).withColumn("n", word_count(F.col("document")[text]))
    partly = F.coalesce(F.col("draw") <= F.col("last.draw"), F.lit(False))
    passes = F.col("epochs") + partly.cast("long")
    rows = rows.where((F.col("n") > 0) & (passes > 0)).withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), passes - 1)))
    ends_here = (F.col("epoch") == F.col("epochs")) & (F.col("draw") == F.col("last.draw"))
    take = F.when(ends_here, F.greatest(F.col("last.take"), F.lit(0))).otherwise(F.col("n"))
    return rows.select("document", F.col("epoch").cast("int"), "domain", take.cast("long").alias("take_tokens"))
