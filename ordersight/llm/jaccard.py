"""Similarity join of documents on word n-grams by vertical partitioning.

All n-grams stand in one global order, common ones last. The order is cut into fragments, and
every document into the segments of its n-grams that fall into each. The overlap of two
documents is counted in every fragment separately and summed per pair.

Which pairs to count:

* Documents with equal sets of n-grams are one document from the start.
* Hashing deals the n-grams of a set into more parts than there are n-grams by which two similar
  sets can differ. At least one part is then the same in both, and a document meets others only
  at equal parts. These hold several n-grams each, so documents that have a passage or a
  few n-grams in common seldom meet, however many they are. Parts of few or common n-grams come
  last and seldom count. Short texts meet at single n-grams, the first few in the global order.
* Those who meet at a part are first compared with one of them. That links nearly all
  copies, however many they are, without listing their pairs. Only documents that still
  belong to different components are then compared with each other.

How common an n-gram is comes from counts in a fixed number of buckets over all documents.
They decide the order and so the speed, never which documents are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.components import components
from ordersight.llm.shingles import mix, shingle_hashes
from ordersight.sources.outputs import materialize

COUNTER_BITS = 22
BLOCKS = 64
#: A bucket's class is how many of these times the mean its count exceeds.
CLASS_LIMITS = (1.25, 1.5, 2, 3, 5, 10, 100)
RANK_BITS = 60
FRAGMENTS = 8
FILTER_BITS = 23
SIZE_BANDS = 15
#: Smaller sets, and all where a lower similarity will do, have too few n-grams for each part.
LEAST_IN_PARTS = 32
LEAST_PERCENT_IN_PARTS = 78
SKETCH_BITS = 1024
WIDE_SKETCH_BITS = 4096


def common_classes(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """For each bucket of n-grams, 0 or, if they are common, a class from 1 to 7.

    Every task counts into one byte a bucket, so the counts that it sends have a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << COUNTER_BITS, np.int32)
        for batch in batches:
            for hashes, _ in shingle_hashes(batch.column(0), size):
                np.add.at(found, (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        if found.any():
            blocks = np.minimum(found, 255).astype(np.uint8).reshape(BLOCKS, -1)
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([b.tobytes() for b in blocks])], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                of_task = np.frombuffer(counts.as_buffer(), np.uint8)
                total[block] = total.get(block, 0) + of_task.astype(np.int64)
        arrays = [pa.array(total, pa.int32()), pa.array([t.astype("<i8").tobytes() for t in total.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays([*arrays, pa.array([int(t.sum()) for t in total.values()], pa.int64())], ["block", "counts", "total"])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.frombuffer(c.as_buffer(), "<i8") for c in batch.column("counts")]
            classes = [np.searchsorted(CLASS_LIMITS, c / max(4.0, mean)).astype(np.uint8).tobytes() for c in counts]
            yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(classes, pa.binary())], ["block", "classes"])

    counted = docs.select(text).mapInArrow(count, "block int, counts binary").repartition("block")
    counted = materialize(counted.mapInArrow(add, "block int, counts binary, total long"), "ngram-counts")
    mean = (counted.agg(F.sum("total")).first()[0] or 0) / (1 << COUNTER_BITS)
    classes = np.zeros((BLOCKS, (1 << COUNTER_BITS) // BLOCKS), np.uint8)
    for block, of_block in counted.mapInArrow(classify, "block int, classes binary").toLocalIterator():
        classes[block] = np.frombuffer(of_block, np.uint8)
    return classes.reshape(-1)


def _ranks(texts: pa.Array, size: int, classes: np.ndarray) -> Iterator[list[np.ndarray]]:
    """The distinct n-grams of each text as ascending places in the global order."""
    for hashes, counts in shingle_hashes(texts, size):
        common = classes[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64)
        ranks = ((common << np.uint64(RANK_BITS)) | (hashes >> np.uint64(64 - RANK_BITS))).astype(np.int64)
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends):
            ranks[start:end].sort()
        first = np.ones(len(ranks), bool)
        first[1:] = ranks[1:] != ranks[:-1]
        first[(ends - counts)[counts > 0]] = True
        distinct = np.append(0, np.cumsum(first))
        yield np.split(ranks[first], distinct[ends[:-1]]) if len(counts) else []


def _marks(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Numbers of which any two sets that are similar enough have one in common.

    The larger set of a pair decides into how many parts both are dealt: as many for all sizes up
    to the next power of two. So a set close below such a power has marks for either number.

    Sets that differ in d n-grams have all but d parts in common, or more. If all sets rank their
    parts by the same rule, the first common one is among the first d + 1 of both.
    """
    n, in_parts = len(ngrams), percent >= LEAST_PERCENT_IN_PARTS
    most = 100 * n // percent  # the size of the largest set that is similar enough

    def apart(both: int) -> int:
        """In how many n-grams similar sets can differ that have so many together."""
        return (100 - percent) * both // (100 + percent)

    marks = [] if in_parts and n >= LEAST_IN_PARTS else [ngrams[: n + 1 - -(-percent * n // 100)]]
    hashes = mix(ngrams.astype(np.uint64))
    rarity = 16.0 ** -(ngrams >> RANK_BITS)  # altered copies meet seldom: what is their own counts most
    for bits in range(max(n, LEAST_IN_PARTS).bit_length(), most.bit_length() + 1) if in_parts else ():
        largest = (1 << bits) - 1
        parts = apart(2 * largest) + 1
        part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        sums = np.arange(parts, dtype=np.uint64) + np.uint64(bits << 32)
        np.add.at(sums, part, hashes)
        found = mix(sums)
        rare = np.bincount(part, rarity, parts)
        marks.append(found[np.lexsort((found, -rare))[: apart(n + min(most, largest)) + 1]].view(np.int64))
    return np.concatenate(marks)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*values, np.zeros(0, np.int64)])))


def _name(ngrams: np.ndarray) -> tuple[int, int, int]:
    """The size of a set and two hashes of it, which tell it from all others."""
    mixed = (ngrams ^ (ngrams >> 29)) * 0x3C79AC492BA7B653
    return len(ngrams), int(mixed.sum()), int(((mixed ^ (mixed >> 32)) * 0x1C69B3F74AC4AE35).sum())


def _names(docs: DataFrame, size: int, classes) -> DataFrame:
    """Per document the size of its set and two hashes of it."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [_name(r) for part in _ranks(batch.column("text"), size, classes.value) for r in part]
            columns = np.array(names, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns)], ["id", "n", "one", "two"])

    return docs.select("id", "text").mapInArrow(name, "id long, n long, one long, two long")


def _signatures(docs: DataFrame, text: str, size: int, percent: int, classes) -> DataFrame:
    """Per document the size of its set, two hashes of it, how common its n-grams are, its marks
    and two sketches.

    Each n-gram of the document turns over one bit of a sketch. Two sketches therefore differ
    in no more bits than the sets do in n-grams.
    """

    def sketch(ngrams: np.ndarray, bits: int) -> np.ndarray:
        return np.packbits(np.bincount(ngrams % bits, minlength=bits).astype(np.uint8) & 1).view("<i8")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, common, marks, narrow, wide = [], [], [], [], []
            for part in _ranks(batch.column("text"), size, classes.value):
                for r in part:
                    names.append(_name(r))
                    common.append(int((r >> RANK_BITS).sum()) * 1000 // max(1, len(r)))
                    marks.append(_marks(r, percent))
                    narrow.append(sketch(r, SKETCH_BITS))
                    wide.append(sketch(r, WIDE_SKETCH_BITS))
            columns = np.array(names, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, columns), pa.array(common, pa.int64()), *map(_lists, (marks, narrow, wide))],
                ["id", "n", "one", "two", "common", "marks", "sketch", "wide"],
            )

    fields = "id long, n long, one long, two long, common long, marks array<long>, sketch array<long>, wide array<long>"
    return docs.select("id", "text").mapInArrow(sign, fields)


def _segments(docs: DataFrame, size: int, classes, wanted: DataFrame) -> DataFrame:
    """The n-grams of each document in ``wanted`` (id) by fragment of the global order.

    A filter of fixed size keeps out most other documents before any work is done on them.
    """
    bounds = np.arange(1, FRAGMENTS) * ((1 << RANK_BITS) // (FRAGMENTS - 1))
    bit = F.pmod(F.xxhash64("id"), F.lit(1 << FILTER_BITS))
    bits = wanted.groupBy(F.bitmap_bucket_number(bit + 1).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1)).alias("bits"))
    present = np.zeros(1 << FILTER_BITS, bool)
    for at, some in bits.collect():
        present[(at - 1) * len(some) * 8 :][: len(some) * 8] = np.unpackbits(np.frombuffer(some, np.uint8), bitorder="little")
    filter_bits = docs.sparkSession.sparkContext.broadcast(np.packbits(present))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.unpackbits(filter_bits.value).view(bool)
        for batch in batches:
            batch = batch.filter(pa.array(present[np.asarray(batch.column("bit"))]))
            ids, at = np.asarray(batch.column("id")), 0
            for part in _ranks(batch.column("text"), size, classes.value):
                pieces = [p for r in part for p in np.split(r, np.searchsorted(r, bounds))]
                owners = np.repeat(ids[at : at + len(part)], FRAGMENTS)
                arrays = [pa.array(owners, pa.int64()), pa.array(np.tile(np.arange(FRAGMENTS), len(part)), pa.int32()), _lists(pieces)]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "fragment", "ngrams"])
                at += len(part)

    segments = docs.where("id is not null").select("id", "text", bit.alias("bit")).mapInArrow(cut, "id long, fragment int, ngrams array<long>")
    segments = materialize(segments.where("size(ngrams) > 0"), "segments")
    filter_bits.destroy()
    return segments


def _links(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b, both) that are similar enough; ``both`` is the sum of their
    sizes. Overlaps are counted in each fragment and summed."""
    left = segments.select(F.col("id").alias("a"), "fragment", F.col("ngrams").alias("of_a"))
    right = segments.select(F.col("id").alias("b"), "fragment", F.col("ngrams").alias("of_b"))
    counted = pairs.join(right, "b").join(left, ["a", "fragment"]).select("a", "b", "both", F.size(F.array_intersect("of_a", "of_b")).alias("common"))
    summed = counted.groupBy("a", "b", "both").agg(F.sum("common").alias("common"))
    return summed.where((100 + percent) * F.col("common") >= percent * F.col("both")).select("a", "b")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """Link documents whose sets of ``size``-word n-grams have a Jaccard similarity of at
    least ``percent`` in 100, and label the components.

    Returns a row per input row: ``key``, ``n_shingles`` (size of its set) and
    ``component_id`` (the smallest key reachable by links, itself included). A null text, or
    one without a word, has an empty set and links with nothing; so does a row without a key.
    Repeated rows are linked. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    classes = spark.sparkContext.broadcast(common_classes(docs, "text", size))
    # Marks take nearly as much room as the texts, so only those of distinct sets are stored.
    named = materialize(_names(docs, size, classes), "names")
    sets = _signatures(docs, "text", size, percent, classes).where("n > 0 and id is not null").groupBy("one", "two", "n")
    sets = materialize(sets.agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("common", "marks", "sketch", "wide")]), "sets")

    def may_link(n_a: Column, n_b: Column, a: Column, b: Column, bits: int) -> Column:
        """Whether neither the sizes nor the sketches of two sets rule out a link."""
        return fits(n_a, n_b, sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(bits // 64)))

    def fits(n_a: Column, n_b: Column, differ: Column) -> Column:
        """Whether sets of these sizes that differ in so many n-grams or more can be linked."""
        return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & ((100 + percent) * differ <= (100 - percent) * (n_a + n_b))

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that are similar enough."""
        pairs = pairs.distinct()
        for sketch, bits in (("sketch", SKETCH_BITS), ("wide", WIDE_SKETCH_BITS)):  # few get as far as the second
            of = lambda x: sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col(sketch).alias(f"sketch_{x}"))
            pairs = pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b")
            pairs = pairs.where(may_link(*map(F.col, ("n_a", "n_b", "sketch_a", "sketch_b")), bits))
        pairs = materialize(pairs.select("a", "b", F.expr("n_a + n_b").alias("both")), "pairs")
        ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
        return materialize(_links(pairs, _segments(docs, size, classes, ids), percent), "links")

    def groups_of(links: DataFrame) -> DataFrame:
        found = components(links).withColumnRenamed("node", "id")
        return materialize(sets.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("group")), "groups")

    # Every set meets one other, the pivot, at each of its marks: the one whose n-grams are the
    # most common, as the original of many altered copies has none that is its own.
    # Most that share no more than that mark are told apart by the sketch folded to one number.
    brief = reduce(Column.bitwiseXOR, [F.col("sketch")[i] for i in range(SKETCH_BITS // 64)])
    # Sets that can be linked lie in the same band of sizes or in neighbouring ones.
    band = F.pmod(F.floor(F.log("n") / (-math.log(percent / 100) * (1 + 1e-9))), F.lit(SIZE_BANDS)).cast("int")
    marks = sets.select(F.explode("marks").alias("mark"), "id")
    # Most marks belong to a single set and go at once. Only the others need to know more of their sets.
    marks = marks.withColumn("sets", F.count("*").over(Window.partitionBy("mark"))).where("sets > 1").select("mark", "id").distinct()
    marks = materialize(marks.join(sets.select("id", "n", "common", brief.alias("brief"), band.alias("band")), "id"), "marks")
    of_set = F.struct((-F.col("common")).alias("rare"), F.xxhash64("id").alias("h"), "id", "n", "brief")
    members = [F.bit_xor(F.xxhash64("id", "n", "brief", F.lit(i))).alias(f"members{i}") for i in (1, 2)]
    # Four bits for each band count the sets in it; that holds for up to 15 sets.
    in_bands = F.try_sum(F.expr("shiftleft(1L, 4 * band)")).alias("in_bands")
    shared = marks.groupBy("mark").agg(F.count("*").alias("sets"), F.min(of_set).alias("pivot"), F.max(of_set).alias("last"), in_bands, *members)
    # Where the very same sets meet at several marks, one of these will do.
    shared = shared.groupBy("members1", "members2", "sets", "pivot", "last", "in_bands").agg(F.min("mark").alias("mark"))
    shared = materialize(shared.select("mark", "sets", "pivot", "last", "in_bands"), "shared")

    def near(n: str, brief: str) -> Column:
        return fits(F.col(n), F.col("pivot.n"), F.bit_count(F.col(brief).bitwiseXOR(F.col("pivot.brief"))))

    # Two that meet alone, mostly by chance, are a pair already. Larger groups need their members,
    # apart from those in small groups that meet no other near their size.
    alone = shared.where((F.col("sets") == 2) & near("last.n", "last.brief")).select(F.col("pivot.id").alias("a"), F.col("last.id").alias("b"))
    others = [F.expr(f"shiftright(in_bands, 4 * ((band + {k}) % {SIZE_BANDS})) & 15") for k in (0, 1, SIZE_BANDS - 1)]
    larger = shared.where("sets > 2").withColumnRenamed("mark", "at")
    met = marks.join(larger, (F.col("mark") == F.col("at")) & ((F.col("sets") > 15) | (sum(others) > 1)))
    met = materialize(met.select("mark", "id", F.col("pivot.id").alias("pivot"), near("n", "brief").alias("near")), "met")
    links = linked(met.where("near and id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).union(alone))
    groups = groups_of(links)

    # The sets at each mark with their groups; strays are not in the pivot's. Stored, as both
    # sides of the comparison read them.
    of_pivot = groups.select(F.col("id").alias("pivot"), F.col("group").alias("pivot_group"))
    stray = (F.col("group") != F.col("pivot_group")).alias("stray")
    placed = materialize(met.join(of_pivot, "pivot").join(groups, "id").select("mark", "id", "group", stray), "placed")

    # What is still apart is compared in full, strays with everyone that they met.
    rows = placed.join(sets.select("id", "n", "sketch"), "id")
    a, b = rows.where("stray").alias("a"), rows.alias("b")
    apart = (F.col("a.group") != F.col("b.group")) & (~F.col("b.stray") | (F.col("a.id") < F.col("b.id")))
    alike = may_link(*map(F.col, ("a.n", "b.n", "a.sketch", "b.sketch")), SKETCH_BITS)
    pairs = a.join(b, (F.col("a.mark") == F.col("b.mark")) & apart & alike)
    more = linked(pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))

    classes.destroy()  # all that reads it is stored

    found = components(links.union(more)).withColumnRenamed("node", "first_id")
    classes_of = sets.select("one", "two", "n", F.col("id").alias("first_id")).join(found, "first_id", "left")
    classes_of = classes_of.select("one", "two", "n", F.coalesce("component", "first_id").alias("component"))
    with_key = named.select("id", "n", *[F.when(F.col("id").isNotNull(), F.col(c)).alias(c) for c in ("one", "two")])
    return with_key.join(classes_of, ["one", "two", "n"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
