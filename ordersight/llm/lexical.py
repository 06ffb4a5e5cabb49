"""Ranked lexical search the other way round: documents stream past an index of the queries.

The queries' terms make up an inverted index that is small enough to send to every task. Each
document is reduced once to the counts of the terms that any query has. These counts are run
through the index, which adds up a score per query, and every task keeps a heap of the best
documents for each query. The heaps of all tasks are merged at the end, so what is shuffled
depends on the number of queries, not of documents. More queries than one index may hold are
answered in blocks.

Scores weigh rare terms more, and repeated terms and long documents less.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.shingles import byte_codes, text_slices, word_hashes
from ordersight.sources.outputs import materialize

#: Terms are runs of ASCII letters and digits and of all characters from U+0080 on.
TERM_CODES = byte_codes(np.array([b < 128 and not chr(b).isalnum() for b in range(256)]))
BLOCK_POSTINGS = 1_000_000
SCORES_AT_A_TIME = 2_000_000


@dataclass
class QueryIndex:
    """For each distinct term of some queries, in order of its hash, the queries that hold it."""

    terms: np.ndarray
    first: np.ndarray
    queries: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: list[str | None]) -> QueryIndex:
        found = [word_hashes(data, ends, TERM_CODES) for data, ends in text_slices(pa.array(texts, pa.string()))]
        hashes = np.concatenate([h for h, _ in found])
        owner = np.repeat(np.arange(len(texts)), np.concatenate([n for _, n in found]))
        terms, place = np.unique(hashes, return_inverse=True)
        pairs = np.unique(place * len(texts) + owner)  # a term counts once for each query
        return cls(terms, np.searchsorted(pairs // len(texts), np.arange(len(terms) + 1)), pairs % len(texts), len(texts))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each term, or -1 for those that no query has."""
        found = np.full(len(hashes), -1)
        buckets = np.zeros(1 << 16, bool)
        buckets[(self.terms >> np.uint64(48)).astype(np.int64)] = True
        maybe = np.flatnonzero(buckets[(hashes >> np.uint64(48)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.terms, hashes[maybe]), len(self.terms) - 1)
        found[maybe] = np.where(self.terms[place] == hashes[maybe], place, -1)
        return found


def _blocks(queries: DataFrame, key: str, text: str) -> Iterator[tuple[list, QueryIndex]]:
    """Keys and index of some queries at a time."""
    keys, texts, size = [], [], 0
    for row in queries.select(F.col(key).alias("key"), F.col(text).alias("text")).toLocalIterator():
        keys.append(row.key)
        texts.append(row.text)
        size += len(row.text or "") // 2 + 1  # no text has more terms than that
        if size > BLOCK_POSTINGS:
            yield keys, QueryIndex.of(texts)
            keys, texts, size = [], [], 0
    if keys:
        yield keys, QueryIndex.of(texts)


def _term_counts(docs: DataFrame, index) -> DataFrame:
    """Per document, how many terms it has and how often it has those of the index."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, width = 0, len(index.value.terms)
            for data, ends in text_slices(batch.column("text")):
                hashes, n = word_hashes(data, ends, TERM_CODES)
                places = index.value.places(hashes) if width else np.full(len(hashes), -1)
                known = places >= 0
                cells, times = np.unique(np.repeat(np.arange(len(n)), n)[known] * width + places[known], return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(len(n) + 1) * width).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (cells % max(width, 1), times)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(done, len(n)), pa.array(n.astype(np.int64)), *lists], ["id", "n", "terms", "times"])
                done += len(n)

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<int>")


def _holders(counted: DataFrame, width: int) -> np.ndarray:
    """How many documents hold each term of the index."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(width, np.int64)
        for batch in batches:
            found += np.bincount(batch.column("terms").flatten(), minlength=width)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(found[some])], ["term", "n"])

    found = np.zeros(width, np.int64)
    for term, n in counted.select("terms").mapInArrow(add, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        found[term] = n
    return found


def _best(counted: DataFrame, index, weights: np.ndarray, documents: int, length: int, top: int) -> DataFrame:
    """The ``top`` best documents of each task for every query: (query, id, score)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, queries, size = index.value.first, index.value.queries, index.value.size
        heap = np.zeros((0, 3), np.int64)  # query, score downwards, document
        least = np.ones(size, np.int64)
        rows = max(1, SCORES_AT_A_TIME // size)
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                ids, n = (np.asarray(part.column(c), np.int64) for c in ("id", "n"))
                lists = part.column("terms")
                terms, times = (np.asarray(part.column(c).flatten(), np.int64) for c in ("terms", "times"))
                owner = np.repeat(np.arange(len(part)), np.diff(lists.offsets))
                discount = 10 + 90 * n * documents // length
                gain = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * discount[owner]))
                holders = first[terms + 1] - first[terms]
                inner = np.arange(holders.sum()) - np.repeat(np.cumsum(holders) - holders, holders)
                cells = np.repeat(owner, holders) * size + queries[np.repeat(first[terms], holders) + inner]
                # Sums stay far below 2 ** 53, where doubles are exact.
                scores = np.bincount(cells, np.repeat(gain, holders), len(part) * size).astype(np.int64).reshape(-1, size)
                doc, query = np.nonzero(scores >= least)
                heap = np.concatenate([heap, np.stack([query, -scores[doc, query], ids[doc]], axis=1)])
                heap = heap[np.lexsort(heap.T[::-1])]
                rank = np.arange(len(heap)) - np.searchsorted(heap[:, 0], heap[:, 0])
                heap, rank = heap[rank < top], rank[rank < top]
                full = heap[rank == top - 1]
                least[full[:, 0]] = -full[:, 1]
        yield pa.RecordBatch.from_arrays([pa.array(heap[:, 0]), pa.array(heap[:, 2]), pa.array(-heap[:, 1])], ["query", "id", "score"])

    return counted.where("id is not null and size(terms) > 0").mapInArrow(search, "query long, id long, score long")


def rank_documents(
    queries: DataFrame,
    docs: DataFrame,
    query_key: str = "item_id",
    doc_key: str = "doc_id",
    text: str = "text",
    top: int = 10,
) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query.

    Terms are runs of letters and digits; A-Z count as a-z. With N documents that have a term,
    df of them with the term in question, L terms in all of them and n in this one, a term that
    occurs tf times adds floor(1000 ln((2N + 2) / (2df + 1))) * (10**9 tf div (1000 tf + 8m)),
    where m is 10 + (90 n N div L). Each term counts once for a query, however often it has it.

    Returns ``query_key``, ``rank`` from 1, ``doc_key`` and ``score``; equal scores are ranked by
    document key. A null text has no terms: such a document counts for nothing, and such a query
    gets no rows. A document without a key counts in the statistics but is not ranked. Repeated
    rows are ranked, and repeated queries answered, one by one. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_key).cast("long").alias("id"), F.col(text).alias("text"))
    kind = queries.schema[query_key].dataType.simpleString()
    found = []
    for keys, index in _blocks(queries, query_key, text):
        shared = spark.sparkContext.broadcast(index)
        counted = materialize(_term_counts(rows, shared), "term-counts")
        documents, length = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = _holders(counted, len(index.terms))
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
        best = _best(counted, shared, weights, documents, max(1, length), top)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        best = materialize(best.withColumn("rank", rank).where(F.col("rank") <= top), "best-documents")
        named = spark.createDataFrame(list(enumerate(keys)), f"query long, key {kind}")
        found.append(best.join(named, "query").select(F.col("key").alias(query_key), "rank", F.col("id").alias(doc_key), "score"))
        shared.destroy()
    nothing = f"{query_key} {kind}, rank int, {doc_key} long, score long"
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], nothing)
