"""Removal of long passages that occur more than once, found by recompression.

A text's words are compressed in rounds. Each round gives every run of one symbol, and then
every pair of neighbours that a coin toss per symbol puts together, a new symbol. Its name is
a hash of what it stands for, so all tasks give equal passages the same names without talking
to each other, and two equal passages have the same symbols but for a few at their borders.

* Every window of words chooses the longest symbol that lies so deep inside it that nothing
  outside the window can have changed it. Equal windows choose equal symbols.
* Symbols are counted over all texts. One that occurs once reveals that none of its windows
  occurs again, which settles nearly all text with a row for every dozen words or so.
* Neighbouring windows with one chosen symbol form a stretch, which has a name of its own.
  Where the whole stretch occurs again, so do all of its windows. Only where one symbol stands
  in different stretches are windows compared one by one.

Copies are counted, never paired, so a passage may occur any number of times.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.shingles import IS_SPACE, PRIME, byte_codes, mix, powers, text_slices, word_hashes
from ordersight.sources.outputs import materialize

ROUNDS = 3
EXACT = byte_codes(IS_SPACE, fold_case=False)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUN, LEFT, WINDOW = (np.uint64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3))


def _spans(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """A hash of each span of words."""
    up, down = powers(len(words) + 1)
    sums = np.append(np.uint64(0), np.cumsum(words * up[: len(words)]))
    return mix((sums[starts + lengths] - sums[starts]) * down[starts] + np.reshape(lengths, -1).astype(np.uint64) * WINDOW)


def _longest(weights: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Place of the leftmost largest weight in each range from ``first`` to before ``last``."""
    size = last - first
    power = np.frexp(size)[1] - 1
    best, places = np.arange(len(weights)), np.zeros(len(size), np.int64)
    for k in range(int(power.max()) + 1):
        if k:
            a, b = best[: -(1 << (k - 1))], best[1 << (k - 1) :]
            best = np.where(weights[b] > weights[a], b, a)
        of = np.flatnonzero(power == k)
        a, b = best[first[of]], best[last[of] - (1 << k)]
        places[of] = np.where(weights[b] > weights[a], b, a)
    return places


def stretches(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """The stretches of windows in some texts, given as word hashes and words per text.

    Returns, per stretch, the first window's start, the number of windows, the chosen symbol
    and the stretch's name. Windows without a symbol of their own, such as those inside a long
    run of one word, are stretches by themselves.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    windows = np.flatnonzero(np.cumsum(counts)[owner] - np.arange(len(words)) >= size)
    names, at = words, np.arange(len(words))
    # The symbols of each window that are sure to be the same wherever it occurs.
    first, last, sure = windows, windows + size, np.ones(len(windows), bool)

    def inside(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        np.logical_and(sure, first < last, out=sure)
        return np.where(sure, first, 0), np.where(sure, last, 1)

    for k in range(ROUNDS if len(windows) else 0):
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
        heads, run = np.flatnonzero(new), np.cumsum(new) - 1
        length = np.diff(heads, append=len(names)).astype(np.uint64)
        names, at, owner = names[heads], at[heads], owner[heads]
        names = np.where(length > 1, mix(names * RUN + length), names)
        first, last = inside(run[first] + 1, run[last - 1])  # a window may cut its outer runs

        right = (mix(names ^ np.uint64(k + 1)) >> np.uint64(63)).astype(bool)
        first, last = inside(first + right[first], last - ~right[last - 1])  # or its outer pairs
        pairs = np.flatnonzero(~right[:-1] & right[1:] & (owner[:-1] == owner[1:]))
        kept = np.ones(len(names), bool)
        kept[pairs + 1] = False
        names = names.copy()
        names[pairs] = mix(names[pairs] * LEFT + names[pairs + 1])
        place = np.append(0, np.cumsum(kept))
        names, at, owner, first, last = names[kept], at[kept], owner[kept], place[first], place[last]
        first, last = inside(first, last)

    alone, windows = windows[~sure], windows[sure]
    starts, number, symbols = alone, np.ones(len(alone), np.int64), _spans(words, alone, size)
    if len(windows):
        length = np.diff(at, append=len(words)).astype(np.uint64)
        weights = (np.minimum(length, np.uint64(63)) << np.uint64(58)) | (mix(names) >> np.uint64(6))
        chosen = _longest(weights, first[sure], last[sure])
        heads = np.flatnonzero(np.diff(chosen, prepend=-1))
        starts = np.concatenate([starts, windows[heads]])
        number = np.concatenate([number, np.diff(heads, append=len(windows))])
        symbols = np.concatenate([symbols, names[chosen[heads]]])
    return starts, number, symbols, _spans(words, starts, number + size - 1)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _texts(docs: DataFrame, text: str, *more: Column) -> DataFrame:
    """Texts with two hashes that stand for them; equal texts are treated alike."""
    return docs.select(*more, F.xxhash64(text).alias("one"), F.hash(text).alias("two"), F.col(text).alias("text"))


def _all_stretches(docs: DataFrame, size: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, ends in text_slices(batch.column("text")):
                words, counts = word_hashes(data, ends, EXACT)
                starts, number, symbols, names = stretches(words, counts, size)
                before = np.cumsum(counts) - counts
                of = np.searchsorted(np.cumsum(counts), starts, "right")
                texts = pa.array(of + done)
                columns = [batch.column("one").take(texts), batch.column("two").take(texts)]
                columns += [pa.array((starts - before[of]).astype(np.int32)), pa.array(number.astype(np.int32)), _long(symbols), _long(names)]
                yield pa.RecordBatch.from_arrays(columns, ["one", "two", "start", "n", "symbol", "stretch"])
                done += len(ends)

    return docs.where("text is not null").mapInArrow(find, "one long, two int, start int, n int, symbol long, stretch long")


def _windows(wanted: DataFrame, size: int) -> DataFrame:
    """Every window of the stretches in ``parts`` of each text: its place, name and symbol."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, parts = 0, batch.column("parts")
            for data, ends in text_slices(batch.column("text")):
                words, counts = word_hashes(data, ends, EXACT)
                some = parts.slice(done, len(ends))
                of = np.repeat(np.arange(len(ends)), np.diff(some.offsets.to_numpy()))
                start, n, symbol, again = (np.asarray(some.flatten().field(i)) for i in range(4))
                inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                places = np.repeat(start, n) + inner
                names = _spans(words, np.repeat((np.cumsum(counts) - counts)[of], n) + places, size)
                texts = pa.array(np.repeat(of + done, n))
                columns = [batch.column("one").take(texts), batch.column("two").take(texts)]
                columns += [pa.array(places.astype(np.int32)), pa.array(np.repeat(symbol, n)), _long(names), pa.array(np.repeat(again, n).astype(bool))]
                yield pa.RecordBatch.from_arrays(columns, ["one", "two", "start", "symbol", "name", "again"])
                done += len(ends)

    return wanted.select("one", "two", "text", "parts").mapInArrow(name, "one long, two int, start int, symbol long, name long, again boolean")


def repeated_windows(docs: DataFrame, text: str = "text", size: int = 50) -> DataFrame:
    """Where windows of ``size`` words start that occur anywhere else too.

    One row per distinct text that has any: ``one`` and ``two``, two hashes of the text, and
    ``parts``, an array of (start, n) with ``n`` windows from the word ``start`` on.
    """
    texts = _texts(docs, text)
    found = materialize(_all_stretches(texts, size), "stretches")
    common = found.groupBy("symbol").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    found = materialize(found.join(common.select("symbol"), "symbol"), "common-stretches")

    # Equal stretches prove each other's windows. One of them stands for all when windows are compared.
    member = F.struct("one", "two", "start", "n")
    kinds = found.groupBy("symbol", "stretch").agg(F.count(F.lit(1)).alias("times"), F.min(member).alias("member"))
    kinds = materialize(kinds, "kinds-of-stretches")
    mixed = kinds.groupBy("symbol").agg(F.count(F.lit(1)).alias("kinds"), F.min("times").alias("least")).where("kinds > 1 and least = 1")
    compare = kinds.join(mixed.select("symbol"), "symbol").select("member.*", "symbol", (F.col("times") > 1).alias("again"))
    compare = compare.groupBy("one", "two").agg(F.collect_list(F.struct("start", "n", "symbol", "again")).alias("parts"))
    once = texts.where("text is not null").groupBy("one", "two").agg(F.first("text").alias("text"))
    windows = materialize(_windows(once.join(compare, ["one", "two"]), size), "windows")
    equal = windows.groupBy("symbol", "name").agg(F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    single = windows.where("not again").join(equal, ["symbol", "name"]).select("one", "two", "start", F.lit(1).alias("n"))

    whole = found.join(kinds.where("times > 1").select("symbol", "stretch"), ["symbol", "stretch"], "left_semi")
    parts = whole.select("one", "two", "start", "n").union(single)
    return parts.groupBy("one", "two").agg(F.collect_set(F.struct("start", "n")).alias("parts"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 50) -> DataFrame:
    """Take out of every text the words of passages that occur anywhere else too.

    A word goes if it lies in a window of ``size`` consecutive words whose sequence also
    starts at another place, in the same text or in any other. All windows are judged on the
    texts as given, so every copy of a passage goes, the first one included.

    Returns a row per input row: ``key``, ``n_words``, ``n_removed`` and ``kept_text``, the
    other words joined by single spaces. A null or blank text has no words and an empty
    ``kept_text``. Repeated rows are copies of each other. The key may be null or repeated.
    Other columns are ignored; an empty table gives no rows.
    """
    removed = repeated_windows(docs, text, size)

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept_text: string>")
    def cut(texts: pa.Array, parts: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        for text, some in zip(texts, parts):
            words = WORD.findall(text.as_py() or "")
            left = words
            if some.is_valid:
                start, n = (np.asarray(some.values.field(i), np.int64) for i in range(2))
                change = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + n + size - 1, minlength=len(words) + 1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept.append(" ".join(left))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept_text"])

    rows = _texts(docs, text, F.col(key).alias("key"))
    found = rows.join(removed, ["one", "two"], "left").select("key", cut("text", "parts").alias("found"))
    return found.select(F.col("key").alias(key), "found.n_words", "found.n_removed", "found.kept_text")
