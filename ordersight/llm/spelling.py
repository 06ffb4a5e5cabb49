"""Spelling variants: words one letter apart, found in a trie of letter counts.

A word is described by how often it has each letter, group after group. Two words that differ
by one inserted, deleted or replaced letter have the same counts but for one letter too many
and one too few at most. The counts of all words form a trie. Two of its branches are searched
together, depth first, with a budget of one surplus and one deficit; words at leaves that are
reached together are then compared letter by letter.

The first levels of the trie count whole groups of letters. They split the words among the
tasks: a word is searched for in its own branch and in the few whose group counts are one
letter away. The more words there are, the more such levels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.sources.outputs import materialize

LETTER = "[A-Za-zÀ-ÿ]"
WORDS_HELD = 300_000
#: The letters by which words are told apart, the most telling first; others share some groups.
LETTERS = "eantiorshldcumpgbfvwykxjqz"
OTHER_GROUPS = 8
BRANCH_WORDS = 20_000
PAIRS_AT_A_TIME = 100_000
SURPLUS, DEFICIT = 1, 2


def fold(word: str) -> str:
    """The word with A-Z as a-z, and no other letter changed."""
    return word.lower() if word.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), word)


def count_words(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Distinct words (``word``) of at least ``min_length`` letters with their number of
    occurrences (``n``) in all texts, if that is ``min_count`` or more.

    Words are runs of Latin letters up to U+00FF; A-Z count as a-z. A null text has none.
    """

    def table(found: Counter) -> pa.RecordBatch:
        words: Counter = Counter()
        for word, n in found.items():
            words[fold(word)] += n
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        long_word = re.compile(f"{LETTER}{{{min_length},}}")
        for batch in batches:
            for value in batch.column(0):
                found.update(long_word.findall(value.as_py() or ""))
                if len(found) > WORDS_HELD:
                    yield table(found)
                    found.clear()
        yield table(found)

    counted = docs.select(text).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letters(words: list[str]) -> np.ndarray:
    """The words' code points, a row each, filled up with zeros."""
    width = max(map(len, words), default=0) + 1
    letters = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    return letters.astype(np.uint8) if letters.max(initial=0) < 256 else letters


def _group_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word has the letters of each group."""
    groups = np.array([LETTERS.find(chr(c)) if chr(c) in LETTERS else len(LETTERS) + c % OTHER_GROUPS for c in range(256)])
    cells = np.arange(len(letters))[:, None] * (len(LETTERS) + OTHER_GROUPS) + groups[np.minimum(letters, 255)]
    size = len(letters) * (len(LETTERS) + OTHER_GROUPS)
    return np.bincount(cells[letters > 0], minlength=size).reshape(len(letters), -1)


class CountTrie:
    """Words arranged by their counts, one group after another."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        new = np.arange(len(counts)) == 0
        nodes = np.zeros(len(counts), np.int64)
        self.children = []
        #: For each level, a key of each child from its parent and count, and where each parent's children start.
        for level in range(counts.shape[1]):
            new = new | (np.diff(counts[:, level], prepend=-1) != 0)
            heads = np.flatnonzero(new)
            keys = nodes[heads] * 2**32 + counts[heads, level]
            self.children.append((keys, np.searchsorted(keys, np.arange(nodes[-1] + 2) * 2**32)))
            nodes = np.cumsum(new) - 1
        #: Where each leaf's words start.
        self.leaves = np.append(np.flatnonzero(new), len(counts))


def _fan_out(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes, the group of each member and its place in it."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _leaves_in_reach(a: CountTrie, b: CountTrie) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves whose counts differ by one surplus and one deficit at most.

    If both tries are the same, each pair comes once: of two leaves, the one with the surplus
    at the first difference is the second.
    """
    root = np.zeros(1, np.int64)
    waiting = [(0, root, root, root)]
    while waiting:
        level, u, v, spent = waiting.pop()
        if len(u) > PAIRS_AT_A_TIME:
            half = len(u) // 2
            waiting += [(level, u[:half], v[:half], spent[:half]), (level, u[half:], v[half:], spent[half:])]
            continue
        if level == len(a.children):
            yield u, v
            continue
        (keys, first), (others, _) = a.children[level], b.children[level]
        pair, inner = _fan_out(first[u + 1] - first[u])
        child = first[u][pair] + inner
        count, parent, spent = keys[child] & 0xFFFFFFFF, v[pair], spent[pair]
        found = []
        for difference, budget in ((0, 0), (1, SURPLUS), (-1, DEFICIT)):
            able = np.flatnonzero((spent & budget == 0) & (count + difference >= 0))
            if a is b and budget == DEFICIT:
                able = able[spent[able] != 0]
            key = parent[able] * 2**32 + count[able] + difference
            place = np.minimum(np.searchsorted(others, key), len(others) - 1)
            hit = others[place] == key
            found.append((child[able[hit]], place[hit], spent[able[hit]] | budget))
        waiting.append((level + 1, *map(np.concatenate, zip(*found))))


def _one_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each two words, as rows of letters of one width, differ by exactly one inserted,
    deleted or replaced letter."""
    size_a, size_b = (a > 0).sum(axis=1), (b > 0).sum(axis=1)
    replaced = (size_a == size_b) & ((a != b).sum(axis=1) == 1)
    longer = (size_a > size_b)[:, None]
    long, short = np.where(longer, a, b), np.where(longer, b, a)
    alike = np.argmax(long != short, axis=1)  # letters before the first difference
    after = np.arange(a.shape[1] - 1) >= alike[:, None]
    rest = ((long[:, 1:] == short[:, :-1]) | ~after).all(axis=1)
    return replaced | ((np.abs(size_a - size_b) == 1) & rest)


def _near_in_branch(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of near words among a branch's own words, and between them and visiting ones."""
    own, visitors = rows[~rows["visits"]], rows[rows["visits"]]
    found = []
    if len(own):
        letters = _letters([*own["word"], *visitors["word"]])
        counts = _group_counts(letters)
        trie = CountTrie(counts[: len(own)])
        searches = [(trie, 0)]
        if len(visitors):
            searches.append((CountTrie(counts[len(own) :]), len(own)))
        for other, offset in searches:
            for u, v in _leaves_in_reach(other, trie):
                size_u, size_v = np.diff(other.leaves)[u], np.diff(trie.leaves)[v]
                leaf, inner = _fan_out(size_u * size_v)
                x, y = other.leaves[u][leaf] + inner // size_v[leaf], trie.leaves[v][leaf] + inner % size_v[leaf]
                if not offset:  # within one leaf, each pair once
                    once = (u != v)[leaf] | (x < y)
                    x, y = x[once], y[once]
                x, y = other.order[x] + offset, trie.order[y]
                for at in range(0, len(x), PAIRS_AT_A_TIME):
                    some = slice(at, at + PAIRS_AT_A_TIME)
                    near = _one_apart(letters[x[some]], letters[y[some]])
                    found.append(np.stack([x[some][near], y[some][near]]))
    x, y = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    words, n = (np.concatenate([own[c], visitors[c]]) for c in ("word", "n"))
    both, back = np.concatenate([x, y]), np.concatenate([y, x])
    return pd.DataFrame({"word": words[both], "near": words[back], "near_n": n[back]})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (``word``, ``n``) that differ by one letter, in both orders:
    (``word``, ``near``, ``near_n``)."""
    levels = 3
    while BRANCH_WORDS * 8**levels < words.count() * 16:
        levels += 1
    # Where a branch has one letter more in a group than the word, the word visits it; the other
    # way round would find the pair again.
    unit = np.eye(levels, dtype=np.int32)
    moves = [np.zeros(levels, np.int32), *unit, *(unit[i] - unit[j] for i, j in combinations(range(levels), 2))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _group_counts(_letters(batch.column("word").to_pylist()))
            groups = np.stack([counts[:, i::levels].sum(axis=1) for i in range(levels)], axis=1).astype(np.int32)
            for move in moves:
                able = np.flatnonzero((groups + move >= 0).all(axis=1))
                branches = np.ascontiguousarray(groups[able] + move).view(f"S{4 * levels}").reshape(-1)
                branch = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * levels), len(able), [None, pa.py_buffer(branches)])
                some = batch.select(["word", "n"]).take(pa.array(able))
                yield pa.RecordBatch.from_arrays([branch.cast(pa.binary()), *some.columns, pa.array(np.full(len(able), bool(move.any())))], ["branch", "word", "n", "visits"])

    placed = words.mapInArrow(place, "branch binary, word string, n long, visits boolean")
    return placed.groupBy("branch").applyInPandas(_near_in_branch, "word string, near string, near_n long")


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Assign rare spellings to the frequent ones that they are variants of.

    Takes distinct words (``word``) with their counts (``n``). Two words are near if they
    differ by exactly one inserted, deleted or replaced letter. A word's ``form`` is the most
    frequent near word, of equally frequent ones the smallest, if it is at least ``ratio``
    times as frequent as the word. Its ``root`` is where forms lead from word to word.

    Returns a row per word: ``word``, ``form`` (or null), ``root`` (the word itself if it has no
    form), ``n``, ``n_near`` (number of near words) and ``form_n`` (the form's count or null).
    """
    words = materialize(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    found = words.join(near, "word", "left").withColumn("is_form", -F.col("best.n") >= ratio * F.col("n"))
    found = materialize(
        found.select(
            "word",
            F.when(F.col("is_form"), F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("is_form"), -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps taken; every step leads to a more frequent word
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(onward, "root", "left")
        roots = materialize(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
