"""Hashed word n-grams of many texts at once.

A word is a run of characters other than the space and the control characters from tab to
carriage return; A-Z count as a-z. All of it works on the UTF-8 bytes of a whole batch, with
no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 100_000
PRIME = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64."""
    powers, step = np.ones(1, np.uint64), base % 2**64
    while len(powers) < n:
        powers = np.concatenate([powers, powers * np.uint64(step)])
        step = step * step % 2**64
    return powers[:n]


def byte_codes(breaks: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A number for each byte, 0 for those in ``breaks``, which part words; A-Z count as a-z
    with ``fold_case``."""
    folded = np.where(fold_case & (np.arange(256) >= 65) & (np.arange(256) < 91), np.arange(256) + 32, np.arange(256))
    return np.where(breaks, np.uint64(0), mix(folded.astype(np.uint64) + np.uint64(1)))


IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
FOLDED = byte_codes(IS_SPACE)
_UP = _powers(PRIME, SLICE_BYTES)
_DOWN = _powers(pow(PRIME, -1, 2**64), SLICE_BYTES)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base of all hashes, and of its inverse."""
    return (_UP, _DOWN) if n <= SLICE_BYTES else (_powers(PRIME, n), _powers(pow(PRIME, -1, 2**64), n))


def word_hashes(data: np.ndarray, ends: np.ndarray, codes: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the number of words of each text; ``ends`` are the texts' ends
    in the bytes ``data``. ``codes`` has a number for each byte, 0 for those that part words."""
    up, down = powers(len(data) + 1)
    numbers = codes[data]
    inside = numbers != 0
    edges = ends[(ends > 0) & (ends < len(data))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.cumsum(numbers * up[: len(data)])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0)) if len(starts) else np.zeros(0, np.uint64)
    return mix((sums[stops] - before) * down[starts]), np.diff(np.searchsorted(starts, ends), prepend=0)


def text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time: their UTF-8 bytes, and where each ends; a null text is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES - 1, "right")) - 1)
        yield whole[offsets[at] : offsets[upto]], offsets[at + 1 : upto + 1] - offsets[at]
        at = upto


def shingle_hashes(texts: pa.Array, size: int = 3) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time: hashes of their runs of ``size`` words in order, repeats
    included, and how many each text has.

    A text of fewer words has its whole sequence as one; a null text, or one without a word,
    has none.
    """
    for data, ends in text_slices(texts):
        words, counts = word_hashes(data, ends)
        owner = np.repeat(np.arange(len(counts)), counts)
        padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
        full = np.concatenate([owner, np.full(size - 1, -1)])[size - 1 :] == owner
        runs = np.zeros(len(words), np.uint64)
        for i in range(size):
            runs = (runs + padded[i : i + len(words)]) * np.uint64(PRIME)
        keep = full
        if (short := np.flatnonzero((counts > 0) & (counts < size))).size:
            starts = np.cumsum(counts) - counts
            for s in short:  # the last word's run stands for the whole text
                a, n = starts[s], counts[s]
                value = int(n)
                for w in words[a : a + n]:
                    value = (value + int(w)) * PRIME % 2**64
                runs[a], keep[a] = value, True
        yield mix(runs[keep]), np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
