"""BPE encoding and decoding by walking a trie of distinct words.

Greedy merging has a useful property: whether two neighbouring tokens stay apart depends on
these two alone. The last token of a prefix therefore follows from the last tokens of the
shorter prefixes, and every prefix needs working out only once, however many words begin
with it. The distinct words of a batch are visited in sorted order, which is a depth-first
walk of their trie: the states of the prefix shared with the word before are still on the
stack, and only the rest of the word is new.

The tokenizer is read from a ``tokenizers`` JSON file: a BPE model over byte symbols whose
words end in a suffix such as ``</w>``. The file's own normaliser is applied by that library.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

NEVER = 1 << 60
SLICE_CHARS = 1_000_000
KNOWN_WORDS = 250_000
KNOWN_PAIRS = 200_000
#: Contractions, runs of letters, single digits, and runs of anything else but white space.
PLAIN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte: itself if it prints, else one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class WordTrie:
    """Encodes words by propagating last-token states along their shared prefixes."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str):
        self.suffix = suffix
        self.born: dict[int, int] = {}  # the time at which a token is merged; single symbols are there from the start
        self.parts: dict[int, tuple[int, int]] = {}
        self.joins: dict[tuple[int, int], int] = {}
        for time, (left, right) in enumerate(merges):
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.joins.setdefault(pair, time)
            if whole not in self.parts:
                self.parts[whole], self.born[whole] = pair, time
        self.tokens = {}
        for text, token in sorted(vocabulary.items(), key=lambda x: self.born.get(x[1], -1)):
            # A token counts only if its own text is merged into it.
            if token not in self.parts or self._apart(*self.parts[token], before=self.born[token]):
                self.tokens[text] = token
        #: For each ending of a token: the token that it is itself, or -1.
        self.endings = {text[i:]: -1 for text in self.tokens for i in range(len(text))} | self.tokens
        self.apart: dict[tuple[int, int], bool] = {}

    def _apart(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether no merge earlier than ``before`` crosses the border of two tokens.

        Goes back in time: the token merged last is taken apart first, and each pair that
        ever met at the border is looked up. Of equal merges, the leftmost comes first.
        """
        left_gone = right_gone = before
        while True:
            met = self.joins.get((left, right), NEVER)
            if met < left_gone and met <= right_gone and met < before:
                return False
            left_born, right_born = self.born.get(left, -1), self.born.get(right, -1)
            if left_born == right_born == -1:
                return True
            if left_born > right_born:
                left_gone, left = left_born, self.parts[left][1]
            else:
                right_gone, right = right_born, self.parts[right][0]

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """The tokens of each distinct word, given as byte symbols."""
        if len(self.apart) > KNOWN_PAIRS:
            self.apart.clear()
        endings, borders = self.endings, self.apart
        # For each length of the current word's prefix: its last token, and where that starts.
        before, states, starts = "", [-1], [0]
        for word in sorted(words):
            shared, most = 0, min(len(word), len(states)) - 1
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del states[shared + 1 :], starts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                prefix = word[:end] if end < len(word) else word + self.suffix
                for start in range(end - 1, -1, -1):
                    token = endings[prefix[start:]]
                    if token < 0:
                        continue
                    if not start:
                        break
                    pair = (states[start], token)
                    apart = borders.get(pair)
                    if apart is None:
                        apart = borders[pair] = self._apart(*pair)
                    if apart:
                        break
                else:
                    raise ValueError(f"no token ends {prefix!r}")
                states.append(token)
                starts.append(start)
            at, found = len(word), []
            while at:
                found.append(states[at])
                at = starts[at]
            states.pop()  # with the suffix, it is no one's prefix
            starts.pop()
            yield word, found[::-1]
            before = word


def _latin_pieces() -> re.Pattern:
    """Words of lower-case texts up to U+00FF, as the pattern of the definition has them."""
    chars = [chr(c) for c in range(256)]
    letters = re.escape("".join(c for c in chars if c.isalpha()))
    numbers = re.escape("".join(c for c in chars if c.isnumeric()))
    spaces = r" \t\n\v\f\r\x85\xa0"
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{spaces}{letters}{numbers}]+")


def _is_latin(text: str) -> bool:
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


def _normalizer(definition: dict):
    """The library's normaliser, loaded without the vocabulary, which takes much memory."""
    empty = {"type": "BPE", "vocab": {}, "merges": []}
    return Tokenizer.from_str(json.dumps(definition | {"model": empty, "added_tokens": [], "post_processor": None})).normalizer


class Codec:
    """Encodes and decodes whole texts with one tokenizer definition."""

    LATIN_PIECES = _latin_pieces()

    def __init__(self, definition: str):
        read = json.loads(definition)
        model = read["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.trie = WordTrie(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.normalizer = _normalizer(read)
        self.pieces = regex.compile(read["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = byte_symbols()
        self.special = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.special_pattern = re.compile("|".join(f"({re.escape(s)})" for s in self.special) or r"(?!)")
        split = read["pre_tokenizer"]["pretokenizers"][0]
        steps = [n["type"] for n in read["normalizer"]["normalizers"]]
        #: Texts up to U+00FF are in normal form already and only need lower case.
        self.plain = steps == ["NFC", "Replace", "Lowercase"] and split["pattern"]["Regex"] == PLAIN_PATTERN
        names = {i: s for s, i in (model["vocab"] | self.special).items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The text's words and special tokens, in order."""
        if not any(s in text for s in self.special):
            return self._plain_words(text)
        parts = [p for p in self.special_pattern.split(text) if p]
        return [w for p in parts for w in ([p] if p in self.special else self._plain_words(p))]

    def _plain_words(self, text: str) -> list[str]:
        if self.plain and _is_latin(text):
            return self.LATIN_PIECES.findall(text.lower())
        return self.pieces.findall(self.normalizer.normalize_str(text))

    def _learn(self, words: set[str]) -> None:
        """Have the tokens of ``words`` in ``known``, as little-endian 32-bit numbers."""
        if len(self.known) > KNOWN_WORDS:  # keep those in use
            self.known = {w: self.known[w] for w in words & self.known.keys()}
        self.known |= {s: struct.pack("<I", i) for s, i in self.special.items()}
        new = {}
        for w in words - self.known.keys():
            new[w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.symbols)] = w
        for written, tokens in self.trie.encode(new):
            self.known[new[written]] = struct.pack(f"<{len(tokens)}I", *tokens)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The tokens of each text; a null text has none."""
        encoded: list[bytes] = []
        waiting: list[list[str]] = []
        chars = 0
        for i, text in enumerate(texts.to_pylist()):
            text = text or ""
            waiting.append(self.words(text))
            chars += len(text)
            if chars > SLICE_CHARS or i == len(texts) - 1:
                self._learn(set().union(*waiting))
                encoded += [b"".join(map(self.known.__getitem__, words)) for words in waiting]
                waiting, chars = [], 0
        ends = np.cumsum([0, *(len(e) // 4 for e in encoded)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))

    def decode(self, tokens: pa.Array) -> pa.Array:
        """Token texts joined by spaces, as a definition without a decoder has it."""
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(tokens), 0).to_pylist()])
        names = self.names.take(tokens.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names), " ")


@lru_cache(maxsize=2)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def encode(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The tokens (array of int) of every whole text, without added special tokens.

    Null and empty texts have no tokens. A special token's text, where it occurs, is that
    token. ``tokenizer_file`` is read on the driver and sent to the executors.
    """
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        return _codec(definition.value).encode(texts)

    return tokens(text)


def decode(spark: SparkSession, tokens: Column, tokenizer_file: str) -> Column:
    """The text that the tokens stand for; no or null tokens give an empty text."""
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    @F.arrow_udf("string")
    def text(tokens: pa.Array) -> pa.Array:
        return _codec(definition.value).decode(tokens)

    return text(tokens)


def token_bytes(tokens: pa.Array) -> pa.Array:
    """The tokens as little-endian unsigned 32-bit numbers, one after another."""
    values = np.ascontiguousarray(tokens.flatten().to_numpy(zero_copy_only=False), "<u4")
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(tokens), 0).to_pylist()]) * 4
    whole = values.tobytes()
    return pa.array([whole[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())


def round_trip(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """A text's tokens, encoded once: their number ``n``, ``ids`` (the tokens as little-endian
    unsigned 32-bit numbers) and ``text`` (what they decode to)."""
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    @F.arrow_udf("struct<n: long, ids: binary, text: string>")
    def both_ways(texts: pa.Array) -> pa.Array:
        codec = _codec(definition.value)
        tokens = codec.encode(texts)
        n = pc.list_value_length(tokens).cast(pa.int64())
        return pa.StructArray.from_arrays([n, token_bytes(tokens), codec.decode(tokens).cast(pa.string())], ["n", "ids", "text"])

    # Spark repeats a deterministic function for every field that is read.
    return both_ways.asNondeterministic()(text)
