"""Removal of long repeats, against a plain count of all windows."""

import random
import re
from collections import Counter

import pytest

from ordersight.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts, size):
    """Words of each text, and those outside windows that occur twice."""
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    for words in split:
        gone = {i + k for i in range(len(words) - size + 1) if seen[tuple(words[i : i + size])] > 1 for k in range(size)}
        yield len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(rng):
    """Passages that several texts share, copies, altered copies, runs and cycles of words, and
    texts without words."""
    line = lambda n, most=3_000: [f"w{rng.randrange(most)}" for _ in range(n)]
    passages = [line(n) for n in (12, 34, 35, 36, 37, 50, 90, 400)]
    texts = [None, "", " \t\n", "one", " ".join(passages[4])]
    for i in range(150):
        words = line(rng.randrange(60))
        for _ in range(rng.randrange(4)):
            words += rng.choice(passages) + line(rng.randrange(1 + i % 40))
        if i % 3 == 0 and words:
            words[rng.randrange(len(words))] = "W1"
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += texts[10:20] + [texts[12]] * 15
    texts += ["same " * n for n in (34, 35, 36, 100)] + ["a b " * 40, "a b c " * 12, "b a " * 17 + "b", "x " * 50 + "y " * 50]
    return [*texts, " ".join(line(20_000, 12)), " ".join(line(3_000, 2)), " ".join(line(3_000, 2))]


@pytest.mark.parametrize("size", [35, 12])
def test_words_of_repeated_windows_go(spark, size):
    texts = made_up_texts(random.Random(size))
    rows = [(None if i == 30 else i // 2, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, one string, start int")
    found = repeats.remove_repeats(docs, size=size).collect()
    assert Counter(map(tuple, found)) == Counter((r[0], *f) for r, f in zip(rows, plain(texts, size)))


def test_no_texts_give_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
