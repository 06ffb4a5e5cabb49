"""Ranked search, against a plain scoring of every pair."""

import math
import random
import re
from collections import Counter

import pytest

from ordersight.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(queries, docs, top):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    counts = [(key, c) for key, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    for item, text in queries:
        found = []
        for key, c in counts:
            m = 10 + 90 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if key is not None and score > 0:
                found.append((-score, key))
        yield from ((item, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:top], 1))


@pytest.mark.parametrize("postings", [1_000_000, 300])
def test_ranks_match_a_plain_scoring(spark, monkeypatch, postings):
    monkeypatch.setattr(lexical, "BLOCK_POSTINGS", postings)
    rng = random.Random(8)
    word = lambda: rng.choice(["the", "The", "of", "été", "ÉTÉ", "x1", "naïve", *[f"w{int(rng.expovariate(0.02))}" for _ in range(9)]])
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "_", "\n"]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 3, 20, 80]))) for i in range(300)]
    docs += [(301, None), (302, " .,"), (303, text(20_000)), (None, "the w1 w2"), *docs[20:40], *((i, docs[7][1]) for i in range(400, 430))]
    queries = [(i, text(12)) for i in range(30)] + [(3, "w1 w2"), (None, "the été"), (31, None), (32, "!"), (33, "unheard")]
    found = lexical.rank_documents(
        spark.createDataFrame(queries, "item_id long, text string"),
        spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, query string, score int").repartition(5),
    )
    assert Counter(map(tuple, found.collect())) == Counter(plain(queries, docs, 10))


def test_empty_tables_give_no_rows(spark):
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    docs = some.withColumnRenamed("item_id", "doc_id")
    assert lexical.rank_documents(some, docs.limit(0)).count() == 0
    assert lexical.rank_documents(some.limit(0), docs).count() == 0
