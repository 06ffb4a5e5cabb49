"""The similarity join does no step twice, misses no pair and compares few that are not alike."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.llm import jaccard


def stored_tables(monkeypatch) -> dict:
    """What the join stores from now on, by name."""
    found, store = {}, jaccard.materialize

    def keep(df, job):
        found[job] = store(df, job)
        return found[job]

    monkeypatch.setattr(jaccard, "materialize", keep)
    return found


def test_sets_are_placed_once(spark, monkeypatch):
    """Both sides of the last comparison read the stored groups."""
    plans, store = [], jaccard.materialize

    def keep(df, job):
        if job == "pairs":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df, job)

    monkeypatch.setattr(jaccard, "materialize", keep)
    docs = spark.createDataFrame([(i, f"made up text number {i // 2} of a few") for i in range(8)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.similar_documents(docs).collect()}
    assert found == {i: i - i % 2 for i in range(8)}
    assert len(plans) == 2 and "pivot" not in plans[1]


@pytest.mark.parametrize("percent", [50, 78, 80, 90, 100])
def test_sets_that_are_just_similar_enough_have_a_mark_in_common(percent):
    rng = np.random.default_rng(4)
    for n in [1, 2, 5, 9, *range(20, 140), 255, 256, 300, 511, 520]:
        for own_share in (0, 0.5, 1):  # of the n-grams that only one has, those of the first set
            pool = np.unique(rng.integers(0, 1 << 62, 4 * n))
            rng.shuffle(pool)
            apart = (100 - percent) * n // 100  # of n in either
            own = int(apart * own_share)
            one, two = np.sort(pool[: n - apart + own]), np.sort(np.append(pool[: n - apart], pool[n : n + apart - own]))
            assert set(jaccard._marks(one, percent)) & set(jaccard._marks(two, percent))


def test_texts_that_share_a_passage_do_not_meet(spark, monkeypatch):
    """Made-up texts of 200 words, of which each has 12 in common with three others."""
    rng = random.Random(8)
    words = lambda n: " ".join(str(rng.randrange(10**9)) for _ in range(n))
    passages = [words(12) for _ in range(50)]
    rows = [(i, f"{words(94)} {passages[i % 50]} {words(94)}") for i in range(200)]
    stored = stored_tables(monkeypatch)
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert all(r.component_id == r.doc_id for r in found.collect())
    assert stored["placed"].count() < 20


def test_sketches_tell_altered_copies_apart(spark, monkeypatch):
    """Made-up copies of a text of 700 words, too much altered to be linked."""
    rng = random.Random(9)
    text = [str(rng.randrange(10**9)) for _ in range(700)]
    rows = [(i, " ".join(str(rng.randrange(10**9)) if rng.random() < 0.06 else w for w in text)) for i in range(12)]
    stored = stored_tables(monkeypatch)
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), size=5, percent=80)
    assert all(r.component_id == r.doc_id for r in found.collect())
    sets = stored["sets"].collect()
    for a in sets:
        for b in sets[: sets.index(a)]:
            differ = sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a.sketch, b.sketch))
            assert 180 * differ > 20 * (a.n + b.n)


def test_marks_are_stored_once(spark, monkeypatch):
    """They take nearly as much room as the texts."""
    docs = spark.createDataFrame([(i, f"made up text number {i // 2} of a few") for i in range(8)], "doc_id long, text string")
    stored = stored_tables(monkeypatch)
    jaccard.similar_documents(docs)
    assert [job for job, table in stored.items() if "marks" in table.columns] == ["sets"]


def test_shuffled_rows_go_once_they_are_stored(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before, until = shuffled(), time.monotonic() + 5
    jaccard.materialize(spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count(), "counts")
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before


def test_texts_with_the_same_id_each_link(spark):
    """Made-up texts of 60 words; two of them have one id, and either has a copy altered at its end."""
    rng = random.Random(10)
    one, two = ([str(rng.randrange(10**9)) for _ in range(60)] for _ in range(2))
    rows = [(5, one), (5, two), (7, [*one, "more"]), (8, [*two, "more"]), (9, one[::-1])]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    found = jaccard.similar_documents(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(5, 5), (5, 5), (7, 5), (8, 5), (9, 9)]
