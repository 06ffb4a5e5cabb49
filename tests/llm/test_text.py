"""Operators on documents, against brute force over small and odd tables made here."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ordersight.llm import bpe, jaccard, language, mixing, quality, sharding
from ordersight.llm.queries import MIX_WEIGHTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, host string, part int"


def lines(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_documents(spark):
    """Made-up texts: near copies, copies, repeats, empty, null, one-word and long ones, and
    columns whose names clash with the operators' own."""
    rng = random.Random(4)
    texts = [None, "", " \t\n", "one", "One", "two words", "!? 12 34", "a b c d e f g h a b c d e f g h"]
    for _ in range(12):
        base = lines(rng, rng.choice([30, 120, 400])).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            texts.append(" ".join(copy))
    texts += [lines(rng, 20_000, 9_000), texts[9], "same line\n" * 30]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else "big" if i % 3 else "s", "h", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[10], (None, "no key", None, None, None, None)], DOCS)


def measures(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    with_word = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(with_word) - len(set(with_word)), len(repeated)


def test_quality_measures_match_a_plain_count(spark):
    judged = quality.judge_documents(odd_documents(spark)).collect()
    assert len(judged) == odd_documents(spark).count()
    for r in judged:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == measures(r.document.text)
        assert r.base_failed == (found[0] < 20 or 100 * found[4] > 30 * found[0])


def test_lines_that_a_host_repeats_are_removed(spark):
    rng = random.Random(1)
    menu = "home about contact imprint privacy shop"
    rows = [(i, f"{menu}\n{lines(rng, 40)}", "en", "site", "", 0) for i in range(30)]
    rows += [(100 + i, "\n".join([f"{menu}"] * 1 + [f"{lines(rng, 3)}"] + [f"part {menu}"] * 3), "en", "site", "", 0) for i in range(12)]
    judged = {r.document.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(judged[i].kept and menu not in judged[i].clean_text for i in range(30))
    assert not any(judged[100 + i].kept for i in range(12))


def test_near_copies_keep_their_lines_but_not_the_menu(spark):
    """Made-up pages: a third of the site are altered copies of one, a few words in each."""
    rng = random.Random(2)
    menu = "home about contact imprint privacy shop"
    page = [lines(rng, 20).split() for _ in range(12)]
    texts = []
    for i in range(240):
        copy = [list(x) for x in page] if i < 80 else [lines(rng, 20).split() for _ in range(12)]
        for _ in range(1 + i % 5):
            rng.choice(copy)[rng.randrange(20)] = f"x{rng.randrange(9999)}"
        texts.append("\n".join(" ".join(x) for x in copy))
    rows = [(i, f"{menu}\n{t}", "en", "site", "", 0) for i, t in enumerate(texts)]
    judged = quality.judge_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(judged) == 240 and all(r.kept and r.clean_text == texts[r.document.doc_id] for r in judged)


@pytest.mark.parametrize("own_words", [3, 15, 25])
@pytest.mark.parametrize("notice_lines", [1, 12])
def test_pages_with_little_but_a_notice_are_rejected(spark, own_words, notice_lines):
    """Made-up pages: one notice of 300 words and a few words of their own."""
    rng = random.Random(6)
    notice = "\n".join(lines(rng, 300 // notice_lines) for _ in range(notice_lines))
    own = [lines(rng, own_words, 5000) for _ in range(400)]
    rows = [(i, f"{notice}\n{x}", "en", "site", "", 0) for i, x in enumerate(own)]
    rows += [(i, lines(rng, 60), "en", "site", "", 0) for i in range(400, 600)]
    judged = {r.document.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(judged[i].clean_text == x and not judged[i].kept for i, x in enumerate(own))
    assert all(judged[i].kept for i in range(400, 600))


def test_a_licence_goes_from_a_large_host_but_a_short_heading_stays(spark):
    rng = random.Random(3)
    licence = "this text may be shared under the terms of the licence"
    rows = [(i, f"{lines(rng, 30)}\nSee also\n{licence}", "en", "site", "", 0) for i in range(70)]
    rows += [(i, lines(rng, 30), "en", "site", "", 0) for i in range(70, 2000)]
    judged = quality.judge_documents(spark.createDataFrame(rows, DOCS)).where("document.doc_id < 70").collect()
    assert len(judged) == 70 and all(r.kept and licence not in r.clean_text and "See also" in r.clean_text for r in judged)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_match_a_comparison_of_all_pairs(spark, size, percent):
    docs = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and None not in (rows[i][0], rows[j][0]) and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    expected = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    found = jaccard.similar_documents(docs, size=size, percent=percent).collect()
    assert Counter(tuple(r) for r in found) == expected


def test_tokens_match_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(2)
    chars = "aabcdehilnorstu' 0123.,!?-éßñçİΣςА日本\u0085\x1c\t\n😀́²½"
    texts = ["".join(rng.choice(chars) for _ in range(rng.randrange(50))) for _ in range(1500)]
    texts += ["a" * 70, "hahaha!?!?", "x<|endoftext|>y", "<|endoftext", "We'll they'RE", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    tokens = docs.select("id", bpe.encode(spark, F.col("text"), file).alias("tokens"), bpe.round_trip(spark, F.col("text"), file).alias("both"))
    found = tokens.select("id", "tokens", bpe.decode(spark, F.col("tokens"), file).alias("text"), "both")
    library = Tokenizer.from_file(file)
    for r in found.collect():
        expected = library.encode(texts[r.id] or "", add_special_tokens=False).ids
        assert r.tokens == expected and r.text == library.decode(expected, skip_special_tokens=False)
        assert r.both.n == len(expected) and r.both.text == r.text
        assert bytes(r.both.ids) == b"".join(i.to_bytes(4, "little") for i in expected)


def test_language_of_texts_not_trained_on(spark):
    """Two made-up languages; texts of one letter sort, none at all, and null."""
    rng = random.Random(3)
    sounds = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["krz", "ych", "stw", "ow"]}
    text = lambda k, n: " ".join("".join(rng.choices(sounds[k], k=3)) for _ in range(n))
    rows = [(i, text(k, 30), k) for i in range(150) for k in sounds]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    new = [(text(k, 8), k) for _ in range(40) for k in sounds] + [(None, "und"), ("", "und"), ("12 ?!", "und")]
    found = spark.createDataFrame(new, "text string, truth string")
    found = found.select("truth", language.identify(spark, F.col("text"), model).alias("f")).collect()
    assert all(r.f.lang == r.truth and 0 <= r.f.score <= 1 for r in found)
    nothing = language.train_language_model(spark.createDataFrame([], "doc_id int, text string, lang string"))
    assert spark.range(1).select(language.identify(spark, F.lit("words"), nothing).alias("f")).first().f.lang == "und"


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark):
    rows = sharding.assign_shards(odd_documents(spark), 8).collect()  # all regions full
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    sizes = [r["count"] for r in sharding.assign_shards(many, 40).groupBy("shard").count().collect()]
    assert len(sizes) == 40 and 400 < min(sizes) and max(sizes) < 600


def test_mix_follows_the_weights_and_passes_on_shortages(spark):
    rng = random.Random(5)
    rows = [(i, lines(rng, 50), "en" if i % 4 else "de", "a" if i % 2 else "b", "", 0) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    read = mixing.mix_documents(docs, {"note/de": 3.0}, share=0.5)
    tokens = dict(read.groupBy("document.lang").agg(F.sum("take_tokens")).collect())
    assert abs(tokens["de"] - 7_500) <= 2 and abs(tokens["en"] - 2_500) <= 2
    all_read = mixing.mix_documents(docs, {"note/de": 1000.0}, share=1.0, max_epochs=2)
    tokens = dict(all_read.groupBy("document.lang").agg(F.sum("take_tokens")).collect())
    assert tokens["de"] == 10_000 and abs(tokens["en"] - 10_000) <= 2  # two passes are all there is of de
    assert mixing.mix_documents(odd_documents(spark), {}).count() > 0


def test_mixed_documents_stay_whole(spark):
    rng = random.Random(6)
    texts = {i: f"{lines(rng, 20 + i)}\n{lines(rng, 30)}" for i in range(40)}
    docs = spark.createDataFrame([(i, t, "en" if i % 3 else "de", "s", "", 0) for i, t in texts.items()], DOCS)
    ends = mixing.mix_documents(docs, MIX_WEIGHTS).where("take_tokens > 0 and take_tokens < size(split(document.text, '[ \\n]'))")
    assert ends.count() > 0
    assert all(r.text == texts[r.doc_id] for r in corpus_pipeline.source_mix(spark, docs, "").collect())


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    for result in (
        quality.judge_documents(docs),
        jaccard.similar_documents(docs),
        sharding.assign_shards(docs, 3),
        mixing.mix_documents(docs, {}),
    ):
        assert result.count() == 0


