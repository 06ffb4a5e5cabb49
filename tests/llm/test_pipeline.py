"""The whole pipeline on a small made-up table."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, scratch_dir):
    rng = random.Random(7)
    sounds = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["krz", "ych", "stw", "ow"]}
    text = lambda k: " ".join("".join(rng.choices(sounds[k], k=rng.randrange(2, 6))) for _ in range(60))
    texts = {i: (text(k := ("aa", "bb")[i % 2]), k) for i in range(120)}
    rows = [(i, t, k, "s") for i, (t, k) in texts.items()]
    rows += [(1000 + i, texts[i][0] + " " + rng.choice(sounds["aa"]), texts[i][1], "s") for i in range(20)]  # near copies
    rows += [(2000, "too short", "aa", "s"), (2001, None, None, "s"), (2002, "1 2 3 " * 20, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    ids = {r.doc_id for r in found}
    assert ids <= set(texts) and len(ids) > 100  # the mix may leave out some
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert all(r.tokens == library.encode(texts[r.doc_id][0], add_special_tokens=False).ids for r in found)


def test_a_table_without_languages_is_an_error(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    with pytest.raises(ValueError, match="lang"):
        corpus_pipeline.language_id(spark, docs, "")
    assert corpus_pipeline.language_id(spark, docs.limit(0), "").count() == 0
