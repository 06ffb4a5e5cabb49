"""Work on many long texts is cut up, so that its memory does not grow with a batch."""

import tracemalloc

import numpy as np

from ordersight.llm import language


def test_languages_of_long_texts_need_little_memory():
    model = language.LanguageModel(list("abcdefgh"), np.ones((1 << language.FEATURE_BITS, 8), np.float32))
    texts = ["some made-up words " * 500] * 100
    model.probabilities(texts[:1])
    tracemalloc.start()
    try:
        model.probabilities(texts)
        assert tracemalloc.get_traced_memory()[1] < 20_000_000
    finally:
        tracemalloc.stop()
