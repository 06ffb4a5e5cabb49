"""Spelling variants, against a comparison of every two words."""

import random
import re
from collections import Counter

from ordersight.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(texts, min_length, min_count):
    fold = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    counts = Counter(fold(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    forms, number = {}, {}
    for w, n in counts.items():
        others = [(-counts[x], x) for x in counts if near(w, x)]
        number[w] = len(others)
        if others and -min(others)[0] >= 10 * n:
            forms[w] = min(others)[1]
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        yield w, forms.get(w), root, n, number[w], counts.get(forms.get(w))


def made_up_texts(rng):
    """Made-up words with one, two or three letters changed, the more changes the rarer."""
    letters = "aeiounrstlé×ÿÀ"
    texts = [None, "", " 12 ", "Ab" * 300 + " " + "ab" * 300, "ab" * 300 + "a b"]
    for _ in range(60):
        word = "".join(rng.choice(letters) for _ in range(rng.randrange(5, 11)))
        for times in (1600, 150, 14, 2, 2, 1):
            texts.append(" ".join([rng.choice([word, word, word.capitalize() if word.isascii() else word])] * times))
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1 :]])
    return texts


def test_forms_match_a_comparison_of_all_words(spark, monkeypatch):
    texts = made_up_texts(random.Random(5))
    texts += [f"{a}{b}{c}ba {a}{b}{c}ba" for a in "abcd" for b in "abcd" for c in "abcd"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    expected = Counter(plain(texts, 5, 2))
    assert sum(1 for row in expected if row[1] != row[2] and row[1]) > 3  # some forms have forms
    assert Counter(map(tuple, spelling.group_variants(spelling.count_words(docs, min_length=5)).collect())) == expected
    monkeypatch.setattr(spelling, "BRANCH_WORDS", 1)  # more levels that split the words
    assert Counter(map(tuple, spelling.group_variants(spelling.count_words(docs, min_length=5)).collect())) == expected


def test_no_words_give_no_rows(spark):
    assert spelling.group_variants(spelling.count_words(spark.createDataFrame([(None,)], "text string"))).count() == 0
