"""Spelling variants against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from flightdeck.llm.spelling import disjoint_pivots, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts):
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for text in texts)
    counts = Counter(word for text in lowered for word in re.findall("[A-Za-zÀ-ÿ]+", text))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    letters = "abcdeé"
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(5, 11))) for _ in range(120)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa", "abababa", "Straße", "strasse", "École", "école"]
    for word in list(words):
        for _ in range(3):
            at = rng.randrange(len(word))
            words.append(rng.choice([word[:at] + word[at + 1 :], word[:at] + "e" + word[at:], word[:at] + "c" + word[at + 1 :]]))
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(60)]
    texts += [None, "", " 12 ", f"{words[0]},{words[0].upper()}-{words[0]}"] + ["x" * 200_000] * 3 + ["y" + "x" * 199_999]
    # Each count doubles along a chain of forms.
    texts += [" ".join(word for n, word in enumerate(["chained", "chaine", "haine", "haiine"]) for _ in range(60 >> n))] * 2
    documents = spark.createDataFrame([(text, "clash") for text in texts], "text string, word string")
    assert {tuple(row) for row in spelling_variants(documents).collect()} == expected(texts)


def test_no_words_give_an_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "text string"), least_letters=3)


def test_words_meet_without_a_broadcast_of_their_index(spark, tmp_path, capsys):
    spark.createDataFrame([("house", 9), ("horse", 4), ("mouse", 3)], "word string, n bigint").write.parquet(f"{tmp_path}/words")
    near = near_words(spark.read.parquet(f"{tmp_path}/words"))
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(row) for row in near.collect()} == {
        ("house", 9, "horse", 4), ("horse", 4, "house", 9), ("house", 9, "mouse", 3), ("mouse", 3, "house", 9)
    }


def test_pivots_are_the_cheapest_bigrams_that_do_not_overlap():
    places = np.array([[0, 1, 2], [0, 2, 3], [4, 5, 9]])
    costs = np.array([[1, 0, 1], [5, 1, 2], [3, 1, 7]])
    assert disjoint_pivots(places, costs).tolist() == [[True, False, True], [True, True, False], [False, True, True]]
