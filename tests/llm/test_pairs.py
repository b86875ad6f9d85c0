"""Operators on pairs against brute force: near-duplicate texts and vectors, components, benchmark questions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from flightdeck.llm.contamination import find_contamination
from flightdeck.llm.graph import connected_components
from flightdeck.llm.near_duplicates import near_duplicates
from flightdeck.llm.vectors import near_duplicate_vectors


def smallest_reachable(ids, links):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if (least[a], least[b]) != (low, low):
                least[a] = least[b] = low
                changed = True
    return least


def test_components_of_a_chain_a_star_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    links = [*chain, *((100, i) for i in range(101, 130)), (200, 200), (300, 299), (300, 299)]
    ids = {i for link in links for i in link}
    found = {r.node: r.component_id for r in connected_components(spark.createDataFrame(links, "node bigint, to bigint")).collect()}
    assert {i: found.get(i, i) for i in ids} == smallest_reachable(ids, links)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(900)}" for _ in range(120)] for _ in range(12)]
    texts = [None, "", " \t\n", "one two", "ONE  two", "one two three four five", "x" * 100_000]
    for words in base:
        for edits in (0, 0, 1, 1, 2, 3, 5):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts, 1))
    sets = {i: shingles(text) for i, text in rows}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, node string")
    got = near_duplicates(documents).collect()
    assert {r.doc_id: r.component_id for r in got} == smallest_reachable(sets, links)
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in got)


def test_every_one_of_many_short_texts_is_signed(spark):
    texts = [f"short text number {i % 4900} of many" for i in range(5000)]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (2, i % 4900) for i in range(5000)}


def test_near_copies_within_a_large_template_are_found(spark, monkeypatch):
    """Unrelated texts share 0.65 of their shingles, so that no token of the template divides them."""
    from flightdeck.llm import near_duplicates as module

    monkeypatch.setattr(module, "NODE_DOCUMENTS", 60)
    rng = random.Random(8)
    template = [f"t{i}" for i in range(300)]
    texts = []
    for pair in range(2000):
        own = [f"o{pair}-{i}" for i in range(80)]
        edited = list(own)
        for place in (0, 20, 40, 60):
            edited[place + rng.randrange(15)] = f"e{pair}-{place}"
        texts += [" ".join(template + own), " ".join(template + edited)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(documents).collect()}
    lost = sum(found[i] != i - i % 2 for i in range(len(texts)))
    assert lost <= 2


@pytest.mark.parametrize("node_documents", [20])
def test_near_copies_of_one_text_in_large_nodes_form_one_group(spark, monkeypatch, node_documents):
    from flightdeck.llm import near_duplicates as module

    monkeypatch.setattr(module, "NODE_DOCUMENTS", node_documents)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(200)]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(2)
    vectors = [v.tolist() for v in random_.normal(size=(150, 16))]
    vectors += [(np.array(v) * 3 + random_.normal(size=16) * 0.3).tolist() for v in vectors[:60]]
    vectors += [vectors[0]] * 5
    unsound = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = list(enumerate([*vectors, *unsound]))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    least = smallest_reachable(range(len(rows)), list(zip(*(side.tolist() for side in np.nonzero(near)))))
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert {r.vec_id: r.component_id for r in got} == least
    assert {r.vec_id: r.n_links for r in got} == {i: int(near[i].sum()) if i < len(vectors) else 0 for i, _ in rows}


def test_long_inverted_lists_are_compared_in_blocks(spark, monkeypatch):
    from flightdeck.llm import vectors as module

    monkeypatch.setattr(module, "BLOCK", 7)
    close = (np.ones(8) + np.random.default_rng(3).normal(size=(50, 8)) * 0.01).tolist()
    got = near_duplicate_vectors(spark.createDataFrame(list(enumerate(close)), "vec_id bigint, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(49, 0)}


@pytest.mark.parametrize("swept", [1 << 22, 4000])
def test_close_vectors_with_other_nearest_pivots_are_linked(spark, monkeypatch, swept):
    """Each vector has one partner just above the threshold; some of them share fewer than two of their nearest pivots."""
    from flightdeck.llm import vectors as module

    monkeypatch.setattr(module, "SWEPT", swept)
    monkeypatch.setattr(module, "TILE", 300)
    random_ = np.random.default_rng(7)
    base, side = random_.normal(size=(2, 3000, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    side -= (side * base).sum(axis=1, keepdims=True) * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    both = np.stack([base, 0.9501 * base + np.sqrt(1 - 0.9501**2) * side], axis=1).reshape(-1, 32)
    assert (np.triu(both @ both.T, 1) >= 0.95).sum() == 3000
    got = near_duplicate_vectors(spark.createDataFrame(list(enumerate(both.tolist())), "vec_id bigint, embedding array<double>")).collect()
    assert all((r.n_links, r.component_id) == (1, r.vec_id - r.vec_id % 2) for r in got)


def test_questions_are_found_with_other_values_but_not_with_mixed_ones(spark):
    question = "If {0} has {1} apples and gives {2} {3} of them to {4} then how many apples does {5} keep?"
    documents = [
        (1, "Some text before. " + question.format("Alice", 12, 5, "kg", "Bob", "Alice") + " And after."),
        (2, question.format("Carol", 77, 9, "lb", "Dave", "Carol")),
        (3, question.format("Carol", 77, 9, "lb", "Dave", "Erin")),  # another person asked about
        (4, None), (5, ""), (6, "nothing of the sort stands in this text at all"), (None, question),
    ]
    benchmark = [(7, question.format("Alice", 12, 5, "kg", "Bob", "Alice")), (8, None), (9, "too short")]
    found = find_contamination(
        spark.createDataFrame(documents, "doc_id bigint, text string"), spark.createDataFrame(benchmark, "item_id bigint, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}


def contaminated(spark, documents, questions):
    found = find_contamination(
        spark.createDataFrame(list(enumerate(documents)), "doc_id bigint, text string"),
        spark.createDataFrame(list(enumerate(questions)), "item_id bigint, text string"),
    ).collect()
    return sorted((r.doc_id, r.item_id) for r in found)


def test_questions_in_capitals_full_of_numbers_or_short_are_found(spark):
    questions = [
        "WHICH OF THE FOLLOWING PLANETS HAS THE LARGEST NUMBER OF KNOWN MOONS TODAY?",
        "Add 3 kg and 4 kg and 5 kg and 6 kg and 7 kg and 8 kg",
        "Who painted the night watch?",
    ]
    documents = [f"Some words come first. {question} And some more words follow here." for question in questions]
    documents += [questions[0].lower(), "Who painted the fence in the night? Watch out for wet paint on it."]
    assert contaminated(spark, documents, questions) == [(0, 0), (1, 1), (2, 2), (3, 0)]


def test_every_place_of_a_question_counts_and_values_may_become_equal(spark):
    question = "If {0} has {1} apples and gives {2} of them to {3} then how many apples does {4} keep?"
    asked = question.format("Alice", 3, 4, "Bob", "Alice")
    mixed = question.format("Carol", 77, 9, "Dave", "Erin")
    documents = [f"{mixed} {asked}", f"{asked} {mixed}", question.format("Carol", 5, 5, "Dave", "Carol"), f"{mixed} {mixed}"]
    assert contaminated(spark, documents, [asked]) == [(0, 0), (1, 0), (2, 0)]


def test_a_question_of_six_numbers_and_two_words_is_found_with_all_numbers_changed(spark):
    question = "Sort 41 7 93 12 1,058 26 ascending"
    documents = [
        "Here is one more. Sort 5 88 3,100 64 9 72 ascending. That was it.",
        "Sort 5 88 31 64 9 72 descending",
        "A table: 5 88 31 64 9 72 11 15 and so on",
    ]
    assert contaminated(spark, documents, [question]) == [(0, 0)]


def test_questions_that_share_windows_with_many_texts_match_brute_force(spark):
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(rng.choices(letters, k=6)) for _ in range(400)]
    common = rng.sample(words, 14)
    questions = [[*common, *rng.sample(words, rng.randrange(1, 30))] for _ in range(30)]
    documents = [[*rng.sample(words, 10), *common, *rng.sample(words, 10)] for _ in range(60)]
    for question in questions:
        for _ in range(3):
            cut = rng.randrange(len(question) - 8)
            documents.append([*rng.sample(words, 5), *question[cut:], *rng.sample(words, 5)])

    def windows(text):
        return [tuple(text[i : i + 8]) for i in range(len(text) - 7)]

    expected = []
    for d, document in enumerate(documents):
        held = set(windows(document))
        expected += [(d, q) for q, question in enumerate(questions) if 2 * sum(w in held for w in windows(question)) >= len(windows(question))]
    assert contaminated(spark, [" ".join(d) for d in documents], [" ".join(q) for q in questions]) == expected
