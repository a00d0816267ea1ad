"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from ledgerline.llm import jaccard_join


def brute_force(docs, words=5, percent=80):
    """Groups and set sizes from comparing all pairs of (doc_id, text)."""

    def shingles(text):
        split = (text or "").encode().lower().split()
        return {tuple(split[n : n + words]) for n in range(max(1, len(split) - words + 1))} if split else set()

    sets = [(i, shingles(t)) for i, t in docs]
    root = {i: i for i, _ in docs}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, x), (j, y) in combinations(sets, 2):
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            a, b = top(i), top(j)
            root[max(a, b)] = min(a, b)
    return sorted((i, len(s), top(i)) for i, s in sets)


def made_up_docs(seed=5):
    """Random texts, copies with more and more edits, a shared passage, and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(300))
    text = lambda n: [word() for _ in range(n)]
    passage = text(60)
    texts = [text(rng.choice([1, 4, 5, 6, 30, 120])) for _ in range(60)]
    for _ in range(5):
        base = text(rng.choice([20, 80, 150]))
        for edits in range(12):
            copy = list(base)
            for _ in range(rng.randrange(edits // 2 + 1)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(copy)
    texts += [text(rng.randrange(1, 30)) + passage + text(rng.randrange(1, 12)) for _ in range(90)]
    texts += [passage, passage, passage[:-1], text(4000)]
    docs = [" ".join(t) for t in texts] + [None, "", " \t\n", "One two", "one  TWO", "Ünï ünï", "ünï ünï"]
    ids = rng.sample(range(10**6), len(docs))
    return list(zip(ids, docs))


@pytest.mark.parametrize("frequent", [64, 3])
def test_groups_equal_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    docs = made_up_docs()
    found = jaccard_join.jaccard_groups(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    assert sorted(map(tuple, found.collect())) == brute_force(docs)


def test_groups_of_repeated_rows_null_ids_and_no_rows(spark):
    text = "a b c d e f g h"
    rows = [(3, text, 1), (3, text, 2), (9, text.upper(), 3), (None, text, 4), (4, "other words", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = sorted(map(tuple, jaccard_join.jaccard_groups(docs).collect()), key=str)
    assert found == [(3, 4, 3), (3, 4, 3), (4, 1, 4), (9, 4, 3), (None, 4, None)]
    assert jaccard_join.jaccard_groups(docs.limit(0)).collect() == []


def test_texts_that_share_an_id_link_together(spark):
    rows = [(5, "a b c d e f"), (5, "u v w x y z"), (6, "A b c d e f"), (2, "u v w x y z")]
    found = jaccard_join.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(2, 2), (5, 2), (6, 2)}


def test_sets_that_only_share_passages_are_not_compared(spark, monkeypatch):
    rng = random.Random(3)
    passages = [" ".join(f"w{rng.randrange(5000)}" for _ in range(25)) for _ in range(10)]
    docs = [(n, " ".join(chosen)) for n, chosen in enumerate(combinations(passages, 7))]  # two share six of eight at most
    compared, count = [], jaccard_join.similar_pairs

    def counted(pairs, *args):
        compared.append(pairs.count())
        return count(pairs, *args)

    monkeypatch.setattr(jaccard_join, "similar_pairs", counted)
    found = jaccard_join.jaccard_groups(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(docs)
    assert compared[1] < len(docs)
