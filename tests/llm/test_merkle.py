"""The Merkle manifest against a plain tree built in one go."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(values) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][n : n + 8])) for n in range(0, len(levels[-1]), 8)])
    return levels


def _way(levels, at):
    """For each level: the nodes before and after the one on the way up."""
    for level in levels[:-1]:
        run = level[at - at % 8 : at - at % 8 + 8]
        yield run[: at % 8], run[at % 8 + 1 :]
        at //= 8


def plain_manifest(rows, received):
    """What ``merkle.verify`` returns, from lists of rows as they were and as they arrived."""
    trees = {}
    for row, new in zip(rows, received):
        trees.setdefault(row[2], []).append((row[0], _leaf(row), _leaf(new)))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: _levels([leaf for _, leaf, _ in sorted(trees[lang])]) for lang in order}
    upper = _levels([built[lang][-1][0] for lang in order])
    found = []
    for n, lang in enumerate(order):
        for at, (doc_id, leaf, new) in enumerate(sorted(trees[lang])):
            way, node = [*_way(built[lang], at), *_way(upper, n)], new
            for left, right in way:
                node = _hash("".join([*left, node, *right]))
            proof = _hash("".join(h for left, right in way for h in left + right))
            found.append((doc_id, leaf, built[lang][-1][0], upper[-1][0], proof, node, node == upper[-1][0]))
    return sorted(found)


@pytest.mark.parametrize("slice_levels", [1, 4])
def test_proofs_equal_a_plain_tree(spark, slice_levels):
    sizes = {None: 1, "": 9, "de": 65, "en": 700, "é": 64, "z1": 2, "z2": 8, "z3": 1, "z4": 3, "zz": 17}
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            n += 1
            text = None if n % 50 == 0 else "" if n % 51 == 0 else f"Straße {n}" if n % 2 else f"low {n}"
            rows.append((n * 7919 % 100_003, None if n % 9 == 0 else "web", lang, None if n % 11 == 0 else n, text))
    received = [(*r[:4], r[4] and r[4].replace("S", "s") if r[0] % 3 == 0 else r[4]) for r in rows]
    docs = spark.createDataFrame([(*r, new[4]) for r, new in zip(rows, received)], SCHEMA + ", arrived string").repartition(6)
    found = merkle.verify(docs, {"text": "arrived"}, slice_levels=slice_levels)
    assert sorted(map(tuple, found.collect())) == plain_manifest(rows, received)


def test_large_ids_beside_nulls_repeated_rows_and_no_rows(spark):
    rows = [(2**60 + 1, "a", "en", 1, "x"), (None, "a", "en", 1, "x"), (5, "a", "en", 1, "x"), (5, "a", "en", 1, "x")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA + ", leaf string")
    found = merkle.verify(docs).collect()
    assert sorted((r.doc_id for r in found), key=str) == [2**60 + 1, 5, 5, None]
    assert all(r.verified and r.root == r.subroot == r.folded_root for r in found) and len({r.root for r in found}) == 1
    assert merkle.verify(docs.limit(0)).collect() == []


def test_a_single_row_is_its_own_root(spark):
    row = (7, None, None, None, "Ü")
    found = merkle.verify(spark.createDataFrame([row], SCHEMA)).first()
    assert found.root == found.leaf == _leaf(row) and found.proof_sha256 == _hash("")


def test_null_and_empty_values_hash_apart(spark):
    docs = spark.createDataFrame([(None, ""), ("", None)], "a string, b string")
    assert docs.select(merkle.leaf_hash([F.col("a"), F.col("b")])).distinct().count() == 2
