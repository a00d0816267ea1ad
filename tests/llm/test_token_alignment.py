"""Token links against plain loops over tokens and bytes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import token_alignment
from ledgerline.llm.token_alignment import ByteTokenizer, PieceTokenizer, Sparse, align_tokens


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts() -> list[str | None]:
    """Made-up texts with many scripts, white space, special strings and repetitions."""
    rng = random.Random(8)
    letters = ["a", "e", "th", " ", " ", "  ", "\n", "\t", "é", "ß", "你", "好", "😀", " ", "　", "'s", "12", ".", "<s>", "▁", "é"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    plain = ["The cat sat on the mat.", "internationalization of tokenizers", "<|endoftext|> is text here, and so is </s>", "x" * 5000, " " * 4000 + "end"]
    return [*texts, *plain, *plain[:2], None, "", " ", "<0x41>"]


def plain_alignment(texts):
    """The same figures from loops over all tokens."""
    a_tok = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    a_tok.encode_special_tokens = True
    a_bytes, b_tok = ByteTokenizer(_file("byte_bpe_50k.json")).bytes, PieceTokenizer(_file("piece_bpe_32k.model"))
    found = []
    for text in texts:
        a = a_tok.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_tok.encode(text) if text else []
        spell = lambda ids, of: [of[i] for i in ids]
        if b"".join(spell(a, a_bytes)) != b"".join(spell(b, b_tok.bytes)) or b"".join(spell(a, a_bytes)) != (" " + (text or "")).encode():
            a = b = []
        groups, end_a, end_b, in_a, in_b, rest = [], 0, 0, [], [], list(b)
        for i in a:
            end_a += len(a_bytes[i])
            in_a.append(i)
            while rest and end_b < end_a:
                end_b += len(b_tok.bytes[rest[0]])
                in_b.append(rest.pop(0))
            if end_a == end_b:
                groups.append((in_a, in_b))
                in_a, in_b = [], []
        found.append((a, b, groups, [(x, y) for g in groups for x in g[0] for y in g[1]]))
    count = Counter(pair for *_, links in found for pair in set(links))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    rows = []
    for a, b, groups, links in found:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        sha = hashlib.sha256(written.encode()).hexdigest() if written else ""
        rows.append((len(a), len(b), len(groups), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links), sha))
    return rows


@pytest.mark.parametrize("sent", [1_000_000, 20, 0])
def test_links_equal_plain_loops(spark, monkeypatch, sent):
    monkeypatch.setattr(token_alignment, "SENT_PAIRS", sent)
    texts = odd_texts()
    docs = spark.createDataFrame([(2**60 + n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, pairs string")
    found = sorted(align_tokens(docs.repartition(4)).collect())
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found]
    assert [r.doc_id for r in found] == [2**60 + n for n in range(len(texts))]
    assert got == plain_alignment(texts)
    assert all(max(r.n_a, r.n_b) <= r.n_overlaps <= max(r.n_links, 0) for r in found)


def test_no_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert [(r.doc_id, r.n_links, r.count_sum) for r in align_tokens(docs).collect()] == [(None, 2, 4)] * 2
    assert align_tokens(docs.limit(0)).collect() == []


def test_sparse_product_equals_dense_one():
    rng = np.random.default_rng(2)
    x, y = rng.random((9, 12)) < 0.3, rng.random((12, 7)) < 0.3
    sparse = lambda m: Sparse(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1])
    rows, columns, values = sparse(x).times(sparse(y))
    dense = np.zeros((9, 7), int)
    dense[rows, columns] = values
    assert (dense == x.astype(int) @ y.astype(int)).all()
