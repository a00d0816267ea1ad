"""Corpus queries over whole tables, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from ledgerline.llm import queries


def rows(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return rows(spark, sf001, "documents")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_packed_pieces_hold_every_token_once(spark, sf001, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {d.doc_id: np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 2], "<u4") for d in docs}
    pieces = queries.packed_documents(spark, sf001).collect()
    places, covered = defaultdict(list), defaultdict(list)
    for p in pieces:
        own = ids[p.doc_id][p.start : p.start + p.length]
        assert len(own) == p.length and zlib.crc32(own.tobytes()) == p.ids_crc32 and p.doc_tokens == len(ids[p.doc_id])
        places[p.sequence_id].append((p.offset, p.length))
        covered[p.doc_id].append((p.start, p.length))
    for spans in [*places.values(), *covered.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at and length > 0
            at += length
        assert at <= 4096 or spans in covered.values()
    assert {d: sum(n for _, n in spans) for d, spans in covered.items()} == {d: len(x) for d, x in ids.items()}
    assert len(places) == -(-sum(map(len, ids.values())) // 4096)


def expected_targets(totals):
    """Share by weight, cut off at three times the source, and share the excess again."""
    order = sorted((s for s in totals if s is not None)) + [None] * (None in totals)
    weight = {s: (1, 2, 3)[n % 3] for n, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(totals.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > 3 * totals[s]}
        target |= {s: 3.0 * totals[s] for s in full} if full else {s: share * weight[s] for s in free}
        left, free = left - sum(3 * totals[s] for s in full), free - full if full else set()
    return target


def test_mixed_sources_meet_their_targets(spark, sf001, docs):
    size = {d.doc_id: len(words(d.text)) for d in docs}
    source = {d.doc_id: d.source for d in docs}
    totals, largest, taken = defaultdict(int), defaultdict(int), defaultdict(int)
    for d, n in size.items():
        totals[source[d]] += n
        largest[source[d]] = max(largest[source[d]], n)
    target = expected_targets(totals)
    found = queries.mixed_sources(spark, sf001).collect()
    assert sorted(r.doc_id for r in found) == sorted(size)
    for r in found:
        assert r["size"] == size[r.doc_id] and r.source_size == totals[source[r.doc_id]]
        assert r.target == pytest.approx(target[source[r.doc_id]])
        assert r.taken in {n * r["size"] for n in range(4)}
        taken[source[r.doc_id]] += r.taken
    for s, n in taken.items():
        assert abs(n - target[s]) <= 1.1 * largest[s] + 5
    assert sorted(found) == sorted(queries.mixed_sources(spark, sf001).collect())


def test_toxicity_of_unseen_documents(spark, sf001):
    truth = {r.doc_id: r.toxic for r in rows(spark, sf001, "labels")}
    found = queries.toxicity_scores(spark, sf001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in found)
    unseen = [(r.predicted, truth[r.doc_id]) for r in found if r.held_out and r.doc_id in truth]
    assert len(unseen) > 50 and np.mean([p == t for p, t in unseen]) >= 0.97


def test_near_duplicate_groups(spark, sf001, docs):
    def simhash(text):
        w = [x.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for x in words(text)]
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {d.doc_id: simhash(d.text) for d in docs}
    group = {d: d for d in prints}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], "uint64")
    for n, i in enumerate(ids):
        for m in np.flatnonzero(np.bitwise_count(values[:n] ^ values[n]) <= 3):
            a, b = sorted((top(i), top(ids[m])))
            group[b] = a
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_documents(spark, sf001).collect()}
    assert found == {i: (f"{prints[i]:016x}", top(i)) for i in ids}


def test_nearest_embeddings(spark, sf001):
    table = {r.vec_id: np.floor(np.array(r.embedding, "float64") * 1024).astype("int64") for r in rows(spark, sf001, "embeddings")}
    expected = []
    for q in (v for v in table if v % 100 == 0):
        best = sorted((-int(x @ table[q]), v) for v, x in table.items() if v != q)[:10]
        expected += [(q, n + 1, v, -s) for n, (s, v) in enumerate(best)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, sf001).collect())) == sorted(expected)


def test_languages_of_unseen_documents(spark, sf001, docs):
    truth = {d.doc_id: d.lang for d in docs}
    found = queries.document_languages(spark, sf001).collect()
    assert len(found) == len(docs) and all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in found if r.held_out]) >= 0.98


def test_document_fingerprints(spark, sf001, docs):
    texts = {d.doc_id: d.text or "" for d in docs}
    order = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, sf001).collect()}
    assert sorted(found) == sorted(texts)
    same = defaultdict(set)
    for i, after in zip(order, order[1:] + order[:1]):
        text, r, half = texts[i], found[i], len(texts[i]) // 2
        edited = text[: len(text) - half] + texts[after][:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        apart = (int(r.fingerprint, 16) ^ int(found[after].fingerprint, 16)).bit_count()
        assert r.near_next == pytest.approx(1 - apart / 64)
        same[text].add(r.fingerprint)
    assert all(len(prints) == 1 for prints in same.values())
    long = [r for r in found.values() if r.n_chars > 500]
    assert np.mean([r.near_edited > r.near_next for r in long]) > 0.85


def test_license_notices(spark, sf001, docs):
    notices = {
        "GPL-3.0": "licensed under the gnu general public license, version 3",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
        "MIT": "released under the mit license",
        "Apache-2.0": "licensed under the apache license, version 2.0",
        "all-rights-reserved": "all rights reserved",
    }
    expected = {(d.doc_id, name) for d in docs for name, notice in notices.items() if notice in (d.text or "").lower()}
    found = {(r.doc_id, r.license) for r in queries.license_notices(spark, sf001).collect()}
    assert expected and found == expected


def edits(a, b):
    """Words inserted, removed or replaced to turn one line into the other."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_repeated_lines(spark, sf001, docs):
    """Lines within the allowed edits have a part in common: half of a short line, six words in a row of a long one."""
    earlier, by_part, expected = {}, defaultdict(set), {}
    for d in sorted(docs, key=lambda d: d.doc_id):
        kept = []
        for line in d.text.split("\n"):
            key = tuple(line.lower().split())
            if not key:
                kept.append(line)
                continue
            if key not in earlier:
                n = len(key)
                parts = {key[i : i + 6] for i in range(n - 5)} if n >= 20 else set()
                if 5 <= n <= 20:
                    parts |= {(h, side, key[:h] if side else key[n - h :]) for h in (n // 2, (n - 1) // 2) for side in (0, 1)}
                near = set().union(*[by_part[p] for p in parts])
                bound = {other: max(1, min(n, len(other)) // 10) for other in near}
                earlier[key] = any(abs(n - len(other)) <= most and edits(key, other) <= most for other, most in bound.items())
                for p in parts:
                    by_part[p].add(key)
                if not earlier[key]:
                    kept.append(line)
        expected[d.doc_id] = "\n".join(kept)
    found = {r.doc_id: r.text for r in queries.documents_without_repeated_lines(spark, sf001).collect()}
    assert found == expected


def test_page_main_text(spark, sf001):
    import html

    found = {r.page_id: r for r in queries.page_main_text(spark, sf001).collect()}
    for page in rows(spark, sf001, "pages"):
        article = re.search(r"<article>(.*?)</article>", page.html or "", re.S)
        parts = re.split(r"</?(?:p|h1)>", article[1].replace("<br>", " ")) if article else []
        lines = [" ".join(html.unescape(re.sub(r"<[^>]+>", "", x)).split()) for x in parts]
        text = "\n".join(x for x in lines if x)
        assert (found[page.page_id].text, found[page.page_id].n_chars) == (text, len(text))
