"""Align the tokens of two tokenizers on the same text, and count how often token pairs meet.

A text's tokens and bytes form an incidence matrix for each tokenizer: a row
for each token, an entry for each byte that it covers. The product of the first
with the transpose of the second links tokens that overlap. Where a token of
both ends at the same byte, the text is cut into groups; the product of the two
token-group matrices links all tokens that share a group. Matrices are kept as
compressed sparse rows, and many texts are multiplied at once, end to end.

Texts are tokenised once. What each links is stored as numbers of token pairs,
so the corpus-wide counts need only these.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import stored

#: Where a byte-level vocabulary cuts a text before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of texts that are multiplied together.
CHUNK = 1_000_000
#: Most token pairs whose counts are sent to every task; the counts of all others are joined.
SENT_PAIRS = 1_000_000


class Sparse(NamedTuple):
    """A 0/1 matrix by compressed rows: row n has its entries in ``columns[starts[n]:starts[n + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def times(self, other: Sparse) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The product's rows, columns and values, row by row.

        For each entry of a row, the other matrix's row of that number is
        added up; equal columns of one row merge.
        """
        sizes = np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        entry = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes - other.starts[self.columns], sizes)
        found = other.columns[entry]
        row = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        width = int(found.max()) + 1 if len(found) else 1
        key = np.sort(row * width + found, kind="stable")  # mostly sorted already
        first = np.flatnonzero(np.diff(key, prepend=-1))
        return key[first] // width, key[first] % width, np.diff(first, append=len(key))


def _spans(sizes: np.ndarray) -> Sparse:
    """Tokens by the bytes that they cover, from their lengths."""
    ends = np.cumsum(sizes)
    return Sparse(np.concatenate([[0], ends]), np.arange(ends[-1] if len(ends) else 0))


def _owners(sizes: np.ndarray) -> Sparse:
    """Bytes by the token that covers them: the transpose of ``_spans``."""
    return Sparse(np.arange(sizes.sum() + 1), np.repeat(np.arange(len(sizes)), sizes))


class ByteTokenizer:
    """A byte-level BPE vocabulary from a tokenizer file; strings of special tokens are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        # Bytes without a printable sign of their own are written as the letters from U+0100 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        signs = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - plain))}
        special = {token["id"] for token in model["added_tokens"]}
        self.bytes = {i: bytes(signs[c] for c in token) for token, i in model["model"]["vocab"].items() if i not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks={b: i for i, b in self.bytes.items()}, special_tokens={})
        self.path, self.thorough = path, None

    def encode(self, text: str) -> list[int]:
        if len(text) < 1000 or not re.search(r"\s{1000}", text):
            return self.fast.encode_ordinary(text)
        if self.thorough is None:  # the fast one fails on very long white space
            from tokenizers import Tokenizer

            self.thorough = Tokenizer.from_file(self.path)
            self.thorough.encode_special_tokens = True
        return self.thorough.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """A sentence-piece model with a fallback to single bytes."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = {i: bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)}

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


class Aligner:
    """Aligns texts with one pair of tokenizers."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = ByteTokenizer(byte_path), PieceTokenizer(piece_path)
        self.sizes = [np.array([len(t.bytes.get(i, b"")) for i in range(max(t.bytes) + 1)]) for t in (self.a, self.b)]
        self.n_b = len(self.sizes[1])
        # Ids as text: the first of a group's, and those that follow it.
        numbers = [np.arange(len(s)).astype(str).astype(object) for s in self.sizes]
        self.written = [(mark + n, "," + n) for mark, n in zip((";", "|"), numbers)]

    def _ids(self, text: str | None) -> tuple[list[int], list[int]]:
        """Both tokenizers' ids, or none if their tokens don't spell the text with a space before it."""
        if not text:
            return [], []
        whole = " " + text
        a, b = self.a.encode(whole), self.b.encode(text)
        spelled = whole.encode()
        same = b"".join(map(self.a.bytes.__getitem__, a)) == spelled == b"".join(map(self.b.bytes.__getitem__, b))
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        """Per text: counts, the groups' hash, and its distinct pairs with how often each occurs."""
        ids = [self._ids(t) for t in texts]
        text_a, text_b = (np.repeat(np.arange(len(ids)), [len(x[side]) for x in ids]) for side in (0, 1))
        a, b = (np.array([i for x in ids for i in x[side]], "int64") for side in (0, 1))
        size_a, size_b = self.sizes[0][a], self.sizes[1][b]
        per_text = lambda of: np.bincount(of, minlength=len(ids))
        overlap_a, _, _ = _spans(size_a).times(_owners(size_b))

        # A group ends where tokens of both end; texts end so too, and none shares a group with the next.
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        in_group = Sparse(np.arange(len(a) + 1), group_a)
        of_group = Sparse(np.searchsorted(group_b, np.arange(len(cuts) + 1)), np.arange(len(b)))
        link_a, link_b, _ = in_group.times(of_group)

        key = np.sort((text_a[link_a] * len(self.sizes[0]) + a[link_a]) * self.n_b + b[link_b])
        first = np.flatnonzero(np.diff(key, prepend=-1))
        pair, times = key[first] % (len(self.sizes[0]) * self.n_b), np.diff(first, append=len(key))
        pairs_of = per_text(key[first] // (len(self.sizes[0]) * self.n_b))
        group_text = text_a[np.searchsorted(group_a, np.arange(len(cuts)))] if len(cuts) else cuts
        return {
            "n_a": per_text(text_a),
            "n_b": per_text(text_b),
            "n_groups": per_text(group_text),
            "n_links": per_text(text_a[link_a]),
            "n_overlaps": per_text(text_a[overlap_a]),
            "groups_sha256": self._written_groups(len(ids), (a, b), (group_a, group_b), (text_a, text_b)),
            "ends": np.concatenate([[0], np.cumsum(pairs_of)]),
            "pairs": pair,
            "times": times,
        }

    def _written_groups(self, n: int, ids: tuple, groups: tuple, texts: tuple) -> list[str]:
        """Hash of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        parts = [np.where(np.diff(g, prepend=-1) > 0, first[i], later[i]) for i, g, (first, later) in zip(ids, groups, self.written)]
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        written = np.concatenate(parts)[order].tolist()
        ends = np.cumsum(sum(np.bincount(t, minlength=n) for t in texts)).tolist()
        spelled = ["".join(written[start:end])[1:] for start, end in zip([0, *ends], ends)]
        return [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in spelled]


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Neighbouring texts of about ``CHUNK`` characters together; a longer text is on its own."""
    start = size = 0
    for n, text in enumerate(texts):
        if size and size + len(text or "") > CHUNK:
            yield start, n
            start, size = n, 0
        size += len(text or "") + 1
    if size:
        yield start, len(texts)


COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_overlaps")


def linked_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Per document: counts, groups, and its linked token pairs (``pairs``) with how often each occurs (``times``).

    A pair is the first token's id times the size of the second vocabulary,
    plus the second token's id.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (byte_path, piece_path) not in _ALIGNERS:
            _ALIGNERS[byte_path, piece_path] = Aligner(byte_path, piece_path)
        aligner = _ALIGNERS[byte_path, piece_path]
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in _chunks(texts):
                found = aligner.align(texts[start:end])
                ends = pa.array(found["ends"].astype("int32"))
                lists = [pa.ListArray.from_arrays(ends, pa.array(found[c], t)) for c, t in (("pairs", pa.int64()), ("times", pa.int32()))]
                counts = [pa.array(found[c], pa.int64()) for c in COUNTS]
                columns = [batch.column(0).slice(start, end - start), *counts, pa.array(found["groups_sha256"], pa.string()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "groups_sha256", "pairs", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, {columns}, groups_sha256 string, pairs array<long>, times array<int>")


def _most_frequent(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pair counts into the most frequent, at most ``SENT_PAIRS``, and the rest."""
    steps = counts.groupBy(F.floor(8 * F.log2("n")).alias("step")).agg(F.count("*").alias("pairs"), F.min("n").alias("n"))
    cut, total = None, 0
    for row in steps.orderBy(F.desc("step")).collect():  # eight for each doubling of the largest count
        total += row["pairs"]
        if total > SENT_PAIRS:
            break
        cut = row["n"]
    if cut is None:
        return counts.limit(0), counts
    return counts.where(F.col("n") >= cut), counts.where(F.col("n") < cut)


def align_tokens(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Link the tokens of two tokenizers in every text, and rate the links by the whole corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The
    tokenizers are a byte-level BPE file and a sentence-piece model, by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names. A pair of ids counts once for each row that links it.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``
    (pairs of tokens in one group), ``n_overlaps`` (pairs that share a byte),
    ``n_best`` (links whose pair is the most frequent for its first id),
    ``count_sum`` (sum of the links' counts) and ``groups_sha256``. A text
    that is null, empty, or not spelled the same by both tokenizers has zeros
    and an empty hash. Repeated rows are aligned each time; an empty table
    gives no rows.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_path, piece_path = byte_path or os.path.join(folder, "byte_bpe_50k.json"), piece_path or os.path.join(folder, "piece_bpe_32k.model")
    found = linked_tokens(docs, byte_path, piece_path)
    found = stored(found.select(F.monotonically_increasing_id().alias("node"), "*"))
    width = PieceTokenizer(piece_path).model.get_piece_size()
    counts = stored(found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    best = counts.groupBy(F.expr(f"pair div {width}").alias("a")).agg(F.max("n").alias("n"))
    frequent, rest = _most_frequent(counts)

    # At most one row for each id of the first vocabulary, and SENT_PAIRS pairs.
    best_of, sent = best.toPandas(), frequent.toPandas().sort_values("pair")
    highest = np.zeros(int(best_of["a"].max()) + 1 if len(best_of) else 1, "int64")
    highest[best_of["a"].to_numpy("int64")] = best_of["n"].to_numpy("int64")
    shared = docs.sparkSession.sparkContext.broadcast((sent["pair"].to_numpy("int64"), sent["n"].to_numpy("int64"), highest))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, highest = shared.value
        for batch in batches:
            lists = batch.column(1)
            row, pair = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
            times = batch.column(2).flatten().to_numpy()
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            here = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            count = n[at[here]]
            total = lambda weight: pa.array(np.bincount(row[here], weight, batch.num_rows).astype("int64"))
            ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[~here], minlength=batch.num_rows))]).astype("int32"))
            others = [pa.ListArray.from_arrays(ends, pa.array(x[~here])) for x in (pair, times)]
            columns = [batch.column(0), total(times[here] * (count == highest[pair[here] // width])), total(times[here] * count), *others]
            yield pa.RecordBatch.from_arrays(columns, ["node", "n_best", "count_sum", "pairs", "times"])

    rated = stored(found.select("node", "pairs", "times").mapInArrow(rate, "node long, n_best long, count_sum long, pairs array<long>, times array<int>"))
    others = rated.select("node", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("node", "x.*").withColumnRenamed("pairs", "pair")
    top = best.select("a", F.col("n").alias("highest"))
    others = others.join(rest, "pair").join(top, F.expr(f"pair div {width}") == F.col("a"))
    others = others.groupBy("node").agg(F.sum(F.when(F.col("n") == F.col("highest"), F.col("times"))).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more"))
    sums = rated.select("node", "n_best", "count_sum").join(others, "node", "left")
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return found.join(sums, "node").select("doc_id", *COUNTS, plus("n_best", "more_best"), plus("count_sum", "more"), "groups_sha256")
