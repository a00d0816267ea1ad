"""Group near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree on some of their blocks, so a
join on blocks finds every close pair; the bit distance is then checked.
Linked documents form groups through any number of steps.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import stored, wrapped

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Blocks of a fingerprint. Close pairs agree on BLOCKS - MAX_BITS of them, here 30 bits or more.
BLOCKS = 6
SEED = 42


def _simhash(text: str | None, words: int) -> int:
    """Majority bits of the XXH64 hashes of a text's shingles; 0 without words."""
    import xxhash

    split = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not split:
        return 0
    joined = b" ".join(split)
    ends = np.cumsum([len(w) + 1 for w in split]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()][: max(1, len(split) - words + 1)]
    ends = ends[min(words, len(split)) - 1 :].tolist()
    digest, votes, n = xxhash.xxh64_intdigest, np.zeros(64, "int64"), len(starts)
    for at in range(0, n, 8192):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at : at + 8192], ends[at : at + 8192])], ">u8")
        votes += np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1).sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprint(text, words: int = SHINGLE_WORDS):
    """SimHash of a text column over word shingles, as a signed 64-bit number.

    Letters A-Z are lower-cased, words end at ASCII white space, repeated
    shingles vote each time. Fewer words than a shingle make up one; a null
    text or one without words has fingerprint 0.
    """

    @F.pandas_udf("long")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([_simhash(t, words) for t in texts], dtype="int64")

    return hashes(text)


def _blocks(bits: int, blocks: int) -> list[int]:
    """One mask for each choice of blocks that a close pair can agree on."""
    edges = [64 * n // blocks for n in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    whole = [sum(chosen) for chosen in combinations(masks, blocks - bits)]
    return [m - (1 << 64) if m >> 63 else m for m in whole]


def close_fingerprints(nodes: DataFrame, bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links that connect all fingerprints within ``bits`` of each other.

    ``nodes`` has distinct ``fingerprint`` values with an ``id``. In each
    block bucket, what is close to the bucket's first fingerprint is linked
    to it alone; only pairs that this leaves open are compared. A bucket of n
    alike fingerprints so gives n links, not n squared. Returns ``a`` > ``b``.
    """
    keys = F.array(*[F.struct(F.lit(n).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("block")) for n, m in enumerate(_blocks(bits, blocks))])
    keyed = nodes.select("id", "fingerprint", F.explode_outer(keys).alias("key")).select("id", "fingerprint", "key.*")
    firsts = keyed.groupBy("choice", "block").agg(F.min(F.struct("id", "fingerprint")).alias("first"), F.count("*").alias("n"))
    shared = stored(keyed.join(firsts.filter("n > 1").drop("n"), ["choice", "block"]))
    differ = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first.fingerprint")))
    shared = shared.withColumn("near", differ <= bits)
    to_first = shared.filter("near and id > first.id").select(F.col("id").alias("a"), F.col("first.id").alias("b"))
    x, y = shared.filter("not near").alias("x"), shared.alias("y")
    open_pair = (
        (F.col("x.choice") == F.col("y.choice"))
        & (F.col("x.block") == F.col("y.block"))
        & (F.col("y.near") | (F.col("x.id") > F.col("y.id")))
        & (F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= bits)
    )
    others = x.join(y, open_pair).select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))
    return to_first.union(others).distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id``, ``component_id``.

    Each round ties every id's neighbours to the smallest of them, first the
    larger neighbours, then the smaller ones, until only stars are left.
    Rounds grow with the logarithm of the longest chain, and no step gathers
    the neighbours of an id.
    """
    edges = stored(links)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.least(F.min("b"), F.col("hub")).alias("low"))
        large = both.join(least, both.a == least.hub).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.distinct())
        low = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        small = large.join(low, large.a == low.hub).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        small = small.filter("a > b")
        following = stored(small.distinct())
        seen = [e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first() for e in (edges, following)]
        edges = following
        if seen[0] == seen[1]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS, keep: list[str] | None = None) -> DataFrame:
    """Give each document its fingerprint and the group of its near duplicates.

    ``docs`` needs ``doc_id`` and ``text``. Returns, for each row, the struct
    ``row`` with its columns (or those in ``keep``) under any name, ``doc_id``,
    ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable
    over links of at most ``bits`` differing bits. Texts without words share
    fingerprint 0 and are linked like any other. Repeated rows fall into one
    group. A row with a null ``doc_id`` has a null group.
    """
    marked = stored(wrapped(docs, keep, doc_id=F.col("doc_id"), fingerprint=fingerprint("text", words)))
    nodes = stored(marked.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = connected(close_fingerprints(nodes, bits))
    placed = nodes.join(groups, "id", "left").select(F.col("fingerprint").alias("of"), F.coalesce("component_id", "id").alias("component_id"))
    found = marked.join(placed, F.col("fingerprint") == F.col("of"), "left")
    return found.select("row", "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
