"""Find documents whose sets of word n-grams are nearly the same.

All n-grams stand in one global order: first those that only one set has, then
the others by hash, and the frequent ones behind all, the most frequent last.
That order is cut into fragments. A pair's common n-grams are counted in each
fragment by itself and summed per pair, so no step handles the whole set of a
very long document at once.

The order also finds the pairs. Two sets that agree in four fifths of their
n-grams share one of the first in the order, where the rare ones are, so only
sets with a common early n-gram are compared. Passages that very many
documents share stand at the end and bring no pairs together. Each set also has a short
sketch that tells most sets apart without a look at their n-grams.

Most documents have no partner at all. They are left out first: by a share of
the hash range, it is counted how many of a document's n-grams no other
document has. If these are too many for any partner, its text is not looked at
again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import stored
from ledgerline.operators import connected_components

SHINGLE_WORDS = 5
#: Smallest share of common n-grams, in percent of all n-grams that a pair has.
MIN_PERCENT = 80
#: Part of the hash range in which documents without partners are looked for.
PROBED = 0.3
#: An n-gram in more sets than this counts as frequent.
FREQUENT = 64
#: Fragments of the rare n-grams; the frequent ones make up one more.
RARE_FRAGMENTS = 4
#: 64-bit numbers in the sketch of a set.
SKETCH_LONGS = 8
#: Words whose hashes a worker remembers.
REMEMBERED_WORDS = 1_000_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


_WORDS = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams, as signed 64-bit numbers.

    Letters A-Z are lower-cased and words end at ASCII white space. Fewer
    words than an n-gram make up one; without words there is none.
    """
    split = (text or "").encode().lower().split()
    found = np.array([_WORDS[w] for w in split], "uint64")
    size = min(words, len(found))
    if not size:
        return np.empty(0, "int64")
    joined = np.full(len(found) - size + 1, size, "uint64")
    for n in range(size):
        joined = _mixed(joined) + found[n : len(found) - size + 1 + n]
    return np.unique(_mixed(joined).view("int64"))


def shingled(docs: DataFrame, words: int = SHINGLE_WORDS, part: float = 1.0) -> DataFrame:
    """``doc_id``, ``n_shingles`` and, in ``shingles``, those hashes in the first ``part`` of their range."""
    last = int(-(2**63) + part * 2**64) if part < 1 else 2**63 - 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                ids, texts = (c.slice(at, 1000) for c in batch.columns)
                sets = [shingle_hashes(t.as_py(), words) for t in texts]
                kept = [s[: np.searchsorted(s, last, side="right")] for s in sets]
                ends = np.cumsum([0, *map(len, kept)]).astype("int32")
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept)))
                yield pa.RecordBatch.from_arrays([ids, pa.array([len(s) for s in sets], pa.int64()), lists], names)

    names = ["doc_id", "n_shingles", "shingles"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, n_shingles long, shingles array<long>")


def sketch(shingles: str) -> Column:
    """Bits of a set of hashes; each hash flips one, so two sets differ in no more bits than hashes."""
    size = 64 * SKETCH_LONGS

    @F.pandas_udf("array<long>")
    def bits(sets: pd.Series) -> pd.Series:
        odd = (np.bincount(s & (size - 1), minlength=size) & 1 for s in sets)
        return pd.Series([np.packbits(o.astype("uint8")).view("int64") for o in odd], dtype="object")

    return bits(shingles)


def _least_common(n: Column, percent: int) -> Column:
    """How many of its ``n`` n-grams a set shares with any partner, at least."""
    return F.ceil(n * percent / 100).cast("int")


def _with_possible_partner(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Documents that are not yet known to have too many n-grams of their own."""
    probed = shingled(docs, words, PROBED).select("doc_id", "n_shingles", F.explode("shingles").alias("shingle"))
    alone = probed.groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("of"))
    own = alone.where("n = 1").groupBy("doc_id", "of").agg(F.count("*").alias("own"))
    without = own.where(F.col("own") > F.col("of") - _least_common(F.col("of"), percent))
    several = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1")  # their texts may differ
    # Stored first, so that texts are only shuffled where the ids are too many to be sent to every task.
    return docs.join(stored(without.join(several, "doc_id", "left_anti").select("doc_id")), "doc_id", "left_anti")


def _ordered(sets: DataFrame, percent: int) -> DataFrame:
    """Distinct sets that can have a partner, with their n-grams split into ``rare`` and ``frequent``.

    ``own`` is the number of n-grams that no other set has. They come first in
    the global order and match nothing, so they are not kept. Sets with few of
    them get a low ``node``.
    """
    shingles = sets.select("node", F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("first"))
    counts = stored(counts.where((F.col("n") == 1) | (F.col("n") > FREQUENT)))
    own = counts.where("n = 1").select(F.col("first").alias("node"), "n", "shingle")
    late = shingles.join(counts.where("n > 1").drop("first"), "shingle").select("node", "n", "shingle")
    marked = own.union(late).groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("marked"))
    marks = F.coalesce("marked", F.array().cast("array<struct<n:bigint,shingle:bigint>>"))
    split = sets.join(stored(marked), "node", "left").withColumn("marks", marks)
    split = split.withColumn("own", F.size(F.filter("marks", lambda m: m["n"] == 1)))
    split = split.where(F.col("own") <= F.col("n_shingles") - _least_common(F.col("n_shingles"), percent))
    return stored(
        split.select(
            # At most a fifth or so of a set is its own: five bits above the number that it had.
            (F.expr("own * 31 div n_shingles") * F.lit(2**57) + F.col("node")).alias("node"),
            "id",
            "n_shingles",
            "own",
            "bits",
            F.array_except("shingles", F.col("marks.shingle")).alias("rare"),
            F.filter("marks", lambda m: m["n"] > 1)["shingle"].alias("frequent"),
        )
    )


def _fragments(ordered: DataFrame) -> DataFrame:
    """One row per set and fragment that it has n-grams in."""
    width = 2**64 // RARE_FRAGMENTS
    edges = [-(2**63) + n * width for n in range(RARE_FRAGMENTS)] + [2**63 - 1]
    inside = lambda a, b, last: lambda s: (s >= F.lit(a)) & ((s <= F.lit(b)) if last else (s < F.lit(b)))
    parts = [F.filter("rare", inside(a, b, b == edges[-1])) for a, b in zip(edges, edges[1:])]
    cut = ordered.select("node", "n_shingles", F.posexplode(F.array(*parts, F.col("frequent"))).alias("fragment", "part"))
    return cut.where(F.size("part") > 0)


def _enough(common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (n_a + n_b - common)


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """Whether the sketches of two sets leave room for enough common n-grams."""
    differ = sum((F.bit_count(F.get(f"{x}.bits", F.lit(n)).bitwiseXOR(F.get(f"{y}.bits", F.lit(n)))) for n in range(SKETCH_LONGS)), F.lit(0))
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles"))


def similar_pairs(pairs: DataFrame, fragments: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that have ``percent`` of their n-grams in common.

    Common n-grams are counted in each fragment and then summed.
    """
    first = fragments.select(F.col("node").alias("a"), "fragment", F.col("n_shingles").alias("n_a"), F.col("part").alias("part_a"))
    second = fragments.select(F.col("node").alias("b"), "fragment", F.col("n_shingles").alias("n_b"), F.col("part").alias("part_b"))
    second = stored(second.join(stored(pairs.select("b").distinct()), "b", "left_semi"))
    overlaps = pairs.join(first, "a").join(second, ["b", "fragment"])
    overlaps = overlaps.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("part_a", "part_b")).alias("common"))
    sums = overlaps.groupBy("a", "b").agg(F.sum("common").alias("common"), F.min("n_a").alias("n_a"), F.min("n_b").alias("n_b"))
    return sums.where(_enough(F.col("common"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def _close_sets(ordered: DataFrame, percent: int) -> DataFrame:
    """Links between distinct sets that connect all similar ones.

    Each set is first compared with the one that has the fewest n-grams of its
    own among those that share an early n-gram: in a group of near copies,
    that is the one closest to the original, and mostly ties them all
    together. Afterwards only sets that share an early n-gram and are not
    connected yet are compared, if their sketches and the numbers of own and
    of shared early n-grams leave room for enough common ones.
    """
    n, own = F.col("n_shingles"), F.col("own")
    early = F.slice(F.concat("rare", "frequent"), F.lit(1), (n - _least_common(n, percent) + 1 - own).cast("int"))
    keys = stored(ordered.select("node", n, own, F.explode(early).alias("shingle")))
    fragments = _fragments(ordered)
    first = stored(keys.groupBy("shingle").agg(F.min("node").alias("b"), F.count("*").alias("sets")).where("sets > 1").drop("sets"))
    nearest = keys.join(first, "shingle").where("node > b").groupBy(F.col("node").alias("a")).agg(F.min("b").alias("b"))
    links = stored(similar_pairs(stored(nearest), fragments, percent))

    groups = connected_components(links).withColumnRenamed("id", "node")
    placed = keys.join(groups, "node", "left").select("shingle", "node", n, own, F.coalesce("component_id", "node").alias("group"))
    placed = stored(placed.join(first, "shingle", "left_semi"))
    mixed = placed.groupBy("shingle").agg(F.min("group").alias("main"), F.max("group").alias("last")).where("main < last")
    others = stored(placed.join(mixed.select("shingle", "main"), "shingle").join(ordered.select("node", "bits"), "node"))
    x, y = others.where("group > main").alias("x"), others.alias("y")
    n_x, n_y = F.col("x.n_shingles"), F.col("y.n_shingles")
    most = F.least(n_x - F.col("x.own"), n_y - F.col("y.own"))
    apart = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") > F.col("y.group")) & _enough(most, n_x, n_y, percent)
    apart = apart & _may_be_similar("x", "y", percent)
    pairs = x.join(y, apart).groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    pairs = pairs.agg(F.count("*").alias("shared"), F.min(n_x).alias("n_x"), F.min(n_y).alias("n_y"))
    # Common n-grams are early in both sets, or late in the one whose early ones end first.
    late = _least_common(F.greatest("n_x", "n_y"), percent) - 1
    pairs = pairs.where(_enough(F.col("shared") + late, F.col("n_x"), F.col("n_y"), percent)).select("a", "b")
    return links.union(similar_pairs(stored(pairs), fragments, percent))


def jaccard_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Each document's number of n-grams and its group of similar documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked if at least ``percent`` of the distinct n-grams that
    either has are in both. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links reach.

    Texts that are null, empty or blank have no n-grams and are linked with
    nothing. Repeated rows come back as often as they are there. Rows that
    share a ``doc_id`` count as one document for the links. A row without
    ``doc_id`` has no group. An empty table gives no rows.
    """
    known = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sets = shingled(_with_possible_partner(known, words, percent), words).where("n_shingles > 0")
    keys = [F.xxhash64("shingles").alias("k1"), F.xxhash64(F.lit(1), "shingles").alias("k2")]
    sets = stored(sets.select(F.monotonically_increasing_id().alias("node"), "*", sketch("shingles").alias("bits"), *keys))
    # Exact copies of a set are linked to the first and compared no further.
    copies = stored(sets.groupBy("k1", "k2").agg(F.min("node").alias("node"), F.min("doc_id").alias("id")))
    ordered = _ordered(sets.join(copies.select("node", "id"), "node"), percent)
    ids = ordered.select("node", "id")
    close = _close_sets(ordered, percent).join(ids.toDF("a", "x"), "a").join(ids.toDF("b", "y"), "b")
    links = close.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
    to_first = sets.select("k1", "k2", F.col("doc_id").alias("a")).join(copies, ["k1", "k2"]).select("a", F.col("id").alias("b"))
    groups = connected_components(links.union(to_first).where("a > b").distinct())
    sizes = shingled(docs, words, 0.0).drop("shingles")
    return sizes.join(groups, F.col("doc_id") == F.col("id"), "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
