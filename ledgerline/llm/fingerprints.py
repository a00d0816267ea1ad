"""SimHash fingerprints of documents from weighted terms, in built-in functions only.

Each word of a text votes on every bit of the fingerprint with its hash, and
longer words count more. Close fingerprints are found over tables of blocks.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import stored
from ledgerline.llm.near_dedup import close_fingerprints, connected

WORD_ENDS = r"[\x20\x09-\x0D]+"
#: Bits within which fingerprints count as close.
RADIUS = 3
#: Neighbouring documents are paired in runs of about this many, in at most MAX_RUNS runs.
RUN_ROWS, MAX_RUNS = 4000, 100_000
#: Two votes share a long: the sums of bit n and bit n + 32 take 32 bits each.
_PAIR = 0x0000000100000001


def term_weight(word: Column) -> Column:
    """1 for words up to four characters, then one more for each, 13 at most."""
    return F.greatest(F.lit(1), F.least(F.length(word), F.lit(16)) - 3)


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of the column ``text`` for each distinct value of ``keys``.

    A bit is 1 if words with more than half of the whole weight have it in
    their hash. A null text, or one without words, has fingerprint 0.
    """
    words = texts.select(*keys, F.explode_outer(F.split(F.lower("text"), WORD_ENDS)).alias("word"))
    known = F.length("word") > 0
    votes = words.select(*keys, F.xxhash64("word").alias("hash"), F.when(known, term_weight(F.col("word"))).otherwise(0).cast("long").alias("weight"))
    sums = [F.sum(F.shiftrightunsigned("hash", n).bitwiseAND(F.lit(_PAIR)) * F.col("weight")).alias(f"v{n}") for n in range(32)]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("whole"), *sums)
    low = [F.col(f"v{n}").bitwiseAND(F.lit(0xFFFFFFFF)) for n in range(32)]
    high = [F.shiftrightunsigned(f"v{n}", 32) for n in range(32)]
    bits = F.lit(0).cast("long")
    for n, votes_for in enumerate(low + high):
        bits = bits.bitwiseOR(F.when(votes_for * 2 > F.col("whole"), F.shiftleft(F.lit(1).cast("long"), n)).otherwise(0))
    return counted.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def followed(docs: DataFrame) -> DataFrame:
    """Each document with the next one's id and text, by descending ``doc_id``.

    The last document is followed by the first. Null ids come last. The ids
    are cut into runs of about equal size; each run also gets the first row
    of the run after it, so no task orders the whole table.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("double").alias("at"))
    runs = min(MAX_RUNS, docs.count() // RUN_ROWS + 1)
    edges = rows.approxQuantile("at", [n / runs for n in range(1, runs)], 0.1 / runs) if runs > 1 else []
    splits = [-float("inf"), *sorted({0.0, *edges}), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="at", outputCol="up", handleInvalid="keep").transform(rows)
    # Runs are numbered in reading order; a null id has no bucket of its own order and goes last.
    run = F.when(F.col("doc_id").isNull(), len(splits)).otherwise(len(splits) - F.col("up")).cast("long")
    rows = rows.select("doc_id", "text", run.alias("run"), F.xxhash64("text").alias("tie"), F.lit(0).alias("guest"))
    order = [F.col("doc_id").desc_nulls_last(), F.col("tie")]
    key = F.struct(F.coalesce(-F.col("doc_id"), F.lit(2**63 - 1)).alias("o"), F.col("tie").alias("t"))
    firsts = stored(rows.groupBy("run").agg(F.min(key).alias("first")))  # one row a run
    by_run = Window.orderBy("run")
    before = F.coalesce(F.lag("run").over(by_run), F.max("run").over(Window.partitionBy()))
    firsts = firsts.select("run", "first", before.alias("before"))
    guests = rows.join(F.broadcast(firsts), "run").filter(key == F.col("first")).select("doc_id", "text", F.col("before").alias("run"), "tie", F.lit(1).alias("guest"))
    within = Window.partitionBy("run").orderBy("guest", *order)
    paired = rows.union(guests.dropDuplicates(["run"]))
    paired = paired.withColumn("next_id", F.lead("doc_id").over(within)).withColumn("next_text", F.lead("text").over(within))
    return paired.filter("guest = 0").select("doc_id", "text", "next_id", "next_text")


def compare_edited(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Fingerprints of every text and of an edited text, and how alike they are.

    The edited text ends in the start of the next document instead of its own
    second half. ``docs`` needs ``doc_id`` and ``text``; a null text counts
    as empty. ``near_class`` is the smallest id that a document reaches over
    fingerprints at most ``radius`` bits apart. Rows that repeat in full come
    back once.
    """
    paired = followed(docs)
    half = F.expr("length(text) div 2")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    sides = F.array(F.struct(F.col("text"), F.lit(None).cast("string").alias("sha256")), F.struct(edited.alias("text"), F.sha2(edited, 256).alias("sha256")))
    keys = ["doc_id", "next_id", "n_chars", "sha256"]
    rows = paired.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.explode(sides).alias("side"))
    found = fingerprints(rows.select("doc_id", "next_id", "n_chars", "side.*"), keys)
    own = F.max(F.when(F.col("sha256").isNull(), F.col("fingerprint")))
    changed = F.max(F.when(F.col("sha256").isNotNull(), F.col("fingerprint")))
    both = found.groupBy("doc_id", "next_id", "n_chars").agg(F.max("sha256").alias("edited_sha256"), own.alias("own"), changed.alias("changed"))
    both = stored(both)
    nodes = stored(both.filter("doc_id is not null").groupBy(F.col("own").alias("fingerprint")).agg(F.min("doc_id").alias("id")))
    groups = connected(close_fingerprints(nodes, radius))
    classes = nodes.join(groups, "id", "left").select(F.col("fingerprint").alias("own"), F.coalesce("component_id", "id").alias("near_class"))
    following = both.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("own").alias("following"))
    joined = both.join(following, both.next_id.eqNullSafe(following.next_id)).drop(following.next_id).join(classes, "own", "left")
    text = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return joined.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        text("own").alias("fingerprint"),
        text("changed").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
        "near_class",
    )
