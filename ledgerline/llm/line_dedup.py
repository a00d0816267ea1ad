"""Remove lines that repeat, or nearly repeat, an earlier line of the corpus.

Two lines are near duplicates if few words inserted, removed or replaced turn
one into the other: one word, or a tenth of the shorter line's words.

Short lines emit a hash for each word they could lose (their deletion
neighbourhood); near duplicates share such a hash. Long lines emit the
smallest hashes of their word runs. An edit changes at most ``RUN_WORDS``
runs, so with one hash more than the allowed edits can change, near
duplicates share the smallest hash of the runs they have in common. The edit
distance of whole lines then decides.

All steps but the word runs are built-in functions. Exact copies are reduced to their earliest
line, and long lines are first compared with the earliest line of each
bucket; only those that stay are compared with the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.frames import stored, wrapped

#: Lines with fewer words must repeat exactly; one edit would change too much of them.
MIN_WORDS = 5
#: A line may differ in one of so many words.
WORDS_PER_EDIT = 10
#: From this length on, more than one edit is allowed.
LONG_WORDS = 2 * WORDS_PER_EDIT
#: Words in a run. Lines of ``LONG_WORDS`` or more within the allowed edits have six words in a row in common.
RUN_WORDS = 4


def _normal(text: Column) -> Column:
    """Lower case, with one space between words; each line may keep one at its ends."""
    return F.regexp_replace(F.lower(text), r"[^\S\n]{2,}|[^\S\n ]", " ")


def _key(text: Column) -> Column:
    """128 bits, so that distinct lines of a very large corpus stay apart."""
    return F.struct(F.xxhash64(text).alias("k1"), F.xxhash64(text, F.lit(1)).alias("k2"))


def _n_words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _lines(docs: DataFrame) -> DataFrame:
    """Non-blank lines with their place; ``docs`` has ``doc_id`` and ``text``."""
    lines = docs.select("doc_id", F.posexplode_outer(F.split(_normal(F.col("text")), "\n")).alias("line_no", "line"))
    return lines.select(F.struct("doc_id", "line_no").alias("place"), F.trim("line").alias("line")).filter(F.length("line") > 0)


def _sharing_half(firsts: DataFrame) -> DataFrame:
    """Distinct lines that have half of their words in common with another one.

    One edit leaves the first or the last half of a line as it was, so no
    near duplicate is lost here.
    """
    sides = firsts.filter(F.col("n_words").between(MIN_WORDS, LONG_WORDS)).select("place", F.explode("halves").alias("half"))
    shared = sides.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1")
    return sides.join(shared, "half", "left_semi").select("place").distinct()


def _halves(line: Column, n_words: Column) -> Column:
    """Hashes of the first and last n/2 words, for partners as long, longer and shorter."""

    def sides(n: Column) -> list[Column]:
        first, last = F.call_function("substring_index", line, F.lit(" "), n), F.call_function("substring_index", line, F.lit(" "), -n)
        return [F.xxhash64(n, F.lit("first"), first), F.xxhash64(n, F.lit("last"), last)]

    both = F.array_distinct(F.array(*sides(F.floor(n_words / 2).cast("int")), *sides(F.floor((n_words - 1) / 2).cast("int"))))
    return F.when(n_words.between(MIN_WORDS, LONG_WORDS), both)


def _word_bits(line: Column, n_words: Column) -> Column:
    """128 bits for a long line; each word flips one of them, so an edit changes two at most."""
    places = F.transform(F.split(line, " "), lambda w: F.xxhash64(w).bitwiseAND(F.lit(127)).cast("int"))

    def half(upper: int) -> Column:
        flip = lambda bits, at: bits.bitwiseXOR(F.call_function("shiftleft", (F.shiftright(at, 6) == upper).cast("long"), at.bitwiseAND(F.lit(63))))
        return F.aggregate(places, F.lit(0).cast("long"), flip)

    return F.when(n_words >= LONG_WORDS, F.struct(half(0).alias("b0"), half(1).alias("b1")))


def _may_be_near(a: Column, b: Column) -> Column:
    """Whether two long lines, given as ``place``, ``n`` and ``bits``, can be within the allowed edits."""
    edits = F.floor(F.least(a["n"], b["n"]) / WORDS_PER_EDIT)
    changed = [F.bit_count(a["bits"][c].bitwiseXOR(b["bits"][c])) for c in ("b0", "b1")]
    return (F.abs(a["n"] - b["n"]) <= edits) & (changed[0] + changed[1] <= 2 * edits)


def _smallest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hashes of each long line's word runs, one more than the allowed edits can change."""
    for batch in batches:
        split = pc.split_pattern(batch.column("line"), " ")
        n_words = np.diff(split.offsets.to_numpy())
        words = split.flatten().dictionary_encode()
        hashes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)[words.indices.to_numpy()]
        line = np.repeat(np.arange(len(n_words)), n_words)
        starts = max(len(hashes) - RUN_WORDS + 1, 0)
        run = np.zeros(starts, np.uint64)
        for i in range(RUN_WORDS):
            run = (run ^ hashes[i : i + starts]) * np.uint64(0x9E3779B97F4A7C15)
            run ^= run >> np.uint64(32)
        whole = line[:starts] == line[RUN_WORDS - 1 :]
        line, run = line[:starts][whole], run[whole]
        order = np.lexsort((run, line))
        line, run = line[order], run[order]
        new = np.append(True, (line[1:] != line[:-1]) | (run[1:] != run[:-1]))[: len(run)]
        line, run = line[new], run[new]
        rank = np.arange(len(line)) - np.searchsorted(line, line)
        small = rank < (n_words // WORDS_PER_EDIT * RUN_WORDS + 1)[line]
        line, run = line[small], run[small]
        yield pa.RecordBatch.from_arrays([batch.column("place").take(pa.array(line)), pa.array(run.view(np.int64))], ["place", "run"])


def _shared_runs(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Runs of distinct long lines that another one has too: ``run``, the line as ``of``, and the earliest line with it as ``first``.

    Most runs occur once. They are shuffled a single time and never stored.
    """
    schema = T.StructType([lines.schema["place"], T.StructField("run", T.LongType())])
    runs = lines.filter(F.col("n_words") >= LONG_WORDS).select("place", "line").mapInArrow(_smallest_runs, schema)
    runs = runs.withColumn("lines", F.count("*").over(Window.partitionBy("run"))).filter("lines > 1").drop("lines")
    long = firsts.filter(F.col("n_words") >= LONG_WORDS).select("place", F.struct("place", F.col("n_words").alias("n"), "bits").alias("of"))
    same_run = Window.partitionBy("run")
    runs = runs.join(long, "place").select("run", "of", F.min("of").over(same_run).alias("first"), F.count("*").over(same_run).alias("lines"))
    return stored(runs.filter("lines > 1").drop("lines"))


def _coded(line: Column, shift: int) -> Column:
    """The line with one character for each word, from 20 bits of the word's hash."""
    code = lambda w: F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(w), shift).bitwiseAND(F.lit(0xFFFFF)) + 0x10000), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(F.split(line, " "), code), "")), "UTF-32")


def _within_edits(a: str, b: str) -> Column:
    """Whether two coded long lines are near duplicates; the second code rules out words that share the first."""
    bound = F.floor(F.least(F.col(f"{a}.n"), F.col(f"{b}.n")) / WORDS_PER_EDIT).cast("int")
    apart = [F.call_function("levenshtein", F.col(f"{a}.{c}"), F.col(f"{b}.{c}"), bound) for c in ("code", "code2")]
    return (apart[0] >= 0) & (apart[1] >= 0)


def _near_long(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``place`` of each long line that is a near duplicate of an earlier one.

    ``runs`` has all runs that lines share, as ``_shared_runs`` gives them;
    ``lines`` has the text.
    """
    coded = lines.select("place", F.struct(_n_words(F.col("line")).alias("n"), _coded(F.col("line"), 0).alias("code"), _coded(F.col("line"), 20).alias("code2")).alias("coded"))
    coded = stored(coded)

    def near(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs.distinct())  # mostly few, so that the texts need not be shuffled
        later = pairs.join(coded.select("place", F.col("coded").alias("x")), "place")
        earlier = pairs.join(coded.select(F.col("place").alias("earlier"), F.col("coded").alias("y")), "earlier")
        both = later.join(earlier, ["place", "earlier"])
        return stored(both.filter(_within_edits("x", "y")).select("place").distinct())

    later = runs.filter(F.col("first.place") < F.col("of.place"))
    to_first = near(later.filter(_may_be_near(F.col("of"), F.col("first"))).select("of.place", F.col("first.place").alias("earlier")))
    left = later.withColumn("place", F.col("of.place")).join(to_first, "place", "left_anti").select("run", "of")
    others = later.select("run", F.col("of").alias("other"))
    pairs = left.join(others, "run").filter((F.col("other.place") < F.col("of.place")) & _may_be_near(F.col("of"), F.col("other")))
    pairs = pairs.select("of.place", F.col("other.place").alias("earlier"))
    return to_first.union(near(pairs))


def _variants(lines: DataFrame) -> DataFrame:
    """For each word position: the hash of the line without that word, and of the line as it is.

    Words before the position are hashed with their distance from the start,
    later ones with their distance from the end. Both hashes so agree with
    those of a line that has one word more, less or another one there.
    """
    # Rows that repeat a document bring its lines twice; each copy is hashed on its own.
    lines = lines.select("place", "line", _n_words(F.col("line")).alias("n"), F.monotonically_increasing_id().alias("copy"))
    words = lines.select("place", "copy", "n", F.posexplode_outer(F.split("line", " ")).alias("at", "word"))
    order = Window.partitionBy("place", "copy").orderBy("at")
    before = F.bit_xor(F.xxhash64("word", "at")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.bit_xor(F.xxhash64("word", F.col("at") - F.col("n"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    before, after = F.coalesce(before, F.lit(0)), F.coalesce(after, F.lit(0))
    own = F.xxhash64("word", F.col("at") - F.col("n"))
    last = F.when(F.col("at") == F.col("n") - 1, before.bitwiseXOR(F.xxhash64("word", "at")))  # a word may follow the last one
    kinds = F.array(
        F.struct(F.col("at"), before.bitwiseXOR(after).alias("hash")),
        F.struct(F.col("at"), before.bitwiseXOR(own).bitwiseXOR(after).alias("hash")),
        F.struct((F.col("at") + 1).alias("at"), last.alias("hash")),
    )
    return words.select("place", kinds.alias("kinds")).select("place", F.explode_outer("kinds").alias("kind")).select("place", "kind.*").filter("hash is not null")


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether at most one word inserted, removed or replaced turns ``a`` into ``b``."""
    x, y = F.split(a, " "), F.split(b, " ")
    short = F.least(F.size(x), F.size(y))
    same = lambda p, q: F.coalesce(F.array_position(F.zip_with(p, q, lambda u, v: F.coalesce(u == v, F.lit(False))), F.lit(False)), F.lit(0))
    agree = lambda p, q: F.when(same(p, q) == 0, short.cast("long")).otherwise(same(p, q) - 1)
    return (F.abs(F.size(x) - F.size(y)) <= 1) & (agree(x, y) + agree(F.reverse(x), F.reverse(y)) >= F.greatest(F.size(x), F.size(y)) - 1)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that repeat an earlier one: ``doc_id``, ``line_no`` and ``near``.

    Earlier is by ``doc_id``, then by line. Case and white space do not
    count. ``near`` tells near duplicates from exact ones. A line goes if any
    earlier line is within the allowed edits, also if that line goes itself.
    """
    lines = _lines(docs)
    lines = lines.withColumn("n_words", _n_words(F.col("line")))
    places = stored(lines.select("place", _key(F.col("line")).alias("key"), "n_words", _halves(F.col("line"), F.col("n_words")).alias("halves"), _word_bits(F.col("line"), F.col("n_words")).alias("bits")))
    firsts = stored(places.groupBy("key", "n_words", "halves", "bits").agg(F.min("place").alias("place"), F.count("*").alias("n")))
    runs = _shared_runs(lines, firsts)
    by_doc = _sharing_half(firsts).union(runs.select("of.place")).distinct().groupBy("place.doc_id").agg(F.collect_set("place.line_no").alias("open"))
    texts = docs.select("doc_id", "text").join(by_doc, "doc_id")
    texts = texts.select("doc_id", "open", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")).filter(F.array_contains("open", F.col("line_no")))
    open_lines = stored(texts.select(F.struct("doc_id", "line_no").alias("place"), F.trim(_normal(F.col("line"))).alias("line")))
    n_words = _n_words(F.col("line"))
    variants = stored(_variants(open_lines.filter(n_words <= LONG_WORDS)))
    earliest = variants.groupBy("at", "hash").agg(F.min("place").alias("earlier"), F.count("*").alias("n")).filter("n > 1")
    candidates = variants.join(earliest, ["at", "hash"]).filter(F.col("earlier") < F.col("place"))
    candidates = candidates.groupBy("place").agg(F.min("earlier").alias("earlier"))
    earlier_lines = open_lines.select(F.col("place").alias("earlier"), F.col("line").alias("earlier_line"))
    checked = candidates.join(open_lines, "place").join(earlier_lines, "earlier").filter(one_edit_apart(F.col("line"), F.col("earlier_line")))
    near = checked.select("place").union(_near_long(runs, open_lines.filter(n_words >= LONG_WORDS)))
    near = near.select("place", F.lit(True).alias("near")).distinct()
    decided = firsts.join(near, "place", "left").filter("n > 1 or near")
    decided = decided.select("key", F.col("place").alias("first"), F.coalesce("near", F.lit(False)).alias("near"))
    gone = places.select("place", "key").join(decided, "key").filter(F.col("near") | (F.col("place") > F.col("first")))
    return gone.select("place.doc_id", "place.line_no", "near")


def remove_repeated_lines(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every document without the lines that repeat earlier ones.

    ``docs`` needs ``doc_id`` and ``text``. Returns the struct ``row`` with
    the document's columns (or those in ``keep``), ``doc_id``, the remaining
    ``text``, and the numbers of lines removed as exact and near duplicates.
    Blank lines stay. A null text stays null. Rows that share a ``doc_id``
    count as one document and lose the same lines; a row with a null
    ``doc_id`` loses none.
    """
    per_doc = repeated_lines(docs).groupBy("doc_id").agg(
        F.collect_set("line_no").alias("gone"), F.count_if(~F.col("near")).alias("exact_removed"), F.count_if("near").alias("near_removed")
    )
    joined = wrapped(docs, keep, doc_id=F.col("doc_id"), text=F.col("text")).join(per_doc, "doc_id", "left")
    rest = F.filter(F.split("text", "\n"), lambda line, n: ~F.array_contains("gone", n))
    return joined.select(
        "row",
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"),
        F.coalesce("exact_removed", F.lit(0)).alias("exact_removed"),
        F.coalesce("near_removed", F.lit(0)).alias("near_removed"),
    )
