"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to
``MAX_REPEATS`` times. A document finishes at the source's words up to its
end divided by the source's target, so all sources advance in step with
their targets. The mix is the documents in order of finish, cut where the
total budget is spent.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerline.llm.frames import stored, wrapped

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
#: Slices of a source's shuffled queue, summed apart; a hot source spreads over all of them.
SLICES = 1024
#: Steps of the finish time in each of the two passes that find the cut.
STEPS = 2048


@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Words between ASCII white space; 0 for null."""
    return pd.Series([0 if t is None else len(t.encode().split()) for t in texts], dtype="int64")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source; ``sizes`` has ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn and
    share the words of the whole corpus. No target exceeds ``repeats`` times
    its source; what is cut off there goes to the others by weight. One row
    per source, so a single task can order them.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    ranked = totals.select("source", "source_size", order.alias("source_no"))
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("source_no") - 1) % len(weights) + 1)
    ranked = ranked.withColumn("weight", turn).withColumn("most", F.col("source_size") * repeats)
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    whole = Window.partitionBy()
    # If all sources that fill up before this one are full, this is the share of a weight of 1.
    full = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    shared = ranked.withColumn("share", (F.sum("source_size").over(whole) - full) / open_weight)
    fits = F.when(F.col("share") * F.col("weight") <= F.col("most"), F.col("share"))
    level = F.max(fits).over(whole)
    return shared.withColumn("level", level).select(
        "source", "source_no", "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")
    )


@dataclass
class Mix:
    """Documents with their turns in the mix.

    ``docs`` has ``row``, ``size``, ``source_size``, ``target`` and ``turns``,
    the finish times of the copies that the mix takes.
    """

    docs: DataFrame

    def taken(self) -> DataFrame:
        """The mixed corpus in training order, each document once per turn."""
        turns = self.docs.select("row", F.explode("turns").alias("turn"))
        return turns.orderBy("turn").select("row.*")


def _cut(copies: DataFrame, budget: int) -> float:
    """The finish time before which the copies hold at most ``budget`` words.

    Two passes of word counts by time step narrow it down; each returns at
    most ``STEPS`` rows, whatever the size of the corpus.
    """
    low, width, spent = 0.0, 4.0 / STEPS, 0
    for _ in range(2):
        step = F.least(F.floor((F.col("turn") - low) / width), F.lit(STEPS - 1))
        words = copies.filter(F.col("turn") >= low).groupBy(step.alias("step")).agg(F.sum("size").alias("words")).orderBy("step")
        for row in words.collect():
            if spent + row["words"] > budget:
                break
            spent += row["words"]
        else:
            return float("inf")
        low, width = low + row["step"] * width, width / STEPS
    return low


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS, seed: int = 7, keep: list[str] | None = None) -> Mix:
    """Choose how often each document is used so that sources meet their targets.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; its columns, or those
    in ``keep``, pass through under any name. Documents stay whole, so a source ends within
    about one document of its target. A null or empty text has size 0 and is
    taken with its turn; a null source is a source of its own; repeated rows
    count as documents of their own; an empty table gives an empty mix.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    keyed = wrapped(docs, keep, source=F.col("source"), order=order, size=word_count("text"))
    sizes = stored(keyed.select("source", "order", "size"))
    targets = stored(source_targets(sizes, weights, repeats))
    slice_of = F.pmod("order", F.lit(SLICES))
    slices = sizes.groupBy("source", slice_of.alias("slice")).agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(F.col("source").alias("of"), F.col("slice").alias("of_slice"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    starts = stored(starts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source"))

    def timed(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("slice", slice_of)
        rows = rows.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("of_slice")))
        here = Window.partitionBy("source_no", "slice").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
        end = F.col("start") + F.sum("size").over(here)
        finish = [F.try_divide(end + F.col("source_size") * n, F.col("target")) for n in range(repeats)]
        return rows.withColumn("turns", F.array(*[F.coalesce(x, F.lit(0.0)) for x in finish]))

    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    cut = _cut(timed(sizes).select("size", F.explode("turns").alias("turn")), budget)
    return Mix(timed(keyed).withColumn("turns", F.filter("turns", lambda x: x < F.lit(cut))).select("row", "size", "source_size", "target", "turns"))
