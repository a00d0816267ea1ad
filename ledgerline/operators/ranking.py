"""Exact rank scores over a whole table, without one task that sorts it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.store import written_once


def score_bounds(values: DataFrame, scores: int = 4) -> dict[str, list]:
    """Per metric, the smallest value of each score from 2 to ``scores``.

    ``values`` has one row per ranked item and ``metric``, with its ``value``;
    NULL is below every value.  An item's score is
    ``1 + floor(scores * worse / all)``, where ``worse`` counts the items with
    a smaller value.  The bound is None where no item has that score or a
    higher one.

    Items are first counted per distinct value, which merges map-side.  The
    distinct values are then dealt out by range, each range adds up its own
    counts, and the totals of the ranges before it complete the sum.
    """
    counts = values.groupBy("metric", "value").agg(F.count("*").alias("n"))
    ranges = counts.repartitionByRange("metric", "value").withColumn("part", F.spark_partition_id())
    ranges = written_once(ranges)
    # One row per range and metric.
    totals = ranges.groupBy("metric", "part").agg(F.sum("n").alias("total"))
    of_metric = Window.partitionBy("metric")
    earlier = of_metric.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "metric",
        "part",
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"),
        F.sum("total").over(of_metric).alias("all"),
    )
    inside = Window.partitionBy("metric", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    worse = F.col("before") + F.coalesce(F.sum("n").over(inside), F.lit(0))
    score = F.expr(f"1 + {scores} * worse div all")
    placed = ranges.join(F.broadcast(totals), ["metric", "part"]).withColumn("worse", worse)
    lowest = placed.where("value IS NOT NULL").groupBy("metric", score.alias("score")).agg(F.min("value").alias("value"))
    found: dict[str, dict[int, object]] = {}
    for row in lowest.collect():  # at most ``scores`` rows per metric
        found.setdefault(row["metric"], {})[row["score"]] = row["value"]
    return {
        metric: [min((v for s, v in of.items() if s >= n), default=None) for n in range(2, scores + 1)]
        for metric, of in found.items()
    }
