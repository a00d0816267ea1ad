"""One row per order or order line, however often it was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About so many rows go to one task, which bounds its memory at any volume.
ROWS_PER_TASK = 250_000


def tasks_for(*frames: DataFrame) -> int:
    """Number of tasks for all rows of ``frames``: one per core, and more as the rows grow."""
    rows = sum(frame.count() for frame in frames)
    return max(frames[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per ``sales_order_id`` with ``columns``; rows of one order are copies of each other.

    Copies merge map-side, and the result stays dealt out by order, so
    a join or grouping on the order needs no further shuffle.
    """
    return orders.groupBy("sales_order_id").agg(*[F.any_value(c).alias(c) for c in columns])


def distinct_lines(lines: DataFrame, tasks: int, *columns: str) -> DataFrame:
    """One row per ``sales_order_detail_id`` with its order and ``columns``, dealt out to ``tasks`` by order."""
    dealt = lines.select("sales_order_id", "sales_order_detail_id", *columns).repartition(tasks, "sales_order_id")
    return dealt.dropDuplicates(["sales_order_id", "sales_order_detail_id"])
