"""Broadcast a lookup table only once its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is sent whole to every task.  The lookups
# carry a few narrow columns, so this stays in the low megabytes.
LOOKUP_MAX_ROWS = 100_000


def small_lookup(
    df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else ``df`` as is.

    Territories, provinces, countries and tax rates are bounded by
    geography, and broadcasting them keeps the order and customer tables
    from shuffling on a handful of keys.  The bound is checked, not
    assumed: a scan that stops after ``max_rows + 1`` rows counts the
    lookup.  A larger table is left to the planner's shuffle join, where
    adaptive execution splits skewed keys.

    ``bound`` is a raw table with at least as many rows as ``df`` (the
    table a grouped or key-joined lookup is derived from).  Counting it
    proves the same limit with one scan instead of evaluating ``df`` twice.
    """
    counted = df if bound is None else bound
    if counted.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
