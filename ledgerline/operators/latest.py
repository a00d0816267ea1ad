"""Pick the winning row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for each key, the row that sorts first by ``order``.

    Implemented as ``row_number() = 1`` over a window partitioned by the
    key.  Spark plans this as a window group limit, so each map task keeps
    only its local winner per key before the shuffle.  Rows with identical
    ordering values must be exact copies for the choice to be deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_winner_rank", F.row_number().over(w))
        .where(F.col("_winner_rank") == 1)
        .drop("_winner_rank")
    )
