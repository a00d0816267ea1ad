"""Helpers shared by the corpus operators: stored intermediate tables and row wrapping."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share, from ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then uses a new
    temporary folder, because driver and executors are one machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write a table once to the shared folder and read it back.

    Later steps then all see the same rows, also after an executor is lost,
    and nothing before this point is computed twice.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def wrapped(df: DataFrame, keep: list[str] | None = None, **columns: Column) -> DataFrame:
    """The row, or its ``keep`` columns, as one column ``row`` beside the named ones.

    Columns of the input can then have any name without clashing with the
    names that an operator uses itself; ``select("row.*")`` restores them.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep or df.columns])
    return df.select(row.alias("row"), *[c.alias(n) for n, c in columns.items()])


def first_by_hash(rows: DataFrame, group: str, n: int) -> DataFrame:
    """The first ``n`` rows of each group, ordered by a hash of their ``doc_id``.

    ``group`` has few values. Its sizes tell which hashes can be among the
    first; about twice ``n`` rows pass that cut, so the task that picks them
    reads no whole group. Where large groups repeat few ids, fewer may come.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("group_size"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5  # even over 0 to 1
    near = rows.join(F.broadcast(sizes), group).filter(place * F.col("group_size") <= 2 * n + 50)
    order = Window.partitionBy(group).orderBy(F.xxhash64("doc_id"), "doc_id")
    return near.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= n).select(rows.columns)
