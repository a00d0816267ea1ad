"""Refresh a stored monthly sales table after each appended batch of orders.

Each run reads only the order files not processed before (the file
stream source records processed files in its checkpoint) with an
``availableNow`` trigger, so a run is an ordinary batch job that stops when
the new files are done.  A micro-batch touches some months; only those
months are recomputed and written, each as a new version of that month's
partition.  Readers take, for every month, its newest complete version,
so untouched months stay exactly as they were.

Distinct customer and salesperson counts stay exact across runs through
the streaming ``dropDuplicates`` state kept in the checkpoint (see
``ledgerline.streaming.monthly``).  A repeated run finds no new files, and a
run resumed after a stop replays the unfinished micro-batch under the same
key, which the store does not write twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.schemas import TABLE_SCHEMAS
from ledgerline.sources.store import _complete, _fs, _versions, publish
from ledgerline.streaming.batches import batch_key, read_file_stream, run_to_end
from ledgerline.streaming.monthly import STATE_SCHEMA, _add_batch, monthly_facts, monthly_view

MONTH_KEY = "_month_key"


def _month_key(column: str = "order_month"):
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("none"))


def month_partitions(spark: SparkSession, table: str, before: str | None = None) -> dict[str, str]:
    """Newest complete folder of each month partition of ``table``."""
    newest: dict[str, str] = {}
    for key, path in _versions(spark, table):
        if (before is not None and key >= before) or not _complete(spark, path):
            continue
        fs, hpath = _fs(spark, path)
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(MONTH_KEY + "="):
                newest[name.split("=", 1)[1]] = status.getPath().toString()
    return newest


def read_months(
    spark: SparkSession, table: str, months: list[str] | None = None, before: str | None = None
) -> DataFrame:
    """Current rows of ``table`` for the given month keys (all months when None)."""
    parts = month_partitions(spark, table, before)
    paths = [p for m, p in sorted(parts.items()) if months is None or m in months]
    if not paths:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(*paths)


def _handler(table: str):
    def handle(facts: DataFrame, batch_id: int) -> None:
        spark = facts.sparkSession
        key = batch_key(batch_id)
        touched = [r[0] for r in facts.select(_month_key().alias("m")).distinct().collect()]
        if not touched:
            return
        previous = read_months(spark, table, touched, before=key)
        refreshed = _add_batch(previous, facts).withColumn(MONTH_KEY, _month_key())
        publish(refreshed, table, key=key, partition_by=[MONTH_KEY])

    return handle


def refresh_monthly_sales(
    spark: SparkSession,
    order_folder: str,
    territories: DataFrame,
    table_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process the order files added to ``order_folder`` since the last run.

    Returns the stored monthly sales table after this run.
    """
    table = table_root + "/months"
    orders = read_file_stream(
        spark, order_folder, TABLE_SCHEMAS["salesorderheader"], max_files_per_trigger
    )
    run_to_end(monthly_facts(orders, territories), _handler(table), table_root + "/_checkpoint")
    return monthly_view(read_months(spark, table))
