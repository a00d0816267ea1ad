"""Keep every customer's last order date and activity status current.

Each micro-batch adds one row per customer in it, with the latest order
date it holds.  Readers merge what all batches added with ``max``, which is
idempotent, so a replayed batch cannot change the result.  Status depends on
the anchor (latest order over all rows), which a later batch can move; it is
therefore derived when the table is read, turning earlier Active customers
Inactive when needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import activity_status, minus_days
from ledgerline.sources.schemas import TABLE_SCHEMAS
from ledgerline.sources.store import read_all, work_root
from ledgerline.streaming.batches import append_step, read_file_stream, run_to_end

STATE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("last_order_date", T.TimestampNTZType()),
    ]
)


def _latest(rows: DataFrame, date: str) -> DataFrame:
    return rows.groupBy("customer_id").agg(F.max(date).alias("last_order_date"))


def activity_view(state: DataFrame, days: int = 365) -> DataFrame:
    """Customers with their status against the latest order date of all customers."""
    anchor = state.agg(F.max("last_order_date")).scalar()
    return state.withColumn("status", activity_status("last_order_date", minus_days(anchor, days)))


def stream_customer_activity(
    spark: SparkSession,
    order_folder: str,
    out_root: str | None = None,
    max_files_per_trigger: int | None = None,
    days: int = 365,
) -> DataFrame:
    """Customer activity after streaming every order file in ``order_folder``."""
    root = (out_root or work_root(spark)) + "/stream_customer_activity"
    state_table = root + "/state"
    orders = read_file_stream(
        spark, order_folder, TABLE_SCHEMAS["salesorderheader"], max_files_per_trigger
    ).select("customer_id", "order_date")
    run_to_end(orders, append_step(state_table, lambda batch: _latest(batch, "order_date")), root + "/_checkpoint")
    return activity_view(_latest(read_all(spark, state_table, STATE_SCHEMA), "last_order_date"), days)
