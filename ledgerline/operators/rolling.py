"""Trailing 365-day activity per month end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rolling_active_pairs(orders: DataFrame, window_days: int = 365) -> DataFrame:
    """(order_month, customer_id) for every month end the customer is active at.

    A customer is active at month end ``m`` when some order date ``d``
    (time of day ignored) satisfies ``m - (window_days - 1) <= d <= m``.

    Orders are first reduced to the latest date per customer and calendar
    month, which decides every month end that month can reach; each such
    row then expands to the month ends from its own month up to the last
    one within ``window_days`` (at most 13).  The reduction merges map-side,
    so a customer with a very large share of the orders adds only one row
    per month.  Pairs may repeat across source months; callers count
    distinct customers.
    """
    per_month = (
        orders.where(F.col("order_date").isNotNull())
        .select("customer_id", F.to_date("order_date").alias("d"))
        .groupBy("customer_id", F.trunc("d", "MM").alias("month_start"))
        .agg(F.max("d").alias("last_day_active"))
    )
    reach = F.date_add("last_day_active", window_days - 1)
    last_month_start = F.add_months(F.trunc(F.date_add(reach, 1), "MM"), -1)
    # A window shorter than a month can end before the month does; it then reaches no month end.
    reached = per_month.withColumn("_last", last_month_start).where(F.col("_last") >= F.col("month_start"))
    month_starts = F.sequence("month_start", "_last", F.expr("INTERVAL 1 MONTH"))
    return reached.select(
        "customer_id", F.explode(F.transform(month_starts, F.last_day)).alias("order_month")
    )
