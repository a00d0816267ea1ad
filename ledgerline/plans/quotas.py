"""Sales against quotas, per salesperson and month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import month_end
from ledgerline.operators import distinct_orders
from ledgerline.sources import as_tables

Tables = str | Mapping[str, DataFrame]


def salesperson_quota_attainment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Orders and revenue with tax beside the quota, for every month that has either.

    A month's quota rows add up, later corrections included.  ``attainment``
    is revenue over quota, and NULL unless the quota is above zero.
    """
    t = as_tables(spark, tables)
    keys = ["sales_person_id", "order_month"]
    taken = t["salesorderheader"].where("sales_person_id IS NOT NULL AND order_date IS NOT NULL")
    sales = (
        distinct_orders(taken, "sales_person_id", "order_date", "total_due")
        .groupBy("sales_person_id", month_end("order_date").alias("order_month"))
        .agg(F.count("*").alias("number_orders"), F.sum("total_due").alias("revenue"))
    )
    quotas = (
        t["salespersonquota"]
        .groupBy("sales_person_id", month_end("quota_date").alias("order_month"))
        .agg(F.sum("sales_quota").cast("decimal(29,4)").alias("quota"))
    )
    nothing = F.lit(0)
    both = sales.join(quotas, keys, "full").select(
        *keys,
        F.coalesce("number_orders", nothing).cast("bigint").alias("number_orders"),
        F.coalesce("revenue", nothing).cast("decimal(29,4)").alias("revenue"),
        "quota",
    )
    attainment = F.when(F.col("quota") > 0, F.col("revenue").cast("double") / F.col("quota").cast("double"))
    return both.withColumn("attainment", attainment)


# The same figures in plain SQL over the raw tables (used as a test oracle).
SALESPERSON_QUOTA_ATTAINMENT_SQL = """
WITH sales AS (
    SELECT sales_person_id, last_day(CAST(order_date AS DATE)) AS order_month, COUNT(*) AS number_orders,
           SUM(total_due) AS revenue
    FROM (SELECT DISTINCT sales_order_id, sales_person_id, order_date, total_due FROM salesorderheader)
    WHERE sales_person_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
),
quotas AS (
    SELECT sales_person_id, last_day(CAST(quota_date AS DATE)) AS order_month, SUM(sales_quota) AS quota
    FROM salespersonquota GROUP BY 1, 2
)
SELECT sales_person_id, order_month, COALESCE(number_orders, 0) AS number_orders,
       CAST(COALESCE(revenue, 0) AS DECIMAL(29,4)) AS revenue, CAST(quota AS DECIMAL(29,4)) AS quota,
       CASE WHEN quota > 0 THEN CAST(COALESCE(revenue, 0) AS DOUBLE) / CAST(quota AS DOUBLE) END AS attainment
FROM sales FULL JOIN quotas USING (sales_person_id, order_month)
"""
