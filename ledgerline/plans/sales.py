"""Monthly sales per country and sales region, and related order rollups.

All monthly reports share one shape: each order header row is joined to
the sales territory where it was sold (a small table, broadcast once
its size is checked, so the join never shuffles the orders), labelled with the last
day of its order month, and aggregated.  Running totals and ranks are then
computed on the aggregated rows, one small window partition per region.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_end
from ledgerline.operators import (
    month_range,
    monthly_rollup,
    rolling_active_pairs,
    small_lookup,
    with_rank,
    with_running_total,
)
from ledgerline.sources import as_tables

Tables = str | Mapping[str, DataFrame]

MONTHLY_COLUMNS = [
    "order_month",
    "country_region_code",
    "region",
    "number_orders",
    "number_customers",
    "no_sales_persons",
    "total_w_tax",
]
REGION = ["country_region_code", "region"]


def sold_orders(
    t: Mapping[str, DataFrame], orders: DataFrame | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Order rows with the territory they were sold in and their month.

    Rows whose ``territory_id`` is NULL or unknown drop out (inner join).
    Only the columns the monthly figures need, plus ``extra``, are read.
    """
    orders = t["salesorderheader"] if orders is None else orders
    territory = small_lookup(
        t["salesterritory"].select(
            "territory_id",
            F.col("name").alias("region"),
            "country_region_code",
            "territory_group",
        )
    )
    return orders.select(
        "territory_id", "customer_id", "sales_person_id", "total_due", "order_date", *extra
    ).join(territory, "territory_id").withColumn("order_month", month_end("order_date"))


def monthly_sales(spark: SparkSession, tables: Tables) -> DataFrame:
    """Orders, customers, salespeople and per-order-rounded revenue per month and region."""
    t = as_tables(spark, tables)
    return monthly_rollup(sold_orders(t), ["order_month", *REGION]).select(*MONTHLY_COLUMNS)


def monthly_territory_base(spark: SparkSession, tables: Tables) -> DataFrame:
    """As ``monthly_sales`` but with the exact, unrounded revenue (decimal)."""
    t = as_tables(spark, tables)
    return monthly_rollup(sold_orders(t), ["order_month", *REGION], revenue="exact").select(
        *MONTHLY_COLUMNS
    )


def _cumulative(base: DataFrame) -> DataFrame:
    rounded = base.withColumn("exact_total", F.col("total_w_tax")).withColumn(
        "total_w_tax", F.round("exact_total", 0).cast("bigint")
    )
    return with_running_total(rounded, "total_w_tax", REGION, "order_month", "cumulative_sum")


def cumulative_from_base(base: DataFrame) -> DataFrame:
    """Monthly rows with exact ``total_w_tax`` -> rounded total and running sum, sorted."""
    return _cumulative(base).select(*MONTHLY_COLUMNS, "cumulative_sum").orderBy(
        "country_region_code", "region", F.col("order_month").asc_nulls_first()
    )


def monthly_sales_cumulative(spark: SparkSession, tables: Tables) -> DataFrame:
    """Monthly totals rounded to whole units with their running sum per region."""
    return cumulative_from_base(monthly_territory_base(spark, tables))


def ranked_from_base(base: DataFrame) -> DataFrame:
    """Ranked monthly rows from exact monthly totals, in report order."""
    return rank_months(base).orderBy(
        "country_region_code",
        "region",
        "country_sales_rank",
        F.col("order_month").asc_nulls_first(),
    )


def rank_months(base: DataFrame) -> DataFrame:
    """Monthly rows with exact ``total_w_tax`` -> rounded total, rank and running sum."""
    out = with_rank(_cumulative(base), "exact_total", REGION, "country_sales_rank")
    return out.select(*MONTHLY_COLUMNS, "country_sales_rank", "cumulative_sum")


def ranked_months(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cumulative monthly rows plus the rank (with gaps) of the exact total in its region."""
    return rank_months(monthly_territory_base(spark, tables))


def monthly_sales_ranked(spark: SparkSession, tables: Tables) -> DataFrame:
    """Monthly sales per region with running total and each month's revenue rank."""
    return ranked_from_base(monthly_territory_base(spark, tables))


def region_best_month(spark: SparkSession, tables: Tables) -> DataFrame:
    """The month, or tied months, with the highest exact revenue of each region."""
    return (
        ranked_months(spark, tables)
        .where(F.col("country_sales_rank") == 1)
        .select("order_month", *REGION, "number_orders", "total_w_tax")
    )


def monthly_country_sales(spark: SparkSession, tables: Tables) -> DataFrame:
    """Monthly figures per country, a customer buying in two regions counted once."""
    t = as_tables(spark, tables)
    return monthly_rollup(sold_orders(t), ["order_month", "country_region_code"]).select(
        "order_month",
        "country_region_code",
        "number_orders",
        "number_customers",
        "no_sales_persons",
        "total_w_tax",
    )


def territory_group_monthly_sales(spark: SparkSession, tables: Tables) -> DataFrame:
    """Monthly figures per territory group (North America, Europe, Pacific)."""
    t = as_tables(spark, tables)
    return monthly_rollup(sold_orders(t), ["order_month", "territory_group"]).select(
        "order_month",
        "territory_group",
        "number_orders",
        "number_customers",
        "no_sales_persons",
        "total_w_tax",
    )


def online_offline_monthly_sales(spark: SparkSession, tables: Tables) -> DataFrame:
    """Monthly figures per sold-in region, split by the online order flag.

    Online orders carry no salesperson, so the split shows how much of a
    region's monthly revenue and customer base comes through the web shop
    and how much through the sales force.  A NULL flag is its own group.
    """
    t = as_tables(spark, tables)
    rows = sold_orders(t, extra=("online_order_flag",))
    return monthly_rollup(rows, ["order_month", *REGION, "online_order_flag"]).select(
        "order_month",
        *REGION,
        "online_order_flag",
        "number_orders",
        "number_customers",
        "no_sales_persons",
        "total_w_tax",
    )


def territory_sales_share(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each region's share of its country's monthly revenue.

    The country total is a window over the aggregated monthly rows
    (partitioned by month and country), never over the orders.
    """
    monthly = monthly_sales(spark, tables)
    country_total = F.sum("total_w_tax").over(Window.partitionBy("order_month", "country_region_code"))
    share = F.when(
        F.col("total_w_tax").isNotNull() & F.col("_country_total").isNotNull() & (F.col("_country_total") != 0),
        F.col("total_w_tax").cast("double") / F.col("_country_total").cast("double"),
    )
    return (
        monthly.withColumn("_country_total", country_total)
        .withColumn("share", share)
        .select("order_month", *REGION, "total_w_tax", "share")
    )


def salesperson_monthly_activity(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per salesperson and month: orders, customers, territories and exact revenue."""
    t = as_tables(spark, tables)
    orders = t["salesorderheader"].where(F.col("sales_person_id").isNotNull())
    return orders.groupBy("sales_person_id", month_end("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("number_orders"),
        F.count_distinct("customer_id").cast("bigint").alias("number_customers"),
        F.count_distinct("territory_id").cast("bigint").alias("number_territories"),
        F.sum("total_due").cast("decimal(29,4)").alias("total_due"),
    )


def home_vs_sold_territory(spark: SparkSession, tables: Tables) -> DataFrame:
    """Orders and revenue by the customer's home territory against where they were sold.

    Orders are first reduced per (customer, sold territory) — a map-side
    combine that shrinks even a customer with a very large share of the
    orders to one row per territory — and only then joined to the
    customer accounts, so the join carries no hot key.  After that
    reduction each customer appears once per sold territory, and each
    customer has one home, so counting rows counts distinct customers.
    """
    t = as_tables(spark, tables)
    per_customer = t["salesorderheader"].groupBy("customer_id", "territory_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_due").alias("total_due")
    )
    homes = t["customer_account"].select(
        "customer_id", F.col("territory_id").alias("home_territory_id")
    )
    return (
        per_customer.join(homes, "customer_id")
        .groupBy("home_territory_id", F.col("territory_id").alias("sold_territory_id"))
        .agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.count(F.lit(1)).alias("customers"),
            F.sum("total_due").cast("decimal(29,4)").alias("total_due"),
        )
    )


def approx_monthly_sales(spark: SparkSession, tables: Tables, rsd: float = 0.01) -> DataFrame:
    """``monthly_sales`` with sketch-based distinct customer and salesperson counts.

    Row counts and revenue stay exact.  ``rsd`` is the sketches' target
    relative standard deviation.
    """
    t = as_tables(spark, tables)
    return monthly_rollup(
        sold_orders(t), ["order_month", *REGION], approximate=True, rsd=rsd
    ).select(*MONTHLY_COLUMNS)


def monthly_active_customers(
    spark: SparkSession, tables: Tables, window_days: int = 365
) -> DataFrame:
    """Distinct customers with an order in the ``window_days`` ending each month end.

    Every calendar month between the first and last order appears, with 0
    when nobody was active.
    """
    t = as_tables(spark, tables)
    orders = t["salesorderheader"]
    counts = (
        rolling_active_pairs(orders, window_days)
        .groupBy("order_month")
        .agg(F.count_distinct("customer_id").alias("active_customers"))
    )
    return (
        month_range(orders)
        .join(counts, "order_month", "left")
        .select("order_month", F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"))
    )


def approx_monthly_active_customers(
    spark: SparkSession, tables: Tables, window_days: int = 365, rsd: float = 0.01
) -> DataFrame:
    """Sketch-based ``monthly_active_customers``.

    The (month, customer) pairs are never de-duplicated: each month's
    HyperLogLog sketch absorbs repeats map-side, so only one sketch per
    month and task crosses the shuffle.
    """
    t = as_tables(spark, tables)
    orders = t["salesorderheader"]
    counts = (
        rolling_active_pairs(orders, window_days)
        .groupBy("order_month")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers"))
    )
    return (
        month_range(orders)
        .join(counts, "order_month", "left")
        .select("order_month", F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"))
    )


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (used as a test oracle).
# ---------------------------------------------------------------------------

_SOLD_ORDERS_SQL = """
    SELECT last_day(CAST(h.order_date AS DATE)) AS order_month,
           t.country_region_code, t.name AS region, t.territory_group,
           h.customer_id, h.sales_person_id, h.total_due
    FROM salesorderheader h JOIN salesterritory t ON h.territory_id = t.territory_id
"""

MONTHLY_SALES_SQL = f"""
SELECT order_month, country_region_code, region,
       COUNT(*) AS number_orders,
       COUNT(DISTINCT customer_id) AS number_customers,
       COUNT(DISTINCT sales_person_id) AS no_sales_persons,
       CAST(SUM(CAST(ROUND(total_due, 0) AS BIGINT)) AS BIGINT) AS total_w_tax
FROM ({_SOLD_ORDERS_SQL}) s
GROUP BY order_month, country_region_code, region
"""

MONTHLY_TERRITORY_BASE_SQL = f"""
SELECT order_month, country_region_code, region,
       COUNT(*) AS number_orders,
       COUNT(DISTINCT customer_id) AS number_customers,
       COUNT(DISTINCT sales_person_id) AS no_sales_persons,
       CAST(SUM(total_due) AS DECIMAL(29,4)) AS total_w_tax
FROM ({_SOLD_ORDERS_SQL}) s
GROUP BY order_month, country_region_code, region
"""

MONTHLY_SALES_CUMULATIVE_SQL = f"""
SELECT order_month, country_region_code, region, number_orders, number_customers,
       no_sales_persons, CAST(ROUND(total_w_tax, 0) AS BIGINT) AS total_w_tax,
       CAST(SUM(CAST(ROUND(total_w_tax, 0) AS BIGINT)) OVER (
           PARTITION BY country_region_code, region ORDER BY order_month ASC NULLS FIRST
       ) AS BIGINT) AS cumulative_sum
FROM ({MONTHLY_TERRITORY_BASE_SQL}) b
ORDER BY country_region_code, region, order_month NULLS FIRST
"""

MONTHLY_SALES_RANKED_SQL = f"""
SELECT order_month, country_region_code, region, number_orders, number_customers,
       no_sales_persons, CAST(ROUND(total_w_tax, 0) AS BIGINT) AS total_w_tax,
       CAST(RANK() OVER (PARTITION BY country_region_code, region
                         ORDER BY total_w_tax DESC NULLS LAST) AS BIGINT) AS country_sales_rank,
       CAST(SUM(CAST(ROUND(total_w_tax, 0) AS BIGINT)) OVER (
           PARTITION BY country_region_code, region ORDER BY order_month ASC NULLS FIRST
       ) AS BIGINT) AS cumulative_sum
FROM ({MONTHLY_TERRITORY_BASE_SQL}) b
ORDER BY country_region_code, region, country_sales_rank, order_month NULLS FIRST
"""

REGION_BEST_MONTH_SQL = f"""
SELECT order_month, country_region_code, region, number_orders, total_w_tax
FROM ({MONTHLY_SALES_RANKED_SQL}) r
WHERE country_sales_rank = 1
"""

MONTHLY_COUNTRY_SALES_SQL = f"""
SELECT order_month, country_region_code,
       COUNT(*) AS number_orders,
       COUNT(DISTINCT customer_id) AS number_customers,
       COUNT(DISTINCT sales_person_id) AS no_sales_persons,
       CAST(SUM(CAST(ROUND(total_due, 0) AS BIGINT)) AS BIGINT) AS total_w_tax
FROM ({_SOLD_ORDERS_SQL}) s
GROUP BY order_month, country_region_code
"""

TERRITORY_GROUP_MONTHLY_SALES_SQL = f"""
SELECT order_month, territory_group,
       COUNT(*) AS number_orders,
       COUNT(DISTINCT customer_id) AS number_customers,
       COUNT(DISTINCT sales_person_id) AS no_sales_persons,
       CAST(SUM(CAST(ROUND(total_due, 0) AS BIGINT)) AS BIGINT) AS total_w_tax
FROM ({_SOLD_ORDERS_SQL}) s
GROUP BY order_month, territory_group
"""

ONLINE_OFFLINE_MONTHLY_SALES_SQL = """
SELECT last_day(CAST(h.order_date AS DATE)) AS order_month,
       t.country_region_code, t.name AS region, h.online_order_flag,
       COUNT(*) AS number_orders,
       COUNT(DISTINCT h.customer_id) AS number_customers,
       COUNT(DISTINCT h.sales_person_id) AS no_sales_persons,
       CAST(SUM(CAST(ROUND(h.total_due, 0) AS BIGINT)) AS BIGINT) AS total_w_tax
FROM salesorderheader h JOIN salesterritory t ON h.territory_id = t.territory_id
GROUP BY 1, 2, 3, 4
"""

TERRITORY_SALES_SHARE_SQL = f"""
SELECT order_month, country_region_code, region, total_w_tax,
       CASE WHEN total_w_tax IS NULL OR s IS NULL OR s = 0 THEN NULL
            ELSE CAST(total_w_tax AS DOUBLE) / CAST(s AS DOUBLE) END AS share
FROM (
    SELECT m.*, SUM(total_w_tax) OVER (PARTITION BY order_month, country_region_code) AS s
    FROM ({MONTHLY_SALES_SQL}) m
) x
"""

SALESPERSON_MONTHLY_ACTIVITY_SQL = """
SELECT sales_person_id, last_day(CAST(order_date AS DATE)) AS order_month,
       COUNT(*) AS number_orders,
       COUNT(DISTINCT customer_id) AS number_customers,
       COUNT(DISTINCT territory_id) AS number_territories,
       CAST(SUM(total_due) AS DECIMAL(29,4)) AS total_due
FROM salesorderheader
WHERE sales_person_id IS NOT NULL
GROUP BY 1, 2
"""

HOME_VS_SOLD_TERRITORY_SQL = """
SELECT c.territory_id AS home_territory_id, h.territory_id AS sold_territory_id,
       COUNT(*) AS orders, COUNT(DISTINCT h.customer_id) AS customers,
       CAST(SUM(h.total_due) AS DECIMAL(29,4)) AS total_due
FROM salesorderheader h JOIN customer_account c ON h.customer_id = c.customer_id
GROUP BY 1, 2
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
WITH bounds AS (
    SELECT date_trunc('month', MIN(CAST(order_date AS DATE))) AS lo,
           date_trunc('month', MAX(CAST(order_date AS DATE))) AS hi
    FROM salesorderheader
),
months AS (
    SELECT last_day(CAST(m AS DATE)) AS order_month
    FROM bounds, LATERAL unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS g(m)
    WHERE lo IS NOT NULL
),
days AS (
    SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS d
    FROM salesorderheader WHERE order_date IS NOT NULL
)
SELECT m.order_month,
       CAST((SELECT COUNT(DISTINCT customer_id) FROM days
             WHERE d BETWEEN m.order_month - INTERVAL 364 DAY AND m.order_month) AS BIGINT)
           AS active_customers
FROM months m
"""
