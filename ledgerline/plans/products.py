"""What is sold: products per month and region, products bought together, and lines against headers.

Order lines and order headers both grow with the business, so they are dealt
out by order, to more tasks the more rows there are; removing repeated lines,
joining the two and adding up an order's lines all happen on that one
distribution.  Products are looked up
after aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import month_end
from ledgerline.operators import distinct_lines, distinct_orders, small_lookup, tasks_for
from ledgerline.sources import as_tables
from ledgerline.sources.store import written_once

Tables = str | Mapping[str, DataFrame]


def _lines_total() -> Column:
    """What lines cost before tax, as an exact decimal."""
    return F.sum(F.col("order_qty").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(38,4)")


def monthly_product_sales(spark: SparkSession, tables: Tables) -> DataFrame:
    """Orders, customers, units and revenue before tax per month, sales region and product.

    Lines whose order or territory is unknown are left out; lines of an
    unknown product count under its id.  Territories of one country with the
    same name are one region.
    """
    t = as_tables(spark, tables)
    regions = small_lookup(
        t["salesterritory"].select("territory_id", "country_region_code", F.col("name").alias("region"))
    )
    tasks = tasks_for(t["salesorderdetail"])
    orders = distinct_orders(t["salesorderheader"], "customer_id", "territory_id", "order_date")
    orders = orders.repartition(tasks, "sales_order_id")
    lines = distinct_lines(t["salesorderdetail"], tasks, "product_id", "order_qty", "unit_price")
    of_order = lines.groupBy("sales_order_id", "product_id").agg(
        F.sum(F.col("order_qty").cast("bigint")).alias("quantity"), _lines_total().alias("revenue")
    )
    sold = of_order.join(orders, "sales_order_id").join(regions, "territory_id")
    keys = ["order_month", "country_region_code", "region", "product_id"]
    # First per customer, which makes the customers distinct without gathering a product's ids.
    per_customer = sold.groupBy(month_end("order_date").alias("order_month"), *keys[1:], "customer_id").agg(
        F.count("*").alias("orders"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")
    )
    months = per_customer.groupBy(*keys).agg(
        F.sum("orders").alias("number_orders"),
        F.count("customer_id").alias("number_customers"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
    )
    products = small_lookup(t["product"].select("product_id", F.col("name").alias("product_name"), "category"))
    return months.join(products, "product_id", "left").select(
        *keys, "product_name", "category", "number_orders", "number_customers", "quantity", "revenue"
    )


def products_bought_together(spark: SparkSession, tables: Tables) -> DataFrame:
    """Every pair of products that some order holds, with support, confidence and lift.

    Each order is reduced to its set of products and gives its pairs in the
    same step.  Pairs merge map-side, so what is shuffled is bounded by the
    catalogue, not by the orders, and a product on very many lines makes no
    partition large.  An order also pairs each product with itself, which
    counts the product's orders, and holds one pair without products, which
    counts the orders.
    """
    t = as_tables(spark, tables)
    baskets = t["salesorderdetail"].groupBy("sales_order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    pairs = baskets.select(F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "products")).alias("a"), "products")
    partners = F.when(F.col("a").isNull(), F.array(F.lit(None).cast("bigint"))).otherwise(
        F.filter("products", lambda p: p >= F.col("a"))
    )
    counts = pairs.select("a", F.explode(partners).alias("b")).groupBy("a", "b").agg(F.count("*").alias("orders"))
    counts = written_once(counts)

    def of_product(side: str) -> DataFrame:
        return counts.where("a = b").select(F.col("a").alias(side), F.col("orders").alias(f"orders_{side}"))

    names = t["product"].select("product_id", "name")
    every = counts.where("a IS NULL").select(F.col("orders").alias("all_orders"))
    found = counts.where("a < b").join(of_product("a"), "a").join(of_product("b"), "b").crossJoin(F.broadcast(every))
    for side in ("a", "b"):
        named = names.select(F.col("product_id").alias(side), F.col("name").alias(f"product_name_{side}"))
        found = found.join(named, side, "left")
    both, n, of_a, of_b = (F.col(c).cast("double") for c in ("orders", "all_orders", "orders_a", "orders_b"))
    return found.select(
        F.col("a").alias("product_id_a"),
        F.col("b").alias("product_id_b"),
        "product_name_a",
        "product_name_b",
        F.col("orders").alias("orders_together"),
        (both / n).alias("support"),
        (both / of_a).alias("confidence_a_to_b"),
        (both / of_b).alias("confidence_b_to_a"),
        (both * n / (of_a * of_b)).alias("lift"),
    )


def order_line_reconciliation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Orders whose lines don't add up to their header, lack lines, or lack a header.

    Amounts are compared as exact decimals.  ``difference`` is what the lines
    hold beyond the header, so its sum explains the whole gap between product
    and territory sales.
    """
    t = as_tables(spark, tables)
    tasks = tasks_for(t["salesorderdetail"], t["salesorderheader"])
    lines = distinct_lines(t["salesorderdetail"], tasks, "order_qty", "unit_price")
    lines = lines.groupBy("sales_order_id").agg(_lines_total().alias("lines_total"), F.lit(True).alias("has_lines"))
    orders = distinct_orders(t["salesorderheader"], "sub_total").repartition(tasks, "sales_order_id")
    orders = orders.withColumn("has_header", F.lit(True))
    both = lines.join(orders, "sales_order_id", "full")
    nothing = F.lit(0).cast("decimal(38,4)")
    issue = (
        F.when(F.col("has_lines").isNull(), "missing_lines")
        .when(F.col("has_header").isNull(), "missing_header")
        .when(~F.col("lines_total").eqNullSafe(F.col("sub_total")), "amount_mismatch")
    )
    return both.withColumn("issue", issue).where("issue IS NOT NULL").select(
        "sales_order_id",
        "issue",
        "sub_total",
        "lines_total",
        (F.coalesce("lines_total", nothing) - F.coalesce("sub_total", nothing)).cast("decimal(38,4)").alias("difference"),
    )


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (used as a test oracle).
# ---------------------------------------------------------------------------

MONTHLY_PRODUCT_SALES_SQL = """
SELECT last_day(CAST(o.order_date AS DATE)) AS order_month, r.country_region_code, r.name AS region, l.product_id,
       p.name AS product_name, p.category, COUNT(DISTINCT o.sales_order_id) AS number_orders,
       COUNT(DISTINCT o.customer_id) AS number_customers, CAST(SUM(l.order_qty) AS BIGINT) AS quantity,
       CAST(SUM(l.order_qty * l.unit_price) AS DECIMAL(38,4)) AS revenue
FROM (SELECT DISTINCT * FROM salesorderdetail) l
JOIN (SELECT DISTINCT sales_order_id, customer_id, territory_id, order_date FROM salesorderheader) o USING (sales_order_id)
JOIN salesterritory r USING (territory_id)
LEFT JOIN product p ON p.product_id = l.product_id
GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT sales_order_id, product_id FROM salesorderdetail),
of_product AS (SELECT product_id, COUNT(*) AS n, ANY_VALUE(name) AS name FROM held LEFT JOIN product USING (product_id) GROUP BY 1),
pairs AS (
    SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS n
    FROM held x JOIN held y ON y.sales_order_id = x.sales_order_id AND y.product_id > x.product_id
    GROUP BY 1, 2
),
every AS (SELECT COUNT(DISTINCT sales_order_id) AS n FROM held)
SELECT a AS product_id_a, b AS product_id_b, pa.name AS product_name_a, pb.name AS product_name_b,
       pairs.n AS orders_together, pairs.n / every.n AS support, pairs.n / pa.n AS confidence_a_to_b,
       pairs.n / pb.n AS confidence_b_to_a, pairs.n * every.n / (CAST(pa.n AS DOUBLE) * pb.n) AS lift
FROM pairs JOIN of_product pa ON pa.product_id = a JOIN of_product pb ON pb.product_id = b CROSS JOIN every
"""

ORDER_LINE_RECONCILIATION_SQL = """
WITH lines AS (
    SELECT sales_order_id, CAST(SUM(order_qty * unit_price) AS DECIMAL(38,4)) AS lines_total
    FROM (SELECT DISTINCT * FROM salesorderdetail) GROUP BY 1
),
orders AS (SELECT DISTINCT sales_order_id, sub_total FROM salesorderheader)
SELECT sales_order_id,
       CASE WHEN lines_total IS NULL THEN 'missing_lines' WHEN sub_total IS NULL THEN 'missing_header'
            ELSE 'amount_mismatch' END AS issue,
       sub_total, lines_total,
       CAST(COALESCE(lines_total, 0) - COALESCE(sub_total, 0) AS DECIMAL(38,4)) AS difference
FROM lines FULL JOIN orders USING (sales_order_id)
WHERE lines_total IS DISTINCT FROM sub_total
"""
