"""Order-level rollups, de-duplication and the revision merge.

The order header table is loaded with repeated rows (exact copies), and a
feed of later revisions updates, inserts and deletes orders.  The merge
keeps, per order, the row with the highest revision number over both
tables, a revision winning a tie with a header row.  It is a window
``row_number() = 1`` partitioned by order id; Spark applies the limit per
task before the shuffle, so copies and superseded revisions are dropped
map-side.  Order ids are evenly spread, so there is no hot key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import activity_status, minus_days, month_end, whole_units
from ledgerline.operators import latest_per_key, monthly_rollup
from ledgerline.sources import as_tables
from ledgerline.sources.schemas import ORDER_COLUMNS

Tables = str | Mapping[str, DataFrame]


def order_month_bucket(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each order header row with the last day of its order month."""
    t = as_tables(spark, tables)
    return t["salesorderheader"].select("sales_order_id", month_end("order_date").alias("order_month"))


def order_whole_units(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each order header row's total rounded to whole units, halves away from zero."""
    t = as_tables(spark, tables)
    return t["salesorderheader"].select("sales_order_id", whole_units("total_due").alias("total_whole"))


def customer_order_stats(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per customer id: order rows, total with tax and last order date (repeats count)."""
    t = as_tables(spark, tables)
    return t["salesorderheader"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("number_of_orders"),
        F.sum("total_due").cast("decimal(29,4)").alias("total_amount"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_status_all(spark: SparkSession, tables: Tables, days: int = 365) -> DataFrame:
    """Active/Inactive for every customer id against the latest order in the whole table."""
    t = as_tables(spark, tables)
    orders = t["salesorderheader"]
    anchor = orders.agg(F.max("order_date")).scalar()
    return (
        orders.groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
        .withColumn("status", activity_status("last_order_date", minus_days(anchor, days)))
    )


def dedup_sales_orders(spark: SparkSession, tables: Tables) -> DataFrame:
    """Every distinct order header row exactly once, all columns unchanged."""
    t = as_tables(spark, tables)
    return t["salesorderheader"].select(*ORDER_COLUMNS).distinct()


def _change_rows(header: DataFrame, revisions: DataFrame) -> DataFrame:
    """Header rows (as upserts, lower precedence) and revision rows in one frame."""
    return header.select(
        *ORDER_COLUMNS, F.lit("upsert").alias("change_op"), F.lit(0).alias("_from_feed")
    ).unionByName(revisions.select(*ORDER_COLUMNS, "change_op", F.lit(1).alias("_from_feed")))


def winning_changes(header: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per order id, the highest revision over both inputs; a revision wins a tie."""
    return latest_per_key(
        _change_rows(header, revisions),
        ["sales_order_id"],
        [F.col("revision_number").desc_nulls_last(), F.col("_from_feed").desc()],
    )


def apply_revisions(header: DataFrame, revisions: DataFrame) -> DataFrame:
    """Current orders: winners that are not deletes, with the sixteen header columns."""
    winners = winning_changes(header, revisions)
    return winners.where(~F.col("change_op").eqNullSafe("delete")).select(*ORDER_COLUMNS)


def merge_order_revisions(spark: SparkSession, tables: Tables) -> DataFrame:
    """One current row per order after applying the revision feed's upserts and deletes."""
    t = as_tables(spark, tables)
    return apply_revisions(t["salesorderheader"], t["order_revision"])


def order_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Every state an order has had, with the period from ``valid_from`` up to ``valid_to`` in which it held.

    A row is known from its ``modified_date`` on.  It was its order's state
    unless a row that beats it was known by then.  A delete ends the state
    before it and is not a state itself.  ``valid_to`` is NULL for the
    orders of ``merge_order_revisions``.  Both windows and the removal of
    repeated rows work on one distribution by order.
    """
    t = as_tables(spark, tables)
    rows = _change_rows(t["salesorderheader"], t["order_revision"]).repartition("sales_order_id")
    rows = rows.dropDuplicates(["sales_order_id", "revision_number", "_from_feed", "modified_date"])
    strength = F.struct("revision_number", "_from_feed")
    of_order = Window.partitionBy("sales_order_id").orderBy("modified_date")
    known = of_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    states = rows.withColumn("_strongest", F.max(strength).over(known)).where(strength == F.col("_strongest"))
    states = states.withColumn("valid_to", F.lead("modified_date").over(of_order))
    others = [c for c in ORDER_COLUMNS if c not in ("sales_order_id", "revision_number", "modified_date")]
    kept = states.where(~F.col("change_op").eqNullSafe("delete"))
    return kept.select("sales_order_id", "revision_number", F.col("modified_date").alias("valid_from"), "valid_to", *others)


def order_revision_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per order in the revision feed: header and final revision, stale count and outcome."""
    t = as_tables(spark, tables)
    feed = t["order_revision"].select("sales_order_id", "revision_number", "change_op").distinct()
    header = (
        t["salesorderheader"]
        .groupBy("sales_order_id")
        .agg(F.max("revision_number").alias("header_revision"))
    )
    per_order = (
        feed.join(header, "sales_order_id", "left")
        .groupBy("sales_order_id")
        .agg(
            F.first("header_revision").alias("header_revision"),
            F.count(F.lit(1)).alias("revisions"),
            F.count(
                F.when(F.col("revision_number") < F.col("header_revision"), F.lit(1))
            ).alias("stale"),
            F.max("revision_number").alias("feed_revision"),
            F.max_by("change_op", "revision_number").alias("feed_op"),
        )
    )
    feed_wins = F.col("header_revision").isNull() | (F.col("feed_revision") >= F.col("header_revision"))
    outcome = (
        F.when(feed_wins & (F.col("feed_op") == "delete"), "deleted")
        .when(F.col("header_revision").isNull(), "inserted")
        .when(feed_wins, "updated")
        .otherwise("unchanged")
    )
    return per_order.select(
        "sales_order_id",
        "header_revision",
        F.when(feed_wins, F.col("feed_revision")).otherwise(F.col("header_revision")).alias("final_revision"),
        "revisions",
        "stale",
        outcome.alias("outcome"),
    )


def monthly_sales_current(spark: SparkSession, tables: Tables) -> DataFrame:
    """Monthly sales per region over the current orders (revisions applied, each order once)."""
    from ledgerline.plans.sales import MONTHLY_COLUMNS, REGION, sold_orders

    t = as_tables(spark, tables)
    current = apply_revisions(t["salesorderheader"], t["order_revision"])
    return monthly_rollup(sold_orders(t, current), ["order_month", *REGION]).select(*MONTHLY_COLUMNS)


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (used as a test oracle).
# ---------------------------------------------------------------------------

_ORDER_LIST = ", ".join(ORDER_COLUMNS)

ORDER_MONTH_BUCKET_SQL = """
SELECT sales_order_id, last_day(CAST(order_date AS DATE)) AS order_month FROM salesorderheader
"""

ORDER_WHOLE_UNITS_SQL = """
SELECT sales_order_id, CAST(ROUND(total_due, 0) AS BIGINT) AS total_whole FROM salesorderheader
"""

CUSTOMER_ORDER_STATS_SQL = """
SELECT customer_id, COUNT(*) AS number_of_orders,
       CAST(SUM(total_due) AS DECIMAL(29,4)) AS total_amount, MAX(order_date) AS last_order_date
FROM salesorderheader GROUP BY customer_id
"""

CUSTOMER_STATUS_ALL_SQL = """
SELECT customer_id, MAX(order_date) AS last_order_date,
       CASE WHEN MAX(order_date) < (SELECT MAX(order_date) FROM salesorderheader) - INTERVAL 365 DAY
            THEN 'Inactive' ELSE 'Active' END AS status
FROM salesorderheader GROUP BY customer_id
"""

DEDUP_SALES_ORDERS_SQL = f"SELECT DISTINCT {_ORDER_LIST} FROM salesorderheader"

_WINNERS_SQL = f"""
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY sales_order_id
                                     ORDER BY revision_number DESC, from_feed DESC) AS rn
        FROM (
            SELECT {_ORDER_LIST}, 'upsert' AS change_op, 0 AS from_feed FROM salesorderheader
            UNION ALL
            SELECT {_ORDER_LIST}, change_op, 1 AS from_feed FROM order_revision
        ) u
    ) w WHERE rn = 1
"""

MERGE_ORDER_REVISIONS_SQL = f"""
SELECT {_ORDER_LIST} FROM ({_WINNERS_SQL}) w
WHERE change_op IS DISTINCT FROM 'delete'
"""

ORDER_HISTORY_SQL = f"""
WITH rows AS (
    SELECT DISTINCT {_ORDER_LIST}, 'upsert' AS change_op, 0 AS from_feed FROM salesorderheader
    UNION ALL
    SELECT DISTINCT {_ORDER_LIST}, change_op, 1 AS from_feed FROM order_revision
),
states AS (
    SELECT * FROM rows r WHERE NOT EXISTS (
        SELECT 1 FROM rows b
        WHERE b.sales_order_id = r.sales_order_id AND b.modified_date <= r.modified_date
          AND (b.revision_number > r.revision_number OR (b.revision_number = r.revision_number AND b.from_feed > r.from_feed))
    )
),
periods AS (SELECT *, LEAD(modified_date) OVER (PARTITION BY sales_order_id ORDER BY modified_date) AS valid_to FROM states)
SELECT sales_order_id, revision_number, modified_date AS valid_from, valid_to,
       {", ".join(c for c in ORDER_COLUMNS if c not in ("sales_order_id", "revision_number", "modified_date"))}
FROM periods WHERE change_op IS DISTINCT FROM 'delete'
"""

ORDER_REVISION_AUDIT_SQL = f"""
WITH feed AS (SELECT DISTINCT sales_order_id, revision_number FROM order_revision),
hdr AS (SELECT sales_order_id, MAX(revision_number) AS header_revision
        FROM salesorderheader GROUP BY 1),
win AS ({_WINNERS_SQL})
SELECT f.sales_order_id, h.header_revision, w.revision_number AS final_revision,
       COUNT(*) AS revisions,
       COUNT(*) FILTER (WHERE f.revision_number < h.header_revision) AS stale,
       CASE WHEN w.change_op = 'delete' THEN 'deleted'
            WHEN h.header_revision IS NULL THEN 'inserted'
            WHEN w.from_feed = 1 THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM feed f
LEFT JOIN hdr h ON h.sales_order_id = f.sales_order_id
JOIN win w ON w.sales_order_id = f.sales_order_id
GROUP BY f.sales_order_id, h.header_revision, w.revision_number, w.change_op, w.from_feed
"""

MONTHLY_SALES_CURRENT_SQL = f"""
SELECT last_day(CAST(c.order_date AS DATE)) AS order_month, t.country_region_code,
       t.name AS region, COUNT(*) AS number_orders,
       COUNT(DISTINCT c.customer_id) AS number_customers,
       COUNT(DISTINCT c.sales_person_id) AS no_sales_persons,
       CAST(SUM(CAST(ROUND(c.total_due, 0) AS BIGINT)) AS BIGINT) AS total_w_tax
FROM ({MERGE_ORDER_REVISIONS_SQL}) c JOIN salesterritory t ON c.territory_id = t.territory_id
GROUP BY 1, 2, 3
"""
