"""Batch jobs that write report tables for downstream use."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import customers, orders, sales, tax
from ledgerline.sources import as_tables
from ledgerline.sources.store import new_key, publish, read_version, work_root

Tables = str | Mapping[str, DataFrame]

# Reports written at the same time; each is its own Spark job, so the
# scheduler fills the slots one report leaves idle in its last stages.
CONCURRENT_WRITES = 4

# The eight customer and territory reports, in report order.
SALES_REPORTS: dict[str, Callable[[SparkSession, Tables], DataFrame]] = {
    "customer_overview": customers.customer_overview,
    "top_inactive_customers": customers.top_inactive_customers,
    "customer_activity_status": customers.customer_activity_status,
    "active_high_value_customers": customers.active_high_value_customers,
    "monthly_sales": sales.monthly_sales,
    "monthly_sales_cumulative": sales.monthly_sales_cumulative,
    "monthly_sales_ranked": sales.monthly_sales_ranked,
    "monthly_sales_with_tax": tax.monthly_sales_with_tax,
}


def sales_reports_batch(
    spark: SparkSession, tables: Tables, out_root: str | None = None, run_key: str | None = None
) -> DataFrame:
    """Build the eight reports and write each to its own table; return row counts.

    The two shared stages (the customer base and the exact monthly base)
    are written once under ``stages/`` and the reports that need them read
    that written table, so each stage is computed a single time and the
    reports' plans start from a short lineage.  The stages, and then the
    reports, are written as concurrent Spark jobs.  Each report becomes visible
    only when its version is fully committed, so a stopped run leaves the
    previous tables in place; rerunning with the same ``run_key`` skips
    stages and reports that run already committed.
    """
    t = as_tables(spark, tables)
    root = (out_root or work_root(spark)) + "/reports"
    key = run_key or new_key()
    stages = {
        "customer_base": lambda: customers.customer_base(spark, t),
        "monthly_territory_base": lambda: sales.monthly_territory_base(spark, t),
    }
    with ThreadPoolExecutor(max_workers=len(stages)) as pool:
        base, monthly_base = pool.map(
            lambda name: read_version(spark, publish(stages[name](), f"{root}/stages/{name}", key=key)),
            stages,
        )
    builds: dict[str, Callable[[], DataFrame]] = {
        "customer_overview": lambda: customers.overview_from_base(base),
        "top_inactive_customers": lambda: customers.top_inactive_from_base(base),
        "customer_activity_status": lambda: customers.activity_status_from_base(base),
        "active_high_value_customers": lambda: customers.active_high_value_customers(spark, t),
        "monthly_sales": lambda: sales.monthly_sales(spark, t),
        "monthly_sales_cumulative": lambda: sales.cumulative_from_base(monthly_base),
        "monthly_sales_ranked": lambda: sales.ranked_from_base(monthly_base),
        "monthly_sales_with_tax": lambda: tax.monthly_sales_with_tax(spark, t),
    }

    def write(name: str) -> tuple[str, int]:
        path = publish(builds[name](), f"{root}/{name}", key=key)
        return name, read_version(spark, path).count()

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        counts = list(pool.map(write, SALES_REPORTS))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def customer_profile_export(
    spark: SparkSession, tables: Tables, out_root: str | None = None, run_key: str | None = None
) -> DataFrame:
    """Write one folder per home country of fan-out-free customer profiles with status.

    Returns one row per country written with its number of customers, read
    back from the written folders.
    """
    t = as_tables(spark, tables)
    root = (out_root or work_root(spark)) + "/customer_profiles"
    profiles = customers.customer_activity_status_exact(spark, t)
    path = publish(profiles, root, key=run_key, partition_by=["country"])
    written = read_version(spark, path)
    return written.groupBy("country").agg(F.count(F.lit(1)).alias("customers"))


def dedup_sales_orders_job(
    spark: SparkSession, tables: Tables, out_root: str | None = None, run_key: str | None = None
) -> DataFrame:
    """Write the de-duplicated order headers as a table and return it."""
    t = as_tables(spark, tables)
    root = (out_root or work_root(spark)) + "/dedup_orders"
    path = publish(orders.dedup_sales_orders(spark, t), root, key=run_key)
    return read_version(spark, path)


def merge_order_revisions_job(
    spark: SparkSession, tables: Tables, out_root: str | None = None, run_key: str | None = None
) -> DataFrame:
    """Apply the revision feed and write the current orders table; return it.

    The merge is a pure function of the header and the whole feed, so
    applying the same revisions again, or resuming, yields the same table.
    """
    t = as_tables(spark, tables)
    root = (out_root or work_root(spark)) + "/current_orders"
    path = publish(orders.merge_order_revisions(spark, t), root, key=run_key)
    return read_version(spark, path)


def order_history_job(
    spark: SparkSession, tables: Tables, out_root: str | None = None, run_key: str | None = None
) -> DataFrame:
    """Write every state that orders have had, with its period, and return the table."""
    t = as_tables(spark, tables)
    root = (out_root or work_root(spark)) + "/order_history"
    path = publish(orders.order_history(spark, t), root, key=run_key)
    return read_version(spark, path)


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (used as a test oracle).
# ---------------------------------------------------------------------------

SALES_REPORTS_BATCH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, COUNT(*) AS row_count FROM ({sql}) r"
    for name, sql in [
        ("customer_overview", customers.CUSTOMER_OVERVIEW_SQL),
        ("top_inactive_customers", customers.TOP_INACTIVE_CUSTOMERS_SQL),
        ("customer_activity_status", customers.CUSTOMER_ACTIVITY_STATUS_SQL),
        ("active_high_value_customers", customers.ACTIVE_HIGH_VALUE_CUSTOMERS_SQL),
        ("monthly_sales", sales.MONTHLY_SALES_SQL),
        ("monthly_sales_cumulative", sales.MONTHLY_SALES_CUMULATIVE_SQL),
        ("monthly_sales_ranked", sales.MONTHLY_SALES_RANKED_SQL),
        ("monthly_sales_with_tax", tax.MONTHLY_SALES_WITH_TAX_SQL),
    ]
)

CUSTOMER_PROFILE_EXPORT_SQL = f"""
SELECT country, COUNT(*) AS customers
FROM ({customers.CUSTOMER_ACTIVITY_STATUS_EXACT_SQL}) s
GROUP BY country
"""
