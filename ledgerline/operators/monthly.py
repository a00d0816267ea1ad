"""Monthly order figures: counts, distinct counts and revenue per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import whole_units


def monthly_rollup(
    rows: DataFrame,
    keys: Sequence[str],
    revenue: str = "rounded",
    approximate: bool = False,
    rsd: float = 0.01,
) -> DataFrame:
    """Aggregate order rows into one row per group.

    ``rows`` carries the group ``keys`` plus ``customer_id``,
    ``sales_person_id`` and ``total_due``.  Every row counts as one order
    (repeated loads included).  Distinct counts ignore NULLs.

    ``revenue='rounded'`` sums each order's total rounded half away from
    zero (a 64-bit integer); ``'exact'`` sums the unrounded decimals.
    Either is NULL when every total in the group is NULL.

    With ``approximate=True`` the two distinct counts use HyperLogLog++
    sketches (``approx_count_distinct``), which merge map-side and never
    gather a group's ids in one place; the estimate is capped at the
    group's row count, which is an exact upper bound.
    """
    if revenue == "rounded":
        total = F.sum(whole_units("total_due")).cast("bigint")
    elif revenue == "exact":
        total = F.sum("total_due").cast("decimal(29,4)")
    else:
        raise ValueError(f"revenue must be 'rounded' or 'exact', not {revenue!r}")

    if approximate:
        customers = F.approx_count_distinct("customer_id", rsd)
        sales_persons = F.approx_count_distinct("sales_person_id", rsd)
    else:
        customers = F.count_distinct("customer_id")
        sales_persons = F.count_distinct("sales_person_id")

    out = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("number_orders"),
        customers.cast("bigint").alias("number_customers"),
        sales_persons.cast("bigint").alias("no_sales_persons"),
        total.alias("total_w_tax"),
    )
    if approximate:
        out = out.withColumn(
            "number_customers", F.least("number_customers", "number_orders")
        ).withColumn("no_sales_persons", F.least("no_sales_persons", "number_orders"))
    return out


def month_range(dates: DataFrame, column: str = "order_date") -> DataFrame:
    """Every calendar month end from the earliest to the latest non-NULL date.

    The bounds are one aggregate row, so the exploded range holds one row
    per month however large ``dates`` is.  No row when all dates are NULL.
    """
    bounds = dates.agg(
        F.trunc(F.to_date(F.min(column)), "MM").alias("first_month"),
        F.trunc(F.to_date(F.max(column)), "MM").alias("last_month"),
    ).where(F.col("first_month").isNotNull())
    return bounds.select(
        F.explode(
            F.transform(
                F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH")), F.last_day
            )
        ).alias("order_month")
    )
