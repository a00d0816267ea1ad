"""Where a sales region's revenue comes from and where it is heading: customer movement and forecasts.

A region is a country and a territory name.  Territories are few, so they are
joined by broadcast, and repeated loads of an order count once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_end
from ledgerline.operators import distinct_orders, small_lookup
from ledgerline.sources import as_tables
from ledgerline.sources.store import written_once

Tables = str | Mapping[str, DataFrame]

REGION = ("country_region_code", "region")
#: Months that a forecast learns from, and months that it covers.
LEARNED_MONTHS = 36
FORECAST_MONTHS = 12


def _region_orders(t: Mapping[str, DataFrame]) -> DataFrame:
    """Dated orders of known territories, each once, with their region."""
    regions = small_lookup(t["salesterritory"].select("territory_id", "country_region_code", F.col("name").alias("region")))
    orders = distinct_orders(t["salesorderheader"], "customer_id", "territory_id", "order_date", "total_due")
    return orders.where("order_date IS NOT NULL").join(regions, "territory_id")


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(29,4)")


def revenue_by_customer_movement(spark: SparkSession, tables: Tables) -> DataFrame:
    """Customers and revenue per region and year, by how the customers moved.

    A year is twelve calendar months, the latest ending with the month of the
    latest order.  A customer is ``new`` with their first order in a region,
    ``kept`` if they ordered in the year before too, ``returned`` after a
    pause, and ``lost`` in the year after their last one.  Orders are reduced
    to one row per customer, region and year before their years are compared,
    so a customer with very many orders is no more work than others.
    """
    t = as_tables(spark, tables)
    months = _region_orders(t).groupBy(*REGION, "customer_id", month_end("order_date").alias("order_month")).agg(
        F.sum("total_due").alias("revenue")
    )
    months = written_once(months)
    latest = months.agg(F.max("order_month")).first()[0]
    # Years count backwards from 0, the latest.
    ago = F.floor(F.round(F.months_between(F.lit(latest), "order_month")) / 12).cast("int")
    years = months.groupBy(*REGION, "customer_id", (-ago).alias("year")).agg(_money(F.sum("revenue")).alias("revenue"))
    of_customer = Window.partitionBy(*REGION, "customer_id").orderBy("year")
    nothing = F.lit(0).cast("decimal(29,4)")
    years = years.select(
        *REGION,
        "year",
        "revenue",
        F.lag("year").over(of_customer).alias("last_year"),
        F.lag("revenue").over(of_customer).alias("last_revenue"),
        F.lead("year").over(of_customer).alias("next_year"),
    )
    kept = F.col("last_year") == F.col("year") - 1
    movement = F.when(F.col("last_year").isNull(), "new").when(kept, "kept").otherwise("returned")
    here = F.struct(
        F.col("year"), movement.alias("movement"), F.when(kept, F.col("last_revenue")).otherwise(nothing).alias("previous"), F.col("revenue")
    )
    gone = F.struct((F.col("year") + 1).alias("year"), F.lit("lost").alias("movement"), F.col("revenue").alias("previous"), nothing.alias("revenue"))
    stays_away = (F.col("year") < 0) & (F.coalesce("next_year", F.lit(1)) > F.col("year") + 1)
    moves = years.select(*REGION, F.explode(F.when(stays_away, F.array(here, gone)).otherwise(F.array(here))).alias("move"))
    totals = moves.groupBy("move.year", *REGION, "move.movement").agg(
        F.count("*").alias("customers"), _money(F.sum("move.previous")).alias("previous_revenue"), _money(F.sum("move.revenue")).alias("revenue")
    )
    year_end = F.last_day(F.add_months(F.lit(latest), F.col("year") * 12))
    return totals.select(year_end.alias("year_end"), *REGION, "movement", "customers", "previous_revenue", "revenue")


def project(totals: Sequence[float], months: int = FORECAST_MONTHS) -> list[float]:
    """The next ``months`` values of a monthly series, never below zero.

    A straight line through the series gives its growth.  How far each
    calendar month lies above or below the line moves the forecast half as
    far, because few years tell a season from chance.
    """
    values = np.array(totals, dtype=float)
    if not len(values):
        return [0.0] * months
    at = np.arange(len(values)) - len(values) + 1
    slope, level = np.polyfit(at, values, 1) if len(values) > 1 else (0.0, values[0])
    line = np.maximum(level + slope * at, 1.0)
    found = []
    for ahead in range(1, months + 1):
        same_month = (at - ahead) % 12 == 0
        season = (values / line)[same_month].mean() if same_month.any() else 1.0
        found.append(float(max(level + slope * ahead, 0.0) * max(1 + (season - 1) / 2, 0.0)))
    return found


def monthly_sales_forecast(spark: SparkSession, tables: Tables, last_month: dt.date | None = None) -> DataFrame:
    """Revenue with tax of each region in the twelve months after ``last_month``, beside the true figures.

    By default ``last_month`` lies twelve months before the latest order, so
    the forecast can be checked.  Growth and season are learned from the
    total of all regions, whose months vary less by chance; each region gets
    the share it had in the last twelve months.  Orders after ``last_month``
    change no forecast.
    """
    t = as_tables(spark, tables)
    monthly = _region_orders(t).groupBy(*REGION, month_end("order_date").alias("order_month")).agg(_money(F.sum("total_due")).alias("revenue"))
    monthly = written_once(monthly)
    latest = t["salesorderheader"].agg(F.last_day(F.to_date(F.max("order_date")))).first()[0] or dt.date(1970, 1, 31)
    last = F.last_day(F.lit(last_month)) if last_month else F.last_day(F.add_months(F.lit(latest), -FORECAST_MONTHS))
    ago = F.round(F.months_between(last, "order_month")).cast("int")
    known = monthly.withColumn("ago", ago).where("ago >= 0")
    # At most one row per learned month; a month without orders is 0.
    totals = {r["ago"]: float(r["total"]) for r in known.where(F.col("ago") < LEARNED_MONTHS).groupBy("ago").agg(F.sum("revenue").alias("total")).collect()}
    ahead = project([totals.get(n, 0.0) for n in range(max(totals, default=-1), -1, -1)])
    recent = F.sum(F.when(F.col("ago") < FORECAST_MONTHS, F.col("revenue")).otherwise(0)).cast("double")
    year = sum(total for n, total in totals.items() if n < FORECAST_MONTHS)
    share = recent / year if year > 0 else F.lit(0.0)
    regions = known.groupBy(*REGION).agg(share.alias("share"))
    grid = regions.select(*REGION, "share", F.posexplode(F.array(*[F.lit(v) for v in ahead])).alias("nth", "total"))
    grid = grid.select(
        *REGION,
        F.last_day(F.add_months(last, F.col("nth") + 1)).alias("order_month"),
        F.greatest(F.col("share") * F.col("total"), F.lit(0.0)).alias("forecast_revenue"),
    )
    actual = F.when(F.col("order_month") <= F.lit(latest), _money(F.col("revenue"))).alias("actual_revenue")
    return grid.join(monthly, [*REGION, "order_month"], "left").select(*REGION, "order_month", "forecast_revenue", actual)


# ---------------------------------------------------------------------------
# The same result in plain SQL over the raw tables (used as a test oracle).
# ---------------------------------------------------------------------------

REVENUE_BY_CUSTOMER_MOVEMENT_SQL = """
WITH sold AS (
    SELECT r.country_region_code, r.name AS region, customer_id, total_due, year(order_date) * 12 + month(order_date) AS m
    FROM (SELECT DISTINCT sales_order_id, customer_id, territory_id, order_date, total_due FROM salesorderheader)
    JOIN salesterritory r USING (territory_id) WHERE order_date IS NOT NULL
),
latest AS (SELECT MAX(m) AS last FROM sold),
active AS (
    SELECT country_region_code, region, customer_id, (last - m) // 12 AS ago, COALESCE(SUM(total_due), 0) AS revenue
    FROM sold CROSS JOIN latest GROUP BY ALL
),
moves AS (
    SELECT a.country_region_code, a.region, a.ago, a.revenue, COALESCE(p.revenue, 0) AS previous,
           CASE WHEN p.ago IS NOT NULL THEN 'kept'
                WHEN a.ago = MAX(a.ago) OVER (PARTITION BY a.country_region_code, a.region, a.customer_id) THEN 'new'
                ELSE 'returned' END AS movement
    FROM active a LEFT JOIN active p
      ON (p.country_region_code, p.region, p.customer_id, p.ago) = (a.country_region_code, a.region, a.customer_id, a.ago + 1)
    UNION ALL
    SELECT p.country_region_code, p.region, p.ago - 1, 0, p.revenue, 'lost'
    FROM active p ANTI JOIN active a
      ON (a.country_region_code, a.region, a.customer_id, a.ago) = (p.country_region_code, p.region, p.customer_id, p.ago - 1)
    WHERE p.ago > 0
)
SELECT last_day(make_date(CAST((last - 12 * ago - 1) // 12 AS INTEGER), CAST((last - 1) % 12 + 1 AS INTEGER), 1)) AS year_end,
       country_region_code, region, movement, COUNT(*) AS customers,
       CAST(SUM(previous) AS DECIMAL(29,4)) AS previous_revenue, CAST(SUM(revenue) AS DECIMAL(29,4)) AS revenue
FROM moves CROSS JOIN latest GROUP BY ALL
"""
