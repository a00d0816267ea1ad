"""Tax statistics per province, territory and country, and tax-enriched sales.

The source's tax report joins every order to every tax row of its
territory's provinces, so an order's revenue counts once per matching tax
row.  Here the geography side (fixed size) is first reduced to one row per
(territory, tax rate) carrying how many tax rows have that rate.  Orders are
aggregated per territory first, and only the aggregated rows meet the rates.
The result is identical.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import half_up_ratio
from ledgerline.operators import small_lookup, with_rank, with_running_total
from ledgerline.plans.sales import (
    MONTHLY_COLUMNS,
    MONTHLY_SALES_RANKED_SQL,
    REGION,
    ranked_months,
    sold_orders,
)
from ledgerline.sources import as_tables

Tables = str | Mapping[str, DataFrame]


def _matched_provinces(t: Mapping[str, DataFrame]) -> DataFrame:
    """Provinces whose territory has the same id and country; others are dropped."""
    territories = t["salesterritory"].select(
        "territory_id",
        F.col("name").alias("region"),
        "country_region_code",
        "territory_group",
    )
    provinces = t["stateprovince"].select(
        "state_province_id",
        F.col("name").alias("province"),
        "territory_id",
        "country_region_code",
    )
    return provinces.join(territories, ["territory_id", "country_region_code"])


def territory_province_map(spark: SparkSession, tables: Tables) -> DataFrame:
    """Provinces with the sales territory whose id and country both match."""
    t = as_tables(spark, tables)
    return _matched_provinces(t).select(
        "state_province_id",
        "province",
        "territory_id",
        "region",
        "country_region_code",
        "territory_group",
    )


def territory_tax_multipliers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per territory and tax rate: how many tax rows of its provinces carry that rate."""
    t = as_tables(spark, tables)
    taxes = t["salestaxrate"].select("state_province_id", "tax_rate")
    return (
        _matched_provinces(t)
        .join(taxes, "state_province_id")
        .groupBy("territory_id", "region", "country_region_code", "tax_rate")
        .agg(F.count(F.lit(1)).alias("tax_rows"))
    )


def province_tax_rows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Every province with its number of tax rows and distinct rates (0 when none)."""
    t = as_tables(spark, tables)
    counts = t["salestaxrate"].groupBy("state_province_id").agg(
        F.count(F.lit(1)).alias("tax_rows"),
        F.count_distinct("tax_rate").cast("bigint").alias("distinct_rates"),
    )
    return (
        t["stateprovince"]
        .select("state_province_id", "country_region_code")
        .join(counts, "state_province_id", "left")
        .select(
            "state_province_id",
            "country_region_code",
            F.coalesce("tax_rows", F.lit(0)).cast("bigint").alias("tax_rows"),
            F.coalesce("distinct_rates", F.lit(0)).cast("bigint").alias("distinct_rates"),
        )
    )


def province_max_tax_rate(spark: SparkSession, tables: Tables) -> DataFrame:
    """The highest tax rate of each province that has tax rows, with its country."""
    t = as_tables(spark, tables)
    highest = t["salestaxrate"].groupBy("state_province_id").agg(
        F.max("tax_rate").alias("max_tax_rate")
    )
    countries = t["stateprovince"].select("state_province_id", "country_region_code")
    return highest.join(countries, "state_province_id", "left").select(
        "state_province_id", "country_region_code", "max_tax_rate"
    )


def tax_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per country: matched provinces, how many have a tax row, and the share (2 decimals)."""
    t = as_tables(spark, tables)
    taxed = t["salestaxrate"].select("state_province_id").distinct().withColumn("taxed", F.lit(True))
    counts = (
        _matched_provinces(t)
        .join(taxed, "state_province_id", "left")
        .groupBy("country_region_code")
        .agg(
            F.count_distinct(F.when(F.col("taxed"), F.col("state_province_id")))
            .cast("bigint")
            .alias("province_with_tax"),
            F.count_distinct("state_province_id").cast("bigint").alias("province"),
        )
    )
    return counts.withColumn(
        "perc_provinces_w_tax", half_up_ratio("province_with_tax", "province")
    )


def country_tax_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per country: mean of each taxed province's highest rate, and the taxed share."""
    t = as_tables(spark, tables)
    highest = t["salestaxrate"].groupBy("state_province_id").agg(F.max("tax_rate").alias("rate"))
    means = (
        _matched_provinces(t)
        .join(highest, "state_province_id", "left")
        .groupBy("country_region_code")
        .agg(F.sum("rate").alias("rate_sum"), F.count("rate").alias("rate_count"))
        .select(
            "country_region_code",
            F.when(
                F.col("rate_count") > 0,
                F.col("rate_sum").cast("double") / F.col("rate_count"),
            ).alias("mean_tax_rate"),
        )
    )
    coverage = tax_coverage(spark, t).select("country_region_code", "perc_provinces_w_tax")
    return means.join(coverage, "country_region_code").select(
        "country_region_code", "mean_tax_rate", "perc_provinces_w_tax"
    )


def monthly_sales_by_tax_rate(spark: SparkSession, tables: Tables) -> DataFrame:
    """Monthly sales per region and tax rate; revenue counts once per matching tax row.

    Orders are aggregated before they meet the tax rates.  Revenue is summed
    per month and territory and then multiplied.  Distinct orders, customers
    and salespeople can't be added up over territories, so they are counted
    per set of territories that share a rate: one set for a region with one
    territory, whatever its number of rates.

    The three distinct counts come from one exploded (kind, id) column and a
    single distinct aggregate, which Spark plans in two phases hashed on the
    id, so even a very large month and region is spread over many tasks.
    """
    t = as_tables(spark, tables)
    multipliers = territory_tax_multipliers(spark, t)
    rates = multipliers.groupBy(*REGION, "tax_rate").agg(
        F.array_join(F.sort_array(F.collect_set("territory_id")), ",").alias("territories")
    )
    sets = small_lookup(
        multipliers.join(rates, [*REGION, "tax_rate"]).select("territory_id", "territories").distinct(),
        bound=t["salestaxrate"],
    )
    sold = sold_orders(t, extra=("sales_order_id",))
    keys = ["order_month", *REGION, "tax_rate"]

    revenue = (
        sold.groupBy("order_month", "territory_id", *REGION)
        .agg(F.sum("total_due").alias("territory_total"))
        .join(small_lookup(multipliers.select("territory_id", "tax_rate", "tax_rows"), bound=t["salestaxrate"]), "territory_id")
        .select(
            *keys,
            F.lit("r").alias("kind"),
            F.lit(None).cast("bigint").alias("n"),
            (F.col("territory_total") * F.col("tax_rows")).cast("decimal(38,4)").alias("revenue"),
        )
    )
    ids = F.array(
        F.struct(F.lit("o").alias("kind"), F.col("sales_order_id").alias("id")),
        F.struct(F.lit("c").alias("kind"), F.col("customer_id").alias("id")),
        F.struct(F.lit("s").alias("kind"), F.col("sales_person_id").alias("id")),
    )
    counts = (
        sold.join(sets, "territory_id")
        .select("order_month", *REGION, "territories", F.explode(ids).alias("e"))
        .where("e.id IS NOT NULL")
        .groupBy("order_month", *REGION, "territories", F.col("e.kind").alias("kind"))
        .agg(F.count_distinct("e.id").cast("bigint").alias("n"))
        .join(small_lookup(rates, bound=t["salestaxrate"]), [*REGION, "territories"])
        .select(*keys, "kind", "n", F.lit(None).cast("decimal(38,4)").alias("revenue"))
    )

    def count_of(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("bigint")

    return (
        counts.unionByName(revenue)
        .groupBy(*keys)
        .agg(
            count_of("o").alias("number_orders"),
            count_of("c").alias("number_customers"),
            count_of("s").alias("no_sales_persons"),
            F.sum("revenue").cast("decimal(29,4)").alias("total_w_tax"),
        )
    )


def monthly_sales_with_tax(spark: SparkSession, tables: Tables) -> DataFrame:
    """Ranked monthly sales with the country's mean tax rate and taxed-province share.

    Keeps the source report's behaviour: revenue multiplied by matching tax
    rows, one row per tax rate before the rate is dropped and identical rows
    merge, mean rate over those rows, and a dense rank on the exact total.
    """
    t = as_tables(spark, tables)
    coverage = small_lookup(
        tax_coverage(spark, t).select("country_region_code", "perc_provinces_w_tax"),
        bound=t["stateprovince"],
    )
    by_country = Window.partitionBy("country_region_code")
    rows = (
        monthly_sales_by_tax_rate(spark, t)
        .join(coverage, "country_region_code")
        .withColumn("exact_total", F.col("total_w_tax"))
        .withColumn("total_w_tax", F.round("exact_total", 0).cast("bigint"))
        .withColumn(
            "mean_tax_rate",
            F.sum("tax_rate").over(by_country).cast("double") / F.count("tax_rate").over(by_country),
        )
    )
    rows = with_rank(rows, "exact_total", REGION, "country_sales_rank", dense=True)
    rows = with_running_total(rows, "total_w_tax", REGION, "order_month", "cumulative_sum")
    return (
        rows.select(
            *MONTHLY_COLUMNS,
            "country_sales_rank",
            "cumulative_sum",
            "mean_tax_rate",
            "perc_provinces_w_tax",
        )
        .distinct()
        .orderBy("country_region_code", "region", "country_sales_rank")
    )


def monthly_sales_with_tax_exact(spark: SparkSession, tables: Tables) -> DataFrame:
    """``monthly_sales_ranked`` with the country tax profile attached; no tax fan-out."""
    t = as_tables(spark, tables)
    profile = small_lookup(country_tax_profile(spark, t), bound=t["stateprovince"])
    return (
        ranked_months(spark, t)
        .join(profile, "country_region_code", "left")
        .select(
            *MONTHLY_COLUMNS,
            "country_sales_rank",
            "cumulative_sum",
            "mean_tax_rate",
            "perc_provinces_w_tax",
        )
        .orderBy(
            "country_region_code",
            "region",
            "country_sales_rank",
            F.col("order_month").asc_nulls_first(),
        )
    )


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (used as a test oracle).
# ---------------------------------------------------------------------------

_MATCHED_PROVINCES_SQL = """
    SELECT sp.state_province_id, sp.name AS province, st.territory_id, st.name AS region,
           st.country_region_code, st.territory_group
    FROM stateprovince sp JOIN salesterritory st
      ON st.territory_id = sp.territory_id AND st.country_region_code = sp.country_region_code
"""

TERRITORY_PROVINCE_MAP_SQL = _MATCHED_PROVINCES_SQL

TERRITORY_TAX_MULTIPLIERS_SQL = f"""
SELECT p.territory_id, p.region, p.country_region_code, tr.tax_rate, COUNT(*) AS tax_rows
FROM ({_MATCHED_PROVINCES_SQL}) p JOIN salestaxrate tr ON tr.state_province_id = p.state_province_id
GROUP BY 1, 2, 3, 4
"""

PROVINCE_TAX_ROWS_SQL = """
SELECT sp.state_province_id, sp.country_region_code,
       COUNT(tr.state_province_id) AS tax_rows, COUNT(DISTINCT tr.tax_rate) AS distinct_rates
FROM stateprovince sp LEFT JOIN salestaxrate tr ON tr.state_province_id = sp.state_province_id
GROUP BY sp.state_province_id, sp.country_region_code
"""

PROVINCE_MAX_TAX_RATE_SQL = """
SELECT tr.state_province_id, MAX(sp.country_region_code) AS country_region_code,
       MAX(tr.tax_rate) AS max_tax_rate
FROM salestaxrate tr LEFT JOIN stateprovince sp ON tr.state_province_id = sp.state_province_id
GROUP BY tr.state_province_id
"""

TAX_COVERAGE_SQL = f"""
SELECT country_region_code, province_with_tax, province,
       CAST((200 * province_with_tax + province) // (2 * province) AS DOUBLE) / 100 AS perc_provinces_w_tax
FROM (
    SELECT country_region_code, COUNT(*) AS province,
           COUNT(*) FILTER (state_province_id IN (SELECT state_province_id FROM salestaxrate)) AS province_with_tax
    FROM ({_MATCHED_PROVINCES_SQL}) GROUP BY country_region_code
)
"""

COUNTRY_TAX_PROFILE_SQL = f"""
WITH highest AS (SELECT state_province_id, MAX(tax_rate) AS r FROM salestaxrate GROUP BY 1),
means AS (
    SELECT p.country_region_code,
           CASE WHEN COUNT(h.r) > 0 THEN CAST(SUM(h.r) AS DOUBLE) / COUNT(h.r) END AS mean_tax_rate
    FROM ({_MATCHED_PROVINCES_SQL}) p LEFT JOIN highest h ON h.state_province_id = p.state_province_id
    GROUP BY p.country_region_code
)
SELECT m.country_region_code, m.mean_tax_rate, c.perc_provinces_w_tax
FROM means m JOIN ({TAX_COVERAGE_SQL}) c ON c.country_region_code = m.country_region_code
"""

MONTHLY_SALES_BY_TAX_RATE_SQL = f"""
SELECT last_day(CAST(order_date AS DATE)) AS order_month, country_region_code, region, tax_rate,
       COUNT(DISTINCT sales_order_id) AS number_orders,
       COUNT(DISTINCT customer_id) AS number_customers,
       COUNT(DISTINCT sales_person_id) AS no_sales_persons,
       CAST(SUM(total_due * tax_rows) AS DECIMAL(29,4)) AS total_w_tax
FROM ({TERRITORY_TAX_MULTIPLIERS_SQL}) JOIN salesorderheader USING (territory_id)
GROUP BY ALL
"""

MONTHLY_SALES_WITH_TAX_SQL = f"""
WITH by_rate AS (
    SELECT *, CAST(ROUND(total_w_tax, 0) AS BIGINT) AS whole FROM ({MONTHLY_SALES_BY_TAX_RATE_SQL})
),
rates AS (
    SELECT country_region_code, CAST(SUM(tax_rate) AS DOUBLE) / COUNT(tax_rate) AS mean_tax_rate
    FROM by_rate GROUP BY country_region_code
),
placed AS (
    SELECT *, DENSE_RANK() OVER (region_rows ORDER BY total_w_tax DESC NULLS LAST) AS place,
           SUM(whole) OVER (region_rows ORDER BY order_month ASC NULLS FIRST) AS so_far
    FROM by_rate WINDOW region_rows AS (PARTITION BY country_region_code, region)
)
SELECT DISTINCT order_month, country_region_code, region, number_orders, number_customers, no_sales_persons,
       whole AS total_w_tax, CAST(place AS BIGINT) AS country_sales_rank, CAST(so_far AS BIGINT) AS cumulative_sum,
       mean_tax_rate, perc_provinces_w_tax
FROM placed JOIN rates USING (country_region_code) JOIN ({TAX_COVERAGE_SQL}) USING (country_region_code)
ORDER BY country_region_code, region, country_sales_rank
"""

MONTHLY_SALES_WITH_TAX_EXACT_SQL = f"""
SELECT r.order_month, r.country_region_code, r.region, r.number_orders, r.number_customers,
       r.no_sales_persons, r.total_w_tax, r.country_sales_rank, r.cumulative_sum,
       p.mean_tax_rate, p.perc_provinces_w_tax
FROM ({MONTHLY_SALES_RANKED_SQL}) r
LEFT JOIN ({COUNTRY_TAX_PROFILE_SQL}) p ON p.country_region_code = r.country_region_code
ORDER BY r.country_region_code, r.region, r.country_sales_rank, r.order_month NULLS FIRST
"""
