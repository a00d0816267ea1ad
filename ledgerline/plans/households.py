"""Households: individual customers who share an address.

Customers with the same address are tied to its smallest customer, so a block
of flats gives one link per customer, and chains of shared addresses are
followed by connected components.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import connected_components, links_within_groups
from ledgerline.sources import as_tables
from ledgerline.sources.store import written_once

Tables = str | Mapping[str, DataFrame]


def _comparable(text: str) -> Column:
    """Lower case with single spaces and none at the ends; NULL reads as blank."""
    return F.coalesce(F.trim(F.regexp_replace(F.lower(text), "[ \\t\\n\\f\\r]+", " ")), F.lit(""))


def customer_households(spark: SparkSession, tables: Tables) -> DataFrame:
    """Every individual customer's household and its number of members.

    Two customers share a household if they have the same address text, city
    and province, or if a chain of such pairs joins them.  An address without
    a first line joins nobody.  The household is named by its smallest
    customer id.
    """
    t = as_tables(spark, tables)
    customers = t["customer_account"].where("customer_type = 'I'").select("customer_id")
    addresses = t["address"].select(
        "address_id",
        _comparable("address_line1").alias("line1"),
        _comparable("address_line2").alias("line2"),
        _comparable("city").alias("city"),
        "state_province_id",
    )
    homes = (
        t["customeraddress"]
        .select("customer_id", "address_id")
        .join(customers, "customer_id", "left_semi")
        .join(addresses.where("line1 <> ''"), "address_id")
    )
    links = links_within_groups(homes, ["line1", "line2", "city", "state_province_id"], "customer_id")
    joined = written_once(connected_components(links))
    # The smallest customer of a household is in no row of ``joined``.
    sizes = written_once(joined.groupBy("component_id").agg((F.count("*") + 1).alias("members")))
    placed = joined.join(sizes, "component_id").union(sizes.select("component_id", F.col("component_id").alias("id"), "members"))
    return customers.join(placed, F.col("customer_id") == F.col("id"), "left").select(
        "customer_id",
        F.coalesce("component_id", "customer_id").alias("household_id"),
        F.coalesce("members", F.lit(1)).cast("bigint").alias("members"),
    )


# The same households in plain SQL, following links one step at a time (used as a test oracle).
CUSTOMER_HOUSEHOLDS_SQL = r"""
WITH RECURSIVE customers AS (SELECT customer_id FROM customer_account WHERE customer_type = 'I'),
cleaned AS (
    SELECT address_id, state_province_id,
           trim(regexp_replace(lower(address_line1), '[ \t\n\f\r]+', ' ', 'g')) AS line1,
           trim(regexp_replace(lower(coalesce(address_line2, '')), '[ \t\n\f\r]+', ' ', 'g')) AS line2,
           trim(regexp_replace(lower(city), '[ \t\n\f\r]+', ' ', 'g')) AS city
    FROM address
),
homes AS (
    SELECT DISTINCT customer_id, line1, line2, city, state_province_id
    FROM customers JOIN customeraddress USING (customer_id) JOIN cleaned USING (address_id)
    WHERE line1 <> ''
),
pairs AS (
    SELECT DISTINCT x.customer_id AS customer_id, y.customer_id AS other
    FROM homes x JOIN homes y USING (line1, line2, city, state_province_id)
),
reached AS (
    SELECT customer_id, customer_id AS other FROM customers
    UNION
    SELECT reached.customer_id, pairs.other FROM reached JOIN pairs ON pairs.customer_id = reached.other
)
SELECT customer_id, MIN(other) AS household_id, COUNT(*) AS members FROM reached GROUP BY customer_id
"""
