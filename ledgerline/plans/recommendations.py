"""Products that suit a customer's purchases and that they have not bought yet."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import small_lookup
from ledgerline.sources import as_tables
from ledgerline.sources.store import written_once

Tables = str | Mapping[str, DataFrame]

#: Largest catalogue whose closeness table is sent to every task; it then takes 8 MB.
DENSE_PRODUCTS = 1_000
#: Customers scored at a time.
CHUNK = 1_000


def purchases(t: Mapping[str, DataFrame]) -> DataFrame:
    """``customer_id`` and ``products``, the set of known products, of every individual customer who bought one.

    A set is no larger than the catalogue and is gathered map-side, so a
    customer with very many orders makes no partition large.
    """
    individuals = t["customer_account"].where("customer_type = 'I'").select("customer_id")
    orders = t["salesorderheader"].select("sales_order_id", "customer_id")
    lines = t["salesorderdetail"].select("sales_order_id", "product_id")
    known = lines.join(small_lookup(t["product"].select("product_id")), "product_id", "left_semi")
    bought = known.join(orders, "sales_order_id").groupBy("customer_id").agg(F.collect_set("product_id").alias("products"))
    return bought.join(individuals, "customer_id", "left_semi")


def product_closeness(baskets: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``closeness`` of products with a common buyer, in both directions.

    Closeness is the number of common buyers over the geometric mean of the
    two products' buyers.  Pairs merge map-side, so what is shuffled is
    bounded by the catalogue.
    """
    pairs = baskets.select(F.explode("products").alias("a"), "products").select("a", F.explode("products").alias("b"))
    counts = written_once(pairs.groupBy("a", "b").agg(F.count("*").alias("both")))
    buyers = counts.where("a = b")
    of_a = buyers.select("a", F.col("both").alias("buyers_a"))
    of_b = buyers.select("b", F.col("both").alias("buyers_b"))
    either = F.sqrt(F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return counts.where("a != b").join(of_a, "a").join(of_b, "b").select("a", "b", (F.col("both") / either).alias("closeness"))


def _best_by_matrix(baskets: DataFrame, closeness: DataFrame, products: list[int], top: int) -> DataFrame:
    """Score whole batches of customers against the full closeness table of a small catalogue."""
    ids = np.array(products)
    pairs = closeness.toPandas()
    table = np.zeros((len(ids), len(ids)))
    table[np.searchsorted(ids, pairs["a"]), np.searchsorted(ids, pairs["b"])] = pairs["closeness"]
    shared = baskets.sparkSession.sparkContext.broadcast(table)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.iloc[start : start + CHUNK]
                held = np.zeros((len(part), len(ids)))
                held[np.repeat(np.arange(len(part)), part["products"].map(len)), np.searchsorted(ids, np.concatenate(part["products"].to_list()))] = 1
                scores = np.floor(held @ shared.value * 1e6 + 0.5) / 1e6
                scores[held > 0] = 0
                order = np.argsort(-scores, axis=1, kind="stable")[:, :top]
                found = np.take_along_axis(scores, order, axis=1)
                customer, place = np.nonzero(found > 0)
                yield pd.DataFrame(
                    {
                        "customer_id": part["customer_id"].to_numpy()[customer],
                        "rank": place + 1,
                        "product_id": ids[order[customer, place]],
                        "score": found[customer, place],
                    }
                )

    return baskets.mapInPandas(best, "customer_id bigint, rank int, product_id bigint, score double")


def _best_by_join(baskets: DataFrame, closeness: DataFrame, top: int) -> DataFrame:
    """The same scores for a catalogue of any size, by joining purchases with close products."""
    bought = baskets.select("customer_id", F.explode("products").alias("a"))
    near = bought.join(closeness, "a").groupBy("customer_id", F.col("b").alias("product_id")).agg(F.round(F.sum("closeness"), 6).alias("score"))
    new = near.where("score > 0").join(bought.withColumnRenamed("a", "product_id"), ["customer_id", "product_id"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    ranked = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("customer_id", "rank", "product_id", "score")


def product_recommendations(spark: SparkSession, tables: Tables, top: int = 10, dense_products: int = DENSE_PRODUCTS) -> DataFrame:
    """The ``top`` products for every individual customer, best first.

    A product's score is the sum of its closeness to each product the
    customer bought, rounded to six decimals; equal scores go by product id.
    Products without a common buyer are never recommended.
    """
    t = as_tables(spark, tables)
    baskets = written_once(purchases(t))
    closeness = product_closeness(baskets)
    sold = baskets.select(F.explode("products").alias("id")).distinct().limit(dense_products + 1)
    products = sorted(r["id"] for r in sold.collect())
    if len(products) <= dense_products:
        best = _best_by_matrix(baskets, closeness, products, top)
    else:
        best = _best_by_join(baskets, closeness, top)
    names = small_lookup(t["product"].select("product_id", F.col("name").alias("product_name")))
    return best.join(names, "product_id").select("customer_id", "rank", "product_id", "product_name", "score")


# ---------------------------------------------------------------------------
# The same result in plain SQL over the raw tables (used as a test oracle).
# ---------------------------------------------------------------------------

PRODUCT_RECOMMENDATIONS_SQL = """
WITH bought AS (
    SELECT DISTINCT o.customer_id, l.product_id
    FROM salesorderdetail l JOIN salesorderheader o USING (sales_order_id)
    JOIN customer_account c ON c.customer_id = o.customer_id AND c.customer_type = 'I'
    JOIN product p ON p.product_id = l.product_id
),
buyers AS (SELECT product_id, COUNT(*) AS n FROM bought GROUP BY 1),
close AS (
    SELECT a, b, pairs.n / sqrt(x.n * CAST(y.n AS DOUBLE)) AS closeness
    FROM (SELECT u.product_id AS a, v.product_id AS b, COUNT(*) AS n
          FROM bought u JOIN bought v ON u.customer_id = v.customer_id AND u.product_id <> v.product_id GROUP BY 1, 2) pairs
    JOIN buyers x ON x.product_id = a JOIN buyers y ON y.product_id = b
),
scores AS (
    SELECT customer_id, b AS product_id, ROUND(SUM(closeness), 6) AS score
    FROM bought JOIN close ON a = bought.product_id GROUP BY 1, 2
),
ranked AS (
    SELECT s.*, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS place
    FROM scores s ANTI JOIN bought USING (customer_id, product_id) WHERE score > 0
)
SELECT customer_id, CAST(place AS INTEGER) AS rank, product_id, name AS product_name, score
FROM ranked JOIN product USING (product_id) WHERE place <= 10
"""
