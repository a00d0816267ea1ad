"""Customer movement, forecasts, recommendations and order history on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.orders import merge_order_revisions, order_history
from ledgerline.plans.recommendations import product_recommendations
from ledgerline.plans.regions import monthly_sales_forecast, project, revenue_by_customer_movement

TERRITORIES = "territory_id bigint, name string, country_region_code string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_project_follows_growth_and_season():
    assert project([]) == [0.0] * 12
    assert project([5.0], 2) == [5.0, 5.0]
    assert project([float(n) for n in range(1, 25)], 3) == pytest.approx([25, 26, 27])
    assert min(project([100.0 - 8 * n for n in range(12)])) == 0.0
    peaks = project([200.0 if n % 12 == 0 else 100.0 for n in range(36)])
    assert max(range(12), key=peaks.__getitem__) == 0


def test_forecast_beats_last_year_and_ignores_later_orders(spark, sf001):
    found = monthly_sales_forecast(spark, sf001).collect()
    first = min(r["order_month"] for r in found)
    last_month = first.replace(day=1) - dt.timedelta(days=1)
    orders = spark.read.parquet(f"{sf001}/salesorderheader.parquet")
    tables = {"salesterritory": spark.read.parquet(f"{sf001}/salesterritory.parquet"), "salesorderheader": orders}
    before = {(r[0], r[1], r[2].month): r[4] for r in monthly_sales_forecast(spark, tables, last_month - dt.timedelta(days=360)).collect()}
    error = sum(abs(r["forecast_revenue"] - float(r["actual_revenue"])) for r in found)
    repeated = sum(abs(float(before.get((r[0], r[1], r[2].month), 0)) - float(r["actual_revenue"])) for r in found)
    assert error < repeated
    known = {**tables, "salesorderheader": orders.where(F.to_date("order_date") <= F.lit(last_month))}
    early = monthly_sales_forecast(spark, known, last_month).collect()
    assert all(r["actual_revenue"] is None for r in early)
    assert {tuple(r[:4]) for r in early} == {tuple(r[:4]) for r in found}


@pytest.mark.parametrize("dense_products", [1_000, 1])
def test_product_recommendations(spark, dense_products):
    # Made-up purchases: A {1, 2}, B {1, 2, 3}, C {1}, D {4}; E is a store and product 9 is unknown.
    held = {1: [1, 2, 2, 9], 2: [1, 2, 3], 3: [1], 4: [4], 5: [1, 4]}
    tables = {
        "customer_account": spark.createDataFrame([(c, "S" if c == 5 else "I") for c in held], "customer_id bigint, customer_type string"),
        "salesorderheader": spark.createDataFrame([(10 * c, c) for c in held] * 2, "sales_order_id bigint, customer_id bigint"),
        "salesorderdetail": spark.createDataFrame([(10 * c, p) for c, ps in held.items() for p in ps], "sales_order_id bigint, product_id bigint"),
        "product": spark.createDataFrame([(p, "Lamp") for p in (1, 2, 3, 4)], "product_id bigint, name string"),
    }
    near = lambda both, a, b: both / math.sqrt(a * b)
    found = _rows(product_recommendations(spark, tables, dense_products=dense_products))
    assert found == [
        (1, 1, 3, "Lamp", round(near(1, 3, 1) + near(1, 2, 1), 6)),
        (3, 1, 2, "Lamp", round(near(2, 3, 2), 6)),
        (3, 2, 3, "Lamp", round(near(1, 3, 1), 6)),
    ]
