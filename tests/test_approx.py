"""Sketch-based reports stay within their error bounds of the exact ones."""

from __future__ import annotations

from ledgerline.plans import sales


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 1 if exact < 20 else abs(estimate - exact) <= 0.05 * exact


def test_approx_monthly_sales(spark, sf001):
    keys = ["order_month", "country_region_code", "region"]
    exact = {tuple(r[k] for k in keys): r for r in sales.monthly_sales(spark, sf001).collect()}
    approx = sales.approx_monthly_sales(spark, sf001).collect()
    assert len(approx) == len(exact)
    good = 0
    for r in approx:
        e = exact[tuple(r[k] for k in keys)]
        assert r.number_orders == e.number_orders and r.total_w_tax == e.total_w_tax
        assert r.number_customers <= r.number_orders and r.no_sales_persons <= r.number_orders
        good += _within(r.number_customers, e.number_customers) and _within(r.no_sales_persons, e.no_sales_persons)
    assert good >= 0.95 * len(approx)


def test_approx_monthly_active_customers(spark, sf001):
    exact = {r.order_month: r.active_customers for r in sales.monthly_active_customers(spark, sf001).collect()}
    approx = {r.order_month: r.active_customers for r in sales.approx_monthly_active_customers(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    good = sum(_within(approx[m], exact[m]) for m in exact)
    assert good >= 0.95 * len(exact)
