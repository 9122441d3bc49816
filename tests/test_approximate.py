"""Approximate reports stay within their stated error bounds of the exact answers."""

import math

import pytest

from ledgerwise.plans import approximate, customers, products
from tests.conftest import data_dir, duck_connection


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_percent_rank_within_one_point(spark, dataset):
    base = data_dir(dataset)
    exact = {r.stock_item_id: r for r in products.item_units_percent_rank(spark, base).collect()}
    approx = approximate.approx_item_units_percent_rank(spark, base).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.stock_item_id]
        assert r.total_units == e.total_units
        assert 0.0 <= r.percentile_rank <= 100.0
        assert abs(r.percentile_rank - e.percentile_rank) <= 1.0
    ordered = sorted(approx, key=lambda r: r.total_units)
    assert all(a.percentile_rank <= b.percentile_rank for a, b in zip(ordered, ordered[1:]))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_quartiles_only_move_near_borders(spark, dataset):
    base = data_dir(dataset)
    exact = customers.customer_spend_quartiles(spark, base).collect()
    approx = {r.customer_id: r for r in approximate.approx_customer_spend_quartiles(spark, base).collect()}
    n = len(exact)
    assert len(approx) == n
    ordered = sorted(exact, key=lambda r: (-r.total_spent, r.customer_id))
    q, m = divmod(n, 4)
    borders, pos = [], 0
    for tile in range(1, 4):
        pos += q + 1 if tile <= m else q
        borders.append(pos)
    for position, e in enumerate(ordered, start=1):
        a = approx[e.customer_id]
        if a.tier != e.tier:
            assert abs(a.tier - e.tier) == 1
            assert min(abs(position - b) for b in borders) <= math.ceil(0.01 * n)
    tiers = [approx[e.customer_id].tier for e in ordered]
    assert tiers == sorted(tiers)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_monthly_active_customers(spark, dataset):
    base = data_dir(dataset)
    exact = dict(((y, m), c) for y, m, c in duck_connection(base).execute(
        "SELECT year(invoice_date), month(invoice_date), count(DISTINCT customer_id) FROM invoices GROUP BY 1, 2"
    ).fetchall())
    approx = approximate.approx_monthly_active_customers(spark, base).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.sales_year, r.sales_month)]
        assert r.active_customers == e if e < 100 else abs(r.active_customers - e) <= 0.05 * e


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_order_value_quantiles(spark, dataset):
    base = data_dir(dataset)
    con = duck_connection(base)
    values = {}
    for y, m, v in con.execute(
            "WITH ov AS (SELECT order_id, sum(quantity * unit_price) AS v FROM order_lines GROUP BY order_id) "
            "SELECT year(o.order_date), month(o.order_date), ov.v FROM customer_orders o "
            "JOIN ov ON o.order_id = ov.order_id WHERE ov.v IS NOT NULL").fetchall():
        values.setdefault((y, m), []).append(v)
    rows = approximate.approx_order_value_quantiles(spark, base).collect()
    assert len(rows) == len(values)
    for r in rows:
        month = sorted(values[(r.order_year, r.order_month)])
        n = len(month)
        assert r.order_count == n
        for got, p in ((r.median_value, 0.5), (r.p90_value, 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(month) if v == got]
            assert ranks, "quantile must be a value of the month"
            assert min(abs(k - target) for k in ranks) <= max(1, math.ceil(0.01 * n))
