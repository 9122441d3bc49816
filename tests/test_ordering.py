"""Reports that promise a row order return their rows in that order."""

import pytest

from ledgerwise.plans import customers, geography, periods, products, purchasing, salespeople
from tests.conftest import data_dir


def _key(value, descending=False, nulls_first=True):
    missing = value is None
    rank = (0 if missing else 1) if nulls_first else (1 if missing else 0)
    if missing:
        return (rank, 0)
    return (rank, _Desc(value) if descending else value)


class _Desc:
    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v


ORDERED = [
    (periods.weekly_dry_items, [("week_start", False)]),
    (periods.month_label_item_delta, [("sale_month", False)]),
    (periods.monthly_order_sales, [("order_year", False), ("order_month", False)]),
    (products.monthly_item_dense_rank, [("month", True), ("rank", False)]),
    (customers.customer_running_transactions, [("customer_id", False), ("transaction_date", True)]),
    (salespeople.salesperson_year_orders_pivot, [("salesperson", False)]),
    (salespeople.salesperson_top3_orders, [("full_name", False), ("sale_rank", False)]),
    (products.stock_group_item_rollup, [("total_quantity", False), ("stock_item_name", False)]),
    (customers.customer_year_order_cube, [("customer_name", False), ("order_year", False)]),
    (products.invoice_top_profit_flag, [("invoice_id", False), ("line_profit", True)]),
    (customers.customer_spend_quartiles, [("tier", False), ("total_spent", False)]),
    (geography.latest_order_per_city, [("state_province_name", False), ("city_name", False)]),
    (purchasing.supplier_date_rollup, [("supplier_id", False), ("order_date", False)]),
    (products.item_units_percent_rank, [("percentile_rank", True)]),
    (products.bottom_decile_items, [("percentile_rank", False), ("total_units", False)]),
]


@pytest.mark.parametrize("fn,order", ORDERED, ids=[o[0].__name__ for o in ORDERED])
def test_rows_come_sorted(spark, fn, order):
    rows = fn(spark, data_dir("sf0.01")).collect()
    assert rows
    keys = [tuple(_key(r[c], desc) for c, desc in order) for r in rows]
    assert keys == sorted(keys)
