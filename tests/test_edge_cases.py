"""Reports on hand-built tables: ties, NULLs, empty input and the traps of a literal translation."""

from datetime import date, datetime, timedelta, timezone

from ledgerwise.plans import customers, geography, periods, products, purchasing, salespeople
from tests.fixtures import D, TS0, account, invoice, line, tables


def _order_key(row):
    return tuple((v is not None, str(v)) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order_key)


def test_rank_gaps(spark):
    t = tables(spark,
               invoice_lines=[line(i, i, 1, 1, p) for i, p in enumerate(["30", "20", "20", "10"], start=1)],
               invoices=[invoice(i, i, date(2015, 1, 1)) for i in range(1, 5)],
               customer_accounts=[account(i, f"c{i}") for i in range(1, 5)])
    assert rows(customers.customer_sales_rank(spark, t), "customer_id", "sales_rank") == [
        (1, 1), (2, 2), (3, 2), (4, 4)]


def test_shared_name_merges_by_name_but_not_by_id(spark):
    t = tables(spark,
               invoice_lines=[line(1, 1, 1, 1, "5"), line(2, 2, 1, 1, "7")],
               invoices=[invoice(1, 1, date(2015, 1, 1)), invoice(2, 2, date(2015, 1, 1))],
               customer_accounts=[account(1, "Same"), account(2, "Same")])
    assert len(customers.customer_sales_rank(spark, t).collect()) == 2
    assert rows(customers.customer_daily_running_sales(spark, t), "customer_name", "invoice_amount") == [
        ("Same", D("12.00"))]


def test_corrections_and_resent_rows_count_once(spark):
    later = TS0 + timedelta(days=3)
    t = tables(spark,
               invoice_lines=[line(1, 1, 1, 2, "10"), line(1, 1, 1, 3, "15", ts=later),
                              line(1, 1, 1, 3, "15", ts=later), line(2, 99, 1, 1, "100")],
               invoices=[invoice(1, 1, date(2015, 1, 1))],
               customer_accounts=[account(1, "a")])
    assert rows(customers.customer_sales_rank(spark, t), "total_sales") == [(D("15.00"),)]
    assert rows(periods.previous_invoice_total(spark, t), "invoice_id", "total_amt", "prev_total") == [
        (1, D("15.00"), None), (99, D("100.00"), D("15.00"))]


def test_percent_rank_and_bottom_decile(spark):
    t = tables(spark, invoice_lines=[line(i, 1, i, q, "1") for i, q in enumerate([1, 1, 2, 3, 4], start=1)])
    assert rows(products.item_units_percent_rank(spark, t), "stock_item_id", "percentile_rank") == [
        (1, 0.0), (2, 0.0), (3, 50.0), (4, 75.0), (5, 100.0)]
    assert rows(products.bottom_decile_items(spark, t), "stock_item_id") == [(1,), (2,)]
    one = tables(spark, invoice_lines=[line(1, 1, 7, 5, "1")])
    assert rows(products.item_units_percent_rank(spark, one), "percentile_rank") == [(0.0,)]
    eleven = tables(spark, invoice_lines=[line(i, 1, i, i, "1") for i in range(1, 12)])
    assert rows(products.bottom_decile_items(spark, eleven), "percentile_rank") == [(0.0,), (10.0,)]


def test_uneven_tiles(spark):
    tx = [dict(customer_transaction_id=i, customer_id=i, transaction_type="Invoice",
               transaction_date=date(2015, 1, 1), transaction_amount=D(a), is_finalized=True,
               last_edited_when=TS0) for i, a in enumerate(["60", "50", "40", "30", "20", "10"], start=1)]
    t = tables(spark, customer_transactions=tx, customer_accounts=[account(i, f"c{i}") for i in range(1, 7)])
    assert rows(customers.customer_spend_quartiles(spark, t), "customer_id", "tier") == [
        (1, 1), (2, 1), (3, 2), (4, 2), (5, 3), (6, 4)]


def test_month_labels_compare_in_text_order(spark):
    t = tables(spark, invoices=[invoice(1, 1, date(2013, 1, 5), 10), invoice(2, 1, date(2013, 2, 5), 20),
                                invoice(3, 1, date(2014, 1, 5), 40)])
    out = periods.month_label_item_delta(spark, t).collect()
    assert [(r.sale_month, r.sales_difference) for r in out] == [
        ("01-2013", None), ("01-2014", 30), ("02-2013", -20)]


def test_missing_month_is_skipped(spark):
    t = tables(spark,
               invoice_lines=[line(1, 1, 1, 1, "10"), line(2, 2, 1, 1, "30")],
               invoices=[invoice(1, 1, date(2015, 1, 10)), invoice(2, 1, date(2015, 3, 10))],
               customer_accounts=[account(1, "a")])
    assert rows(periods.monthly_sales_previous(spark, t), "sales_month", "previous_month_sales") == [
        (1, None), (3, D("10.00"))]
    assert rows(periods.monthly_sales_next(spark, t), "sales_month", "next_month_sales") == [
        (1, D("30.00")), (3, None)]
    assert rows(customers.customer_monthly_average_rank(spark, t), "avg_monthly_total") == [(20.0,)]


def _order(order_id, customer_id, day, salesperson=None):
    return dict(order_id=order_id, customer_id=customer_id, salesperson_person_id=salesperson, order_date=day,
                expected_delivery_date=day, is_undersupply_backordered=False, last_edited_when=TS0)


def _order_line(line_id, order_id, qty, price, item=1):
    return dict(order_line_id=line_id, order_id=order_id, stock_item_id=item, quantity=qty,
                unit_price=None if price is None else D(price), picked_quantity=qty, description="x",
                last_edited_when=TS0)


def test_mean_of_customer_totals(spark):
    t = tables(spark,
               customer_orders=[_order(1, 1, date(2015, 1, 1)), _order(2, 1, date(2015, 1, 2)),
                                _order(3, 2, date(2015, 1, 3))],
               order_lines=[_order_line(1, 1, 1, "10"), _order_line(2, 2, 1, "20"), _order_line(3, 3, 1, "60")])
    assert rows(customers.customer_spend_vs_average(spark, t), "avg_order_value_all_customers") == [
        (45.0,), (45.0,)]


def test_unlisted_year_keeps_a_row(spark):
    t = tables(spark,
               customer_orders=[_order(1, 1, date(2012, 5, 1), salesperson=7)],
               order_lines=[_order_line(1, 1, 1, "10")],
               people=[dict(person_id=7, full_name="P", is_employee=True, is_salesperson=True)])
    assert rows(customers.customer_year_sales_pivot(spark, t), "customer_id", "2013", "2016") == [(1, None, None)]
    assert rows(salespeople.salesperson_year_orders_pivot(spark, t), "2013Orders", "2015Orders") == [(0, 0)]


def test_order_without_lines(spark):
    t = tables(spark, customer_orders=[_order(1, 1, date(2015, 1, 1)), _order(2, 1, date(2015, 1, 2))],
               order_lines=[_order_line(1, 1, 2, "5")])
    assert rows(customers.customer_running_order_total(spark, t), "order_id") == [(1,)]
    assert rows(customers.customer_order_count(spark, t), "order_id", "total_orders_per_customer") == [
        (1, 2), (2, 2)]


def test_unpriced_orders(spark):
    t = tables(spark, customer_orders=[_order(1, 1, date(2015, 1, 1)), _order(2, 1, date(2015, 1, 2)),
                                       _order(3, 2, date(2015, 1, 3))],
               order_lines=[_order_line(1, 1, 2, None), _order_line(2, 2, 1, "7"), _order_line(3, 3, 1, None)])
    assert rows(customers.customer_running_order_total(spark, t), "order_id", "running_total") == [
        (1, None), (2, D("7.00")), (3, None)]
    assert rows(customers.customer_order_spend_rank(spark, t), "customer_id", "spending_rank") == [(1, 1), (2, 2)]


def test_lead_reads_past_the_limit(spark):
    t = tables(spark, order_lines=[_order_line(i, i, i, "1") for i in range(1, 12)])
    out = products.first_lines_next_quantity(spark, t).collect()
    assert sorted((r.order_line_id, r.quantity_of_next_order_line) for r in out) == [
        (i, i + 1) for i in range(1, 11)]


def test_running_mean_skips_nulls(spark):
    tx = [dict(supplier_transaction_id=i, supplier_id=1, transaction_type="Invoice",
               transaction_date=date(2015, 1, i), amount_excluding_tax=None if a is None else D(a),
               tax_amount=D("0"), transaction_amount=D("0"), is_finalized=True)
          for i, a in enumerate(["10", None, "20"], start=1)]
    t = tables(spark, supplier_transactions=tx)
    assert rows(purchasing.supplier_running_average(spark, t), "supplier_transaction_id", "running_average") == [
        (1, 10.0), (2, 10.0), (3, 15.0)]


def _item(item_id, name, price="1", color=None, size=None, brand=None, groups=()):
    return dict(stock_item_id=item_id, stock_item_name=name, supplier_id=1, color_id=color, size=size,
                brand=brand, unit_price=D(price), recommended_retail_price=D(price), is_chiller_stock=False,
                stock_groups=list(groups))


def test_bridge_fan_out(spark):
    t = tables(spark, invoice_lines=[line(1, 1, 1, 5, "1")],
               stock_items=[_item(1, "i", groups=["G1", "G2", "G2"])])
    out = rows(products.stock_group_item_rollup(spark, t), "stock_group_name", "stock_item_name", "total_quantity")
    assert out == sorted([("G1", "i", 5), ("G1", None, 5), ("G2", "i", 5), ("G2", None, 5), (None, None, 10)],
                         key=_order_key)


def test_filtered_cube_keeps_detail_only(spark):
    t = tables(spark, customer_orders=[_order(1, 1, date(2014, 1, 1)), _order(2, 1, date(2015, 1, 1))],
               customer_accounts=[account(1, "a")])
    assert rows(customers.customer_year_order_cube(spark, t), "order_year", "order_count") == [(2014, 1), (2015, 1)]


def test_profit_ties(spark):
    t = tables(spark, invoice_lines=[line(i, 1, 1, 1, "1", profit=p) for i, p in
                                     enumerate(["5", "5", "2", "0", "-1"], start=1)])
    out = rows(products.invoice_top_profit_flag(spark, t), "invoice_line_id", "rank")
    assert out == [(1, "Highest Profit"), (2, "Highest Profit"), (3, "Nothing Special")]


def test_latest_date_tie_goes_to_larger_id(spark):
    t = tables(spark, invoices=[invoice(7, 1, date(2015, 5, 1)), invoice(9, 1, date(2015, 5, 1)),
                                invoice(3, 1, date(2015, 4, 1))])
    assert rows(customers.latest_invoice_per_customer(spark, t), "invoice_id") == [(9,)]
    t = tables(spark, customer_orders=[_order(7, 1, date(2015, 5, 1)), _order(9, 1, date(2015, 5, 1))],
               customer_accounts=[account(1, "a")],
               cities=[dict(city_id=1, city_name="C", state_province_id=1, state_province_name="S")])
    assert rows(geography.latest_order_per_city(spark, t), "order_id") == [(9,)]


def test_null_attributes_keep_their_rows(spark):
    t = tables(spark, stock_items=[_item(1, "i"), _item(2, "j", color=12, size="x" * 60)])
    out = rows(products.item_attribute_unpivot(spark, t), "stock_item_id", "attr", "val")
    assert out == sorted([(1, "Color", None), (1, "Size", None), (2, "Color", "12"), (2, "Size", "x" * 50)],
                         key=_order_key)


def test_null_color_is_one_group(spark):
    t = tables(spark, stock_items=[_item(1, "a", "10"), _item(2, "b", "20"), _item(3, "c", "30"),
                                   _item(4, "d", "99", color=1)])
    assert rows(products.items_above_color_average(spark, t), "stock_item_id", "avg_price_by_color") == [(3, 20.0)]


def test_null_brand_subtotal_is_unbranded_revenue(spark):
    t = tables(spark, invoice_lines=[line(1, 1, 1, 1, "5"), line(2, 1, 2, 1, "7")],
               stock_items=[_item(1, "plain"), _item(2, "fancy", brand="B")])
    out = rows(products.item_brand_grouping_sets(spark, t), "stock_item_name", "brand", "total_sales")
    assert out == sorted([("plain", None, D("5.00")), (None, None, D("5.00")), ("fancy", "B", D("7.00")),
                          (None, "B", D("7.00"))], key=_order_key)


def test_week_starts_on_monday(spark):
    t = tables(spark, invoices=[invoice(1, 1, date(2020, 1, 5), 3), invoice(2, 1, date(2020, 1, 6), 4)])
    assert rows(periods.weekly_dry_items(spark, t), "week_start", "total_qty") == [
        (date(2019, 12, 30), 3), (date(2020, 1, 6), 4)]


def test_empty_input_grand_totals(spark):
    t = tables(spark)
    assert rows(geography.region_country_rollup(spark, t), "region", "country_name", "num_of_countries") == [
        (None, None, 0)]
    assert [tuple(r) for r in periods.year_sales_pivot(spark, t).collect()] == [(None, None, None)]
    assert [tuple(r) for r in periods.year_month_sales_rollup(spark, t).collect()] == [(None, None, None)]
    assert [tuple(r) for r in products.item_order_quantity_cube(spark, t).collect()] == [(None, None, None)]
    assert customers.customer_sales_rank(spark, t).count() == 0
    assert periods.previous_invoice_total(spark, t).count() == 0
    assert customers.customer_rank_page(spark, t).count() == 0


def test_rank_page_boundaries(spark):
    t = tables(spark,
               invoice_lines=[line(i, i, 1, 1, p) for i, p in enumerate(["30", "20", "20", "10", "5"], start=1)],
               invoices=[invoice(i, i, date(2015, 1, 1)) for i in range(1, 6)],
               customer_accounts=[account(i, f"c{i}") for i in range(1, 6)])
    page2 = customers.customer_rank_page(spark, t, page=2, page_size=2).collect()
    assert [(r.customer_id, r.sales_rank, r.row_number) for r in sorted(page2, key=lambda r: r.row_number)] == [
        (3, 2, 3), (4, 4, 4)]
    assert customers.customer_rank_page(spark, t, page=4, page_size=2).count() == 0


def test_monthly_average_rank_tells_means_beyond_double_precision_apart(spark):
    t = tables(spark,
               invoice_lines=[line(1, 1, 1, 1, "90071992547409.92"), line(2, 2, 1, 1, "90071992547409.93")],
               invoices=[invoice(1, 1, date(2015, 1, 1)), invoice(2, 2, date(2015, 1, 1))],
               customer_accounts=[account(1, "a"), account(2, "b")])
    ranks = {r.customer_name: r.rank_by_avg_monthly for r in customers.customer_monthly_average_rank(spark, t).collect()}
    assert ranks == {"a": 2, "b": 1}


def test_hot_customer_running_ledger(spark):
    # One customer holds most transactions; the ordered scan splits it over ranges.
    tx = [dict(customer_transaction_id=i, customer_id=1 if i % 10 else 2, transaction_type="Payment",
               transaction_date=date(2015, 1, 1) + timedelta(days=i % 50), transaction_amount=D(i % 7) - D(3),
               is_finalized=True, last_edited_when=datetime(2016, 1, 1, tzinfo=timezone.utc)) for i in range(1, 400)]
    t = tables(spark, customer_transactions=tx)
    result = customers.customer_running_transactions(spark, t).collect()
    out = {r.customer_transaction_id: r.total_spent for r in result}
    for cust in (1, 2):
        running = D(0)
        mine = sorted((r for r in tx if r["customer_id"] == cust),
                      key=lambda r: (r["transaction_date"], r["customer_transaction_id"]))
        for r in mine:
            running += r["transaction_amount"]
            assert out[r["customer_transaction_id"]] == running
