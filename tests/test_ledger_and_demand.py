"""Ledger matching, demand and history reports against plain loops, on tables made up for the tests."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwise.operators.scan import ordered_scan
from ledgerwise.plans import customers, datajobs, demand, ledger
from ledgerwise.sources.snapshots import list_snapshots
from ledgerwise.sources.tables import SalesTables
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.fixtures import D, TS0, entry, invoice, line, tables

DAY = date(2015, 1, 1)


def settle_by_hand(entries):
    """Pay charges from credits one by one, oldest first."""
    out = []
    for customer in {e["customer_id"] for e in entries}:
        own = sorted((e["transaction_date"], e["customer_transaction_id"], e["transaction_amount"]) for e in entries if e["customer_id"] == customer)
        credits = [[day, -amount] for day, _, amount in own if amount < 0]
        for day, number, amount in ((d, i, a) for d, i, a in own if a > 0):
            paid, settled = D(0), None
            while credits and paid < amount:
                part = min(credits[0][1], amount - paid)
                paid, credits[0][1], settled = paid + part, credits[0][1] - part, credits[0][0]
                if not credits[0][1]:
                    credits.pop(0)
            out.append((number, customer, day, amount, paid, amount - paid, max(day, settled) if paid == amount else None))
    return out


def test_settlement_matches_a_plain_loop(spark):
    random = np.random.default_rng(1)
    entries = [entry(i, 1 if i % 3 else int(random.integers(2, 6)), DAY + timedelta(int(random.integers(0, 40))),
                     str(int(random.integers(-9, 7)))) for i in range(600)]
    entries += [entry(1000, 7, DAY, "5"), entry(1001, 8, DAY, "-5"), entry(1002, 9, DAY, "4"), entry(1003, 9, DAY, "-4")]
    got = ledger.settle_customer_ledger(spark, tables(spark, customer_transactions=entries)).collect()
    assert_same_rows(got, settle_by_hand(entries))


@pytest.fixture
def small_tasks_stay_apart(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_a_hot_customer_is_split_over_ranges(spark, small_tasks_stay_apart):
    rows = spark.range(3000).select(F.lit(1).alias("customer"), "id", F.when(F.col("id") % 100 == 0, F.col("id")).alias("v"))
    scanned = ordered_scan(rows, [F.col("id")], ["customer"], running_max={"last": F.col("v")}, row_number="n", num_ranges=8)
    assert scanned.filter("last = id - id % 100 and n = id + 1").count() == 3000
    sizes = scanned.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 2 and max(s["count"] for s in sizes) < 2000


def test_every_ledger_issue_is_listed_and_credit_notes_are_not(spark):
    t = tables(spark,
               invoice_lines=[line(i, i, 1, 1, "10") for i in range(1, 5)] + [line(5, 5, 1, 1, "-3"), line(6, 99, 1, 1, "1")],
               invoices=[invoice(i, 1, DAY) for i in range(1, 5)] + [invoice(5, 1, DAY) | {"is_credit_note": True}],
               customer_transactions=[entry(1, 1, DAY, "10", invoice_id=1), entry(2, 1, DAY, "6", invoice_id=2), entry(3, 1, DAY, "3", invoice_id=2),
                                      entry(4, 1, DAY, "10", "Credit Note", 3), entry(5, 1, DAY, "7", invoice_id=50), entry(6, 1, DAY, "7"),
                                      entry(7, 1, DAY, "10", invoice_id=4)])
    assert_same_rows(ledger.reconcile_invoices_with_ledger(spark, t).collect(), [
        (2, "amount_differs", D(10), D(9), 2, D(-1)), (3, "not_booked", D(10), None, 0, D(-10)),
        (50, "not_billed", None, D(7), 1, D(7)), (99, "not_booked", D(1), None, 0, D(-1))])


def test_pairs_of_one_huge_order_match_brute_force(spark):
    random = np.random.default_rng(2)
    baskets = {order: set(random.integers(0, 60, 5).tolist()) for order in range(40)} | {40: set(range(300)), 41: {3}}
    rows = [(order * 1000 + i, order, item) for order, items in baskets.items() for i, item in enumerate([*items, *list(items)[:2]])]
    t = tables(spark, order_lines=[dict(order_line_id=i, order_id=o, stock_item_id=s, quantity=1, description="x", last_edited_when=TS0,
                                        picked_quantity=1) for i, o, s in rows])
    single = Counter(item for items in baskets.values() for item in items)
    pairs = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    assert_same_rows(demand.items_bought_together(spark, t).collect(), [
        (a, b, n, single[a], single[b], n * len(baskets) / (single[a] * single[b])) for (a, b), n in pairs.items()])


def test_forecasts_do_not_see_later_lines_and_beat_repetition(spark):
    t = SalesTables(spark, data_dir("sf0.01"))
    dated = t.invoice_lines.join(t.invoices.select("invoice_id", "invoice_date"), "invoice_id", "left")
    last = dated.agg(F.trunc(F.max("invoice_date"), "month").alias("m")).first().m
    cut = F.add_months(F.lit(last), -2)
    changed = dated.withColumn("quantity", F.when(F.col("invoice_date") >= cut, F.col("quantity") * 7 + 1).otherwise(F.col("quantity")))
    other = SalesTables(spark, frames={"invoices": t.invoices, "invoice_lines": changed.select(t.invoice_lines.columns)})
    before, after = (demand.item_demand_forecast(spark, s).filter(F.col("month") <= F.lit(last)).toPandas().sort_values(
        ["stock_item_id", "month"]).reset_index(drop=True) for s in (t, other))
    assert np.allclose(before.forecast_units, after.forecast_units, atol=1e-5) and not before.actual_units.equals(after.actual_units)
    known = dated.dropDuplicates(["invoice_line_id", "last_edited_when"]).filter(F.trunc("invoice_date", "month") == F.add_months(F.lit(last), -3))
    repeated = before.stock_item_id.map({r.stock_item_id: r.q for r in known.groupBy("stock_item_id").agg(F.sum("quantity").alias("q")).collect()}).fillna(0)
    assert ((before.forecast_units - before.actual_units) ** 2).sum() < 0.9 * ((repeated - before.actual_units) ** 2).sum()


def test_forecast_of_short_histories(spark):
    assert demand.item_demand_forecast(spark, tables(spark, invoice_lines=[], invoices=[])).count() == 0
    t = tables(spark, invoice_lines=[line(1, 1, 1, 4, "1"), line(2, 9, 2, 4, "1")], invoices=[invoice(1, 1, DAY)])
    rows = sorted(demand.item_demand_forecast(spark, t).collect())
    assert [(r.month.month, r.actual_units) for r in rows] == [(11, 0), (12, 0), (1, 4), (2, None), (3, None), (4, None)]
    assert all(r.forecast_units >= 0 for r in rows)


def test_history_tells_what_was_known_at_any_moment(spark, tmp_path):
    times = [TS0 + timedelta(hours=h) for h in (0, 5, 9)]
    sent = [line(1, 1, 1, q, "1", ts=ts) for q, ts in zip((5, 6, 6), times)] + [line(2, 99, 1, 1, "1", ts=times[1])]
    t = tables(spark, invoice_lines=[*sent[::-1], sent[1], sent[1]])
    for _ in range(2):  # a rerun replaces the history
        history = datajobs.invoice_line_history(spark, t, str(tmp_path))
    assert history.count() == 4 and len(list_snapshots(spark, str(tmp_path))) == 2
    for moment in (TS0 - timedelta(1), *times, times[1] + timedelta(minutes=1), times[2] + timedelta(9)):
        latest = {r["invoice_line_id"]: r["quantity"] for r in sent if r["last_edited_when"] <= moment}
        latest |= {1: [r["quantity"] for r in sent[:3] if r["last_edited_when"] <= moment][-1]} if moment >= TS0 else {}
        assert {r.invoice_line_id: r.quantity for r in datajobs.lines_known_at(history, moment).collect()} == latest
    assert sorted(r.invoice_line_id for r in history.filter("is_current").collect()) == [1, 2]


def test_cohorts_start_whole_and_cover_all_customers(spark):
    t = SalesTables(spark, data_dir("sf0.01"))
    start = customers.customer_cohort_retention(spark, t).filter("months_since = 0").collect()
    assert all(r.retention == 1 for r in start)
    assert sum(r.cohort_size for r in start) == t.invoices.select("customer_id").distinct().count()


def test_last_price_carries_over_a_long_pause(spark):
    days = defaultdict(lambda: DAY) | {i: DAY + timedelta(i) for i in range(1, 200)}
    t = tables(spark, invoice_lines=[line(1, 1, 1, 1, "1") | {"unit_price": D(7)}, line(2, 2, 1, 1, "1") | {"unit_price": D(8)}, line(3, 3, 1, 1, "1")],
               invoices=[invoice(i, 1, days[i]) for i in (1, 2, 3)],
               customer_orders=[dict(order_id=i, customer_id=1, order_date=days[i]) for i in range(1, 200)],
               order_lines=[dict(order_line_id=i, order_id=i, stock_item_id=1 + (i == 150), quantity=1) for i in range(1, 201)])
    got = {r.order_line_id: (r.last_price, r.last_price_date) for r in demand.order_line_last_price(spark, t).collect()}
    late = {i: (D(8), days[2]) for i in range(3, 200)}
    assert got == late | {1: (None, None), 2: (D(7), days[1]), 150: (None, None)}


def test_trailing_sales_of_one_day_and_of_all_days(spark):
    base = data_dir("sf0.01")
    assert customers.customer_trailing_sales(spark, base, days=1).filter("day_sales != trailing_sales").isEmpty()
    whole = customers.customer_trailing_sales(spark, base, days=100_000).groupBy("customer_id").agg(
        F.sum("day_sales").alias("all"), F.max_by("trailing_sales", "invoice_date").alias("last"))
    assert whole.filter("all != last").isEmpty()


def test_churn_scores_beat_the_plain_share_and_know_nothing_later(spark):
    invoices = SalesTables(spark, data_dir("sf0.1")).invoices
    last = invoices.agg(F.max("invoice_date")).first()[0]
    then = last - timedelta(90)
    fewer = invoices.where((F.col("invoice_date") <= F.lit(then)) | (F.col("invoice_date") == F.lit(last)) | (F.col("customer_id") % 2 == 0))
    full, cut = ({r.customer_id: r for r in demand.customer_churn_scores(spark, SalesTables(spark, frames={"invoices": t})).where(
        F.col("as_of") == F.lit(then)).collect()} for t in (invoices, fewer))
    share = np.mean([r.churned for r in full.values()])
    error = np.mean([(r.churn_probability - r.churned) ** 2 for r in full.values()])
    assert 0.1 < share < 0.9 and error < 0.8 * share * (1 - share)
    assert full.keys() == cut.keys() and np.mean([r.churned for r in cut.values()]) > share
    assert all(abs(full[i].churn_probability - cut[i].churn_probability) < 1e-6 for i in full)


def test_churn_scores_of_few_customers(spark):
    assert demand.customer_churn_scores(spark, tables(spark, invoices=[])).count() == 0
    t = tables(spark, invoices=[invoice(1, 1, DAY), invoice(2, 1, DAY), invoice(3, 2, DAY + timedelta(100))])
    assert_same_rows(demand.customer_churn_scores(spark, t).collect(), [
        (1, DAY + timedelta(10), 0.5, True), (1, DAY + timedelta(100), 2 / 3, None), (2, DAY + timedelta(100), 2 / 3, None)])
