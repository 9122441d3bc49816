"""Customer reports: spend, revenue, ranks, running totals and subtotals.

Order value comes from order lines, revenue from current invoice lines, and
ledger amounts from customer transactions (see ``measures``).  Rankings over
all customers use the distributed ranking operators, so no report needs the
whole customer list in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions.numeric import exact_mean
from ledgerwise.functions.schema import conform
from ledgerwise.operators.ranking import ntile, number_rows, rank_values
from ledgerwise.operators.reshape import pivot
from ledgerwise.operators.scan import ordered_scan
from ledgerwise.operators.subtotals import grouping_sets
from ledgerwise.operators.topk import latest_per_group
from ledgerwise.plans.measures import (
    ORDER_VALUES_SQL,
    REVENUE_LINES_SQL,
    customer_revenue,
    invoice_revenue,
    named_invoice_revenue,
    orders_with_value,
)
from ledgerwise.sources.tables import tables_of


def _customer_order_totals(t) -> DataFrame:
    return orders_with_value(t).groupBy("customer_id").agg(F.sum("order_value").alias("total_spent"))


def customer_order_spend_rank(spark: SparkSession, source) -> DataFrame:
    """Customers ranked by total order value, highest first; ties share a rank, gaps follow.

    Customers whose orders are all unpriced have a NULL total and rank after
    everyone else.  The customer need not have an account.
    """
    t = tables_of(spark, source)
    ranked = rank_values(_customer_order_totals(t), "total_spent", descending=True, nulls_last=True,
                         rank="spending_rank")
    return conform(ranked, "customer_id bigint, total_spent decimal(38,2), spending_rank bigint")


def customer_running_order_total(spark: SparkSession, source) -> DataFrame:
    """Each order's value and the customer's cumulative order value in ``order_id`` order."""
    t = tables_of(spark, source)
    scanned = ordered_scan(orders_with_value(t), [F.col("order_id")], ["customer_id"],
                           running_sums={"running_total": F.col("order_value")})
    return conform(scanned, "customer_id bigint, order_id bigint, order_value decimal(38,2), "
                            "running_total decimal(38,2)")


def customer_adjacent_orders(spark: SparkSession, source) -> DataFrame:
    """Each order's value beside the customer's previous and next order values by ``order_id``."""
    t = tables_of(spark, source)
    scanned = ordered_scan(orders_with_value(t), [F.col("order_id")], ["customer_id"],
                           lags={"previous_order": F.col("order_value")},
                           leads={"next_order": F.col("order_value")})
    return conform(scanned, "customer_id bigint, order_id bigint, order_value decimal(38,2), "
                            "previous_order decimal(38,2), next_order decimal(38,2)")


def customer_average_order(spark: SparkSession, source) -> DataFrame:
    """Each order's value beside the mean value of its customer's priced orders.

    The per-customer mean is aggregated, then joined back; adaptive execution
    splits the join when one customer holds a large share of the orders.
    """
    t = tables_of(spark, source)
    orders = orders_with_value(t)
    means = orders.groupBy("customer_id").agg(
        exact_mean(F.sum("order_value"), F.count("order_value")).alias("customer_avg_order"))
    return conform(orders.join(means, "customer_id"),
                   "customer_id bigint, order_id bigint, order_value decimal(38,2), customer_avg_order double")


def customer_year_sales_pivot(spark: SparkSession, source,
                              years: Sequence[int] = (2013, 2014, 2015, 2016)) -> DataFrame:
    """Order value per customer with one column per listed calendar year.

    Every customer with an order that has lines gets a row, even when all its
    orders fall in unlisted years (a row of NULLs).
    """
    t = tables_of(spark, source)
    orders = orders_with_value(t, ["customer_id", "order_date"])
    wide = pivot(orders, ["customer_id"], F.year("order_date"), {str(y): y for y in years},
                 F.col("order_value"))
    return conform(wide, ", ".join(["customer_id bigint"] + [f"{y} decimal(38,2)" for y in years]))


def customer_spend_vs_average(spark: SparkSession, source) -> DataFrame:
    """Each customer's total order value beside the mean of all customers' totals.

    The mean is a one-row aggregate attached as a scalar subquery.
    """
    t = tables_of(spark, source)
    totals = _customer_order_totals(t)
    mean = totals.agg(exact_mean(F.sum("total_spent"), F.count("total_spent")).alias("m"))
    return conform(totals.select("*", mean.scalar().alias("avg_order_value_all_customers")),
                   "customer_id bigint, total_spent decimal(38,2), avg_order_value_all_customers double")


def customer_year_sales_union(spark: SparkSession, source, years: Sequence[int] = (2015, 2016)) -> DataFrame:
    """Order value per customer and listed year, one row per customer-year with orders.

    One scan serves every year; the date range reaches the order scan as a
    pushed filter.
    """
    t = tables_of(spark, source)
    first, last = min(years), max(years)
    orders = orders_with_value(t, ["customer_id", "order_date"]).where(
        (F.col("order_date") >= F.make_date(F.lit(first), F.lit(1), F.lit(1)))
        & (F.col("order_date") < F.make_date(F.lit(last + 1), F.lit(1), F.lit(1)))
        & F.year("order_date").isin(list(years)))
    out = orders.groupBy("customer_id", F.year("order_date").alias("sales_year")).agg(
        F.sum("order_value").alias("total_sales"))
    return conform(out, "customer_id bigint, sales_year int, total_sales decimal(38,2)")


def customer_order_count(spark: SparkSession, source) -> DataFrame:
    """Every order with the number of orders its customer placed (orders without lines count)."""
    t = tables_of(spark, source)
    orders = t.customer_orders.select("customer_id", "order_id")
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders_per_customer"))
    return conform(orders.join(counts, "customer_id"),
                   "customer_id bigint, order_id bigint, total_orders_per_customer bigint")


def customer_running_transactions(spark: SparkSession, source) -> DataFrame:
    """Each ledger transaction with the customer's cumulative amount by (date, id).

    Sorted by customer, then date descending.
    """
    t = tables_of(spark, source)
    tx = t.customer_transactions.select("customer_transaction_id", "customer_id", "transaction_date",
                                        "transaction_amount")
    scanned = ordered_scan(tx, [F.col("transaction_date"), F.col("customer_transaction_id")], ["customer_id"],
                           running_sums={"total_spent": F.col("transaction_amount")})
    out = conform(scanned, "customer_transaction_id bigint, customer_id bigint, transaction_date date, "
                           "transaction_amount decimal(18,2), total_spent decimal(38,2)")
    return out.orderBy(F.col("customer_id"), F.col("transaction_date").desc(), F.col("customer_transaction_id"))


def ledger_totals(t) -> DataFrame:
    """Ledger total per known customer: ``customer_id, customer_name, total_spent``."""
    totals = t.customer_transactions.groupBy("customer_id").agg(
        F.sum("transaction_amount").alias("total_spent"))
    return totals.join(t.customer_accounts.select("customer_id", "customer_name"), "customer_id")


def customer_spend_quartiles(spark: SparkSession, source) -> DataFrame:
    """Customers split into four near-equal tiers by ledger total, tier 1 the highest.

    Equal totals are ordered by ``customer_id``; the first ``n mod 4`` tiers
    hold one customer more.  Sorted by tier, then total ascending.
    """
    t = tables_of(spark, source)
    tiers = ntile(ledger_totals(t), 4, [F.col("total_spent").desc(), F.col("customer_id")], out="tier")
    out = conform(tiers, "customer_id bigint, customer_name string, total_spent decimal(38,2), tier int")
    return out.orderBy("tier", "total_spent", "customer_id")


def customer_sales_rank(spark: SparkSession, source) -> DataFrame:
    """Customers ranked by invoice revenue, highest first; ties share, gaps follow."""
    t = tables_of(spark, source)
    ranked = rank_values(customer_revenue(t), "revenue", descending=True, rank="sales_rank")
    return conform(ranked.withColumnRenamed("revenue", "total_sales"),
                   "customer_id bigint, customer_name string, total_sales decimal(38,2), sales_rank bigint")


def customer_invoice_spend_rank(spark: SparkSession, source) -> DataFrame:
    """The customer revenue ranking under spending column names."""
    ranked = customer_sales_rank(spark, source)
    return ranked.withColumnsRenamed({"total_sales": "total_spent", "sales_rank": "spending_rank"})


def customer_rank_page(spark: SparkSession, source, page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of the customer revenue ranking.

    Rows are numbered by revenue descending, then ``customer_id``; the page
    holds row numbers ``(page-1)*page_size+1 .. page*page_size``.
    The distributed ordered scan numbers all customers, so any page of a
    ranking of any size is served the same way.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    t = tables_of(spark, source)
    lo, hi = (page - 1) * page_size, page * page_size
    order = [F.col("revenue").desc(), F.col("customer_id")]
    numbered = number_rows(customer_revenue(t), order, row_number="row_number")
    # The rank of a revenue value is the row number of its first customer.
    firsts = numbered.groupBy("revenue").agg(F.min("row_number").alias("sales_rank"))
    numbered = numbered.join(firsts, "revenue")
    out = numbered.where((F.col("row_number") > lo) & (F.col("row_number") <= hi))
    return conform(out.withColumnRenamed("revenue", "total_sales"),
                   "customer_id bigint, customer_name string, total_sales decimal(38,2), sales_rank bigint, "
                   "row_number bigint")


def customer_daily_running_sales(spark: SparkSession, source) -> DataFrame:
    """Revenue per customer name and day, with the name's cumulative revenue.

    Accounts sharing a name merge; names are compared exactly as stored.
    """
    t = tables_of(spark, source)
    daily = named_invoice_revenue(t).groupBy("customer_name", "invoice_date").agg(
        F.sum("revenue").alias("invoice_amount"))
    scanned = ordered_scan(daily, [F.col("invoice_date")], ["customer_name"],
                           running_sums={"running_total": F.col("invoice_amount")})
    return conform(scanned, "customer_name string, invoice_date date, invoice_amount decimal(38,2), "
                            "running_total decimal(38,2)")


def customer_month_sales_pivot(spark: SparkSession, source) -> DataFrame:
    """Revenue per customer name with one column per month of the year, years merged."""
    t = tables_of(spark, source)
    wide = pivot(named_invoice_revenue(t), ["customer_name"], F.month("invoice_date"),
                 {str(m): m for m in range(1, 13)}, F.col("revenue"))
    return conform(wide, ", ".join(["customer_name string"] + [f"{m} decimal(38,2)" for m in range(1, 13)]))


def customer_month_grouping_sets(spark: SparkSession, source) -> DataFrame:
    """Revenue per (customer name, month of year) and per name; no grand total."""
    t = tables_of(spark, source)
    rows = named_invoice_revenue(t).select("customer_name", F.month("invoice_date").alias("sales_month"),
                                           "revenue")
    out = grouping_sets(rows, ["customer_name", "sales_month"], [("customer_name", "sales_month"),
                                                                  ("customer_name",)],
                        sums={"total_sales": F.col("revenue")})
    return conform(out, "customer_name string, sales_month int, total_sales decimal(38,2)")


def customer_monthly_average_rank(spark: SparkSession, source) -> DataFrame:
    """Customer names ranked by mean revenue over the (year, month)s they bought in.

    The ranking compares the means to 13 decimal places; the mean returned is
    the nearest double, which may be equal for neighbouring ranks.
    """
    t = tables_of(spark, source)
    monthly = named_invoice_revenue(t).groupBy(
        "customer_name", F.year("invoice_date").alias("y"), F.month("invoice_date").alias("m")).agg(
        F.sum("revenue").alias("monthly_total"))
    means = monthly.groupBy("customer_name").agg(
        exact_mean(F.sum("monthly_total"), F.count("monthly_total")).alias("avg_monthly_total"),
        (F.sum("monthly_total").cast("decimal(24,2)") / F.count("monthly_total").cast("decimal(10,0)")).alias("exact"))
    ranked = rank_values(means, "exact", descending=True, rank="rank_by_avg_monthly")
    return conform(ranked, "customer_name string, avg_monthly_total double, rank_by_avg_monthly bigint")


def customer_year_order_cube(spark: SparkSession, source) -> DataFrame:
    """Order counts per (customer name, order year); detail rows only.

    A cube whose subtotal rows are all filtered away equals a plain
    ``groupBy``, which is what runs.
    """
    t = tables_of(spark, source)
    orders = t.customer_orders.select("customer_id", "order_date").join(
        t.customer_accounts.select("customer_id", "customer_name"), "customer_id")
    out = orders.groupBy("customer_name", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("order_count"))
    out = conform(out, "customer_name string, order_year int, order_count bigint")
    return out.orderBy("customer_name", "order_year", F.col("order_count").desc())


def latest_invoice_per_customer(spark: SparkSession, source) -> DataFrame:
    """Each customer's newest invoice; same-day invoices go to the larger ``invoice_id``."""
    t = tables_of(spark, source)
    latest = latest_per_group(t.invoices, ["customer_id"], ["invoice_date", "invoice_id"])
    return conform(latest, "customer_id bigint, invoice_id bigint, invoice_date date")


def year_customer_grouping_sets(spark: SparkSession, source) -> DataFrame:
    """Revenue per year, per customer name and overall, without year-by-name detail."""
    t = tables_of(spark, source)
    rows = named_invoice_revenue(t).select(F.year("invoice_date").alias("sales_year"), "customer_name",
                                           "revenue")
    out = grouping_sets(rows, ["sales_year", "customer_name"], [("sales_year",), ("customer_name",), ()],
                        sums={"total_sales": F.col("revenue")})
    return conform(out, "sales_year int, customer_name string, total_sales decimal(38,2)")


def customer_scorecard(spark: SparkSession, source) -> DataFrame:
    """One row per customer account with order, revenue, ledger and invoice measures.

    Every measure is aggregated per ``customer_id`` first, so each join is one
    row per customer on both sides.  ``revenue_rank`` ranks accounts with
    revenue, highest first.
    """
    t = tables_of(spark, source)
    accounts = t.customer_accounts.select("customer_id", "customer_name")
    order_count = t.customer_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    order_value = _customer_order_totals(t).withColumnRenamed("total_spent", "total_order_value")
    revenue = invoice_revenue(t, ["customer_id"]).groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))
    ledger = t.customer_transactions.groupBy("customer_id").agg(
        F.sum("transaction_amount").alias("ledger_balance"))
    latest = t.invoices.groupBy("customer_id").agg(F.max("invoice_date").alias("latest_invoice_date"))
    card = (accounts.join(order_count, "customer_id", "left")
            .join(order_value, "customer_id", "left")
            .join(revenue, "customer_id", "left")
            .join(ledger, "customer_id", "left")
            .join(latest, "customer_id", "left")
            .withColumn("order_count", F.coalesce(F.col("order_count"), F.lit(0))))
    ranked = rank_values(card, "revenue", descending=True, nulls_last=True, rank="revenue_rank")
    ranked = ranked.withColumn("revenue_rank", F.when(F.col("revenue").isNotNull(), F.col("revenue_rank")))
    return conform(ranked, "customer_id bigint, customer_name string, order_count bigint, "
                           "total_order_value decimal(38,2), revenue decimal(38,2), revenue_rank bigint, "
                           "ledger_balance decimal(38,2), latest_invoice_date date")



def customer_ledger_aging(spark: SparkSession, source, as_of: date = date(2016, 5, 31)) -> DataFrame:
    """Per known customer, the ledger balance as of ``as_of`` split by transaction age.

    Ages are whole days from the transaction date to ``as_of``: 0-30, 31-60,
    61-90 and over 90 days; later transactions are ignored.  One aggregation
    per customer, with the buckets as conditional sums.
    """
    t = tables_of(spark, source)
    tx = t.customer_transactions.where(F.col("transaction_date") <= F.lit(as_of))
    age = F.datediff(F.lit(as_of), F.col("transaction_date"))
    amount = F.col("transaction_amount")
    buckets = {"age_0_30": age <= 30, "age_31_60": (age > 30) & (age <= 60), "age_61_90": (age > 60) & (age <= 90),
               "age_over_90": age > 90}
    aged = tx.groupBy("customer_id").agg(*[F.sum(F.when(cond, amount)).alias(n) for n, cond in buckets.items()],
                                        F.sum(amount).alias("balance"))
    out = aged.join(t.customer_accounts.select("customer_id", "customer_name"), "customer_id")
    return conform(out, "customer_id bigint, customer_name string, age_0_30 decimal(38,2), age_31_60 decimal(38,2), "
                        "age_61_90 decimal(38,2), age_over_90 decimal(38,2), balance decimal(38,2)")


def customer_cohort_retention(spark: SparkSession, source) -> DataFrame:
    """Per month of first purchase, how many of its customers are invoiced again in each later month.

    Invoices collapse to one row per customer and month before the shuffle,
    so at most as many rows as there are calendar months meet per customer.
    """
    month = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    active = tables_of(spark, source).invoices.select("customer_id", month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counted = active.withColumn("cohort", first).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    out = counted.withColumn("cohort_size", size).withColumns({
        "cohort_month": F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)),
        "retention": F.col("active_customers") / F.col("cohort_size")})
    return conform(out, "cohort_month date, months_since int, cohort_size bigint, active_customers bigint, retention double")


def customer_trailing_sales(spark: SparkSession, source, days: int = 28) -> DataFrame:
    """Each customer's revenue per invoice day and over the ``days`` calendar days up to it.

    Lines are summed per customer and day first, so the window of a customer
    has one row per calendar day at most, however many lines it has.
    """
    daily = invoice_revenue(tables_of(spark, source)).groupBy("customer_id", "invoice_date").agg(F.sum("revenue").alias("day_sales"))
    recent = Window.partitionBy("customer_id").orderBy(F.unix_date("invoice_date")).rangeBetween(1 - days, Window.currentRow)
    return conform(daily.withColumn("trailing_sales", F.sum("day_sales").over(recent)),
                   "customer_id bigint, invoice_date date, day_sales decimal(38,2), trailing_sales decimal(38,2)")


# DuckDB SQL stating each report's result; the tests compare the reports with it.
CUSTOMER_ORDER_SPEND_RANK_SQL = "WITH " + ORDER_VALUES_SQL + """,
tot AS (SELECT customer_id, sum(v) AS total_spent FROM ord GROUP BY customer_id)
SELECT customer_id, CAST(total_spent AS DECIMAL(38,2)) AS total_spent,
       CAST(rank() OVER (ORDER BY total_spent DESC NULLS LAST) AS BIGINT) AS spending_rank
FROM tot"""

CUSTOMER_RUNNING_ORDER_TOTAL_SQL = "WITH " + ORDER_VALUES_SQL + """
SELECT customer_id, order_id, CAST(v AS DECIMAL(38,2)) AS order_value,
       CAST(sum(v) OVER (PARTITION BY customer_id ORDER BY order_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total
FROM ord"""

CUSTOMER_ADJACENT_ORDERS_SQL = "WITH " + ORDER_VALUES_SQL + """
SELECT customer_id, order_id, CAST(v AS DECIMAL(38,2)) AS order_value,
       CAST(lag(v) OVER (PARTITION BY customer_id ORDER BY order_id) AS DECIMAL(38,2)) AS previous_order,
       CAST(lead(v) OVER (PARTITION BY customer_id ORDER BY order_id) AS DECIMAL(38,2)) AS next_order
FROM ord"""

CUSTOMER_AVERAGE_ORDER_SQL = "WITH " + ORDER_VALUES_SQL + """
SELECT customer_id, order_id, CAST(v AS DECIMAL(38,2)) AS order_value,
       CASE WHEN count(v) OVER (PARTITION BY customer_id) > 0 THEN
         CAST(sum(v) OVER (PARTITION BY customer_id) * 100 AS DOUBLE)
         / CAST(count(v) OVER (PARTITION BY customer_id) * 100 AS DOUBLE) END AS customer_avg_order
FROM ord"""

CUSTOMER_YEAR_SALES_PIVOT_SQL = "WITH " + ORDER_VALUES_SQL + """
SELECT customer_id,
       CAST(sum(CASE WHEN year(order_date) = 2013 THEN v END) AS DECIMAL(38,2)) AS "2013",
       CAST(sum(CASE WHEN year(order_date) = 2014 THEN v END) AS DECIMAL(38,2)) AS "2014",
       CAST(sum(CASE WHEN year(order_date) = 2015 THEN v END) AS DECIMAL(38,2)) AS "2015",
       CAST(sum(CASE WHEN year(order_date) = 2016 THEN v END) AS DECIMAL(38,2)) AS "2016"
FROM ord GROUP BY customer_id"""

CUSTOMER_SPEND_VS_AVERAGE_SQL = "WITH " + ORDER_VALUES_SQL + """,
tot AS (SELECT customer_id, sum(v) AS total_spent FROM ord GROUP BY customer_id)
SELECT customer_id, CAST(total_spent AS DECIMAL(38,2)) AS total_spent,
       CAST(sum(total_spent) OVER () * 100 AS DOUBLE) / CAST(count(total_spent) OVER () * 100 AS DOUBLE)
         AS avg_order_value_all_customers
FROM tot"""

CUSTOMER_YEAR_SALES_UNION_SQL = "WITH " + ORDER_VALUES_SQL + """
SELECT customer_id, CAST(year(order_date) AS INTEGER) AS sales_year, CAST(sum(v) AS DECIMAL(38,2)) AS total_sales
FROM ord WHERE order_date BETWEEN DATE '2015-01-01' AND DATE '2016-12-31' GROUP BY ALL"""

CUSTOMER_ORDER_COUNT_SQL = """
SELECT customer_id, order_id, CAST(count(*) OVER (PARTITION BY customer_id) AS BIGINT) AS total_orders_per_customer
FROM customer_orders"""

CUSTOMER_RUNNING_TRANSACTIONS_SQL = """
SELECT customer_transaction_id, customer_id, transaction_date, transaction_amount,
       CAST(sum(transaction_amount) OVER (PARTITION BY customer_id ORDER BY transaction_date, customer_transaction_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS total_spent
FROM customer_transactions"""

CUSTOMER_SPEND_QUARTILES_SQL = """
WITH tot AS (
  SELECT t.customer_id, a.customer_name, sum(t.transaction_amount) AS total_spent
  FROM customer_transactions t JOIN customer_accounts a ON t.customer_id = a.customer_id
  GROUP BY t.customer_id, a.customer_name
)
SELECT customer_id, customer_name, CAST(total_spent AS DECIMAL(38,2)) AS total_spent,
       CAST(ntile(4) OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS tier
FROM tot"""

_CUSTOMER_REVENUE_SQL = "WITH " + REVENUE_LINES_SQL + """,
crev AS (SELECT customer_id, customer_name, sum(extended_price) AS total FROM named
         GROUP BY customer_id, customer_name)"""

CUSTOMER_SALES_RANK_SQL = _CUSTOMER_REVENUE_SQL + """
SELECT customer_id, customer_name, CAST(total AS DECIMAL(38,2)) AS total_sales,
       CAST(rank() OVER (ORDER BY total DESC) AS BIGINT) AS sales_rank
FROM crev"""

CUSTOMER_INVOICE_SPEND_RANK_SQL = _CUSTOMER_REVENUE_SQL + """
SELECT customer_id, customer_name, CAST(total AS DECIMAL(38,2)) AS total_spent,
       CAST(rank() OVER (ORDER BY total DESC) AS BIGINT) AS spending_rank
FROM crev"""

CUSTOMER_RANK_PAGE_SQL = _CUSTOMER_REVENUE_SQL + """,
numbered AS (
  SELECT customer_id, customer_name, total,
         rank() OVER (ORDER BY total DESC) AS sales_rank,
         row_number() OVER (ORDER BY total DESC, customer_id) AS rn
  FROM crev
)
SELECT customer_id, customer_name, CAST(total AS DECIMAL(38,2)) AS total_sales,
       CAST(sales_rank AS BIGINT) AS sales_rank, CAST(rn AS BIGINT) AS row_number
FROM numbered WHERE rn BETWEEN 1 AND 50"""

CUSTOMER_DAILY_RUNNING_SALES_SQL = "WITH " + REVENUE_LINES_SQL + """,
daily AS (SELECT customer_name, invoice_date, sum(extended_price) AS amt FROM named
          GROUP BY customer_name, invoice_date)
SELECT customer_name, invoice_date, CAST(amt AS DECIMAL(38,2)) AS invoice_amount,
       CAST(sum(amt) OVER (PARTITION BY customer_name ORDER BY invoice_date) AS DECIMAL(38,2)) AS running_total
FROM daily"""

CUSTOMER_MONTH_SALES_PIVOT_SQL = "WITH " + REVENUE_LINES_SQL + """
SELECT customer_name,
""" + ",\n".join(
    f'       CAST(sum(CASE WHEN month(invoice_date) = {m} THEN extended_price END) AS DECIMAL(38,2)) AS "{m}"'
    for m in range(1, 13)) + """
FROM named GROUP BY customer_name"""

CUSTOMER_MONTH_GROUPING_SETS_SQL = "WITH " + REVENUE_LINES_SQL + """
SELECT customer_name, CAST(month(invoice_date) AS INTEGER) AS sales_month,
       CAST(sum(extended_price) AS DECIMAL(38,2)) AS total_sales
FROM named
GROUP BY GROUPING SETS ((customer_name, month(invoice_date)), (customer_name))"""

CUSTOMER_MONTHLY_AVERAGE_RANK_SQL = "WITH " + REVENUE_LINES_SQL + """,
monthly AS (SELECT customer_name, year(invoice_date) AS y, month(invoice_date) AS m,
                   sum(extended_price) AS total FROM named GROUP BY 1, 2, 3),
means AS (SELECT customer_name, CAST(sum(total) * 100 AS DOUBLE) / CAST(count(total) * 100 AS DOUBLE) AS a,
                 CAST(sum(total) * 100 AS HUGEINT) * 10000000000000 // count(total) AS exact
          FROM monthly GROUP BY customer_name)
SELECT customer_name, a AS avg_monthly_total, CAST(rank() OVER (ORDER BY exact DESC) AS BIGINT) AS rank_by_avg_monthly
FROM means"""

CUSTOMER_YEAR_ORDER_CUBE_SQL = """
SELECT customer_name, CAST(year(order_date) AS INTEGER) AS order_year, CAST(count(*) AS BIGINT) AS order_count
FROM customer_orders JOIN customer_accounts USING (customer_id) GROUP BY ALL"""

LATEST_INVOICE_PER_CUSTOMER_SQL = """
SELECT customer_id, invoice_id, invoice_date FROM invoices
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date DESC, invoice_id DESC) = 1"""

YEAR_CUSTOMER_GROUPING_SETS_SQL = "WITH " + REVENUE_LINES_SQL + """
SELECT CAST(year(invoice_date) AS INTEGER) AS sales_year, customer_name,
       CAST(sum(extended_price) AS DECIMAL(38,2)) AS total_sales
FROM named
GROUP BY GROUPING SETS ((year(invoice_date)), (customer_name), ())"""

CUSTOMER_SCORECARD_SQL = "WITH " + REVENUE_LINES_SQL + "," + ORDER_VALUES_SQL + """,
oc AS (SELECT customer_id, count(*) AS n FROM customer_orders GROUP BY customer_id),
tv AS (SELECT customer_id, sum(v) AS v FROM ord GROUP BY customer_id),
rv AS (SELECT customer_id, sum(extended_price) AS r FROM rev GROUP BY customer_id),
lb AS (SELECT customer_id, sum(transaction_amount) AS b FROM customer_transactions GROUP BY customer_id),
li AS (SELECT customer_id, max(invoice_date) AS d FROM invoices GROUP BY customer_id)
SELECT a.customer_id, a.customer_name, CAST(coalesce(oc.n, 0) AS BIGINT) AS order_count,
       CAST(tv.v AS DECIMAL(38,2)) AS total_order_value, CAST(rv.r AS DECIMAL(38,2)) AS revenue,
       CAST(CASE WHEN rv.r IS NOT NULL THEN rank() OVER (ORDER BY rv.r DESC NULLS LAST) END AS BIGINT) AS revenue_rank,
       CAST(lb.b AS DECIMAL(38,2)) AS ledger_balance, li.d AS latest_invoice_date
FROM customer_accounts a
LEFT JOIN oc ON a.customer_id = oc.customer_id
LEFT JOIN tv ON a.customer_id = tv.customer_id
LEFT JOIN rv ON a.customer_id = rv.customer_id
LEFT JOIN lb ON a.customer_id = lb.customer_id
LEFT JOIN li ON a.customer_id = li.customer_id"""

CUSTOMER_LEDGER_AGING_SQL = """
SELECT t.customer_id, a.customer_name,
       CAST(sum(CASE WHEN DATE '2016-05-31' - t.transaction_date <= 30 THEN t.transaction_amount END) AS DECIMAL(38,2))
         AS age_0_30,
       CAST(sum(CASE WHEN DATE '2016-05-31' - t.transaction_date BETWEEN 31 AND 60 THEN t.transaction_amount END)
         AS DECIMAL(38,2)) AS age_31_60,
       CAST(sum(CASE WHEN DATE '2016-05-31' - t.transaction_date BETWEEN 61 AND 90 THEN t.transaction_amount END)
         AS DECIMAL(38,2)) AS age_61_90,
       CAST(sum(CASE WHEN DATE '2016-05-31' - t.transaction_date > 90 THEN t.transaction_amount END) AS DECIMAL(38,2))
         AS age_over_90,
       CAST(sum(t.transaction_amount) AS DECIMAL(38,2)) AS balance
FROM customer_transactions t JOIN customer_accounts a ON t.customer_id = a.customer_id
WHERE t.transaction_date <= DATE '2016-05-31'
GROUP BY t.customer_id, a.customer_name"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS month FROM invoices),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       count(*) AS active_customers, count(*) / cohort_size AS retention
FROM active JOIN first USING (customer_id) JOIN size USING (cohort_month) GROUP BY cohort_month, month, cohort_size"""

CUSTOMER_TRAILING_SALES_SQL = "WITH " + REVENUE_LINES_SQL + """,
daily AS (SELECT customer_id, invoice_date, sum(extended_price) AS s FROM rev GROUP BY ALL)
SELECT customer_id, invoice_date, CAST(s AS DECIMAL(38,2)) AS day_sales,
       CAST(sum(s) OVER (PARTITION BY customer_id ORDER BY invoice_date
                         RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS trailing_sales
FROM daily"""
