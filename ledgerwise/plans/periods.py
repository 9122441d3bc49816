"""Calendar reports: daily, weekly and monthly sales, period comparisons and rollups.

Windows here run over one row per day, week or month.  Such a table is
bounded by the calendar span, not by the data volume, so a single ordered
window over it is cheap; the heavy aggregation beneath it is distributed.
Invoice-ordered windows, which do grow with the data, use the ordered scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions.calendar import month_label, week_start
from ledgerwise.operators.reshape import pivot
from ledgerwise.operators.scan import checkpointed, ordered_scan
from ledgerwise.operators.subtotals import grouping_sets, rollup_sets
from ledgerwise.plans.measures import (
    CURRENT_LINES_SQL,
    ORDER_VALUES_SQL,
    REVENUE_LINES_SQL,
    VERSION,
    current_lines,
    invoice_line_totals,
    invoice_revenue,
    orders_with_value,
)
from ledgerwise.functions.schema import conform
from ledgerwise.sources.tables import tables_of


def calendar_window(*order_cols) -> Window:
    """An ordered window over a per-period table (bounded by the calendar)."""
    return Window.orderBy(*order_cols)


def _monthly_revenue(t) -> DataFrame:
    per_invoice = invoice_revenue(t, ["invoice_date"], units=True)
    return per_invoice.groupBy(F.year("invoice_date").alias("sales_year"),
                               F.month("invoice_date").alias("sales_month")).agg(
        F.sum("revenue").alias("monthly_sales"),
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("invoice_count"))


def monthly_order_sales(spark: SparkSession, source) -> DataFrame:
    """Total order value per calendar month, in calendar order; months without orders are absent."""
    t = tables_of(spark, source)
    orders = orders_with_value(t, ["order_date"])
    out = orders.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")).agg(
        F.sum("order_value").alias("monthly_sales"))
    out = conform(out, "order_year int, order_month int, monthly_sales decimal(38,2)")
    return out.orderBy("order_year", "order_month")


def daily_running_sales(spark: SparkSession, source) -> DataFrame:
    """Revenue per invoice day and the cumulative revenue up to that day."""
    t = tables_of(spark, source)
    daily = invoice_revenue(t, ["invoice_date"]).groupBy("invoice_date").agg(F.sum("revenue").alias("day_sales"))
    w = calendar_window("invoice_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = daily.withColumn("running_total", F.sum("day_sales").over(w))
    return conform(out, "invoice_date date, day_sales decimal(38,2), running_total decimal(38,2)")


def previous_invoice_total(spark: SparkSession, source) -> DataFrame:
    """Each invoice's line total beside that of the invoice with the next lower id.

    The order runs over every invoice, so it uses the distributed ordered scan.
    """
    t = tables_of(spark, source)
    totals = invoice_line_totals(t).select("invoice_id", F.col("revenue").alias("total_amt"))
    out = ordered_scan(totals, [F.col("invoice_id")], lags={"prev_total": F.col("total_amt")})
    return conform(out, "invoice_id bigint, total_amt decimal(38,2), prev_total decimal(38,2)")


def year_sales_pivot(spark: SparkSession, source, years: Sequence[int] = (2013, 2014, 2015)) -> DataFrame:
    """A single row with the revenue of each listed year in its own column (NULL if none)."""
    t = tables_of(spark, source)
    first, last = min(years), max(years)
    invoices = invoice_revenue(t, ["invoice_date"]).where(
        (F.col("invoice_date") >= F.make_date(F.lit(first), F.lit(1), F.lit(1)))
        & (F.col("invoice_date") < F.make_date(F.lit(last + 1), F.lit(1), F.lit(1))))
    wide = pivot(invoices, [], F.year("invoice_date"), {str(y): y for y in years}, F.col("revenue"))
    return conform(wide, ", ".join(f"{y} decimal(38,2)" for y in years))


def weekly_dry_items(spark: SparkSession, source) -> DataFrame:
    """Dry items invoiced per Monday-based week, in week order."""
    t = tables_of(spark, source)
    out = t.invoices.groupBy(week_start("invoice_date").alias("week_start")).agg(
        F.sum("total_dry_items").alias("total_qty"))
    return conform(out, "week_start date, total_qty bigint").orderBy("week_start")


def month_label_item_delta(spark: SparkSession, source) -> DataFrame:
    """Item counts per ``MM-yyyy`` label, compared with the label before it in text order.

    Text order puts ``01-2014`` right after ``01-2013``, so the comparison is
    usually with the same month a year earlier.
    """
    t = tables_of(spark, source)
    items = F.col("total_dry_items") + F.col("total_chiller_items")
    per_label = t.invoices.groupBy(month_label("invoice_date").alias("sale_month")).agg(
        F.sum(items).alias("monthly_sales_total"))
    w = calendar_window("sale_month")
    out = (per_label.withColumn("previous_month_sales", F.lag("monthly_sales_total").over(w))
           .withColumn("sales_difference", F.col("monthly_sales_total") - F.col("previous_month_sales")))
    out = conform(out, "sale_month string, monthly_sales_total bigint, previous_month_sales bigint, "
                       "sales_difference bigint")
    return out.orderBy("sale_month")


def monthly_sales_previous(spark: SparkSession, source) -> DataFrame:
    """Monthly revenue with the revenue of the previous month that had sales."""
    t = tables_of(spark, source)
    w = calendar_window("sales_year", "sales_month")
    out = _monthly_revenue(t).withColumn("previous_month_sales", F.lag("monthly_sales").over(w))
    return conform(out, "sales_year int, sales_month int, monthly_sales decimal(38,2), "
                        "previous_month_sales decimal(38,2)")


def monthly_sales_next(spark: SparkSession, source) -> DataFrame:
    """Monthly revenue with the revenue of the next month that had sales."""
    t = tables_of(spark, source)
    w = calendar_window("sales_year", "sales_month")
    out = _monthly_revenue(t).withColumn("next_month_sales", F.lead("monthly_sales").over(w))
    return conform(out, "sales_year int, sales_month int, monthly_sales decimal(38,2), "
                        "next_month_sales decimal(38,2)")


def year_month_sales_rollup(spark: SparkSession, source) -> DataFrame:
    """Revenue per (year, month), per year and overall."""
    t = tables_of(spark, source)
    rows = invoice_revenue(t, ["invoice_date"]).select(
        F.year("invoice_date").alias("sales_year"), F.month("invoice_date").alias("sales_month"), "revenue")
    out = grouping_sets(rows, ["sales_year", "sales_month"], rollup_sets(["sales_year", "sales_month"]),
                        sums={"total_sales": F.col("revenue")})
    return conform(out, "sales_year int, sales_month int, total_sales decimal(38,2)")


def monthly_sales_overview(spark: SparkSession, source) -> DataFrame:
    """Monthly revenue, units and invoices with adjacent months, running total and change.

    ``change_pct`` is ``100 * (this - previous) / previous``; NULL when the
    previous month is missing or zero.
    """
    t = tables_of(spark, source)
    w = calendar_window("sales_year", "sales_month")
    prev = F.lag("monthly_sales").over(w)
    out = (_monthly_revenue(t)
           .withColumn("previous_month_sales", prev)
           .withColumn("next_month_sales", F.lead("monthly_sales").over(w))
           .withColumn("running_total", F.sum("monthly_sales").over(
               w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    change = F.when((F.col("previous_month_sales").isNotNull()) & (F.col("previous_month_sales") != 0),
                    ((F.col("monthly_sales") - F.col("previous_month_sales")) * 100).cast("double")
                    / F.col("previous_month_sales").cast("double"))
    out = out.withColumn("change_pct", change)
    return conform(out, "sales_year int, sales_month int, monthly_sales decimal(38,2), units bigint, "
                        "invoice_count bigint, previous_month_sales decimal(38,2), "
                        "next_month_sales decimal(38,2), running_total decimal(38,2), change_pct double")


def order_fulfilment_rate(spark: SparkSession, source) -> DataFrame:
    """Per month of order date, the share of ordered units that was picked, and the orders with backorders.

    Lines are summed per order before the join, so orders without lines count too.
    """
    t = tables_of(spark, source)
    units = t.order_lines.groupBy("order_id").agg(F.sum("quantity").alias("ordered"), F.sum("picked_quantity").alias("picked"))
    orders = t.customer_orders.select("order_id", "order_date", "is_undersupply_backordered").join(units, "order_id", "left")
    monthly = orders.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")).agg(
        F.coalesce(F.sum("ordered"), F.lit(0)).alias("ordered_units"), F.coalesce(F.sum("picked"), F.lit(0)).alias("picked_units"),
        F.count_if("is_undersupply_backordered").alias("backordered_orders"))
    return conform(monthly.withColumn("fulfilment_rate", F.try_divide("picked_units", "ordered_units")),
                   "order_year int, order_month int, ordered_units bigint, picked_units bigint, fulfilment_rate double, "
                   "backordered_orders bigint")


def sales_change_drivers(spark: SparkSession, source) -> DataFrame:
    """What changed each month's revenue: units, prices, items newly sold and items no longer sold.

    A month is compared with the nearest earlier one that has lines.  Each
    item-month is sent to its own month and to the one after it, where both
    sides meet in one aggregation.
    """
    t = tables_of(spark, source)
    lines = current_lines(t.invoice_lines, ["invoice_id", "stock_item_id", "quantity", "extended_price", VERSION]).join(
        t.invoices.select("invoice_id", (F.year("invoice_date") * 12 + F.month("invoice_date") - 1).alias("month")), "invoice_id")
    items = checkpointed(lines.groupBy("month", "stock_item_id").agg(
        F.sum("extended_price").cast("decimal(18,2)").alias("r"), F.sum("quantity").cast("decimal(12,0)").alias("u")))
    # One row per calendar month.
    following = items.select("month").distinct().withColumn("next", F.lead("month").over(Window.orderBy("month"))).where("next is not null")
    now = items.join(following.select(F.col("next").alias("month")), "month", "left_semi").withColumnsRenamed({"r": "r1", "u": "u1"})
    before = items.join(following, "month").select(F.col("next").alias("month"), "stock_item_id", F.col("r").alias("r0"), F.col("u").alias("u0"))
    both = now.unionByName(before, allowMissingColumns=True).groupBy("month", "stock_item_id").agg(
        *(F.max(c).alias(c) for c in ("r1", "u1", "r0", "u0")))  # at most one value each

    def total(when: str, value: str) -> Column:
        return F.coalesce(F.round(F.sum(F.when(F.expr(when), F.expr(value))), 2), F.lit(0)).cast("decimal(38,2)")

    priced = "u1 > 0 and u0 > 0"
    out = both.groupBy("month").agg(
        total("true", "coalesce(r1, 0) - coalesce(r0, 0)").alias("sales_change"),
        total(priced, "r0 * u1 / u0 - r0").alias("volume_effect"), total(priced, "r1 - r0").alias("_kept"),
        total("r0 is null", "r1").alias("new_items"), total("r1 is null", "-r0").alias("lost_items"),
        total("r1 is not null and r0 is not null and (u1 <= 0 or u0 <= 0)", "r1 - r0").alias("other_effect"))
    out = out.withColumns({"price_effect": F.col("_kept") - F.col("volume_effect"),
                           "sales_year": F.floor(F.col("month") / 12), "sales_month": F.col("month") % 12 + 1})
    return conform(out, "sales_year int, sales_month int, sales_change decimal(38,2), volume_effect decimal(38,2), price_effect decimal(38,2), "
                        "new_items decimal(38,2), lost_items decimal(38,2), other_effect decimal(38,2)")


# DuckDB SQL stating each report's result; the tests compare the reports with it.
MONTHLY_ORDER_SALES_SQL = "WITH " + ORDER_VALUES_SQL + """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(v) AS DECIMAL(38,2)) AS monthly_sales
FROM ord GROUP BY 1, 2"""

DAILY_RUNNING_SALES_SQL = "WITH " + REVENUE_LINES_SQL + """,
daily AS (SELECT invoice_date, sum(extended_price) AS s FROM rev GROUP BY invoice_date)
SELECT invoice_date, CAST(s AS DECIMAL(38,2)) AS day_sales,
       CAST(sum(s) OVER (ORDER BY invoice_date) AS DECIMAL(38,2)) AS running_total
FROM daily"""

PREVIOUS_INVOICE_TOTAL_SQL = "WITH " + CURRENT_LINES_SQL + """,
tot AS (SELECT invoice_id, sum(extended_price) AS s FROM cur GROUP BY invoice_id)
SELECT invoice_id, CAST(s AS DECIMAL(38,2)) AS total_amt,
       CAST(lag(s) OVER (ORDER BY invoice_id) AS DECIMAL(38,2)) AS prev_total
FROM tot"""

YEAR_SALES_PIVOT_SQL = "WITH " + REVENUE_LINES_SQL + """
SELECT CAST(sum(CASE WHEN year(invoice_date) = 2013 THEN extended_price END) AS DECIMAL(38,2)) AS "2013",
       CAST(sum(CASE WHEN year(invoice_date) = 2014 THEN extended_price END) AS DECIMAL(38,2)) AS "2014",
       CAST(sum(CASE WHEN year(invoice_date) = 2015 THEN extended_price END) AS DECIMAL(38,2)) AS "2015"
FROM rev"""

WEEKLY_DRY_ITEMS_SQL = """
SELECT CAST(date_trunc('week', invoice_date) AS DATE) AS week_start, CAST(sum(total_dry_items) AS BIGINT) AS total_qty
FROM invoices GROUP BY 1"""

MONTH_LABEL_ITEM_DELTA_SQL = """
WITH m AS (
  SELECT strftime(invoice_date, '%m-%Y') AS sale_month, sum(total_dry_items + total_chiller_items) AS total
  FROM invoices GROUP BY 1
)
SELECT sale_month, CAST(total AS BIGINT) AS monthly_sales_total,
       CAST(lag(total) OVER (ORDER BY sale_month) AS BIGINT) AS previous_month_sales,
       CAST(total - lag(total) OVER (ORDER BY sale_month) AS BIGINT) AS sales_difference
FROM m"""

_MONTHLY_REVENUE_SQL = "WITH " + REVENUE_LINES_SQL + """,
monthly AS (
  SELECT year(invoice_date) AS y, month(invoice_date) AS m, sum(extended_price) AS s,
         sum(quantity) AS units, count(DISTINCT invoice_id) AS invoices
  FROM rev GROUP BY 1, 2
)"""

MONTHLY_SALES_PREVIOUS_SQL = _MONTHLY_REVENUE_SQL + """
SELECT CAST(y AS INTEGER) AS sales_year, CAST(m AS INTEGER) AS sales_month, CAST(s AS DECIMAL(38,2)) AS monthly_sales,
       CAST(lag(s) OVER (ORDER BY y, m) AS DECIMAL(38,2)) AS previous_month_sales
FROM monthly"""

MONTHLY_SALES_NEXT_SQL = _MONTHLY_REVENUE_SQL + """
SELECT CAST(y AS INTEGER) AS sales_year, CAST(m AS INTEGER) AS sales_month, CAST(s AS DECIMAL(38,2)) AS monthly_sales,
       CAST(lead(s) OVER (ORDER BY y, m) AS DECIMAL(38,2)) AS next_month_sales
FROM monthly"""

YEAR_MONTH_SALES_ROLLUP_SQL = "WITH " + REVENUE_LINES_SQL + """
SELECT CAST(year(invoice_date) AS INTEGER) AS sales_year, CAST(month(invoice_date) AS INTEGER) AS sales_month,
       CAST(sum(extended_price) AS DECIMAL(38,2)) AS total_sales
FROM rev GROUP BY ROLLUP (year(invoice_date), month(invoice_date))"""

MONTHLY_SALES_OVERVIEW_SQL = _MONTHLY_REVENUE_SQL + """
SELECT CAST(y AS INTEGER) AS sales_year, CAST(m AS INTEGER) AS sales_month, CAST(s AS DECIMAL(38,2)) AS monthly_sales,
       CAST(units AS BIGINT) AS units, CAST(invoices AS BIGINT) AS invoice_count,
       CAST(lag(s) OVER (ORDER BY y, m) AS DECIMAL(38,2)) AS previous_month_sales,
       CAST(lead(s) OVER (ORDER BY y, m) AS DECIMAL(38,2)) AS next_month_sales,
       CAST(sum(s) OVER (ORDER BY y, m) AS DECIMAL(38,2)) AS running_total,
       CASE WHEN lag(s) OVER (ORDER BY y, m) <> 0 THEN
         CAST((s - lag(s) OVER (ORDER BY y, m)) * 100 AS DOUBLE) / CAST(lag(s) OVER (ORDER BY y, m) AS DOUBLE)
       END AS change_pct
FROM monthly"""

ORDER_FULFILMENT_RATE_SQL = """
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, coalesce(sum(ordered), 0)::BIGINT AS ordered_units,
       coalesce(sum(picked), 0)::BIGINT AS picked_units, sum(picked) / nullif(sum(ordered), 0) AS fulfilment_rate,
       count(*) FILTER (is_undersupply_backordered) AS backordered_orders
FROM customer_orders LEFT JOIN (
  SELECT order_id, sum(quantity) AS ordered, sum(picked_quantity) AS picked FROM order_lines GROUP BY 1
) USING (order_id) GROUP BY 1, 2"""

SALES_CHANGE_DRIVERS_SQL = "WITH " + REVENUE_LINES_SQL + """,
items AS (
  SELECT date_trunc('month', invoice_date) AS m, stock_item_id, sum(extended_price) AS r, sum(quantity) AS u FROM rev GROUP BY ALL
),
months AS (SELECT m, lag(m) OVER (ORDER BY m) AS p FROM (SELECT DISTINCT m FROM items)),
now AS (SELECT m, p, stock_item_id, r, u FROM items JOIN months USING (m) WHERE p IS NOT NULL),
old AS (SELECT months.m, stock_item_id, r, u FROM items JOIN months ON items.m = months.p),
both_sides AS (
  SELECT coalesce(now.m, old.m) AS m, now.r AS r1, now.u AS u1, old.r AS r0, old.u AS u0
  FROM now FULL JOIN old ON now.m = old.m AND now.stock_item_id = old.stock_item_id
),
parts AS (
  SELECT m, coalesce(sum(r1), 0) - coalesce(sum(r0), 0) AS change,
         coalesce(round(sum(r0::DOUBLE * u1 / u0 - r0::DOUBLE) FILTER (u1 > 0 AND u0 > 0), 2), 0)::DECIMAL(38, 2) AS volume,
         coalesce(sum(r1 - r0) FILTER (u1 > 0 AND u0 > 0), 0) AS kept,
         coalesce(sum(r1) FILTER (r0 IS NULL), 0) AS fresh, coalesce(-sum(r0) FILTER (r1 IS NULL), 0) AS lost,
         coalesce(sum(r1 - r0) FILTER (u1 <= 0 OR u0 <= 0), 0) AS other
  FROM both_sides GROUP BY m
)
SELECT year(m)::INT AS sales_year, month(m)::INT AS sales_month, change AS sales_change, volume AS volume_effect,
       kept - volume AS price_effect, fresh AS new_items, lost AS lost_items, other AS other_effect
FROM parts"""
