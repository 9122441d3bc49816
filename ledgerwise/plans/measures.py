"""Measures shared by the reports.

* current invoice lines: the latest version of each invoice line;
* order value: ``sum(quantity * unit_price)`` of an order's lines;
* revenue: ``sum(extended_price)`` of current lines whose invoice exists;
* ledger amount: ``sum(transaction_amount)`` of customer transactions.

Revenue is summed per invoice before it is joined to invoices and customers,
so the joins see one row per invoice instead of one per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.sources.tables import SalesTables

LINE_KEY = "invoice_line_id"
VERSION = "last_edited_when"


def current_lines(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per ``invoice_line_id``, the stored row with the greatest ``last_edited_when``.

    Rows equal in both columns are copies, so the winner is unique.  The
    ``max_by`` aggregate runs partially before the shuffle, which collapses
    re-sent rows early.  ``columns`` limits the carried columns (the key is
    always kept); leave out long text when it is not needed.
    """
    wanted = [c for c in (columns or lines.columns) if c not in (LINE_KEY,)]
    if all(_fixed_width(lines.schema[c].dataType) for c in wanted):
        # One max_by per column keeps fixed-width buffers, so Spark can use a
        # hash aggregate instead of sorting the lines.
        return lines.groupBy(LINE_KEY).agg(
            *[(F.max(c) if c == VERSION else F.max_by(c, VERSION)).alias(c) for c in wanted])
    fields = [c for c in wanted if c != VERSION] + [VERSION]
    latest = lines.groupBy(LINE_KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in fields]), F.col(VERSION)).alias("__row"))
    return latest.select(LINE_KEY, *[F.col("__row." + c).alias(c) for c in wanted])


def _fixed_width(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.DecimalType):
        return dtype.precision <= 18
    return isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.BooleanType, T.DateType,
                              T.TimestampType, T.DoubleType, T.FloatType))


def order_values(t: SalesTables) -> DataFrame:
    """One row per order that has lines: ``order_id, order_value``.

    NULL unit prices are skipped; the value is NULL when no line is priced.
    """
    ol = t.order_lines
    return ol.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("order_value"))


def orders_with_value(t: SalesTables, columns: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Orders that have lines, with their value and the chosen order columns."""
    orders = t.customer_orders.select("order_id", *columns)
    return order_values(t).join(orders, "order_id")


def invoice_line_totals(t: SalesTables, units: bool = False) -> DataFrame:
    """Per ``invoice_id`` of current lines: revenue and line count, plus units if asked (invoices unchecked).

    Only the columns needed are carried through the version de-duplication,
    so the line scan reads nothing more.
    """
    cur = current_lines(t.invoice_lines, ["invoice_id", "extended_price", VERSION] + (["quantity"] if units else []))
    return cur.groupBy("invoice_id").agg(
        F.sum("extended_price").alias("revenue"),
        *([F.sum("quantity").cast("bigint").alias("units")] if units else []),
        F.count(F.lit(1)).alias("line_count"))


def invoice_revenue(t: SalesTables, columns: Sequence[str] = ("customer_id", "invoice_date"),
                    units: bool = False) -> DataFrame:
    """Revenue per existing invoice with the chosen invoice columns; orphan lines drop out."""
    invoices = t.invoices.select("invoice_id", *columns)
    return invoice_line_totals(t, units).join(invoices, "invoice_id")


def customer_revenue(t: SalesTables) -> DataFrame:
    """Revenue per known customer: ``customer_id, customer_name, revenue``."""
    per_customer = invoice_revenue(t, ["customer_id"]).groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"))
    return per_customer.join(t.customer_accounts.select("customer_id", "customer_name"), "customer_id")


def named_invoice_revenue(t: SalesTables) -> DataFrame:
    """Revenue per (customer_id, invoice_date) of known customers, with the customer name.

    Pre-aggregating by customer and day keeps the name join small; reports
    then regroup by name, which merges accounts sharing a name.
    """
    daily = invoice_revenue(t, ["customer_id", "invoice_date"]).groupBy("customer_id", "invoice_date").agg(
        F.sum("revenue").alias("revenue"))
    return daily.join(t.customer_accounts.select("customer_id", "customer_name"), "customer_id")


# DuckDB SQL for the shared measures, used by the tests to state each report's
# result with plain SQL windows over the same tables.
CURRENT_LINES_SQL = """
cur AS (
  SELECT * FROM invoice_lines
  QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY last_edited_when DESC) = 1
)"""

REVENUE_LINES_SQL = CURRENT_LINES_SQL + """,
rev AS (
  SELECT l.invoice_line_id, l.invoice_id, l.stock_item_id, l.quantity, l.extended_price,
         i.customer_id, i.invoice_date
  FROM cur l JOIN invoices i ON l.invoice_id = i.invoice_id
),
named AS (
  SELECT r.*, a.customer_name FROM rev r JOIN customer_accounts a ON r.customer_id = a.customer_id
)"""

ORDER_VALUES_SQL = """
ov AS (SELECT order_id, sum(quantity * unit_price) AS v FROM order_lines GROUP BY order_id),
ord AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.salesperson_person_id, ov.v
  FROM customer_orders o JOIN ov ON o.order_id = ov.order_id
)"""
