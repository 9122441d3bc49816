"""Purchasing reports: delivery methods, supplier ledgers and purchase order subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions.numeric import exact_mean
from ledgerwise.functions.schema import conform
from ledgerwise.operators.scan import ordered_scan
from ledgerwise.operators.subtotals import grouping_sets, rollup_sets
from ledgerwise.sources.tables import tables_of


def delivery_method_dense_rank(spark: SparkSession, source) -> DataFrame:
    """Purchase orders per delivery method (NULL is its own method), dense-ranked by count."""
    t = tables_of(spark, source)
    counts = t.purchase_orders.groupBy("delivery_method_id").agg(
        F.count(F.lit(1)).alias("count_of_purchase_orders"))
    # One row per delivery method: bounded by the methods on offer, not by orders.
    ranked = counts.withColumn("dense_rank_of_delivery_method", F.dense_rank().over(
        Window.orderBy(F.col("count_of_purchase_orders").desc())))
    return conform(ranked, "delivery_method_id int, count_of_purchase_orders bigint, "
                           "dense_rank_of_delivery_method bigint")


def supplier_running_average(spark: SparkSession, source) -> DataFrame:
    """Each supplier transaction with the mean amount of all transactions up to its id.

    The mean runs over the whole table, not per supplier; running sums and
    counts come from the distributed ordered scan.
    """
    t = tables_of(spark, source)
    tx = t.supplier_transactions.select("supplier_transaction_id", "amount_excluding_tax")
    scanned = ordered_scan(tx, [F.col("supplier_transaction_id")],
                           running_sums={"__s": F.col("amount_excluding_tax"),
                                         "__c": F.when(F.col("amount_excluding_tax").isNotNull(), F.lit(1))})
    out = scanned.withColumn("running_average", exact_mean(F.col("__s"), F.col("__c")))
    return conform(out, "supplier_transaction_id bigint, amount_excluding_tax decimal(18,2), "
                        "running_average double")


def supplier_date_rollup(spark: SparkSession, source) -> DataFrame:
    """Purchase order counts per (supplier, date), per supplier and overall.

    Sorted by supplier then date with NULLs first, so each subtotal precedes
    its details.
    """
    t = tables_of(spark, source)
    out = grouping_sets(t.purchase_orders, ["supplier_id", "order_date"], rollup_sets(["supplier_id", "order_date"]),
                        counts={"order_count": None})
    out = conform(out, "supplier_id bigint, order_date date, order_count bigint")
    return out.orderBy(F.col("supplier_id").asc_nulls_first(), F.col("order_date").asc_nulls_first())


def supplier_running_spend(spark: SparkSession, source) -> DataFrame:
    """Each supplier transaction with the supplier's cumulative amount by (date, id).

    A supplier with a large share of transactions is split over many tasks by
    the ordered scan.
    """
    t = tables_of(spark, source)
    tx = t.supplier_transactions.select("supplier_transaction_id", "supplier_id", "transaction_date",
                                        "amount_excluding_tax")
    scanned = ordered_scan(tx, [F.col("transaction_date"), F.col("supplier_transaction_id")], ["supplier_id"],
                           running_sums={"running_spend": F.col("amount_excluding_tax")})
    return conform(scanned, "supplier_transaction_id bigint, supplier_id bigint, transaction_date date, "
                            "amount_excluding_tax decimal(18,2), running_spend decimal(38,2)")



def supplier_spend_rollup(spark: SparkSession, source) -> DataFrame:
    """Supplier amounts excluding tax and transaction counts per (supplier, type, year),
    with subtotals per (supplier, type), per supplier and overall.
    """
    t = tables_of(spark, source)
    tx = t.supplier_transactions.select("supplier_id", "transaction_type",
                                        F.year("transaction_date").alias("transaction_year"), "amount_excluding_tax")
    dims = ["supplier_id", "transaction_type", "transaction_year"]
    out = grouping_sets(tx, dims, rollup_sets(dims), sums={"total_excluding_tax": F.col("amount_excluding_tax")},
                        counts={"transaction_count": None})
    return conform(out, "supplier_id bigint, transaction_type string, transaction_year int, "
                        "total_excluding_tax decimal(38,2), transaction_count bigint")

# DuckDB SQL stating each report's result; the tests compare the reports with it.
DELIVERY_METHOD_DENSE_RANK_SQL = """
SELECT delivery_method_id, CAST(count(*) AS BIGINT) AS count_of_purchase_orders,
       CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS BIGINT) AS dense_rank_of_delivery_method
FROM purchase_orders GROUP BY delivery_method_id"""

SUPPLIER_RUNNING_AVERAGE_SQL = """
SELECT supplier_transaction_id, amount_excluding_tax,
       CAST(sum(amount_excluding_tax) OVER w * 100 AS DOUBLE) / CAST(count(amount_excluding_tax) OVER w * 100 AS DOUBLE)
         AS running_average
FROM supplier_transactions
WINDOW w AS (ORDER BY supplier_transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SUPPLIER_DATE_ROLLUP_SQL = """
SELECT supplier_id, order_date, CAST(count(*) AS BIGINT) AS order_count
FROM purchase_orders GROUP BY ROLLUP (supplier_id, order_date)"""

SUPPLIER_RUNNING_SPEND_SQL = """
SELECT supplier_transaction_id, supplier_id, transaction_date, amount_excluding_tax,
       CAST(sum(amount_excluding_tax) OVER (PARTITION BY supplier_id ORDER BY transaction_date, supplier_transaction_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_spend
FROM supplier_transactions"""

SUPPLIER_SPEND_ROLLUP_SQL = """
SELECT supplier_id, transaction_type, CAST(year(transaction_date) AS INTEGER) AS transaction_year,
       CAST(sum(amount_excluding_tax) AS DECIMAL(38,2)) AS total_excluding_tax,
       CAST(count(*) AS BIGINT) AS transaction_count
FROM supplier_transactions GROUP BY ROLLUP (supplier_id, transaction_type, year(transaction_date))"""
