"""Approximate reports for sizes where an exact global sort or distinct count is too costly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.schema import conform
from ledgerwise.operators.approx import approx_ntile, approx_percent_rank, distinct_count_sketch
from ledgerwise.plans.customers import ledger_totals
from ledgerwise.plans.measures import VERSION, current_lines, orders_with_value
from ledgerwise.sources.tables import tables_of


def approx_item_units_percent_rank(spark: SparkSession, source) -> DataFrame:
    """Units per sold item (exact) with an approximate units percent rank times 100."""
    t = tables_of(spark, source)
    units = current_lines(t.invoice_lines, ["stock_item_id", "quantity", VERSION]).groupBy("stock_item_id").agg(
        F.sum("quantity").cast("bigint").alias("total_units"))
    ranked = approx_percent_rank(units, "total_units", "percentile_rank")
    return conform(ranked, "stock_item_id bigint, total_units bigint, percentile_rank double")


def approx_customer_spend_quartiles(spark: SparkSession, source) -> DataFrame:
    """Customers in four tiers by ledger total, tier 1 the highest, placed without a global sort."""
    t = tables_of(spark, source)
    tiers = approx_ntile(ledger_totals(t), 4, "total_spent", "customer_id", "tier")
    return conform(tiers, "customer_id bigint, customer_name string, total_spent decimal(38,2), tier int")


def approx_monthly_active_customers(spark: SparkSession, source, lg_k: int = 16) -> DataFrame:
    """Approximate distinct invoiced customers per calendar month (HLL sketch per month)."""
    t = tables_of(spark, source)
    out = t.invoices.groupBy(F.year("invoice_date").alias("sales_year"),
                             F.month("invoice_date").alias("sales_month")).agg(
        distinct_count_sketch("customer_id", lg_k).alias("active_customers"))
    return conform(out, "sales_year int, sales_month int, active_customers bigint")


def approx_order_value_quantiles(spark: SparkSession, source, accuracy: int = 10_000) -> DataFrame:
    """Per order month: order count and approximate median and 90th percentile of order value.

    The quantiles are order values present in the month, within ``1/accuracy``
    of the requested rank.
    """
    t = tables_of(spark, source)
    orders = orders_with_value(t, ["order_date"]).where(F.col("order_value").isNotNull())
    out = orders.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.percentile_approx("order_value", [0.5, 0.9], accuracy).alias("q"))
    out = out.withColumn("median_value", F.col("q")[0]).withColumn("p90_value", F.col("q")[1])
    return conform(out, "order_year int, order_month int, order_count bigint, median_value decimal(38,2), "
                        "p90_value decimal(38,2)")
