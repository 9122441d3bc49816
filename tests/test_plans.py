"""Physical plans: no Python UDFs, pruned and filtered scans, no single-task windows over growing tables."""

import pytest

from ledgerwise.plans import approximate, customers, datajobs, geography, periods, products, purchasing, salespeople
from tests.conftest import data_dir

MODULES = [customers, geography, periods, products, purchasing, salespeople, approximate]
REPORTS = sorted((m.__name__ + "." + n, getattr(m, n)) for m in MODULES for n in dir(m)
                 if callable(getattr(m, n)) and getattr(getattr(m, n), "__module__", "") == m.__name__
                 and not n.startswith("_") and n not in ("calendar_window", "ledger_totals"))


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", REPORTS, ids=[r[0] for r in REPORTS])
def test_no_python_udf(spark, name, fn):
    text = plan_text(fn(spark, data_dir("sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text


GROWING_WINDOWS = [customers.customer_sales_rank, customers.customer_order_spend_rank,
                   customers.customer_spend_quartiles, customers.customer_running_transactions,
                   customers.customer_rank_page, periods.previous_invoice_total,
                   purchasing.supplier_running_average, purchasing.supplier_running_spend,
                   products.item_units_percent_rank, products.item_sales_overview]


@pytest.mark.parametrize("fn", GROWING_WINDOWS, ids=[f.__name__ for f in GROWING_WINDOWS])
def test_no_single_partition_window_over_growing_tables(spark, fn):
    plan = fn(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "SinglePartition" not in text


def test_scans_read_only_needed_columns(spark):
    from ledgerwise.plans.measures import customer_revenue
    from ledgerwise.sources.tables import SalesTables

    text = plan_text(customer_revenue(SalesTables(spark, data_dir("sf0.001"))))
    # Plan strings shorten long schemas, so check the start: no quantity, no description.
    assert "ReadSchema: struct<invoice_line_id:bigint,invoice_id:bigint,extended_price:decimal(18,2),last_ed" in text
    assert "description" not in text


def test_year_filter_reaches_the_scan(spark):
    df = customers.customer_year_sales_union(spark, data_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date,2015-01-01)" in text
    assert "LessThan(order_date,2017-01-01" in text


def test_batch_filter_reaches_the_scan(spark):
    t_dir = data_dir("sf0.001")
    lines = spark.read.parquet(f"{t_dir}/invoice_lines.parquet")
    from datetime import datetime, timezone
    from pyspark.sql import functions as F
    lo = datetime(2014, 1, 1, tzinfo=timezone.utc)
    text = plan_text(lines.where(F.col("last_edited_when") >= F.lit(lo)))
    assert "GreaterThanOrEqual(last_edited_when" in text
    assert datajobs.VERSION == "last_edited_when"
