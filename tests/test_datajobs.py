"""Data jobs: results against DuckDB, schema checks, snapshots and restartable merges."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerwise.plans import datajobs
from ledgerwise.sources.snapshots import list_snapshots
from ledgerwise.sources.tables import SalesTables
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_connection

JOBS = [
    ("current_invoice_lines", datajobs.current_invoice_lines, datajobs.CURRENT_INVOICE_LINES_SQL),
    ("invoice_line_history", datajobs.invoice_line_history, datajobs.INVOICE_LINE_HISTORY_SQL),
    ("quarantine_invoice_lines", datajobs.quarantine_invoice_lines, datajobs.QUARANTINE_INVOICE_LINES_SQL),
    ("validate_reference_keys", datajobs.validate_reference_keys, datajobs.VALIDATE_REFERENCE_KEYS_SQL),
    ("build_invoice_sales_facts", datajobs.build_invoice_sales_facts, datajobs.BUILD_INVOICE_SALES_FACTS_SQL),
    ("load_sales_tables", datajobs.load_sales_tables, datajobs.LOAD_SALES_TABLES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, dataset, name, fn, sql):
    base = data_dir(dataset)
    actual = fn(spark, base)
    result = duck_connection(base).execute(sql)
    assert actual.columns == [d[0] for d in result.description]
    assert_same_rows(actual.collect(), result.fetchall())


def test_load_rejects_a_changed_schema_before_writing(spark):
    src = tempfile.mkdtemp(prefix="lw-src-")
    base = data_dir("sf0.001")
    for name in ("invoice_lines", "order_lines", "customer_orders", "invoices", "customer_transactions",
                 "customer_accounts", "stock_items", "people", "cities", "countries", "purchase_orders",
                 "supplier_transactions"):
        df = spark.read.parquet(f"{base}/{name}.parquet")
        if name == "people":
            df = df.withColumn("person_id", F.col("person_id").cast("string"))
        df.write.parquet(f"{src}/{name}.parquet")
    target = os.path.join(tempfile.mkdtemp(prefix="lw-out-"), "clean")
    with pytest.raises(ValueError, match="people: column person_id"):
        datajobs.load_sales_tables(spark, src, target)
    assert not os.path.exists(target)


def test_load_rerun_replaces(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="lw-out-"), "clean")
    first = sorted(datajobs.load_sales_tables(spark, data_dir("sf0.001"), target).collect())
    second = sorted(datajobs.load_sales_tables(spark, data_dir("sf0.001"), target).collect())
    assert first == second
    latest = spark.read.parquet(f"{target}/people/snapshot-{list_snapshots(spark, f'{target}/people')[-1]}")
    assert latest.count() == [r.rows_written for r in second if r.table_name == "people"][0]


def test_upsert_restarts_without_loss_or_doubles(spark):
    base = data_dir("odd")
    target = os.path.join(tempfile.mkdtemp(prefix="lw-up-"), "lines")
    expected = duck_connection(base).execute(datajobs.CURRENT_INVOICE_LINES_SQL).fetchall()
    partial = datajobs.upsert_invoice_lines_incremental(spark, base, target, batches_per_commit=200, max_commits=2,
                                                         compact_every=2)
    assert partial.count() < len(expected)
    assert len(list_snapshots(spark, target)) == 3
    final = datajobs.upsert_invoice_lines_incremental(spark, base, target, batches_per_commit=200,
                                                       compact_every=3)
    assert_same_rows(final.collect(), expected)
    again = datajobs.upsert_invoice_lines_incremental(spark, base, target, batches_per_commit=200)
    assert_same_rows(again.collect(), expected)


def test_merge_keeps_later_versions_only(spark):
    t = SalesTables(spark, data_dir("sf0.001"))
    lines = t.invoice_lines
    newest = datajobs.merge_latest(lines, lines)
    assert newest.count() == lines.select("invoice_line_id").distinct().count()
    oldest_first = lines.orderBy("last_edited_when")
    assert_same_rows(datajobs.merge_latest(oldest_first.limit(0), oldest_first).collect(), newest.collect())
