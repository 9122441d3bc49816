"""Jobs that keep tables: a stop before or after any write must not change the end result."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerwise.plans import datajobs
from ledgerwise.sources import keyed_log
from ledgerwise.sources.tables import SalesTables
from ledgerwise.streaming import daily_sales, jobs, streams
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_connection

CASES = [(job, sql, stop) for job, sql, writes in (
    (daily_sales.stream_daily_running_sales, jobs.STREAM_DAILY_RUNNING_SALES_SQL, 4),
    (jobs.stream_invoice_line_upserts, jobs.STREAM_INVOICE_LINE_UPSERTS_SQL, 1),
    (jobs.stream_latest_invoice_per_customer, jobs.STREAM_LATEST_INVOICE_PER_CUSTOMER_SQL, 1),
    (jobs.stream_weekly_dry_items, jobs.STREAM_WEEKLY_DRY_ITEMS_SQL, 1),
    (jobs.stream_customer_running_transactions, jobs.STREAM_CUSTOMER_RUNNING_TRANSACTIONS_SQL, 2),
) for stop in range(2 * writes)]


@pytest.mark.parametrize("job,sql,stop", CASES, ids=[f"{j.__name__}-{s}" for j, _, s in CASES])
def test_stream_survives_a_stop_around_every_write(spark, monkeypatch, job, sql, stop):
    base, work, done = data_dir("sf0.001"), tempfile.mkdtemp(prefix="lw-stop-"), []

    def stopping(write):
        def run(df, table_dir, version=None):
            done.append(table_dir)
            if len(done) == stop // 2 + 1 and stop % 2 == 0:
                write(df, table_dir, version)  # leave an unfinished folder behind
                path = keyed_log.snapshot_path(table_dir, version)
                jvm = spark.sparkContext._jvm
                marker = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
                marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(marker, False)
                raise RuntimeError("stopped while writing")
            path = write(df, table_dir, version)
            if len(done) == stop // 2 + 1:
                raise RuntimeError("stopped after writing")
            return path
        return run

    with monkeypatch.context() as patch:
        for module in (keyed_log, daily_sales, streams):
            patch.setattr(module, "write_snapshot", stopping(module.write_snapshot))
        with pytest.raises(Exception, match="stopped"):
            job(spark, base, work)
    assert_same_rows(job(spark, base, work).collect(), duck_connection(base).execute(sql).fetchall())


def test_late_rows_of_merged_days_reach_the_target(spark):
    base, target = data_dir("sf0.001"), tempfile.mkdtemp(prefix="lw-late-") + "/lines"
    lines = spark.read.parquet(f"{base}/invoice_lines.parquet")
    early = SalesTables(spark, frames={"invoice_lines": lines.where(F.col("invoice_line_id") % 2 == 0)})
    datajobs.upsert_invoice_lines_incremental(spark, early, target)
    final = datajobs.upsert_invoice_lines_incremental(spark, base, target)
    assert_same_rows(final.collect(), duck_connection(base).execute(datajobs.CURRENT_INVOICE_LINES_SQL).fetchall())
