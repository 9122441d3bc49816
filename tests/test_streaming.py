"""Streaming jobs end equal to the batch answers, across restarts and arrival orders."""

import inspect
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerwise.plans import customers, datajobs, periods
from ledgerwise.sources.snapshots import list_snapshots, read_table_snapshot
from ledgerwise.streaming import daily_sales, jobs, sessions
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_connection

CASES = [
    ("stream_invoice_line_upserts", jobs.stream_invoice_line_upserts, datajobs.CURRENT_INVOICE_LINES_SQL,
     ["invoice_lines"]),
    ("stream_daily_running_sales", jobs.stream_daily_running_sales, periods.DAILY_RUNNING_SALES_SQL,
     ["invoice_lines", "invoices"]),
    ("stream_latest_invoice_per_customer", jobs.stream_latest_invoice_per_customer,
     customers.LATEST_INVOICE_PER_CUSTOMER_SQL, ["invoices"]),
    ("stream_weekly_dry_items", jobs.stream_weekly_dry_items, periods.WEEKLY_DRY_ITEMS_SQL, ["invoices"]),
    ("stream_customer_running_transactions", jobs.stream_customer_running_transactions,
     customers.CUSTOMER_RUNNING_TRANSACTIONS_SQL, ["customer_transactions"]),
    ("stream_user_sessions", sessions.stream_user_sessions, sessions.STREAM_USER_SESSIONS_SQL, ["events"]),
]


@pytest.mark.parametrize("name,fn,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_batch(spark, name, fn, sql, tables):
    base = data_dir("odd")
    result = duck_connection(base).execute(sql)
    actual = fn(spark, base, work=tempfile.mkdtemp(prefix="lw-stream-"))
    assert actual.columns == [d[0] for d in result.description]
    assert_same_rows(actual.collect(), result.fetchall())


def _staged_parts(spark, tables, parts):
    """Write each table as ``parts`` files in a hashed row order, outside the streamed folders."""
    src = tempfile.mkdtemp(prefix="lw-src-")
    for name in tables:
        df = spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")
        bucket = (F.abs(F.xxhash64(*df.columns)) % parts).cast("int")
        for i in range(parts):
            df.where(bucket == i).coalesce(1).write.parquet(f"{src}/_staging/{name}/part{i}")
        os.makedirs(f"{src}/{name}.parquet")
    return src


@pytest.mark.parametrize("name,fn,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_stream_resumes_after_stop(spark, name, fn, sql, tables):
    parts = 3
    src = _staged_parts(spark, tables, parts)
    work = tempfile.mkdtemp(prefix="lw-stream-")
    for i in range(parts):
        # New files arrive while the job is stopped; each run resumes from its checkpoint.
        for tname in tables:
            staging = f"{src}/_staging/{tname}/part{i}"
            for f in os.listdir(staging):
                if f.endswith(".parquet"):
                    os.link(f"{staging}/{f}", f"{src}/{tname}.parquet/p{i}-{f}")
        extra = {"compact_every": 2} if "compact_every" in inspect.signature(fn).parameters else {}
        out = fn(spark, src, work=work, max_files_per_trigger=1, **extra)
    result = duck_connection(data_dir("odd")).execute(sql)
    assert_same_rows(out.collect(), result.fetchall())


def test_sessions_close_and_still_take_late_events(spark):
    """Events made up for the test: (event_id, user_id, minutes after midnight), one list per arriving file."""
    arriving = [
        [(1, 1, 0), (2, 1, 30), (3, 2, 10)],
        [(4, 1, 90), (4, 1, 90), (5, 3, 600)],
        [(6, 1, 60), (2, 1, 30), (7, 2, 0)],  # long after its session closed, 6 joins two; 2 is sent again
    ]
    src, work = (tempfile.mkdtemp(prefix="lw-sessions-") for _ in range(2))
    open_events = []
    for i, events in enumerate(arriving):
        rows = spark.createDataFrame(events, "event_id long, user_id long, minute int").selectExpr(
            "event_id", "timestamp_ntz'2024-05-01' + make_dt_interval(0, 0, minute) AS ts", "user_id")
        rows.coalesce(1).write.mode("append").parquet(f"{src}/events.parquet")
        found = sessions.stream_user_sessions(spark, src, work=work)
        open_events.append(sorted(r.event_id for r in read_table_snapshot(spark, f"{work}/open").collect()))
        if i == 1:
            assert found.where("user_id = 1").count() == 2
    assert open_events == [[1, 2, 3], [5], [5]]
    minutes = {(r.user_id, r.session_start.hour * 60 + r.session_start.minute,
                r.session_end.hour * 60 + r.session_end.minute, r.event_count) for r in found.collect()}
    assert minutes == {(1, 0, 90, 4), (2, 0, 10, 2), (3, 600, 600, 1)}
    assert len(list_snapshots(spark, f"{work}/open")) == 3  # one per run; a run removes those it replaced


def test_open_sessions_are_kept_by_a_filter_and_hold_each_event_once(spark, monkeypatch):
    """Events made up for the test; 1 and 2 are sent again while their session is open."""
    plans = []

    def noted(df, *where, write=sessions.write_snapshot):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, *where)

    monkeypatch.setattr(sessions, "write_snapshot", noted)
    src, work = (tempfile.mkdtemp(prefix="lw-sessions-") for _ in range(2))
    for events in ([(1, 1, 0), (2, 1, 10), (3, None, 5)], [(1, 1, 0), (2, 1, 12), (2, 1, 10), (4, 1, 20), (5, 1, None)]):
        spark.createDataFrame(events, "event_id long, user_id long, minute int").selectExpr(
            "event_id", "timestamp_ntz'2024-05-01' + make_dt_interval(0, 0, minute) AS ts", "user_id").coalesce(
            1).write.mode("append").parquet(f"{src}/events.parquet")
        found = sessions.stream_user_sessions(spark, src, work=work).collect()
    assert [(r.user_id, r.session_start.minute, r.session_end.minute, r.event_count) for r in found] == [(1, 0, 20, 3)]
    kept = read_table_snapshot(spark, f"{work}/open").collect()
    assert sorted((r.event_id, r.ts.minute) for r in kept) == [(1, 0), (2, 10), (2, 12), (4, 20)]
    assert len(plans) == 2 and not any("Join" in p for p in plans)


def test_daily_sales_combine_changes_of_an_invoice_once(spark, monkeypatch):
    """Rows made up for the test; lines without an invoice, re-sent rows and lines that move arrive in two parts."""
    plans = []

    def noted(session, table_dir, batch_id, rows, append=daily_sales.append_batch):
        if table_dir.endswith("/invoices"):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        append(session, table_dir, batch_id, rows)

    monkeypatch.setattr(daily_sales, "append_batch", noted)
    src, work = (tempfile.mkdtemp(prefix="lw-daily-") for _ in range(2))
    parts = [
        ([(1, 10, 5, 1), (2, None, 7, 1), (3, 11, 1, 1), (3, 11, 1, 1)], [(10, 1, 1), (12, 2, 1), (13, None, 1)]),
        ([(1, 11, 5, 2), (2, 10, 7, 2), (3, 11, 1, 1), (4, None, 9, 1)], [(10, 4, 2), (11, 3, 1), (12, 2, 1)]),
    ]
    for lines, invoices in parts:
        spark.createDataFrame(lines, "invoice_line_id long, invoice_id long, price int, at int").selectExpr(
            "invoice_line_id", "invoice_id", "cast(price AS decimal(18,2)) AS extended_price",
            "timestamp_seconds(at) AS last_edited_when").coalesce(1).write.mode("append").parquet(f"{src}/invoice_lines.parquet")
        spark.createDataFrame(invoices, "invoice_id long, day int, at int").selectExpr(
            "invoice_id", "date_from_unix_date(day) AS invoice_date",
            "timestamp_seconds(at) AS last_edited_when").coalesce(1).write.mode("append").parquet(f"{src}/invoices.parquet")
        found = jobs.stream_daily_running_sales(spark, src, work=work).orderBy("invoice_date").collect()
    assert [(r.invoice_date.day, r.day_sales, r.running_total) for r in found] == [(4, 6, 6), (5, 7, 13)]
    assert plans[0].count("Join [invoice_id#") == 1  # only with the stored state of the same invoices
