"""Streaming jobs over the sales tables (daily running sales live in ``daily_sales``).

Each job takes ``(spark, source_dir)``; ``work`` is a folder holding its
checkpoint and output table (a fresh folder of the session's work root by
default; pass the same folder again to resume).  The job runs until the
available input is consumed and returns the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.calendar import week_start
from ledgerwise.functions.schema import conform
from ledgerwise.operators.scan import ordered_scan
from ledgerwise.operators.topk import latest_per_group
from ledgerwise.plans.customers import CUSTOMER_RUNNING_TRANSACTIONS_SQL, LATEST_INVOICE_PER_CUSTOMER_SQL
from ledgerwise.plans.datajobs import CURRENT_INVOICE_LINES_SQL, INVOICE_LINE_COLUMNS
from ledgerwise.plans.periods import DAILY_RUNNING_SALES_SQL, WEEKLY_DRY_ITEMS_SQL
from ledgerwise.plans.measures import current_lines
from ledgerwise.session import work_dir
from ledgerwise.sources.keyed_log import append_batch, compact, has_batch, read_current
from ledgerwise.streaming.daily_sales import stream_daily_running_sales
from ledgerwise.streaming.streams import (
    batch_done,
    commit_state,
    current_or_empty,
    run_to_end,
    table_stream,
    upsert_by_key,
    write_batch_snapshot,
)


__all__ = [
    "stream_invoice_line_upserts",
    "stream_daily_running_sales",
    "stream_latest_invoice_per_customer",
    "stream_weekly_dry_items",
    "stream_customer_running_transactions",
]


def _folders(spark: SparkSession, name: str, work: str | None) -> tuple[str, str]:
    work = work or work_dir(spark, name)
    return f"{work}/checkpoint", f"{work}/output"


def _schema(spec: str) -> T.StructType:
    return T.StructType.fromDDL(spec)


def _latest_lines(df: DataFrame) -> DataFrame:
    return conform(current_lines(df), INVOICE_LINE_COLUMNS)


def stream_invoice_line_upserts(spark: SparkSession, source_dir: str, work: str | None = None,
                                max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Keep a table of current invoice lines while lines and corrections stream in.

    Each micro-batch appends its own latest versions to a keyed log (work in
    proportion to the batch, not the table), and every ``compact_every``
    batches the log is folded into a new base holding one row per line.  A
    stored line is replaced only by a later ``last_edited_when``; arrival
    order and batch boundaries do not change the result.
    """
    checkpoint, output = _folders(spark, "stream_invoice_line_upserts", work)
    empty = spark.createDataFrame([], _schema(INVOICE_LINE_COLUMNS))

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_batch(spark, output, batch_id, _latest_lines(batch))
        if (batch_id + 1) % compact_every == 0:
            compact(spark, output, batch_id, _latest_lines, empty)

    run_to_end(merge, table_stream(spark, source_dir, "invoice_lines", max_files_per_trigger), checkpoint)
    return read_current(spark, output, _latest_lines, empty)


_LATEST = "customer_id bigint, invoice_id bigint, invoice_date date"


def _latest_invoices(df: DataFrame) -> DataFrame:
    return conform(latest_per_group(df, ["customer_id"], ["invoice_date", "invoice_id"]), _LATEST)


def stream_latest_invoice_per_customer(spark: SparkSession, source_dir: str, work: str | None = None,
                                       max_files_per_trigger: int | None = None,
                                       compact_every: int = 20) -> DataFrame:
    """Keep each customer's newest invoice (latest date, then larger id) as invoices stream in.

    A stateful streaming aggregation keeps one row per customer in the state
    store and emits the customers each batch changed; those rows are
    appended to a keyed log whose merge keeps the newest invoice per customer,
    so arrival order does not matter.
    """
    checkpoint, output = _folders(spark, "stream_latest_invoice_per_customer", work)
    empty = spark.createDataFrame([], _schema(_LATEST))
    latest = table_stream(spark, source_dir, "invoices", max_files_per_trigger).groupBy("customer_id").agg(
        F.max(F.struct("invoice_date", "invoice_id")).alias("best")).select(
        "customer_id", "best.invoice_id", "best.invoice_date")

    def update(changed: DataFrame, batch_id: int) -> None:
        if has_batch(spark, output, batch_id):
            commit_state(changed)
        append_batch(spark, output, batch_id, conform(changed, _LATEST))
        if (batch_id + 1) % compact_every == 0:
            compact(spark, output, batch_id, _latest_invoices, empty)

    run_to_end(update, latest, checkpoint, output_mode="update")
    return read_current(spark, output, _latest_invoices, empty)


_WEEKLY = "week_start date, total_qty bigint"


def stream_weekly_dry_items(spark: SparkSession, source_dir: str, work: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep dry items per Monday-based week as invoices stream in; late rows still count.

    No watermark is set, so a week's total stays open for rows edited months
    later; the state holds one row per week, bounded by the calendar.
    """
    checkpoint, output = _folders(spark, "stream_weekly_dry_items", work)
    weekly = table_stream(spark, source_dir, "invoices", max_files_per_trigger).groupBy(
        week_start("invoice_date").alias("week_start")).agg(F.sum("total_dry_items").alias("total_qty"))

    def update(changed: DataFrame, batch_id: int) -> None:
        if batch_done(spark, output, batch_id):
            commit_state(changed)
            return
        old = current_or_empty(spark, output, _schema(_WEEKLY))
        write_batch_snapshot(spark, output, batch_id, upsert_by_key(old, conform(changed, _WEEKLY), ["week_start"]))

    run_to_end(update, weekly, checkpoint, output_mode="update")
    return conform(current_or_empty(spark, output, _schema(_WEEKLY)), _WEEKLY)


_TX = "customer_transaction_id bigint, customer_id bigint, transaction_date date, transaction_amount decimal(18,2)"
_RUNNING_TX = _TX + ", total_spent decimal(38,2)"


def _latest_output(df: DataFrame) -> DataFrame:
    fields = [f for f in df.columns if f != "customer_transaction_id"]
    latest = df.groupBy("customer_transaction_id").agg(F.max_by(F.struct(*fields), "__batch").alias("r"))
    return latest.select("customer_transaction_id", "r.*")


def _latest_transactions(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["customer_transaction_id"])


def stream_customer_running_transactions(spark: SparkSession, source_dir: str, work: str | None = None,
                                         max_files_per_trigger: int | None = None,
                                         compact_every: int = 20) -> DataFrame:
    """Keep each transaction's cumulative customer amount as transactions stream in.

    A late transaction changes the totals after it, so each batch recomputes,
    per customer it touches, only the transactions from its earliest new
    one onwards.  The ordered scan runs over that suffix and adds the sum of
    the earlier transactions; the rows are appended to the output log, which
    keeps per transaction the row of the latest batch.  When new
    transactions arrive in date order the suffix is just the batch.
    """
    checkpoint, output = _folders(spark, "stream_customer_running_transactions", work)
    tx_dir = output + "_transactions"
    no_tx = spark.createDataFrame([], _schema(_TX))
    no_output = spark.createDataFrame([], _schema(_RUNNING_TX + ", __batch bigint"))
    position = F.struct("transaction_date", "customer_transaction_id")

    def update(batch: DataFrame, batch_id: int) -> None:
        new = _latest_transactions(conform(batch, _TX))
        append_batch(spark, tx_dir, batch_id, new)
        earliest = new.groupBy("customer_id").agg(F.min(position).alias("__from"))
        stored = read_current(spark, tx_dir, lambda log: _latest_transactions(
            log.join(earliest.select("customer_id"), "customer_id", "left_semi")), no_tx).join(earliest, "customer_id")
        offsets = stored.where(position < F.col("__from")).groupBy("customer_id").agg(
            F.sum("transaction_amount").alias("__before"))
        suffix = stored.where(position >= F.col("__from")).drop("__from")
        recomputed = ordered_scan(suffix, [F.col("transaction_date"), F.col("customer_transaction_id")],
                                  ["customer_id"], running_sums={"__since": F.col("transaction_amount")})
        recomputed = recomputed.join(offsets, "customer_id", "left").withColumn(
            "total_spent", F.col("__since") + F.coalesce(F.col("__before"), F.lit(0)))
        append_batch(spark, output, batch_id,
                     conform(recomputed, _RUNNING_TX).withColumn("__batch", F.lit(batch_id).cast("bigint")))
        if (batch_id + 1) % compact_every == 0:
            compact(spark, tx_dir, batch_id, _latest_transactions, no_tx)
            compact(spark, output, batch_id, _latest_output, no_output)

    run_to_end(update, table_stream(spark, source_dir, "customer_transactions", max_files_per_trigger), checkpoint)
    return conform(read_current(spark, output, _latest_output, no_output), _RUNNING_TX)


# DuckDB SQL stating each job's final output: the batch answer over the same tables.
STREAM_INVOICE_LINE_UPSERTS_SQL = CURRENT_INVOICE_LINES_SQL
STREAM_DAILY_RUNNING_SALES_SQL = DAILY_RUNNING_SALES_SQL
STREAM_LATEST_INVOICE_PER_CUSTOMER_SQL = LATEST_INVOICE_PER_CUSTOMER_SQL
STREAM_WEEKLY_DRY_ITEMS_SQL = WEEKLY_DRY_ITEMS_SQL
STREAM_CUSTOMER_RUNNING_TRANSACTIONS_SQL = CUSTOMER_RUNNING_TRANSACTIONS_SQL
