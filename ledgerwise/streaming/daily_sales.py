"""Daily running sales kept incrementally from streams of invoices and invoice lines.

Each micro-batch is applied as deltas, with Spark joins only:

1. The batch's latest line versions meet the stored versions of the same
   lines (the line log is filtered to the batch's keys before it is merged).
   Versions that win replace the stored ones: a retraction of the old
   (invoice, amount) and an addition of the new one.
2. Those changes and the batch's invoice rows, combined per invoice, meet the
   stored state of the same invoices (date, revenue, line count).  Each
   touched invoice yields its before and after.
3. The befores and afters, summed per day, are applied to the day table,
   which is bounded by the calendar, and the running total is recomputed
   over it.

The line and invoice states are keyed logs (``sources.keyed_log``): a batch
appends only its changed keys, and every ``compact_every`` batches the log is
folded into a base.  A batch therefore shuffles and writes in proportion to
its own rows; reading the stored versions of its keys is a filtered scan.
Amounts are kept in cents so that every sum is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions.schema import conform
from ledgerwise.session import new_run_id, work_dir
from ledgerwise.sources.keyed_log import append_batch, compact, read_current
from ledgerwise.sources.snapshots import list_snapshots, snapshot_path, write_snapshot
from ledgerwise.streaming.streams import batch_done, run_to_end, table_stream, write_batch_snapshot

LINE_STATE = "invoice_line_id bigint, invoice_id bigint, cents bigint, ts bigint"
INVOICE_STATE = "invoice_id bigint, day int, invoice_ts bigint, cents bigint, lines bigint"
DAY_STATE = "day int, cents bigint, lines bigint"
DAILY = "invoice_date date, day_sales decimal(38,2), running_total decimal(38,2)"


def _latest_line(df: DataFrame) -> DataFrame:
    latest = df.groupBy("invoice_line_id").agg(
        F.max_by("invoice_id", "ts").alias("invoice_id"), F.max_by("cents", "ts").alias("cents"),
        F.max("ts").alias("ts"))
    return conform(latest, LINE_STATE)


def _latest_invoice_state(df: DataFrame) -> DataFrame:
    """Merge of the invoice log: the row of the latest batch per invoice."""
    latest = df.groupBy("invoice_id").agg(*[F.max_by(c, "__batch").alias(c) for c in
                                            ("day", "invoice_ts", "cents", "lines")], F.max("__batch").alias("__batch"))
    return latest


def _stored(spark: SparkSession, table_dir: str, keys: DataFrame, key: str, merge, empty: DataFrame,
            before: int) -> DataFrame:
    """Rows of ``keys`` stored before a batch: the log is filtered before it is merged."""
    return read_current(spark, table_dir, lambda log: merge(log.join(keys, key, "left_semi")), empty, before)


def _day_state_before(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame:
    earlier = [v for v in list_snapshots(spark, table_dir) if int(v[:12]) < batch_id]
    if not earlier:
        return spark.createDataFrame([], DAY_STATE)
    return spark.read.parquet(snapshot_path(table_dir, earlier[-1]))


def stream_daily_running_sales(spark: SparkSession, source_dir: str, work: str | None = None,
                               max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Keep revenue per invoice day and its running total while invoices and lines stream in.

    A line may arrive before or long after its invoice, and a correction
    replaces its earlier version (even if it moves the line to another
    invoice).  No row is dropped for lateness.  Returns the day table after
    the available input is consumed; rerunning with the same ``work`` folder
    resumes from the checkpoint.
    """
    work = work or work_dir(spark, "stream_daily_running_sales")
    lines_dir, invoices_dir = f"{work}/lines", f"{work}/invoices"
    day_dir, output = f"{work}/days", f"{work}/output"
    no_lines = spark.createDataFrame([], LINE_STATE)
    no_invoices = spark.createDataFrame([], INVOICE_STATE + ", __batch bigint")

    lines = table_stream(spark, source_dir, "invoice_lines", max_files_per_trigger).select(
        F.lit("line").alias("kind"), "invoice_line_id", "invoice_id",
        (F.col("extended_price") * 100).cast("long").alias("cents"), F.lit(None).cast("int").alias("day"),
        F.unix_micros("last_edited_when").alias("ts"))
    invoices = table_stream(spark, source_dir, "invoices", max_files_per_trigger).select(
        F.lit("invoice").alias("kind"), F.lit(None).cast("bigint").alias("invoice_line_id"), "invoice_id",
        F.lit(None).cast("long").alias("cents"), F.unix_date("invoice_date").alias("day"),
        F.unix_micros("last_edited_when").alias("ts"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_done(spark, output, batch_id):
            return
        if not batch_done(spark, day_dir, batch_id):
            _apply_batch(spark, batch, batch_id)
        days = spark.read.parquet(snapshot_path(day_dir, [v for v in list_snapshots(spark, day_dir)
                                                         if int(v[:12]) == batch_id][-1]))
        # One row per day: bounded by the calendar.
        daily = days.where(F.col("lines") > 0).select(
            F.date_from_unix_date("day").alias("invoice_date"),
            (F.col("cents").cast("decimal(38,0)") / 100).cast("decimal(38,2)").alias("day_sales"))
        daily = daily.withColumn("running_total", F.sum("day_sales").over(
            Window.orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        write_batch_snapshot(spark, output, batch_id, conform(daily, DAILY))

    def _apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new_lines = _latest_line(batch.where(F.col("kind") == "line"))
            old_lines = _stored(spark, lines_dir, new_lines.select("invoice_line_id"), "invoice_line_id",
                                _latest_line, no_lines, batch_id)
            winners = (new_lines.alias("n").join(old_lines.alias("o"), "invoice_line_id", "left")
                       .where(F.col("o.ts").isNull() | (F.col("n.ts") > F.col("o.ts")))
                       .select("invoice_line_id", F.col("n.invoice_id").alias("invoice_id"),
                               F.col("n.cents").alias("cents"), F.col("n.ts").alias("ts"),
                               F.col("o.invoice_id").alias("old_invoice_id"), F.col("o.cents").alias("old_cents"),
                               F.col("o.ts").alias("old_ts"))
                       .persist())
            line_changes = winners.select("invoice_id", "cents", F.lit(1).cast("long").alias("lines")).unionByName(
                winners.where(F.col("old_ts").isNotNull()).select(
                    F.col("old_invoice_id").alias("invoice_id"), (-F.col("old_cents")).alias("cents"),
                    F.lit(-1).cast("long").alias("lines")))
            # Lines and invoices are summed up together, so that each is read and shuffled once.
            changes = line_changes.unionByName(
                batch.where(F.col("kind") == "invoice").select(
                    "invoice_id", F.col("day").alias("new_day"), F.col("ts").alias("new_ts")), allowMissingColumns=True)
            changes = changes.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
                F.sum("cents").alias("d_cents"), F.sum("lines").alias("d_lines"),
                F.max_by("new_day", "new_ts").alias("new_day"), F.max("new_ts").alias("new_ts"))
            old_inv = _stored(spark, invoices_dir, changes.select("invoice_id"), "invoice_id", _latest_invoice_state,
                              no_invoices, batch_id)
            merged = changes.join(old_inv, "invoice_id", "left")
            take_new = F.col("new_ts").isNotNull() & (
                F.col("invoice_ts").isNull() | (F.col("new_ts") > F.col("invoice_ts")))
            after = merged.select(
                "invoice_id",
                F.col("day").alias("old_day"), F.coalesce("cents", F.lit(0)).alias("old_cents"),
                F.coalesce("lines", F.lit(0)).alias("old_lines"),
                F.when(take_new, F.col("new_day")).otherwise(F.col("day")).alias("day"),
                F.when(take_new, F.col("new_ts")).otherwise(F.col("invoice_ts")).alias("invoice_ts"),
                (F.coalesce("cents", F.lit(0)) + F.coalesce("d_cents", F.lit(0))).alias("cents"),
                (F.coalesce("lines", F.lit(0)) + F.coalesce("d_lines", F.lit(0))).alias("lines")).persist()
            try:
                append_batch(spark, lines_dir, batch_id, conform(winners, LINE_STATE))
                append_batch(spark, invoices_dir, batch_id, conform(after, INVOICE_STATE).withColumn(
                    "__batch", F.lit(batch_id).cast("bigint")))
                day_changes = after.where(F.col("old_day").isNotNull()).select(
                    F.col("old_day").alias("day"), (-F.col("old_cents")).alias("cents"),
                    (-F.col("old_lines")).alias("lines")).unionByName(
                    after.where(F.col("day").isNotNull()).select("day", "cents", "lines"))
                days = _day_state_before(spark, day_dir, batch_id).unionByName(conform(day_changes, DAY_STATE))
                days = days.groupBy("day").agg(F.sum("cents").alias("cents"), F.sum("lines").alias("lines"))
                write_snapshot(days.where(F.col("lines") != 0), day_dir, f"{batch_id:012d}-{new_run_id()}")
            finally:
                after.unpersist()
                winners.unpersist()
            if (batch_id + 1) % compact_every == 0:
                compact(spark, lines_dir, batch_id, _latest_line, no_lines)
                compact(spark, invoices_dir, batch_id, _latest_invoice_state, no_invoices)
        finally:
            batch.unpersist()

    run_to_end(apply, lines.unionByName(invoices), f"{work}/checkpoint")
    versions = list_snapshots(spark, output)
    if not versions:
        return spark.createDataFrame([], DAILY)
    return conform(spark.read.parquet(snapshot_path(output, versions[-1])), DAILY)
