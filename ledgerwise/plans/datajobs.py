"""Data jobs: load and check the raw tables, clean invoice lines, validate keys,
build the shared fact table and merge invoice line changes incrementally.

Jobs that write tables take a ``target_dir``; without one they write under a
fresh folder of the session's shared work root (see ``session.work_dir``).
Tables are written as snapshots (``sources.snapshots``), so a rerun replaces
a table's contents atomically.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, time, timedelta, timezone
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.schema import conform
from ledgerwise.plans.measures import CURRENT_LINES_SQL, LINE_KEY, VERSION, current_lines
from ledgerwise.session import new_run_id, work_dir
from ledgerwise.sources.keyed_log import append_batch, compact, read_current, recorded_batches
from ledgerwise.sources.snapshots import write_snapshot
from ledgerwise.sources.tables import SCHEMAS, TABLE_NAMES, schema_problems, table_path, tables_of

INVOICE_LINE_COLUMNS = ("invoice_line_id bigint, invoice_id bigint, stock_item_id bigint, description string, "
                        "quantity int, unit_price decimal(18,2), extended_price decimal(18,2), "
                        "line_profit decimal(18,2), last_edited_when timestamp")


def load_sales_tables(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                      parallel_tables: int = 4) -> DataFrame:
    """Read the twelve raw tables, check their schemas, write clean tables and summarise.

    Every schema is checked before anything is written; a missing, extra or
    retyped column fails the job.  Clean tables: invoice lines become their
    current lines, every other table keeps each distinct row once.  Values
    are never altered.  Returns ``table_name, rows_read, rows_written``.
    """
    target_dir = target_dir or work_dir(spark, "clean")
    raw = {}
    problems = []
    for name in TABLE_NAMES:
        df = spark.read.parquet(table_path(source_dir, name))
        problems += [f"{name}: {p}" for p in schema_problems(df.schema, SCHEMAS[name])]
        raw[name] = df.select(*SCHEMAS[name].fieldNames())
    if problems:
        raise ValueError("schema check failed: " + "; ".join(problems))

    version = new_run_id()

    def load(name: str) -> tuple[str, int, int]:
        df = raw[name]
        clean = current_lines(df) if name == "invoice_lines" else df.distinct()
        written = write_snapshot(clean, f"{target_dir}/{name}", version)
        return name, df.count(), spark.read.parquet(written).count()

    # The tables are independent; submitting their jobs together keeps the
    # cluster busy while small dimension tables are written.
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        summary = list(pool.map(load, raw))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("rows_read", T.LongType()),
                           T.StructField("rows_written", T.LongType())])
    return spark.createDataFrame(summary, schema)


def current_invoice_lines(spark: SparkSession, source, target_dir: str | None = None) -> DataFrame:
    """Write one current row per invoice line (the latest ``last_edited_when``) and return it.

    Orphan invoices, negative quantities and NULL prices are kept unchanged.
    """
    t = tables_of(spark, source)
    target_dir = target_dir or work_dir(spark, "current_invoice_lines")
    path = write_snapshot(conform(current_lines(t.invoice_lines), INVOICE_LINE_COLUMNS), target_dir)
    return conform(spark.read.parquet(path), INVOICE_LINE_COLUMNS)


LINE_HISTORY = ("invoice_line_id bigint, version bigint, invoice_id bigint, stock_item_id bigint, description string, quantity int, "
                "unit_price decimal(18,2), extended_price decimal(18,2), line_profit decimal(18,2), valid_from timestamp, "
                "valid_to timestamp, is_current boolean")


def invoice_line_history(spark: SparkSession, source, target_dir: str | None = None) -> DataFrame:
    """Write every version of every invoice line with the time it was valid, and return the table.

    Re-sent copies collapse before the shuffle, so a window only holds the real
    versions of one line.  A rerun writes a new snapshot, which replaces the
    history for readers.
    """
    versions = tables_of(spark, source).invoice_lines.dropDuplicates([LINE_KEY, VERSION])
    by_time = Window.partitionBy(LINE_KEY).orderBy(VERSION)
    dated = versions.withColumns({"version": F.row_number().over(by_time), "valid_from": F.col(VERSION),
                                  "valid_to": F.lead(VERSION).over(by_time)}).withColumn("is_current", F.col("valid_to").isNull())
    path = write_snapshot(conform(dated, LINE_HISTORY), target_dir or work_dir(spark, "invoice_line_history"))
    return conform(spark.read.parquet(path), LINE_HISTORY)


def lines_known_at(history: DataFrame, moment: datetime) -> DataFrame:
    """The invoice lines as they were known at a moment."""
    return history.where((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))


def quarantine_invoice_lines(spark: SparkSession, source, target_dir: str | None = None) -> DataFrame:
    """Split current lines into a clean table and a quarantine of lines with a missing invoice or item.

    A line failing both checks gets two quarantine rows (``no_invoice`` and
    ``no_item``).  Both tables are written under ``target_dir``; the
    quarantine rows are returned.
    """
    t = tables_of(spark, source)
    target_dir = target_dir or work_dir(spark, "invoice_line_checks")
    cur = current_lines(t.invoice_lines)
    invoices = t.invoices.select("invoice_id").distinct().withColumn("__has_invoice", F.lit(True))
    items = t.stock_items.select("stock_item_id").distinct().withColumn("__has_item", F.lit(True))
    flagged = (cur.join(invoices, "invoice_id", "left").join(items, "stock_item_id", "left")
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        ok_invoice = F.col("__has_invoice").isNotNull()
        ok_item = F.col("__has_item").isNotNull()
        write_snapshot(conform(flagged.where(ok_invoice & ok_item), INVOICE_LINE_COLUMNS), f"{target_dir}/clean")
        reasons = F.array_compact(F.array(F.when(~ok_invoice, F.lit("no_invoice")),
                                          F.when(~ok_item, F.lit("no_item"))))
        quarantine = flagged.where(~(ok_invoice & ok_item)).select(
            LINE_KEY, "invoice_id", F.explode(reasons).alias("reason"))
        path = write_snapshot(quarantine, f"{target_dir}/quarantine")
    finally:
        flagged.unpersist()
    return conform(spark.read.parquet(path), "invoice_line_id bigint, invoice_id bigint, reason string")


# Foreign keys checked by ``validate_reference_keys``: child table, child column,
# parent table, parent key column.
REFERENCE_KEYS = (
    ("invoice_lines", "invoice_id", "invoices", "invoice_id"),
    ("invoice_lines", "stock_item_id", "stock_items", "stock_item_id"),
    ("order_lines", "order_id", "customer_orders", "order_id"),
    ("order_lines", "stock_item_id", "stock_items", "stock_item_id"),
    ("invoices", "order_id", "customer_orders", "order_id"),
    ("invoices", "customer_id", "customer_accounts", "customer_id"),
    ("customer_orders", "customer_id", "customer_accounts", "customer_id"),
    ("customer_orders", "salesperson_person_id", "people", "person_id"),
    ("customer_transactions", "customer_id", "customer_accounts", "customer_id"),
    ("customer_accounts", "delivery_city_id", "cities", "city_id"),
    ("supplier_transactions", "purchase_order_id", "purchase_orders", "purchase_order_id"),
)


def validate_reference_keys(spark: SparkSession, source) -> DataFrame:
    """Per foreign key: child rows, NULL references and references to no parent row.

    Child references are first counted per distinct value (a partial
    aggregation, so a hot key costs one row per task), and only the distinct
    values meet the parent keys.
    """
    t = tables_of(spark, source)
    parts = []
    for child, col, parent, key in REFERENCE_KEYS:
        refs = t.table(child).groupBy(F.col(col).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        keys = t.table(parent).select(F.col(key).alias("ref")).distinct().withColumn("__found", F.lit(True))
        checked = refs.join(keys, "ref", "left")
        parts.append(checked.agg(
            F.sum("n").alias("child_rows"),
            F.sum(F.when(F.col("ref").isNull(), F.col("n"))).alias("null_refs"),
            F.sum(F.when(F.col("ref").isNotNull() & F.col("__found").isNull(), F.col("n"))).alias("orphan_rows"),
        ).select(F.lit(f"{child}.{col}->{parent}.{key}").alias("relationship"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select("relationship", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                       for c in ("child_rows", "null_refs", "orphan_rows")])
    return conform(out, "relationship string, child_rows bigint, null_refs bigint, orphan_rows bigint")


FACT_COLUMNS = ("invoice_line_id bigint, invoice_id bigint, invoice_date date, customer_id bigint, "
                "customer_name string, stock_item_id bigint, stock_item_name string, brand string, quantity int, "
                "extended_price decimal(18,2), line_profit decimal(18,2)")


def invoice_sales_facts(t) -> DataFrame:
    """Current lines with an invoice, with invoice date, customer and item attributes."""
    cur = current_lines(t.invoice_lines, ["invoice_id", "stock_item_id", "quantity", "extended_price",
                                          "line_profit", VERSION])
    facts = (cur.join(t.invoices.select("invoice_id", "invoice_date", "customer_id"), "invoice_id")
             .join(t.customer_accounts.select("customer_id", "customer_name"), "customer_id", "left")
             .join(t.stock_items.select("stock_item_id", "stock_item_name", "brand"), "stock_item_id", "left"))
    return conform(facts, FACT_COLUMNS)


def build_invoice_sales_facts(spark: SparkSession, source, target_dir: str | None = None) -> DataFrame:
    """Write the denormalised invoice-line fact table that revenue reports share, and return it."""
    t = tables_of(spark, source)
    target_dir = target_dir or work_dir(spark, "invoice_sales_facts")
    path = write_snapshot(invoice_sales_facts(t), target_dir)
    return conform(spark.read.parquet(path), FACT_COLUMNS)


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def merge_latest(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``target`` keyed by ``invoice_line_id``.

    A stored row is replaced only by a later ``last_edited_when``; equal
    versions are copies, so exact repeats change nothing.
    """
    return conform(current_lines(target.unionByName(changes.select(*target.columns))), INVOICE_LINE_COLUMNS)


def upsert_invoice_lines_incremental(spark: SparkSession, source, target_dir: str | None = None,
                                     batches_per_commit: int | None = None, max_commits: int | None = None,
                                     compact_every: int = 10) -> DataFrame:
    """Merge invoice line changes into a keyed target, in batches by the UTC day of ``last_edited_when``.

    Every merged day is recorded with its number of rows.  A day is pending
    while that number differs from the source's, so rows that arrive late for
    an old day are merged too.  Pending days are taken oldest first, by
    default all in one commit; with ``batches_per_commit`` and ``max_commits``
    a run can end after any day.  A commit appends the days' latest line
    versions to the target's keyed log and then records the days; a run
    stopped in between merges them again, which changes nothing.  Every
    ``compact_every`` commits the log is folded into a base with one row per
    line.  Returns the target.
    """
    t = tables_of(spark, source)
    target_dir = target_dir or work_dir(spark, "invoice_line_upserts")
    lines = conform(t.invoice_lines, INVOICE_LINE_COLUMNS)
    empty = spark.createDataFrame([], lines.schema)
    latest = partial(merge_latest, empty)
    day = utc_day(F.col(VERSION))

    # One row per calendar day that has changes: bounded by the calendar.
    merged_dir, no_days = f"{target_dir}/merged_days", spark.createDataFrame([], "day date, line_rows bigint")
    merged = dict(read_current(spark, merged_dir, lambda log: log.groupBy("day").agg(F.max("line_rows")), no_days).collect())
    counts = dict(lines.groupBy(day.alias("day")).agg(F.count("*")).collect())
    pending = sorted(d for d, n in counts.items() if merged.get(d) != n)
    size = batches_per_commit or max(1, len(pending))
    commit = max([-1, *recorded_batches(spark, target_dir)]) + 1
    for done, start in enumerate(range(0, len(pending), size), 1):
        if max_commits is not None and done > max_commits:
            break
        days = pending[start:start + size]
        # A timestamp range, so the batch filter reaches the Parquet scan.
        lo = datetime.combine(days[0], time.min, tzinfo=timezone.utc)
        hi = datetime.combine(days[-1] + timedelta(days=1), time.min, tzinfo=timezone.utc)
        changes = lines.where((F.col(VERSION) >= F.lit(lo)) & (F.col(VERSION) < F.lit(hi)) & day.isin(days))
        append_batch(spark, target_dir, commit, latest(changes))
        append_batch(spark, merged_dir, commit, spark.createDataFrame([(d, counts[d]) for d in days], no_days.schema))
        if done % compact_every == 0:
            compact(spark, target_dir, commit, latest, empty)
        commit += 1
    return read_current(spark, target_dir, latest, empty)


# DuckDB SQL stating each job's returned rows; the tests compare the jobs with it.
LOAD_SALES_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
    + ("(SELECT count(DISTINCT invoice_line_id) FROM invoice_lines)" if name == "invoice_lines"
       else f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))")
    + " AS rows_written"
    for name in TABLE_NAMES)

CURRENT_INVOICE_LINES_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT invoice_line_id, invoice_id, stock_item_id, description, quantity, unit_price, extended_price,
       line_profit, timezone('UTC', last_edited_when) AS last_edited_when
FROM cur"""

UPSERT_INVOICE_LINES_INCREMENTAL_SQL = CURRENT_INVOICE_LINES_SQL

QUARANTINE_INVOICE_LINES_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT invoice_line_id, invoice_id, 'no_invoice' AS reason FROM cur
WHERE invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL) OR invoice_id IS NULL
UNION ALL
SELECT invoice_line_id, invoice_id, 'no_item' AS reason FROM cur
WHERE stock_item_id NOT IN (SELECT stock_item_id FROM stock_items WHERE stock_item_id IS NOT NULL)
   OR stock_item_id IS NULL"""

VALIDATE_REFERENCE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}->{parent}.{key}' AS relationship, CAST(count(*) AS BIGINT) AS child_rows, "
    f"CAST(count(*) FILTER (WHERE c.{col} IS NULL) AS BIGINT) AS null_refs, "
    f"CAST(count(*) FILTER (WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{col})) AS BIGINT) AS orphan_rows FROM {child} c"
    for child, col, parent, key in REFERENCE_KEYS)

BUILD_INVOICE_SALES_FACTS_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT l.invoice_line_id, l.invoice_id, i.invoice_date, i.customer_id, a.customer_name, l.stock_item_id,
       s.stock_item_name, s.brand, l.quantity, l.extended_price, l.line_profit
FROM cur l JOIN invoices i ON l.invoice_id = i.invoice_id
LEFT JOIN customer_accounts a ON i.customer_id = a.customer_id
LEFT JOIN stock_items s ON l.stock_item_id = s.stock_item_id"""

INVOICE_LINE_HISTORY_SQL = """
SELECT invoice_line_id, row_number() OVER line AS version, invoice_id, stock_item_id, description, quantity, unit_price,
       extended_price, line_profit, last_edited_when AS valid_from, lead(last_edited_when) OVER line AS valid_to,
       lead(last_edited_when) OVER line IS NULL AS is_current
FROM (SELECT DISTINCT ON (invoice_line_id, last_edited_when) * FROM invoice_lines)
WINDOW line AS (PARTITION BY invoice_line_id ORDER BY last_edited_when)"""
