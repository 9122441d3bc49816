"""User sessions, kept up to date while events stream in.

The working state is a small table with the events of sessions that may still
grow; it shrinks as sessions close.  Closed sessions stay correct too: when an
event arrives so late that it may touch one, the session's events are
fetched from the event log, and the rows written before are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.schema import conform
from ledgerwise.session import checkpoint_root, work_dir
from ledgerwise.sources.keyed_log import append_batch, compact, read_current
from ledgerwise.sources.snapshots import remove_snapshot, write_snapshot
from ledgerwise.streaming.streams import batch_done, batch_version, current_or_empty, run_to_end, table_stream

_EVENTS = "event_id bigint, user_id bigint, ts timestamp_ntz"
_OPEN = _EVENTS + ", session_start timestamp_ntz"
_SESSIONS = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint"
_LOG = _SESSIONS + ", __batch bigint"


def _moment(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _slots(events: DataFrame, gap: str, time: str = "ts", slot: str = "slot") -> DataFrame:
    """Add the start of the slot, a span as long as the gap: a user's events in one slot share a session."""
    return events.withColumn(slot, F.window(time, gap)).withColumn(slot, F.col(f"{slot}.start"))


def with_session_start(spans: DataFrame, gap: str) -> DataFrame:
    """Add ``session_start`` to spans of activity (user_id, first, last).

    A user has at most one span per slot and stored session, so the window is
    bounded by the calendar, however many events a user has.
    """
    in_order = Window.partitionBy("user_id").orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (F.col("first") > before + F.expr(f"INTERVAL {gap}"))
    return spans.withColumn("__opened", F.when(opens, F.col("first"))).withColumn(
        "session_start", F.max("__opened").over(in_order)).drop("__opened")


def _spans(slotted: DataFrame) -> DataFrame:
    return slotted.groupBy("user_id", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))


def _current_sessions(log: DataFrame) -> DataFrame:
    """Each session's latest row; one without an end was joined to another session."""
    latest = log.groupBy("user_id", "session_start").agg(
        F.max_by(F.struct("session_end", "event_count", "__batch"), "__batch").alias("r"))
    return latest.select("user_id", "session_start", "r.*").where("session_end is not null")


def _touched_events(late: DataFrame, stored: DataFrame, archive: DataFrame, gap: str) -> DataFrame:
    """The logged events of the stored sessions that late events extend or join."""
    spans = stored.join(late.select("user_id").distinct(), "user_id", "left_semi").select(
        "user_id", F.col("session_start").alias("first"), F.col("session_end").alias("last"), F.lit(False).alias("late"))
    spans = spans.unionByName(_spans(_slots(late, gap)).drop("slot").withColumn("late", F.lit(True)))
    joined = Window.partitionBy("user_id", "session_start")
    touched = with_session_start(spans, gap).withColumn("hit", F.max("late").over(joined)).where("hit and not late")
    touched = touched.select("user_id", "first", "last").checkpoint()
    bounds = touched.agg(F.min("first").cast("string").alias("low"), F.max("last").cast("string").alias("high")).first()
    if bounds.low is None:
        return late.sparkSession.createDataFrame([], T.StructType.fromDDL(_OPEN))
    covered = _slots(_slots(touched, gap, "first", "from"), gap, "last", "to").select(
        "user_id", "first", "last", F.explode(F.sequence("from", "to", F.expr(f"INTERVAL {gap}"))).alias("slot"))
    logged = _slots(archive.where(F.col("ts").between(_moment(bounds.low), _moment(bounds.high))), gap)
    return logged.join(covered, ["user_id", "slot"]).where("ts between first and last").select(
        "event_id", "user_id", "ts", F.col("first").alias("session_start"))


def stream_user_sessions(spark: SparkSession, source_dir: str, work: str | None = None,
                         max_files_per_trigger: int | None = None, compact_every: int = 20,
                         gap: str = "30 minutes", open_for: str = "2 hours") -> DataFrame:
    """Keep a table of each user's sessions while events stream in.

    An event at most ``gap`` after the user's previous one belongs to its
    session.  Events without a user or time take no part.  Events that are sent
    again count once.  No event is too late: arrival order, batch boundaries and
    restarts do not change the result.  A session leaves the working state
    when it ended ``open_for`` (at least ``gap``) before the newest event;
    later events for it cost a look into the log.
    """
    work = work or work_dir(spark, "stream_user_sessions")
    output, archive_dir, open_dir = f"{work}/output", f"{work}/events", f"{work}/open"
    no_sessions, no_events = (spark.createDataFrame([], T.StructType.fromDDL(s)) for s in (_LOG, _EVENTS))
    checkpoint_root(spark)
    superseded: list[str] = []

    def update(batch: DataFrame, batch_id: int) -> None:
        if batch_done(spark, open_dir, batch_id):
            return
        new = conform(batch, _EVENTS).where("user_id is not null and ts is not null").distinct().checkpoint()
        known = current_or_empty(spark, open_dir, T.StructType.fromDDL(_OPEN))
        newest = known.agg(F.max("ts").cast("string")).first()[0]
        if newest is not None:
            late = new.where(F.col("ts") <= _moment(newest) - F.expr(f"INTERVAL {open_for}") + F.expr(f"INTERVAL {gap}"))
            if not late.isEmpty():
                stored = read_current(spark, output, _current_sessions, no_sessions, before=batch_id)
                archive = read_current(spark, archive_dir, DataFrame.distinct, no_events, before=batch_id)
                known = known.unionByName(_touched_events(late, stored, archive, gap))
        # An event that is sent again may be here twice; only what is counted or kept leaves it out.
        events = _slots(known.withColumnRenamed("session_start", "__was").withColumn("__new", F.lit(False)).unionByName(
            new.withColumn("__was", F.lit(None).cast("timestamp_ntz")).withColumn("__new", F.lit(True))), gap)
        sessions = with_session_start(_spans(events), gap).select("user_id", "slot", "session_start", F.max("last").over(
            Window.partitionBy("user_id", "session_start")).alias("session_end"))
        events = events.join(sessions, ["user_id", "slot"]).checkpoint()

        changed = events.groupBy("user_id", "session_start").agg(
            F.max("ts").alias("session_end"), F.count_distinct("event_id").alias("event_count"),
            F.max("__new").alias("__new")).where("__new").drop("__new")
        joined = events.where("__was != session_start").select("user_id", F.col("__was").alias("session_start")).distinct()
        rows = changed.unionByName(joined, allowMissingColumns=True).withColumn("__batch", F.lit(batch_id))
        append_batch(spark, output, batch_id, conform(rows, _LOG))
        append_batch(spark, archive_dir, batch_id, new)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, output, batch_id, _current_sessions, no_sessions)

        newest = events.agg(F.max("ts").cast("string")).first()[0]
        still_open = events.where(F.col("session_end") >= _moment(newest) - F.expr(f"INTERVAL {open_for}"))
        # Written last: it marks the batch as done.
        superseded.append(write_snapshot(conform(still_open, _OPEN).distinct(), open_dir, batch_version(batch_id)))
        while len(superseded) > 1:
            remove_snapshot(spark, superseded.pop(0))

    stream = table_stream(spark, source_dir, "events", max_files_per_trigger, T.StructType.fromDDL(_EVENTS))
    run_to_end(update, stream, f"{work}/checkpoint")
    return conform(read_current(spark, output, _current_sessions, no_sessions), _SESSIONS)


# DuckDB SQL stating the final table: the batch answer over all events.
STREAM_USER_SESSIONS_SQL = """
WITH flagged AS (
    SELECT user_id, ts, event_id,
           CASE WHEN ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_number
    FROM flagged
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS event_count
FROM numbered
GROUP BY user_id, session_number
"""
