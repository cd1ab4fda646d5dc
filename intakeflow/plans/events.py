"""Queries over the service event log and the alert table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import events as ops
from ..presets import clinical
from ..session import new_run_dir, store
from ..sources.tables import read_table
from ..sources.text_index import piece_index, that_may_hold


def run_event_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """For each run: its events in time order, count, first/last time, finished, failed."""
    return ops.timeline(read_table(spark, folder, "system_events"))


def event_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct events per level."""
    ev = ops.unique_events(read_table(spark, folder, "system_events").select("event_id", "level"))
    return ev.groupBy("level").agg(F.count(F.lit(1)).alias("events"))


LOG_SEARCH_FROM = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
LOG_SEARCH_TO = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def log_search(spark: SparkSession, folder: str, service: str = "pipeline",
               substring: str = "rechaz", start: dt.datetime = LOG_SEARCH_FROM,
               end: dt.datetime = LOG_SEARCH_TO, index: DataFrame | None = None) -> DataFrame:
    """Events of one service whose message contains a substring, in [start, end).

    With an `index` of the messages (see `piece_index`), files that cannot match are not read.
    """
    log = read_table(spark, folder, "system_events")
    ev = (log if index is None else that_may_hold(log, index, substring)).filter(
        (F.col("service") == service) & F.col("message").contains(substring)
        & (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    cols = ["event_id", "timestamp", "event", "level", "correlation_id", "message"]
    return ops.unique_events(ev.select(*cols))


def indexed_log_search(spark: SparkSession, folder: str, substring: str = "rechaz") -> DataFrame:
    """The same search after indexing the log's messages; the stored index serves any later substring."""
    index = store(piece_index(read_table(spark, folder, "system_events"), "message"), "log-index")
    return log_search(spark, folder, substring=substring, index=index)


def alert_scan(events: DataFrame, stored: DataFrame, as_of: dt.datetime | None = None,
               lookback_minutes: float = 10.0):
    """Merge the events of the lookback window into the stored alerts.

    Returns (merged alerts with bookkeeping columns, stats). With as_of unset the
    greatest event timestamp is used, so replays give the same table. It is fetched
    first: as constants, the window's bounds reach the scan of the event log.
    """
    if as_of is None:
        end = F.timestamp_micros(F.lit(events.agg(F.unix_micros(F.max("timestamp"))).first()[0]).cast("long"))
    else:
        end = F.lit(as_of).cast("timestamp")
    start = end - F.expr(f"make_dt_interval(0, 0, 0, {lookback_minutes * 60.0})")
    cand = ops.alert_candidates(events, start, end)
    merged = ops.merge_alerts(stored, cand)
    return merged, ops.merge_stats(merged)


def alert_scan_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                   as_of: dt.datetime | None = None, lookback_minutes: float = 10.0):
    """Scan, merge and write the alert table as a new snapshot; returns (snapshot, stats).

    The counts of the scan are written beside the snapshot, in `scan_counts`.
    """
    merged, _ = alert_scan(read_table(spark, folder, "system_events"),
                           read_table(spark, folder, "alerts"), as_of, lookback_minutes)
    out_dir = out_dir or new_run_dir(spark, "alerts")
    merged.write.mode("overwrite").parquet(f"{out_dir}/snapshot")
    snapshot = spark.read.parquet(f"{out_dir}/snapshot")
    ops.merge_stats(snapshot).write.mode("overwrite").parquet(f"{out_dir}/scan_counts")
    return snapshot.select(*ops.ALERT_COLUMNS), spark.read.parquet(f"{out_dir}/scan_counts")


def alert_scan_batch(spark: SparkSession, folder: str, as_of: dt.datetime | None = None,
                     lookback_minutes: float = 10.0) -> DataFrame:
    """The alert table after merging the recent warning and error events (new snapshot)."""
    snapshot, _ = alert_scan_job(spark, folder, None, as_of, lookback_minutes)
    return snapshot.select("dedup_key", "status", "severity", "source_event", "source_event_id",
                           "correlation_id", "message", "last_message", "first_seen_at",
                           "last_seen_at")


def run_listing(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run for an operations listing: file, start, end, status and counts.

    status is 'failed' when the run logged an error, 'finished' when it reached a
    terminal event, else 'running'. valid and rejected come from the run's
    latest validation event; duration is seconds from start to the last
    terminal event.
    """
    ev = ops.unique_events(read_table(spark, folder, "system_events").filter(
        F.col("correlation_id").isNotNull() & (F.col("correlation_id") != "-")))
    order = F.struct("timestamp", "event_id")
    is_start = F.col("event") == "pipeline.run.start"
    is_validation = F.col("event") == "pipeline.validation.done"
    terminal = F.col("event").isin(*clinical.TERMINAL_EVENTS)
    counts = F.from_json("payload", "struct<valid:bigint,rejected:bigint>")
    g = ev.groupBy("correlation_id").agg(
        F.max_by(F.get_json_object("payload", "$.file"), F.when(is_start, order)).alias("file"),
        F.min("timestamp").alias("started_at"),
        F.max(F.when(terminal, F.col("timestamp"))).alias("ended_at"),
        F.coalesce(F.bool_or(F.col("level") == "error"), F.lit(False)).alias("_failed"),
        F.max_by(counts, F.when(is_validation, order)).alias("_counts"))
    status = (F.when(F.col("_failed"), "failed")
              .when(F.col("ended_at").isNotNull(), "finished").otherwise("running"))
    duration = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return g.select("correlation_id", "file", "started_at", "ended_at", status.alias("status"),
                    F.col("_counts.valid").alias("valid"),
                    F.col("_counts.rejected").alias("rejected"),
                    duration.alias("duration_seconds"))
