"""Event-log operators: run timelines and the deduplicated alert table.

Copies of an event share its event_id. Filters run before de-duplication so
they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..presets import clinical



ALERT_COLUMNS = [
    "dedup_key", "status", "severity", "source_service", "source_event", "source_event_id",
    "correlation_id", "message", "payload", "last_message", "last_payload",
    "notification_channel", "notification_status", "source_timestamp", "created_at",
    "first_seen_at", "updated_at", "last_seen_at",
]


def unique_events(events: DataFrame) -> DataFrame:
    return events.distinct()


def dedup_key(event: Column, correlation_id: Column, level: Column) -> Column:
    return F.concat_ws(":", F.coalesce(event, F.lit("unknown")),
                       F.coalesce(correlation_id, F.lit("-")), level)


def timeline(events: DataFrame) -> DataFrame:
    """Per run: event names in time order, count, first and last time, finished, failed."""
    runs = unique_events(events.filter(F.col("correlation_id").isNotNull()
                                       & (F.col("correlation_id") != "-"))
                         .select("event_id", "timestamp", "event", "level", "correlation_id"))
    g = runs.groupBy("correlation_id").agg(
        F.sort_array(F.collect_list(F.struct("timestamp", "event_id", "event"))).alias("_ev"),
        F.count(F.lit(1)).alias("event_count"),
        F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"),
        F.coalesce(F.bool_or(F.col("event").isin(*clinical.TERMINAL_EVENTS)), F.lit(False))
        .alias("finished"),
        F.coalesce(F.bool_or(F.col("level") == "error"), F.lit(False)).alias("failed"))
    return g.select("correlation_id", F.transform("_ev", lambda e: e["event"]).alias("events"),
                    "event_count", "first_at", "last_at", "finished", "failed")


def alert_candidates(events: DataFrame, start: Column | None, end: Column | None) -> DataFrame:
    """Per dedup key of warning/error events in [start, end]: first and last event, count."""
    ev = events.filter(F.col("level").isin("warning", "error"))
    if start is not None:
        ev = ev.filter(F.col("timestamp") >= start)
    if end is not None:
        ev = ev.filter(F.col("timestamp") <= end)
    ev = unique_events(ev).withColumn(
        "dedup_key", dedup_key(F.col("event"), F.col("correlation_id"), F.col("level")))
    fields = F.struct("timestamp", "event_id", "service", "event", "level", "correlation_id",
                      "message", "payload")
    order = F.struct("timestamp", "event_id")
    return ev.groupBy("dedup_key").agg(
        F.min_by(fields, order).alias("first"), F.max_by(fields, order).alias("last"),
        F.count(F.lit(1)).alias("scanned"))


def merge_alerts(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored alerts merged with candidates: new keys are inserted, touched keys updated.

    A new alert is fixed by its first event; every touched alert takes its
    last_* fields from the latest event; untouched alerts are unchanged.
    """
    s = stored.select(*ALERT_COLUMNS).withColumn("_stored", F.lit(True))
    j = s.join(candidates, "dedup_key", "full_outer")
    is_new = F.col("_stored").isNull()
    touched = F.col("scanned").isNotNull()
    first = F.col("first")
    last = F.col("last")

    def keep_or_new(name, new_value):
        return F.when(is_new, new_value).otherwise(F.col(name)).alias(name)

    def keep_or_last(name, new_value):
        return F.when(touched, new_value).otherwise(F.col(name)).alias(name)

    return j.select(
        "dedup_key",
        keep_or_new("status", F.lit("open")),
        keep_or_new("severity", F.when(first["level"] == "error", "error").otherwise("warning")),
        keep_or_new("source_service", first["service"]),
        keep_or_new("source_event", F.coalesce(first["event"], F.lit("unknown"))),
        keep_or_new("source_event_id", first["event_id"]),
        keep_or_new("correlation_id", F.coalesce(first["correlation_id"], F.lit("-"))),
        keep_or_new("message", F.coalesce(first["message"], F.lit(""))),
        keep_or_new("payload", first["payload"]),
        keep_or_last("last_message", last["message"]),
        keep_or_last("last_payload", last["payload"]),
        keep_or_new("notification_channel", F.lit("log")),
        keep_or_new("notification_status", F.lit("pending")),
        keep_or_new("source_timestamp", first["timestamp"]),
        keep_or_new("created_at", first["timestamp"]),
        keep_or_new("first_seen_at", first["timestamp"]),
        keep_or_last("updated_at", last["timestamp"]),
        keep_or_last("last_seen_at", last["timestamp"]),
        F.coalesce("scanned", F.lit(0)).alias("_scanned"),
        (is_new & touched).alias("_inserted"),
    )


def merge_stats(merged: DataFrame) -> DataFrame:
    """events_scanned, alerts_inserted and alerts_existing (= scanned minus inserted)."""
    g = merged.agg(F.sum("_scanned").cast("long").alias("events_scanned"),
                   F.count_if("_inserted").alias("alerts_inserted"))
    return g.select("events_scanned", "alerts_inserted",
                    (F.col("events_scanned") - F.col("alerts_inserted")).alias("alerts_existing"))
