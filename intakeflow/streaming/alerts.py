"""Alert table kept current from the event stream.

Each micro-batch is reduced to one candidate per dedup key and merged into the
parts of the alert table that hold these keys. Hidden columns remember the first and last event seen
by the stream for each key, so late events and repeated deliveries give the
same final table as one scan over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import events as ev
from ..session import new_run_dir
from ..sources.tables import read_table, table_stream
from .keyed import KeyedTable

STATE_EXTRA = ["_first_key", "_last_key", "_from_stream"]


def initial_state(stored: DataFrame) -> DataFrame:
    return stored.select(*ev.ALERT_COLUMNS,
                         F.lit(None).cast("struct<timestamp:timestamp,event_id:string>")
                         .alias("_first_key"),
                         F.lit(None).cast("struct<timestamp:timestamp,event_id:string>")
                         .alias("_last_key"),
                         F.lit(False).alias("_from_stream"))


def merge_state(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge one batch of candidates (from `alert_candidates`) into the alert state."""
    s = state.withColumn("_present", F.lit(True))
    j = s.join(candidates, "dedup_key", "full_outer")
    first, last = F.col("first"), F.col("last")
    cand_first = F.struct(first["timestamp"].alias("timestamp"), first["event_id"].alias("event_id"))
    cand_last = F.struct(last["timestamp"].alias("timestamp"), last["event_id"].alias("event_id"))
    touched = F.col("scanned").isNotNull()
    is_new = F.col("_present").isNull()
    # Stream-inserted alerts are re-fixed when an earlier event shows up late.
    refix = touched & (is_new | (F.col("_from_stream") & (cand_first < F.col("_first_key"))))
    relast = touched & (F.col("_last_key").isNull() | (cand_last > F.col("_last_key")))

    def fixed(name, value):
        return F.when(refix, value).otherwise(F.col(name)).alias(name)

    def latest_value(name, value):
        return F.when(relast, value).otherwise(F.col(name)).alias(name)

    keep_meta = F.when(is_new, None)
    return j.select(
        "dedup_key",
        F.coalesce(F.col("status"), F.lit("open")).alias("status"),
        fixed("severity", F.when(first["level"] == "error", "error").otherwise("warning")),
        fixed("source_service", first["service"]),
        fixed("source_event", F.coalesce(first["event"], F.lit("unknown"))),
        fixed("source_event_id", first["event_id"]),
        fixed("correlation_id", F.coalesce(first["correlation_id"], F.lit("-"))),
        fixed("message", F.coalesce(first["message"], F.lit(""))),
        fixed("payload", first["payload"]),
        latest_value("last_message", last["message"]),
        latest_value("last_payload", last["payload"]),
        F.coalesce(keep_meta.otherwise(F.col("notification_channel")), F.lit("log"))
        .alias("notification_channel"),
        F.coalesce(keep_meta.otherwise(F.col("notification_status")), F.lit("pending"))
        .alias("notification_status"),
        fixed("source_timestamp", first["timestamp"]),
        fixed("created_at", first["timestamp"]),
        fixed("first_seen_at", first["timestamp"]),
        latest_value("updated_at", last["timestamp"]),
        latest_value("last_seen_at", last["timestamp"]),
        F.when(refix, cand_first).otherwise(F.col("_first_key")).alias("_first_key"),
        F.when(relast, cand_last).otherwise(F.col("_last_key")).alias("_last_key"),
        (F.coalesce(F.col("_from_stream"), F.lit(False)) | is_new).alias("_from_stream"),
    )


def alert_table(spark: SparkSession, out_dir: str, stored: DataFrame) -> KeyedTable:
    """The alert table under `out_dir`, begun with the stored alerts."""
    table = KeyedTable(spark, f"{out_dir}/alerts", "dedup_key")
    if not table.batches():
        table.replace(0, range(table.parts), initial_state(stored))
    return table


def merge_events(table: KeyedTable, events: DataFrame, batch_id: int) -> None:
    """Bring the warnings and errors of one micro-batch into the alert table."""
    candidates = ev.alert_candidates(events, None, None).persist()
    parts = table.touched(candidates)
    state = table.read(batch_id + 1, parts)
    if state is None:
        state = candidates.sparkSession.createDataFrame([], table.read(batch_id + 1).schema)
    table.replace(batch_id + 1, parts, merge_state(state, candidates))
    candidates.unpersist()


def run_alert_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> str:
    """Run the alert stream over everything available, then stop; returns out_dir.

    Restarting with the same out_dir resumes from the checkpoint.
    """
    out_dir = out_dir or new_run_dir(spark, "alert-stream")
    table = alert_table(spark, out_dir, read_table(spark, folder, "alerts"))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_events(table, batch, batch_id)

    query = (table_stream(spark, folder, "system_events", max_files_per_trigger)
             .writeStream.foreachBatch(merge_batch)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out_dir


def current_alerts(spark: SparkSession, out_dir: str, folder: str) -> DataFrame:
    stored = read_table(spark, folder, "alerts")
    found = alert_table(spark, out_dir, stored).read()
    return (initial_state(stored) if found is None else found).select(*ev.ALERT_COLUMNS)


def alerts_from_events_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The alert table after the event stream has been read to its end."""
    out_dir = run_alert_stream(spark, folder)
    return current_alerts(spark, out_dir, folder).select(
        "dedup_key", "status", "severity", "source_event_id", "message", "last_message",
        "first_seen_at", "last_seen_at")
