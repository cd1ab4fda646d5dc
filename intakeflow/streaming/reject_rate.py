"""Hourly reject-rate windows over the validation events, as a stream.

Each 'pipeline.validation.done' event carries the valid and rejected counts of
a run. Windows are fixed hours on event time; late events still count in their
own window (no watermark drops them), so the final table equals one batch pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table, table_stream
from .alerts import alert_table, merge_events

COUNTS_SCHEMA = "struct<valid:bigint,rejected:bigint>"


def validation_counts(events: DataFrame) -> DataFrame:
    """Validation events with integer valid and rejected counts in their payload."""
    ev = events.filter(F.col("event") == "pipeline.validation.done")
    p = F.from_json(F.col("payload"), COUNTS_SCHEMA)
    return (ev.select("event_id", "timestamp", p["valid"].alias("valid"),
                      p["rejected"].alias("rejected"))
              .filter(F.col("valid").isNotNull() & F.col("rejected").isNotNull()))


def window_rates(counts: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Per hour: records, rejected, rate and alert flag."""
    g = counts.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.sum(F.col("valid") + F.col("rejected")).alias("records"),
        F.sum("rejected").alias("rejected"))
    rate = F.coalesce(F.try_divide(F.col("rejected"), F.col("records")), F.lit(0.0))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col("records").cast("long"), F.col("rejected").cast("long"),
                    rate.cast("double").alias("rate"), (rate > threshold).alias("alert"))


def rate_events(windows: DataFrame) -> DataFrame:
    """Windows with too many rejects as warning events: one alert per hour, updated as more records arrive."""
    hour = F.date_format("window_start", "yyyy-MM-dd'T'HH")
    return windows.select(
        F.format_string("reject-rate-%s-%012d", hour, "records").alias("event_id"), F.col("window_end").alias("timestamp"),
        F.lit("pipeline").alias("service"), F.lit("pipeline.reject_rate.high").alias("event"), F.lit("warning").alias("level"),
        hour.alias("correlation_id"), F.format_string("%.1f%% of the records of an hour were rejected", F.col("rate") * 100).alias("message"),
        F.to_json(F.struct("records", "rejected", "rate")).alias("payload"))


def reject_rate_batch(spark: SparkSession, folder: str, threshold: float = 0.10) -> DataFrame:
    """The same windows computed in one batch pass (for checks and backfills)."""
    ev = read_table(spark, folder, "system_events").dropDuplicates(["event_id"])
    return window_rates(validation_counts(ev), threshold)


def run_reject_rate_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                           threshold: float = 0.10) -> str:
    """Maintain the window table, and the alert table, from the event stream; returns out_dir."""
    out_dir = out_dir or new_run_dir(spark, "reject-rate")
    stream = validation_counts(table_stream(spark, folder, "system_events")).dropDuplicates(
        ["event_id"])
    rates = window_rates(stream, threshold)

    table = alert_table(spark, out_dir, read_table(spark, folder, "alerts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(f"{out_dir}/windows")
        merge_events(table, rate_events(batch.filter("alert")), batch_id)
        batch.unpersist()

    query = (rates.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out_dir


def reject_rate_window_alerts(spark: SparkSession, folder: str,
                              threshold: float = 0.10) -> DataFrame:
    """Hourly reject-rate windows with an alert flag, maintained as a stream."""
    out_dir = run_reject_rate_stream(spark, folder, None, threshold)
    return spark.read.parquet(f"{out_dir}/windows")
