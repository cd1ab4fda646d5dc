"""X-ray uploads classified as they arrive.

Each micro-batch checks its files and scores every image whose bytes are new, once. Images are
kept by the digest of their bytes with the first upload that brought them, so a file sent again
gets the stored result, and an earlier upload that arrives late becomes the first one without a
second prediction or alert. Tables under `batch_id=<n>` are overwritten when a micro-batch is
repeated after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import images as ops
from ..presets import clinical
from ..session import new_run_dir
from ..sources.tables import read_table, table_stream
from .alerts import alert_table, merge_events
from .keyed import KeyedTable

RESULT = ["probabilities", "predicted_class", "covid_alert", "model_version"]


def checked_uploads(uploads: DataFrame) -> DataFrame:
    """Every upload with the digest of its bytes and the reason for which it is rejected, or null."""
    length = F.octet_length("content")
    too_large = length > clinical.XRAY_MAX_BYTES
    rows = uploads.select("upload_id", "received_at", "pseudo_id", F.sha2("content", 256).alias("digest"), length.alias("length"),
                          too_large.alias("too_large"), F.when(~too_large, F.col("content")).alias("content"))
    return ops.validate(rows).select("upload_id", "received_at", "pseudo_id", "digest",
                                     F.when(F.col("too_large"), "too_large").otherwise(F.col("reason")).alias("reason"))


def covid_events(scored: DataFrame) -> DataFrame:
    """Images with probable COVID-19 as warning events, one per image."""
    return scored.where("covid_alert").select(
        F.concat(F.lit("xray-"), "digest").alias("event_id"), F.col("received_at").alias("timestamp"), F.lit("radiography").alias("service"),
        F.lit("radiography.covid.probable").alias("event"), F.lit("warning").alias("level"), F.col("digest").alias("correlation_id"),
        F.concat(F.lit("Probable COVID-19 in upload "), "upload_id").alias("message"),
        F.to_json(F.struct("upload_id", "pseudo_id", "probabilities", "model_version")).alias("payload"))


def run_xray_stream(spark: SparkSession, folder: str, out_dir: str | None = None, model=None,
                    max_files_per_trigger: int | None = None) -> str:
    """Classify every available upload, then stop; a restart with the same folder resumes. Returns out_dir.

    `model` maps a batch of preprocessed images to logits, as in `operators.images.score`.
    """
    out_dir = out_dir or new_run_dir(spark, "xray-uploads")
    images = KeyedTable(spark, f"{out_dir}/images", "digest")
    alerts = alert_table(spark, out_dir, read_table(spark, folder, "alerts"))

    def process(batch: DataFrame, batch_id: int) -> None:
        def written(rows: DataFrame, name: str) -> DataFrame:
            path = f"{out_dir}/{name}/batch_id={batch_id}"
            rows.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path)

        uploads = written(checked_uploads(batch), "uploads")
        firsts = uploads.where("reason is null").groupBy("digest").agg(
            F.min(F.struct("received_at", "upload_id", "pseudo_id")).alias("first")).select("digest", "first.*")
        parts = images.touched(firsts)
        known = images.read(batch_id, parts)
        new = firsts if known is None else firsts.join(known, "digest", "left_anti")
        scored = ops.score(batch.select("upload_id", "content").join(new, "upload_id"), model)
        scored = written(scored.select("digest", "upload_id", "received_at", "pseudo_id", *RESULT, "inference_time_ms"), "image_predictions")
        merge_events(alerts, covid_events(scored), batch_id)
        merged = scored.select("digest", "received_at", "upload_id", *RESULT)
        if known is not None:
            again = firsts.select("digest", F.struct("received_at", "upload_id").alias("sent"))
            first = F.least(F.struct("received_at", "upload_id"), "sent")
            merged = merged.unionByName(known.join(again, "digest", "left").withColumn("first", first).select("digest", "first.*", *RESULT))
        images.replace(batch_id, parts, merged)

    query = (table_stream(spark, folder, "xray_uploads", max_files_per_trigger)
             .writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out_dir


def classified_uploads(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per upload: rejected with its reason, scored, or a duplicate with the first upload's result."""
    images = KeyedTable(spark, f"{out_dir}/images", "digest")
    done = [f"{out_dir}/uploads/batch_id={b}" for b in images.batches()]
    if not done:
        return spark.createDataFrame([], "upload_id long, status string, reason string, scored_upload_id long, "
                                         "probabilities map<string,double>, predicted_class string, covid_alert boolean, model_version string")
    uploads, found = spark.read.parquet(*done).select("upload_id", "digest", "reason"), images.read()
    if found is None:
        found = uploads.limit(0).select("digest", F.col("upload_id"), *[F.lit(None).alias(c) for c in RESULT])
    found = found.select("digest", F.col("upload_id").alias("scored_upload_id"), *RESULT)
    first = F.col("upload_id") == F.col("scored_upload_id")
    status = F.when(F.col("reason").isNotNull(), "rejected").when(first, "scored").otherwise("duplicate")
    sound = uploads.where("reason is null").join(found, "digest")
    return uploads.where("reason is not null").unionByName(sound, allowMissingColumns=True).select(
        "upload_id", status.alias("status"), "reason", "scored_upload_id", *RESULT)


def xray_upload_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every X-ray upload with its check and the model's result, after the stream has read all of them."""
    return classified_uploads(spark, run_xray_stream(spark, folder))
