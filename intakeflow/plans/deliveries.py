"""Queries over intake files as their sites deliver them (`csv_deliveries`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.validation import validate_split
from ..presets import clinical
from ..session import cut_lineage
from ..sources.csv_files import delivered_records
from ..sources.tables import read_table

ORDER = ["received_at", "delivery_id"]


def csv_files(deliveries: DataFrame) -> DataFrame:
    """Deliveries of `.csv` files with the digest of their bytes, and `repeated`: an earlier one has the same."""
    files = deliveries.where(F.col("source_file").endswith(".csv")).withColumn("digest", F.sha2(F.coalesce("content", F.lit(b"")), 256))
    firsts = files.groupBy("digest").agg(F.min_by("delivery_id", F.struct(*ORDER)).alias("first"))
    return files.select("delivery_id", "source_file", "received_at", "length", "digest").join(firsts, "digest").select(
        "delivery_id", "source_file", "received_at", "length", "digest", (F.col("delivery_id") != F.col("first")).alias("repeated"))


def reason_counts(deliveries: DataFrame) -> DataFrame:
    """Per delivery and reason: how many records have it. The reason null counts all records.

    A file rejected whole has its own reason, in `file_reason`, and no records.
    """
    files = deliveries.where(F.col("source_file").endswith(".csv"))
    judged = validate_split(delivered_records(files, clinical.FORM_COLUMNS))
    isrecord = F.col("row_index").isNotNull()
    reasons = F.concat(F.array(F.lit(None).cast("string")), F.when(isrecord, F.array_distinct("reasons")).otherwise(F.array()))
    return judged.select("delivery_id", "file_reason", isrecord.alias("record"), F.explode(reasons).alias("reason")).groupBy(
        "delivery_id", "file_reason", "reason").agg(F.count_if("record").alias("records"))


def ingest_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered CSV file: loaded, duplicate or rejected (and why), and its number of records."""
    deliveries = read_table(spark, folder, "csv_deliveries")
    files = deliveries.where(F.col("source_file").endswith(".csv"))
    counts = delivered_records(files, []).groupBy("delivery_id").agg(
        F.max("file_reason").alias("reason"), F.count("row_index").alias("records"))
    status = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("repeated"), "duplicate").otherwise("loaded")
    return csv_files(deliveries).join(counts, "delivery_id").select(
        "delivery_id", "source_file", "received_at", "length", status.alias("status"), "reason", "records")


def intake_source_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rejected records per delivery and reason, against all earlier deliveries of the same file.

    Finds files that degrade. Repeats of the same bytes are left out. The windows run
    over counts, one row per delivery and reason, never over records.
    """
    deliveries = read_table(spark, folder, "csv_deliveries")
    counts = cut_lineage(csv_files(deliveries).join(reason_counts(deliveries), "delivery_id")
                         .where(~F.col("repeated") | F.col("file_reason").isNotNull()))
    before = Window.partitionBy("source_file").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.where("reason is null").select(
        "delivery_id", "source_file", "received_at", "file_reason", "records", F.sum("records").over(before).alias("earlier"))
    same = Window.partitionBy("source_file", "reason").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    found = counts.where("reason is not null").select(
        "delivery_id", "reason", F.col("records").alias("rejected"), F.coalesce(F.sum("records").over(same), F.lit(0)).alias("had"))
    whole = totals.where("file_reason is not null").select(
        "delivery_id", F.col("file_reason").alias("reason"), F.lit(0).cast("long").alias("rejected"), F.lit(0).cast("long").alias("had"))
    share = F.when(F.col("file_reason").isNotNull(), 1.0).otherwise(F.try_divide("rejected", "records"))
    return totals.join(found.unionByName(whole), "delivery_id").select(
        "delivery_id", "source_file", "received_at", "reason", "records", "rejected", share.alias("share"),
        F.try_divide("had", "earlier").alias("baseline_share")).withColumn("worse", F.col("share") > F.col("baseline_share"))
