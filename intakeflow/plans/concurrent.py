"""File deliveries and web submissions loaded at the same time into the same tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..streaming.online_intake import live_rows, run_online_stream
from .batch import intake_batch_all_job


def concurrent_intake(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One row per loaded form with its new patient and episode, read from the tables both jobs wrote.

    Both take their ids from ranges reserved under `out_dir`, so neither waits for the other
    and no id occurs twice. A second run, also after a stop, loads nothing twice.
    """
    out_dir = out_dir or new_run_dir(spark, "intake")
    with ThreadPoolExecutor(2) as jobs:
        for job in [jobs.submit(intake_batch_all_job, spark, folder, out_dir), jobs.submit(run_online_stream, spark, folder, out_dir)]:
            job.result()
    patients = live_rows(spark, out_dir, "patients").select("pseudo_id", "edad", "sexo")
    episodes = live_rows(spark, out_dir, "episodes").withColumnRenamed("paciente_pseudo_id", "pseudo_id")
    return episodes.join(patients, "pseudo_id").select(
        "source_file", F.col("fecha_ingreso").alias("received_at"), "row_index", F.col("submission_id").alias("correlation_id"),
        "pseudo_id", F.col("id").alias("episode_id"), "edad", "sexo")
