"""Online intake: web submissions processed as a stream.

Each micro-batch lands the raw submissions, applies the form contract and validation, and
keeps one outcome per submission: that of its earliest arrival. Rejects are quarantined,
accepted forms become a patient and an episode and are scored.

Submissions may arrive in any order. When an earlier arrival of a known one turns up, it is
judged anew, its rows are written like those of a new submission, and the ones written
before are withdrawn: `withdrawals` names the arrival that no longer counts. `live_rows`
reads a table without withdrawn rows.

Tables are written under `batch_id=online-<n>` folders with overwrite, so a micro-batch that
is repeated after a stop replaces its own output. It counts once its outcomes are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.batch import episode_rows, patient_rows, with_new_ids
from ..plans.online import apply_form_contract, first_submissions, landing_rows
from ..plans.scoring import prediction_records, registered_models, stored_scores
from ..presets import clinical
from ..session import new_run_dir, path_exists
from ..sources.tables import read_table, table_stream
from ..sources.webforms import parse_object
from .keyed import KeyedTable

OUTCOME_COLUMNS = ["correlation_id", "received_at", "accepted", "reasons", "outcome"]
OUTCOME_SCHEMA = "correlation_id string, received_at timestamp, accepted boolean, reasons array<string>, outcome string"
WEB_SOURCE = "formulario_web"


def outcomes(contracted: DataFrame, scored: bool = False) -> DataFrame:
    """Outcome per submission: rejected, or completed/pending_triage after scoring."""
    done = F.lit("completed" if scored else "pending_triage")
    return contracted.withColumn(
        "outcome", F.when(F.col("accepted"), done).otherwise(F.lit("rejected")))


def batch_outcomes(spark: SparkSession, folder: str, scored: bool = False) -> DataFrame:
    """The outcome table computed in one batch pass over the whole table."""
    subs = first_submissions(read_table(spark, folder, "web_forms"))
    return outcomes(apply_form_contract(subs), scored).select(*OUTCOME_COLUMNS)


def outcome_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/outcomes", "correlation_id")


def quarantined(rejected: DataFrame) -> DataFrame:
    """Rejected submissions with their reasons and the form's own fields; other fields may name the patient."""
    fields = F.map_filter(parse_object(F.col("payload")), lambda name, value: name.isin(*clinical.FORM_COLUMNS) & value.isNotNull())
    return rejected.select(
        F.lit("paciente").alias("entity"), F.lit(WEB_SOURCE).alias("source_file"), "received_at",
        F.lit(None).cast("long").alias("row_index"), fields.alias("raw_record"),
        F.try_element_at("reasons", F.lit(1)).alias("reject_reason"), F.col("reasons").alias("reject_reasons"),
        F.lit("error").alias("severity"), "correlation_id")


def run_online_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None, models=None) -> str:
    """Process every available submission, then stop; restart resumes from the checkpoint.

    `models` come from `registered_models`; without them accepted forms stay pending_triage.
    """
    out_dir = out_dir or new_run_dir(spark, "online-intake")
    table = outcome_table(spark, out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, name: str, *parts: str) -> None:
            rows.write.mode("overwrite").partitionBy(*parts).parquet(f"{out_dir}/{name}/batch_id=online-{batch_id}")

        batch = batch.select("correlation_id", "received_at", "payload").persist()
        write(landing_rows(batch), "raw", "year", "month", "day")
        firsts = first_submissions(batch)
        parts = table.touched(firsts)
        known = table.read(batch_id, parts)
        known = spark.createDataFrame([], OUTCOME_SCHEMA) if known is None else known.select(*OUTCOME_COLUMNS)
        firsts = firsts.join(known.select("correlation_id", F.col("received_at").alias("known_at")), "correlation_id", "left")
        changed = firsts.where("known_at is null or received_at < known_at")
        changed = outcomes(apply_form_contract(changed), models is not None).persist()
        write(changed.where("known_at is not null").select("correlation_id", F.col("known_at").alias("received_at")), "withdrawals")
        write(quarantined(changed.where("not accepted")), "rejects")
        _load(changed.where("accepted"), folder, out_dir, batch_id, models, write)
        rest = known.join(changed.select("correlation_id"), "correlation_id", "left_anti")
        table.replace(batch_id, parts, rest.unionByName(changed.select(*OUTCOME_COLUMNS)))
        changed.unpersist()
        batch.unpersist()

    query = (table_stream(spark, folder, "web_forms", max_files_per_trigger)
             .writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out_dir


def _load(accepted: DataFrame, folder: str, out_dir: str, batch_id: int, models, write) -> None:
    """Patients, episodes and prediction records of accepted submissions."""
    forms = accepted.select(F.lit(WEB_SOURCE).alias("source_file"), "received_at", F.lit(None).cast("long").alias("row_index"),
                            F.col("correlation_id").alias("submission_id"), *clinical.FORM_COLUMNS)
    numbered = with_new_ids(forms, folder, out_dir, f"online-{batch_id}")
    lineage = [F.lit(f"online:{WEB_SOURCE}").alias("source"), F.col("received_at").alias("ingested_at"),
               F.concat(F.lit("pipeline:"), "submission_id").alias("processed_by")]
    write(patient_rows(numbered, *lineage), "patients")
    write(episode_rows(numbered, *lineage), "episodes")
    scored = stored_scores(accepted.sparkSession, numbered.select(
        F.col("episode_id").alias("id"), F.col("pseudo_id").alias("paciente_pseudo_id"), *clinical.FORM_COLUMNS,
        F.col("submission_id").alias("correlation_id"), *lineage), models)
    for name, rows in zip(("triage_predictions", "disease_predictions"), prediction_records(scored, models)):
        write(rows, name)


def live_rows(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Rows of a table under `out_dir` from complete batches of all jobs, less those withdrawn since."""
    done = [f"online-{b}" for b in outcome_table(spark, out_dir).batches()]
    complete = spark.createDataFrame([(b,) for b in done], "batch_id string")
    if path_exists(spark, f"{out_dir}/catalog"):
        complete = complete.unionByName(spark.read.parquet(f"{out_dir}/catalog").select(F.col("batch_id").cast("string")).distinct())
    rows = spark.read.parquet(f"{out_dir}/{name}").withColumn("batch_id", F.col("batch_id").cast("string")).join(complete, "batch_id", "left_semi")
    if not done:
        return rows
    gone = spark.read.parquet(*(f"{out_dir}/withdrawals/batch_id={b}" for b in done))
    key = "submission_id" if "submission_id" in rows.columns else "correlation_id"
    at = "received_at" if "received_at" in rows.columns else "ingested_at"
    return rows.join(gone.select(F.col("correlation_id").alias(key), F.col("received_at").alias(at)), [key, at], "left_anti")


def current_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    found = outcome_table(spark, out_dir).read()
    return spark.createDataFrame([], OUTCOME_SCHEMA) if found is None else found.select(*OUTCOME_COLUMNS)


def intake_online_stream(spark: SparkSession, folder: str, score: bool = True) -> DataFrame:
    """One outcome per web submission after the stream has read everything available.

    With `score`, the current registered models score accepted forms as they arrive ('completed').
    """
    models = registered_models(spark, folder) if score else None
    return current_outcomes(spark, run_online_stream(spark, folder, models=models))
