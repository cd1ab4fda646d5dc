"""Scoring with the registered models, and the prediction logs.

Forms are scored once and stored; the urgency log and the condition log are both
written from the stored rows. Without models the records are pending, and
`rescore_outdated_episodes` finds them later.
"""

from __future__ import annotations

import math
import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import models as ops
from ..operators.labeling import form_triage_label
from ..operators.views import with_differential, with_triage_decision
from ..presets import clinical
from ..session import new_run_dir, path_exists
from ..sources.tables import read_table
from .models import TRIAGE_KEYS, SavedModel, current_model, disease_training_run, model_store, triage_training_run
from .views import model_input_assembly, rescore_reason

SNAPSHOT = ["edad", "sexo", "motivo_principal", "duracion_sintomas", "intensidad_dolor", "fiebre_subjetiva",
            "dificultad_respiratoria_subjetiva", "tos", "contacto_covid_reciente", "enfermedades_cronicas", "hora_envio"]
LINEAGE = ["correlation_id", "source", "ingested_at", "processed_by"]


class Models(NamedTuple):
    """The two models that score a form."""

    triage: SavedModel
    disease: SavedModel


def registered_models(spark: SparkSession, folder: str) -> Models:
    """The current models of the tables in `folder`; a task without one is trained first."""
    store = model_store(spark, folder)
    found = []
    for task, train in (("triage", triage_training_run), ("disease", disease_training_run)):
        model = current_model(spark, store, task)
        if model is None:
            train(spark, folder, store)
            model = current_model(spark, store, task)
        found.append(model)
    return Models(*found)


def score_forms(forms: DataFrame, models: Models | None) -> DataFrame:
    """Add triage_probabilities, predicted_class, scores and differential; all null without models."""
    if models is None:
        kinds = {"triage_probabilities": "map<string,double>", "predicted_class": "string",
                 "scores": "map<string,double>", "differential": "array<string>"}
        return forms.withColumns({name: F.lit(None).cast(kind) for name, kind in kinds.items()})
    urgency = with_triage_decision(ops.predict(
        models.triage.forest, ops.encode(forms, models.triage.encoder), clinical.TRIAGE_LABELS, TRIAGE_KEYS))
    urgency = urgency.select(*forms.columns, F.col("probabilities").alias("triage_probabilities"), "predicted_class")
    conditions = ops.predict(models.disease.forest, ops.encode(urgency, models.disease.encoder), clinical.DISEASE_LABELS)
    return with_differential(conditions.withColumnRenamed("probabilities", "scores")).select(
        *urgency.columns, "scores", "differential")


def stored_scores(spark: SparkSession, forms: DataFrame, models: Models | None) -> DataFrame:
    """Scored forms, written once and read back.

    `inference_time_ms` is the run's time divided by its forms, rounded up. Forms pack so well that
    Spark would read many thousands in one task, so they are dealt out to every core to be scored.
    """
    path, started = new_run_dir(spark, "scored"), time.perf_counter()
    if models:
        forms = forms.repartition(spark.sparkContext.defaultParallelism, "id")
    score_forms(forms, models).write.parquet(path)
    elapsed, scored = time.perf_counter() - started, spark.read.parquet(path)
    return scored.withColumn("inference_time_ms", F.lit(math.ceil(1000 * elapsed / max(scored.count(), 1))))


def prediction_records(scored: DataFrame, models: Models | None) -> tuple[DataFrame, DataFrame]:
    """Urgency and condition records of scored episodes, which carry id, patient and lineage."""
    key = F.sha2(F.concat_ws("|", "correlation_id", F.col("id").cast("string")), 256)
    episode = [F.substring(key, 1, 24).alias("prediction_id"), F.col("paciente_pseudo_id").alias("patient_pseudo_id"),
               F.col("id").alias("admission_id"), F.struct(*SNAPSHOT).alias("ficha_snapshot")]
    triage, disease = models or (None, None)

    def made_by(model: SavedModel | None):
        return F.lit(model and model.version).cast("string").alias("model_version")

    return (scored.select(*episode, F.col("triage_probabilities").alias("probabilities"), "predicted_class", made_by(triage),
                          "inference_time_ms", F.lit("completed" if triage else "pending_triage").alias("triage_status"), *LINEAGE),
            scored.select(*episode, "scores", "differential", made_by(disease), "inference_time_ms",
                          F.lit("completed" if disease else "pending_disease").alias("inference_status"), *LINEAGE))


def score_episodes(spark: SparkSession, inputs: DataFrame, models: Models | None, out_dir: str) -> DataFrame:
    """Score rows of `model_input_assembly` and append their records to both logs under `out_dir`."""
    run = f"scoring-{uuid.uuid4().hex}"
    scored = stored_scores(spark, inputs.withColumns({
        "correlation_id": F.lit(run), "source": F.lit("batch_scoring"), "ingested_at": F.current_timestamp(),
        "processed_by": F.lit(f"pipeline:{run}")}), models)
    for table, records in zip(("triage_predictions", "disease_predictions"), prediction_records(scored, models)):
        records.write.mode("append").parquet(f"{out_dir}/{table}")
    return scored


def episode_scoring_batch(spark: SparkSession, folder: str, models_available: bool = True,
                          out_dir: str | None = None) -> DataFrame:
    """Both model results per episode, as appended to the prediction logs; all pending without models."""
    models = registered_models(spark, folder) if models_available else None
    scored = score_episodes(spark, model_input_assembly(spark, folder), models, out_dir or new_run_dir(spark, "scoring"))
    return scored.select(
        F.col("id").alias("admission_id"), F.col("paciente_pseudo_id").alias("patient_pseudo_id"),
        F.lit("completed" if models else "pending_triage").alias("triage_status"),
        F.lit("completed" if models else "pending_disease").alias("disease_status"),
        F.col("triage_probabilities").alias("probabilities"), "predicted_class", "differential")


def rescore_outdated_episodes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score the episodes whose latest urgency record is missing, pending or from an older model.

    Shows the class before and after. Records already appended under `out_dir`
    count, so a second run with the same model and folder finds nothing to do.
    """
    out_dir, models = out_dir or new_run_dir(spark, "rescoring"), registered_models(spark, folder)
    fields = ["admission_id", "prediction_id", "ingested_at", "triage_status", "model_version", "probabilities"]
    log = read_table(spark, folder, "triage_predictions").select(*fields)
    if path_exists(spark, f"{out_dir}/triage_predictions"):
        log = log.unionByName(spark.read.parquet(f"{out_dir}/triage_predictions").select(*fields))
    order, done = F.struct("ingested_at", "prediction_id"), F.col("triage_status") == "completed"
    latest = log.where("admission_id is not null").groupBy(F.col("admission_id").alias("id")).agg(
        F.max_by(F.struct("triage_status", "model_version"), order).alias("last"),
        F.max_by("probabilities", F.when(done, order)).alias("probabilities"))
    before = with_triage_decision(latest).select("id", "last.*", F.col("predicted_class").alias("previous_class"))
    due = model_input_assembly(spark, folder).join(before, "id", "left").withColumn(
        "reason", rescore_reason(models.triage.version)).where("reason is not null").drop("triage_status", "model_version")
    changed = F.col("previous_class").isNotNull() & (F.col("previous_class") != F.col("predicted_class"))
    return score_episodes(spark, due, models, out_dir).select(
        "id", "paciente_pseudo_id", "reason", "previous_class", F.col("triage_probabilities").alias("probabilities"),
        "predicted_class", changed.alias("changed"), F.lit(models.triage.version).alias("model_version"))


def rule_agreement(scored: DataFrame) -> DataFrame:
    """Share of scored forms whose predicted class equals the triage rule label."""
    return scored.agg(F.avg((F.col("predicted_class") == form_triage_label()).cast("double")).alias("agreement"))
