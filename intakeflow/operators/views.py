"""Read views over patients, episodes and the prediction logs.

"Latest per key" is an aggregate (`max_by` over a total order) rather than a
window, so a patient with a huge history is reduced by partial aggregation
instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.decisions import differential_topk, severity_argmax
from ..presets import clinical


def latest_per_key(df: DataFrame, key: str, order: list[str], fields: list[str],
                   count_as: str | None = None) -> DataFrame:
    """One row per key with the fields of its greatest row by `order` (a total order)."""
    aggs = [F.max_by(F.struct(*fields), F.struct(*order)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    g = df.groupBy(key).agg(*aggs)
    return g.select(key, *[F.col(f"_latest.{f}").alias(f) for f in fields],
                    *([count_as] if count_as else []))


def latest_episode(episodes: DataFrame) -> DataFrame:
    """Each patient key's latest episode (greatest fecha_ingreso, ties to greatest id)."""
    return latest_per_key(episodes, "paciente_pseudo_id", ["fecha_ingreso", "id"],
                          ["id", "fecha_ingreso", "motivo"], count_as="episode_count")


def triage_decision(probabilities: Column):
    return severity_argmax(probabilities, clinical.TRIAGE_PROBABILITY_KEYS,
                           clinical.TRIAGE_SEVERITY_ASC, clinical.TRIAGE_TIE_TOLERANCE)


def with_triage_decision(df: DataFrame, prob_col: str = "probabilities") -> DataFrame:
    predicted, p_max = triage_decision(F.col(prob_col))
    return (df.withColumn("predicted_class", predicted)
              .withColumn("max_probability", p_max)
              .withColumn("low_confidence", p_max < F.lit(clinical.TRIAGE_LOW_CONFIDENCE)))


def with_differential(df: DataFrame, scores_col: str = "scores") -> DataFrame:
    kept = differential_topk(F.col(scores_col), clinical.DIFFERENTIAL_RATIO,
                             clinical.DIFFERENTIAL_MAX)
    return (df.withColumn("_kept", kept)
              .withColumn("differential", F.transform("_kept", lambda e: e["label"]))
              .withColumn("probabilities", F.transform("_kept", lambda e: e["probability"]))
              .withColumn("top_label", F.get("differential", 0))
              .withColumn("top_probability", F.get("probabilities", 0))
              .withColumn("low_confidence",
                          F.col("top_probability") < F.lit(clinical.DIFFERENTIAL_LOW_CONFIDENCE))
              .drop("_kept"))


def latest_predictions(triage: DataFrame, disease: DataFrame) -> DataFrame:
    """Newest record per (task, patient) of both logs, with the patient's record count."""
    fields = ["prediction_id", "ingested_at", "status", "model_version"]
    order = ["ingested_at", "prediction_id"]
    t = latest_per_key(triage.withColumnRenamed("triage_status", "status"),
                       "patient_pseudo_id", order, fields, "records")
    d = latest_per_key(disease.withColumnRenamed("inference_status", "status"),
                       "patient_pseudo_id", order, fields, "records")
    return (t.withColumn("task", F.lit("triage"))
             .unionByName(d.withColumn("task", F.lit("disease"))))


def overview(patients: DataFrame, episodes: DataFrame, triage: DataFrame,
             disease: DataFrame) -> DataFrame:
    """Every patient with latest episode, latest triage decision and top condition."""
    ep = latest_episode(episodes).withColumnRenamed("paciente_pseudo_id", "pseudo_id")
    order = ["ingested_at", "prediction_id"]
    t = latest_per_key(triage, "patient_pseudo_id", order,
                       ["probabilities", "triage_status"])
    t = with_triage_decision(t).select(F.col("patient_pseudo_id").alias("pseudo_id"),
                                       F.col("predicted_class").alias("triage_class"),
                                       "triage_status")
    d = latest_per_key(disease, "patient_pseudo_id", order, ["scores"])
    d = with_differential(d).select(F.col("patient_pseudo_id").alias("pseudo_id"),
                                    F.col("top_label").alias("disease_top_label"),
                                    F.col("top_probability").alias("disease_top_probability"))
    return (patients.select("pseudo_id", "edad", "sexo", "ingested_at")
            .join(ep.select("pseudo_id", "fecha_ingreso", "motivo"), "pseudo_id", "left")
            .join(t, "pseudo_id", "left")
            .join(d, "pseudo_id", "left"))
