"""Reports for the hospital: the day's figures, and urgent cases missed per patient group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.intake import overwrite_days
from ..operators.labeling import triage_label
from ..operators.views import triage_decision
from ..presets import clinical
from ..session import new_run_dir
from ..sources.tables import read_table
from .intake import validated_lines

UNKNOWN = "unknown"
REPORT_COUNTS = [
    "xrays_received", "predictions_alta", "predictions_media", "predictions_baja", "predictions_pending",
    "episodes_loaded", "lines_received", "lines_rejected", "alerts_raised"]


def daily_operations(spark: SparkSession, folder: str, time_zone: str = "Europe/Madrid") -> DataFrame:
    """One row per calendar day in `time_zone` with the counts of everything that happened on it.

    Each table gives rows of (day, counts); one aggregate adds them up, so no table
    is joined and a busy day is summed where its rows are read.
    """

    def items(rows: DataFrame, at: str, **counts: Column) -> DataFrame:
        return rows.select(F.to_date(F.from_utc_timestamp(at, time_zone)).alias("report_date"),
                           *[counts.get(c, F.lit(0)).cast("long").alias(c) for c in REPORT_COUNTS])

    one = F.lit(1)
    predicted, _ = triage_decision(F.col("probabilities"))
    parts = [
        items(read_table(spark, folder, "xray_uploads"), "received_at", xrays_received=one),
        items(read_table(spark, folder, "triage_predictions"), "ingested_at",
              predictions_pending=F.col("probabilities").isNull(),
              **{f"predictions_{key}": F.coalesce(predicted == label, F.lit(False))
                 for key, label in clinical.TRIAGE_PROBABILITY_KEYS.items()}),
        items(read_table(spark, folder, "episodes"), "ingested_at", episodes_loaded=one),
        items(validated_lines(spark, folder), "received_at", lines_received=one, lines_rejected=~F.col("valid")),
        items(read_table(spark, folder, "alerts"), "created_at", alerts_raised=one),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together.groupBy("report_date").agg(*[F.sum(c).alias(c) for c in REPORT_COUNTS])


def daily_operations_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The daily report, stored per day under `out_dir`; a rerun replaces the days it covers."""
    path = f"{out_dir or new_run_dir(spark, 'reports')}/daily_operations"
    overwrite_days(daily_operations(spark, folder), path)
    return spark.read.parquet(path).select("report_date", *REPORT_COUNTS)


def age_band(age: Column) -> Column:
    return F.when(age < 18, "0-17").when(age < 65, "18-64").when(age >= 65, "65+")


def subgroup_audit(predictions: DataFrame, patients: DataFrame) -> DataFrame:
    """Agreement of urgency decisions with the triage rules, per model version and patient group.

    Every scored record counts once under sex, age band, pregnancy and chronic
    conditions; what is not known counts as `unknown`. Records are counted per
    patient before patients are joined, so a patient with a long history is one row.
    """
    form = {name: F.col(f"ficha_snapshot.{name}") for name in (
        "motivo_principal", "intensidad_dolor", "edad", "fiebre_subjetiva", "dificultad_respiratoria_subjetiva",
        "tos", "contacto_covid_reciente", "enfermedades_cronicas")}
    predicted, _ = triage_decision(F.col("probabilities"))
    judged = predictions.where(F.col("probabilities").isNotNull()).select(
        "model_version", F.col("patient_pseudo_id").alias("pseudo_id"), F.col("ficha_snapshot.sexo").alias("sexo"),
        age_band(form["edad"]).alias("age_band"), predicted.alias("predicted"), triage_label(*form.values()).alias("expected"))
    urgent = F.col("expected") == clinical.TRIAGE_SEVERITY_ASC[-1]
    agreed = F.col("predicted").eqNullSafe(F.col("expected"))
    counted = judged.groupBy("model_version", "pseudo_id", "sexo", "age_band").agg(
        F.count("*").alias("records"), F.count_if(agreed).alias("agreed"),
        F.count_if(urgent).alias("urgent"), F.count_if(urgent & ~agreed).alias("missed"))
    chronic = F.exists("enfermedades_cronicas", lambda code: code != clinical.CHRONIC_NONE)
    known = patients.select("pseudo_id", "embarazo", F.when(F.col("enfermedades_cronicas").isNotNull(), F.when(
        chronic, "yes").otherwise("no")).alias("chronic"))
    groups = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.coalesce(F.col(name), F.lit(UNKNOWN)).alias("value"))
        for name in ("sexo", "age_band", "embarazo", "chronic")]))
    sums = ["records", "agreed", "urgent", "missed"]
    return (counted.join(known, "pseudo_id", "left").select("model_version", groups.alias("of"), *sums)
            .groupBy("model_version", "of.dimension", "of.value").agg(*[F.sum(c).alias(c) for c in sums])
            .withColumn("missed_share", F.try_divide("missed", "urgent")))


def triage_subgroup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Patient groups whose urgent cases the urgency model misses."""
    return subgroup_audit(read_table(spark, folder, "triage_predictions"), read_table(spark, folder, "patients"))
