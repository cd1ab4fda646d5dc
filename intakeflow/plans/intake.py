"""Intake queries over the raw `intake_forms` table.

Each function takes a session and the folder that holds the tables, and returns
a lazy DataFrame. Distinct lines are computed once per plan: rows equal in
(source_file, received_at, row_index) are copies of one line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import intake as ops
from ..operators.labeling import form_triage_label
from ..operators.normalize import (coerce_and_clamp as coerce_cells, drop_identifiers, identifier_report,
                                   identifier_warning_events,
                                   normalize_categories as normalize_cells, normalize_multivalue)
from ..operators.validation import (LINE_KEY, compact, cross_field_warnings, distinct_lines,
                                    pattern_reason_parts, validate_split, with_reasons)
from ..presets import clinical
from ..session import cut_lineage, new_run_dir, path_exists, store
from ..sources.tables import read_table


def raw_forms(spark: SparkSession, folder: str) -> DataFrame:
    """intake_forms with every cell read as text."""
    return ops.as_text_cells(read_table(spark, folder, "intake_forms"))


def lines(spark: SparkSession, folder: str, cells: Sequence[str] = clinical.FORM_COLUMNS) -> DataFrame:
    """Distinct intake lines (copies merged) with the named cells.

    Copies of a line agree in every cell, so only the cells in use are read and shuffled.
    """
    return distinct_lines(raw_forms(spark, folder).select(*LINE_KEY, *cells))


def validated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return validate_split(lines(spark, folder))


def private_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct, validated lines without identifier cells, with hashes to compare deliveries."""
    return validate_split(distinct_lines(ops.without_identifiers(raw_forms(spark, folder))))


def _stored(spark: SparkSession, rows: DataFrame, table: str, out_dir: str | None) -> DataFrame:
    """Append `rows` to a table under `out_dir` (a fresh folder by default) and read the table."""
    path = f"{out_dir or new_run_dir(spark, 'intake')}/{table}"
    ops.append_rows(rows, path)
    return spark.read.parquet(path)


def run_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Validated lines of deliveries that load (re-deliveries left out), without identifier cells.

    Re-deliveries are found from the hashes of the lines alone. They are few, so their lines are
    left out where the forms are read, and no delivery is gathered in one task however long it is.
    """
    forms = ops.without_identifiers(raw_forms(spark, folder))
    rows = forms.count()
    hashes = distinct_lines(forms.select(*LINE_KEY, *ops.HASHES), rows)
    repeats = ops.mark_repeats(ops.delivery_catalog(hashes)).filter("skipped").select(*ops.DELIVERY)
    delivered = forms.drop(*ops.HASHES, ops.IDENTIFIERS).dropna(subset=ops.DELIVERY)
    return validate_split(distinct_lines(delivered.join(repeats, ops.DELIVERY, "left_anti"), rows))


def intake_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Of the forms received, how many were rejected and why, and how urgent the rest are."""
    v = validated_lines(spark, folder)
    typed = v.select("valid", F.try_element_at("reasons", F.lit(1)).alias("first_reason"),
                     *ops.typed_form_columns(v))
    detail = F.when(F.col("valid"), form_triage_label()).otherwise(F.col("first_reason"))
    return (typed.select(F.when(F.col("valid"), "accepted").otherwise("rejected").alias("outcome"),
                         detail.alias("detail"))
                 .groupBy("outcome", "detail").agg(F.count(F.lit(1)).alias("lines")))


def validate_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required fields of each line as missing_field:<name>."""
    return with_reasons(lines(spark, folder, clinical.REQUIRED_FIELDS), "required").select(*LINE_KEY, "reasons")


def validate_numeric_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Type and inclusive-bound checks of the integer fields of each line."""
    return with_reasons(lines(spark, folder, clinical.INT_FIELDS), "numeric").select(*LINE_KEY, "reasons")


def validate_enum_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-domain checks of the coded fields of each line (exact, untrimmed)."""
    return with_reasons(lines(spark, folder, clinical.ENUM_FIELDS), "enum").select(*LINE_KEY, "reasons")


CORRELATION_ID_PATTERN = "online-[0-9a-f]{12}"


def validate_pattern_fields(spark: SparkSession, folder: str, case_insensitive: bool = False,
                            pattern: str = CORRELATION_ID_PATTERN) -> DataFrame:
    """Whole-value pattern check of web submission correlation ids."""
    ids = read_table(spark, folder, "web_forms").select("correlation_id").distinct()
    parts = pattern_reason_parts(F.col("correlation_id"), "correlation_id", pattern,
                                 case_insensitive)
    return ids.select("correlation_id", compact(parts).alias("reasons"))


def validate_and_split(spark: SparkSession, folder: str) -> DataFrame:
    """Valid flag and ordered reasons of each distinct line."""
    return validated_lines(spark, folder).select(*LINE_KEY, "valid", "reasons")


def validate_cross_field_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Warning rules on lines without field errors; they never reject."""
    v = validated_lines(spark, folder).filter("valid")
    w = cross_field_warnings(v)
    return w.select(*LINE_KEY, "warning_count",
                    F.col("failed_embarazo_masculino").alias("pregnant_male"), "warnings")


def coerce_and_clamp(spark: SparkSession, folder: str) -> DataFrame:
    """Model-ready integers of each line: null-like to null, truncate, default, clamp."""
    c = coerce_cells(lines(spark, folder, clinical.NUMERIC_FEATURES))
    return c.select(*LINE_KEY, "edad", "peso_kg", "altura_cm", "intensidad_dolor", "hora_envio")


def normalize_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical codes of the nine coded fields of each line."""
    n = normalize_cells(lines(spark, folder, list(clinical.CATEGORY_SYNONYMS)))
    return n.select(*LINE_KEY, *clinical.CATEGORY_SYNONYMS.keys())


def normalize_chronic_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean chronic-condition list of each line."""
    ls = lines(spark, folder, ["enfermedades_cronicas"])
    return ls.select(*LINE_KEY, normalize_multivalue(F.col("enfermedades_cronicas"))
                     .alias("enfermedades_cronicas"))


def drop_identifier_columns(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Identifier columns removed from intake data, with their non-null cell counts.

    Writes the table without them as `intake_forms` under `out_dir`, and one warning event per column.
    """
    out_dir, forms = out_dir or new_run_dir(spark, "intake"), read_table(spark, folder, "intake_forms")
    drop_identifiers(forms)[0].write.mode("overwrite").parquet(f"{out_dir}/intake_forms")
    report = cut_lineage(identifier_report(forms))
    ops.append_rows(identifier_warning_events(report), f"{out_dir}/identifier_events")
    return report


def file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery with its line count, content fingerprint and repeat flag."""
    cat = ops.mark_repeats(ops.delivery_catalog(distinct_lines(ops.without_identifiers(raw_forms(spark, folder)))))
    return cat.select(*ops.DELIVERY, "lines", "fingerprint", "first_delivery", "repeat")


def _run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every run: one aggregate per delivery, which also tells re-deliveries."""
    catalog = ops.delivery_catalog(private_lines(spark, folder), F.count_if("valid").alias("valid"))
    return ops.mark_repeats(catalog).filter(~F.col("skipped")).select(
        *ops.DELIVERY, F.col("lines").alias("records_in"), "valid", (F.col("lines") - F.col("valid")).alias("rejected"))


def intake_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: records in, valid, rejected, rejects stored, patients and episodes inserted."""
    return ops.run_summary(_run_counts(spark, folder))


def daily_intake_metrics(spark: SparkSession, folder: str, mode: str = "replace",
                         out_dir: str | None = None) -> DataFrame:
    """One metrics row per UTC day; by default the day's latest run replaces the counters.

    Overwrites only the days of these runs in `daily_metrics` under `out_dir`.
    """
    days = ops.daily_metrics(ops.run_summary(_run_counts(spark, folder)), mode)
    path = f"{out_dir or new_run_dir(spark, 'intake')}/daily_metrics"
    ops.overwrite_days(days, path)
    return spark.read.parquet(path).select(*days.columns)


def run_audit_events(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The stage events of each intake run, appended to the event log under `out_dir`."""
    ev = ops.audit_events(ops.run_summary(_run_counts(spark, folder)))
    return _stored(spark, ev, "events", out_dir).select(
        *ops.DELIVERY, "seq", "event", "level", "records", "correlation_id", "timestamp")


def reject_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every rejected line of a run with raw record, reasons and lineage, appended to `rejects`."""
    rejected = run_lines(spark, folder).filter(~F.col("valid"))
    q = _stored(spark, ops.quarantine_rows(rejected), "rejects", out_dir)
    return q.select("entity", "source_file", "received_at", "row_index", "raw_record",
                    "reject_reason", "reject_reasons", "severity")


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per reason and UTC day, with their share of the day's lines.

    One pass: every line contributes a day-total marker plus each of its
    distinct reasons; one aggregate counts both, and the day total reaches its
    reasons through a window over the (small) per-day groups, with no join.
    """
    marker = F.lit("\u0000lines")
    v = validated_lines(spark, folder)
    tagged = v.select(F.to_date("received_at").alias("report_date"),
                      F.explode(F.concat(F.array(marker), F.array_distinct("reasons")))
                      .alias("reason"))
    counts = tagged.groupBy("report_date", "reason").agg(F.count(F.lit(1)).alias("lines"))
    day = F.max(F.when(F.col("reason") == marker, F.col("lines"))).over(
        Window.partitionBy("report_date"))
    return (counts.withColumn("_day_lines", day).filter(F.col("reason") != marker)
                  .select("report_date", "reason", "lines",
                          (F.col("lines") / F.col("_day_lines")).alias("share")))


def reject_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of each loaded file per reason, with their share of the file's lines.

    Runs as in the run summary (re-deliveries left out); a reason counts once
    per line. Finds files whose content degrades.
    """
    v = store(run_lines(spark, folder).select("source_file", "valid", "reasons"), "judged")
    per_file = v.groupBy("source_file").agg(F.count(F.lit(1)).alias("_file_lines"))
    reasons = (v.filter(~F.col("valid"))
                .select("source_file", F.explode(F.array_distinct("reasons")).alias("reason"))
                .groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines")))
    return (reasons.join(per_file, "source_file")
                   .select("source_file", "reason", "lines",
                           (F.col("lines") / F.col("_file_lines")).alias("share")))


def _stored_max(df: DataFrame, value) -> DataFrame:
    return df.agg(F.coalesce(F.max(value), F.lit(0)).cast("long").alias("_start"))


def pseudo_id_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive PAT- pseudonyms for new valid lines, after the highest stored one."""
    valid = store(run_lines(spark, folder).filter("valid").select(*LINE_KEY), "valid")
    start = _stored_max(read_table(spark, folder, "patients"),
                        ops.pseudo_id_number(F.col("pseudo_id")))
    numbered = ops.consecutive_ids(valid.crossJoin(F.broadcast(start)), F.col("_start"))
    return numbered.select(*LINE_KEY, ops.format_pseudo_id(F.col("_id")).alias("pseudo_id"))


def append_episodes_with_ids(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """New episodes with consecutive ids after the stored maximum, appended to `episodes`."""
    valid = run_lines(spark, folder).filter("valid")
    start = _stored_max(read_table(spark, folder, "episodes"), F.col("id"))
    typed = store(valid.select(*LINE_KEY, *ops.typed_form_columns(valid)), "valid")
    numbered = ops.consecutive_ids(typed.crossJoin(F.broadcast(start)), F.col("_start"))
    episodes = numbered.select(F.col("_id").alias("id"), "source_file", "row_index",
                               F.col("received_at").alias("fecha_ingreso"),
                               F.col("motivo_principal").alias("motivo"),
                               "intensidad_dolor", "hora_envio")
    return _stored(spark, episodes, "episodes", out_dir)


def split_patient_episode(spark: SparkSession, folder: str) -> DataFrame:
    """A patient row and an episode row per valid line of a run, stamped with lineage."""
    valid = run_lines(spark, folder).filter("valid")
    typed = valid.select(*LINE_KEY, *ops.typed_form_columns(valid))
    processed_by = F.concat(F.lit("pipeline:"), ops.run_id(F.col("source_file"),
                                                             F.col("received_at")))
    out = ops.split_patient_episode(typed, processed_by)
    return out.select("source_file", "row_index", "received_at", "kind", "source", "ingested_at",
                      "attributes")


def load_patients_first_wins(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Patients sent by another centre whose key is new, appended to `patients` under `out_dir`.

    Of several rows with one key the first sent wins. Stored patients are never
    changed, and loading the same batch again inserts nothing.
    """
    batch, stored = read_table(spark, folder, "patient_imports"), read_table(spark, folder, "patients")
    path = f"{out_dir or new_run_dir(spark, 'intake')}/patients"
    keys = stored.select("pseudo_id")
    if path_exists(spark, path):
        keys = keys.unionByName(spark.read.parquet(path).select("pseudo_id"))
    new = cut_lineage(ops.load_first_wins(batch, keys, "pseudo_id", ["import_id"]))
    lineage = {"ingested_at": F.col("received_at"), "created_at": F.col("received_at"),
               "processed_by": F.concat(F.lit("import:"), "source")}
    ops.append_rows(new.withColumns(lineage).select(*stored.columns), path)
    return new.select("pseudo_id", "import_id", "edad", "sexo", "attempted", "inserted")
