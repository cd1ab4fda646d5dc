"""The batch intake jobs over every delivered form file.

Layout of the job's warehouse folder:

    catalog/batch_id=<b>        committed deliveries with their fingerprints
    patients/batch_id=<b>       new patients (consecutive PAT- ids)
    episodes/batch_id=<b>       new episodes (consecutive ids)
    ids/patients, ids/episodes  id ranges reserved by this and other jobs
    rejects/batch_id=<b>        quarantined lines
    events/batch_id=<b>         audit events of each run
    run_summaries/batch_id=<b>  counts of each run
    triage_predictions/, disease_predictions/batch_id=<b>  one record per new episode
    file_events/batch_id=<b>    CSV files rejected whole
    daily_metrics/report_date=  one row per UTC day

The batch id is a hash of the pending deliveries, so a job that stops part way
and is run again writes the same batch folders (overwriting its partial output)
and commits the catalog last. Rows of a batch that was never committed are
ignored by every reader. Deliveries whose file and fingerprint are already in
the catalog are skipped, so a second run on the same input adds nothing.
Identifier cells are dropped where the forms are read: no file holds them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import set_fingerprint
from ..operators import intake as ops
from ..operators.normalize import drop_identifiers, identifier_warning_events
from ..operators.validation import cross_field_warnings, distinct_lines, validate_split
from ..presets import clinical
from ..session import cut_lineage, new_run_dir, path_exists, store
from ..sources.claims import reserve_ids
from ..sources.csv_files import delivered_records, stored_records
from ..sources.tables import read_table
from .deliveries import csv_files
from .intake import lines
from .scoring import Models, prediction_records, registered_models, stored_scores


ORIGIN = ["source_file", "row_index", "submission_id"]


def _committed(spark: SparkSession, out_dir: str) -> DataFrame | None:
    path = f"{out_dir}/catalog"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _committed_rows(spark: SparkSession, out_dir: str, table: str,
                    committed: DataFrame | None) -> DataFrame | None:
    path = f"{out_dir}/{table}"
    if committed is None or not path_exists(spark, path):
        return None
    batches = committed.select("batch_id").distinct()
    return spark.read.parquet(path).join(batches, "batch_id", "left_semi")


def with_new_ids(typed: DataFrame, folder: str, out_dir: str, owner: str) -> DataFrame:
    """Forms with `pseudo_id` and `episode_id` above all ids stored in `folder`, numbered in order of arrival.

    The ids come from ranges that no other job writing to `out_dir` gets, so jobs may overlap.
    A job repeated after a stop gives the same ids.
    """
    spark, typed = typed.sparkSession, store(typed, "typed")  # read to count, to rank and to number
    count = typed.count()
    stored = {"patients": F.max(ops.pseudo_id_number(F.col("pseudo_id"))), "episodes": F.max("id")}
    patient, episode = (
        reserve_ids(spark, f"{out_dir}/ids/{table}", owner, count, read_table(spark, folder, table).agg(last).first()[0] or 0)
        for table, last in stored.items())
    numbered = ops.consecutive_ids(typed, F.lit(patient - 1).cast("long"))
    return store(numbered.withColumns({"pseudo_id": ops.format_pseudo_id(F.col("_id")),
                                       "episode_id": F.col("_n") + F.lit(episode - 1).cast("long")}).drop("_id", "_n"), "numbered")


def patient_rows(numbered: DataFrame, *lineage: Column) -> DataFrame:
    """New patients as stored, with the line or submission that each came from."""
    return numbered.select("pseudo_id", "edad", "sexo", "peso_kg", "altura_cm", "fumador", "embarazo", "enfermedades_cronicas",
                           *lineage, F.col("received_at").alias("created_at"), *ORIGIN)


def episode_rows(numbered: DataFrame, *lineage: Column) -> DataFrame:
    """New episodes as stored, with the line or submission that each came from."""
    return numbered.select(
        F.col("episode_id").alias("id"), F.col("pseudo_id").alias("paciente_pseudo_id"), F.col("received_at").alias("fecha_ingreso"),
        F.col("motivo_principal").alias("motivo"), "duracion_sintomas", "intensidad_dolor", "fiebre_subjetiva",
        "dificultad_respiratoria_subjetiva", "tos", "contacto_covid_reciente", "hora_envio", *lineage, *ORIGIN)


def _write(df: DataFrame, out_dir: str, table: str, batch_id: str) -> None:
    df.write.mode("overwrite").parquet(f"{out_dir}/{table}/batch_id={batch_id}")


def _refresh_daily(spark: SparkSession, out_dir: str, summary: DataFrame,
                   committed: DataFrame | None, batch_id: str, mode: str) -> None:
    """Derive the days of this batch anew from the run summaries of all committed batches and its own.

    Nothing is added to earlier figures, so a run that is repeated after a stop gives the same days.
    """
    _write(summary, out_dir, "run_summaries", batch_id)
    runs = spark.read.parquet(f"{out_dir}/run_summaries/batch_id={batch_id}")
    days = runs.select(F.to_date("received_at").alias("report_date")).distinct()
    earlier = _committed_rows(spark, out_dir, "run_summaries", committed)
    if earlier is not None:
        runs = runs.unionByName(earlier.filter(F.col("batch_id") != batch_id).select(*runs.columns))
    touched = ops.daily_metrics(runs, mode).join(days, "report_date", "left_semi")
    ops.overwrite_days(touched, f"{out_dir}/daily_metrics")


def _batch_id(pending: DataFrame, *cols: str) -> str | None:
    """A name for the set of pending deliveries, the same when they are tried again; None without any."""
    digest = pending.agg(set_fingerprint(F.xxhash64(*cols), F.xxhash64(F.lit("b"), *cols)).alias("d")).first()["d"]
    return hashlib.sha256(digest.encode()).hexdigest()[:16] if int(digest.split("-")[0]) else None


def intake_batch_all_job(spark: SparkSession, folder: str, out_dir: str,
                         mode: str = "replace", models: Models | None = None,
                         deliveries: DataFrame | None = None, forms: DataFrame | None = None) -> DataFrame:
    """Run the intake over every delivery under `folder`, or those named; returns one row per delivery.

    `forms` are lines from elsewhere to take in their place. New episodes are scored with `models`; without them their prediction records are pending.
    """
    forms = ops.as_text_cells(read_table(spark, folder, "intake_forms") if forms is None else forms)
    if deliveries is not None:
        forms = forms.join(deliveries, ops.DELIVERY, "left_semi")
    _, identifiers = drop_identifiers(forms)
    validated = store(validate_split(distinct_lines(ops.without_identifiers(forms))), "lines")
    catalog = ops.delivery_catalog(validated)
    committed = _committed(spark, out_dir)
    deliveries = cut_lineage(ops.mark_repeats(catalog, committed))
    counts = ops.run_counts(validated)
    pending = deliveries.filter(~F.col("skipped"))
    batch_id = _batch_id(pending, "source_file", "received_at", "fingerprint")
    if batch_id:
        loading = validated.join(pending.select(*ops.DELIVERY), ops.DELIVERY, "left_semi")
        if identifiers:
            warnings = identifier_warning_events(ops.identifier_counts(loading, identifiers), f"batch-{batch_id}")
            _write(warnings, out_dir, "identifier_events", batch_id)
        _load(spark, loading, committed, folder, out_dir, batch_id, mode, models)
        commit = pending.select("source_file", "received_at", "fingerprint", "lines",
                                F.current_timestamp().alias("committed_at"))
        _write(commit, out_dir, "catalog", batch_id)
    report = deliveries.join(counts, ops.DELIVERY, "left")
    inserted = F.when(F.col("skipped"), F.lit(0)).otherwise(F.col("valid")).cast("long")
    return report.select(*ops.DELIVERY, "records_in", "valid", "rejected", "skipped",
                         inserted.alias("patients_inserted"), inserted.alias("episodes_inserted"))


def stored_csv_intake_job(spark: SparkSession, root: str, folder: str, out_dir: str, glob: str = "*.csv",
                          models: Models | None = None) -> DataFrame:
    """Run the intake over the CSV files in storage under `root`; returns one row per file.

    Large files are read by many tasks. A file with a `reason` is rejected alone and noted
    in `file_events`. A file that an earlier run loaded is skipped until its content changes.
    """
    records = store(stored_records(spark, root, clinical.FORM_COLUMNS, glob), "csv-records")
    report = intake_batch_all_job(spark, folder, out_dir, models=models,
                                  forms=records.where("row_index is not null").drop("file_reason"))
    others = records.where("row_index is null").select(*ops.DELIVERY, F.col("file_reason").alias("reason"))
    unreadable = others.where("reason is not null")
    batch_id = _batch_id(unreadable, *ops.DELIVERY)
    if batch_id:
        _write(file_events(unreadable, ops.DELIVERY), out_dir, "file_events", batch_id)
    none = {c: F.lit(0).cast("long") for c in ("records_in", "valid", "rejected", "patients_inserted", "episodes_inserted")}
    return report.withColumn("reason", F.lit(None).cast("string")).unionByName(
        others.withColumns({**none, "skipped": F.lit(True)}))


def file_events(unreadable: DataFrame, key: list[str]) -> DataFrame:
    """One error event per file that was rejected whole, with its reason."""
    return unreadable.select(
        *key, F.lit("pipeline.file.rejected").alias("event"), F.lit("error").alias("level"),
        ops.run_id(*[F.col(c) for c in key]).alias("correlation_id"), F.col("received_at").alias("timestamp"),
        F.lit("pipeline").alias("service"), F.to_json(F.struct("source_file", "reason")).alias("payload"))


def _load(spark, judged, committed, folder, out_dir, batch_id, mode, models, key=ops.DELIVERY) -> None:
    """Everything that validated lines of new deliveries become: rejects, patients, episodes, predictions, metrics."""
    _write(ops.quarantine_rows(judged.filter(~F.col("valid")), key=key), out_dir, "rejects", batch_id)

    typed = judged.filter("valid").select(*key, "row_index", F.lit(None).cast("string").alias("submission_id"),
                                         *ops.typed_form_columns(judged))
    numbered = with_new_ids(typed, folder, out_dir, batch_id)
    run = ops.run_id(*[F.col(c) for c in key])
    lineage = [F.concat(F.lit("csv_batch:"), F.col("source_file")).alias("source"),
               F.col("received_at").alias("ingested_at"),
               F.concat(F.lit("pipeline:"), run).alias("processed_by")]
    _write(patient_rows(numbered, *lineage), out_dir, "patients", batch_id)
    _write(episode_rows(numbered, *lineage), out_dir, "episodes", batch_id)

    new = numbered.select(F.col("episode_id").alias("id"), F.col("pseudo_id").alias("paciente_pseudo_id"),
                          *clinical.FORM_COLUMNS, run.alias("correlation_id"), *lineage)
    records = prediction_records(stored_scores(spark, new, models), models)
    for table, rows in zip(("triage_predictions", "disease_predictions"), records):
        _write(rows, out_dir, table, batch_id)

    summary = ops.run_summary(ops.run_counts(judged, key), key)
    _write(ops.audit_events(summary, key=key, scored=models is not None), out_dir, "events", batch_id)
    _refresh_daily(spark, out_dir, summary, committed, batch_id, mode)


def intake_batch_all(spark: SparkSession, folder: str) -> DataFrame:
    """Batch intake of every delivered form file into a fresh warehouse folder."""
    out_dir = new_run_dir(spark, "intake")
    report = intake_batch_all_job(spark, folder, out_dir)
    return cut_lineage(report)


def default_delivery(ls: DataFrame) -> DataFrame:
    """The file with the most distinct lines (ties to the smallest path) and its first arrival."""
    per_file = ls.groupBy("source_file").agg(
        F.count_distinct("row_index").alias("_n"), F.min("received_at").alias("received_at"))
    best = per_file.agg(F.min_by(F.struct("source_file", "received_at"),
                                 F.struct(-F.col("_n"), F.col("source_file"))).alias("_b"))
    return best.select("_b.source_file", "_b.received_at")


def intake_batch_file(spark: SparkSession, folder: str, source_file: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Load one file delivery into the warehouse folder `out_dir`; returns its validated, typed forms.

    The delivery is the first of `source_file`, or of the file with the most lines.
    Loading it again adds nothing.
    """
    ls = lines(spark, folder)
    if source_file is None:
        target = default_delivery(ls)
    else:
        target = (ls.filter(F.col("source_file") == source_file)
                    .groupBy("source_file").agg(F.min("received_at").alias("received_at")))
    target = cut_lineage(target)
    intake_batch_all_job(spark, folder, out_dir or new_run_dir(spark, "intake"), deliveries=target)
    delivery = ls.join(F.broadcast(target), ops.DELIVERY, "left_semi")
    v = cross_field_warnings(validate_split(delivery).filter("valid"))
    return v.select("source_file", "row_index", *ops.typed_form_columns(v), "warning_count")


CSV_DELIVERY = [*ops.DELIVERY, "delivery_id"]


def csv_batch_intake_job(spark: SparkSession, deliveries: DataFrame, folder: str, out_dir: str,
                         models: Models | None = None, mode: str = "replace") -> DataFrame:
    """Run the intake over delivered CSV files; returns one row per file.

    Each file is parsed once, and of its columns only those of the form go on. An
    unreadable file is rejected alone, with an event; bytes that an earlier delivery
    or an earlier run brought are a duplicate and load nothing.
    """
    files = csv_files(deliveries)
    parsed, records_dir = deliveries.where(F.col("source_file").endswith(".csv")), new_run_dir(spark, "csv-records")
    parsed = delivered_records(parsed.withColumn("delivery", F.struct(*CSV_DELIVERY)), clinical.FORM_COLUMNS, "delivery")
    validate_split(parsed.select("delivery.*", "file_reason", "row_index", *clinical.FORM_COLUMNS)).write.parquet(records_dir)
    records = spark.read.parquet(records_dir)
    isrecord = F.col("row_index").isNotNull()
    counts = records.groupBy("delivery_id").agg(
        F.max("file_reason").alias("reason"), F.count("row_index").alias("records_in"),
        F.count_if(isrecord & F.col("valid")).alias("valid"), F.count_if(isrecord & ~F.col("valid")).alias("rejected"))
    committed, report = _committed(spark, out_dir), files.join(counts, "delivery_id")
    if committed is None:
        report = report.withColumns({"seen": F.lit(False), "noted": F.lit(False)})
    else:
        seen = committed.select("digest", F.lit(True).alias("seen")).distinct()
        noted = committed.select("delivery_id", F.lit(True).alias("noted")).distinct()
        report = report.join(seen, "digest", "left").join(noted, "delivery_id", "left").fillna(False, ["seen", "noted"])
    status = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("repeated") | F.col("seen"), "duplicate").otherwise("loaded")
    report = cut_lineage(report.withColumn("status", status))
    pending = report.where(~F.col("noted"))
    batch_id = _batch_id(pending, "delivery_id", "digest")
    if batch_id:
        _write(file_events(pending.where("status = 'rejected'"), CSV_DELIVERY), out_dir, "file_events", batch_id)
        loaded = pending.where("status = 'loaded'").select("delivery_id")
        _load(spark, records.where(isrecord).join(loaded, "delivery_id", "left_semi"), committed, folder, out_dir,
              batch_id, mode, models, CSV_DELIVERY)
        _write(pending.select(*CSV_DELIVERY, "digest", "status", F.current_timestamp().alias("committed_at")),
               out_dir, "catalog", batch_id)
    inserted = F.when(F.col("status") == "loaded", F.col("valid")).otherwise(0).cast("long")
    none = F.lit(0).cast("long")
    return report.select(
        "delivery_id", "source_file", "status", "reason", "records_in", "valid", "rejected",
        inserted.alias("patients_inserted"), inserted.alias("episodes_inserted"),
        (inserted if models else none).alias("triage_completed"), (none if models else inserted).alias("triage_pending"))


def csv_batch_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Batch intake of every delivered CSV file into a fresh warehouse folder, scored with the registered models."""
    return csv_batch_intake_job(spark, read_table(spark, folder, "csv_deliveries"), folder, new_run_dir(spark, "csv-intake"),
                                registered_models(spark, folder))
