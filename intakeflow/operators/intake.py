"""Intake runs: deliveries, typing, run counts, audit events and quarantine rows.

A delivery is the set of lines that share (source_file, received_at). A
delivery whose lines and cells equal an earlier delivery of the same file is a
re-delivery and loads nothing. Everything here is a projection or an aggregate
keyed by delivery, so hot files are handled by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import is_missing, truncated_int
from ..functions.hashing import row_fingerprint, set_fingerprint
from ..presets import clinical
from .normalize import drop_identifiers, normalize_multivalue
from .ranking import bucketed_rank
from .validation import cell, line_partitions

DELIVERY = ["source_file", "received_at"]
LINE_ORDER = ["received_at", "source_file", "row_index"]


def as_text_cells(forms: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Fix the raw schema: every form and identifier cell as a string, nothing inferred."""
    keep = ["source_file", "received_at", "row_index"]
    cells = [c for c in forms.columns if c not in keep]
    return forms.select(
        F.col("source_file").cast("string"), F.col("received_at").cast("timestamp"),
        F.col("row_index").cast("bigint"), *[F.col(f"`{c}`").cast("string").alias(c) for c in cells],
        *extra)


def typed_form_columns(df: DataFrame) -> list[Column]:
    """Typed form values: integers truncated (null if missing), text unchanged, clean list."""
    out = []
    for name in clinical.FORM_COLUMNS:
        if name == "enfermedades_cronicas":
            out.append(normalize_multivalue(cell(df, name)).alias(name))
        elif name in clinical.INT_FIELDS:
            out.append(F.when(~is_missing(cell(df, name)), truncated_int(cell(df, name)))
                       .alias(name))
        else:
            out.append(cell(df, name).alias(name))
    return out


HASHES = ("_hash1", "_hash2")
IDENTIFIERS = "_identifiers"


def without_identifiers(forms: DataFrame) -> DataFrame:
    """Forms whose identifier cells are gone before anything shuffles or is written.

    Two hashes over every cell keep deliveries comparable, and `_identifiers`
    names the identifier columns that were filled, without their values.
    """
    cells = [c for c in forms.columns if c not in DELIVERY]
    cols = [F.col(f"`{c}`") for c in sorted(cells)]
    _, names = drop_identifiers(forms)
    filled = F.array_compact(F.array(*[F.when(F.col(f"`{c}`").isNotNull(), c) for c in names]).cast("array<string>"))
    hashed = forms.withColumns({HASHES[0]: row_fingerprint(*cols), IDENTIFIERS: filled,
                                HASHES[1]: row_fingerprint(F.lit("second"), *cols)})
    return drop_identifiers(hashed)[0]


def delivery_catalog(lines: DataFrame, *counts: Column) -> DataFrame:
    """One row per delivery: its line count, an order-free content fingerprint, and `counts`.

    The fingerprint covers row_index and every form and identifier cell; it is
    equal for two deliveries exactly when their sets of lines are equal. Takes
    lines from `without_identifiers`.
    """
    return lines.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("lines"),
        set_fingerprint(*[F.col(h) for h in HASHES]).alias("fingerprint"), *counts)


def identifier_counts(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filled cells of each identifier column, from lines of `without_identifiers`."""
    held = lines.agg(*[F.count_if(F.array_contains(IDENTIFIERS, c)).alias(f"c{i}") for i, c in enumerate(names)])
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(names))
    return held.selectExpr(f"stack({len(names)}, {stack}) AS (column_name, non_null_cells)")


def mark_repeats(catalog: DataFrame, committed: DataFrame | None = None) -> DataFrame:
    """Add first_delivery, repeat and skipped.

    first_delivery is the earliest delivery of the same file with the same
    fingerprint; a later one is a repeat. A delivery is also skipped when its
    file and fingerprint are already in the committed catalog of earlier runs.
    """
    w = Window.partitionBy("source_file", "fingerprint")
    out = (catalog.withColumn("first_delivery", F.min("received_at").over(w))
                  .withColumn("repeat", F.col("received_at") > F.col("first_delivery")))
    if committed is not None:
        seen = committed.select("source_file", "fingerprint").distinct().withColumn("_seen", F.lit(True))
        out = (out.join(seen, ["source_file", "fingerprint"], "left")
                  .withColumn("skipped", F.col("repeat") | F.coalesce("_seen", F.lit(False)))
                  .drop("_seen"))
    else:
        out = out.withColumn("skipped", F.col("repeat"))
    return out


def run_id(source_file: Column, received_at: Column, *more: Column) -> Column:
    """Deterministic run id of a delivery, so a retried run keeps its id."""
    key = F.concat_ws("|", source_file, F.date_format(received_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
                      *[c.cast("string") for c in more])
    return F.concat(F.lit("run-"), F.substring(F.sha2(key, 256), 1, 16))


def run_counts(validated: DataFrame, key: Sequence[str] = DELIVERY) -> DataFrame:
    """Per delivery: records_in, valid, rejected (from lines with a `valid` flag)."""
    return validated.groupBy(*key).agg(
        F.count(F.lit(1)).alias("records_in"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("valid")).alias("rejected"))


def run_summary(counts: DataFrame, key: Sequence[str] = DELIVERY) -> DataFrame:
    """Counts of a run as the loader reports them."""
    return counts.select(
        *key, "records_in", "valid", "rejected",
        F.col("rejected").alias("rejects_stored"),
        F.col("valid").alias("patients_inserted"),
        F.col("valid").alias("episodes_inserted"))


def daily_metrics(summary: DataFrame, mode: str = "replace") -> DataFrame:
    """One row per UTC day of runs. `replace`: the latest run's counters; `sum`: totals.

    The latest run has the greatest received_at, ties to the greatest source_file.
    """
    counters = ["records_in", "valid", "rejected", "patients_inserted", "episodes_inserted"]
    day = summary.withColumn("report_date", F.to_date("received_at"))
    order = F.struct("received_at", "source_file")
    latest = F.max_by(F.struct("source_file", "received_at", *counters), order)
    aggs = [latest.alias("_latest"), F.count(F.lit(1)).alias("runs")]
    if mode == "sum":
        aggs += [F.sum(c).alias(f"_sum_{c}") for c in counters]
    elif mode != "replace":
        raise ValueError("mode must be 'replace' or 'sum'")
    g = day.groupBy("report_date").agg(*aggs)
    pick = (lambda c: F.col(f"_sum_{c}")) if mode == "sum" else (lambda c: F.col(f"_latest.{c}"))
    return g.select(
        "report_date",
        F.col("_latest.source_file").alias("run_source_file"),
        F.col("_latest.received_at").alias("run_received_at"),
        "runs",
        pick("records_in").alias("records_in"), pick("valid").alias("valid"),
        pick("rejected").alias("rejected"),
        pick("patients_inserted").alias("pacientes_insertados"),
        pick("episodes_inserted").alias("ingresos_insertados"))


def audit_events(summary: DataFrame, at: Column | None = None, key: Sequence[str] = DELIVERY,
                 scored: bool | None = None) -> DataFrame:
    """The stage events of each run, numbered from 1, as rows for the event log.

    `scored` adds the scoring stage: true when models scored the episodes, false
    when their records are pending.
    """
    at = F.col("received_at") if at is None else at
    rejected = F.col("rejected") > 0

    def ev(name, level, records):
        return F.struct(F.lit(name).alias("event"), level.alias("level"),
                        records.cast("bigint").alias("records"))

    info = F.lit("info")
    stages = F.array(
        ev("pipeline.run.start", info, F.col("records_in")),
        ev("pipeline.validation.done", F.when(rejected, "warning").otherwise("info"),
           F.col("rejected")),
        ev("pipeline.transformation.done", info, F.col("valid")),
        ev("pipeline.loading.done", info, F.col("valid")),
        F.when(rejected, ev("pipeline.rejects.persisted", info, F.col("rejected"))),
        *([] if scored is None else [ev("pipeline.ml.done", F.lit("info" if scored else "warning"), F.col("valid"))]),
        ev("pipeline.run.end", info, F.col("records_in")),
    )
    return (summary
            .select(*key, "valid", "rejected", "records_in",
                    F.posexplode(F.array_compact(stages)).alias("_pos", "_ev"))
            .select(*key,
                    (F.col("_pos") + 1).cast("int").alias("seq"),
                    F.col("_ev.event").alias("event"), F.col("_ev.level").alias("level"),
                    F.col("_ev.records").alias("records"),
                    run_id(*[F.col(c) for c in key]).alias("correlation_id"),
                    at.alias("timestamp"),
                    F.lit("pipeline").alias("service"),
                    F.to_json(F.struct(F.col("valid"), F.col("rejected"),
                                       F.col("records_in"))).alias("payload")))


def quarantine_rows(rejected: DataFrame, entity: str = "paciente", key: Sequence[str] = DELIVERY) -> DataFrame:
    """Reject rows: raw cells (missing ones omitted), first reason, all reasons, lineage."""
    entries = F.array(*[F.struct(F.lit(c).alias("key"), cell(rejected, c).alias("value"))
                        for c in clinical.FORM_COLUMNS])
    raw = F.map_from_entries(F.filter(entries, lambda e: ~is_missing(e["value"])))
    return rejected.select(
        F.lit(entity).alias("entity"), *key, "row_index",
        raw.alias("raw_record"),
        F.try_element_at(F.col("reasons"), F.lit(1)).alias("reject_reason"),
        F.col("reasons").alias("reject_reasons"),
        F.lit("error").alias("severity"),
        run_id(*[F.col(c) for c in key]).alias("correlation_id"))


def consecutive_ids(lines: DataFrame, start_after: Column, row_bits: int = 16) -> DataFrame:
    """Add `_n`, the 1-based position in (received_at, source_file, row_index) order,
    plus `_id` = start_after + _n.

    Buckets are hours, the deliveries of an hour, and row_index ranges of 2**row_bits:
    one huge file is numbered by many tasks, and only the hours are ordered whole.
    The lines are counted first, so that a task orders no more of them when there are more.
    """
    partitions = line_partitions(lines.count(), lines.sparkSession.sparkContext.defaultParallelism)
    ranked = bucketed_rank(
        lines, [F.col(c) for c in LINE_ORDER],
        [F.date_trunc("hour", "received_at"), F.struct("received_at", "source_file"), F.shiftright("row_index", row_bits)],
        rank_col="_n0", partitions=partitions)
    return (ranked.withColumn("_n", F.col("_n0") + 1).drop("_n0", "_group_rows")
                  .withColumn("_id", start_after + F.col("_n")))


def pseudo_id_number(pseudo_id: Column) -> Column:
    """The number after 'PAT-' as a long, null when the key has another form."""
    return F.regexp_extract(pseudo_id, "^PAT-([0-9]+)$", 1).try_cast("long")


def format_pseudo_id(n: Column) -> Column:
    """'PAT-' and the number with at least six digits."""
    return F.format_string("PAT-%06d", n)


def split_patient_episode(typed: DataFrame, processed_by: Column) -> DataFrame:
    """One patient row and one episode row per typed valid line, with lineage stamps."""
    patient_fields = ["edad", "sexo", "peso_kg", "altura_cm", "fumador", "embarazo",
                      "enfermedades_cronicas"]
    episode_fields = [("motivo", "motivo_principal"), ("duracion_sintomas", "duracion_sintomas"),
                      ("intensidad_dolor", "intensidad_dolor"),
                      ("fiebre_subjetiva", "fiebre_subjetiva"),
                      ("dificultad_respiratoria_subjetiva", "dificultad_respiratoria_subjetiva"),
                      ("tos", "tos"), ("contacto_covid_reciente", "contacto_covid_reciente"),
                      ("hora_envio", "hora_envio")]

    def as_text(name):
        if name == "enfermedades_cronicas":
            return F.array_join(F.col(name), "|")
        return F.col(name).cast("string")

    patient_map = F.map_from_arrays(F.array(*[F.lit(f) for f in patient_fields]),
                                    F.array(*[as_text(f) for f in patient_fields]))
    episode_map = F.map_from_arrays(F.array(*[F.lit(k) for k, _ in episode_fields]),
                                    F.array(*[as_text(v) for _, v in episode_fields]))
    kinds = F.array(F.struct(F.lit("patient").alias("kind"), patient_map.alias("attributes")),
                    F.struct(F.lit("episode").alias("kind"), episode_map.alias("attributes")))
    return typed.select(
        "source_file", "row_index", "received_at",
        F.concat(F.lit("csv_batch:"), F.col("source_file")).alias("source"),
        F.col("received_at").alias("ingested_at"),
        processed_by.alias("processed_by"),
        F.inline(kinds))


def load_first_wins(batch: DataFrame, target: DataFrame, key: str,
                    order: Sequence[str]) -> DataFrame:
    """Rows of `batch` whose key is new to `target`; the first row per key (by `order`) wins.

    Existing keys are never updated. Adds `attempted` (batch rows) and
    `inserted` (returned rows) to every row. The batch is reduced per key with
    an aggregate, so a key repeated many times is merged by partial aggregation.
    """
    cols = [c for c in batch.columns if c != key]
    firsts = batch.groupBy(key).agg(
        F.min_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    known = target.select(key).distinct()
    new = firsts.join(known, key, "left_anti").select(key, "_row.*")
    attempted = batch.agg(F.count(F.lit(1)).alias("attempted"))
    inserted = new.agg(F.count(F.lit(1)).alias("inserted"))
    return new.crossJoin(attempted).crossJoin(inserted)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table."""
    df.write.mode("append").parquet(path)


def overwrite_days(days: DataFrame, path: str) -> None:
    """Replace the partitions of the days in `days`; other days stay as they are."""
    (days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date").parquet(path))
