"""Queries over web form submissions (`web_forms`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.intake import append_rows, typed_form_columns
from ..operators.validation import validate_split
from ..presets import clinical
from ..session import new_run_dir, path_exists
from ..sources.tables import read_table
from ..sources.webforms import form_cell, parse_object, sorted_json


def first_submissions(web: DataFrame) -> DataFrame:
    """One row per correlation_id: its earliest arrival (retries and copies merged)."""
    g = web.groupBy("correlation_id").agg(
        F.min_by(F.struct("received_at", "payload"), F.struct("received_at", "payload"))
        .alias("_f"))
    return g.select("correlation_id", "_f.received_at", "_f.payload")


def contract_cells(df: DataFrame, payload: str = "payload",
                   received_at: str = "received_at") -> DataFrame:
    """Form cells of each submission with web defaults, plus `is_object`."""
    parsed = parse_object(F.col(payload))
    out = df.withColumn("_parsed", parsed).withColumn("is_object", parsed.isNotNull())
    for name in clinical.FORM_COLUMNS:
        c = form_cell(F.col("_parsed"), name)
        if name in clinical.WEB_FORM_DEFAULTS:
            c = F.coalesce(c, F.lit(clinical.WEB_FORM_DEFAULTS[name]))
        elif name == "hora_envio":
            c = F.coalesce(c, F.hour(F.col(received_at)).cast("string"))
        out = out.withColumn(name, c)
    return out.drop("_parsed")


def apply_form_contract(df: DataFrame) -> DataFrame:
    """Add `accepted`, `reasons` and typed columns (null unless accepted)."""
    cells = validate_split(contract_cells(df))
    reasons = F.when(~F.col("is_object"), F.array(F.lit("invalid_json"))).otherwise(
        F.col("reasons"))
    accepted = F.col("is_object") & F.col("valid")
    typed = typed_form_columns(cells)
    return cells.select(
        "*", reasons.alias("_reasons"), accepted.alias("accepted"),
        *[F.when(accepted, t).alias(f"_typed_{n}") for t, n in zip(typed, clinical.FORM_COLUMNS)],
    ).drop("reasons", "valid", *clinical.FORM_COLUMNS).withColumnRenamed("_reasons", "reasons") \
        .select("*", *[F.col(f"_typed_{n}").alias(n) for n in clinical.FORM_COLUMNS]) \
        .drop(*[f"_typed_{n}" for n in clinical.FORM_COLUMNS])


def web_form_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, defaulted and validated form of each web submission (earliest arrival)."""
    subs = first_submissions(read_table(spark, folder, "web_forms"))
    out = apply_form_contract(subs)
    return out.select("correlation_id", "received_at", "accepted", "reasons", "edad", "sexo",
                      "motivo_principal", "intensidad_dolor", "fumador", "embarazo",
                      "hora_envio")


def landing_rows(web: DataFrame) -> DataFrame:
    """One row per distinct (correlation_id, payload) with its earliest arrival and body."""
    g = web.groupBy("correlation_id", "payload").agg(F.min("received_at").alias("received_at"))
    body = sorted_json(F.col("payload"))
    d = F.col("received_at")
    return g.select(
        "correlation_id", "received_at",
        F.concat(F.lit("online/"), F.date_format(d, "yyyy/MM/dd"), F.lit("/"),
                 F.col("correlation_id"), F.lit(".json")).alias("landing_path"),
        F.coalesce(body, F.col("payload")).alias("body"), body.isNotNull().alias("parsed"),
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"))


def raw_form_landing_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> str:
    """Write every submission's body partitioned by arrival year, month and day."""
    out_dir = out_dir or new_run_dir(spark, "landing")
    rows = landing_rows(read_table(spark, folder, "web_forms"))
    rows.write.mode("overwrite").partitionBy("year", "month", "day").parquet(f"{out_dir}/raw")
    return f"{out_dir}/raw"


def raw_form_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every submission kept before validation as sorted-key JSON under a dated path."""
    path = raw_form_landing_job(spark, folder)
    return spark.read.parquet(path).select("correlation_id", "received_at", "landing_path",
                                           "body", "parsed")


def dedup_first_wins_frame(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Flag the first row per key (by `order`) as kept; later rows get duplicate_key:<key>.

    Identical rows are merged first. Null keys form one group. When the key
    column is absent every row is kept.
    """
    rows = df.dropDuplicates()
    if key not in rows.columns:
        return rows.withColumn("kept", F.lit(True)).withColumn("reason", F.lit(None).cast("string"))
    first = rows.groupBy(key).agg(F.min(F.struct(*order)).alias("_first"))
    j = rows.join(first, rows[key].eqNullSafe(first[key]), "inner").drop(first[key])
    kept = F.struct(*[F.col(c) for c in order]) == F.col("_first")
    return (j.withColumn("kept", kept)
             .withColumn("reason", F.when(~F.col("kept"), F.lit(f"duplicate_key:{key}")))
             .drop("_first"))


def dedup_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """First arrival of each correlation id kept; later arrivals rejected as duplicates."""
    web = read_table(spark, folder, "web_forms").select("correlation_id", "received_at",
                                                        "payload")
    return dedup_first_wins_frame(web, "correlation_id", ["received_at", "payload"]).select(
        "correlation_id", "received_at", "payload", "kept", "reason")


def submission_events(forms: DataFrame) -> DataFrame:
    """The audit events of each judged submission: start, raw form kept, then rejected or finished.

    Events carry reason codes, never values of the form. Their ids derive from the
    submission, so a repeated run makes the same events.
    """
    def event(name, level="info", reasons=None):
        return F.struct(F.lit(name).alias("event"), F.lit(level).alias("level"),
                        (F.lit(None) if reasons is None else reasons).cast("array<string>").alias("reasons"))

    last = F.when(F.col("accepted"), event("pipeline.online.end")).otherwise(
        event("pipeline.online.rejected", "warning", F.col("reasons")))
    steps = F.array(event("pipeline.online.start"), event("pipeline.online.raw_persisted"), last)
    rows = forms.select("correlation_id", "received_at", F.posexplode(steps).alias("at", "step"))
    seq = (F.col("at") + 1).cast("int")
    return rows.select("correlation_id", seq.alias("seq"), "step.*",
                       F.concat_ws("-", "correlation_id", seq.cast("string")).alias("event_id"),
                       F.col("received_at").alias("timestamp"))


def online_run_events(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Events of every web submission, appended to the event log under `out_dir` unless it has them."""
    path = f"{out_dir or new_run_dir(spark, 'online')}/events"
    forms = apply_form_contract(first_submissions(read_table(spark, folder, "web_forms")))
    new = submission_events(forms).withColumns({
        "service": F.lit("pipeline"), "message": F.col("event"), "payload": F.to_json(F.struct("reasons"))})
    if path_exists(spark, path):
        new = new.join(spark.read.parquet(path).select("event_id"), "event_id", "left_anti")
    append_rows(new, path)
    return spark.read.parquet(path).select("correlation_id", "seq", "event", "level", "reasons", "event_id", "timestamp")
