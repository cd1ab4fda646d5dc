"""Queries over the loaded tables: patients, episodes and the two prediction logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import views as ops
from ..operators.paging import key_at, page_from
from ..presets import clinical
from ..session import store
from ..sources.tables import read_table


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def latest_episode_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient with their most recent episode, or nulls when they have none."""
    ep = ops.latest_episode(_t(spark, folder, "episodes"))
    return (_t(spark, folder, "patients").select("pseudo_id")
            .join(ep.withColumnRenamed("paciente_pseudo_id", "pseudo_id"), "pseudo_id", "left")
            .select("pseudo_id", F.col("id").alias("episode_id"), "fecha_ingreso", "motivo",
                    F.coalesce("episode_count", F.lit(0)).cast("long").alias("episode_count")))


def latest_prediction_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Newest triage and newest disease record of every patient that has one."""
    out = ops.latest_predictions(_t(spark, folder, "triage_predictions"),
                                 _t(spark, folder, "disease_predictions"))
    return out.select("task", "patient_pseudo_id", "prediction_id", "ingested_at", "status",
                      "model_version", "records")


def triage_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Class, top probability and low-confidence flag of each triage record."""
    t = _t(spark, folder, "triage_predictions").select("prediction_id", "probabilities")
    return ops.with_triage_decision(t).select("prediction_id", "predicted_class",
                                              "max_probability", "low_confidence")


def differential_topk(spark: SparkSession, folder: str) -> DataFrame:
    """Differential of one to three labels of each scored disease record."""
    d = (_t(spark, folder, "disease_predictions").select("prediction_id", "scores")
         .filter(F.col("scores").isNotNull()))
    return ops.with_differential(d).select("prediction_id", "differential", "probabilities",
                                           "top_label", "low_confidence")


def _overview(spark, folder):
    return ops.overview(_t(spark, folder, "patients"), _t(spark, folder, "episodes"),
                        _t(spark, folder, "triage_predictions"),
                        _t(spark, folder, "disease_predictions"))


def patient_overview(spark: SparkSession, folder: str,
                     triage_class_filter: str | None = None) -> DataFrame:
    """Every patient with latest episode, latest triage class and top suspected condition."""
    out = _overview(spark, folder)
    if triage_class_filter is not None:
        out = out.filter(F.col("triage_class") == triage_class_filter)
    return out.select("pseudo_id", "edad", "sexo", "ingested_at", "fecha_ingreso", "motivo",
                      "triage_class", "triage_status", "disease_top_label",
                      "disease_top_probability")


def patient_listing_page(spark: SparkSession, folder: str, limit: int = 50, offset: int = 0,
                         triage_class_filter: str | None = None, after: tuple | None = None,
                         counts: DataFrame | None = None) -> DataFrame:
    """One newest-first page of the listing after the class filter, with the total count.

    A page costs about as much far down the listing as at its top. `after` is the time (in
    microseconds) and key of the row before the page, if the caller has it; `offset` then only
    numbers the rows. `counts` are stored `hourly_counts` of the listing. Without a class filter
    only the page's keys (at most 500, broadcast) are looked up in the episode and prediction logs.
    """
    if not 1 <= limit <= 500:
        raise ValueError("limit must be between 1 and 500")
    if offset < 0:
        raise ValueError("offset must not be negative")
    patients, names = _t(spark, folder, "patients"), ["pseudo_id", "ingested_at"]
    listed = patients.select(*names)
    if triage_class_filter is not None:
        listed = store(patient_overview(spark, folder, triage_class_filter)
                       .select(*names, "triage_class", "disease_top_label"), "listing")
    first, total = key_at(listed, "ingested_at", "pseudo_id", 0 if after else offset, counts)
    page = page_from(listed, "ingested_at", "pseudo_id", after or first, limit, not after) if first else listed.limit(0)
    if triage_class_filter is None:
        keys = F.broadcast(page.select("pseudo_id"))

        def of_page(table: str, key: str) -> DataFrame:
            return _t(spark, folder, table).join(keys.withColumnRenamed("pseudo_id", key), key, "left_semi")

        page = ops.overview(of_page("patients", "pseudo_id"), of_page("episodes", "paciente_pseudo_id"),
                            of_page("triage_predictions", "patient_pseudo_id"), of_page("disease_predictions", "patient_pseudo_id"))
    place = F.row_number().over(Window.orderBy(F.desc_nulls_last("ingested_at"), F.desc("pseudo_id")))
    return page.select((place + F.lit(offset)).cast("long").alias("position"), *names, "triage_class", "disease_top_label",
                       F.lit(total).cast("long").alias("total"))


def patient_record_detail(spark: SparkSession, folder: str,
                          keys: DataFrame | None = None) -> DataFrame:
    """Nested record per patient: attributes, all episodes newest first, latest predictions."""
    patients = _t(spark, folder, "patients")
    if keys is not None:
        patients = patients.join(keys.select("pseudo_id").distinct(), "pseudo_id", "left_semi")
    ep = (_t(spark, folder, "episodes")
          .groupBy(F.col("paciente_pseudo_id").alias("pseudo_id"))
          .agg(F.sort_array(F.collect_list(F.struct("fecha_ingreso", "id", "motivo",
                                                    "intensidad_dolor")), asc=False)
               .alias("_eps")))
    ep = ep.select("pseudo_id", F.transform("_eps", lambda e: F.struct(
        e["id"].alias("id"), e["fecha_ingreso"].alias("fecha_ingreso"),
        e["motivo"].alias("motivo"), e["intensidad_dolor"].alias("intensidad_dolor")))
        .alias("episodes"))
    latest = ops.latest_predictions(_t(spark, folder, "triage_predictions"),
                                    _t(spark, folder, "disease_predictions"))
    lt = latest.filter("task = 'triage'").select(F.col("patient_pseudo_id").alias("pseudo_id"),
                                                 F.col("prediction_id").alias("latest_triage_id"))
    ld = latest.filter("task = 'disease'").select(F.col("patient_pseudo_id").alias("pseudo_id"),
                                                  F.col("prediction_id").alias("latest_disease_id"))
    empty = F.array().cast("array<struct<id:bigint,fecha_ingreso:timestamp,motivo:string,"
                           "intensidad_dolor:int>>")
    return (patients.select("pseudo_id", "edad", "sexo", "enfermedades_cronicas")
            .join(ep, "pseudo_id", "left").join(lt, "pseudo_id", "left")
            .join(ld, "pseudo_id", "left")
            .select("pseudo_id", "edad", "sexo", "enfermedades_cronicas",
                    F.coalesce("episodes", empty).alias("episodes"),
                    "latest_triage_id", "latest_disease_id"))


def known_patient_keys(spark: SparkSession, folder: str) -> DataFrame:
    """For the patient keys named by episodes: which exist, and the patient table's size."""
    patients = _t(spark, folder, "patients")
    keys = _t(spark, folder, "episodes").select(
        F.col("paciente_pseudo_id").alias("pseudo_id")).distinct()
    known = patients.select("pseudo_id").distinct().withColumn("_hit", F.lit(True))
    size = patients.agg(F.count(F.lit(1)).alias("patient_count"))
    return (keys.join(known, "pseudo_id", "left")
                .select("pseudo_id", F.coalesce("_hit", F.lit(False)).alias("exists"))
                .crossJoin(size))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Key, not-null, range, domain and foreign-key violations of patients and episodes."""
    patients = _t(spark, folder, "patients")
    episodes = _t(spark, folder, "episodes")
    rules = clinical.FIELD_RULE_MAP

    def checks(df, table, key, not_null, ranges, domains):
        parts = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in not_null]
        for c in ranges:
            r = rules[c]
            parts.append(F.when(~F.col(c).between(r["min"], r["max"]), F.lit(f"range:{c}")))
        for c, domain_of in domains:
            parts.append(F.when(~F.col(c).isin(*rules[domain_of]["values"]),
                                F.lit(f"domain:{c}")))
        return (df.select(F.col(key).cast("string").alias("row_key"),
                          F.explode(F.array_compact(F.array(*parts))).alias("constraint_name"))
                  .withColumn("table_name", F.lit(table)))

    pk_p = (patients.groupBy(F.col("pseudo_id").alias("row_key")).count().filter("count > 1")
            .select(F.lit("patients").alias("table_name"), F.lit("pk").alias("constraint_name"),
                    "row_key"))
    pk_e = (episodes.groupBy(F.col("id").cast("string").alias("row_key")).count()
            .filter("count > 1")
            .select(F.lit("episodes").alias("table_name"), F.lit("pk").alias("constraint_name"),
                    "row_key"))
    p_checks = checks(patients, "patients", "pseudo_id", ["edad", "sexo"],
                      ["edad", "peso_kg", "altura_cm"],
                      [("sexo", "sexo"), ("fumador", "fumador"), ("embarazo", "embarazo")])
    e_checks = checks(episodes, "episodes", "id",
                      ["paciente_pseudo_id", "fecha_ingreso", "intensidad_dolor", "hora_envio"],
                      ["intensidad_dolor", "hora_envio"],
                      [("motivo", "motivo_principal"), ("duracion_sintomas", "duracion_sintomas"),
                       ("fiebre_subjetiva", "fiebre_subjetiva"),
                       ("dificultad_respiratoria_subjetiva", "dificultad_respiratoria_subjetiva"),
                       ("tos", "tos"), ("contacto_covid_reciente", "contacto_covid_reciente")])
    fk = (episodes.join(patients.select(F.col("pseudo_id").alias("paciente_pseudo_id")),
                        "paciente_pseudo_id", "left_anti")
          .select(F.lit("episodes").alias("table_name"),
                  F.lit("fk:paciente_pseudo_id").alias("constraint_name"),
                  F.col("id").cast("string").alias("row_key")))
    cols = ["table_name", "constraint_name", "row_key"]
    return (pk_p.select(cols).unionByName(pk_e.select(cols)).unionByName(p_checks.select(cols))
            .unionByName(e_checks.select(cols)).unionByName(fk.select(cols)).distinct())


def model_input_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Each episode joined to its patient, with model defaults for missing values."""
    episodes = _t(spark, folder, "episodes")
    patients = _t(spark, folder, "patients").select(
        F.col("pseudo_id").alias("paciente_pseudo_id"), "edad", "sexo", "peso_kg", "altura_cm",
        "fumador", "embarazo", "enfermedades_cronicas", F.lit(True).alias("_hit"))
    d = clinical.MODEL_INPUT_DEFAULTS
    j = episodes.join(patients, "paciente_pseudo_id", "left")
    return j.select(
        "id", "paciente_pseudo_id", F.coalesce("_hit", F.lit(False)).alias("has_patient"),
        F.coalesce("edad", F.lit(d["edad"])).cast("int").alias("edad"),
        F.coalesce("sexo", F.lit(d["sexo"])).alias("sexo"),
        "peso_kg", "altura_cm",
        F.coalesce("fumador", F.lit(d["fumador"])).alias("fumador"),
        F.coalesce("embarazo", F.lit(d["embarazo"])).alias("embarazo"),
        F.coalesce("enfermedades_cronicas", F.array().cast("array<string>"))
        .alias("enfermedades_cronicas"),
        F.col("motivo").alias("motivo_principal"), "duracion_sintomas", "intensidad_dolor",
        "fiebre_subjetiva", "dificultad_respiratoria_subjetiva", "tos",
        "contacto_covid_reciente",
        F.coalesce("hora_envio", F.lit(d["hora_envio"])).cast("int").alias("hora_envio"))


def orphan_predictions(spark: SparkSession, folder: str,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Prediction records linked to no known episode or patient; stale after 24 hours."""
    cols = ["prediction_id", "patient_pseudo_id", "admission_id", "ingested_at"]
    logs = (_t(spark, folder, "triage_predictions").select(F.lit("triage").alias("task"), *cols)
            .unionByName(_t(spark, folder, "disease_predictions")
                         .select(F.lit("disease").alias("task"), *cols)))
    episode_ids = _t(spark, folder, "episodes").select(
        F.col("id").alias("admission_id")).distinct().withColumn("_ep", F.lit(True))
    patient_ids = _t(spark, folder, "patients").select(
        F.col("pseudo_id").alias("patient_pseudo_id")).distinct().withColumn("_pa", F.lit(True))
    j = logs.join(episode_ids, "admission_id", "left").join(patient_ids, "patient_pseudo_id",
                                                            "left")
    reason = (F.when(F.col("admission_id").isNotNull() & F.col("_ep").isNull(), "no_episode")
              .when(F.col("_pa").isNull(), "no_patient"))
    if as_of is None:
        ref = logs.agg(F.max("ingested_at").alias("_as_of"))
    else:
        ref = spark.range(1).select(F.lit(as_of).cast("timestamp").alias("_as_of"))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
             .crossJoin(ref)
             .select("task", "prediction_id", "reason",
                     (F.col("ingested_at") < F.col("_as_of") - F.expr("INTERVAL 24 HOURS"))
                     .alias("stale")))


CURRENT_TRIAGE_VERSION = "tri-20260521-0c4d8e19"


def rescore_reason(current_version: str) -> Column:
    """Why an episode needs scoring, from its latest record's status and version; null if it doesn't."""
    return (F.when(F.col("triage_status").isNull(), "missing")
            .when(F.col("triage_status") == "pending_triage", "pending")
            .when(~F.col("model_version").eqNullSafe(F.lit(current_version)), "stale_model"))


def pending_predictions_retry(spark: SparkSession, folder: str,
                              current_version: str = CURRENT_TRIAGE_VERSION) -> DataFrame:
    """Episodes whose latest triage record is missing, pending or from another model."""
    latest = ops.latest_per_key(
        _t(spark, folder, "triage_predictions").filter(F.col("admission_id").isNotNull()),
        "admission_id", ["ingested_at", "prediction_id"], ["triage_status", "model_version"])
    j = _t(spark, folder, "episodes").select("id", "paciente_pseudo_id").join(
        latest.withColumnRenamed("admission_id", "id"), "id", "left")
    return (j.withColumn("reason", rescore_reason(current_version)).filter(F.col("reason").isNotNull())
             .select("id", "paciente_pseudo_id", "reason"))


def daily_distribution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes per UTC day by urgency class, age band and sex."""
    episodes = _t(spark, folder, "episodes").select("id", "paciente_pseudo_id", "fecha_ingreso")
    patients = _t(spark, folder, "patients").select(
        F.col("pseudo_id").alias("paciente_pseudo_id"), "edad", "sexo", F.lit(True).alias("_hit"))
    latest = ops.latest_per_key(
        _t(spark, folder, "triage_predictions").filter(F.col("admission_id").isNotNull()),
        "admission_id", ["ingested_at", "prediction_id"], ["probabilities", "triage_status"])
    latest = ops.with_triage_decision(latest).select(
        F.col("admission_id").alias("id"), "predicted_class", "triage_status")
    j = episodes.join(patients, "paciente_pseudo_id", "left").join(latest, "id", "left")
    band = (F.when(F.col("_hit").isNull() | F.col("edad").isNull(), "unknown")
            .when(F.col("edad") < 18, "0-17").when(F.col("edad") < 65, "18-64")
            .otherwise("65+"))
    klass = (F.when(F.col("triage_status").isNull(), "none")
             .when(F.col("triage_status") != "completed", "pending")
             .otherwise(F.coalesce("predicted_class", F.lit("pending"))))
    sexo = F.when(F.col("_hit").isNull(), "unknown").otherwise(F.coalesce("sexo", F.lit("unknown")))
    dims = F.array(F.struct(F.lit("triage_class").alias("dimension"), klass.alias("value")),
                   F.struct(F.lit("age_band").alias("dimension"), band.alias("value")),
                   F.struct(F.lit("sexo").alias("dimension"), sexo.alias("value")))
    return (j.select(F.to_date("fecha_ingreso").alias("report_date"), F.inline(dims))
             .groupBy("report_date", "dimension", "value")
             .agg(F.count(F.lit(1)).alias("episodes")))


def inference_latency_quantiles(spark: SparkSession, folder: str,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 inference time per model version (rank error 1/accuracy)."""
    t = (_t(spark, folder, "triage_predictions").filter(F.col("triage_status") == "completed")
         .select(F.lit("triage").alias("task"), "model_version", "inference_time_ms"))
    d = (_t(spark, folder, "disease_predictions").filter(F.col("inference_status") == "completed")
         .select(F.lit("disease").alias("task"), "model_version", "inference_time_ms"))
    q = F.percentile_approx("inference_time_ms", [0.5, 0.95, 0.99], accuracy)
    g = t.unionByName(d).groupBy("task", "model_version").agg(
        F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return g.select("task", "model_version", "records",
                    F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95"),
                    F.col("_q")[2].cast("int").alias("p99"),
                    (F.col("_q")[1] < 200).alias("meets_target"))


DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def timestamp_plausibility(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           tolerance_minutes: int = 5) -> DataFrame:
    """Counts of implausible times: before 1900 or after as_of plus a tolerance."""
    checked = [("web_forms", "received_at"), ("system_events", "timestamp"),
               ("episodes", "fecha_ingreso")]
    late = F.lit(as_of).cast("timestamp") + F.expr(f"INTERVAL {int(tolerance_minutes)} MINUTES")
    early = F.lit("1900-01-01 00:00:00").cast("timestamp")
    out = None
    for table, col in checked:
        c = F.col(col)
        part = _t(spark, folder, table).agg(
            F.count(c).alias("checked"), F.count_if(c < early).alias("too_early"),
            F.count_if(c > late).alias("too_late"))
        part = part.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


READABLE = {
    "Alta": "urgencia alta", "Media": "urgencia media", "Baja": "urgencia baja",
    "M": "Hombre", "F": "Mujer", "Otro": "Otro",
}


def record_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Readable display text per patient: urgency, suspected conditions, history, last visit.

    Percentages are rounded half to even; missing parts read as placeholders.
    """
    ov = _overview(spark, folder)
    disease = _t(spark, folder, "disease_predictions")
    latest_d = ops.latest_per_key(disease, "patient_pseudo_id", ["ingested_at", "prediction_id"],
                                  ["scores"])
    latest_d = ops.with_differential(latest_d).select(
        F.col("patient_pseudo_id").alias("pseudo_id"), F.col("differential").alias("_dx"),
        F.col("probabilities").alias("_dp"))
    patients = _t(spark, folder, "patients").select("pseudo_id", "enfermedades_cronicas")
    j = ov.join(latest_d, "pseudo_id", "left").join(patients, "pseudo_id", "left")

    def pct(p):
        return F.concat(F.bround(p * 100, 0).cast("int").cast("string"), F.lit("%"))

    items = F.transform(F.arrays_zip(F.col("_dx").alias("l"), F.col("_dp").alias("p")),
                        lambda e: F.concat(F.regexp_replace(F.regexp_replace(
                            e["l"], "_sospecha$", ""), "_", " "), F.lit(" ("), pct(e["p"]),
                            F.lit(")")))
    n = F.size(F.coalesce("_dx", F.array()))
    suspicion = (F.when(n <= 0, F.lit("Sin sospecha registrada"))
                 .when(n == 1, F.concat(F.lit("Sospecha principal: "), F.element_at(items, 1)))
                 .when(n == 2, F.concat(F.lit("Sospechas: "), F.element_at(items, 1),
                                        F.lit(" y "), F.element_at(items, 2)))
                 .otherwise(F.concat(F.lit("Sospechas: "), F.element_at(items, 1), F.lit(", "),
                                     F.element_at(items, 2), F.lit(" y "),
                                     F.element_at(items, 3))))
    urgency = F.coalesce(F.concat(F.lit("Triaje: "), F.try_element_at(
        F.create_map(*[F.lit(x) for kv in READABLE.items() for x in kv]), F.col("triage_class"))),
        F.when(F.col("triage_status") == "pending_triage", "Triaje: pendiente"),
        F.lit("Triaje: sin datos"))
    chronic = F.filter(F.coalesce("enfermedades_cronicas", F.array().cast("array<string>")),
                       lambda x: x != clinical.CHRONIC_NONE)
    history = F.when(F.size(chronic) == 0, "Antecedentes: ninguno").otherwise(
        F.concat(F.lit("Antecedentes: "), F.array_join(F.transform(
            chronic, lambda x: F.regexp_replace(x, "_", "/")), ", ")))
    visit = F.coalesce(F.concat(F.lit("Último ingreso: "),
                                F.date_format("fecha_ingreso", "yyyy-MM-dd HH:mm"),
                                F.lit(" ("), F.regexp_replace("motivo", "_", " "), F.lit(")")),
                       F.lit("Último ingreso: sin ingresos"))
    header = F.concat_ws(" · ", F.col("pseudo_id"),
                         F.concat(F.coalesce(F.col("edad").cast("string"), F.lit("?")),
                                  F.lit(" años")),
                         F.coalesce(F.try_element_at(F.create_map(
                             *[F.lit(x) for kv in READABLE.items() for x in kv]), F.col("sexo")),
                             F.lit("sexo no indicado")))
    return j.select("pseudo_id", header.alias("header"), urgency.alias("triage_text"),
                    suspicion.alias("suspicion_text"), history.alias("history_text"),
                    visit.alias("last_visit_text"),
                    F.concat_ws("\n", header, urgency, suspicion, history, visit).alias("card"))
