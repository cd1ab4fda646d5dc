"""Rule labels, the severity argmax and the differential."""

from __future__ import annotations

from pyspark.sql import functions as F

from intakeflow.functions.decisions import differential_topk
from intakeflow.operators.intake import pseudo_id_number
from intakeflow.operators.labeling import form_disease_label, form_triage_label
from intakeflow.operators.views import with_differential, with_triage_decision
from intakeflow.sources.webforms import parse_object

FORM = ("edad int, sexo string, motivo_principal string, duracion_sintomas string, "
        "intensidad_dolor int, fiebre_subjetiva string, dificultad_respiratoria_subjetiva string, "
        "tos string, contacto_covid_reciente string, enfermedades_cronicas array<string>")


def test_chest_pain_thresholds_differ(spark):
    df = spark.createDataFrame(
        [(40, "M", "dolor_toracico", "<24h", 7, "no", "no", "no", "no", [])], FORM)
    r = df.select(form_triage_label().alias("t"), form_disease_label().alias("d")).first()
    assert (r["t"], r["d"]) == ("Media", "cardiopatia_aguda_sospecha")


def test_rule_order_and_fallbacks(spark):
    rows = [
        (70, "F", "fiebre", "1-3d", 0, "alta", "no", "con_flema", "no", []),
        (30, "F", "otro", "4-7d", 0, "no", "no", "no", "no", ["ninguna"]),
        (30, "F", "otro", "4-7d", 1, "no", "no", "no", "no", ["diabetes"]),
        (30, "F", "sintomas_neurologicos", "<24h", 3, "no", "no", "no", "no", []),
        (30, "F", "dolor_abdominal", "<24h", 7, "no", "no", "no", "no", []),
        (30, "F", "otro", "<24h", 0, "leve", "no", "seca", "si", []),
    ]
    got = spark.createDataFrame(rows, FORM).select(form_triage_label().alias("t"),
                                                   form_disease_label().alias("d")).collect()
    assert [(r["t"], r["d"]) for r in got] == [
        ("Alta", "neumonia_sospecha"), ("Baja", "inespecifico"), ("Media", "inespecifico"),
        ("Baja", "cefalea_migrana"), ("Media", "apendicitis_sospecha"),
        ("Media", "covid_sospecha")]


def test_triage_decision_prefers_severity_on_ties(spark):
    rows = [({"alta": 0.4, "media": 0.4, "baja": 0.2},),
            ({"alta": 1 / 3, "media": 1 / 3, "baja": 1 / 3},),
            ({"alta": 0.1, "media": 0.3, "baja": 0.6},),
            (None,)]
    df = spark.createDataFrame(rows, "probabilities map<string,double>")
    got = with_triage_decision(df).collect()
    assert [r["predicted_class"] for r in got] == ["Alta", "Alta", "Baja", None]
    assert [r["low_confidence"] for r in got] == [True, True, False, None]


def test_differential_keeps_close_runners_up(spark):
    rows = [({"a": 0.38, "b": 0.32, "c": 0.20, "d": 0.10},),
            ({"x": 0.5, "w": 0.5, "v": 0.5, "u": 0.5},),
            ({"a": 0.9, "b": 0.05, "c": 0.05},)]
    df = spark.createDataFrame(rows, "scores map<string,double>")
    got = with_differential(df).collect()
    assert [r["differential"] for r in got] == [["a", "b"], ["u", "v", "w"], ["a"]]
    assert [r["low_confidence"] for r in got] == [True, False, False]
    assert got[0]["probabilities"] == [0.38, 0.32]


def test_plan_has_no_python_udf(spark):
    df = spark.createDataFrame([({"alta": 0.5, "media": 0.3, "baja": 0.2},)],
                               "probabilities map<string,double>")
    plan = with_triage_decision(df).select(F.col("predicted_class"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_decisions_match_python_on_stored_records(spark):
    import os

    from intakeflow.plans import views

    from .conftest import data_root

    path = os.path.join(data_root(), "sf0.01")
    severity = {"Alta": 3, "Media": 2, "Baja": 1}
    names = {"alta": "Alta", "media": "Media", "baja": "Baja"}
    records = {r["prediction_id"]: r for r in
               spark.read.parquet(f"{path}/triage_predictions.parquet").collect()}
    for r in views.triage_decision(spark, path).collect():
        probs = records[r["prediction_id"]]["probabilities"]
        if probs is None:
            assert r["predicted_class"] is None
            continue
        top = max(probs.values())
        near = [names[k] for k, p in probs.items() if k in names and p >= top - 1e-9]
        assert r["predicted_class"] == max(near, key=severity.get)
        assert r["low_confidence"] == (top < 0.5)
    scores = {r["prediction_id"]: r["scores"] for r in
              spark.read.parquet(f"{path}/disease_predictions.parquet").collect()}
    for r in views.differential_topk(spark, path).collect():
        ranked = sorted(scores[r["prediction_id"]].items(), key=lambda kv: (-kv[1], kv[0]))
        kept = [ranked[0]] + [kv for kv in ranked[1:3] if kv[1] >= 0.7 * ranked[0][1]]
        assert r["differential"] == [k for k, _ in kept]
        assert r["low_confidence"] == (ranked[0][1] < 0.4)


def test_differential_of_an_empty_score_map(spark):
    rows = spark.sql("select map_from_arrays(cast(array() as array<string>), cast(array() as array<double>)) as scores")
    assert rows.select(differential_topk(F.col("scores")).alias("d")).first()["d"] == []


def test_payloads_that_are_not_json_objects(spark):
    # Payloads made up for the test.
    rows = spark.createDataFrame([("{'a': 1}",), ('{"a": 1} and more',), ('{"a": "x}"} \n',)], "payload string")
    assert [r[0] for r in rows.select(parse_object(F.col("payload"))).collect()] == [None, None, {"a": "x}"}]


def test_foreign_patient_keys_have_no_number(spark):
    rows = spark.createDataFrame([("PAT-000012",), ("ext-7",), (None,)], "k string")
    assert [r[0] for r in rows.select(pseudo_id_number(F.col("k"))).collect()] == [12, None, None]


def test_differential_ranks_the_scores_once(spark):
    assert str(differential_topk(F.col("scores"))).count("array_sort") == 1
