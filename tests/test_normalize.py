"""Normalisation of raw cells for the models."""

from __future__ import annotations

from pyspark.sql import functions as F

from intakeflow.operators.normalize import (coerce_and_clamp, drop_identifiers,
                                            normalize_categories, normalize_multivalue)

from .builders import form_rows


def test_chronic_list_cleaning(spark):
    cells = ["Diabetes, Hipertensión, ninguna, diabetes", "Asma/EPOC", "ninguna", None, "nan",
             "hipertension|ninguna", "asma-epoc", " Cardiopatía ", "cardiopatía", "",
             "diabetes|diabetes|inmunosupresion"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(normalize_multivalue(F.col("c"))).collect()]
    assert got == [["diabetes", "hipertension"], [], ["ninguna"], [], [], ["hipertension"],
                   ["asma_epoc"], ["cardiopatia"], [], [], ["diabetes", "inmunosupresion"]]


def test_coerce_and_clamp_defaults_before_clamp(spark):
    df = form_rows(spark, [{"edad": None, "intensidad_dolor": "15", "hora_envio": "nan"},
                           {"edad": "500", "intensidad_dolor": "-2", "hora_envio": "23.9"},
                           {"edad": "45.9", "peso_kg": "abc", "altura_cm": " 170.2 "}])
    got = coerce_and_clamp(df).orderBy("row_index").collect()
    assert [r["edad"] for r in got] == [0, 120, 45]
    assert [r["intensidad_dolor"] for r in got] == [10, 0, 2]
    assert [r["hora_envio"] for r in got] == [10, 23, 10]
    assert got[2]["peso_kg"] is None and got[2]["altura_cm"] == 170


def test_categories_map_synonyms_with_fallbacks(spark):
    df = form_rows(spark, [{"sexo": "Mujer", "fumador": "Sí", "motivo_principal": "Dolor torácico",
                            "duracion_sintomas": "más de 1 semana", "tos": "con flema",
                            "contacto_covid_reciente": "no sé"},
                           {"sexo": "F ", "fumador": "ex fumador", "embarazo": "n/a",
                            "motivo_principal": "mareo", "duracion_sintomas": None,
                            "fiebre_subjetiva": "ninguna", "contacto_covid_reciente": "NULL"}])
    got = normalize_categories(df).orderBy("row_index").collect()
    assert [r["sexo"] for r in got] == ["F", "F"]
    assert [r["fumador"] for r in got] == ["si", "exfumador"]
    assert [r["embarazo"] for r in got] == ["no", "na"]
    assert [r["motivo_principal"] for r in got] == ["dolor_toracico", "otro"]
    assert [r["duracion_sintomas"] for r in got] == [">1sem", "<24h"]
    assert [r["tos"] for r in got] == ["con_flema", "no"]
    assert [r["fiebre_subjetiva"] for r in got] == ["no", "no"]
    assert [r["contacto_covid_reciente"] for r in got] == ["no_se", "no_se"]


def test_identifier_columns_are_dropped(spark):
    df = form_rows(spark, [{"nombre": "made-up name"}]).withColumnRenamed("nombre", "Nombre")
    cleaned, dropped = drop_identifiers(df)
    assert dropped == ["Nombre"]
    assert "Nombre" not in cleaned.columns and "edad" in cleaned.columns


def test_one_warning_event_per_dropped_column(spark):
    from intakeflow.operators.normalize import identifier_report, identifier_warning_events

    # Names and phone numbers here are made up for the test.
    df = form_rows(spark, [{"nombre": "made-up name"}, {"nombre": None}]).withColumn(
        "Telefono", F.lit("000 000 000"))
    report = {r["column_name"]: r["non_null_cells"] for r in identifier_report(df).collect()}
    assert report == {"nombre": 1, "Telefono": 2}
    events = identifier_warning_events(identifier_report(df)).collect()
    assert len(events) == 2 and all(e["level"] == "warning" for e in events)
