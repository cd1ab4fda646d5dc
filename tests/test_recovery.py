"""Recovery of rejected lines whose codes are only spelled differently. The forms are made up for the tests."""

from __future__ import annotations

from intakeflow.operators.intake import quarantine_rows
from intakeflow.operators.validation import validate_split
from intakeflow.plans import recovery

from .builders import form_rows

CASES = [
    ({"sexo": "Mujer"}, ["sexo"], []),
    ({"sexo": " F ", "embarazo": "No aplica", "tos": "CON FLEMA"}, ["sexo", "embarazo", "tos"], []),
    ({"sexo": "na", "edad": "200"}, ["sexo"], ["edad:max:120"]),
    ({"motivo_principal": "mareo"}, [], ["motivo_principal:enum"]),
    ({"duracion_sintomas": "1-3 DÍAS"}, ["duracion_sintomas"], []),
    ({"duracion_sintomas": "1-3 días"}, [], ["duracion_sintomas:enum"]),
    ({"sexo": None, "tos": " "}, [], ["missing_field:sexo", "tos:enum"]),
]


def test_spellings_are_repaired_and_loaded_once(spark, sf0001, tmp_path):
    rejected = quarantine_rows(validate_split(form_rows(spark, [c for c, _, _ in CASES])).where("not valid"))
    for _ in range(2):
        rows = recovery.recover_forms(rejected, sf0001, str(tmp_path)).orderBy("row_index").collect()
        assert [(r["repaired_fields"], r["reasons_left"], r["recovered"]) for r in rows] == [
            (fields, left, not left) for _, fields, left in CASES]
        patients, episodes = (spark.read.parquet(f"{tmp_path}/{t}") for t in ("patients", "episodes"))
        assert sorted(r["sexo"] for r in patients.collect()) == ["F", "F", "F"]
        assert episodes.select("id").distinct().count() == episodes.count() == 3
    marked = recovery.open_quarantine(rejected, str(tmp_path)).orderBy("row_index").collect()
    assert [r["recovered_as"] is not None for r in marked] == [not left for _, _, left in CASES]
    assert marked[3]["raw_record"]["motivo_principal"] == "mareo"


def test_recovery_of_the_given_forms_leaves_only_earlier_reasons(spark, sf0001, tmp_path):
    for _ in range(2):
        rows = recovery.recover_rejected_forms(spark, sf0001, str(tmp_path))
        assert rows.count() == rows.select("source_file", "received_at", "row_index").distinct().count()
    marked = spark.read.parquet(f"{tmp_path}/quarantine")
    both = rows.join(marked, ["source_file", "received_at", "row_index"])
    assert both.where("size(array_except(reasons_left, reject_reasons)) > 0 or recovered != (recovered_as is not null)").count() == 0
    assert spark.read.parquet(f"{tmp_path}/episodes").count() == rows.where("recovered").count() > 0
