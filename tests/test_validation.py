"""Row rules: required, numeric, enum, pattern, cross-field and the split."""

from __future__ import annotations

from pyspark.sql import functions as F

from intakeflow.operators.validation import (compact, cross_field_warnings, pattern_reason_parts,
                                             validate_split, with_reasons)

from .builders import form_rows


def reasons_of(df):
    return [r["reasons"] for r in df.orderBy("row_index").collect()]


def test_split_reports_each_problem_in_order(spark):
    df = form_rows(spark, [{"edad": ""}, {"sexo": "X"}, {"intensidad_dolor": "15"},
                           {"sexo": "X", "hora_envio": ""}, {}])
    got = reasons_of(validate_split(df))
    assert got == [["missing_field:edad"], ["sexo:enum"], ["intensidad_dolor:max:10"],
                   ["missing_field:hora_envio", "sexo:enum"], []]


def test_missing_tokens_and_blank_space(spark):
    df = form_rows(spark, [{"edad": "nan"}, {"edad": "N/A"}, {"edad": " "}, {"edad": None},
                           {"peso_kg": "NULL"}])
    got = reasons_of(validate_split(df))
    assert got == [["missing_field:edad"], ["missing_field:edad"], ["edad:type_int"],
                   ["missing_field:edad"], []]


def test_numeric_truncation_and_bounds(spark):
    values = ["0", "120", "120.9", "45.0", "121", "-1", "abc", " 45 ", "\t7\t", "1e2", "NaN",
              "-0.5", "inf"]
    df = form_rows(spark, [{"edad": v} for v in values])
    got = [r["reasons"] for r in with_reasons(df, "numeric").orderBy("row_index").collect()]
    assert got == [[], [], [], [], ["edad:max:120"], ["edad:min:0"], ["edad:type_int"], [], [],
                   ["edad:type_int"], ["edad:missing_value"], [], ["edad:type_int"]]


def test_enum_is_exact(spark):
    df = form_rows(spark, [{"fumador": "no", "embarazo": "na"}, {"sexo": " F "},
                           {"sexo": "Mujer"}, {"sexo": "f"}, {"fumador": None}, {"sexo": ""}])
    got = [r["reasons"] for r in with_reasons(df, "enum").orderBy("row_index").collect()]
    assert got == [[], ["sexo:enum"], ["sexo:enum"], ["sexo:enum"], [], ["sexo:missing_value"]]


def test_pattern_is_whole_value(spark):
    ids = ["online-0123456789ab", "online-0123456789AB", "online-0123456789ab\n",
           "online-0123456789ab ", None, "x-0123456789ab"]
    df = spark.createDataFrame([(i,) for i in ids], "correlation_id string")
    plain = compact(pattern_reason_parts(F.col("correlation_id"), "correlation_id",
                                         "online-[0-9a-f]{12}"))
    folded = compact(pattern_reason_parts(F.col("correlation_id"), "correlation_id",
                                          "online-[0-9a-f]{12}", case_insensitive=True))
    rows = df.select(plain.alias("a"), folded.alias("b")).collect()
    bad = ["correlation_id:pattern"]
    assert [r["a"] for r in rows] == [[], bad, bad, bad, [], bad]
    assert [r["b"] for r in rows] == [[], [], bad, bad, [], bad]


def test_cross_field_rules_warn_but_never_reject(spark):
    df = form_rows(spark, [{"sexo": "M", "embarazo": "si"}, {"sexo": "F", "embarazo": "na"},
                           {"sexo": "F", "embarazo": None}])
    v = validate_split(df)
    assert v.filter("valid").count() == 3
    w = cross_field_warnings(v).orderBy("row_index").collect()
    assert [r["warning_count"] for r in w] == [1, 0, 2]
    assert [r["failed_embarazo_masculino"] for r in w] == [True, False, True]


def test_valid_plus_rejected_is_input(spark):
    df = form_rows(spark, [{"edad": str(i * 7 - 20)} for i in range(30)])
    v = validate_split(df)
    assert v.filter("valid").count() + v.filter("NOT valid").count() == df.count()
