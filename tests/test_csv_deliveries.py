"""Delivered CSV files: reading by header, whole-file checks and quality over time. All files are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from intakeflow.plans import batch, deliveries
from intakeflow.sources.csv_files import delivered_records, stored_files, stored_records

from .builders import BASE_FORM

FILES = {
    "plain": b"edad,sexo\n45,F\n50,M\n",
    "reordered, extra identifier column": b"sexo,Telefono,edad\r\nF,600,45\r\n\r\nM,,50\r\n",
    "mark, quotes and a line break": b'\xef\xbb\xbfedad,notas,sexo\n45,"a, ""b""\nc",F\n50\n',
    "long record": b"edad,sexo\n45,F\n50,M,x\n",
    "open quote": b'edad,sexo\n45,"F\n50,M\n',
    "latin-1": "edad,sexo\n45,ñ\n".encode("latin-1"),
    "header only": b"edad,sexo\n", "empty": b"", "nothing": None,
}
WHOLE = [(0, "45", "F"), (1, "50", "M")]


def test_cells_follow_the_header_and_bad_files_go_alone(spark):
    rows = delivered_records(spark.createDataFrame(list(FILES.items()), "name string, content binary"), ["edad", "sexo"], "name")
    got = {}
    for r in rows.collect():
        got.setdefault((r["name"], r["file_reason"]), []).append((r["row_index"], r["edad"], r["sexo"]))
    none = [(None, None, None)]
    assert {k: sorted(v, key=str) for k, v in got.items()} == {
        ("plain", None): WHOLE, ("reordered, extra identifier column", None): WHOLE,
        ("mark, quotes and a line break", None): [(0, "45", "F"), (1, "50", None)],
        ("long record", "parser"): none, ("open quote", "parser"): none, ("latin-1", "encoding"): none,
        ("header only", None): none, ("empty", "read_error"): none, ("nothing", "read_error"): none}


def test_files_in_storage_are_deliveries(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(FILES["plain"])
    (tmp_path / "b.txt").write_bytes(b"no delivery")
    rows = delivered_records(stored_files(spark, str(tmp_path)), ["edad", "sexo"], "source_file")
    assert sorted((r["row_index"], r["edad"], r["sexo"]) for r in rows.collect()) == WHOLE


def test_lines_of_stored_files_equal_whole_files(spark, tmp_path):
    rng = random.Random(5)
    pieces = ["45", "F", "", " ", "é", ",", ",", "\n", "\r\n", "\r", '"', '""', '"a, b"', '"a ""b"""', '"c\nd"', "x"]
    made = {str(i): ("edad,sexo,notas\n" + "".join(rng.choices(pieces[:rng.choice([10, 13, 16])], k=12))).encode() for i in range(150)}
    many = b"sexo,edad\n" + b"".join(b'"F",%d\n\n' % i for i in range(20_000))
    for name, data in {**FILES, **made, "many": many, "blank": b"\n\r\n"}.items():
        (tmp_path / f"{name}.csv").write_bytes(data or b"")
    expected = delivered_records(stored_files(spark, str(tmp_path)), ["edad", "sexo"], "source_file")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = stored_records(spark, str(tmp_path), ["edad", "sexo"])
        name = F.url_decode(F.element_at(F.split("source_file", "/"), -1)).alias("file")
        cells = ["file_reason", "row_index", "edad", "sexo"]
        left, right = (sorted(map(tuple, rows.select(name, *cells).collect()), key=str) for rows in (got, expected))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(right) > 20_000 and left == right


def test_stored_files_are_loaded_once_and_bad_ones_noted(spark, sf0001, tmp_path):
    form = {**BASE_FORM, "Telefono": "600"}
    lines = [",".join(form), *[",".join({**form, "edad": age}.values()) for age in ("40", "200", "30")]]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.csv").write_text("\n".join(lines))
    (tmp_path / "in" / "bad.csv").write_bytes(FILES["long record"])

    def run():
        rows = batch.stored_csv_intake_job(spark, str(tmp_path / "in"), sf0001, str(tmp_path / "out")).collect()
        return {r["source_file"].rsplit("/")[-1]: (r["reason"], r["records_in"], r["rejected"], r["skipped"], r["episodes_inserted"])
                for r in rows}

    assert run() == {"good.csv": (None, 3, 1, False, 2), "bad.csv": ("parser", 0, 0, True, 0)}
    assert run() == {"good.csv": (None, 3, 1, True, 0), "bad.csv": ("parser", 0, 0, True, 0)}
    stored = {t: spark.read.parquet(str(tmp_path / "out" / t)) for t in ("patients", "episodes", "rejects", "file_events")}
    assert {t: rows.count() for t, rows in stored.items()} == {"patients": 2, "episodes": 2, "rejects": 1, "file_events": 1}


def test_quality_is_compared_with_earlier_deliveries(spark, tmp_path):
    def file(*ages):
        lines = [",".join(BASE_FORM), *[",".join({**BASE_FORM, "edad": a}.values()) for a in ages]]
        return "\n".join(lines).encode()

    day = [dt.datetime(2026, 3, d) for d in range(1, 8)]
    sent = [(1, "a.csv", file("40", "200")), (2, "a.csv", file("200", "200", "30", "31")), (3, "b.csv", file("40", "200")),
            (4, "a.csv", b"\xff"), (5, "b.csv", file("300")), (6, "c.txt", file("200")), (7, "a.csv", file("30", "x"))]
    spark.createDataFrame([(i, name, day[i - 1], len(data), data) for i, name, data in sent],
                          "delivery_id long, source_file string, received_at timestamp, length long, content binary"
                          ).write.parquet(f"{tmp_path}/csv_deliveries.parquet")
    got = {(r["delivery_id"], r["reason"]): tuple(r)[4:] for r in deliveries.intake_source_quality(spark, str(tmp_path)).collect()}
    assert got == {
        (1, "edad:max:120"): (2, 1, 0.5, None, None), (2, "edad:max:120"): (4, 2, 0.5, 0.5, False),
        (4, "encoding"): (0, 0, 1.0, 0.0, True), (5, "edad:max:120"): (1, 1, 1.0, None, None),
        (7, "edad:type_int"): (2, 1, 0.5, 0.0, True)}
    status = {r["delivery_id"]: (r["status"], r["reason"], r["records"]) for r in deliveries.ingest_prefix(spark, str(tmp_path)).collect()}
    assert status == {1: ("loaded", None, 2), 2: ("loaded", None, 4), 3: ("duplicate", None, 2), 4: ("rejected", "encoding", 0),
                      5: ("loaded", None, 1), 7: ("loaded", None, 2)}
