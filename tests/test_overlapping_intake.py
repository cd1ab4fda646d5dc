"""Jobs that overlap, stop and get submissions out of order. All forms and names are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from intakeflow.operators import events as ev
from intakeflow.plans import batch, online
from intakeflow.plans.concurrent import concurrent_intake
from intakeflow.presets import clinical
from intakeflow.session import new_run_dir
from intakeflow.sources.claims import claim, names, read_claim, reserve_ids
from intakeflow.sources.tables import read_table
from intakeflow.streaming import alerts, online_intake

from .builders import BASE_FORM, T0

WEB_SCHEMA = "correlation_id string, received_at timestamp, payload string"


def test_only_one_job_makes_a_claim(spark):
    folder = new_run_dir(spark, "claims")
    with ThreadPoolExecutor(8) as jobs:
        made = list(jobs.map(lambda i: claim(spark, f"{folder}/one", f"job {i}"), range(8)))
    assert sum(made) == 1 and read_claim(spark, f"{folder}/one") == f"job {made.index(True)}"
    assert names(spark, folder) == ["one"] and read_claim(spark, f"{folder}/other") is None


def test_overlapping_jobs_get_id_ranges_apart(spark):
    folder = new_run_dir(spark, "ids")
    wanted = {f"job-{i}": 10 * i for i in range(1, 9)}
    with ThreadPoolExecutor(8) as jobs:
        first = dict(zip(wanted, jobs.map(lambda o: reserve_ids(spark, folder, o, wanted[o], 500), wanted)))
    ids = [i for owner, n in wanted.items() for i in range(first[owner], first[owner] + n)]
    assert sorted(ids) == list(range(501, 501 + sum(wanted.values())))
    assert reserve_ids(spark, folder, "job-3", 30, 9999) == first["job-3"]


def submission(key: str, minutes: int, **changes) -> tuple:
    form = {**BASE_FORM, "nombre": "Made-up Name", "email": "made.up@example.org", **changes}
    return key, T0 + dt.timedelta(minutes=minutes), json.dumps({k: v for k, v in form.items() if v is not None})


ARRIVALS = [
    submission("a", 5, edad="50"), submission("a", 1, edad="40"), submission("a", 9, edad="60"),
    submission("b", 5), submission("b", 2, edad="999"),             # accepted, then its earlier arrival is rejected
    submission("c", 5, sexo="X"), submission("c", 2, edad="33"),    # rejected, then accepted
    submission("d", 3, edad="70"), ("e", T0, '{"edad": "3"} trailing }'), submission("f", 4, edad="-1"),
]


def web_folder(spark, given: str, batches: list[list[tuple]]) -> str:
    """Tables with one file of submissions per batch, in order of arrival."""
    folder = new_run_dir(spark, "web").removeprefix("file:")
    for name in ("patients", "episodes", "intake_forms"):
        read_table(spark, given, name).write.parquet(f"{folder}/{name}.parquet")
    os.makedirs(f"{folder}/web_forms.parquet")
    for i, rows in enumerate(batches):
        add_submissions(spark, folder, rows, i)
    return folder


def add_submissions(spark, folder: str, rows: list[tuple], number: int) -> None:
    part = new_run_dir(spark, "part").removeprefix("file:")
    spark.createDataFrame(rows, WEB_SCHEMA).coalesce(1).write.parquet(part)
    target = f"{folder}/web_forms.parquet/part-{number}.parquet"
    shutil.copy(next(f"{part}/{f}" for f in os.listdir(part) if f.endswith(".parquet")), target)
    os.utime(target, (1_700_000_000 + number,) * 2)


def loaded(spark, out: str) -> dict[str, set]:
    patients = {(r.submission_id, r.created_at, r.edad) for r in online_intake.live_rows(spark, out, "patients").collect()}
    episodes = {(r.submission_id, r.fecha_ingreso) for r in online_intake.live_rows(spark, out, "episodes").collect()}
    rejects = {(r.correlation_id, r.received_at, *r.reject_reasons) for r in online_intake.live_rows(spark, out, "rejects").collect()}
    scored = {(r.correlation_id, r.ingested_at) for r in online_intake.live_rows(spark, out, "triage_predictions").collect()}
    return {"patients": patients, "episodes": episodes, "rejects": rejects, "scored": scored}


@pytest.mark.parametrize("order", ["one batch", "one by one", "backwards"])
def test_tables_do_not_depend_on_the_order_of_arrival(spark, sf0001, order):
    rows = ARRIVALS[::-1] if order == "backwards" else ARRIVALS
    batches = [rows] if order == "one batch" else [rows[i: i + 2] for i in range(0, len(rows), 2)]
    folder, out = web_folder(spark, sf0001, batches), new_run_dir(spark, "online")
    online_intake.run_online_stream(spark, folder, out, max_files_per_trigger=1)
    at = {k: T0 + dt.timedelta(minutes=m) for k, m in {"a": 1, "b": 2, "c": 2, "d": 3, "e": 0, "f": 4}.items()}
    accepted = {"a": 40, "c": 33, "d": 70}
    assert loaded(spark, out) == {
        "patients": {(k, at[k], age) for k, age in accepted.items()}, "episodes": {(k, at[k]) for k in accepted},
        "scored": {(k, at[k]) for k in accepted},
        "rejects": {("b", at["b"], "edad:max:120"), ("e", at["e"], "invalid_json"), ("f", at["f"], "edad:min:0")}}
    for r in online_intake.live_rows(spark, out, "rejects").collect():
        assert set(r.raw_record or ()) <= set(clinical.FORM_COLUMNS)
    if order == "one batch":
        for table in os.listdir(out.removeprefix("file:")):
            for path, _, files in os.walk(f"{out.removeprefix('file:')}/{table}"):
                for file in files if table != "raw" else ():
                    with open(f"{path}/{file}", "rb") as held:
                        assert b"ade-up Name" not in (data := held.read()) and b"made.up@" not in data, (path, file)


def test_both_intakes_at_once_load_what_they_load_alone(spark, sf0001):
    out = new_run_dir(spark, "both")
    rows = concurrent_intake(spark, sf0001, out).collect()
    alone = new_run_dir(spark, "alone")
    batch.intake_batch_all_job(spark, sf0001, alone)
    lines = {(r.source_file, r.created_at, r.row_index, None, r.edad, r.sexo) for r in spark.read.parquet(f"{alone}/patients").collect()}
    forms = online.apply_form_contract(online.first_submissions(read_table(spark, sf0001, "web_forms"))).where("accepted")
    sent = {("formulario_web", r.received_at, None, r.correlation_id, r.edad, r.sexo) for r in forms.collect()}
    assert {(r.source_file, r.received_at, r.row_index, r.correlation_id, r.edad, r.sexo) for r in rows} == lines | sent
    assert len(rows) == len(lines | sent) == len({r.pseudo_id for r in rows}) == len({r.episode_id for r in rows})
    assert min(r.episode_id for r in rows) > read_table(spark, sf0001, "episodes").agg(F.max("id")).first()[0]
    assert sorted(concurrent_intake(spark, sf0001, out).collect(), key=str) == sorted(rows, key=str)


def test_alert_stream_rewrites_only_parts_with_new_events_and_survives_a_restart(spark, sf0001):
    folder = new_run_dir(spark, "log").removeprefix("file:")
    log = read_table(spark, sf0001, "system_events")
    read_table(spark, sf0001, "alerts").write.parquet(f"{folder}/alerts.parquet")
    one = log.where("level = 'error'").limit(1)
    log.coalesce(1).write.parquet(f"{folder}/system_events.parquet")
    out = alerts.run_alert_stream(spark, folder)
    one.withColumns({"event_id": F.lit("late"), "timestamp": F.lit(dt.datetime(2030, 1, 1))}).write.mode("append").parquet(f"{folder}/system_events.parquet")
    alerts.run_alert_stream(spark, folder, out)
    table = alerts.alert_table(spark, out, None)
    assert table.batches() == [0, 1, 2]
    assert sum("/batch-2/" in f for f in table._current(None).values()) == 1
    whole = ev.merge_alerts(read_table(spark, folder, "alerts"), ev.alert_candidates(read_table(spark, folder, "system_events"), None, None))
    got, want = alerts.current_alerts(spark, out, folder), whole.select(*ev.ALERT_COLUMNS)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
