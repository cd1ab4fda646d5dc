"""Reports, imported patients and online events, compared with plain Python and DuckDB."""

from __future__ import annotations

from collections import Counter
from zoneinfo import ZoneInfo
import datetime as dt

from intakeflow.operators.events import timeline
from intakeflow.plans import events, intake, online, reports
from intakeflow.session import new_run_dir
from intakeflow.sources.tables import read_table

from .compare import duckdb_views


def test_first_row_of_each_new_key_is_loaded_once(spark, sf001):
    batch = sorted(read_table(spark, sf001, "patient_imports").collect(), key=lambda r: r["import_id"])
    stored = {r[0] for r in read_table(spark, sf001, "patients").select("pseudo_id").collect()}
    want = {}
    for r in batch:
        if r["pseudo_id"] not in stored:
            want.setdefault(r["pseudo_id"], (r["import_id"], r["edad"], r["sexo"]))
    out = new_run_dir(spark, "imports")
    got = intake.load_patients_first_wins(spark, sf001, out).collect()
    assert {r["pseudo_id"]: (r["import_id"], r["edad"], r["sexo"]) for r in got} == want
    assert {(r["attempted"], r["inserted"]) for r in got} == {(len(batch), len(want))} and len(got) == len(want) > 0
    assert intake.load_patients_first_wins(spark, sf001, out).count() == 0
    assert spark.read.parquet(f"{out}/patients").count() == len(want)


def test_daily_report_counts_local_days(spark, sf001):
    got = reports.daily_operations_report(spark, sf001).collect()
    con = duckdb_views(sf001)
    tables = {"xrays_received": ("xray_uploads", "received_at"), "episodes_loaded": ("episodes", "ingested_at"),
              "alerts_raised": ("alerts", "created_at")}
    madrid = ZoneInfo("Europe/Madrid")
    for count, (table, at) in tables.items():
        micros = [r[0] for r in con.execute(f"SELECT epoch_us({at}) FROM {table}").fetchall()]
        days = Counter(dt.datetime.fromtimestamp(m / 1e6, madrid).date() for m in micros)
        assert {r["report_date"]: r[count] for r in got if r[count]} == dict(days)
    total = Counter()
    for r in got:
        total.update({c: r[c] for c in reports.REPORT_COUNTS})
    scored = read_table(spark, sf001, "triage_predictions")
    assert total["predictions_pending"] == scored.where("probabilities is null").count()
    assert sum(total[f"predictions_{c}"] for c in ("alta", "media", "baja", "pending")) == scored.count()
    lines = intake.validate_and_split(spark, sf001)
    assert (total["lines_received"], total["lines_rejected"]) == (lines.count(), lines.where("not valid").count())


def test_groups_whose_urgent_cases_are_missed(spark):
    snapshot = ("struct<edad:int,sexo:string,motivo_principal:string,duracion_sintomas:string,intensidad_dolor:int,"
                "fiebre_subjetiva:string,dificultad_respiratoria_subjetiva:string,tos:string,"
                "contacto_covid_reciente:string,enfermedades_cronicas:array<string>,hora_envio:int>")

    def form(age, sex, breath):
        return (age, sex, "otro", "<24h", 0, "no", breath, "no", "no", ["ninguna"], 10)

    high, low = {"alta": 0.8, "media": 0.1, "baja": 0.1}, {"alta": 0.1, "media": 0.1, "baja": 0.8}
    rows = [("a", "v1", form(30, "F", "grave"), high), ("a", "v1", form(30, "F", "grave"), low),
            ("b", "v1", form(70, None, "no"), low), ("gone", None, form(None, "M", None), low), ("a", "v1", form(30, "F", "no"), None)]
    scored = spark.createDataFrame(rows, f"patient_pseudo_id string, model_version string, ficha_snapshot {snapshot}, "
                                         "probabilities map<string,double>")
    patients = spark.createDataFrame([("a", "si", ["diabetes"]), ("b", None, ["ninguna"])],
                                     "pseudo_id string, embarazo string, enfermedades_cronicas array<string>")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.subgroup_audit(scored, patients).collect()}
    urgent, calm = (2, 1, 2, 1, 0.5), (1, 1, 0, 0, None)
    assert got == {
        ("v1", "sexo", "F"): urgent, ("v1", "age_band", "18-64"): urgent, ("v1", "embarazo", "si"): urgent, ("v1", "chronic", "yes"): urgent,
        ("v1", "sexo", "unknown"): calm, ("v1", "age_band", "65+"): calm, ("v1", "embarazo", "unknown"): calm, ("v1", "chronic", "no"): calm,
        (None, "sexo", "M"): calm, (None, "age_band", "unknown"): calm, (None, "embarazo", "unknown"): calm, (None, "chronic", "unknown"): calm}


def test_each_submission_has_three_events_once(spark, sf0001):
    out = new_run_dir(spark, "online-events")
    first = online.online_run_events(spark, sf0001, out)
    forms = {r["correlation_id"]: r for r in online.web_form_contract(spark, sf0001).collect()}
    rows = first.collect()
    assert len(rows) == 3 * len(forms) == len({r["event_id"] for r in rows})
    for r in rows:
        if r["seq"] == 3:
            accepted = forms[r["correlation_id"]]["accepted"]
            assert r["event"] == ("pipeline.online.end" if accepted else "pipeline.online.rejected")
            assert r["reasons"] == (None if accepted else forms[r["correlation_id"]]["reasons"])
    assert online.online_run_events(spark, sf0001, out).count() == len(rows)
    runs = timeline(spark.read.parquet(f"{out}/events"))
    assert runs.where("finished and not failed").count() == runs.count() == len(forms)


def test_scan_counts_are_written_and_the_window_reaches_the_scan(spark, sf0001):
    out = new_run_dir(spark, "alert-scan")
    events.alert_scan_job(spark, sf0001, out)
    counts = spark.read.parquet(f"{out}/scan_counts").first()
    assert counts["events_scanned"] == counts["alerts_inserted"] + counts["alerts_existing"]
    merged, _ = events.alert_scan(read_table(spark, sf0001, "system_events"), read_table(spark, sf0001, "alerts"))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp" in plan


def test_one_cell_is_read_for_one_cell(spark, sf0001):
    plan = intake.normalize_chronic_conditions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "enfermedades_cronicas" in plan and "telefono" not in plan and "sexo" not in plan
