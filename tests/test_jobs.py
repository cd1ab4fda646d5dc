"""Whole jobs on the smallest tables: reruns, restarts and model quality."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from intakeflow.plans import batch, intake, models, scoring, training
from intakeflow.session import new_run_dir, shared_dir
from intakeflow.sources.tables import read_table
from intakeflow.streaming import online_intake, reject_rate


def test_batch_intake_rerun_adds_nothing(spark, sf0001):
    out = new_run_dir(spark, "test-intake")
    first = batch.intake_batch_all_job(spark, sf0001, out).collect()
    sizes = {t: spark.read.parquet(f"{out}/{t}").count()
             for t in ("patients", "episodes", "rejects", "events", "catalog")}
    assert sum(r["records_in"] for r in first) == sum(r["valid"] + r["rejected"] for r in first)
    assert sizes["patients"] == sum(r["patients_inserted"] for r in first)
    second = batch.intake_batch_all_job(spark, sf0001, out).collect()
    assert all(r["skipped"] for r in second)
    assert sizes == {t: spark.read.parquet(f"{out}/{t}").count() for t in sizes}
    ids = [r["id"] for r in spark.read.parquet(f"{out}/episodes").collect()]
    assert sorted(ids) == list(range(min(ids), min(ids) + len(ids)))


def test_online_stream_restart_equals_batch(spark, sf0001):
    src = tempfile.mkdtemp(prefix="run-")
    web = spark.read.parquet(f"{sf0001}/web_forms.parquet").withColumn(
        "_i", F.monotonically_increasing_id()).cache()
    n = web.count()
    for name in ("patients", "episodes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    os.makedirs(f"{src}/web_forms.parquet")

    def add(df, name):
        tmp = tempfile.mkdtemp(prefix="run-")
        df.drop("_i").coalesce(1).write.mode("overwrite").parquet(f"{tmp}/x")
        shutil.copy(glob.glob(f"{tmp}/x/*.parquet")[0], f"{src}/web_forms.parquet/{name}.parquet")

    add(web.orderBy("_i").limit(n // 2), "part1")
    out = online_intake.run_online_stream(spark, src)
    add(web.orderBy("_i").offset(n // 2), "part2")
    online_intake.run_online_stream(spark, src, out)
    streamed = online_intake.current_outcomes(spark, out)
    expected = online_intake.batch_outcomes(spark, sf0001)
    assert streamed.exceptAll(expected).count() == 0
    assert expected.exceptAll(streamed).count() == 0


def test_reject_rate_stream_equals_batch(spark, sf0001):
    streamed = reject_rate.reject_rate_window_alerts(spark, sf0001)
    expected = reject_rate.reject_rate_batch(spark, sf0001)
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0


def test_export_fingerprint_ignores_order(spark, sf0001):
    a = training.training_split_export(spark, sf0001).collect()
    b = training.training_split_export(spark, sf0001).collect()
    assert sorted(a) == sorted(b)
    assert sum(r["rows"] for r in a) == spark.read.parquet(f"{sf0001}/triage_dataset.parquet").count()


def test_encoder_medians_and_codes(spark):
    rows = [(1, 10, "b", "train"), (2, 20, "a", "train"), (3, None, "c", "train"),
            (4, 40, "b", "train"), (5, None, "z", "test")]
    df = spark.createDataFrame(rows, "sample_id long, edad int, sexo string, split string")
    from intakeflow.operators.models import category_codes, exact_medians
    med = exact_medians(df.filter("split = 'train'"), ["edad"]).first()["median"]
    assert med == 20.0
    codes = {r["value"]: r["code"] for r in category_codes(df.filter("split = 'train'"), ["sexo"]).collect()}
    assert codes == {"a": 0, "b": 1, "c": 2}


def test_triage_model_learns_the_rules(spark, sf0001):
    got = models.triage_training_run(spark, sf0001).first()
    assert got["model_version"].startswith("tri-") and got["test_rows"] > 0
    assert got["accuracy"] > 0.5


def test_reject_counts_by_source_match_quarantine(spark, sf0001):
    from collections import Counter

    from intakeflow.plans import intake

    got = {(r["source_file"], r["reason"]): r["lines"]
           for r in intake.reject_counts_by_source(spark, sf0001).collect()}
    expected = Counter()
    for r in intake.reject_quarantine(spark, sf0001).collect():
        for reason in set(r["reject_reasons"]):
            expected[(r["source_file"], reason)] += 1
    assert got == dict(expected)


def test_listing_page_with_and_without_filter_agree(spark, sf0001):
    from intakeflow.plans import views

    overview = views.patient_overview(spark, sf0001).collect()
    ordered = sorted(overview, key=lambda r: (r["ingested_at"], r["pseudo_id"]), reverse=True)
    page = views.patient_listing_page(spark, sf0001, limit=7, offset=3).orderBy("position").collect()
    assert [r["pseudo_id"] for r in page] == [r["pseudo_id"] for r in ordered[3:10]]
    assert [r["triage_class"] for r in page] == [r["triage_class"] for r in ordered[3:10]]
    assert [r["position"] for r in page] == list(range(4, 11))
    assert all(r["total"] == len(overview) for r in page)
    alta = [r for r in ordered if r["triage_class"] == "Alta"]
    filtered = views.patient_listing_page(spark, sf0001, limit=5, triage_class_filter="Alta") \
        .orderBy("position").collect()
    assert [r["pseudo_id"] for r in filtered] == [r["pseudo_id"] for r in alta[:5]]
    assert all(r["total"] == len(alta) for r in filtered)
    assert views.patient_listing_page(spark, sf0001, offset=10 ** 6).count() == 0


def test_reject_reason_counts_brute_force(spark, sf0001):
    from collections import Counter

    from intakeflow.plans import intake

    lines = intake.validate_and_split(spark, sf0001).collect()
    per_day = Counter(r["received_at"].date() for r in lines)
    expected = Counter()
    for r in lines:
        for reason in set(r["reasons"]):
            expected[(r["received_at"].date(), reason)] += 1
    got = intake.reject_reason_counts(spark, sf0001).collect()
    assert {(r["report_date"], r["reason"]): r["lines"] for r in got} == dict(expected)
    for r in got:
        assert abs(r["share"] - r["lines"] / per_day[r["report_date"]]) < 1e-12


def test_online_stream_scores_accepted_forms(spark, sf0001):
    out = online_intake.run_online_stream(spark, sf0001, models=scoring.registered_models(spark, sf0001))
    outcomes = online_intake.current_outcomes(spark, out)
    assert outcomes.exceptAll(online_intake.batch_outcomes(spark, sf0001, scored=True)).count() == 0
    accepted = outcomes.filter("accepted").count()
    triage = spark.read.parquet(f"{out}/triage_predictions").collect()
    disease = spark.read.parquet(f"{out}/disease_predictions").collect()
    assert len(triage) == len(disease) == accepted
    for r in triage:
        assert r["triage_status"] == "completed"
        assert abs(sum(r["probabilities"].values()) - 1.0) < 1e-6
        assert r["predicted_class"] in ("Alta", "Media", "Baja")
    assert all(1 <= len(r["differential"]) <= 3 for r in disease)


def test_landing_bodies_and_invalid_json_match_python(spark, sf0001):
    import json

    from intakeflow.plans import online

    web = spark.read.parquet(f"{sf0001}/web_forms.parquet")

    def as_object(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    landed = online.landing_rows(web).collect()
    payloads = {(r["correlation_id"], r["payload"]) for r in web.collect()}
    by_key = {}
    for cid, payload in payloads:
        obj = as_object(payload)
        body = json.dumps(obj, ensure_ascii=False, sort_keys=True) if obj is not None else payload
        by_key[(cid, body)] = obj is not None
    assert len(landed) == len(by_key)
    for r in landed:
        assert by_key[(r["correlation_id"], r["body"])] == r["parsed"]
        day = r["received_at"].strftime("%Y/%m/%d")
        assert r["landing_path"] == f"online/{day}/{r['correlation_id']}.json"
    contract = {r["correlation_id"]: r for r in online.web_form_contract(spark, sf0001).collect()}
    firsts = {r["correlation_id"]: r["payload"]
              for r in online.first_submissions(web).collect()}
    for cid, payload in firsts.items():
        invalid = contract[cid]["reasons"] == ["invalid_json"]
        assert invalid == (as_object(payload) is None)


def test_file_catalog_repeats_match_content_sets(spark):
    import os
    from collections import defaultdict

    from intakeflow.plans import intake

    from .conftest import data_root

    path = os.path.join(data_root(), "sf0.1")
    content = defaultdict(set)
    for r in intake.lines(spark, path).collect():
        cells = tuple(v for k, v in sorted(r.asDict().items())
                      if k not in ("source_file", "received_at"))
        content[(r["source_file"], r["received_at"])].add(cells)
    got = {(r["source_file"], r["received_at"]): r for r in intake.file_catalog(spark, path).collect()}
    assert got.keys() == content.keys()
    for (source, received), rows in content.items():
        same = [t for (s, t), other in content.items() if s == source and other == rows]
        first = min(same)
        r = got[(source, received)]
        assert r["lines"] == len(rows)
        assert r["first_delivery"] == first and r["repeat"] == (received > first)
        for (s, t), other in content.items():
            if s == source and t != received:
                assert (other == rows) == (got[(s, t)]["fingerprint"] == r["fingerprint"])
    assert any(r["repeat"] for r in got.values())


def test_batch_report_agrees_with_catalog_and_validation(spark):
    import os
    from collections import Counter

    from intakeflow.plans import intake

    from .conftest import data_root

    path = os.path.join(data_root(), "sf0.1")
    out = new_run_dir(spark, "test-intake-sf01")
    report = {(r["source_file"], r["received_at"]): r
              for r in batch.intake_batch_all_job(spark, path, out).collect()}
    repeats = {(r["source_file"], r["received_at"]): r["repeat"]
               for r in intake.file_catalog(spark, path).collect()}
    counts = Counter()
    for r in intake.validate_and_split(spark, path).collect():
        counts[(r["source_file"], r["received_at"], r["valid"])] += 1
    assert report.keys() == repeats.keys()
    for key, r in report.items():
        assert r["skipped"] == repeats[key]
        assert r["valid"] == counts[(*key, True)] and r["rejected"] == counts[(*key, False)]
        assert r["patients_inserted"] == (0 if r["skipped"] else r["valid"])
    loaded = sum(r["patients_inserted"] for r in report.values())
    assert spark.read.parquet(f"{out}/patients").count() == loaded
    assert spark.read.parquet(f"{out}/rejects").count() == sum(
        r["rejected"] for r in report.values() if not r["skipped"])


def written_files(spark) -> set[str]:
    root = shared_dir(spark).removeprefix("file:")
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if not f.endswith(".crc")}


def test_batch_intake_survives_a_stop_and_writes_no_identifiers(spark, sf0001, monkeypatch):
    """The job stops before its last write and is run again: the tables equal those of a clean run."""
    clean, stopped, before = new_run_dir(spark, "clean"), new_run_dir(spark, "stopped"), written_files(spark)
    batch.intake_batch_all_job(spark, sf0001, clean, "sum")
    write = batch._write

    def stops(df, out_dir, table, batch_id):
        if table == "catalog":
            raise InterruptedError
        write(df, out_dir, table, batch_id)

    monkeypatch.setattr(batch, "_write", stops)
    with pytest.raises(InterruptedError):
        batch.intake_batch_all_job(spark, sf0001, stopped, "sum")
    monkeypatch.setattr(batch, "_write", write)
    batch.intake_batch_all_job(spark, sf0001, stopped, "sum")
    for table in ("patients", "episodes", "rejects", "events", "daily_metrics", "run_summaries"):
        got, want = (spark.read.parquet(f"{d}/{table}") for d in (stopped, clean))
        if table == "rejects":
            got, want = (x.withColumn("raw_record", F.to_json("raw_record")) for x in (got, want))
        assert want.count() == got.count() and want.exceptAll(got).count() == 0
    forms = read_table(spark, sf0001, "intake_forms").select("email").where("email like '%@%'").distinct()
    emails = [r["email"].encode() for r in forms.limit(50).collect()]
    files = written_files(spark) - before
    assert emails and files
    for path in files:
        with open(path, "rb") as file:
            data = file.read()
        assert not any(e in data for e in emails), path


def test_written_tables_can_be_read_back(spark, sf0001):
    out = new_run_dir(spark, "written")
    for query, table in ((intake.append_episodes_with_ids, "episodes"), (intake.reject_quarantine, "rejects"),
                         (intake.run_audit_events, "events"), (intake.daily_intake_metrics, "daily_metrics")):
        assert query(spark, sf0001, out_dir=out).count() == spark.read.parquet(f"{out}/{table}").count() > 0
