"""Registered models, the prediction logs, and the intake of CSV files that ends in scoring. All files are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from intakeflow.operators import models as ops
from intakeflow.plans import batch, models, scoring
from intakeflow.presets import clinical
from intakeflow.session import new_run_dir
from intakeflow.sources.tables import read_table

from .builders import BASE_FORM


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return scoring.registered_models(spark, sf001)


def test_quality_of_the_registered_models(spark, sf001, trained):
    store = models.model_store(spark, sf001)
    current = {r["task"]: json.loads(r["metrics_json"]) for r in models.current_models(spark, store).where("is_current").collect()}
    triage = current["triage"]
    matrix = triage["confusion_matrix"]
    assert triage["accuracy"] >= 0.75 and triage["f1_macro"] >= 0.68 and matrix[0][0] / sum(matrix[0]) >= 0.5
    assert triage["validation_accuracy"] >= 0.75 and current["disease"]["accuracy"] >= 0.75
    assert scoring.registered_models(spark, sf001).triage.version == trained.triage.version


def test_rescoring_leaves_nothing_to_do(spark, sf001, trained):
    out = new_run_dir(spark, "rescoring")
    rows = {r["id"]: r for r in scoring.rescore_outdated_episodes(spark, sf001, out).collect()}
    last = {}
    for r in read_table(spark, sf001, "triage_predictions").where("admission_id is not null").collect():
        last.setdefault(r["admission_id"], []).append((r["ingested_at"], r["prediction_id"], r["triage_status"], r["probabilities"]))
    episodes = [r["id"] for r in read_table(spark, sf001, "episodes").select("id").collect()]
    assert rows.keys() == set(episodes)
    for i, r in rows.items():
        records = sorted(last.get(i, []), key=lambda x: x[:2])
        assert r["reason"] == ("missing" if not records else "pending" if records[-1][2] == "pending_triage" else "stale_model")
        done = [x[3] for x in records if x[2] == "completed"]
        assert (r["previous_class"] is None) == (not done)
        if done:
            assert done[-1][r["previous_class"].lower()] >= max(done[-1].values()) - 1e-9
        assert r["changed"] == (bool(done) and r["previous_class"] != r["predicted_class"])
    log = spark.read.parquet(f"{out}/triage_predictions")
    assert log.where((F.col("model_version") == trained.triage.version) & F.col("ficha_snapshot.edad").isNotNull()
                     & (F.col("inference_time_ms") > 0)).count() == len(rows)
    assert scoring.rescore_outdated_episodes(spark, sf001, out).count() == 0


def test_episodes_stay_pending_without_models(spark, sf0001):
    rows = scoring.episode_scoring_batch(spark, sf0001, models_available=False).collect()
    assert rows and all((r["triage_status"], r["disease_status"], r["probabilities"], r["differential"])
                        == ("pending_triage", "pending_disease", None, None) for r in rows)


def form_file(*changes: dict) -> bytes:
    lines = [{**BASE_FORM, "dni": "00000000T", **c} for c in changes]
    return "\n".join([",".join(lines[0]), *[",".join(x.values()) for x in lines]]).encode()


def test_csv_files_are_loaded_scored_and_loaded_once(spark, sf001, trained):
    good, same_time = form_file({}, {"edad": "200"}, {}), form_file({"edad": "30"})
    day = [dt.datetime(2026, 3, 1 + d) for d in range(6)]
    sent = [(1, "a.csv", day[0], good), (2, "b.csv", day[1], b"\xff"), (3, "b.csv", day[2], good), (4, "c.txt", day[2], good),
            (5, "a.csv", day[0], same_time), (6, "d.csv", day[3], b"edad\n"), (7, "e.csv", day[4], None)]
    deliveries = spark.createDataFrame(sent, "delivery_id long, source_file string, received_at timestamp, content binary")
    deliveries = deliveries.withColumn("length", F.length("content").cast("long"))
    out = new_run_dir(spark, "csv")
    got = {r["delivery_id"]: tuple(r)[2:] for r in batch.csv_batch_intake_job(spark, deliveries, sf001, out, trained).collect()}
    assert got == {1: ("loaded", None, 3, 2, 1, 2, 2, 2, 0), 2: ("rejected", "encoding", 0, 0, 0, 0, 0, 0, 0),
                   3: ("duplicate", None, 3, 2, 1, 0, 0, 0, 0), 5: ("loaded", None, 1, 1, 0, 1, 1, 1, 0),
                   6: ("loaded", None, 0, 0, 0, 0, 0, 0, 0), 7: ("rejected", "read_error", 0, 0, 0, 0, 0, 0, 0)}
    tables = {"patients": 3, "episodes": 3, "rejects": 1, "triage_predictions": 3, "disease_predictions": 3, "file_events": 2}
    assert {t: spark.read.parquet(f"{out}/{t}").count() for t in tables} == tables
    episodes, log = spark.read.parquet(f"{out}/episodes"), spark.read.parquet(f"{out}/triage_predictions")
    assert {(r["id"], r["paciente_pseudo_id"]) for r in episodes.collect()} == {
        (r["admission_id"], r["patient_pseudo_id"]) for r in log.collect()}
    runs = spark.read.parquet(f"{out}/events").where("event = 'pipeline.ml.done'")
    assert {(r["delivery_id"], r["records"]) for r in runs.collect()} == {(1, 2), (5, 1)}

    again = batch.csv_batch_intake_job(spark, deliveries, sf001, out, trained).collect()
    assert all(r["episodes_inserted"] == 0 and r["status"] != "loaded" for r in again)
    assert batch.csv_batch_intake_job(spark, deliveries.limit(0), sf001, out).count() == 0
    assert {t: spark.read.parquet(f"{out}/{t}").count() for t in tables} == tables


def test_forests_learn_from_as_many_partitions_as_there_are_cores(spark, monkeypatch):
    monkeypatch.setattr(ops.RandomForestClassifier, "fit", lambda self, data: data.rdd.getNumPartitions())
    rows = spark.range(100).select(F.lit("Alta").alias("target"), F.array(F.col("id").cast("double")).alias("features"))
    assert ops.train_forest(rows.repartition(50), "target", clinical.TRIAGE_LABELS) == spark.sparkContext.defaultParallelism


def test_training_keeps_the_place_of_each_row_in_the_trees(spark):
    rows = spark.range(300).select(
        F.element_at(F.array(*[F.lit(x) for x in clinical.TRIAGE_LABELS]), (F.col("id") % 3 + 1).cast("int")).alias("target"),
        F.array((F.col("id") % 3 + F.col("id") % 2).cast("double"), (F.col("id") % 7).cast("double")).alias("features"))
    small = {"numTrees": 3, "maxDepth": 4}
    kept, looked_up = (ops.train_forest(rows, "target", clinical.TRIAGE_LABELS, params=params)
                       for params in (small, {**small, "cacheNodeIds": False}))
    assert kept.getCacheNodeIds()
    assert [t.toDebugString.split("\n", 1)[1] for t in kept.trees] == [t.toDebugString.split("\n", 1)[1] for t in looked_up.trees]


def test_forests_score_rows_in_few_partitions(spark, sf0001, monkeypatch):
    predict, seen = ops.predict, []

    def noted(model, rows, *names):
        seen.append(rows.rdd.getNumPartitions())
        return predict(model, rows, *names)

    monkeypatch.setattr(ops, "predict", noted)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        models.triage_training_run(spark, sf0001, new_run_dir(spark, "models"), {"numTrees": 2, "maxDepth": 2})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen and max(seen) <= 2 * spark.sparkContext.defaultParallelism


def test_forms_from_one_small_file_are_scored_on_every_core(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(scoring, "score_forms", lambda forms, models: dealt.append(forms.rdd.getNumPartitions()) or forms)
    assert scoring.stored_scores(spark, spark.range(100).coalesce(1), object()).count() == 100
    assert dealt == [spark.sparkContext.defaultParallelism]


def test_every_core_scores_shuffled_copies(spark):
    rows = spark.range(2000).select(F.col("id").alias("sample_id"), F.lit("Alta").alias("target"),
                                    F.array(*[F.col("id").cast("double")] * len(clinical.FEATURES)).alias("features"))
    copies = models.shuffled_copies(rows, 1)
    assert copies.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert copies.count() == 2000 * len(clinical.FEATURES)


def test_forms_are_typed_once_before_they_are_numbered(spark, sf0001, monkeypatch):
    number, read = batch.ops.consecutive_ids, []

    def noted(forms, start):
        read.extend(forms.inputFiles())
        return number(forms, start)

    monkeypatch.setattr(batch.ops, "consecutive_ids", noted)
    forms = spark.range(3).select(F.lit("a.csv").alias("source_file"), F.lit(dt.datetime(2026, 3, 1)).alias("received_at"),
                                  F.col("id").alias("row_index"))
    numbered = batch.with_new_ids(forms, sf0001, new_run_dir(spark, "ids"), "one").orderBy("row_index").collect()
    assert [r["episode_id"] - numbered[0]["episode_id"] for r in numbered] == [0, 1, 2]
    assert read


def test_each_fold_encodes_with_stored_medians_and_codes(spark, sf0001, monkeypatch):
    encode, plans = ops.encode, []

    def noted(rows, encoder):
        plans.append(encoder._jdf.queryExecution().analyzed().toString())
        return encode(rows, encoder)

    monkeypatch.setattr(ops, "encode", noted)
    assert models.triage_cross_validation(spark, sf0001, 2, {"numTrees": 2, "maxDepth": 2}).count() == 3
    assert len(plans) == 2 and not any("Aggregate" in p for p in plans)
