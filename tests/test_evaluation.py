"""Golden metrics from stored matrices, importances and training histories."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from intakeflow.operators import evaluation as ev

TRIAGE = ["Alta", "Media", "Baja"]
MATRIX = [[223, 48, 7], [18, 911, 13], [1, 36, 243]]


def matrix_frame(spark, labels, cm):
    rows = [(a, p, i, j, cm[i][j]) for i, a in enumerate(labels) for j, p in enumerate(labels)]
    return spark.createDataFrame(rows, "actual string, predicted string, actual_index int, "
                                       "predicted_index int, rows long")


def test_per_class_and_summary_golden(spark):
    m = matrix_frame(spark, TRIAGE, MATRIX)
    per = {r["label"]: r for r in ev.per_class_metrics(m, TRIAGE).collect()}
    assert per["Alta"]["precision"] == pytest.approx(0.921488, abs=1e-6)
    assert per["Alta"]["recall"] == pytest.approx(0.802158, abs=1e-6)
    assert per["Alta"]["rank"] == 1
    s = ev.quality_summary(ev.per_class_metrics(m, TRIAGE), "Alta").first()
    assert s["accuracy"] == pytest.approx(0.918, abs=1e-9)
    assert s["macro_f1"] == pytest.approx(0.897783, abs=1e-6)
    assert s["recall_warning"] is True


def test_stored_matrix_metrics_and_top_error(spark):
    metrics = [json.dumps({"labels": TRIAGE, "confusion_matrix": MATRIX}),
               json.dumps({"labels": ["Sana", "Neumonía", "COVID-19"],
                           "confusion_matrix": [[145, 4, 1], [10, 140, 0], [1, 2, 147]]}),
               json.dumps({"labels": ["a", "b"], "confusion_matrix": [[0, 0], [0, 0]]}),
               '{"labels": ["a"', None]
    df = spark.createDataFrame([(i, m) for i, m in enumerate(metrics)], "i int, metrics_json string")
    parsed = ev.parsed_metrics(df).filter(ev.has_matrix(F.col("_m")))
    mm = ev.matrix_metrics(F.col("_m"))
    got = parsed.select("i", mm["accuracy"].alias("acc"), mm["macro_f1"].alias("f1"),
                        mm["top"].alias("top"),
                        ev.label_recall(F.col("_m"), mm["recall"], "COVID-19").alias("covid")) \
        .orderBy("i").collect()
    assert [r["i"] for r in got] == [0, 1, 2]
    assert got[0]["acc"] == pytest.approx(0.918) and got[0]["f1"] == pytest.approx(0.897783, abs=1e-6)
    assert (got[0]["top"]["n"], -got[0]["top"]["ni"], -got[0]["top"]["nj"]) == (48, 0, 1)
    assert got[1]["acc"] == pytest.approx(0.96) and got[1]["f1"] == pytest.approx(0.960079, abs=1e-6)
    assert got[1]["covid"] == pytest.approx(0.98)
    assert got[2]["acc"] == 0.0 and got[2]["top"]["n"] == 0


def test_top_confusions_keep_matrix_order(spark):
    labels = ["a", "b", "c"]
    m = matrix_frame(spark, labels, [[5, 2, 2], [2, 5, 0], [1, 0, 5]])
    got = [(r["rank"], r["actual"], r["predicted"], r["rows"])
           for r in ev.top_confusions(m, 5).collect()]
    assert got == [(1, "a", "b", 2), (2, "a", "c", 2), (3, "b", "a", 2), (4, "c", "a", 1)]


def test_best_epoch_golden(spark):
    f1 = [0.496, 0.582, 0.861, 0.829, 0.819, 0.892, 0.813, 0.884]
    rows = [("r", e + 1, "warmup" if e < 3 else "finetune", v) for e, v in enumerate(f1)]
    rows += [("s", 1, "warmup", 0.5)] + [("s", e, "finetune", 0.4) for e in range(2, 9)]
    rows += [("s", 3, "finetune", 0.4)]
    df = spark.createDataFrame(rows, "run_id string, epoch int, phase string, val_f1_macro double")
    got = {r["run_id"]: r for r in ev.best_epoch(df).collect()}
    r = got["r"]
    assert (r["epochs"], r["best_epoch"], r["since_improvement"], r["stop_epoch"]) == (8, 6, 2, None)
    assert r["best_val_f1"] == pytest.approx(0.892)
    s = got["s"]
    assert (s["epochs"], s["best_epoch"], s["stop_epoch"]) == (8, 1, 6)


def test_class_distribution_zero_fills(spark):
    from intakeflow.operators.sampling import class_distribution
    df = spark.createDataFrame([("train", "Alta"), ("train", "Media"), ("val", "Otra")],
                               "split string, target string")
    got = {(r["split"], r["target"]): (r["rows"], r["share"]) for r in
           class_distribution(df, "split", "target", ["train", "val", "test"], TRIAGE).collect()}
    assert got[("train", "Baja")] == (0, 0.0)
    assert got[("val", "Otra")] == (1, 1.0)
    assert got[("test", "Alta")] == (0, 0.0)
    assert len(got) == 10
