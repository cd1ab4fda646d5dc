"""Pages found by counts, and feature shuffles that move every value once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from intakeflow.operators import paging
from intakeflow.plans import models, views
from intakeflow.presets import clinical
from intakeflow.session import store


def test_pages_equal_those_of_the_whole_order(spark, monkeypatch):
    monkeypatch.setattr(paging, "FEW", 5)
    start = dt.datetime(2026, 1, 1)
    # A third of the rows were loaded at one moment, and some have no time.
    times = [None if i % 17 == 0 else start if i % 3 == 0 else start + dt.timedelta(minutes=37 * i % 5000) for i in range(400)]
    rows = store(spark.createDataFrame([(f"PAT-{i * 7 % 400:06d}", t) for i, t in enumerate(times)], "id string, at timestamp"))
    whole = [tuple(r) for r in rows.orderBy(F.desc_nulls_last("at"), F.desc("id")).collect()]
    counts = store(paging.hourly_counts(rows, "at"))
    last = None
    for offset in (0, 30, 60, 200, 333, 390):
        first, total = paging.key_at(rows, "at", "id", offset, counts)
        page = [tuple(r) for r in paging.page_from(rows, "at", "id", first, 30).collect()]
        assert total == 400 and page == whole[offset: offset + 30]
        if last and offset in (30, 60):
            assert [tuple(r) for r in paging.page_from(rows, "at", "id", last, 30, inclusive=False).collect()] == page
        last = (None if page[-1][1] is None else rows.where(F.col("id") == page[-1][0]).select(F.unix_micros("at")).first()[0], page[-1][0])
    assert paging.key_at(rows, "at", "id", 400) == (None, 400)
    assert paging.key_at(rows.limit(0), "at", "id", 0) == (None, 0)


def test_next_page_follows_the_last_row(spark, sf0001):
    page = views.patient_listing_page(spark, sf0001, limit=5).orderBy("position").collect()
    after = views.patient_listing_page(spark, sf0001, limit=5, offset=5).orderBy("position").collect()
    micros = spark.createDataFrame([(page[-1].ingested_at,)], "ingested_at timestamp").select(F.unix_micros("ingested_at")).first()[0]
    assert views.patient_listing_page(spark, sf0001, 5, 5, after=(micros, page[-1].pseudo_id)).orderBy("position").collect() == after


def test_each_copy_shuffles_one_feature_one_to_one(spark):
    n = len(clinical.FEATURES)
    rows = spark.createDataFrame([(i, "Alta" if i % 2 else "Baja", [float(i * n + k) for k in range(n)]) for i in range(90)],
                                 "sample_id long, target string, features array<double>")
    copies = {}
    for r in models.shuffled_copies(rows, 2, block=40).collect():
        copies.setdefault((r.fi, r.rep), []).append(r)
    assert len(copies) == 2 * n and copies[0, 0] != copies[0, 1]
    for (fi, _), held in copies.items():
        assert sorted(r.features[fi] for r in held) == [float(i * n + fi) for i in range(90)]
        own = [int(r.features[fi - 1] // n) for r in held]
        assert sorted(own) == list(range(90)) and all(r.target == ("Alta" if i % 2 else "Baja") for i, r in zip(own, held))
        assert all(r.features[k] == i * n + k for i, r in zip(own, held) for k in range(n) if k != fi)
        assert sum(r.features[fi] != i * n + fi for i, r in zip(own, held)) > 60


def test_importance_finds_what_the_labels_depend_on(spark, sf001):
    found = {r.feature: r.importance for r in models.permutation_importance(spark, sf001, repeats=5).collect()}
    assert found.keys() == set(clinical.FEATURES) and abs(found["hora_envio"]) < 0.05
    assert {"intensidad_dolor", "motivo_principal"} <= set(sorted(found, key=found.get)[-5:])
