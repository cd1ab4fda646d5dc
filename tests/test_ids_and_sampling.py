"""Consecutive ids and hash-ranked samples do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from intakeflow.operators import ranking, validation
from intakeflow.operators.intake import consecutive_ids, format_pseudo_id, load_first_wins
from intakeflow.operators.sampling import inject_label_noise, stratified_cap, stratified_split
from intakeflow.operators.validation import distinct_lines


def lines(spark, n_files=3, per_file=50):
    rows = [(f"f{f}.csv", dt.datetime(2026, 1, 1 + (f % 2), 8), i * 3)
            for f in range(n_files) for i in range(per_file)]
    return spark.createDataFrame(rows, "source_file string, received_at timestamp, row_index bigint")


def test_ids_are_consecutive_and_partition_free(spark):
    base = lines(spark).withColumn("_s", F.lit(999_998).cast("long"))
    a = consecutive_ids(base.repartition(1), F.col("_s"))
    b = consecutive_ids(base.repartition(7, "row_index"), F.col("_s"))
    key = ["source_file", "received_at", "row_index", "_id"]
    assert sorted(a.select(key).collect()) == sorted(b.select(key).collect())
    ids = sorted(r["_id"] for r in a.collect())
    assert ids == list(range(999_999, 999_999 + 150))
    first = a.orderBy("received_at", "source_file", "row_index").first()
    assert first["_id"] == 999_999


def test_pseudo_id_format_grows_past_six_digits(spark):
    df = spark.createDataFrame([(999_999,), (1_000_000,), (1,)], "n long")
    got = [r[0] for r in df.select(format_pseudo_id(F.col("n"))).collect()]
    assert got == ["PAT-999999", "PAT-1000000", "PAT-000001"]


def test_stratified_split_sizes_and_stability(spark):
    rows = [(i, "A" if i % 10 < 7 else ("B" if i % 10 < 9 else "C")) for i in range(1000)]
    df = spark.createDataFrame(rows, "k long, label string")
    a = stratified_split(df.repartition(1), "k", "label")
    b = stratified_split(df.repartition(5), "k", "label")
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = {(r["label"], r["split"]): r["count"] for r in a.groupBy("label", "split").count().collect()}
    assert sizes[("A", "train")] == 490 and sizes[("A", "val")] == 105 and sizes[("A", "test")] == 105
    assert sizes[("C", "train")] == 70 and sizes[("C", "val")] == 15


def test_cap_keeps_n_per_label(spark):
    rows = [(f"p{i}", "A" if i < 30 else "B") for i in range(40)]
    df = spark.createDataFrame(rows, "path string, label string")
    capped = stratified_cap(df, "path", "label", 12)
    counts = {r["label"]: r["count"] for r in capped.groupBy("label").count().collect()}
    assert counts == {"A": 12, "B": 10}
    assert stratified_cap(df, "path", "label", 0).count() == 40


def test_noise_groups_are_disjoint_five_percent(spark):
    rows = [(i, "Media", "inespecifico", 3, "leve") for i in range(400)]
    df = spark.createDataFrame(rows, "sample_id long, triage_label string, disease_label string, "
                                     "intensidad_dolor int, fiebre_subjetiva string")
    out = inject_label_noise(df)
    groups = {r["noise_group"]: r["count"] for r in out.groupBy("noise_group").count().collect()}
    assert groups == {"A": 20, "B": 20, None: 360}
    b = out.filter("noise_group = 'B'").collect()
    assert all(r["intensidad_dolor"] == 10 and r["fiebre_subjetiva"] == "no" for r in b)
    a = out.filter("noise_group = 'A'").collect()
    assert all(r["triage_label"] in ("Alta", "Baja") for r in a)
    assert all(r["disease_label"] != "inespecifico" for r in a)


def test_first_wins_never_updates(spark):
    target = spark.createDataFrame([("PAT-000001", 50)], "pseudo_id string, edad int")
    batch = spark.createDataFrame([("PAT-000001", 1, 20), ("PAT-000002", 3, 30),
                                   ("PAT-000002", 2, 40)],
                                  "pseudo_id string, sample_id long, edad int")
    got = load_first_wins(batch, target, "pseudo_id", ["sample_id"]).collect()
    assert [(r["pseudo_id"], r["edad"], r["attempted"], r["inserted"]) for r in got] == [
        ("PAT-000002", 40, 3, 1)]
    again = load_first_wins(batch, target.unionByName(
        spark.createDataFrame([("PAT-000002", 40)], "pseudo_id string, edad int")),
        "pseudo_id", ["sample_id"])
    assert again.count() == 0


def test_many_single_line_deliveries_get_ids_in_order(spark):
    rows = [(f"f{i % 7}-{i}.csv", dt.datetime(2026, 1, 1) + dt.timedelta(minutes=17 * (i // 3)), i % 2) for i in range(400)]
    frame = spark.createDataFrame(rows, "source_file string, received_at timestamp, row_index bigint").repartition(5)
    got = {(r["received_at"], r["source_file"], r["row_index"]): r["_id"] for r in consecutive_ids(frame, F.lit(10)).collect()}
    assert [got[key] for key in sorted(got)] == list(range(11, 411))


def test_rank_buckets_stay_few_however_many_rows(spark, monkeypatch):
    held, offsets = [], ranking._offsets
    monkeypatch.setattr(ranking, "_offsets", lambda counts, *rest: held.append(counts.count()) or offsets(counts, *rest))
    ranked = stratified_split(spark.range(20_000).withColumn("label", F.lit("A")), "id", "label")
    assert held[0] <= 4096 and ranked.where("split = 'train'").count() == 14_000


def test_lines_are_dealt_out_before_copies_are_merged(spark):
    merged = distinct_lines(lines(spark).union(lines(spark)))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert merged.count() == 150 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_merged_lines_stay_in_all_partitions(spark):
    assert distinct_lines(lines(spark)).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_more_lines_are_merged_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(validation, "LINES_PER_TASK", 10)
    assert distinct_lines(lines(spark)).rdd.getNumPartitions() == 15


def test_more_lines_are_numbered_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(validation, "LINES_PER_TASK", 10)
    numbered = consecutive_ids(lines(spark), F.lit(0))
    assert numbered.rdd.getNumPartitions() == 15 and numbered.agg(F.max("_id")).first()[0] == 150


def test_ranks_count_rows_without_a_group_or_bucket(spark):
    rows = spark.createDataFrame([(None, None, 1), (None, None, 2), (None, 5, 3), ("a", None, 4), ("a", 5, 5)], "g string, b int, k int")
    ranked = ranking.bucketed_rank(rows, [F.col("b"), F.col("k")], [F.col("b")], ["g"], partitions=3)
    assert {r["k"]: (r["_rank"], r["_group_rows"]) for r in ranked.collect()} == {1: (0, 3), 2: (1, 3), 3: (2, 3), 4: (0, 2), 5: (1, 2)}
