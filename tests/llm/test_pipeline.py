"""Stages of the corpus pipeline on rows with null and repeated ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import good_quality, known_language, one_of_each, weighted_mix

from .texts import SCHEMA, prose


def rows_of(spark, *rows):
    return spark.createDataFrame([(i, t, "aa", s, len(t)) for i, t, s in rows], SCHEMA)


def test_quality_is_decided_row_by_row(spark):
    good, other = " ".join(prose(1, 60)), " ".join(prose(2, 60))
    docs = rows_of(spark, (None, good, "a"), (None, "too short", "b"), (1, other, "c"), (1, "too short", "d"), (2, good, "e"))
    kept = good_quality(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=lambda r: r.source) == [r for r in docs.collect() if r.source in "ace"]


def test_one_row_of_each_group_is_kept(spark):
    texts = [" ".join(prose(i, 60)) for i in range(4)]
    docs = rows_of(spark, (7, texts[0], "a"), (7, texts[0], "a"), (None, texts[0], "b"), (3, texts[0], "c"), (None, texts[1], "d"),
                   (None, texts[1], "d"), (5, texts[2], "e"), (5, texts[3], "f"), (5, texts[3], "f"))
    kept = one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.source, r.doc_id) for r in kept.collect()) == [("c", 3), ("d", None), ("e", 5), ("f", 5)]


def test_stages_keep_columns_of_any_name(spark):
    rows = [(i, " ".join(prose(i, 60)), "s") for i in range(20)] + [(99, "", "s")]
    more = ["lang_pred", "row_key", "row", "id", "component", "failures", "n_words", "rate", "copies", "a-b"]
    docs = rows_of(spark, *rows).withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in more})
    repeated = docs.union(docs)
    for stage in (known_language, good_quality, one_of_each, weighted_mix):
        for given in (docs, repeated):
            kept = stage(spark, given, "")
            assert kept.columns == docs.columns
            found = kept.collect()
            assert found and all(r[c] == f"{c}{r.doc_id}" for r in found for c in more)
        assert stage(spark, docs.limit(0), "").count() == 0
