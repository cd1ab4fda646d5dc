"""Trained models: held-out accuracy on made-up texts, and the unigram figures against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from intakeflow.llm.context_mix import WORDS, ContextMixer, scored_texts, shared_beginnings
from intakeflow.llm.language_id import identified, train
from intakeflow.llm.quality_model import quality_scores

from .texts import ODD, WORD, documents, lowered, prose


def test_language_of_held_out_texts(spark):
    alphabets = {"aa": "abcdefg", "bb": "efghijk", "cc": "éèàüß"}
    langs = [list(alphabets)[i % 3] for i in range(300)]
    texts = [" ".join(prose(i, 30, alphabets[langs[i]])) for i in range(300)]
    docs = documents(spark, texts + ODD, langs + [None] * len(ODD)).withColumn("lettered", F.lit(1))
    model = train(docs, F.col("doc_id") % 4 != 2, "text", "lang")
    got = {r.doc_id: r for r in identified(docs, model).collect()}
    held = [i for i in range(2, 300, 4)]
    assert sum(got[i].lang_pred == langs[i] for i in held) >= 0.97 * len(held)
    assert sum(got[i].lang_rejected for i in range(300)) <= 3
    assert [got[300 + i].lang_pred == "und" for i in range(len(ODD))] == [t is None or not any(c.isalpha() for c in t) for t in ODD]
    assert all(0 <= r.lang_score <= 1 for r in got.values())
    empty = documents(spark, [None])
    assert identified(empty, train(empty, F.lit(True), "text", "lang")).first().lang_pred == "und"


def test_unlearned_languages_are_rejected(spark):
    texts = [" ".join(prose(i, 30, "abcdefg" if i % 2 else "hijklmn")) for i in range(300)]
    model = train(documents(spark, texts, ["aa" if i % 2 else "bb" for i in range(300)]), F.lit(True), "text", "lang")
    strange = [" ".join(prose(1000 + i, 30, "бгджлф")) for i in range(50)]
    got = {r.doc_id: r.lang_rejected for r in identified(documents(spark, texts + strange), model).collect()}
    assert sum(got[i] for i in range(300)) <= 3 and sum(got[300 + i] for i in range(50)) >= 45


def test_copies_without_ids_teach_once(spark):
    texts = [" ".join(prose(i, 30, "abcdefg" if i % 2 else "hijklmn")) for i in range(100)] + [" ".join(prose(1, 30, "abcdefg"))] * 400
    docs = documents(spark, texts, ["aa" if i % 2 or i >= 100 else "bb" for i in range(500)]).withColumn("doc_id", F.lit(None).cast("long"))
    got = identified(docs, train(docs, F.lit(True), "text", "lang")).where("lang = lang_pred").count()
    assert got >= 495


def test_every_row_is_scored_also_without_an_id(spark):
    texts = [" ".join(prose(i, 20)) for i in range(30)]
    rows = documents(spark, texts + texts)
    named = rows.withColumn("doc_id", F.when(F.col("doc_id") >= 30, F.col("doc_id") % 3))
    whole = {r.id: r.score for r in scored_texts(rows, F.lit(True)).collect()}
    got = scored_texts(named, F.lit(True)).collect()
    assert sum(r.id is None for r in got) == 30 and len(got) == 60
    assert np.allclose(sorted(r.score for r in got), sorted(whole.values()))
    assert scored_texts(rows.limit(0), F.lit(True)).count() == 0


def test_quality_of_held_out_texts(spark):
    texts = [" ".join(w + ("###" if i % 3 == 0 else "") for w in prose(i % 40, 40)) for i in range(600)]
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(601, None)], "doc_id long, quality int")
    got = {r.id: r.score for r in quality_scores(docs, labels, F.col("id") % 4 != 2).collect()}
    held = range(2, 600, 4)
    assert sum((got[i] >= 0.7) == (i % 3 > 0) for i in held) >= 0.97 * len(held)
    assert len(got) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in got.values())
    assert {r.score for r in quality_scores(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}


def test_text_probabilities(spark):
    rng = random.Random(1)
    stock = prose(9, 300)
    texts = [" ".join(rng.choices(stock, [1 / (k + 1) for k in range(300)], k=80)).title() for _ in range(120)] + ODD
    texts.append(" ".join(prose(77, 80, "qxzvkw")))
    got = {r.id: r for r in scored_texts(documents(spark, texts), F.col("doc_id") % 7 != 2, frequent=0.01).collect()}
    split = {i: WORD.findall(lowered(t)) + [None] for i, t in enumerate(texts)}
    counts = Counter(w for i, words in split.items() if i % 7 != 2 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in split.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9, abs_tol=1e-9) and got[i].score < 0
    assert got[len(texts) - 1].bits_per_byte > 1.5 * max(got[i].bits_per_byte for i in range(120))


def test_scores_use_the_counts_of_all_words(spark):
    stock = prose(5, 200)
    texts = [" ".join(random.Random(i).choices(stock, k=60)) for i in range(60)]
    few, many = ({r.id: r.score for r in scored_texts(documents(spark, texts), F.col("doc_id") % 7 != 2, frequent=f).collect()}
                 for f in (0.5, 1e-9))
    assert all(math.isclose(few[i], many[i], rel_tol=1e-6) for i in range(len(texts)))


def test_beginnings_are_counted_across_blocks(spark):
    counts = {w: i % 4 for i, w in enumerate(sorted(set(prose(3, 300, "abc")) | {""}))}
    words = spark.createDataFrame([(i, w.encode(), n) for i, (w, n) in enumerate(counts.items())], WORDS).repartitionByRange(
        3, "word").sortWithinPartitions("word")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        model = ContextMixer(shared_beginnings(words))

        def seen(batches):
            for batch in batches:
                coded, _, which, starts = model._coded(batch)
                each = np.split(coded.begun[0].sum(axis=0)[which].astype(np.int64), starts[1:-1])
                yield pa.record_batch({"word": batch["word"], "seen": pa.array([x.tolist() for x in each], pa.list_(pa.int64()))})

        got = {bytes(r.word).decode(): r.seen for r in words.mapInArrow(seen, "word binary, seen array<long>").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {w: [sum(n for o, n in counts.items() if o.startswith(w[:i])) for i in range(len(w) + 1)] for w in counts}
