"""Tabular model jobs: encoding, training runs, the registry, cross-validation and
permutation importance.

Models are MLlib random forests over the 19 encoded features. A training run
saves the fitted model with its encoder, parameters and metrics, and appends a
row to the model registry; `current_model` loads the newest one as it was saved.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import row_fingerprint, set_fingerprint
from ..operators import evaluation as ev
from ..operators import models as ops
from ..operators import sampling
from ..presets import clinical
from ..session import cut_lineage, path_exists, shared_dir
from .training import split_dataset

TRIAGE_KEYS = ["alta", "media", "baja"]


class SavedModel(NamedTuple):
    """A registered model as loaded: its version, the forest, and the one-row encoder frame."""

    version: str
    forest: RandomForestClassificationModel
    encoder: DataFrame


def model_store(spark: SparkSession, folder: str) -> str:
    """Where the models trained on the tables of `folder` are kept, the same for every session."""
    return f"{shared_dir(spark)}/models-{hashlib.sha256(folder.encode()).hexdigest()}"


def encoded_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The split labelled set with `features` encoded by an encoder fitted on train rows."""
    s = split_dataset(spark, folder)
    encoder = ops.fit_encoder(s.filter(F.col("split") == "train"))
    return ops.encode(s, encoder)


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 19 encoded features of every labelled form (fitted on training rows only)."""
    return encoded_dataset(spark, folder).select("sample_id", "features")


def dataset_fingerprint(rows: DataFrame) -> str:
    """Order-free fingerprint of a set of rows (an aggregate; one short string returned)."""
    cols = sorted(rows.columns)
    h1 = row_fingerprint(*[F.col(c) for c in cols])
    h2 = row_fingerprint(F.lit("second"), *[F.col(c) for c in cols])
    return rows.agg(set_fingerprint(h1, h2).alias("f")).first()["f"]


def model_version(prefix: str, params: dict, train_rows: DataFrame, trained_on: dt.date | None = None) -> str:
    """'<prefix>-<yyyymmdd>-<hash8>': the hash covers the sorted parameters and the set of training rows."""
    day = (trained_on or dt.datetime.now(dt.timezone.utc).date()).strftime("%Y%m%d")
    return f"{prefix}-{day}-{ops.version_suffix(params, dataset_fingerprint(train_rows))}"


def register_model(spark: SparkSession, out_dir: str, task: str, prefix: str, model,
                   encoder: DataFrame, params: dict, metrics: dict, train_rows: DataFrame,
                   trained_on: dt.date | None = None) -> str:
    """Save the model, its encoder, parameters and metrics, and append it to the registry.

    The newest registry row of a task is its current model. Returns the version.
    """
    version = model_version(prefix, params, train_rows, trained_on)
    artifact = f"{out_dir}/{task}/{version}/{uuid.uuid4().hex}"
    model.save(f"{artifact}/model")
    encoder.write.parquet(f"{artifact}/encoder")
    entry = spark.createDataFrame(
        [(artifact, task, version, "random_forest", json.dumps(params, sort_keys=True),
          json.dumps(metrics, sort_keys=True))],
        "artifact_dir string, task string, version string, backbone string, "
        "params_json string, metrics_json string").withColumn(
        "created_at", F.current_timestamp())
    entry.write.mode("append").parquet(f"{out_dir}/registry")
    return version


def current_models(spark: SparkSession, out_dir: str) -> DataFrame:
    """The registry with `is_current` marking the newest model of each task."""
    reg = spark.read.parquet(f"{out_dir}/registry")
    w = Window.partitionBy("task")
    newest = F.max(F.struct("created_at", "version")).over(w)
    return reg.withColumn("is_current", F.struct("created_at", "version") == newest)


def current_model(spark: SparkSession, out_dir: str, task: str) -> SavedModel | None:
    """The current model of a task as it was saved, or None when none is registered."""
    if not path_exists(spark, f"{out_dir}/registry"):
        return None
    row = current_models(spark, out_dir).where(F.col("is_current") & (F.col("task") == task)).first()
    return row and SavedModel(row["version"], RandomForestClassificationModel.load(f"{row['artifact_dir']}/model"),
                              spark.read.parquet(f"{row['artifact_dir']}/encoder"))


def _metrics_dict(per_class: DataFrame, labels, matrix: DataFrame) -> dict:
    """Small metrics summary for the artifact (label-count sized, safe to collect)."""
    summary = ev.quality_summary(per_class, labels[0]).first().asDict()
    cells = {(r["actual_index"], r["predicted_index"]): r["rows"] for r in matrix.collect()}
    cm = [[cells.get((i, j), 0) for j in range(len(labels))] for i in range(len(labels))]
    return {"labels": list(labels), "confusion_matrix": cm, "test_rows": summary["rows"],
            "accuracy": summary["accuracy"], "f1_macro": summary["macro_f1"],
            "f1_weighted": summary["weighted_f1"]}


def _run(spark, folder, task, label, labels, weight, prefix, out_dir, params, prob_keys=None):
    split = split_dataset(spark, folder)
    encoder = cut_lineage(ops.fit_encoder(split.filter(F.col("split") == "train")))
    data = ops.encode(split, encoder).cache()
    train = data.filter(F.col("split") == "train")
    if weight:
        counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
        total = train.agg(F.count(F.lit(1)).alias("_n"))
        c = len(labels)
        w = counts.crossJoin(total).select(
            label, (F.col("_n") / F.greatest(F.lit(c) * F.col("_c"), F.lit(1))).alias("_w"))
        train = train.join(F.broadcast(w), label)
    model = ops.train_forest(train, label, labels, "_w" if weight else None, params)
    # Every task that scores rows unpacks the whole forest first, so few tasks take the rows.
    unseen = data.coalesce(ops.task_count(spark, data.count()))
    test = ops.predict(model, unseen.filter(F.col("split") == "test"), labels, prob_keys)
    matrix = ev.confusion_matrix(test, label, "predicted", labels).cache()
    per_class = ev.per_class_metrics(matrix, labels).cache()
    validated = ops.predict(model, unseen.filter(F.col("split") == "val"), labels, prob_keys)
    right = validated.agg(F.avg((F.col("predicted") == F.col(label)).cast("double")).alias("share")).first()
    metrics = dict(_metrics_dict(per_class, labels, matrix), validation_accuracy=right["share"])
    version = register_model(spark, out_dir or model_store(spark, folder), task, prefix, model, encoder,
                             dict(ops.DEFAULT_FOREST, **(params or {})), metrics,
                             train.select("sample_id", label, "features"))
    summary = cut_lineage(ev.quality_summary(per_class, labels[0]).withColumn(
        "model_version", F.lit(version)))
    for cached in (per_class, matrix, data):
        cached.unpersist()
    return summary


def triage_training_run(spark: SparkSession, folder: str, out_dir: str | None = None,
                        params: dict | None = None) -> DataFrame:
    """Train the urgency model on the training split, evaluate on test and register it."""
    s = _run(spark, folder, "triage", "target", clinical.TRIAGE_LABELS, False, "tri", out_dir,
             params, TRIAGE_KEYS)
    return s.select("model_version", F.col("rows").alias("test_rows"), "accuracy", "macro_f1",
                    "alta_recall")


def disease_training_run(spark: SparkSession, folder: str, out_dir: str | None = None,
                         params: dict | None = None) -> DataFrame:
    """Train the class-balanced condition model, evaluate on test and register it."""
    s = _run(spark, folder, "disease", "disease_target", clinical.DISEASE_LABELS, True, "dis",
             out_dir, params)
    return s.select("model_version", F.col("rows").alias("test_rows"), "accuracy", "macro_f1",
                    "weighted_f1")


def triage_cross_validation(spark: SparkSession, folder: str, k: int = 5,
                            params: dict | None = None) -> DataFrame:
    """Stratified k-fold cross-validation over train plus validation rows."""
    s = split_dataset(spark, folder).filter(F.col("split").isin("train", "val"))
    s = sampling.stratified_folds(s, "sample_id", "target", k).cache()
    labels = clinical.TRIAGE_LABELS
    rows = []
    for fold in range(k):
        fit_rows = s.filter(F.col("fold") != fold)
        encoder = cut_lineage(ops.fit_encoder(fit_rows))
        enc = ops.encode(s, encoder)
        model = ops.train_forest(enc.filter(F.col("fold") != fold), "target", labels,
                                 params=params)
        scored = ops.predict(model, enc.filter(F.col("fold") == fold), labels, TRIAGE_KEYS)
        summary = ev.quality_summary(ops.evaluate(scored, "target", labels), "Alta")
        rows.append(summary.select(F.lit(fold + 1).alias("fold"), "rows", "accuracy",
                                   "macro_f1"))
    folds = rows[0]
    for r in rows[1:]:
        folds = folds.unionByName(r)
    folds = cut_lineage(folds)
    s.unpersist()
    mean = folds.agg(F.lit(0).alias("fold"), F.sum("rows").alias("rows"),
                     F.avg("accuracy").alias("accuracy"), F.avg("macro_f1").alias("macro_f1"),
                     F.stddev_samp("accuracy").alias("acc_std"),
                     F.stddev_samp("macro_f1").alias("f1_std"))
    out = (folds.withColumn("acc_std", F.lit(None).cast("double"))
                .withColumn("f1_std", F.lit(None).cast("double")).unionByName(mean))
    return out.select(F.col("fold").cast("int"), F.col("rows").cast("long"), "accuracy",
                      "macro_f1", "acc_std", "f1_std")


def shuffled_copies(rows: DataFrame, repeats: int, block: int = 256) -> DataFrame:
    """Copies of all rows (sample_id, target, features), in each of which one feature is shuffled: fi, rep, target, features.

    Rows are dealt at random to blocks of about `block`, the only time they move. Within a block
    the hash order of its places, another one for every feature and repeat, tells which row each
    takes its value from. Copies are made where the block lies, and no permutation is sorted whole.
    """
    count, combinations = rows.count(), len(clinical.FEATURES) * repeats
    blocks = F.greatest(F.lit(1), F.ceil(F.lit(count / block)))
    member = F.struct(F.xxhash64("sample_id").alias("h"), "sample_id", "target", "features")
    # The number of tasks follows the copies: by their own size the blocks would fit into one.
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "sample_id"), blocks)).repartition(
        ops.task_count(rows.sparkSession, count * combinations), "block").groupBy("block").agg(
        F.sort_array(F.collect_list(member)).alias("rows"))
    combos = rows.sparkSession.range(combinations).select(
        (F.col("id") / repeats).cast("int").alias("fi"), (F.col("id") % repeats).cast("int").alias("rep"))
    places = F.sequence(F.lit(0), F.size("rows") - 1)
    donors = F.sort_array(F.transform(places, lambda i: F.struct(F.xxhash64("fi", "rep", "block", i).alias("h"), i.alias("place"))))

    def swapped(donor: Column, i: Column) -> Column:
        value = F.get(F.get("rows", donor["place"])["features"], F.col("fi"))
        row = F.get("rows", i)
        return F.struct(row["target"].alias("target"), F.transform(
            row["features"], lambda x, k: F.when(k == F.col("fi"), value).otherwise(x)).alias("features"))

    each = dealt.crossJoin(F.broadcast(combos)).withColumn("donors", donors)
    return each.select("fi", "rep", F.transform("donors", swapped).alias("copies")).select("fi", "rep", F.inline("copies"))


def permutation_importance(spark: SparkSession, folder: str, repeats: int = 10,
                           params: dict | None = None) -> DataFrame:
    """Mean accuracy lost on the test split when one feature is shuffled, per feature."""
    labels = clinical.TRIAGE_LABELS
    data = encoded_dataset(spark, folder).cache()
    model = ops.train_forest(data.filter(F.col("split") == "train"), "target", labels, params=params)
    test = data.filter(F.col("split") == "test").select("sample_id", "target", "features")
    right = F.avg((F.col("predicted") == F.col("target")).cast("double"))
    base = ops.predict(model, test, labels, TRIAGE_KEYS).agg(right).first()[0]
    acc = ops.predict(model, shuffled_copies(test, repeats), labels, TRIAGE_KEYS).groupBy("fi", "rep").agg(right.alias("acc"))
    name = F.get(F.array(*[F.lit(f) for f in clinical.FEATURES]), F.col("fi"))
    out = cut_lineage(acc.groupBy(name.alias("feature")).agg(
        (F.lit(base) - F.avg("acc")).alias("importance"), F.coalesce(F.stddev_pop("acc"), F.lit(0.0)).alias("std")))
    data.unpersist()
    return out
