"""Tabular models: feature encoding, training, scoring and evaluation with MLlib.

The encoder is fitted with aggregates only: exact medians come from value
histograms (integer features have few distinct values, so nothing large is
ever sorted in one task), and category codes from the distinct training values
sorted by code point. The fitted encoder is a one-row frame that is broadcast
to the rows it encodes; its size is bounded by the number of distinct category
values, not by the row count.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..presets import clinical
from . import evaluation as ev

# Random forest used for both tabular tasks: bagged entropy trees that see 70% of
# the features at each split. A larger node-statistics budget lets each pass
# over the data grow more nodes, so a tree level takes one pass.
DEFAULT_FOREST = {"numTrees": 50, "maxDepth": 12, "featureSubsetStrategy": "0.7",
                  "impurity": "entropy", "seed": 3, "maxMemoryInMB": 1024}
# Rows that one task trains on or scores when there are more than the cores share.
ROWS_PER_TASK = 1_000_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Tasks for work with a forest: one per core, more only for many rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def _long_format(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(value_type)
                                 .alias("value")) for c in cols])
    return df.select(F.inline(entries))


def exact_medians(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(feature, median) of each numeric column over its non-null values.

    With an even count the median is the mean of the two middle values. Built
    from a value histogram, so the only ordered data is one row per value.
    """
    hist = (_long_format(train, cols, "double").filter(F.col("value").isNotNull())
            .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("feature").orderBy("value")
    w_all = Window.partitionBy("feature")
    cum = (hist.withColumn("_end", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_total", F.sum("n").over(w_all))
               .withColumn("_start", F.col("_end") - F.col("n")))
    lo = F.floor((F.col("_total") - 1) / 2)
    hi = F.floor(F.col("_total") / 2)
    picks = cum.select(
        "feature",
        F.when((F.col("_start") <= lo) & (lo < F.col("_end")), F.col("value")).alias("_lo"),
        F.when((F.col("_start") <= hi) & (hi < F.col("_end")), F.col("value")).alias("_hi"))
    return picks.groupBy("feature").agg(((F.max("_lo") + F.max("_hi")) / 2).alias("median"))


def category_codes(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(feature, value, code): position of each distinct training value by code point."""
    vals = _long_format(train, cols, "string").filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("feature").orderBy("value")
    return vals.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def fit_encoder(train: DataFrame, numeric=clinical.NUMERIC_FEATURES,
                categorical=clinical.CATEGORICAL_FEATURES) -> DataFrame:
    """One row: `medians` map<feature,double> and `codes` map<feature,map<value,int>>."""
    med = exact_medians(train, numeric).agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "median"))).alias("medians"))
    codes = (category_codes(train, categorical).groupBy("feature")
             .agg(F.map_from_entries(F.collect_list(F.struct("value", "code"))).alias("m"))
             .agg(F.map_from_entries(F.collect_list(F.struct("feature", "m"))).alias("codes")))
    return med.crossJoin(codes)


def encoded_features(numeric=clinical.NUMERIC_FEATURES, categorical=clinical.CATEGORICAL_FEATURES,
                     conditions=clinical.CHRONIC_CONDITIONS) -> Column:
    """The feature array, given the encoder's `medians` and `codes` columns on each row."""
    parts = [F.coalesce(F.col(c).cast("double"), F.try_element_at("medians", F.lit(c)))
             for c in numeric]
    for c in categorical:
        table = F.try_element_at("codes", F.lit(c))
        parts.append(F.coalesce(F.try_element_at(table, F.col(c)), F.lit(-1)).cast("double"))
    for c in conditions:
        parts.append(F.when(F.coalesce(F.array_contains("enfermedades_cronicas", c),
                                       F.lit(False)), 1.0).otherwise(0.0))
    return F.array(*parts)


def encode(df: DataFrame, encoder: DataFrame, out: str = "features") -> DataFrame:
    """Add the encoded feature array to every row (the encoder row is broadcast)."""
    return (df.crossJoin(F.broadcast(encoder)).withColumn(out, encoded_features())
              .drop("medians", "codes"))


def label_index(col: str, labels: Sequence[str]) -> Column:
    """0-based index of the label in `labels`, null when outside."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(col))
    return F.when(pos > 0, (pos - 1).cast("double"))


def train_forest(rows: DataFrame, label: str, labels: Sequence[str],
                 weight_col: str | None = None, params: dict | None = None):
    """Fit a multiclass random forest on encoded rows (features array + label).

    For each level of the trees every partition sends the statistics of all nodes, however
    few rows it holds. So the rows lie in about as many partitions as there are cores. Each
    row's place in the trees is kept from level to level, not looked up from the root again.
    """
    p = dict(DEFAULT_FOREST, **(params or {}))
    data = (rows.withColumn("_y", label_index(label, labels)).filter(F.col("_y").isNotNull())
                .withColumn("_x", array_to_vector("features")))
    data = data.coalesce(task_count(rows.sparkSession, data.count()))
    rf = RandomForestClassifier(featuresCol="_x", labelCol="_y", probabilityCol="_prob",
                                rawPredictionCol="_raw", predictionCol="_pred", **{"cacheNodeIds": True, **p})
    if weight_col:
        rf = rf.setWeightCol(weight_col)
    return rf.fit(data)


def predict(model, rows: DataFrame, labels: Sequence[str], prob_keys: Sequence[str] | None = None,
            features: str = "features") -> DataFrame:
    """Add `probabilities` (label -> p map) and `predicted` (plain argmax label)."""
    keys = list(prob_keys or labels)
    scored = model.transform(rows.withColumn("_x", array_to_vector(features)))
    probs = vector_to_array("_prob")
    label_arr = F.array(*[F.lit(x) for x in labels])
    return (scored.withColumn("probabilities", F.map_from_arrays(
                F.array(*[F.lit(k) for k in keys]), probs))
                  .withColumn("predicted", F.element_at(label_arr, F.col("_pred").cast("int") + 1))
                  .drop("_x", "_prob", "_raw", "_pred"))


def evaluate(scored: DataFrame, actual: str, labels: Sequence[str]) -> DataFrame:
    """Per-class metrics of predicted against actual labels."""
    return ev.per_class_metrics(ev.confusion_matrix(scored, actual, "predicted", labels), labels)


def version_suffix(params: dict, dataset_fingerprint: str) -> str:
    """First 8 hex of SHA-256 of the sorted-key parameter JSON, a pipe and the data fingerprint."""
    text = json.dumps(params, sort_keys=True) + "|" + dataset_fingerprint
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:8]
