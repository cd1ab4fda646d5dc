"""Reproducible, partition-independent sampling built on seeded key hashes.

Every random choice is a function of a salted MD5 of the row key, and ranks
inside a class are computed with `bucketed_rank`, so a class holding most of
the rows is still numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash
from ..presets import clinical
from .ranking import hash_rank, split_by_fraction


def stratified_split(df: DataFrame, key: str, label: str, salt: str = "split",
                     percents=(70, 15), split_col: str = "split") -> DataFrame:
    """70/15/15 train/val/test within each label, ordered by h(salt, key) then key."""
    h = seeded_hash(salt, F.col(key))
    ranked = hash_rank(df.withColumn("_h", h), F.col("_h"), F.col(key), [label])
    return (ranked.withColumn(split_col, split_by_fraction(F.col("_rank"), F.col("_group_rows"),
                                                           percents))
                  .drop("_h", "_rank", "_group_rows"))


def stratified_cap(df: DataFrame, key: str, label: str, n: int, salt: str = "cap") -> DataFrame:
    """At most n rows per label, the first by h(salt, key) then key; n <= 0 keeps all."""
    if n <= 0:
        return df
    h = seeded_hash(salt, F.col(key))
    ranked = hash_rank(df.withColumn("_h", h), F.col("_h"), F.col(key), [label])
    return ranked.filter(F.col("_rank") < n).drop("_h", "_rank", "_group_rows")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5,
                     salt: str = "fold") -> DataFrame:
    """Fold number 0..k-1: rank within label by h(salt, key) then key, modulo k."""
    h = seeded_hash(salt, F.col(key))
    ranked = hash_rank(df.withColumn("_h", h), F.col("_h"), F.col(key), [label])
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop(
        "_h", "_rank", "_group_rows")


def _neighbour(label: Column, pick: Column, neighbours: dict) -> Column:
    table = F.create_map(*[x for lab, ns in neighbours.items()
                           for x in (F.lit(lab), F.array(*[F.lit(n) for n in ns]))])
    options = F.try_element_at(table, label)
    return F.coalesce(F.try_element_at(options, (pick % F.size(options)).cast("int") + 1), label)


def inject_label_noise(df: DataFrame, key: str = "sample_id", fraction_percent: int = 5,
                       triage_col: str = "triage_label", disease_col: str = "disease_label",
                       neighbours: dict = clinical.DISEASE_NEIGHBOURS) -> DataFrame:
    """Move labels in group A and contradict symptoms in a disjoint group B.

    Rows are ordered by h('noise', key) then key; with n rows the first
    floor(5% n) form group A and the next floor(5% n) group B.
    """
    h = seeded_hash("noise", F.col(key))
    ranked = hash_rank(df.withColumn("_h", h), F.col("_h"), F.col(key))
    cut = F.floor(F.col("_group_rows") * F.lit(fraction_percent) / F.lit(100))
    group = (F.when(F.col("_rank") < cut, "A").when(F.col("_rank") < 2 * cut, "B"))
    flip_even = (seeded_hash("flip", F.col(key)) % 2) == 0
    t = F.col(triage_col)
    new_triage = (F.when(t.isin("Alta", "Baja"), F.lit("Media"))
                  .when(t == "Media", F.when(flip_even, "Alta").otherwise("Baja"))
                  .otherwise(t))
    new_disease = _neighbour(F.col(disease_col), seeded_hash("nb", F.col(key)), neighbours)
    a = F.col("noise_group") == "A"
    b = F.col("noise_group") == "B"
    return (ranked.withColumn("noise_group", group)
            .withColumn(triage_col, F.when(a, new_triage).otherwise(t))
            .withColumn(disease_col, F.when(a, new_disease).otherwise(F.col(disease_col)))
            .withColumn("intensidad_dolor",
                        F.when(b, F.when(F.col("intensidad_dolor") > 5, 0).otherwise(10))
                        .otherwise(F.col("intensidad_dolor")).cast("int"))
            .withColumn("fiebre_subjetiva",
                        F.when(b, F.lit("no")).otherwise(F.col("fiebre_subjetiva")))
            .drop("_h", "_rank", "_group_rows"))


def class_distribution(df: DataFrame, split: str, label: str, splits: Sequence[str],
                       labels: Sequence[str]) -> DataFrame:
    """Count and share per (split, label), zero rows for absent expected labels.

    Labels outside the expected set keep rows of their own.
    """
    spark = df.sparkSession
    counts = df.groupBy(split, label).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(s, lab) for s in splits for lab in labels],
                                 f"{split} string, {label} string")
    keys = grid.unionByName(counts.select(split, label)).distinct()
    full = keys.join(counts, [split, label], "left").fillna(0, ["rows"])
    totals = full.groupBy(split).agg(F.sum("rows").alias("_total"))
    return (full.join(totals, split)
                .withColumn("share", F.coalesce(F.try_divide(F.col("rows"), F.col("_total")),
                                                F.lit(0.0)))
                .drop("_total"))
