"""Queries over the labelled training set, the model artifacts and training history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import row_fingerprint, set_fingerprint
from ..operators import evaluation as ev
from ..operators import sampling
from ..operators.labeling import form_disease_label, form_triage_label
from ..presets import clinical
from ..session import new_run_dir
from ..sources.tables import read_table

SPLITS = ["train", "val", "test"]


def dataset(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "triage_dataset")


def split_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled set with its stratified train/val/test split (by urgency class)."""
    return sampling.stratified_split(dataset(spark, folder), "sample_id", "target")


def triage_rule_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Urgency of each labelled form by the ordered triage rules."""
    return dataset(spark, folder).select("sample_id", form_triage_label().alias("triage_label"))


def disease_rule_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Suspected condition of each labelled form by the ordered condition rules."""
    return dataset(spark, folder).select("sample_id", form_disease_label().alias("disease_label"))


def multi_hot_columns() -> list:
    return [F.coalesce(F.array_contains("enfermedades_cronicas", c), F.lit(False)).alias(f"has_{c}")
            for c in clinical.CHRONIC_CONDITIONS]


def multi_hot_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered 19-column feature row with five has_<condition> flags."""
    d = dataset(spark, folder)
    return d.select("sample_id", *clinical.NUMERIC_FEATURES, *clinical.CATEGORICAL_FEATURES,
                    *multi_hot_columns())


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """train/val/test per labelled form, 70/15/15 within each urgency class."""
    return split_dataset(spark, folder).select("sample_id", "target", "split")


def label_noise_injection(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rule labels with label noise in 5% of rows and contradicted symptoms in 5%."""
    d = dataset(spark, folder).select(
        "sample_id", "intensidad_dolor", "fiebre_subjetiva",
        form_triage_label().alias("triage_label"), form_disease_label().alias("disease_label"))
    return sampling.inject_label_noise(d).select(
        "sample_id", "noise_group", "triage_label", "disease_label", "intensidad_dolor",
        "fiebre_subjetiva")


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each urgency class per split, zeros included."""
    return sampling.class_distribution(split_dataset(spark, folder), "split", "target", SPLITS,
                                       clinical.TRIAGE_LABELS).select(
        "split", "target", "rows", "share")


def class_balance_gate(spark: SparkSession, folder: str, triage_min: float = 0.10,
                       disease_min: float = 0.005) -> DataFrame:
    """Pass/fail per split, task and label against a minimum share; absent classes fail."""
    s = split_dataset(spark, folder)
    parts = []
    for task, col, labels, minimum in (("triage", "target", clinical.TRIAGE_LABELS, triage_min),
                                       ("disease", "disease_target", clinical.DISEASE_LABELS,
                                        disease_min)):
        dist = sampling.class_distribution(s, "split", col, SPLITS, labels)
        dist = dist.filter(F.col(col).isin(*labels))
        parts.append(dist.select("split", F.lit(task).alias("task"), F.col(col).alias("label"),
                                 "share", (F.col("share") >= minimum).alias("passes")))
    out = parts[0].unionByName(parts[1])
    gate = out.groupBy("split", "task").agg(F.bool_and("passes").alias("split_passes"))
    return out.join(gate, ["split", "task"])


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced weight N / max(C * n_class, 1) of each condition label on training rows."""
    train = split_dataset(spark, folder).filter(F.col("split") == "train")
    labels = spark.createDataFrame([(lab,) for lab in clinical.DISEASE_LABELS], "label string")
    counts = train.groupBy(F.col("disease_target").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"))
    total = train.agg(F.count(F.lit(1)).alias("_n"))
    c = len(clinical.DISEASE_LABELS)
    return (labels.join(counts, "label", "left").fillna(0, ["rows"]).crossJoin(total)
            .select("label", F.col("rows").cast("long"),
                    (F.col("_n") / F.greatest(F.lit(c) * F.col("rows"), F.lit(1))).cast("double")
                    .alias("weight")))


def _triage_matrix(spark, folder):
    d = dataset(spark, folder).select("target", form_triage_label().alias("predicted"))
    return ev.confusion_matrix(d, "target", "predicted", clinical.TRIAGE_LABELS)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Stored urgency targets against the rule labels, all nine cells."""
    return _triage_matrix(spark, folder)


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per urgency class, worst F1 first."""
    return ev.per_class_metrics(_triage_matrix(spark, folder), clinical.TRIAGE_LABELS)


def model_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, macro and weighted F1, Alta recall and its warning flag."""
    m = ev.per_class_metrics(_triage_matrix(spark, folder), clinical.TRIAGE_LABELS)
    return ev.quality_summary(m, "Alta", clinical.MIN_CLASS_RECALL)


def top_confusions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Largest off-diagonal cells of the condition matrix (targets against rule labels)."""
    if k not in (1, 5, 10):
        raise ValueError("k must be 1, 5 or 10")
    d = dataset(spark, folder).select("disease_target", form_disease_label().alias("predicted"))
    m = ev.confusion_matrix(d, "disease_target", "predicted", clinical.DISEASE_LABELS)
    return ev.top_confusions(m, k)


def _artifacts(spark, folder):
    return ev.parsed_metrics(read_table(spark, folder, "model_artifacts"))


def triage_evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, macro F1 and the most frequent error of every stored model's matrix."""
    a = _artifacts(spark, folder).filter(ev.has_matrix(F.col("_m")))
    mm = ev.matrix_metrics(F.col("_m"))
    top = mm["top"]
    has_error = F.coalesce(top["n"] > 0, F.lit(False))
    return a.select(
        "artifact_dir", "task", mm["total"].alias("test_rows"),
        mm["accuracy"].cast("double").alias("accuracy"),
        F.coalesce(mm["macro_f1"], F.lit(0.0)).cast("double").alias("macro_f1"),
        F.when(has_error, F.element_at(F.col("_m.labels"), (1 - top["ni"]).cast("int")))
        .alias("top_error_actual"),
        F.when(has_error, F.element_at(F.col("_m.labels"), (1 - top["nj"]).cast("int")))
        .alias("top_error_predicted"),
        F.when(has_error, top["n"]).cast("long").alias("top_error_rows"))


def importance_audit(spark: SparkSession, folder: str, feature: str = "hora_envio",
                     threshold: float = 0.005) -> DataFrame:
    """Top five features per model and a warning when the hour feature matters too much."""
    a = _artifacts(spark, folder).filter(F.col("_m.permutation_importance").isNotNull())
    imp = F.col("_m.permutation_importance")
    ranked = F.array_sort(F.transform(
        F.map_entries(imp), lambda e: F.struct((-e["value"]).alias("neg"), e["key"].alias("k"))))
    top5 = F.transform(F.slice(ranked, 1, 5), lambda e: e["k"])
    mx = F.array_max(F.map_values(imp))
    hour = F.try_element_at(imp, F.lit(feature))
    ratio = F.when((mx > 0) & hour.isNotNull(), hour / mx).otherwise(F.lit(0.0))
    return a.select("artifact_dir", top5.alias("top_features"), mx.alias("max_importance"),
                    ratio.alias("ratio"), (ratio > threshold).alias("warns"))


VERSION_PATTERN = "^(tri|dis|rx)-([a-z0-9]+-)?[0-9]{8}-[0-9a-f]{8}$"


def model_registry_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Registry view: version format, completeness and the current model per task."""
    a = read_table(spark, folder, "model_artifacts")
    parsed = F.from_json(F.col("metrics_json"), "map<string,string>")
    latest = a.groupBy("task").agg(F.max_by("artifact_dir", F.struct("created_at", "version"))
                                   .alias("_current"))
    return (a.join(latest, "task", "left")
             .select("artifact_dir", "task", "version",
                     (F.col("metrics_json").isNotNull() & parsed.isNotNull()).alias("complete"),
                     F.coalesce(F.col("version").rlike(VERSION_PATTERN), F.lit(False))
                     .alias("well_formed"),
                     (F.col("artifact_dir") == F.col("_current")).alias("is_current")))


def best_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Per training run: best epoch, its validation F1, epochs since, and early-stop epoch."""
    return ev.best_epoch(read_table(spark, folder, "training_history"))


def image_model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Image models with complete metrics ranked by macro F1, COVID recall, accuracy."""
    a = _artifacts(spark, folder).filter((F.col("task") == "radiography")
                                         & ev.has_matrix(F.col("_m")))
    mm = ev.matrix_metrics(F.col("_m"))
    best = (read_table(spark, folder, "training_history").groupBy(F.col("run_id").alias("version"))
            .agg(F.max("val_f1_macro").alias("best_val_f1_macro")))
    rows = a.select(
        "artifact_dir", "version", "backbone", mm["total"].alias("test_rows"),
        mm["accuracy"].cast("double").alias("accuracy"),
        F.coalesce(mm["macro_f1"], F.lit(0.0)).cast("double").alias("f1_macro"),
        ev.label_recall(F.col("_m"), mm["recall"], "COVID-19").alias("recall_covid"),
        ev.label_recall(F.col("_m"), mm["recall"], "Neumonía").alias("recall_neumonia"))
    rows = rows.join(best, "version", "left")
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("f1_macro"), F.desc_nulls_last("recall_covid"), F.desc("accuracy"),
                       F.asc("artifact_dir"))
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "artifact_dir",
                       "version", "backbone", "test_rows", "accuracy", "f1_macro", "recall_covid",
                       "recall_neumonia", "best_val_f1_macro")


def export_rows(df: DataFrame) -> DataFrame:
    """The labelled rows as written to CSV: lists joined by '|'."""
    return df.withColumn("enfermedades_cronicas", F.array_join("enfermedades_cronicas", "|"))


def training_split_export_job(spark: SparkSession, folder: str, out_dir: str | None = None):
    """Write one CSV folder per split (with header) and the manifest; returns the manifest."""
    out_dir = out_dir or new_run_dir(spark, "splits")
    rows = export_rows(split_dataset(spark, folder))
    rows.write.mode("overwrite").partitionBy("split").option("header", True).csv(f"{out_dir}/csv")
    cols = [c for c in rows.columns if c != "split"]
    h1 = row_fingerprint(*[F.col(c) for c in sorted(cols)])
    h2 = row_fingerprint(F.lit("second"), *[F.col(c) for c in sorted(cols)])
    manifest = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("target") == "Alta").alias("alta"),
        F.count_if(F.col("target") == "Media").alias("media"),
        F.count_if(F.col("target") == "Baja").alias("baja"),
        set_fingerprint(h1, h2).alias("fingerprint"))
    manifest.write.mode("overwrite").parquet(f"{out_dir}/manifest")
    return spark.read.parquet(f"{out_dir}/manifest")


def training_split_export(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the written train/val/test files: rows, class counts, fingerprint."""
    return training_split_export_job(spark, folder).select("split", "rows", "alta", "media",
                                                           "baja", "fingerprint")
