"""Model evaluation from label pairs or stored confusion matrices.

Confusion matrices have actual classes as rows and predicted classes as
columns, in a fixed label order. Metrics on a zero denominator are 0. Stored
matrices (JSON in the artifact table) are evaluated with array expressions per
row, so no matrix is ever exploded or collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def confusion_matrix(df: DataFrame, actual: str, predicted: str,
                     labels: Sequence[str]) -> DataFrame:
    """One row per (actual, predicted) label pair with its count; zero cells included."""
    spark = df.sparkSession
    counts = (df.filter(F.col(actual).isin(*labels) & F.col(predicted).isin(*labels))
                .groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
                .agg(F.count(F.lit(1)).alias("rows")))
    grid = spark.createDataFrame(
        [(a, p, i, j) for i, a in enumerate(labels) for j, p in enumerate(labels)],
        "actual string, predicted string, actual_index int, predicted_index int")
    return (grid.join(F.broadcast(counts), ["actual", "predicted"], "left")
                .select("actual", "predicted", "actual_index", "predicted_index",
                        F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def per_class_metrics(matrix: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Precision, recall, F1 and support per label; rank 1 is the lowest F1."""
    support = matrix.groupBy(F.col("actual").alias("label")).agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(0))
        .alias("tp"), F.first("actual_index").alias("idx"))
    predicted = matrix.groupBy(F.col("predicted").alias("label")).agg(
        F.sum("rows").alias("predicted_total"))
    j = support.join(predicted, "label")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted_total")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    m = j.select("label", F.col("support").cast("long"), "idx",
                 precision.cast("double").alias("precision"),
                 recall.cast("double").alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    w = Window.orderBy("f1", "idx")
    return (m.withColumn("f1", f1)
             .withColumn("rank", F.row_number().over(w).cast("int"))
             .select("label", "support", "precision", "recall", "f1", "rank"))


def quality_summary(metrics: DataFrame, severe_label: str, min_recall: float = 0.85) -> DataFrame:
    """Accuracy, macro and weighted F1, recall of the severe class and its warning flag."""
    g = metrics.agg(
        F.sum("support").alias("rows"),
        F.sum(F.col("recall") * F.col("support")).alias("_tp"),
        F.avg("f1").alias("macro_f1"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf1"),
        F.max(F.when(F.col("label") == severe_label, F.col("recall"))).alias("alta_recall"))
    return g.select(
        F.col("rows").cast("long"),
        F.coalesce(F.try_divide(F.col("_tp"), F.col("rows")), F.lit(0.0)).alias("accuracy"),
        "macro_f1",
        F.coalesce(F.try_divide(F.col("_wf1"), F.col("rows")), F.lit(0.0)).alias("weighted_f1"),
        "alta_recall", (F.col("alta_recall") < min_recall).alias("recall_warning"))


def top_confusions(matrix: DataFrame, k: int = 5) -> DataFrame:
    """The k largest non-zero off-diagonal cells; ties keep matrix order."""
    cells = matrix.filter((F.col("actual_index") != F.col("predicted_index")) & (F.col("rows") > 0))
    top = cells.orderBy(F.desc("rows"), "actual_index", "predicted_index").limit(k)
    w = Window.orderBy(F.desc("rows"), "actual_index", "predicted_index")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "actual", "predicted",
                      "rows")


# --- stored matrices -----------------------------------------------------------------

METRICS_SCHEMA = ("struct<labels:array<string>,confusion_matrix:array<array<long>>,"
                  "test_rows:long,permutation_importance:map<string,double>>")


def parsed_metrics(artifacts: DataFrame, col: str = "metrics_json") -> DataFrame:
    """Add `_m`, the parsed metrics JSON (null when absent or not parseable)."""
    return artifacts.withColumn("_m", F.from_json(F.col(col), METRICS_SCHEMA,
                                                  {"mode": "PERMISSIVE"}))


def has_matrix(m: Column) -> Column:
    return (m.isNotNull() & m["labels"].isNotNull() & m["confusion_matrix"].isNotNull()
            & (F.size(m["labels"]) > 0)
            & (F.size(m["confusion_matrix"]) == F.size(m["labels"])))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x, F.lit(0)))


def matrix_metrics(m: Column) -> dict[str, Column]:
    """Metrics of a stored matrix column: total, accuracy, per-class arrays, macro F1."""
    cm = m["confusion_matrix"]
    n = F.size(m["labels"])
    idx = F.sequence(F.lit(0), n - 1)
    total = _sum(F.flatten(cm))
    diag = F.transform(idx, lambda i: F.element_at(F.element_at(cm, i + 1), i + 1))
    row_tot = F.transform(idx, lambda i: _sum(F.element_at(cm, i + 1)))
    col_tot = F.transform(idx, lambda i: _sum(F.transform(cm, lambda r: F.element_at(r, i + 1))))
    recall = F.transform(idx, lambda i: F.coalesce(F.try_divide(
        F.element_at(diag, i + 1), F.element_at(row_tot, i + 1)), F.lit(0.0)))
    precision = F.transform(idx, lambda i: F.coalesce(F.try_divide(
        F.element_at(diag, i + 1), F.element_at(col_tot, i + 1)), F.lit(0.0)))
    f1 = F.transform(idx, lambda i: F.coalesce(F.try_divide(
        2 * F.element_at(precision, i + 1) * F.element_at(recall, i + 1),
        F.element_at(precision, i + 1) + F.element_at(recall, i + 1)), F.lit(0.0)))
    macro = F.try_divide(F.aggregate(f1, F.lit(0.0), lambda a, x: a + x), n.cast("double"))
    accuracy = F.coalesce(F.try_divide(_sum(diag), total), F.lit(0.0))
    # Off-diagonal cells as (count, -i, -j) so the array maximum is the largest
    # cell with ties to the smaller row, then column.
    off = F.flatten(F.transform(idx, lambda i: F.transform(
        F.filter(idx, lambda j: j != i),
        lambda j: F.struct(F.element_at(F.element_at(cm, i + 1), j + 1).alias("n"),
                           (-i).alias("ni"), (-j).alias("nj")))))
    top = F.array_max(off)
    return {"total": total, "accuracy": accuracy, "recall": recall, "precision": precision,
            "f1": f1, "macro_f1": macro, "top": top, "idx": idx}


def label_recall(m: Column, recall: Column, label: str) -> Column:
    pos = F.array_position(m["labels"], label)
    return F.when(pos > 0, F.element_at(recall, pos.cast("int")))


def best_epoch(history: DataFrame, patience: int = 5) -> DataFrame:
    """Per run: best epoch, its validation F1, epochs since it, and the early-stop epoch.

    An epoch improves when its validation F1 is strictly above every earlier one;
    the non-improvement counter runs over both phases, and the stop epoch is the
    first fine-tune epoch where it reaches `patience`.
    """
    h = history.distinct()
    w_prev = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(
        Window.unboundedPreceding, -1)
    w_upto = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(
        Window.unboundedPreceding, 0)
    prev_best = F.max("val_f1_macro").over(w_prev)
    improves = F.col("val_f1_macro").isNotNull() & (
        prev_best.isNull() | (F.col("val_f1_macro") > prev_best))
    w_order = Window.partitionBy("run_id").orderBy("epoch")
    marked = (h.withColumn("_improves", improves)
               .withColumn("_pos", F.row_number().over(w_order)))
    # Consecutive non-improving epochs so far: rows since the last improving one.
    last_improve_pos = F.max(F.when(F.col("_improves"), F.col("_pos"))).over(w_upto)
    marked = marked.withColumn("_since", F.col("_pos") - F.coalesce(last_improve_pos, F.lit(0)))
    g = marked.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("epochs"),
        F.max(F.when(F.col("_improves"), F.col("epoch"))).alias("best_epoch"),
        F.max(F.when(F.col("_improves"), F.col("val_f1_macro"))).alias("best_val_f1"),
        F.max("epoch").alias("_last"),
        F.min(F.when((F.col("phase") == "finetune") & (F.col("_since") >= patience),
                     F.col("epoch"))).alias("stop_epoch"))
    return g.select("run_id", "epochs", F.col("best_epoch").cast("int"), "best_val_f1",
                    (F.col("_last") - F.col("best_epoch")).cast("int").alias("since_improvement"),
                    F.col("stop_epoch").cast("int"))
