"""Recovery of quarantined lines whose codes are only spelled differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import is_missing, strip_ws
from ..operators import intake as ops
from ..operators.normalize import literal_map
from ..operators.validation import validate_split
from ..presets import clinical
from ..session import new_run_dir, path_exists, store
from .batch import _batch_id, _write, episode_rows, patient_rows, with_new_ids
from .intake import LINE_KEY, reject_quarantine


def spellings(field: str) -> dict[str, str]:
    """Lower-case text to code: the field's codes, their synonyms, and those only recovery accepts."""
    codes = {code.lower(): code for code in clinical.FIELD_RULE_MAP[field]["values"]}
    return {**clinical.CATEGORY_SYNONYMS[field][0], **codes, **clinical.RECOVERY_SYNONYMS.get(field, {})}


def repaired(quarantine: DataFrame) -> DataFrame:
    """Quarantined lines with repaired cells, `repaired_fields`, `reasons_left` and `recovered`.

    Only a present code that fails its rule is changed, and only to the one code that its
    spelling stands for. Unknown text, missing cells and numbers stay as they are.
    """
    def code(field: str) -> Column:
        cell = F.col(field)
        wrong = ~is_missing(cell) & ~cell.isin(*clinical.FIELD_RULE_MAP[field]["values"])
        return F.when(wrong, F.try_element_at(literal_map(spellings(field)), F.lower(strip_ws(cell))))

    cells = quarantine.select(*LINE_KEY, "raw_record", "reject_reasons", *[
        F.try_element_at("raw_record", F.lit(c)).alias(c) for c in clinical.FORM_COLUMNS])
    found = cells.withColumns({f"_{f}": code(f) for f in clinical.ENUM_FIELDS})
    changed = F.array_compact(F.array(*[F.when(F.col(f"_{f}").isNotNull(), f) for f in clinical.ENUM_FIELDS]))
    fixed = found.withColumn("repaired_fields", changed).withColumns(
        {f: F.coalesce(f"_{f}", f) for f in clinical.ENUM_FIELDS}).drop(*[f"_{f}" for f in clinical.ENUM_FIELDS])
    return validate_split(fixed).withColumnsRenamed({"reasons": "reasons_left", "valid": "recovered"})


def recover_forms(quarantine: DataFrame, folder: str, out_dir: str) -> DataFrame:
    """Load the repaired lines that now pass into the warehouse `out_dir`; returns every line with its outcome.

    `recovered/` marks the lines that are loaded and is written last, so a run repeated
    after a stop gives the same rows, and recovering again loads nothing twice.
    """
    spark = quarantine.sparkSession
    lines = store(repaired(quarantine), "repaired")
    pending, marks = lines.where("recovered"), f"{out_dir}/recovered"
    if path_exists(spark, marks):
        pending = pending.join(spark.read.parquet(marks), LINE_KEY, "left_anti")
    batch_id = _batch_id(pending, *LINE_KEY)
    if batch_id:
        typed = pending.select(*LINE_KEY, F.lit(None).cast("string").alias("submission_id"), *ops.typed_form_columns(pending))
        numbered = with_new_ids(typed, folder, out_dir, f"recovery-{batch_id}")
        lineage = [F.concat(F.lit("recovered:"), "source_file").alias("source"), F.col("received_at").alias("ingested_at"),
                   F.concat(F.lit("pipeline:"), ops.run_id(F.col("source_file"), F.col("received_at"))).alias("processed_by")]
        _write(patient_rows(numbered, *lineage), out_dir, "patients", batch_id)
        _write(episode_rows(numbered, *lineage), out_dir, "episodes", batch_id)
        _write(numbered.select(*LINE_KEY, "pseudo_id", "episode_id"), out_dir, "recovered", batch_id)
    return lines


def open_quarantine(quarantine: DataFrame, out_dir: str) -> DataFrame:
    """The quarantine with `recovered_as`, the episode that a line became, or null while it is still rejected."""
    spark, marks = quarantine.sparkSession, f"{out_dir}/recovered"
    if not path_exists(spark, marks):
        return quarantine.withColumn("recovered_as", F.lit(None).cast("long"))
    loaded = spark.read.parquet(marks).select(*LINE_KEY, F.col("episode_id").alias("recovered_as"))
    return quarantine.join(loaded, LINE_KEY, "left")


def recover_rejected_forms(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Repair the quarantined lines, load those that now pass, and mark them in the quarantine."""
    out_dir = out_dir or new_run_dir(spark, "recovery")
    quarantine = store(reject_quarantine(spark, folder, out_dir).dropDuplicates(LINE_KEY), "quarantine")
    lines = recover_forms(quarantine, folder, out_dir)
    _write(open_quarantine(quarantine, out_dir), out_dir, "quarantine", "current")
    return lines.select(*LINE_KEY, "repaired_fields", "reasons_left", "recovered")
