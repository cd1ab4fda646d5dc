"""Normalisation of raw cells into model-ready values.

All maps are literal `map` expressions looked up with `try_element_at`, so the
whole normalisation is one codegen'd projection with no join and no UDF.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cells import is_null_like, strip_ws, truncated_double
from ..presets import clinical
from .validation import cell


def literal_map(mapping: dict) -> Column:
    """A literal map<string,string> column from a Python dict."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def normalize_category(c: Column, mapping: dict, fallback: str) -> Column:
    """Trim, lower-case and map a cell to its canonical code, else the fallback."""
    key = F.lower(strip_ws(c))
    looked_up = F.try_element_at(literal_map(mapping), key)
    return F.when(is_null_like(c), F.lit(fallback)).otherwise(F.coalesce(looked_up, F.lit(fallback)))


def normalize_categories(df: DataFrame, synonyms=clinical.CATEGORY_SYNONYMS) -> DataFrame:
    """Replace each coded column by its canonical code (absent columns get the fallback)."""
    out = df
    for name, (mapping, fallback) in synonyms.items():
        out = out.withColumn(name, normalize_category(cell(df, name), mapping, fallback))
    return out


def clamp(c: Column, lo: int, hi: int) -> Column:
    return F.greatest(F.lit(lo), F.least(F.lit(hi), c))


def coerce_int(c: Column) -> Column:
    """Null-like or non-numeric text to null; numbers truncated toward zero (as double)."""
    return F.when(is_null_like(c), F.lit(None).cast("double")).otherwise(truncated_double(c))


def _bounded_int(d: Column) -> Column:
    return F.when((d >= -2147483648.0) & (d <= 2147483647.0), d.cast("int"))


def coerce_and_clamp(df: DataFrame, received_at: str = "received_at") -> DataFrame:
    """Model-ready integers: default first, then clamp age, pain and hour.

    Age and pain default to 0; the hour defaults to the UTC hour of arrival.
    Weight and height are truncated, null stays null, no clamp.
    """
    out = df
    defaults = {"edad": F.lit(0.0), "intensidad_dolor": F.lit(0.0),
                "hora_envio": F.hour(F.col(received_at)).cast("double")}
    for name, (lo, hi) in clinical.CLAMPS.items():
        value = F.coalesce(coerce_int(cell(df, name)), defaults[name])
        out = out.withColumn(name, clamp(value, float(lo), float(hi)).cast("int"))
    for name in ("peso_kg", "altura_cm"):
        out = out.withColumn(name, _bounded_int(coerce_int(cell(df, name))))
    return out


def normalize_multivalue(c: Column, allowed=clinical.CHRONIC_ALLOWED,
                         none_marker: str = clinical.CHRONIC_NONE,
                         folds=clinical.CHRONIC_FOLDS) -> Column:
    """Clean list of allowed codes in first-seen order from a pipe- or comma-joined cell.

    Split on '|' if present, else on ',', else take the cell whole. Items are
    trimmed, lower-cased, spaces and hyphens become '_', and the accent folds are
    applied; unknown items are dropped, repeats keep the first, and the none
    marker is dropped when other items remain.
    """
    text = F.coalesce(c, F.lit(""))
    parts = (F.when(text.contains("|"), F.split(text, "\\|", -1))
             .when(text.contains(","), F.split(text, ",", -1))
             .otherwise(F.array(text)))

    def clean(item: Column) -> Column:
        x = F.regexp_replace(F.lower(strip_ws(item)), "[ -]", "_")
        for src, dst in folds:
            x = F.replace(x, F.lit(src), F.lit(dst))
        return x

    allowed_arr = F.array(*[F.lit(a) for a in allowed])
    kept = F.array_distinct(F.filter(F.transform(parts, clean),
                                     lambda x: F.array_contains(allowed_arr, x)))
    kept = F.when(F.size(kept) > 1, F.array_remove(kept, none_marker)).otherwise(kept)
    return F.when(is_null_like(c), F.array().cast("array<string>")).otherwise(kept)


def array_or_pipe_text(c: Column) -> Column:
    """A list column written as its items joined by '|' (empty list as empty text)."""
    return F.array_join(c, "|")


def drop_identifiers(df: DataFrame, denylist=clinical.IDENTIFIER_DENYLIST):
    """Return (cleaned frame, names of the dropped columns).

    A column is dropped when its lower-cased name is on the denylist.
    """
    deny = set(denylist)
    dropped = [c for c in df.columns if c.lower() in deny]
    return df.drop(*dropped), dropped


def identifier_report(df: DataFrame, denylist=clinical.IDENTIFIER_DENYLIST) -> DataFrame:
    """One row per identifier column with its count of non-null cells (one scan)."""
    _, dropped = drop_identifiers(df, denylist)
    spark = df.sparkSession
    if not dropped:
        return spark.createDataFrame([], "column_name string, non_null_cells bigint")
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(dropped)])
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(dropped))
    return counts.selectExpr(f"stack({len(dropped)}, {stack}) AS (column_name, non_null_cells)")


def identifier_warning_events(report: DataFrame, correlation_id: str = "-") -> DataFrame:
    """One warning event per dropped identifier column (rows of `identifier_report`)."""
    return report.select(
        F.current_timestamp().alias("timestamp"),
        F.lit("pipeline").alias("service"),
        F.lit("pipeline.transformation.identifier_dropped").alias("event"),
        F.lit("warning").alias("level"),
        F.lit(correlation_id).alias("correlation_id"),
        F.concat(F.lit("Identifier column dropped: "), F.col("column_name")).alias("message"),
        F.to_json(F.struct("column_name", "non_null_cells")).alias("payload"))
