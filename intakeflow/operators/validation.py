"""Declarative row validation of raw intake cells.

Rules are data (see `presets.clinical.FIELD_RULES`); this module turns them into
Spark expressions. Each line gets an ordered array of reason codes: missing
required fields first, then field rules in declared order (a field already
reported missing is skipped), never cross-field rules. A line is valid when it
has no reason. Cross-field rules only produce warnings.

Every field is parsed once: a first projection adds a missing flag and the
integer part of each numeric cell, and the reason expressions read those, so no
regular expression runs twice on a cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cells import integer_part, is_missing, strip_ws
from ..presets import clinical

LINE_KEY = ["source_file", "received_at", "row_index"]
FLOAT_RE = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def cell(df: DataFrame, name: str) -> Column:
    """A column of `df`, or a null string when the frame lacks it."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def compact(parts: Sequence[Column]) -> Column:
    """Array of the non-null reason codes, in order."""
    if not parts:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*parts))


def _miss(name: str) -> Column:
    return F.col(f"_miss_{name}")


def _ip(name: str) -> Column:
    return F.col(f"_ip_{name}")


def with_parsed_cells(df: DataFrame, required: Sequence[str] = clinical.REQUIRED_FIELDS,
                      rules=clinical.FIELD_RULES) -> DataFrame:
    """Add `_miss_<f>` for every rule or required field and `_ip_<f>` for integer fields."""
    cols = {}
    for name in list(required) + [n for n, _ in rules]:
        cols[f"_miss_{name}"] = is_missing(cell(df, name))
    for name, rule in rules:
        if rule["type"] == "int":
            cols[f"_ip_{name}"] = integer_part(cell(df, name))
        elif rule["type"] == "float":
            cols[f"_ip_{name}"] = F.when(strip_ws(cell(df, name)).rlike(FLOAT_RE), F.lit("1"))
    return df.withColumns(cols)


def drop_parsed_cells(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("_miss_", "_ip_"))])


def _missing_reason(name: str, rule: dict, report_missing: bool) -> Column:
    if report_missing and not rule.get("nullable"):
        return F.lit(f"{name}:missing_value")
    return F.lit(None).cast("string")


def numeric_reason(name: str, rule: dict, report_missing: bool = True) -> Column:
    """type_int, min:<n>, max:<n> or missing_value for an integer field (parsed cells)."""
    d = _ip(name).cast("double")
    out = F.when(_miss(name), _missing_reason(name, rule, report_missing)) \
        .when(_ip(name).isNull(), F.lit(f"{name}:type_int"))
    if "min" in rule:
        out = out.when(d < F.lit(float(rule["min"])), F.lit(f"{name}:min:{rule['min']}"))
    if "max" in rule:
        out = out.when(d > F.lit(float(rule["max"])), F.lit(f"{name}:max:{rule['max']}"))
    return out.cast("string")


def enum_reason(df: DataFrame, name: str, rule: dict, report_missing: bool = True) -> Column:
    """enum or missing_value for a coded field: exact, case-sensitive, untrimmed."""
    return (F.when(_miss(name), _missing_reason(name, rule, report_missing))
            .when(~cell(df, name).isin(*rule["values"]), F.lit(f"{name}:enum")).cast("string"))


def float_reason(name: str, rule: dict, report_missing: bool = True) -> Column:
    return (F.when(_miss(name), _missing_reason(name, rule, report_missing))
            .when(_ip(name).isNull(), F.lit(f"{name}:type_float")).cast("string"))


def pattern_reason_parts(c: Column, name: str, pattern: str, case_insensitive: bool = False):
    """Reason '<f>:pattern' unless the whole value matches; null values give none."""
    flags = "(?i)" if case_insensitive else ""
    whole = f"{flags}\\A(?:{pattern})\\z"
    return [F.when(c.isNotNull() & ~c.rlike(whole), F.lit(f"{name}:pattern"))]


def field_reason(df: DataFrame, name: str, rule: dict) -> Column | None:
    kind = rule["type"]
    if kind == "int":
        return numeric_reason(name, rule)
    if kind == "enum":
        return enum_reason(df, name, rule)
    if kind == "float":
        return float_reason(name, rule)
    if kind == "string" and rule.get("pattern"):
        return pattern_reason_parts(cell(df, name), name, rule["pattern"],
                                    rule.get("case_insensitive", False))[0]
    return None


def required_reasons(required: Sequence[str] = clinical.REQUIRED_FIELDS) -> Column:
    return compact([F.when(_miss(f), F.lit(f"missing_field:{f}")) for f in required])


def numeric_reasons(rules=clinical.FIELD_RULES) -> Column:
    return compact([numeric_reason(n, r) for n, r in rules if r["type"] == "int"])


def enum_reasons(df: DataFrame, rules=clinical.FIELD_RULES) -> Column:
    return compact([enum_reason(df, n, r) for n, r in rules if r["type"] == "enum"])


def all_reasons(df: DataFrame, required: Sequence[str] = clinical.REQUIRED_FIELDS,
                rules=clinical.FIELD_RULES) -> Column:
    """Ordered reasons: missing required fields, then each field rule in declared order.

    A required field that is missing is reported once (as missing_field), so its
    field rule is skipped. Needs the columns of `with_parsed_cells`.
    """
    parts = [F.when(_miss(f), F.lit(f"missing_field:{f}")) for f in required]
    for name, rule in rules:
        reason = field_reason(df, name, rule)
        if reason is None:
            continue
        if name in required:
            reason = F.when(~_miss(name), reason)
        parts.append(reason)
    return compact(parts)


def with_reasons(df: DataFrame, kind: str = "all",
                 required: Sequence[str] = clinical.REQUIRED_FIELDS,
                 rules=clinical.FIELD_RULES) -> DataFrame:
    """Add a `reasons` column: 'all', 'required', 'numeric' or 'enum' checks."""
    parsed = with_parsed_cells(df, required, rules)
    reasons = {"all": lambda: all_reasons(parsed, required, rules),
               "required": lambda: required_reasons(required),
               "numeric": lambda: numeric_reasons(rules),
               "enum": lambda: enum_reasons(parsed, rules)}[kind]()
    return drop_parsed_cells(parsed.withColumn("reasons", reasons))


def validate_split(df: DataFrame, required: Sequence[str] = clinical.REQUIRED_FIELDS,
                   rules=clinical.FIELD_RULES) -> DataFrame:
    """Add `reasons` and `valid`; filter on `valid` to split."""
    return with_reasons(df, "all", required, rules).withColumn("valid", F.size("reasons") == 0)


def cross_field_warnings(df: DataFrame, cross_rules=clinical.CROSS_FIELD_RULES) -> DataFrame:
    """Add `warnings` (names of failed rules), `warning_count` and one flag per rule.

    A rule fails when its SQL predicate is false or null, or when one of its
    inputs is missing. Only call this on lines with no field error; warnings
    never reject.
    """
    failed_parts = []
    out = df
    for rule in cross_rules:
        present = F.lit(True)
        for name in rule["inputs"]:
            present = present & ~is_missing(cell(df, name))
        ok = present & F.coalesce(F.expr(rule["sql"]), F.lit(False))
        flag = f"failed_{rule['name']}"
        out = out.withColumn(flag, ~ok)
        failed_parts.append(F.when(F.col(flag), F.lit(rule["name"])))
    return (out.withColumn("warnings", compact(failed_parts))
               .withColumn("warning_count", F.size("warnings").cast("int")))


# Lines that one task keeps apart or sorts: some 50 MB of cells.
LINES_PER_TASK = 100_000


def line_partitions(rows: int, least: int) -> int:
    """Partitions for so many lines, `least` unless a task would get over LINES_PER_TASK.

    Their number has to be named: lines pack so well that Spark, which goes by packed
    size, would merge partitions until a task holds millions.
    """
    return max(least, math.ceil(rows / LINES_PER_TASK))


def distinct_lines(forms: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per line: identical deliveries of a line are copies and count once.

    Copies are equal in every column, so this is a hash aggregate on all
    columns (no sort-based `first` buffers). Lines are dealt out by their key first:
    a compact file holds millions, too many for the task that reads it to keep apart.
    `rows` is the number of `forms` or a bound on it; without it they are counted.
    """
    least = int(forms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = line_partitions(forms.count() if rows is None else rows, least)
    return forms.repartition(partitions, *LINE_KEY).distinct()
