"""Quality rules kept as a ledger: measurements and failure bits, evaluated once.

Each text is measured and every rule evaluated in one pass; the bits of the rules
it fails are stored with the measurements. A policy is a set of rules. Applying a
policy, comparing two, or asking what a rule alone rejects are bit operations on
the ledger and do not read the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from intakeflow.llm.textbytes import Texts, mix, span_hashes, windows, values_of

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_lower", "n_upper")
WINDOW = 8
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class Rule:
    """A text fails the rule when `fails`, SQL over the measurements, is true."""

    name: str
    fails: str


# The position of a rule is its bit in the ledger: add new rules at the end.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", "100 * n_symbols > 40 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("long_words", "word_chars > 25 * n_words"),
    Rule("capitals", "n_upper > n_lower"),
)
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "2026-01": ("few_words", "repeated_passages", "symbols", "repeated_lines", "long_words", "capitals"),
}


def policy_mask(version: str) -> int:
    names = [r.name for r in RULES]
    return sum(1 << names.index(n) for n in POLICIES[version])


def _repeats(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of items that occur twice or more in their text, and of those with an equal one before them."""
    keys = mix(hashes ^ (texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[1:] |= same
    twice[:-1] |= same
    return order[twice], order[1:][same]


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of all texts; nulls count as empty."""
    parts = {m: [np.zeros(0, np.int64)] for m in MEASURES}
    for _, texts in Texts.of(column).blocks():
        words, data, n = texts.words(), texts.data, len(texts)
        inside = np.zeros(len(data) + 1, np.int8)
        np.add.at(inside, words.starts, 1)
        np.subtract.at(inside, words.ends, 1)
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        breaks = np.flatnonzero(data == 10)
        starts = np.unique(np.r_[texts.offsets[:-1], breaks + 1])
        ends = np.r_[starts[1:], len(data)]
        ends = ends - ((ends > starts) & (data[np.maximum(ends, 1) - 1] == 10) if len(data) else 0)
        full = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
        starts, ends = starts[full], ends[full]
        line_text = np.searchsorted(texts.offsets, starts, "right") - 1
        _, later = _repeats(line_text, span_hashes(data, starts, ends))
        hashes, first = windows(words.hashes(), words.bounds, WINDOW)
        twice, _ = _repeats(words.text_of()[first], hashes)
        cover = np.zeros(len(words.starts) + WINDOW + 1, np.int64)
        cover[first[twice]] += 1
        cover[first[twice] + WINDOW] -= 1
        repeated = np.r_[0, np.cumsum(np.cumsum(cover)[: len(words.starts)] > 0)]
        found = {
            "n_words": words.counts(), "word_chars": texts.count(inside & (data & 0xC0 != 0x80)),
            "n_symbols": texts.count(_SYMBOL[data]), "n_dup_lines": np.bincount(line_text[later], minlength=n),
            "n_repeat_words": np.diff(repeated[words.bounds]), "n_lines": np.bincount(line_text, minlength=n),
            "n_lower": texts.count((data >= 97) & (data <= 122)), "n_upper": texts.count((data >= 65) & (data <= 90))}
        for name, values in found.items():
            parts[name].append(values.astype(np.int64))
    return {name: np.concatenate(values) for name, values in parts.items()}


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, the measurements, and `failures`, the bits of all rules it fails.

    Words are runs of anything but space and 0x09 to 0x0D. Null and empty texts have
    no words and so fail `few_words`. Rows that repeat a key are measured one by one, and an
    empty table gives an empty ledger. Other columns are not read. The key may be a whole
    row as a struct, and the text a field of it (`row.text`), which then travels once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch["id"], **{k: pa.array(v) for k, v in measure(values_of(batch, place)).items()}})

    inside = text.startswith(f"{key}.")
    place = "id" + text[len(key):] if inside else "text"
    schema = StructType().add("id", docs.schema[key].dataType)
    for name in MEASURES:
        schema = schema.add(name, "long")
    measured = docs.select(
        F.col(key).alias("id"), *([] if inside else [F.col(text).cast("string").alias("text")])).mapInArrow(
        run, schema)
    bits = [F.when(F.expr(r.fails), 1 << i).otherwise(0) for i, r in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long")).withColumnRenamed("id", key)


def passes(version: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(rows: DataFrame, version: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those only it rejects (kept if it were dropped)."""
    mask = policy_mask(version)
    held = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = [(r.name, 1 << i) for i, r in enumerate(RULES) if mask >> i & 1]
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(b).cast("long").alias("bit")) for n, b in rules]))
    return held.withColumn("of", each).groupBy("of.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("of.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("of.bit"), F.col("count")).otherwise(0)).alias("only_by_it"))
