"""Language of texts from averaged embeddings of hashed subwords and a linear softmax.

Subwords are the runs of two to four bytes of the lower-cased text, with everything
but letters read as a space. Embeddings and softmax are trained together by
stochastic gradient descent. Probabilities are calibrated by a temperature. A text is
rejected when its best logit stands out much less than it does in texts of known
language: subwords that were never learned say nothing, but even a slight lead may
come out as a high probability.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from intakeflow.llm.dense import softmax, temperature
from intakeflow.llm.textbytes import BLOCK, KINDS, Texts, values_of

ORDERS, BITS = (2, 3, 4), 15
UNKNOWN = "und"
_LETTER = np.where(KINDS == 1, np.arange(256), 32).astype(np.uint32)


def subwords(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the bucket of the subword that starts at each byte (none for the last ones)."""
    plain = _LETTER[data]
    code = plain.copy()
    for order in range(2, max(ORDERS) + 1):
        if len(plain) < order:
            return
        code = code[:-1] | (plain[order - 1:] << np.uint32(8 * (order - 1)))
        if order in ORDERS:
            yield ((code * np.uint32(0x9E3779B1) + np.uint32(order * 0x5BCA6B)) >> np.uint32(32 - BITS)).astype(np.int32)


def pool(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """Mean of the table's rows over the subwords of each text, in slices of constant size."""
    texts = Texts.of(column, lower=True)
    sums, counts = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts))
    for lo in range(0, len(texts.data), BLOCK >> 1):
        hi = min(len(texts.data), lo + (BLOCK >> 1))
        for buckets in subwords(texts.data[lo: min(len(texts.data), hi + max(ORDERS) - 1)]):
            buckets = buckets[: hi - lo]
            cuts = np.clip(texts.offsets - lo, 0, len(buckets))
            full = np.flatnonzero(np.diff(cuts))
            if len(full):
                sums[full] += np.add.reduceat(table[buckets], cuts[full], axis=0)
                counts[full] += np.diff(cuts)[full]
    return sums / np.maximum(counts, 1)[:, None]


def lead(logits: np.ndarray) -> np.ndarray:
    """How far the best language stands above the average one; about 0 where nothing was learned."""
    return logits.max(axis=1) - logits.mean(axis=1)


@dataclass
class LanguageModel:
    """Pooling table, its projection to logits, and how far the best logit must stand out."""

    languages: list[str]
    table: np.ndarray
    weights: np.ndarray
    heat: float = 1.0
    least: float = 0.0

    def judge(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of the languages for each text, and whether it is rejected."""
        logits = pool(column, self.table) @ self.weights
        return softmax(logits / self.heat), lead(logits) < self.least

    @classmethod
    def fit(cls, bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str], size: int = 16,
            epochs: int = 8, seed: int = 1) -> "LanguageModel":
        """Learn from bags of subwords (buckets and their shares of the text); a fifth is held back to calibrate."""
        rng = np.random.default_rng(seed)
        table = rng.normal(0, 1 / size, (1 << BITS, size)).astype(np.float32)
        weights = np.zeros((size, len(languages)))
        order = rng.permutation(len(bags))
        back, used = order[: len(bags) // 5], order[len(bags) // 5:]
        for epoch in range(epochs):
            rng.shuffle(used)
            rate = 0.5 * (1 - epoch / epochs)
            for i in used:
                buckets, shares = bags[i]
                mean = shares @ table[buckets]
                wrong = softmax((mean @ weights)[None, :])[0]
                wrong[labels[i]] -= 1
                slope = np.clip(weights @ wrong, -1, 1)
                weights -= rate * np.outer(mean, wrong)
                table[buckets] -= (rate * 8) * shares[:, None] * slope
        model = cls(languages, table, weights)
        if len(back):
            logits = np.array([bags[i][1] @ table[bags[i][0]] for i in back]) @ weights
            model.heat = temperature(logits, labels[back])
            model.least = float(np.quantile(lead(logits), 0.001)) / 2
        if len(languages) <= size:
            model.table, model.weights = (table @ weights).astype(np.float32), np.eye(len(languages))
        return model


def train(docs: DataFrame, teaches: Column, text: str, lang: str, each: int = 1000, most: int = 300) -> LanguageModel | None:
    """Fit on about `each` distinct texts per language of the `most` frequent ones, chosen by their hash.

    Subwords are counted where the texts are; one task learns from the counts, and only
    the model comes to the driver. Rows that repeat a text teach once, whatever their
    ids. None without a labelled text, as in an empty table.
    """
    known = docs.where(teaches & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.pmod(F.xxhash64(text), F.lit(1 << 62)).alias("draw"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most).collect()}
    if not counts:
        return None
    languages = sorted(counts)
    chosen = F.lit(False)
    for name in languages:
        chosen = chosen | ((F.col("lang") == name) & (F.col("draw") < int((1 << 62) * min(1.0, each / counts[name]))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = Texts.of(batch["text"].slice(i, 1), lower=True).data
                seen = np.zeros(1 << BITS, np.int64)
                for buckets in subwords(data):
                    seen += np.bincount(buckets, minlength=1 << BITS)
                own = np.flatnonzero(seen)
                yield pa.record_batch({"lang": batch["lang"].slice(i, 1), "draw": batch["draw"].slice(i, 1),
                                       "buckets": pa.array([own.astype(np.int32).tobytes()], pa.binary()),
                                       "shares": pa.array([(seen[own] / max(1, seen.sum())).astype(np.float32).tobytes()], pa.binary())})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for batch in batches for r in batch.to_pylist()), key=lambda r: (r["draw"], r["lang"]))
        bags = [(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in rows]
        model = LanguageModel.fit(bags, np.array([languages.index(r["lang"]) for r in rows]), languages)
        yield pa.record_batch({"model": pa.array([pickle.dumps(model)], pa.binary())})

    texts = known.where(chosen).groupBy("lang", "draw").agg(F.any_value("text").alias("text"))
    counted = texts.mapInArrow(count, "lang string, draw long, buckets binary, shares binary")
    return pickle.loads(counted.repartition(1).mapInArrow(learn, "model binary").first()["model"])


def identified(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """`docs` with `lang_pred`, `lang_score` (0 to 1) and `lang_rejected`. `text` may be a field of a struct.

    A null text, or one without a letter, is `und` with score 0 and rejected; so is
    every text without a model. Others get the best language learned, and are rejected
    when it stands out less than the calibrated limit asks. Rows that repeat are judged
    alike, and an empty table gives no rows. Columns of these names are replaced.
    """
    out = ["lang_pred", "lang_score", "lang_rejected"]
    kept = docs.select(*[c for c in docs.columns if c not in out])
    if model is None:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0), "lang_rejected": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            scores, rejected = model.judge(values_of(batch, text))
            best = scores.max(axis=1)
            names = np.array(model.languages, object)[scores.argmax(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(best), pa.array(rejected)],
                [*batch.schema.names, *out])

    schema = StructType(list(kept.schema)).add("lang_pred", "string").add("lang_score", "double").add("lang_rejected", "boolean")
    found = kept.mapInArrow(run, schema)
    return found.withColumns({
        "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN),
        "lang_score": F.when(lettered, F.col("lang_score")).otherwise(0.0),
        "lang_rejected": ~lettered | F.col("lang_rejected")})
