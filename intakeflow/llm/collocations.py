"""Phrases of two to four words that stand together more often than their parts do apart.

Words get 64-bit ids that include their language, and an n-gram is the ids of its words.
Every task counts the n-grams of its texts in counting quotient filters: an invertible
permutation spreads each n-gram over the key space, its first bits (the quotient) choose a
part of the filter, and the part keeps the rest in full, sorted, beside its count. So
filters lose nothing and merge like sorted lists, one part of all tasks at a time.

Texts are read three times: for words, pairs, and longer phrases. A phrase can only be
frequent if its words and pairs are, so each pass leaves out what a bit table of fixed size
rules out after the one before. The table only saves work: where it is too full to rule
anything out, the counts stay the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.llm.graph import by_unit
from intakeflow.llm.textbytes import Texts, mix
from intakeflow.session import new_run_dir

LONGEST = 4
TABLE_BITS = 27  # the bit table takes 16 MB
SHARES = 64
PART_BYTES = 1 << 23  # text bytes for each part of the key space
_CUTS = np.zeros(256, bool)
_CUTS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_WORDS = (~_CUTS).astype(np.uint8)
_WORDS[[0x20, 0x09]] = 0


def permuted(grams: np.ndarray) -> np.ndarray:
    """N-grams (one a column) with their first id spread by all others. Applied twice, it gives them back."""
    spread = np.zeros(grams.shape[1], np.uint64)
    for ids in grams[1:]:
        spread = mix(spread ^ ids) + np.uint64(1)
    return np.concatenate([(grams[0] ^ spread)[None], grams[1:]])


def counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, their summed counts, and where each was first found."""
    def ordered(order):
        held = keys[:, order]
        return order, held, (held[:, 1:] != held[:, :-1]).any(axis=0)

    order, held, new = ordered(np.argsort(keys[0], kind="stable"))
    if (new & (held[0, 1:] == held[0, :-1])).any():  # different n-grams with an equal first part
        order, held, new = ordered(np.lexsort(keys[::-1]))
    starts = np.flatnonzero(np.r_[True, new])
    return held[:, starts], np.add.reduceat(counts[order], starts), order[starts]


def _marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which permuted keys may be frequent."""
    place = keys[0] >> np.uint64(64 - TABLE_BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _language_ids(langs: pa.Array) -> np.ndarray:
    known = langs.dictionary_encode()
    ids = np.array([int.from_bytes(hashlib.md5(x.encode()).digest()[:8]) for x in known.dictionary.to_pylist()], np.uint64)
    return ids[known.indices.to_numpy()]


class Words:
    """Ids of the words of some texts, and which piece of a text each stands in.

    One more word for each text, the empty one, counts all its words.
    """

    def __init__(self, texts: Texts, langs: pa.Array):
        spans = texts.runs(_WORDS)
        row, spoken, none = spans.text_of(), _language_ids(langs), np.zeros(len(texts), np.int64)
        self.ids, self.piece = mix(spans.hashes() ^ spoken[row]), np.cumsum(_CUTS[texts.data], dtype=np.int32)[spans.starts] + row
        self.all = np.r_[self.ids, mix(spoken)][None], np.r_[np.ones(len(row), np.int64), spans.counts()]
        self.texts, self.langs, self.row = texts, langs, np.r_[row, np.arange(len(texts))]
        self.starts, self.ends = np.r_[spans.starts, none], np.r_[spans.ends, none]

    def names(self, places: np.ndarray) -> list[bytes]:
        """Language, a tab, and the word; words hold no tab."""
        data, langs = self.texts.data.tobytes(), [x.encode() for x in self.langs.to_pylist()]
        return [langs[r] + b"\t" + data[s:e] for r, s, e in zip(*(x[places].tolist() for x in (self.row, self.starts, self.ends)))]

    def grams(self, n: int, maybe: np.ndarray | None) -> np.ndarray:
        """All n-grams inside a piece, less those that hold a word that `maybe` rules out."""
        total = max(len(self.ids) - n + 1, 0)
        fits = self.piece[:total] == self.piece[n - 1:]
        if maybe is not None:
            width = len(self.ids) - len(maybe) + 1
            for k in range(n - width + 1):
                fits &= maybe[k: k + total]
        first = np.flatnonzero(fits)
        return np.stack([self.ids[first + k] for k in range(n)])


def _filters(docs: DataFrame, lengths: list[int], parts: int, table=None) -> DataFrame:
    """Quotient filters of the n-grams of every block of texts, one row a part: unit, keys, counts, names."""
    schema = pa.schema([("unit", pa.int64()), ("keys", pa.large_binary()), ("counts", pa.large_binary()), ("names", pa.list_(pa.binary()))])

    def rows(keys: np.ndarray, counts: np.ndarray, names: list[bytes] | None) -> pa.RecordBatch:
        part = (keys[0] >> np.uint64(32)).astype(np.int64) * parts >> 32
        cuts = np.r_[np.flatnonzero(np.r_[True, part[1:] != part[:-1]]), len(part)]
        spans = list(zip(cuts[:-1], cuts[1:]))
        return pa.RecordBatch.from_arrays([
            pa.array(part[cuts[:-1]] * (LONGEST + 1) + len(keys)), pa.array([keys[:, a:b].tobytes() for a, b in spans], pa.large_binary()),
            pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.large_binary()),
            pa.array([names[a:b] if names else None for a, b in spans], pa.list_(pa.binary()))], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].fill_null("und")
            for at, block in Texts.of(batch["text"], lower=True).blocks(1 << 22):
                words = Words(block, langs.slice(at, len(block)))
                if not len(words.ids):
                    continue
                maybe = None
                if table is not None:  # marks of words when pairs are counted, of pairs for longer phrases
                    shorter = words.ids[None] if lengths[0] == 2 else np.stack([words.ids[:-1], words.ids[1:]])
                    maybe = _marked(table.value, permuted(shorter))
                for n in lengths:
                    if n == 1:
                        keys, counts, found = counted(*words.all)
                        yield rows(keys, counts, words.names(found))
                    elif (keys := permuted(words.grams(n, maybe))).shape[1]:
                        yield rows(*counted(keys, np.ones(keys.shape[1], np.int64))[:2], None)

    return docs.select("text", "lang").mapInArrow(run, "unit long, keys binary, counts binary, names array<binary>")


def _merged(filters: DataFrame, least: int) -> DataFrame:
    """N-grams found at least `least` times in all filters: gram, found, name (of a word), place in the bit table."""
    def merge(unit: pa.Table) -> pa.RecordBatch:
        n = unit["unit"][0].as_py() % (LONGEST + 1)
        keys = np.concatenate([np.frombuffer(k.as_buffer(), np.uint64).reshape(n, -1) for k in unit["keys"]], axis=1)
        counts = np.concatenate([np.frombuffer(c.as_buffer(), np.uint32) for c in unit["counts"]]).astype(np.int64)
        keys, counts, at = counted(keys, counts)
        often = counts >= least
        keys, counts, at = keys[:, often], counts[often], at[often]
        names = pa.nulls(len(at), pa.binary())
        if n == 1:
            names = pa.chunked_array([c.flatten() for c in unit["names"].chunks]).combine_chunks().take(pa.array(at))
        grams = np.ascontiguousarray(permuted(keys).T).view(np.int64).ravel()
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * n, grams), pa.array(counts), names.cast(pa.string()),
            pa.array((keys[0] >> np.uint64(64 - TABLE_BITS)).astype(np.int64))], ["gram", "found", "name", "place"])

    return by_unit(filters, merge, "gram array<long>, found long, name string, place long")


def _bit_table(frequent: DataFrame):
    """A broadcast table with the bits of all frequent n-grams set. Its size is fixed: 16 MB."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    rows = frequent.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return frequent.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def frequent_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to four words found at least `least` times in a language, as (gram, found), and
    the words themselves as (id, lang, word, found); the empty word stands for all words of its language.

    Texts are lower-cased in A-Z. Phrases stay inside pieces between `.,;:!?` and line ends.
    A null language is "und"; null and empty texts hold no words.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, table = max(16, size // PART_BYTES), None
    for lengths in ([1], [2], [3, 4]):
        path = f"{folder}/{lengths[0]}"
        _merged(_filters(docs, lengths, parts, table), least).write.parquet(path)
        if lengths[0] < 3:
            table = _bit_table(spark.read.parquet(path))
    named = spark.read.parquet(f"{folder}/1")
    words = named.select(F.col("gram")[0].alias("id"), F.regexp_extract("name", r"(?s)^(.*)\t", 1).alias("lang"),
                         F.substring_index("name", "\t", -1).alias("word"), "found")
    return spark.read.parquet(*(f"{folder}/{n}" for n in (1, 2, 3))).select("gram", "found"), words


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: score, cut, l (occurrences of the first part) and r (of the rest)."""
    cut = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("gram") - 1)))
    cut = cut.withColumns({"first": F.slice("gram", F.lit(1), F.col("cut")), "rest": F.slice("gram", F.col("cut") + 1, F.size("gram"))})
    for part, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(counts.select(F.col("gram").alias(part), F.col("found").alias(name)), part)
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * CAST(2000000 AS DECIMAL(7, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = cut.groupBy("gram", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    return weakest.select("gram", "a", "weakest.*")


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language by how firmly their words hold together.

    The score of a phrase is 2,000,000 times its occurrences over those of its two parts, at
    the cut where that is least. A phrase is left out if one longer phrase around it makes up
    `covered` per cent of its occurrences. Returns lang, rank, phrase, a (occurrences), l, r, n
    (words of the language) and score; an empty table gives no rows.
    """
    counts, words = frequent_phrases(docs, least)
    phrases = counts.where(F.size("gram") > 1).withColumnRenamed("found", "a")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.size("gram") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("gram") - n + 1), lambda at: F.slice("gram", at, n))))
    inside = phrases.where(F.size("gram") > 2).select(F.explode(spans).alias("gram"), "a").groupBy("gram").agg(F.max("a").alias("around"))
    hidden = F.col("around").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * covered
    alone = phrases.join(inside, "gram", "left").where(~F.coalesce(hidden, F.lit(False))).drop("around")
    spelled = (alone.select("gram", F.posexplode("gram").alias("at", "id")).join(words, "id").groupBy("gram").agg(
        F.min("lang").alias("lang"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    order = F.desc("score"), F.desc("a"), "phrase"
    best = _scored(alone, counts).join(spelled, "gram").withColumn("share", F.pmod(F.xxhash64("gram"), F.lit(SHARES)))
    for group in (["lang", "share"], ["lang"]):  # first the best of every share, so that no task orders a whole language
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    sizes = words.where("word = ''").select("lang", F.col("found").alias("n"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
