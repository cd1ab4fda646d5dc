"""Token counts of texts, kept in a cache under digests of content and tokenizer.

A text's digest and the tokenizer's are joined to the stored counts. Only texts that
miss are tokenized, each distinct one once, and their counts are appended to the
cache, so that a corpus delivered again, or with other columns, is not tokenized anew.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.bpe_stream import CHUNK
from intakeflow.session import path_exists

CACHE = "content binary, tokenizer string, n_tokens long"


def content_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes; a null text is the empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


class TokenizersCounter:
    """Counts by a JSON file of the tokenizers library.

    For byte-level files the library is asked for each distinct chunk once: tokens
    never cross chunks (see `bpe_stream`). Other files get whole texts.
    """

    def __init__(self, data: bytes, remembered: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(data)
        self.library.no_truncation()
        self.library.no_padding()
        made = self.library.pre_tokenizer
        self.by_chunk = type(made).__name__ == "ByteLevel" and not made.add_prefix_space and self.library.normalizer is None
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}
        self.remembered = remembered

    def _ask(self, texts: list[str]) -> list[int]:
        return [len(x.ids) for x in self.library.encode_batch(texts, add_special_tokens=False)]

    def counts(self, texts: list[str]) -> list[int]:
        if not self.by_chunk:
            return self._ask(texts)
        return [self._ask([t])[0] if any(s in t for s in self.special) else self._count(t) for t in texts]

    def _count(self, text: str) -> int:
        chunks = CHUNK.findall(text)
        known = self.known
        if missing := list({c for c in chunks if c not in known}):
            if len(known) + len(missing) > self.remembered:
                known.clear()
                missing = list(set(chunks))
            known.update(zip(missing, self._ask(missing)))
        return sum(map(known.__getitem__, chunks))


class SentencePieceCounter:
    """Counts by a model file of the sentencepiece library."""

    def __init__(self, data: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=data)

    def counts(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.library.encode(texts, num_threads=1)]


_made: dict[str, object] = {}


def _counter(name: str, data: bytes, digest: str):
    """One counter per worker process, so that what it remembers serves all its tasks."""
    if digest not in _made:
        _made.clear()
        _made[digest] = (SentencePieceCounter if name.endswith(".model") else TokenizersCounter)(data)
    return _made[digest]


def read_cache(spark: SparkSession, cache: str) -> DataFrame:
    """The stored counts; an empty frame before the first run. A count that two runs stored is read once."""
    if not path_exists(spark, f"{cache}/_SUCCESS"):
        return spark.createDataFrame([], CACHE)
    return spark.read.schema(CACHE).parquet(cache)


def token_counts(docs: DataFrame, vocabulary: str, cache: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of tokens of every text, without begin, end or added special tokens.

    Returns one row per row of `docs`: the key, `n_bytes` (UTF-8) and `n_tokens`. A null
    text is empty. `vocabulary` is a `.json` file of tokenizers or a `.model` file of
    sentencepiece; its digest and the library's version are part of the cache's key, so
    another file or release never finds old counts. `cache` is a folder that all
    executors share. A run that stops half way appends nothing; run it again.
    """
    spark = docs.sparkSession
    with open(vocabulary, "rb") as file:
        data = file.read()
    library = "sentencepiece" if vocabulary.endswith(".model") else "tokenizers"
    digest = hashlib.sha256(data + f"{library} {version(library)}".encode()).hexdigest()
    sent = spark.sparkContext.broadcast(data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary, sent.value, digest)
        for batch in batches:
            yield pa.record_batch({
                "content": batch["content"], "tokenizer": pa.array([digest] * batch.num_rows, pa.string()),
                "n_tokens": pa.array(counter.counts([t.as_py() or "" for t in batch["text"]]), pa.int64())})

    digested = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "content", content_digest(F.col("text")))
    stored = read_cache(spark, cache).where(F.col("tokenizer") == digest)
    missing = digested.select("content", "text").join(stored, "content", "left_anti").groupBy("content").agg(
        F.any_value("text").alias("text"))
    missing.mapInArrow(run, CACHE).write.mode("append").parquet(cache)
    counts = read_cache(spark, cache).where(F.col("tokenizer") == digest).groupBy("content").agg(
        F.max("n_tokens").alias("n_tokens"))
    return digested.select(key, F.octet_length("text").cast("long").alias("n_bytes"), "content").join(
        counts, "content").select(key, "n_bytes", "n_tokens")
