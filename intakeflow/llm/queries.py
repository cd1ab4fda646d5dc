"""The operators applied to whole tables, with the parameters used in production.

Each query takes the session and the folder of the tables. Tokenizer files come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.bpe_stream import round_trips
from intakeflow.llm.collocations import collocations
from intakeflow.llm.context_mix import scored_texts
from intakeflow.llm.host_trust import HostRule, judge_pages
from intakeflow.llm.language_id import identified, train
from intakeflow.llm.license_scan import scanned
from intakeflow.llm.quality_model import quality_scores
from intakeflow.llm.rule_ledger import ledger, passes
from intakeflow.llm.set_join import similar_texts
from intakeflow.llm.source_mix import taken_words
from intakeflow.llm.token_counts import token_counts as counted_tokens
from intakeflow.llm.vector_links import linked_vectors
from intakeflow.session import new_run_dir
from intakeflow.sources.tables import read_table

HOST_RULES = [
    HostRule("com", "/", "allow"),
    HostRule("example.com", "/en/", "block"),
    HostRule("www.example.com", "/en/", "allow"),
    HostRule("net", "/es/", "block"),
    HostRule("net", "/fr/", "block"),
]
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
POLICY = "2026-01"
QUALITY_LIMIT = 0.7
TOKEN_LIMIT = 1024


def held_out(key: Column, folds: int) -> Column:
    """Rows kept out of learning: those whose CRC-32 of the key as text leaves remainder 2. A null key does not."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == 2, F.lit(False))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page, by host rules and by the trust that links carry."""
    return judge_pages(read_table(spark, folder, "pages"), HOST_RULES)


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings within a label, and the one of each that is kept."""
    found = linked_vectors(read_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a text is of good quality, learned from the labelled part."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    out = held_out(F.col("id"), 4)
    scored = quality_scores(docs, labels, ~out)
    return scored.select(F.col("id").alias("doc_id"), out.alias("held_out"), "score",
                         (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return taken_words(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failed rules of every text, with the current policy's verdict."""
    return ledger(read_table(spark, folder, "documents")).withColumns(
        {"base_failed": ~passes("base"), "kept": passes(POLICY)})


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every text is under a model of the corpus; odd texts cost many bits per byte."""
    docs = read_table(spark, folder, "documents")
    scored = scored_texts(docs, ~held_out(F.col("doc_id"), 7))
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id"), 7).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "bits_per_byte")


def text_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text, learned from the documents whose language is known."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, ~held_out(F.col("doc_id"), 4), "text", "lang")
    return identified(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded and decoded again, as digests to compare with another encoder's."""
    return round_trips(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every text, and which exceed the context. Starts a cache of its own, so nothing stored earlier counts."""
    counts = counted_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                            new_run_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    found = similar_texts(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names: where the plain names stand, all labels, and how sure the best is."""
    found = scanned(read_table(spark, folder, "documents"))
    plain = F.filter("found", lambda d: d["base"])
    best = F.filter("found", lambda d: ~d["suppressed"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda d: d["label"]))), ",")

    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size(plain).cast("long").alias("n_base"),
        F.array_min(F.transform(plain, lambda d: d["first_word"])).alias("first_word"),
        F.array_max(F.transform(plain, lambda d: d["first_word"])).alias("last_word"),
        labels(plain).alias("base_labels"), labels(F.concat(plain, best)).alias("labels"),
        F.coalesce(F.array_max(F.transform(best, lambda d: d["confidence"])), F.lit(0.0)).alias("score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of each language in the documents."""
    return collocations(read_table(spark, folder, "documents"))
