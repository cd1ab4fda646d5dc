"""From raw documents to token counts of a training mix, stage by stage.

Each stage takes the session, the documents that its predecessor kept, and the
folder of the tables, and returns a frame that is written as Parquet and read again
by the next one. All but the last keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.bpe_stream import round_trips
from intakeflow.llm.language_id import identified, train
from intakeflow.llm.queries import POLICY, SOURCE_WEIGHTS, tokenizer_file
from intakeflow.llm.rule_ledger import ledger, passes
from intakeflow.llm.set_join import similar_texts
from intakeflow.llm.source_mix import mixed_documents
from intakeflow.session import new_run_dir
from intakeflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that was learned; those without letters or of doubtful language go."""
    # Rows travel as one column in this stage and the next, so their own columns may have any names.
    model = train(docs, F.lit(True), "text", "lang")
    return identified(docs.select(F.struct("*").alias("row")), model, "row.text").where(~F.col("lang_rejected")).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail no rule of the current policy. Ids may be null or repeated."""
    return ledger(docs.select(F.struct("*").alias("row")), "row", "row.text").where(passes(POLICY)).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id; one without an id if none has any.

    Where ids are null or repeated, rows are told apart by a key that is stored with them.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        first = similar_texts(docs).where("id = component").select("id")
        return docs.join(first, docs["doc_id"] == first["id"], "left_semi")
    key, folder = "row_key", new_run_dir(spark, "keyed")
    while key in docs.columns:
        key += "_"
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(folder)
    keyed = spark.read.parquet(folder)
    found = similar_texts(keyed, key).join(keyed.select(F.col(key).alias("id"), "doc_id"), "id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id")).alias("first")
    kept = found.groupBy("component").agg(first).select(F.col("first.id").alias(key))
    return keyed.join(kept, keyed[key] == kept[key], "left_semi").drop(key)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated and thinned so that each source has its share of the words."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document of the mix encoded, as token counts and digests."""
    return round_trips(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("one_of_each", one_of_each),
    ("weighted_mix", weighted_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole `documents` table; the result of the last one."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
