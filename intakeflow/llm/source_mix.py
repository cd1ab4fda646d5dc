"""Mix documents of several sources to target weights by repeating and thinning them.

Uses DataFrame functions only. The words of each source are summed, a repetition
rate is derived per source, and every document is emitted floor(rate) times plus
once more with a probability equal to the rate's fraction. The extra copy is drawn
from a hash of the document's key, so reruns agree on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, limit: float) -> DataFrame:
    """Target words per source, from (source, source_size).

    Sources in code-point order, null last, take the weights in turn and split
    `share` times all words by them. No target exceeds `limit` times its source's
    words; what is above goes to the other sources by weight until none is above.
    That level is found in one pass: with sources ordered by limit / weight, it is
    the highest of the levels that result when all earlier sources are full. The
    windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (sizes.withColumn("weight", F.get(turn, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
               .withColumn("most", limit * F.col("source_size"))
               .withColumn("words", share * F.sum("source_size").over(everything)))
    full = F.sum("most").over(order) - F.col("most")
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = weighed.withColumn("level", (F.col("words") - full) / rest)
    return levelled.select("source", "source_size", F.least(
        F.col("most"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def lot(key: Column, text: Column) -> Column:
    """What a document's draw depends on: its key, or its text where it has no key."""
    return F.when(key.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key))


def copies(lot: Column, rate: Column, draw: Column | int) -> Column:
    """How often a document is emitted: floor(rate), plus one by a draw from the hash of its lot."""
    drawn = F.pmod(F.xxhash64(lot, F.lit(draw) if isinstance(draw, int) else draw), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor(rate) + F.when(drawn < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def mixing_plan(sized: DataFrame, weights: list[float], share: float = 1.5, limit: float = 2.0,
                draws: int = 32) -> DataFrame:
    """Per source: `source_size`, `target`, `rate`, and the `draw` (hash seed) to use.

    `sized` has `lot`, `source` and `size`. Where few long documents hold most of
    a source's words, a single draw can miss the target widely; so `draws` seeds are
    summed in one aggregate and each source keeps the one that comes nearest. The
    draws of a source's documents are therefore not quite independent of each other.
    """
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, limit)
    rated = cut_lineage(targets.withColumn("rate", F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    renamed = rated.select(F.col("source").alias("of"), "rate", "target")
    taken = sized.join(sent(renamed), F.col("source").eqNullSafe(F.col("of"))).groupBy("source").agg(F.array(*[
        F.struct(F.abs(F.sum(F.col("size") * copies(F.col("lot"), F.col("rate"), d)) - F.first("target")).alias("off"),
                 F.lit(d).alias("draw")) for d in range(draws)]).alias("tries"))
    best = taken.select(F.col("source").alias("of"), F.array_min("tries")["draw"].alias("draw"))
    return cut_lineage(rated.join(best, F.col("source").eqNullSafe(F.col("of"))).drop("of"))


def sent(plan: DataFrame, most: int = 100_000) -> DataFrame:
    """The plan, sent to every task if it has at most `most` sources, so that no document is moved to join it."""
    return F.broadcast(plan) if plan.count() <= most else plan


def planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """`rows`, which have a `lot`, with the plan of their source and the number of `copies` to emit."""
    own = plan.select(F.col("source").alias("plan_source"), "source_size", "target", "rate", "draw")
    return (rows.join(sent(own), rows["source"].eqNullSafe(own["plan_source"])).drop("plan_source")
            .withColumn("copies", copies(F.col("lot"), F.col("rate"), F.col("draw"))).drop("rate", "draw", "lot"))


def sized_documents(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    """Key, lot, source and number of words of every document, counted once."""
    return cut_lineage(docs.select(F.col(key), lot(F.col(key), F.col(text)).alias("lot"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")))


def taken_words(docs: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text",
                source: str = "source", **plan: float) -> DataFrame:
    """What the mix takes of each document: key, `size`, `source_size`, `target` and `taken` (words, repeats counted).

    Null and empty texts have size 0 and add nothing. A null source is a source of its
    own. Rows that repeat a key are drawn alike, and so are those without a key that
    repeat a text. An empty table gives no rows.
    """
    sized = sized_documents(docs, key, text, source)
    return planned(sized, mixing_plan(sized, weights, **plan)).select(
        key, "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text",
                    source: str = "source", **plan: float) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as its source's rate says, with their own columns.

    Columns may have any names: rows travel whole beside the plan.
    """
    plan_of = mixing_plan(sized_documents(docs, key, text, source), weights, **plan)
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), lot(F.col(key), F.col(text)).alias("lot"))
    return planned(rows, plan_of).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")
