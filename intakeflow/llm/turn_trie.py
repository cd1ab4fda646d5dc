"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

Conversations are sequences of turns. Equal ones are merged first, so thousands of
copies weigh as much as one. The rest lie as suffixes in containers under the heads of
a burst trie: a container starts with all sequences of one first turn, and one with too
many turns bursts at the place where its sequences part, by the next turn. The heads on
the way then belong to several containers. Each container is sorted and swept into its
nodes by one task, and gives every head above it a partial sum; those are added up.

A conversation is one value of 24 bytes a turn here; texts stay where they are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from intakeflow.session import cut_lineage, new_run_dir

WIDTH = 16  # bytes of a turn's id
MOST_BURSTS = 10_000
STRIDE = 256  # turns by which a container bursts at once
NODE_SCHEMA = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
               "n_leaves long, saved_tokens long, ending binary")
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ending"]


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation as (conv_id, path, sizes, ending).

    `path` holds the ids of its turns one after another, `sizes` the UTF-8 bytes of their
    texts, and `ending` is the digest of the path. Turns go by `turn`, null first; those
    that share a number go by their ids. Null roles and texts are empty, and turns without
    a conv_id belong to no conversation. `conversations` may name some without any turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", F.md5(F.concat_ws(":", F.length(role), role, text)).alias("id"),
                            F.octet_length(text).cast("long").alias("size")).alias("turn"))
    paths = named.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        paths = conversations.where("conv_id is not null").select("conv_id").distinct().join(paths, "conv_id", "full")
    path = F.unhex(F.coalesce(F.array_join("turns.id", ""), F.lit("")))
    sizes = F.coalesce("turns.size", F.array().cast("array<long>"))
    return paths.select("conv_id", path.alias("path"), sizes.alias("sizes"), F.unhex(F.md5(path)).alias("ending"))


def shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths have in common before they part."""
    n, most = 0, min(len(one), len(other))
    while n < most and one[n: n + WIDTH] == other[n: n + WIDTH]:
        n += WIDTH
    return n // WIDTH


@F.pandas_udf(LongType())
def common_turns(path: pd.Series, other: pd.Series) -> pd.Series:
    """`shared_turns` of each row; zero where there is no other path."""
    return pd.Series([shared_turns(a, b) if b else 0 for a, b in zip(path, other)])


def containers(paths: DataFrame, most: int) -> DataFrame:
    """Distinct sequences dealt to containers of at most about `most` turns, unless one sequence alone has more.

    A full container bursts along its longest sequence: every other leaves it where the two
    part, by its next turn. So one round is enough also where many sequences leave one long
    conversation turn by turn. `top` is the
    depth at which a container's own nodes begin; of the heads above, those from depth
    `opens` on are counted as new by this container, the others by one before it.

    The longest sequences are broadcast, at most STRIDE turns of each. With very much data
    containers grow, so that no round bursts more than 10,000 of them.
    """
    head = F.unhex(F.md5(F.substring("path", F.lit(1), (F.col("top") * WIDTH).cast("int"))))
    ahead = F.substring("path", ((F.col("top") - 1) * WIDTH + 1).cast("int"), F.lit(STRIDE * WIDTH))
    rows = paths.groupBy("path", "sizes", "ending").agg(F.min("conv_id").alias("first"), F.count("*").alias("copies"))
    rows = cut_lineage(rows.withColumns({"top": F.lit(1).cast("long"), "opens": F.lit(1).cast("long")}).withColumn("container", head))
    limit = max(most, (rows.agg(F.sum(F.size("sizes"))).first()[0] or 0) // MOST_BURSTS)
    while True:
        longest = F.max_by(F.struct(ahead.alias("way"), "ending"), F.struct(F.size("sizes"), "ending"))
        full = rows.groupBy("container").agg(F.sum(F.size("sizes")).alias("turns"), F.count("*").alias("held"), longest.alias("longest"))
        full = cut_lineage(full.where((F.col("turns") > limit) & (F.col("held") > 1)).select("container", "longest"))
        if full.isEmpty():
            return rows
        moved = rows.join(F.broadcast(full), "container", "left").withColumn("below", F.col("top") + common_turns(ahead, "longest.way"))
        rows = cut_lineage(moved.withColumns({
            "top": F.when(F.col("longest.ending") == F.col("ending"), F.least("below", F.size("sizes"))).otherwise(F.col("below")),
            "opens": F.when(F.coalesce(F.col("longest.ending") == F.col("ending"), F.lit(True)), F.col("opens")).otherwise(F.col("below")),
        }).withColumn("container", head).drop("longest", "below"))


def _digest(path: bytes, depth: int) -> bytes:
    return hashlib.md5(path[: depth * WIDTH]).digest()


def container_nodes(members: Iterator[tuple]) -> Iterator[tuple]:
    """Nodes of one container from its sequences in order, then its share of every head above."""
    nodes: list[list] = []  # [parent's place, depth, bytes, first, n, children, leaves, saved, ending]
    open_nodes: list[int] = []
    before, total, smallest, ended = b"", 0, None, None
    for _, top, opens, path, sizes, ending, first, copies in members:
        if smallest is None:
            start, new_from, head, head_sizes, smallest = top, opens, path, sizes[: top - 1], first
        del open_nodes[max(shared_turns(before, path) - top + 1, 0):]
        for depth in range(top + len(open_nodes), len(sizes) + 1):
            nodes.append([open_nodes[-1] if open_nodes else None, depth, sizes[depth - 1], first, 0, 0, 0, 0, None])
            open_nodes.append(len(nodes) - 1)
        if len(sizes) >= top:
            last = nodes[open_nodes[-1]]
            last[3], last[4], last[8] = min(last[3], first), copies, ending
        else:
            ended = ending
        before, total, smallest, new_from = path, total + copies, min(smallest, first), min(new_from, opens)
    for node in reversed(nodes):
        parent, _, size, first, n, children, leaves, saved, _ = node
        node[6], node[7] = leaves or 1, saved + (n - 1) * size
        if parent is not None:
            above = nodes[parent]
            above[3], above[4], above[5] = min(above[3], first), above[4] + n, above[5] + 1
            above[6], above[7] = above[6] + node[6], above[7] + node[7]
    for parent, depth, _, first, n, children, leaves, saved, ending in nodes:
        inside = parent is not None
        yield (None, None if inside else _digest(head, depth - 1), first, depth, nodes[parent][3] if inside else None,
               n, children, leaves, saved, ending)
    leaves, saved = (nodes[0][6], nodes[0][7]) if nodes else (0, 0)
    for depth in range(start - 1, -1, -1):
        if depth:
            saved += (total - (depth >= new_from)) * head_sizes[depth - 1]
        child = bool(nodes) if depth + 1 == start else depth + 1 >= new_from
        yield (_digest(head, depth), _digest(head, depth - 1) if depth else None, smallest, depth, None, total, int(child),
               leaves, saved, ended if depth == start - 1 else None)


def _swept(rows: DataFrame) -> DataFrame:
    columns = ["container", "top", "opens", "path", "sizes", "ending", "first", "copies"]
    names = [c.split()[0] for c in NODE_SCHEMA.split(", ")]
    kinds = [{"binary": pa.binary(), "long": pa.int64()}[c.split()[1]] for c in NODE_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

        held: list[tuple] = []
        sequences = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns)))
        for _, members in groupby(sequences, key=itemgetter(0)):
            for node in container_nodes(members):
                held.append(node)
                if len(held) == 8192:
                    yield packed()
                    held.clear()
        if held:
            yield packed()

    dealt = rows.select(*columns).repartition("container").sortWithinPartitions("container", "path")
    return dealt.mapInArrow(run, NODE_SCHEMA)


def trie_nodes(paths: DataFrame, most: int = 100_000) -> DataFrame:
    """One row per distinct beginning of the conversations in `paths` (from `turn_paths`), the empty one included.

    A node is known by its smallest conversation and its depth: conv_id, depth,
    parent_conv_id, n_convs (conversations that begin so), n_children, n_leaves (of its
    subtree), saved_tokens (text bytes that a cache of the subtree saves: every use of a
    node's last turn but one) and `ending` (digest of the conversations that end here, or
    null). Without conversations there is no node.
    """
    spark, folder = paths.sparkSession, new_run_dir(paths.sparkSession, "trie")
    _swept(containers(paths, most)).write.parquet(folder)
    found = spark.read.parquet(folder)
    sums = {c: F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    heads = found.where("node is not null").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums.values(), F.max("ending").alias("ending"))
    heads = heads.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))
    loose = found.where("node is null and parent is not null").drop("node", "parent_conv_id").unionByName(heads.drop("node"))
    above = heads.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (found.where("node is null and parent is null").select(*NODE_COLUMNS)
            .unionByName(loose.join(above, "parent", "left").select(*NODE_COLUMNS)))


def ending_digests(paths: DataFrame, span: int = 65_536) -> DataFrame:
    """SHA-256 of the ids of all conversations with one `ending`: decimal, ascending, joined by commas.

    Ids are sorted and joined in ranges of `span`, so that copies of one conversation, however
    many, are worked on by many tasks; one task per ending then only reads their texts in order.
    """
    ranges = paths.groupBy("ending", F.floor(F.col("conv_id") / F.lit(span)).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["ending"].to_pylist(), batch["ids"].to_pylist()))
        for ending, parts in groupby(rows, key=itemgetter(0)):
            digest = hashlib.sha256(next(parts)[1].encode())
            for _, ids in parts:
                digest.update(f",{ids}".encode())
            yield pa.RecordBatch.from_pydict({"ending": [ending], "ends_sha256": [digest.hexdigest()]})

    return ranges.repartition("ending").sortWithinPartitions("ending", "range").mapInArrow(run, "ending binary, ends_sha256 string")
