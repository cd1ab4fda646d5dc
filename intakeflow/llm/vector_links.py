"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation of the principal axes is learned so that the signs of a vector's
coordinates are balanced bits that lose little of it. Each table of the index
files vectors under some of these bits. Vectors that share an entry of any table,
and their label, are compared by the cosine of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.llm.graph import Forest, by_unit, components, work_units
from intakeflow.session import cut_lineage


def learn_rotation(sample: np.ndarray, rounds: int = 50, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the code: principal axes, turned by iterative quantisation."""
    mean = sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=axes.shape))
    projected = centred @ axes
    for _ in range(rounds):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return mean, axes @ rotation


def table_bits(n_bits: int, tables: int, width: int, seed: int = 11) -> np.ndarray:
    """Which bits each table files by: every bit serves about equally many tables."""
    rng = np.random.default_rng(seed)
    rows: list[np.ndarray] = []
    while len(rows) < tables:
        order = rng.permutation(n_bits)
        rows += [order[i: i + width] for i in range(0, max(1, n_bits - width + 1), width)]
    return np.array(rows[:tables])


def _unit_links(unit: pa.Table, least: float) -> pa.RecordBatch | None:
    """Per vector of one index entry: its links that no earlier table has found, and its component here."""
    ids, table = unit["id"].to_numpy(), int(unit["pos"][0].as_py())
    vectors = unit["vector"].to_pylist()
    lengths = np.array([len(v) for v in vectors])
    x = np.array([v + [0.0] * (lengths.max() - len(v)) for v in vectors], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    entries = np.array(unit["entries"].to_pylist(), np.int64)
    label, copies = unit["label"].to_numpy(), unit["copies"].to_numpy()
    block, crossing = unit["block"].to_numpy(), bool(unit["crossing"][0].as_py())
    links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
    for at in range(0, len(ids), 256):
        i, j = np.nonzero(x[at: at + 256] @ x.T >= least)
        i += at
        keep = (i != j) & (label[i] == label[j]) & (lengths[i] == lengths[j])
        if crossing:
            keep &= block[i] != block[j]
        i, j = i[keep], j[keep]
        fresh = ~(entries[i, :table] == entries[j, :table]).any(axis=1)
        i, j = i[fresh], j[fresh]
        np.add.at(links, i, copies[j])
        cuts = np.searchsorted(i, np.arange(at, min(at + 256, len(ids)) + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            forest.join(at + int(k), j[cuts[k]: cuts[k + 1]])
    own = np.flatnonzero(links)
    return pa.record_batch({"a": ids[own], "b": ids[forest.roots()[own]], "links": links[own]})


def linked_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   least: float = 0.98, tables: int = 16, width: int = 16, sample: int = 20_000,
                   most: int = 2048) -> DataFrame:
    """Links between vectors of one label and length whose cosine is at least `least`.

    Returns one row per row of `rows`: `id`, `n_links` (other vectors linked
    directly, copies included) and `component` (smallest id reachable by links,
    itself included; null where no vector of the component has an id). Rows that repeat
    an id, or have none, are vectors of their own. Rows link with nothing if the label is
    null, or if the vector is null, zero, or holds a null or non-finite value.

    Rotations are fitted on at most `sample` distinct vectors, one for each length that
    has more vectors in the sample than components; other lengths are coded by the signs
    of their components. Every vector is indexed. No pair under `least` is linked. A pair
    above it is missed when each table has one of its bits changed, which for cosines near
    0.98 and 16 tables of 16 bits is rare (the tests measure recall).
    """
    value = F.col("vector")
    known = rows.select(F.col(key).alias("id"), F.col(label).cast("long").alias("label"),
                        F.col(vector).cast("array<double>").alias("vector"))
    sound = F.coalesce(
        F.col("label").isNotNull() & F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists(value, lambda v: v != 0), F.lit(False))
    # Equal vectors are one class, known by a number of its own, as ids may be null or repeated.
    classes = cut_lineage(known.where(sound).groupBy("label", "vector").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")).withColumn("class", F.monotonically_increasing_id()))
    drawn = classes.orderBy(F.xxhash64("vector"), "label").limit(sample).select("vector").toArrow()["vector"]
    by_length: dict[int, list[np.ndarray]] = {}
    for one in drawn:
        by_length.setdefault(len(one), []).append(one.values.to_numpy())
    rotations = {}
    for length, found in by_length.items():
        if len(found) > length:
            points = np.array(found)
            rotations[length] = learn_rotation(points / np.linalg.norm(points, axis=1, keepdims=True))

    def code(x: np.ndarray) -> np.ndarray:
        """Index entries of vectors of one length. Short ones are filed by half of their bits at most."""
        length = x.shape[1]
        bits = table_bits(length, tables, min(width, max(1, length // 2)))
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        mean, axes = rotations.get(length, (0.0, None))
        signs = (unit if axes is None else (unit - mean) @ axes) > 0
        return np.stack([signs[:, b] @ (1 << np.arange(bits.shape[1], dtype=np.int64)) for b in bits], axis=1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch["vector"].offsets.to_numpy())
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                entries = code(own["vector"].flatten().to_numpy().reshape(-1, length))
                yield pa.record_batch({**{c: own[c] for c in ("id", "label", "copies", "vector")},
                                       "entries": pa.array(list(entries), pa.list_(pa.int64()))})

    coded = cut_lineage(classes.select(F.col("class").alias("id"), "label", "copies", "vector").mapInArrow(
        encode, "id long, label long, copies long, vector array<double>, entries array<long>"))
    filed = coded.select("id", "label", F.size("vector").alias("length"), F.posexplode("entries").alias("pos", "entry")).select(
        "id", "pos", F.xxhash64("label", "length", "pos", "entry").alias("list"))
    carried = work_units(filed, "list", "id", most).drop("list").join(coded, "id")
    found = cut_lineage(by_unit(carried, lambda u: _unit_links(u, least), "a long, b long, links long"))
    counted = found.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    joined = components(found.select("a", "b")).withColumnRenamed("id", "class")
    placed = (classes.select("class", "label", "vector", "first", "copies").join(counted, "class", "left").join(joined, "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    smallest = placed.groupBy("component").agg(F.min("first").alias("smallest"))
    judged = placed.join(smallest, "component").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.col("smallest").alias("component"))
    alone = known.where(~sound).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return known.where(sound).join(judged, ["label", "vector"]).select("id", "n_links", "component").unionByName(alone)
