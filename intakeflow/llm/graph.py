"""Connected components, and long key lists cut into bounded units of work.

Jobs on pairs share two needs. Links found by many tasks must be joined into
components without gathering them anywhere; and a key that a large share of the
rows holds must be spread over many tasks without losing a pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """Component of every vertex that `edges` (a, b) names, as (id, component).

    The component is the smallest id in it. Each round replaces a vertex's edges
    by edges to its smallest neighbour (first among its larger neighbours, then
    among its smaller ones), which shortens paths by half or more; rounds go on
    until the edges stay as they are. Nulls and self-loops add nothing.
    """
    a, b = F.col("a"), F.col("b")
    now = cut_lineage(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or mark[0] == 0:
            return now.select(a.alias("id"), b.alias("component")).union(
                now.select(b.alias("id"), b.alias("component")).distinct())
        seen = mark
        both = now.union(now.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(a, F.min("b")).alias("m"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        now = cut_lineage(small.union(least.select("a", F.col("m").alias("b"))).distinct())


def work_units(rows: DataFrame, key: str, spread: str, most: int) -> DataFrame:
    """Rows of each key that at least two rows hold, dealt to units of at most about 2 x `most` rows.

    A key with more rows is cut into blocks by a hash of `spread`, and each pair
    of blocks is one unit, so any two rows of a key meet: in the unit of their own
    block, or in just one unit of two blocks. Adds `unit` (long), `block` (int) and
    `crossing` (boolean: the unit holds two blocks, of which only pairs between them count).
    """
    held = rows.groupBy(key).agg(F.count("*").alias("held")).where("held > 1")
    blocks = F.ceil(F.col("held") / most).cast("int")
    cut = (rows.join(held, key).withColumn("blocks", blocks).drop("held")
           .withColumn("block", F.pmod(F.xxhash64(F.lit(1), spread), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (cut.withColumn("unit", F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other")))
            .withColumn("crossing", F.col("block") != F.col("other")).drop("other", "blocks"))


def by_unit(rows: DataFrame, work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """`work` applied to the rows of each unit, all of them together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None

        def whole() -> Iterator[pa.RecordBatch]:
            out = work(pa.Table.from_batches(held))
            if out is not None and out.num_rows:
                yield out

        for batch in batches:
            units = batch["unit"].to_numpy()
            cuts = np.r_[0, np.flatnonzero(units[1:] != units[:-1]) + 1, len(units)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if hi == lo:
                    continue
                if held and units[lo] != last:
                    yield from whole()
                    held.clear()
                held.append(batch.slice(lo, hi - lo))
                last = units[lo]
        if held:
            yield from whole()

    return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(run, schema)


class Forest:
    """Local components of a unit's members: a union-find whose roots are the smallest members."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, x: int) -> int:
        up = self.up
        while up[x] != x:
            up[x] = up[up[x]]
            x = up[x]
        return int(x)

    def roots(self) -> np.ndarray:
        up = self.up
        while not np.array_equal(up, nxt := up[up]):
            up = nxt
        self.up = up.copy()
        return up

    def join(self, x: int, others: np.ndarray) -> None:
        """Put x and all `others` into one component."""
        if len(others):
            tops = {self.root(int(y)) for y in others[self.up[others] != self.up[x]]} | {self.root(x)}
            self.up[list(tops)] = min(tops)


def connect(n: int, linked: Callable[[int], np.ndarray]) -> np.ndarray:
    """Component of each of n members, where `linked(i)` gives all members that i links with.

    Members already in the component of the first one are not looked up: every
    member outside it is, and finds any link it has to one inside.
    """
    forest = Forest(n)
    for i in range(n):
        if i == 0 or forest.root(i) != forest.root(0):
            forest.join(i, linked(i))
    return forest.roots()
