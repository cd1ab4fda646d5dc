"""Self-join of texts by the Jaccard similarity of their word shingles.

A text's set holds the hashes of its distinct n-word shingles. The join follows
two relations between sets:

* Index lists are skipped block by block. Sets are in hash order, and a list holds
  the sets in which the same two shingles follow each other there, near the start.
  Its blocks are ordered by position and set size; blocks whose sizes or positions
  rule out a link are passed over. Of the first r shingles of the union of two sets
  with similarity 0.75, no two neighbours are shared with probability 0.58 ** r. With
  32 positions a link at the limit is missed with a chance of 2e-8, a closer one with
  less, and one of sets with up to 32 shingles never.
* Answers are derived from those of a similar set. The overlaps of a set with all
  members of a block are taken from the previous set's overlaps by adding the
  lists of the shingles it has gained and subtracting those it has lost, when
  that touches fewer shingles than starting anew.

Three steps keep moved data small and hot groups spread. Equal sets are one row.
Sets that meet in several short lists, or in a long one with sketches (the smallest
hashes) that overlap by a third, form candidate groups. Only members of such groups
have their texts moved, once, and are compared exactly. Long lists and large groups
are cut into blocks whose pairs are separate units of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.llm.graph import by_unit, components, connect, work_units
from intakeflow.llm.textbytes import Texts, mix, windows
from intakeflow.session import cut_lineage

SKETCH = 64
SHORT = 32
GAP = 28
EDGES = "a long, b long"


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text, its distinct n-word shingles as sorted hashes; short texts are one shingle."""
    for _, texts in Texts.of(column, lower=True).blocks():
        words = texts.words()
        hashes, counts = words.hashes(), words.counts()
        shingles, first = windows(hashes, words.bounds, n)
        cuts = np.searchsorted(first, words.bounds)
        for i in range(len(texts)):
            if counts[i] >= n:
                found = np.sort(shingles[cuts[i]: cuts[i + 1]])
                yield found[np.r_[True, found[1:] != found[:-1]]]
            else:
                own = hashes[words.bounds[i]: words.bounds[i + 1]]
                yield mix(windows(own, np.array([0, len(own)]), len(own))[0]) if len(own) else own


class BlockIndex:
    """Sets in blocks, ordered by position and size; blocks outside the ranges asked for are skipped."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, places: np.ndarray, size: int = 512):
        self.order = np.lexsort((sizes, places // 16))
        self.blocks = []
        for at in range(0, len(sets), size):
            own = self.order[at: at + size]
            tokens = np.concatenate([sets[i] for i in own])
            member = np.repeat(np.arange(len(own)), [len(sets[i]) for i in own])
            by = np.argsort(tokens, kind="stable")
            self.blocks.append({"own": own, "sizes": (sizes[own].min(), sizes[own].max()),
                                "places": (places[own].min(), places[own].max()),
                                "tokens": tokens[by], "member": member[by], "last": None})

    @staticmethod
    def _add(block: dict, tokens: np.ndarray) -> np.ndarray:
        lo = np.searchsorted(block["tokens"], tokens, "left")
        n = np.searchsorted(block["tokens"], tokens, "right") - lo
        at = np.arange(n.sum()) + np.repeat(lo - np.r_[0, np.cumsum(n)[:-1]], n)
        return np.bincount(block["member"][at], minlength=len(block["own"]))

    def overlaps(self, tokens: np.ndarray, sizes: tuple[float, float], place: int) -> tuple[np.ndarray, np.ndarray]:
        """Members of the blocks with such sizes and near places, and how many tokens each shares."""
        members, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for block in self.blocks:
            if block["sizes"][0] > sizes[1] or block["sizes"][1] < sizes[0]:
                continue
            if block["places"][0] > place + GAP or block["places"][1] < place - GAP:
                continue
            found = None
            if block["last"] is not None:
                before, known = block["last"]
                gained = np.setdiff1d(tokens, before, assume_unique=True)
                if 2 * len(gained) < len(tokens):
                    lost = np.setdiff1d(before, tokens, assume_unique=True)
                    if len(gained) + len(lost) < len(tokens):
                        found = known + self._add(block, gained) - self._add(block, lost)
            if found is None:
                found = self._add(block, tokens)
            block["last"] = (tokens, found)
            members.append(block["own"])
            counts.append(found)
        return np.concatenate(members), np.concatenate(counts)


def _stars(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """One edge from each member that is not a root to its root."""
    own = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"a": pa.array(ids[own], pa.int64()), "b": pa.array(ids[roots[own]], pa.int64())})


def text_signatures(docs: DataFrame, key: str, text: str, n: int, depth: int) -> DataFrame:
    """Per text: set size, a digest equal for equal sets, the sketch, and the first `depth` pairs of neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], n))
            yield pa.record_batch({
                "id": batch["id"], "n": pa.array([len(x) for x in sets], pa.int64()),
                "sum": pa.array([int(x.sum(dtype=np.uint64).view(np.int64)) for x in sets], pa.int64()),
                "xor": pa.array([int(np.bitwise_xor.reduce(mix(x), initial=np.uint64(0)).view(np.int64))
                                 for x in sets], pa.int64()),
                "sketch": pa.array([x[:SKETCH].tobytes() for x in sets], pa.binary()),
                "pairs": pa.array([mix(x[:depth][: len(x) - 1] ^ mix(x[1: depth + 1])).view(np.int64) for x in sets],
                                  pa.list_(pa.int64()))})

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, "id long, n long, sum long, xor long, sketch binary, pairs array<long>")


def _candidates(unit: pa.Table, percent: int) -> pa.RecordBatch:
    """Links between the sets of a list whose sketches overlap by a third."""
    ids, place = unit["id"].to_numpy(), unit["pos"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in unit["sketch"].to_pylist()]
    held, sizes = np.array([len(x) for x in sets]), unit["n"].to_numpy()
    index = BlockIndex(sets, sizes, place)

    def linked(i: int) -> np.ndarray:
        members, shared = index.overlaps(sets[i], (percent * sizes[i] / 100, 100 * sizes[i] / percent), place[i])
        return members[3 * shared >= np.minimum(held[members], held[i])]

    return _stars(ids, connect(len(ids), linked))


def _similar(unit: pa.Table, n: int, percent: int) -> pa.RecordBatch:
    """Links between the texts of a candidate group whose sets are similar."""
    ids = unit["id"].to_numpy()
    sets = list(shingle_sets(unit["text"], n))
    sizes = np.array([len(x) for x in sets])
    index = BlockIndex(sets, sizes, np.zeros(len(sets), int))

    def linked(i: int) -> np.ndarray:
        members, shared = index.overlaps(sets[i], (percent * sizes[i] / 100, 100 * sizes[i] / percent), 0)
        return members[100 * shared >= percent * (sizes[members] + sizes[i] - shared)]

    return _stars(ids, connect(len(ids), linked))


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 75,
                  depth: int = 32, most: int = 2048) -> DataFrame:
    """Components of texts linked by 100 x intersection >= `percent` x union of their shingle sets.

    Returns one row per row of `docs`: `id`, `n_shingles` and `component` (the
    smallest id reachable by links, itself included). A text without words, or
    null, has an empty set and links with nothing. Rows that repeat an id keep
    their own set sizes and share a component. A null id stands alone with a null
    component. Columns other than `key` and `text` are not read. `percent` should
    be 75 or more: the depth of the lists and the sketches are sized for it.
    """
    signed = cut_lineage(text_signatures(docs, key, text, n, depth))
    same = ["n", "sum", "xor"]
    classes = cut_lineage(signed.where("n > 0 and id is not null").groupBy(*same).agg(
        F.min("id").alias("first"), F.any_value("sketch").alias("sketch"), F.any_value("pairs").alias("pairs")))
    lists = classes.select(F.col("first").alias("id"), "n", F.posexplode("pairs").alias("pos", "pair"))
    held = lists.groupBy("pair").agg(F.count("*").alias("held")).where("held > 1")
    shared = cut_lineage(lists.join(held, "pair"))
    short, long = shared.where(F.col("held") <= SHORT), shared.where(F.col("held") > SHORT).drop("held")
    # Sets of up to four shingles may be similar and have one pair of neighbours in common.
    met = short.select("pair", F.col("id").alias("a"), F.col("n").alias("m")).join(short, "pair").where("id < a").groupBy(
        "a", F.col("id").alias("b")).agg(F.count("*").alias("lists"), F.min(F.least("m", "n")).alias("least"))
    often = met.where("lists >= 3 or least <= 4").select("a", "b")
    carried = work_units(long, "pair", "id", most).join(classes.select(F.col("first").alias("id"), "sketch"), "id")
    near = components(often.union(by_unit(carried, lambda u: _candidates(u, percent), EDGES)))
    members = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).join(near, "id")
    links = by_unit(work_units(members, "component", "id", most).select("unit", "id", "text"),
                    lambda u: _similar(u, n, percent), EDGES)
    copies = signed.join(classes.select(*same, "first"), same).where("id != first").select(
        F.col("id").alias("a"), F.col("first").alias("b"))
    found = components(links.union(copies))
    return signed.select("id", F.col("n").alias("n_shingles")).join(found, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
