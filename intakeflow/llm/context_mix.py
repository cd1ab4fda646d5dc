"""Log-probability of texts from bit predictors of hashed contexts, mixed by a gated logistic model.

A text is coded word by word, each word as its bytes and a closing space, and the
end of the text as an empty word. Every bit is predicted from several hashed
contexts: the last one to four bytes of the word, learned from all distinct words
of the corpus, and the whole word so far, learned from all words by their counts.
A gate, chosen by how much two of the contexts have seen, picks the weights that mix
the predictions; the weights are learned online, word after word. The mix is then
refined by an adaptive map from (bits so far, prediction) to what happened.

The distinct words are kept in order of their spelling, so words with the same
beginning stand together, and what followed it is counted exactly where they are.
Only the few beginnings that reach over the end of a block of words are counted
across blocks. Nothing that a task holds grows with the number of words.

Contexts do not reach across words. So a word costs the same wherever it stands, and
is scored once for the whole corpus rather than once per occurrence.
"""

from __future__ import annotations

import copy
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.llm.dense import sum_arrays
from intakeflow.llm.textbytes import Texts, mix
from intakeflow.session import cut_lineage

ORDERS, BITS = 4, 20
INPUTS, STEPS = ORDERS + 2, 24
# How often a word's beginning has been seen, and its last four bytes: together they choose the gate.
BEGUN, SEEN = (1, 2, 8, 64, 1024), (1, 8, 64)
GATES = (len(BEGUN) + 1) * (len(SEEN) + 1)
WORDS = "token long, word binary, count long"
END = np.uint64(0x5EED0E2D5EED0E2D)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def stretch(ones: np.ndarray, zeros: np.ndarray, prior: float) -> np.ndarray:
    """Log-odds of a one from counts, each raised by the prior."""
    return np.log((ones + prior) / (zeros + prior))


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


@dataclass
class Coded:
    """Symbols with the hashes of their contexts; a word is its bytes and a space.

    `begun` holds, for each of a symbol's bits, how often zeros and ones followed the same beginning.
    """

    symbols: np.ndarray
    contexts: np.ndarray
    begun: np.ndarray | None = None

    @classmethod
    def of(cls, words: pa.Array) -> tuple["Coded", np.ndarray]:
        """All symbols of the words, and where each word starts (and the last one ends)."""
        texts = Texts.of(words)
        sizes = np.diff(texts.offsets) + 1
        starts = np.r_[0, np.cumsum(sizes)]
        symbols = np.full(starts[-1], 32, np.uint8)
        inside = np.ones(len(symbols), bool)
        inside[starts[1:] - 1] = False
        symbols[inside] = texts.data
        since = np.arange(len(symbols)) - np.repeat(starts[:-1], sizes)
        contexts, code = np.zeros((ORDERS + 1, len(symbols)), np.uint64), np.zeros(len(symbols), np.uint64)
        for order in range(1, ORDERS + 1):
            before = np.zeros(len(symbols), np.uint64)
            before[order:] = symbols[:-order]
            code = code * np.uint64(257) + np.where(since >= order, before + np.uint64(1), np.uint64(0))
            contexts[order - 1] = mix(code * np.uint64(8) + np.uint64(order))
        so_far, live, ends = contexts[ORDERS], starts[:-1], starts[1:]
        so_far[live] = _STEP
        while len(live):
            more = live + 1 < ends
            live, ends = live[more], ends[more]
            so_far[live + 1] = mix(so_far[live] * np.uint64(3) + symbols[live])
            live = live + 1
        return cls(symbols, contexts), starts

    def distinct(self) -> tuple["Coded", np.ndarray, np.ndarray]:
        """One symbol for each combination of symbol and contexts, the combinations' keys, and which each symbol has."""
        keys = mix(self.contexts[ORDERS - 1] + self.symbols) ^ self.contexts[ORDERS]
        order = np.argsort(keys, kind="stable")
        new = np.r_[True, keys[order][1:] != keys[order][:-1]] if len(order) else np.zeros(0, bool)
        which = np.empty(len(keys), np.int64)
        which[order] = np.cumsum(new) - 1
        first = order[new]
        return self.only(first), keys[first], which

    def only(self, rows: np.ndarray) -> "Coded":
        return Coded(self.symbols[rows], self.contexts[:, rows], None if self.begun is None else self.begun[:, :, rows])

    def bits(self) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each of a symbol's eight bits: the bits before it, the bit, and its slot in the table of each short context."""
        node = np.ones(len(self.symbols), np.int64)
        for bit in range(7, -1, -1):
            value = (self.symbols >> bit) & 1
            salt = node.astype(np.uint64) * _STEP
            slots = [((c ^ salt) * _SPREAD >> np.uint64(64 - BITS)).astype(np.int64) for c in self.contexts[:ORDERS]]
            yield node, value, slots
            node = node * 2 + value


def _learn_contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """How often each bit followed each of the short contexts, over distinct words."""
    seen = np.zeros((ORDERS, 2 << BITS), np.float32)
    for batch in batches:
        coded, _ = Coded.of(batch["word"])
        coded.contexts[ORDERS] = 0
        some, _, which = coded.distinct()
        each = np.bincount(which, minlength=len(some.symbols)).astype(np.float32)
        for _, value, slots in some.bits():
            for order in range(ORDERS):
                np.add.at(seen[order], 2 * slots[order] + value, each)
    return seen


def followed(contexts: np.ndarray, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each of a symbol's eight bits, how often a zero and a one followed the same context and bits."""
    order = np.lexsort((symbols, contexts))
    context, symbol, n = contexts[order], symbols[order].astype(np.int64), counts[order].astype(float)
    out = np.zeros((8, 2, len(order)), np.float32)
    if len(order):
        new = np.r_[True, context[1:] != context[:-1]]
        for k, bit in enumerate(range(7, -1, -1)):
            before = symbol >> (bit + 1)
            first = new | np.r_[True, before[1:] != before[:-1]]
            start, which = np.flatnonzero(first), np.cumsum(first) - 1
            for value in (0, 1):
                out[k, value, order] = np.add.reduceat(n * ((symbol >> bit & 1) == value), start)[which]
    return out


def _block_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last word of each block."""
    for batch in batches:
        if batch.num_rows:
            yield pa.record_batch({"first": batch["word"].slice(0, 1), "last": batch["word"].slice(batch.num_rows - 1)})


def _edges(batch: pa.RecordBatch) -> tuple[Coded, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct symbols in context of a block, how often each was seen, which each symbol has, and where words start."""
    coded, starts = Coded.of(batch["word"])
    some, _, which = coded.distinct()
    return some, np.bincount(which, np.repeat(batch["count"].to_numpy(), np.diff(starts)), len(some.symbols)), which, starts


def shared_beginnings(words: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What followed the beginnings that words of several blocks have: context, symbol and count.

    Blocks are in order, so these are the beginnings that the last word of a block
    shares with the first word of the next one: a few for each block.
    """
    blocks = sorted((bytes(r.first), bytes(r.last)) for r in words.mapInArrow(_block_edges, "first binary, last binary").collect())
    common = {os.path.commonprefix([a[1], b[0]]) for a, b in zip(blocks, blocks[1:])}
    shared = np.unique(Coded.of(pa.array(sorted(common), pa.binary()))[0].contexts[ORDERS]) if common else np.zeros(0, np.uint64)
    held = words.sparkSession.sparkContext.broadcast(shared)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some, each, _, _ = _edges(batch)
            own = np.isin(some.contexts[ORDERS], held.value) & (each > 0)
            yield pa.record_batch({"context": some.contexts[ORDERS][own].view(np.int64), "symbol": some.symbols[own].astype(np.int32),
                                   "n": each[own].astype(np.int64)})

    found = words.mapInArrow(count, "context long, symbol int, n long").groupBy("context", "symbol").agg(
        F.sum("n").alias("n")).toArrow().combine_chunks()
    return (found["context"].to_numpy().view(np.uint64), found["symbol"].to_numpy().astype(np.uint8), found["n"].to_numpy())


class ContextMixer:
    """The tables, mixing weights and refinement; `bits` gives the cost of words.

    Words are learned and priced in the blocks from which `shared` was counted.
    """

    def __init__(self, shared: tuple[np.ndarray, np.ndarray, np.ndarray]):
        self.shared, self.contexts = shared, np.zeros((ORDERS, 0), np.float32)
        # Start from trust in the beginnings of words that are well known, and in the longest contexts elsewhere.
        known = len(SEEN) + 1
        self.weights = np.zeros((GATES, INPUTS))
        self.weights[:known, :ORDERS] = (0.1, 0.2, 0.3, 0.4)
        self.weights[known: 3 * known, :ORDERS] = (0.0, 0.1, 0.1, 0.2)
        self.weights[known:, ORDERS] = (0.6,) * 2 * known + (1.0,) * (GATES - 3 * known)
        self.refined = np.zeros((GATES * 256, STEPS + 1, 2))

    def on(self, contexts: np.ndarray) -> "ContextMixer":
        """This model with the tables of short contexts, which are large and so sent to tasks only once."""
        own = copy.copy(self)
        own.contexts = contexts
        return own

    def fresh(self) -> "ContextMixer":
        """A learner that starts from these weights and leaves them as they are."""
        own = copy.copy(self)
        own.weights, own.refined = self.weights.copy(), np.zeros_like(self.refined)
        return own

    def _coded(self, block: pa.RecordBatch) -> tuple[Coded, np.ndarray, np.ndarray, np.ndarray]:
        """As `_edges`, with what followed each beginning in the whole corpus."""
        some, each, which, starts = _edges(block)
        beginnings, (context, symbol, n) = some.contexts[ORDERS], self.shared
        begun = followed(np.r_[beginnings, context], np.r_[some.symbols, symbol],
                         np.r_[np.where(np.isin(beginnings, context), 0, each), n])
        return replace(some, begun=begun[:, :, : len(beginnings)]), each, which, starts

    def _inputs(self, value: np.ndarray, slots: list[np.ndarray], begun: np.ndarray, own: float) -> tuple[np.ndarray, np.ndarray]:
        """Stretched predictions and the gate; `own` takes a word's own evidence out while learning."""
        x = np.empty((len(value), INPUTS))
        for order in range(ORDERS):
            zeros, ones = (np.maximum(self.contexts[order][2 * slots[order] + b] - own * (value == b), 0) for b in (0, 1))
            x[:, order] = stretch(ones, zeros, 0.2)
        sure = np.digitize(ones + zeros, SEEN)
        zeros, ones = (np.maximum(begun[b] - own * (value == b), 0) for b in (0, 1))
        x[:, ORDERS] = stretch(ones, zeros, 0.4)
        x[:, ORDERS + 1] = 0.3
        return x, (len(SEEN) + 1) * np.digitize(ones + zeros, BEGUN) + sure

    def _refine(self, node: np.ndarray, gate: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, ...]:
        """The prediction corrected by what followed similar ones, with the place of its evidence."""
        place = (np.clip(mixed, -11.99, 11.99) + 12) * (STEPS / 24)
        low = place.astype(np.int64)
        part, row = place - low, gate * 256 + node
        hits = self.refined[row, low] * (1 - part)[:, None] + self.refined[row, low + 1] * part[:, None]
        return (hits[:, 1] + 20 * squash(mixed)) / (hits.sum(axis=1) + 20), row, low, part

    def learn(self, block: pa.RecordBatch, rate: float = 0.02, group: int = 5000) -> None:
        """One online pass: after each group of symbols in context, weights and refinement are updated."""
        coded, each, _, _ = self._coded(block)
        taught = np.flatnonzero(each)
        order = taught[np.random.default_rng(len(taught)).permutation(len(taught))]
        for at in range(0, len(order), group):
            own, held = coded.only(order[at: at + group]), each[order[at: at + group]]
            for (node, value, slots), begun in zip(own.bits(), own.begun):
                x, gate = self._inputs(value, slots, begun, 1.0)
                mixed = np.einsum("ij,ij->i", x, self.weights[gate])
                wrong = (value - squash(mixed)) * held
                total = np.bincount(gate, held * (x ** 2).sum(axis=1), GATES) + 1
                for k in range(INPUTS):
                    self.weights[:, k] += rate * np.bincount(gate, wrong * x[:, k], GATES) / total
                _, row, low, part = self._refine(node, gate, mixed)
                np.add.at(self.refined, (row, low, value), held * (1 - part))
                np.add.at(self.refined, (row, low + 1, value), held * part)

    def _price(self, coded: Coded) -> np.ndarray:
        cost = np.zeros(len(coded.symbols))
        for (node, value, slots), begun in zip(coded.bits(), coded.begun):
            x, gate = self._inputs(value, slots, begun, 0.0)
            likely = self._refine(node, gate, np.einsum("ij,ij->i", x, self.weights[gate]))[0]
            cost -= np.log2(np.clip(np.where(value == 1, likely, 1 - likely), 1e-7, 1))
        return cost

    def bits(self, block: pa.RecordBatch) -> np.ndarray:
        """Bits that each word of a block and its closing space cost."""
        coded, _, which, starts = self._coded(block)
        return np.add.reduceat(self._price(coded)[which], starts[:-1]) if len(which) else np.zeros(0)


def _distinct_words(column: pa.Array) -> Iterator[tuple[int, Texts, np.ndarray, np.ndarray, object]]:
    """For runs of whole texts: first row, texts, hash and text number of every token (the end included)."""
    for at, texts in Texts.of(column, lower=True).blocks():
        words = texts.words()
        yield at, texts, np.r_[words.hashes(), np.full(len(texts), END)], np.r_[words.text_of(), np.arange(len(texts))], words


def corpus_words(docs: DataFrame) -> DataFrame:
    """Every distinct token as (token, word, count), its count taken over rows that teach; the end is an empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            teaches = batch["teaches"].to_numpy(zero_copy_only=False).astype(np.int64)
            for at, texts, tokens, text, words in _distinct_words(batch["text"]):
                order = np.argsort(tokens, kind="stable")
                first = np.flatnonzero(np.r_[True, tokens[order][1:] != tokens[order][:-1]]) if len(order) else order
                if not len(first):
                    continue
                held = np.add.reduceat(teaches[at + text[order]], first)
                lo = np.r_[words.starts, np.zeros(len(texts), np.int64)][order[first]]
                size = np.r_[words.ends - words.starts, np.zeros(len(texts), np.int64)][order[first]]
                ends = np.cumsum(size)
                take = np.arange(ends[-1]) + np.repeat(lo - ends + size, size)
                spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [
                    None, pa.py_buffer(np.r_[0, ends].astype(np.int64)), pa.py_buffer(texts.data[take])]).cast(pa.binary())
                yield pa.record_batch({"token": tokens[order[first]].view(np.int64), "word": spelled, "count": held})

    return docs.select("text", "teaches").mapInArrow(run, WORDS).groupBy("token", "word").agg(
        F.sum("count").alias("count"))


def scored_texts(docs: DataFrame, teaches: Column, key: str = "doc_id", text: str = "text",
                 frequent: float = 5e-6) -> DataFrame:
    """Log10 probabilities of whole texts, learned from the rows where `teaches` holds.

    Returns one row per row of `docs`: `id`, `n_tokens` (words and the end), `n_known`
    (tokens seen in learning), `train_tokens`, `base_score` (a unigram model with one
    added to every count), `score` (this model) and `bits_per_byte`. A null text is empty. Rows that repeat an
    id, or have none, are scored one by one. An empty table gives no rows.

    Words that make up at least the share `frequent` of all tokens, 1 / `frequent` at
    most, are looked up in a broadcast table; only the others are joined, so no join
    key is hot. The share does not change any score.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"),
                        F.coalesce(teaches, F.lit(False)).alias("teaches"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Every pass reads this stored frame whole, so its batches are the same blocks of words each time.
    words = cut_lineage(corpus_words(texts).repartitionByRange(ranges, "word").sortWithinPartitions("word"))
    total = words.where("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    common = F.col("count") >= max(2.0, frequent * total.n)
    tasks = 2 * docs.sparkSession.sparkContext.defaultParallelism
    taught = words.where("count > 0").select("word", "count")
    contexts = sum_arrays(taught.coalesce(tasks), _learn_contexts, ORDERS * (2 << BITS)).reshape(ORDERS, -1)
    tables = docs.sparkSession.sparkContext.broadcast(contexts)
    model = _trained(words, ContextMixer(shared_beginnings(words)), tables)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value.on(tables.value)
        for batch in batches:
            yield pa.record_batch({"token": batch["token"], "count": batch["count"], "log": pa.array(own.bits(batch) * -np.log10(2))})

    priced = cut_lineage(words.mapInArrow(cost, "token long, count long, log double"))
    tables.destroy()
    known = priced.where(common).toArrow().combine_chunks().sort_by("token")
    table = docs.sparkSession.sparkContext.broadcast([known[c].to_numpy() for c in ("token", "count", "log")])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot, counts, logs = table.value
        for batch in batches:
            rows = batch["row"].to_numpy()
            for at, texts, tokens, text, _ in _distinct_words(batch["text"]):
                tokens, n = tokens.view(np.int64), len(texts)
                place = np.minimum(np.searchsorted(hot, tokens), max(len(hot) - 1, 0))
                found = hot[place] == tokens if len(hot) else np.zeros(len(tokens), bool)
                place, of = place[found], text[found]
                base = np.log10(counts[place] + 1.0)
                own = rows[at: at + n]
                rest, where = tokens[~found], text[~found]
                # The sums of a text travel as a row of its own, under a token made of its row's number.
                yield pa.record_batch({
                    "row": np.r_[own, own[where]], "id": pa.concat_arrays([batch["id"].slice(at, n), pa.nulls(len(rest), pa.int64())]),
                    "token": np.r_[mix(own.view(np.uint64)).view(np.int64), rest],
                    "n": np.r_[np.bincount(text, minlength=n), np.zeros(len(rest), np.int64)],
                    "bytes": np.r_[np.diff(texts.offsets), np.zeros(len(rest), np.int64)],
                    "seen": np.r_[np.bincount(of, minlength=n), np.zeros(len(rest), np.int64)],
                    "base": np.r_[np.bincount(of, base, n), np.zeros(len(rest))],
                    "log": np.r_[np.bincount(of, logs[place], n), np.zeros(len(rest))],
                    "joins": np.r_[np.zeros(n, bool), np.ones(len(rest), bool)]})

    parts = texts.select("row", "id", "text").mapInArrow(
        add, "row long, id long, token long, n long, bytes long, seen long, base double, log double, joins boolean")
    rare = priced.where(~common).select("token", F.col("count").alias("c"), F.col("log").alias("l"))
    joined = parts.join(rare, "token", "left")
    real = F.col("joins") & F.col("c").isNotNull()
    sums = joined.groupBy("row").agg(
        F.max("id").alias("id"),
        F.sum("n").alias("n_tokens"), F.sum("bytes").alias("bytes"),
        F.sum(F.col("seen") + F.when(real & (F.col("c") > 0), 1).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.when(real, F.log10(F.col("c") + 1.0)).otherwise(0.0)).alias("base"),
        F.sum(F.col("log") + F.when(real, F.col("l")).otherwise(0.0)).alias("score"))
    return sums.select("id", "n_tokens", "n_known", F.lit(total.n).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total.n + total.v + 1)))).alias("base_score"),
                       "score", (F.col("score") / -F.log10(F.lit(2.0)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))


def _trained(words: DataFrame, model: ContextMixer, tables: Broadcast) -> ContextMixer:
    """Each task learns online from its words; weights are averaged by the tokens behind them."""
    shared = words.sparkSession.sparkContext.broadcast(model)
    size = model.weights.size

    def collect(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        own, held = shared.value.on(tables.value).fresh(), 0.0
        for batch in batches:
            own.learn(batch)
            held += batch["count"].to_numpy().sum()
        return np.r_[held, own.weights.ravel() * held, own.refined.ravel() if held else np.zeros(own.refined.size)]

    sums = sum_arrays(words, collect, 1 + size + model.refined.size)
    if sums[0] > 0:
        model.weights = (sums[1: 1 + size] / sums[0]).reshape(model.weights.shape).astype(float)
        model.refined = sums[1 + size:].reshape(model.refined.shape).astype(float)
    return model
