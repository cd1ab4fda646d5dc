"""Byte-level BPE as a streaming transducer, and the decoder that turns ids back into text.

A merge list decides how far ahead an encoder must look. Two texts that share their
first n bytes are split into the same tokens there, except near the end of the shared
part: a merge across that end takes away a symbol that a later merge would have used,
which frees the one before it, and so on. Each step of such a chain needs a merge of
lower priority, so the longest chain is bounded, and `lookahead` adds up its symbols.
A token that ends that many bytes before the end of what was read is final.

The encoder therefore holds one window of a long word, emits what is final and goes
on from there. The decoder holds the bytes of at most one unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from operator import itemgetter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space as the split pattern of byte-level tokenizers understands it.
SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
# A chunk is a run of other characters with the space before it, or white space. No token crosses chunks.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder of one tokenizer file (JSON text of a byte-level BPE without dropout)."""

    def __init__(self, spec: str, remembered: int = 600_000):
        told = json.loads(spec)
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        vocabulary = told["model"]["vocab"]
        self.bytes_of = {i: spell(t) for t, i in vocabulary.items() if all(c in letters for c in t)}
        self.id_of = {b: i for i, b in self.bytes_of.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"]]
        self.merges = [(spell(a), spell(b)) for a, b in pairs]
        self.ranks = {(self.id_of[a], self.id_of[b]): rank for rank, (a, b) in enumerate(self.merges)}
        self.made = [self.id_of[a + b] for a, b in self.merges]
        self.special = {t["content"]: t["id"] for t in told.get("added_tokens", ())}
        self.bytes_of.update({i: t.encode() for t, i in self.special.items()})
        self.names = {i: str(i) for i in self.bytes_of}
        self.cut = re.compile("|".join(f"({re.escape(t)})" for t in sorted(self.special, key=len, reverse=True)) or "(?!)")
        self.single = [self.id_of[bytes([b])] for b in range(256)]
        self.lookahead = self._lookahead()
        self.window = 4 * self.lookahead
        self.known: dict[str, tuple[int, ...]] = {}
        self.remembered = remembered

    def _lookahead(self) -> int:
        """Bytes after which a token is final: the longest chain of merges that can undo each other."""
        left_of = {a + b: a for a, b in self.merges}
        reach: dict[bytes, int] = {}
        for left, right in self.merges:
            far, start = 0, right
            while start:
                far = max(far, reach.get(start, 0))
                start = left_of.get(start, b"")
            reach[left] = max(reach.get(left, 0), len(left) + far)
        return max(reach.values(), default=1)

    def merge(self, data: bytes) -> list[int]:
        """Tokens of one piece: merge the pair of best rank, leftmost first, until none is left."""
        ids = [self.single[b] for b in data]
        rank_of, none = self.ranks.get, len(self.made)
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i: i + 2] = [self.made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), none)
        return ids

    def long_piece(self, blocks: Iterable[bytes]) -> Iterator[int]:
        """Tokens of a piece that arrives in blocks, each given out once it is final."""
        held = b""
        for block in blocks:
            held += block
            if len(held) >= self.window:
                used = 0
                for token in self.merge(held):
                    end = used + len(self.bytes_of[token])
                    if end > len(held) - self.lookahead:
                        break
                    yield token
                    used = end
                held = held[used:]
        yield from self.merge(held)

    def chunk(self, text: str) -> tuple[int, ...]:
        """Tokens of a chunk; short ones are remembered, the oldest half forgotten when there are too many."""
        out: list[int] = []
        for piece in PIECE.finditer(text):
            data = piece[0].encode()
            if len(data) < self.window:
                out += self.merge(data)
            else:
                step = self.window - self.lookahead
                out += self.long_piece(data[i: i + step] for i in range(0, len(data), step))
        found = tuple(out)
        if len(text) <= 64:
            if len(self.known) >= self.remembered:
                for old in list(self.known)[: self.remembered // 2]:
                    del self.known[old]
            self.known[text] = found
        return found

    def encode(self, text: str, size: int = 4096) -> Iterator[list[int]]:
        """Tokens of a text, in groups of `size` chunks; the strings of special tokens are those tokens."""
        at = 0
        for special in [*self.cut.finditer(text), None]:
            part = text[at: special.start()] if special else text[at:] if at else text
            words = map(itemgetter(0), CHUNK.finditer(part))
            while some := list(islice(words, size)):
                found = list(map(self.known.get, some))
                if None in found:
                    found = [ids or self.known.get(word) or self.chunk(word) for ids, word in zip(found, some)]
                yield list(chain.from_iterable(found))
            if special:
                yield [self.special[special[0]]]
                at = special.end()

    def decode(self, ids: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of a stream of token groups; bytes that are no character become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        spelled = self.bytes_of
        for group in ids:
            if text := state.decode(b"".join(map(spelled.__getitem__, group))):
                yield text
        yield state.decode(b"", final=True)


def digests(bpe: ByteBpe, text: str) -> tuple[int, str, str]:
    """Number of tokens, SHA-256 of the ids joined by commas, and SHA-256 of the decoded text."""
    count, ids, decoded = 0, hashlib.sha256(), hashlib.sha256()

    def watched() -> Iterator[list[int]]:
        nonlocal count
        for group in bpe.encode(text):
            ids.update(("," * (count > 0) + ",".join(map(bpe.names.__getitem__, group))).encode())
            count += len(group)
            yield group

    for part in bpe.decode(watched()):
        decoded.update(part.encode())
    return count, ids.hexdigest(), decoded.hexdigest()


def read_vocabulary(path: str) -> str:
    """The tokenizer file as text; read once where the job is started, then sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


_made: dict[int, ByteBpe] = {}


def _encoder(spec: str) -> ByteBpe:
    """One encoder per worker process and file, so that what it remembers serves all its tasks."""
    if hash(spec) not in _made:
        _made.clear()
        _made[hash(spec)] = ByteBpe(spec)
    return _made[hash(spec)]


def encoded(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and `ids` (token ids as int array) of every row; a null text is empty and has none."""
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(spec.value)
        for batch in batches:
            ids = [[i for group in bpe.encode(t.as_py() or "") for i in group] for t in batch["text"]]
            yield pa.record_batch({"id": batch["id"], "ids": pa.array(ids, pa.list_(pa.int32()))})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, ids array<int>").withColumnRenamed("id", key)


def decoded(tokens: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """`key` and `text` of every row of token ids; null ids give an empty text."""
    spec = tokens.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(spec.value)
        for batch in batches:
            texts = ["".join(bpe.decode([x.as_py() or ()])) for x in batch["ids"]]
            yield pa.record_batch({"id": batch["id"], "text": pa.array(texts, pa.string())})

    kind = tokens.schema[key].dataType.simpleString()
    return tokens.select(F.col(key).alias("id"), F.col(ids).alias("ids")).mapInArrow(
        run, f"id {kind}, text string").withColumnRenamed("id", key)


def round_trips(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: `n_tokens`, `ids_sha256` and `decoded_sha256`, made while the tokens stream past.

    A null text is empty: no tokens, and digests of nothing. Repeated rows are encoded
    alike. Other columns are not read.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(spec.value)
        for batch in batches:
            found = [digests(bpe, t.as_py() or "") for t in batch["text"]]
            yield pa.record_batch({
                "id": batch["id"], "n_tokens": pa.array([x[0] for x in found], pa.int64()),
                "ids_sha256": pa.array([x[1] for x in found], pa.string()),
                "decoded_sha256": pa.array([x[2] for x in found], pa.string())})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", key)
