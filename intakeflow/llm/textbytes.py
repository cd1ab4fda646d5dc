"""Words, lines and their hashes of many texts at once, as NumPy arrays over UTF-8 bytes.

Texts arrive as Arrow string columns; their bytes are read in place. Words are
maximal runs of anything but space and the controls 0x09 to 0x0D, so every cut
falls on an ASCII byte and never inside a character. Hashes are 64-bit
polynomials over a random byte table; equal words have equal hashes on every
machine and in every run. All work arrays cover one block of bytes, so their
size does not depend on the length of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.Generator(np.random.PCG64(20260101)).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Kinds of byte: 0 space, 1 letter (all beyond ASCII count as such), 2 digit, 3 other mark.
KINDS = np.full(256, 3, np.uint8)
KINDS[_SPACE] = 0
KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KINDS[48:58] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse for positions 0 to n."""
    if not _powers or len(_powers["up"]) <= n:
        size = max(n, BLOCK) + 1
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end), which must be sorted and not overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, first + BLOCK, "right")))
        last = int(ends[to - 1])
        up, down = _power_table(last - first)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_BYTES[data[first:last]] * up[: last - first], out=sums[1:])
        s, e = starts[at:to] - first, ends[at:to] - first
        out[at:to] = mix((sums[e] - sums[s]) * down[s])
        at = to
    return out


def values_of(batch: pa.RecordBatch, path: str) -> pa.Array:
    """A column of a batch, or a field of a struct column (`row.text`)."""
    name, *fields = path.split(".")
    return pc.struct_field(batch[name], fields) if fields else batch[name]


@dataclass
class Texts:
    """The bytes of a column's texts, one after another; nulls are empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, lower: bool = False) -> "Texts":
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null("")
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] \
            if len(column) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data else np.zeros(0, np.uint8)
        return cls(_LOWER[raw] if lower else raw, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def blocks(self, most: int = 2 * BLOCK):
        """Runs of whole texts of about `most` bytes, as (first row, Texts)."""
        at = 0
        while at < len(self):
            to = max(at + 1, int(np.searchsorted(self.offsets, self.offsets[at] + most, "right")) - 1)
            lo, hi = self.offsets[at], self.offsets[to]
            yield at, Texts(self.data[lo:hi], self.offsets[at: to + 1] - lo)
            at = to

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are marked."""
        sums = np.zeros(len(marked) + 1, np.int64)
        np.cumsum(marked, out=sums[1:])
        return np.diff(sums[self.offsets])

    def words(self) -> "Words":
        """Runs of anything but white space."""
        return self.runs((~_SPACE).astype(np.uint8))

    def runs(self, kinds: np.ndarray = KINDS) -> "Words":
        """Maximal runs of bytes of one kind, without those of kind 0; no run crosses texts."""
        kind = np.zeros(len(self.data) + 2, np.uint8)
        kind[1:-1] = kinds[self.data]
        change = kind[1:] != kind[:-1]
        change[self.offsets] = True
        edges = np.flatnonzero(change)
        full = kind[edges[:-1] + 1] > 0
        starts, ends = edges[:-1][full], edges[1:][full]
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Byte spans of all words; `bounds[i]:bounds[i + 1]` are those of text i."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.texts.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        """Row number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts)), self.counts())


def windows(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-word windows inside a text, and the first word of each."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = len(hashes) - n + 1
    out = np.zeros(total, np.uint64)
    for k in range(n):
        out = out * _BASE + hashes[k: k + total]
    last = np.repeat(bounds[1:], np.diff(bounds))[:total]
    first = np.flatnonzero(np.arange(total) + n <= last)
    return mix(out[first]), first
