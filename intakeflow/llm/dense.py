"""Sums of fixed-size arrays over all rows of a frame, and small models trained on their results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_arrays(rows: DataFrame, collect: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int,
               parts: int = 256) -> np.ndarray:
    """Sum over all tasks of the array of `size` floats that `collect` makes of a task's rows.

    Arrays travel in `parts` pieces, each summed by one task as it streams in, so
    neither a task nor the driver holds more than one array whatever the input.
    """
    cuts = np.linspace(0, size, parts + 1).astype(int)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.asarray(collect(batches), np.float32).ravel()
        pieces = [(i, whole[lo:hi].tobytes()) for i, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])) if whole[lo:hi].any()]
        for i, piece in pieces:
            yield pa.record_batch({"part": pa.array([i], pa.int32()), "piece": pa.array([piece], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, piece in zip(batch["part"].to_pylist(), batch["piece"]):
                values = np.frombuffer(piece.as_buffer(), np.float32)
                sums[i] = sums[i] + values if i in sums else values.astype(np.float64)
        if sums:
            yield pa.record_batch({"part": pa.array(list(sums), pa.int32()),
                                   "piece": pa.array([x.astype(np.float32).tobytes() for x in sums.values()], pa.binary())})

    kind = "part int, piece binary"
    out = np.zeros(size, np.float32)
    for i, piece in rows.mapInArrow(split, kind).repartition("part").mapInArrow(add, kind).collect():
        out[cuts[i]: cuts[i + 1]] = np.frombuffer(piece, np.float32)
    return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes held-back labels likeliest."""
    tried = np.geomspace(0.05, 20, 120)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))]) if len(labels) else 1.0
