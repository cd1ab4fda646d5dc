"""Tables with one row per key that streams keep current, a part at a time.

Rows lie in hash partitions of their key. A micro-batch rewrites only the partitions that
hold its keys, under a folder of its own, and then publishes which folder is current for
each partition. A batch that is repeated after a stop starts from what was current before it
and writes the same again, so merges count once.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import list_subdirs
from ..sources.claims import claim, names, read_claim, remove_made


class KeyedTable:
    """One keyed table under `root`. Choose `parts` so that one part is a file of ordinary size."""

    def __init__(self, spark: SparkSession, root: str, key: str, parts: int = 16):
        self.spark, self.root, self.key, self.parts = spark, root, key, parts
        self.made: set[str] = set()

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def batches(self) -> list[int]:
        """Numbers of the micro-batches that are complete."""
        return [int(n) for n in names(self.spark, f"{self.root}/current")]

    def _current(self, before: int | None) -> dict[str, str]:
        done = [b for b in self.batches() if before is None or b < before]
        return json.loads(read_claim(self.spark, f"{self.root}/current/{done[-1]:012d}")) if done else {}

    def touched(self, rows: DataFrame) -> list[int]:
        """Parts that hold the keys of `rows`."""
        return [r[0] for r in rows.select(self.part()).distinct().collect()]

    def read(self, before: int | None = None, parts: Sequence[int] | None = None) -> DataFrame | None:
        """Rows as they are now, or were before a micro-batch; only of some parts if named. None without any."""
        current = self._current(before)
        folders = [f for p, f in current.items() if parts is None or int(p) in parts]
        return self.spark.read.parquet(*folders) if folders else None

    def replace(self, batch_id: int, parts: Sequence[int], rows: DataFrame) -> None:
        """Make `rows` the whole content of these parts. Folders of this run that nobody needs any more go."""
        folder, before = f"{self.root}/batch-{batch_id}", self._current(batch_id)
        rows.withColumn("part", self.part()).repartition("part").write.mode("overwrite").partitionBy("part").parquet(folder)
        written = {n.removeprefix("part="): f"{folder}/{n}" for n in list_subdirs(self.spark, folder) if n.startswith("part=")}
        current = {p: f for p, f in before.items() if int(p) not in parts} | written
        claim(self.spark, f"{self.root}/current/{batch_id:012d}", json.dumps(current))
        self.made |= set(written.values())
        unused = self.made - set(current.values()) - set(before.values())
        remove_made(self.spark, unused)
        self.made -= unused
