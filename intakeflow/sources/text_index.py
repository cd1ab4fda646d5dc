"""An index that lets a substring search skip files.

For each file of a table, the index holds the distinct three-letter pieces of a text
column. A file can hold a substring only if it has all of its pieces; the others are
not opened. Files that were added after the index was built are always read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 3
FILE = "_metadata.file_path"


def piece_index(table: DataFrame, text: str) -> DataFrame:
    """Distinct (file, piece) of a table as read from its files. A file without pieces has one row, with a null."""
    starts = F.sequence(F.lit(1), F.length(text) - SIZE + 1)
    pieces = F.when(F.length(text) >= SIZE, F.transform(starts, lambda i: F.substr(F.col(text), i, F.lit(SIZE))))
    return table.select(F.col(FILE).alias("file"), F.explode_outer(F.array_distinct(pieces)).alias("piece")).distinct()


def files_without(index: DataFrame, substring: str) -> list[str]:
    """Indexed files that lack a piece of `substring`; none if it is shorter than a piece.

    One path per file comes to the driver, as it does when Spark lists the table.
    """
    wanted = sorted({substring[i: i + SIZE] for i in range(len(substring) - SIZE + 1)})
    if not wanted:
        return []
    held = index.groupBy("file").agg(F.count_if(F.col("piece").isin(wanted)).alias("held"))
    return [r["file"] for r in held.where(F.col("held") < len(wanted)).select("file").collect()]


def that_may_hold(table: DataFrame, index: DataFrame, substring: str) -> DataFrame:
    """`table` without the files that cannot hold `substring`; Spark drops them before it plans the scan."""
    skipped = files_without(index, substring)
    return table.where(~F.col(FILE).isin(skipped)) if skipped else table
