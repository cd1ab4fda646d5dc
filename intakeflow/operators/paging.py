"""Pages of a long listing without ordering what comes before them.

A listing is ordered by time, newest first, then by key. Counts of rows per hour tell in
which hour a page begins; only that hour is looked at more closely, down to a few thousand
rows. The page then follows its first row, as it does when the caller already knows where the
last page ended. Counts can be stored beside the table and given to every call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds
FEW = 10_000


def hourly_counts(rows: DataFrame, at: str) -> DataFrame:
    """Rows per hour of the time column `at`, as (part, count); the part null holds those without a time."""
    return rows.groupBy(F.floor(F.unix_micros(at) / HOUR).alias("part")).count()


def _holding(counts: list, offset: int) -> tuple:
    """The part, from the greatest down and null last, that holds position `offset`: part, its rows, and those to skip in it."""
    for part, n in sorted(counts, key=lambda c: (c[0] is not None, c[0]), reverse=True):
        if offset < n:
            return part, n, offset
        offset -= n
    raise IndexError("offset beyond the last row")


def _moment(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def key_at(rows: DataFrame, at: str, key: str, offset: int, counts: DataFrame | None = None) -> tuple[tuple | None, int]:
    """Time (in microseconds) and key of the row at position `offset` from 0, None past the end; and the number of rows."""
    hours = [tuple(r) for r in (hourly_counts(rows, at) if counts is None else counts).select("part", "count").collect()]
    total = sum(n for _, n in hours)
    if offset >= total:
        return None, total
    hour, n, skip = _holding(hours, offset)
    inside = F.col(at).isNull() if hour is None else (F.col(at) >= _moment(hour * HOUR)) & (F.col(at) < _moment((hour + 1) * HOUR))
    rows, level, length = rows.where(inside), F.unix_micros(at), 4
    while n > FEW and length < 64:  # many rows of one load share their time; then beginnings of the key tell them apart
        part, n, skip = _holding([tuple(r) for r in rows.groupBy(level).count().collect()], skip)
        rows, length = rows.where(level.eqNullSafe(F.lit(part))), length + 2
        level = F.substring(key, 1, length)
    first = rows.orderBy(F.desc_nulls_last(at), F.desc(key)).offset(skip).select(F.unix_micros(at), key).first()
    return tuple(first), total


def page_from(rows: DataFrame, at: str, key: str, first: tuple, limit: int, inclusive: bool = True) -> DataFrame:
    """The `limit` rows that begin with, or come after, the row with the time and key `first`."""
    micros, name = first
    same = F.col(key) <= F.lit(name) if inclusive else F.col(key) < F.lit(name)
    if micros is None:
        rest = F.col(at).isNull() & same
    else:
        rest = F.col(at).isNull() | (F.col(at) < _moment(micros)) | ((F.col(at) == _moment(micros)) & same)
    return rows.where(rest).orderBy(F.desc_nulls_last(at), F.desc(key)).limit(limit)
