"""Positions in a global or per-group order without a single-task window.

A plain `row_number()` over an unpartitioned window moves every row to one
task, and a per-class window puts a whole class (possibly a third of the data)
in one task. Instead rows are cut into buckets by a prefix of the order key;
only the small table of bucket counts is ordered as a whole, and rows are
numbered inside their bucket in parallel. The result depends only on the data,
never on partitioning or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _offsets(counts: DataFrame, group: list[str], buckets: list[str], size_col: str) -> DataFrame:
    """Rows that precede each bucket in its group, one bucket column at a time.

    A bucket comes after those before it under the same parent, plus all that
    precedes the parent. Only the buckets of the first column are ordered whole.
    """
    parents, last = buckets[:-1], buckets[-1]
    siblings = Window.partitionBy(*group, *parents)
    before = F.coalesce(F.sum("_n").over(siblings.orderBy(last).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if not parents:
        return counts.select(*group, last, before.alias("_offset"), F.sum("_n").over(siblings).alias(size_col))
    keys = group + parents
    above = _offsets(counts.groupBy(*keys).agg(F.sum("_n").alias("_n")), group, parents, size_col)
    above = above.select(*[F.col(k).alias(f"_t{k}") for k in keys], F.col("_offset").alias("_above"), size_col)
    here = counts.withColumn("_before", before)
    return here.join(above, [here[k].eqNullSafe(above[f"_t{k}"]) for k in keys]).select(
        *group, *buckets, (F.col("_above") + F.col("_before")).alias("_offset"), size_col)


def bucketed_rank(df: DataFrame, order: Sequence[Column], buckets: Sequence[Column],
                  group: Sequence[str] = (), rank_col: str = "_rank",
                  size_col: str = "_group_rows", partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row within its group, by `order`.

    `buckets` must be non-decreasing along `order` (for example a prefix of the
    order key, or the high bits of a hash that leads it). `order` must be a
    total order (end it with a unique key). `size_col` gets the group size.
    Rows are ordered in `partitions` partitions, or as many as Spark chooses by their packed size.
    """
    group = list(group)
    bucket_names = [f"_b{i}" for i in range(len(buckets))]
    join_keys = group + bucket_names
    # One struct holds the whole key: it is never null, so rows are dealt out once for the join and the window.
    keyed = df.select("*", F.struct(*group, *[b.alias(n) for b, n in zip(buckets, bucket_names)]).alias("_at"))
    counts = keyed.groupBy("_at").agg(F.count(F.lit(1)).alias("_n")).select("_at.*", "_n")
    staged = _offsets(counts, group, bucket_names, size_col)
    offsets = staged.select(F.struct(*join_keys).alias("_bucket"), "_offset", size_col)
    dealt = keyed.repartition(partitions, "_at") if partitions else keyed
    joined = dealt.join(offsets, dealt["_at"] == offsets["_bucket"]).drop("_bucket")
    w_bucket = Window.partitionBy("_at").orderBy(*order)
    return (joined.withColumn(rank_col, F.col("_offset") + F.row_number().over(w_bucket) - 1)
                  .drop("_offset", "_at"))


def hash_rank(df: DataFrame, hash_col: Column, tiebreak: Column, group: Sequence[str] = (),
              bits: int = 20, rank_col: str = "_rank", size_col: str = "_group_rows") -> DataFrame:
    """`bucketed_rank` ordered by a 32-bit hash then a unique tiebreak key.

    There are 2**(32 - bits) buckets in a group, however many rows it has: their
    counts stay small enough to be ordered whole and broadcast.
    """
    return bucketed_rank(df, [hash_col, tiebreak], [F.shiftright(hash_col, bits)], group,
                         rank_col, size_col)


def split_by_fraction(rank: Column, size: Column, percents=(70, 15),
                      names=("train", "val", "test")) -> Column:
    """train for the first floor(0.70 n) ranks, val for the next floor(0.15 n), test after.

    Fractions are whole percents so the cut points are exact integer arithmetic.
    """
    first = F.floor(size * F.lit(percents[0]) / F.lit(100))
    second = first + F.floor(size * F.lit(percents[1]) / F.lit(100))
    return F.when(rank < first, names[0]).when(rank < second, names[1]).otherwise(names[2])
