"""Seeded, portable key hashes.

`seeded_hash(salt, key)` is the integer value of the first 8 hex digits of
MD5(salt + ':' + key). It depends only on the key, never on partitioning or row
order, so samples and splits built on it are reproducible on any cluster and in
any SQL engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(salt: str, key: Column) -> Column:
    """32-bit non-negative hash of `key` (written as text) under `salt`, as bigint."""
    digest = F.md5(F.concat(F.lit(salt + ":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def row_fingerprint(*cols: Column) -> Column:
    """A 64-bit hash of a row's values that tells a null from an empty or moved value."""
    return F.xxhash64(F.to_json(F.struct(*cols)))


def set_fingerprint(row_hash: Column, salted_hash: Column) -> Column:
    """Aggregate: an order-independent fingerprint of a set of rows.

    Two independent 64-bit row hashes are summed exactly (as decimals, so no
    overflow) together with the row count; the text form is the fingerprint.
    Use inside `agg`.
    """
    return F.concat_ws(
        "-",
        F.count(F.lit(1)).cast("string"),
        F.sum(row_hash.cast("decimal(38,0)")).cast("string"),
        F.sum(salted_hash.cast("decimal(38,0)")).cast("string"),
    )
