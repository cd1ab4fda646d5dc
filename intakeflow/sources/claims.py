"""Small files that only one of several jobs can create, and id ranges reserved through them.

A claim appears whole or not at all. It needs a file system whose rename fails when the
target exists, as HDFS and local disks have; a plain object store needs a layer that adds it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """Hadoop's file system and path object for `path`."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the claims in a folder, in order."""
    files, place = _at(spark, folder)
    found = [s.getPath().getName() for s in files.listStatus(place)] if files.exists(place) else []
    return sorted(n for n in found if not n.startswith("."))


def read_claim(spark: SparkSession, path: str) -> str | None:
    """Text of a claim, or None if nobody has made it."""
    files, place = _at(spark, path)
    if not files.exists(place):
        return None
    stream = files.open(place)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def claim(spark: SparkSession, path: str, text: str) -> bool:
    """Create `path` with `text`; False, and nothing changed, if it is there already."""
    files, place = _at(spark, path)
    draft = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    _, drafted = _at(spark, draft)
    stream = files.create(drafted)
    stream.write(bytearray(text.encode()))
    stream.close()
    try:
        if files.getScheme() == "file":  # a local rename would replace the target
            os.link(drafted.toUri().getPath(), place.toUri().getPath())
        else:
            context = spark.sparkContext._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
                files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
            options = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename, 0)
            context.rename(drafted, place, options)
        return True
    except Exception:
        if files.exists(place):
            return False
        raise
    finally:
        files.delete(drafted, False)


def reserve_ids(spark: SparkSession, folder: str, owner: str, count: int, after: int) -> int:
    """First of `count` consecutive ids above `after` that no other owner gets.

    `folder` holds the reservations of one series. Whoever asks for the next range first
    gets it, so jobs that overlap have ranges apart. An owner who asks again for as many ids,
    after a stop for example, gets the same range.
    """
    mine = f"{folder}/owners/{owner}-{count}"
    while (first := read_claim(spark, mine)) is None:
        taken = names(spark, f"{folder}/ranges")
        last = int(read_claim(spark, f"{folder}/ranges/{taken[-1]}")) if taken else 0
        start = max(last, after) + 1
        if claim(spark, f"{folder}/ranges/{len(taken):012d}", str(start + count - 1)):
            claim(spark, mine, str(start))
    return int(first)


def remove_made(spark: SparkSession, folders: set[str]) -> None:
    """Remove folders that the calling job wrote itself in this run."""
    for folder in folders:
        files, place = _at(spark, folder)
        files.delete(place, True)
