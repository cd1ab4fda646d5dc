"""Readers for the service's Parquet tables.

Every job reads its inputs through `read_table(spark, folder, name)`, which
reads `<folder>/<name>.parquet` with column pruning and filter pushdown left to
Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import use_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the service from `folder`."""
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream (new Parquet files become new micro-batches).

    The table may be a single file (`<name>.parquet`) or a folder of parts.
    """
    from ..session import is_dir

    use_utc(spark)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
