"""Intake files as delivered: CSV text whose cells are read by the names in each file's header.

Deliveries are rows with the file's bytes, from a table or from `stored_files`.
Every file has a header of its own (other orders, absent and additional columns),
quoted cells may hold line breaks, and a damaged file is rejected whole; so each
file is parsed where its bytes are, in one pass to check it and one to hand out its
records in small batches. Additional columns, identifiers among them, go no further.

Files in storage are read line by line (`stored_records`), so that many tasks share a
large one. Only a file in which a quoted cell reaches over a line's end is parsed whole.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import store

END = "end of file"
BATCH = 4096
# A cell of a record: quoted with doubled quotes inside, or free of quotes and commas.
CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def stored_files(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every matching file under `root` as a delivery: source_file, received_at, length, content.

    A file comes as one value, which Spark limits to 2 GB.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root))
    return files.select(F.col("path").alias("source_file"), F.col("modificationTime").alias("received_at"),
                        "length", "content")


def _records(text: str) -> Iterator[list[str]]:
    """Records without empty lines, then the record [END], unless an open quote swallows it."""
    return (r for r in csv.reader(io.StringIO(f"{text}\n{END}", newline="")) if r)


def file_reason(text: str) -> str | None:
    """Why a file is rejected whole: no header, a record longer than it, or a quote left open."""
    records = _records(text)
    header = last = next(records)
    if header == [END]:
        return "read_error"
    for last in records:
        if len(last) > len(header):
            return "parser"
    return None if last == [END] else "parser"


def _cells(text: str, columns: Sequence[str]) -> Iterator[list[str | None]]:
    records = _records(text)
    header = next(records)
    places = [header.index(c) if c in header else len(header) for c in columns]
    held = next(records)
    for following in records:
        yield [held[p] if p < len(held) else None for p in places]
        held = following


def delivered_records(deliveries: DataFrame, columns: Sequence[str], key: str = "delivery_id") -> DataFrame:
    """The records of every delivered file as (key, file_reason, row_index, *columns), all cells text.

    `file_reason` is 'encoding' (not UTF-8), 'read_error' (no header) or 'parser' (a
    record longer than the header, or an open quote). A file with a reason, and one
    without records, gives a single row whose row_index is null. A byte-order mark is
    dropped, short records lack their last cells, null content counts as empty.
    """
    kind = deliveries.schema[key].dataType.simpleString()
    schema = ", ".join([f"`{key}` {kind}", "file_reason string", "row_index long", *[f"`{c}` string" for c in columns]])

    def rows(name: pa.Scalar, reason: str | None, start: int | None, cells: list[list[str | None]]) -> pa.RecordBatch:
        n = len(cells)
        index = pa.nulls(n, pa.int64()) if start is None else pa.array(range(start, start + n), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array([name.as_py()] * n, name.type), pa.array([reason] * n, pa.string()), index,
             *[pa.array(c, pa.string()) for c in zip(*cells)]], [key, "file_reason", "row_index", *columns])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2 ** 31 - 1)
        for batch in batches:
            for name, content in zip(batch[key], batch["content"]):
                text = ""
                try:
                    text = str(content.as_buffer() or b"", "utf-8-sig") if content.is_valid else ""
                    reason = file_reason(text)
                except UnicodeDecodeError:
                    reason = "encoding"
                start, records = 0, iter(()) if reason else _cells(text, columns)
                while cells := list(islice(records, BATCH)):
                    yield rows(name, None, start, cells)
                    start += len(cells)
                if not start:
                    yield rows(name, reason, None, [[None] * len(columns)])

    return deliveries.select(key, "content").mapInArrow(parse, schema)


def _line_cells(line: Column) -> Column:
    """The cells of a record that ends with its line, without their quotes."""
    def bare(c: Column) -> Column:
        return F.when(c.startswith('"'), F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({CELL})"), F.lit(1)), bare)


def stored_records(spark: SparkSession, root: str, columns: Sequence[str], glob: str = "*.csv") -> DataFrame:
    """The records of every CSV file under `root`: source_file, received_at, file_reason, row_index, *columns.

    Equals `delivered_records` on the same files, but large files are split over tasks.
    One scan finds each file's header and faults, a second takes the wanted cells, which
    are stored and then numbered by the counts of the parts before theirs. `source_file`
    is the file's URI. Spark lists no empty files, so those give no row.
    """
    place = ["source_file", "received_at"]
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root).select(
        "value", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("part"))
    filled, line = F.col("value") != "", F.monotonically_increasing_id()
    width = F.regexp_count(F.concat(F.lit(","), "value"), F.lit(f",{CELL}"))
    files = store(text.withColumn("line", line).groupBy(*place).agg(
        F.min_by("value", F.when(filled, F.struct("part", "line"))).alias("header"), F.max(width).alias("width"),
        F.bool_and(F.is_valid_utf8("value")).alias("readable"),
        F.bool_and(F.col("value").rlike(f"^{CELL}(?:,{CELL})*+$")).alias("single")), "csv-files")

    header = _line_cells(F.col("header"))
    reason = F.when(~F.col("readable"), "encoding").when(F.col("header").isNull(), "read_error").when(F.col("width") > F.size(header), "parser")
    lined = files.where("single or not readable").select(*place, header.alias("header"), reason.alias("file_reason"))
    cells = [F.get("cells", F.array_position("header", c).cast("int") - 1).alias(c) for c in columns]
    taken = store(text.where(filled).withColumn("line", line).join(lined.where("file_reason is null").drop("file_reason"), place)
                  .withColumn("cells", _line_cells(F.col("value"))).select(*place, "part", "line", *cells), "csv-cells")
    before = Window.partitionBy(*place).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = taken.groupBy(*place, "part").agg(F.min("line").alias("first"), F.count("*").alias("lines")).withColumn(
        "before", F.coalesce(F.sum("lines").over(before), F.lit(0)))
    index = F.col("line") - F.col("first") + F.col("before") - 1
    none = [F.lit(None).cast("string").alias(c) for c in columns]
    records = taken.join(parts, [*place, "part"]).select(
        *place, F.lit(None).cast("string").alias("file_reason"), index.alias("row_index"), *columns).where("row_index >= 0")
    alone = parts.groupBy(*place).agg(F.sum("lines").alias("lines")).where("lines = 1").select(
        *place, F.lit(None).cast("string").alias("file_reason"))
    bare = lined.where("file_reason is not null").select(*place, "file_reason").unionByName(alone).select(
        *place, "file_reason", F.lit(None).cast("long").alias("row_index"), *none)
    found = records.unionByName(bare)

    whole = [r["source_file"] for r in files.where("readable and not single").select("source_file").collect()]
    if whole:  # names only, which the driver lists anyway
        content = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(root)
        content = content.where(F.col("_metadata.file_path").isin(whole)).select(
            F.struct(F.col("_metadata.file_path").alias("source_file"), F.col("modificationTime").alias("received_at")).alias("file"), "content")
        found = found.unionByName(delivered_records(content, columns, "file").select("file.*", "file_reason", "row_index", *columns))
    return found
