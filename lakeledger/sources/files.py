"""Readers of delivered files into the raw-row layout the validators take.

* ``read_text_lines``: text or gzip CSV files as one row per physical line, numbered from 1.
* ``read_json_arrays``: JSON documents whose top-level array holds one object per row.
* ``read_parquet_by_name``: Parquet files whose column names, order and types differ; columns
  bind by name regardless of case, each file is read in its own types and then converted.

Every reader adds ``source_file`` and ``file_modified_at`` from the file itself, plus the
row's position in its file.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeledger.functions.stores import SCHEMES, store_of
from lakeledger.schemas import RESULT_AMOUNTS, RESULT_IDS
from lakeledger.sources.records import in_batches, split_records
from lakeledger.storage import written_once


def _file_columns() -> list[Column]:
    # The reader encodes special characters of a path; a listing does not.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return [
        path.alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified_at"),
    ]


def read_text_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per line of each file: (source_file, file_modified_at, line_number, line).

    ``paths`` are files or folders. Lines end at a line feed; a CR before it stays in the line. Compressed files are
    decompressed by extension. Each file is read by one task, as a compressed file must be, and as a stream, so its
    size does not matter to the task's memory.
    """
    layout = pa.schema([
        ("source_file", pa.string()), ("file_modified_at", pa.timestamp("us", "UTC")), ("line_number", pa.int64()), ("line", pa.string()),
    ])

    def lines_of(path: str, modified: dt.datetime) -> Iterator[dict]:
        store, inner = store_of(path)
        with store.open_input_stream(inner) as stream:
            for number, line in enumerate(split_records(stream, quote=None), 1):
                yield {"source_file": path, "file_modified_at": modified, "line_number": number, "line": line.decode("utf-8", "replace")}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, modified in zip(*(column.to_pylist() for column in batch.columns)):
                yield from in_batches(lines_of(path, modified), "line", layout)

    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths)).select("path", "modificationTime")
    found = listed.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        read, "source_file string, file_modified_at timestamp, line_number long, line string"
    )
    return found.withColumn("file_modified_at", F.col("file_modified_at").cast("timestamp_ntz"))


def _result_file_schema(upper: bool = True) -> StructType:
    def name(c: str) -> str:
        return c.upper() if upper else c

    ddl = ", ".join([f"`{name(c)}` string" for c in RESULT_IDS] + [f"`{name(c)}` double" for c in RESULT_AMOUNTS])
    return StructType.fromDDL(ddl)


def read_json_arrays(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Result rows from JSON files holding a top-level array of objects with upper-case keys.

    Each element becomes a row; ``file_row_index`` is its 0-based position in the array. A
    JSON document cannot be split, so each file is parsed by one task.
    """
    raw = spark.read.option("multiLine", "true").schema(_result_file_schema()).json(list(paths))
    rows = raw.select(*[F.col(c.upper()).alias(c) for c in RESULT_IDS + RESULT_AMOUNTS], *_file_columns())

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with their position in their file; a task reads whole files, one after another."""
        file, seen = None, 0
        for batch in batches:
            runs = pc.run_end_encode(batch.column("source_file"))
            positions, start = [], 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                seen = seen if name == file else 0
                positions.append(np.arange(seen, seen + end - start))
                file, seen, start = name, seen + end - start, end
            if positions:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(positions), pa.int64())], [*batch.schema.names, "file_row_index"])

    return rows.mapInArrow(numbered, StructType([*rows.schema.fields, StructField("file_row_index", LongType())]))


def parquet_footers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Per file: its footer schema as a JSON list of [name, type], or the error reading it.

    Footers are read by the executors with pyarrow, one task per slice of the path list. A path
    whose scheme pyarrow does not know stops the job, since it says nothing about the file.
    """
    unknown = {urlsplit(p).scheme for p in paths} - SCHEMES
    if unknown:
        raise ValueError(f"cannot read Parquet footers from {sorted(unknown)} paths")

    def footer(path: str) -> str:
        """Column names and types of a Parquet file as JSON, through the filesystem that the path's scheme names."""
        import pyarrow.parquet as pq

        store, inner = store_of(path)
        with store.open_input_file(inner) as file:
            found = pq.read_schema(file)
        return json.dumps([[f.name, str(f.type)] for f in found])

    def read(batches):
        for pdf in batches:
            schemas, errors = [], []
            for p in pdf["path"]:
                try:
                    schemas.append(footer(p))
                    errors.append(None)
                except Exception as exc:  # an unreadable file is reported, not skipped
                    schemas.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"path": pdf["path"], "footer": schemas, "error": errors})

    listed = spark.createDataFrame([(p,) for p in paths], "path string")
    n = max(1, min(len(paths), spark.sparkContext.defaultParallelism))
    return listed.repartition(n).mapInPandas(read, "path string, footer string, error string")


def read_parquet_by_name(spark: SparkSession, paths: Sequence[str], target: StructType) -> tuple[DataFrame, DataFrame]:
    """Parquet files bound to ``target`` by column name, case-insensitively.

    Files are grouped by footer schema and each group is read in its own types, then each
    ``target`` column is taken from the file column of the same name (any case) and cast to
    the target type; extra columns are dropped and missing ones are NULL. Returns the rows
    (with ``source_file``, ``file_modified_at`` and ``file_row_index``) and the files that could
    not be read, with their errors.
    """
    footers = written_once(parquet_footers(spark, paths), "footers")
    # The driver holds the file list of any file scan; each distinct footer reaches it once.
    by_footer = footers.filter(F.col("error").isNull()).groupBy("footer").agg(F.collect_list("path").alias("paths"))
    groups = {row["footer"]: row["paths"] for row in by_footer.collect()}
    failed = footers.filter(F.col("error").isNotNull()).select("path", "error")
    parts = []
    for footer, group_paths in groups.items():
        names = {name.lower(): name for name, _ in json.loads(footer)}
        frame = spark.read.parquet(*group_paths)
        cols = [
            (F.col(f"`{names[f.name.lower()]}`").cast(f.dataType) if f.name.lower() in names else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
        parts.append(frame.select(*cols, *_file_columns(), F.col("_metadata.row_index").cast("bigint").alias("file_row_index")))
    if not parts:
        empty = spark.createDataFrame([], target).select(
            "*", F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("timestamp_ntz").alias("file_modified_at"),
            F.lit(None).cast("bigint").alias("file_row_index"),
        )
        return empty, failed
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, failed


def result_file_schema() -> StructType:
    """The results files' own column types (text and double), with the table's lower-case names."""
    return _result_file_schema(upper=False)


def _cashflow_file_schema() -> StructType:
    ddl = "run_id string, model_point_id string, projection_month bigint, " + ", ".join(
        f"{c} double" for c in ("premium_inflow", "claim_outflow", "expense_outflow", "investment_income", "net_cashflow",
                                "discount_factor")
    )
    return StructType.fromDDL(ddl)


def result_files_reader(spark: SparkSession):
    """A loader content reader for result Parquet files: (rows, unreadable files) of given paths."""
    return lambda paths: read_parquet_by_name(spark, paths, result_file_schema()) if paths else _nothing(spark, result_file_schema())


def cashflow_files_reader(spark: SparkSession):
    """A loader content reader for cashflow Parquet files."""
    return lambda paths: read_parquet_by_name(spark, paths, _cashflow_file_schema()) if paths else _nothing(spark, _cashflow_file_schema())


def metadata_files_reader(spark: SparkSession):
    """A loader content reader for run metadata CSV files (plain or compressed), as numbered lines."""

    def read(paths):
        failed = spark.createDataFrame([], "path string, error string")
        if not paths:
            return spark.createDataFrame([], "source_file string, file_modified_at timestamp_ntz, line_number bigint, line string"), failed
        return read_text_lines(spark, paths), failed

    return read


def _nothing(spark: SparkSession, target: StructType):
    rows = spark.createDataFrame([], target).select(
        "*", F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("timestamp_ntz").alias("file_modified_at"),
        F.lit(None).cast("bigint").alias("file_row_index"),
    )
    return rows, spark.createDataFrame([], "path string, error string")
