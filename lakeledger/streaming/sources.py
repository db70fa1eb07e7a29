"""Streaming inputs: the landing folder's file listing, or any Parquet table as a file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.storage import is_directory


def watch_landing(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of newly arrived files below ``path`` as (path, length, modification_time).

    File contents are not read here; the batch loader reads only the files it routes.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(
        "path",
        F.col("length").cast("bigint").alias("length"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
    )


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet`` as a file stream (a folder or a single file)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    fs_path = path
    if not is_directory(spark, path):
        # A file stream watches a folder or a glob; a glob matching exactly this file streams it.
        head, tail = os.path.split(path)
        fs_path = f"{head}/{tail[:-1]}[{tail[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(fs_path)


def run_available(writer) -> None:
    """Start ``writer`` with an available-now trigger and wait until it has caught up."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
