"""The landing area: listing files, routing them to raw tables and choosing what to load next.

A listing has one row per file: ``path``, ``length`` (bytes) and ``modification_time``. It comes
from ``list_directory`` on a real folder, or from any table with those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.running import running_total
from lakeledger.schemas import RAW_TABLES, ROUTES

LOADED_STATES = ("LOADED", "PARTIALLY_LOADED")
LISTING_COLUMNS = ("path", "length", "modification_time")


def list_directory(spark: SparkSession, path: str) -> DataFrame:
    """One row per file below ``path``; file contents are never read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(
            "path",
            F.col("length").cast("bigint").alias("length"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        )
    )


def route(listing: DataFrame, routes: dict[str, str] = ROUTES) -> DataFrame:
    """One row per (file, raw table) whose pattern matches the whole path, case-sensitively.

    Only paths are tested, so files are routed before any of them is opened.
    """
    matches = F.array_compact(
        F.array(*[F.when(F.col("path").rlike(f"^(?:{pattern})\\z"), F.lit(name)) for name, pattern in routes.items()])
    )
    return listing.select(
        "path", F.explode(matches).alias("table_name"), "length", F.col("modification_time").cast("timestamp_ntz")
    )


def loaded_files(history: DataFrame, table: str) -> DataFrame:
    """Distinct files the load history shows as loaded (fully or partly) into ``table``."""
    return (
        history.filter((F.col("table_name") == table) & F.col("status").isin(list(LOADED_STATES)))
        .select(F.col("file").alias("path"))
        .distinct()
    )


def pending_files(routed: DataFrame, history: DataFrame, table: str, force: bool = False) -> DataFrame:
    """Files routed to ``table`` that were never loaded; with ``force``, every routed file.

    Files whose earlier loads all failed are pending again.
    """
    mine = routed.filter(F.col("table_name") == table).select(*LISTING_COLUMNS)
    if force:
        return mine
    return mine.join(loaded_files(history, table), "path", "left_anti")


def files_to_load(
    routed: DataFrame, history: DataFrame, table: str, force: bool = False, size_limit: int = 0
) -> DataFrame:
    """The next files to load, oldest first, under a byte cap.

    Candidates are ordered by modification time, then path. The longest leading run whose
    cumulative length is at most ``size_limit`` is kept, and always at least the first
    candidate; ``size_limit`` 0 means no cap. ``cumulative_bytes`` includes the file itself.
    """
    cands = pending_files(routed, history, table, force)
    with_total = running_total(cands, ["modification_time", "path"], "length", "cumulative_bytes")
    if size_limit and size_limit > 0:
        first = cands.agg(F.min(F.struct("modification_time", "path")).alias("f")).select(
            F.col("f.path").alias("_first")
        )
        with_total = with_total.join(F.broadcast(first), F.col("path") == F.col("_first"), "left")
        with_total = with_total.filter((F.col("cumulative_bytes") <= size_limit) | F.col("_first").isNotNull()).drop(
            "_first"
        )
    return with_total.select(*LISTING_COLUMNS, F.col("cumulative_bytes").cast("bigint"))


def backlog(routed: DataFrame, history: DataFrame, tables=RAW_TABLES) -> DataFrame:
    """Per raw table: files and bytes waiting to load and the time of its last load attempt."""
    spark = routed.sparkSession
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    loaded = history.filter(F.col("status").isin(list(LOADED_STATES))).select(
        "table_name", F.col("file").alias("path")
    ).distinct()
    waiting = routed.join(loaded, ["table_name", "path"], "left_anti").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("pending_files"), F.sum("length").alias("pending_bytes")
    )
    last = history.groupBy("table_name").agg(F.max("last_load_time").cast("timestamp_ntz").alias("last_load_time"))
    return names.join(waiting, "table_name", "left").join(last, "table_name", "left").select(
        "table_name",
        F.coalesce("pending_files", F.lit(0)).cast("bigint").alias("pending_files"),
        F.coalesce("pending_bytes", F.lit(0)).cast("bigint").alias("pending_bytes"),
        "last_load_time",
    )
