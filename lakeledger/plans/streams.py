"""Streaming jobs run to completion: standing loads, change feed, enrichment and refreshes.

Each job streams the input tables as file streams and runs with an available-now trigger, so
it processes everything present and stops; a second start on the same checkpoint finds no new
files and writes nothing. In production the same writers run with a processing-time trigger
over ``watch_landing`` on the landing folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.layers import CURATED_SUMMARY, read_enriched
from lakeledger.plans.inputs import Inputs
from lakeledger.plans.raw import CONFORMED_RESULTS_SQL
from lakeledger.schemas import ENRICHED_COLUMNS, RAW_TABLES, SUMMARY_COLUMNS, SUMMARY_DDL
from lakeledger.session import new_run_dir
from lakeledger.sources import conform, metadata
from lakeledger.sources.loader import CASHFLOWS, METADATA_BY_HEADER, RESULTS, committed_rows
from lakeledger.storage import Lakehouse
from lakeledger.streaming.enrich import enrichment_writer
from lakeledger.streaming.feed import ChangeFeed
from lakeledger.streaming.ingest import ingest_writer, stream_loads
from lakeledger.streaming.refresh import DerivedTables, refresh_writer
from lakeledger.streaming.sources import run_available, stream_table

FEED_OFFSET = dt.datetime(2026, 1, 1)
SPECS = {RESULTS.name: (RESULTS, "valuation_results"), CASHFLOWS.name: (CASHFLOWS, "cashflow_projections"),
         METADATA_BY_HEADER.name: (METADATA_BY_HEADER, "run_metadata_lines")}


def _ingest(spark: SparkSession, root: str, table: str, job: str) -> DataFrame:
    inputs = Inputs(spark, root)
    lake = Lakehouse(spark, new_run_dir(spark, job))
    spec, content_table = SPECS[table]
    content = inputs.file_rows(content_table)
    for _ in range(2):  # the second start resumes from the checkpoint and finds nothing new
        run_available(ingest_writer(stream_table(spark, root, "landing_files"), lake, spec, content, inputs.table("load_history")))
    return committed_rows(lake, spec, content).select(*spec.columns)


def ingest_results_stream(spark: SparkSession, root: str) -> DataFrame:
    """Standing load of result files into the raw results table, restart-safe."""
    return _ingest(spark, root, RESULTS.name, "ingest_results_stream")


def ingest_cashflows_stream(spark: SparkSession, root: str) -> DataFrame:
    """Standing load of cashflow files into the raw cashflow table, restart-safe."""
    return _ingest(spark, root, CASHFLOWS.name, "ingest_cashflows_stream")


def ingest_run_metadata_stream(spark: SparkSession, root: str) -> DataFrame:
    """Standing load of run metadata CSV files bound by header names, restart-safe."""
    return _ingest(spark, root, METADATA_BY_HEADER.name, "ingest_run_metadata_stream")


def backfill_landing_once(spark: SparkSession, root: str) -> DataFrame:
    """One-off backfill of the three standing loads over the files already landed, then stop.

    Uses each standing load's own checkpoint, so the standing loads later resume after it.
    Returns per table the files loaded and their accepted and rejected rows.
    """
    inputs = Inputs(spark, root)
    lake = Lakehouse(spark, new_run_dir(spark, "backfill_landing_once"))
    for table in RAW_TABLES:
        spec, content_table = SPECS[table]
        run_available(
            ingest_writer(stream_table(spark, root, "landing_files"), lake, spec, inputs.file_rows(content_table), inputs.table("load_history"))
        )
    parts = [
        stream_loads(lake, table).agg(
            F.count(F.lit(1)).alias("files_loaded"),
            F.coalesce(F.sum("rows_loaded"), F.lit(0)).alias("rows_loaded"),
            F.coalesce(F.sum("rows_rejected"), F.lit(0)).alias("rows_rejected"),
        ).select(F.lit(table).alias("table_name"), "*")
        for table in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", *[F.col(c).cast("bigint").alias(c) for c in ("files_loaded", "rows_loaded", "rows_rejected")]
    )


def new_results_feed(spark: SparkSession, root: str, offset: dt.datetime = FEED_OFFSET) -> DataFrame:
    """Raw results that arrived after a consumer's offset, consumed into a table of their own.

    The offset is stored after the consuming write commits; reading the feed again at once
    returns nothing.
    """
    inputs = Inputs(spark, root)
    lake = Lakehouse(spark, new_run_dir(spark, "new_results_feed"))
    feed = ChangeFeed(lake, inputs.results, consumer="results_feed")

    def write(rows: DataFrame) -> DataFrame:
        lake.append("silver", "results_feed_consumed", rows, load_id=1)
        return lake.read_load("silver", "results_feed_consumed", 1, rows.schema).drop("load_id")

    return feed.consume(write, default=offset)


def _enrich_stream(spark: SparkSession, root: str, job: str) -> Lakehouse:
    inputs = Inputs(spark, root)
    lake = Lakehouse(spark, new_run_dir(spark, job))
    lines = inputs.metadata_lines
    bound = inputs.metadata_line_count

    def metadata_now() -> DataFrame:
        return metadata.accepted(metadata.check_by_header(lines, bound))

    checkpoint = f"{lake.root}/_checkpoints/enrich_results"
    for _ in range(2):
        run_available(enrichment_writer(stream_table(spark, root, "valuation_results"), lake, metadata_now, checkpoint,
                                        conform=conform.conform_results))
    return lake


def enrich_results_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute enrichment of new results against the metadata present when they arrived."""
    lake = _enrich_stream(spark, root, "enrich_results_stream")
    return read_enriched(lake).select(*ENRICHED_COLUMNS)


def maintain_summary_stream(spark: SparkSession, root: str) -> DataFrame:
    """The cohort summary maintained after each enrichment batch from all enriched rows."""
    lake = _enrich_stream(spark, root, "maintain_summary_stream")
    return lake.current("curated", CURATED_SUMMARY, spark.createDataFrame([], SUMMARY_DDL).schema).select(*SUMMARY_COLUMNS)


def _refresh(spark: SparkSession, root: str, job: str) -> DerivedTables:
    inputs = Inputs(spark, root)
    lake = Lakehouse(spark, new_run_dir(spark, job))
    checkpoint = f"{lake.root}/_checkpoints/refresh_derived"
    for _ in range(2):
        run_available(refresh_writer(stream_table(spark, root, "landing_files"), lake, inputs.result_rows, inputs.metadata_lines, checkpoint))
    return DerivedTables(lake)


def refresh_enriched_results(spark: SparkSession, root: str) -> DataFrame:
    """The enriched table kept equal to the enrichment of current results and metadata."""
    return _refresh(spark, root, "refresh_enriched_results").enriched()


def refresh_cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    """The cohort summary kept equal to the aggregation of the refreshed enriched table."""
    return _refresh(spark, root, "refresh_cohort_summary").summary()



# DuckDB statement stating what the change feed returns for its default offset.
NEW_RESULTS_FEED_SQL = f"""
SELECT * FROM ({CONFORMED_RESULTS_SQL}) r WHERE file_modified_at > TIMESTAMP '2026-01-01 00:00:00'
"""
