"""Table-writing steps shared by the jobs: silver append, curated merge, analytics views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.publish import publish_current_view, publish_view
from lakeledger.schemas import DETAIL_VIEW_COLUMNS, ENRICHED_COLUMNS, ENRICHED_DDL, SUMMARY_COLUMNS, SUMMARY_KEY
from lakeledger.storage import Lakehouse, merge_by_key, written_once

SILVER_ENRICHED = "results_enriched"
CURATED_SUMMARY = "cohort_summary"
CURATED_COMPARISON = "run_comparison"
SUMMARY_VIEW = "analytics.cohort_summary"
DETAIL_VIEW = "analytics.results_detail"


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def stamp(when: dt.datetime | None = None) -> F.Column:
    return F.lit(when or now_utc()).cast("timestamp_ntz")


SILVER_PARTITIONS = ("valuation_date",)


def append_enriched(lake: Lakehouse, enriched: DataFrame, load_id: int, processed_at: dt.datetime | None = None) -> None:
    """Append enriched rows to the silver table with a processed time.

    Silver is partitioned by load id, then by valuation date, so readers of one load or of some
    dates read only their folders.
    """
    rows = enriched.select(*ENRICHED_COLUMNS).withColumn("_processed_at", stamp(processed_at))
    lake.append("silver", SILVER_ENRICHED, rows, load_id, partition_by=SILVER_PARTITIONS)


def silver_schema(lake: Lakehouse):
    """Declared layout of the silver table, partition columns included."""
    return lake.spark.createDataFrame([], f"{ENRICHED_DDL}, _processed_at timestamp_ntz, load_id bigint").schema


def read_enriched(lake: Lakehouse) -> DataFrame:
    """All silver rows with their declared types (an empty frame before the first append)."""
    return lake.read("silver", SILVER_ENRICHED, silver_schema(lake))


def merge_summary(lake: Lakehouse, summary: DataFrame, updated_at: dt.datetime | None = None) -> str:
    """Merge summary rows into the curated cohort summary by key; returns the new version's folder.

    Matched keys take the new measures and update time, new keys are inserted and other rows
    are kept. The merged table is written as a new version, never over the one being read.
    """
    # The merge reads its source several times; groups are few, so they are written first.
    source = written_once(summary.select(*SUMMARY_COLUMNS).withColumn("_updated_at", stamp(updated_at)), "summary-source")
    target = lake.current("curated", CURATED_SUMMARY, source.schema)
    return lake.write_version("curated", CURATED_SUMMARY, merge_by_key(target, source, SUMMARY_KEY))


def publish_summary(lake: Lakehouse, name: str = SUMMARY_VIEW) -> str:
    """Publish the cohort summary as a view without its update time; it always reads the newest version."""
    publish_current_view(lake.spark, name, lake.path("curated", CURATED_SUMMARY), SUMMARY_COLUMNS)
    return name


def publish_detail(lake: Lakehouse, name: str = DETAIL_VIEW) -> str:
    """Publish the silver table's detail columns as a view."""
    publish_view(lake.spark, name, lake.path("silver", SILVER_ENRICHED), DETAIL_VIEW_COLUMNS)
    return name
