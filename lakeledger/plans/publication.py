"""Jobs of the analytics layer: published views, row restrictions and consumer shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators.publish import detail_view, entitled_rows, restrict_rows, share_by_consumer, write_shares
from lakeledger.operators.summary import cohort_summary
from lakeledger.plans.inputs import Inputs
from lakeledger.plans.raw import CONFORMED_RESULTS_SQL
from lakeledger.layers import append_enriched, merge_summary, publish_detail, publish_summary
from lakeledger.schemas import FILE_COLUMNS, RESULT_COLUMNS, SUMMARY_COLUMNS
from lakeledger.session import new_run_dir
from lakeledger.storage import Lakehouse

SHARE_FOLDER = "shares"


def published_summary_view(spark: SparkSession, root: str) -> DataFrame:
    """The curated summary published as a named view; reading the view reads the live table."""
    inputs = Inputs(spark, root)
    lake = Lakehouse(spark, new_run_dir(spark, "cohort_summary_view"))
    merge_summary(lake, cohort_summary(inputs.enriched))
    return spark.table(publish_summary(lake))


def published_detail_view(spark: SparkSession, root: str) -> DataFrame:
    """The silver table's 13 result columns and 2 metrics published as a named view."""
    inputs = Inputs(spark, root)
    lake = Lakehouse(spark, new_run_dir(spark, "results_detail_view"))
    append_enriched(lake, inputs.enriched, load_id=1)
    return spark.table(publish_detail(lake))


def detail_for_standards(spark: SparkSession, root: str, allowed: tuple[str, ...] = ("IFRS17",)) -> DataFrame:
    """The detail view limited to the reporting standards a client may see."""
    return restrict_rows(detail_view(Inputs(spark, root).enriched), "reporting_standard", allowed)


def detail_for_consumer(spark: SparkSession, root: str, consumer: str = "REINSURER_NORTH") -> DataFrame:
    """Detail rows one consumer may see through the entitlements table."""
    inputs = Inputs(spark, root)
    return entitled_rows(detail_view(inputs.enriched), inputs.table("entitlements"), consumer)


def consumer_share(spark: SparkSession, root: str) -> DataFrame:
    """The cohort summary rows every consumer is entitled to, one folder per consumer.

    Access control stays with the storage: each consumer's section is its own folder
    ``share=<name>`` that can be granted separately.
    """
    inputs = Inputs(spark, root)
    lake = Lakehouse(spark, new_run_dir(spark, "publish_consumer_share"))
    rows = share_by_consumer(cohort_summary(inputs.enriched), inputs.table("entitlements"))
    return write_shares(rows.select("consumer", *SUMMARY_COLUMNS), lake.path("analytics", SHARE_FOLDER))


def latest_results_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n most recently arrived loaded result rows (file time, then file, then position)."""
    order = [F.col("file_modified_at").desc(), F.col("source_file").desc(), F.col("file_row_index").desc()]
    return Inputs(spark, root).results.orderBy(*order).limit(n).select(*RESULT_COLUMNS, *FILE_COLUMNS)


# DuckDB statement stating what the preview returns.
LATEST_RESULTS_PREVIEW_SQL = f"""
SELECT * FROM ({CONFORMED_RESULTS_SQL}) r
ORDER BY file_modified_at DESC, source_file DESC, file_row_index DESC
LIMIT 10
"""
