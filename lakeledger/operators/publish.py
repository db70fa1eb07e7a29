"""Analytics layer: published views and per-consumer row restrictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.joins import broadcast_if_small
from lakeledger.schemas import DETAIL_VIEW_COLUMNS, SUMMARY_COLUMNS


def summary_view(summary: DataFrame) -> DataFrame:
    """The cohort summary's three keys and eight aggregates, without its update time."""
    return summary.select(*SUMMARY_COLUMNS)


def detail_view(enriched: DataFrame) -> DataFrame:
    """The 13 result columns and 2 metrics; hides model version, status, duration and lineage."""
    return enriched.select(*DETAIL_VIEW_COLUMNS)


def restrict_rows(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` equals one of ``allowed`` exactly (NULL never matches)."""
    return df.filter(F.col(column).isin(list(allowed)))


def consumer_grants(entitlements: DataFrame, consumer: str | None = None) -> DataFrame:
    """Distinct (consumer, standard, cohort) grants; a NULL cohort grants every cohort."""
    grants = entitlements.select("consumer", "reporting_standard", "cohort_id")
    if consumer is not None:
        grants = grants.filter(F.col("consumer") == consumer)
    return grants.distinct()


def entitled_rows(df: DataFrame, entitlements: DataFrame, consumer: str) -> DataFrame:
    """Rows of ``df`` one consumer may see: a grant of the same standard and a NULL or equal cohort.

    Grants are reduced to two distinct sets, whole standards and (standard, cohort) pairs, and
    attached with two equi left joins on unique keys, so repeated grants never repeat rows and
    no nested-loop join is planned. A consumer without grants sees nothing.
    """
    grants = consumer_grants(entitlements, consumer)
    whole = (
        grants.filter(F.col("cohort_id").isNull()).select("reporting_standard").distinct()
        .withColumn("_whole_standard", F.lit(True))
    )
    single = (
        grants.filter(F.col("cohort_id").isNotNull()).select("reporting_standard", "cohort_id").distinct()
        .withColumn("_single_cohort", F.lit(True))
    )
    out = df.join(broadcast_if_small(whole), "reporting_standard", "left").join(
        broadcast_if_small(single), ["reporting_standard", "cohort_id"], "left"
    )
    visible = F.coalesce(F.col("_whole_standard"), F.col("_single_cohort"), F.lit(False))
    return out.filter(visible).select(*df.columns)


def share_by_consumer(summary: DataFrame, entitlements: DataFrame) -> DataFrame:
    """For every consumer, the summary rows it is entitled to, with a ``consumer`` column.

    Each grant is either for one cohort (an equi-join on standard and cohort) or for a whole
    standard (an equi-join on standard only); the two are joined separately and the union is
    made distinct per consumer and summary key, so no row repeats for repeated or overlapping
    grants and no non-equi join is needed.
    """
    grants = consumer_grants(entitlements)
    view = summary_view(summary)
    by_cohort = view.join(
        broadcast_if_small(grants.filter(F.col("cohort_id").isNotNull())),
        ["reporting_standard", "cohort_id"],
        "inner",
    )
    by_standard = view.join(
        broadcast_if_small(grants.filter(F.col("cohort_id").isNull()).drop("cohort_id")),
        ["reporting_standard"],
        "inner",
    )
    both = by_cohort.select("consumer", *SUMMARY_COLUMNS).unionByName(by_standard.select("consumer", *SUMMARY_COLUMNS))
    return both.dropDuplicates(["consumer", "cohort_id", "valuation_date", "reporting_standard"])


def write_shares(shares: DataFrame, path: str) -> DataFrame:
    """Write one folder ``share=<consumer>`` per consumer and return the rows read back.

    The files keep the ``consumer`` column, so names like 007 stay text.
    """
    shares.withColumn("share", F.col("consumer")).write.partitionBy("share").parquet(path)
    return shares.sparkSession.read.schema(shares.schema).parquet(path).select(*shares.columns)


def _create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace the lasting view ``database.view``, which other sessions can read too."""
    database, view = name.split(".")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{view}` AS {query}")


def publish_view(spark: SparkSession, name: str, table_path: str, columns: Sequence[str], where: str | None = None) -> None:
    """Register ``name`` (``database.view``) as a view over the Parquet table at ``table_path``.

    The view is stored as SQL text over the path, so every query re-lists the table and sees
    its current files; nothing is copied.
    """
    cols = ", ".join(f"`{c}`" for c in columns)
    query = f"SELECT {cols} FROM parquet.`{table_path}`"
    _create_view(spark, name, f"{query} WHERE {where}" if where else query)


def publish_current_view(spark: SparkSession, name: str, table_root: str, columns: Sequence[str], version_column: str = "version") -> None:
    """Register ``name`` (``database.view``) as a view of the newest version of a versioned table under ``table_root``.

    Versions are folders ``version=N``; a version's files become visible only when its write
    commits, so the greatest visible version is the newest finished one. The view is SQL text
    and picks that version again on every read, so it never goes stale after a merge.
    """
    cols = ", ".join(f"`{c}`" for c in columns)
    newest = f"SELECT max(`{version_column}`) FROM parquet.`{table_root}`"
    _create_view(spark, name, f"SELECT {cols} FROM parquet.`{table_root}` WHERE `{version_column}` = ({newest})")
