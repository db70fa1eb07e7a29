"""Curated layer: cohort totals of the enriched results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.money import mean_half_up
from lakeledger.schemas import MONEY, SUMMARY_KEY, SUMMARY_MEASURES


def summary_measures() -> list:
    """The eight aggregate columns of a cohort summary, over enriched rows."""
    return [
        F.count(F.lit(1)).alias("model_point_count"),
        F.sum("best_estimate_liability").cast(MONEY).alias("total_bel"),
        F.sum("risk_adjustment").cast(MONEY).alias("total_ra"),
        F.sum("contractual_service_margin").cast(MONEY).alias("total_csm"),
        F.sum("net_liability").cast(MONEY).alias("total_net_liability"),
        mean_half_up(F.sum("csm_ratio"), F.count("csm_ratio")).alias("avg_csm_ratio"),
        F.sum("insurance_revenue").cast(MONEY).alias("total_revenue"),
        F.sum("insurance_service_expense").cast(MONEY).alias("total_expense"),
    ]


def cohort_summary(enriched: DataFrame, keys: Sequence[str] = SUMMARY_KEY) -> DataFrame:
    """Totals by ``keys`` (default cohort, valuation date and standard).

    Runs and scenarios are added together unless callers add them to ``keys``.
    ``model_point_count`` counts rows. Sums skip NULLs (NULL when all are NULL) and the mean
    CSM ratio is the exact sum over the count, rounded half up to 4 places. Spark aggregates
    partially before the shuffle, so a hot cohort costs one partial row per task.
    """
    return enriched.groupBy(*keys).agg(*summary_measures()).select(*keys, *SUMMARY_MEASURES)


# Sums kept by the partials, by summary column.
PARTIAL_SUMS = {
    "total_bel": "best_estimate_liability",
    "total_ra": "risk_adjustment",
    "total_csm": "contractual_service_margin",
    "total_net_liability": "net_liability",
    "total_revenue": "insurance_revenue",
    "total_expense": "insurance_service_expense",
}


def cohort_partials(enriched: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per ``extra_keys`` (a run, a load) and cohort group: row count, exact sums, ratio sum and count.

    Counts and decimal sums add up exactly, so the summary of any set of rows equals the
    summary computed from the partials of its parts (``summary_from_partials``); the mean
    ratio is rebuilt as total sum over total count, never as a mean of means.
    """
    return enriched.groupBy(*extra_keys, *SUMMARY_KEY).agg(
        F.count(F.lit(1)).alias("model_point_count"),
        *[F.sum(src).alias(dst) for dst, src in PARTIAL_SUMS.items()],
        F.sum("csm_ratio").alias("ratio_sum"),
        F.count("csm_ratio").alias("ratio_count"),
    )


def merged_partials(partials: DataFrame) -> DataFrame:
    """One row of sums per cohort group from several partials of it, in the same layout."""
    sums = [c for c in partials.columns if c not in SUMMARY_KEY]
    types = dict(partials.dtypes)
    return partials.groupBy(*SUMMARY_KEY).agg(*[F.sum(c).cast(types[c]).alias(c) for c in sums]).select(partials.columns)


def summary_from_partials(partials: DataFrame) -> DataFrame:
    """Cohort summary rows from partials; equal to summarizing the rows they were built from."""
    return partials.groupBy(*SUMMARY_KEY).agg(
        F.sum("model_point_count").cast("bigint").alias("model_point_count"),
        *[F.sum(c).cast(MONEY).alias(c) for c in PARTIAL_SUMS],
        mean_half_up(F.sum("ratio_sum"), F.sum("ratio_count")).alias("avg_csm_ratio"),
    ).select(*SUMMARY_KEY, *SUMMARY_MEASURES)
