"""Result-level transforms: first-copy de-duplication, loss components, approximations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.schemas import FILE_COLUMNS, MONEY, RATIO, RESULT_COLUMNS, RESULT_NATURAL_KEY, SUMMARY_KEY


def first_copies(results: DataFrame, key: Sequence[str] = RESULT_NATURAL_KEY) -> DataFrame:
    """One row per natural key: the first delivered copy (file time, then file, then position).

    A min over a struct whose leading fields are the delivery order; it is aggregated partially
    on every task, so a key repeated many times never gathers its copies in one place.
    """
    key = list(key)
    rest = [c for c in RESULT_COLUMNS + FILE_COLUMNS if c not in key]
    order = F.struct(
        F.col("file_modified_at").alias("_t"), F.col("source_file").alias("_f"), F.col("file_row_index").alias("_i"),
        *[F.col(c) for c in rest],
    )
    return (
        results.groupBy(*key)
        .agg(F.min(order).alias("_first"))
        .select(*key, *[F.col(f"_first.{c}").alias(c) for c in rest])
        .select(*RESULT_COLUMNS, *FILE_COLUMNS)
    )


def onerous_by_cohort(results: DataFrame, keys: Sequence[str] = SUMMARY_KEY) -> DataFrame:
    """Per cohort, date and standard: rows, onerous rows (loss above 0) and their total loss."""
    onerous = F.col("loss_component") > 0
    return results.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.count(F.when(onerous, 1)).alias("onerous_rows"),
        F.coalesce(F.sum(F.when(onerous, F.col("loss_component"))), F.lit(0)).cast(MONEY).alias("total_loss_component"),
    )


def approx_distinct_points(results: DataFrame, keys: Sequence[str] = SUMMARY_KEY, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct model points per group (HyperLogLog++), with exact row counts.

    ``rsd`` is the relative standard deviation of the estimate; the sketch has a fixed size per
    group, so the cost does not grow with the number of distinct points.
    """
    return results.groupBy(*keys).agg(
        F.approx_count_distinct("model_point_id", rsd).alias("approx_model_points"),
        F.count(F.lit(1)).alias("result_rows"),
    )


def ratio_quantiles(enriched: DataFrame, keys: Sequence[str] = ("cohort_id", "reporting_standard"), accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the CSM ratio per group.

    ``percentile_approx`` keeps a bounded summary per group; with ``accuracy`` 10,000 the rank
    error is at most 1/10,000 of the group's size, and every returned value occurs in the group.
    """
    with_ratio = enriched.filter(F.col("csm_ratio").isNotNull())
    q = F.percentile_approx("csm_ratio", [0.5, 0.9, 0.99], accuracy)
    return with_ratio.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_ratios"), q.alias("_q")).select(
        *keys,
        "n_ratios",
        F.col("_q")[0].cast(RATIO).alias("p50"),
        F.col("_q")[1].cast(RATIO).alias("p90"),
        F.col("_q")[2].cast(RATIO).alias("p99"),
    )


def preview(df: DataFrame, n: int = 10, latest_by: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows, or with ``latest_by`` the ``n`` rows greatest in those columns (in order).

    A top-``n`` is planned as a per-task top-n followed by one merge, never a full sort.
    """
    if not latest_by:
        return df.limit(n)
    return df.orderBy(*[F.col(c).desc() for c in latest_by]).limit(n)
