"""Silver layer: results joined to their run's metadata, with net liability and CSM ratio."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.joins import broadcast_if_small
from lakeledger.functions.money import csm_ratio, net_liability
from lakeledger.schemas import ENRICHED_COLUMNS, RESULT_COLUMNS


def metadata_side(metadata: DataFrame) -> DataFrame:
    """The metadata columns the enrichment attaches, keyed by ``run_id``."""
    return metadata.select(
        "run_id",
        "model_version",
        F.col("status").alias("run_status"),
        F.col("total_compute_seconds").cast("bigint").alias("run_duration_sec"),
        F.col("source_file").alias("meta_source_file"),
        F.col("line_number").alias("meta_line_number"),
    )


def enrich(results: DataFrame, metadata: DataFrame, metadata_bound: int | None = None) -> DataFrame:
    """Left join results to metadata on exact ``run_id`` and add the two derived metrics.

    No status filter and no de-duplication: a run listed on k metadata lines gives k copies of
    each of its rows. Metadata is one row per run and file, so it is broadcast (after a size
    check) and the results, whose largest run may hold a large share of all rows, never shuffle.
    ``run_duration_sec`` is the run's node-seconds, as the metadata reports it.
    """
    meta = broadcast_if_small(metadata_side(metadata), metadata_bound)
    joined = results.join(meta, "run_id", "left")
    return joined.select(
        *RESULT_COLUMNS,
        "model_version",
        "run_status",
        "run_duration_sec",
        net_liability(
            F.col("best_estimate_liability"), F.col("risk_adjustment"), F.col("contractual_service_margin")
        ).alias("net_liability"),
        csm_ratio(F.col("contractual_service_margin"), F.col("present_value_future_cashflows")).alias("csm_ratio"),
        "source_file",
        "file_row_index",
        "meta_source_file",
        "meta_line_number",
    ).select(*ENRICHED_COLUMNS)


def enrich_as_arrived(
    results: DataFrame, metadata: DataFrame, metadata_bound: int | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Like ``enrich``, but each result joins only metadata that had landed when it arrived.

    A metadata line counts for a result row when its file time is at or before the result's
    file time. This is what per-minute enrichment of new rows produces: a row whose run had
    no metadata yet keeps NULL metadata for good. The join is an equi-join on ``run_id`` with
    the time condition evaluated inside the (broadcast) hash join. ``carry`` names further columns
    of ``results`` to keep.
    """
    meta = metadata.select(
        "run_id",
        "model_version",
        F.col("status").alias("run_status"),
        F.col("total_compute_seconds").cast("bigint").alias("run_duration_sec"),
        F.col("source_file").alias("meta_source_file"),
        F.col("line_number").alias("meta_line_number"),
        F.col("file_modified_at").alias("_meta_time"),
        F.col("run_id").alias("_meta_run"),
    ).drop("run_id")
    meta = broadcast_if_small(meta, metadata_bound)
    cond = (results["run_id"] == meta["_meta_run"]) & (meta["_meta_time"] <= results["file_modified_at"])
    joined = results.join(meta, cond, "left")
    return joined.select(
        *RESULT_COLUMNS,
        "model_version",
        "run_status",
        "run_duration_sec",
        net_liability(
            F.col("best_estimate_liability"), F.col("risk_adjustment"), F.col("contractual_service_margin")
        ).alias("net_liability"),
        csm_ratio(F.col("contractual_service_margin"), F.col("present_value_future_cashflows")).alias("csm_ratio"),
        "source_file",
        "file_row_index",
        "meta_source_file",
        "meta_line_number",
        *carry,
    )
