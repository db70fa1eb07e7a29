"""Data-quality reports: run completeness, orphans, late or repeated metadata, duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.joins import broadcast_if_small
from lakeledger.schemas import RESULT_AMOUNTS, RESULT_NATURAL_KEY


def run_completeness(results: DataFrame, latest_metadata: DataFrame) -> DataFrame:
    """Each run's delivered results against the row and scenario counts its metadata declares.

    ``complete`` is true when distinct (scenario, model point, standard) keys equal the declared
    rows and distinct scenarios equal the declared scenarios, false when either differs, and NULL
    when a declared count is NULL and the other one matches (three-valued AND).
    """
    actual = results.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("actual_rows"),
        F.count_distinct("scenario_id", "model_point_id", "reporting_standard").alias("actual_keys"),
        F.count_distinct("scenario_id").alias("actual_scenarios"),
    )
    runs = latest_metadata.select(
        "run_id",
        "status",
        F.col("model_point_count").cast("bigint").alias("declared_rows"),
        F.col("scenario_count").cast("int").alias("declared_scenarios"),
    )
    joined = runs.join(actual, "run_id", "left")
    rows = F.coalesce("actual_rows", F.lit(0)).cast("bigint")
    keys = F.coalesce("actual_keys", F.lit(0)).cast("bigint")
    scen = F.coalesce("actual_scenarios", F.lit(0)).cast("bigint")
    complete = (keys == F.col("declared_rows")) & (scen == F.col("declared_scenarios"))
    return joined.select(
        "run_id", "status", "declared_rows", rows.alias("actual_rows"), keys.alias("actual_keys"),
        "declared_scenarios", scen.alias("actual_scenarios"), complete.alias("complete"),
    )


def orphan_runs(results: DataFrame, metadata: DataFrame, metadata_bound: int | None = None) -> DataFrame:
    """Runs with results but no metadata line at all: rows, files and first and last arrival."""
    known = broadcast_if_small(metadata.select("run_id").distinct(), metadata_bound)
    return (
        results.join(known, "run_id", "left_anti")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("result_rows"),
            F.count_distinct("source_file").alias("files"),
            F.min("file_modified_at").alias("first_arrival"),
            F.max("file_modified_at").alias("last_arrival"),
        )
    )


def late_metadata_runs(results: DataFrame, metadata: DataFrame, metadata_bound: int | None = None) -> DataFrame:
    """Runs whose first metadata landed after their first results, and the rows landed before it."""
    first_meta = metadata.groupBy("run_id").agg(F.min("file_modified_at").alias("first_metadata_at"))
    joined = results.join(broadcast_if_small(first_meta, metadata_bound), "run_id", "inner")
    per_run = joined.groupBy("run_id", "first_metadata_at").agg(
        F.min("file_modified_at").alias("first_results_at"),
        F.count(F.when(F.col("file_modified_at") < F.col("first_metadata_at"), 1)).alias("rows_before_metadata"),
    )
    return per_run.filter(F.col("first_metadata_at") > F.col("first_results_at")).select(
        "run_id", "first_results_at", "first_metadata_at", "rows_before_metadata"
    )


def repeated_metadata(metadata: DataFrame, latest_metadata: DataFrame) -> DataFrame:
    """Runs on more than one metadata line: lines, files, distinct statuses and latest status."""
    per_run = metadata.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("metadata_rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("status").alias("distinct_statuses"),
    ).filter(F.col("metadata_rows") > 1)
    latest = latest_metadata.select("run_id", F.col("status").alias("latest_status"))
    return per_run.join(latest, "run_id", "left").select(
        "run_id", "metadata_rows", "files", "distinct_statuses", "latest_status"
    )


def duplicate_keys(results: DataFrame) -> DataFrame:
    """Natural keys delivered more than once, with copies, files and whether the copies differ.

    Copies agree when the least and greatest (cohort, date, amounts) value are equal, NULL
    equal to NULL; both are partial aggregates, so a key with many copies stays cheap.
    """
    payload = F.struct("cohort_id", "valuation_date", *RESULT_AMOUNTS)
    per_key = results.groupBy(*RESULT_NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.min(payload).alias("_lo"),
        F.max(payload).alias("_hi"),
    )
    return per_key.filter(F.col("copies") > 1).select(
        *RESULT_NATURAL_KEY, "copies", "files", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting")
    )


def compute_by_model_version(latest_metadata: DataFrame) -> DataFrame:
    """Per model version (NULL is its own group): runs, outcomes, compute seconds and nodes."""
    return latest_metadata.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "COMPLETED", 1)).alias("completed_runs"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("failed_runs"),
        F.sum("total_compute_seconds").cast("bigint").alias("total_compute_seconds"),
        F.sum("node_count").cast("bigint").alias("total_nodes"),
    )


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """Quarantined checks per column and error code: failed checks, distinct rows and files."""
    return rejects.groupBy("column_name", "error").agg(
        F.count(F.lit(1)).alias("failed_checks"),
        F.count_distinct("source_file", "file_row_index").alias("rows"),
        F.count_distinct("source_file").alias("files"),
    )


def unfinished_run_results(results: DataFrame, latest_metadata: DataFrame) -> DataFrame:
    """Runs with loaded results whose current status is not exactly COMPLETED.

    Failed, running or oddly spelled statuses all count, so partial results are caught before
    they are summarized and published. One row per such run with its rows, files and arrivals.
    """
    status = latest_metadata.filter(~F.col("status").eqNullSafe(F.lit("COMPLETED"))).select("run_id", "status")
    per_run = results.join(broadcast_if_small(status), "run_id", "inner").groupBy("run_id", "status").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.count_distinct("source_file").alias("files"),
        F.min("file_modified_at").alias("first_arrival"),
        F.max("file_modified_at").alias("last_arrival"),
    )
    return per_run.select("run_id", "status", "result_rows", "files", "first_arrival", "last_arrival")


RESEND_SUFFIX = "_resend"


def resent_files(rows: DataFrame, columns, suffix: str = RESEND_SUFFIX) -> DataFrame:
    """Files delivered again under ``<name><suffix>.<ext>``, compared exactly with the original.

    Rows of each resent file and of its original are counted per distinct content, side by
    side; the two copies are identical when every content occurs equally often on both sides.
    The comparison is a grouped count, so large files never meet in one task.
    """
    original_of = F.regexp_replace("source_file", f"{suffix}(\\.[^./]+)$", "$1")
    is_resend = F.col("source_file").rlike(f"{suffix}\\.[^./]+$")
    tagged = rows.select(
        F.when(is_resend, original_of).otherwise(F.col("source_file")).alias("original_file"),
        F.when(is_resend, F.col("source_file")).alias("resend_file"),
        is_resend.alias("is_resend"),
        *columns,
    )
    pairs = tagged.filter("is_resend").select("original_file", "resend_file").distinct()
    both = tagged.join(pairs.select("original_file"), "original_file", "left_semi")
    counts = both.groupBy("original_file", *columns).agg(
        F.count(F.when(~F.col("is_resend"), 1)).alias("n_original"), F.count(F.when(F.col("is_resend"), 1)).alias("n_resend")
    )
    per_pair = counts.groupBy("original_file").agg(
        F.sum("n_original").cast("bigint").alias("original_rows"),
        F.sum("n_resend").cast("bigint").alias("resend_rows"),
        F.count(F.when(F.col("n_original") != F.col("n_resend"), 1)).alias("_diffs"),
    )
    return pairs.join(per_pair, "original_file", "left").select(
        "original_file", "resend_file", "original_rows", "resend_rows", (F.col("_diffs") == 0).alias("identical")
    )
