"""Jobs of the silver and curated layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.operators.compare import compare_runs
from lakeledger.operators.results import approx_distinct_points, first_copies, onerous_by_cohort, ratio_quantiles
from lakeledger.operators.summary import cohort_summary
from lakeledger.plans.inputs import Inputs
from lakeledger.plans.raw import CONFORMED_RESULTS_SQL
from lakeledger.layers import (
    CURATED_COMPARISON,
    CURATED_SUMMARY,
    append_enriched,
    read_enriched,
    merge_summary,
    stamp,
)
from lakeledger.schemas import ENRICHED_COLUMNS, SUMMARY_COLUMNS
from lakeledger.session import new_run_dir
from lakeledger.storage import Lakehouse


def enriched_results(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded result joined to its run's metadata, with net liability and CSM ratio.

    The rows are appended to the silver table with a processed time; the job returns them.
    """
    inputs = Inputs(spark, root)
    lake = Lakehouse(spark, new_run_dir(spark, "enrich_results"))
    append_enriched(lake, inputs.enriched, load_id=1)
    return read_enriched(lake).select(*ENRICHED_COLUMNS)


def summarized_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Cohort totals by cohort, valuation date and standard, merged into the curated summary."""
    inputs = Inputs(spark, root)
    lake = Lakehouse(spark, new_run_dir(spark, "cohort_summary"))
    merge_summary(lake, cohort_summary(inputs.enriched))
    return lake.current("curated", CURATED_SUMMARY).select(*SUMMARY_COLUMNS)


def summarized_by_scenario(spark: SparkSession, root: str) -> DataFrame:
    """Cohort totals kept apart by run and scenario, so stress and base are not added."""
    keys = ("run_id", "scenario_id", "cohort_id", "valuation_date", "reporting_standard")
    return cohort_summary(Inputs(spark, root).enriched, keys)


def compared_runs(spark: SparkSession, root: str) -> DataFrame:
    """BEL, CSM and net liability change between consecutive runs per cohort and standard.

    The run comparison table is written with a computed time; the job returns its rows.
    """
    lake = Lakehouse(spark, new_run_dir(spark, "compare_runs"))
    rows = compare_runs(Inputs(spark, root).enriched).withColumn("_computed_at", stamp())
    out = lake.write_version("curated", CURATED_COMPARISON, rows)
    return spark.read.parquet(out).drop("_computed_at")


def onerous_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Size of the loss component per cohort, valuation date and standard."""
    return onerous_by_cohort(Inputs(spark, root).results)


def deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """One result row per natural key: the first delivered copy."""
    return first_copies(Inputs(spark, root).results)


def distinct_points_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct model points per cohort, valuation date and standard."""
    return approx_distinct_points(Inputs(spark, root).results)


def ratio_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the CSM ratio per cohort and standard."""
    return ratio_quantiles(Inputs(spark, root).enriched)


# DuckDB statements stating what the result-level jobs return.
ONEROUS_CONTRACTS_SQL = f"""
SELECT cohort_id, valuation_date, reporting_standard, count(*) AS result_rows,
       count(*) FILTER (WHERE loss_component > 0) AS onerous_rows,
       CAST(coalesce(sum(loss_component) FILTER (WHERE loss_component > 0), 0) AS DECIMAL(18,2)) AS total_loss_component
FROM ({CONFORMED_RESULTS_SQL}) r GROUP BY 1, 2, 3
"""

DEDUPLICATED_RESULTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, scenario_id, model_point_id, reporting_standard
                               ORDER BY file_modified_at, source_file, file_row_index) AS rn
  FROM ({CONFORMED_RESULTS_SQL}) r
) x WHERE rn = 1
"""
