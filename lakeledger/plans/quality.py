"""Data-quality report jobs over the loaded results, cashflows and metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.operators import cashflows as cf
from lakeledger.operators import quality as q
from lakeledger.plans.inputs import Inputs
from lakeledger.sources import conform
from lakeledger.schemas import RESULT_COLUMNS
from lakeledger.plans.raw import CONFORMED_CASHFLOWS_SQL, CONFORMED_RESULTS_SQL, REJECTED_RESULTS_SQL


def run_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Each run's delivered results against the counts its current metadata declares."""
    inputs = Inputs(spark, root)
    return q.run_completeness(inputs.results, inputs.latest_metadata)


def orphan_results_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Runs with loaded results but no metadata at all."""
    inputs = Inputs(spark, root)
    return q.orphan_runs(inputs.results, inputs.metadata, inputs.metadata_line_count)


def late_metadata_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose metadata landed after some of their results."""
    inputs = Inputs(spark, root)
    return q.late_metadata_runs(inputs.results, inputs.metadata, inputs.metadata_line_count)


def duplicate_run_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Runs listed on more than one metadata line."""
    inputs = Inputs(spark, root)
    return q.repeated_metadata(inputs.metadata, inputs.latest_metadata)


def duplicate_result_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural result keys delivered more than once, and whether the copies agree."""
    return q.duplicate_keys(Inputs(spark, root).results)


def run_compute_by_model_version(spark: SparkSession, root: str) -> DataFrame:
    """Grid compute and run outcomes per model version from the current metadata."""
    return q.compute_by_model_version(Inputs(spark, root).latest_metadata)


def cashflow_formula_check(spark: SparkSession, root: str) -> DataFrame:
    """Cashflow rows breaking the net identity or the 4% discount law."""
    return cf.formula_breaks(Inputs(spark, root).cashflows)


def cashflow_horizon_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Projection series with missing, repeated or out-of-range months."""
    return cf.horizon_gaps(Inputs(spark, root).cashflows)


def cashflow_present_value(spark: SparkSession, root: str) -> DataFrame:
    """Present value of each net cashflow series with its own discount factors."""
    return cf.present_values(Inputs(spark, root).cashflows)


def cashflow_orphan_series(spark: SparkSession, root: str) -> DataFrame:
    """Cashflow series whose run and model point have no loaded result."""
    inputs = Inputs(spark, root)
    return cf.orphan_series(inputs.cashflows, inputs.results)


def unfinished_run_results(spark: SparkSession, root: str) -> DataFrame:
    """Runs with loaded results whose current metadata status is not COMPLETED."""
    inputs = Inputs(spark, root)
    return q.unfinished_run_results(inputs.results, inputs.latest_metadata)


def resent_result_files(spark: SparkSession, root: str) -> DataFrame:
    """Result files delivered twice under a resend name, compared row for row with the original."""
    return q.resent_files(Inputs(spark, root).result_rows, list(RESULT_COLUMNS))


def rejects_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined result checks per column and error code."""
    return q.rejects_by_reason(conform.reject_results(Inputs(spark, root).result_rows))


def projected_cashflows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly projection over 360 months for every (run, model point) of the loaded results."""
    inputs = Inputs(spark, root)
    return cf.project_cashflows(inputs.results.select("run_id", "model_point_id").distinct(), point_bound=inputs.result_rows.count())


# DuckDB statements stating what the cashflow and key checks return.
_CONFORMED_CASHFLOWS = f"({CONFORMED_CASHFLOWS_SQL})"
_CONFORMED_RESULTS = f"({CONFORMED_RESULTS_SQL})"

DUPLICATE_RESULT_KEYS_SQL = f"""
SELECT run_id, scenario_id, model_point_id, reporting_standard, count(*) AS copies,
       count(DISTINCT source_file) AS files,
       count(DISTINCT (cohort_id, valuation_date, present_value_future_cashflows, contractual_service_margin,
                       loss_component, risk_adjustment, best_estimate_liability, insurance_revenue,
                       insurance_service_expense)) > 1 AS conflicting
FROM {_CONFORMED_RESULTS} r
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
"""

CASHFLOW_FORMULA_CHECK_SQL = f"""
SELECT source_file, file_row_index, 'net' AS check_name, run_id, model_point_id, projection_month
FROM {_CONFORMED_CASHFLOWS} c
WHERE premium_inflow IS NOT NULL AND claim_outflow IS NOT NULL AND expense_outflow IS NOT NULL
  AND investment_income IS NOT NULL AND net_cashflow IS NOT NULL
  AND abs(net_cashflow - (premium_inflow - claim_outflow - expense_outflow + investment_income)) > 0.01
UNION ALL
SELECT source_file, file_row_index, 'discount', run_id, model_point_id, projection_month
FROM {_CONFORMED_CASHFLOWS} c
WHERE discount_factor IS NOT NULL
  AND abs(CAST(discount_factor AS DOUBLE) - pow(1 / 1.04, projection_month / 12.0)) > 1e-8
"""

CASHFLOW_HORIZON_GAPS_SQL = f"""
SELECT * FROM (
  SELECT run_id, model_point_id, min(projection_month) AS min_month, max(projection_month) AS max_month,
         count(*) AS month_rows, count(DISTINCT projection_month) AS distinct_months,
         max(projection_month) - min(projection_month) + 1 - count(DISTINCT projection_month) AS missing_months,
         count(*) - count(DISTINCT projection_month) AS repeated_rows
  FROM {_CONFORMED_CASHFLOWS} c GROUP BY 1, 2
) s
WHERE missing_months > 0 OR repeated_rows > 0 OR min_month < 1 OR max_month > 360
"""

CASHFLOW_PRESENT_VALUE_SQL = f"""
WITH d AS (
  SELECT DISTINCT run_id, model_point_id, projection_month, premium_inflow, claim_outflow, expense_outflow,
         investment_income, net_cashflow, discount_factor
  FROM {_CONFORMED_CASHFLOWS} c WHERE net_cashflow IS NOT NULL AND discount_factor IS NOT NULL
)
SELECT run_id, model_point_id, count(*) AS months_used,
       CAST(sum(net_cashflow) AS DECIMAL(28,2)) AS undiscounted_net,
       CAST(round(sum(net_cashflow * discount_factor), 2) AS DECIMAL(28,2)) AS pv_net_cashflow
FROM d GROUP BY 1, 2
"""

CASHFLOW_ORPHAN_SERIES_SQL = f"""
WITH s AS (SELECT run_id, model_point_id, count(*) AS cashflow_rows FROM {_CONFORMED_CASHFLOWS} c GROUP BY 1, 2),
r AS (SELECT DISTINCT run_id, model_point_id FROM {_CONFORMED_RESULTS} x)
SELECT s.run_id, s.model_point_id, s.cashflow_rows,
       EXISTS (SELECT 1 FROM r WHERE r.run_id = s.run_id) AS run_has_results
FROM s WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.run_id = s.run_id AND r.model_point_id = s.model_point_id)
"""

PROJECTED_CASHFLOWS_SQL = f"""
WITH p AS (SELECT DISTINCT run_id, model_point_id FROM {_CONFORMED_RESULTS} x),
m AS (
  SELECT p.run_id, p.model_point_id, CAST(g.m AS INTEGER) AS projection_month,
         CAST(round(CAST(1000 AS DECIMAL(38,10)) * greatest(CAST(2160 - 5 * g.m AS DECIMAL(38,10)), 0) / 2160, 2) AS DECIMAL(18,2)) AS premium_inflow,
         CAST(round(CAST(600 AS DECIMAL(38,10)) * (3600 + 3 * g.m) / 3600, 2) AS DECIMAL(18,2)) AS claim_outflow,
         CAST(100 AS DECIMAL(18,2)) AS expense_outflow,
         CAST(round(pow(1 / 1.04, g.m / 12.0), 8) AS DECIMAL(12,8)) AS discount_factor
  FROM p, generate_series(1, 360) g(m)
), i AS (
  SELECT *, CAST(round(premium_inflow * CAST(0.03 AS DECIMAL(4,2)), 2) AS DECIMAL(18,2)) AS investment_income FROM m
)
SELECT run_id, model_point_id, projection_month, premium_inflow, claim_outflow, expense_outflow, investment_income,
       CAST(premium_inflow - claim_outflow - expense_outflow + investment_income AS DECIMAL(18,2)) AS net_cashflow,
       discount_factor
FROM i
"""

REJECTS_BY_REASON_SQL = f"""
SELECT column_name, error, count(*) AS failed_checks, count(DISTINCT (source_file, file_row_index)) AS rows,
       count(DISTINCT source_file) AS files
FROM ({REJECTED_RESULTS_SQL}) r GROUP BY 1, 2
"""

RESENT_RESULT_FILES_SQL = f"""
WITH t AS (
  SELECT CASE WHEN regexp_matches(source_file, '_resend\\.[^./]+$')
              THEN regexp_replace(source_file, '_resend(\\.[^./]+)$', '\\1') ELSE source_file END AS original_file,
         regexp_matches(source_file, '_resend\\.[^./]+$') AS is_resend, source_file, {", ".join(RESULT_COLUMNS)}
  FROM valuation_results
), pairs AS (SELECT DISTINCT original_file, source_file AS resend_file FROM t WHERE is_resend),
c AS (
  SELECT original_file, {", ".join(RESULT_COLUMNS)}, count(*) FILTER (WHERE NOT is_resend) AS n_original,
         count(*) FILTER (WHERE is_resend) AS n_resend
  FROM t WHERE original_file IN (SELECT original_file FROM pairs)
  GROUP BY ALL
)
SELECT p.original_file, p.resend_file, CAST(sum(n_original) AS BIGINT) AS original_rows,
       CAST(sum(n_resend) AS BIGINT) AS resend_rows, count(*) FILTER (WHERE n_original <> n_resend) = 0 AS identical
FROM pairs p JOIN c ON p.original_file = c.original_file
GROUP BY p.original_file, p.resend_file
"""
