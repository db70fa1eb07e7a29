"""Jobs that compare liabilities between runs, scenarios, reporting dates and standards, and their cashflows over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.operators import movements
from lakeledger.operators.summary import cohort_summary
from lakeledger.plans.inputs import Inputs
from lakeledger.plans.raw import CONFORMED_CASHFLOWS_SQL, CONFORMED_RESULTS_SQL
from lakeledger.plans.quality import CASHFLOW_PRESENT_VALUE_SQL
from lakeledger.plans.refine import DEDUPLICATED_RESULTS_SQL


def summarized_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Cohort totals of each run and valuation date, without adding runs together."""
    return cohort_summary(Inputs(spark, root).enriched, ("run_id", "cohort_id", "valuation_date", "reporting_standard"))


def scenario_impact(spark: SparkSession, root: str) -> DataFrame:
    """Effect of each stress scenario on the liability against the base scenario of its run."""
    return movements.scenario_impact(Inputs(spark, root).results)


def reporting_date_movement(spark: SparkSession, root: str) -> DataFrame:
    """Movement of each cohort's liability from one reporting date to the next, by official runs."""
    inputs = Inputs(spark, root)
    return movements.reporting_date_movement(inputs.results, inputs.latest_metadata)


def movement_by_cause(spark: SparkSession, root: str) -> DataFrame:
    """Movement of each cohort's liability by cause: new and ended contracts, transfers and remeasurement."""
    inputs = Inputs(spark, root)
    return movements.movement_by_cause(inputs.results, inputs.latest_metadata)


def standard_parity(spark: SparkSession, root: str) -> DataFrame:
    """Whether every point is valued under both reporting standards, and the gap between them."""
    return movements.standard_parity(Inputs(spark, root).results)


def cashflow_maturity(spark: SparkSession, root: str) -> DataFrame:
    """Projected cashflows of each run and cohort by year."""
    inputs = Inputs(spark, root)
    return movements.cashflow_maturity(inputs.cashflows, inputs.results)


def present_value_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported present values against the discounted cashflows behind them."""
    inputs = Inputs(spark, root)
    return movements.present_value_reconciliation(inputs.results, inputs.cashflows)


_NET = "coalesce({0}best_estimate_liability, 0) + coalesce({0}risk_adjustment, 0) + coalesce({0}contractual_service_margin, 0)"


def _difference(column: str) -> str:
    return f"CAST(coalesce(sum(coalesce(s.{column}, 0) - coalesce(b.{column}, 0)) FILTER (WHERE b.run_id IS NOT NULL), 0) AS DECIMAL(28,2))"


# DuckDB statements stating what the comparisons return.
SCENARIO_IMPACT_SQL = f"""
WITH d AS ({DEDUPLICATED_RESULTS_SQL})
SELECT s.run_id, s.scenario_id, s.cohort_id, s.reporting_standard, count(b.run_id) AS points_compared,
       count(*) - count(b.run_id) AS points_without_base,
       CAST(coalesce(sum({_NET.format("b.")}) FILTER (WHERE b.run_id IS NOT NULL), 0) AS DECIMAL(28,2)) AS base_net_liability,
       {_difference("best_estimate_liability")} AS delta_bel, {_difference("risk_adjustment")} AS delta_ra,
       {_difference("contractual_service_margin")} AS delta_csm, delta_bel + delta_ra + delta_csm AS delta_net_liability
FROM d s LEFT JOIN d b ON b.scenario_id = 'BASE' AND b.run_id = s.run_id AND b.model_point_id = s.model_point_id
                      AND b.reporting_standard = s.reporting_standard
WHERE s.scenario_id <> 'BASE' GROUP BY 1, 2, 3, 4
"""

STANDARD_PARITY_SQL = f"""
WITH d AS (SELECT *, {_NET.format("")} AS net FROM ({DEDUPLICATED_RESULTS_SQL}) x),
p AS (SELECT run_id, scenario_id, model_point_id, max(net) FILTER (WHERE reporting_standard = 'IFRS17') AS i,
             max(net) FILTER (WHERE reporting_standard = 'USGAAP') AS u
      FROM d WHERE reporting_standard IN ('IFRS17', 'USGAAP') GROUP BY 1, 2, 3)
SELECT run_id, scenario_id, count(i + u) AS points_both, count(*) FILTER (WHERE u IS NULL) AS points_only_ifrs17,
       count(*) FILTER (WHERE i IS NULL) AS points_only_usgaap,
       CAST(coalesce(sum(i) FILTER (WHERE u IS NOT NULL), 0) AS DECIMAL(28,2)) AS ifrs17_net_liability,
       CAST(coalesce(sum(u) FILTER (WHERE i IS NOT NULL), 0) AS DECIMAL(28,2)) AS usgaap_net_liability,
       ifrs17_net_liability - usgaap_net_liability AS net_liability_gap, count(i + u) = count(*) AS in_parity
FROM p GROUP BY 1, 2
"""

CASHFLOW_MATURITY_SQL = f"""
WITH f AS (SELECT DISTINCT run_id, model_point_id, projection_month, premium_inflow, claim_outflow, expense_outflow,
                  investment_income, net_cashflow, discount_factor
           FROM ({CONFORMED_CASHFLOWS_SQL}) c WHERE projection_month >= 1),
k AS (SELECT run_id, model_point_id, cohort_id FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, model_point_id ORDER BY file_modified_at, source_file, file_row_index) AS rn
        FROM ({CONFORMED_RESULTS_SQL}) r) x WHERE rn = 1)
SELECT f.run_id, k.cohort_id, CASE WHEN projection_month > 60 THEN 6 ELSE (projection_month - 1) // 12 + 1 END AS year_band,
       count(DISTINCT f.model_point_id) AS series, CAST(sum(net_cashflow) AS DECIMAL(28,2)) AS net_cashflow,
       CAST(round(sum(CAST(net_cashflow AS DECIMAL(28,2)) * CAST(discount_factor AS DECIMAL(10,8))), 2) AS DECIMAL(28,2)) AS pv_net_cashflow
FROM f LEFT JOIN k ON k.run_id = f.run_id AND k.model_point_id = f.model_point_id GROUP BY 1, 2, 3
"""

PRESENT_VALUE_RECONCILIATION_SQL = f"""
WITH j AS (SELECT r.*, r.present_value_future_cashflows AS v, p.pv_net_cashflow AS w, v - w AS d
           FROM ({DEDUPLICATED_RESULTS_SQL}) r LEFT JOIN ({CASHFLOW_PRESENT_VALUE_SQL}) p
                ON p.run_id = r.run_id AND p.model_point_id = r.model_point_id WHERE scenario_id = 'BASE')
SELECT run_id, cohort_id, reporting_standard, count(d) AS points_compared, count(*) - count(d) AS points_not_compared,
       CAST(coalesce(sum(v) FILTER (WHERE d IS NOT NULL), 0) AS DECIMAL(28,2)) AS reported_pv,
       CAST(coalesce(sum(w) FILTER (WHERE d IS NOT NULL), 0) AS DECIMAL(28,2)) AS projected_pv,
       CAST(coalesce(sum(d), 0) AS DECIMAL(28,2)) AS difference, CAST(coalesce(sum(abs(d)), 0) AS DECIMAL(28,2)) AS absolute_difference
FROM j GROUP BY 1, 2, 3
"""
