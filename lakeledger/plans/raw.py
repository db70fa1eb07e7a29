"""Jobs of the raw layer: validation, quarantine, metadata parsing and load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.plans.inputs import Inputs
from lakeledger.schemas import CASHFLOWS_TABLE, METADATA_TABLE, RESULTS_TABLE
from lakeledger.sources import conform, metadata
from lakeledger.sources.loader import file_report
from lakeledger.operators.counts import row_counts


def conformed_results(spark: SparkSession, root: str) -> DataFrame:
    """Result file rows that pass the raw results table's checks, typed."""
    return Inputs(spark, root).results


def rejected_results(spark: SparkSession, root: str) -> DataFrame:
    """Every failed check of every rejected result row, with file, position and reason."""
    return conform.reject_results(Inputs(spark, root).result_rows)


def conformed_cashflows(spark: SparkSession, root: str) -> DataFrame:
    """Cashflow file rows that pass the raw cashflow table's checks, typed."""
    return Inputs(spark, root).cashflows


def rejected_cashflows(spark: SparkSession, root: str) -> DataFrame:
    """Every failed check of every rejected cashflow row."""
    return conform.reject_cashflows(Inputs(spark, root).cashflow_rows)


def metadata_by_header(spark: SparkSession, root: str) -> DataFrame:
    """Run metadata lines bound by each file's header names (the continuous load's format)."""
    return Inputs(spark, root).metadata


def metadata_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Run metadata lines bound by position in the declared order (the bulk load's format)."""
    return metadata.accepted(metadata.check_by_position(Inputs(spark, root).metadata_lines))


def metadata_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Positional metadata with N/A as NULL and short or long lines padded or truncated."""
    return metadata.accepted(metadata.check_by_position(Inputs(spark, root).metadata_lines, lenient=True))


def validate_metadata_files(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of a metadata load: every problem of every data line; nothing is written."""
    return metadata.problems(Inputs(spark, root).metadata_checked)


def last_metadata_load_errors(spark: SparkSession, root: str) -> DataFrame:
    """Problems of the newest metadata file (greatest file time, then greatest path)."""
    inputs = Inputs(spark, root)
    newest = inputs.metadata_lines.agg(F.max(F.struct("file_modified_at", "source_file")).alias("n")).select(
        F.col("n.source_file").alias("source_file")
    )
    lines = inputs.metadata_lines.join(F.broadcast(newest), "source_file", "left_semi")
    return metadata.problems(metadata.check_by_header(lines, inputs.metadata_line_count))


def latest_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One current metadata row per run: the latest delivered version replaces earlier ones."""
    return Inputs(spark, root).latest_metadata


def raw_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled row counts of the three raw tables once every file has been loaded."""
    inputs = Inputs(spark, root)
    return row_counts({RESULTS_TABLE: inputs.results, CASHFLOWS_TABLE: inputs.cashflows, METADATA_TABLE: inputs.metadata})


def results_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per results file: rows parsed, loaded, rejected and the resulting load status."""
    return file_report(conform.check_results(Inputs(spark, root).result_rows)).select(
        "source_file", "rows_parsed", "rows_loaded", "rows_rejected", "status"
    )


# DuckDB statements stating what the validation jobs return, over the input tables as views.
# An amount passes when its shortest decimal text rounds half up into decimal(18,2).
_AMOUNTS = (
    "present_value_future_cashflows", "contractual_service_margin", "loss_component", "risk_adjustment",
    "best_estimate_liability", "insurance_revenue", "insurance_service_expense",
)
_CF_AMOUNTS = ("premium_inflow", "claim_outflow", "expense_outflow", "investment_income", "net_cashflow")


def _money_sql(col: str, dtype: str = "DECIMAL(18,2)") -> str:
    return f"TRY_CAST(TRY_CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,10)) AS {dtype})"


CHECKED_RESULTS_SQL = f"""
SELECT run_id, scenario_id, model_point_id, cohort_id,
       valuation_date AS valuation_text,
       CASE WHEN regexp_full_match(valuation_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
            THEN CAST(try_strptime(valuation_date, '%Y-%m-%d') AS DATE) END AS valuation_date,
       reporting_standard,
       {", ".join(f"{_money_sql(c)} AS {c}, {c} AS raw_{c}" for c in _AMOUNTS)},
       source_file, file_modified_at, file_row_index
FROM valuation_results
"""

_RESULT_FAILS = " OR ".join(
    [f"{c} IS NULL" for c in ("run_id", "scenario_id", "model_point_id", "cohort_id", "reporting_standard")]
    + ["valuation_date IS NULL"]
    + [f"(raw_{c} IS NOT NULL AND {c} IS NULL)" for c in _AMOUNTS]
    + [
        "(contractual_service_margin IS NOT NULL AND present_value_future_cashflows IS NOT NULL "
        "AND present_value_future_cashflows <> 0 "
        "AND abs(round(contractual_service_margin / present_value_future_cashflows, 4)) >= 10000)"
    ]
)

CONFORMED_RESULTS_SQL = f"""
SELECT run_id, scenario_id, model_point_id, cohort_id, valuation_date, reporting_standard,
       {", ".join(_AMOUNTS)}, source_file, file_modified_at, file_row_index
FROM ({CHECKED_RESULTS_SQL}) c
WHERE NOT ({_RESULT_FAILS})
"""

REJECTED_RESULTS_SQL = f"""
WITH c AS ({CHECKED_RESULTS_SQL})
{" UNION ALL ".join(
    [f"SELECT source_file, file_row_index, '{k}' AS column_name, 'null' AS error FROM c WHERE {k} IS NULL"
     for k in ("run_id", "scenario_id", "model_point_id", "cohort_id", "reporting_standard")]
    + ["SELECT source_file, file_row_index, 'valuation_date', 'null' FROM c WHERE valuation_text IS NULL",
       "SELECT source_file, file_row_index, 'valuation_date', 'bad_date' FROM c "
       "WHERE valuation_text IS NOT NULL AND valuation_date IS NULL"]
    + [f"SELECT source_file, file_row_index, '{k}', 'bad_number' FROM c WHERE raw_{k} IS NOT NULL AND {k} IS NULL"
       for k in _AMOUNTS]
    + ["SELECT source_file, file_row_index, 'csm_ratio', 'ratio_overflow' FROM c "
       "WHERE contractual_service_margin IS NOT NULL AND present_value_future_cashflows IS NOT NULL "
       "AND present_value_future_cashflows <> 0 "
       "AND abs(round(contractual_service_margin / present_value_future_cashflows, 4)) >= 10000"]
)}
"""

CHECKED_CASHFLOWS_SQL = f"""
SELECT run_id, model_point_id, projection_month AS raw_month,
       CASE WHEN abs(projection_month) < 1000000 THEN CAST(projection_month AS INTEGER) END AS projection_month,
       {", ".join(f"{_money_sql(c)} AS {c}, {c} AS raw_{c}" for c in _CF_AMOUNTS)},
       {_money_sql("discount_factor", "DECIMAL(12,8)")} AS discount_factor, discount_factor AS raw_discount_factor,
       source_file, file_modified_at, file_row_index
FROM cashflow_projections
"""

CONFORMED_CASHFLOWS_SQL = f"""
SELECT run_id, model_point_id, projection_month, {", ".join(_CF_AMOUNTS)}, discount_factor,
       source_file, file_modified_at, file_row_index
FROM ({CHECKED_CASHFLOWS_SQL}) c
WHERE run_id IS NOT NULL AND model_point_id IS NOT NULL AND projection_month IS NOT NULL
  AND NOT ({" OR ".join(f"(raw_{c} IS NOT NULL AND {c} IS NULL)" for c in _CF_AMOUNTS + ("discount_factor",))})
"""

REJECTED_CASHFLOWS_SQL = f"""
WITH c AS ({CHECKED_CASHFLOWS_SQL})
{" UNION ALL ".join(
    [f"SELECT source_file, file_row_index, '{k}' AS column_name, 'null' AS error FROM c WHERE {k} IS NULL"
     for k in ("run_id", "model_point_id")]
    + ["SELECT source_file, file_row_index, 'projection_month', 'null' FROM c WHERE raw_month IS NULL",
       "SELECT source_file, file_row_index, 'projection_month', 'bad_integer' FROM c "
       "WHERE raw_month IS NOT NULL AND projection_month IS NULL"]
    + [f"SELECT source_file, file_row_index, '{k}', 'bad_number' FROM c WHERE raw_{k} IS NOT NULL AND {k} IS NULL"
       for k in _CF_AMOUNTS + ("discount_factor",)]
)}
"""

RESULTS_FILE_REPORT_SQL = f"""
WITH c AS (SELECT source_file, NOT ({_RESULT_FAILS}) AS ok FROM ({CHECKED_RESULTS_SQL}) x)
SELECT source_file, count(*) AS rows_parsed, count(*) FILTER (WHERE ok) AS rows_loaded,
       count(*) FILTER (WHERE NOT ok) AS rows_rejected,
       CASE WHEN count(*) FILTER (WHERE NOT ok) = 0 THEN 'LOADED'
            WHEN count(*) FILTER (WHERE ok) = 0 THEN 'LOAD_FAILED' ELSE 'PARTIALLY_LOADED' END AS status
FROM c GROUP BY source_file
"""
