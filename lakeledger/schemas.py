"""Column lists, declared types and routing patterns of the pipeline's tables."""

from __future__ import annotations

# Declared types of the raw, silver and curated tables.
MONEY = "decimal(18,2)"
DISCOUNT = "decimal(12,8)"
RATIO = "decimal(8,4)"
MONEY_TOTAL = "decimal(28,2)"
CREDITS_TOTAL = "decimal(28,6)"

# Raw table names and the path patterns that route landing files to them. Each pattern must
# match the whole path, case-sensitively.
RESULTS_TABLE = "ACTUARIAL_RESULTS_RAW"
CASHFLOWS_TABLE = "CASHFLOW_PROJECTIONS_RAW"
METADATA_TABLE = "RUN_METADATA_RAW"
RAW_TABLES = (RESULTS_TABLE, CASHFLOWS_TABLE, METADATA_TABLE)
ROUTES = {
    RESULTS_TABLE: ".*actuarial_results.*[.]parquet",
    CASHFLOWS_TABLE: ".*cashflow_projections.*[.]parquet",
    METADATA_TABLE: ".*run_metadata.*[.]csv",
}
# Where results come as CSV parts instead.
CSV_ROUTES = {RESULTS_TABLE: ".*actuarial_results.*[.](csv|txt)([.]gz)?"}

# Lineage columns every raw row carries: the file it came from, the file's time, its position.
FILE_COLUMNS = ("source_file", "file_modified_at", "file_row_index")
LINE_COLUMNS = ("source_file", "file_modified_at", "line_number")

# Results: six identifiers and seven amounts.
RESULT_IDS = ("run_id", "scenario_id", "model_point_id", "cohort_id", "valuation_date", "reporting_standard")
RESULT_REQUIRED_TEXT = ("run_id", "scenario_id", "model_point_id", "cohort_id", "reporting_standard")
RESULT_AMOUNTS = (
    "present_value_future_cashflows",
    "contractual_service_margin",
    "loss_component",
    "risk_adjustment",
    "best_estimate_liability",
    "insurance_revenue",
    "insurance_service_expense",
)
RESULT_COLUMNS = RESULT_IDS + RESULT_AMOUNTS
RESULT_NATURAL_KEY = ("run_id", "scenario_id", "model_point_id", "reporting_standard")

# Cashflows: series id, month, five amounts and the discount factor.
CASHFLOW_AMOUNTS = ("premium_inflow", "claim_outflow", "expense_outflow", "investment_income", "net_cashflow")
CASHFLOW_COLUMNS = ("run_id", "model_point_id", "projection_month") + CASHFLOW_AMOUNTS + ("discount_factor",)
MONTH_DIGITS = 6

# Run metadata in its declared (positional) order, with the type of each column.
METADATA_COLUMNS = (
    "run_id",
    "run_start_ts",
    "run_end_ts",
    "status",
    "model_version",
    "scenario_count",
    "model_point_count",
    "node_count",
    "total_compute_seconds",
)
METADATA_REQUIRED = ("run_id", "run_start_ts", "status")
METADATA_TIMES = ("run_start_ts", "run_end_ts")
# Integer columns: (Spark type, maximum number of digits).
METADATA_INTEGERS = {
    "scenario_count": ("int", 6),
    "model_point_count": ("bigint", 10),
    "node_count": ("int", 6),
    "total_compute_seconds": ("bigint", 12),
}
# Unquoted CSV fields that mean NULL; the lenient format also treats N/A as NULL.
NULL_TOKENS = ("", "NULL", "null", "NA")
LENIENT_NULL_TOKENS = NULL_TOKENS + ("N/A",)

# Silver and curated layouts.
ENRICHED_COLUMNS = RESULT_COLUMNS + (
    "model_version",
    "run_status",
    "run_duration_sec",
    "net_liability",
    "csm_ratio",
    "source_file",
    "file_row_index",
    "meta_source_file",
    "meta_line_number",
)
DETAIL_VIEW_COLUMNS = RESULT_COLUMNS + ("net_liability", "csm_ratio")
SUMMARY_KEY = ("cohort_id", "valuation_date", "reporting_standard")
SUMMARY_MEASURES = (
    "model_point_count",
    "total_bel",
    "total_ra",
    "total_csm",
    "total_net_liability",
    "avg_csm_ratio",
    "total_revenue",
    "total_expense",
)
SUMMARY_COLUMNS = SUMMARY_KEY + SUMMARY_MEASURES

# Declared layouts as DDL, for empty tables before their first write.
_AMOUNTS_DDL = ", ".join(f"{c} {MONEY}" for c in RESULT_AMOUNTS)
RESULTS_DDL = (
    "run_id string, scenario_id string, model_point_id string, cohort_id string, valuation_date date, "
    f"reporting_standard string, {_AMOUNTS_DDL}, source_file string, file_modified_at timestamp_ntz, file_row_index bigint"
)
ENRICHED_DDL = (
    "run_id string, scenario_id string, model_point_id string, cohort_id string, valuation_date date, "
    f"reporting_standard string, {_AMOUNTS_DDL}, model_version string, run_status string, run_duration_sec bigint, "
    f"net_liability {MONEY}, csm_ratio {RATIO}, source_file string, file_row_index bigint, meta_source_file string, "
    "meta_line_number bigint"
)
SUMMARY_DDL = (
    "cohort_id string, valuation_date date, reporting_standard string, model_point_count bigint, "
    f"total_bel {MONEY}, total_ra {MONEY}, total_csm {MONEY}, total_net_liability {MONEY}, avg_csm_ratio {RATIO}, "
    f"total_revenue {MONEY}, total_expense {MONEY}"
)
