"""Validation of raw result and cashflow rows against the raw tables' declared checks.

A *checked* frame holds the typed columns plus ``_errors``, an array of ``(column_name, error)``
structs, one per failed check. Accepted rows are those with no error; rejects are the errors
exploded to one row each. Both come from the same narrow projection over the scan, so validation
never shuffles and runs at the speed of the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.money import bad_double, csm_ratio_exact, to_decimal
from lakeledger.functions.times import parse_date
from lakeledger.schemas import (
    CASHFLOW_AMOUNTS,
    CASHFLOW_COLUMNS,
    DISCOUNT,
    FILE_COLUMNS,
    MONEY,
    MONTH_DIGITS,
    RESULT_AMOUNTS,
    RESULT_COLUMNS,
    RESULT_REQUIRED_TEXT,
)

ERRORS = "_errors"
REJECT_COLUMNS = ("source_file", "file_row_index", "column_name", "error")
# A CSM ratio is stored as decimal(8,4), so its magnitude at 4 places must stay below 10,000.
RATIO_LIMIT = 10000


def _error(column: str, code: str) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(code).alias("error"))


def _errors(checks: list[Column]) -> Column:
    return F.array_compact(F.array(*checks))


def check_results(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed result rows with their failed checks in ``_errors``; the columns in ``carry`` stay as they are.

    Text is kept exactly as given. ``valuation_date`` must be a real YYYY-MM-DD date, amounts
    must fit decimal(18,2) after rounding half up, and where CSM and PVFCF both pass and PVFCF
    is not zero, the CSM ratio must fit decimal(8,4).
    """
    checks = [F.when(F.col(c).isNull(), _error(c, "null")) for c in RESULT_REQUIRED_TEXT]
    vd = F.col("valuation_date").cast("string")
    checks.append(
        F.when(vd.isNull(), _error("valuation_date", "null")).when(
            parse_date(vd).isNull(), _error("valuation_date", "bad_date")
        )
    )
    for c in RESULT_AMOUNTS:
        checks.append(F.when(bad_double(F.col(c).cast("double")), _error(c, "bad_number")))
    csm_d = F.col("contractual_service_margin").cast("double")
    pv_d = F.col("present_value_future_cashflows").cast("double")
    csm = to_decimal(csm_d)
    pv = to_decimal(pv_d)
    ratio = F.round(csm_ratio_exact(csm, pv), 4)
    # Rounding moves each side by at most half a cent, so an overflow needs
    # |csm| + 0.005 >= 9,999.99995 x (|pvfcf| - 0.005); rows failing this weaker test are never
    # converted to decimals here.
    possible = (F.abs(csm_d) + F.lit(0.005)) >= F.lit(RATIO_LIMIT - 1.0) * (F.abs(pv_d) - F.lit(0.005))
    checks.append(
        F.when(possible & (F.abs(ratio) >= RATIO_LIMIT), _error("csm_ratio", "ratio_overflow"))
    )

    return raw.select(
        *[F.col(c).cast("string") for c in ("run_id", "scenario_id", "model_point_id", "cohort_id")],
        parse_date(vd).alias("valuation_date"),
        F.col("reporting_standard").cast("string"),
        *[to_decimal(F.col(c).cast("double")).alias(c) for c in RESULT_AMOUNTS],
        F.col("source_file"),
        F.col("file_modified_at").cast("timestamp_ntz"),
        F.col("file_row_index").cast("bigint"),
        *carry,
        _errors(checks).alias(ERRORS),
    )


def check_cashflows(raw: DataFrame) -> DataFrame:
    """Typed cashflow rows with their failed checks in ``_errors``.

    Ids and month are required, the month has at most six digits (no range rule), amounts fit
    decimal(18,2) and the discount factor decimal(12,8), each after rounding half up.
    """
    month = F.col("projection_month")
    exact = month.try_cast("decimal(38,6)")
    month_ok = (F.abs(exact) < 10**MONTH_DIGITS) & (exact == F.floor(exact))
    checks = [F.when(F.col(c).isNull(), _error(c, "null")) for c in ("run_id", "model_point_id")]
    checks.append(
        F.when(month.isNull(), _error("projection_month", "null")).when(
            ~F.coalesce(month_ok, F.lit(False)), _error("projection_month", "bad_integer")
        )
    )
    for c in CASHFLOW_AMOUNTS:
        checks.append(F.when(bad_double(F.col(c).cast("double")), _error(c, "bad_number")))
    checks.append(F.when(bad_double(F.col("discount_factor").cast("double"), DISCOUNT), _error("discount_factor", "bad_number")))
    return raw.select(
        F.col("run_id").cast("string"),
        F.col("model_point_id").cast("string"),
        F.when(month_ok, month.cast("int")).alias("projection_month"),
        *[to_decimal(F.col(c).cast("double"), MONEY).alias(c) for c in CASHFLOW_AMOUNTS],
        to_decimal(F.col("discount_factor").cast("double"), DISCOUNT).alias("discount_factor"),
        F.col("source_file"),
        F.col("file_modified_at").cast("timestamp_ntz"),
        F.col("file_row_index").cast("bigint"),
        _errors(checks).alias(ERRORS),
    )


def accepted(checked: DataFrame) -> DataFrame:
    """Rows that passed every check, without the error column."""
    return checked.filter(F.size(ERRORS) == 0).drop(ERRORS)


def rejected(checked: DataFrame, position: str = "file_row_index") -> DataFrame:
    """One row per failed check: file, position, checked column and error code."""
    return checked.filter(F.size(ERRORS) > 0).select(
        "source_file", position, F.explode(ERRORS).alias("e")
    ).select("source_file", position, "e.column_name", "e.error")


def conform_results(raw: DataFrame) -> DataFrame:
    """Accepted result rows in the raw table's layout."""
    return accepted(check_results(raw)).select(*RESULT_COLUMNS, *FILE_COLUMNS)


def conform_cashflows(raw: DataFrame) -> DataFrame:
    """Accepted cashflow rows in the raw table's layout."""
    return accepted(check_cashflows(raw)).select(*CASHFLOW_COLUMNS, *FILE_COLUMNS)


def reject_results(raw: DataFrame) -> DataFrame:
    """Failed checks of result rows, one row each."""
    return rejected(check_results(raw))


def reject_cashflows(raw: DataFrame) -> DataFrame:
    """Failed checks of cashflow rows, one row each."""
    return rejected(check_cashflows(raw))
