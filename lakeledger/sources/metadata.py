"""Parsing run metadata CSV files, given as one row per physical line.

Input columns: ``source_file``, ``file_modified_at``, ``line_number`` (1-based) and ``line``.
Fields bind either by the header names of each file (the continuous load) or by position in
the declared column order (the bulk load, which skips line 1 unread). The lenient format also
treats N/A as NULL and pads or truncates lines to the declared nine fields.

All parsing is column expressions over the lines; binding by header joins each line to its
file's header row, which is one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.csvline import field_values, strip_line
from lakeledger.functions.joins import broadcast_if_small
from lakeledger.functions.times import parse_utc_timestamp
from lakeledger.schemas import (
    LENIENT_NULL_TOKENS,
    LINE_COLUMNS,
    METADATA_COLUMNS,
    METADATA_INTEGERS,
    METADATA_REQUIRED,
    METADATA_TIMES,
    NULL_TOKENS,
)

ERRORS = "_errors"
PROBLEM_COLUMNS = ("source_file", "line_number", "column_name", "error")


def _clean_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "source_file",
        F.col("file_modified_at").cast("timestamp_ntz").alias("file_modified_at"),
        F.col("line_number").cast("bigint").alias("line_number"),
        strip_line(F.col("line"), F.col("line_number") == 1).alias("text"),
    )


def _data_lines(clean: DataFrame, null_tokens) -> DataFrame:
    return clean.filter((F.col("line_number") > 1) & (F.col("text") != "")).withColumn(
        "values", field_values(F.col("text"), null_tokens)
    )


def _integer_ok(text: Column, digits: int) -> Column:
    body = F.regexp_replace(F.regexp_replace(text, r"^[+-]", ""), "^0+(?=.)", "")
    return text.rlike(r"^[+-]?\d+\z") & (F.length(body) <= digits)


def _typed(bound: DataFrame, count_ok: Column) -> DataFrame:
    """Typed columns plus ``_errors`` from string columns named after METADATA_COLUMNS."""
    col = {c: F.col(f"_raw_{c}") for c in METADATA_COLUMNS}
    col_checks = []
    for c in METADATA_REQUIRED:
        col_checks.append(F.when(col[c].isNull(), _problem(c, "null")))
    for c in METADATA_TIMES:
        col_checks.append(
            F.when(col[c].isNotNull() & parse_utc_timestamp(col[c]).isNull(), _problem(c, "bad_timestamp"))
        )
    for c, (_, digits) in METADATA_INTEGERS.items():
        col_checks.append(F.when(col[c].isNotNull() & ~_integer_ok(col[c], digits), _problem(c, "bad_integer")))
    errors = F.when(
        count_ok, F.array_compact(F.array(*col_checks))
    ).otherwise(F.array(_problem(None, "field_count")))

    typed = []
    for c in METADATA_COLUMNS:
        if c in METADATA_TIMES:
            typed.append(parse_utc_timestamp(col[c]).alias(c))
        elif c in METADATA_INTEGERS:
            dtype, digits = METADATA_INTEGERS[c]
            typed.append(F.when(_integer_ok(col[c], digits), col[c].cast(dtype)).alias(c))
        else:
            typed.append(col[c].alias(c))
    return bound.select(*typed, *LINE_COLUMNS, errors.alias(ERRORS))


def _problem(column: str | None, code: str) -> Column:
    return F.struct(F.lit(column).cast("string").alias("column_name"), F.lit(code).alias("error"))


def check_by_header(lines: DataFrame, header_bound: int | None = None) -> DataFrame:
    """Bind each file's fields by its header names (case-insensitive, trimmed)."""
    clean = _clean_lines(lines)
    headers = clean.filter(F.col("line_number") == 1).select(
        "source_file",
        F.transform(field_values(F.col("text"), ()), lambda h: F.upper(F.coalesce(h, F.lit("")))).alias("header"),
    )
    data = _data_lines(clean, NULL_TOKENS)
    joined = data.join(broadcast_if_small(headers, header_bound), "source_file", "left")
    bound = joined.select(
        *LINE_COLUMNS,
        *[
            F.when(
                F.array_position("header", c.upper()) > 0,
                F.try_element_at("values", F.array_position("header", c.upper()).cast("int")),
            ).alias(f"_raw_{c}")
            for c in METADATA_COLUMNS
        ],
        F.coalesce(F.size("values") == F.size("header"), F.lit(False)).alias("_count_ok"),
    )
    return _typed(bound, F.col("_count_ok"))


def check_by_position(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Bind fields by position in the declared order; line 1 of each file is skipped."""
    data = _data_lines(_clean_lines(lines), LENIENT_NULL_TOKENS if lenient else NULL_TOKENS)
    bound = data.select(
        *LINE_COLUMNS,
        *[F.try_element_at("values", F.lit(i + 1)).alias(f"_raw_{c}") for i, c in enumerate(METADATA_COLUMNS)],
        (F.lit(True) if lenient else F.size("values") == len(METADATA_COLUMNS)).alias("_count_ok"),
    )
    return _typed(bound, F.col("_count_ok"))


def accepted(checked: DataFrame) -> DataFrame:
    """Lines that passed every check, in the raw metadata table's layout."""
    return checked.filter(F.size(ERRORS) == 0).select(*METADATA_COLUMNS, *LINE_COLUMNS)


def problems(checked: DataFrame) -> DataFrame:
    """One row per (line, problem): ``field_count`` with a NULL column, or a failing column."""
    return checked.filter(F.size(ERRORS) > 0).select(
        "source_file", "line_number", F.explode(ERRORS).alias("e")
    ).select("source_file", "line_number", "e.column_name", "e.error")


def latest_per_run(metadata: DataFrame) -> DataFrame:
    """One row per run id: the line from the latest file (by time), then the latest line.

    Implemented as a max over a struct ordered by (file time, file, line), which Spark
    aggregates partially on each task, so one run repeated in many files never gathers all its
    versions in one place.
    """
    order = F.struct("file_modified_at", "source_file", "line_number")
    packed = F.struct(order.alias("o"), *[F.col(c) for c in METADATA_COLUMNS if c != "run_id"], *LINE_COLUMNS)
    return (
        metadata.filter(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(F.max(packed).alias("m"))
        .select("run_id", *[F.col(f"m.{c}").alias(c) for c in METADATA_COLUMNS if c != "run_id"], *[F.col(f"m.{c}").alias(c) for c in LINE_COLUMNS])
    )
