"""Loading jobs: routing the landing area, choosing files, bulk loads and the flagship job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators.summary import cohort_summary
from lakeledger.operators.enrich import enrich
from lakeledger.plans.inputs import Inputs
from lakeledger.plans.raw import CONFORMED_CASHFLOWS_SQL, CONFORMED_RESULTS_SQL, REJECTED_CASHFLOWS_SQL, REJECTED_RESULTS_SQL
from lakeledger.layers import append_enriched, merge_summary, publish_summary, read_enriched
from lakeledger.schemas import CSV_ROUTES, LENIENT_NULL_TOKENS, RESULTS_TABLE
from lakeledger.session import new_run_dir
from lakeledger.sources import conform, landing
from lakeledger.sources.loader import (
    CASHFLOWS,
    METADATA_BY_HEADER,
    METADATA_BY_POSITION,
    RESULTS,
    RESULTS_CSV,
    committed_rows,
    load_errors,
    load_history,
    load_new_files,
    next_load_id,
)
from lakeledger.sources.records import check_result_records, result_parts_reader, result_records
from lakeledger.storage import Lakehouse

DEFAULT_SIZE_LIMIT = 500_000_000


def routed_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landing file matched to the raw table whose path pattern it matches."""
    return landing.route(Inputs(spark, root).table("landing_files"))


def next_result_files(spark: SparkSession, root: str, size_limit: int = DEFAULT_SIZE_LIMIT) -> DataFrame:
    """The next result files to load: new files only, oldest first, under a byte cap."""
    inputs = Inputs(spark, root)
    routed = landing.route(inputs.table("landing_files"))
    return landing.files_to_load(routed, inputs.table("load_history"), RESULTS_TABLE, size_limit=size_limit)


def ingest_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: files and bytes waiting and the time of the last load."""
    inputs = Inputs(spark, root)
    return landing.backlog(landing.route(inputs.table("landing_files")), inputs.table("load_history"))


def _bulk_load(spark: SparkSession, root: str, spec, content_table: str, job: str, force: bool = False) -> DataFrame:
    inputs = Inputs(spark, root)
    lake = Lakehouse(spark, new_run_dir(spark, job))
    history = inputs.table("load_history")
    return load_new_files(
        lake, spec, inputs.table("landing_files"), inputs.file_rows(content_table), next_load_id(history),
        prior_history=history, force=force,
    )


def load_results_batch(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load new result files with validation and quarantine; returns the appended rows."""
    return _bulk_load(spark, root, RESULTS, "valuation_results", "load_results_batch")


def load_cashflows_batch(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load new cashflow files with validation; returns the appended rows."""
    return _bulk_load(spark, root, CASHFLOWS, "cashflow_projections", "load_cashflows_batch")


def load_run_metadata_batch(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load new run metadata CSV files by column position; returns the appended lines."""
    return _bulk_load(spark, root, METADATA_BY_POSITION, "run_metadata_lines", "load_run_metadata_batch")


def force_reload_results(spark: SparkSession, root: str) -> DataFrame:
    """Reload every routed result file whatever the history says; returns the appended rows."""
    return _bulk_load(spark, root, RESULTS, "valuation_results", "force_reload_results", force=True)


def load_result_parts(lake: Lakehouse, folder: str, loads: int = 1) -> DataFrame:
    """Load the results CSV parts below ``folder`` that ``lake`` does not have yet, ``loads`` times; returns all its results."""
    for _ in range(loads):
        listing = landing.list_directory(lake.spark, folder)
        load_new_files(lake, RESULTS_CSV, listing, result_parts_reader(lake.spark), next_load_id(load_history(lake)), routes=CSV_ROUTES)
    return committed_rows(lake, RESULTS_CSV).select(*RESULTS_CSV.columns)


def result_part_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed check that loading the results CSV parts below ``folder`` would meet; nothing is loaded.

    Here ``N/A`` counts as null as well.
    """
    paths = [r.path for r in landing.route(landing.list_directory(spark, folder), CSV_ROUTES).select("path").collect()]
    return conform.rejected(check_result_records(result_records(spark, paths, LENIENT_NULL_TOKENS)))


def load_files_all_or_nothing(spark: SparkSession, root: str) -> DataFrame:
    """Load new files of all three raw tables, but nothing of a file with any bad row; returns the outcome of each file."""
    inputs = Inputs(spark, root)
    lake = Lakehouse(spark, new_run_dir(spark, "load_files_all_or_nothing"))
    history = inputs.table("load_history")
    first = next_load_id(history)
    outcomes = []
    for n, (spec, content_table) in enumerate(
        [(RESULTS, "valuation_results"), (CASHFLOWS, "cashflow_projections"), (METADATA_BY_POSITION, "run_metadata_lines")]
    ):
        load_new_files(
            lake, spec, inputs.table("landing_files"), inputs.file_rows(content_table), first + n, prior_history=history, on_error="abort_file"
        )
        bad = load_errors(lake, spec, first + n).groupBy(F.col("source_file").alias("file")).agg(F.min("position").alias("first_bad_row"))
        own = load_history(lake).filter(F.col("load_id") == first + n)
        outcomes.append(own.join(bad, "file", "left"))
    return reduce(DataFrame.unionByName, outcomes).select(
        "table_name", "file", "rows_parsed", F.col("rows_rejected").alias("rows_bad"), "rows_loaded", "status", "first_bad_row"
    )


def cohort_net_liability_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """From landing files to the published cohort summary, starting from empty tables.

    Loads every routed results and metadata file (metadata bound by header names), enriches
    the committed raw rows into silver, merges the cohort totals into the curated summary and
    publishes it as a view, which is returned.
    """
    inputs = Inputs(spark, root)
    lake = Lakehouse(spark, new_run_dir(spark, "cohort_net_liability"))
    listing = inputs.table("landing_files")
    load_new_files(lake, RESULTS, listing, inputs.result_rows, load_id=1)
    load_new_files(lake, METADATA_BY_HEADER, listing, inputs.metadata_lines, load_id=2)
    results = committed_rows(lake, RESULTS)
    metadata = committed_rows(lake, METADATA_BY_HEADER)
    append_enriched(lake, enrich(results, metadata, inputs.metadata_line_count), load_id=3)
    silver = read_enriched(lake)
    merge_summary(lake, cohort_summary(silver))
    return spark.table(publish_summary(lake))


def _files_all_or_nothing_sql(table: str, rows: str, position: str, rejects: str) -> str:
    return f"""
SELECT p.table_name, p.path AS file, coalesce(r.n, 0) AS rows_parsed, coalesce(b.n, 0) AS rows_bad,
       CASE WHEN b.n > 0 THEN 0 ELSE coalesce(r.n, 0) END AS rows_loaded,
       CASE WHEN b.n > 0 THEN 'ABORTED' ELSE 'LOADED' END AS status, b.first_bad_row
FROM ({_PENDING_SQL}) p
LEFT JOIN (SELECT source_file, count(*) AS n FROM {rows} GROUP BY 1) r ON r.source_file = p.path
LEFT JOIN (SELECT source_file, count(DISTINCT {position}) AS n, min({position}) AS first_bad_row FROM ({rejects}) x GROUP BY 1) b
       ON b.source_file = p.path
WHERE p.table_name = '{table}'"""


# DuckDB statements stating what the routing and file-choice jobs return.
ROUTED_LANDING_FILES_SQL = """
SELECT path, table_name, length, modification_time
FROM landing_files, (VALUES ('ACTUARIAL_RESULTS_RAW', '.*actuarial_results.*[.]parquet'),
                            ('CASHFLOW_PROJECTIONS_RAW', '.*cashflow_projections.*[.]parquet'),
                            ('RUN_METADATA_RAW', '.*run_metadata.*[.]csv')) r(table_name, pattern)
WHERE regexp_full_match(path, pattern)
"""

_PENDING_SQL = f"""
SELECT r.* FROM ({ROUTED_LANDING_FILES_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM load_history h
                  WHERE h.table_name = r.table_name AND h.file = r.path AND h.status IN ('LOADED', 'PARTIALLY_LOADED'))
"""

NEXT_RESULT_FILES_SQL = f"""
WITH c AS (
  SELECT path, length, modification_time,
         sum(length) OVER (ORDER BY modification_time, path ROWS UNBOUNDED PRECEDING) AS cumulative_bytes,
         row_number() OVER (ORDER BY modification_time, path) AS rn
  FROM ({_PENDING_SQL}) p WHERE table_name = 'ACTUARIAL_RESULTS_RAW'
)
SELECT path, length, modification_time, CAST(cumulative_bytes AS BIGINT) AS cumulative_bytes
FROM c WHERE cumulative_bytes <= 500000000 OR rn = 1
"""

INGEST_BACKLOG_SQL = f"""
WITH t(table_name) AS (VALUES ('ACTUARIAL_RESULTS_RAW'), ('CASHFLOW_PROJECTIONS_RAW'), ('RUN_METADATA_RAW')),
p AS (SELECT table_name, count(*) AS n, sum(length) AS b FROM ({_PENDING_SQL}) x GROUP BY 1),
l AS (SELECT table_name, max(last_load_time) AS last_load_time FROM load_history GROUP BY 1)
SELECT t.table_name, coalesce(p.n, 0) AS pending_files, CAST(coalesce(p.b, 0) AS BIGINT) AS pending_bytes, l.last_load_time
FROM t LEFT JOIN p ON t.table_name = p.table_name LEFT JOIN l ON t.table_name = l.table_name
"""


def _rows_of_pending(table: str, conformed_sql: str) -> str:
    return f"""
SELECT c.* FROM ({conformed_sql}) c
WHERE c.source_file IN (SELECT path FROM ({_PENDING_SQL}) p WHERE table_name = '{table}')
"""


LOAD_RESULTS_BATCH_SQL = _rows_of_pending("ACTUARIAL_RESULTS_RAW", CONFORMED_RESULTS_SQL)
LOAD_CASHFLOWS_BATCH_SQL = _rows_of_pending("CASHFLOW_PROJECTIONS_RAW", CONFORMED_CASHFLOWS_SQL)
FORCE_RELOAD_RESULTS_SQL = f"""
SELECT c.* FROM ({CONFORMED_RESULTS_SQL}) c
WHERE c.source_file IN (SELECT path FROM ({ROUTED_LANDING_FILES_SQL}) r WHERE table_name = 'ACTUARIAL_RESULTS_RAW')
"""

# Outcomes of the results and cashflow files in a load that takes a file whole or not at all.
RESULT_AND_CASHFLOW_OUTCOMES_SQL = " UNION ALL ".join([
    _files_all_or_nothing_sql("ACTUARIAL_RESULTS_RAW", "valuation_results", "file_row_index", REJECTED_RESULTS_SQL),
    _files_all_or_nothing_sql("CASHFLOW_PROJECTIONS_RAW", "cashflow_projections", "file_row_index", REJECTED_CASHFLOWS_SQL),
])
