"""Values of published details, standing loads and backfills, computed anew from the input tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeledger.plans import loading, publication, quality, streams
from lakeledger.plans.inputs import Inputs
from lakeledger.plans.raw import REJECTED_CASHFLOWS_SQL, REJECTED_RESULTS_SQL
from lakeledger.schemas import METADATA_TABLE, RESULT_COLUMNS
from lakeledger.sources.landing import pending_files, route
from tests.compare import assert_same_rows, rows_of_duckdb

AMOUNTS = ("best_estimate_liability", "risk_adjustment", "contractual_service_margin")


def same(one, other) -> bool:
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_details_are_the_results_with_their_liability(spark, small):
    found = publication.published_detail_view(spark, small).persist()
    inputs = Inputs(spark, small)
    lines = inputs.metadata.groupBy("run_id").count()
    # A result appears once for each metadata line of its run, and once without any.
    copies = F.explode(F.sequence(F.lit(1), F.coalesce("count", F.lit(1)).cast("int")))
    want = inputs.results.join(lines, "run_id", "left").select(*RESULT_COLUMNS, copies.alias("copy")).drop("copy")
    assert same(found.select(*RESULT_COLUMNS), want)
    for row in found.collect():
        assert row.net_liability == sum(row[c] or 0 for c in AMOUNTS) or any(row[c] is None for c in AMOUNTS)
    allowed = publication.detail_for_standards(spark, small, ("USGAAP",))
    assert same(allowed, found.where(F.col("reporting_standard") == "USGAAP")) and not allowed.isEmpty()


def test_compute_by_model_version(spark, small):
    want: dict = {}
    for run in Inputs(spark, small).latest_metadata.collect():
        want.setdefault(run.model_version, []).append(run)
    total = lambda runs, c: sum(r[c] for r in runs if r[c] is not None) if any(r[c] is not None for r in runs) else None
    outcome = lambda runs, status: sum(r.status == status for r in runs)
    assert {r.model_version: tuple(r)[1:] for r in quality.run_compute_by_model_version(spark, small).collect()} == {
        version: (len(runs), outcome(runs, "COMPLETED"), outcome(runs, "FAILED"), total(runs, "total_compute_seconds"), total(runs, "node_count"))
        for version, runs in want.items()
    }


def test_cashflows_that_land_are_loaded(spark, small):
    assert_same_rows(streams.ingest_cashflows_stream(spark, small), small, loading.LOAD_CASHFLOWS_BATCH_SQL)


def test_metadata_that_lands_is_loaded(spark, small):
    inputs = Inputs(spark, small)
    files = pending_files(route(inputs.table("landing_files")), inputs.table("load_history"), METADATA_TABLE)
    want = inputs.metadata.join(files.select(F.col("path").alias("source_file")), "source_file", "left_semi")
    found = streams.ingest_run_metadata_stream(spark, small)
    assert same(found, want.select(found.columns))


@pytest.mark.parametrize(
    "table, loaded, rejected",
    [
        ("ACTUARIAL_RESULTS_RAW", loading.LOAD_RESULTS_BATCH_SQL, REJECTED_RESULTS_SQL),
        ("CASHFLOW_PROJECTIONS_RAW", loading.LOAD_CASHFLOWS_BATCH_SQL, REJECTED_CASHFLOWS_SQL),
    ],
)
def test_backfill_counts(backfill, small, table, loaded, rejected):
    pending = f"SELECT file FROM ({loading.RESULT_AND_CASHFLOW_OUTCOMES_SQL}) o WHERE table_name = '{table}'"
    sql = f"""SELECT (SELECT count(*) FROM ({pending}) p) AS files, (SELECT count(*) FROM ({loaded}) l) AS loaded,
                     (SELECT count(DISTINCT (source_file, file_row_index)) FROM ({rejected}) r WHERE source_file IN ({pending})) AS rejected"""
    assert [backfill[table]] == list(rows_of_duckdb(small, sql, ["files", "loaded", "rejected"]))


@pytest.fixture(scope="module")
def backfill(spark, small):
    return {r.table_name: tuple(r)[1:] for r in streams.backfill_landing_once(spark, small).collect()}
