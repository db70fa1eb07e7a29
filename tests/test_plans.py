"""Physical plan shape of the main transforms: broadcast joins, no nested loops, pushed filters."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeledger.operators import compare, monitoring, publish, summary
from lakeledger.operators.enrich import enrich_as_arrived
from lakeledger.catalog import read_input
from lakeledger.plans.inputs import Inputs
from lakeledger.sources import conform

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return Inputs(spark, f"{data_root}/sf0.01")


def test_validation_is_narrow(spark, data_root):
    plan = _plan(conform.conform_results(read_input(spark, f"{data_root}/sf0.01", "valuation_results")))
    assert "Exchange" not in plan and "Join" not in plan


def test_enrichment_broadcasts_metadata(inputs):
    for df in (inputs.enriched, enrich_as_arrived(inputs.results, inputs.metadata, inputs.metadata_line_count)):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert not any(op in plan for op in FORBIDDEN)


def test_summary_aggregates_partially(inputs):
    plan = _plan(summary.cohort_summary(inputs.enriched))
    assert plan.count("HashAggregate") >= 2
    assert not any(op in plan for op in FORBIDDEN)


@pytest.mark.parametrize("build", [
    lambda i: compare.compare_runs(i.enriched),
    lambda i: publish.entitled_rows(publish.detail_view(i.enriched), i.table("entitlements"), "REINSURER_NORTH"),
    lambda i: publish.share_by_consumer(summary.cohort_summary(i.enriched), i.table("entitlements")),
    lambda i: monitoring.budget_alerts(i.table("warehouse_metering")),
])
def test_no_nested_loops_or_python(inputs, build):
    plan = _plan(build(inputs))
    assert not any(op in plan for op in FORBIDDEN)


def test_report_filters_reach_the_scan(inputs):
    plan = _plan(monitoring.hourly_credits(inputs.table("warehouse_metering"), dt.datetime(2027, 1, 1)))
    assert "PushedFilters: [IsNotNull(warehouse_name), IsNotNull(start_time), StringStartsWith(warehouse_name,ACTUARIAL)" in plan
    assert "ReadSchema: struct<account_name:string,warehouse_name:string,start_time:timestamp_ntz,credits_used" in plan


def test_listing_never_reads_file_contents(spark, data_root):
    from lakeledger.sources.landing import list_directory

    plan = _plan(list_directory(spark, f"{data_root}/sf0.001"))
    assert "FileScan binaryFile [path" in plan and "content" not in plan
