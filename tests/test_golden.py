"""Hand-built cases for NULLs, zero divisors, rounding, CSV quirks, merges, caps and levels.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeledger.operators import monitoring
from lakeledger.operators.cashflows import project_cashflows
from lakeledger.operators.compare import compare_runs
from lakeledger.operators.enrich import enrich
from lakeledger.operators.publish import entitled_rows
from lakeledger.operators.summary import cohort_summary
from lakeledger.sources import conform, metadata
from lakeledger.sources.landing import files_to_load, route
from lakeledger.storage import merge_by_key
from lakeledger.functions.running import running_total

D = Decimal
RESULT_DDL = (
    "run_id string, scenario_id string, model_point_id string, cohort_id string, valuation_date string, "
    "reporting_standard string, present_value_future_cashflows double, contractual_service_margin double, "
    "loss_component double, risk_adjustment double, best_estimate_liability double, insurance_revenue double, "
    "insurance_service_expense double, source_file string, file_modified_at timestamp_ntz, file_row_index bigint"
)
LINES_DDL = "source_file string, file_modified_at timestamp_ntz, line_number bigint, line string"
T0 = dt.datetime(2026, 1, 1)


def _result(i, run, pv, csm, ra, bel, date="2025-12-31", **kw):
    row = dict(run_id=run, scenario_id="BASE", model_point_id=f"MP-{i}", cohort_id="C1", valuation_date=date,
               reporting_standard="IFRS17", present_value_future_cashflows=pv, contractual_service_margin=csm,
               loss_component=0.0, risk_adjustment=ra, best_estimate_liability=bel, insurance_revenue=1.0,
               insurance_service_expense=0.5, source_file="f1", file_modified_at=T0, file_row_index=i)
    row.update(kw)
    return row


def _df(spark, rows, ddl):
    cols = [c.split()[0] for c in ddl.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ddl)


def _meta_lines(spark, lines, path="m1.csv", when=T0):
    return spark.createDataFrame([(path, when, i + 1, text) for i, text in enumerate(lines)], LINES_DDL)


HEADER = "RUN_ID,RUN_START_TS,RUN_END_TS,STATUS,MODEL_VERSION,SCENARIO_COUNT,MODEL_POINT_COUNT,NODE_COUNT,TOTAL_COMPUTE_SECONDS"


@pytest.fixture()
def golden(spark):
    rows = [
        _result(1, "RUN-001", 1000.0, 100.0, 50.0, 900.0),
        _result(2, "RUN-001", 0.0, 10.0, None, 20.0),
        _result(3, "RUN-001", 200.0, 0.01, 1.0, 2.0),
        _result(4, "RUN-001", None, None, None, None),
        _result(5, "RUN-002", 300.0, 100.0, 5.0, 250.0),
    ]
    results = conform.conform_results(_df(spark, rows, RESULT_DDL))
    lines = _meta_lines(spark, [HEADER, "RUN-001,2026-01-01T00:00:00Z,,COMPLETED,v1,1,4,8,100"])
    meta = metadata.accepted(metadata.check_by_header(lines))
    return enrich(results, meta)


def test_enrichment_metrics(golden):
    got = {r.model_point_id: (r.net_liability, r.csm_ratio, r.run_status) for r in golden.collect()}
    assert got == {
        "MP-1": (D("1050.00"), D("0.1000"), "COMPLETED"),
        "MP-2": (D("30.00"), None, "COMPLETED"),
        "MP-3": (D("3.01"), D("0.0001"), "COMPLETED"),
        "MP-4": (D("0.00"), None, "COMPLETED"),
        "MP-5": (D("355.00"), D("0.3333"), None),
    }


def test_summary_and_comparison(golden):
    s = cohort_summary(golden).collect()
    assert len(s) == 1
    r = s[0]
    assert (r.model_point_count, r.total_bel, r.total_ra, r.total_csm, r.total_net_liability, r.avg_csm_ratio) == (
        5, D("1172.00"), D("56.00"), D("210.01"), D("1438.01"), D("0.1445"))
    c = compare_runs(golden).collect()
    assert [(x.run_id_a, x.run_id_b, x.delta_bel, x.delta_csm, x.delta_net_liability) for x in c] == [
        ("RUN-001", "RUN-002", D("-672.00"), D("-10.01"), D("-728.01"))]


def test_mean_ratio_rounds_once(spark):
    # 10,000 ratios of 0.0001 among 20,001 rows: the exact mean 0.49998 basis points rounds to 0.0000.
    rows = [(F"C", D("0.0001")) for _ in range(10000)] + [("C", D("0.0000")) for _ in range(10001)]
    df = spark.createDataFrame(rows, "cohort_id string, csm_ratio decimal(8,4)")
    from lakeledger.functions.money import mean_half_up
    got = df.groupBy("cohort_id").agg(mean_half_up(F.sum("csm_ratio"), F.count("csm_ratio")).alias("m")).first().m
    assert got == D("0.0000")


def test_result_checks(spark):
    rows = [
        _result(1, None, 1.0, 1.0, 1.0, 1.0),
        _result(2, "R", 1.0, 1.0, 1.0, 1.0, date="2025-02-30"),
        _result(3, "R", 1.0, 1.0, 1.0, 1.0, date=" 2025-12-31"),
        _result(4, "R", float("nan"), 1.0, 1.0, 1.0),
        _result(5, "R", 1.0, 1.0, 1.0, 1.5e17),
        _result(6, "R", 0.01, 100.0, 1.0, 1.0),
        _result(7, "R", 0.004, 100.0, 1.0, 1.0),
        _result(8, "R", 1.0, 1.0, 1.0, 1.0, date=None),
        _result(9, "R", 2.675, 1.005, 1.0, 9999999999999998.0),
    ]
    raw = _df(spark, rows, RESULT_DDL)
    rejects = sorted((r.file_row_index, r.column_name, r.error) for r in conform.reject_results(raw).collect())
    assert rejects == [
        (1, "run_id", "null"),
        (2, "valuation_date", "bad_date"),
        (3, "valuation_date", "bad_date"),
        (4, "present_value_future_cashflows", "bad_number"),
        (5, "best_estimate_liability", "bad_number"),
        (6, "csm_ratio", "ratio_overflow"),
        (8, "valuation_date", "null"),
    ]
    good = {r.file_row_index: r for r in conform.conform_results(raw).collect()}
    assert sorted(good) == [7, 9]
    assert good[9].present_value_future_cashflows == D("2.68")
    assert good[9].contractual_service_margin == D("1.01")
    assert good[9].best_estimate_liability == D("9999999999999998.00")


def test_csv_fields_and_binding(spark):
    lines = _meta_lines(spark, [
        "\ufeff run_id ,STATUS,RUN_START_TS,MODEL_VERSION,NODE_COUNT,EXTRA\r",
        'R1,COMPLETED,2026-01-02T03:04:05Z,"p,q",8,x\r',
        'R2,failed,2026-01-02 03:04:05,"say ""hi""",NA,x',
        "R3,COMPLETED,2026-01-02T03:04:05+02:00,N/A,null,x",
        "",
        "R4,COMPLETED,2026-01-02T03:04:05,v1,abc,x",
        "R5,COMPLETED,2026-01-02T03:04:05,v1,1000000,x",
        "R6,COMPLETED,2026-01-02T03:04:05,v1,8",
        'R7,,2026-01-02T03:04:05,"NULL",8,x',
    ])
    checked = metadata.check_by_header(lines)
    good = {r.run_id: r for r in metadata.accepted(checked).collect()}
    assert sorted(good) == ["R1", "R2", "R3"]
    assert good["R1"].model_version == "p,q" and good["R1"].node_count == 8
    assert good["R1"].run_start_ts == dt.datetime(2026, 1, 2, 3, 4, 5)
    assert good["R2"].model_version == 'say "hi"' and good["R2"].node_count is None and good["R2"].status == "failed"
    assert good["R3"].model_version == "N/A" and good["R3"].run_start_ts == dt.datetime(2026, 1, 2, 1, 4, 5)
    problems = sorted((r.line_number, r.column_name or "", r.error) for r in metadata.problems(checked).collect())
    assert problems == [(6, "node_count", "bad_integer"), (7, "node_count", "bad_integer"), (8, "", "field_count"),
                        (9, "status", "null")]


def test_positional_and_lenient(spark):
    lines = _meta_lines(spark, [
        "ignored header",
        "R1,2026-01-02T03:04:05Z,,COMPLETED,N/A,1,2,3,4",
        "R2,2026-01-02T03:04:05Z,,COMPLETED,v1,1,2,3,4,extra",
        "R3,2026-01-02T03:04:05Z,,COMPLETED",
        "R4,2026-01-02T03:04:05Z",
    ])
    strict = {r.run_id: r for r in metadata.accepted(metadata.check_by_position(lines)).collect()}
    assert sorted(strict) == ["R1"] and strict["R1"].model_version == "N/A"
    lenient = {r.run_id: r for r in metadata.accepted(metadata.check_by_position(lines, lenient=True)).collect()}
    assert sorted(lenient) == ["R1", "R2", "R3"] and lenient["R1"].model_version is None
    assert lenient["R2"].total_compute_seconds == 4 and lenient["R3"].node_count is None


def test_discount_factors(spark):
    points = spark.createDataFrame([("R", "MP")], "run_id string, model_point_id string")
    got = {r.projection_month: r.discount_factor for r in project_cashflows(points).filter(
        F.col("projection_month").isin(1, 12, 360)).collect()}
    assert got == {1: D("0.99673694"), 12: D("0.96153846"), 360: D("0.30831867")}


def test_budget_levels(spark):
    rows = [("A", "ACTUARIAL_INGEST_WH", dt.datetime(2024, 1, 1, h), D(c)) for h, c in ((0, "40"), (1, "40"), (2, "35"))]
    df = spark.createDataFrame(rows, "account_name string, warehouse_name string, start_time timestamp_ntz, credits_used decimal(18,6)")
    got = sorted((r.level_pct, r.crossed_at.hour, r.action) for r in monitoring.budget_alerts(df).collect())
    assert got == [(50, 1, "NOTIFY"), (75, 1, "NOTIFY"), (90, 2, "NOTIFY"), (100, 2, "SUSPEND"), (110, 2, "SUSPEND_IMMEDIATE")]


def test_upsert(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    merged = merge_by_key(target, source, ["k"])
    assert sorted(map(tuple, merged.collect())) == [("a", 1), ("b", 3), ("c", 4)]
    again = merge_by_key(merged, source, ["k"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    with pytest.raises(ValueError):
        merge_by_key(target, spark.createDataFrame([("b", 3), ("b", 5)], "k string, v int"), ["k"])


def test_file_choice_under_cap(spark):
    listing = spark.createDataFrame([
        ("x/actuarial_results_1.parquet", 600, T0), ("x/actuarial_results_2.parquet", 100, T0 + dt.timedelta(1)),
        ("x/actuarial_results_3.parquet", 100, T0 + dt.timedelta(2)), ("x/actuarial_results_4.parquet.tmp", 1, T0),
        ("x/ACTUARIAL_RESULTS_5.PARQUET", 1, T0),
    ], "path string, length bigint, modification_time timestamp_ntz")
    history = spark.createDataFrame([], "table_name string, file string, status string")
    routed = route(listing)
    assert routed.count() == 3
    capped = [r.path for r in files_to_load(routed, history, "ACTUARIAL_RESULTS_RAW", size_limit=500).collect()]
    assert capped == ["x/actuarial_results_1.parquet"]
    all_files = files_to_load(routed, history, "ACTUARIAL_RESULTS_RAW", size_limit=0).orderBy("modification_time").collect()
    assert [r.cumulative_bytes for r in all_files] == [600, 700, 800]


def test_running_total_matches_prefix_sums(spark):
    rows = [(i, (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.c for r in running_total(df, ["k"], "v", "c", partitions=7).collect()}
    total = 0
    for k, v in rows:
        total += v
        assert got[k] == total


def test_entitlements(spark):
    rows = spark.createDataFrame(
        [("IFRS17", "C1", 1), ("IFRS17", "C2", 2), ("USGAAP", "C1", 3), ("IFRS 17", "C1", 4)],
        "reporting_standard string, cohort_id string, v int",
    )
    grants = spark.createDataFrame(
        [("N", "IFRS17", "C1"), ("N", "IFRS17", "C1"), ("N", "USGAAP", None), ("N", "USGAAP", "C1"), ("S", "ifrs17", None)],
        "consumer string, reporting_standard string, cohort_id string",
    )
    assert sorted(r.v for r in entitled_rows(rows, grants, "N").collect()) == [1, 3]
    assert entitled_rows(rows, grants, "S").count() == 0
    assert entitled_rows(rows, grants, "nobody").count() == 0


def test_next_value_pairs_sorted_distinct_values(spark):
    from lakeledger.functions.running import next_value

    values = [f"R{i:03d}" for i in (5, 1, 9, 3, 3, 7, 11, 2)]
    df = spark.createDataFrame([(v,) for v in values], "run_id string")
    got = {r.run_id: r.nxt for r in next_value(df, "run_id", "nxt", partitions=5).collect()}
    ordered = sorted(set(values))
    assert got == {a: b for a, b in zip(ordered, ordered[1:] + [None])}


def test_only_one_trailing_cr_is_dropped(spark):
    from lakeledger.functions.csvline import strip_line

    # Made-up lines: two trailing CRs keep one; a CR inside a line stays.
    df = spark.createDataFrame([("a\r\r",), ("a\rb\r",), ("x",)], "line string")
    got = [r[0] for r in df.select(strip_line(F.col("line"), F.lit(False))).collect()]
    assert got == ["a\r", "a\rb", "x"]


def test_patterns_reject_trailing_newlines(spark):
    from lakeledger.functions.times import parse_date, parse_utc_timestamp

    # Made-up values with a trailing line feed.
    df = spark.createDataFrame([("2025-12-31\n", "2026-01-02T03:04:05Z\n")], "d string, t string")
    r = df.select(parse_date(F.col("d")).alias("d"), parse_utc_timestamp(F.col("t")).alias("t")).first()
    assert r.d is None and r.t is None


def test_broadcast_only_within_budget(spark):
    from lakeledger.functions.joins import broadcast_if_small

    df = spark.createDataFrame([("a", 1)], "k string, v long")
    small = broadcast_if_small(df, row_bound=1)
    big = broadcast_if_small(df, row_bound=10**9)
    assert "broadcast" in small._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in big._jdf.queryExecution().logical().toString().lower()


def test_summary_view_follows_new_versions(spark):
    import tempfile

    from lakeledger.layers import merge_summary, publish_summary
    from lakeledger.storage import Lakehouse

    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="view-"))
    row = ("C1", dt.date(2025, 12, 31), "IFRS17", 1, D("1.00"), D("1.00"), D("1.00"), D("3.00"), D("0.1000"), D("1.00"), D("1.00"))
    ddl = ("cohort_id string, valuation_date date, reporting_standard string, model_point_count bigint, total_bel decimal(18,2), "
           "total_ra decimal(18,2), total_csm decimal(18,2), total_net_liability decimal(18,2), avg_csm_ratio decimal(8,4), "
           "total_revenue decimal(18,2), total_expense decimal(18,2)")
    merge_summary(lake, spark.createDataFrame([row], ddl))
    view = publish_summary(lake)
    assert spark.table(view).count() == 1
    merge_summary(lake, spark.createDataFrame([("C2",) + row[1:]], ddl))
    assert sorted(r.cohort_id for r in spark.table(view).collect()) == ["C1", "C2"]
    assert "_updated_at" not in spark.table(view).columns
