"""Comparisons of liabilities against DuckDB statements, their own laws, and plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakeledger.operators.movements import cashflow_maturity
from lakeledger.plans import comparison, refine
from lakeledger.plans.inputs import Inputs
from tests.compare import assert_same_rows

CASES = [
    (comparison.scenario_impact, comparison.SCENARIO_IMPACT_SQL),
    (comparison.standard_parity, comparison.STANDARD_PARITY_SQL),
    (comparison.cashflow_maturity, comparison.CASHFLOW_MATURITY_SQL),
    (comparison.present_value_reconciliation, comparison.PRESENT_VALUE_RECONCILIATION_SQL),
]


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), root, sql)


def official_rows(spark, root) -> tuple[list, list]:
    """Reporting dates with an official run, and the first copies of that run's base results, in plain Python."""
    inputs = Inputs(spark, root)
    runs = {r.run_id: (r.run_end_ts is not None, r.run_end_ts, r.run_id) for r in inputs.latest_metadata.collect() if r.status == "COMPLETED"}
    copies: dict = {}
    for r in inputs.results.where("scenario_id = 'BASE'").collect():
        key, place = (r.run_id, r.model_point_id, r.reporting_standard), (r.file_modified_at, r.source_file, r.file_row_index)
        if key not in copies or place < copies[key][0]:
            copies[key] = place, r
    rows = [r for _, r in copies.values()]
    official: dict = {}
    for r in rows:
        if r.run_id in runs:
            best = official.setdefault(r.valuation_date, r.run_id)
            official[r.valuation_date] = max(best, r.run_id, key=runs.get)
    return sorted(official), [r for r in rows if official.get(r.valuation_date) == r.run_id]


def test_movement_between_official_runs(spark, root):
    dates, rows = official_rows(spark, root)
    sums: dict = defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        amounts = r.best_estimate_liability, r.risk_adjustment, r.contractual_service_margin, r.loss_component
        sums[r.valuation_date, r.cohort_id, r.reporting_standard] = [a + (b or 0) for a, b in zip(sums[r.valuation_date, r.cohort_id, r.reporting_standard], amounts)]
    want = set()
    for before, date in zip(dates, dates[1:]):
        for cohort, standard in {k[1:] for k in sums if k[0] in (before, date)}:
            a, b = (sums.get((d, cohort, standard), [0] * 4) for d in (before, date))
            change = [y - x for x, y in zip(a, b)]
            want.add((date, cohort, standard, before, sum(a[:3]), *change[:3], sum(b[:3]), change[3]))
    assert {tuple(r) for r in comparison.reporting_date_movement(spark, root).collect()} == want and want


def test_causes_of_movement(spark, root):
    dates, rows = official_rows(spark, root)
    held: dict = defaultdict(dict)
    for r in rows:
        amounts = r.best_estimate_liability, r.risk_adjustment, r.contractual_service_margin
        held[r.valuation_date][r.reporting_standard, r.model_point_id] = r.cohort_id, sum(a or 0 for a in amounts)
    want: dict = defaultdict(lambda: [0] * 6)
    for before, date in zip(dates, dates[1:]):
        for contract in held[before].keys() | held[date].keys():
            (old, was), (new, now) = (held[d].get(contract, (None, None)) for d in (before, date))
            book = lambda cohort, at, amount: want[date, cohort, contract[0], before].__setitem__(at, want[date, cohort, contract[0], before][at] + amount)
            if was is not None:
                book(old, 0, was)
                book(old, 2 if now is None else 3, -was)
            if now is not None:
                book(new, 5, now)
                book(new, 1 if was is None else 3, now if was is None else was)
                book(new, 4, 0 if was is None else now - was)
    found = comparison.movement_by_cause(spark, root).collect()
    assert {tuple(r) for r in found} == {(*key, *amounts) for key, amounts in want.items()} and len(found) == len(want) > 0
    assert all(r.closing_net_liability == sum(r[4:9]) for r in found)


def test_totals_by_run_add_up(spark, root):
    by_run = comparison.summarized_by_run(spark, root).persist()
    measures = ["model_point_count", "total_bel", "total_ra", "total_csm", "total_net_liability", "total_revenue", "total_expense"]
    keys = ["cohort_id", "valuation_date", "reporting_standard"]
    whole = refine.summarized_cohorts(spark, root).select(*keys, *measures)
    added = by_run.groupBy(*keys).agg(*[F.sum(m).cast(dict(whole.dtypes)[m]).alias(m) for m in measures])
    assert added.exceptAll(whole).isEmpty() and whole.exceptAll(added).isEmpty()
    assert by_run.count() == by_run.select("run_id", *keys).distinct().count()


def test_maturity_of_a_run_with_most_rows(spark):
    """Rows made up for the test: one run has a third of all series, some months come twice, others lack a result."""
    runs = F.when(F.col("s") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("r"), F.col("s")))
    months = spark.range(300).select(F.col("id").alias("s"), F.explode(F.sequence(F.lit(0), F.lit(72))).alias("projection_month"))
    amounts = [F.lit("1.00").cast("decimal(18,2)").alias(c) for c in ("premium_inflow", "claim_outflow", "expense_outflow", "investment_income", "net_cashflow")]
    flows = months.select(runs.alias("run_id"), F.concat(F.lit("p"), "s").alias("model_point_id"), "projection_month", *amounts,
                          F.lit("0.50000000").cast("decimal(12,8)").alias("discount_factor"))
    results = flows.where("projection_month = 0 and model_point_id <> 'p0'").select(
        "run_id", "model_point_id", F.lit("c").alias("cohort_id"), F.lit(0).alias("file_modified_at"), F.lit("f").alias("source_file"), F.lit(0).alias("file_row_index")
    )
    found = cashflow_maturity(flows.union(flows), results).where("run_id = 'hot'").collect()
    counts = {(r.cohort_id, r.year_band): (r.series, float(r.net_cashflow), float(r.pv_net_cashflow)) for r in found}
    assert counts == {(c, y): (n, 12.0 * n, 6.0 * n) for c, n in (("c", 99), (None, 1)) for y in range(1, 7)}
