"""Metadata parsing, enrichment and summaries against the plain-Python model."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from lakeledger.plans import raw, refine
from lakeledger.plans.raw import CONFORMED_RESULTS_SQL
from tests import model
from tests.compare import _norm

FOLDERS = ["sf0.01", "odd"]


def _lines(root):
    con = duckdb.connect()
    rows = con.execute(f"SELECT * FROM read_parquet('{root}/run_metadata_lines.parquet')").fetchall()
    cols = [d[0] for d in con.description]
    return [dict(zip(cols, r)) for r in rows]


def _results(root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW valuation_results AS SELECT * FROM read_parquet('{root}/valuation_results.parquet')")
    rows = con.execute(CONFORMED_RESULTS_SQL).fetchall()
    cols = [d[0] for d in con.description]
    return [dict(zip(cols, r)) for r in rows]


def _bag(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def _spark_bag(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("mode,job", [("header", raw.metadata_by_header), ("position", raw.metadata_by_position),
                                      ("lenient", raw.metadata_lenient)])
def test_metadata_binding(spark, data_root, folder, mode, job):
    root = f"{data_root}/{folder}"
    want, _ = model.parse(_lines(root), mode)
    df = job(spark, root)
    assert _spark_bag(df) == _bag(want, df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_metadata_problems(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    _, want = model.parse(_lines(root), "header")
    got = Counter(tuple(r) for r in raw.validate_metadata_files(spark, root).collect())
    assert got == Counter(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_metadata(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows, _ = model.parse(_lines(root), "header")
    latest = {}
    for r in sorted(rows, key=lambda r: (r["file_modified_at"], r["source_file"], r["line_number"])):
        latest[r["run_id"]] = r
    df = raw.latest_metadata(spark, root)
    assert _spark_bag(df) == _bag(latest.values(), df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_enrich_and_summary(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    meta, _ = model.parse(_lines(root), "header")
    enriched = model.enrich(_results(root), meta)
    df = refine.enriched_results(spark, root)
    assert _spark_bag(df) == _bag(enriched, df.columns)
    summary = refine.summarized_cohorts(spark, root)
    assert _spark_bag(summary) == _bag(model.summary(enriched), summary.columns)
    keys = ("run_id", "scenario_id", "cohort_id", "valuation_date", "reporting_standard")
    by_scenario = refine.summarized_by_scenario(spark, root)
    assert _spark_bag(by_scenario) == _bag(model.summary(enriched, keys), by_scenario.columns)


from collections import defaultdict
from decimal import Decimal

from lakeledger.plans import publication, quality, streams


def _inputs(root):
    meta, _ = model.parse(_lines(root), "header")
    results = _results(root)
    return results, meta


def _latest(meta):
    latest = {}
    for r in sorted(meta, key=lambda r: (r["file_modified_at"], r["source_file"], r["line_number"])):
        latest[r["run_id"]] = r
    return latest


@pytest.mark.parametrize("folder", FOLDERS)
def test_compare_runs(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    results, meta = _inputs(root)
    enriched = model.enrich(results, meta)
    runs = sorted({e["run_id"] for e in enriched})
    sums = defaultdict(lambda: [Decimal(0)] * 3)
    for e in enriched:
        s = sums[(e["run_id"], e["cohort_id"], e["reporting_standard"])]
        for i, c in enumerate(("best_estimate_liability", "contractual_service_margin", "net_liability")):
            s[i] += e[c] or Decimal(0)
    want = []
    for a, b in zip(runs, runs[1:]):
        groups = {(c, s) for (r, c, s) in sums if r in (a, b)}
        for c, s in groups:
            sa, sb = sums.get((a, c, s), [Decimal(0)] * 3), sums.get((b, c, s), [Decimal(0)] * 3)
            want.append({"run_id_a": a, "run_id_b": b, "cohort_id": c, "reporting_standard": s,
                         "delta_bel": sb[0] - sa[0], "delta_csm": sb[1] - sa[1], "delta_net_liability": sb[2] - sa[2]})
    df = refine.compared_runs(spark, root)
    assert _spark_bag(df) == _bag(want, df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_checks(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    results, meta = _inputs(root)
    latest = _latest(meta)
    by_run = defaultdict(list)
    for r in results:
        by_run[r["run_id"]].append(r)
    want = []
    for run, m in latest.items():
        rows = by_run.get(run, [])
        keys = len({(r["scenario_id"], r["model_point_id"], r["reporting_standard"]) for r in rows})
        scen = len({r["scenario_id"] for r in rows})
        dr, ds = m["model_point_count"], m["scenario_count"]
        parts = [None if dr is None else keys == dr, None if ds is None else scen == ds]
        complete = False if False in parts else (None if None in parts else True)
        want.append({"run_id": run, "status": m["status"], "declared_rows": dr, "actual_rows": len(rows),
                     "actual_keys": keys, "declared_scenarios": ds, "actual_scenarios": scen, "complete": complete})
    df = quality.run_completeness(spark, root)
    assert _spark_bag(df) == _bag(want, df.columns)

    meta_runs = {m["run_id"] for m in meta}
    orphans = [{"run_id": run, "result_rows": len(rows), "files": len({r["source_file"] for r in rows}),
                "first_arrival": min(r["file_modified_at"] for r in rows), "last_arrival": max(r["file_modified_at"] for r in rows)}
               for run, rows in by_run.items() if run not in meta_runs]
    df = quality.orphan_results_by_run(spark, root)
    assert _spark_bag(df) == _bag(orphans, df.columns)

    first_meta = {}
    for m in meta:
        first_meta[m["run_id"]] = min(first_meta.get(m["run_id"], m["file_modified_at"]), m["file_modified_at"])
    late = []
    for run, rows in by_run.items():
        if run in first_meta:
            fr = min(r["file_modified_at"] for r in rows)
            if first_meta[run] > fr:
                late.append({"run_id": run, "first_results_at": fr, "first_metadata_at": first_meta[run],
                             "rows_before_metadata": sum(1 for r in rows if r["file_modified_at"] < first_meta[run])})
    df = quality.late_metadata_runs(spark, root)
    assert _spark_bag(df) == _bag(late, df.columns)

    per_run = defaultdict(list)
    for m in meta:
        per_run[m["run_id"]].append(m)
    dup = [{"run_id": run, "metadata_rows": len(ms), "files": len({m["source_file"] for m in ms}),
            "distinct_statuses": len({m["status"] for m in ms}), "latest_status": latest[run]["status"]}
           for run, ms in per_run.items() if len(ms) > 1]
    df = quality.duplicate_run_metadata(spark, root)
    assert _spark_bag(df) == _bag(dup, df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_consumer_share(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    results, meta = _inputs(root)
    summary = model.summary(model.enrich(results, meta))
    grants = duckdb.connect().execute(
        f"SELECT DISTINCT consumer, reporting_standard, cohort_id FROM read_parquet('{root}/entitlements.parquet')"
    ).fetchall()
    want = set()
    for consumer, std, cohort in grants:
        for s in summary:
            if s["reporting_standard"] == std and (cohort is None or cohort == s["cohort_id"]):
                want.add((consumer, s["cohort_id"], s["valuation_date"], s["reporting_standard"]))
    rows = {(s["cohort_id"], s["valuation_date"], s["reporting_standard"]): s for s in summary}
    want_rows = [{"consumer": c, **rows[k[1:]]} for c, *rest in want for k in [(c, *rest)]]
    df = publication.consumer_share(spark, root)
    assert _spark_bag(df) == _bag(want_rows, df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_enrichment_as_arrived(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    results, meta = _inputs(root)
    want = []
    for r in results:
        seen = [m for m in meta if m["run_id"] == r["run_id"] and m["file_modified_at"] <= r["file_modified_at"]]
        want.extend(model.enrich([r], seen))
    df = streams.enrich_results_stream(spark, root)
    assert _spark_bag(df) == _bag(want, df.columns)
    summary = streams.maintain_summary_stream(spark, root)
    assert _spark_bag(summary) == _bag(model.summary(want), summary.columns)


from lakeledger.plans import loading, refine as refine_jobs


def _pending(root, table, pattern):
    con = duckdb.connect()
    return {r[0] for r in con.execute(
        f"SELECT path FROM read_parquet('{root}/landing_files.parquet') l WHERE regexp_full_match(path, '{pattern}') "
        f"AND NOT EXISTS (SELECT 1 FROM read_parquet('{root}/load_history.parquet') h WHERE h.table_name = '{table}' "
        "AND h.file = l.path AND h.status IN ('LOADED', 'PARTIALLY_LOADED'))").fetchall()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_metadata_loads_and_checks(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    lines = _lines(root)
    pending = _pending(root, "RUN_METADATA_RAW", ".*run_metadata.*[.]csv")
    positional, _ = model.parse([r for r in lines if r["source_file"] in pending], "position")
    df = loading.load_run_metadata_batch(spark, root)
    assert _spark_bag(df) == _bag(positional, df.columns)

    newest = max((r["file_modified_at"], r["source_file"]) for r in lines)[1]
    _, problems = model.parse([r for r in lines if r["source_file"] == newest], "header")
    assert Counter(tuple(r) for r in raw.last_metadata_load_errors(spark, root).collect()) == Counter(problems)

    accepted, _ = model.parse(lines, "header")
    counts = {r.table_name: r.row_count for r in raw.raw_row_counts(spark, root).collect()}
    assert counts["RUN_METADATA_RAW"] == len(accepted)
    assert counts["ACTUARIAL_RESULTS_RAW"] == len(_results(root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximations_within_bounds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    results, meta = _inputs(root)
    groups = defaultdict(set)
    rows = Counter()
    for r in results:
        k = (r["cohort_id"], r["valuation_date"], r["reporting_standard"])
        groups[k].add(r["model_point_id"])
        rows[k] += 1
    for r in refine_jobs.distinct_points_approx(spark, root).collect():
        k = (r.cohort_id, r.valuation_date, r.reporting_standard)
        exact = len(groups[k])
        assert r.result_rows == rows[k]
        assert abs(r.approx_model_points - exact) <= (2 if exact < 40 else 0.05 * exact)
    ratios = defaultdict(list)
    for e in model.enrich(results, meta):
        if e["csm_ratio"] is not None:
            ratios[(e["cohort_id"], e["reporting_standard"])].append(e["csm_ratio"])
    import math
    for r in refine_jobs.ratio_quantiles_approx(spark, root).collect():
        values = sorted(ratios[(r.cohort_id, r.reporting_standard)])
        n = len(values)
        assert r.n_ratios == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - target) <= slack for k in ranks), (q, v, target)


@pytest.mark.parametrize("folder", FOLDERS)
def test_unfinished_runs(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    results, meta = _inputs(root)
    latest = _latest(meta)
    by_run = defaultdict(list)
    for r in results:
        by_run[r["run_id"]].append(r)
    want = [{"run_id": run, "status": latest[run]["status"], "result_rows": len(rows),
             "files": len({r["source_file"] for r in rows}), "first_arrival": min(r["file_modified_at"] for r in rows),
             "last_arrival": max(r["file_modified_at"] for r in rows)}
            for run, rows in by_run.items() if run in latest and latest[run]["status"] != "COMPLETED"]
    df = quality.unfinished_run_results(spark, root)
    assert _spark_bag(df) == _bag(want, df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flagship_publishes_the_summary(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    results, meta = _inputs(root)
    df = loading.cohort_net_liability_end_to_end(spark, root)
    assert _spark_bag(df) == _bag(model.summary(model.enrich(results, meta)), df.columns)
