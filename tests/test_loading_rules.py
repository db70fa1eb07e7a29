"""Replays, aborts, odd names and values in loads and publications. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeledger.functions.running import next_value, running_total
from lakeledger.layers import merge_summary, publish_summary
from lakeledger.operators.enrich import enrich_as_arrived
from lakeledger.operators.publish import write_shares
from lakeledger.schemas import RESULT_AMOUNTS, RESULT_IDS, SUMMARY_DDL
from lakeledger.session import apply_job_conf
from lakeledger.sources.files import parquet_footers, result_files_reader
from lakeledger.sources.landing import list_directory
from lakeledger.sources.loader import RESULTS, LoadAborted, committed_rows, load_history, load_new_files, rows_of
from lakeledger.storage import Lakehouse
from lakeledger.streaming.refresh import DerivedTables

ARRIVED = dt.datetime(2025, 1, 1)


def _landing(spark, folder: str, ids: list[str], name: str = "actuarial results") -> None:
    """One results file per run id, in a folder with a blank in its name."""
    values = {"valuation_date": "2025-01-01", "reporting_standard": "IFRS17"}
    for run in ids:
        row = [run if c == "run_id" else values.get(c, "x") for c in RESULT_IDS] + [1.0] * len(RESULT_AMOUNTS)
        columns = [f"{c} string" for c in RESULT_IDS] + [f"{c} double" for c in RESULT_AMOUNTS]
        frame = spark.createDataFrame([tuple(row)], ", ".join(columns))
        frame.repartition(1).write.mode("append").parquet(f"{folder}/actuarial_results {name}")


@pytest.fixture
def lake(spark):
    apply_job_conf(spark)
    return Lakehouse(spark, tempfile.mkdtemp(prefix="rules-") + "/lake")


def test_file_names_with_blanks_are_counted(spark, lake):
    landing = tempfile.mkdtemp(prefix="a+b c-")
    _landing(spark, landing, ["r1", "r2"])
    load_new_files(lake, RESULTS, list_directory(spark, landing), result_files_reader(spark), 1)
    history = load_history(lake).filter("file like '%.parquet'").select("rows_parsed", "rows_loaded", "status").collect()
    assert [tuple(r) for r in history] == [(1, 1, "LOADED")] * 2


def test_replay_without_rows_removes_the_first_attempt(spark, lake):
    rows = spark.range(3)
    lake.append("silver", "t", rows, 1)
    lake.append("silver", "t", rows, 2)
    lake.append("silver", "t", rows.limit(0), 1)
    assert {r.load_id for r in lake.read("silver", "t").collect()} == {2}


def test_abort_writes_nothing(spark, lake):
    landing = tempfile.mkdtemp(prefix="abort-")
    _landing(spark, landing, ["r1", None])
    listing = list_directory(spark, landing)
    with pytest.raises(LoadAborted):
        load_new_files(lake, RESULTS, listing, result_files_reader(spark), 1, on_error="abort")
    assert load_history(lake).isEmpty()
    assert load_new_files(lake, RESULTS, listing, result_files_reader(spark), 1).count() == 1


def test_unknown_file_store_stops_the_load(spark):
    with pytest.raises(ValueError, match="gopher"):
        parquet_footers(spark, ["gopher://store/a.parquet"])


def test_forced_reload_is_enriched_once_per_load(spark, lake):
    landing = tempfile.mkdtemp(prefix="force-")
    _landing(spark, landing, ["r1"])
    for load in (1, 2):
        load_new_files(lake, RESULTS, list_directory(spark, landing), result_files_reader(spark), load, force=True)
    nothing = _metadata(spark, [])
    rows = enrich_as_arrived(committed_rows(lake, RESULTS), nothing, carry=["load_id"])
    assert sorted(r.load_id for r in rows.collect()) == [1, 2]


def _metadata(spark, lines: list[tuple[str, int]]):
    rows = [(run, "v1", "COMPLETED", 5, "meta.csv", n, ARRIVED) for run, n in lines]
    return spark.createDataFrame(
        rows,
        "run_id string, model_version string, status string, total_compute_seconds long, source_file string, "
        "line_number long, file_modified_at timestamp_ntz",
    )


def test_refresh_keeps_earlier_files_and_empty_run_ids(spark, lake):
    landing = tempfile.mkdtemp(prefix="delta-")
    _landing(spark, landing, ["", "007", "late"])
    results = load_new_files(lake, RESULTS, list_directory(spark, landing), result_files_reader(spark), 1)
    tables = DerivedTables(lake)
    first, second = _metadata(spark, [("", 1), ("007", 2)]), _metadata(spark, [("late", 3), ("007", 4)])
    tables.refresh_enriched(results, results.limit(0), first, first, 0)
    files = set(spark.read.parquet(lake.path("silver", "results_enriched_dt")).inputFiles())
    for _ in range(2):  # the second time is a replay
        tables.refresh_enriched(results.limit(0), results, second, first.unionByName(second), 1)
        tables.refresh_summary(1)
    assert files <= set(spark.read.parquet(lake.path("silver", "results_enriched_dt")).inputFiles())
    found = sorted((r.run_id, r.meta_line_number) for r in tables.enriched().collect())
    assert found == [("", 1), ("007", 2), ("007", 4), ("late", 3)]
    assert tables.summary().agg(F.sum("model_point_count")).first()[0] == 4


def test_shares_keep_consumer_names_as_text(spark):
    shares = spark.createDataFrame([("007", 1), ("", 2)], "consumer string, n int")
    back = write_shares(shares, tempfile.mkdtemp(prefix="share-") + "/a")
    assert sorted(map(tuple, back.collect())) == [("", 2), ("007", 1)]
    assert write_shares(shares.limit(0), tempfile.mkdtemp(prefix="share-") + "/b").collect() == []


def test_views_are_seen_by_other_sessions(spark, lake):
    merge_summary(lake, spark.createDataFrame([], SUMMARY_DDL))
    assert spark.newSession().table(publish_summary(lake)).count() == 0


def test_running_totals_of_many_wide_rows(spark):
    rows = spark.range(100_000).select(F.xxhash64("id").alias("k"), (F.col("id") % 7).alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    found = running_total(rows, ["k"], "v", "total").select("k", "v", "total", "extra").toPandas().sort_values("k")
    assert found.total.tolist() == list(itertools.accumulate(found.v))
    pairs = next_value(rows, "k", "following").toPandas().sort_values("k")
    assert pairs.following.dropna().astype("int64").size == 99_999
    keys = sorted(r.k for r in rows.select("k").collect())
    assert {(r.k, r.following) for r in next_value(rows, "k", "following").collect()} == set(zip(keys, [*keys[1:], None]))


def test_metadata_for_one_run_opens_only_its_files(spark, lake):
    landing = tempfile.mkdtemp(prefix="index of-")
    for load, run in enumerate(["r1", "r2", "r3"], 1):
        _landing(spark, landing, [run], run)
        load_new_files(lake, RESULTS, list_directory(spark, landing), result_files_reader(spark), load)
    content, _ = result_files_reader(spark)([])
    wanted = _metadata(spark, [("r2", 1), ("unknown", 2)]).select("run_id")
    found = rows_of(lake, RESULTS, content, wanted)
    assert [r.run_id for r in found.collect()] == ["r2"] and len(found.inputFiles()) == 1
    assert rows_of(lake, RESULTS, content, wanted, except_load=2).collect() == []


def test_summary_reads_the_sums_of_one_refresh(spark, lake):
    landing = tempfile.mkdtemp(prefix="sums-")
    _landing(spark, landing, ["a"])
    results = load_new_files(lake, RESULTS, list_directory(spark, landing), result_files_reader(spark), 1)
    tables = DerivedTables(lake)
    for n in range(4):
        line = _metadata(spark, [("a", n)])
        tables.refresh_enriched(results.limit(0), results, line, line, n)
    tables.refresh_summary(3)
    files = lake.latest_load("silver", "cohort_partials_dt", spark.read.parquet(lake.path("silver", "cohort_partials_dt")).schema).inputFiles()
    assert all("load_id=3" in f for f in files)
    assert tables.summary().first().model_point_count == 4
