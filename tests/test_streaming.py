"""Standing loads and refreshes over many micro-batches, restarts and replays equal the batch jobs.

The arrival order is built by the test: the landing listing is cut into chunks by modification
time and dropped into an inbox folder one chunk at a time, with a stop and restart between.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeledger.catalog import read_input
from lakeledger.operators.enrich import enrich
from lakeledger.operators.summary import cohort_summary
from lakeledger.session import apply_job_conf
from lakeledger.sources import conform, metadata
from lakeledger.sources.loader import CASHFLOWS, METADATA_BY_HEADER, RESULTS, committed_rows, load_history
from lakeledger.storage import Lakehouse
from lakeledger.streaming.ingest import ingest_writer
from lakeledger.streaming.refresh import DerivedTables, refresh_writer
from lakeledger.streaming.sources import run_available

CHUNKS = 4


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _arrivals(spark, root, inbox):
    """Write the listing into ``inbox`` as CHUNKS files, oldest files first; yields after each."""
    listing = read_input(spark, root, "landing_files")
    ranked = listing.withColumn("chunk", F.ntile(CHUNKS).over(Window.orderBy("modification_time", "path")))
    for c in range(1, CHUNKS + 1):
        ranked.filter(F.col("chunk") == c).drop("chunk").coalesce(1).write.mode("append").parquet(inbox)
        yield c


def _listing_stream(spark, inbox, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_ingest_across_restarts_equals_batch(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    apply_job_conf(spark)
    work = tempfile.mkdtemp(prefix="ingest-")
    lake = Lakehouse(spark, f"{work}/lake")
    inbox = f"{work}/inbox"
    schema = read_input(spark, root, "landing_files").schema
    history = read_input(spark, root, "load_history")
    content = read_input(spark, root, "valuation_results")
    for _ in _arrivals(spark, root, inbox):
        run_available(ingest_writer(_listing_stream(spark, inbox, schema), lake, RESULTS, content, history))
    run_available(ingest_writer(_listing_stream(spark, inbox, schema), lake, RESULTS, content, history))
    got = committed_rows(lake, RESULTS).select(*RESULTS.columns)
    loaded = history.filter(F.col("table_name") == RESULTS.name).filter(F.col("status").isin("LOADED", "PARTIALLY_LOADED"))
    files = read_input(spark, root, "landing_files").filter(F.col("path").rlike("^(?:.*actuarial_results.*[.]parquet)$"))
    pending = files.join(loaded.select(F.col("file").alias("path")), "path", "left_anti")
    want = conform.conform_results(content).join(pending.select(F.col("path").alias("source_file")), "source_file", "left_semi")
    assert _same(got, want)
    per_file = load_history(lake).groupBy("file").count()
    assert per_file.filter(F.col("count") > 1).isEmpty()
    assert load_history(lake).filter(F.col("rows_parsed") != F.col("rows_loaded") + F.col("rows_rejected")).isEmpty()


def test_replayed_batch_changes_nothing(spark, data_root):
    root = f"{data_root}/sf0.01"
    apply_job_conf(spark)
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="replay-") + "/lake")
    listing = read_input(spark, root, "landing_files")
    content = read_input(spark, root, "cashflow_projections")
    from lakeledger.sources.loader import load_new_files

    first = load_new_files(lake, CASHFLOWS, listing, content, 7).count()
    load_new_files(lake, CASHFLOWS, listing, content, 7)
    assert committed_rows(lake, CASHFLOWS).count() == first
    assert load_history(lake).count() == listing.filter(F.col("path").contains("cashflow_projections")).filter(
        F.col("path").endswith(".parquet")).count()
    load_new_files(lake, CASHFLOWS, listing, content, 8)
    assert committed_rows(lake, CASHFLOWS).count() == first


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_across_batches_equals_batch(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    apply_job_conf(spark)
    work = tempfile.mkdtemp(prefix="refresh-")
    lake = Lakehouse(spark, f"{work}/lake")
    inbox = f"{work}/inbox"
    schema = read_input(spark, root, "landing_files").schema
    rows = read_input(spark, root, "valuation_results")
    lines = read_input(spark, root, "run_metadata_lines")
    checkpoint = f"{work}/checkpoint"
    for _ in _arrivals(spark, root, inbox):
        run_available(refresh_writer(_listing_stream(spark, inbox, schema), lake, rows, lines, checkpoint))
    tables = DerivedTables(lake)
    meta = metadata.accepted(metadata.check_by_header(lines))
    want = enrich(conform.conform_results(rows), meta)
    assert _same(tables.enriched(), want)
    assert _same(tables.summary(), cohort_summary(want))
    assert tables.refresh_history().filter(F.col("name") == "COHORT_SUMMARY_DT").count() >= 2


def test_errors_of_the_latest_load(spark, data_root):
    root = f"{data_root}/sf0.01"
    apply_job_conf(spark)
    from lakeledger.sources.loader import load_errors, load_new_files

    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="errors-") + "/lake")
    listing = read_input(spark, root, "landing_files")
    lines = read_input(spark, root, "run_metadata_lines")
    assert load_errors(lake, METADATA_BY_HEADER).isEmpty()
    load_new_files(lake, METADATA_BY_HEADER, listing, lines, 1)
    errors = load_errors(lake, METADATA_BY_HEADER).select("source_file", "position", "column_name", "error")
    want = metadata.problems(metadata.check_by_header(lines))
    assert errors.exceptAll(want).isEmpty() and want.exceptAll(errors).isEmpty()


def test_enrichment_follows_committed_loads(spark, data_root):
    from lakeledger.layers import read_enriched
    from lakeledger.operators.enrich import enrich_as_arrived
    from lakeledger.streaming.enrich import enrichment_from_loads_writer
    from lakeledger.streaming.feed import committed_loads

    root = f"{data_root}/sf0.01"
    apply_job_conf(spark)
    work = tempfile.mkdtemp(prefix="chain-")
    lake = Lakehouse(spark, f"{work}/lake")
    inbox = f"{work}/inbox"
    schema = read_input(spark, root, "landing_files").schema
    rows = read_input(spark, root, "valuation_results")
    lines = read_input(spark, root, "run_metadata_lines")
    meta = metadata.accepted(metadata.check_by_header(lines))
    for _ in _arrivals(spark, root, inbox):
        run_available(ingest_writer(_listing_stream(spark, inbox, schema), lake, RESULTS, rows, checkpoint=f"{work}/ingest"))
        run_available(enrichment_from_loads_writer(committed_loads(lake, RESULTS.name), lake, lambda: meta, f"{work}/enrich"))
    got = read_enriched(lake).select(*[c for c in read_enriched(lake).columns if c not in ("load_id", "_processed_at")])
    want = enrich_as_arrived(committed_rows(lake, RESULTS).select(*RESULTS.columns), meta)
    assert _same(got, want)
    summary = lake.current("curated", "cohort_summary")
    assert _same(summary.drop("_updated_at"), cohort_summary(want))


def test_change_feed_offset(spark, data_root):
    import datetime as dt

    from lakeledger.streaming.feed import ChangeFeed

    root = f"{data_root}/sf0.01"
    apply_job_conf(spark)
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="feed-") + "/lake")
    rows = conform.conform_results(read_input(spark, root, "valuation_results"))
    feed = ChangeFeed(lake, rows, consumer="test")
    start = dt.datetime(2026, 1, 1)
    assert feed.has_data(start)

    def failing_write(df):
        raise RuntimeError("the consuming write failed")

    with pytest.raises(RuntimeError):
        feed.consume(failing_write, default=start)
    assert feed.offset(start) == start
    got = feed.consume(lambda df: df, default=start)
    assert got.count() == rows.filter(F.col("file_modified_at") > F.lit(start)).count()
    assert not feed.has_data(start) and feed.read(start).isEmpty()
    assert feed.offset(start) == rows.agg(F.max("file_modified_at")).first()[0]
