"""Loading from a real landing folder: listing, routing, file readers and unreadable files.

The test writes the table rows out as real delivery files; the corrupt file is made up.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeledger.session import apply_job_conf
from lakeledger.sources import conform, metadata
from lakeledger.sources.files import cashflow_files_reader, metadata_files_reader, result_files_reader
from lakeledger.sources.landing import list_directory
from lakeledger.sources.loader import CASHFLOWS, METADATA_BY_HEADER, RESULTS, load_history, load_new_files
from lakeledger.catalog import read_input
from lakeledger.storage import Lakehouse

FILE_COLS = ("source_file", "file_modified_at", "file_row_index")


def _write_landing(root: str, landing: str) -> None:
    con = duckdb.connect()
    for table in ("valuation_results", "cashflow_projections"):
        t = pq.read_table(f"{root}/{table}.parquet")
        t = t.take(pa.array(sorted(range(t.num_rows), key=lambda i: (t["source_file"][i].as_py(), t["file_row_index"][i].as_py()))))
        files = t.column("source_file").to_pylist()
        for name in sorted(set(files)):
            mask = pa.array([f == name for f in files])
            part = t.filter(mask).drop_columns(list(FILE_COLS))
            os.makedirs(os.path.dirname(f"{landing}/{name}"), exist_ok=True)
            pq.write_table(part, f"{landing}/{name}")
    lines = con.execute(f"SELECT source_file, line FROM read_parquet('{root}/run_metadata_lines.parquet') ORDER BY source_file, line_number").fetchall()
    by_file: dict[str, list[str]] = {}
    for name, line in lines:
        by_file.setdefault(name, []).append(line)
    for name, body in by_file.items():
        os.makedirs(os.path.dirname(f"{landing}/{name}"), exist_ok=True)
        with open(f"{landing}/{name}", "w", newline="") as fh:
            fh.write("\n".join(body) + "\n")
    # A corrupt delivery, made up for the test.
    os.makedirs(f"{landing}/landing/actuarial_results/run-999", exist_ok=True)
    with open(f"{landing}/landing/actuarial_results/run-999/actuarial_results_broken.parquet", "wb") as fh:
        fh.write(b"this is not parquet")


def _strip(df, prefix):
    return df.withColumn("source_file", F.regexp_replace("source_file", f"^{prefix}", ""))


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_load_from_landing_folder(spark, data_root):
    root = f"{data_root}/sf0.01"
    apply_job_conf(spark)
    work = tempfile.mkdtemp(prefix="landing-")
    landing = f"{work}/files"
    _write_landing(root, landing)
    listing = list_directory(spark, landing)
    prefix = f"file:{landing}/"
    lake = Lakehouse(spark, f"{work}/lake")

    results = load_new_files(lake, RESULTS, listing, result_files_reader(spark), 1)
    want = conform.conform_results(read_input(spark, root, "valuation_results"))
    cols = [c for c in want.columns if c != "file_modified_at"]
    assert _same(_strip(results, prefix).select(*cols), want.select(*cols))
    broken = load_history(lake).filter(F.col("file").endswith("actuarial_results_broken.parquet")).first()
    assert broken.status == "LOAD_FAILED" and broken.first_error_message

    cashflows = load_new_files(lake, CASHFLOWS, listing, cashflow_files_reader(spark), 2)
    want_cf = conform.conform_cashflows(read_input(spark, root, "cashflow_projections"))
    cols = [c for c in want_cf.columns if c != "file_modified_at"]
    assert _same(_strip(cashflows, prefix).select(*cols), want_cf.select(*cols))

    meta = load_new_files(lake, METADATA_BY_HEADER, listing, metadata_files_reader(spark), 3)
    want_meta = metadata.accepted(metadata.check_by_header(read_input(spark, root, "run_metadata_lines")))
    cols = [c for c in want_meta.columns if c != "file_modified_at"]
    assert _same(_strip(meta, prefix).select(*cols), want_meta.select(*cols))


def test_standing_load_watches_the_folder(spark, data_root):
    import shutil

    from lakeledger.sources.loader import committed_rows
    from lakeledger.streaming.ingest import ingest_writer
    from lakeledger.streaming.sources import run_available, watch_landing

    root = f"{data_root}/sf0.001"
    apply_job_conf(spark)
    work = tempfile.mkdtemp(prefix="watch-")
    staged = f"{work}/staged"
    _write_landing(root, staged)
    landing = f"{work}/landing"
    os.makedirs(landing)
    lake = Lakehouse(spark, f"{work}/lake")
    checkpoint = f"{work}/checkpoint"
    result_dirs = sorted(os.listdir(f"{staged}/landing/actuarial_results"))
    half = len(result_dirs) // 2
    # Two arrivals: half of the result folders, then the rest; the stream restarts in between.
    for part in (result_dirs[:half], result_dirs[half:]):
        for d in part:
            shutil.copytree(f"{staged}/landing/actuarial_results/{d}", f"{landing}/landing/actuarial_results/{d}")
        run_available(ingest_writer(watch_landing(spark, landing), lake, RESULTS, result_files_reader(spark), checkpoint=checkpoint))
    got = _strip(committed_rows(lake, RESULTS).select(*RESULTS.columns), f"file:{landing}/")
    want = conform.conform_results(read_input(spark, root, "valuation_results"))
    cols = [c for c in want.columns if c != "file_modified_at"]
    assert _same(got.select(*cols), want.select(*cols))
    assert load_history(lake).groupBy("file").count().filter("count > 1").isEmpty()
