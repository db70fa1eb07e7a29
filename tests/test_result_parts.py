"""Results delivered as CSV, and loads that take a file whole or not at all. All files are made up for the tests."""

from __future__ import annotations

import gzip
import io

import pytest
from pyspark.sql import functions as F

from lakeledger.functions.csvline import field_values
from lakeledger.plans import loading
from lakeledger.schemas import CSV_ROUTES, RESULT_AMOUNTS, RESULTS_TABLE
from lakeledger.session import apply_job_conf
from lakeledger.sources.landing import list_directory
from lakeledger.sources.loader import RESULTS_CSV, load_errors, load_history, load_new_files, load_starts
from lakeledger.sources.records import result_parts_reader, result_records, split_fields, split_records
from lakeledger.storage import Lakehouse
from tests.compare import assert_same_rows

HEADER = "Valuation_Date,RUN_ID,scenario_id,model_point_id,cohort_id,reporting_standard," + ",".join(RESULT_AMOUNTS)


@pytest.fixture
def lake(spark, tmp_path):
    apply_job_conf(spark)
    return Lakehouse(spark, f"{tmp_path}/lake")


@pytest.fixture
def folder(tmp_path):
    parts = tmp_path / "actuarial_results"
    parts.mkdir()
    return parts


def record(run: str, date: str = "2025-01-31", amount: str = "1.5") -> str:
    return f"{date},{run},BASE,p1,c1,IFRS17," + ",".join([amount] * len(RESULT_AMOUNTS))


def load(lake, folder, load_id: int, **how):
    listing = list_directory(lake.spark, str(folder))
    return load_new_files(lake, RESULTS_CSV, listing, result_parts_reader(lake.spark), load_id, routes=CSV_ROUTES, **how)


@pytest.mark.parametrize("chunk", [1, 2, 7, 1000])
def test_records_end_outside_quotes(chunk):
    text = 'a,"b\nc""",d\r\n\n"\r\n",é'.encode()
    assert [r.decode() for r in split_records(io.BytesIO(text), chunk)] == ['a,"b\nc""",d\r', "", '"\r\n",é']
    assert len(list(split_records(io.BytesIO(text + b"\n"), chunk, quote=None))) == 5


def test_fields_are_split_like_single_lines(spark):
    lines = [
        'a,b', '', ',', ' a , "b" ,NULL,"NULL"," NULL "', '"x,""y""",z', 'a"b,c"d,""', '"",,""""', 'N/A,é,"é\n,"', '"a"b"c",  ', '"open,a""',
    ]
    want = spark.createDataFrame([(n, line) for n, line in enumerate(lines)], "n int, line string").select(
        "n", field_values(F.col("line"), ["", "NULL"]).alias("fields")
    )
    assert split_fields([line.encode() for line in lines], ["", "NULL"]).to_pylist() == [r.fields for r in want.orderBy("n").collect()]


def test_every_part_has_a_task_of_its_own(spark, folder):
    paths = [str(folder / f"part-{n}.csv") for n in range(12)]
    for path in paths:
        with open(path, "w") as part:
            part.write("\n".join([HEADER, record("a")]))
    tasks = result_records(spark, paths).groupBy(F.spark_partition_id()).count().collect()
    assert [r["count"] for r in tasks] == [1] * 12


def test_quoted_text_stays_as_written(lake, folder):
    runs = ['"NULL"', '""', '" a,""b""\n\'c\' "', " plain ", "NULL"]
    with gzip.open(folder / "part-0.csv.gz", "wt", newline="") as part:
        part.write("\n".join([HEADER, *map(record, runs), record("r", " 2025-01-31 ", "NaN"), record("short") + ",1", ""]))
    found = load(lake, folder, 1)
    assert sorted((r.run_id, r.file_row_index) for r in found.collect()) == [("", 1), (' a,"b"\n\'c\' ', 2), ("NULL", 0), ("plain", 3)]
    problems = {(r.position, r.column_name, r.error) for r in load_errors(lake, RESULTS_CSV).collect()}
    assert problems == {(6, "run_id", "null"), (8, None, "field_count")} | {(7, c, "bad_number") for c in RESULT_AMOUNTS}
    outcome = load_history(lake).select("rows_parsed", "rows_loaded", "rows_rejected", "status").collect()
    assert list(map(tuple, outcome)) == [(7, 4, 3, "PARTIALLY_LOADED")]
    assert load(lake, folder, 2).count() == 0
    assert load_starts(lake).count() == 2


def test_damaged_part_is_reported(lake, folder):
    whole = gzip.compress("\n".join([HEADER, *[record(f"run{i}") for i in range(5000)]]).encode())
    (folder / "part-0.csv.gz").write_bytes(whole[: len(whole) // 2])
    (folder / "part-1.csv").write_text("\n".join([HEADER, record("other")]))
    assert {r.run_id for r in load(lake, folder, 1, on_error="abort_file").collect()} == {"other"}
    assert [r.error for r in load_errors(lake, RESULTS_CSV).collect()] == ["unreadable"]


def test_aborted_file_is_tried_again(lake, folder):
    (folder / "clean.csv").write_text("\n".join([HEADER, record("a"), record("b")]))
    (folder / "mixed.csv").write_text("\n".join([HEADER, record("c"), record("d", "2025-02-30"), record("e")]))
    assert {r.run_id for r in load(lake, folder, 1, on_error="abort_file").collect()} == {"a", "b"}
    states = {r.file.rpartition("/")[2]: (r.rows_parsed, r.rows_loaded, r.rows_rejected, r.status) for r in load_history(lake).collect()}
    assert states == {"clean.csv": (2, 2, 0, "LOADED"), "mixed.csv": (3, 0, 1, "ABORTED")}
    assert {r.run_id for r in load(lake, folder, 2).collect()} == {"c", "e"}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_files_load_whole_or_not_at_all(spark, data_root, data):
    root = f"{data_root}/{data}"
    found = loading.load_files_all_or_nothing(spark, root).persist()
    assert_same_rows(found.where("table_name <> 'RUN_METADATA_RAW'"), root, loading.RESULT_AND_CASHFLOW_OUTCOMES_SQL)
    bad, clean = found.where("rows_bad > 0"), found.where("rows_bad = 0")
    assert bad.where("status = 'ABORTED' and rows_loaded = 0 and first_bad_row is not null").count() == bad.count()
    assert clean.where("status = 'LOADED' and rows_loaded = rows_parsed and first_bad_row is null").count() == clean.count()
    assert {RESULTS_TABLE, "RUN_METADATA_RAW"} <= {r.table_name for r in found.select("table_name").distinct().collect()}
