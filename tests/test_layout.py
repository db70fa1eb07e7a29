"""Large tables are written, read and projected by tasks of bounded size. All rows are made up for the tests."""

from __future__ import annotations

import json

from pyspark import TaskContext
from pyspark.sql import functions as F

from lakeledger.operators.cashflows import project_cashflows
from lakeledger.sources.files import read_json_arrays
from lakeledger.storage import OPEN_FOLDERS, Lakehouse


def _well_compressed(spark, rows=2_000_000):
    """Rows that take hundreds of bytes in memory and next to nothing on disk."""
    texts = [F.lit("x" * 40).alias(f"text_{n}") for n in range(8)]
    return spark.range(rows).select(
        F.format_string("RUN-%d", F.col("id") % 2).alias("run_id"), F.lit("file").alias("source_file"),
        F.col("id").alias("file_row_index"), *texts,
    )


def _rows_per_file(spark, path):
    files = spark.read.parquet(path).groupBy(F.input_file_name()).agg(
        F.count("*").alias("n"), F.min("file_row_index").alias("low"), F.max("file_row_index").alias("high"), F.max("run_id").alias("run")
    )
    return files.orderBy("run", "low").collect()


def test_a_write_by_date_keeps_its_folders_open(spark, tmp_path):
    @F.udf("string")
    def open_files(_):
        return TaskContext.get().getLocalProperty("spark.sql.maxConcurrentOutputFileWriters")

    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    dates = F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 70).cast("int"))
    rows = spark.range(0, 7000, 1, 2).select("id", dates.alias("valuation_date"), open_files("id").alias("open_files"))
    lake = Lakehouse(spark, str(tmp_path))
    lake.append("silver", "results", rows, 1, partition_by=("valuation_date",))
    found = lake.read("silver", "results").groupBy("valuation_date", "open_files").count().collect()
    assert [r["count"] for r in found] == [100] * 70
    assert {int(r.open_files) for r in found} == {OPEN_FOLDERS}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_json_arrays_number_their_rows_without_a_shuffle(spark, tmp_path):
    for name, rows in (("a", 12_000), ("b", 3)):
        (tmp_path / f"{name}.json").write_text(json.dumps([{"RUN_ID": f"{name}{n}"} for n in range(rows)]))
    found = read_json_arrays(spark, [str(tmp_path)])
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.filter(F.substring("run_id", 2, 9).cast("long") == F.col("file_row_index")).count() == 12_003


def test_more_points_are_projected_by_more_tasks(spark):
    points = spark.range(20_000).select(F.lit("RUN-1").alias("run_id"), F.col("id").cast("string").alias("model_point_id"))
    assert project_cashflows(points, months=24_000).rdd.getNumPartitions() == 24
