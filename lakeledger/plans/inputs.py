"""Input tables of a data folder and the raw-layer frames most jobs start from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lakeledger.catalog import read_input
from lakeledger.operators.enrich import enrich
from lakeledger.session import apply_job_conf
from lakeledger.sources import conform, metadata


class Inputs:
    """Lazily built frames over the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        apply_job_conf(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.root, name)

    # Raw file rows -------------------------------------------------------------------------

    @cached_property
    def result_rows(self) -> DataFrame:
        return self.table("valuation_results")

    @cached_property
    def cashflow_rows(self) -> DataFrame:
        return self.table("cashflow_projections")

    @cached_property
    def metadata_lines(self) -> DataFrame:
        return self.table("run_metadata_lines")

    @cached_property
    def metadata_line_count(self) -> int:
        """Upper bound on parsed metadata rows (and on metadata files), used to size joins."""
        return self.metadata_lines.count()

    def file_rows(self, table: str) -> DataFrame:
        """The raw file rows of ``table`` (results, cashflows or metadata lines)."""
        return {
            "valuation_results": lambda: self.result_rows,
            "cashflow_projections": lambda: self.cashflow_rows,
            "run_metadata_lines": lambda: self.metadata_lines,
        }[table]()

    # Validated raw tables --------------------------------------------------------------------

    @cached_property
    def results(self) -> DataFrame:
        return conform.conform_results(self.result_rows)

    @cached_property
    def cashflows(self) -> DataFrame:
        return conform.conform_cashflows(self.cashflow_rows)

    @cached_property
    def metadata_checked(self) -> DataFrame:
        return metadata.check_by_header(self.metadata_lines, self.metadata_line_count)

    @cached_property
    def metadata(self) -> DataFrame:
        return metadata.accepted(self.metadata_checked)

    @cached_property
    def latest_metadata(self) -> DataFrame:
        return metadata.latest_per_run(self.metadata)

    # Silver ----------------------------------------------------------------------------------

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich(self.results, self.metadata, self.metadata_line_count)
