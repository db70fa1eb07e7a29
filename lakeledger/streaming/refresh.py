"""Incremental refresh of the two derived tables: enriched results and their cohort summary.

Each refresh appends what its new files add: the new results joined to all run metadata, and the
earlier results of the newly described runs joined to their metadata lines. An index of the runs in
each raw file keeps all other files closed. Files of earlier refreshes stay as they are.
Results whose run has no metadata yet wait in a table of their own, which is written anew by every
refresh, so metadata that lands after its results completes their rows.

Next to the enriched rows, a refresh writes the exact sums of all of them so far per cohort group, from
its own rows and the sums that the refresh before it left. The summary is built from those sums and the
waiting rows, so it reads the files of one refresh however many there were. Each refresh logs one row
per table to the refresh history. All its writes replace those of an earlier attempt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.layers import now_utc
from lakeledger.operators.enrich import enrich
from lakeledger.operators.summary import cohort_partials, merged_partials, summary_from_partials
from lakeledger.schemas import ENRICHED_COLUMNS, ENRICHED_DDL, SUMMARY_COLUMNS, SUMMARY_DDL
from lakeledger.sources.loader import METADATA_BY_HEADER, RESULTS, committed_rows, load_new_files, rows_of
from lakeledger.storage import Lakehouse

ENRICHED_DT = "results_enriched_dt"
WAITING_DT = "results_waiting_dt"
PARTIALS_DT = "cohort_partials_dt"
SUMMARY_DT = "cohort_summary_dt"
REFRESH_HISTORY = "refresh_history"
REFRESH_LOAD_BASE = 5 * 10**12
REFRESH_HISTORY_SCHEMA = (
    "name string, state string, refresh_start_time timestamp_ntz, refresh_end_time timestamp_ntz, rows_written bigint"
)


class DerivedTables:
    """The refreshed enriched table, its cohort sums and the cohort summary of one lakehouse."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.spark = lake.spark

    def enriched(self) -> DataFrame:
        """Current rows of the refreshed enriched table."""
        matched = self.lake.read("silver", ENRICHED_DT, self._schema(ENRICHED_DDL))
        return matched.select(*ENRICHED_COLUMNS).unionByName(self._waiting())

    def _waiting(self, before: int | None = None) -> DataFrame:
        """Results without metadata as the latest refresh (or the latest ``before`` one) left them."""
        return self.lake.latest_load("silver", WAITING_DT, self._schema(ENRICHED_DDL), before).select(*ENRICHED_COLUMNS)

    def _sums(self, like: DataFrame, before: int | None = None) -> DataFrame:
        """Sums of all enriched rows per cohort group, in the layout of ``like``."""
        return self.lake.latest_load("silver", PARTIALS_DT, like.schema, before).select(*like.columns)

    def summary(self) -> DataFrame:
        """Current rows of the refreshed cohort summary."""
        return self.lake.current("curated", SUMMARY_DT, self._schema(SUMMARY_DDL)).select(*SUMMARY_COLUMNS)

    def refresh_history(self) -> DataFrame:
        return self.lake.read("analytics", REFRESH_HISTORY, self._schema(REFRESH_HISTORY_SCHEMA))

    def refresh_enriched(
        self, new_results: DataFrame, old_results: DataFrame, new_metadata: DataFrame, metadata: DataFrame, refresh_id: int
    ) -> None:
        """Append the rows that new results and new metadata add; ``metadata`` includes the new lines."""
        start = now_utc()
        known = F.col("meta_source_file").isNotNull()
        arrived = enrich(new_results, metadata)
        added = arrived.filter(known).unionByName(enrich(old_results, new_metadata).filter(known))
        self.lake.append("silver", ENRICHED_DT, added, refresh_id)
        named = new_metadata.select("run_id").distinct()
        waiting = self._waiting(refresh_id).join(named, "run_id", "left_anti").select(*ENRICHED_COLUMNS)
        self.lake.append("silver", WAITING_DT, waiting.unionByName(arrived.filter(~known)), refresh_id)
        written = self.lake.read_load("silver", ENRICHED_DT, refresh_id, self._schema(ENRICHED_DDL))
        sums = cohort_partials(written)
        self.lake.append("silver", PARTIALS_DT, merged_partials(sums.unionByName(self._sums(sums, refresh_id))), refresh_id)
        self._log(2 * refresh_id, "RESULTS_ENRICHED_DT", start, written.count())

    def refresh_summary(self, refresh_id: int) -> None:
        """Write the next summary version from the latest sums and the waiting rows."""
        start = now_utc()
        waiting = cohort_partials(self._waiting())
        out = self.lake.write_version("curated", SUMMARY_DT, summary_from_partials(self._sums(waiting).unionByName(waiting)))
        self._log(2 * refresh_id + 1, "COHORT_SUMMARY_DT", start, self.spark.read.parquet(out).count())

    def _log(self, log_id: int, name: str, start: dt.datetime, rows: int) -> None:
        row = [(name, "SUCCEEDED", start, now_utc(), rows)]
        self.lake.append("analytics", REFRESH_HISTORY, self.spark.createDataFrame(row, REFRESH_HISTORY_SCHEMA), log_id)

    def _schema(self, ddl: str):
        return self.spark.createDataFrame([], ddl).schema


def refresh_writer(listing: DataFrame, lake: Lakehouse, result_rows: DataFrame, metadata_lines: DataFrame, checkpoint: str):
    """A ``DataStreamWriter`` that loads each batch of new landing files and refreshes both tables.

    New result files go to the raw results table, new metadata files to the raw metadata table
    (bound by header), each under a load id derived from the batch id.
    """
    tables = DerivedTables(lake)

    def run_batch(files: DataFrame, batch_id: int) -> None:
        # The batch's listing is read by several actions below; keep it instead of re-reading it.
        files = files.persist()
        try:
            base = REFRESH_LOAD_BASE + 2 * batch_id
            new_results = load_new_files(lake, RESULTS, files, result_rows, base)
            new_metadata = load_new_files(lake, METADATA_BY_HEADER, files, metadata_lines, base + 1)
            if new_results.isEmpty() and new_metadata.isEmpty():
                return
            old_results = rows_of(lake, RESULTS, result_rows, new_metadata.select("run_id"), except_load=base)
            metadata = committed_rows(lake, METADATA_BY_HEADER, metadata_lines)
            tables.refresh_enriched(new_results, old_results, new_metadata, metadata, batch_id)
            tables.refresh_summary(batch_id)
        finally:
            files.unpersist()

    return listing.writeStream.queryName("refresh_derived").foreachBatch(run_batch).option("checkpointLocation", checkpoint)


def start_refresh(
    listing: DataFrame, lake: Lakehouse, result_rows: DataFrame, metadata_lines: DataFrame, checkpoint: str, every: str = "1 minute"
):
    """Start the standing refresh.

    Enriched results may lag their files by a minute and the summary by five; refreshing both
    every minute keeps both.
    """
    return refresh_writer(listing, lake, result_rows, metadata_lines, checkpoint).trigger(processingTime=every).start()
