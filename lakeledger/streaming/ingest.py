"""Standing loads: one streaming query per raw table, fed by the landing listing.

Each micro-batch of newly listed files is routed, reduced to the table's files not yet in the
load history, and loaded with the batch loader under a load id derived from the batch id. A
replayed batch chooses the same files and rewrites its own load id, so the table is unchanged;
a restart on the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeledger.schemas import CASHFLOWS_TABLE, METADATA_TABLE, RESULTS_TABLE
from lakeledger.sources.loader import RawTable, load_history, load_new_files
from lakeledger.storage import Lakehouse

# Load ids of the standing loads: one range per raw table, offset by the micro-batch id, so
# batch loads (small ids) and the three streams never share a load id.
STREAM_LOAD_BASE = {RESULTS_TABLE: 10**12, CASHFLOWS_TABLE: 2 * 10**12, METADATA_TABLE: 3 * 10**12}


def checkpoint_of(lake: Lakehouse, table: str) -> str:
    """The checkpoint folder of a table's standing load (shared by backfills)."""
    return f"{lake.root}/_checkpoints/ingest_{table.lower()}"


def ingest_writer(
    listing: DataFrame,
    lake: Lakehouse,
    spec: RawTable,
    content: DataFrame,
    prior_history: DataFrame | None = None,
    checkpoint: str | None = None,
):
    """A ``DataStreamWriter`` that loads each batch of newly listed files into ``spec``'s table."""
    base = STREAM_LOAD_BASE[spec.name]

    def load_batch(files: DataFrame, batch_id: int) -> None:
        # The batch's listing is read by several actions of the load; keep it for the batch.
        files = files.persist()
        try:
            load_new_files(lake, spec, files, content, base + batch_id, prior_history=prior_history)
        finally:
            files.unpersist()

    return (
        listing.writeStream.queryName(f"ingest_{spec.name.lower()}")
        .foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint or checkpoint_of(lake, spec.name))
    )


def start_ingest(listing: DataFrame, lake: Lakehouse, spec: RawTable, content: DataFrame,
                 prior_history: DataFrame | None = None, every: str = "1 minute") -> StreamingQuery:
    """Start the standing load of one table, polling for new files ``every`` interval."""
    return ingest_writer(listing, lake, spec, content, prior_history).trigger(processingTime=every).start()


def stream_loads(lake: Lakehouse, table: str) -> DataFrame:
    """History rows written by a table's standing load."""
    base = STREAM_LOAD_BASE[table]
    return load_history(lake).filter((F.col("load_id") >= base) & (F.col("load_id") < base + 10**12))
