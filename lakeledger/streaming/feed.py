"""Append-only change feed with a durable consumer offset.

Reading the feed returns the rows whose ordering column is after the consumer's offset. The
consumer hands them to a write; only after that write commits is the offset advanced to the
greatest value returned, so a crash between the two replays the same rows into the same
(idempotent) write instead of losing them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.storage import Lakehouse

OFFSETS = "feed_offsets"


class ChangeFeed:
    """Rows of ``source`` newer than a consumer's stored offset on column ``order``."""

    def __init__(self, lake: Lakehouse, source: DataFrame, consumer: str, order: str = "file_modified_at"):
        self.lake = lake
        self.source = source
        self.consumer = consumer
        self.order = order

    def offset(self, default: dt.datetime | None = None):
        """The consumer's committed offset, or ``default`` before its first consumption."""
        path = self.lake.current_path("curated", f"{OFFSETS}_{self.consumer}")
        if path is None:
            return default
        return self.lake.spark.read.parquet(path).first()["offset"]

    def read(self, default: dt.datetime | None = None) -> DataFrame:
        """Rows after the offset (all rows when there is none)."""
        off = self.offset(default)
        if off is None:
            return self.source
        return self.source.filter(F.col(self.order) > F.lit(off))

    def has_data(self, default: dt.datetime | None = None) -> bool:
        return not self.read(default).isEmpty()

    def consume(self, write: Callable[[DataFrame], DataFrame], default: dt.datetime | None = None) -> DataFrame:
        """Pass the new rows to ``write``, which returns what it committed; then advance the offset."""
        committed = write(self.read(default))
        top = committed.agg(F.max(self.order).alias("offset"))
        new_offset = top.first()["offset"]
        if new_offset is not None:
            self.lake.write_version(
                "curated", f"{OFFSETS}_{self.consumer}", self.lake.spark.createDataFrame([(new_offset,)], "offset timestamp_ntz")
            )
        return committed


def committed_loads(lake: Lakehouse, table: str) -> DataFrame:
    """Stream of load-history rows of ``table``: one row per file of each committed load.

    History rows are written after a load's data, so a load appears here only once its rows are
    in the raw table. A retried load rewrites its history and may appear again; consumers key
    their writes by load id, so seeing a load twice changes nothing.
    """
    from lakeledger.sources.loader import HISTORY_SCHEMA, HISTORY_TABLE

    schema = lake.spark.createDataFrame([], HISTORY_SCHEMA).schema
    return (
        lake.spark.readStream.schema(schema)
        .parquet(lake.path("raw", HISTORY_TABLE))
        .filter(F.col("table_name") == table)
    )
