"""Per-minute enrichment of newly arrived results, followed by cohort summary maintenance.

Each micro-batch of new result rows is enriched against the metadata present when they
arrived and appended to silver as the batch's own load id. The cohort groups the batch touched
are then recomputed from exact per-load partials of all silver rows and merged into the curated
summary, so the summary never depends on how arrivals were split into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.joins import broadcast_if_small
from lakeledger.operators.enrich import enrich_as_arrived
from lakeledger.operators.summary import cohort_partials, summary_from_partials
from lakeledger.layers import SILVER_ENRICHED, SILVER_PARTITIONS, append_enriched, merge_summary, read_enriched, silver_schema, stamp
from lakeledger.schemas import ENRICHED_COLUMNS, SUMMARY_KEY
from lakeledger.storage import Lakehouse


LOAD_PARTIALS = "cohort_partials_by_load"


def maintain_summary(lake: Lakehouse, batch: DataFrame) -> None:
    """Recompute the cohort groups present in ``batch`` (silver rows with their load id) and merge them.

    The batch's rows are first reduced to per-load partials (count, exact sums, ratio sum and
    count per group), written as those loads' partitions, so a replayed load replaces its own.
    Each touched group is then rebuilt from the partials of every load, which equals
    aggregating all its enriched rows while reading only the small partials table.
    """
    partials = cohort_partials(batch, ("load_id",))
    (
        partials.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(lake.path("silver", LOAD_PARTIALS))
    )
    touched = batch.select(*SUMMARY_KEY).distinct()
    every_load = lake.spark.read.parquet(lake.path("silver", LOAD_PARTIALS))
    rows = every_load.join(broadcast_if_small(touched), list(SUMMARY_KEY), "left_semi")
    merge_summary(lake, summary_from_partials(rows))


def enrichment_writer(
    new_results: DataFrame,
    lake: Lakehouse,
    metadata_now: Callable[[], DataFrame],
    checkpoint: str,
    conform: Callable[[DataFrame], DataFrame] | None = None,
    with_summary: bool = True,
):
    """A ``DataStreamWriter`` that enriches each batch of new results and maintains the summary.

    ``metadata_now`` returns the metadata table as it is when a batch runs; ``conform`` turns
    the stream's rows into raw-table rows when the stream carries file rows.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        results = conform(batch) if conform else batch
        if results.isEmpty():
            return
        append_enriched(lake, enrich_as_arrived(results, metadata_now()), load_id=batch_id)
        if with_summary:
            maintain_summary(lake, lake.read_load("silver", SILVER_ENRICHED, batch_id, silver_schema(lake)))

    return (
        new_results.writeStream.queryName("enrich_results")
        .foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
    )


def start_enrichment(new_results: DataFrame, lake: Lakehouse, metadata_now, checkpoint: str, every: str = "1 minute",
                     conform=None):
    """Start the per-minute enrichment; an idle trigger with no new results writes nothing."""
    return enrichment_writer(new_results, lake, metadata_now, checkpoint, conform).trigger(processingTime=every).start()


def enrichment_from_loads_writer(
    loads: DataFrame,
    lake: Lakehouse,
    metadata_now: Callable[[], DataFrame],
    checkpoint: str,
    with_summary: bool = True,
):
    """Enrich the raw rows of each batch of committed result loads (see ``feed.committed_loads``).

    Each raw load's enriched rows are written as that load id's silver partition, so a load
    seen twice is rewritten, not appended again; touched groups are then recomputed.
    """
    from lakeledger.sources.loader import RESULTS

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        ids = sorted({r.load_id for r in batch.select("load_id").distinct().collect()})
        if not ids:
            return
        raw = lake.read("raw", RESULTS.name).filter(F.col("load_id").isin(ids))
        rows = enrich_as_arrived(raw.select(*RESULTS.columns, "load_id"), metadata_now(), carry=["load_id"])
        (
            rows.select(*ENRICHED_COLUMNS, "load_id")
            .withColumn("_processed_at", stamp())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id", *SILVER_PARTITIONS)
            .parquet(lake.path("silver", SILVER_ENRICHED))
        )
        if with_summary:
            maintain_summary(lake, read_enriched(lake).filter(F.col("load_id").isin(ids)))

    return loads.writeStream.queryName("enrich_committed_loads").foreachBatch(run_batch).option("checkpointLocation", checkpoint)
