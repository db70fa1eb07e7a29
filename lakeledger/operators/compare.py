"""Run comparison: change in BEL, CSM and net liability between two runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.joins import broadcast_if_small
from lakeledger.functions.running import next_value
from lakeledger.schemas import MONEY
from lakeledger.storage import written_once


def consecutive_pairs(runs: DataFrame) -> DataFrame:
    """Each distinct run id (sorted as text) paired with the next one: (run_id_a, run_id_b)."""
    pairs = next_value(runs.filter(F.col("run_id").isNotNull()), "run_id", "run_id_b")
    return pairs.select(F.col("run_id").alias("run_id_a"), "run_id_b").filter(F.col("run_id_b").isNotNull())


def compare_runs(enriched: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per (pair, cohort, standard): B minus A of the sums of BEL, CSM and net liability.

    Totals are first written as one row per (run, cohort, standard); the pairs and both of their
    sides come from those, so the enriched rows are read once. A side with no rows or only NULLs counts 0, so
    swapping a and b negates every delta.
    """
    totals = enriched.groupBy("run_id", "cohort_id", "reporting_standard").agg(
        F.coalesce(F.sum("best_estimate_liability"), F.lit(0)).alias("bel"),
        F.coalesce(F.sum("contractual_service_margin"), F.lit(0)).alias("csm"),
        F.coalesce(F.sum("net_liability"), F.lit(0)).alias("nl"),
    )
    totals = written_once(totals, "run-totals")
    pairs = broadcast_if_small(pairs if pairs is not None else consecutive_pairs(totals))
    side_a = totals.join(pairs, totals.run_id == pairs.run_id_a).select(
        "run_id_a", "run_id_b", "cohort_id", "reporting_standard",
        F.col("bel").alias("bel_a"), F.col("csm").alias("csm_a"), F.col("nl").alias("nl_a"),
    )
    side_b = totals.join(pairs, totals.run_id == pairs.run_id_b).select(
        "run_id_a", "run_id_b", "cohort_id", "reporting_standard",
        F.col("bel").alias("bel_b"), F.col("csm").alias("csm_b"), F.col("nl").alias("nl_b"),
    )
    keys = ["run_id_a", "run_id_b", "cohort_id", "reporting_standard"]
    both = side_a.join(side_b, keys, "full_outer")

    def delta(b: str, a: str) -> F.Column:
        return (F.coalesce(F.col(b), F.lit(0)) - F.coalesce(F.col(a), F.lit(0))).cast(MONEY)

    return both.select(
        *keys,
        delta("bel_b", "bel_a").alias("delta_bel"),
        delta("csm_b", "csm_a").alias("delta_csm"),
        delta("nl_b", "nl_a").alias("delta_net_liability"),
    )
