"""Running totals over a total order without gathering all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.session import shared_root


def running_total(
    df: DataFrame, order: Sequence[str | Column], value: str, out: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows up to and including this one in ``order``.

    ``order`` must be a total order (end it with a unique column). Rows are range-partitioned on
    the order, each partition computes its local running total, and the totals of the earlier
    partitions (one small row per partition) are added back. No task ever holds more than one
    range of the input.
    """
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    shared_root(df.sparkSession)
    # Both branches below need the same ranges, but each evaluation would sample its own boundaries.
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local",
        F.sum(value).over(Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)),
    )
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_range_total"))
    offsets = totals.select(
        "_range",
        F.coalesce(
            F.sum("_range_total").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_range", "left")
        .withColumn(out, F.col("_local") + F.col("_offset"))
        .drop("_range", "_local", "_offset")
    )


def next_value(df: DataFrame, col: str, out: str, partitions: int | None = None) -> DataFrame:
    """Pair each distinct value of ``col`` with the next greater one in ``out`` (NULL for the last).

    Values are range-partitioned; within a partition the next value is a local ``lead``, and the
    last value of a partition takes the first value of the next non-empty partition, found from
    one small row per partition.
    """
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    values = df.select(col).distinct()
    shared_root(df.sparkSession)
    ranged = values.repartitionByRange(n, col).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_next", F.lead(col).over(Window.partitionBy("_range").orderBy(col)))
    heads = ranged.groupBy("_range").agg(F.min(col).alias("_head"))
    following = heads.select(
        "_range",
        F.first("_head", ignorenulls=True).over(
            Window.orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
        ).alias("_next_head"),
    )
    return local.join(F.broadcast(following), "_range", "left").select(
        col, F.coalesce("_next", "_next_head").alias(out)
    )
