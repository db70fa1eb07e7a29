"""Usage, cost and health reports over the host's telemetry tables.

Every report takes an explicit ``as_of`` instead of reading the clock, so it can be re-run
for any moment. Time windows compare the bare column with a literal, so the filter reaches the
Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.times import floor_to, whole_seconds_between
from lakeledger.schemas import CREDITS_TOTAL

WORKLOAD_PREFIX = "ACTUARIAL"
WORKLOAD_WAREHOUSES = ("ACTUARIAL_INGEST_WH", "ACTUARIAL_TRANSFORM_WH", "ACTUARIAL_ANALYTICS_WH")
WORKLOAD_PIPE_PREFIXES = ("ACTUARIAL", "CASHFLOW", "RUN_METADATA")
WORKLOAD_PIPES = ("ACTUARIAL_RESULTS_PIPE", "CASHFLOW_PROJECTIONS_PIPE", "RUN_METADATA_PIPE")
WORKLOAD_DATABASE = "ACTUARIAL_LAB_DB"
DERIVED_TABLES = ("RESULTS_ENRICHED_DT", "COHORT_SUMMARY_DT")
# Target lag in seconds of each derived table.
TARGET_LAGS = {"RESULTS_ENRICHED_DT": 60, "COHORT_SUMMARY_DT": 300}
# Budget levels as percent of the monthly quota, and the action each one triggers.
BUDGET_LEVELS = ((50, "NOTIFY"), (75, "NOTIFY"), (90, "NOTIFY"), (100, "SUSPEND"), (110, "SUSPEND_IMMEDIATE"))
MONTHLY_QUOTA = 100
CREDIT_PRICE = 3
MIB = 1024 * 1024
# Planning estimates: seconds for a file of so many MB, and a full reporting cycle.
PLANNED_SECONDS, PLANNED_MB = 5, 250
CYCLE_BYTES, CYCLE_FILES = 30 * 1024**4, 120_000
BULK_FILES_AT_ONCE, CREDITS_PER_HOUR = 16, 16
PLANNED_BULK_HOURS, PLANNED_BULK_CREDITS, PLANNED_CONTINUOUS_CREDITS = 10.0, 160.0, 7.2
GIB = 1024 * 1024 * 1024


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def trailing(df: DataFrame, ts: str, as_of: dt.datetime, **delta: float) -> DataFrame:
    """Rows with ``ts`` at or after ``as_of`` minus the given ``timedelta``; no upper bound."""
    return df.filter(F.col(ts) >= _ts(as_of - dt.timedelta(**delta)))


def starts_with_any(col: str, prefixes: Sequence[str]) -> Column:
    """Case-sensitive prefix test; the characters of each prefix are literal."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col(col).startswith(p)
    return cond


def hourly_credits(metering: DataFrame, as_of: dt.datetime, prefix: str = WORKLOAD_PREFIX, days: int = 7) -> DataFrame:
    """Credits per account, warehouse and hour over the trailing ``days``."""
    rows = trailing(metering.filter(F.col("warehouse_name").startswith(prefix)), "start_time", as_of, days=days)
    return (
        rows.groupBy("account_name", "warehouse_name", floor_to("hour", F.col("start_time")).alias("hour"))
        .agg(
            F.sum("credits_used").cast(CREDITS_TOTAL).alias("credits_used"),
            F.sum("credits_used_compute").cast(CREDITS_TOTAL).alias("compute_credits"),
            F.sum("credits_used_cloud_services").cast(CREDITS_TOTAL).alias("cloud_services_credits"),
        )
        .orderBy("account_name", "warehouse_name", F.col("hour").desc())
    )


def daily_credits(metering: DataFrame, as_of: dt.datetime, prefix: str = WORKLOAD_PREFIX, days: int = 30) -> DataFrame:
    """Credits (4 places) and distinct active hours per account, warehouse and day."""
    rows = trailing(metering.filter(F.col("warehouse_name").startswith(prefix)), "start_time", as_of, days=days)
    return (
        rows.groupBy("account_name", "warehouse_name", floor_to("day", F.col("start_time")).alias("day"))
        .agg(
            F.round(F.sum("credits_used"), 4).cast("decimal(28,4)").alias("total_credits"),
            F.count_distinct(floor_to("hour", F.col("start_time"))).alias("active_hours"),
        )
        .orderBy(F.col("day").desc(), "account_name", "warehouse_name")
    )


def hourly_ingest(pipe_usage: DataFrame, prefixes: Sequence[str] = WORKLOAD_PIPE_PREFIXES, n: int = 50) -> DataFrame:
    """Credits, files and MiB per account, pipe and hour; the ``n`` latest hours."""
    rows = pipe_usage.filter(starts_with_any("pipe_name", prefixes))
    return (
        rows.groupBy("account_name", "pipe_name", floor_to("hour", F.col("start_time")).alias("hour"))
        .agg(
            F.sum("credits_used").cast(CREDITS_TOTAL).alias("pipe_credits"),
            F.sum("files_inserted").cast("bigint").alias("files_loaded"),
            (F.sum("bytes_inserted") / F.lit(MIB)).cast("double").alias("mb_loaded"),
        )
        .orderBy(F.col("hour").desc(), "account_name", "pipe_name")
        .limit(n)
    )


def monthly_cost(
    metering: DataFrame, as_of: dt.datetime, prefix: str = WORKLOAD_PREFIX, price: float = CREDIT_PRICE, days: int = 7
) -> DataFrame:
    """Per account: mean daily credits over the days with use, and its 30-day projection and cost.

    Only days with use count and partial days count whole. Each output is rounded once, from
    the exact mean.
    """
    rows = trailing(metering.filter(F.col("warehouse_name").startswith(prefix)), "start_time", as_of, days=days)
    daily = rows.groupBy("account_name", floor_to("day", F.col("start_time")).alias("day")).agg(
        F.sum("credits_used").alias("credits")
    )
    per_account = daily.groupBy("account_name").agg(
        F.count(F.lit(1)).alias("days_used"), F.sum("credits").cast("decimal(28,6)").alias("total")
    )
    days_used = F.col("days_used").cast("decimal(10,0)")
    price_lit = F.lit(price).cast("decimal(10,4)")
    return per_account.select(
        "account_name",
        F.col("days_used").cast("bigint"),
        F.round(F.col("total") / days_used, 4).cast("decimal(28,4)").alias("avg_daily_credits"),
        F.round(F.col("total") * 30 / days_used, 2).cast("decimal(28,2)").alias("est_monthly_credits"),
        F.round(F.col("total") * 30 * price_lit / days_used, 2).cast("decimal(28,2)").alias("est_monthly_cost_usd"),
    )


def budget_alerts(
    metering: DataFrame,
    warehouses: Sequence[str] = WORKLOAD_WAREHOUSES,
    quota: float = MONTHLY_QUOTA,
    levels: Sequence[tuple[int, str]] = BUDGET_LEVELS,
) -> DataFrame:
    """First hour each quota level is reached, per account and calendar month.

    Credits are summed per account and hour, a running total is taken in hour order within
    each month (at most one month of hours per window), each hour is paired with the levels as
    a generated array, and the first hour at or above each level is kept.
    """
    hourly = (
        metering.filter(F.col("warehouse_name").isin(list(warehouses)))
        .groupBy("account_name", floor_to("hour", F.col("start_time")).alias("hour"))
        .agg(F.sum("credits_used").alias("credits"))
        .withColumn("quota_month", F.trunc("hour", "month"))
    )
    month = Window.partitionBy("account_name", "quota_month").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    running = hourly.withColumn("to_date", F.sum("credits").over(month))
    level_array = F.array(*[F.struct(F.lit(p).alias("pct"), F.lit(a).alias("action")) for p, a in levels])
    crossed = running.select("account_name", "quota_month", "hour", "to_date", F.explode(level_array).alias("lv")).filter(
        F.col("to_date") >= F.lit(quota) * F.col("lv.pct") / 100
    )
    first = crossed.groupBy("account_name", "quota_month", F.col("lv.pct").alias("level_pct"), F.col("lv.action").alias("action")).agg(
        F.min(F.struct("hour", "to_date")).alias("f")
    )
    return first.select(
        "account_name",
        "quota_month",
        F.col("level_pct").cast("int"),
        "action",
        F.col("f.hour").alias("crossed_at"),
        F.col("f.to_date").cast(CREDITS_TOTAL).alias("credits_to_date"),
    )


def live_tables(storage: DataFrame, catalog: str = WORKLOAD_DATABASE) -> DataFrame:
    return storage.filter((F.col("table_catalog") == catalog) & (F.col("deleted") == F.lit(False)))


def storage_by_schema(storage: DataFrame, catalog: str = WORKLOAD_DATABASE) -> DataFrame:
    """Live storage per account and schema in GiB, largest first."""
    return (
        live_tables(storage, catalog)
        .groupBy("account_name", "table_schema")
        .agg(
            F.count(F.lit(1)).alias("table_count"),
            (F.sum("bytes") / F.lit(GIB)).alias("total_gb"),
            (F.sum("active_bytes") / F.lit(GIB)).alias("active_gb"),
            (F.sum("time_travel_bytes") / F.lit(GIB)).alias("time_travel_gb"),
            (F.sum("failsafe_bytes") / F.lit(GIB)).alias("failsafe_gb"),
        )
        .orderBy(F.col("total_gb").desc(), "account_name", "table_schema")
    )


def storage_by_table(storage: DataFrame, catalog: str = WORKLOAD_DATABASE) -> DataFrame:
    """Live tables with row count and sizes in MiB, largest first."""
    return (
        live_tables(storage, catalog)
        .orderBy(F.col("bytes").desc(), "table_id")
        .select(
            "table_id",
            "account_name",
            F.col("table_catalog").alias("database_name"),
            "table_schema",
            "table_name",
            "row_count",
            (F.col("bytes") / F.lit(MIB)).alias("size_mb"),
            (F.col("active_bytes") / F.lit(MIB)).alias("active_mb"),
            (F.col("time_travel_bytes") / F.lit(MIB)).alias("time_travel_mb"),
        )
    )


def recent_loads(history: DataFrame, table: str, as_of: dt.datetime | None = None, hours: int = 24, n: int = 20) -> DataFrame:
    """Load attempts of one table in the trailing ``hours``, latest ``n`` (ties: greater load id).

    Without ``as_of`` the latest load of the table is used as the reference time.
    """
    mine = history.filter(F.col("table_name") == table)
    if as_of is None:
        as_of = mine.agg(F.max("last_load_time")).first()[0]
        if as_of is None:
            return mine.limit(0)
    return trailing(mine, "last_load_time", as_of, hours=hours).orderBy(
        F.col("last_load_time").desc(), F.col("load_id").desc()
    ).limit(n)


def recent_pipe_usage(pipe_usage: DataFrame, names: Sequence[str] = WORKLOAD_PIPES, n: int = 50) -> DataFrame:
    """Usage rows of the named pipes, latest ``n`` by start time."""
    return pipe_usage.filter(F.col("pipe_name").isin(list(names))).orderBy(
        F.col("start_time").desc(), "account_name", "pipe_name", "end_time", "credits_used", "files_inserted", "bytes_inserted"
    ).limit(n)


def recent_refreshes(history: DataFrame, names: Sequence[str] = DERIVED_TABLES, n: int = 50) -> DataFrame:
    """Refreshes of the named tables, latest ``n`` by end time (unfinished ones last)."""
    return history.filter(F.col("name").isin(list(names))).orderBy(
        F.col("refresh_end_time").desc_nulls_last(),
        F.col("refresh_start_time").desc(),
        "account_name",
        "name",
        "schema_name",
        "state",
        "rows_written",
    ).limit(n)


def task_runs(history: DataFrame, database: str = WORKLOAD_DATABASE, as_of: dt.datetime | None = None, n: int = 100) -> DataFrame:
    """Per account, the ``n`` latest task runs of the last day, then only those of ``database``.

    The cap applies before the database filter, as the task history function returns them.
    Without ``as_of`` the latest scheduled time in the history is used.
    """
    if as_of is None:
        as_of = history.agg(F.max("scheduled_time")).first()[0]
        if as_of is None:
            return history.limit(0)
    day = trailing(history, "scheduled_time", as_of, days=1)
    rank = F.row_number().over(Window.partitionBy("account_name").orderBy(F.col("scheduled_time").desc(), "query_id"))
    capped = day.withColumn("_rank", rank).filter(F.col("_rank") <= n)
    return capped.filter(F.col("database_name") == database).orderBy(F.col("scheduled_time").desc(), "query_id").select(
        "account_name",
        "query_id",
        F.col("name").alias("task_name"),
        "database_name",
        "schema_name",
        "state",
        "scheduled_time",
        "completed_time",
        whole_seconds_between(F.col("scheduled_time"), F.col("completed_time")).cast("bigint").alias("duration_sec"),
        "error_code",
        "error_message",
    )


def freshness(history: DataFrame, as_of: dt.datetime, targets: dict[str, int] = TARGET_LAGS) -> DataFrame:
    """Current lag of each derived table against its target, per account."""
    target = F.lit(None).cast("bigint")
    for name, sec in targets.items():
        target = F.when(F.col("name") == name, F.lit(sec).cast("bigint")).otherwise(target)
    rows = history.filter(F.col("name").isin(list(targets)))
    last = rows.groupBy("account_name", "name").agg(
        F.max(F.when(F.col("state") == "SUCCEEDED", F.col("refresh_end_time"))).alias("last_refresh_end")
    )
    lag = whole_seconds_between(F.col("last_refresh_end"), _ts(as_of)).cast("bigint")
    return last.select(
        "account_name",
        "name",
        target.alias("target_lag_sec"),
        "last_refresh_end",
        lag.alias("lag_sec"),
        F.when(F.col("last_refresh_end").isNull(), "NEVER_REFRESHED")
        .when(lag <= target, "ON_TIME")
        .otherwise("BEHIND")
        .alias("status"),
    )


def daily_loads(history: DataFrame) -> DataFrame:
    """Per raw table and day of load: files, bytes and rows parsed, loaded and rejected, failed files."""
    return history.groupBy("table_name", floor_to("day", F.col("last_load_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("file_bytes").cast("bigint").alias("file_bytes"),
        F.sum("rows_parsed").cast("bigint").alias("rows_parsed"),
        F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
        F.sum("rows_rejected").cast("bigint").alias("rows_rejected"),
        F.count(F.when(F.col("status") == "LOAD_FAILED", 1)).alias("failed_files"),
    )


def load_durations(history: DataFrame, starts: DataFrame) -> DataFrame:
    """Duration and speed of every finished load, next to the time planned for a file of its size.

    A load without a recorded start has no duration; loads that have not ended are not in the history.
    """
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    timed = history.join(starts.select("load_id", "load_start_time"), "load_id", "left").withColumn(
        "duration_sec", (micros("last_load_time") - micros("load_start_time")) / 1e6
    )
    took = F.when(F.col("duration_sec") > 0, F.col("duration_sec"))
    return timed.select(
        "load_id", "table_name", "file", "status", "load_start_time", "last_load_time", "duration_sec",
        (F.col("rows_loaded") / took).alias("rows_per_sec"),
        (F.col("file_bytes") / MIB / took).alias("mb_per_sec"),
        (F.col("file_bytes") / MIB * PLANNED_SECONDS / PLANNED_MB).alias("planned_sec"),
    )


def load_cycle_estimate(history: DataFrame, starts: DataFrame, pipe_usage: DataFrame) -> DataFrame:
    """Hours and credits of a full reporting cycle by bulk and by continuous loading, measured and planned.

    Bulk loading takes so many files at once, each at the speed of all finished loads together. Continuous loading costs
    what the workload's pipes used per file. An estimate without measurements is null.
    """
    loads = load_durations(history, starts).filter(F.col("status").isin("LOADED", "PARTIALLY_LOADED") & (F.col("duration_sec") > 0))
    seconds_per_byte = F.try_divide(F.sum("duration_sec"), F.sum("file_bytes"))
    hours = loads.join(history.select("load_id", "file_bytes"), "load_id").agg(
        (CYCLE_BYTES / BULK_FILES_AT_ONCE / 3600 * seconds_per_byte).alias("est_hours")
    )
    bulk = hours.select(
        F.lit("BULK").alias("method"), "est_hours", (F.col("est_hours") * CREDITS_PER_HOUR).alias("est_credits"),
        F.lit(PLANNED_BULK_HOURS).alias("planned_hours"), F.lit(PLANNED_BULK_CREDITS).alias("planned_credits"),
    )
    per_file = F.try_divide(F.sum("credits_used").cast("double"), F.sum("files_inserted"))
    none = F.lit(None).cast("double")
    continuous = pipe_usage.filter(F.col("pipe_name").isin(list(WORKLOAD_PIPES))).agg((CYCLE_FILES * per_file).alias("est_credits")).select(
        F.lit("CONTINUOUS").alias("method"), none.alias("est_hours"), "est_credits", none.alias("planned_hours"),
        F.lit(PLANNED_CONTINUOUS_CREDITS).alias("planned_credits"),
    )
    return bulk.unionByName(continuous)
