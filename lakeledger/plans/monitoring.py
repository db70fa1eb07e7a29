"""Usage, cost and health report jobs for the workload's warehouses, pipes, tasks and tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeledger.operators import monitoring as mon
from lakeledger.plans.inputs import Inputs
from lakeledger.schemas import RESULTS_TABLE

REPORT_TIME = dt.datetime(2027, 1, 1)


def hourly_warehouse_credits(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_TIME) -> DataFrame:
    """Credits per workload warehouse and hour over the last seven days."""
    return mon.hourly_credits(Inputs(spark, root).table("warehouse_metering"), as_of)


def daily_warehouse_credits(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_TIME) -> DataFrame:
    """Credits and active hours per workload warehouse and day over the last thirty days."""
    return mon.daily_credits(Inputs(spark, root).table("warehouse_metering"), as_of)


def hourly_pipe_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Continuous-load credits, files and MiB per workload pipe and hour, latest fifty."""
    return mon.hourly_ingest(Inputs(spark, root).table("pipe_usage"))


def monthly_cost_estimate(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_TIME) -> DataFrame:
    """Monthly credits and cost projected from the last seven days of workload use."""
    return mon.monthly_cost(Inputs(spark, root).table("warehouse_metering"), as_of)


def budget_alerts(spark: SparkSession, root: str) -> DataFrame:
    """First crossing of each monthly quota level by the three workload warehouses."""
    return mon.budget_alerts(Inputs(spark, root).table("warehouse_metering"))


def storage_by_schema(spark: SparkSession, root: str) -> DataFrame:
    """Live storage of the workload database by schema, largest first."""
    return mon.storage_by_schema(Inputs(spark, root).table("table_storage"))


def storage_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Live tables of the workload database with sizes, largest first."""
    return mon.storage_by_table(Inputs(spark, root).table("table_storage"))


def recent_result_loads(spark: SparkSession, root: str, table: str = RESULTS_TABLE) -> DataFrame:
    """Load attempts of the raw results table in the 24 hours before its latest load."""
    return mon.recent_loads(Inputs(spark, root).table("load_history"), table)


def recent_pipe_usage(spark: SparkSession, root: str) -> DataFrame:
    """Usage rows of the three workload pipes, latest fifty."""
    return mon.recent_pipe_usage(Inputs(spark, root).table("pipe_usage"))


def load_durations(spark: SparkSession, root: str) -> DataFrame:
    """Time each load took, its speed and the time planned for it."""
    inputs = Inputs(spark, root)
    return mon.load_durations(inputs.table("load_history"), inputs.table("load_starts"))


def load_cycle_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Hours and credits of a full reporting cycle, bulk against continuous loading."""
    inputs = Inputs(spark, root)
    return mon.load_cycle_estimate(inputs.table("load_history"), inputs.table("load_starts"), inputs.table("pipe_usage"))


def recent_refreshes(spark: SparkSession, root: str) -> DataFrame:
    """Refreshes of the two derived workload tables, latest fifty."""
    return mon.recent_refreshes(Inputs(spark, root).table("refresh_history"))


def task_runs_last_day(spark: SparkSession, root: str) -> DataFrame:
    """The last day's task runs of the workload database with state, error and duration."""
    return mon.task_runs(Inputs(spark, root).table("task_history"))


def freshness_status(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_TIME) -> DataFrame:
    """Lag of each derived table against its target lag."""
    return mon.freshness(Inputs(spark, root).table("refresh_history"), as_of)


def daily_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table and day: files, bytes and rows parsed, loaded and rejected by the loads."""
    return mon.daily_loads(Inputs(spark, root).table("load_history"))


# DuckDB statements stating what each report returns, for the report time used above.
HOURLY_WAREHOUSE_CREDITS_SQL = """
SELECT account_name, warehouse_name, date_trunc('hour', start_time) AS hour,
       CAST(sum(credits_used) AS DECIMAL(28,6)) AS credits_used,
       CAST(sum(credits_used_compute) AS DECIMAL(28,6)) AS compute_credits,
       CAST(sum(credits_used_cloud_services) AS DECIMAL(28,6)) AS cloud_services_credits
FROM warehouse_metering
WHERE starts_with(warehouse_name, 'ACTUARIAL') AND start_time >= TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 7 DAY
GROUP BY 1, 2, 3
"""

DAILY_WAREHOUSE_CREDITS_SQL = """
SELECT account_name, warehouse_name, date_trunc('day', start_time) AS day,
       CAST(round(sum(credits_used), 4) AS DECIMAL(28,4)) AS total_credits,
       count(DISTINCT date_trunc('hour', start_time)) AS active_hours
FROM warehouse_metering
WHERE starts_with(warehouse_name, 'ACTUARIAL') AND start_time >= TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY
GROUP BY 1, 2, 3
"""

HOURLY_PIPE_INGEST_SQL = """
SELECT account_name, pipe_name, date_trunc('hour', start_time) AS hour,
       CAST(sum(credits_used) AS DECIMAL(28,6)) AS pipe_credits,
       CAST(sum(files_inserted) AS BIGINT) AS files_loaded,
       CAST(sum(bytes_inserted) AS DOUBLE) / 1048576 AS mb_loaded
FROM pipe_usage
WHERE starts_with(pipe_name, 'ACTUARIAL') OR starts_with(pipe_name, 'CASHFLOW') OR starts_with(pipe_name, 'RUN_METADATA')
GROUP BY 1, 2, 3
ORDER BY hour DESC, account_name, pipe_name
LIMIT 50
"""

MONTHLY_COST_ESTIMATE_SQL = """
WITH daily AS (
  SELECT account_name, date_trunc('day', start_time) AS day, sum(credits_used) AS credits
  FROM warehouse_metering
  WHERE starts_with(warehouse_name, 'ACTUARIAL') AND start_time >= TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 7 DAY
  GROUP BY 1, 2
), acct AS (
  SELECT account_name, count(*) AS days_used, CAST(sum(credits) AS DECIMAL(28,6)) AS total FROM daily GROUP BY 1
)
SELECT account_name, days_used,
       CAST(round(CAST(total AS DECIMAL(38,12)) / days_used, 4) AS DECIMAL(28,4)) AS avg_daily_credits,
       CAST(round(CAST(total * 30 AS DECIMAL(38,12)) / days_used, 2) AS DECIMAL(28,2)) AS est_monthly_credits,
       CAST(round(CAST(total * 90 AS DECIMAL(38,12)) / days_used, 2) AS DECIMAL(28,2)) AS est_monthly_cost_usd
FROM acct
"""

BUDGET_ALERTS_SQL = """
WITH hourly AS (
  SELECT account_name, date_trunc('hour', start_time) AS hour, sum(credits_used) AS credits
  FROM warehouse_metering
  WHERE warehouse_name IN ('ACTUARIAL_INGEST_WH', 'ACTUARIAL_TRANSFORM_WH', 'ACTUARIAL_ANALYTICS_WH')
  GROUP BY 1, 2
), running AS (
  SELECT *, CAST(date_trunc('month', hour) AS DATE) AS quota_month,
         sum(credits) OVER (PARTITION BY account_name, date_trunc('month', hour) ORDER BY hour) AS to_date
  FROM hourly
), levels(level_pct, action) AS (
  VALUES (50, 'NOTIFY'), (75, 'NOTIFY'), (90, 'NOTIFY'), (100, 'SUSPEND'), (110, 'SUSPEND_IMMEDIATE')
)
SELECT account_name, quota_month, CAST(level_pct AS INTEGER) AS level_pct, action,
       min(hour) AS crossed_at, CAST(arg_min(to_date, hour) AS DECIMAL(28,6)) AS credits_to_date
FROM running JOIN levels ON to_date >= level_pct
GROUP BY 1, 2, 3, 4
"""

STORAGE_BY_SCHEMA_SQL = """
SELECT account_name, table_schema, count(*) AS table_count,
       sum(bytes) / 1073741824.0 AS total_gb, sum(active_bytes) / 1073741824.0 AS active_gb,
       sum(time_travel_bytes) / 1073741824.0 AS time_travel_gb, sum(failsafe_bytes) / 1073741824.0 AS failsafe_gb
FROM table_storage
WHERE table_catalog = 'ACTUARIAL_LAB_DB' AND NOT deleted
GROUP BY 1, 2
"""

STORAGE_BY_TABLE_SQL = """
SELECT table_id, account_name, table_catalog AS database_name, table_schema, table_name, row_count,
       bytes / 1048576.0 AS size_mb, active_bytes / 1048576.0 AS active_mb, time_travel_bytes / 1048576.0 AS time_travel_mb
FROM table_storage
WHERE table_catalog = 'ACTUARIAL_LAB_DB' AND NOT deleted
"""

RECENT_RESULT_LOADS_SQL = """
WITH mine AS (SELECT * FROM load_history WHERE table_name = 'ACTUARIAL_RESULTS_RAW')
SELECT * FROM mine
WHERE last_load_time >= (SELECT max(last_load_time) FROM mine) - INTERVAL 24 HOUR
ORDER BY last_load_time DESC, load_id DESC
LIMIT 20
"""

RECENT_PIPE_USAGE_SQL = """
SELECT * FROM pipe_usage
WHERE pipe_name IN ('ACTUARIAL_RESULTS_PIPE', 'CASHFLOW_PROJECTIONS_PIPE', 'RUN_METADATA_PIPE')
ORDER BY start_time DESC, account_name, pipe_name, end_time, credits_used, files_inserted, bytes_inserted
LIMIT 50
"""

RECENT_REFRESHES_SQL = """
SELECT * FROM refresh_history
WHERE name IN ('RESULTS_ENRICHED_DT', 'COHORT_SUMMARY_DT')
ORDER BY refresh_end_time DESC NULLS LAST, refresh_start_time DESC, account_name, name, schema_name, state, rows_written
LIMIT 50
"""

TASK_RUNS_LAST_DAY_SQL = """
WITH day AS (
  SELECT *, row_number() OVER (PARTITION BY account_name ORDER BY scheduled_time DESC, query_id) AS rn
  FROM task_history
  WHERE scheduled_time >= (SELECT max(scheduled_time) FROM task_history) - INTERVAL 1 DAY
)
SELECT account_name, query_id, name AS task_name, database_name, schema_name, state, scheduled_time, completed_time,
       date_diff('second', date_trunc('second', scheduled_time), date_trunc('second', completed_time)) AS duration_sec,
       error_code, error_message
FROM day
WHERE rn <= 100 AND database_name = 'ACTUARIAL_LAB_DB'
"""

FRESHNESS_STATUS_SQL = """
WITH targets(name, target_lag_sec) AS (VALUES ('RESULTS_ENRICHED_DT', 60), ('COHORT_SUMMARY_DT', 300)),
last AS (
  SELECT account_name, h.name, max(refresh_end_time) FILTER (WHERE state = 'SUCCEEDED') AS last_refresh_end
  FROM refresh_history h JOIN targets t ON h.name = t.name
  GROUP BY 1, 2
)
SELECT account_name, l.name, CAST(target_lag_sec AS BIGINT) AS target_lag_sec, last_refresh_end,
       date_diff('second', date_trunc('second', last_refresh_end), TIMESTAMP '2027-01-01 00:00:00') AS lag_sec,
       CASE WHEN last_refresh_end IS NULL THEN 'NEVER_REFRESHED'
            WHEN date_diff('second', date_trunc('second', last_refresh_end), TIMESTAMP '2027-01-01 00:00:00') <= target_lag_sec
            THEN 'ON_TIME' ELSE 'BEHIND' END AS status
FROM last l JOIN targets t ON l.name = t.name
"""

DAILY_LOAD_SUMMARY_SQL = """
SELECT table_name, date_trunc('day', last_load_time) AS day, count(*) AS files,
       CAST(sum(file_bytes) AS BIGINT) AS file_bytes, CAST(sum(rows_parsed) AS BIGINT) AS rows_parsed,
       CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded, CAST(sum(rows_rejected) AS BIGINT) AS rows_rejected,
       count(*) FILTER (WHERE status = 'LOAD_FAILED') AS failed_files
FROM load_history GROUP BY 1, 2
"""

LOAD_DURATIONS_SQL = """
SELECT load_id, table_name, file, status, load_start_time, last_load_time, d AS duration_sec,
       rows_loaded / nullif(greatest(d, 0), 0) AS rows_per_sec, file_bytes / 1048576 / nullif(greatest(d, 0), 0) AS mb_per_sec,
       file_bytes / 1048576 * 5 / 250 AS planned_sec
FROM (SELECT h.*, s.load_start_time, date_diff('microsecond', s.load_start_time, last_load_time) / 1e6 AS d
      FROM load_history h LEFT JOIN load_starts s USING (load_id)) x
"""

LOAD_CYCLE_ESTIMATE_SQL = f"""
SELECT 'BULK' AS method, h AS est_hours, 16 * h AS est_credits, 10.0::DOUBLE AS planned_hours, 160.0::DOUBLE AS planned_credits
FROM (SELECT 30 * 1024.0^4 / (16 * nullif(sum(file_bytes) / sum(duration_sec), 0)) / 3600 AS h
      FROM ({LOAD_DURATIONS_SQL}) d JOIN (SELECT load_id, file_bytes FROM load_history) b USING (load_id)
      WHERE status IN ('LOADED', 'PARTIALLY_LOADED') AND duration_sec > 0) x
UNION ALL
SELECT 'CONTINUOUS', NULL, 120000 * CAST(sum(credits_used) AS DOUBLE) / nullif(sum(files_inserted), 0), NULL, 7.2
FROM pipe_usage WHERE pipe_name IN ('ACTUARIAL_RESULTS_PIPE', 'CASHFLOW_PROJECTIONS_PIPE', 'RUN_METADATA_PIPE')
"""
