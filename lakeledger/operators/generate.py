"""Synthetic valuation results, run metadata and noisy cashflow projections, generated in Spark.

Every random draw is a hash of (seed, row keys, field name) scaled to its range, so the output
is the same whatever the partitioning and can be regenerated piece by piece on any cluster.
Amounts are rounded to 2 places at each step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.schemas import MONEY

# Scenario names in generation order, cohorts, model versions and reporting standards.
SCENARIOS = ("BASE", "STRESS_UP", "STRESS_DOWN", "ADVERSE", "FAVORABLE")
COHORTS = ("COH-LIFE-001", "COH-LIFE-002", "COH-ANN-001", "COH-ANN-002", "COH-DIS-001")
MODEL_VERSIONS = ("v4.2.1", "v4.3.0", "v4.3.1")
STANDARDS = ("IFRS17", "USGAAP")
NODE_COUNTS = (8, 16, 32, 64)
FIRST_VALUATION = dt.date(2025, 12, 31)
DAYS_BETWEEN_RUNS = 90


def uniform(seed: int, keys: Sequence[Column | str], field: str, low: float, high: float) -> Column:
    """A draw from U(low, high) determined by ``seed``, the row's ``keys`` and ``field``."""
    h = F.xxhash64(F.lit(seed), F.lit(field), *[F.col(k) if isinstance(k, str) else k for k in keys])
    unit = (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))
    return F.lit(low) + unit * F.lit(high - low)


def pick(seed: int, keys: Sequence[Column | str], field: str, choices: Sequence) -> Column:
    """One of ``choices``, uniformly, determined like ``uniform``."""
    h = F.xxhash64(F.lit(seed), F.lit(field), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.element_at(F.array(*[F.lit(c) for c in choices]), (F.pmod(h, F.lit(len(choices))) + 1).cast("int"))


def _money(x: Column) -> Column:
    return F.round(x, 2).cast(MONEY)


def split_margin(margin: Column) -> tuple[Column, Column]:
    """(CSM, loss component): CSM = max(margin, 0), loss = |min(margin, 0)|; NULL margin gives NULLs."""
    csm = F.when(margin.isNotNull(), F.greatest(margin, F.lit(0).cast(MONEY)))
    loss = F.when(margin.isNotNull(), F.abs(F.least(margin, F.lit(0).cast(MONEY))))
    return csm.cast(MONEY), loss.cast(MONEY)


def generate_results(spark: SparkSession, runs: int, points: int, scenarios: int = 3, seed: int = 42) -> DataFrame:
    """Results for run x model point x the first ``scenarios`` scenarios x both standards.

    Each (run, point) draws one cohort. PVFCF ~ U(50k, 500k); as multiples of PVFCF: BEL
    U(.85, 1.05), RA U(.02, .08), margin U(-.05, .20), revenue U(.03, .10); expense = revenue x
    U(.4, .8). Run n is valued at the first valuation date plus 90 (n - 1) days.
    """
    # One id per (run, point), split into its two parts; spark.range spreads the ids over tasks.
    grid = spark.range(0, runs * points).select(
        (F.floor(F.col("id") / points) + 1).cast("bigint").alias("run_no"), (F.col("id") % points + 1).alias("point_no")
    )
    base = grid.select(
        "run_no",
        "point_no",
        F.format_string("RUN-%03d", "run_no").alias("run_id"),
        F.format_string("MP-%05d", "point_no").alias("model_point_id"),
        pick(seed, ["run_no", "point_no"], "cohort", COHORTS).alias("cohort_id"),
        F.date_add(F.lit(FIRST_VALUATION), ((F.col("run_no") - 1) * DAYS_BETWEEN_RUNS).cast("int")).alias("valuation_date"),
        F.explode(F.array(*[F.lit(s) for s in SCENARIOS[:scenarios]])).alias("scenario_id"),
    ).select("*", F.explode(F.array(*[F.lit(s) for s in STANDARDS])).alias("reporting_standard"))
    keys = ["run_no", "point_no", "scenario_id", "reporting_standard"]
    pv = _money(uniform(seed, keys, "pvfcf", 50_000, 500_000))
    drawn = base.withColumn("present_value_future_cashflows", pv)
    pvc = F.col("present_value_future_cashflows")
    margin = _money(pvc * uniform(seed, keys, "margin", -0.05, 0.20))
    csm, loss = split_margin(margin)
    revenue = _money(pvc * uniform(seed, keys, "revenue", 0.03, 0.10))
    drawn = drawn.select(
        "*",
        csm.alias("contractual_service_margin"),
        loss.alias("loss_component"),
        _money(pvc * uniform(seed, keys, "ra", 0.02, 0.08)).alias("risk_adjustment"),
        _money(pvc * uniform(seed, keys, "bel", 0.85, 1.05)).alias("best_estimate_liability"),
        revenue.alias("insurance_revenue"),
    )
    expense = _money(F.col("insurance_revenue") * uniform(seed, keys, "expense", 0.4, 0.8))
    return drawn.withColumn("insurance_service_expense", expense).select(
        "run_id", "scenario_id", "model_point_id", "cohort_id", "valuation_date", "reporting_standard",
        "present_value_future_cashflows", "contractual_service_margin", "loss_component", "risk_adjustment",
        "best_estimate_liability", "insurance_revenue", "insurance_service_expense",
    )


def generate_run_metadata(
    spark: SparkSession, runs: int, points: int, scenarios: int = 3, as_of: dt.datetime | None = None, seed: int = 42
) -> DataFrame:
    """One metadata row per run: start 1-48 hours before ``as_of``, 300-7,200 s long, on 8-64 nodes.

    Status is COMPLETED; compute seconds = duration x nodes; the point count is the run's result
    rows (points x scenarios x 2 standards).
    """
    as_of = as_of or dt.datetime(2026, 1, 1)
    r = spark.range(1, runs + 1).withColumnRenamed("id", "run_no")
    hours_before = F.floor(uniform(seed, ["run_no"], "start", 1, 49)).cast("int")
    duration = F.floor(uniform(seed, ["run_no"], "duration", 300, 7201)).cast("int")
    nodes = pick(seed, ["run_no"], "nodes", NODE_COUNTS)
    start = F.timestamp_add("HOUR", -hours_before, F.lit(as_of).cast("timestamp_ntz"))
    out = r.select(
        F.format_string("RUN-%03d", "run_no").alias("run_id"),
        start.alias("run_start_ts"),
        duration.alias("_duration"),
        nodes.alias("node_count"),
        pick(seed, ["run_no"], "version", MODEL_VERSIONS).alias("model_version"),
    )
    return out.select(
        "run_id",
        "run_start_ts",
        F.timestamp_add("SECOND", F.col("_duration"), F.col("run_start_ts")).alias("run_end_ts"),
        F.lit("COMPLETED").alias("status"),
        "model_version",
        F.lit(scenarios).cast("int").alias("scenario_count"),
        F.lit(points * scenarios * len(STANDARDS)).cast("bigint").alias("model_point_count"),
        F.col("node_count").cast("int"),
        (F.col("_duration") * F.col("node_count")).cast("bigint").alias("total_compute_seconds"),
    )


def noisy_cashflows(
    points: DataFrame,
    months: int = 360,
    seed: int = 42,
    rate: float = 0.04,
) -> DataFrame:
    """Monthly cashflows per (run, point) with bases drawn per point and noise drawn per month.

    Bases: premium U(500, 5000), claim U(200, 3000), expense U(50, 500) per point. Month m of M:
    premium = base x max(0, 1 - m / (1.2 M)) x U(.9, 1.1); claim = base x (1 + 0.3 m / M) x
    U(.8, 1.2); expense = base x U(.9, 1.1); investment = premium x 0.03 x U(.8, 1.2); each
    rounded to 2 places. Net and discount factor as in ``project_cashflows``.
    """
    from lakeledger.operators.cashflows import _discount_factor

    pk = ["run_id", "model_point_id"]
    cores = points.sparkSession.sparkContext.defaultParallelism
    based = points.select(
        *pk,
        uniform(seed, pk, "base_premium", 500, 5000).alias("bp"),
        uniform(seed, pk, "base_claim", 200, 3000).alias("bc"),
        uniform(seed, pk, "base_expense", 50, 500).alias("be"),
    ).repartition(cores)
    rows = based.select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("projection_month"))
    mk = [*pk, "projection_month"]
    m = F.col("projection_month").cast("double")
    premium = _money(F.col("bp") * F.greatest(F.lit(0.0), F.lit(1.0) - m / F.lit(1.2 * months)) * uniform(seed, mk, "premium", 0.9, 1.1))
    claim = _money(F.col("bc") * (F.lit(1.0) + F.lit(0.3) * m / F.lit(float(months))) * uniform(seed, mk, "claim", 0.8, 1.2))
    expense = _money(F.col("be") * uniform(seed, mk, "expense", 0.9, 1.1))
    out = rows.select(*pk, F.col("projection_month").cast("int"), premium.alias("premium_inflow"),
                      claim.alias("claim_outflow"), expense.alias("expense_outflow"))
    investment = _money(F.col("premium_inflow") * F.lit(0.03) * uniform(seed, mk, "investment", 0.8, 1.2))
    out = out.withColumn("investment_income", investment)
    net = (F.col("premium_inflow") - F.col("claim_outflow") - F.col("expense_outflow") + F.col("investment_income")).cast(MONEY)
    return out.withColumn("net_cashflow", net).withColumn("discount_factor", _discount_factor(F.col("projection_month"), rate))
