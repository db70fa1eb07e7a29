"""Cashflow projections: generation, present values and consistency checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.schemas import DISCOUNT, MONEY, MONEY_TOTAL

SERIES = ("run_id", "model_point_id")
# Most rows that one task projects.
TASK_ROWS = 20_000_000


def _half_up_div(num: Column, den: int) -> Column:
    """Integer ``num / den`` rounded half up, for ``num >= 0`` and ``den > 0``."""
    return F.floor((num * 2 + den) / F.lit(2 * den)).cast("bigint")


def _cents_to_money(cents: Column) -> Column:
    """An exact amount of cents as decimal(18,2).

    decimal(15,0) x decimal(2,2) is decimal(18,2), which Spark keeps in a long, so the
    conversion costs one multiplication (amounts up to 10^13).
    """
    return (cents.cast("decimal(15,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(MONEY)


def _discount_factor(month: Column, rate: float) -> Column:
    """(1 / (1 + rate)) ^ (month / 12) rounded half up to 8 places, as decimal(12,8).

    Rounded in units of 10^-8 as a long (a discount factor is at most 1 for a positive rate),
    then scaled: decimal(9,0) x decimal(8,8) is decimal(18,8), again long-backed.
    """
    units = F.floor(F.pow(F.lit(1.0) / F.lit(1.0 + rate), month / F.lit(12.0)) * F.lit(1e8) + F.lit(0.5))
    return (units.cast("decimal(9,0)") * F.lit("0.00000001").cast("decimal(8,8)")).cast(DISCOUNT)


def project_cashflows(
    points: DataFrame,
    months: int = 360,
    base_premium: int = 1000,
    base_claim: int = 600,
    base_expense: int = 100,
    rate: float = 0.04,
    point_bound: int | None = None,
) -> DataFrame:
    """One row per point and month 1..``months`` with the projection formulas, without noise.

    premium = base x max(0, 1 - m / (1.2 M)); claim = base x (1 + 0.3 m / M); expense = base;
    investment = 3% of premium; each is rounded half up to 2 places before the next uses it.
    The amounts are computed exactly in integer cents: 1 - m / (1.2 M) = (6M - 5m) / 6M and
    1 + 0.3 m / M = (10M + 3m) / 10M. net = premium - claim - expense + investment. The
    discount factor is (1 / (1 + rate)) ^ (m / 12) to 8 places. ``point_bound`` is an upper bound on the number of points
    that is cheaper to know than the number itself; without it they are counted.
    """
    m = F.col("projection_month").cast("bigint")
    premium = _half_up_div(F.lit(base_premium * 100) * F.greatest(F.lit(6 * months) - m * 5, F.lit(0)), 6 * months)
    claim = _half_up_div(F.lit(base_claim * 100) * (F.lit(10 * months) + m * 3), 10 * months)
    cents = points.sparkSession.range(1, months + 1).select(
        F.col("id").cast("int").alias("projection_month")
    ).select(
        "projection_month",
        premium.alias("p"),
        claim.alias("c"),
        F.lit(base_expense * 100).cast("bigint").alias("e"),
    ).withColumn("i", _half_up_div(F.col("p") * 3, 100))
    # Without noise the amounts depend on the month alone, so each month is computed once for all points.
    schedule = cents.select(
        "projection_month",
        _cents_to_money(F.col("p")).alias("premium_inflow"),
        _cents_to_money(F.col("c")).alias("claim_outflow"),
        _cents_to_money(F.col("e")).alias("expense_outflow"),
        _cents_to_money(F.col("i")).alias("investment_income"),
        _cents_to_money(F.col("p") - F.col("c") - F.col("e") + F.col("i")).alias("net_cashflow"),
        _discount_factor(F.col("projection_month"), rate).alias("discount_factor"),
    )
    # Each point becomes ``months`` rows, so the points are spread over every core first, and over more tasks the more
    # there are; the point list is small next to its projection, so this shuffle is cheap.
    bound = points.count() if point_bound is None else point_bound
    tasks = max(points.sparkSession.sparkContext.defaultParallelism, -(-bound * months // TASK_ROWS))
    out = points.repartition(tasks).select(*SERIES, F.explode(F.sequence(F.lit(1), F.lit(months))).alias("projection_month"))
    return out.join(F.broadcast(schedule), "projection_month").select(*SERIES, *schedule.columns)


def present_values(cashflows: DataFrame) -> DataFrame:
    """Per series: months used, undiscounted net and the exact sum of net x own discount factor.

    Rows equal in series, month and all six numbers count once. The input is partitioned once
    by series, which serves both the de-duplication and the per-series sums.
    """
    nums = ("premium_inflow", "claim_outflow", "expense_outflow", "investment_income", "net_cashflow", "discount_factor")
    usable = cashflows.filter(F.col("net_cashflow").isNotNull() & F.col("discount_factor").isNotNull())
    distinct_rows = usable.select(*SERIES, "projection_month", *nums).repartition(*SERIES).dropDuplicates(
        [*SERIES, "projection_month", *nums]
    )
    return distinct_rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("months_used"),
        F.sum("net_cashflow").cast(MONEY_TOTAL).alias("undiscounted_net"),
        F.round(F.sum(F.col("net_cashflow") * F.col("discount_factor")), 2).cast(MONEY_TOTAL).alias("pv_net_cashflow"),
    )


def horizon_gaps(cashflows: DataFrame, horizon: int = 360) -> DataFrame:
    """Series with missing, repeated or out-of-range months (below 1 or above ``horizon``)."""
    per = cashflows.groupBy(*SERIES).agg(
        F.min("projection_month").alias("min_month"),
        F.max("projection_month").alias("max_month"),
        F.count(F.lit(1)).alias("month_rows"),
        F.count_distinct("projection_month").alias("distinct_months"),
    )
    per = per.withColumn(
        "missing_months", (F.col("max_month") - F.col("min_month") + 1 - F.col("distinct_months")).cast("bigint")
    ).withColumn("repeated_rows", (F.col("month_rows") - F.col("distinct_months")).cast("bigint"))
    return per.filter(
        (F.col("missing_months") > 0) | (F.col("repeated_rows") > 0) | (F.col("min_month") < 1) | (F.col("max_month") > horizon)
    ).select(*SERIES, "min_month", "max_month", "month_rows", "distinct_months", "missing_months", "repeated_rows")


def formula_breaks(cashflows: DataFrame, rate: float = 0.04) -> DataFrame:
    """Rows breaking the net identity (by more than 0.01) or the discount law (by more than 1e-8)."""
    p, c, e, i, n = (F.col(x) for x in ("premium_inflow", "claim_outflow", "expense_outflow", "investment_income", "net_cashflow"))
    net_bad = p.isNotNull() & c.isNotNull() & e.isNotNull() & i.isNotNull() & n.isNotNull() & (
        F.abs(n - (p - c - e + i)) > F.lit("0.01").cast("decimal(4,2)")
    )
    law = F.pow(F.lit(1.0) / F.lit(1.0 + rate), F.col("projection_month") / F.lit(12.0))
    disc_bad = F.col("discount_factor").isNotNull() & (F.abs(F.col("discount_factor").cast("double") - law) > F.lit(1e-8))
    checks = F.array_compact(F.array(F.when(net_bad, F.lit("net")), F.when(disc_bad, F.lit("discount"))))
    return cashflows.select(
        "source_file", "file_row_index", F.explode(checks).alias("check_name"), *SERIES, "projection_month"
    )


def orphan_series(cashflows: DataFrame, results: DataFrame) -> DataFrame:
    """Cashflow series with no result row for the same run and model point."""
    series = cashflows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("cashflow_rows"))
    result_points = results.select(*SERIES).distinct()
    result_runs = results.select("run_id").distinct().withColumn("run_has_results", F.lit(True))
    orphans = series.join(result_points, list(SERIES), "left_anti")
    return orphans.join(result_runs, "run_id", "left").select(
        *SERIES, "cashflow_rows", F.coalesce("run_has_results", F.lit(False)).alias("run_has_results")
    )
