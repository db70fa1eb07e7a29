"""Comparisons of liabilities: scenarios with the base, one reporting date with the last, one standard with the other.

All of them start from one row per natural key of the results. Each shuffles those rows once, by a key that
includes the model point, so a run that holds a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.joins import broadcast_if_small
from lakeledger.operators.cashflows import present_values
from lakeledger.operators.results import first_copies
from lakeledger.schemas import MONEY_TOTAL
from lakeledger.storage import written_once

BASE = "BASE"
IFRS, GAAP = "IFRS17", "USGAAP"
# The parts of the net liability.
PARTS = {"bel": "best_estimate_liability", "ra": "risk_adjustment", "csm": "contractual_service_margin"}


def _amounts() -> list[Column]:
    """BEL, RA and CSM under short names, null as 0."""
    return [F.coalesce(F.col(c), F.lit(0)).alias(short) for short, c in PARTS.items()]


def _total(value: Column, name: str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_TOTAL).alias(name)


def scenario_impact(results: DataFrame) -> DataFrame:
    """Change of the liability in every other scenario against the base scenario of the same run.

    A row is matched with the base row of its run, model point and standard; ``points_without_base`` counts those that
    have none. Sums are taken over matched rows only, by run, scenario, cohort and standard.
    """
    point = ("run_id", "model_point_id", "reporting_standard")
    amounts = F.struct(*_amounts())
    base = F.max(F.when(F.col("scenario_id") == BASE, amounts)).over(Window.partitionBy(*point))
    rows = first_copies(results.repartition(*point)).withColumn("own", amounts).withColumn("base", base)
    matched = F.col("base").isNotNull()
    delta = lambda *parts: F.when(matched, sum(F.col(f"own.{p}") - F.col(f"base.{p}") for p in parts))
    return rows.filter(F.col("scenario_id") != BASE).groupBy("run_id", "scenario_id", "cohort_id", "reporting_standard").agg(
        F.count(F.when(matched, 1)).alias("points_compared"),
        F.count(F.when(~matched, 1)).alias("points_without_base"),
        _total(F.when(matched, sum(F.col(f"base.{p}") for p in PARTS)), "base_net_liability"),
        *[_total(delta(p), f"delta_{p}") for p in PARTS],
        _total(delta(*PARTS), "delta_net_liability"),
    )


def _official_runs(runs: DataFrame, latest_metadata: DataFrame) -> DataFrame:
    """The official run of each ``valuation_date`` in ``runs``, with the dates before and after that have one as well.

    It is the completed run that ended last; an unknown end counts as the earliest, and of equal ones the greater run id wins.
    """
    completed = latest_metadata.filter(F.col("status") == "COMPLETED").select("run_id", "run_end_ts")
    last = F.max(F.struct("run_end_ts", "run_id"))["run_id"].alias("run_id")
    official = runs.select("valuation_date", "run_id").distinct().join(completed, "run_id").groupBy("valuation_date").agg(last)
    # One row for each reporting date, so a single window takes them all.
    order = Window.orderBy("valuation_date")
    return official.select(
        "valuation_date", "run_id", F.lag("valuation_date").over(order).alias("previous"), F.lead("valuation_date").over(order).alias("next")
    )


def _sides(rows: DataFrame, official: DataFrame) -> DataFrame:
    """Rows of official runs, once as the end of their own movement (``closes``) and once as the start of the next one."""
    found = rows.join(broadcast_if_small(official), ["valuation_date", "run_id"])
    closing = F.struct(F.col("valuation_date").alias("date"), F.col("previous").alias("previous_date"), F.lit(True).alias("closes"))
    opening = F.struct(F.col("next").alias("date"), F.col("valuation_date").alias("previous_date"), F.lit(False).alias("closes"))
    roles = F.array(F.when(F.col("previous").isNotNull(), closing), F.when(F.col("next").isNotNull(), opening))
    return found.withColumn("role", F.explode(F.array_compact(roles))).select(*rows.columns[2:], "role.*")


def reporting_date_movement(results: DataFrame, latest_metadata: DataFrame) -> DataFrame:
    """Movement of each cohort's liability between reporting dates that follow each other.

    The official run of a date is its completed run with base results that ended last. Dates without an official run
    drop out, so the next one is compared with the date before them. A cohort that only one of two dates has counts 0 on the other.
    """
    keys = ("cohort_id", "reporting_standard")
    parts = [*PARTS, "loss"]
    amounts = [*_amounts(), F.coalesce("loss_component", F.lit(0)).alias("loss")]
    rows = first_copies(results.filter(F.col("scenario_id") == BASE)).select("valuation_date", "run_id", *keys, *amounts)
    # One row for each run, date, cohort and standard, which the choice of runs and the totals both use.
    totals = written_once(rows.groupBy("valuation_date", "run_id", *keys).agg(*[_total(F.col(p), p) for p in parts]), "official-totals")
    sides = _sides(totals, _official_runs(totals, latest_metadata))
    net = F.col("bel") + F.col("ra") + F.col("csm")
    closes = F.col("closes")
    change = lambda p: _total(F.when(closes, F.col(p)).otherwise(-F.col(p)), f"change_{p}")
    moved = sides.groupBy(F.col("date").alias("valuation_date"), *keys, "previous_date").agg(
        _total(F.when(~closes, net), "opening_net_liability"), _total(F.when(closes, net), "closing_net_liability"), *map(change, parts)
    )
    return moved.select(
        "valuation_date", *keys, "previous_date", "opening_net_liability", "change_bel", "change_ra", "change_csm",
        "closing_net_liability", F.col("change_loss").alias("change_loss_component"),
    )


def movement_by_cause(results: DataFrame, latest_metadata: DataFrame) -> DataFrame:
    """What moved each cohort's liability between the official runs of reporting dates that follow each other.

    A contract is a model point under one standard. It is new, ended, or measured again; if its cohort changed, its
    earlier liability is transferred from the old cohort to the new one. The opening liability and the four causes
    add up to the closing one, and the transfers of a date and standard to zero.
    """
    point = ("reporting_standard", "model_point_id")
    net = sum(F.coalesce(F.col(c), F.lit(0)) for c in PARTS.values()).cast(MONEY_TOTAL).alias("net")
    rows = first_copies(results.filter(F.col("scenario_id") == BASE)).select("valuation_date", "run_id", *point, "cohort_id", net)
    # Written with six columns, as both the choice of runs and the movements read the first copies.
    rows = written_once(rows, "official-contracts")
    sides = _sides(rows, _official_runs(rows, latest_metadata))
    # An official run has one row of a contract, so each side holds one value at most.
    side = lambda closes: F.max(F.when(F.col("closes") == closes, F.struct("cohort_id", "net")))
    contracts = sides.groupBy("date", "previous_date", *point).agg(side(False).alias("old"), side(True).alias("new"))
    old, new = F.col("old.net"), F.col("new.net")
    before, after = F.col("old").isNotNull(), F.col("new").isNotNull()
    names = ("opening_net_liability", "new_contracts", "ended_contracts", "transfers", "remeasurement", "closing_net_liability")

    def entry(side: str, **amounts: Column) -> Column:
        return F.struct(f"{side}.cohort_id", *[amounts.get(n, F.lit(0)).cast(MONEY_TOTAL).alias(n) for n in names])

    # A contract leaves one cohort and arrives in another; if both are the same, its transfers cancel out.
    leaves = entry("old", opening_net_liability=old, ended_contracts=F.when(~after, -old), transfers=F.when(after, -old))
    arrives = entry(
        "new", closing_net_liability=new, new_contracts=F.when(~before, new), transfers=F.when(before, old), remeasurement=F.when(before, new - old)
    )
    entries = F.array_compact(F.array(F.when(before, leaves), F.when(after, arrives)))
    booked = contracts.select(F.col("date").alias("valuation_date"), "reporting_standard", "previous_date", F.explode(entries).alias("e"))
    return booked.groupBy("valuation_date", "e.cohort_id", "reporting_standard", "previous_date").agg(*[_total(F.col(f"e.{n}"), n) for n in names])


def standard_parity(results: DataFrame) -> DataFrame:
    """Per run and scenario, the points valued under both standards or only one, and how far the liabilities lie apart."""
    point = ("run_id", "scenario_id", "model_point_id")
    rows = first_copies(results.filter(F.col("reporting_standard").isin(IFRS, GAAP)).repartition(*point))
    net = sum(F.coalesce(F.col(c), F.lit(0)) for c in PARTS.values())
    under = lambda standard: F.max(F.when(F.col("reporting_standard") == standard, net))
    points = rows.groupBy(*point).agg(under(IFRS).alias("ifrs"), under(GAAP).alias("gaap"))
    one, other = F.col("ifrs"), F.col("gaap")
    both = one.isNotNull() & other.isNotNull()
    found = points.groupBy("run_id", "scenario_id").agg(
        F.count(F.when(both, 1)).alias("points_both"),
        F.count(F.when(other.isNull(), 1)).alias("points_only_ifrs17"),
        F.count(F.when(one.isNull(), 1)).alias("points_only_usgaap"),
        _total(F.when(both, one), "ifrs17_net_liability"),
        _total(F.when(both, other), "usgaap_net_liability"),
        _total(F.when(both, one - other), "net_liability_gap"),
    )
    return found.withColumn("in_parity", F.col("points_only_ifrs17") + F.col("points_only_usgaap") == 0)


def cashflow_maturity(cashflows: DataFrame, results: DataFrame) -> DataFrame:
    """Projected net cashflows by run, cohort and year: years one to five, and 6 for all later ones.

    A row delivered several times counts once. A series takes the cohort of the first delivered result of its run and
    model point, null without one. Cashflows are reduced to a row per series and year before they meet the results.
    """
    series = ("run_id", "model_point_id")
    cohorts = results.groupBy(*series).agg(
        F.min(F.struct("file_modified_at", "source_file", "file_row_index", "cohort_id"))["cohort_id"].alias("cohort_id")
    )
    flows = ("projection_month", "premium_inflow", "claim_outflow", "expense_outflow", "investment_income", "net_cashflow", "discount_factor")
    rows = cashflows.filter(F.col("projection_month") >= 1).repartition(*series).select(*series, *flows).distinct()
    year = F.least(F.floor((F.col("projection_month") - 1) / 12) + 1, F.lit(6)).cast("int").alias("year_band")
    yearly = rows.groupBy(*series, year).agg(
        F.sum("net_cashflow").alias("net"), F.sum(F.col("net_cashflow") * F.col("discount_factor")).alias("present")
    )
    return yearly.join(cohorts, list(series), "left").groupBy("run_id", "cohort_id", "year_band").agg(
        F.count("*").alias("series"),
        F.sum("net").cast(MONEY_TOTAL).alias("net_cashflow"),
        F.round(F.sum("present"), 2).cast(MONEY_TOTAL).alias("pv_net_cashflow"),
    )


def present_value_reconciliation(results: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Present values that base results report against their discounted cashflows, per run, cohort and standard.

    A result without a present value, or without usable cashflows of its run and model point, is counted but not
    compared. ``absolute_difference`` adds the difference of each result without its sign.
    """
    series = ("run_id", "model_point_id")
    rows = first_copies(results.filter(F.col("scenario_id") == BASE).repartition(*series))
    found = rows.join(present_values(cashflows).select(*series, "pv_net_cashflow"), list(series), "left")
    reported, projected = F.col("present_value_future_cashflows"), F.col("pv_net_cashflow")
    compared = reported.isNotNull() & projected.isNotNull()
    return found.groupBy("run_id", "cohort_id", "reporting_standard").agg(
        F.count(F.when(compared, 1)).alias("points_compared"),
        F.count(F.when(~compared, 1)).alias("points_not_compared"),
        _total(F.when(compared, reported), "reported_pv"),
        _total(F.when(compared, projected), "projected_pv"),
        _total(F.when(compared, reported - projected), "difference"),
        _total(F.when(compared, F.abs(reported - projected)), "absolute_difference"),
    )
