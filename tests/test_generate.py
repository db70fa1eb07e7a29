"""Generated data: ranges, margin split, counts, and independence from partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakeledger.operators.generate import generate_results, generate_run_metadata, noisy_cashflows, split_margin


def test_results_shape_and_ranges(spark):
    df = generate_results(spark, runs=3, points=100, scenarios=3)
    assert df.count() == 1800
    r = df.agg(
        F.min("present_value_future_cashflows").alias("pv_lo"), F.max("present_value_future_cashflows").alias("pv_hi"),
        F.max(F.col("loss_component") * F.col("contractual_service_margin")).alias("both"),
        F.min(F.col("best_estimate_liability") / F.col("present_value_future_cashflows")).alias("bel_lo"),
        F.max(F.col("insurance_service_expense") / F.col("insurance_revenue")).alias("exp_hi"),
        F.countDistinct("valuation_date").alias("dates"),
    ).first()
    assert Decimal(50000) <= r.pv_lo and r.pv_hi <= Decimal(500000)
    assert r.both == 0
    assert r.bel_lo >= Decimal("0.849") and r.exp_hi <= Decimal("0.801")
    assert r.dates == 3
    assert df.select("run_id", "model_point_id", "cohort_id").distinct().count() == 300


def test_generation_ignores_partitioning(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = generate_results(spark, runs=2, points=50)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = generate_results(spark, runs=2, points=50).repartition(5)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    points = a.select("run_id", "model_point_id").distinct()
    c1 = noisy_cashflows(points.coalesce(1), months=12)
    c2 = noisy_cashflows(points.repartition(4), months=12)
    assert c1.exceptAll(c2).isEmpty()


def test_margin_split_keeps_null(spark):
    df = spark.createDataFrame([(Decimal("5.00"),), (Decimal("-2.50"),), (None,)], "m decimal(18,2)")
    csm, loss = split_margin(F.col("m"))
    got = [tuple(r) for r in df.select(csm, loss).collect()]
    assert got == [(Decimal("5.00"), Decimal("0.00")), (Decimal("0.00"), Decimal("2.50")), (None, None)]


def test_run_metadata(spark):
    md = generate_run_metadata(spark, runs=3, points=100, as_of=dt.datetime(2026, 1, 1)).collect()
    assert [m.run_id for m in md] == ["RUN-001", "RUN-002", "RUN-003"]
    for m in md:
        secs = (m.run_end_ts - m.run_start_ts).total_seconds()
        assert 300 <= secs <= 7200 and m.total_compute_seconds == secs * m.node_count
        assert m.model_point_count == 600 and m.status == "COMPLETED"
        assert dt.timedelta(hours=1) <= dt.datetime(2026, 1, 1) - m.run_start_ts <= dt.timedelta(hours=48)
