"""Invariants: swapped comparisons negate, projections ignore partitioning, fast checks are exact."""

from __future__ import annotations


from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeledger.functions.money import bad_double, bad_number
from lakeledger.operators.cashflows import project_cashflows
from lakeledger.operators.compare import compare_runs, consecutive_pairs
from lakeledger.plans.inputs import Inputs


def test_swapped_pairs_negate(spark, data_root):
    enriched = Inputs(spark, f"{data_root}/sf0.01").enriched
    pairs = consecutive_pairs(enriched)
    forward = compare_runs(enriched, pairs)
    backward = compare_runs(enriched, pairs.select(F.col("run_id_b").alias("run_id_a"), F.col("run_id_a").alias("run_id_b")))
    keys = ["cohort_id", "reporting_standard"]
    f = forward.select(F.col("run_id_a").alias("x"), F.col("run_id_b").alias("y"), *keys,
                       "delta_bel", "delta_csm", "delta_net_liability")
    b = backward.select(F.col("run_id_b").alias("x"), F.col("run_id_a").alias("y"), *keys,
                        (-F.col("delta_bel")).alias("delta_bel"), (-F.col("delta_csm")).alias("delta_csm"),
                        (-F.col("delta_net_liability")).alias("delta_net_liability"))
    assert f.exceptAll(b).isEmpty() and b.exceptAll(f).isEmpty()


def test_projection_ignores_partitioning(spark):
    points = spark.createDataFrame([(f"R{i % 3}", f"MP{i}") for i in range(40)], "run_id string, model_point_id string")
    one = project_cashflows(points.coalesce(1), months=24)
    many = project_cashflows(points.repartition(7), months=24)
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


BOUNDARY = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True),
    st.floats(min_value=9999.99999998, max_value=10000.00000002),
    st.floats(min_value=-10000.00000002, max_value=-9999.99999998),
    st.floats(min_value=9.9999999999999e15, max_value=1.0000000000001e16),
    st.floats(min_value=-1e-6, max_value=1e-6),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(BOUNDARY, min_size=1, max_size=50))
def test_fast_range_check_is_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for dtype in ("decimal(18,2)", "decimal(12,8)"):
        rows = df.select(bad_double(F.col("x"), dtype).alias("fast"), bad_number(F.col("x"), dtype).alias("exact")).collect()
        for v, r in zip(values, rows):
            assert r.fast == r.exact, (v, dtype, r)
