"""Summaries, correlation and scaling against pandas and at their edges."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from tickwise.operators.profile import correlation_matrix, describe, equal_width_histogram
from tickwise.operators.splits import standard_scale


def test_quartiles_equal_pandas_for_groups_of_any_size(spark):
    draw = np.random.default_rng(8)
    sizes = (1, 2, 3, 5, 6, 7, 8, 1000, 200_000)
    groups = [pd.DataFrame({"symbol": f"{kind}{n}", "close": values}) for n in sizes for kind, values in (
        ("few", draw.integers(0, 4, n).astype(float)), ("many", draw.normal(size=n)))]
    frame = pd.concat(groups, ignore_index=True)
    found = describe(spark.createDataFrame(frame), columns=["close"]).toPandas().set_index("symbol")
    want = frame.groupby("symbol").close.describe()
    for ours, theirs in (("cnt", "count"), ("min", "min"), ("q25", "25%"), ("q50", "50%"), ("q75", "75%"), ("max", "max"), ("std", "std")):
        np.testing.assert_allclose(found[ours].astype(float).loc[want.index], want[theirs], rtol=1e-9, atol=1e-12)


def test_columns_with_missing_values_are_described_apart(spark):
    rows = [("A", 1.0, None), ("A", 3.0, 5), ("A", 4.0, 7), ("B", 2.0, None)]
    found = {(r.symbol, r.column_name): (r.cnt, r.q25, r.q50, r["max"])
             for r in describe(spark.createDataFrame(rows, "symbol string, close double, volume long"), columns=["close", "volume"]).collect()}
    assert found == {("A", "close"): (3, 2.0, 3.0, 4.0), ("A", "volume"): (2, 5.5, 6.0, 7.0), ("B", "close"): (1, 2.0, 2.0, 2.0)}


def test_constant_columns_have_no_correlation(spark):
    rows = [("A", 0.1, float(k), 2.0 * k) for k in range(3)]
    frame = spark.createDataFrame(rows, "symbol string, flat double, x double, y double")
    found = {(r.column_a, r.column_b): r.r for r in correlation_matrix(frame, ["flat", "x", "y"]).collect()}
    assert found["flat", "flat"] is None and found["flat", "x"] is None
    assert found["x", "y"] == pytest.approx(1.0)


def test_symbols_without_training_rows_are_scaled_to_zero(spark):
    rows = [("A", 1, 2.0, False), ("A", 2, 4.0, False), ("A", 3, 5.0, True), ("B", 1, 7.0, True)]
    frame = spark.createDataFrame(rows, "symbol string, bar_time int, close double, is_validation boolean")
    found = {(r.symbol, r.bar_time): r.scaled for r in standard_scale(frame, ["close"]).collect()}
    assert found == {("A", 1): -1.0, ("A", 2): 1.0, ("A", 3): 2.0, ("B", 1): 0.0}


def test_correlation_rows_are_not_shuffled(spark):
    """Two series of random values: r as NumPy gives it, and only summaries per symbol cross the network."""
    draw = np.random.default_rng(3)
    values = {symbol: draw.normal(size=(400, 3)) @ draw.normal(size=(3, 3)) for symbol in ("A", "B")}
    frame = spark.createDataFrame([(s, *row) for s, rows in values.items() for row in rows.tolist()], "symbol string, x double, y double, z double")
    table = correlation_matrix(frame, ["x", "y", "z"])
    found = {(r.symbol, r.column_a, r.column_b): r.r for r in table.collect()}
    for symbol, rows in values.items():
        for (i, a), (j, b) in itertools.product(enumerate("xyz"), repeat=2):
            assert found[symbol, a, b] == pytest.approx(np.corrcoef(rows.T)[i, j], abs=1e-12)
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "strategy=broadcast" in plan


def test_histogram_values_meet_their_ranges_without_a_shuffle(spark):
    rows = [("A", float(v)) for v in (0, 1, 1, 9.5, 10)] + [("B", 3.0)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = equal_width_histogram(spark.createDataFrame(rows, "symbol string, v double"), ["symbol"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = {(r.symbol, r.bin): r.cnt for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan
    assert len(got) == 20 and {k: n for k, n in got.items() if n} == {("A", 0): 1, ("A", 1): 2, ("A", 9): 2, ("B", 5): 1}
