"""Indicators against plain pandas computations, golden bars and edge cases."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.pandas_reference import all_indicators
from tickwise.operators import indicators as ind
from tickwise.operators.features import feature_rows
from tickwise.operators.series import blocked_bars, home_rows
from tickwise.plans import indicator_jobs as jobs
from tickwise.schema import FEATURES
from tickwise.sources.ingest import stored_clean_bars


@pytest.fixture(scope="module")
def expected(spark, sf01):
    bars = stored_clean_bars(spark, sf01).toPandas()
    return all_indicators(bars).set_index(["symbol", "bar_time"]).sort_index()


def _check(got_df, expected, columns, rel=1e-9, abs_=1e-9):
    got = got_df.toPandas().set_index(["symbol", "bar_time"]).sort_index()
    assert len(got) == len(expected)
    assert got.index.equals(expected.index)
    for c in columns:
        a, b = got[c].to_numpy(dtype=float), expected[c].to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b)), (c, int(np.isnan(a).sum()), int(np.isnan(b).sum()))
        m = ~np.isnan(a)
        assert np.allclose(a[m], b[m], rtol=rel, atol=abs_), (c, float(np.max(np.abs(a[m] - b[m]))))


@pytest.mark.parametrize("job,columns", [
    (jobs.sma_partial, ["sma_partial_10", "sma_partial_60"]),
    (jobs.crossover_signal, ["signal"]),
    (jobs.sma, ["sma_10", "sma_30", "sma_200"]),
    (jobs.ema, ["ema_10", "ema_30", "ema_200"]),
    (jobs.roc, ["roc_10", "roc_30"]),
    (jobs.momentum, ["mom_10", "mom_30"]),
    (jobs.gain_loss_split, ["gain", "loss"]),
    (jobs.wilder_smooth, [f"avg_{s}_{n}" for n in (10, 30, 200) for s in ("gain", "loss")]),
    (jobs.rsi, ["rsi_10", "rsi_30", "rsi_200"]),
    (jobs.rolling_extrema, [f"{p}_{n}" for n in (10, 30, 200) for p in ("low_min", "high_max")]),
    (jobs.stochastic_k, ["stoch_k_10", "stoch_k_30", "stoch_k_200"]),
    (jobs.stochastic_d, ["stoch_d_10", "stoch_d_30", "stoch_d_200"]),
])
def test_indicator_matches_pandas(spark, sf01, expected, job, columns):
    _check(job(spark, sf01), expected, columns)


def test_feature_table_is_complete_rows(spark, sf01, expected):
    got = jobs.feature_table(spark, sf01).toPandas().set_index(["symbol", "bar_time"]).sort_index()
    exp = expected.dropna(subset=["signal"] + FEATURES)
    assert got.index.equals(exp.index)
    for c in FEATURES:
        assert np.allclose(got[c], exp[c], rtol=1e-9, atol=1e-9), c


def test_blocks_with_truncated_history_match_whole_series(spark, data_root):
    """A long series cut into blocks gives the same features as in one piece."""
    bars = stored_clean_bars(spark, f"{data_root}/sf0.1").where(F.col("symbol") == "QVZ-USD")
    whole = feature_rows(bars).alias("a")
    cut = feature_rows(bars, block_rows=2048).alias("b")
    joined = whole.join(cut, ["symbol", "bar_time"], "full")
    errs = joined.agg(
        F.count_if(F.col("a.close").isNull() | F.col("b.close").isNull()).alias("unmatched"),
        *[F.max(F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) / F.greatest(F.abs(F.col(f"a.{c}")), F.lit(1.0)))
          .alias(c) for c in FEATURES],
    ).first().asDict()
    assert errs.pop("unmatched") == 0
    assert max(errs.values()) < 1e-11, errs


def _golden_bars(spark):
    closes = [10, 12, 11, 14, 13, 9, 10, 15]
    rows = [("G", datetime(2020, 1, 1) + timedelta(days=i), float(c), float(c) + 1, float(c) - 1)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, bar_time timestamp_ntz, close double, high double, low double")


def test_extremes_of_any_frame_length_equal_pandas(spark):
    draw = np.random.default_rng(6)
    frame = pd.DataFrame({"symbol": "A", "bar_time": pd.date_range("2020-01-01", periods=1500, freq="h"), "low": draw.normal(size=1500)})
    frame["high"] = frame.low + draw.random(1500)
    lengths = (1, 2, 32, 33, 36, 97, 700)
    blocked = blocked_bars(spark.createDataFrame(frame), 700, block_rows=512)
    found = home_rows(ind.add_rolling_extrema(blocked, lengths)).toPandas().sort_values("bar_time")
    for n in lengths:
        np.testing.assert_array_equal(found[f"low_min_{n}"], frame.low.rolling(n).min())
        np.testing.assert_array_equal(found[f"high_max_{n}"], frame.high.rolling(n).max())


def test_golden_bars(spark):
    """Eight bars with n = 3 and a 2/4-row crossover, against hand-computed values."""
    blocked = blocked_bars(_golden_bars(spark), 8)
    out = ind.add_crossover_signal(blocked, short=2, long=4)
    out = ind.add_sma(out, (3,))
    out = ind.add_ema(out, (3,))
    out = ind.add_roc(out, (3,))
    out = ind.add_momentum(out, (3,))
    out = ind.add_rsi(out, (3,))
    out = ind.add_stochastic(out, (3,))
    got = home_rows(out).orderBy("bar_time").toPandas()
    expected = {
        "signal": [0, 0, 1, 1, 1, 0, 0, 1],
        "sma_3": [None, None, 11, 12.333333, 12.666667, 12, 10.666667, 11.333333],
        "ema_3": [None, None, 11.142857, 12.666667, 12.83871, 10.888889, 10.440945, 12.729412],
        "roc_3": [None, None, 10, 16.666667, 18.181818, -35.714286, -23.076923, 66.666667],
        "mom_3": [None, None, None, 4, 1, -2, -4, 2],
        "rsi_3": [None, None, None, 83.333333, 66.666667, 30.30303, 42.138365, 74.550484],
        "stoch_k_3": [None, None, 50, 80, 60, 14.285714, 33.333333, 87.5],
        "stoch_d_3": [None, None, None, None, 63.333333, 51.428571, 35.873016, 45.039683],
    }
    for col, values in expected.items():
        for i, v in enumerate(values):
            g = got[col][i]
            if v is None:
                assert g is None or math.isnan(g), (col, i, g)
            else:
                assert abs(g - v) < 1e-6, (col, i, g, v)


def test_flat_prices_give_no_buys_and_null_oscillators(spark):
    rows = [("F", datetime(2020, 1, 1) + timedelta(days=i), 0.1, 0.1, 0.1) for i in range(100)]
    bars = spark.createDataFrame(rows, "symbol string, bar_time timestamp_ntz, close double, high double, low double")
    out = ind.add_stochastic(ind.add_rsi(ind.add_crossover_signal(blocked_bars(bars, 200)), (10,)), (10,))
    got = home_rows(out).agg(F.sum("signal"), F.count("rsi_10"), F.count("stoch_k_10"), F.count("stoch_d_10")).first()
    assert tuple(got) == (0.0, 0, 0, 0)


def test_rising_and_falling_rsi(spark):
    rows = [("UP", datetime(2020, 1, 1) + timedelta(days=i), 10.0 + i) for i in range(30)]
    rows += [("DN", datetime(2020, 1, 1) + timedelta(days=i), 50.0 - i) for i in range(30)]
    bars = spark.createDataFrame(rows, "symbol string, bar_time timestamp_ntz, close double")
    got = home_rows(ind.add_rsi(blocked_bars(bars, 100), (10,))).where("rsi_10 is not null")
    vals = {r.symbol: set(x.rsi_10 for x in got.collect() if x.symbol == r.symbol) for r in got.select("symbol").distinct().collect()}
    assert vals == {"UP": {100.0}, "DN": {0.0}}


def test_series_do_not_affect_each_other_and_order_does_not_matter(spark, sf01):
    bars = stored_clean_bars(spark, sf01)
    one = bars.where(F.col("symbol") == "QVZ-USD")
    alone = feature_rows(one.repartition(3)).toPandas().sort_values("bar_time").reset_index(drop=True)
    together = (feature_rows(bars.orderBy(F.rand(7))).where(F.col("symbol") == "QVZ-USD")
                .toPandas().sort_values("bar_time").reset_index(drop=True))
    pd.testing.assert_frame_equal(alone, together, check_exact=False, rtol=1e-12)


def test_feature_rows_equal_the_window_operators_in_one_pass(spark):
    """Made-up series: one longer than a block, one with equal prices for a while, one too short."""
    start, draw = datetime(2020, 1, 1), np.random.default_rng(5)
    rows = []
    for symbol, count in (("LONG", 1300), ("FLAT", 500), ("SHORT", 150)):
        close = 50 + np.cumsum(draw.normal(0, 0.1, count))
        if symbol == "FLAT":
            close[300:360] = 50.0
        spread = np.where(close == 50.0, 0.0, draw.uniform(0, 1, count))
        rows += [(symbol, start + timedelta(days=i), c, c + s, c - s, c / 2)
                 for i, (c, s) in enumerate(zip(close.tolist(), spread.tolist()))]
    bars = spark.createDataFrame(rows, "symbol string, bar_time timestamp_ntz, close double, high double, low double, adj_close double")
    table = feature_rows(bars, block_rows=512)
    planned = table._jdf.queryExecution().executedPlan().toString()
    windows = ind.add_crossover_signal(blocked_bars(bars, 2000))
    for add in (ind.add_ema, ind.add_roc, ind.add_momentum, ind.add_rsi, ind.add_stochastic, ind.add_sma):
        windows = add(windows)
    want = home_rows(windows).na.drop("any", subset=FEATURES).select(*table.columns)
    got, want = (df.toPandas().sort_values(["symbol", "bar_time"], ignore_index=True) for df in (table, want))
    assert set(got["symbol"]) == {"LONG", "FLAT"}
    pd.testing.assert_frame_equal(got, want, check_exact=False, rtol=1e-9, atol=1e-9)
    # Only the numbering of bars takes a window: no row passes through one for each indicator.
    assert table._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
    # The bars are shuffled to number them and to cut them into blocks, not to meet summaries.
    assert planned.count("Exchange hashpartitioning") == 2
