"""Scans, summaries and backtests of the stored bars against pandas."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows
from tests.pandas_reference import all_indicators
from tickwise.operators import profile
from tickwise.plans import bar_jobs, indicator_jobs
from tickwise.schema import BAR_COLUMNS, FEATURES, VALUE_COLUMNS
from tickwise.sources.ingest import BarInputs, clean_bars

KEY = ["symbol", "bar_time"]


@pytest.fixture(scope="module")
def bars(spark, sf001) -> pd.DataFrame:
    rows = clean_bars(BarInputs.read(spark, sf001)).toPandas()
    return rows.sort_values(KEY, ignore_index=True)


@pytest.fixture(scope="module")
def backtest(bars) -> pd.DataFrame:
    """The crossover rule bar by bar: a bar earns its return if the bar before it was a buy."""
    out = all_indicators(bars)[[*KEY, "close", "signal"]].sort_values(KEY, ignore_index=True)
    by_symbol = out.groupby("symbol")
    out["market_return"] = out["close"] / by_symbol["close"].shift() - 1
    out["strategy_return"] = out["market_return"] * by_symbol["signal"].shift()
    out["cumulative_return"] = out.groupby("symbol")["strategy_return"].cumsum()
    return out


def test_range_scan_takes_its_first_day_and_not_its_last(spark, sf001, bars):
    times = bars["bar_time"].drop_duplicates().sort_values()
    start, end = (times.iloc[len(times) * part // 4].to_pydatetime() for part in (1, 3))
    symbol = bars["symbol"].iloc[0]
    got = bar_jobs.bars_range_scan(spark, sf001, [f" {symbol.lower()} "], start, end)
    want = bars[(bars["symbol"] == symbol) & (bars["bar_time"] >= start) & (bars["bar_time"] < end)]
    assert len(want)
    assert_same_rows(got, want[got.columns], KEY)
    assert bar_jobs.bars_range_scan(spark, sf001, [], datetime(1990, 1, 1), datetime(2090, 1, 1)).count() == 0


def test_first_and_last_bars_of_each_symbol(spark, sf001, bars):
    by_symbol = bars[BAR_COLUMNS].groupby("symbol")
    assert_same_rows(bar_jobs.head_rows(spark, sf001, 3), by_symbol.head(3), KEY)
    assert_same_rows(bar_jobs.tail_rows(spark, sf001, 7), by_symbol.tail(7), KEY)


def test_exports_give_the_bars_back_and_leave_earlier_exports_alone(spark, sf001, bars):
    first = bar_jobs.csv_export(spark, sf001)
    second = bar_jobs.csv_export(spark, sf001)
    assert not set(first.inputFiles()) & set(second.inputFiles())
    assert_same_rows(first, bars[first.columns], KEY)


def test_shape_counts_each_symbol_and_all(spark, sf001, bars):
    got = {r.symbol: (r.n_rows, r.n_columns) for r in bar_jobs.table_shape(spark, sf001).collect()}
    want = {s: (n, len(VALUE_COLUMNS)) for s, n in bars.groupby("symbol").size().items()}
    assert got == want | {None: (len(bars), len(VALUE_COLUMNS))}


def test_missing_and_nan_values_are_found_under_any_spelling_of_a_symbol(spark):
    nan = float("nan")
    rows = [("aa", 1.0, 5), (" AA", nan, 5), ("AA", None, 5), ("AA", 1.0, None), ("BB", 2.0, 1)]
    raw = spark.createDataFrame([(s, v, 1.0, 1.0, 1.0, 1.0, n) for s, v, n in rows],
                                "symbol string, open double, high double, low double, close double, "
                                "adj_close double, volume long")
    assert {tuple(r) for r in profile.null_check(raw).collect()} == {("AA", 4, 3, True), ("BB", 1, 0, False)}
    assert sorted(r.symbol for r in profile.drop_incomplete_rows(raw).collect()) == ["BB", "aa"]


def test_differences_to_earlier_closes(spark, sf001, bars):
    want = bars[[*KEY, "close"]].copy()
    want["lag_close"] = want.groupby("symbol")["close"].shift(3)
    want["diff"] = want["close"] - want["lag_close"]
    assert_same_rows(indicator_jobs.lag_diff(spark, sf001, 3), want, KEY)


def test_backtest_earns_only_after_a_buy(spark, sf001, backtest):
    got = indicator_jobs.crossover_backtest(spark, sf001)
    assert backtest["strategy_return"].abs().sum() > 0
    assert_same_rows(got, backtest[got.columns], KEY)


def test_events_are_the_bars_where_the_rule_changes_its_mind(spark, sf001, backtest):
    before = backtest.groupby("symbol")["signal"].shift()
    want = backtest[before.notna() & (before != backtest["signal"])].copy()
    want["event"] = np.where(want["signal"] == 1.0, "buy", "sell")
    got = indicator_jobs.signal_change_events(spark, sf001)
    assert len(want)
    assert_same_rows(got, want[got.columns], KEY)


def test_symbol_summary_adds_the_backtest_up(spark, sf001, backtest):
    before = backtest.groupby("symbol")["signal"].shift()
    rows = backtest.assign(buy=(before == 0.0) & (backtest["signal"] == 1.0))
    want = rows.groupby("symbol").agg(
        n_bars=("close", "size"), first_bar=("bar_time", "min"), last_bar=("bar_time", "max"),
        buy_share=("signal", "mean"), n_buys=("buy", "sum"), market_return_sum=("market_return", "sum"),
        strategy_return_sum=("strategy_return", "sum")).reset_index()
    got = indicator_jobs.symbol_return_summary(spark, sf001)
    assert_same_rows(got.select(*want.columns), want, ["symbol"])


def test_views_of_the_feature_table_keep_its_rows(spark, sf001):
    table = indicator_jobs.feature_table(spark, sf001).toPandas()
    assert len(table)
    assert_same_rows(indicator_jobs.close_series(spark, sf001), table[[*KEY, "close"]], KEY)
    split = indicator_jobs.feature_label_split(spark, sf001).toPandas().sort_values(KEY)
    table = table.sort_values(KEY)
    assert np.allclose(np.vstack(split["features"]), table[FEATURES].to_numpy(), rtol=1e-12)
    assert split["label"].tolist() == table["signal"].tolist()
    counts = table.groupby(["symbol", "signal"]).size().rename("n_rows").reset_index()
    counts["share"] = counts["n_rows"] / counts.groupby("symbol")["n_rows"].transform("sum")
    assert_same_rows(indicator_jobs.class_balance(spark, sf001), counts, ["symbol", "signal"])
