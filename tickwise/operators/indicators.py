"""Technical indicators over bar series, as window expressions.

Every function takes a blocked series frame (see :mod:`tickwise.operators.series`)
holding ``close`` (and ``high``/``low`` where needed) and adds columns. All frames
count rows, not calendar time. Bars of the clean table never have missing
prices, so a frame is full exactly when the row's position reaches its length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.smoothing import TOLERANCE, history_rows, sub_block_sum, with_carry
from tickwise.operators.series import POS, series_window
from tickwise.schema import (
    EMA_SPANS, MOM_WINDOWS, ROC_WINDOWS, RSI_PERIODS, SIGNAL_LONG, SIGNAL_SHORT,
    SMA_WINDOWS, STOCH_WINDOWS,
)

GROUP = ["symbol"]
# Relative margin by which the short mean must exceed the long mean to buy.
SIGNAL_MARGIN = 1e-12
# Longest frame whose rows are read again for every row.
DIRECT_FRAME_ROWS = 32


def _w() -> Window:
    return series_window(GROUP)


def _trailing(n: int) -> Window:
    return _w().rowsBetween(-(n - 1), 0)


def _running() -> Window:
    return _w().rowsBetween(Window.unboundedPreceding, 0)


def _pos() -> Column:
    return F.col(POS)


def _zero_sign(c: Column) -> Column:
    """Turn a negative zero into zero."""
    return c + F.lit(0.0)


def ema_rate(n: int) -> float:
    return 1.0 - 2.0 / (n + 1)


def wilder_rate(n: int) -> float:
    return 1.0 - 1.0 / n


def halo_for(ema_spans=(), rsi_periods=(), lookback: int = 0, tol: float = TOLERANCE) -> int:
    """Rows of history a block needs for the given indicators."""
    rows = [lookback]
    rows += [history_rows(ema_rate(n), tol) for n in ema_spans]
    rows += [history_rows(wilder_rate(n), tol) + 1 for n in rsi_periods]
    return max(rows)


def add_partial_means(df: DataFrame, windows=(SIGNAL_SHORT, SIGNAL_LONG), prefix="sma_partial_") -> DataFrame:
    """Mean of up to n trailing closes, defined from each series' first row."""
    return df.select("*", *[F.avg("close").over(_trailing(n)).alias(f"{prefix}{n}") for n in windows])


def add_crossover_signal(df: DataFrame, short: int = SIGNAL_SHORT, long: int = SIGNAL_LONG) -> DataFrame:
    """``short_mean``, ``long_mean`` and the buy state ``signal`` (1.0 or 0.0)."""
    short_mean = F.avg("close").over(_trailing(short))
    long_mean = F.avg("close").over(_trailing(long))
    out = df.select("*", short_mean.alias("short_mean"), long_mean.alias("long_mean"))
    above = F.col("short_mean") - F.col("long_mean") > F.lit(SIGNAL_MARGIN) * F.abs(F.col("long_mean"))
    return out.withColumn("signal", F.when(above, 1.0).otherwise(0.0))


def add_sma(df: DataFrame, windows=SMA_WINDOWS) -> DataFrame:
    """Trailing mean of the last n closes, null until the frame is full."""
    return df.select("*", *[
        F.when(_pos() >= n - 1, F.avg("close").over(_trailing(n))).alias(f"sma_{n}") for n in windows
    ])


def add_lag_diff(df: DataFrame, k: int = 1) -> DataFrame:
    lag = F.lag("close", k).over(_w())
    return df.select("*", F.when(_pos() >= k, lag).alias("lag_close")).withColumn(
        "diff", F.col("close") - F.col("lag_close"))


def add_roc(df: DataFrame, windows=ROC_WINDOWS) -> DataFrame:
    """Percentage change over n - 1 rows."""
    cols = []
    for n in windows:
        prev = F.lag("close", n - 1).over(_w())
        roc = F.try_divide(F.col("close") - prev, prev) * 100.0
        cols.append(F.when(_pos() >= n - 1, roc).alias(f"roc_{n}"))
    return df.select("*", *cols)


def add_momentum(df: DataFrame, windows=MOM_WINDOWS) -> DataFrame:
    """Change over n rows."""
    return df.select("*", *[
        F.when(_pos() >= n, F.col("close") - F.lag("close", n).over(_w())).alias(f"mom_{n}") for n in windows
    ])


def add_gain_loss(df: DataFrame) -> DataFrame:
    """Non-negative gain and loss of each one-row change; null on row 1."""
    change = F.when(_pos() >= 1, F.col("close") - F.lag("close", 1).over(_w()))
    out = df.withColumn("_chg", change)
    gain = F.when(F.col("_chg").isNotNull(), _zero_sign(F.greatest(F.col("_chg"), F.lit(0.0))))
    loss = F.when(F.col("_chg").isNotNull(), _zero_sign(F.greatest(-F.col("_chg"), F.lit(0.0))))
    return out.select("*", gain.alias("gain"), loss.alias("loss")).drop("_chg")


def _recurrences(df: DataFrame, specs: list[tuple[str, Column, float]]) -> DataFrame:
    """Add ``S = r * S[-1] + z`` for each (name, z, r), in two window passes."""
    local = df.select("*", *[sub_block_sum(z, r, GROUP).alias(f"_loc_{name}") for name, z, r in specs])
    full = local.select("*", *[with_carry(F.col(f"_loc_{name}"), r, GROUP).alias(f"_s_{name}")
                               for name, z, r in specs])
    return full.drop(*[f"_loc_{name}" for name, _, _ in specs])


def add_ema(df: DataFrame, spans=EMA_SPANS) -> DataFrame:
    """Weight-normalized exponential mean of all closes so far, from row n.

    ``ema = sum_k r^k close[t-k] / sum_k r^k`` with ``r = 1 - 2/(n+1)``.
    The denominator over all rows so far is ``(1 - r^(t+1)) / (1 - r)``.
    """
    specs = [(f"ema{n}", F.col("close"), ema_rate(n)) for n in spans]
    out = _recurrences(df, specs)
    cols = []
    for n in spans:
        r = ema_rate(n)
        norm = (1.0 - r) / (1.0 - F.pow(F.lit(r), _pos() + 1)) if r > 0 else F.lit(1.0)
        cols.append(F.when(_pos() >= n - 1, F.col(f"_s_ema{n}") * norm).alias(f"ema_{n}"))
    return out.select("*", *cols).drop(*[f"_s_ema{n}" for n in spans])


def add_wilder(df: DataFrame, periods=RSI_PERIODS) -> DataFrame:
    """Wilder-smoothed gains and losses; needs ``gain`` and ``loss``.

    The first value (row n + 1) is the plain mean of the first n changes, then
    ``avg = ((n - 1) * avg[-1] + x) / n``.
    """
    seeds = df.select(
        "*",
        F.sum(F.coalesce(F.col("gain"), F.lit(0.0))).over(_running()).alias("_cum_gain"),
        F.sum(F.coalesce(F.col("loss"), F.lit(0.0))).over(_running()).alias("_cum_loss"),
    )
    specs = []
    for n in periods:
        for side in ("gain", "loss"):
            z = (F.when(_pos() < n, F.lit(0.0))
                 .when(_pos() == n, F.col(f"_cum_{side}") / n)
                 .otherwise(F.coalesce(F.col(side), F.lit(0.0)) / n))
            specs.append((f"{side}{n}", z, wilder_rate(n)))
    out = _recurrences(seeds, specs)
    cols = []
    for n in periods:
        for side in ("gain", "loss"):
            cols.append(F.when(_pos() >= n, F.col(f"_s_{side}{n}")).alias(f"avg_{side}_{n}"))
    return out.select("*", *cols).drop("_cum_gain", "_cum_loss", *[f"_s_{name}" for name, _, _ in specs])


def add_rsi(df: DataFrame, periods=RSI_PERIODS, keep_smoothed: bool = False) -> DataFrame:
    """Relative strength index ``100 * G / (G + L)``; null when G + L = 0."""
    out = add_wilder(add_gain_loss(df), periods)
    cols = []
    for n in periods:
        g, l = F.col(f"avg_gain_{n}"), F.col(f"avg_loss_{n}")
        cols.append(F.when(g + l > 0, F.lit(100.0) * g / (g + l)).alias(f"rsi_{n}"))
    out = out.select("*", *cols)
    if not keep_smoothed:
        out = out.drop("gain", "loss", *[f"avg_{s}_{n}" for n in periods for s in ("gain", "loss")])
    return out


def add_rolling_extrema(df: DataFrame, windows=STOCH_WINDOWS) -> DataFrame:
    """Lowest low and highest high of the last n rows, null until the frame is full.

    A long frame is covered by shorter ones that end at earlier rows, so that a
    row costs about twice the root of n instead of n.
    """
    short = {n: math.isqrt(n) if n > DIRECT_FRAME_ROWS else n for n in windows}
    parts = {b: (F.min("low").over(_trailing(b)), F.max("high").over(_trailing(b))) for b in set(short.values())}
    out = df.select("*", *[c.alias(f"_{side}{b}") for b, pair in parts.items() for side, c in zip(("low", "high"), pair)])
    cols = []
    for n, b in short.items():
        ends = [*range(0, n - b, b), n - b]
        full = _pos() >= n - 1
        for name, side, pick in ((f"low_min_{n}", "low", F.least), (f"high_max_{n}", "high", F.greatest)):
            found = [F.lag(f"_{side}{b}", k).over(_w()) if k else F.col(f"_{side}{b}") for k in ends]
            cols.append(F.when(full, pick(*found) if len(found) > 1 else found[0]).alias(name))
    return out.select("*", *cols).drop(*[f"_{side}{b}" for b in parts for side in ("low", "high")])


def add_stochastic(df: DataFrame, windows=STOCH_WINDOWS, with_d: bool = True,
                   keep_extrema: bool = False) -> DataFrame:
    """Stochastic %K (and %D, the three-row mean of %K)."""
    out = add_rolling_extrema(df, windows)
    ks = []
    for n in windows:
        lo, hi = F.col(f"low_min_{n}"), F.col(f"high_max_{n}")
        ks.append(F.when(hi - lo != 0, F.lit(100.0) * (F.col("close") - lo) / (hi - lo)).alias(f"stoch_k_{n}"))
    out = out.select("*", *ks)
    if with_d:
        three = _trailing(3)
        out = out.select("*", *[
            F.when((_pos() >= 2) & (F.count(f"stoch_k_{n}").over(three) == 3),
                   F.avg(f"stoch_k_{n}").over(three)).alias(f"stoch_d_{n}")
            for n in windows
        ])
    if not keep_extrema:
        out = out.drop(*[f"{p}_{n}" for n in windows for p in ("low_min", "high_max")])
    return out
