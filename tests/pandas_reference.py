"""Plain pandas/NumPy versions of the indicators, written from their definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd


def wilder(x: np.ndarray, n: int) -> np.ndarray:
    """x[0] is undefined; the first value (index n) is the mean of x[1..n]."""
    out = np.full(len(x), np.nan)
    if len(x) <= n:
        return out
    s = x[1:n + 1].mean()
    out[n] = s
    for i in range(n + 1, len(x)):
        s = ((n - 1) * s + x[i]) / n
        out[i] = s
    return out


def indicators(series: pd.DataFrame) -> pd.DataFrame:
    """All indicators of one symbol's bars sorted by time."""
    c, hi, lo = series["close"], series["high"], series["low"]
    out = series[["symbol", "bar_time", "close", "adj_close"]].copy()
    out["sma_partial_10"] = c.rolling(10, min_periods=1).mean()
    out["sma_partial_60"] = c.rolling(60, min_periods=1).mean()
    s, l_ = out["sma_partial_10"], out["sma_partial_60"]
    out["signal"] = np.where(s - l_ > 1e-12 * l_.abs(), 1.0, 0.0)
    for n in (10, 30, 200):
        out[f"ema_{n}"] = c.ewm(span=n, adjust=True, min_periods=n).mean()
        out[f"sma_{n}"] = c.rolling(n).mean()
    for n in (10, 30):
        p = c.shift(n - 1)
        out[f"roc_{n}"] = 100 * (c - p) / p
        out[f"mom_{n}"] = c - c.shift(n)
    d = c.diff()
    gain = d.clip(lower=0).where(d.notna())
    loss = (-d).clip(lower=0).where(d.notna())
    out["gain"], out["loss"] = gain + 0.0, loss + 0.0
    for n in (10, 30, 200):
        g = wilder(gain.to_numpy(), n)
        l2 = wilder(loss.to_numpy(), n)
        out[f"avg_gain_{n}"], out[f"avg_loss_{n}"] = g, l2
        with np.errstate(invalid="ignore", divide="ignore"):
            out[f"rsi_{n}"] = np.where(g + l2 > 0, 100 * g / (g + l2), np.nan)
        mn, mx = lo.rolling(n).min(), hi.rolling(n).max()
        out[f"low_min_{n}"], out[f"high_max_{n}"] = mn, mx
        with np.errstate(invalid="ignore", divide="ignore"):
            k = np.where(mx - mn != 0, 100 * (c - mn) / (mx - mn), np.nan)
        out[f"stoch_k_{n}"] = k
        out[f"stoch_d_{n}"] = pd.Series(k, index=out.index).rolling(3).mean()
    return out


def all_indicators(bars: pd.DataFrame) -> pd.DataFrame:
    parts = [indicators(g.sort_values("bar_time").reset_index(drop=True))
             for _, g in bars.groupby("symbol", sort=True)]
    return pd.concat(parts, ignore_index=True)
