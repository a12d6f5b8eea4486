"""All indicators of the feature table at once, on the rows of one block of a series.

The operators of :mod:`tickwise.operators.indicators` are window expressions. Chained for
the feature table's 22 columns, they copy every wide row through some twenty window
passes. Here the bars of a block (see :mod:`tickwise.operators.series`) are arrays, and each indicator is a
few array operations. Definitions are the same: a value is missing where the window
expression gives null. Missing values are NaN.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from tickwise.operators.indicators import SIGNAL_MARGIN
from tickwise.schema import (
    EMA_SPANS, MOM_WINDOWS, ROC_WINDOWS, RSI_PERIODS, SIGNAL_LONG, SIGNAL_SHORT, SMA_WINDOWS, STOCH_WINDOWS,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows over which powers of a decay rate stay far from overflow.
_RUN_ROWS = 256


def _mean(x: np.ndarray, n: int) -> np.ndarray:
    """Mean of up to ``n`` trailing values, added up from the oldest as a window aggregate does."""
    total = np.zeros(len(x))
    for k in range(min(n, len(x)) - 1, -1, -1):
        total[k:] += x[:len(x) - k]
    return total / np.minimum(np.arange(1, len(x) + 1), n)


def _lag(x: np.ndarray, k: int) -> np.ndarray:
    return np.concatenate([np.full(min(k, len(x)), np.nan), x[:max(len(x) - k, 0)]])


def _extreme(pick: np.ufunc, x: np.ndarray, n: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of up to ``n`` trailing values, from overlapping shorter frames."""
    found, covered = x.copy(), 1
    while covered < min(n, len(x)):
        step = min(covered, n - covered)
        found[step:] = pick(found[step:], found[:-step])
        covered += step
    return found


def _recurrence(z: np.ndarray, rate: float) -> np.ndarray:
    """``S = rate * S[-1] + z``: running sums in runs of rows, each joined to the end of the run before."""
    runs = -(-len(z) // _RUN_ROWS)
    padded = np.zeros(runs * _RUN_ROWS)
    padded[:len(z)] = z
    power = rate ** np.arange(_RUN_ROWS + 1.0)
    sums = power[:-1] * np.cumsum(padded.reshape(runs, _RUN_ROWS) / power[:-1], axis=1)
    for k in range(1, runs):
        sums[k] += power[1:] * sums[k - 1, -1]
    return sums.ravel()[:len(z)]


def indicators(pos: np.ndarray, high: np.ndarray, low: np.ndarray, close: np.ndarray) -> dict[str, np.ndarray]:
    """Label and indicators of consecutive bars; ``pos`` are their positions in the series."""
    found = {}

    def full(values: np.ndarray, first: int) -> np.ndarray:
        return np.where(pos >= first, values, np.nan)

    means = {n: _mean(close, n) for n in {SIGNAL_SHORT, SIGNAL_LONG, *SMA_WINDOWS}}
    above = means[SIGNAL_SHORT] - means[SIGNAL_LONG] > SIGNAL_MARGIN * np.abs(means[SIGNAL_LONG])
    found["signal"] = above.astype(float)
    for n in SMA_WINDOWS:
        found[f"sma_{n}"] = full(means[n], n - 1)
    for n in EMA_SPANS:
        rate = 1.0 - 2.0 / (n + 1)
        norm = (1.0 - rate) / (1.0 - rate ** (pos + 1.0))
        found[f"ema_{n}"] = full(_recurrence(close, rate) * norm, n - 1)
    for n in ROC_WINDOWS:
        before = _lag(close, n - 1)
        found[f"roc_{n}"] = full((close - before) / before * 100.0, n - 1)
    for n in MOM_WINDOWS:
        found[f"mom_{n}"] = full(close - _lag(close, n), n)

    change = close - _lag(close, 1)
    change[:1] = 0.0
    sides = np.maximum(change, 0.0), np.maximum(-change, 0.0)
    for n in RSI_PERIODS:
        # The first average is the plain mean of the first n changes.
        gain, loss = (_recurrence(np.where(pos < n, 0.0, np.where(pos == n, np.cumsum(side), side) / n), 1.0 - 1.0 / n)
                      for side in sides)
        found[f"rsi_{n}"] = full(np.where(gain + loss > 0, 100.0 * gain / (gain + loss), np.nan), n)

    for n in STOCH_WINDOWS:
        lowest, highest = _extreme(np.minimum, low, n), _extreme(np.maximum, high, n)
        k = full(np.where(highest != lowest, 100.0 * (close - lowest) / (highest - lowest), np.nan), n - 1)
        found[f"stoch_k_{n}"] = k
        found[f"stoch_d_{n}"] = (_lag(k, 2) + _lag(k, 1) + k) / 3
    return found
