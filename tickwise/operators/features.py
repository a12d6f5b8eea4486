"""The modelling table: crossover label plus 19 indicators per bar."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators import indicators as ind
from tickwise.operators.block_indicators import indicators
from tickwise.operators.series import BLOCK, DEFAULT_BLOCK_ROWS, HALO, POS, SIZE, block_series, number_rows
from tickwise.schema import (
    EMA_SPANS, FEATURE_TABLE_COLUMNS, FEATURES, KEY, LABEL, RSI_PERIODS, SIGNAL_LONG, STOCH_WINDOWS,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Place of a feature row among the complete rows of its block, from 0.
PLACE = "_place"

# Longest bounded look-back of the feature set: %D over the 200-row %K.
FEATURE_LOOKBACK = max(max(STOCH_WINDOWS) + 2, SIGNAL_LONG)


def feature_halo() -> int:
    return ind.halo_for(EMA_SPANS, RSI_PERIODS, FEATURE_LOOKBACK)


def feature_rows(bars: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, keep_position: bool = False) -> DataFrame:
    """Feature-table rows: every indicator over the whole series, complete rows only.

    Rows where any of the 21 features or the label is null are dropped, which
    removes at least the first 201 rows of each series.
    """
    return feature_rows_from_numbered(_numbered(bars, block_rows), block_rows, keep_position)


def _numbered(bars: DataFrame, block_rows: int) -> DataFrame:
    return number_rows(bars.select(*KEY, "high", "low", "close", "adj_close"),
                       ["symbol"], ["bar_time"], target_rows=block_rows, summaries_first=True)


def feature_rows_from_numbered(numbered: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                               keep_position: bool = False) -> DataFrame:
    """Feature rows of bars that already carry exact series positions (``_pos``, ``_n``).

    The bars may start anywhere in a series, as long as they include enough
    history before the rows that are kept (see :func:`feature_halo`).
    """
    extra = [POS, SIZE] if keep_position else []
    return _complete_rows(numbered, block_rows).select(*FEATURE_TABLE_COLUMNS, *extra)


def _complete_rows(numbered: DataFrame, block_rows: int) -> DataFrame:
    """Complete rows with label and all indicators, their block and their place in it.

    One task step computes everything for a block, so rows do not pass through a window
    for every indicator.
    """
    bars = numbered.select(*KEY, "high", "low", "close", "adj_close", POS, SIZE)
    blocked = block_series(bars, ["symbol"], feature_halo(), block_rows)
    kept = [*KEY, POS, SIZE, BLOCK]

    def complete(block: pa.Table) -> pa.Table:
        block = block.take(np.argsort(block[POS].to_numpy()))
        values = {name: block[name].to_numpy() for name in (POS, "high", "low", "close", "adj_close")}
        with np.errstate(all="ignore"):
            found = indicators(values[POS], values["high"], values["low"], values["close"])
        found |= {"close": values["close"], "adj_close": values["adj_close"]}
        missing = np.any([np.isnan(found[name]) for name in (LABEL, *FEATURES)], axis=0)
        rows = np.flatnonzero(~missing & ~block[HALO].to_numpy())
        own = block.select(kept).take(rows)
        return pa.table({**{name: own[name] for name in kept}, **{name: found[name][rows] for name in (LABEL, *FEATURES)},
                         PLACE: np.arange(len(rows))})

    schema = T.StructType([blocked.schema[name] for name in kept] + [
        T.StructField(name, T.DoubleType()) for name in (LABEL, *FEATURES)] + [T.StructField(PLACE, T.LongType())])
    return blocked.groupBy("symbol", BLOCK).applyInArrow(complete, schema)


def placed_feature_rows(bars: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Feature rows with their block of the series (``_blk``) and their place in it (``_place``).

    Both come from the layout that the indicators need anyway. :func:`with_positions` turns
    them into positions, so that splits and folds never shuffle the wide rows again.
    """
    return _complete_rows(_numbered(bars, block_rows), block_rows).select(*FEATURE_TABLE_COLUMNS, BLOCK, PLACE)


def block_offsets(placed: DataFrame) -> DataFrame:
    """Per symbol and block: feature rows in earlier blocks (``_before``) and in the whole series (``_n``)."""
    series = Window.partitionBy("symbol")
    earlier = series.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return placed.groupBy("symbol", BLOCK).agg(F.count("*").alias("_rows")).select(
        "symbol", BLOCK, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(series).alias(SIZE))


def with_positions(placed: DataFrame, offsets: DataFrame) -> DataFrame:
    """Feature rows with their position in the symbol's feature rows (``_pos``) and the number of those (``_n``)."""
    return placed.join(offsets, ["symbol", BLOCK]).select(
        *FEATURE_TABLE_COLUMNS, (F.col("_before") + F.col(PLACE)).alias(POS), SIZE)


def feature_vectors(features: DataFrame) -> DataFrame:
    """Each row's 21 features as an array in model-input order, and its label."""
    return features.select(
        "symbol", "bar_time",
        F.array(*[F.col(c) for c in FEATURES]).alias("features"),
        F.col(LABEL).alias("label"),
    )
