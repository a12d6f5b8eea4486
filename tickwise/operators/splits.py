"""Train/validation splits, cross-validation folds and per-symbol scaling.

Positions within a symbol come from :func:`number_rows`, so no split sorts a
whole symbol in one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise import workspace
from tickwise.operators.series import POS, SIZE, number_rows
from tickwise.schema import FEATURES

VALIDATION_SHARE = 0.2
N_FOLDS = 10


def _validation_count(n: Column, share: float) -> Column:
    """``ceil(share * n)`` in integer arithmetic, so 0.2 * 15 is exactly 3."""
    frac = Fraction(share).limit_denominator(1_000_000)
    return ((n * frac.numerator + (frac.denominator - 1)) / frac.denominator).cast("long")


def training_count(n: Column, share: float = VALIDATION_SHARE) -> Column:
    """Rows of a symbol with ``n`` feature rows that the chronological split trains on."""
    return n - _validation_count(n, share)


def chronological_split(features: DataFrame, share: float = VALIDATION_SHARE, n_folds: int = N_FOLDS) -> DataFrame:
    """Mark each symbol's last ``ceil(share * N)`` rows as validation; number
    the training rows into ``n_folds`` contiguous folds in time order.

    Adds ``is_validation``, ``fold`` (null on validation rows), ``_pos`` and ``_n``.
    Rows that already carry ``_pos`` and ``_n`` are not numbered again.
    """
    numbered = {POS, SIZE} <= set(features.columns)
    rows = features if numbered else number_rows(features, ["symbol"], ["bar_time"])
    n_val = _validation_count(F.col(SIZE), share)
    m = F.col(SIZE) - n_val
    q = F.floor(m / n_folds)
    r = m - q * n_folds
    pos = F.col(POS)
    big = r * (q + 1)
    fold = F.when(pos < big, F.floor(pos / (q + 1))).otherwise(r + F.floor((pos - big) / F.greatest(q, F.lit(1))))
    is_val = pos >= m
    return rows.withColumn("is_validation", is_val).withColumn(
        "fold", F.when(~is_val, fold.cast("int")))


def seeded_split(features: DataFrame, seed: int = 42, share: float = VALIDATION_SHARE) -> DataFrame:
    """The shuffled split: per symbol exactly ``ceil(share * N)`` pseudo-random rows
    are validation, chosen by a hash of (seed, symbol, bar_time)."""
    key = F.xxhash64(F.lit(seed), F.col("symbol"), F.col("bar_time"))
    rows = number_rows(features.withColumn("_h", key), ["symbol"], ["_h", "bar_time"])
    return rows.withColumn("is_validation", F.col(POS) < _validation_count(F.col(SIZE), share)).drop("_h")


def standard_scale(split: DataFrame, features=FEATURES) -> DataFrame:
    """Long table of each feature value and its z-score by the symbol's training
    mean and population deviation (0 where the deviation is 0, or where the symbol has no training row)."""
    stats = split.where(~F.col("is_validation")).groupBy("symbol").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in features], *[F.stddev_pop(c).alias(f"_s_{c}") for c in features])
    joined = split.join(workspace.stored_summary(stats, "scaling"), "symbol", "left")
    pairs = [F.struct(
        F.lit(c).alias("feature"), F.col(c).alias("value"),
        F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        .otherwise(F.lit(0.0)).alias("scaled")) for c in features]
    return joined.select("symbol", "bar_time", F.inline(F.array(*pairs)))
