"""The validity rule for delivered bars and the symbol normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.schema import PRICE_COLUMNS


def normalize_symbol(symbol: Column) -> Column:
    """Canonical symbol: surrounding spaces removed, upper case."""
    return F.upper(F.trim(symbol))


def _price_ok(name: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def bar_is_valid() -> Column:
    """True when a row is a usable bar; never null.

    All five prices present, not NaN and above 0; the low at or below both open
    and close, the high at or above both; volume present and not negative.
    """
    ok = F.col("bar_time").isNotNull()
    for name in PRICE_COLUMNS:
        ok = ok & _price_ok(name)
    body_lo = F.least(F.col("open"), F.col("close"))
    body_hi = F.greatest(F.col("open"), F.col("close"))
    ok = ok & (F.col("low") <= body_lo) & (body_hi <= F.col("high"))
    ok = ok & F.col("volume").isNotNull() & (F.col("volume") >= 0)
    return F.coalesce(ok, F.lit(False))


def invalid_reason() -> Column:
    """The first rule a row breaks, or null for a valid row."""
    missing = F.lit(False)
    for name in PRICE_COLUMNS:
        missing = missing | F.col(name).isNull()
    nan = F.lit(False)
    for name in PRICE_COLUMNS:
        nan = nan | F.coalesce(F.isnan(F.col(name)), F.lit(False))
    non_positive = F.lit(False)
    for name in PRICE_COLUMNS:
        non_positive = non_positive | F.coalesce(F.col(name) <= 0, F.lit(False))
    return (
        F.when(F.col("bar_time").isNull(), F.lit("unparsable_line"))
        .when(missing, F.lit("missing_price"))
        .when(nan, F.lit("nan_price"))
        .when(non_positive, F.lit("non_positive_price"))
        .when(F.col("low") > F.least(F.col("open"), F.col("close")), F.lit("low_above_body"))
        .when(F.greatest(F.col("open"), F.col("close")) > F.col("high"), F.lit("high_below_body"))
        .when(F.col("volume").isNull(), F.lit("missing_volume"))
        .when(F.col("volume") < 0, F.lit("negative_volume"))
    )
