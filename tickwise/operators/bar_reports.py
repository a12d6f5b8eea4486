"""Reports on the bar feed: daily rollup, missing ranges, and landing delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.series import blocked_bars, home_rows, series_window
from tickwise.schema import VALUE_COLUMNS

_MONDAY = "1970-01-05"
_DAY_SECONDS = 86400


def daily_bar_rollup(bars: DataFrame) -> DataFrame:
    """One bar per symbol and calendar date, stamped at midnight."""
    first = lambda c: F.min_by(c, "bar_time").alias(c)
    last = lambda c: F.max_by(c, "bar_time").alias(c)
    return bars.groupBy("symbol", F.to_date("bar_time").alias("day")).agg(
        first("open"), F.max("high").alias("high"), F.min("low").alias("low"), last("close"), last("adj_close"),
        F.sum("volume").alias("volume"), F.count("*").alias("n_bars"),
    ).select("symbol", F.col("day").cast("timestamp_ntz").alias("bar_time"), *VALUE_COLUMNS, "n_bars")


def _slot(date: Column) -> Column:
    """Number of the first expected bar at or after midnight of ``date``."""
    days = F.datediff(date, F.lit(_MONDAY).cast("date"))
    trading = F.floor(days / 7) * F.col("week_days") + F.least(F.pmod(days, F.lit(7)), F.col("week_days"))
    return trading * F.col("per_day")


def _slot_time(slot: Column) -> Column:
    """Start time of an expected bar; the inverse of :func:`_slot`."""
    trading = F.floor(slot / F.col("per_day"))
    days = F.floor(trading / F.col("week_days")) * 7 + F.pmod(trading, F.col("week_days"))
    midnight = F.date_add(F.lit(_MONDAY).cast("date"), days.cast("int")).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", (F.pmod(slot, F.col("per_day")) * F.col("bar_seconds")).cast("int"), midnight)


def bar_gap_report(bars: DataFrame, bar_loads: DataFrame, instruments: DataFrame) -> DataFrame:
    """Longest runs of bars that were requested but are not in the bar table.

    Expected bars are numbered, weekends of equities and ETFs left out, and a
    gap is a jump in the numbers of the bars that exist. So expected bars are never
    listed one by one, and a long series is spread over blocks. The length of an
    instrument's bars must divide a day.
    """
    requested = bar_loads.where("status = 'ok'").groupBy("symbol").agg(
        F.min("requested_start").alias("start"), F.max("requested_end").alias("end"))
    week_days = F.when(F.col("asset_class").isin("equity", "etf"), 5).otherwise(7)
    spans = (
        instruments.dropDuplicates(["symbol"]).join(requested, "symbol")
        .select("symbol", "bar_seconds", week_days.alias("week_days"),
                F.floor(F.lit(_DAY_SECONDS) / F.col("bar_seconds")).alias("per_day"),
                F.greatest("listed_on", "start").alias("start"), "end")
        .select("symbol", "bar_seconds", "week_days", "per_day",
                _slot(F.col("start")).alias("low"), _slot(F.col("end")).alias("high"))
        .where("low < high"))
    day = F.to_date("bar_time")
    into = F.timestamp_diff("MICROSECOND", day.cast("timestamp_ntz"), F.col("bar_time"))
    step = F.col("bar_seconds") * F.lit(1_000_000).cast("long")
    on_grid = (F.pmod(into, step) == 0) & (F.weekday(day) < F.col("week_days"))
    # One bar before and one after the requested range close the first and last gap. They join the bars before the
    # spans do: the two sides of a later union would both be parted by symbol, and Spark then pairs their
    # partitions, which fails once it has split those of a long series.
    ends = spans.select("symbol", F.lit(None).cast("timestamp_ntz").alias("bar_time"),
                        F.explode(F.array(F.lit(False), F.lit(True))).alias("after"))
    marks = bars.select("symbol", "bar_time", F.lit(None).cast("boolean").alias("after")).unionByName(ends)
    slot = (F.when(F.col("after"), F.col("high")).when(~F.col("after"), F.col("low") - 1)
            .when(on_grid, _slot(day) + F.floor(into / step)))
    expected = F.col("after").isNotNull() | F.col("slot").between(F.col("low"), F.col("high") - 1)
    numbered = marks.join(spans, "symbol").withColumn("slot", slot).where(expected).select(
        "symbol", "bar_seconds", "week_days", "per_day", "slot")
    rows = blocked_bars(numbered, 1, order_col="slot")
    before = F.lag("slot", 1).over(series_window(["symbol"]))
    return home_rows(rows.withColumn("before", before)).where("slot > before + 1").select(
        "symbol", _slot_time(F.col("before") + 1).alias("gap_start"), _slot_time(F.col("slot") - 1).alias("gap_end"),
        (F.col("slot") - F.col("before") - 1).alias("missing_bars"))


def load_latency_report(delivered: DataFrame, bar_loads: DataFrame) -> DataFrame:
    """Per load: delay of its landing, its bars, and how many a later load changed.

    ``delivered`` has every delivered row with ``valid`` and ``loaded_at``. A bar is
    restated when the values of all later loads and its own are not one and the
    same, which the smallest and largest of them tell.
    """
    values = F.struct(*VALUE_COLUMNS)
    per_load = delivered.where("valid").groupBy("symbol", "bar_time", "load_id", "loaded_at").agg(
        F.min(values).alias("low"), F.max(values).alias("high"))
    later = Window.partitionBy("symbol", "bar_time").orderBy("loaded_at", "load_id").rowsBetween(
        1, Window.unboundedFollowing)
    per_load = per_load.select("load_id", "low", "high", F.min("low").over(later).alias("later_low"),
                               F.max("high").over(later).alias("later_high"))
    restated = F.col("later_low").isNotNull() & (
        (F.least("low", "later_low") != F.greatest("high", "later_high")))
    counts = per_load.groupBy("load_id").agg(
        F.count("*").alias("n_bars"), F.count_if(restated).alias("n_restated"))
    delay = F.timestamp_diff("MICROSECOND", F.col("requested_end").cast("timestamp_ntz"),
                             F.col("loaded_at").cast("timestamp_ntz")) / 1e6
    return bar_loads.join(counts, "load_id", "left").select(
        "load_id", "symbol", "status", F.when(F.col("status") == "ok", delay).alias("latency_seconds"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_bars", "n_restated")])
