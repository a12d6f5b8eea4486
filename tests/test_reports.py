"""Score, feed and return reports against reference SQL and plain loops over small rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from tickwise.operators import bar_reports, scores

VALUES = "open double, high double, low double, close double, adj_close double, volume long"


def _bars(spark, closes: dict[str, list[float]]):
    start = datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(s, start + timedelta(days=k), c) for s, values in closes.items() for k, c in enumerate(values)],
        "symbol string, bar_time timestamp_ntz, close double")


def _deepest(curve: list[float]) -> tuple:
    falls = {(s, t): curve[s] - curve[t] for t in range(len(curve)) for s in range(t + 1)}
    size = max(falls.values())
    if size <= 1e-9:
        return 0.0, None, None
    end = min(t for (_, t), fall in falls.items() if fall >= size - 1e-9)
    return size, max(s for (s, t), fall in falls.items() if t == end and fall >= size - 1e-9), end


def test_gaps_skip_weekends_and_split_at_delivered_bars(spark):
    # Made up: Thursday 2 January 2020 to Thursday 16 January; a pair of six-hour bars over two days.
    days = [2, 6, 7, 10, 11, 15]
    rows = [("EQ", datetime(2020, 1, d)) for d in days] + [("PAIR-USD", datetime(2020, 1, 4, h)) for h in (0, 12)]
    rows += [("PAIR-USD", datetime(2020, 1, 4, 1)), ("OTHER", datetime(2020, 1, 4))]
    bars = spark.createDataFrame(rows, "symbol string, bar_time timestamp_ntz")
    loads = spark.createDataFrame([
        ("EQ", date(2020, 1, 1), date(2020, 1, 9), "ok"), ("EQ", date(2020, 1, 9), date(2020, 1, 17), "ok"),
        ("EQ", date(2020, 1, 9), date(2020, 2, 17), "failed"), ("PAIR-USD", date(2020, 1, 4), date(2020, 1, 6), "ok"),
        ("NONE", date(2020, 1, 4), date(2020, 1, 4), "ok")],
        "symbol string, requested_start date, requested_end date, status string")
    instruments = spark.createDataFrame(
        [("EQ", "equity", 86400, date(2020, 1, 2)), ("PAIR-USD", "crypto", 21600, None), ("NONE", "etf", 86400, None)],
        "symbol string, asset_class string, bar_seconds int, listed_on date")
    got = {tuple(r) for r in bar_reports.bar_gap_report(bars, loads, instruments).collect()}
    at = lambda d, h=0: datetime(2020, 1, d, h)
    assert got == {("EQ", at(3), at(3), 1), ("EQ", at(8), at(9), 2), ("EQ", at(13), at(14), 2), ("EQ", at(16), at(16), 1),
                   ("PAIR-USD", at(4, 6), at(4, 6), 1), ("PAIR-USD", at(4, 18), at(5, 18), 5)}


def test_gaps_of_a_series_whose_partition_is_split(spark):
    # Made up: one long series of minute bars with a hole of three, beside short ones. The settings have Spark split its partition.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    minutes = spark.range(0, 14 * 1440, 1, 16).where("id NOT BETWEEN 5000 AND 5002").selectExpr(
        "'LONG-USD' AS symbol", "timestampadd(MINUTE, id, TIMESTAMP_NTZ'2020-01-01 00:00:00') AS bar_time")
    names = [f"S{k}" for k in range(40)]
    bars = minutes.union(spark.createDataFrame([(s, datetime(2020, 1, 1)) for s in names], "symbol string, bar_time timestamp_ntz"))
    loads = spark.createDataFrame(
        [("LONG-USD", date(2020, 1, 1), date(2020, 1, 15), "ok")] + [(s, date(2020, 1, 1), date(2020, 1, 2), "ok") for s in names],
        "symbol string, requested_start date, requested_end date, status string")
    instruments = spark.createDataFrame([("LONG-USD", "crypto", 60, None)] + [(s, "crypto", 86400, None) for s in names],
                                        "symbol string, asset_class string, bar_seconds int, listed_on date")
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = [tuple(r) for r in bar_reports.bar_gap_report(bars, loads, instruments).collect()]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert got == [("LONG-USD", datetime(2020, 1, 4, 11, 20), datetime(2020, 1, 4, 11, 22), 3)]


def test_rollup_takes_first_open_and_last_close(spark):
    rows = [("P", datetime(2020, 1, 1, h), o, o + 2, o - 2, o + 1, o + 1, 5) for h, o in ((9, 20.0), (3, 10.0), (6, 30.0))]
    got = bar_reports.daily_bar_rollup(spark.createDataFrame(rows, "symbol string, bar_time timestamp_ntz, " + VALUES))
    assert [tuple(r) for r in got.collect()] == [("P", datetime(2020, 1, 1), 10.0, 32.0, 8.0, 21.0, 21.0, 15, 3)]


def test_restated_bars_count_once_and_repeats_do_not(spark):
    bar = lambda load, day, close, valid=True: (
        "A", datetime(2020, 1, day), 1.0, 9.0, 1.0, close, close, 7, load, datetime(2020, 2, load), valid)
    delivered = spark.createDataFrame([
        bar(1, 1, 2.0), bar(1, 1, 2.0), bar(2, 1, 3.0), bar(3, 1, 2.0), bar(1, 2, 2.0), bar(2, 2, 2.0),
        bar(1, 3, 2.0), bar(3, 3, 4.0, valid=False)],
        "symbol string, bar_time timestamp_ntz, " + VALUES + ", load_id long, loaded_at timestamp_ntz, valid boolean")
    loads = spark.createDataFrame(
        [(k, "A", "ok" if k < 4 else "failed", date(2020, 2, 2), datetime(2020, 2, min(k, 3), 0, 0, 0, 500000)) for k in (1, 2, 3, 4)],
        "load_id long, symbol string, status string, requested_end date, loaded_at timestamp_ntz")
    got = {r.load_id: tuple(r)[3:] for r in bar_reports.load_latency_report(delivered, loads).collect()}
    assert got == {1: (-86399.5, 3, 1), 2: (0.5, 2, 1), 3: (86400.5, 1, 0), 4: (None, 0, 0)}
