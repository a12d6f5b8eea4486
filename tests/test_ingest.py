"""Ingest of vendor deliveries against reference SQL, and the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_result
from tickwise.sources.csv_lines import CSV_BAR_SCAN_SQL, parse_csv_lines
from tickwise.sources.ingest import (
    BAR_QUALITY_REPORT_SQL, CLEAN_BARS_SQL, BarInputs, clean_bars, quality_report,
)


def test_csv_scan_matches_sql(spark, sf01):
    inputs = BarInputs.read(spark, sf01)
    got = parse_csv_lines(inputs.bar_csv_lines, inputs.bar_loads)
    assert_same_rows(got, duckdb_result(sf01, CSV_BAR_SCAN_SQL), ["load_id", "line_no"])


def test_clean_bars_match_sql(spark, sf01):
    got = clean_bars(BarInputs.read(spark, sf01))
    assert_same_rows(got, duckdb_result(sf01, CLEAN_BARS_SQL), ["symbol", "bar_time"])


def test_deliveries_are_sorted_once(spark, sf01):
    plan = clean_bars(BarInputs.read(spark, sf01))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_quality_report_matches_sql_and_balances(spark, sf01):
    got = quality_report(BarInputs.read(spark, sf01))
    assert_same_rows(got, duckdb_result(sf01, BAR_QUALITY_REPORT_SQL), ["load_id"])
    unbalanced = got.where(
        "rows_received <> rows_invalid + rows_repeated + rows_kept + rows_superseded").count()
    assert unbalanced == 0


def test_csv_lines_are_split_once_however_values_are_filtered(spark, sf01):
    inputs = BarInputs.read(spark, sf01)
    got = parse_csv_lines(inputs.bar_csv_lines, inputs.bar_loads).where("valid and close > 1")
    assert got._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_csv_line_defects(spark):
    # Made-up file lines covering each defect the parser must handle.
    lines = spark.createDataFrame([
        Row(load_id=1, line_no=1, line="Date,Open,High,Low,Close,Adj Close,Volume\r"),
        Row(load_id=1, line_no=2, line="2020-01-02,10.5,11,10,10.8,10.7,100\r"),
        Row(load_id=1, line_no=3, line="2020-01-03,null,null,null,null,null,null"),
        Row(load_id=1, line_no=4, line="2020-01-06,10.5,11,10,10.8,10.7,"),
        Row(load_id=1, line_no=5, line="2020-01-07,10.5,11,10,10.8"),
        Row(load_id=1, line_no=6, line="2020-01-08,10.5,11,10,10.8,10.7,5 "),
        Row(load_id=1, line_no=7, line="  \r"),
        Row(load_id=1, line_no=8, line="2020-01-09,10.5,9,10,10.8,10.7,5"),
    ])
    loads = spark.createDataFrame([Row(load_id=1, symbol=" abc ")])
    got = {r.line_no: r for r in parse_csv_lines(lines, loads).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6, 8]
    assert got[2].valid and got[2].symbol == "ABC" and got[2].volume == 100
    assert not got[3].valid and got[3].open is None and got[3].bar_time is not None
    assert not got[4].valid and got[4].volume is None
    assert got[5].bar_time is None and got[5].close is None and not got[5].valid
    assert got[6].valid and got[6].volume == 5
    assert not got[8].valid


def test_latest_valid_delivery_wins(spark):
    # Made-up deliveries: a restatement, a late older load, an invalid newer row.
    bars = spark.createDataFrame([
        Row(symbol="abc", bar_time="2020-01-02", close=10.0, load_id=1),
        Row(symbol=" ABC", bar_time="2020-01-02", close=11.0, load_id=2),
        Row(symbol="ABC", bar_time="2020-01-02", close=9.0, load_id=3),
        Row(symbol="ABC", bar_time="2020-01-03", close=12.0, load_id=1),
        Row(symbol="ABC", bar_time="2020-01-03", close=float("nan"), load_id=2),
    ]).select(
        "symbol", F.col("bar_time").cast("timestamp_ntz").alias("bar_time"),
        F.col("close").alias("open"), (F.col("close") + 1).alias("high"), (F.col("close") - 1).alias("low"),
        "close", F.col("close").alias("adj_close"), F.lit(5).cast("bigint").alias("volume"), "load_id")
    loads = spark.createDataFrame([
        Row(load_id=1, symbol="ABC", loaded_at="2021-01-01", status="ok", file_format="parquet"),
        Row(load_id=2, symbol="ABC", loaded_at="2021-03-01", status="ok", file_format="parquet"),
        Row(load_id=3, symbol="ABC", loaded_at="2021-02-01", status="ok", file_format="parquet"),
    ]).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    got = {str(r.bar_time.date()): r for r in clean_bars(BarInputs(bars, loads, None)).collect()}
    assert got["2020-01-02"].close == 11.0 and got["2020-01-02"].load_id == 2
    assert got["2020-01-03"].close == 12.0 and got["2020-01-03"].load_id == 1
    assert all(r.symbol == "ABC" for r in got.values())
