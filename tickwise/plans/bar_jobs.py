"""Jobs over landed and clean bars: ingest, audit, scans, exports and profiles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise import workspace
from tickwise.operators import bar_reports, profile
from tickwise.schema import BAR_COLUMNS
from tickwise.sources.csv_files import read_bar_csv, write_bar_csv
from tickwise.sources.csv_lines import parse_csv_lines
from tickwise.sources.ingest import BarInputs, delivered_rows, quality_report, stored_clean_bars, write_clean_bars
from tickwise.sources.tables import read_table
from tickwise.sources.validity import normalize_symbol


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every ok load into the clean bar table and quarantine invalid rows.

    Writes ``clean_bars`` and ``quarantine`` (with the broken rule) under a new
    run folder of the shared work folder and returns the written clean table.
    """
    run = workspace.run_dir(spark, "ingest_bars")
    return write_clean_bars(spark, BarInputs.read(spark, data_dir), f"{run}/clean_bars",
                            quarantine_path=f"{run}/quarantine")


def csv_bar_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the raw CSV bar files, with a validity flag."""
    return parse_csv_lines(read_table(spark, data_dir, "bar_csv_lines"), read_table(spark, data_dir, "bar_loads"))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: rows received, invalid, repeated, kept and superseded."""
    return quality_report(BarInputs.read(spark, data_dir), stored_clean_bars(spark, data_dir))


def load_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: how late it landed, and how many of its bars were later restated."""
    inputs = BarInputs.read(spark, data_dir)
    return bar_reports.load_latency_report(delivered_rows(inputs), inputs.bar_loads)


def bar_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of requested bars that are missing, to be requested again."""
    return bar_reports.bar_gap_report(
        stored_clean_bars(spark, data_dir), read_table(spark, data_dir, "bar_loads"),
        read_table(spark, data_dir, "instruments"))


def daily_bar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday bars as one bar a day, beside the daily ones."""
    return bar_reports.daily_bar_rollup(stored_clean_bars(spark, data_dir))


def bars_range_scan(spark: SparkSession, data_dir: str, symbols: list[str] | DataFrame | None = None,
                    start: datetime = datetime(2016, 1, 1), end: datetime = datetime(2021, 1, 1)) -> DataFrame:
    """Bars of the chosen symbols with ``start <= bar_time < end``.

    A short list becomes an ``IN`` filter pushed into the parquet scan; a
    DataFrame of symbols (default: every listed instrument) is a semi join.
    """
    bars = stored_clean_bars(spark, data_dir).select(*BAR_COLUMNS)
    in_range = (F.col("bar_time") >= F.lit(start).cast("timestamp_ntz")) & (
        F.col("bar_time") < F.lit(end).cast("timestamp_ntz"))
    bars = bars.where(in_range)
    if symbols is None:
        symbols = read_table(spark, data_dir, "instruments").select("symbol")
    if isinstance(symbols, DataFrame):
        wanted = symbols.select(normalize_symbol(F.col(symbols.columns[0])).alias("symbol")).distinct()
        return bars.join(wanted, "symbol", "left_semi")
    wanted = sorted({s.strip().upper() for s in symbols})
    return bars.where(F.col("symbol").isin(wanted))


def csv_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every bar as vendor-layout CSV, one folder per symbol, and read it back.

    Without ``path`` every export gets a folder of its own, so results of earlier ones stay readable.
    """
    path = path or workspace.run_dir(spark, "csv_export")
    write_bar_csv(stored_clean_bars(spark, data_dir), path)
    return read_bar_csv(spark, path)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_shape(stored_clean_bars(spark, data_dir))


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(stored_clean_bars(spark, data_dir))


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_approx(stored_clean_bars(spark, data_dir))


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_check(read_table(spark, data_dir, "price_bars"))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.drop_incomplete_rows(read_table(spark, data_dir, "price_bars"))


def _edge_rows(bars: DataFrame, n: int, last: bool) -> DataFrame:
    """First or last n bars per symbol.

    ``row_number() <= n`` lets the engine keep the top n rows per symbol in each
    task before the shuffle, so a long series sends at most n rows per task.
    """
    order = F.col("bar_time").desc() if last else F.col("bar_time").asc()
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(order))
    return bars.select(*BAR_COLUMNS).withColumn("_r", rank).where(F.col("_r") <= n).drop("_r")


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return _edge_rows(stored_clean_bars(spark, data_dir), n, last=False)


def tail_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return _edge_rows(stored_clean_bars(spark, data_dir), n, last=True)
