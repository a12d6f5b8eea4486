"""Bar CSV files in the vendor layout: one folder per symbol, vendor header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.schema import CSV_HEADER, VALUE_COLUMNS

_CSV_READ_SCHEMA = T.StructType(
    [T.StructField("Date", T.StringType())]
    + [T.StructField(h, T.DoubleType()) for h in CSV_HEADER[1:6]]
    + [T.StructField("Volume", T.LongType()), T.StructField("symbol", T.StringType())]
)


def _date_text(ts: F.Column) -> F.Column:
    """Date only for bars stamped at midnight, else the full timestamp."""
    midnight = F.date_format(ts, "HH:mm:ss.SSSSSS") == "00:00:00.000000"
    return F.when(midnight, F.date_format(ts, "yyyy-MM-dd")).otherwise(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def write_bar_csv(bars: DataFrame, path: str) -> None:
    """Write bars as CSV under ``path/symbol=<SYMBOL>/``, replacing earlier output.

    Rows are range-partitioned on (symbol, bar_time), so a long series spreads
    over several tasks while short ones share a task, and each folder gets few
    files. Doubles are written in shortest round-trip form.
    """
    out = bars.select(
        "symbol",
        _date_text(F.col("bar_time")).alias(CSV_HEADER[0]),
        *[F.col(c).alias(h) for c, h in zip(VALUE_COLUMNS, CSV_HEADER[1:])],
        F.col("bar_time").alias("_t"),
    )
    (
        out.repartitionByRange("symbol", "_t").sortWithinPartitions("symbol", "_t").drop("_t")
        .write.mode("overwrite").partitionBy("symbol").option("header", True).csv(path)
    )


def read_bar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read bar CSV files written by :func:`write_bar_csv`; symbol from the folder."""
    raw = spark.read.option("header", True).schema(_CSV_READ_SCHEMA).csv(path)
    return raw.select(
        "symbol",
        F.col("Date").cast("timestamp_ntz").alias("bar_time"),
        *[F.col(h).alias(c) for c, h in zip(VALUE_COLUMNS, CSV_HEADER[1:])],
    )
