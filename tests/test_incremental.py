"""Incremental upserts and the streaming ingest against the batch clean table."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

from pyspark.sql import functions as F
from tickwise.schema import CLEAN_BAR_COLUMNS
from tickwise.streaming.landing import rows_not_landed


def _state() -> str:
    return tempfile.mkdtemp(prefix="tickwise-incr-")


def _same_bars(got, want):
    cols = CLEAN_BAR_COLUMNS
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def _delivery(spark, rows):
    """Made-up valid bars: (symbol, day, close, load_id), loads landing in order of their id."""
    return spark.createDataFrame(rows, "symbol string, day string, close double, load_id long").select(
        "symbol", F.col("day").cast("timestamp_ntz").alias("bar_time"),
        *[F.col("close").alias(c) for c in ("open", "high", "low")], "close", F.col("close").alias("adj_close"),
        F.lit(1).cast("long").alias("volume"), "load_id",
        F.timestamp_seconds("load_id").cast("timestamp_ntz").alias("loaded_at"), F.lit(True).alias("valid"))


def test_landing_finds_rows_added_to_a_known_load(spark):
    landed = spark.createDataFrame([("A", 1.0, 1), ("A", 2.0, 1), ("B", 1.0, 2), ("C", 1.0, None)],
                                   "symbol string, close double, load_id long")
    more = spark.createDataFrame([("A", 2.0, 1), ("A", 3.0, 1), ("D", 1.0, None), ("E", 5.0, 3)], landed.schema)
    assert rows_not_landed(landed, landed).count() == 0
    got = rows_not_landed(landed.unionByName(more), landed)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, more.collect()))


def _land(spark, data_dir: str, target: str, loads) -> None:
    """Write the price_bars rows of the given loads as new arrival files."""
    bars = spark.read.parquet(os.path.join(data_dir, "price_bars.parquet"))
    bars.join(loads, "load_id", "left_semi").repartition(2).write.mode("append").parquet(target)
