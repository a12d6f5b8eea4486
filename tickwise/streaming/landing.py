"""Land the stored price_bars table as a folder of arrival files for the stream jobs.

A stream needs files that arrive over time. Rows are range-partitioned by the
landing time of their load into several files, each a micro-batch of the stream.
Later calls land only rows that are new in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import workspace
from tickwise.sources.tables import read_table

ARRIVAL_FILES = 8


def _load_prints(bars: DataFrame, name: str) -> DataFrame:
    """One fingerprint of all rows per load, whatever their order."""
    row_hash = F.xxhash64(*sorted(bars.columns)).cast("decimal(38,0)")
    return bars.groupBy("load_id").agg(F.struct(F.count(F.lit(1)), F.sum(row_hash)).alias(name))


def rows_not_landed(bars: DataFrame, landed: DataFrame) -> DataFrame:
    """Rows of ``bars`` that ``landed`` lacks; a row repeated more often than there counts as new.

    Loads whose fingerprints agree are left out; only the others are compared row by row.
    """
    now, before = _load_prints(bars, "_now"), _load_prints(landed, "_before").withColumnRenamed("load_id", "_id")
    grown = (now.join(before, F.col("load_id").eqNullSafe(F.col("_id")), "left")
             .where(~F.col("_now").eqNullSafe(F.col("_before"))).select(F.col("load_id").alias("_grown")))
    same_load = F.col("load_id").eqNullSafe(F.col("_grown"))
    return (bars.join(grown, same_load, "left_semi")
            .exceptAll(landed.select(*bars.columns).join(grown, same_load, "left_semi")))


def land_bars(spark: SparkSession, data_dir: str, target: str, files: int = ARRIVAL_FILES) -> str:
    """Write the bars of the stored table that ``target`` lacks as new files there; return ``target``."""
    bars = read_table(spark, data_dir, "price_bars")
    if workspace.path_exists(spark, target + "/_SUCCESS"):
        bars = rows_not_landed(bars, spark.read.parquet(target))
        if bars.isEmpty():
            return target
    loaded = read_table(spark, data_dir, "bar_loads").select("load_id", "loaded_at").dropDuplicates(["load_id"])
    (bars.join(loaded, "load_id", "left").repartitionByRange(files, "loaded_at", "load_id")
     .drop("loaded_at").write.mode("append").parquet(target))
    return target
