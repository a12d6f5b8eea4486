"""Stream price_bars into the clean bar table, exactly once across restarts.

``price_bars`` is read as a file stream; ``bar_loads`` is a static lookup. Each
micro-batch is normalized and validated like a batch ingest; invalid rows go
to a quarantine folder keyed by batch id, and valid rows are upserted into the
bar table as a version numbered by batch id, which rewrites only the slices that
the batch touches. Spark's checkpoint records which batches are committed; a
batch replayed after a restart finds its version finished or writes it again, so
nothing is lost or doubled.
The upsert keeps, per (symbol, bar_time), the row of the latest landed load,
whatever the arrival order.

With ``alerts`` the job also keeps the table of crossover events current: the
events of every symbol a batch touched are recomputed over its updated series
and replaced from the earliest bar of the batch on, so late or restated bars
withdraw or add alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.returns import signal_change_events
from tickwise.sources.incremental import bar_table, changed_since, current_bars, upsert_bars
from tickwise.sources.ingest import BarInputs, delivered_rows
from tickwise.sources.slices import SlicedTable, replace_since
from tickwise.sources.validity import invalid_reason

EVENT_SCHEMA = "symbol string, bar_time timestamp_ntz, close double, signal double, event string"


def _process_batch(spark: SparkSession, bar_loads: DataFrame, state_dir: str, alerts: bool):
    def run(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        bars, events = bar_table(spark, state_dir), alert_table(spark, state_dir)
        if bars.version() < version:
            rows = delivered_rows(BarInputs(batch, bar_loads, None)).persist()
            (rows.where(~F.col("valid")).drop("valid").withColumn("reason", invalid_reason())
             .write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch={batch_id}"))
            upsert_bars(spark, state_dir, rows, version)
            rows.unpersist()
        if alerts and events.version() < version:
            changed = changed_since(spark, state_dir, events.version(), version).persist()
            series = current_bars(spark, state_dir).join(changed.select("symbol"), "symbol", "left_semi")
            replace_since(events, signal_change_events(series), changed, set(bars.index(version)), version)
            changed.unpersist()
    return run


def run_bar_stream(spark: SparkSession, price_bars_path: str, bar_loads: DataFrame, state_dir: str,
                   alerts: bool = False, files_per_batch: int = 1) -> None:
    """Process every file available under ``price_bars_path`` and stop."""
    schema = spark.read.parquet(price_bars_path).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(price_bars_path))
    query = (stream.writeStream.foreachBatch(_process_batch(spark, bar_loads, state_dir, alerts))
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def alert_table(spark: SparkSession, state_dir: str) -> SlicedTable:
    return SlicedTable(spark, f"{state_dir}/alerts")


def current_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The crossover events of the bars streamed so far."""
    table = alert_table(spark, state_dir)
    events = table.read(table.version())
    return spark.createDataFrame([], EVENT_SCHEMA) if events is None else events
