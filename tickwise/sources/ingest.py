"""Land vendor bar deliveries into one clean bar table.

Rows arrive in ``price_bars`` (parquet loads) and as raw lines of CSV loads.
Every delivered row is normalized and checked against the validity rule;
invalid rows are set aside with a reason, never repaired. Per (symbol,
bar_time) the valid row of the latest landed load wins (``loaded_at``, then
``load_id``), so restatements replace earlier values and late deliveries of
older loads do not.

The dedup is one aggregation on (symbol, bar_time): no key is coarse enough to
be hot. Few rows are repeats, so they are shuffled as they are; collapsing them
first would sort every input split, which large splits could only do on disk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import workspace
from tickwise.schema import CLEAN_BAR_COLUMNS, VALUE_COLUMNS
from tickwise.sources.csv_lines import parse_csv_lines
from tickwise.sources.tables import read_table
from tickwise.sources.validity import bar_is_valid, invalid_reason, normalize_symbol


@dataclass(frozen=True)
class BarInputs:
    """The three delivery tables of the bar feed."""

    price_bars: DataFrame
    bar_loads: DataFrame
    bar_csv_lines: DataFrame | None

    @staticmethod
    def read(spark: SparkSession, data_dir: str, with_csv: bool = True) -> "BarInputs":
        return BarInputs(
            read_table(spark, data_dir, "price_bars"),
            read_table(spark, data_dir, "bar_loads"),
            read_table(spark, data_dir, "bar_csv_lines") if with_csv else None,
        )


def ok_loads(bar_loads: DataFrame) -> DataFrame:
    return bar_loads.where(F.col("status") == "ok").select("load_id", "loaded_at")


def delivered_rows(inputs: BarInputs) -> DataFrame:
    """Every delivered row of an ok load, normalized, with validity and landing time.

    Columns: symbol, bar_time, the six values, load_id, loaded_at, source
    ('parquet' or 'csv'), line_no (CSV only), valid.
    """
    parquet_rows = inputs.price_bars.select(
        normalize_symbol(F.col("symbol")).alias("symbol"),
        F.col("bar_time").cast("timestamp_ntz").alias("bar_time"),
        *[F.col(c) for c in VALUE_COLUMNS],
        F.col("load_id"),
        F.lit("parquet").alias("source"),
        F.lit(None).cast("int").alias("line_no"),
    )
    rows = parquet_rows
    if inputs.bar_csv_lines is not None:
        csv_rows = parse_csv_lines(inputs.bar_csv_lines, inputs.bar_loads).select(
            "symbol", "bar_time", *VALUE_COLUMNS, "load_id",
            F.lit("csv").alias("source"), "line_no",
        )
        rows = rows.unionByName(csv_rows)
    return rows.join(ok_loads(inputs.bar_loads), "load_id").select(
        *rows.columns, "loaded_at", bar_is_valid().alias("valid"))


def latest_valid_bars(rows: DataFrame) -> DataFrame:
    """One row per (symbol, bar_time): the valid row of the latest landed load."""
    payload = F.struct(*[F.col(c) for c in VALUE_COLUMNS], F.col("load_id"))
    order = F.struct(F.col("loaded_at"), F.col("load_id"))
    return (
        rows.where("valid")
        .repartition("symbol", "bar_time")
        .groupBy("symbol", "bar_time")
        .agg(F.max_by(payload, order).alias("_w"))
        .select("symbol", "bar_time", *[F.col(f"_w.{c}").alias(c) for c in VALUE_COLUMNS + ["load_id"]])
    )


def clean_bars(inputs: BarInputs) -> DataFrame:
    """The clean bar table, key (symbol, bar_time), as a lazy plan."""
    return latest_valid_bars(delivered_rows(inputs)).select(*CLEAN_BAR_COLUMNS)


def quarantined_rows(inputs: BarInputs) -> DataFrame:
    """Invalid delivered rows with the rule they break."""
    return delivered_rows(inputs).where(~F.col("valid")).drop("valid").withColumn("reason", invalid_reason())


def quality_report(inputs: BarInputs, bars: DataFrame | None = None) -> DataFrame:
    """Per load: rows received, invalid, repeated, kept and superseded.

    received = invalid + repeated + kept + superseded. Failed loads appear with
    zero counts.
    """
    rows = delivered_rows(inputs)
    bars = clean_bars(inputs) if bars is None else bars
    per_load = rows.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if(~F.col("valid")).alias("rows_invalid"),
    )
    groups = (
        rows.where("valid")
        .groupBy("load_id", "symbol", "bar_time")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    winners = bars.select("symbol", "bar_time", F.col("load_id").alias("_winner"))
    group_counts = (
        groups.join(winners, ["symbol", "bar_time"], "left")
        .groupBy("load_id")
        .agg(
            F.sum(F.col("n") - 1).alias("rows_repeated"),
            F.count_if(F.col("_winner") == F.col("load_id")).alias("rows_kept"),
            F.count_if(F.col("_winner").isNull() | (F.col("_winner") != F.col("load_id"))).alias("rows_superseded"),
        )
    )
    counts = ["rows_received", "rows_invalid", "rows_repeated", "rows_kept", "rows_superseded"]
    return (
        inputs.bar_loads.select("load_id", "symbol", "file_format", "status")
        .join(per_load, "load_id", "left")
        .join(group_counts, "load_id", "left")
        .select(
            F.col("load_id").cast("bigint"), "symbol", "file_format", "status",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        )
    )


def write_clean_bars(spark: SparkSession, inputs: BarInputs, path: str,
                     quarantine_path: str | None = None) -> DataFrame:
    """Write the clean bar table (and optionally the quarantine) and read it back."""
    clean_bars(inputs).write.mode("overwrite").parquet(path)
    if quarantine_path is not None:
        quarantined_rows(inputs).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(path)


_MATERIALIZED: dict[tuple[str, str, bool], str] = {}


def stored_clean_bars(spark: SparkSession, data_dir: str, with_csv: bool = True) -> DataFrame:
    """The clean bar table of ``data_dir``, materialized once per application.

    Downstream jobs read the written table rather than re-running the dedup,
    so each pass over bars reads only the columns it needs from parquet.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), with_csv)
    path = _MATERIALIZED.get(key)
    if path is None or not workspace.path_exists(spark, path + "/_SUCCESS"):
        path = workspace.run_dir(spark, "clean_bars")
        write_clean_bars(spark, BarInputs.read(spark, data_dir, with_csv), path)
        _MATERIALIZED[key] = path
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the clean bar table.
_DELIVERED_SQL = r"""
rows AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, CAST(bar_time AS TIMESTAMP) AS bar_time,
         open, high, low, close, adj_close, volume, load_id
  FROM price_bars
  UNION ALL
  SELECT symbol, bar_time, open, high, low, close, adj_close, volume, load_id FROM csv_rows
), delivered AS (
  SELECT r.*, l.loaded_at,
    coalesce(r.bar_time IS NOT NULL
      AND r.open > 0 AND r.high > 0 AND r.low > 0 AND r.close > 0 AND r.adj_close > 0
      AND NOT isnan(r.open) AND NOT isnan(r.high) AND NOT isnan(r.low)
      AND NOT isnan(r.close) AND NOT isnan(r.adj_close)
      AND r.low <= least(r.open, r.close) AND greatest(r.open, r.close) <= r.high
      AND r.volume >= 0, false) AS valid
  FROM rows r JOIN bar_loads l ON l.load_id = r.load_id AND l.status = 'ok'
), bars AS (
  SELECT symbol, bar_time, open, high, low, close, adj_close, volume, load_id FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_time
                                 ORDER BY loaded_at DESC, load_id DESC) AS rn
    FROM delivered WHERE valid) WHERE rn = 1
)"""


def _with_csv_rows(sql_tail: str) -> str:
    from tickwise.sources.csv_lines import CSV_BAR_SCAN_SQL
    return "WITH csv_rows AS (" + CSV_BAR_SCAN_SQL + "),\n" + _DELIVERED_SQL + "\n" + sql_tail


CLEAN_BARS_SQL = _with_csv_rows("SELECT * FROM bars")

BAR_QUALITY_REPORT_SQL = _with_csv_rows(r"""
, per_load AS (
  SELECT load_id, count(*) AS rows_received, count(*) FILTER (WHERE NOT valid) AS rows_invalid
  FROM delivered GROUP BY load_id
), groups AS (
  SELECT d.load_id, d.symbol, d.bar_time, count(*) AS n, any_value(b.load_id) AS winner
  FROM delivered d LEFT JOIN bars b USING (symbol, bar_time)
  WHERE d.valid GROUP BY d.load_id, d.symbol, d.bar_time
), g AS (
  SELECT load_id, sum(n - 1) AS rows_repeated,
         count(*) FILTER (WHERE winner = load_id) AS rows_kept,
         count(*) FILTER (WHERE winner IS DISTINCT FROM load_id) AS rows_superseded
  FROM groups GROUP BY load_id
)
SELECT l.load_id, l.symbol, l.file_format, l.status,
  CAST(coalesce(p.rows_received, 0) AS BIGINT) AS rows_received,
  CAST(coalesce(p.rows_invalid, 0) AS BIGINT) AS rows_invalid,
  CAST(coalesce(g.rows_repeated, 0) AS BIGINT) AS rows_repeated,
  CAST(coalesce(g.rows_kept, 0) AS BIGINT) AS rows_kept,
  CAST(coalesce(g.rows_superseded, 0) AS BIGINT) AS rows_superseded
FROM bar_loads l LEFT JOIN per_load p USING (load_id) LEFT JOIN g USING (load_id)
""")
