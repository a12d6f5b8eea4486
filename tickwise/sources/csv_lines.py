"""Parse the raw lines of vendor CSV bar files into typed bar rows.

Each CSV load lands as one row per file line in ``bar_csv_lines``. Line 1 is
the header ``Date,Open,High,Low,Close,Adj Close,Volume``; the symbol comes from
the load. Parsing is pure column expressions, and each line is split and read
once, however many later conditions use its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.sources.validity import bar_is_valid, normalize_symbol

# Field text accepted as a price, a volume and a date; anything else reads as null.
DECIMAL_FIELD = r"^\s*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+))\s*$"
INTEGER_FIELD = r"^\s*([+-]?[0-9]+)\s*$"
DATE_FIELD = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$"


def _extract(parts: Column, index: int, pattern: str, to_type: str) -> Column:
    """Field ``index`` read as ``to_type`` when it matches ``pattern``, else null."""
    text = F.regexp_extract(F.element_at(parts, index + 1), pattern, 1)
    return F.nullif(text, F.lit("")).try_cast(to_type)


def parse_csv_lines(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """Typed rows of CSV bar files, one per data line, with a ``valid`` flag.

    Lines are trimmed of a trailing carriage return and spaces; the header
    (line 1) and lines left empty are skipped. A line without exactly seven
    fields keeps its keys but gets null values. Empty, ``null`` or unreadable
    fields become null.
    """
    text = F.regexp_replace(F.col("line"), r"[\r ]+$", "")
    body = lines.select("load_id", "line_no", text.alias("_text")).where((F.col("line_no") != 1) & (F.col("_text") != ""))
    fields = F.split(F.col("_text"), ",", -1)

    def values(found: Column) -> Column:
        parts = F.when(F.size(found) == 7, found)
        return F.struct(
            _extract(parts, 0, DATE_FIELD, "date").cast("timestamp_ntz").alias("bar_time"),
            _extract(parts, 1, DECIMAL_FIELD, "double").alias("open"),
            _extract(parts, 2, DECIMAL_FIELD, "double").alias("high"),
            _extract(parts, 3, DECIMAL_FIELD, "double").alias("low"),
            _extract(parts, 4, DECIMAL_FIELD, "double").alias("close"),
            _extract(parts, 5, DECIMAL_FIELD, "double").alias("adj_close"),
            _extract(parts, 6, INTEGER_FIELD, "bigint").alias("volume"),
        )

    # As rows of a one-element array, values stay computed: Spark would move a later filter on plain
    # columns below them, and repeat the whole parsing for every mention of a value.
    typed = body.select(
        F.col("load_id").cast("bigint").alias("load_id"),
        F.col("line_no").cast("int").alias("line_no"),
        F.inline(F.transform(F.array(fields), values)),
    )
    load_symbols = loads.select("load_id", normalize_symbol(F.col("symbol")).alias("symbol"))
    return (
        typed.join(load_symbols, "load_id", "left")
        .select(
            "load_id", "line_no", "symbol", "bar_time",
            "open", "high", "low", "close", "adj_close", "volume",
            bar_is_valid().alias("valid"),
        )
    )


# Reference SQL (DuckDB) for the parsed CSV lines, over views bar_csv_lines and bar_loads.
CSV_BAR_SCAN_SQL = r"""
WITH t AS (
  SELECT load_id, line_no, regexp_replace(line, '[\r ]+$', '') AS txt
  FROM bar_csv_lines
), p AS (
  SELECT load_id, line_no, string_split(txt, ',') AS parts
  FROM t WHERE line_no <> 1 AND txt <> ''
), f AS (
  SELECT load_id, line_no,
         [CASE WHEN len(parts) = 7 AND trim(parts[i]) NOT IN ('', 'null') THEN trim(parts[i]) END
          FOR i IN range(1, 8)] AS v
  FROM p
), typed AS (
  SELECT load_id, line_no,
    CAST(CASE WHEN regexp_full_match(v[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(v[1] AS DATE) END AS TIMESTAMP) AS bar_time,
    CASE WHEN regexp_full_match(v[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(v[2] AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(v[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(v[3] AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(v[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(v[4] AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(v[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(v[5] AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(v[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(v[6] AS DOUBLE) END AS adj_close,
    CASE WHEN regexp_full_match(v[7], '[+-]?[0-9]+') THEN TRY_CAST(v[7] AS BIGINT) END AS volume
  FROM f
)
SELECT t.load_id, t.line_no, upper(trim(l.symbol, ' ')) AS symbol, t.bar_time,
       t.open, t.high, t.low, t.close, t.adj_close, t.volume,
       coalesce(t.bar_time IS NOT NULL
         AND t.open > 0 AND t.high > 0 AND t.low > 0 AND t.close > 0 AND t.adj_close > 0
         AND NOT isnan(t.open) AND NOT isnan(t.high) AND NOT isnan(t.low)
         AND NOT isnan(t.close) AND NOT isnan(t.adj_close)
         AND t.low <= least(t.open, t.close) AND greatest(t.open, t.close) <= t.high
         AND t.volume >= 0, false) AS valid
FROM typed t LEFT JOIN bar_loads l USING (load_id)
"""
