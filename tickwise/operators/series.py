"""Exact row positions per series, and a blocked layout for window work.

A plain ``Window.partitionBy("symbol")`` sends a whole symbol to one task,
which fails when one symbol (an intraday pair, say) holds a large share of all
rows. Here every series is numbered exactly and cut into blocks of ``B`` rows;
each block also receives the ``H`` rows before it (its halo), so every trailing
window and every truncated recursion can be evaluated per (symbol, block).

Numbering without a per-symbol sort:

1. One aggregation gives each group's size and order-key range.
2. Rows fall into order-key buckets of about ``target_rows`` rows; bucket
   counts (one small row per bucket) give each bucket's offset.
3. ``row_number`` within (group, bucket) plus the offset is the position.

Only small per-group and per-bucket tables are derived beside the data, and the
big rows shuffle once on (group, bucket) and once on (symbol, block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType, DateType

from tickwise import workspace

POS, SIZE, BLOCK, SUB, HALO = "_pos", "_n", "_blk", "_sub", "_halo"

DEFAULT_BLOCK_ROWS = 65536
SUB_BLOCK_ROWS = 256


def _order_number(df: DataFrame, order_col: str) -> Column:
    dtype = df.schema[order_col].dataType
    c = F.col(order_col)
    if isinstance(dtype, TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{order_col}`)").cast("double")
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c).cast("double")
    if isinstance(dtype, DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, NumericType):
        return c.cast("double")
    raise TypeError(f"cannot bucket by column {order_col} of type {dtype}")


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list[str],
                target_rows: int = DEFAULT_BLOCK_ROWS, summaries_first: bool = False) -> DataFrame:
    """Add ``_pos`` (0-based position in group by ``order_cols``) and ``_n`` (group size).

    ``order_cols[0]`` must be numeric, a date or a timestamp; the remaining order
    columns break ties. Positions are exact; buckets only spread the work. With
    ``summaries_first`` the small tables per group and bucket are written at once, so
    that the rows are shuffled a single time; this pays for large stored tables.
    """
    summary = (lambda table: workspace.stored_summary(table, "positions")) if summaries_first else (lambda table: table)
    key = _order_number(df, order_cols[0])
    stats = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias(SIZE),
        F.min(key).alias("_lo"),
        F.max(key).alias("_hi"),
    )
    n_buckets = F.ceil(F.col(SIZE) / F.lit(float(target_rows)))
    bucket = F.least(
        F.floor((key - F.col("_lo")) * n_buckets / (F.col("_hi") - F.col("_lo") + F.lit(1.0))),
        n_buckets - 1,
    ).cast("long")
    with_bucket = df.join(summary(stats), group_cols).withColumn("_bkt", bucket).drop("_lo", "_hi")
    offsets = (
        with_bucket.groupBy(*group_cols, "_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn(
            "_off",
            F.coalesce(
                F.sum("_cnt").over(
                    Window.partitionBy(*group_cols).orderBy("_bkt")
                    .rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .drop("_cnt")
    )
    within = Window.partitionBy(*group_cols, "_bkt").orderBy(*order_cols)
    return (
        with_bucket.join(summary(offsets), [*group_cols, "_bkt"])
        .withColumn(POS, F.col("_off") + F.row_number().over(within) - 1)
        .drop("_bkt", "_off")
    )


def block_series(numbered: DataFrame, group_cols: list[str], halo_rows: int,
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Cut numbered series into blocks, copying each block's halo into it.

    Adds ``_blk``, ``_sub`` (sub-block of ``SUB_BLOCK_ROWS`` rows) and ``_halo``
    (true for copies that only give history to a later block). The result is
    hash-partitioned by (group, block) and sorted by position, so every window
    built with :func:`series_window` runs without another exchange or sort.
    """
    if block_rows % SUB_BLOCK_ROWS or block_rows <= 0:
        raise ValueError(f"block_rows must be a positive multiple of {SUB_BLOCK_ROWS}")
    halo = -(-halo_rows // SUB_BLOCK_ROWS) * SUB_BLOCK_ROWS
    pos = F.col(POS)
    home = F.floor(pos / block_rows)
    last = F.floor((F.col(SIZE) - 1) / block_rows)
    reach = F.least(F.floor((pos + halo) / block_rows), last)
    blocks = F.sequence(home, F.greatest(home, reach))
    return (
        numbered.withColumn(BLOCK, F.explode(blocks))
        .withColumn(HALO, F.col(BLOCK) != home)
        .withColumn(SUB, F.floor(pos / SUB_BLOCK_ROWS))
        .repartition(*group_cols, BLOCK)
        .sortWithinPartitions(*group_cols, BLOCK, SUB, POS)
    )


def series_window(group_cols: list[str]) -> Window:
    """Rows of a blocked series in order (partition (group, block))."""
    return Window.partitionBy(*group_cols, BLOCK).orderBy(SUB, POS)


def sub_block_window(group_cols: list[str]) -> Window:
    return Window.partitionBy(*group_cols, BLOCK, SUB).orderBy(POS)


def carry_window(group_cols: list[str], reach: int) -> Window:
    """The ``reach`` sub-blocks before the current one."""
    return Window.partitionBy(*group_cols, BLOCK).orderBy(SUB).rangeBetween(-reach, -1)


def home_rows(blocked: DataFrame) -> DataFrame:
    """Drop halo copies and layout columns, keeping ``_pos`` and ``_n``."""
    return blocked.where(~F.col(HALO)).drop(BLOCK, SUB, HALO)


def blocked_bars(bars: DataFrame, halo_rows: int, block_rows: int = DEFAULT_BLOCK_ROWS,
                 group_cols: list[str] | None = None, order_col: str = "bar_time") -> DataFrame:
    """Number each symbol's bars by ``bar_time`` and lay them out in blocks."""
    group_cols = group_cols or ["symbol"]
    numbered = number_rows(bars, group_cols, [order_col], target_rows=block_rows)
    return block_series(numbered, group_cols, halo_rows, block_rows)
