"""Profiles of bar and feature tables: shape, summaries, nulls, bins, correlation.

Every statistic is a grouped aggregate with a map-side partial step. Exact
quartiles never buffer a whole group: an approximate sketch first brackets each
target rank, then only the values inside the bracket (a share of about
``4 / accuracy`` of the group) are gathered and the exact order statistic is
picked from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import workspace
from tickwise.schema import FEATURES, LABEL, VALUE_COLUMNS
from tickwise.sources.validity import normalize_symbol

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 100_000
#: Tasks that a large group's rows are spread over when they meet its brackets.
GROUP_SLICES = 64


def table_shape(bars: DataFrame, value_columns=VALUE_COLUMNS) -> DataFrame:
    """Rows per symbol plus a total row (symbol null); the count of value columns."""
    return (
        bars.rollup("symbol").agg(F.count(F.lit(1)).alias("n_rows"))
        .select("symbol", "n_rows", F.lit(len(value_columns)).cast("int").alias("n_columns"))
    )


def _long_values(df: DataFrame, group_cols: list[str], columns: list[str]) -> DataFrame:
    return df.select(*group_cols, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        group_cols, columns, "column_name", "v")


def _moments(v: Column) -> list[Column]:
    return [
        F.count(v).alias("cnt"),
        F.avg(v).alias("mean"),
        F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"),
        F.min(v).alias("min"),
    ]


def describe(df: DataFrame, group_cols=("symbol",), columns=VALUE_COLUMNS,
             accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per group and column.

    Quartile q sits at position ``p = (cnt - 1) * q``; the value is
    ``x[floor p] + (x[floor p + 1] - x[floor p]) * (p - floor p)``. All columns of
    a row are read together. The brackets meet the rows by group and slice, so a
    large group is spread over ``GROUP_SLICES`` tasks. Columns without a value in
    a group have no row.
    """
    group = list(group_cols)
    values = df.select(*group, *[F.col(c).cast("double").alias(c) for c in columns])
    eps = 2.0 / accuracy
    probes = []
    for q in QUARTILES:
        probes += [max(0.0, q - eps), min(1.0, q + eps)]
    stats = values.groupBy(*group).agg(*[
        F.struct(*_moments(F.col(c)), F.max(c).alias("max"), F.percentile_approx(c, probes, accuracy).alias("_br")).alias(f"_stats_{c}")
        for c in columns])
    brackets = stats.select(
        *group, *[F.col(f"_stats_{c}._br").alias(f"_br_{c}") for c in columns],
        F.explode(F.sequence(F.lit(0), F.lit(GROUP_SLICES - 1))).alias("_slice"))
    sliced = values.withColumn("_slice", F.pmod(F.xxhash64(*columns), F.lit(GROUP_SLICES)).cast("int"))
    bands = sliced.join(brackets, [*group, "_slice"]).groupBy(*group).agg(*[
        F.struct(*_band_counts(F.col(c), F.col(f"_br_{c}"))).alias(f"_bands_{c}") for c in columns])
    each = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_stats_{c}").alias("stats"), F.col(f"_bands_{c}").alias("bands"))
        for c in columns])).alias("_column")
    out = (stats.join(bands, group, "left").select(*group, each)
           .select(*group, "_column.column_name", "_column.stats.*", "_column.bands.*").where("cnt > 0"))
    quartiles = []
    for i, q in enumerate(QUARTILES):
        p = (F.col("cnt") - 1) * q
        k = F.floor(p)
        lo, hi = _order_stat(k, i), _order_stat(F.least(k + 1, F.col("cnt") - 1), i)
        quartiles.append((lo + (hi - lo) * (p - k)).alias(f"q{int(q * 100)}"))
    return out.select(*group, "column_name", "cnt", "mean", "std", "min", *quartiles, "max")


def _band_counts(v: Column, brackets: Column) -> list[Column]:
    """What :func:`_order_stat` needs of each quartile's bracket ``[a, b]``."""
    found = []
    for i in range(len(QUARTILES)):
        a, b = brackets[2 * i], brackets[2 * i + 1]
        found += [
            F.count_if(v < a).alias(f"_lt{i}"),
            F.count_if(v == a).alias(f"_ea{i}"),
            F.count_if((v == b) & (a != b)).alias(f"_eb{i}"),
            F.sort_array(F.collect_list(F.when((v > a) & (v < b), v))).alias(f"_mid{i}"),
            F.max(a).alias(f"_a{i}"), F.max(b).alias(f"_b{i}"),
            F.max(F.when(v < a, v)).alias(f"_below{i}"), F.min(F.when(v > b, v)).alias(f"_above{i}"),
        ]
    return found


def _order_stat(k: Column, i: int) -> Column:
    """The 0-based k-th smallest value from the bracket counts of quartile ``i``.

    In small groups both ends of a bracket can be one value; a rank just outside
    it is the nearest value on that side.
    """
    lt, ea, eb = F.col(f"_lt{i}"), F.col(f"_ea{i}"), F.col(f"_eb{i}")
    mid = F.col(f"_mid{i}")
    r = k - lt
    n_mid = F.size(mid)
    return (
        F.when(r < 0, F.col(f"_below{i}"))
        .when(r < ea, F.col(f"_a{i}"))
        .when(r < ea + n_mid, F.element_at(mid, (r - ea + 1).cast("int")))
        .when(r < ea + n_mid + eb, F.col(f"_b{i}"))
        .otherwise(F.col(f"_above{i}"))
    )


def describe_approx(df: DataFrame, group_cols=("symbol",), columns=VALUE_COLUMNS,
                    accuracy: int = 10_000) -> DataFrame:
    """As :func:`describe` with sketch quartiles (rank error at most cnt / accuracy)."""
    group = [*group_cols, "column_name"]
    long = _long_values(df, list(group_cols), list(columns)).where(F.col("v").isNotNull())
    stats = long.groupBy(*group).agg(
        *_moments(F.col("v")), F.max("v").alias("max"),
        F.percentile_approx("v", list(QUARTILES), accuracy).alias("_q"),
    )
    return stats.select(*group, "cnt", "mean", "std", "min",
                        *[F.col("_q")[i].alias(f"q{int(q * 100)}") for i, q in enumerate(QUARTILES)],
                        "max")


def _missing(c: str) -> Column:
    col = F.col(c)
    if c == "volume":
        return col.isNull()
    return col.isNull() | F.isnan(col)


def any_missing(columns=VALUE_COLUMNS) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | _missing(c)
    return out


def null_check(raw_bars: DataFrame) -> DataFrame:
    """Per normalized symbol: rows, rows with a missing or NaN value, and a flag."""
    return (
        raw_bars.groupBy(normalize_symbol(F.col("symbol")).alias("symbol"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(any_missing()).alias("rows_with_missing"))
        .withColumn("has_missing", F.col("rows_with_missing") > 0)
    )


def drop_incomplete_rows(raw_bars: DataFrame) -> DataFrame:
    """Landed rows with no missing or NaN value, copied as they are."""
    return raw_bars.where(~any_missing())


def class_balance(features: DataFrame) -> DataFrame:
    counts = features.groupBy("symbol", LABEL).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("symbol"))
    return counts.select("symbol", LABEL, "n_rows", (F.col("n_rows") / total).alias("share"))


def equal_width_histogram(long: DataFrame, group: list[str], bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal parts of [min, max] per group of a long (group, v) frame.

    Bin b holds ``lower <= v < upper`` and the last bin also holds the maximum;
    a constant group spans [v - 0.5, v + 0.5]. Empty bins are kept with count 0.
    """
    values = long.where(F.col("v").isNotNull())
    rng = values.groupBy(*group).agg(F.min("v").alias("_mn"), F.max("v").alias("_mx"))
    rng = rng.select(
        *group,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # Written first, so that the values need not be shuffled to meet their range.
    rng = workspace.stored_summary(rng, "histogram-ranges")

    def lower(b: Column) -> Column:
        return F.col("_lo") + b * F.col("_w")

    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("_lo")) / F.col("_w")), F.lit(0)), F.lit(bins - 1))
    fixed = (
        F.when((F.col("_g") > 0) & (F.col("v") < lower(F.col("_g"))), F.col("_g") - 1)
        .when((F.col("_g") < bins - 1) & (F.col("v") >= lower(F.col("_g") + 1)), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = (
        values.join(rng, group).withColumn("_g", guess).withColumn("bin", fixed.cast("int"))
        .groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("cnt"))
    )
    grid = rng.select(*group, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counts, [*group, "bin"], "left")
        .select(*group, "bin", lower(F.col("bin")).alias("lower"), lower(F.col("bin") + 1).alias("upper"),
                F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt"))
    )


def feature_histogram(features: DataFrame, bins: int = 10) -> DataFrame:
    long = _long_values(features, ["symbol"], FEATURES + [LABEL])
    return equal_width_histogram(long, ["symbol", "column_name"], bins)


def correlation_matrix(features: DataFrame, columns=None) -> DataFrame:
    """Pearson r per symbol for every ordered pair of columns.

    Two passes: per-symbol means, then the summed products of centered values
    (the stable two-pass form) per symbol, added up as matrix products of the
    rows that a task reads together. The r values are
    then derived in long form from a fixed index of column pairs, whose size
    depends only on the number of columns. A constant column, or a symbol with
    fewer than two rows, gives null.
    """
    columns = columns or [LABEL] + FEATURES
    spark = features.sparkSession
    n = len(columns)
    index = [(k, i, j) for k, (i, j) in enumerate((i, j) for i in range(n) for j in range(i, n))]
    pair_index = spark.createDataFrame(index, "k int, i int, j int")
    names = spark.createDataFrame(list(enumerate(columns)), "i int, name string")

    # A constant column is its own mean; the average of equal values may differ from it by rounding.
    means = workspace.stored_summary(features.groupBy("symbol").agg(*[
        F.when(F.min(c) == F.max(c), F.min(c)).otherwise(F.avg(c)).alias(f"_m{i}") for i, c in enumerate(columns)]), "means")
    centered = features.join(means, "symbol").select(
        "symbol", F.array(*[(F.col(c) - F.col(f"_m{i}")).cast("double") for i, c in enumerate(columns)]).alias("_d"))

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(n)
        for batch in batches:
            if batch.num_rows:
                symbols = batch["symbol"].dictionary_encode()
                of = symbols.indices.to_numpy()
                order = np.argsort(of, kind="stable")
                x = batch["_d"].flatten().to_numpy().reshape(-1, n)[order]
                parts = np.split(x, np.flatnonzero(np.diff(of[order])) + 1)
                yield pa.RecordBatch.from_pydict({
                    "symbol": symbols.dictionary, "_p": [(part.T @ part)[upper] for part in parts]})

    products = centered.mapInArrow(multiplied, "symbol string, _p array<double>").select(
        "symbol", array_to_vector("_p").alias("_p"))
    sums = products.groupBy("symbol").agg(Summarizer.sum(F.col("_p")).alias("_s"))
    long = (
        sums.select("symbol", F.posexplode(vector_to_array("_s")).alias("k", "s"))
        .join(F.broadcast(pair_index), "k")
    )
    diag = long.where(F.col("i") == F.col("j")).select("symbol", "i", F.col("s").alias("sii"))
    cross = (
        long.join(diag, ["symbol", "i"])
        .join(diag.select("symbol", F.col("i").alias("j"), F.col("sii").alias("sjj")), ["symbol", "j"])
    )
    raw = F.col("s") / F.sqrt(F.col("sii") * F.col("sjj"))
    r = (F.when(F.col("i") == F.col("j"), F.when(F.col("sii") > 0, F.lit(1.0)))
         .when((F.col("sii") > 0) & (F.col("sjj") > 0), F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0))))
    upper = cross.select("symbol", "i", "j", r.alias("r"))
    both = upper.unionByName(
        upper.where(F.col("i") != F.col("j")).select("symbol", F.col("j").alias("i"), F.col("i").alias("j"), "r"))
    a_names = F.broadcast(names.select(F.col("i"), F.col("name").alias("column_a")))
    b_names = F.broadcast(names.select(F.col("i").alias("j"), F.col("name").alias("column_b")))
    return both.join(a_names, "i").join(b_names, "j").select("symbol", "column_a", "column_b", "r")
