"""Jobs that derive indicators, the feature table and crossover returns from bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import workspace
from tickwise.operators import indicators as ind
from tickwise.operators import profile, returns
from tickwise.operators.features import block_offsets, feature_rows, feature_vectors, placed_feature_rows, with_positions
from tickwise.operators.series import blocked_bars, home_rows
from tickwise.schema import EMA_SPANS, FEATURE_TABLE_COLUMNS, RSI_PERIODS, SIGNAL_LONG, SMA_WINDOWS, STOCH_WINDOWS
from tickwise.sources.ingest import stored_clean_bars
from tickwise.sources.tables import read_table

KEYS = ["symbol", "bar_time"]


def _series(spark: SparkSession, data_dir: str, halo: int, columns=("close",)) -> DataFrame:
    bars = stored_clean_bars(spark, data_dir).select(*KEYS, *columns)
    return blocked_bars(bars, halo)


def sma_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.add_partial_means(_series(spark, data_dir, SIGNAL_LONG))
    return home_rows(out).select(*KEYS, "close", "sma_partial_10", "sma_partial_60")


def crossover_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.add_crossover_signal(_series(spark, data_dir, SIGNAL_LONG))
    return home_rows(out).select(*KEYS, "close", "short_mean", "long_mean", "signal")


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.add_sma(_series(spark, data_dir, max(SMA_WINDOWS)))
    return home_rows(out).select(*KEYS, "close", *[f"sma_{n}" for n in SMA_WINDOWS])


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.add_ema(_series(spark, data_dir, ind.halo_for(ema_spans=EMA_SPANS)))
    return home_rows(out).select(*KEYS, "close", *[f"ema_{n}" for n in EMA_SPANS])


def lag_diff(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    out = ind.add_lag_diff(_series(spark, data_dir, k), k)
    return home_rows(out).select(*KEYS, "close", "lag_close", "diff")


def roc(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.add_roc(_series(spark, data_dir, 30))
    return home_rows(out).select(*KEYS, "close", "roc_10", "roc_30")


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.add_momentum(_series(spark, data_dir, 31))
    return home_rows(out).select(*KEYS, "close", "mom_10", "mom_30")


def gain_loss_split(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.add_gain_loss(_series(spark, data_dir, 1))
    return home_rows(out).select(*KEYS, "close", "gain", "loss")


def wilder_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.add_wilder(ind.add_gain_loss(_series(spark, data_dir, ind.halo_for(rsi_periods=RSI_PERIODS))))
    cols = [f"avg_{s}_{n}" for n in RSI_PERIODS for s in ("gain", "loss")]
    return home_rows(out).select(*KEYS, "close", *cols)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.add_rsi(_series(spark, data_dir, ind.halo_for(rsi_periods=RSI_PERIODS)))
    return home_rows(out).select(*KEYS, "close", *[f"rsi_{n}" for n in RSI_PERIODS])


def rolling_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.add_rolling_extrema(_series(spark, data_dir, max(STOCH_WINDOWS), ("high", "low")))
    cols = [f"{p}_{n}" for n in STOCH_WINDOWS for p in ("low_min", "high_max")]
    return home_rows(out).select(*KEYS, *cols)


def stochastic_k(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.add_stochastic(_series(spark, data_dir, max(STOCH_WINDOWS), ("close", "high", "low")), with_d=False)
    return home_rows(out).select(*KEYS, "close", *[f"stoch_k_{n}" for n in STOCH_WINDOWS])


def stochastic_d(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ind.add_stochastic(_series(spark, data_dir, max(STOCH_WINDOWS) + 2, ("close", "high", "low")))
    return home_rows(out).select(*KEYS, *[f"stoch_d_{n}" for n in STOCH_WINDOWS])


_FEATURES: dict[tuple[str, str], tuple[str, DataFrame]] = {}


def _placed_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The feature table of ``data_dir``, written once per application, and its block offsets."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    path, offsets = _FEATURES.get(key, (None, None))
    if path is None or not workspace.path_exists(spark, path + "/_SUCCESS"):
        path = workspace.run_dir(spark, "feature_table")
        placed_feature_rows(stored_clean_bars(spark, data_dir)).write.mode("overwrite").parquet(path)
        offsets = workspace.stored_summary(block_offsets(spark.read.parquet(path)), "feature_blocks")
        _FEATURES[key] = path, offsets
    return spark.read.parquet(path), offsets


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of ``data_dir``, written once per application and read back."""
    return _placed_features(spark, data_dir)[0].select(*FEATURE_TABLE_COLUMNS)


def positioned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table with each row's position in its symbol, as splits and folds need it."""
    return with_positions(*_placed_features(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the modelling table (label plus 21 features per complete bar) and return it."""
    path = workspace.run_dir(spark, "feature_table")
    feature_rows(stored_clean_bars(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_features(spark, data_dir).select(*KEYS, "close")


def feature_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_vectors(stored_features(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_balance(stored_features(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_histogram(stored_features(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(stored_features(spark, data_dir))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.crossover_backtest(stored_clean_bars(spark, data_dir))


def signal_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.signal_change_events(stored_clean_bars(spark, data_dir))


def symbol_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.symbol_return_summary(stored_clean_bars(spark, data_dir))


def asset_class_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the crossover rule fared per asset class and currency: symbols, bars,
    time in the market, buys, mean summed returns and the share of symbols where
    following the signal beat holding."""
    per_symbol = returns.symbol_return_summary(stored_clean_bars(spark, data_dir))
    return returns.class_return_summary(per_symbol, read_table(spark, data_dir, "instruments"))


def drawdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest fall of the crossover strategy and of holding, per symbol.

    The curves are read several times, so they are written first.
    """
    path = workspace.run_dir(spark, "return_curves")
    returns.return_curves(stored_clean_bars(spark, data_dir)).write.parquet(path)
    return returns.drawdown_report(spark.read.parquet(path))


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.portfolio_backtest(stored_clean_bars(spark, data_dir), read_table(spark, data_dir, "instruments"))


def latest_signal_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol at its latest feature row, with the time of its last state change."""
    cols = ["close", "signal", "rsi_10", "rsi_30", "stoch_k_10", "stoch_d_10"]
    latest = (
        stored_features(spark, data_dir)
        .groupBy("symbol")
        .agg(F.max_by(F.struct(*cols), "bar_time").alias("_r"), F.max("bar_time").alias("bar_time"))
        .select("symbol", "bar_time", *[F.col(f"_r.{c}").alias(c) for c in cols])
    )
    events = returns.signal_change_events(stored_clean_bars(spark, data_dir)).select(
        "symbol", F.col("bar_time").alias("_ev"))
    last_change = (
        events.join(latest.select("symbol", "bar_time"), "symbol")
        .where(F.col("_ev") <= F.col("bar_time"))
        .groupBy("symbol").agg(F.max("_ev").alias("last_change"))
    )
    return latest.join(last_change, "symbol", "left").select(*KEYS, *cols, "last_change")
