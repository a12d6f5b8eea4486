"""Column names and schemas shared across the library."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["symbol", "bar_time"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
VALUE_COLUMNS = PRICE_COLUMNS + ["volume"]
BAR_COLUMNS = KEY + VALUE_COLUMNS
CLEAN_BAR_COLUMNS = BAR_COLUMNS + ["load_id"]

# Header of the vendor's CSV bar files, in file column order.
CSV_HEADER = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]

# The 21 model features, in model-input order, and the label column.
FEATURES = [
    "close", "adj_close",
    "ema_10", "ema_30", "ema_200",
    "roc_10", "roc_30",
    "mom_10", "mom_30",
    "rsi_10", "rsi_30", "rsi_200",
    "stoch_k_10", "stoch_d_10", "stoch_k_30", "stoch_d_30", "stoch_k_200", "stoch_d_200",
    "sma_10", "sma_30", "sma_200",
]
LABEL = "signal"
FEATURE_TABLE_COLUMNS = KEY + [LABEL] + FEATURES

# Windows of the indicators: exponential means, relative strength and stochastics.
EMA_SPANS = (10, 30, 200)
RSI_PERIODS = (10, 30, 200)
STOCH_WINDOWS = (10, 30, 200)
SMA_WINDOWS = (10, 30, 200)
ROC_WINDOWS = (10, 30)
MOM_WINDOWS = (10, 30)
# The crossover label compares a 10-row and a 60-row partial mean.
SIGNAL_SHORT, SIGNAL_LONG = 10, 60

CLEAN_BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_time", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("load_id", T.LongType()),
])
