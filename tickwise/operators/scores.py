"""Quality of recorded buy scores: ranking, calibration and accuracy over time.

Inputs are ``model_predictions`` and ``prediction_scores``. Repeated rows count
once, and only validation rows (fold null) are judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.evaluation import RUN_KEY, validation_rows

BINS = 10


def scored_rows(predictions: DataFrame, scores: DataFrame) -> DataFrame:
    """Validation rows with their score; rows without a usable score drop out."""
    usable = scores.where(F.col("score").isNotNull() & ~F.isnan("score")).dropDuplicates(RUN_KEY)
    return validation_rows(predictions).join(usable.select(*RUN_KEY, "score"), RUN_KEY)


def roc_auc_report(predictions: DataFrame, scores: DataFrame) -> DataFrame:
    """Per run: buy and sell rows, area under the ROC curve, and Brier score.

    Rows are counted per distinct score first. Each score's buys then beat all
    sells below it and half of those that tie, so no pairs are formed.
    """
    buy, sell = F.col("label") == 1, F.col("label") == 0
    levels = scored_rows(predictions, scores).groupBy("run_id", "score").agg(
        F.first("model").alias("model"), F.count_if(buy).alias("buys"), F.count_if(sell).alias("sells"),
        F.count("label").alias("n"), F.sum(F.pow(F.col("score") - F.col("label"), 2)).alias("squares"))
    below = F.sum("sells").over(
        Window.partitionBy("run_id").orderBy("score").rowsBetween(Window.unboundedPreceding, -1))
    levels = levels.withColumn("wins", F.col("buys") * (F.coalesce(below, F.lit(0)) + F.col("sells") / 2))
    return levels.groupBy("run_id").agg(
        F.first("model").alias("model"), F.sum("buys").alias("n_buy"), F.sum("sells").alias("n_sell"),
        F.try_divide(F.sum("wins"), F.sum("buys").cast("double") * F.sum("sells")).alias("auc"),
        F.try_divide(F.sum("squares"), F.sum("n")).alias("brier"))


def calibration_report(predictions: DataFrame, scores: DataFrame) -> DataFrame:
    """Per run and tenth of the score range: rows, mean score and share of buys.

    A score on an edge belongs to the bin above it. Scores are compared with the
    edges themselves, because multiplying by ten could round across one.
    """
    at_least = lambda k: F.col("score") >= F.lit(k / BINS)
    inside = lambda k: at_least(k) & ~at_least(k + 1) if k < BINS - 1 else at_least(k)
    cells = [F.struct(
        F.lit(k).alias("bin"), F.count_if(inside(k)).alias("n_rows"),
        F.avg(F.when(inside(k), F.col("score"))).alias("mean_score"),
        F.avg(F.when(inside(k), F.col("label"))).alias("buy_share")) for k in range(BINS)]
    runs = scored_rows(predictions, scores).groupBy("run_id").agg(
        F.first("model").alias("model"), F.array(*cells).alias("cells"))
    return runs.select("run_id", "model", F.inline("cells"))


def rolling_signal_accuracy(predictions: DataFrame, n: int = 60) -> DataFrame:
    """Accuracy over each row and the ``n - 1`` before it, per run and symbol.

    Null until a window is full. Runs with real-valued output are left out, and so
    are failed scorings. A run covers the daily bars of one symbol, so a window's
    partition stays small.
    """
    rows = validation_rows(predictions.where((F.col("model") != "arimax") & F.col("prediction").isNotNull()))
    order = Window.partitionBy("run_id", "symbol").orderBy("bar_time")
    right = F.coalesce((F.col("prediction") == F.col("label")).cast("double"), F.lit(0.0))
    accuracy = F.when(F.row_number().over(order) >= n, F.avg(right).over(order.rowsBetween(1 - n, 0)))
    return rows.select("run_id", "model", "symbol", "bar_time", "label", "prediction", accuracy.alias("accuracy"))


# Reference SQL (DuckDB).
_SCORED_SQL = """
WITH scored AS (
  SELECT p.*, s.score
  FROM (SELECT DISTINCT run_id, model, symbol, bar_time, label FROM model_predictions WHERE fold IS NULL) p
  JOIN (SELECT DISTINCT * FROM prediction_scores WHERE score IS NOT NULL AND NOT isnan(score)) s
  USING (run_id, symbol, bar_time)
)"""

ROC_AUC_REPORT_SQL = _SCORED_SQL + """, pairs AS (
  SELECT b.run_id, avg(CASE WHEN b.score > s.score THEN 1.0 WHEN b.score = s.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM scored b JOIN scored s ON b.run_id = s.run_id AND b.label = 1 AND s.label = 0 GROUP BY b.run_id
)
SELECT run_id, any_value(model) AS model, count(*) FILTER (WHERE label = 1) AS n_buy,
  count(*) FILTER (WHERE label = 0) AS n_sell, any_value(auc) AS auc, avg((score - label) ** 2) AS brier
FROM scored LEFT JOIN pairs USING (run_id) GROUP BY run_id"""

CALIBRATION_REPORT_SQL = _SCORED_SQL + """, bins AS (
  SELECT CAST(range AS INTEGER) AS bin, CAST(range AS DOUBLE) / 10 AS low,
    CASE WHEN range = 9 THEN 2.0 ELSE CAST(range + 1 AS DOUBLE) / 10 END AS high FROM range(10)
), runs AS (SELECT DISTINCT run_id, model FROM scored)
SELECT r.run_id, r.model, b.bin, count(s.score) AS n_rows, avg(s.score) AS mean_score, avg(s.label) AS buy_share
FROM runs r CROSS JOIN bins b
LEFT JOIN scored s ON s.run_id = r.run_id AND s.score >= b.low AND s.score < b.high
GROUP BY r.run_id, r.model, b.bin"""

ROLLING_SIGNAL_ACCURACY_SQL = """
SELECT run_id, model, symbol, bar_time, label, prediction,
  CASE WHEN row_number() OVER w >= 60 THEN avg(CAST(prediction = label AS DOUBLE)) OVER (
    PARTITION BY run_id, symbol ORDER BY bar_time ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS accuracy
FROM (SELECT DISTINCT run_id, model, symbol, bar_time, label, prediction FROM model_predictions
      WHERE fold IS NULL AND prediction IS NOT NULL AND model <> 'arimax')
WINDOW w AS (PARTITION BY run_id, symbol ORDER BY bar_time)"""
