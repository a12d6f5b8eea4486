"""Modelling jobs: splits, classifiers, the final forest, tuning and comparison.

One model is trained for all symbols on the pooled training rows. The split is
chronological per symbol (the last 20% of each symbol's feature rows are held
out) and the ten folds are contiguous in time, so validation never sees days
interleaved with training days.
"""

from __future__ import annotations

import hashlib
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import workspace
from tickwise.operators import splits
from tickwise.operators.evaluation import followed_returns
from tickwise.operators.estimators.blocks import bin_edges, pack, squared_errors
from tickwise.operators.estimators.catalogue import FOLD_FITS, MODELS, classifier
from tickwise.operators.estimators.trees import Forest, ForestModel, fit_forests
from tickwise.plans.indicator_jobs import positioned_features, stored_features
from tickwise.schema import FEATURES, LABEL

KEYS = ["symbol", "bar_time"]
# Final model of the signal job: 80 entropy trees of depth at most 10.
FINAL_FOREST = Forest(trees=80, tried=5, max_depth=10, entropy=True, task_rows=0)
GRID = [(n, d, c) for n in (20, 80) for d in (5, 10) for c in ("gini", "entropy")]
FIT_THREADS = 8


def assemble(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with ``label``, ``features``, ``is_validation`` and ``fold``."""
    rows = splits.chronological_split(positioned_features(spark, data_dir))
    return assemble(rows.withColumn("label", F.col(LABEL)))


def _dataset_key(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def train_validation_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The shuffled 80/20 split, repeatable by ``seed``."""
    return splits.seeded_split(stored_features(spark, data_dir), seed).select(*KEYS, "is_validation")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = splits.chronological_split(positioned_features(spark, data_dir))
    return rows.where(~F.col("is_validation")).select(*KEYS, "fold")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.standard_scale(splits.chronological_split(positioned_features(spark, data_dir)))


def _predictions(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(*KEYS, "label", F.col("prediction").cast("double").alias("prediction"))


def _split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and validation rows.

    They are read from the stored feature table in every pass. Kept in memory, they
    would fill the executors, as each row holds its features twice.
    """
    rows = modelling_rows(spark, data_dir).select(*KEYS, *FEATURES, "features", "label", "is_validation", "fold")
    return rows.where(~F.col("is_validation")), rows.where(F.col("is_validation"))


def fit_and_predict(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Fit one classifier on all training rows and label the validation rows."""
    train, valid = _split_rows(spark, data_dir)
    return _predictions(classifier(name).fit(train), valid)


def _clf(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fit_and_predict(spark, data_dir, name)
    job.__name__ = f"clf_{name}"
    job.__doc__ = f"Validation-row predictions of the {name} classifier fitted on all training rows."
    return job


clf_logistic = _clf("logistic")
clf_lda = _clf("lda")
clf_knn = _clf("knn")
clf_knn_approximate = _clf("knn_approximate")
clf_decision_tree = _clf("cart")
clf_gaussian_nb = _clf("gaussian_nb")
clf_mlp = _clf("mlp")
clf_adaboost = _clf("adaboost")
clf_gradient_boosting = _clf("gbm")
clf_random_forest = _clf("random_forest")


def final_forest(train: DataFrame) -> ForestModel:
    return fit_forests(pack(train.drop("fold"), exact=False), [None], FINAL_FOREST)[0]


def model_path(spark: SparkSession, data_dir: str) -> str:
    return workspace.job_dir(spark, "signal_model", _dataset_key(data_dir), "forest")


def signal_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the final forest, save it, reload it and label the validation rows.

    Writes the model and a metrics table (accuracy and confusion counts) beside
    it; fails if the reloaded model disagrees with the fitted one on any row.
    """
    train, valid = _split_rows(spark, data_dir)
    fitted, path = final_forest(train), model_path(spark, data_dir)
    fitted.save(spark, path)
    in_memory = fitted.transform(valid).withColumnRenamed("prediction", "_mem")
    out = workspace.run_dir(spark, "signal_model_training")
    ForestModel.load(spark, path).transform(in_memory).select(*KEYS, "label", "prediction", "_mem").write.parquet(out)
    scored = spark.read.parquet(out)
    mismatched = scored.where(F.col("prediction") != F.col("_mem")).count()
    if mismatched:
        raise RuntimeError(f"reloaded model disagrees with the fitted model on {mismatched} rows")
    y, p = F.col("label"), F.col("prediction")
    metrics = scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg((y == p).cast("double")).alias("accuracy"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))
    metrics.write.mode("overwrite").parquet(workspace.job_dir(spark, "signal_model", _dataset_key(data_dir), "metrics"))
    return scored.drop("_mem")


def _saved_model(spark: SparkSession, data_dir: str) -> ForestModel:
    path = model_path(spark, data_dir)
    if not workspace.path_exists(spark, path + "/_SUCCESS"):
        signal_model_training(spark, data_dir)
    return ForestModel.load(spark, path)


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with the saved final model and write the predictions table."""
    model = _saved_model(spark, data_dir)
    rows = assemble(stored_features(spark, data_dir).withColumn("label", F.col(LABEL)))
    out = workspace.run_dir(spark, "batch_scoring")
    _predictions(model, rows).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature in the final forest, in percent, ascending."""
    values = _saved_model(spark, data_dir).importances()
    ordered = sorted(((name, float(v) * 100.0) for name, v in zip(FEATURES, values)), key=lambda r: (r[1], r[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(ordered)],
                                 "feature string, importance double, position int")


def _mse(pred: DataFrame) -> tuple[int, float | None]:
    r = pred.agg(F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse")).first()
    return r["n"], r["mse"]


def _neighbor_fold_scores(train: DataFrame) -> list[tuple[int, float | None]]:
    """Rows and MSE per fold when the nearest rows of the other folds vote."""
    votes = classifier("knn").fit(train).votes(train, other_folds=True)
    scored = train.select(*KEYS, "label", "fold").join(votes, KEYS, "left").fillna(0.0, ["prediction"])
    found = {r.fold: (r.n, r.mse) for r in scored.groupBy("fold").agg(
        F.count("*").alias("n"), F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse")).collect()}
    return [found.get(k, (0, None)) for k in range(splits.N_FOLDS)]


def cross_validate(spark: SparkSession, data_dir: str, model: str = "gaussian_nb") -> DataFrame:
    """Ten-fold cross-validated MSE of one classifier on the training rows."""
    train, _ = _split_rows(spark, data_dir)
    if model == "knn":
        scores = _neighbor_fold_scores(train)
    else:
        blocks, folds = pack(train), list(range(splits.N_FOLDS))
        scores = squared_errors(blocks, FOLD_FITS[model](blocks, folds), folds)
    return spark.createDataFrame([(model, k, n, mse) for k, (n, mse) in enumerate(scores)],
                                 "model string, fold int, n_rows bigint, mse double")


def _population_std(values: list[float]) -> float | None:
    if not values:
        return None
    m = sum(values) / len(values)
    return math.sqrt(sum((v - m) ** 2 for v in values) / len(values))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated, training and validation MSE of the nine classifiers and
    of the regression with AR(1) errors (which has no cross-validation).

    A model's ten folds and its fit on all rows are learnt in the same passes over
    the training rows. Models are fitted side by side, so that their short passes overlap.
    """
    from tickwise.plans import arimax_jobs

    train, valid = _split_rows(spark, data_dir)
    blocks = pack(train)
    unseen = pack(valid, blocks.edges)
    blocks.scales()
    held_out = [None, *range(splits.N_FOLDS)]

    def one(name: str) -> tuple:
        if name == "arimax":
            return name, None, None, *arimax_jobs.pooled_mse(spark, data_dir)
        if name == "knn":
            model, folds = classifier(name).fit(train), _neighbor_fold_scores(train)
            fitted, test = (_mse(_predictions(model, rows))[1] for rows in (train, valid))
        else:
            models = FOLD_FITS[name](blocks, held_out)
            (_, fitted), *folds = squared_errors(blocks, models, held_out)
            test = squared_errors(unseen, models[:1], [None])[0][1]
        errors = [mse for _, mse in folds if mse is not None]
        return name, sum(errors) / len(errors) if errors else None, _population_std(errors), fitted, test

    with ThreadPoolExecutor(FIT_THREADS) as pool:
        # The models with the most passes start first.
        rows = list(pool.map(one, sorted([*MODELS, "arimax"], key=lambda name: name not in ("gbm", "adaboost", "mlp"))))
    return spark.createDataFrame(rows, "model string, cv_mse_mean double, cv_mse_std double, "
                                       "train_mse double, test_mse double")


def _scaling(rows: DataFrame) -> DataFrame:
    """Mean and population deviation of each feature, one row per symbol."""
    return workspace.stored_summary(rows.groupBy("symbol").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"_s_{c}") for c in FEATURES]), "scaling")


def _scaled(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Features z-scored by their symbol's statistics; 0 where there are none or the deviation is 0."""
    z = [F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(0.0).alias(c)
         for c in FEATURES]
    kept = [c for c in rows.columns if c in (*KEYS, "label", "fold")]
    return assemble(rows.join(stats, "symbol", "left").select(*kept, *z))


def _tuned_forest_dir(spark: SparkSession, data_dir: str) -> str:
    return workspace.job_dir(spark, "forest_grid_search", _dataset_key(data_dir))


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold search over trees {20, 80} x depth {5, 10} x {gini, entropy} on
    standardized features, scored by negative MSE; refits the best and saves it
    together with the scaling it was fitted on.

    Candidates that differ in trees or depth only are parts of the largest one, so a
    fold takes one forest per criterion. Without a scored candidate none is saved.
    """
    train, _ = _split_rows(spark, data_dir)
    train = train.drop("features")
    largest = {"trees": max(n for n, _, _ in GRID), "max_depth": max(d for _, d, _ in GRID), "tried": 5}
    criteria = sorted({c for *_, c in GRID})
    edges = bin_edges(_scaled(train, _scaling(train)))

    def one(k: int) -> dict[tuple, float | None]:
        blocks = pack(_scaled(train, _scaling(train.where(F.col("fold") != k))), edges, exact=False)
        scores = {}
        for c in criteria:
            (forest,) = fit_forests(blocks, [k], Forest(entropy=c == "entropy", **largest))
            grid = [g for g in GRID if g[2] == c]
            errors = squared_errors(blocks, [forest.part(n, d) for n, d, _ in grid], [k] * len(grid))
            scores |= {g: None if mse is None else -mse for g, (_, mse) in zip(grid, errors)}
        return scores

    present = [r.fold for r in train.select("fold").distinct().collect()]
    with ThreadPoolExecutor(FIT_THREADS) as pool:
        results = list(pool.map(one, sorted(present))) if len(present) > 1 else []
    summary = {g: [r[g] for r in results if r[g] is not None] for g in GRID}
    means = {g: sum(scores) / len(scores) for g, scores in summary.items() if scores}
    ranks = {g: 1 + sum(other > mean for other in means.values()) for g, mean in means.items()}
    best = min((g for g, rank in ranks.items() if rank == 1), default=None)
    if best:
        saved = _tuned_forest_dir(spark, data_dir)
        _scaling(train).write.mode("overwrite").parquet(f"{saved}/scaling")
        settings = Forest(trees=best[0], max_depth=best[1], entropy=best[2] == "entropy", tried=largest["tried"])
        (model,) = fit_forests(pack(_scaled(train, spark.read.parquet(f"{saved}/scaling")), exact=False), [None], settings)
        model.save(spark, f"{saved}/best_forest")
    return spark.createDataFrame(
        [(*g, means.get(g), _population_std(summary[g]), ranks.get(g), g == best) for g in GRID],
        "n_estimators int, max_depth int, criterion string, mean_score double, std_score double, "
        "rank int, is_best boolean")


def tuned_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with the winner of the forest search, and write the predictions.

    Rows are scaled with the statistics saved beside the forest, never with their
    own. The search runs first if nothing has been saved yet.
    """
    saved = _tuned_forest_dir(spark, data_dir)
    if not all(workspace.path_exists(spark, f"{saved}/{part}") for part in ("scaling/_SUCCESS", "best_forest/_SUCCESS")):
        forest_grid_search(spark, data_dir)
    forest = ForestModel.load(spark, f"{saved}/best_forest")
    rows = stored_features(spark, data_dir).withColumn("label", F.col(LABEL))
    out = workspace.run_dir(spark, "tuned_forest_scoring")
    _predictions(forest, _scaled(rows, spark.read.parquet(f"{saved}/scaling"))).write.parquet(out)
    return spark.read.parquet(out)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of the final forest, retrained at the start of every year on all earlier bars.

    Each year's labels are written before the returns are computed, so no fit is repeated.
    """
    rows = assemble(stored_features(spark, data_dir).withColumn("label", F.col(LABEL))).withColumn(
        "year", F.year("bar_time")).select(*KEYS, "close", "label", "features", "year")
    out = workspace.run_dir(spark, "walk_forward_backtest")

    def one(year: int) -> None:
        past = rows.where(F.col("year") < year)
        through = past.agg(F.max("bar_time").cast("string")).first()[0]
        scored = final_forest(past).transform(rows.where(F.col("year") == year)).withColumn(
            "trained_through", F.lit(through).cast("timestamp_ntz"))
        scored.select(*KEYS, "close", "trained_through", "label", "prediction").write.parquet(f"{out}/year={year}")

    years = sorted(r.year for r in rows.select("year").distinct().collect())[1:]
    with ThreadPoolExecutor(FIT_THREADS) as pool:
        list(pool.map(one, years))
    columns = ["close double", "trained_through timestamp_ntz", "label double", "prediction double"]
    schema = ", ".join(["symbol string", "bar_time timestamp_ntz", *columns])
    labelled = spark.read.schema(schema).parquet(*[f"{out}/year={y}" for y in years]) if years else (
        spark.createDataFrame([], schema))
    return followed_returns(labelled, ["symbol"]).select(
        *KEYS, "trained_through", "label", "prediction", "market_return", "actual_return", "strategy_return",
        "cum_actual", "cum_strategy")
