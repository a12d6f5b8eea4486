"""Splits, folds, scaling and the estimators: exact checks and model properties."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tickwise.operators import splits
from tickwise.plans import modelling
from tickwise.plans.indicator_jobs import stored_features
from tickwise.schema import FEATURES


@pytest.fixture(scope="module")
def split_rows(spark, sf01):
    return modelling.modelling_rows(spark, sf01).persist()


def test_chronological_split_sizes(split_rows):
    per = split_rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_validation").alias("v"),
        F.max(F.when(~F.col("is_validation"), F.col("bar_time"))).alias("last_train"),
        F.min(F.when(F.col("is_validation"), F.col("bar_time"))).alias("first_val")).collect()
    for r in per:
        assert r.v == math.ceil(0.2 * r.n - 1e-12) or r.v == -(-r.n * 2 // 10)
        assert r.v == -(-r.n // 5)
        assert r.last_train < r.first_val


def test_fold_sizes_follow_the_rule(spark):
    days = [(("S", datetime(2020, 1, 1) + timedelta(days=i))) for i in range(29)]
    df = spark.createDataFrame(days, "symbol string, bar_time timestamp_ntz")
    rows = splits.chronological_split(df)
    sizes = dict(rows.where(~F.col("is_validation")).groupBy("fold").count().collect())
    assert rows.where("is_validation").count() == 6
    assert [sizes.get(k, 0) for k in range(10)] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    first = rows.orderBy("bar_time").select("fold").limit(3).collect()
    assert [r.fold for r in first] == [0, 0, 0]


def test_stored_positions_give_the_split_without_a_shuffle(spark, sf01):
    rows = modelling.modelling_rows(spark, sf01)
    assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    columns = ["symbol", "bar_time", "is_validation", "fold", "_pos", "_n"]
    numbered = splits.chronological_split(stored_features(spark, sf01)).select(*columns)
    assert rows.count() == numbered.count() and rows.select(*columns).exceptAll(numbered).count() == 0


def test_seeded_split_is_repeatable_and_exact(spark, sf01):
    feats = stored_features(spark, sf01)
    a = splits.seeded_split(feats, 7).where("is_validation").select("symbol", "bar_time")
    b = splits.seeded_split(feats.repartition(5).orderBy(F.rand(3)), 7).where("is_validation").select("symbol", "bar_time")
    c = splits.seeded_split(feats, 8).where("is_validation").select("symbol", "bar_time")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() > 0
    counts = splits.seeded_split(feats, 7).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_validation").alias("v")).collect()
    assert all(r.v == -(-r.n // 5) for r in counts)


def test_standard_scale_training_mean_is_zero(spark, split_rows):
    scaled = splits.standard_scale(split_rows.drop("features"))
    train_keys = split_rows.where(~F.col("is_validation")).select("symbol", "bar_time")
    means = scaled.join(train_keys, ["symbol", "bar_time"]).groupBy("symbol", "feature").agg(F.avg("scaled").alias("m"))
    assert means.agg(F.max(F.abs("m"))).first()[0] < 1e-9


def _numpy_rows(df):
    pdf = df.select("symbol", "bar_time", "label", *FEATURES).toPandas()
    return pdf, pdf[FEATURES].to_numpy(dtype=float), pdf["label"].to_numpy(dtype=float)


@pytest.fixture(scope="module")
def separable(spark):
    rng = np.random.default_rng(11)
    n = 200
    a = rng.normal(-3, 1, size=(n, 2))
    b = rng.normal(3, 1, size=(n, 2))
    x = np.vstack([a, b])
    noise = rng.normal(0, 1, size=2 * n)
    label = np.array([0.0] * n + [1.0] * n)
    rows = [(int(i), float(x[i, 0]), float(x[i, 1]), float(noise[i]), float(label[i])) for i in range(2 * n)]
    df = spark.createDataFrame(rows, "id long, x1 double, x2 double, noise double, label double")
    df = df.withColumn("x3", F.col("x1")).withColumn("symbol", F.lit("S")).withColumn(
        "bar_time", F.timestamp_seconds(F.col("id")).cast("timestamp_ntz"))
    return VectorAssembler(inputCols=["x1", "x2", "noise"], outputCol="features").transform(df).persist()


def test_saved_scaling_does_not_depend_on_the_scored_rows(spark, split_rows):
    stats = modelling._scaling(split_rows.where(~F.col("is_validation")))
    rows = split_rows.drop("features")
    one = rows.orderBy("symbol", "bar_time").limit(1)
    alone = modelling._scaled(one, stats).first()
    among = modelling._scaled(rows, stats).where(
        (F.col("symbol") == alone.symbol) & (F.col("bar_time") == F.lit(str(alone.bar_time)).cast("timestamp_ntz"))).first()
    assert alone.features == among.features and any(alone.features)
    unknown = modelling._scaled(one.withColumn("symbol", F.lit("UNSEEN")), stats).first()
    assert not any(unknown.features)
