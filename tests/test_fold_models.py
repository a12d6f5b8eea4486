"""Models fitted for all folds in shared passes, against plain numpy versions."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickwise.operators.estimators import blocks as packed
from tickwise.operators.estimators import  trees
from tickwise.plans import modelling
from tickwise.schema import FEATURES


@pytest.fixture(scope="module")
def train(spark, sf001):
    return modelling.modelling_rows(spark, sf001).where("NOT is_validation").persist()


@pytest.fixture(scope="module")
def blocks(train):
    return packed.pack(train)


@pytest.fixture(scope="module")
def arrays(train):
    rows = train.select("symbol", "bar_time", "fold", "label", *FEATURES).toPandas()
    return rows, rows[FEATURES].to_numpy(float), rows["label"].to_numpy(float), rows["fold"].to_numpy()


def test_training_rows_are_not_kept_in_memory(spark, sf001, blocks):
    scored = blocks.with_scores(lambda b: np.zeros(len(b.label)))
    rows = [blocks.df, scored.df, *modelling._split_rows(spark, sf001)]
    assert not any(df.storageLevel.useMemory for df in rows)


def test_joined_blocks_keep_their_samples(blocks):
    parts = list(packed._unpacked(blocks.df.toArrow().to_batches(), blocks.width))
    parts += [packed.Block(b.number + 99, b.x, b.bins, b.label, b.fold, b.score) for b in parts]
    (whole,) = packed.joined(iter(parts), len(parts))
    drawn = [trees.Forest().weights(3, part) for part in parts]
    assert (trees.Forest().weights(3, whole) == np.concatenate(drawn)).all()
    assert (whole.x == np.concatenate([part.x for part in parts])).all()


def test_fold_errors_equal_numpy(spark, sf001, arrays):
    _, x, y, fold = arrays
    got = modelling.cross_validate(spark, sf001).orderBy("fold").collect()
    assert [r.n_rows for r in got] == np.bincount(fold, minlength=10).tolist()
    for r in got:
        own, rest = fold == r.fold, fold != r.fold
        eps, scores = 1e-9 * x[rest].var(axis=0).max(), []
        for c in (0.0, 1.0):
            part = x[rest & (y == c)]
            var = part.var(axis=0) + eps
            scores.append(np.log(len(part) / rest.sum()) - 0.5 * (
                np.log(2 * np.pi * var) + (x[own] - part.mean(axis=0)) ** 2 / var).sum(axis=1))
        assert abs(((scores[1] > scores[0]) != y[own]).mean() - r.mse) < 1e-9


def _stump_votes(bins: np.ndarray, y: np.ndarray, rounds: int) -> np.ndarray:
    """Summed votes of plain discrete AdaBoost, every cut of every feature tried."""
    sign, weight, total = 2 * y - 1, np.full(len(y), 1 / len(y)), np.zeros(len(y))
    for _ in range(rounds):
        best = None
        for j in range(bins.shape[1]):
            for cut in range(packed.BINS - 1):
                left = bins[:, j] <= cut
                w = weight[left].sum(), weight[~left].sum()
                if min(w) <= 1e-12:
                    continue
                ones = (weight * y)[left].sum(), (weight * y)[~left].sum()
                purity = sum(b * b / a for a, b in zip(w, ones))
                if best is None or purity > best[0] + 1e-12:
                    best = purity, np.where(left, 2 * ones[0] > w[0], 2 * ones[1] > w[1]) * 2.0 - 1
        miss = best[1] != sign
        error = weight[miss].sum()
        alpha = np.log((1 - error) / error)
        total += alpha * best[1]
        weight = weight * np.exp(alpha * miss)
        weight /= weight.sum()
    return total


def test_adaboost_equals_a_plain_version(blocks, arrays):
    _, x, y, fold = arrays
    bins = packed.to_bins(x, blocks.edges)
    for model, k in zip(trees.fit_adaboost(blocks, [None, 0], rounds=4), (None, 0)):
        rows = np.ones(len(y), bool) if k is None else fold != k
        assert np.allclose(2 * model.score(bins[rows]), _stump_votes(bins[rows], y[rows], 4), atol=1e-5)


def test_a_tree_is_the_same_whether_tasks_or_histograms_grow_it(blocks, arrays, monkeypatch):
    _, x, y, _ = arrays
    bins, settings = packed.to_bins(x, blocks.edges), trees.Forest(trees=1, bootstrap=False)
    (whole,) = trees.fit_forests(blocks, [None], settings)
    monkeypatch.setattr(trees, "TASK_ROWS", 300)
    (parted,) = trees.fit_forests(blocks, [None], settings)
    assert (whole.predict(x) == y).mean() > 0.99
    for model in (whole, parted):
        chance = model.trees[0][3][trees.leaves(model.trees[0], bins)]
        assert np.allclose(chance, whole.trees[0][3][trees.leaves(whole.trees[0], bins)])


def test_a_task_makes_histograms_for_some_nodes_at_a_time(blocks, arrays, monkeypatch):
    bins, y, settings = packed.to_bins(arrays[1], blocks.edges), arrays[2], trees.Forest(trees=1, tried=5)
    weight, sizes, plain = np.ones(len(y)), [], trees._histograms
    whole = trees._grown(bins, weight, y, settings, 0, 7)
    monkeypatch.setattr(trees, "_PASS_CELLS", 3 * 2 * 5 * packed.BINS)
    monkeypatch.setattr(trees, "_histograms", lambda *a: sizes.append(len(a[2])) or plain(*a))
    assert trees._grown(bins, weight, y, settings, 0, 7) == whole
    assert max(sizes) == 3


def test_final_forest_reads_bins_only_and_shuffles_no_rows(train, arrays, monkeypatch):
    _, x, y, _ = arrays
    binned = packed.pack(train, exact=False)
    assert binned.df.agg(F.sum(F.octet_length("x"))).first()[0] == 0
    monkeypatch.setattr(trees, "_graft", None)  # No task grows a part of a tree from rows sent to it.
    (forest,) = trees.fit_forests(binned, [None], modelling.FINAL_FOREST)
    assert (forest.predict(x) == y).mean() > 0.9


def test_errors_of_trees_need_bins_only(train, blocks):
    binned = packed.pack(train, blocks.edges, exact=False)
    for fit in (lambda b, k: trees.fit_forests(b, k, trees.Forest(trees=3, tried=5, max_depth=4)), trees.fit_adaboost):
        models = fit(blocks, [None, 1])
        assert packed.squared_errors(binned, models, [None, 1]) == packed.squared_errors(blocks, models, [None, 1])


def test_importance_is_the_fall_of_impurity(spark, tmp_path):
    tree = trees.Tree()
    left = tree.split(0, 2, 5, (0.2, 0.7), 30.0)
    tree.split(left, 0, 9, (0.0, 0.4), 10.0)
    forest = trees.ForestModel(np.zeros((3, packed.BINS - 1)), [tree.arrays(), trees.Tree().arrays()])
    forest.save(spark, str(tmp_path / "forest"))
    assert np.allclose(trees.ForestModel.load(spark, str(tmp_path / "forest")).importances(), [0.25, 0, 0.75])


def test_walk_forward_learns_from_earlier_years_only(spark, sf001, monkeypatch):
    monkeypatch.setattr(modelling, "FINAL_FOREST", replace(modelling.FINAL_FOREST, trees=5, max_depth=4))
    rows = modelling.walk_forward_backtest(spark, sf001).toPandas()
    features = modelling.stored_features(spark, sf001).select("bar_time").toPandas()["bar_time"]
    assert len(rows) == (features.dt.year > features.dt.year.min()).sum()
    for year, own in rows.groupby(rows["bar_time"].dt.year):
        assert (own["trained_through"] == features[features.dt.year < year].max()).all()
    commoner = max(rows["label"].mean(), 1 - rows["label"].mean())
    assert (rows["prediction"] == rows["label"]).mean() > commoner + 0.1


def test_saved_forest_gives_the_predictions_of_its_training_job(spark, sf001):
    trained, scored = modelling.signal_model_training(spark, sf001), modelling.batch_scoring(spark, sf001)
    assert scored.count() == modelling.stored_features(spark, sf001).count()
    assert trained.count() == trained.join(scored, ["symbol", "bar_time", "label", "prediction"]).count() > 0
    importance = modelling.feature_importance(spark, sf001).toPandas()
    assert len(importance) == len(FEATURES) and abs(importance["importance"].sum() - 100) < 1e-3


def test_part_of_a_forest_is_what_a_smaller_fit_gives(spark, blocks, arrays, tmp_path):
    settings = {"tried": 5, "seed": 3}
    (large,) = trees.fit_forests(blocks, [4], trees.Forest(trees=6, max_depth=9, **settings))
    (small,) = trees.fit_forests(blocks, [4], trees.Forest(trees=3, max_depth=4, **settings))
    bins = packed.to_bins(arrays[1], blocks.edges)
    large.part(3, 4).save(spark, str(tmp_path / "forest"))
    for a, b in zip(trees.ForestModel.load(spark, str(tmp_path / "forest")).trees, small.trees, strict=True):
        assert np.allclose(a[3][trees.leaves(a, bins)], b[3][trees.leaves(b, bins)])


def test_grid_search_ranks_and_saves_the_best(spark, sf001):
    rows = modelling.forest_grid_search(spark, sf001).collect()
    assert len(rows) == 8 and all(-1 <= r.mean_score <= 0 for r in rows)
    assert all(r["rank"] == 1 + sum(o.mean_score > r.mean_score for o in rows) for r in rows)
    (best,) = [r for r in rows if r.is_best]
    assert best["rank"] == 1
    scored = modelling.tuned_forest_scoring(spark, sf001)
    assert scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0] > 0.9


def test_model_comparison_has_all_models(spark, sf001):
    rows = {r.model: r for r in modelling.model_comparison(spark, sf001).collect()}
    assert len(rows) == 10 and rows.pop("arimax").cv_mse_mean is None
    assert all(0 <= v <= 1 for r in rows.values() for v in r[1:])
    folds = [r.mse for r in modelling.cross_validate(spark, sf001).collect()]
    assert abs(rows["gaussian_nb"].cv_mse_mean - np.mean(folds)) < 1e-9
    assert abs(rows["gaussian_nb"].cv_mse_std - np.std(folds)) < 1e-9


def test_stored_blocks_lie_in_small_groups(spark):
    # Made up: 60 blocks of half a megabyte that do not compress.
    rng = np.random.default_rng(0)
    rows = [(k, bytearray(rng.bytes(1 << 19))) for k in range(60)]
    path = packed._stored(spark.createDataFrame(rows, "block long, x binary").coalesce(1)).inputFiles()[0].removeprefix("file://")
    groups = pq.ParquetFile(path).metadata
    assert max(groups.row_group(k).num_rows for k in range(groups.num_row_groups)) <= 40
