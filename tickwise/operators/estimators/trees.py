"""Decision trees on binned features: forests, gradient boosting and AdaBoost.

Every level of a tree is chosen from a histogram: for each node, feature and bin
the weight of the rows and the weighted sum of their targets. Passes over the
training blocks add the histograms of all trees up together.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tickwise.operators.estimators.blocks import BINS, Block, Blocks, FittedModel, _unpacked, joined, to_bins

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A node with at most so many rows is grown to the end in one task.
TASK_ROWS = 500_000
#: Blocks whose rows are put into histograms, or sent to other tasks, at once.
JOINED_BLOCKS = 32
#: Cells of the histograms that one pass adds up.
_PASS_CELLS = 1 << 22


@dataclass
class Tree:
    """Nodes as lists. Rows whose bin is at most ``cut`` go to ``left``, others to the
    node after it; a leaf has -1 there. ``value`` is the mean target of a node, and
    ``gain`` how far its split lowers the impurity, summed over its rows."""

    feature: list[int] = field(default_factory=lambda: [0])
    cut: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [-1])
    value: list[float] = field(default_factory=lambda: [0.0])
    gain: list[float] = field(default_factory=lambda: [0.0])

    def split(self, node: int, feature: int, cut: int, values: tuple[float, float], gain: float = 0.0) -> int:
        self.feature[node], self.cut[node], self.left[node], self.gain[node] = feature, cut, len(self.left), gain
        for value in values:
            self.feature.append(0), self.cut.append(0), self.left.append(-1), self.value.append(value), self.gain.append(0.0)
        return self.left[node]

    def arrays(self) -> tuple[np.ndarray, ...]:
        return (np.array(self.feature, np.int16), np.array(self.cut, np.uint8), np.array(self.left, np.int32),
                np.array(self.value, np.float32), np.array(self.gain, np.float32))


def leaves(tree: tuple[np.ndarray, ...], bins: np.ndarray) -> np.ndarray:
    """The leaf that every row falls into."""
    feature, cut, left = tree[:3]
    inner = left >= 0
    # A leaf leads to itself, so rows need not be picked out once they have arrived.
    below, cut, feature = np.where(inner, left, np.arange(len(left))), np.where(inner, cut, 255), feature.astype(np.int64)
    values, first, node = bins.ravel(), np.arange(len(bins)) * bins.shape[1], np.zeros(len(bins), np.int64)
    while inner.take(node).any():
        node = below.take(node) + (values.take(first + feature.take(node)) > cut.take(node))
    return node


def _best_cut(weight: np.ndarray, target: np.ndarray, entropy: bool = False) -> tuple[np.ndarray, ...]:
    """Gain and last left bin of the best cut of each histogram (last axis: bins).

    Without ``entropy`` the gain is the fall of the targets' squared deviation,
    which for labels 0 and 1 ranks cuts as the Gini impurity does.
    """
    w, y = np.cumsum(weight, -1), np.cumsum(target, -1)
    total_w, total_y = w[..., -1:], y[..., -1:]

    def purity(w, y):
        with np.errstate(divide="ignore", invalid="ignore"):
            if not entropy:
                return np.where(w > 0, y * y / w, 0.0)
            rest = w - y
            return (np.where(y > 0, y * np.log(y / w), 0.0) + np.where(rest > 1e-12, rest * np.log(rest / w), 0.0))

    gain = purity(w, y) + purity(total_w - w, total_y - y) - purity(total_w, total_y)
    gain = np.where((w > 1e-12) & (total_w - w > 1e-12), gain, -1.0)[..., :-1]
    cut = gain.argmax(-1)
    return np.take_along_axis(gain, cut[..., None], -1)[..., 0], cut


@dataclass(frozen=True)
class Forest:
    """Settings of a forest; ``tried`` features are drawn for every split."""

    trees: int = 100
    tried: int | None = None
    max_depth: int = 30
    entropy: bool = False
    bootstrap: bool = True
    seed: int = 42
    #: Rows of a node that one task grows to the end, if not ``TASK_ROWS``. At 0 no row is ever
    #: shuffled, which suits forests of small depth.
    task_rows: int | None = None

    def weights(self, tree: int, block: Block) -> np.ndarray:
        """How often each row is drawn into a tree's sample."""
        if not self.bootstrap:
            return np.ones(len(block.label), np.uint8)
        return np.concatenate([np.random.default_rng([self.seed, tree, number]).poisson(1.0, rows)
                               for number, rows in block.parts]).astype(np.uint8)

    def features(self, tree: int, nodes: np.ndarray | int, width: int) -> np.ndarray:
        """Features tried at each of some nodes, drawn anew for every tree and node."""
        count = nodes if isinstance(nodes, int) else len(nodes)
        if not self.tried or self.tried >= width:
            return np.tile(np.arange(width), (count, 1))
        key = [self.seed, tree, count] if isinstance(nodes, int) else [self.seed, tree, *nodes.tolist()]
        return np.random.default_rng(key).random((count, width)).argsort(1)[:, :self.tried]


def _histograms(bins: np.ndarray, node: np.ndarray, tried: np.ndarray, stats: Sequence[np.ndarray]) -> np.ndarray:
    """Sums of ``stats`` by statistic, node, tried feature and bin."""
    count = len(tried)
    found = np.empty((len(stats), count, tried.shape[1], BINS))
    binned, first, base = bins.ravel(), np.arange(len(bins)) * bins.shape[1], node * BINS
    for j in range(tried.shape[1]):
        at = base + binned.take(first + tried[:, j].take(node))
        for s, values in enumerate(stats):
            found[s, :, j] = np.bincount(at, values, count * BINS).reshape(count, BINS)
    return found


def _best_splits(bins: np.ndarray, node: np.ndarray, tried: np.ndarray, stats: Sequence[np.ndarray],
                 entropy: bool) -> tuple[np.ndarray, ...]:
    """Per node the gain, feature and last left bin of its best split, and the sums of ``stats`` left of it and in all.

    Histograms are made for some nodes at a time, so their size does not grow with the number of nodes.
    """
    step, found = max(1, _PASS_CELLS // (len(stats) * tried.shape[1] * BINS)), []
    for start in range(0, len(tried), step):
        now = tried[start:start + step]
        rows = slice(None) if len(now) == len(tried) else (node >= start) & (node < start + step)
        hist = _histograms(bins[rows], node[rows] - start, now, [values[rows] for values in stats])
        gain, cut = _best_cut(hist[0], hist[1], entropy)
        each, best = np.arange(len(now)), gain.argmax(1)
        below = np.cumsum(hist[:, each, best], -1)
        cut = cut[each, best]
        found.append((gain[each, best], now[each, best], cut, *below[:, each, cut], *below[:, :, -1]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _grown(bins: np.ndarray, weight: np.ndarray, label: np.ndarray, settings: Forest, depth: int, seed: int) -> Tree:
    """A whole tree on the rows of one task, level by level."""
    tree, weight = Tree(), weight.astype(np.float64)
    tree.value[0] = float(weight @ label / max(weight.sum(), 1e-12))
    target, nodes, node = weight * label, np.array([0]), np.zeros(len(bins), np.int64)
    for level in range(depth, settings.max_depth):
        if not len(nodes):
            break
        tried = settings.features(seed + level, len(nodes), bins.shape[1])
        gain, feature, cut, wl, yl, w, y = _best_splits(bins, node, tried, (weight, target), settings.entropy)
        next_node, opened = np.full((len(nodes), 2), -1), []
        for k in np.flatnonzero(gain > 1e-9):
            values = yl[k] / wl[k], (y[k] - yl[k]) / (w[k] - wl[k])
            first = tree.split(int(nodes[k]), int(feature[k]), int(cut[k]), values, float(gain[k]))
            for side, value in enumerate(values):
                if 1e-9 < value < 1 - 1e-9:
                    next_node[k, side] = len(opened)
                    opened.append(first + side)
        node = next_node[node, (bins[np.arange(len(bins)), feature[node]] > cut[node]).astype(int)]
        kept = node >= 0
        bins, weight, target, node, nodes = bins[kept], weight[kept], target[kept], node[kept], np.array(opened, int)
    return tree


class ForestModel(FittedModel):
    """Labels rows by the mean chance over all trees."""

    def __init__(self, edges: np.ndarray, trees: list[tuple[np.ndarray, ...]]):
        self.edges, self.trees = edges, trees

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self._votes(to_bins(x, self.edges))

    def of_block(self, block: Block, rows: np.ndarray) -> np.ndarray:
        return self._votes(block.bins[rows])

    def _votes(self, bins: np.ndarray) -> np.ndarray:
        return (sum(tree[3][leaves(tree, bins)] for tree in self.trees) > 0.5 * len(self.trees)).astype(float)

    def importances(self) -> np.ndarray:
        """Share of every feature in the fall of impurity, as the mean over all trees that split."""
        total = np.zeros(len(self.edges))
        for feature, _, left, _, gain in self.trees:
            own = np.bincount(feature[left >= 0], gain[left >= 0], len(total))
            total += own / (own.sum() or 1.0)
        return total / (total.sum() or 1.0)

    def part(self, trees: int, depth: int) -> ForestModel:
        """The first trees, cut off at a depth: what a fit of such a forest from the same seed would give."""
        return ForestModel(self.edges, [_cut_off(tree, depth) for tree in self.trees[:trees]])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per tree; the first also holds the bin edges."""
        rows = [(t, *[bytearray(part.tobytes()) for part in tree], self.edges.tolist() if t == 0 else None)
                for t, tree in enumerate(self.trees)]
        spark.createDataFrame(rows, _SAVED).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> ForestModel:
        rows = sorted(spark.read.schema(_SAVED).parquet(path).collect())
        return ForestModel(np.array(rows[0].edges), [
            tuple(np.frombuffer(row[name] or b"", kind) for name, kind in _PARTS.items()) for row in rows])


_PARTS = {"feature": np.int16, "cut": np.uint8, "left": np.int32, "value": np.float32, "gain": np.float32}
_SAVED = "tree int, " + "".join(f"{part} binary, " for part in _PARTS) + "edges array<array<double>>"


def _cut_off(tree: tuple[np.ndarray, ...], depth: int) -> tuple[np.ndarray, ...]:
    feature, cut, left, value, gain = tree
    nodes = np.array([0])
    for _ in range(depth):
        nodes = left[nodes][left[nodes] >= 0]
        nodes = np.concatenate([nodes, nodes + 1])
    left = left.copy()
    left[nodes] = -1
    return feature, cut, left, value, gain


def _split_large(blocks: Blocks, held_out: Sequence[int | None], settings: Forest, trees: list[Tree],
                 large: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
    """Split (tree, node, depth) once each; returns the impure children with their weights."""
    width = blocks.width
    per_node = 2 * min(settings.tried or width, width) * BINS
    opened = []
    for first in range(0, len(large), max(1, _PASS_CELLS // per_node)):
        now = large[first:first + max(1, _PASS_CELLS // per_node)]
        by_tree: dict[int, list[tuple[int, int]]] = {}
        for place, (t, node, _) in enumerate(now):
            by_tree.setdefault(t, []).append((node, place))
        grown = {t: trees[t].arrays() for t in by_tree}

        def add(block: Block) -> np.ndarray:
            found = np.zeros((2, len(now), per_node // 2 // BINS, BINS))
            for t, nodes in by_tree.items():
                ids, places = map(np.array, zip(*nodes))
                at = np.full(len(grown[t][0]), -1)
                at[ids] = np.arange(len(ids))
                weight = settings.weights(t % settings.trees, block) * block.seen([held_out[t // settings.trees]])[:, 0]
                drawn = np.flatnonzero(weight)
                bins = block.bins[drawn]
                node = at[leaves(grown[t], bins)]
                rows = node >= 0
                drawn, bins, node = (drawn, bins, node) if rows.all() else (drawn[rows], bins[rows], node[rows])
                found[:, places] = _histograms(
                    bins, node, settings.features(t, ids, width),
                    (weight[drawn].astype(float), weight[drawn] * block.label[drawn]))
            return found

        hist = blocks.total(add, binned=True, together=JOINED_BLOCKS, fan_in=8)
        gain, cut = _best_cut(hist[0], hist[1], settings.entropy)
        for t, nodes in by_tree.items():
            tried = settings.features(t, np.array([node for node, _ in nodes]), width)
            for features, (node, place) in zip(tried, nodes):
                j = int(gain[place].argmax())
                w, y = np.cumsum(hist[:, place, j], -1)
                if gain[place, j] <= 1e-9:
                    trees[t].value[node] = y[-1] / max(w[-1], 1e-12)
                    continue
                at = int(cut[place, j])
                sides = (w[at], y[at]), (w[-1] - w[at], y[-1] - y[at])
                left = trees[t].split(node, int(features[j]), at, tuple(b / a for a, b in sides),
                                      float(gain[place, j]))
                opened += [(t, left + k, now[place][2] + 1, a) for k, (a, b) in enumerate(sides) if 1e-9 < b / a < 1 - 1e-9]
    return opened


def fit_forests(blocks: Blocks, held_out: Sequence[int | None], settings: Forest) -> list[ForestModel]:
    """One forest per entry of ``held_out``, all grown together.

    Nodes with many rows are split by histograms over all blocks, one level of all
    trees in a pass. What is left of a node with few rows is sent to one task, which
    grows the rest of its tree.
    """
    width, every = blocks.width, settings.trees * len(held_out)
    trees = [Tree() for _ in range(every)]
    opened = [(t, 0, 0, float(blocks.rows)) for t in range(every)]
    small: dict[int, dict[int, int]] = {}
    task_rows = TASK_ROWS if settings.task_rows is None else settings.task_rows
    while opened:
        large = []
        for t, node, depth, weight in opened:
            if depth < settings.max_depth:
                if weight > task_rows:
                    large.append((t, node, depth))
                else:
                    small.setdefault(t, {})[node] = depth
        opened = _split_large(blocks, held_out, settings, trees, large) if large else []
    partial = {t: trees[t].arrays() for t in small}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in joined(_unpacked(batches, width), JOINED_BLOCKS):
            for t, nodes in small.items():
                weight = settings.weights(t % settings.trees, block) * block.seen([held_out[t // settings.trees]])[:, 0]
                node, wanted = leaves(partial[t], block.bins), np.zeros(len(partial[t][0]), bool)
                wanted[list(nodes)] = True
                kept = np.flatnonzero(wanted[node] & (weight > 0))
                kept = kept[np.argsort(node[kept], kind="stable")]
                ids, starts = np.unique(node[kept], return_index=True)
                sent = np.column_stack([block.bins[kept], weight[kept], block.label[kept].astype(np.uint8)])
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([t] * len(ids), pa.int32()), "node": pa.array(ids, pa.int32()),
                    "rows": pa.array([part.tobytes() for part in np.split(sent, starts[1:])][:len(ids)], pa.binary())})

    def finish(group: pa.Table) -> pa.Table:
        t, node = group["tree"][0].as_py(), group["node"][0].as_py()
        data = np.frombuffer(b"".join(group["rows"].to_pylist()), np.uint8).reshape(-1, width + 2)
        tree = _grown(data[:, :width], data[:, width], data[:, width + 1].astype(float), settings, small[t][node],
                      (t + 1) * 1_000_003 + node * 101)
        return pa.table({"tree": group["tree"][:1], "node": group["node"][:1],
                         **{name: [part.tobytes()] for name, part in zip(_PARTS, tree.arrays())}})

    if small:
        spark = blocks.df.sparkSession
        tasks = max(2 * spark.sparkContext.defaultParallelism, len(small) * blocks.rows // 10_000_000)
        grown = blocks.binned().mapInArrow(rows, "tree int, node int, rows binary").repartition(tasks, "tree", "node").groupBy(
            "tree", "node").applyInArrow(finish, "tree int, node int, " + ", ".join(f"{p} binary" for p in _PARTS))
        for row in grown.toArrow().to_pylist():
            _graft(trees[row["tree"]], row["node"], [np.frombuffer(row[p], kind).tolist() for p, kind in _PARTS.items()])
    edges = blocks.edges
    arrays = [tree.arrays() for tree in trees]
    return [ForestModel(edges, arrays[k:k + settings.trees]) for k in range(0, every, settings.trees)]


def _graft(tree: Tree, node: int, parts: list[list]) -> None:
    """Put a grown subtree in the place of a leaf."""
    shift = len(tree.left) - 1
    feature, cut, left, value, gain = parts
    left = [child + shift if child >= 0 else -1 for child in left]
    for own, new in zip((tree.feature, tree.cut, tree.left, tree.value, tree.gain), (feature, cut, left, value, gain)):
        own[node] = new[0]
        own += new[1:]


class BoostedModel(FittedModel):
    """Labels rows by the sign of the sum of all trees' values."""

    def __init__(self, edges: np.ndarray, start: float, trees: list[tuple[np.ndarray, ...]]):
        self.edges, self.start, self.trees = edges, start, trees

    def score(self, bins: np.ndarray) -> np.ndarray:
        return self.start + sum((tree[3][leaves(tree, bins)] for tree in self.trees), np.zeros(len(bins)))

    def predict(self, x: np.ndarray) -> np.ndarray:
        return (self.score(to_bins(x, self.edges)) > 0).astype(float)

    def of_block(self, block: Block, rows: np.ndarray) -> np.ndarray:
        return (self.score(block.bins[rows]) > 0).astype(float)


def fit_gradient_boosting(blocks: Blocks, held_out: Sequence[int | None], rounds: int = 100, depth: int = 3,
                          rate: float = 0.1, stored_every: int = 10) -> list[BoostedModel]:
    """Boosted trees on the logistic loss; each leaf takes a Newton step.

    One pass per level of a round adds up gradients and curvatures for all models.
    Every ``stored_every`` rounds the rows' scores are stored, so a pass reads few trees.
    """
    width, every = blocks.width, range(len(held_out))
    tried = np.tile(np.arange(width), (2**depth, 1))
    counts = blocks.total(lambda b: np.stack([b.seen(held_out).sum(0), b.label @ b.seen(held_out)]))
    share = np.clip(counts[1] / np.maximum(counts[0], 1), 1e-6, 1 - 1e-6)
    start = np.log(share / (1 - share))
    blocks = blocks.with_scores(lambda b: np.tile(start, len(b.label)))
    ensembles: list[list[Tree]] = [[] for _ in every]
    recent: list[list[tuple[np.ndarray, ...]]] = [[] for _ in every]

    def scores(block: Block, trees: list[list[tuple[np.ndarray, ...]]]) -> np.ndarray:
        found = block.score.reshape(-1, len(held_out)).astype(float)
        for m, own in enumerate(trees):
            for tree in own:
                found[:, m] += tree[3][leaves(tree, block.bins)]
        return found

    for r in range(rounds):
        trees, opened = [Tree() for _ in every], [[0] for _ in every]
        for _ in range(depth):
            partial, known = [tree.arrays() for tree in trees], [list(own) for own in recent]

            def add(block: Block, opened=opened, partial=partial, known=known) -> np.ndarray:
                found = np.zeros((2, len(held_out), 2**depth, width, BINS))
                chance, seen = 1 / (1 + np.exp(-scores(block, known))), block.seen(held_out)
                for m, nodes in enumerate(opened):
                    at = np.full(len(partial[m][0]), -1)
                    at[nodes] = np.arange(len(nodes))
                    node = at[leaves(partial[m], block.bins)]
                    rows = seen[:, m] & (node >= 0)
                    p = chance[rows, m]
                    found[:, m] = _histograms(block.bins[rows], node[rows], tried, (p * (1 - p), block.label[rows] - p))
                return found

            hist = blocks.total(add, binned=True, together=JOINED_BLOCKS)
            gain, cut = _best_cut(hist[0], hist[1])
            for m, nodes in enumerate(opened):
                children = []
                for k, node in enumerate(nodes):
                    j = int(gain[m, k].argmax())
                    if gain[m, k, j] <= 1e-9:
                        continue
                    h, g = np.cumsum(hist[:, m, k, j], -1)
                    at = int(cut[m, k, j])
                    steps = g[at] / h[at], (g[-1] - g[at]) / (h[-1] - h[at])
                    left = trees[m].split(node, j, at, tuple(rate * min(max(s, -4.0), 4.0) for s in steps))
                    children += [left, left + 1]
                opened[m] = children
        for m in every:
            ensembles[m].append(trees[m].arrays())
            recent[m].append(trees[m].arrays())
        if (r + 1) % stored_every == 0 and r + 1 < rounds:
            known = recent
            blocks = blocks.with_scores(lambda b, known=known: scores(b, known).ravel())
            recent = [[] for _ in every]
    return [BoostedModel(blocks.edges, float(start[m]), ensembles[m]) for m in every]


def fit_adaboost(blocks: Blocks, held_out: Sequence[int | None], rounds: int = 50, rate: float = 1.0) -> list[BoostedModel]:
    """Discrete AdaBoost over stumps, one pass a round for all models.

    A round's histogram yields the best stump and its weighted error ``e`` at once.
    The stump weighs ``rate * log((1 - e) / e)``. Rows that it misses gain weight;
    a row's weight follows from the stumps so far, so none is stored. A stump
    without error, or one no better than chance, ends its model's training.
    """
    width, every = blocks.width, range(len(held_out))
    tried = np.arange(width)[None, :]
    stumps: list[list[tuple[np.ndarray, ...]]] = [[] for _ in every]
    active = set(every)
    for _ in range(rounds):
        known = [list(own) for own in stumps]

        def add(block: Block) -> np.ndarray:
            found, seen = np.zeros((2, len(held_out), width, BINS)), block.seen(held_out)
            sign = 2 * block.label - 1
            for m in active:
                missed = np.zeros(len(sign))
                for stump in known[m]:
                    vote = stump[3][leaves(stump, block.bins)]
                    missed += np.where(vote * sign < 0, np.abs(vote), 0.0)
                rows = seen[:, m]
                weight = np.exp(2 * missed[rows])
                found[:, m] = _histograms(block.bins[rows], np.zeros(rows.sum(), int), tried,
                                          (weight, weight * block.label[rows]))[:, 0]
            return found

        hist = blocks.total(add, binned=True, together=JOINED_BLOCKS)
        gain, cut = _best_cut(hist[0], hist[1])
        for m in list(active):
            j = int(gain[m].argmax())
            w, y = np.cumsum(hist[:, m, j], -1)
            at = int(cut[m, j])
            sides = [(w[at], y[at]), (w[-1] - w[at], y[-1] - y[at])]
            error = sum(min(b, a - b) for a, b in sides) / max(w[-1], 1e-300)
            done = error <= 1e-12 or error >= 0.5
            if not done or not stumps[m]:
                alpha = 1.0 if done else rate * math.log((1 - error) / error)
                stump = Tree()
                stump.split(0, j, at, tuple(alpha / 2 if 2 * b > a else -alpha / 2 for a, b in sides))
                stumps[m].append(stump.arrays())
            if done:
                active.discard(m)
        if not active:
            break
    return [BoostedModel(blocks.edges, 0.0, own) for own in stumps]
