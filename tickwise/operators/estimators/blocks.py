"""Training rows packed into blocks, so that one pass serves the models of all folds.

Cross-validation fits the same kind of model on every fold's complement. All those
models, and the one on all rows, are fitted together here: each pass over the rows
adds up what every model needs, and only the sums, whose size does not depend on
the number of rows, reach the driver. ``held_out`` names the fold each model must
not see; ``None`` stands for none.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import workspace

# Tasks get this module's functions with their own; workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows of one block.
BLOCK_ROWS = 4096
#: Values of a feature fall into so many quantile bins; trees split between bins.
BINS = 64
#: Partial sums that one task, or the driver, adds up.
_FAN_IN = 64
#: Bytes of a row group in a stored table of blocks.
_GROUP_BYTES = 16 << 20
_SCHEMA = "block long, x binary, bins binary, label binary, fold binary, score binary"


@dataclass
class Block:
    """Rows as arrays: features, their bins, labels, folds (-1: none) and scores that a learner keeps.

    ``parts`` has number and rows of each stored block that this one joins.
    """

    number: int
    x: np.ndarray
    bins: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    score: np.ndarray
    parts: list[tuple[int, int]] = field(default_factory=list)

    def __post_init__(self):
        self.parts = self.parts or [(self.number, len(self.label))]

    def seen(self, held_out: Sequence[int | None]) -> np.ndarray:
        """Which rows each model is fitted on, one column per model."""
        return self.fold[:, None] != np.array([-2 if k is None else k for k in held_out])


def _unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Block]:
    """The blocks one by one. Their arrays lie in the batch itself, so a batch is never held twice."""
    for batch in batches:
        for k, number in enumerate(batch["block"].to_pylist()):
            x, bins, label, fold, score = (
                np.frombuffer(batch[name][k].as_buffer(), kind)
                for name, kind in (("x", float), ("bins", np.uint8), ("label", float), ("fold", np.int32), ("score", np.float32)))
            yield Block(number, x.reshape(-1, width), bins.reshape(-1, width), label, fold, score)


def joined(blocks: Iterator[Block], count: int) -> Iterator[Block]:
    """Every ``count`` blocks as one."""
    for group in batched(blocks, count):
        yield group[0] if len(group) == 1 else Block(
            group[0].number, *[np.concatenate([getattr(b, name) for b in group]) for name in ("x", "bins", "label", "fold", "score")],
            [part for b in group for part in b.parts])


def _packed(block: Block) -> dict:
    return {"block": block.number, "x": block.x.tobytes(), "bins": block.bins.tobytes(), "label": block.label.tobytes(),
            "fold": block.fold.tobytes(), "score": block.score.tobytes()}


class Blocks:
    """A stored table of blocks, with the bin edges of every feature."""

    def __init__(self, df: DataFrame, edges: np.ndarray, rows: int, tasks: int):
        self.df, self.edges, self.rows, self.tasks, self.width = df, edges, rows, tasks, len(edges)
        self._scales: tuple[np.ndarray, np.ndarray] | None = None

    def scales(self) -> tuple[np.ndarray, np.ndarray]:
        """Mean and deviation of every feature; 1 stands for the deviation of a constant."""
        if self._scales is None:
            center = self.total(lambda b: b.x.sum(0)) / self.rows
            spread = np.sqrt(self.total(lambda b: ((b.x - center) ** 2).sum(0)) / self.rows)
            self._scales = center, np.where(spread > 0, spread, 1.0)
        return self._scales

    def binned(self) -> DataFrame:
        """The table without the exact values of the features, which trees do not read."""
        return self.df.withColumn("x", F.lit(bytearray()))

    def total(self, add: Callable[[Block], np.ndarray], binned: bool = False, together: int = 1,
              fan_in: int = _FAN_IN) -> np.ndarray:
        """The sum of ``add(block)``, an array of fixed shape, over all blocks.

        ``together`` blocks are joined before they are added, which pays when the array is larger than a block.
        Partial sums of many tasks are added up in stages, so no task, nor the driver, receives
        more than ``fan_in`` of them.
        """
        width = self.width

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            total = None
            for block in joined(_unpacked(batches, width), together):
                total = add(block) if total is None else total + add(block)
            if total is not None:
                yield pa.RecordBatch.from_pydict({
                    "node": [TaskContext.get().partitionId()], "shape": [list(total.shape)],
                    "sums": [total.astype(np.float64).tobytes()]})

        def merge(group: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(part.as_py()) for part in group["sums"])
            return pa.table({"node": group["node"][:1], "shape": group["shape"][:1], "sums": [total.tobytes()]})

        schema, nodes = "node long, shape array<long>, sums binary", self.tasks
        sums = (self.binned() if binned else self.df).mapInArrow(partial, schema)
        while nodes > fan_in:
            nodes = -(-nodes // fan_in)
            sums = sums.withColumn("node", F.col("node") % nodes).groupBy("node").applyInArrow(merge, schema)
        parts = sums.toArrow()
        return sum(np.frombuffer(part.as_py()) for part in parts["sums"]).reshape(parts["shape"][0].as_py())

    def with_scores(self, score: Callable[[Block], np.ndarray]) -> Blocks:
        """The same rows, as bins only, with new scores; stored so that later passes start from them."""
        width = self.width

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _unpacked(batches, width):
                block.score = score(block).astype(np.float32)
                yield pa.RecordBatch.from_pylist([_packed(block)])

        return Blocks(_stored(self.binned().mapInArrow(scored, _SCHEMA)), self.edges, self.rows, self.tasks)


def _stored(df: DataFrame) -> DataFrame:
    """Write blocks and read them back; they stay on disk, so a pass holds only the blocks it is at.

    A reader takes up to a whole row group at once, and blocks are large: hence small groups. The
    writer looks at a group's size after each few blocks; by default it would let a hundred pass first.
    """
    path = workspace.run_dir(df.sparkSession, "training-blocks")
    df.write.options(**{"parquet.block.size": _GROUP_BYTES, "parquet.page.size.row.check.min": 4,
                        "parquet.page.size.row.check.max": 4}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def to_bins(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin of every value: the number of its feature's edges below it."""
    bins = np.empty((len(x), len(edges)), np.uint8)
    for j, edge in enumerate(edges):
        bins[:, j] = np.searchsorted(edge, x[:, j])
    return bins


def bin_edges(rows: DataFrame) -> np.ndarray:
    """Quantiles of every one of the ``features`` (a vector), between which its bins lie."""
    rows = rows.select(vector_to_array("features").alias("x"))
    width = (rows.select(F.size("x").alias("d")).first() or [0])[0]
    probes = [k / BINS for k in range(1, BINS)]
    cuts = rows.agg(*[F.percentile_approx(F.col("x")[j], probes, 1000) for j in range(width)]).first() if width else []
    return np.array(cuts, float).reshape(-1, BINS - 1)


def pack(rows: DataFrame, edges: np.ndarray | None = None, exact: bool = True) -> Blocks:
    """Pack rows with ``features`` (a vector), ``label`` and, if there is one, ``fold``.

    Bins are parted at quantiles of these rows, or at ``edges``. Without ``exact`` only the
    bins are stored, a fifth of the size; learners of trees need no more.
    """
    edges = bin_edges(rows) if edges is None else edges
    fold = F.coalesce("fold", F.lit(-1)) if "fold" in rows.columns else F.lit(-1)
    rows = rows.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("label"),
                       fold.cast("int").alias("fold"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, made, waiting, size = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting)
            x = np.concatenate([c.flatten().to_numpy() for c in table["x"].chunks]).reshape(len(table), -1)
            return pa.RecordBatch.from_pylist([_packed(Block(
                (task << 32) + made, x if exact else x[:0], to_bins(x, edges), table["label"].to_numpy(), table["fold"].to_numpy(),
                np.empty(0, np.float32)))])

        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK_ROWS):
                piece = batch.slice(k, BLOCK_ROWS)
                if size + piece.num_rows > BLOCK_ROWS:
                    yield block()
                    made, waiting, size = made + 1, [], 0
                waiting.append(piece)
                size += piece.num_rows
        if waiting:
            yield block()

    df = _stored(rows.mapInArrow(blocks, _SCHEMA))
    count = df.agg(F.coalesce(F.sum(F.octet_length("fold")), F.lit(0))).first()[0] // 4
    return Blocks(df, edges, count, df.rdd.getNumPartitions())


class FittedModel:
    """A model that labels the ``features`` of a DataFrame through its ``predict(x)``."""

    def predict(self, x: np.ndarray) -> np.ndarray:
        """0.0 or 1.0 for every row of a matrix of features."""
        raise NotImplementedError

    def of_block(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """The same for some rows of a block, whose bins are those that the model was fitted on."""
        return self.predict(block.x[rows])

    def transform(self, df: DataFrame) -> DataFrame:
        sent = df.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def label(x):
            import pandas as pd

            return pd.Series(sent.value.predict(np.stack(x.to_numpy())) if len(x) else np.empty(0))

        return df.withColumn("prediction", label(vector_to_array("features")))


class OnBlocks:
    """Estimator that packs its training rows, as bins only unless ``exact``, and fits one model on all of them."""

    def __init__(self, fit: Callable[[Blocks, Sequence[int | None]], list], exact: bool = True):
        self.fit_folds, self.exact = fit, exact

    def fit(self, train: DataFrame):
        return self.fit_folds(pack(train, exact=self.exact), [None])[0]


def squared_errors(blocks: Blocks, models: Sequence, held_out: Sequence[int | None]) -> list[tuple[int, float | None]]:
    """Rows and mean squared error of each model: on its held-out fold, or on all rows if it has none.

    Trees need only bins, so for them the blocks may lack exact values.
    """

    def errors(block: Block) -> np.ndarray:
        found = np.zeros((len(models), 2))
        for m, (model, k) in enumerate(zip(models, held_out)):
            rows = np.ones(len(block.fold), bool) if k is None else block.fold == k
            if rows.any() and model is not None:
                guess = getattr(model, "of_block", lambda block, rows: model.predict(block.x[rows]))
                found[m] = rows.sum(), ((block.label[rows] - guess(block, rows)) ** 2).sum()
        return found

    return [(int(n), float(s / n) if n else None) for n, s in blocks.total(errors)]
