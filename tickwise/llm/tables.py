"""Helpers shared by the corpus operators: scratch tables, samples, corpus-wide sums."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.workspace import run_dir

#: Cells of one array piece that travels through a shuffle as a single row.
_PIECE = 1 << 17
#: Partial arrays that one task adds up.
_FAN_IN = 64
#: Rows whose Python objects a worker holds at a time.
_ROWS = 1000


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for k in range(0, batch.num_rows, _ROWS):
            yield batch.slice(k, _ROWS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column | str, folds: int) -> Column:
    """``crc32`` of the key as text, modulo ``folds``: a stable held-out split."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % folds


def sample_by_hash(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The rows with the ``rows`` smallest key hashes: a repeatable, bounded sample.

    Only hashes are ranked; the sample itself is a filter on ``df``. Rows that
    share the last key all stay.
    """
    hashed = F.xxhash64(key)
    last = df.select(hashed.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(hashed <= F.lit(last)) if last is not None else df.limit(0)


def corpus_sum(
    texts: DataFrame, add: Callable[[np.ndarray, list[str]], None], cells: int,
) -> np.ndarray:
    """Sum an array of fixed size over every text of a one-column DataFrame.

    ``add(total, texts)`` adds a batch into a task's own array. The partial
    arrays are added up in a tree of shuffles, so no task receives more than
    ``_FAN_IN`` of them and only the final array reaches the driver.
    """

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total, seen = np.zeros(cells, np.float32), False
        for batch in slices(batches):
            seen = True
            add(total, [t for t in batch.column(0).to_pylist() if t])
        if seen:
            task = TaskContext.get().partitionId()
            for k in range(0, cells, _PIECE):
                yield pa.RecordBatch.from_pydict({
                    "piece": pa.array([k], pa.int64()), "node": pa.array([task], pa.int64()),
                    "sums": pa.array([total[k:k + _PIECE].tobytes()], pa.binary())})

    def merge(group: pa.Table) -> pa.Table:
        total = np.zeros(len(group["sums"][0].as_py()) // 4, np.float64)
        for part in group["sums"]:
            total += np.frombuffer(part.as_py(), np.float32)
        return pa.table({"piece": group["piece"][:1], "node": group["node"][:1],
                         "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    schema = "piece long, node long, sums binary"
    nodes = texts.rdd.getNumPartitions()
    sums = texts.mapInArrow(partials, schema)
    while nodes > 1:
        nodes = -(-nodes // _FAN_IN)
        sums = (sums.withColumn("node", F.col("node") % nodes)
                .groupBy("piece", "node").applyInArrow(merge, schema))
    total = np.zeros(cells, np.float32)
    for row in sums.collect():
        part = np.frombuffer(row.sums, np.float32)
        total[row.piece:row.piece + len(part)] += part
    return total


def mapped(df: DataFrame, rows: Callable[[dict[str, list]], dict[str, Iterable]], schema: str) -> DataFrame:
    """Apply a function of column lists to each Arrow batch of ``df``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict(rows(batch.to_pydict()), schema=arrow)

    return df.mapInArrow(run, schema)
