"""Merkle manifest of a dataset: one root hash that vouches for every row.

Each row is hashed to a leaf. The leaves of one tree, in the order of their keys,
are hashed in runs of ``FAN`` until one node is left, and the trees' roots are
hashed the same way to the root of the dataset. Whoever keeps only the root can
check a single row with its proof: the hashes beside its path to the root.

The trees are cut into superblocks of ``size`` neighbouring nodes. On the way up
every superblock is reduced to one node, and those nodes are cut into superblocks
again, until each tree has one. On the way down each superblock meets the outer
nodes that its rows need for their proofs, which join the hashes inside it. So no
task holds more than ``size`` rows of a tree, however large it is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import stored

FAN = 8
#: Nodes of one superblock; must be a power of ``FAN``.
BLOCK = FAN**4

_NODE = "tree long, pos long, total long, digest string"
_OUTER = "tree long, pos long, top string, before array<string>, after array<string>"


def row_digest(columns: Sequence[Column]) -> Column:
    """Hash of a row's values: ``-`` for null, else length in bytes, ``:`` and the value."""
    values = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(digests: Sequence[str], total: int, size: int) -> list[list[str]]:
    """A superblock's nodes level by level, up to its single top node.

    In a larger tree every superblock is reduced equally often. If the tree has no
    other superblock, the reduction ends as soon as one node is left.
    """
    levels, width = [list(digests)], min(total, size)
    while width > 1:
        last, width = levels[-1], -(-width // FAN)
        levels.append([_digest("".join(last[k:k + FAN])) for k in range(0, len(last), FAN)])
    return levels


def _reduced(nodes: DataFrame, size: int) -> DataFrame:
    """One node per superblock."""

    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        total = int(block["total"].iloc[0])
        top = _levels(block.sort_values("pos")["digest"].tolist(), total, size)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "total": [-(-total // size)], "digest": [top]})

    grouped = nodes.select("tree", "pos", "total", "digest").groupBy("tree", F.expr(f"pos div {size}").alias("block"))
    return stored(grouped.applyInPandas(reduce, _NODE), "manifest-nodes")


def _joined(nodes: DataFrame, outer: DataFrame, size: int, finish: Callable[..., dict], schema: str) -> DataFrame:
    """Cogroup each superblock with the outer nodes of its top node, and apply
    ``finish(row, top, before, after)`` to each row with its whole path."""

    def fold(block: pd.DataFrame, beyond: pd.DataFrame) -> pd.DataFrame:
        block, beyond = block.sort_values("pos"), beyond.iloc[0]
        levels = _levels(block["digest"].tolist(), int(block["total"].iloc[0]), size)[:-1]
        outer_before, outer_after, rows = list(beyond["before"]), list(beyond["after"]), []
        for at, row in enumerate(block.to_dict("records")):
            before, after = [], []
            for level in levels:
                run = at - at % FAN
                before.append("".join(level[run:at]))
                after.append("".join(level[at + 1:run + FAN]))
                at //= FAN
            rows.append(finish(row, beyond["top"], before + outer_before, after + outer_after))
        return pd.DataFrame(rows)

    return nodes.groupBy("tree", F.expr(f"pos div {size}").alias("block")).cogroup(
        outer.groupBy("tree", "pos")).applyInPandas(fold, schema)


def _numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Rows with ``tree`` as a number, their place ``pos`` in it, and its size ``total``.

    Rows are sorted over all tasks; only the counts of each sorted part meet in one.
    """
    parts = stored(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "manifest-leaves")
    counts = parts.groupBy(F.col(tree).alias("_tree"), F.col("part").alias("_part")).agg(
        F.count("*").alias("n"), F.min("row").alias("first"))
    one = Window.partitionBy("_tree")
    counts = counts.select(
        "_tree", "_part", (F.dense_rank().over(Window.orderBy("_tree")) - 1).cast("long").alias("number"),
        F.sum("n").over(one).alias("total"),
        (F.sum("n").over(one.orderBy("_part")) - F.col("n") - F.col("first")).alias("shift"))
    same = F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part"))
    return parts.join(counts, same).withColumn("pos", F.col("row") + F.col("shift")).withColumn("tree", F.col("number"))


def dataset_manifest(
    docs: DataFrame, columns: Sequence[str], key: str = "doc_id", tree: str = "lang",
    received: Mapping[str, str] | None = None, size: int = BLOCK,
) -> DataFrame:
    """Hash ``columns`` of every row into a tree per value of ``tree``, and check a received copy.

    ``received`` names, for some columns, the columns that hold the copy's values.
    Returns for each row its key; ``leaf``; ``subroot``, the root of its tree;
    ``root``; ``proof_sha256``, the hash of all hashes of its proof; ``folded_root``,
    the root that the received values and the proof lead to; and ``verified``,
    whether that is the root.

    Leaves are ordered by key, null first, and by hash where keys are equal; a null
    ``tree`` makes the first tree. Repeated rows are leaves of their own. The values
    of ``tree`` should be few, as languages are. An empty table gives no rows.
    """
    copy = [F.col((received or {}).get(c, c)) for c in columns]
    leaves = _numbered(docs.select(
        F.col(key).alias("key"), F.col(key).cast("string").alias("name"), F.col(tree).alias("group"), row_digest([F.col(c) for c in columns]).alias("digest"),
        row_digest(copy).alias("received")), "group", ["key", "digest"]).select(
            "name", "tree", "pos", "total", "digest", "received")

    def climb(nodes: DataFrame) -> list[DataFrame]:
        """The nodes of each stage; the last has one per tree."""
        stages = [nodes, _reduced(nodes, size)]
        while stages[-1].where("total > 1").limit(1).count():
            stages.append(_reduced(stages[-1], size))
        return stages

    def descend(stages: list[DataFrame], outer: DataFrame) -> DataFrame:
        """Proofs of the first stage's superblocks."""
        def proof(row: dict, top: str, before: list[str], after: list[str]) -> dict:
            return {"tree": row["tree"], "pos": row["pos"], "top": top, "before": before, "after": after}
        for nodes in reversed(stages[1:-1]):
            outer = _joined(nodes, outer, size, proof, _OUTER)
        return outer

    trees = climb(leaves)
    nothing = F.array().cast("array<string>")
    subroots = trees[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), "digest").withColumn(
        "total", F.count("*").over(Window.partitionBy("tree")))
    forest = climb(subroots)
    top = forest[-1].select("tree", "pos", F.col("digest").alias("top"), nothing.alias("before"), nothing.alias("after"))

    def below(row: dict, top: str, before: list[str], after: list[str]) -> dict:
        return {"tree": row["pos"], "pos": 0, "top": row["digest"] + top, "before": before, "after": after}

    outer = descend(trees, _joined(subroots, descend(forest, top), size, below, _OUTER))

    def judge(row: dict, tops: str, before: list[str], after: list[str]) -> dict:
        subroot, root = tops[:64], tops[64:]
        folded = row["received"]
        for left, right in zip(before, after):
            folded = _digest(left + folded + right)
        return {"name": row["name"], "leaf": row["digest"], "subroot": subroot, "root": root,
                "proof_sha256": _digest("".join(left + right for left, right in zip(before, after))),
                "folded_root": folded, "verified": folded == root}

    judged = _joined(leaves, outer, size, judge, "name string, leaf string, subroot string, root string, "
                     "proof_sha256 string, folded_root string, verified boolean")
    return judged.select(F.col("name").cast(docs.schema[key].dataType).alias(key), *judged.columns[1:])
