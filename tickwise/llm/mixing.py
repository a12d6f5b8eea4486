"""Source mixing: whole copies of documents that meet a word target per source.

Each source has a target; its documents all get the same expected number of
copies, target / size. The whole part is certain. The fractional parts are
rounded in pairs: two documents exchange probability, weighted by their sizes so
that the expected words stay the same, until one of them is settled. Each group
of documents leaves at most one unsettled; those meet again in the next level of
a tree until one per source is left, which is rounded by a coin. The words taken
therefore miss a target by less than one document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import stored
from tickwise.llm.target_ratio import word_list

#: Documents that are rounded together in one task.
_GROUP = 4096


def source_targets(
    sizes: list[tuple[str | None, int]], weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5, most: float = 2.0,
) -> dict[str | None, float]:
    """Words to take per source.

    Sources in code-point order, null last, take the ``weights`` in turn and
    split ``share`` times all words by them. No source gets more than ``most``
    times its own words; the excess goes to the others by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {s: weights[k % len(weights)] for k, (s, _) in enumerate(ordered)}
    left, open_sizes, targets = share * sum(n for _, n in ordered), dict(ordered), {}
    while open_sizes:
        unit = left / sum(weight[s] for s in open_sizes)
        full = {s: most * n for s, n in open_sizes.items() if unit * weight[s] > most * n}
        if not full:
            return targets | {s: unit * weight[s] for s in open_sizes}
        targets |= full
        left -= sum(full.values())
        open_sizes = {s: n for s, n in open_sizes.items() if s not in full}
    return targets


def round_in_pairs(chance: np.ndarray, size: np.ndarray, coins: np.ndarray) -> np.ndarray:
    """Settle all but at most one chance at 0 or 1, keeping ``chance @ size``."""
    chance = chance.copy()
    held = -1
    for k in range(len(chance)):
        if not 1e-9 < chance[k] < 1 - 1e-9:
            chance[k] = round(chance[k])
            continue
        if held < 0:
            held = k
            continue
        a, b = held, k
        up = min((1 - chance[a]) * size[a], chance[b] * size[b])
        down = min(chance[a] * size[a], (1 - chance[b]) * size[b])
        move = up if coins[k] * (up + down) < down else -down
        chance[a] += move / size[a]
        chance[b] -= move / size[b]
        for j in (a, b):
            if chance[j] < 1e-9 or chance[j] > 1 - 1e-9:
                chance[j] = round(chance[j])
        held = next((j for j in (a, b) if 0 < chance[j] < 1), -1)
    return chance


def _settle(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["size", "coin", "doc"], ascending=[False, True, True])
    group["chance"] = round_in_pairs(group["chance"].to_numpy(), group["size"].to_numpy(float), group["coin"].to_numpy())
    return group


def mix_sources(
    docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", *,
    weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 11,
) -> DataFrame:
    """How many words the mix takes from each row, in whole copies of its text.

    One row per input row: key, source, ``size`` (words), ``source_size``,
    ``target`` (of the source) and ``taken`` (a multiple of the size). Chance
    comes from the key and ``seed``, so reruns agree. Null texts and texts
    without words have size 0 and are not taken; a null source is a source.
    Rows that repeat a key are rounded separately.
    """
    rows = stored(docs.select(
        docs[key].alias("doc"), docs[source].alias("source"), F.size(word_list(docs[text])).cast("long").alias("size")),
        "mixing-sizes")
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    found = [(r.source, r.source_size, r.n) for r in sums.collect()]
    targets = source_targets([(s, n) for s, n, _ in found], weights, share, most)
    plan = docs.sparkSession.createDataFrame(
        [(s, n, float(targets[s])) for s, n, _ in found], f"source {dict(rows.dtypes)['source']}, source_size long, target double")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (rows.withColumnRenamed("source", "own").join(F.broadcast(plan), F.col("own").eqNullSafe(plan["source"])).drop("own")
            .withColumn("whole", F.when(F.col("size") > 0, F.floor(rate + 1e-12)).otherwise(0))
            .withColumn("chance", F.when(F.col("size") > 0, F.greatest(rate - F.col("whole"), F.lit(0.0))).otherwise(0.0))
            .withColumn("mark", F.xxhash64("doc", "size", F.lit(seed)))
            .withColumn("coin", F.pmod("mark", F.lit(1 << 30)) / (1 << 30)))
    nodes = -(-max((n for *_, n in found), default=0) // _GROUP)
    settled = None
    while True:
        rows = rows.withColumn("node", F.pmod(F.shiftright("mark", 30), F.lit(max(1, nodes))))
        level = stored(rows.groupBy("source", "node").applyInPandas(_settle, rows.schema), "mixing-level")
        last = nodes <= 1
        done = level if last else level.where(F.col("chance").isin(0.0, 1.0))
        settled = done if settled is None else settled.unionByName(done)
        if last:
            break
        rows, nodes = level.where(~F.col("chance").isin(0.0, 1.0)), -(-nodes // _GROUP)
    copies = F.col("whole") + F.when(F.col("coin") < F.col("chance"), 1).otherwise(0)
    return settled.select(
        F.col("doc").alias(key), F.col("source").alias(source), "size", "source_size", "target",
        (copies * F.col("size")).cast("long").alias("taken"))
