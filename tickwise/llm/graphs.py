"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges ``(a, b)`` with one node of its component.

    Each round hooks every node to its smallest neighbour and contracts the
    graph, which at least halves it; the hooks are then followed backwards.
    Returns ``node`` and ``component``. Loops and repeated edges do no harm.
    """
    hooks = []
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("to")), "component-hooks")
        hooks.append(hook)
        end = lambda name: hook.select(F.col("node").alias(name), F.col("to").alias(f"{name}_to"))
        edges = stored(
            edges.join(end("a"), "a").join(end("b"), "b").where("a_to != b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "component-edges")
        if edges.isEmpty():
            break
    labels = hooks.pop().select("node", F.col("to").alias("component"))
    while hooks:
        labels = (hooks.pop().join(labels.withColumnRenamed("node", "to"), "to", "left")
                  .select("node", F.coalesce("component", "to").alias("component")))
    return labels
