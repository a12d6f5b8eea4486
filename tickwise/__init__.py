"""tickwise: market bar analytics on Spark.

Ingests vendor price bars, derives technical indicators per symbol, labels
buy and sell states from a moving-average crossover, trains and compares
models that predict those states, and reports the returns of following them.
Every step is a Spark DataFrame or Spark ML job; see README.md.
"""

__all__ = ["schema", "workspace"]
