"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["price_bars", "bar_loads", "bar_csv_lines", "instruments", "model_predictions", "prediction_scores",
          "tuning_folds"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v, digits)
                         for v in rec))
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], digits: int = 6,
                     rel: float = 1e-9) -> None:
    """Same key set and values equal within a relative tolerance."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    assert len(got) == len(expected), (len(got), len(expected))
    g = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(got, cols, 12)}
    e = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(expected, cols, 12)}
    assert len(g) == len(got), "duplicate keys in result"
    assert g.keys() == e.keys(), (sorted(set(g) - set(e))[:5], sorted(set(e) - set(g))[:5])
    bad = []
    for k, grow in g.items():
        erow = e[k]
        for c, a, b in zip(cols, grow, erow):
            if isinstance(a, float) and isinstance(b, float):
                if not math.isclose(a, b, rel_tol=rel, abs_tol=10 ** -digits):
                    bad.append((k, c, a, b))
            elif a != b:
                bad.append((k, c, a, b))
    assert not bad, bad[:10]
