"""Toxicity detection by a chain of linear classifiers.

Categories are predicted in a fixed order. Each category has a logistic
regression over hashed words, and every later model also reads the probabilities
of the earlier categories. For training, those probabilities come from models
that did not see the row (out-of-fold predictions), as they will at scoring time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.linear import Row, follow_regularised_leader, softmax
from tickwise.llm.tables import mapped, sample_by_hash

FEATURES = 1 << 18
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    """Distinct words of letters, in lower case."""
    return set(_WORD.findall((text or "").lower()))


def _feature(word: str) -> int:
    return crc32(word.encode("utf-8", "surrogatepass")) % FEATURES


@dataclass
class ToxicityModel:
    categories: list[str]
    #: Per category: weight of each feature that has one, bias, weights of the earlier categories.
    chain: list[tuple[dict[int, float], float, np.ndarray]]

    def chances(self, text: str | None) -> list[float]:
        features = {_feature(w) for w in words_of(text)} & self.known
        earlier: list[float] = []
        for weights, bias, links in self.chain:
            logit = bias + sum(weights.get(f, 0.0) for f in features) + float(links @ np.array(earlier))
            earlier.append(float(1 / (1 + np.exp(-np.clip(logit, -40, 40)))))
        return earlier

    def __post_init__(self) -> None:
        self.known = {f for weights, _, _ in self.chain for f in weights}


def fit_chain(rows: list[np.ndarray], labels: np.ndarray, categories: list[str], folds: int = 4) -> ToxicityModel:
    """Fit the chain on rows of feature indices and a 0/1 label per category.

    Features seen in fewer than four rows are left out. The columns after the
    word features hold a constant and the earlier categories' probabilities.
    """
    seen = np.bincount(np.concatenate(rows), minlength=FEATURES) if rows else np.zeros(FEATURES)
    place = np.full(FEATURES, -1)
    used = np.flatnonzero(seen >= 4)
    place[used] = np.arange(len(used))
    n, words = len(used), [place[r][place[r] >= 0] for r in rows]
    fold = np.arange(len(rows)) % folds
    earlier = np.zeros((len(rows), 0))

    def fit(which: np.ndarray, data: list[Row], y: np.ndarray) -> np.ndarray:
        w = follow_regularised_leader([data[k] for k in which], y[which], 2, n + 1 + len(categories), l1=1.0, l2=0.1, epochs=3)
        return w[:, 1] - w[:, 0]

    chain = []
    for c in range(len(categories)):
        data = [(np.concatenate((w, np.arange(n, n + 1 + c))), np.concatenate((np.ones(len(w) + 1), e)))
                for w, e in zip(words, earlier)]
        y = labels[:, c]
        unseen = np.zeros(len(rows))
        for f in range(folds):
            w = fit(np.flatnonzero(fold != f), data, y)
            for k in np.flatnonzero(fold == f):
                unseen[k] = softmax(np.array([0.0, data[k][1] @ w[data[k][0]]]))[1]
        w = fit(np.arange(len(rows)), data, y)
        chain.append(({int(used[k]): float(w[k]) for k in np.flatnonzero(w[:n])}, float(w[n]), w[n + 1:n + 1 + c]))
        earlier = np.column_stack((earlier, unseen))
    return ToxicityModel(categories, chain)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, categories: dict[str, Column], text: str = "text", key: str = "doc_id",
    rows: int = 8000,
) -> ToxicityModel | None:
    """Learn from the ``rows`` labelled documents with the smallest key hashes.

    ``categories`` maps each category, in chain order, to a boolean expression
    over ``labels``; rows where one is null are left out. None without any row.
    """
    names = list(categories)
    labelled = labels.select(F.col(key).alias("key"), F.array(
        *[c.cast("int") for c in categories.values()]).alias("label")).where("key is not null and not exists(label, x -> x is null)")
    chosen = F.broadcast(sample_by_hash(labelled, "key", rows))

    def features(cols: dict[str, list]) -> dict[str, list]:
        found = [np.array(sorted(_feature(w) for w in words_of(t)), np.int32).tobytes() for t in cols["text"]]
        return {"key": cols["key"], "label": cols["label"], "words": found}

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key")
    kind = dict(texts.dtypes)["key"]
    found = mapped(texts, features, f"key {kind}, label array<int>, words binary").collect()
    if not found:
        return None
    found.sort(key=lambda r: (crc32(str(r.key).encode()), r.words))
    return fit_chain([np.frombuffer(r.words, np.int32) for r in found], np.array([r.label for r in found]), names)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """Add one probability column per category, named after it, to every row.

    Null and empty texts are scored as texts without words. Without a model no
    column is added. Existing columns with these names are replaced.
    """
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.chances(t) for t in texts])

    return (docs.withColumn("_chances", score(text))
            .withColumns({c: F.col("_chances")[k] for k, c in enumerate(model.categories)}).drop("_chances"))
