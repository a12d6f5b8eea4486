"""Quality classifier on word vectors learnt from the corpus itself.

Every word has a sparse random index vector. A word's vector is the sum of the
index vectors of its neighbours over the whole corpus, so words used alike get
like vectors. A document is the mean of its words' vectors, and a small network
with one hidden layer maps it to a probability, calibrated by temperature.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.linear import softmax, temperature
from tickwise.llm.tables import corpus_sum, mapped, sample_by_hash

#: Hashed vocabulary and vector length.
WORDS, SIZE = 1 << 15, 32
#: Words that are turned into vectors at a time.
_PIECE = 1 << 16


class _WordIds(dict):
    """Buckets of words, remembered up to a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        bucket = self[word] = crc32(word) % WORDS
        return bucket


_ids = _WordIds()


def word_ids(text: str) -> np.ndarray:
    words = text.encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(_ids.__getitem__, words), np.int64, len(words))


def index_vectors(seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Two places and signs per word bucket; all other entries are zero."""
    draw = np.random.default_rng(seed)
    return draw.integers(0, SIZE, (2, WORDS)), draw.choice([-1.0, 1.0], (2, WORDS)).astype(np.float32)


def _add_contexts(total: np.ndarray, texts: list[str]) -> None:
    places, signs = index_vectors()
    pending, n = [], 0
    for k, text in enumerate(texts):
        pending += [word_ids(text), np.array([-1])]
        n += len(pending[-2])
        if n < 8 * _PIECE and k + 1 < len(texts):
            continue
        ids = np.concatenate(pending)
        pending, n = [], 0
        for start in range(0, len(ids), 8 * _PIECE):
            left, right = ids[start:start + 8 * _PIECE], ids[start + 1:start + 8 * _PIECE + 1]
            left = left[:len(right)]
            both = (left >= 0) & (right >= 0)
            left, right = left[both], right[both]
            for word, other in ((left, right), (right, left)):
                for place, sign in zip(places, signs):
                    total += np.bincount(word * SIZE + place[other], sign[other], WORDS * SIZE).astype(np.float32)


def train_word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit context vectors of all word buckets, summed over every text."""
    vectors = corpus_sum(docs.select(text), _add_contexts, WORDS * SIZE).reshape(WORDS, SIZE)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, its length and the log of the text's; zeros for a text without words."""
    ids = word_ids(text or "")
    total = np.zeros(SIZE + 2, np.float32)
    for start in range(0, len(ids), _PIECE):
        total[:SIZE] += vectors[ids[start:start + _PIECE]].sum(0)
    total[:SIZE] /= max(len(ids), 1)
    total[SIZE] = np.sqrt((total[:SIZE] ** 2).sum())
    total[SIZE + 1] = np.log1p(len(ids)) / 10
    return total


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, texts: list[str | None]) -> np.ndarray:
        x = np.array([pooled(t, self.vectors) for t in texts]).reshape(-1, SIZE + 2)
        return softmax(self.logits(x) / self.temperature)[:, 1]


def fit_network(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, hidden: int = 24, epochs: int = 60) -> QualityModel:
    """Train on four fifths of the rows by Adam, set the temperature on the rest."""
    draw = np.random.default_rng(3)
    held = np.arange(len(y)) % 5 == 4
    a, b = x[~held], y[~held]
    model = QualityModel(vectors, x.mean(0), x.std(0) + 1e-4, [
        draw.normal(0, 0.15, (x.shape[1], hidden)), np.zeros(hidden), draw.normal(0, 0.15, (hidden, 2)), np.zeros(2)])
    first, second, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        order = draw.permutation(len(b))
        for rows in np.array_split(order, max(1, len(order) // 64)):
            z = (a[rows] - model.mean) / model.scale
            h = np.tanh(z @ model.layers[0] + model.layers[1])
            error = softmax(h @ model.layers[2] + model.layers[3])
            error[np.arange(len(rows)), b[rows]] -= 1
            error /= max(len(rows), 1)
            back = error @ model.layers[2].T * (1 - h * h)
            step += 1
            for k, g in enumerate((z.T @ back, back.sum(0), h.T @ error, error.sum(0))):
                g = g + 1e-4 * model.layers[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                model.layers[k] -= 0.004 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    model.temperature = temperature(model.logits(x[held]), y[held])
    return model


def fit_quality_model(
    docs: DataFrame, labelled: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", rows: int = 20_000,
) -> QualityModel | None:
    """Word vectors from all of ``docs``, the network from labelled documents.

    ``labelled`` has a key and a 0/1 label; rows without either are left out.
    The ``rows`` labels with the smallest key hashes are used. None if no label
    meets a document.
    """
    vectors = train_word_vectors(docs, text)
    labelled = labelled.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    chosen = F.broadcast(sample_by_hash(labelled, "key", rows))
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(cols: dict[str, list]) -> dict[str, list]:
        return {"label": cols["label"], "x": [pooled(t, shared.value).tobytes() for t in cols["text"]]}

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key").select("text", "label")
    found = mapped(texts, features, "label int, x binary").collect()
    if not found:
        return None
    found.sort(key=lambda r: crc32(r.x))
    return fit_network(np.array([np.frombuffer(r.x, np.float32) for r in found]), np.array([r.label for r in found]), vectors)


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted`` to every row.

    A null text counts as empty. Without a model every score is 0.5. Existing
    columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(list(texts)) if shared.value else np.full(len(texts), 0.5))

    return docs.withColumn("score", score(text)).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
