"""Language identification from character n-grams.

A multinomial logistic regression reads the TF-IDF weights of hashed character
bigrams and trigrams. It is trained by follow-the-regularised-leader steps with
an elastic-net penalty, and its scores are calibrated by temperature.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.linear import Row, follow_regularised_leader, softmax, temperature
from tickwise.llm.tables import corpus_sum, mapped

UNDETERMINED = "und"
FEATURES = 1 << 15
#: Characters that are turned into n-grams at a time; longer texts go in pieces.
_PIECE = 1 << 19
_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text has a letter; fractions, raised and circled digits are none."""
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


def ngrams(text: str):
    """Hashes of the text's character bigrams and trigrams, piece by piece."""
    for start in range(0, max(1, len(text)), _PIECE):
        piece = f" {text[start:start + _PIECE + 2].lower()} "
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ (two[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
        yield np.concatenate((two, three)) >> np.uint32(17)


def _frequencies(total: np.ndarray, texts: list[str]) -> None:
    seen = np.zeros(FEATURES, bool)
    for text in texts:
        seen[:] = False
        for grams in ngrams(text):
            seen[grams] = True
        total += seen


@dataclass
class LanguageModel:
    languages: list[str]
    #: N-gram weights with the inverse document frequency folded in, one column per language.
    weights: np.ndarray
    temperature: float

    def logits(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for grams in ngrams(text):
            counts = np.bincount(grams, minlength=FEATURES) if len(grams) > 4096 else None
            total += counts @ self.weights if counts is not None else self.weights[grams].sum(0)
            n += len(grams)
        return total / n


def sample_languages(docs: DataFrame, rows: int, least: int) -> DataFrame:
    """About ``rows`` rows chosen by hash, and about ``least`` of each language that has so many.

    The languages are few enough to broadcast: a model has thousands of weights for each.
    """
    counts = [(r.language, r["count"]) for r in docs.groupBy("language").count().collect()]
    total = sum(n for _, n in counts)
    rates = docs.sparkSession.createDataFrame([(name, max(rows / total, least / n)) for name, n in counts], "language string, rate double")
    place = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 40)) / (1 << 40)
    return docs.join(F.broadcast(rates), "language").where(place < F.col("rate")).drop("rate")


def fit_language_model(
    docs: DataFrame, text: str, language: str, key: str, rows: int = 6000, least: int = 100,
) -> LanguageModel | None:
    """Learn from ``docs``, whose rows all may be learnt from; None without a labelled text.

    Document frequencies come from all of them. The regression is fitted on a
    sample of about ``rows`` documents, in which every language has about
    ``least`` documents or all that it has.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
    docs = docs.where(F.col("language").isNotNull() & (F.length("text") > 0))
    found = corpus_sum(docs.select("text"), _frequencies, FEATURES)
    idf = np.log((1 + found.max()) / (1 + found)) + 0.1

    def features(cols: dict[str, list]) -> dict[str, list]:
        out = {"language": cols["language"], "grams": [], "shares": []}
        for value in cols["text"]:
            counts = sum(np.bincount(g, minlength=FEATURES) for g in ngrams(value))
            index = np.flatnonzero(counts)
            out["grams"].append(index.astype(np.int32).tobytes())
            out["shares"].append((counts[index] / counts.sum()).astype(np.float32).tobytes())
        return out

    sample = mapped(sample_languages(docs, rows, least), features, "language string, grams binary, shares binary").collect()
    if not sample:
        return None
    languages = sorted({r.language for r in sample})
    labels = np.array([languages.index(r.language) for r in sample])
    data: list[Row] = []
    for r in sample:
        index = np.frombuffer(r.grams, np.int32)
        data.append((index, np.frombuffer(r.shares, np.float32) * idf[index] * 10))
    held = np.arange(len(data)) % 5 == 4
    fitted = follow_regularised_leader(
        [d for d, h in zip(data, held) if not h], labels[~held], len(languages), FEATURES, l1=0.02, l2=0.01, rate=1.0)
    logits = np.array([v @ fitted[i] for (i, v), h in zip(data, held) if h]).reshape(-1, len(languages))
    return LanguageModel(languages, fitted * idf[:, None] * 10, temperature(logits, labels[held]))


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the calibrated probability) to every row.

    Null texts, texts without a letter, and all texts when there is no model get
    ``und`` with score 0. The row's other columns pass through unread.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_predict(shared.value, t) for t in texts], columns=["lang_pred", "score"])

    return (docs.withColumn("_language", predict(text))
            .withColumns({c: F.col(f"_language.{c}") for c in ("lang_pred", "score")}).drop("_language"))


def _predict(model: LanguageModel | None, text: str | None) -> tuple[str, float]:
    if model is None or not text or not has_letter(text):
        return UNDETERMINED, 0.0
    chances = softmax(model.logits(text) / model.temperature)
    best = int(chances.argmax())
    return model.languages[best], float(chances[best])
