"""Quality rules: repetition counts and a likelihood ratio against trusted text.

Two multinomials over hashed words and word pairs are compared: one of trusted
documents, one of the whole corpus. Hashes fall into a fixed number of buckets, so
the table of log-ratios has the same size for any corpus and is looked up where a
text is read. A document's score is the mean log-ratio of its n-grams, so its length
does not matter, and a fixed threshold decides. Everything is built-in SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import stored

#: Buckets of n-gram hashes; a power of two. The ratios take four bytes each on every executor.
BUCKETS = 1 << 18
#: Ratios are summed as whole numbers of this fraction, so that the order of rows does not matter.
_UNIT = 1_000_000
_SPACES = "\t\n\x0b\x0c\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable, so that it is computed once per row."""
    return F.transform(F.array(value), body)[0]


def word_list(text: Column) -> Column:
    """Words between ASCII white space; none for null."""
    flat = F.translate(F.coalesce(text, F.lit("")), _SPACES, " " * len(_SPACES))
    return F.array_remove(F.split(flat, " "), "")


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more.

    Window hashes are sorted with their position in the low bits; neighbours
    with the same hash are repeats.
    """
    def count(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w).cast("long")))
        above = lambda x: F.call_function("shiftright", x, bits)
        marked = F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.call_function(
            "shiftleft", F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), bits).bitwiseOR(i.cast("long")))
        repeats = _let(F.sort_array(marked), lambda s: F.filter(
            s, lambda x, k: (above(x) == above(F.get(s, k - 1))) | (above(x) == above(F.get(s, k + 1)))))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        covered = F.flatten(F.transform(repeats, lambda x: F.array(*[x.bitwiseAND(mask) + j for j in range(3)])))
        return F.when(F.size(w) < 4, 0).otherwise(F.size(F.array_distinct(covered)))

    return _let(words, count)


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, " " + _SPACES, "") != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _grams(words: Column) -> Column:
    """Buckets of all words, then of all adjacent pairs."""
    bucket = lambda *x: F.xxhash64(*x).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
    return _let(words, lambda w: F.concat(
        F.transform(w, lambda x: bucket(x)), F.transform(F.slice(w, 2, F.size(w)), lambda x, i: bucket(x, F.get(w, i)))))


def log_ratios(docs: DataFrame, trusted: Column, text: str = "text", smoothing: float = 300.0) -> DataFrame:
    """Log-ratio of trusted to corpus frequency of every bucket, counted over all rows.

    Every bucket counts as if seen ``smoothing`` times more, at the corpus-wide
    share of trusted text. So a rare n-gram, which may come from the very document
    that is scored, says little. The result is one row with the array ``ratios``, in
    millionths; without trusted text all are 0.
    """
    grams = docs.select(F.explode(_grams(word_list(F.col(text)))).alias("gram"), trusted.alias("trusted"))
    counts = stored(grams.groupBy("gram").agg(
        F.count("*").alias("n"), F.count_if("trusted").alias("good")), "ngram-counts")
    total, good = counts.agg(F.sum("n"), F.sum("good")).first()
    share = good / total if good else 1.0
    ratio = F.log((F.col("good") + smoothing * share) / (F.col("n") + smoothing) / share) if good else F.lit(0.0)
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("gram")).join(counts, "gram", "left")
    pair = F.struct("gram", F.coalesce(F.round(ratio * _UNIT), F.lit(0)).cast("int").alias("ratio"))
    return stored(every.agg(F.sort_array(F.collect_list(pair))["ratio"].alias("ratios")), "ngram-ratios")


def apply_rules(
    docs: DataFrame, ratios: DataFrame, text: str = "text", *,
    threshold: float = -0.035, min_words: int = 50, max_repeated: float = 0.5,
) -> DataFrame:
    """Add counts, ``score`` and the verdict ``kept`` to every row.

    ``base_failed`` marks texts under ``min_words`` words, or with more than
    ``max_repeated`` of their words in repeated windows. Other texts are kept if
    the mean log-ratio of their n-grams reaches ``threshold``. A null or empty
    text has no words and fails. Existing columns with the added names are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    # The optimizer turns this text into one constant array before any row is read.
    table = F.split(F.lit(ratios.select(F.array_join("ratios", ",")).first()[0]), ",").cast("array<int>")
    score = _let(_grams(F.col("_words")), lambda grams: F.aggregate(
        grams, F.lit(0).cast("long"), lambda total, x: total + F.get(table, x)) / F.nullif(F.size(grams), F.lit(0)) / _UNIT)
    percent = F.lit(round(max_repeated * 100))
    return docs.withColumn("_words", word_list(value)).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(value, " " + _SPACES, "")).cast("long"),
        "n_symbols": (F.length(value) - F.length(F.translate(value, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": repeated_lines(value).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
        "score": score,
    }).drop("_words").withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > percent * F.col("n_words")),
    ).withColumn("kept", ~F.col("base_failed") & (F.coalesce("score", F.lit(0.0)) >= threshold))
