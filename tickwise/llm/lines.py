"""Removal of line runs that an earlier document, or the same one, already has.

Lines become ids, and a suffix array over the id sequences is built by prefix
doubling: in each round a suffix is ranked by its own rank and the rank of the
suffix ``2^k`` lines on. Only lines that occur twice or more take part, so the
text itself stays where it is. Suffixes that share their first m lines form a
longest-common-prefix interval of the array. A run of m lines is therefore a
repeat exactly where its interval holds an earlier position, and the array need
be sorted no deeper than the shortest run worth removing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import stored
from tickwise.llm.target_ratio import word_list


def _row(key: str, text: str) -> Column:
    """Identity of a document row: its key and a hash of its text."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("mark"))


def _ranked(lines: DataFrame, rounds: int) -> DataFrame:
    """Add ``ranks``: the place of each suffix among those with the same first
    line, when 1, 2, 4 ... lines are compared. Equal places mean equal lines."""
    lines = lines.withColumn("rank", F.lit(0).cast("long")).withColumn("ranks", F.array("rank"))
    for k in range(rounds):
        ahead = F.lead(F.struct("line", "id", "rank"), 1 << k).over(Window.partitionBy("doc").orderBy("line"))
        lines = stored(lines.withColumn("next", ahead).withColumn(
            "next", F.when(F.col("next.line") == F.col("line") + (1 << k), F.struct("next.id", "next.rank"))), "line-suffixes")
        pairs = lines.groupBy("id", "rank", "next").count()
        before = Window.partitionBy("id", "rank").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
        pairs = pairs.withColumn("smaller", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
        pairs = pairs.select(F.col("id").alias("i"), F.col("rank").alias("r"), F.col("next").alias("n"), "smaller")
        same = (F.col("id") == F.col("i")) & (F.col("rank") == F.col("r")) & F.col("next").eqNullSafe(F.col("n"))
        lines = (lines.join(pairs, same).withColumn("rank", F.col("rank") + F.col("smaller"))
                 .withColumn("ranks", F.concat("ranks", F.array("rank"))).drop("i", "r", "n", "smaller", "next"))
    return lines


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 10) -> DataFrame:
    """Lines to remove: ``doc`` (the row's identity) and ``gone``, sorted line indices."""
    split = docs.select(_row(key, text).alias("doc"), F.posexplode(F.split(text, "\n")).alias("at", "value"))
    split = split.select("doc", "at", F.struct(F.xxhash64("value").alias("a"), F.hash("value").alias("b")).alias("id"),
                         F.size(word_list(F.col("value"))).alias("words")).where("words > 0").distinct()
    split = stored(split, "line-ids")
    common = split.groupBy("id").count().where("count > 1").select("id")
    in_order = Window.partitionBy("doc").orderBy("at")
    numbered = split.withColumn("line", F.row_number().over(in_order)).withColumn("total", F.sum("words").over(in_order))
    lines = _ranked(numbered.join(common, "id", "left_semi"), max(1, min_words).bit_length())

    # The shortest runs with enough words, from each line on and up to each line.
    # Longer repeated runs are unions of these.
    ahead = F.collect_list(F.struct("line", "at", "words", "total", "id", "ranks")).over(
        Window.partitionBy("doc").orderBy("line").rowsBetween(0, max(1, min_words)))
    runs = lines.withColumn("ahead", ahead).withColumn("last", F.explode(F.filter("ahead", lambda x, k: (
        (x.line == F.col("line") + k) & (x.total - F.col("total") + F.col("words") >= min_words)
        & ((x.total - F.col("total") < min_words) | (x.total - x.words - F.col("total") + F.col("words") < min_words))))))
    length = F.col("last.line") - F.col("line") + 1
    level = F.length(F.bin(length.cast("long"))) - 1
    tail = F.get("ahead", length - F.call_function("shiftleft", F.lit(1), level))
    interval = F.struct(length.alias("length"), F.col("id").alias("id"), F.get("ranks", level).alias("rank"),
                        tail["id"].alias("tail"), F.get(tail["ranks"], level).alias("tail_rank"))
    runs = stored(runs.select(
        interval.alias("interval"), F.struct(F.col("doc.key").isNull().alias("last"), "doc", "at").alias("place"),
        F.col("last.at").alias("end")), "line-runs")
    first = runs.groupBy("interval").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = runs.join(first, "interval").where("place > first")
    return later.select("place.doc", F.explode(F.sequence("place.at", "end")).alias("at")).groupBy("doc").agg(
        F.sort_array(F.collect_set("at")).alias("gone"))


def _without(lines: Column, gone: Column) -> Column:
    """The lines between the removed ones, in time linear in their number."""
    edge = lambda k: F.when(k < F.size(gone), F.get(gone, k)).otherwise(F.size(lines))
    start = lambda k: F.when(k > 0, F.get(gone, k - 1) + 1).otherwise(0)
    return F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(gone)), lambda k: F.slice(lines, start(k) + 1, edge(k) - start(k))))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 10) -> DataFrame:
    """Delete every copy but the first of line runs of ``min_words`` words or more.

    Copies are ordered by key (null keys last), then text, then line. Keeps all
    rows and columns, and adds ``n_removed``, the number of deleted lines (an
    existing column of that name is replaced). Blank lines inside a run go with it;
    shorter runs stay. Null and empty texts are unchanged. Rows that repeat both
    key and text are one document, and all of them get the same text.
    """
    docs = docs.drop("n_removed")
    gone = repeated_lines(docs, key, text, min_words).select(F.col("doc").alias("_doc"), F.col("gone").alias("_gone"))
    joined = docs.withColumn("_row", _row(key, text)).join(gone, F.col("_row") == F.col("_doc"), "left")
    kept = F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(_without(lines, F.col("_gone")), "\n"))[0]
    return (joined.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept))
            .withColumn("n_removed", F.greatest(F.size("_gone"), F.lit(0))).drop("_row", "_doc", "_gone"))
