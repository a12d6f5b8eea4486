"""Pipeline from raw documents to a training mix.

``STAGES`` lists named functions of ``(spark, docs, data_dir)``. Each works on
what the stage before it kept; ``run`` stores every result before the next stage
reads it, so a lost executor never costs more than one stage.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontaminate, language, lines, mixing, similar
from tickwise.llm.tables import stored
from tickwise.sources.tables import read_table


def _row(docs: DataFrame) -> Column:
    """Identity of a document: its id, which may be missing or repeated, and a hash of its text.

    Rows without an id come last in order.
    """
    return F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"], F.xxhash64(docs["text"]).alias("mark"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter; fill missing languages with the predicted one.

    If no document has a language to learn from, the labels stay as they are.
    """
    model = language.fit_language_model(docs, "text", "lang", "doc_id")
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(docs.select(F.struct("*").alias("doc"), "text"), model)
    filled = F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred"))
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(filled.alias("doc")).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of line runs, and documents of which nothing is left."""
    return _with_text(lines.remove_repeated_lines(docs), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents without an id stay only if nothing in their group has one, or if
    their text's hash is the smallest. Of rows that repeat both id and text one stays.
    """
    marked = docs.withColumn("_row", _row(docs))
    groups = similar.similarity_groups(marked, key="_row", size=5, percent=80)
    verdicts = stored(
        groups.groupBy("_row").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
        .select(F.col("_row").alias("_judged"), (F.col("first") != F.col("_row")).alias("_copy"))
        .where((F.col("first") != F.col("_row")) | (F.col("n") > 1)), "pipeline-copies")
    judged = marked.join(verdicts, F.col("_row") == F.col("_judged"), "left")
    # Only repeated rows are brought together; all others stay where they are.
    repeated = judged.where(~F.col("_copy")).dropDuplicates(["_row"])
    return judged.where("_judged is null").unionByName(repeated).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; documents of nothing else go."""
    found = decontaminate.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return _with_text(found.withColumn("text", F.coalesce("clean_text", "text")), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: each document with the number of ``copies`` it gets, if any.

    An existing column of that name is replaced. Rows that repeat both id and
    text get the same number, the largest of theirs.
    """
    # As text, because rounding sorts by it.
    marked = docs.drop("copies").withColumn("_row", F.to_json(_row(docs)))
    taken = mixing.mix_sources(marked, key="_row").where("taken > 0")
    copies = taken.groupBy("_row").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    return marked.join(copies, "_row").drop("_row")


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Documents with a character that is no white space; sizes follow the new text."""
    docs = docs.where(F.col("text").rlike(r"\S"))
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
