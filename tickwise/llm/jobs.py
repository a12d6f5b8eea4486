"""Jobs that apply the corpus operators to the stored tables.

Each takes a session and the folder of the tables and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    content, decontaminate, language, lines, mixing, quality, secrets, similar, target_ratio, toxicity,
    url_filter,
)
from tickwise.llm.tables import fold
from tickwise.sources.tables import read_table

#: Verdict, host and path of the rules that decide before the list of blocked domains does.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential spans of every document."""
    return secrets.find_secrets(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents judged toxic by the last link of the chain, with the probability of each category."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    toxic = F.col("toxic") == 1
    model = toxicity.fit_toxicity_model(docs, labels, {
        "toxic_prose_chance": toxic & (F.col("quality") == 1),
        "toxic_junk_chance": toxic & (F.col("quality") == 0),
        "toxic_chance": toxic,
    })
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    if model is None:
        return scored.select("doc_id").limit(0)
    return scored.drop("text").where("toxic_chance >= 0.5")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality probability of every document, learnt from two thirds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality.fit_quality_model(docs, labels.where(fold("doc_id", 3) != 1))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    return quality.score_quality(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.where(fold("doc_id", 4) != 2), "text", "lang", "doc_id")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return language.identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and target likelihood of every document, with the verdict.

    The trusted text is that of all documents labelled good.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    good = labels.where("quality = 1").select("doc_id").distinct().withColumn("trusted", F.lit(True))
    # A merge join at every size: labels grow with the corpus, so none are broadcast.
    marked = docs.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left")
    ratios = target_ratio.log_ratios(marked, F.coalesce("trusted", F.lit(False)))
    return target_ratio.apply_rules(docs.select("doc_id", "text"), ratios).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontaminate.find_contamination(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word sequences."""
    return similar.similarity_groups(read_table(spark, data_dir, "documents"), size=4, percent=85)


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the line runs that an earlier place has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return content.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stored web page may be used, by its address.

    Beside the rules, domains are blocked whose own name tells a blocked topic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES, url_filter.names_topic(F.col("domain"))).drop("url")
