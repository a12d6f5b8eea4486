"""Stages of the corpus pipeline on small made-up documents with missing and repeated ids."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, extra int"


def _prose(seed: int, words: int = 80) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefghij"), 5)) for _ in range(words))


def _docs(spark, rows):
    return spark.createDataFrame([(k, "web", lang, len(t) if t else 0, t, 1) for k, lang, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("b1", _prose(100, 12))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_known_languages_stay_and_missing_ones_are_filled(spark, folder):
    rows = [(k, "en", _prose(k)) for k in range(40)] + [(None, None, _prose(50)), (3, "xx", _prose(51)), (4, "en", "12 ½"), (5, "en", None)]
    kept = corpus_pipeline.keep_known_languages(spark, _docs(spark, rows), folder)
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")] and kept.count() == 42
    assert kept.where("lang is null").count() == 0
    assert kept.where("lang = 'xx'").count() >= 1


def test_one_row_of_each_group_of_copies_stays(spark, folder):
    near = lambda seed: _prose(seed) + " end"
    rows = [(1, "en", _prose(1)), (None, "en", near(1)), (3, "en", _prose(1)),  # one group
            (4, "en", _prose(2)), (4, "en", _prose(2)), (4, "en", _prose(3)),  # a repeated row, and its id on another text
            (None, "en", _prose(4)), (None, "en", _prose(4)), (None, "en", _prose(5)), (9, "en", None)]
    kept = corpus_pipeline.keep_one_of_similar(spark, _docs(spark, rows), folder)
    want = [(1, _prose(1)), (4, _prose(2)), (4, _prose(3)), (None, _prose(4)), (None, _prose(5)), (9, None)]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, want))


def test_repeated_lines_and_benchmark_passages_are_cut(spark, folder):
    shared = _prose(60, 20)
    docs = _docs(spark, [(1, "en", f"first\n{shared}"), (None, "en", f"second\n{shared}"), (3, "en", shared)])
    kept = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_lines(spark, docs, folder).collect()}
    assert kept == {1: (f"first\n{shared}", 6 + len(shared)), None: ("second", 6)}
    leak = _prose(100, 12)
    docs = _docs(spark, [(None, "en", f"before {leak}"), (2, "en", leak), (2, "en", "clean")])
    assert sorted(r.text for r in corpus_pipeline.drop_benchmark_passages(spark, docs, folder).collect()) == ["before", "clean"]


def test_mix_keeps_documents_without_an_id(spark, folder):
    docs = _docs(spark, [(None if k % 2 else k // 4, "en", _prose(k)) for k in range(40)]).withColumnRenamed("extra", "copies")
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.columns == [*docs.columns[:-1], "copies"]
    assert mixed.selectExpr("sum(copies)").first()[0] == 60 and mixed.where("doc_id is null").count() == 20


def test_stages_take_empty_tables(spark, folder):
    docs = _docs(spark, [(1, "en", "x")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
