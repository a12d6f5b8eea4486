"""Operators that compare documents with each other, against brute force."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import graphs, lines, mixing, similar


def _frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id int, text string, source string, n_removed string")


def _kept_by_brute_force(texts: list[str], least: int) -> list[str]:
    """Delete every shortest run with enough words that was seen before."""
    seen, out = set(), []
    for text in texts:
        rows = text.split("\n")
        filled = [k for k, x in enumerate(rows) if x.split()]
        gone = set()
        for a in range(len(filled)):
            for b in range(a, len(filled)):
                size = lambda i, j: sum(len(rows[k].split()) for k in filled[i:j])
                if size(a, b + 1) >= least and (size(a + 1, b + 1) < least or size(a, b) < least):
                    run = tuple(rows[k] for k in filled[a:b + 1])
                    if run in seen:
                        gone.update(range(filled[a], filled[b] + 1))
                    seen.add(run)
        out.append("\n".join(x for k, x in enumerate(rows) if k not in gone))
    return out


def test_repeated_runs_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    pool = ["a b", "c", "", "d e f", "g h i j k", "l"]
    texts = ["\n".join(draw.choice(pool, int(draw.integers(1, 12)))) for _ in range(40)]
    docs = _frame(spark, [(k, t, None, "x") for k, t in enumerate(texts)])
    found = lines.remove_repeated_lines(docs, min_words=4).orderBy("doc_id").collect()
    assert [r.text for r in found] == _kept_by_brute_force(texts, 4)


def test_repeated_rows_and_nulls_keep_their_place(spark):
    run = "one two three four five six seven eight nine ten"
    docs = _frame(spark, [(1, run, "s", "x"), (1, run, "s", "x"), (2, f"top\n{run}", None, None), (None, run, None, None), (3, None, "s", None), (4, "", "s", None)])
    found = sorted((r.doc_id or 0, r.text, r.n_removed) for r in lines.remove_repeated_lines(docs).where("text is not null").collect())
    assert found == [(0, "", 1), (1, run, 0), (1, run, 0), (2, "top", 1), (4, "", 0)]
    assert lines.remove_repeated_lines(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 130)] + [(200, 200), (301, 300), (300, 301)]
    found = {r.node: r.component for r in graphs.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {found[k] for k in range(31)} == {0} and {found[k] for k in range(100, 130)} == {100}
    assert found[200] == 200 and found[300] == found[301] == 300


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_similarity_groups_equal_all_pairs(spark, size, percent):
    draw = np.random.default_rng(5)
    texts: list[str | None] = [None, "", "One two", "one  TWO", "three"]
    for n in (8, 12, 30, 120, 400):
        words = list(draw.choice([f"w{k}" for k in range(500)], n))
        for _ in range(14):
            copy = list(words)
            for at in draw.integers(0, n, int(draw.integers(0, 2 + n // 25))):
                copy[at] = f"x{draw.integers(1000)}"
            texts.append(" ".join(copy))
    docs = _frame(spark, [(k, t, None, None) for k, t in enumerate(texts)])
    sets = [set(similar.shingles(t, size).tolist()) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = similar.similarity_groups(docs, size=size, percent=percent).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == label
    assert [r.n_shingles for r in found] == [len(s) for s in sets]


def test_large_families_are_linked_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "_BLOCK", 4)
    words = [f"w{k}" for k in range(100)]
    texts = [" ".join([*words[:k], "new", *words[k + 1:]]) for k in range(20)]
    docs = _frame(spark, [(k + 1, t, None, None) for k, t in enumerate(texts)] + [(None, texts[0], None, None)])
    found = similar.similarity_groups(docs, size=4, percent=85)
    assert found.count() == 21 and found.where("component_id = 1").count() == 21
    assert similar.similarity_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [30, 80, 85])
def test_sketches_keep_every_link_and_part_unrelated_sets(percent):
    draw = np.random.default_rng(7)
    sets, group = [], []
    for n in (1, 3, 63, 64, 65, 130, 700, 5000):
        whole = draw.integers(0, 2 ** 63, n).astype(np.uint64)
        for keep in (1.0, 0.97, 0.9, percent / 100):
            sets.append(np.unique(whole[:max(1, round(n * keep))]))
            group.append(n)
    label = similar.near_sketches([similar.parity_sketch(s) for s in sets], np.array([len(s) for s in sets]), percent)
    exact = similar.link_block(sets, percent)
    assert all(label[k] == label[exact[k]] for k in range(len(sets)))
    if percent >= 80:
        assert len({(group[k], label[k]) for k in range(len(sets)) if group[k] > 60}) == len(
            {label[k] for k in range(len(sets)) if group[k] > 60})


def test_targets_share_the_excess_of_full_sources():
    targets = mixing.source_targets([("b", 100), (None, 100), ("a", 10)])
    assert targets == {"a": 20, "b": pytest.approx(295 / 3), None: pytest.approx(590 / 3)}
    assert mixing.source_targets([]) == {} and mixing.source_targets([("a", 0)]) == {"a": 0}


def test_paired_rounding_keeps_the_expected_words():
    draw = np.random.default_rng(6)
    size, chance = draw.integers(1, 500, 300).astype(float), draw.random(300)
    settled = mixing.round_in_pairs(chance, size, draw.random(300))
    assert ((settled > 0) & (settled < 1)).sum() <= 1
    assert settled @ size == pytest.approx(chance @ size)


def test_mix_meets_targets_and_reruns_agree(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_GROUP", 16)
    draw = np.random.default_rng(7)
    rows = [(k, "w " * int(draw.integers(0, 40)), ["hot", "hot", "a", None][k % 4], None) for k in range(400)]
    docs = _frame(spark, [*rows, rows[1], (None, "x y z", "a", None), (500, None, "only null", None)])
    first, second = (sorted(map(str, mixing.mix_sources(docs).collect())) for _ in range(2))
    assert first == second and len(first) == 403
    mixed = mixing.mix_sources(docs)
    assert mixed.where("taken > 2 * size").count() == 0
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 40
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_documents_stay_where_no_language_is_known(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "some text", None), (2, "12 3", None), (3, None, None), (4, "漢字", None)], "doc_id int, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, None), (4, None)]


def test_pipeline_stages_keep_clean_documents(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.run(spark, sf001)
    assert set(docs.columns) < set(kept.columns)
    assert 0.6 * docs.count() < kept.count() <= docs.count()
    assert collections.Counter(kept.columns).most_common(1)[0][1] == 1


def test_links_pass_through_rows_without_a_key(spark):
    """Documents 1 and 3 are alike only through one whose id is null, of which there are two copies."""
    words = [f"w{k}" for k in range(120)]
    rows = [(1, words[:100]), (None, words[:108]), (None, words[:108]), (3, words)]
    docs = spark.createDataFrame([(key, " ".join(text)) for key, text in rows], "doc_id long, text string")
    assert [r.component_id for r in similar.similarity_groups(docs, size=4, percent=85).collect()] == [1] * 4
    assert {r.component_id for r in similar.similarity_groups(docs.where("doc_id is not null"), size=4, percent=85).collect()} == {1, 3}
