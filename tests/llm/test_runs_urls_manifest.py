"""Periodic runs, URL verdicts and the Merkle manifest against brute-force versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import manifest, periodic, url_filter


def _runs_by_trial(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every start and period tried; sorted by start and period."""
    n, found = len(words), set()
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            run = words[i:i + length]
            if length >= max(least, 2 * q) and not any(run[r:] == run[:-r] for r in range(1, q)):
                found.add((i, length, q))
            i = max(i + 1, end)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_sequences_equal_a_trial_of_every_period():
    rng = random.Random(5)
    for _ in range(400):
        kinds = rng.choice([1, 2, 3, 6])
        words = [rng.randrange(kinds) for _ in range(rng.randrange(50))]
        words += words[:rng.randrange(1, 9)] * rng.randrange(5)
        for least in (2, 12):
            runs = [tuple(r) for r in periodic.find_runs(np.array(words, np.int64), least).tolist()]
            assert sorted(runs, key=lambda r: (r[0], r[2])) == _runs_by_trial(words, least)


def test_periodic_runs_of_documents(spark):
    # Invented texts: repeats beside each other, apart, nested, and with odd white space.
    rng = random.Random(8)
    prose = [f"w{rng.randrange(300)}" for _ in range(400)]
    texts = [
        None, "", " \n\t ", "one two", " ".join(prose), " ".join(prose[:40] * 3), "a " * 30, "x\xa0y z\n" * 9,
        " ".join(prose[:30] + prose[50:90] + prose[:30]), " ".join((["b", "b", "c"] * 4 + prose[:5]) * 3), "é ü " * 7,
    ]
    docs = spark.createDataFrame([(k // 2 or None, t, "extra") for k, t in enumerate(texts)], "doc_id int, text string, runs string")
    found = periodic.find_periodic_runs(docs).collect()
    assert len(found) == len(texts)
    left = [(k // 2 or None, t) for k, t in enumerate(texts)]
    for row in found:
        for doc in left:
            words = (doc[1] or "").encode().split()
            runs = _runs_by_trial(words, 12)
            gone = {i for start, length, q in runs for i in range(start + q, start + length)}
            kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
            if doc[0] == row.doc_id and [tuple(r) for r in row.runs] == runs and row.collapsed == kept:
                break
        else:
            pytest.fail(f"unexpected row {row}")
        left.remove(doc)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *longest)
        assert row.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)


def test_periodic_runs_of_an_empty_table(spark):
    assert periodic.find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("allow", "a.example.org", "/es/x")]


def test_url_verdicts(spark):
    # Invented addresses; verdict and rule are stated by hand.
    cases = [
        ("https://a.example.org/es/x?q=1", "a.example.org/es/x", "allow"),
        ("https://A.Example.ORG/es/y", "example.org/es/", "block"),
        ("http://casino-win.example.org/en/", "org/", "allow"),
        ("http://m.casino-win.example.com/en/", None, "block"),
        ("http://casino-win.example.com#es/", None, "block"),
        ("http://casinos.example.com/casino-win", None, "allow"),
        ("http://notexample.org", None, "allow"),
        ("http://x.com/?u=http://casino-win.example.com/", None, "allow"),
        ("casino-win.example.com/en/", None, "allow"), ("http:///es/", None, "allow"), ("", None, "allow"), (None, None, "allow"),
    ]
    pages = spark.createDataFrame([(u, r, v, "old") for u, r, v in cases * 2], "url string, want_rule string, want string, verdict string")
    got = url_filter.filter_urls(pages, RULES, url_filter.names_topic(F.col("domain")))
    assert got.count() == 2 * len(cases)
    assert got.where("NOT (rule <=> want_rule) OR verdict <> want").count() == 0
    assert url_filter.filter_urls(pages.limit(0), RULES, F.lit(True)).count() == 0


def test_cascade_is_exact_over_its_keys(spark):
    keys = spark.range(30000).select(F.concat(F.lit("host-"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    filters = url_filter.build_cascade(keys)
    assert len(filters) > 1
    judged = keys.withColumn("found", url_filter.is_listed(F.array("key"), filters, keys))
    assert judged.where("found <> listed").count() == 0


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and the hashes beside each leaf's path."""
    paths, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % 8
            path += nodes[run:i] + nodes[i + 1:run + 8]
        nodes, at = [_hash("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("size", [8, 4096])
def test_manifest_equals_one_tree_built_in_memory(spark, size):
    # Languages with one leaf, a full run, a run and one more, and several levels; one key repeats, one is null.
    rows = [(k if k else None, lang, f"Text é {k} {lang}") for lang, n in (("de", 1), ("en", 700), ("fr", 8), (None, 9)) for k in range(n)]
    rows += [(2**60 + 1, "en", None), (2**60 + 1, "en", "")]
    docs = spark.createDataFrame([(*r, r[2] and r[2].lower() if (r[0] or 1) % 3 == 0 else r[2]) for r in rows],
                                 "doc_id long, lang string, text string, copy string")
    got = manifest.dataset_manifest(docs, ["doc_id", "lang", "text"], received={"text": "copy"}, size=size).collect()

    leaf = lambda row: _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), row))
    names = sorted(groups, key=lambda name: (name is not None, name))
    trees = [_tree([x[2] for x in sorted(groups[name], key=lambda x: x[:3])]) for name in names]
    root, above = _tree([subroot for subroot, _ in trees])
    want = {}
    for name, (subroot, paths), rest in zip(names, trees, above):
        for (*_, digest, row), path in zip(sorted(groups[name], key=lambda x: x[:3]), paths):
            want[digest] = (row[0], subroot, root, _hash("".join(path + rest)), (row[0] or 1) % 3 != 0)
    assert len(got) == len(rows) == len(want)
    for r in got:
        assert (r.doc_id, r.subroot, r.root, r.proof_sha256, r.verified) == want[r.leaf]
        assert r.verified == (r.folded_root == root)


def test_manifest_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest.dataset_manifest(docs, docs.columns).count() == 0
