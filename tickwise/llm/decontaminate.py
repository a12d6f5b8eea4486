"""Benchmark decontamination with a full-text index per shard of documents.

Each Arrow batch of documents is a shard. Words that no benchmark item has can
be in no match, so only stretches of benchmark words are indexed. The shard gets
a suffix array, its Burrows-Wheeler transform in a wavelet matrix, and sampled
suffix positions. All benchmark windows are then searched backwards at once,
their occurrences located through the samples and merged into removal spans.
Nothing is shuffled, and only the benchmark travels to the executors. A large
benchmark is searched for in parts, whose spans are merged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import stored

#: Lower case for A-Z, a space for every other ASCII character that is no digit or letter.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Indexed words per shard, and distance of sampled suffix positions.
_SHARD, _SAMPLE = 1 << 20, 16


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Order of all suffixes by prefix doubling; the last code must be the only 0."""
    rank, step = codes.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        key = rank * (after.max() + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        if rank[order[-1]] == len(codes) - 1 or step >= len(codes):
            return order
        step *= 2


class ShardIndex:
    """Full-text index of one sequence of word codes (1 or more; 0 is added at the end)."""

    def __init__(self, codes: np.ndarray) -> None:
        codes = np.append(codes, 0)
        order = suffix_array(codes)
        self.last = codes[order - 1]
        self.sampled = np.where(order % _SAMPLE == 0, order, -1)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(codes))))
        self.levels, column = [], self.last
        for bit in range(int(codes.max()).bit_length() - 1, -1, -1):
            ones = (column >> bit) & 1
            zeros_before = np.concatenate(([0], np.cumsum(1 - ones))).astype(np.int32)
            self.levels.append((bit, zeros_before))
            column = np.concatenate((column[ones == 0], column[ones == 1]))

    def _follow(self, code: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, zeros in self.levels:
            row = np.where((code >> bit) & 1, zeros[-1] + row - zeros[row], zeros[row])
        return row

    def rank(self, code: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``code`` occurs in the transform before ``row``."""
        return self._follow(code, row) - self._follow(code, np.zeros_like(row))

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffix array that start with each phrase (one phrase a row)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for code in phrases.T[::-1]:
            known = code < len(self.before) - 1
            code = np.where(known, code, 0)
            start = self.before[code]
            low, high = start + self.rank(code, low), start + self.rank(code, high)
            high = np.where(known, high, low)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix array rows, stepping back to the next sample."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_rows = np.flatnonzero(self.sampled[rows] < 0)
        while len(open_rows):
            code = self.last[rows[open_rows]]
            rows[open_rows] = self.before[code] + self.rank(code, rows[open_rows])
            steps[open_rows] += 1
            open_rows = open_rows[self.sampled[rows[open_rows]] < 0]
        return self.sampled[rows] + steps


class Windows(NamedTuple):
    """Distinct windows of one length, a row each, and the items that have them."""

    codes: np.ndarray
    #: Items of window k are ``items[starts[k]:starts[k + 1]]``.
    starts: np.ndarray
    items: np.ndarray


@dataclass
class Phrases:
    """Benchmark windows as word codes, by length; null item ids are not listed."""

    vocabulary: dict[bytes, int]
    names: list[str | None]
    by_length: dict[int, Windows]

    @classmethod
    def build(cls, items: list[tuple[str | None, str | None]], window: int) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        found: dict[int, tuple[list[np.ndarray], list[int]]] = {}
        for k, (_, text) in enumerate(items):
            codes = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)], np.int32)
            if len(codes):
                length = min(window, len(codes))
                parts, owners = found.setdefault(length, ([], []))
                parts.append(np.lib.stride_tricks.sliding_window_view(codes, length))
                owners.append(k)
        by_length = {}
        for length, (parts, owners) in found.items():
            windows, which = np.unique(np.concatenate(parts), axis=0, return_inverse=True)
            pairs = np.unique(np.column_stack((which.ravel(), np.repeat(owners, [len(p) for p in parts]))), axis=0)
            by_length[length] = Windows(windows, np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1)), pairs[:, 1])
        return cls(vocabulary, [None if item is None else str(item) for item, _ in items], by_length)

    def items_of(self, windows: Windows, k: int) -> set[str]:
        names = (self.names[i] for i in windows.items[windows.starts[k]:windows.starts[k + 1]])
        return {name for name in names if name is not None}


def scan_shard(texts: list[str | None], phrases: Phrases) -> list[tuple[int, np.ndarray, set[str]]]:
    """Per text: number of words, indices of the words in matches, matched items."""
    shortest = min(phrases.by_length, default=0)
    counts, parts, owners, places = [], [], [], []
    out: list[tuple[int, np.ndarray, set[str]]] = []

    def flush() -> None:
        out.extend((n, np.zeros(0, np.int64), set()) for n in counts)
        if parts:
            _match(np.concatenate(parts), np.concatenate(owners) + len(out) - len(counts), np.concatenate(places), phrases, out)
        for collected in (counts, parts, owners, places):
            collected.clear()

    size = 0
    for text in texts:
        words = words_of(text)
        counts.append(len(words))
        codes = np.fromiter(map(phrases.vocabulary.get, words, repeat(0)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], codes > 0, [0]))))
        starts, ends = edges[::2], edges[1::2]
        for a, b in zip(starts, ends) if shortest else ():
            if b - a >= shortest:
                parts.append(np.append(codes[a:b], len(phrases.vocabulary) + 1))
                owners.append(np.full(b - a + 1, len(counts) - 1))
                places.append(np.arange(a, b + 1))
                size += b - a + 1
        if size >= _SHARD:
            flush()
            size = 0
    flush()
    return out


def _match(codes: np.ndarray, owner: np.ndarray, place: np.ndarray, phrases: Phrases, out: list) -> None:
    index, hit = ShardIndex(codes), np.zeros(len(codes) + 1, np.int64)
    for length, windows in phrases.by_length.items():
        low, high = index.search(windows.codes)
        n = high - low
        which = np.repeat(np.arange(len(n)), n)
        at = index.locate(np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n))
        np.add.at(hit, at, 1)
        np.add.at(hit, at + length, -1)
        for doc, window in np.unique(np.column_stack((owner[at], which)), axis=0):
            out[doc][2].update(phrases.items_of(windows, window))
    covered = np.flatnonzero(np.cumsum(hit[:-1]))
    cuts = np.flatnonzero(np.diff(owner[covered])) + 1
    for group in np.split(covered, cuts) if len(covered) else ():
        n, _, found = out[owner[group[0]]]
        out[owner[group[0]]] = (n, place[group], found)


def cut_words(text: str, gone: np.ndarray) -> str:
    """The text without the words at these indices; each removed stretch leaves one space."""
    spans = [m.span() for m in _WORD.finditer(text)]
    kept, end = [], 0
    for run in np.split(gone, np.flatnonzero(np.diff(gone) > 1) + 1):
        kept.append(text[end:spans[run[0]][0]])
        end = spans[run[-1]][1]
    return " ".join(k.strip(" ") for k in (*kept, text[end:]) if k.strip(" "))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", *,
    window: int = 10, part_chars: int = 20_000_000,
) -> DataFrame:
    """Add what each document shares with the benchmark.

    A match is ``window`` consecutive words of an item, or a whole item that is
    shorter. Adds ``n_words``, ``n_hit`` (words inside matches), ``items`` (sorted
    ids of matched items) and ``clean_text`` (the text without those words; null
    if there are none). Null and empty texts have no words; items without words
    match nothing, and a null item id is not listed. Existing columns with these
    names are replaced.

    The benchmark is sent to every executor in parts of about ``part_chars``
    characters (whole items, dealt by hash). With more than one part, the documents
    are stored with what was found so far before the next part is searched for.
    """
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_chars))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    names = ("n_words", "n_hit", "items", "clean_text")
    found = docs.withColumn("_scan", F.struct(F.array().cast("array<long>").alias("gone"), F.array().cast("array<string>").alias("items")))
    for k in range(parts):
        shared = docs.sparkSession.sparkContext.broadcast(
            Phrases.build([tuple(r) for r in items.where(part == k).collect()], window))
        found = found.withColumn("_scan", _scan(shared)(F.col(text), F.col("_scan.gone"), F.col("_scan.items")))
        if k + 1 < parts:
            found = stored(found, "benchmark-part")
    return found.withColumns({c: F.col(f"_scan.{c}") for c in names}).drop("_scan")


def _scan(shared: Broadcast[Phrases]):
    """A function of texts that adds matches of these phrases to earlier ones."""

    @F.pandas_udf("n_words long, n_hit long, items array<string>, clean_text string, gone array<long>")
    def scan(texts: pd.Series, gone: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, before, known, (n, hit, new) in zip(texts, gone, items, scan_shard(list(texts), shared.value)):
            hit = np.union1d(hit, before).astype(np.int64) if len(before) else hit
            rows.append((n, len(hit), sorted(new.union(known)), cut_words(text, hit) if len(hit) else None, hit))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "clean_text", "gone"])

    return scan
