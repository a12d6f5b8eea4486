"""Periodic runs of words in a text: stretches that repeat one passage back to back.

A run is a stretch of words with smallest period q, at least twice as long as q,
that no neighbouring word extends. Every run holds a Lyndon root: a passage of q
words that is the longest Lyndon word starting at its first word, in one of the
two orders of words. So each word of a text gives two candidates, the stretches up
to the next smaller and up to the next greater suffix. How far a candidate's
period holds to the right and to the left is the longest common extension of two
suffixes of the text and of its reversal. Both come from suffix trees, built by
Ukkonen's algorithm; an Euler tour of each tree's leaves, with the depth at which
neighbours part, answers each such question by one range minimum.

Trees are built only where a run can be. All words of a run of length m lie in
windows of ``m - q`` words that occur again q words on, so text outside repeated
windows needs none. In ordinary prose this leaves a few percent of the words.
"""

from __future__ import annotations

import gc
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwise.llm.tables import slices

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: How often the stretches in which runs are sought are narrowed at most.
_NARROWINGS = 8


def _tour(symbols: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the depth at which each parts from the one before.

    Builds the suffix tree of ``symbols``, which must end with a symbol that is
    smaller than all others and occurs once. A leaf is the complement of the place
    where its suffix starts. The text of an inner node is read at ``where``.
    """
    kids: list[dict[int, int]] = [{}]
    depth, where, link = [0], [0], [0]
    node = start = 0
    for i, symbol in enumerate(symbols):
        fresh = 0
        while start <= i:
            above = depth[node]
            first = symbols[start + above]
            below = kids[node].get(first)
            if below is None:
                kids[node][first] = ~start
                if fresh:
                    link[fresh] = node
                    fresh = 0
            else:
                if below < 0:
                    at = ~below + i - start
                elif depth[below] <= i - start:
                    node = below
                    continue
                else:
                    at = where[below] + i - start
                if symbols[at] == symbol:
                    if fresh:
                        link[fresh] = node
                    break
                new = len(kids)
                kids.append({symbols[at]: below, symbol: ~start})
                depth.append(i - start)
                where.append(start)
                link.append(0)
                kids[node][first] = new
                if fresh:
                    link[fresh] = new
                fresh = new
            start += 1
            node = link[node]

    order, parts, stack = [], [], [(0, 0)]
    while stack:
        node, parted = stack.pop()
        while node >= 0:
            branches, here = kids[node], depth[node]
            first, *rest = sorted(branches)
            stack.extend((branches[symbol], here) for symbol in reversed(rest))
            node = branches[first]
        order.append(~node)
        parts.append(parted)
    return np.array(order), np.array(parts, np.int32)


class _Extensions:
    """Longest common prefixes of any two suffixes of one text."""

    def __init__(self, symbols: np.ndarray) -> None:
        order, parts = _tour([*symbols.tolist(), -1])
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.least = [parts]
        while 2 << len(self.least) - 1 <= len(parts):
            half, last = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words of the suffixes at ``a`` and ``b``, pair by pair; no pair may be equal."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            now = level == k
            found[now] = np.minimum(self.least[k][low[now]], self.least[k][high[now] - (1 << k)])
        return found


def _next_smaller(rank: list[int]) -> list[int]:
    """The next place with a smaller value; the length of the list where there is none."""
    found, stack = [len(rank)] * len(rank), []
    for i, value in enumerate(rank):
        while stack and rank[stack[-1]] > value:
            found[stack.pop()] = i
        stack.append(i)
    return found


def find_runs(symbols: np.ndarray, min_words: int = 12) -> np.ndarray:
    """All runs of a sequence of non-negative ids: rows of start, length and period."""
    n = len(symbols)
    if n < max(2, min_words):
        return np.empty((0, 3), np.int64)
    ahead, back = _Extensions(symbols), _Extensions(symbols[::-1])
    rank = ahead.rank
    start = np.tile(np.arange(n), 2)
    ends = np.array(_next_smaller(rank.tolist())[:n] + _next_smaller((-rank).tolist())[:n])
    start, ends = start[ends <= n], ends[ends <= n]
    right = ahead.common(start, ends)
    left = back.common(n - start, n - ends)
    period = ends - start
    runs = np.stack([start - left, left + period + right, period], axis=1)
    return np.unique(runs[runs[:, 1] >= np.maximum(min_words, 2 * period)], axis=0)


def _repetitive(words: np.ndarray, text: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Stretches (first word, end) that hold all runs of several joined texts.

    ``text`` tells the texts apart. Each word of a run lies in a window of half of
    ``min_words`` words that the run has twice. So stretches are narrowed to such
    windows a few times over; stopping early leaves longer stretches and loses no run.
    """
    size = max(1, min_words // 2)
    at, part = np.arange(len(words)), text.astype(np.uint64)
    starts = ends = np.empty(0, np.int64)
    for _ in range(_NARROWINGS):
        windows = len(at) - size + 1
        if windows < 2:
            return []
        ids, mark = words[at].astype(np.uint64), part[:windows] * _MIX
        for k in range(size):
            mark = (mark ^ ids[k:windows + k]) * _MIX
            mark ^= mark >> np.uint64(29)
        order = np.argsort(mark)
        same = mark[order[1:]] == mark[order[:-1]]
        twice = np.zeros(windows, bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        twice &= part[size - 1:] == part[:windows]
        edge = np.zeros(len(at) + 1, np.int64)
        edge[:windows] += twice
        edge[size:] -= twice
        kept = np.cumsum(edge[:-1]) > 0
        before, at, part = len(starts), at[kept], part[kept]
        new = np.r_[True, (np.diff(at) > 1) | (part[1:] != part[:-1])][:len(at)]
        starts = np.flatnonzero(new)
        ends = np.r_[starts[1:], len(at)][:len(starts)]
        if kept.all() and len(starts) == before:
            break
        part = np.cumsum(new).astype(np.uint64)
    return [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(starts, ends) if b - a >= min_words]


def _judged(texts: list[bytes | None], min_words: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text, by start and period, and its text without repetitions."""
    numbers = defaultdict(count().__next__)
    split = [(text or b"").split() for text in texts]
    edges = np.cumsum([0, *map(len, split)])
    ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, edges[-1])
    found = defaultdict(list)
    for first, end in _repetitive(ids, np.repeat(np.arange(len(split)), np.diff(edges)), min_words):
        runs = find_runs(ids[first:end], min_words)
        if len(runs):
            text = int(np.searchsorted(edges, first, "right")) - 1
            found[text].append(runs + [first - edges[text], 0, 0])
    for k, words in enumerate(split):
        runs = np.concatenate(found[k]) if k in found else np.empty((0, 3), np.int64)
        if len(runs):
            runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
        yield runs, b" ".join(words)


def find_periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 12) -> DataFrame:
    """Periodic runs of ``min_words`` words or more in every text.

    Words are what ASCII white space parts. One row per input row, with the key;
    ``n_runs``; ``start`` (word number from 0), ``length``, ``period`` and
    ``exponent_milli`` (1000 lengths per period, rounded down) of the longest run,
    of equals the first, then the one with the smallest period, null without a run;
    ``runs``, every run by start and period; and ``collapsed``, the words joined by
    one space, where each run keeps only its first period. Null and empty texts
    have no runs and an empty ``collapsed``. Repeated rows and keys are judged one
    by one, and other columns are left out.
    """
    schema = (f"`{key}` {docs.schema[key].dataType.simpleString()}, n_runs long, start long, length long, period long, "
              "exponent_milli long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # nothing here is cyclic, and tracing the trees would take a third of the time
        try:
            for batch in slices(batches):
                found = list(_judged(batch.column(1).cast(pa.binary()).to_pylist(), min_words))
                runs = [r for r, _ in found]
                best = [r[np.lexsort((r[:, 2], r[:, 0], -r[:, 1]))[0]].tolist() if len(r) else [None] * 3 for r in runs]
                every = np.concatenate([np.empty((0, 3), np.int64), *runs])
                offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                items = pa.StructArray.from_arrays([pa.array(c) for c in every.T.copy()], fields=list(run_type.value_type))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(map(len, runs), pa.int64()), *[pa.array(c, pa.int64()) for c in zip(*best)],
                    pa.array([m and 1000 * m // q for _, m, q in best], pa.int64()),
                    pa.ListArray.from_arrays(offsets, items), pa.array([t for _, t in found], pa.binary()).cast(pa.string()),
                ], names=[key, "n_runs", "start", "length", "period", "exponent_milli", "runs", "collapsed"])
        finally:
            gc.enable()

    return docs.select(key, text).mapInArrow(judge, schema)
