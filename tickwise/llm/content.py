"""Main-text extraction with a recurrent block labeller.

A page is a sequence of text blocks. Each block is described by vectors of its
tag path and of its hashed words; a bidirectional LSTM reads the sequence both
ways, so every block is judged in the context of the whole page. The network is
written in numpy and trained on made-up pages of many layouts.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.html_blocks import Block, read_blocks, sample_page
from tickwise.llm.tables import sample_by_hash

_TAGS, _WORDS = 2048, 1024
_TAG_SIZE, _WORD_SIZE, _HIDDEN = 16, 6, 16
_INPUT = _TAG_SIZE + _WORD_SIZE + 3
#: Block positions, padding included, that the network reads at once.
_CELLS = 1 << 15


class _Ids(dict):
    """Hash buckets of words, remembered up to a bounded number."""

    def __init__(self, buckets: int) -> None:
        super().__init__()
        self.buckets = buckets

    def __missing__(self, word: str) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = crc32(word.encode("utf-8", "surrogatepass")) % self.buckets
        return value


_tag_ids, _word_ids = _Ids(_TAGS), _Ids(_WORDS)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row and the index of the list each came from."""
    sizes = np.array([len(x) for x in lists])
    return np.array([i for x in lists for i in x], np.int64), np.repeat(np.arange(len(lists)), sizes)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Probability that each block of a page belongs to its main text."""

    def __init__(self, seed: int = 1) -> None:
        draw = np.random.default_rng(seed)
        weights = {"tags": (_TAGS, _TAG_SIZE), "words": (_WORDS, _WORD_SIZE), "out": (2 * _HIDDEN + 1,)}
        for way in ("on", "back"):
            weights[way] = (_INPUT + _HIDDEN + 1, 4 * _HIDDEN)
        self.weights = {k: draw.normal(0, 0.2, s).astype(np.float32) for k, s in weights.items()}

    def _inputs(self, pages: list[list[Block]]) -> tuple:
        blocks = [b for page in pages for b in page]
        tags = _flat([[_tag_ids[t] for t in set(b.path)] for b in blocks])
        words = _flat([list(map(_word_ids.__getitem__, b.text.lower().split(" "))) for b in blocks])
        count = np.bincount(words[1], minlength=len(blocks)).astype(np.float32)
        x = np.zeros((len(blocks), _INPUT), np.float32)
        for (ids, owner), table, place in ((tags, "tags", 0), (words, "words", _TAG_SIZE)):
            if len(ids):
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                size = self.weights[table].shape[1]
                x[owner[starts], place:place + size] = np.add.reduceat(self.weights[table][ids], starts)
        x[:, _TAG_SIZE:_TAG_SIZE + _WORD_SIZE] /= count[:, None]
        x[:, -3:] = np.column_stack((np.log1p(count) / 4, [b.linked for b in blocks], np.ones(len(blocks))))
        row = np.repeat(np.arange(len(pages)), [len(p) for p in pages])
        step = np.concatenate([np.arange(len(p)) for p in pages])
        back = np.concatenate([np.arange(len(p))[::-1] for p in pages])
        return x, tags, words, count, row, {"on": step, "back": back}

    def _read(self, way: str, x: np.ndarray, row: np.ndarray, step: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        w = self.weights[way]
        gates = np.zeros((step.max() + 1, row.max() + 1, 4 * _HIDDEN), np.float32)
        gates[step, row] = x @ w[:_INPUT] + w[-1]
        states = np.zeros((len(gates) + 1, gates.shape[1], _HIDDEN), np.float32)
        cell, trace = np.zeros_like(states[0]), []
        for t, gate in enumerate(gates):
            gate = gate + states[t] @ w[_INPUT:-1]
            i, f, o = np.split(_sigmoid(gate[:, :3 * _HIDDEN]), 3, axis=1)
            g, before = np.tanh(gate[:, 3 * _HIDDEN:]), cell
            cell = f * before + i * g
            states[t + 1] = o * np.tanh(cell)
            if keep:
                trace.append((i, f, o, g, before, np.tanh(cell)))
        return states, trace

    def chances(self, pages: list[list[Block]]) -> np.ndarray:
        """For all blocks of all pages in order; every page must have a block."""
        x, _, _, _, row, steps = self._inputs(pages)
        logit = np.full(len(x), self.weights["out"][-1])
        for k, (way, step) in enumerate(steps.items()):
            states, _ = self._read(way, x, row, step, False)
            logit += states[step + 1, row] @ self.weights["out"][k * _HIDDEN:(k + 1) * _HIDDEN]
        return _sigmoid(logit)

    def gradients(self, pages: list[list[Block]], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, by back-propagation through both readings."""
        x, tags, words, count, row, steps = self._inputs(pages)
        read = {way: self._read(way, x, row, step, True) for way, step in steps.items()}
        out = self.weights["out"]
        hidden = np.column_stack([read[way][0][step + 1, row] for way, step in steps.items()] + [np.ones(len(x))])
        error = ((_sigmoid(hidden @ out) - labels) / len(x)).astype(np.float32)
        found = {"out": error @ hidden}
        to_x = np.zeros_like(x)
        for k, (way, step) in enumerate(steps.items()):
            w, (states, trace) = self.weights[way], read[way]
            from_out = np.zeros_like(states)
            from_out[step + 1, row] = error[:, None] * out[k * _HIDDEN:(k + 1) * _HIDDEN]
            to_gates = np.zeros((len(trace), states.shape[1], 4 * _HIDDEN), np.float32)
            to_state, to_cell = np.zeros_like(states[0]), np.zeros_like(states[0])
            for t in range(len(trace) - 1, -1, -1):
                i, f, o, g, before, squashed = trace[t]
                to_state = to_state + from_out[t + 1]
                to_cell = to_cell + to_state * o * (1 - squashed**2)
                to_gates[t] = np.column_stack((
                    to_cell * g * i * (1 - i), to_cell * before * f * (1 - f), to_state * squashed * o * (1 - o), to_cell * i * (1 - g**2)))
                to_state, to_cell = to_gates[t] @ w[_INPUT:-1].T, to_cell * f
            own = to_gates[step, row]
            found[way] = np.vstack((x.T @ own, np.einsum("tbh,tbg->hg", states[:-1], to_gates), own.sum(0)))
            to_x += own @ w[:_INPUT].T
        for table, (ids, owner), part in (
            ("tags", tags, to_x[:, :_TAG_SIZE]), ("words", words, to_x[:, _TAG_SIZE:-3] / count[:, None])):
            found[table] = np.zeros_like(self.weights[table])
            np.add.at(found[table], ids, part[owner])
        return found

    def train(self, pages: list[list[Block]], labels: list[np.ndarray], epochs: int = 6, rate: float = 0.01) -> None:
        """Adam steps on batches of pages of like length."""
        draw, step = np.random.default_rng(2), 0
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        batches = np.array_split(order, max(1, len(order) // 32))
        for epoch in range(epochs):
            for b in draw.permutation(len(batches)):
                found = self.gradients([pages[k] for k in batches[b]], np.concatenate([labels[k] for k in batches[b]]))
                step += 1
                for k, g in found.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    size = rate * (1 - epoch / epochs) / (1 - 0.9**step) * np.sqrt(1 - 0.999**step)
                    self.weights[k] -= (size * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)


def train_labeller(words: list[str], pages: int = 4000, seed: int = 4) -> BlockLabeller:
    """A labeller trained on made-up pages that use these words."""
    draw, blocks, labels = np.random.default_rng(seed), [], []
    for _ in range(pages):
        page, main = sample_page(np.array(words, object), draw)
        blocks.append(read_blocks(page))
        labels.append(np.array([b.text in main for b in blocks[-1]], np.float32))
    model = BlockLabeller()
    model.train(blocks, labels)
    return model


def main_texts(pages: list[str | None], model: BlockLabeller) -> list[str]:
    """The main text of each page; pages of like length are read together."""
    blocks = [read_blocks(p) for p in pages]
    out, batch = [""] * len(pages), []
    order = sorted((k for k, b in enumerate(blocks) if b), key=lambda k: len(blocks[k]))
    for n, k in enumerate(order):
        batch.append(k)
        if n + 1 < len(order) and (len(batch) + 1) * len(blocks[order[n + 1]]) <= _CELLS:
            continue
        chances, at = model.chances([blocks[k] for k in batch]), 0
        for k in batch:
            own = chances[at:at + len(blocks[k])]
            at += len(own)
            out[k] = " ".join(b.text for b, c in zip(blocks[k], own) if c >= 0.5)
        batch = []
    return out


def extract_main_text(pages: DataFrame, html: str = "html", key: str = "page_id", sample_rows: int = 200) -> DataFrame:
    """Add ``text``, the page's main text, and ``n_chars``, its code points.

    All rows and columns stay; columns with these names are replaced. A null or
    empty page, and one without main text, gives an empty text. The words of the
    training pages come from the ``sample_rows`` pages with the smallest key hashes.
    """
    sample = sample_by_hash(pages, key, sample_rows).select(html).limit(sample_rows).collect()
    words = sorted({w for r in sample for b in read_blocks(r[0]) for w in b.text.split(" ")[:200] if "<" not in w and "&" not in w})
    shared = pages.sparkSession.sparkContext.broadcast(train_labeller(words or ["text"]))

    @F.pandas_udf("string")
    def extract(values: pd.Series) -> pd.Series:
        return pd.Series(main_texts(list(values), shared.value), dtype=object)

    return pages.withColumn("text", extract(html)).withColumn("n_chars", F.length("text").cast("long"))
