"""Jaccard similarity join of documents on word n-grams.

Candidates: sets that are similar enough differ in at most D n-grams. If the
n-grams are dealt into more than D parts by their hash, one part at least is the
same in both sets. So documents are matched on hashes of whole parts, which
frequent n-grams or shared passages alone do not make equal.

Sketches: documents connected by candidates form a family. Each set has a sketch
of about one bit per n-gram, the parity of the n-grams dealt to that bit. Two
sketches differ in no more bits than the sets differ in n-grams, so a family can be
cut, without loss, into smaller ones whose sketches are near enough for a link.

Check: only what then still has a partner is read again. Within a family, similar
documents are put into groups of 32, and a token-group matrix holds for each
n-gram the members that have it. Its non-zero entries are the group's union: they
bound the overlap of a document with any member, and only groups whose bound
reaches the threshold are opened for exact counts. Large families are cut into
blocks of sets of like size, and only pairs of blocks whose sizes allow a link are
checked, each pair in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.graphs import components
from tickwise.llm.tables import mapped, stored

_GROUP, _BLOCK = 32, 2048
#: Representatives whose ids may be broadcast; a larger number is joined by a shuffle.
_BROADCAST_ROWS = 1_000_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; a shorter text is one n-gram."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    codes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(codes))
    total = np.full(max(len(codes) - width + 1, 0) if width else 0, width, np.uint64)
    for k in range(width):
        total = _mix(total + codes[k:k + len(total)])
    return np.unique(total)


def set_hash(grams: np.ndarray) -> int:
    """One signed 64-bit hash of a whole set."""
    return int(_mix(_mix(grams ^ np.uint64(0x5BD1E995)).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def size_band(n: int, percent: int) -> int:
    """Sets that link lie in the same or in adjacent bands."""
    return int(np.floor(np.log(n) / -np.log(percent / 100) + 1e-9))


def part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the set's parts, for its own size band and the next larger one.

    Sets that link lie in the same or in adjacent bands. A band's part count
    exceeds the largest difference of linked sets by one and some spare parts, so
    linked sets agree in more parts than are spare. Each set can therefore leave
    out its smallest parts, up to the spare number: these match by accident most
    often. Parts as large as the smallest one kept are all kept, which makes two
    sets agree on what they leave out.
    """
    t, band = percent / 100, size_band(len(grams), percent)
    keys = []
    for b in (band, band + 1):
        top = t ** -(b + 1)
        most = int((1 - t) / (1 + t) * 2 * top + 1e-6)
        if not most:
            continue
        spare = 1 + most // 4
        parts = most + 1 + spare
        part = (grams % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, _mix(grams + np.uint64(b)))
        filled = np.bincount(part, minlength=parts)
        named = _mix(sums + np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(b))
        keys.append(named[filled >= np.partition(filled, spare)[spare]])
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """One bit per n-gram at least, in whole words; a power of two, so that sketches can be folded."""
    words = 1 << max(len(grams) - 1 >> 6, 0).bit_length()
    bits = np.bincount((grams % np.uint64(words * 64)).astype(np.int64), minlength=words * 64) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def near_sketches(sketches: list[np.ndarray], size: np.ndarray, percent: int) -> np.ndarray:
    """Component label (index of a member) of each sketch under links that the sketches allow."""
    label = np.arange(len(sketches))
    words = np.array([len(s) for s in sketches])
    for width in np.unique(words):
        left = np.flatnonzero(words == width)
        # Sketches as wide as a linked set's can be are folded to this width.
        wider = np.flatnonzero((words > width) & (words * percent < 200 * width))
        right = np.concatenate((left, wider))
        bits = np.stack([np.bitwise_xor.reduce(sketches[k].reshape(-1, width), axis=0) for k in right])
        step = max(1, (1 << 18) // len(right))
        for k in range(0, len(left), step):
            own = left[k:k + step]
            apart = np.zeros((len(own), len(right)), np.int32)
            for word in range(width):
                apart += np.bitwise_count(bits[k:k + len(own), word, None] ^ bits[:, word])
            total = size[own][:, None] + size[right]
            a, b = np.nonzero(apart * (100 + percent) <= total * (100 - percent))
            _join(label, own[a], right[b])
    return label


def _join(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked members, and all that share a label with them, their smallest label."""
    pairs = np.unique(label[left] * len(label) + label[right])
    for x, y in zip(*divmod(pairs, len(label))):
        x, y = label[x], label[y]
        if x != y:
            label[label == max(x, y)] = min(x, y)


def link_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component label (index of a member) of each set under similarity links."""
    label = np.arange(len(sets))
    order = sorted(range(len(sets)), key=lambda k: tuple(sets[k][:4]))
    size = np.array([len(s) for s in sets])
    starts = np.cumsum(size) - size
    tokens, ids = np.unique(np.concatenate(sets), return_inverse=True)
    for g in range(0, len(order), _GROUP):
        members = np.array(order[g:g + _GROUP])
        matrix = np.zeros(len(tokens), np.uint32)
        for bit, m in enumerate(members):
            matrix[ids[starts[m]:starts[m] + size[m]]] |= np.uint32(1 << bit)
        overlap = np.add.reduceat((matrix[ids] > 0).astype(np.int32), starts)
        apart = (label[:, None] != label[members]).any(1)
        for q in np.array_split(np.flatnonzero((100 * overlap >= percent * size) & apart), 1 + len(sets) // 128):
            if not len(q):
                continue
            rows = np.concatenate([ids[starts[k]:starts[k] + size[k]] for k in q])
            bits = np.unpackbits(matrix[rows].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
            shared = np.add.reduceat(bits[:, :len(members)], np.cumsum(size[q]) - size[q], axis=0, dtype=np.int64)
            linked = 100 * shared >= percent * (size[q][:, None] + size[members] - shared)
            a, b = np.nonzero(linked)
            _join(label, q[a], members[b])
    return label


def _families(prepared: DataFrame) -> DataFrame:
    """Sets connected by equal parts: ``node`` and ``component``."""
    first = F.first("node").over(Window.partitionBy("key").orderBy("node"))
    pairs = (prepared.select("node", F.explode("keys").alias("key")).withColumn("first", first)
             .where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct())
    return components(stored(pairs, "similar-candidates"))


def similarity_groups(
    docs: DataFrame, text: str = "text", key: str = "doc_id", *, size: int = 5, percent: int = 80,
) -> DataFrame:
    """Connected groups of documents whose Jaccard similarity reaches ``percent``.

    One row per input row: the key, ``n_shingles`` and ``component_id``, the
    smallest key that links reach. White space separates words and A-Z count as
    lower case. Texts without words, and null texts, have no n-grams and link with
    nothing. Repeated rows are copies of each other; rows with a null key take
    part in links but are never the smallest key.
    """
    def prepare(cols: dict[str, list]) -> dict[str, list]:
        sets = [shingles(t, size) for t in cols["text"]]
        return {"key": cols["key"], "mark": cols["mark"], "n_shingles": [len(s) for s in sets],
                "node": [set_hash(s) if len(s) else None for s in sets],
                "band": [size_band(len(s), percent) if len(s) else None for s in sets],
                "sketch": [parity_sketch(s).tobytes() if len(s) else None for s in sets],
                "keys": [part_keys(s, percent) if len(s) else [] for s in sets]}

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("mark"))
    kind = dict(rows.dtypes)["key"]
    prepared = stored(mapped(rows, prepare, f"key {kind}, mark long, n_shingles long, node long, band int, sketch binary, "
                                            "keys array<long>"), "similar-sets")
    labels = stored(_linked(rows, prepared, size, percent), "similar-labels")

    members = prepared.select("key", "n_shingles", "node").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = members.where("component is not null").groupBy("component").agg(F.min("key").alias("component_id"))
    return members.join(smallest, "component", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def _linked(rows: DataFrame, prepared: DataFrame, size: int, percent: int) -> DataFrame:
    """Exact components of the distinct sets that have a candidate."""
    families = stored(_families(prepared), "similar-families")
    sketches = prepared.select("node", "band", F.struct("n_shingles", "sketch").alias("value")).join(families, "node")
    sketches = stored(sketches.groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("component", "band", "value"))), "similar-sketches")

    def near(values: pa.ChunkedArray) -> np.ndarray:
        values = values.to_pylist()
        return near_sketches([np.frombuffer(v["sketch"], np.uint64) for v in values],
                             np.array([v["n_shingles"] for v in values]), percent)

    families = stored(components(_links_in_tiles(sketches, near, "similar-near")), "similar-near-families")
    # One row stands for all that share a set. Keys may be null, so its text tells it too.
    chosen = (prepared.select("key", "mark", "node", "band").join(families, "node").groupBy("node")
              .agg(F.min(F.struct("key", "mark")).alias("row"), F.first("component").alias("component"), F.first("band").alias("band"))
              .select("node", "component", "band", F.col("row.key").alias("chosen_key"), F.col("row.mark").alias("chosen_mark")))
    chosen = stored(chosen, "similar-chosen")
    few = chosen.count() <= _BROADCAST_ROWS
    same = (F.col("mark") == F.col("chosen_mark")) & F.col("key").eqNullSafe(F.col("chosen_key"))
    found = rows.join(F.broadcast(chosen) if few else chosen, same)

    def again(cols: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {c: [] for c in ("node", "component", "band", "value")}
        for node, component, band, value in zip(cols["node"], cols["component"], cols["band"], cols["text"]):
            grams = shingles(value, size)
            if len(grams) and set_hash(grams) == node:
                for c, v in zip(out, (node, component, band, grams.tobytes())):
                    out[c].append(v)
        return out

    def link(values: pa.ChunkedArray) -> np.ndarray:
        return link_block([np.frombuffer(v.as_py(), np.uint64) for v in values], percent)

    sets = stored(mapped(found, again, "node long, component long, band int, value binary").dropDuplicates(["node"]),
                  "similar-grams")
    return components(_links_in_tiles(sets, link, "similar-links"))


def _links_in_tiles(sets: DataFrame, label: Callable[[pa.ChunkedArray], np.ndarray], name: str) -> DataFrame:
    """Edges ``(a, b)`` that connect what ``label`` connects, family by family.

    ``sets`` has ``node``, ``component`` (the family), ``band`` and ``value``. A
    family of more than a block is cut into blocks of sets of one size band.
    """
    whole = sets.groupBy("component").agg((F.count("*") <= _BLOCK).alias("whole"))
    sets = sets.join(whole, "component").withColumn("band", F.when(F.col("whole"), 0).otherwise(F.col("band")))
    count = sets.groupBy("component", "band").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    around = Window.partitionBy("component").orderBy("band")
    beside = lambda move, step: F.when(move("band").over(around) == F.col("band") + step, move("blocks").over(around)).otherwise(0)
    count = count.withColumns({"below": beside(F.lag, -1), "above": beside(F.lead, 1)})
    tile = lambda low, i, high, j: F.struct(low.alias("low"), i.alias("i"), high.alias("high"), j.alias("j"))
    each = lambda n, make: F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), make)
    band, own, none = F.col("band"), F.col("own"), F.array().cast("array<struct<low:int,i:int,high:int,j:int>>")
    tiles = sets.join(count, ["component", "band"]).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int") + 1)
    # Sets of a block meet their own band, and both neighbours.
    tiles = tiles.select("node", "component", "value", F.explode(F.concat(
        each(F.col("blocks"), lambda k: tile(band, F.least(own, k), band, F.greatest(own, k))),
        F.when(F.col("above") > 0, each(F.col("above"), lambda k: tile(band, own, band + 1, k))).otherwise(none),
        F.when(F.col("below") > 0, each(F.col("below"), lambda k: tile(band - 1, k, band, own))).otherwise(none))).alias("tile"))

    def link(tile: pa.Table) -> pa.Table:
        nodes, first = np.unique(tile["node"].to_numpy(), return_index=True)
        found = label(tile["value"].take(pa.array(first)))
        joined = found != np.arange(len(found))
        return pa.table({"a": nodes[found[joined]], "b": nodes[joined]})

    return stored(tiles.groupBy("component", "tile").applyInArrow(link, "a long, b long"), name)
