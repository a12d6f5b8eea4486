"""Verdicts on web addresses: rules first, then a list of blocked domains.

The list is a cascade of Bloom filters. The first filter holds the listed keys.
The second holds the keys of the corpus that pass the first although they are not
listed, the third the listed keys that pass the second, and so on until no key is
judged wrongly. Over the keys it was built with the cascade is exact, in about ten
bits for each listed key, and judging an address takes no join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import stored

#: Words that name a topic for which a domain is blocked.
BLOCKED_TOPICS = ("ads", "adult", "bet", "bets", "casino", "gambling", "pills", "poker", "porn", "spam", "xxx")

_BITS_PER_KEY = 10
_PROBES = 4
#: Bits of one piece of a filter, which a single task puts together.
_PIECE = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASHES = "a long, b long, listed boolean"


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Host (in lower case) and path of an address; both empty if it is null or has no ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def domains(host: Column) -> Column:
    """The host and every domain above it, as an array; empty for an empty host."""
    parts = F.split(host, r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(above)


def names_topic(domain: Column, topics: Sequence[str] = BLOCKED_TOPICS) -> Column:
    """Whether the first label of a domain has one of ``topics`` as a word."""
    return F.arrays_overlap(F.split(F.substring_index(domain, ".", 1), "[-_]"), F.array(*map(F.lit, topics)))


def _probes(a: np.ndarray, b: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Bits of each key in the filter of one level, one row per probe."""
    a, b = a.view(np.uint64), b.view(np.uint64)
    rows = []
    for k in range(level * _PROBES, (level + 1) * _PROBES):
        mixed = (a ^ (b * np.uint64(2 * k + 1))) * np.uint64(0x9E3779B97F4A7C15)
        rows.append((mixed ^ (mixed >> np.uint64(32))) % np.uint64(bits))
    return np.array(rows).astype(np.int64)


def _within(filters: Sequence[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many filters, from the first on, each key passes."""
    passed, left = np.zeros(len(a), np.int64), np.arange(len(a))
    for level, bits in enumerate(filters):
        at = _probes(a[left], b[left], level, 8 * len(bits))
        left = left[((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=0)]
        passed[left] += 1
    return passed


def _filter(keys: DataFrame, level: int, rows: int) -> np.ndarray:
    """The filter over ``rows`` hashed keys. Tasks put pieces of fixed size together."""
    size = 8 * -(-rows * _BITS_PER_KEY // 8)

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(_probes(batch["a"].to_numpy(), batch["b"].to_numpy(), level, size))
            yield pa.RecordBatch.from_pydict({"piece": at // _PIECE, "at": at % _PIECE})

    def piece(group: pa.Table) -> pa.Table:
        whole = np.zeros(_PIECE, np.uint8)
        whole[group["at"].to_numpy()] = 1
        return pa.table({"piece": group["piece"][:1], "bits": [np.packbits(whole, bitorder="little").tobytes()]})

    pieces = keys.mapInArrow(bits, "piece long, at long").distinct().groupBy("piece").applyInArrow(
        piece, "piece long, bits binary")
    whole = np.zeros(-(-size // _PIECE) * _PIECE // 8, np.uint8)
    for row in pieces.toLocalIterator():
        whole[row.piece * _PIECE // 8:(row.piece + 1) * _PIECE // 8] = np.frombuffer(row.bits, np.uint8)
    return whole[:size // 8]


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("a"), F.xxhash64(F.lit("second"), key).alias("b")]


def build_cascade(keys: DataFrame) -> list[np.ndarray]:
    """Filters that tell the listed keys of ``keys`` (``key``, ``listed``) from all others.

    Null keys are left out, and a key that is listed in any row is listed. Each
    filter holds the keys that the filters before it judge wrongly.
    """
    hashed = stored(keys.where("key IS NOT NULL").groupBy(*_hashes(F.col("key"))).agg(
        F.max(F.coalesce("listed", F.lit(False))).alias("listed")), "url-keys")
    filters: list[np.ndarray] = []
    while True:
        level = len(filters)

        def wrong(batches: Iterator[pa.RecordBatch], filters=tuple(filters)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                passed = _within(filters, batch["a"].to_numpy(), batch["b"].to_numpy())
                yield batch.filter(pa.array(passed == len(filters)))

        left = hashed.where(F.col("listed") == (level % 2 == 0)).mapInArrow(wrong, _HASHES)
        rows = left.count()
        if not rows:
            return filters
        if level > 64:
            raise ValueError("two different keys share both hashes")
        filters.append(_filter(left, level, rows))


def is_listed(keys: Column, filters: Sequence[np.ndarray], df: DataFrame) -> Column:
    """Whether any key of an array column is listed. ``filters`` are sent to each executor once."""
    sent = df.sparkSession.sparkContext.broadcast(list(filters))

    @F.pandas_udf("boolean")
    def probe(a, b):
        import pandas as pd

        a, b = pa.array(a), pa.array(b)
        rows = np.repeat(np.arange(len(a)), pc.list_value_length(a).to_numpy())
        passed = _within(sent.value, a.flatten().to_numpy(), b.flatten().to_numpy())
        found = np.zeros(len(a), bool)
        found[rows[passed % 2 == 1]] = True
        return pd.Series(found)

    return probe(*(F.transform(keys, lambda key: _hashes(key)[k]) for k in (0, 1)))


def filter_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]], listed: Column, url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every page.

    ``rules`` are (verdict, host, path). A rule fits its host and all hosts below
    it, if the page's path starts with the rule's; the longest fitting rule decides,
    and ``rule`` names it as host and path. Without a rule a page is blocked if
    its host or a domain above it is listed. ``listed`` says so for the column
    ``domain``, which holds each such domain of the corpus once.

    A null address, or one without ``://``, has an empty host and path and is
    allowed. Repeated rows each get the same verdict; columns with the added names
    are replaced.
    """
    host, path = split_url(url)
    pages = pages.withColumns({"host": host, "path": path})
    found = pages.select("host").distinct().select(F.explode(domains(F.col("host"))).alias("domain")).distinct()
    filters = build_cascade(found.select(F.col("domain").alias("key"), listed.alias("listed")))
    rule = decided = F.lit(None).cast("string")
    for verdict, at, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == at) | F.col("host").endswith("." + at)) & F.col("path").startswith(start)
        rule, decided = F.when(fits, at + start).otherwise(rule), F.when(fits, verdict).otherwise(decided)
    blocked = is_listed(domains(F.col("host")), filters, pages)
    return pages.withColumns({"rule": rule, "verdict": F.coalesce(decided, F.when(blocked, "block").otherwise("allow"))})
