"""Secret scan: credential spans in text, with weak parts linked into credentials.

Three patterns are reported wherever they match: an assignment to a secret-like
name, a cloud access identifier and a long hexadecimal run. Weaker parts (login
names, short secrets, endpoints) say little alone. They are joined by position:
a weak secret counts only where an access identifier lies in the same scope,
which is a stretch of text without a blank line. Endpoints in the scope of such a
pair are reported with it.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickwise.llm.tables import mapped

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: Start of a name or of a part of it, as in ``DB_USER`` and ``dbUser``.
_PART = r"(?:(?<![A-Za-z0-9])|(?=[A-Z][a-z]))"
_WEAK_SECRET = re.compile(
    r"""(?:(?i:password|passwd|passphrase|secret|token|(?:(?:api|secret|private|access)[_\x20-]?){1,3}key)"""
    rf"""|{_PART}(?i:pass|pwd|auth|key))["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=!@#$%^&*-]{{6,}}""", re.A)
_WEAK_ID = re.compile(
    rf"""(?:\bAKIA[A-Z0-9]{{4,13}}\b|{_PART}(?i:user(?:_?name)?|login|client_?id|account|access_?key_?id)["']?\x20*[:=]"""
    r"""\x20*["']?[A-Za-z0-9_.@-]{3,})""", re.A)
_ENDPOINT = re.compile(
    r"""(?:\b(?:https?|ftp|sftp|s3|redis|amqp|mongodb|mysql|postgres(?:ql)?)://[^\s"'<>]+"""
    rf"""|{_PART}(?i:host(?:name)?|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.:-]{{3,}})""", re.A)
_SCOPE_END = re.compile(r"\n[\x20\t\r]*\n")

#: Order of kinds that start at the same character.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
_BASE = 3


class Span(NamedTuple):
    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def strong_spans(text: str) -> list[Span]:
    """Matches of the three patterns that need no further evidence, in text order."""
    found = []
    if ":" in text or "=" in text:
        found += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _any_between(starts: list[int], low: int, high: int) -> bool:
    k = bisect_left(starts, low)
    return k < len(starts) and starts[k] <= high


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak parts whose complementary parts lie in the same scope."""
    if ":" not in text and "=" not in text:
        return []
    secrets = [Span(m.start(), 4, m.end()) for m in _WEAK_SECRET.finditer(text)]
    known = [s for s in strong if s.kind == 0]
    if not secrets and not known:
        return []
    names = [Span(m.start(), 3, m.end()) for m in _WEAK_ID.finditer(text)]
    id_starts = sorted(s.start for s in names + [s for s in strong if s.kind == 1])
    if not id_starts:
        return []
    ends = [m.start() for m in _SCOPE_END.finditer(text)]

    def scope(s: Span) -> tuple[int, int]:
        k = bisect_left(ends, s.start)
        return ends[k - 1] if k else 0, ends[k] if k < len(ends) else len(text)

    secrets = [s for s in secrets if _any_between(id_starts, *scope(s))]
    secret_starts = sorted(s.start for s in secrets + known)
    names = [s for s in names if _any_between(secret_starts, *scope(s))]
    pairs = sorted(s.start for s in secrets + names)
    places = [Span(m.start(), 5, m.end()) for m in _ENDPOINT.finditer(text)] if pairs else []
    places = [s for s in places if _any_between(pairs, *scope(s))]
    # Ends that never fall let one lookup tell whether a strong span reaches past a start.
    starts, ends = [s.start for s in strong], list(accumulate((s.end for s in strong), max))

    def covered(s: Span) -> bool:
        before = bisect_left(starts, s.end)
        return before > 0 and ends[before - 1] > s.start

    return [s for s in secrets + names + places if not covered(s)]


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Scan every text; one row per input row, in which a null text has no spans.

    Returns the key, the number of spans of each strong kind, the SHA-256 of the
    strong spans and all spans as ``kind:start:end`` in code points. Other
    columns of the input are ignored. The scan is per row, so repeated rows,
    ties and skewed keys need no care and nothing is shuffled.
    """

    def scan(cols: dict[str, list]) -> dict[str, list]:
        out = {"key": cols["key"], "n_assign": [], "n_access": [], "n_hex": [], "base_sha256": [], "spans": []}
        for value in cols["text"]:
            value = value or ""
            strong = strong_spans(value)
            for kind in range(_BASE):
                out[f"n_{KINDS[kind]}"].append(sum(s.kind == kind for s in strong))
            out["base_sha256"].append(hashlib.sha256(",".join(map(str, strong)).encode()).hexdigest())
            out["spans"].append(",".join(map(str, sorted(strong + linked_spans(value, strong)))))
        return out

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = dict(rows.dtypes)["key"]
    schema = f"key {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return mapped(rows, scan, schema).withColumnRenamed("key", key)
