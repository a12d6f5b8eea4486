"""Text blocks of a web page with the path of tags above them, and sample pages.

``read_blocks`` is forgiving: unclosed and stray tags, cut-off pages and text
without any markup all give blocks.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from typing import NamedTuple

import numpy as np

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|title|textarea|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)|(?P<other><[!?])|</\Z", re.S | re.I)
_REST = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
_MARK = re.compile(r"""[>"']""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME_WORD = re.compile(r"[a-z]+", re.I)

_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
    "time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next of their kind starts; any block ends a paragraph.
_SELF_CLOSING = frozenset("li tr td th dd dt option".split())


class Block(NamedTuple):
    text: str
    #: Distinct tags and class, id and role words of the enclosing elements.
    path: tuple[str, ...]
    #: Share of the text that is link text.
    linked: float


class _TagEnds:
    """Where tags end: at the first ``>`` outside quotes.

    If a quote in a tag never closes, the tag ends at its first ``>``, and a tag
    without one at the end of the page. The first such quote makes an index of
    all quotes, so that many of them take no longer than one.
    """

    def __init__(self, page: str) -> None:
        self.page, self.marks = page, None

    def after(self, at: int) -> int:
        if self.marks is None:
            if m := _REST.match(self.page, at):
                return m.end()
            self._index()
        return self.ends[bisect_left(self.marks, at)] or self.page.find(">", at) + 1 or len(self.page)

    def _index(self) -> None:
        self.marks = [m.start() for m in _MARK.finditer(self.page)]
        self.ends, following = [0] * (len(self.marks) + 1), {}
        for k in range(len(self.marks) - 1, -1, -1):
            mark = self.page[self.marks[k]]
            if mark == ">":
                self.ends[k] = self.marks[k] + 1
                continue
            if mark in following:
                self.ends[k] = self.ends[following[mark] + 1]
            following[mark] = k


def read_blocks(page: str | None) -> list[Block]:
    """Text between block-level tags, decoded, with single spaces, in page order."""
    page = page or ""
    blocks: list[Block] = []
    #: Open elements, each with the distinct words of its whole path.
    stack: list[tuple[str, tuple[str, ...]]] = []
    opened: Counter[str] = Counter()
    tag_ends = _TagEnds(page)
    parts: list[str] = []
    linked = links = at = 0

    def add_text(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) if links else 0

    def close_block() -> None:
        nonlocal linked
        raw = "".join(parts)
        text = " ".join((html.unescape(raw) if "&" in raw else raw).split())
        if text:
            blocks.append(Block(text, stack[-1][1] if stack else (), min(1.0, linked / len(raw))))
        parts.clear()
        linked = 0

    while m := _TOKEN.search(page, at):
        add_text(page[at:m.start()])
        at = m.end()
        if m["other"]:
            at = page.find(">", at) + 1 or len(page)
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        at = tag_ends.after(at)
        if tag in _INLINE:
            links = max(0, links + (-1 if m["end"] else 1)) if tag == "a" else links
            continue
        close_block()
        links = 0
        if m["end"]:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
        elif stack and (stack[-1][0] == "p" or stack[-1][0] == tag in _SELF_CLOSING):
            opened[stack.pop()[0]] -= 1
        if not m["end"] and tag not in _VOID:
            rest = page[m.end():at]
            names = [w.lower() for n in _NAMES.findall(rest) for w in _NAME_WORD.findall(n)] if "=" in rest else ()
            path = stack[-1][1] if stack else ()
            new = [w for w in dict.fromkeys((f"<{tag}>", *names)) if w not in path]
            stack.append((tag, (*path, *new) if new else path))
            opened[tag] += 1
    add_text(page[at:])
    close_block()
    return blocks


_MAIN = ("article", "main", "div post", "div entry-content", "div article-body", "div story", "section content",
         "div main-content", "div text", "div post-body", "td content", "div article")
_BESIDE = (
    "nav", "nav menu", "div menu", "div navbar", "ul nav-links", "div breadcrumbs", "header", "header site-header", "div header",
    "div masthead", "footer", "div footer", "footer site-footer", "div copyright", "aside", "aside sidebar", "div sidebar",
    "div widget", "div ad", "div ads", "div advert", "div advertisement", "div sponsored", "div banner", "div promo",
    "div cookie-notice", "div notice", "div consent", "div alert", "div popup", "form", "form search", "div login-form",
    "form newsletter", "div newsletter", "div subscribe", "div comments", "section comments", "ol comment-list",
    "div comment", "div reply", "div related", "div recommended", "div share", "div social", "div tags", "div pagination")
_USUAL = ("menu home about contact login search subscribe newsletter cookies privacy terms rights reserved copyright "
          "advertisement sponsored share follow comments reply related next previous sign accept").split()


def _element(name: str, inner: str, draw: np.random.Generator) -> str:
    tag, _, names = name.partition(" ")
    attribute = f' {draw.choice(["class", "class", "id"])}="{names}"' if names else ""
    return f"<{tag}{attribute}>{inner}</{tag}>"


def sample_page(words: np.ndarray, draw: np.random.Generator) -> tuple[str, set[str]]:
    """A made-up page in one of many layouts, and the texts of its main blocks.

    Main text and surroundings use the same words, so that tags decide, apart
    from a few words that surroundings often have.
    """
    main_texts: set[str] = set()

    def text(longest: int, usual: bool = False) -> str:
        chosen = list(words[draw.integers(0, len(words), int(draw.integers(1, longest + 1)))])
        return " ".join(chosen + ([str(draw.choice(_USUAL))] if usual and draw.random() < 0.4 else []))

    def beside() -> str:
        name = str(draw.choice(_BESIDE))
        kind = draw.integers(4)
        if kind == 0 or "nav" in name or "menu" in name:
            items = "".join(f'<li><a href="/x">{text(3, True)}</a></li>' for _ in range(draw.integers(1, 8)))
            return _element(name, f"<ul>{items}</ul>", draw)
        if kind == 1:
            return _element(name, "".join(f"<p>{text(40, True)}</p>" for _ in range(draw.integers(1, 4))), draw)
        if kind == 2:
            heading = draw.choice(["h1", "h2", "h3"])
            return _element(name, f"<{heading}>{text(4, True)}</{heading}><div>{text(25, True)}</div>", draw)
        return _element(name, text(20, True), draw)

    def main() -> str:
        parts = []
        for k in range(int(draw.integers(1, 14))):
            body = text(60 if draw.random() < 0.7 else 4)
            main_texts.add(body)
            tag = "h1" if k == 0 and draw.random() < 0.8 else str(draw.choice(["p"] * 8 + ["h2", "li", "blockquote", "td", "div", "pre"]))
            style = draw.integers(8)
            if style == 0:
                parts.append(f"<p><b>{body}<br>")
            elif style == 1:
                first, _, rest = body.partition(" ")
                parts.append(f'<{tag}><a href="/y">{first}</a>{" " if rest else ""}{rest}</{tag}>')
            else:
                parts.append(f"<{tag}>{body}</{tag}>")
            if draw.random() < 0.15:
                parts.append(beside())
        return "".join(parts)

    body = _element(str(draw.choice(_MAIN)), main(), draw)
    if draw.random() < 0.3:
        body = _element(str(draw.choice(["main", "div page", "div wrapper", "div container"])), body + (beside() if draw.random() < 0.5 else ""), draw)
    before = "".join(beside() for _ in range(draw.integers(0, 4)))
    after = "".join(beside() for _ in range(draw.integers(0, 4)))
    return f"<html><body>{before}{body}{after}</body></html>", main_texts
