"""Main text of web pages by tag-path ratios.

Every block of text has a path of tags from the root. For each path of a page,
the length and the punctuation of its text are summed and set against its
number of blocks and its links: article paragraphs are long, punctuated and
share a path, while menus, buttons and captions are short. The two ratios are
smoothed over neighbouring blocks and multiplied; paths whose blocks reach a
share of the page's best are content. A container whose text is mostly content
is taken whole, so that headings and short paragraphs of an article stay.

Forms and containers named like a sidebar, advert or comments are left out first,
but only if the ratios find most of the page's content elsewhere: wrappers around an
article bear such names too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
                    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attrs>(?:=\s*\"[^\"]*(?:\"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*)(?:>|\Z)|(?P<text>[^<]+|<)", re.S | re.I)
#: Tags inside a line of text; they neither end a block nor belong to its path.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Parts that are never the article.
_ASIDE = set("nav footer aside head button select dialog menu".split())
_ASIDE_NAME = re.compile(r"(?:^|[\s_-])(?:ads?|advert(?:s|isements?|ising|orial)?|sponsor(?:s|ed)?|banner|promo(?:s|tions?)?|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|comments?|replies|disqus|"
                         r"sidebar|menu|nav(?:s|bar|igation|menu)?|breadcrumbs?|footer|related|recommend(?:ed|ations?)|share|sharing|social|login|signup)(?:$|[\s_-])", re.I)
_NAME = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_MARKS = re.compile(r"[.,;:!?。，、；：！？]")
_SHARE, _ARTICLE, _WINDOW = 0.2, 10.0, np.array([0.25, 0.5, 0.25])
#: Path, text, characters inside links, and the containers around it that are named like an aside.
Block = tuple[tuple[str, ...], str, int, tuple["_Named", ...]]


@dataclass(eq=False)
class _Named:
    """A container named like an aside, or a form. plainly: a whole name says so, not a part of one."""

    plainly: bool
    has_article: bool = False


def blocks(page: str) -> list[Block]:
    """Each block of text outside menus, forms and the like."""
    out, path, skipped = [], [], 0
    text: list[str] = []
    linked, in_link = 0, False

    def close():
        nonlocal text, linked
        words = " ".join("".join(text).split()) if text else ""
        if words:
            out.append((tuple(tag for tag, _, _ in path), words, linked, tuple(named for _, _, named in path if named)))
        text, linked = [], 0

    for m in _TOKEN.finditer(page):
        if m["text"] is not None:
            if not skipped:
                # Piece by piece, since markup ends a character reference.
                text.append(html.unescape(m["text"]))
                linked += in_link * len(m["text"])
            continue
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE and not (m["attrs"] and not m["end"] and _named(tag, m["attrs"])) and not any(t == tag for t, _, _ in path[-1:]):
            in_link = not m["end"] if tag == "a" else in_link
            continue
        if tag == "br":
            text.append(" ")
            continue
        if not skipped:
            close()
        if tag in _VOID:
            continue
        if m["end"]:
            if any(t == tag for t, _, _ in path):
                while True:
                    t, aside, _ = path.pop()
                    skipped -= aside
                    if t == tag:
                        break
            continue
        if path and (path[-1][0] == "p" or path[-1][0] == tag in ("li", "dt", "dd", "tr", "td", "th", "option")):
            skipped -= path.pop()[1]
        inside = any(t in ("article", "main") for t, _, _ in path)
        aside = tag in _ASIDE or tag == "header" and not inside
        if tag in ("article", "main"):
            for _, _, named in path:
                if named:
                    named.has_article = True
        path.append((tag, aside, _named(tag, m["attrs"])))
        skipped += aside
    if not skipped:
        close()
    return out


def _named(tag: str, attrs: str) -> _Named | None:
    if tag == "form":  # some sites wrap the whole page in one
        return _Named(True)
    names = [] if tag in ("html", "body", "article", "main") else ["".join(x) for x in _NAME.findall(attrs)]
    if not any(map(_ASIDE_NAME.search, names)):
        return None
    return _Named(any(_ASIDE_NAME.fullmatch(word) for x in names for word in x.split()))


def _content_paths(found: list[Block]) -> set[tuple[str, ...]]:
    """Paths whose blocks reach a share of the page's best score."""
    paths = {p: i for i, p in enumerate(dict.fromkeys(p for p, *_ in found))}
    of = np.array([paths[p] for p, *_ in found])
    size = np.array([len(t) for _, t, *_ in found], float)
    plain = np.maximum(size - [n for _, _, n, _ in found], 0)
    marks = np.array([len(_MARKS.findall(t)) for _, t, *_ in found], float)
    number = np.bincount(of)
    by_length, by_marks = np.bincount(of, plain) / number, np.bincount(of, marks) / number
    # Smooth over neighbours in page order, then fuse both ratios.
    smooth = [np.convolve(np.r_[x[of[0]], x[of], x[of[-1]]], _WINDOW, "valid") for x in (by_length, by_marks + 0.1)]
    score = np.bincount(of, smooth[0] * smooth[1]) / number
    score *= [_ARTICLE if "article" in p or "main" in p else 1.0 for p in paths]
    return {p for p, i in paths.items() if score[i] >= _SHARE * score.max()}


def _without_asides(found: list[Block]) -> list[Block]:
    """The blocks outside containers that are named like an aside and hold a minor part of the content.

    Comments can outgrow their article, so a container that is plainly named is
    an aside unless next to nothing is left without it.
    """
    if not any(named for *_, named in found):
        return found
    content = _content_paths(found)
    inside: dict[_Named, int] = {}
    total = 0
    for path, text, _, around in found:
        n = len(text) * (path in content)
        total += n
        for named in around:
            inside[named] = inside.get(named, 0) + n
    asides = {x for x, n in inside.items() if not x.has_article and n <= (0.95 if x.plainly else 0.5) * total}
    left = [x for x in found if asides.isdisjoint(x[3])]
    return left if any(x[0] in content for x in left) else found


def main_text(page: str) -> str:
    """The article of a page: its blocks in page order, joined by one space."""
    found = _without_asides(blocks(page))
    if not found:
        return ""
    content = _content_paths(found)
    totals: dict[tuple[str, ...], list[float]] = {}
    for path, text, *_ in found:
        n = len(text)
        for k in range(2, len(path) + 1):
            total = totals.setdefault(path[:k], [0, 0])
            total[0] += n
            total[1] += n * (path in content)
    whole = {p for p, (n, own) in totals.items() if own > 0.5 * n and p[-1] not in ("html", "body")}
    return " ".join(t for p, t, *_ in found if p in content or any(p[:k] in whole for k in range(2, len(p) + 1)))


def extract_main_text(pages: DataFrame, id: str = "page_id", url: str = "url", markup: str = "html") -> DataFrame:
    """Article text of every whole page, a row for each row: id, url, text, n_chars (code points).

    Character references are decoded and white space inside a block becomes one
    space. Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. Null, empty and text-free pages
    give an empty text; broken and cut-off markup is read as far as it goes.
    """
    chosen = pages.select(F.col(id), F.col(url).cast("string"), F.coalesce(F.col(markup).cast("string"), F.lit("")).alias("_html"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [main_text(x) for x in rows.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [id, url, "text", "n_chars"])

    return chosen.mapInArrow(run, f"`{id}` {chosen.schema[0].dataType.simpleString()}, `{url}` string, text string, n_chars long")
