"""Main text of web pages by tag-path ratios.

Every text block has a path of tags from the root. An article's blocks share few paths that carry much
text and punctuation; menus and notices have paths with little of both. The ratios of all blocks on a
path are put together, smoothed along the page, fused and held against a threshold. The blocks that
pass are content, and with them what stands beside them in the smallest element that holds them all.
Tags and class names that speak against an element count only while its path holds less content than
the rest of the page: a wrapper named after its sidebar is no sidebar.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.shared import read

#: Elements whose content is no text of the page, up to their end tag.
_SKIPPED = "script style noscript template title textarea select iframe object svg math canvas audio video button"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>"
    rf"|<({_SKIPPED.replace(' ', '|')})\b[^>]*(?:/>|>.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.IGNORECASE | re.DOTALL,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a block; all others begin and end one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: What a start tag ends, if it is open: HTML lets authors leave out these end tags.
CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
    "th": ("td", "th"), "option": ("option",), "body": ("head",),
}
#: Elements that no open element of a list or table is closed across.
SCOPE = frozenset("ul ol dl table article section div main body html".split())
#: Elements that can hold an article.
HOLDERS = frozenset("html body main article section div td".split())
BOILERPLATE = frozenset("nav footer aside form head dialog menu".split())
#: Words in a class, id or role that speak against an element.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|login|menu|modal"
    r"|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: What readers write is as rich in text as an article, so its paths cannot speak for it.
TALK = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
#: Blocks that belong to an article however short they are.
TERSE = frozenset("h1 h2 h3 h4 h5 h6 td th caption figcaption pre dt dd".split())
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)
STOPS = re.compile(r"[.,;:!?…。，、！？]")


@dataclass
class Element:
    tag: str
    path: str
    parents: tuple[int, ...]
    #: Whether its tag or names speak against it, and whether it is left out whatever it holds.
    doubted: bool
    excluded: bool
    in_link: bool = False
    #: Characters directly in the element's blocks, and those of them in links.
    size: int = 0
    linked: int = 0


@dataclass
class Page:
    """Elements in page order and the text blocks with the element each stands in."""

    elements: list[Element] = field(default_factory=lambda: [Element("", "", (), False, False)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Split a page into blocks of text. Tags that are left open or closed wrongly do no harm."""
    page, stack, text, at, linked = Page(), [0], [], 0, 0

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        if page.elements[stack[-1]].in_link:
            linked += len(piece.strip())

    def end_block() -> None:
        nonlocal linked
        if found := " ".join(html.unescape("".join(text)).split()):
            inner = next(i for i in reversed(stack) if page.elements[i].tag not in INLINE)
            page.blocks.append((inner, found))
            page.elements[inner].size += len(found)
            page.elements[inner].linked += linked
        text.clear()
        linked = 0

    def close(tags: tuple[str, ...], scope: frozenset[str]) -> None:
        for place in range(len(stack) - 1, 0, -1):
            tag = page.elements[stack[place]].tag
            if tag in tags:
                del stack[place:]
                return
            if tag in scope:
                return

    for token in TOKEN.finditer(source):
        add(source[at : token.start()])
        at = token.end()
        ending, tag = token[2], (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        if tag not in INLINE:
            end_block()
        if ending:
            close((tag,), frozenset() if tag in SCOPE else SCOPE)
        elif tag not in VOID:
            if tag not in INLINE:
                close(("p", "h1", "h2", "h3", "h4", "h5", "h6"), SCOPE | {"li", "td", "th", "dd", "blockquote"})
            close(CLOSES.get(tag, ()), SCOPE)
            parent = page.elements[stack[-1]]
            names = " ".join("".join(x) for x in NAMES.findall(token[4]))
            article = tag in ("html", "body", "article", "main")
            word = None if article else MARKED.search(names)
            doubted = tag in BOILERPLATE or (tag == "header" and "/article" not in parent.path) or bool(word)
            doubt = f"?{word[0].strip(' _-').lower() if word else ''}" if doubted else ""
            page.elements.append(
                Element(
                    tag,
                    parent.path if tag in INLINE else f"{parent.path}/{tag}{doubt}",
                    (*parent.parents, stack[-1]),
                    doubted,
                    parent.excluded or bool(HIDDEN.search(token[4])) or (not article and bool(TALK.search(names))),
                    tag == "a" or parent.in_link,
                )
            )
            stack.append(len(page.elements) - 1)
    add(source[at:])
    end_block()
    return page


def path_scores(page: Page) -> np.ndarray:
    """Each block's fused ratio: text and punctuation per block of its path, both smoothed along the page."""
    paths = [page.elements[at].path for at, _ in page.blocks]
    totals: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, (_, text) in zip(paths, page.blocks, strict=True):
        total = totals[path]
        total[0] += len(text)
        total[1] += len(STOPS.findall(text))
        total[2] += 1
    ratios = np.array([(totals[p][0] / totals[p][2], totals[p][1] / totals[p][2]) for p in paths])
    weights = np.array([1.0, 2.0, 4.0, 2.0, 1.0])
    known = np.convolve(np.ones(len(paths)), weights)[2:-2]
    smooth = np.stack([np.convolve(column, weights)[2:-2] / known for column in ratios.T])
    return smooth[0] * (1 + smooth[1])


def content(page: Page) -> np.ndarray:
    """Which blocks are content: those whose score is at least half the mean."""
    scores = path_scores(page)
    return scores >= 0.5 * scores.mean()


def without_boilerplate(page: Page) -> Page:
    """The page without the doubted elements whose paths hold less content than all that is not doubted.

    Where an article is marked as such, doubts about what lies outside it stand.
    """
    blocks = [(at, text) for at, text in page.blocks if not page.elements[at].excluded]
    page = Page(page.elements, blocks)
    doubts = [[e for e in (*page.elements[at].parents, at) if page.elements[e].doubted] for at, _ in blocks]
    cleared: set[str] = set()

    def marked(at: int, doubted: list[int]) -> bool:
        line = (*page.elements[at].parents, at)
        return any(page.elements[e].tag in ("article", "main") for e in line if not doubted or e < doubted[0])

    while any(doubts):
        held: dict[str, int] = defaultdict(int)
        inside = [marked(at, doubted) for (at, _), doubted in zip(blocks, doubts, strict=True)]
        for (_, text), doubted, rich, mine in zip(blocks, doubts, content(page), inside, strict=True):
            if any(inside) and not mine:
                continue
            # Only the outermost doubt is weighed; those inside it have their turn when it is cleared.
            held[page.elements[doubted[0]].path if doubted else ""] += len(text) * bool(rich and STOPS.search(text))
        path = max(held, key=lambda p: (held[p], not p), default="")
        if not path:
            break
        cleared.add(path)
        doubts = [[e for e in doubted if page.elements[e].path not in cleared] for doubted in doubts]
    return Page(page.elements, [block for block, doubted in zip(blocks, doubts, strict=True) if not doubted])


def extract(source: str | None) -> str:
    """The article's blocks, one a line; empty if the page has none.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out wherever they stand.
    """
    page = without_boilerplate(parse(source or ""))
    if not page.blocks:
        return ""
    lines = [(*page.elements[at].parents, at) for at, _ in page.blocks]
    tags = [page.elements[at].tag for at, _ in page.blocks]
    chosen = content(page)
    paths = [page.elements[at].path for at, _ in page.blocks]
    stopped = {path for path, (_, text) in zip(paths, page.blocks, strict=True) if STOPS.search(text)} or set(paths)
    rich = {e for line, path, good in zip(lines, paths, chosen, strict=True) if good and path in stopped for e in line}
    main = [line for line, tag in zip(lines, tags, strict=True) if line[-1] in rich or tag == "h1"] or lines
    shared = set(main[0]).intersection(*main[1:])
    holder = max(e for e in shared if page.elements[e].tag in HOLDERS or e == 0)

    items: dict[int, list[int]] = defaultdict(lambda: [0, 0])
    for line in {line for line, tag in zip(lines, tags, strict=True) if tag == "li"}:
        total = items[line[-2]]
        total[0] += page.elements[line[-1]].size
        total[1] += page.elements[line[-1]].linked

    def belongs(line: tuple[int, ...], tag: str) -> bool:
        inner = max(e for e in line if page.elements[e].tag in HOLDERS or e == 0)
        # A list in a box of its own is part of the article unless it is a list of links.
        plain = tag == "li" and items[line[-2]][1] < 0.5 * items[line[-2]][0]
        return holder in line and (inner == holder or inner in rich or tag in TERSE or plain)

    return "\n".join(text for (_, text), line, tag in zip(page.blocks, lines, tags, strict=True) if belongs(line, tag))


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [extract(source.as_py()) for source in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: ``page_id``, ``url``, ``text``, ``n_chars``; a null page has an empty one."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(_run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return main_text(read(spark, sf_dir, "pages"))
