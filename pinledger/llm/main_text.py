"""Extract the main text of web pages by a minimum cut through their blocks.

A page is read into blocks of text with what surrounds them. A linear classifier gives
each block a cost for either label, content or boilerplate; blocks that follow each
other, or share a parent element, cost something if their labels differ. The labelling
of least total cost is the minimum cut between the two labels, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinledger.llm.arrow_texts import map_texts

#: Elements whose content is never shown as text.
UNSEEN = {"head", "script", "style", "template", "noscript", "svg", "iframe", "object", "audio", "video", "canvas"}
#: Elements that hold blocks, and elements that are one block each.
HOLDERS = {"article", "aside", "body", "button", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figure",
           "footer", "form", "header", "html", "li", "main", "menu", "nav", "ol", "section", "select", "table",
           "tbody", "td", "textarea", "tfoot", "th", "thead", "tr", "ul"}
SINGLE = {"address", "blockquote", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "p", "pre"}
#: Elements and whole names in class, id or role that mark the article.
MAIN_TAGS = {"article", "main"}
MAIN_NAMES = {
    "article", "article-body", "article-content", "articlebody", "content", "entry", "entry-content", "main",
    "main-content", "page-content", "post", "post-body", "post-content", "story", "story-body"}
#: Elements that surround the article. Some pages put everything into a form, so an article in a form still counts.
OUTER_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
AROUND_TAGS = {"button", "fieldset", "form", "select", "textarea"}
#: Parts of names, between hyphens or underscores, that mark what surrounds the article, and names that do as a whole.
AROUND_PARTS = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies",
    "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "promotion", "related", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar"}
PAGE_PARTS = {"has", "no", "with", "without"}  # such names say what a page has beside the element
AROUND_NAMES = {"form", "search", "site-header", "widget", "widget-area"}
#: Parts of names of readers' comments, which read like an article and often are article elements.
COMMENT_PARTS = {"comment", "comments", "disqus", "replies", "reply", "respond"}

#: Costs: the classifier's weights, and those of a label change between two blocks.
IN_MAIN, AROUND, LONG_TEXT, SENTENCE, LINKS, SHORT_TEXT = 4.0, -9.0, 1.5, 0.5, -3.0, -1.0
OUTER = -10.0  # like AROUND, also for articles inside
NAMED = -3.25  # a name alone, where no article is marked, is outweighed by a paragraph of twice LONG_TEXT
BESIDE = -4.0  # unmarked text beside a clear article; more than length and a sentence's end outweigh
SHUT = -30.0  # hidden elements and comments, also for articles in them
NEXT, SIBLING = 0.5, 0.5

#: Comments, tags with attributes, declarations, and a tag that the page's end cuts off.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>"""
                    r"""|<[/A-Za-z][^>]*\Z""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none")


#: The enclosing elements whose names speak against their content: a number for each, and its evidence.
Names = tuple[tuple[int, float], ...]


@dataclass
class Block:
    """A run of text without a block boundary, and where it stands."""
    parent: int
    evidence: float
    names: Names = ()
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    def score(self) -> float:
        """How much more the block looks like content than like boilerplate."""
        words = self.text.count(" ") + 1
        score = self.evidence + (2 * LONG_TEXT if words >= 40 else LONG_TEXT if words >= 12 else SHORT_TEXT if words < 5 else 0)
        score += SENTENCE if self.text[-1] in ".!?…。" else 0
        return score + (LINKS if 2 * self.linked > len(self.text) else 0)


@dataclass
class Inside:
    """What an open element says about the text in it."""
    tag: str = ""
    evidence: float = 0.0
    names: Names = ()
    number: int = 0


def _opened(tag: str, attributes: str, around: Inside, number: int, by_name: bool) -> tuple[Inside, int]:
    """An element inside ``around``, and how clearly it marks the article: 0 for not at all."""
    names: set[str] = set()
    if attributes and tag not in ("html", "body"):  # classes of a whole page name what it has, not what it is
        values = {m[1].lower(): (m[2] or "").strip("\"'").lower() for m in _ATTRIBUTE.finditer(attributes)}
        if "hidden" in values or _NOT_SHOWN.search(values.get("style", "")):
            return Inside(tag, SHUT, around.names, number), 0
        names = {name for key in ("class", "id", "role") for name in values.get(key, "").split() if by_name}
    split = [set(re.split("[-_]+", name)) for name in names]
    parts = set().union(*(s for s in split if not s & PAGE_PARTS))
    against = SHUT if parts & COMMENT_PARTS else AROUND if parts & AROUND_PARTS or names & AROUND_NAMES else 0.0
    inside = Inside(tag, around.evidence, (*around.names, (number, against)) if against else around.names, number)
    if around.evidence in (SHUT, OUTER):
        return inside, 0
    if tag in MAIN_TAGS:
        inside.evidence = IN_MAIN
        return inside, 3
    if tag in OUTER_TAGS:
        inside.evidence = OUTER
    elif tag in AROUND_TAGS or (tag == "header" and around.evidence <= 0):
        inside.evidence = AROUND
    elif around.evidence == 0 and names & MAIN_NAMES:
        inside.evidence = IN_MAIN
        return inside, 2
    return inside, int(tag == "h1" and around.evidence >= 0)


def read_blocks(html: str, by_name: bool = True) -> list[Block]:
    """The page's blocks in order. Unclosed, misnested and cut-off markup is read as far as it goes.

    Without ``by_name``, what elements are called is no evidence.
    """
    blocks: list[Block] = []
    open_elements = [Inside()]
    current, at, elements, in_link = Block(0, 0.0), 0, 0, False
    article: tuple[int, int, Names] | None = None  # how clearly it is marked, less the names around it

    def add(text: str) -> None:
        if text:
            text = unescape(text)
            current.parts.append(text)
            current.linked += len(text) * in_link

    def begin(inside: Inside) -> Block:
        current.text = " ".join("".join(current.parts).split())
        if current.text:
            blocks.append(current)
        return Block(open_elements[-1].number, inside.evidence, inside.names)

    while found := _TOKEN.search(html, at):
        add(html[at:found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if tag in UNSEEN and not found[1]:
            if not found[3].endswith("/"):
                end = re.compile(rf"</{tag}\s*>" + (r"|(?=<body\b)" if tag == "head" else ""), re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif tag == "a":
            in_link = not found[1]
        elif tag == "br":
            current.parts.append(" ")
        elif tag in SINGLE or tag in HOLDERS:
            inside = open_elements[-1]
            if not found[1]:
                elements += 1
                inside, marked = _opened(tag, found[3], inside, elements, by_name)
                if marked and (article is None or (marked, -len(inside.names)) > article[:2]):
                    article = marked, -len(inside.names), inside.names
            if tag in HOLDERS:
                in_link = False
                if not found[1]:
                    open_elements.append(inside)
                elif any(e.tag == tag for e in open_elements):
                    while open_elements.pop().tag != tag:
                        pass
                    inside = open_elements[-1]
            current = begin(inside)
    add(html[at:])
    begin(open_elements[0])
    _weigh_places(blocks, article and article[2])
    return blocks


def _weigh_places(blocks: list[Block], wrappers: Names | None) -> None:
    """Add to each block's evidence what the names around it and a clear article elsewhere say.

    Elements around the article (``wrappers``) are named after what they also hold. Where no
    article is marked (None), a name is a weak hint.
    """
    for block in blocks:
        against = [e for e in block.names if e not in (wrappers or ())]
        if against:
            worst = min(evidence for _, evidence in against)
            block.evidence = min(block.evidence, NAMED if wrappers is None and worst > SHUT else worst)
    inside = sum(len(b.text) for b in blocks if b.evidence == IN_MAIN)
    beside = [b for b in blocks if b.evidence == 0]
    if inside >= sum(len(b.text) for b in beside):
        for block in beside:
            block.evidence = BESIDE


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the content side of the least cut.

    A positive score is what labelling the node boilerplate costs, a negative one what
    labelling it content costs; an edge costs its weight if its ends differ.
    """
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    supply, demand = [max(s, 0.0) for s in scores], [max(-s, 0.0) for s in scores]
    cut_off = [False] * len(scores)  # no flow can leave these nodes any more, so no later search enters them
    for source in range(len(scores)):
        while supply[source] > 1e-9 and not cut_off[source]:
            came, queue, end = {source: source}, deque([source]), source if demand[source] > 1e-9 else None
            while queue and end is None:
                node = queue.popleft()
                for other, free in room[node].items():
                    if free > 1e-9 and other not in came and not cut_off[other]:
                        came[other] = node
                        if demand[other] > 1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                for node in came:
                    cut_off[node] = True
                break
            path = [end]
            while came[path[-1]] != path[-1]:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(supply[source], demand[end], *(room[a][b] for a, b in steps))
            supply[source] -= flow
            demand[end] -= flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    return cut_off


def _content(blocks: list[Block]) -> str:
    edges, last = [], {}
    for n, block in enumerate(blocks):
        if n:
            edges.append((n - 1, n, NEXT))
        if block.parent in last:
            edges.append((last[block.parent], n, SIBLING))
        last[block.parent] = n
    kept = minimum_cut([b.score() for b in blocks], edges)
    return " ".join(b.text for b, keep in zip(blocks, kept) if keep)


def main_text(html: str) -> str:
    """The blocks labelled content, in page order, joined by single spaces.

    Names tell an article from what surrounds it; where they leave nothing, the page is read without them.
    """
    return _content(read_blocks(html)) or _content(read_blocks(html, by_name=False))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as (page_id, url, text, n_chars); NULL html and pages without content give ''."""
    keyed = pages.select(F.struct(F.col("page_id").cast("long").alias("page_id"), "url").alias("page"), "html")

    def work(keys: list[dict], texts: list[str]) -> dict[str, object]:
        found = [main_text(t) for t in texts]
        return {"page_id": [k["page_id"] for k in keys], "url": [k["url"] for k in keys], "text": found,
                "n_chars": [len(t) for t in found]}

    return map_texts(keyed, "page", "html", "page_id long, url string, text string, n_chars long", work)
