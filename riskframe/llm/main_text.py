"""Extract the main text of web pages by a minimum cut.

A page is cut into blocks of text between block-level tags.  A linear classifier of each
block's tags, names, links and words gives the cost of labelling it content or boilerplate.
These costs are the capacities of its edges to the source and the sink of a flow network.
Blocks that follow each other, more so within one container, are joined by edges whose
capacity is the cost of labelling them differently.  The minimum cut is then the cheapest
labelling of the whole page: short or odd paragraphs stay with the article around them.

Names of containers are weak evidence, since wrappers of the whole page are called
"content-sidebar-wrap" or are forms.  So a container that holds most of the page's text is
not taken for boilerplate because of its name.

White space within a block becomes one space, character references are decoded, and content
blocks are joined by an empty line.  A null or empty page, or one without content, has an
empty text.  Unclosed and stray tags are tolerated: an element without visible text that is
never closed ends at the next line break or block-level tag, and only scripts, styles and text areas run to
the end of the page, as in browsers.  Rows are judged one by one, so repetitions make no
difference.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter, deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.batches import pieces
from riskframe.session import ship_to_workers

#: The inside of a tag.  A quote that doesn't follow an equals sign begins no value.
ATTRIBUTES = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+"
#: Comments, elements that hold no tags, and single tags.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|textarea)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<!.*?(?:>|\Z)|<\?.*?(?:>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>", re.I | re.S)
UNENDED = re.compile(r"<(?=[/a-z])", re.I)

#: Tags that stay within a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset(
    "address article aside body details dialog div figure footer form header html main menu nav ol section table ul".split())

#: Other elements without visible text.  A head needs no place here: all its text is in these.
HIDDEN = frozenset("iframe noscript select svg template title".split())
#: Tags that end such an element if it is never closed.
BREAKS = CONTAINERS | frozenset(
    "blockquote br center dd dl dt fieldset figcaption h1 h2 h3 h4 h5 h6 head hgroup hr li p pre search summary tbody td tfoot th "
    "thead tr".split())

NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[a-z]+")

#: Containers that are no part of an article, wherever they stand.
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog".split())
#: Words in class, id and role of such containers, which may hold more text than the article.
BOX_NAMES = frozenset(
    "comment comments consent cookie cookies disqus recommended related replies respond sponsored".split())
#: Words in the names of boilerplate, but also of wrappers around the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement alert banner breadcrumb breadcrumbs footer header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup privacy promo promotion share sharing sidebar signup "
    "social sponsor subscribe tags toolbar widget".split())
#: A name with one of these, like "has-sidebar", tells what a container has, not what it is.
STATES = frozenset("closed disabled enabled has no open with without".split())
CONTENT_TAGS = frozenset("article main".split())
CONTENT_NAMES = frozenset("article body content entry main post story text".split())

#: Costs of the classifier, in log-odds of being content.
IN_BOILERPLATE = -12.0
IN_NAMED = -3.25  # a long paragraph between two of the article outweighs it
IN_CONTENT = 4.0
LINKED = -6.0
LINKED_IN_CONTENT = -3.0  # an article may list its sources
LONG = 2.0
SENTENCE = 1.0
BASE = -0.5
#: Costs of labelling neighbours differently, and more within one container.
NEIGHBOURS = 0.5
SAME_CONTAINER = 1.0


#: What a container is by its tag and names.
HEADER, BOX, NAMED, PLAIN, CONTENT, ARTICLE, MAIN = range(-3, 4)
#: How much more a character counts as the page's text if it stands in a content container.
CONTENT_WEIGHT = 4


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    container: int


class Container(NamedTuple):
    outer: int
    mark: int


def mark_of(tag: str, attributes: str) -> int:
    """What a container's tag and names say about it."""
    if tag in BOILERPLATE_TAGS:
        return BOX
    if tag == "body" or tag == "html":
        return PLAIN
    names: set[str] = set()
    if attributes and "=" in attributes:
        for found in NAMES.findall(attributes):
            for name in "".join(found).lower().split():
                words = WORDS.findall(name)
                if STATES.isdisjoint(words):
                    names.update(words)
    named = bool(names & BOX_NAMES or names & BOILERPLATE_NAMES)
    if tag in CONTENT_TAGS:
        return MAIN if tag == "main" else CONTENT if named else ARTICLE
    if names & BOX_NAMES:
        return BOX
    if named or tag == "form":
        return NAMED
    return HEADER if tag == "header" else CONTENT if names & CONTENT_NAMES else PLAIN


def container_costs(containers: list[Container], blocks: list[Block]) -> list[float]:
    """What each container adds to the log-odds of its text."""
    nearest: list[int] = []  # the innermost mark that counts for a container's own text
    for outer, mark in containers:
        around = nearest[outer] if nearest else PLAIN
        nearest.append(around if mark in (PLAIN, HEADER) or around == BOX and mark < ARTICLE else mark)
    weights = [0] * len(containers)
    for block in blocks:
        mark = nearest[block.container]
        if mark != BOX:
            weights[block.container] += max(0, len(block.text) - block.linked) * (CONTENT_WEIGHT if mark > PLAIN else 1)
    articles = [0] * len(containers)  # weight of the largest article inside
    for i in range(len(containers) - 1, 0, -1):
        outer, mark = containers[i]
        weights[outer] += weights[i]
        articles[outer] = max(articles[outer], weights[i] if mark >= ARTICLE else articles[i])

    costs = [0.0]
    for i in range(1, len(containers)):
        outer, mark = costs[containers[i].outer], containers[i].mark
        share = weights[i] / max(1, weights[0])
        if mark == BOX or mark == HEADER and outer == 0:
            cost = IN_BOILERPLATE
        elif mark == NAMED:
            cost = outer if share > 0.5 else min(outer, IN_NAMED)
        elif mark == CONTENT and 2 * articles[i] > weights[i]:  # a wrapper, too
            cost = outer
        elif (mark == MAIN or mark >= CONTENT and outer >= 0
              or mark == ARTICLE and share > (0.5 if outer == IN_BOILERPLATE else 0.25)):
            cost = IN_CONTENT
        else:
            cost = outer
        costs.append(cost)
    return costs


class OpenTags:
    """Open elements, the innermost last, each with a value."""

    def __init__(self):
        self.stack: list[tuple[str, int]] = []
        self.count: Counter[str] = Counter()

    def open(self, name: str, value: int) -> None:
        self.stack.append((name, value))
        self.count[name] += 1

    def close(self, name: str) -> int | None:
        """Close the innermost element of this name and all inside it; its value, or None if there is none."""
        while self.count[name]:
            closed, value = self.stack.pop()
            self.count[closed] -= 1
            if closed == name:
                return value
        return None


def hidden_ends(tags: list[re.Match], length: int) -> dict[int, int]:
    """Where the page goes on after each hidden element, by the place where the element begins."""
    ends: dict[int, int] = {}
    opened = OpenTags()  # containers and hidden elements, with their places
    for tag in tags:
        name = (tag[3] or "").lower()
        if name not in HIDDEN and name not in CONTAINERS:
            continue
        if not tag[2]:
            if name == "svg" and tag[4].endswith("/"):
                ends[tag.start()] = tag.end()
            else:
                opened.open(name, tag.start())
            continue
        place = opened.close(name)
        if place is not None and name in HIDDEN:
            ends[place] = tag.end()
    following = length
    for tag in reversed(tags):
        name = (tag[3] or "").lower()
        if name in HIDDEN and not tag[2]:
            ends.setdefault(tag.start(), following)
        elif name in BREAKS:
            following = tag.start()
    return ends


def blocks_of(page: str) -> tuple[list[Block], list[Container]]:
    """The page's blocks of text and its containers, both in order."""
    out: list[Block] = []
    containers = [Container(0, PLAIN)]
    opened = OpenTags()  # containers, with their numbers
    opened.open("", 0)
    links, linked, at = 0, 0, 0
    parts: list[str] = []

    def close() -> None:
        nonlocal linked
        if parts:
            raw = "".join(parts)
            text = " ".join((html.unescape(raw) if "&" in raw else raw).split())
            if text:
                out.append(Block(text, linked, opened.stack[-1][1]))
            parts.clear()
        linked = 0

    last = page.rfind(">") + 1
    page = page[:last] + UNENDED.sub("&lt;", page[last:])  # no tag ends there, so none is looked for
    tags = list(MARKUP.finditer(page))
    ends = hidden_ends(tags, len(page))
    for tag in tags:
        if tag.start() < at:  # in a hidden element
            continue
        if tag.start() > at:
            parts.append(page[at:tag.start()])
            if links:
                linked += tag.start() - at
        at = tag.end()
        name = tag[3]
        if name is None:
            continue
        name = name.lower()
        if name in HIDDEN:
            at = ends.get(tag.start(), at)
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if tag[2] else 1
            elif name == "br":
                parts.append(" ")
            continue
        close()
        if name not in CONTAINERS:
            continue
        if tag[2]:
            opened.close(name)
        else:
            containers.append(Container(opened.stack[-1][1], mark_of(name, tag[4])))
            opened.open(name, len(containers) - 1)
    parts.append(page[at:])
    close()
    return out, containers


def content_cost(block: Block, container_cost: float) -> float:
    """Log-odds that a block is content: its capacity from the source, or to the sink if negative."""
    length = len(block.text)
    linked = LINKED_IN_CONTENT if container_cost == IN_CONTENT else LINKED
    score = BASE + linked * min(1.0, block.linked / length) + LONG * min(1.0, length / 200)
    if block.text[-1] in ".!?:;\"')”»…":
        score += SENTENCE
    return score + container_cost


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A positive cost is a node's capacity from the source, a negative one its capacity to the
    sink.  Each round measures all distances from the source, then pushes flow along shortest
    paths until none of this length is left.
    """
    left = list(costs)
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    tiny = 1e-9
    while True:
        sources = [i for i, c in enumerate(left) if c > tiny]
        distance = dict.fromkeys(sources, 0)
        queue, reached = deque(sources), False
        while queue:
            i = queue.popleft()
            reached = reached or left[i] < -tiny
            for j, capacity in near[i].items():
                if capacity > tiny and j not in distance:
                    distance[j] = distance[i] + 1
                    queue.append(j)
        if not reached:
            return [i in distance for i in range(len(costs))]
        untried = {i: iter(list(near[i])) for i in distance}  # each edge is tried once a round
        for source in sources:
            path = [source]
            while path and left[source] > tiny:
                i = path[-1]
                if left[i] < -tiny:
                    flow = min(-left[i], left[source], *(near[a][b] for a, b in zip(path, path[1:])))
                    left[i] += flow
                    left[source] -= flow
                    for a, b in zip(path, path[1:]):
                        near[a][b] -= flow
                        near[b][a] += flow
                    full = next((k for k, (a, b) in enumerate(zip(path, path[1:])) if near[a][b] <= tiny), len(path) - 1)
                    del path[full + 1:]
                    continue
                step = next((j for j in untried[i] if near[i][j] > tiny and distance[j] == distance[i] + 1), None)
                if step is None:
                    path.pop()
                else:
                    path.append(step)


def main_text(page: str | None) -> str:
    blocks, containers = blocks_of(page or "")
    costs = container_costs(containers, blocks)
    edges, last_in = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOURS))
        if block.container in last_in:
            edges.append((last_in[block.container], i, SAME_CONTAINER))
        last_in[block.container] = i
    content = minimum_cut([content_cost(b, costs[b.container]) for b in blocks], edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = [main_text(page) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


ship_to_workers(sys.modules[__name__])
