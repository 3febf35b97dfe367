"""Main text of web pages by consensus of the pages of a host.

Every page scores its containers by the running text they hold and votes for
the path (tags and classes, without numbers) of the best. The path with the
most votes of a host then tells where the main text is on all its pages: all of it is
kept, and beside it running text that is no menu, notice or the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.llm.url_rules import host_of

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)"
    r"|<(script|style|textarea|title)(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|$))",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
#: Elements left out up to their closing tag; one that is never closed hides nothing.
_SKIPPED = frozenset("button iframe math noscript select svg template".split())
#: Elements that end a line of text.
_BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that can hold the main text or parts to leave out.
_CONTAINERS = frozenset("article aside body center dialog div fieldset footer form head header main menu nav ol section table td ul".split())
_LEFT_OUT = frozenset("aside dialog footer form head menu nav".split())
_LEFT_OUT_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
#: Names of parts to leave out. Those of the second kind are also common on wrappers of the whole layout.
_LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|modal"
    r"|newsletter|notices?|notification|popup|promo\w*|related|replies|respond|signup|sponsor\w*|subscribe)(?:$|[\s_-])",
    re.I,
)
_LAYOUT_NAMES = re.compile(r"(?:^|[\s_-])(?:banner|header|masthead|menu|nav|navbar|navigation|share|sharing|sidebar|social|toolbar|widget)(?:$|[\s_-])", re.I)
#: Such a part of an article stays if it holds more running text than links: it is a section then, not a list of links.
_SECTION_NAMES = re.compile(r"(?:^|[\s_-])related(?:$|[\s_-])", re.I)
#: A container with such a name stays if it holds more than this share of the page's running text.
_MOST_TEXT, _MOST_LAYOUT_TEXT = 0.95, 0.6
_WEIGHTS = {"article": 1.5, "main": 1.3, "": 0.5, "body": 0.5}
_MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story|text)(?:$|[\s_-])", re.I)


def _closed(tokens: list[re.Match]) -> dict[int, int]:
    """Where each skipped element ends, by where it begins. A closing tag belongs to the last one open."""
    opened, ends = {tag: [] for tag in _SKIPPED}, {}
    for token in tokens:
        tag = (token[3] or "").lower()
        if tag in _SKIPPED and not token[2]:
            if tag not in ("svg", "math") or not token[4].endswith("/>"):
                opened[tag].append(token.start())
        elif tag in _SKIPPED and opened[tag]:
            ends[opened[tag].pop()] = token.end()
    return ends


class Page:
    """The containers of a page, and its text in pieces; a piece of None ends a line."""

    def __init__(self, html: str):
        self.parent, self.path, self.weight, self.size, self.linked = [-1], [""], [_WEIGHTS[""]], [0], [0]
        self.tag, self.out, self.most, self.section = [""], [False], [1.0], [False]
        self.pieces: list[tuple[int, str | None]] = []
        stack, at, link = [("", 0)], 0, False
        tokens = list(_TOKEN.finditer(html))
        closed = _closed(tokens)
        for token in tokens:
            if token.start() < at:
                continue
            self._add(stack[-1], html[at : token.start()], link)
            at = closed.get(token.start(), token.end())
            tag = (token[3] or "").lower()
            if tag == "a":
                link = not token[2]
            elif tag in _BLOCKS:
                self.pieces.append((0, None))
                if tag in _CONTAINERS and not token[2]:
                    stack.append(self._open(tag, token[4], stack))
                elif tag in _CONTAINERS and any(x[0] == tag for x in stack):
                    while stack.pop()[0] != tag:
                        pass
        self._add(stack[-1], html[at:], link)
        self._leave_out_by_name()
        self.own = [0 if out else n for n, out in zip(self.size, self.out)]
        self.size = self._summed(self.own)

    def _summed(self, sizes: list[int]) -> list[int]:
        """The size of each container with all inside it."""
        sizes = sizes[:]
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.parent[i]] += sizes[i]
        return sizes

    def _leave_out_by_name(self) -> None:
        """Leave out containers by name, but none around the main element, a leading article or most of the running text.

        An article leads if it has at least a quarter of the text of the longest article or
        container without such a name; teasers do not.
        """
        if not any(share < 1 for share in self.most):
            return
        whole, linked = self._summed(self.size), self._summed(self.linked)
        articles = [n if tag == "article" and not out else 0 for n, tag, out in zip(whole, self.tag, self.out)]
        plain = [n for n, share in zip(self.size, self.most) if share == 1]
        least = max(1, max(articles + plain) / 4)
        holds = [n >= least or (tag == "main" and not out) for n, tag, out in zip(articles, self.tag, self.out)]
        for i in range(len(holds) - 1, 0, -1):
            holds[self.parent[i]] = holds[self.parent[i]] or holds[i]
        for i in range(1, len(holds)):
            named = self.most[i] < 1 and not holds[i] and whole[i] <= self.most[i] * whole[0]
            named = named and not (self.section[i] and whole[i] > linked[i])
            self.out[i] = self.out[i] or named or self.out[self.parent[i]]

    def _open(self, tag: str, attributes: str, stack: list[tuple[str, int]]) -> tuple[str, int]:
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
        names = f"{found.get('class', '')} {found.get('id', '')}"
        around = stack[-1][1]
        out = self.out[around] or tag in _LEFT_OUT or (tag == "header" and all(x[0] != "article" for x in stack))
        out = out or found.get("role", "").lower() in _LEFT_OUT_ROLES or "hidden" in found or found.get("aria-hidden") == "true"
        out = out or "display:none" in found.get("style", "").replace(" ", "")
        out = out or (tag == "article" and bool(re.search(r"\bcomment", names, re.I)))
        label = re.sub(r"\d+", "", found.get("class", "").split(" ")[0])
        named = tag not in ("body", "article", "main")
        self.most.append(_MOST_TEXT if named and _LEFT_OUT_NAMES.search(names) else _MOST_LAYOUT_TEXT if named and _LAYOUT_NAMES.search(names) else 1.0)
        self.section.append(bool(_SECTION_NAMES.search(names)) and any(x[0] in ("article", "main") for x in stack))
        self.tag.append(tag)
        self.out.append(out)
        self.parent.append(around)
        self.path.append(f"{self.path[around]}>{tag}.{label}" if label else f"{self.path[around]}>{tag}")
        self.weight.append(_WEIGHTS.get(tag, 1.2 if _MAIN_NAMES.search(names) else 1.0))
        self.size.append(0)
        self.linked.append(0)
        return tag, len(self.path) - 1

    def _add(self, place: tuple[str, int], text: str, link: bool) -> None:
        if text and not self.out[place[1]]:
            self.pieces.append((place[1], text))
            (self.linked if link else self.size)[place[1]] += len(text.strip())

    def best(self) -> int:
        """The container with the most text by weight; the innermost if several."""
        return max(range(len(self.size)), key=lambda i: (self.size[i] * self.weight[i], i))

    def text(self, path: str | None) -> str:
        """Text of the containers on `path`, and all running text beside them that is not left out.

        Where the path holds less than half as much as the page's own best container, that
        one takes its place. Beside it, containers that hold little but links are left out.
        """
        best = self.best()
        inside = [path is not None and p == path for p in self.path]
        if 2 * sum(n for n, chosen in zip(self.size, inside) if chosen) < self.size[best] or not any(inside):
            inside = [i == best for i in range(len(self.path))]
        for i in range(1, len(inside)):
            inside[i] = inside[i] or inside[self.parent[i]]
        inside = [on or self.linked[i] <= 4 * self.own[i] for i, on in enumerate(inside)]
        lines: list[str] = [""]
        for place, piece in self.pieces:
            if piece is None:
                lines.append("")
            elif inside[place] and not self.out[place]:
                lines[-1] += piece
        return " ".join(word for line in lines if line for word in unescape(line).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html): page_id, url, text and n_chars.

    Left out are menus, page headers and footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments. Lines are joined by one space. A null or
    empty page has an empty text; pages without a host vote together. Repeated
    rows are each extracted, and other columns ignored.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Page(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array([p.path[p.best()] for p in found], pa.string())], ["host", "path"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string").groupBy("host", "path").count()
    # Stored, so that Spark knows its size: a small table is sent to the pages, and a large one lets a common host be split.
    winners = stored(votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path")), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html or "").text(path) for html, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
