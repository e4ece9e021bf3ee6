"""Extracts the main text of web pages with a style tree for each site.

The pages of a host are merged into one tree by the path of their elements. For every
node the tree knows how its pages lay out its children (presentation) and what text they
hold (content). A node whose layout and text hardly vary from page to page has low
entropy, so it is furniture of the site, and that branch is removed from each page.
An article tag is evidence for the text inside it and, where articles hold most of a page,
against the text outside. Elements that declare themselves furniture (navigation, forms,
adverts) are taken at their word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import md5
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textrating.llm.common import stored

#: Elements that never hold main text, and those whose content is not markup.
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "template", "dialog", "menu", "noscript", "svg", "object"}
RAW = {"script", "style", "textarea", "title", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr", "br", "img", "tt", "big"}

#: Words in a class or id that name a part of the page beside the main text.
HINTS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
         "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
         "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}

#: Words that only say which piece of the layout a name stands for.
LAYOUT = {"area", "bar", "block", "bottom", "box", "buttons", "container", "icons", "inner", "item", "items", "left", "links", "list", "posts",
          "right", "section", "site", "slot", "top", "unit", "wrapper"}

DECAY = 0.9
LEAST_IMPORTANCE = 0.1

#: An article tag counts as much as so many pages on which the text is new.
ARTICLE_PAGES = 0.5

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>", re.S)
_NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACES = re.compile(r"[\x20\x09-\x0D]+")
_PART = re.compile(r"[^a-z]+")
_NUMBER = re.compile("[0-9]+")


@dataclass
class Block:
    """Text between two block boundaries, with where it stands."""

    path: str
    declared: bool
    owner: int
    marks: tuple[int, ...]
    parts: list[str] = field(default_factory=list)

    def text(self) -> str:
        return _SPACES.sub(" ", unescape("".join(self.parts))).strip(" ")


def names_furniture(names: str) -> bool:
    """Whether a class or id names a part beside the main text, and says nothing else.

    ``comments-area`` does. ``no-sidebar`` and ``nav-closed`` tell the state of a page, so they don't.
    """
    return any(HINTS & parts and parts <= HINTS | LAYOUT for parts in (set(filter(None, _PART.split(name))) for name in names.split()))


def read_blocks(html: str) -> list[Block]:
    """The text blocks outside declared furniture, in page order.

    Class names never count against the page's longest article or what encloses it.
    """
    # Tag, path, furniture, the article it stands in (0: none), and the open elements whose names tell of furniture.
    stack: list[tuple[str, str, bool, int, tuple[int, ...]]] = [("", "", False, 0, ())]
    wrappers: list[tuple[int, ...]] = [()]  # for each article, such elements around it
    blocks, at, end = [], 0, len(html)
    current: Block | None = None
    while at < end:
        tag = _TAG.search(html, at)
        upto = tag.start() if tag else end
        if upto > at and not stack[-1][2]:
            if current is None:
                current = Block(stack[-1][1], stack[-1][3] > 0, *stack[-1][3:])
                blocks.append(current)
            current.parts.append(html[at:upto])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br" and current:
                current.parts.append(" ")
            if name in VOID or not tag[3] and not tag[6]:
                continue
        else:
            current = None
        if tag[1] or tag[4]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            continue
        if name in VOID:
            continue
        if name in RAW:
            close = re.compile(f"</{name}\\b[^>]*>", re.I).search(html, at)
            at = close.end() if close else end
            continue
        if name == "p" and stack[-1][0] == "p" or name == "li" and stack[-1][0] == "li":
            stack.pop()
        _, path, furniture, article, marks = stack[-1]
        attributes = tag[3] or tag[6] or ""
        names = " ".join(filter(None, (x for found in _NAMES.findall(attributes) for x in found))).lower() if attributes else ""
        furniture = furniture or name in FURNITURE or name == "header" and not article
        if names and name not in ("html", "body", "main", "article") and names_furniture(names):
            if name in INLINE:
                furniture = True
            else:
                marks = (*marks, at)
        # An article inside an article is a comment or the like and belongs to the outer one.
        if name == "main" or name == "article" and not any(open_tag[0] == "article" for open_tag in stack):
            article = len(wrappers)
            wrappers.append(marks)
        # Numbers differ from page to page, as in post-17; the node is the same.
        stack.append((name, f"{path}/{name}" + (f".{_NUMBER.sub('#', names)}" if names else ""), furniture, article, marks))
    blocks = [block for block in blocks if block.text()]
    if not any(block.marks for block in blocks):
        return blocks
    sizes = [0] * len(wrappers)
    for block in blocks:
        sizes[block.owner] += len(block.text()) * (block.owner > 0)
    around = set(wrappers[sizes.index(max(sizes))])
    return [block for block in blocks if around.issuperset(block.marks)]


def host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _digest(text: str) -> int:
    return int.from_bytes(md5(text.encode("utf-8", "surrogatepass")).digest()[:8], "little", signed=True)


def _branches(path: str) -> list[str]:
    steps = path.split("/")[1:]
    return ["/" + "/".join(steps[:k + 1]) for k in range(len(steps))]


def _nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each node of a page: hashes of its layout and its text, and what article tags say of it.

    ``page`` is a hash of the page's whole text, ``declared`` the share of the node's text in
    articles, and ``support`` is 1 for text in articles and falls for other text as articles
    hold more of the page.
    """
    for batch in batches:
        rows = []
        for site, html in zip(batch["host"], batch["html"], strict=True):
            nodes: dict[str, tuple[list[str], list[str], list[int]]] = {}
            blocks = [(block, block.text()) for block in read_blocks(html or "")]
            size = sum(len(text) for _, text in blocks)
            outside = (sum(len(text) for block, text in blocks if not block.declared) / max(size, 1)) ** 2
            page = md5("\n".join(text for _, text in blocks).encode("utf-8", "surrogatepass")).hexdigest()
            for block, text in blocks:
                for branch in _branches(block.path):
                    layout, content, inside = nodes.setdefault(branch, ([], [], []))
                    layout.append(block.path[len(branch):])
                    content.append(text)
                    inside.append(len(text) * block.declared)
            for branch, (layout, content, inside) in nodes.items():
                declared = sum(inside) / sum(map(len, content))
                rows.append((site, page, branch, _digest(" ".join(dict.fromkeys(layout))), _digest("\n".join(content)), declared, declared + (1 - declared) * outside))
        yield pd.DataFrame(rows, columns=["host", "page", "branch", "layout", "content", "declared", "support"])


def site_furniture(pages: DataFrame) -> DataFrame:
    """Per host the branches of its style tree whose importance is low: host, branches.

    The importance of a node blends the entropy of its layouts with how seldom its text
    recurs, both on a scale set by the number of pages; a node of one page counts fully.
    Copies of a page count once. Article tags then raise or lower the importance.
    """
    nodes = pages.select(host(F.col("url")).alias("host"), "html").mapInPandas(
        _nodes, "host string, page string, branch string, layout long, content long, declared double, support double")
    once = nodes.groupBy("host", "branch", "page", "layout", "content").agg(
        F.max("declared").alias("declared"), F.max("support").alias("support"))
    seen = stored(once.groupBy("host", "branch", "layout", "content").agg(
        F.count("*").alias("n"), F.sum("declared").alias("declared"), F.sum("support").alias("support")), "style-tree")
    key = ["host", "branch"]

    def varied(column: str) -> DataFrame:
        return seen.groupBy(*key, column).agg(*[F.sum(x).alias(x) for x in ("n", "declared", "support")]).groupBy(*key).agg(
            F.sum("n").alias("pages"), F.count("*").alias("kinds"), F.sum(F.col("n") * F.log("n")).alias("same"),
            (F.sum("declared") / F.sum("n")).alias("declared"), (F.sum("support") / F.sum("n")).alias("support"))

    shapes, texts = varied("layout"), varied("content").select(*key, F.col("same").alias("repeats"))
    total = F.col("pages") * F.log("pages")
    weight = F.pow(F.lit(DECAY), F.col("kinds"))
    own = F.when(F.col("pages") == 1, 1.0).otherwise(
        (1 - weight) * (1 - F.col("same") / total) + weight * (1 - F.col("repeats") / total))
    told = ARTICLE_PAGES * F.col("declared")
    importance = F.col("support") * (F.col("pages") * own + told) / (F.col("pages") + told)
    return shapes.join(texts, key).where(importance < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_set("branch").alias("branches"))


def main_text(html: str | None, branches: set[str]) -> str:
    """The page's main text: blocks joined by an empty line.

    Low-importance branches go. If nothing would be left, the page's articles stay, or else
    all of its blocks.
    """
    blocks = read_blocks(html or "")
    chosen = [b for b in blocks if branches.isdisjoint(_branches(b.path))] or [b for b in blocks if b.declared] or blocks
    return "\n\n".join(b.text() for b in chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page, from the whole html.

    Null or empty html gives an empty text. Pages without a readable url form one site.
    Repeated rows each get their result. Other columns are ignored.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, set(() if found is None else found)) for html, found in zip(batch["html"], batch["branches"], strict=True)]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts, "n_chars": [len(x) for x in texts]})

    known = stored(site_furniture(pages), "site-furniture")
    joined = pages.select(F.col("page_id").cast("long"), "url", "html", host(F.col("url")).alias("host")).join(known, "host", "left")
    return joined.select("page_id", "url", "html", "branches").mapInPandas(extract, "page_id long, url string, text string, n_chars long")
