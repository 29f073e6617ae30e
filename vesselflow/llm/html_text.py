"""Extract the main text of web pages by what the pages of a host have in common.

Every page rates its containers: a block of text counts for the element around it and,
less and less, for those further out; links count against it. The best container's
path, generalised to tags and classes without numbers, is the page's vote. The path with
most votes on a host is then used for all its pages, so a page whose own rating goes
astray follows its neighbours. A page without that path uses its own best one.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are left out wherever they stand.

Defined results: a missing or empty page has an empty text; a missing URL counts as a
host of its own; equal rows give equal rows; an empty table gives an empty result; pages
are read whole, and markup that is cut off or never closed is tolerated.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.operators.sizing import broadcast_if_small

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)([^>]*+)>|<[!?/][^>]*+>""",
    re.DOTALL)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")

# Elements whose content is no page text up to their end tag.
UNSEEN = {"script", "style", "noscript", "template", "iframe", "object", "svg", "math", "canvas", "audio", "video", "textarea", "select", "title"}
# Elements that hold no part of an article.
AROUND = {"head", "nav", "footer", "aside", "form", "button", "dialog", "menu", *UNSEEN}
# Words that mark such parts: a class, id or role made up of these and of words for places.
AROUND_NAMES = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies", "consent",
    "notice", "popup", "modal", "newsletter", "subscribe", "subscription", "nav", "navbar", "navigation", "menu", "breadcrumb",
    "breadcrumbs", "sidebar", "footer", "masthead", "comment", "comments", "disqus", "replies", "respond", "share", "sharing", "social",
    "related", "recommended", "pagination", "pager", "widget", "login", "search", "contentinfo", "complementary", "toolbar",
}
PLACE_NAMES = {
    "area", "article", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "col", "column", "container", "content", "fixed",
    "form", "global", "group", "header", "holder", "id", "inner", "item", "items", "js", "left", "link", "links", "list", "main", "outer", "overlay", "page",
    "panel", "post", "posts", "primary", "right", "row", "secondary", "section", "site", "slot", "stories", "story", "thread", "top", "unit", "user", "view", "wrap", "wrapper",
}
CONTAINERS = {"html", "body", "div", "main", "article", "section", "table", "tbody", "tr", "td", "center", "header"}
BLOCKS = {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "blockquote", "pre", "figure", "figcaption", "hr",
    "th", "thead", "tfoot", "caption", "address", "details", "summary", "fieldset", "legend", *CONTAINERS, *AROUND,
}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}


class Block(NamedTuple):
    node: int  # the container around it
    text: str
    linked: int  # characters in links


class Containers:
    """The generalised containers of a page as a tree: elements of the same tag and class in
    the same container are one node. Node 0 is the page; parents come before their children."""

    def __init__(self) -> None:
        self.parents, self.labels = [0], [""]
        self.children: dict[tuple[int, str], int] = {}

    def enter(self, parent: int, label: str) -> int:
        node = self.children.setdefault((parent, label), len(self.parents))
        if node == len(self.parents):
            self.parents.append(parent)
            self.labels.append(label)
        return node

    def path(self, node: int) -> str:
        steps = []
        while node:
            steps.append(self.labels[node])
            node = self.parents[node]
        return ">".join(reversed(steps))

    def find(self, path: str | None) -> int | None:
        node = 0
        for label in path.split(">") if path else ():
            if (node := self.children.get((node, label))) is None:
                return None
        return node or None

    def within(self, node: int) -> list[bool]:
        """For each node, whether it is this one or lies in it."""
        inside = [False] * len(self.parents)
        inside[node] = True
        for one in range(node + 1, len(inside)):
            inside[one] = inside[self.parents[one]]
        return inside


def _marks_surroundings(name: str) -> bool:
    words = {w for w in re.split(r"[^a-z]+", name.lower()) if w}
    return bool(words & AROUND_NAMES) and words <= AROUND_NAMES | PLACE_NAMES


def _names(attributes: str) -> tuple[str, bool]:
    """The first class with its digits removed, and whether the element is hidden or, by its
    class, id or role, no part of an article."""
    if "=" not in attributes:
        return "", "hidden" in attributes.lower().split()
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    own = found.get("class", "").split()
    names = [*own, found.get("id", ""), found.get("role", "")]
    out = "display:none" in found.get("style", "").replace(" ", "") or found.get("aria-hidden") == "true" or "hidden" in map(str.lower, names)
    return re.sub(r"\d+", "", own[0]).lower() if own else "", out or any(map(_marks_surroundings, names))


def read_blocks(page: str) -> tuple[list[Block], Containers]:
    """The blocks of text outside the surroundings of the article, in page order."""
    blocks: list[Block] = []
    tree = Containers()
    # The tag, node, whether its text is left out, and whether it is in an article.
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, at, end = 0, False, 0, len(page)

    def flush() -> None:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            blocks.append(Block(stack[-1][1], text, linked))
        parts.clear()
        linked = 0

    while at < end:
        m = MARKUP.search(page, at)
        upto = m.start() if m else end
        if upto > at and not stack[-1][2]:
            parts.append(page[at:upto])
            linked += in_link * (upto - at)
        if not m:
            break
        at = m.end()
        tag, closing, attributes = (m[2] or m[5] or "").lower(), bool(m[1] or m[4]), m[3] or m[6] or ""
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        if tag in UNSEEN and not closing:
            over = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = over.end() if over else end if tag in ("script", "style") else at
            continue
        flush()
        if closing:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID and (tag in CONTAINERS or tag in AROUND or "=" in attributes):
            own, marked = _names(attributes)
            _, node, left_out, inside = stack[-1]
            out = tag in AROUND or (tag == "header" and not inside) or (tag not in ("html", "body", "article", "main") and marked)
            if tag not in CONTAINERS and not out:
                continue
            if tag in CONTAINERS:
                node = tree.enter(node, f"{tag}.{own}" if own else tag)
            stack.append((tag, node, out or left_out, inside or tag in ("article", "main")))
            opened[tag] += 1
    flush()
    return blocks, tree


def best_node(blocks: list[Block], tree: Containers) -> int:
    """The container that holds most of the text most closely; 0 if there is none."""
    scores = [0.0] * len(tree.parents)
    for block in blocks:
        scores[block.node] += max(len(block.text) - 2.0 * block.linked, 0)
    for node in range(len(scores) - 1, 0, -1):
        scores[tree.parents[node]] += 0.6 * scores[node]
    return max(range(1, len(scores)), key=scores.__getitem__, default=0) if any(block.node for block in blocks) else 0


def main_text(page: str, path: str | None) -> str:
    blocks, tree = read_blocks(page)
    for node in (tree.find(path), best_node(blocks, tree)):
        if node:
            inside = tree.within(node)
            if found := [b.text for b in blocks if inside[b.node]]:
                return "\n\n".join(found)
    return "\n\n".join(b.text for b in blocks)


def vote(page: str) -> str:
    blocks, tree = read_blocks(page)
    return tree.path(best_node(blocks, tree))


def votes(pages: pd.Series) -> pd.Series:
    return pages.map(vote).astype(object)


def texts(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([main_text(page, path) for page, path in zip(pages, paths)], dtype=object)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text (the blocks of the main text, separated by empty lines) and
    n_chars of every page."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    voted = rows.select("host", F.pandas_udf(votes, "string")("html").alias("path")).where("path != ''")
    counted = voted.groupBy("host", "path").agg(F.count("*").alias("pages"))
    winners = counted.groupBy("host").agg(F.max(F.struct("pages", "path"))["path"].alias("path")).checkpoint()
    winners = broadcast_if_small(winners.withColumnRenamed("host", "voting_host"))
    rows = rows.join(winners, F.col("host").eqNullSafe(F.col("voting_host")), "left")
    text = rows.select("page_id", "url", F.pandas_udf(texts, "string")("html", "path").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
