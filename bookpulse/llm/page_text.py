"""Main text of web pages, by marked structure and by comparing neighbouring pages.

A page's lines come with what its markup says of them.  Lines in menus,
footers, adverts and the like are dropped.  Every page is then compared with the
page of the nearest URL path on the same host that isn't a copy of it: lines on
the longest common subsequence of both belong to the site and not to the page.

A marked article counts as one line there.  It stays or goes as a whole, since
articles share headings, quotes and short paragraphs that are text of each.  What
the page has of its own shows which marked articles are its text and which are
teasers that the site puts on every page.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from hashlib import sha256
from html import unescape
from itertools import groupby
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import RunFolder, save_ranked

#: A tag that isn't closed lasts until the page ends, so no part of a page is scanned twice.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>])*+)(?:>|\Z)""", re.S
)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is never text of the page; it ends only at their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
JUNK = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "canvas"}
ARTICLE = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
}
#: Words in class, id and role that mark what isn't the article.
JUNK_LABELS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
#: Words that only say how such a part is laid out.
LAYOUT_LABELS = {
    "area", "articles", "bar", "block", "box", "button", "buttons", "container", "content", "form", "icons", "inner",
    "item", "items", "left", "link", "links", "list", "main", "media", "posts", "right", "section", "site", "slot",
    "top", "bottom", "wrap", "wrapper",
}


def _is_junk(name: str, attributes: str, in_article: bool) -> bool:
    if name in JUNK or name == "header" and not in_article:
        return True
    if name in ARTICLE or name in ("html", "body") or not attributes:
        return False
    labels = " ".join("".join(found) for found in LABEL.findall(attributes)).lower().split()
    # every word of a label counts: "share-buttons" is clutter, "share-price" is not
    words = (set(re.findall("[a-z]+", label)) for label in labels)
    return any(w & JUNK_LABELS and w <= JUNK_LABELS | LAYOUT_LABELS for w in words)


def page_lines(html: str) -> tuple[list[str], list[str], list[int]]:
    """The text blocks inside marked articles, and those elsewhere, without marked clutter.

    The last list has the number of its innermost article for every block in
    page order, and 0 for a block outside of articles.
    White space inside a block becomes one space; ``<br>`` is white space.
    Unclosed elements end with the element around them.
    """
    inside: list[str] = []
    outside: list[str] = []
    articles: list[int] = []
    block: list[str] = []
    open_tags: list[tuple[str, bool, int]] = []  # name, in junk, number of the article
    places: dict[str, list[int]] = {}  # where in open_tags each name stands
    blocks: list[int] = []  # where in open_tags the elements that aren't inline stand
    junk = False
    article = begun = 0
    at = 0

    def end_block() -> None:
        line = " ".join(unescape("".join(block)).split())
        block.clear()
        if line:
            (inside if article else outside).append(line)
            articles.append(article)

    while at <= len(html):
        tag = TAG.search(html, at)
        if not junk:
            block.append(html[at : tag.start() if tag else len(html)])
        if not tag:
            break
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE and not junk:
            end_block()
        elif name == "br" and not junk:
            block.append(" ")
        if closing:
            # an inline element doesn't end outside of the block that it began in
            if places.get(name) and not (name in INLINE and blocks and blocks[-1] > places[name][-1]):
                for k in range(len(open_tags) - 1, places[name][-1] - 1, -1):
                    places[open_tags.pop()[0]].pop()
                    if blocks and blocks[-1] == k:
                        blocks.pop()
                _, junk, article = open_tags[-1] if open_tags else ("", False, 0)
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID and not tag[3].endswith("/"):
            if _is_junk(name, tag[3], article > 0) and not junk:
                end_block()
                junk = True
            if name in ARTICLE:
                article = begun = begun + 1
            places.setdefault(name, []).append(len(open_tags))
            if name not in INLINE:
                blocks.append(len(open_tags))
            open_tags.append((name, junk, article))
    end_block()
    return inside, outside, articles


def compared_lines(html: str) -> tuple[list[str], list[int], list[tuple[int, str]]]:
    """A page as it is compared: its lines, their sizes, and the texts of its marked articles.

    An article is one line, a blank and its hash, which no other line can equal;
    its size is its characters, that of other lines 0.  The texts come in page
    order with the place of their article's line; an article around others can
    have several.
    """
    inside, outside, articles = page_lines(html)
    marked, unmarked = iter(inside), iter(outside)
    lines: list[str] = []
    texts: list[tuple[int, str]] = []
    places: dict[int, int] = {}
    for article, run in groupby(articles):
        if article:
            if article not in places:
                places[article] = len(lines)
                lines.append("")
            texts.append((places[article], "\n\n".join(next(marked) for _ in run)))
        else:
            lines += [next(unmarked) for _ in run]
    sizes = [0] * len(lines)
    hashes = {place: sha256() for place in places.values()}
    for place, text in texts:
        sizes[place] += len(text)
        hashes[place].update(f"{text}\n\n".encode())
    for place, found in hashes.items():
        lines[place] = " " + found.hexdigest()
    return lines, sizes, texts


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Indices in ``a`` of one longest common subsequence of both lists."""
    places: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    ends: list[int] = []  # ends[n]: the least place in b where a common subsequence of n + 1 lines ends
    links: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            n = bisect_left(ends, j)
            link = (i, links[n - 1] if n else None)
            if n == len(ends):
                ends.append(j)
                links.append(link)
            elif j < ends[n]:
                ends[n], links[n] = j, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def own_places(lines: list[str], others: list[list[str]]) -> list[int]:
    """Places of the ``lines`` not shared with the first of ``others`` that leaves the page any."""
    own = [] if others else list(range(len(lines)))
    for other in others:
        shared = common_lines(lines, other)
        own = [i for i in range(len(lines)) if i not in shared]
        if own:
            break
    return own


def text_places(lines: list[str], sizes: list[int], others: list[list[str]]) -> list[int]:
    """Places of the ``lines`` that are the page's text, told by comparing it with ``others``.

    These are its marked articles.  One that all others have too is the site's
    if the page has more text of its own than that; a longer one is taken for an
    article published under several addresses.  Without marked articles of its
    own, the page's text is its other own lines.
    """
    own = own_places(lines, others)
    own_size = sum(sizes[i] or len(lines[i]) for i in own)
    kept = set(own)
    everywhere = set(lines).intersection(*others)
    marked = [i for i, n in enumerate(sizes) if n and (i in kept or n >= own_size or lines[i] not in everywhere)]
    return marked or own


def main_text(pages: DataFrame, run: RunFolder, pages_together: int = 500) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by an empty line.  A page without text, a null html
    included, has an empty text.  Pages of a null or unreadable URL form a host
    of their own; repeated rows each get theirs; other columns are ignored.
    """

    @F.pandas_udf(
        "lines array<string>, sizes array<int>, texts array<struct<at int, text string>>, host string, path string"
    )
    def parse(html: pd.Series, url: pd.Series) -> pd.DataFrame:
        rows = []
        for page, address in zip(html, url):
            lines, sizes, texts = compared_lines(page or "")
            try:
                parts = urlsplit(address or "")
                host, path = (parts.hostname or ""), parts.path
            except ValueError:
                host, path = "", ""
            rows.append((lines, sizes, [{"at": at, "text": text} for at, text in texts], host, path))
        return pd.DataFrame(rows, columns=["lines", "sizes", "texts", "host", "path"])

    # Parsed once for the comparison and once for the texts: keeping these in between takes half as much disk again.
    parsed = pages.select("page_id", "url", parse("html", "url").alias("p")).select("page_id", "url", "p.*")
    parsed = parsed.withColumn("digest", F.sha2(F.array_join("lines", "\n"), 256))
    # Copies count as one page, so what stands next to a page differs from it.
    different = parsed.groupBy("host", "digest").agg(
        F.min("path").alias("path"), F.first("lines").alias("lines"), F.first("sizes").alias("sizes")
    )
    # A page of marked articles alone shows nothing of the lines around others.
    different = different.where(F.size("lines") > 0).withColumn("mixed", F.array_contains("sizes", 0))
    ranked = save_ranked(different, [], ["host", "mixed", "path", "digest"], run, "by-url")
    group = F.floor(F.col("rank") / pages_together)
    edge = F.col("rank") % pages_together
    # each group also gets the page before its first and the page after its last
    groups = F.array_compact(
        F.array(
            group,
            F.when((edge == 0) & (group > 0), group - 1),
            F.when(edge == pages_together - 1, group + 1),
        )
    )
    dealt = ranked.select("*", group.alias("home"), F.explode(groups).alias("group"))

    def compare(pages: pd.DataFrame) -> pd.DataFrame:
        pages = pages.sort_values("rank").to_dict("records")
        found = []
        for k, page in enumerate(pages):
            if page["home"] == page["group"]:
                near = pages[max(0, k - 1) : k] + pages[k + 1 : k + 2]
                near = [p for p in near if (p["host"], p["mixed"]) == (page["host"], page["mixed"])]
                near.sort(key=lambda p: -len(os.path.commonprefix([p["path"], page["path"]])))
                kept = text_places(list(page["lines"]), page["sizes"].tolist(), [list(p["lines"]) for p in near])
                found.append((page["host"], page["digest"], kept))
        return pd.DataFrame(found, columns=["host", "digest", "kept"])

    compared = dealt.groupBy("group").applyInPandas(compare, "host string, digest string, kept array<int>")
    # The places are the hashed side of the join, so the texts are not sorted.
    found = parsed.join(compared.hint("shuffle_hash"), ["host", "digest"], "left")
    articles = F.filter("texts", lambda t: F.array_contains("kept", t["at"]))["text"]
    others = F.transform("kept", lambda at: F.get("lines", at))
    text = F.array_join(F.when(F.size("articles") > 0, F.col("articles")).otherwise(others), "\n\n")
    found = found.withColumn("articles", articles).select("page_id", "url", F.coalesce(text, F.lit("")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
