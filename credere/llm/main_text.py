"""Main text of web pages.

Pages of one host are built from one template, so what a page shares with the page at
the nearest URL is mostly template. Pages are put in order of host and URL path, each is
aligned with its nearest neighbour by the longest common subsequence of text lines, and
the shared lines are deleted.

Sharing alone can't tell an article's own text from a template: articles quote each
other, and menus or adverts may differ on every page. So markup decides where it speaks:
lines inside an article element stay even when shared, and elements that are menus,
adverts and the like by name or class go even when they are unique. A copy of the page
would delete the page's own text, so the nearest page that isn't one is taken: pages are
copies if they share most of what is left without the lines found nearly everywhere on the host.
"""

from __future__ import annotations

import html
import os
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Sequence
from urllib.parse import urlsplit

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credere.functions.joins import broadcast_if_small
from credere.llm.common import saved, unused

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "head", "noscript", "template", "svg", "iframe", "object", "canvas", "title"}
#: Elements around the article.
AROUND = {"nav", "header", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
#: Words that name what is around the article, in a class, id or role.
NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
    "consent", "disqus", "footer", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pager", "pagination", "popup", "promo", "related", "search", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Words that may stand beside them in one name. Any other word makes it a name of something else, as in share-price.
PLACES = {
    "bar", "bottom", "box", "container", "global", "left", "links", "list", "primary", "reader", "right", "secondary", "site",
    "slot", "top", "user", "wrapper",
}
#: Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Lines on more than this share of a host's different pages are found nearly everywhere.
EVERYWHERE = 2 / 3
#: A page with this share of another's remaining lines is a copy of it.
COPY_SHARE = 0.5
#: Pages compared in one group; one more on either side is lent by the neighbouring groups.
GROUP_PAGES = 1000

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_SPACE = re.compile(r"\s+")


def names_surroundings(attributes: str) -> bool:
    """Whether a class, id or role among a tag's attributes names something around the article."""
    for attribute in _ATTRIBUTE.finditer(attributes):
        if attribute[2] and attribute[1].lower() in ("class", "id", "role"):
            for name in attribute[2].strip("\"'").lower().split():
                words = {w for w in re.split(r"[^a-z]+", name) if len(w) > 1}
                if words & NAMES and words <= NAMES | PLACES:
                    return True
    return False


def blocks_of(page: str | None) -> list[tuple[str, bool, bool]]:
    """Text blocks of a page in order: text, whether an article or main element holds it, and whether
    markup says that it is around the article."""
    page = page or ""
    found: list[tuple[str, bool, bool]] = []
    parts: list[str] = []
    inside = around = depth = at = 0
    closer = ""

    def close() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            found.append((text, inside > 0, around > 0))

    while tag := _TAG.search(page, at):
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        ends = bool(tag[1])
        if name in HIDDEN and not ends:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page) if name != "head" else at
            continue
        if name in BLOCKS or name in AROUND:
            close()
        elif name in ("br", "td", "th", "img"):
            parts.append(" ")
        if name in VOID or tag[3].endswith("/"):
            continue
        if name in ("article", "main"):
            # An element around the article that was never closed ends here.
            if around and not ends and not inside:
                around = depth = 0
            if not around:
                inside = max(0, inside + (-1 if ends else 1))
        if around:
            if name == closer:
                depth += -1 if ends else 1
                if depth == 0:
                    close()
                    around = 0
        elif not ends and (name in AROUND or name not in ("html", "body", "article", "main") and names_surroundings(tag[3])):
            close()
            around, closer, depth = 1, name, 1
    parts.append(page[at:])
    close()
    return found


def common_lines(a: Sequence, b: Sequence) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b`` (Hunt and Szymanski)."""
    places = defaultdict(list)
    for j in range(len(b) - 1, -1, -1):
        places[b[j]].append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    found, chain = [], chains[-1] if chains else None
    while chain:
        found.append(chain[0])
        chain = chain[1]
    return found[::-1]


def template_lines(pages: Sequence[Sequence], paths: Sequence[str]) -> list[list[int]]:
    """For each page of one host, in URL order, the lines that it shares with the nearest page that isn't a copy of it.

    ``pages`` are lists of lines. Of the pages before and after, the one with the
    longer common path is nearer. On a host of two different pages all that they
    share is template; where all pages are equal, nothing is.
    """
    different = set(map(tuple, pages))
    spread = Counter(line for page in different for line in set(page))
    own = [{line for line in page if spread[line] <= EVERYWHERE * len(different)} for page in pages]

    def copies(i: int, j: int) -> bool:
        return pages[i] == pages[j] or len(own[i] & own[j]) > COPY_SHARE * min(len(own[i]), len(own[j]))

    def nearest(order: Sequence[int]) -> dict[int, int | None]:
        # What a copy has passed over is passed over here too, so long runs of copies are not walked again.
        found: dict[int, int | None] = {}
        last = None
        for i in order:
            other = last
            while other is not None and copies(i, other):
                other = found[other]
            found[i], last = other, i
        return found

    before, after = nearest(range(len(pages))), nearest(range(len(pages) - 1, -1, -1))
    shared = []
    for i, page in enumerate(pages):
        near = [j for j in (before[i], after[i]) if j is not None]
        near.sort(key=lambda j: -len(os.path.commonprefix([paths[i], paths[j]])))
        shared.append(common_lines(page, pages[near[0]]) if near else [])
    return shared


def _outline(pages: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for url, page in zip(pages["url"], pages["html"]):
        try:
            parts = urlsplit(url or "")
        except ValueError:
            parts = urlsplit("")
        lines = [xxhash.xxh3_64_intdigest(t.encode("utf-8", "surrogatepass")) - 2**63 for t, _, _ in blocks_of(page)]
        rows.append((parts.netloc.lower(), parts.path, lines))
    return pd.DataFrame(rows, columns=["host", "path", "lines"])


def _main_text(pages: pd.DataFrame) -> pd.Series:
    texts = []
    for page, shared in zip(pages["html"], pages["shared"]):
        blocks = blocks_of(page)
        template = set() if shared is None else set(shared)
        # The markup's article is kept as it is; elsewhere shared lines go.
        kept = [(t, inside) for i, (t, inside, around) in enumerate(blocks) if not around and (inside or i not in template)]
        has_article = any(inside for _, inside in kept)
        texts.append("\n".join(t for t, inside in kept if inside or not has_article))
    return pd.Series(texts, dtype="object")


def shared_lines(pages: DataFrame) -> DataFrame:
    """``key`` and ``shared`` (line numbers) of the pages that share lines with a neighbour. ``pages`` has
    ``key``, ``url`` and ``html``. A page amid ``GROUP_PAGES`` copies of itself shares none."""
    outline = pages.select("key", F.pandas_udf(_outline, "host string, path string, lines array<long>")(F.struct("url", "html")).alias("o")).select("key", "o.*")
    ordered = saved(outline.repartitionByRange("host", "path", "key").sortWithinPartitions("host", "path", "key").select(
        "*", F.monotonically_increasing_id().alias("id")))
    part = F.shiftright("id", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("before"))
    placed = ordered.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        "place", F.col("before") + F.col("id").bitwiseAND(F.lit(2**33 - 1)))
    group = F.floor(F.col("place") / GROUP_PAGES)
    groups = F.array_distinct(F.array(group, F.floor((F.col("place") - 1) / GROUP_PAGES), F.floor((F.col("place") + 1) / GROUP_PAGES)))
    dealt = placed.select("key", "host", "path", "lines", "place", group.alias("own"), F.explode(groups).alias("group"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        hosts = [template_lines([x.tolist() for x in part["lines"]], part["path"].tolist()) for _, part in rows.groupby("host", sort=False)]
        rows["shared"] = [lines for host in hosts for lines in host]
        return rows.loc[(rows["own"] == rows["group"]) & (rows["shared"].str.len() > 0), ["key", "shared"]]

    return dealt.groupBy("group").applyInPandas(compare, "key long, shared array<int>").dropDuplicates(["key"])


def with_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with a column ``main_text`` (named anew if taken): its blocks joined by line feeds.

    A missing or empty page has an empty text; a page without a usable URL has no
    host and is compared with other such pages. Rows with equal URL and content get
    equal texts.
    """
    key, found, other, text = unused(pages, "page_key", "shared", "shared_key", "main_text")
    keyed = pages.withColumn(key, F.xxhash64(url, page))
    shared = saved(shared_lines(keyed.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("html"))))
    joined = keyed.join(broadcast_if_small(shared.select(F.col("key").alias(other), F.col("shared").alias(found))), F.col(key) == F.col(other), "left")
    read = F.pandas_udf(_main_text, "string")(F.struct(F.col(page).alias("html"), F.col(found).alias("shared")))
    return joined.select(*[pages[c] for c in pages.columns], read.alias(text))
