"""Main text of web pages by deducing the template of each site.

Elements of same-host pages with one occurrence vector (the pages they are on
and how often) form an equivalence class; valid classes nest into the site's
template, and what its content slots hold is the text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecospark.llm.common import broadcast_if_small, table
from ecospark.session import cut_lineage

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|button)\b.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][a-z0-9]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    | <[!?/][^>]*(?:>|\Z) | <[a-z][^<]*\Z""", re.S | re.I | re.X)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
#: Elements that may hold a slot of the template.
CONTAINERS = frozenset("article aside body div dl fieldset figure footer form head header main nav ol section table ul".split())
CONTENT = frozenset(("article", "main"))
FURNITURE = frozenset(("aside", "footer", "form", "head", "nav"))
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
FURNITURE_LABEL = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|notification|popup|modal
    |nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|comments?|respond|replies|share|sharing|social|related|recommended
    |newsletter|subscribe|signup|login|search|toolbar|widget|pagination|pager|complementary|contentinfo)(?:$|[\s_-])""", re.I | re.X)
#: A label that only states a layout, as no-sidebar.
LAYOUT_LABEL = re.compile(r"(?<!\S)(?:no|has|with)[-_]\S+", re.I)
#: Classes and ids of single reader comments, which pages often mark up as articles.
COMMENT_LABEL = re.compile(r"(?<!\S)(?:comments?|comment-(?:body|item)|reply|replies)(?!\S)", re.I)

ELEMENTS = "host string, role long, parent long, page long, times int, chars long, linked long, content long, furniture boolean, in_content boolean"


class Run(NamedTuple):
    """A stretch of text and the elements around it: (role, furniture, content) each."""
    text: str
    around: tuple[tuple[int, bool, bool], ...]
    linked: bool


def host_of(url: str | None) -> str:
    """Lower-case host name of ``url``, empty if there is none."""
    m = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", url or "", re.I)
    return m[1].lower() if m else ""


def runs_of(page: str) -> Iterator[Run | None]:
    """The text runs of a page in order, and None at each border of a block.

    An element's role is its name and labels within the role around it. End
    tags close what was left open inside; unmatched ones are ignored."""
    open_: list[tuple[str, tuple[int, bool, bool]]] = []
    around: tuple = ()
    at, links = 0, 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            yield Run(page[at:m.start()], around, links > 0)
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if m["end"] else 1
        if name in BLOCKS:
            yield None
        elif name in ("br", "td", "th"):
            yield Run(" ", around, False)
        if name not in CONTAINERS:
            continue
        if m["end"]:
            names = [n for n, _ in open_]
            if name in names:
                del open_[len(names) - 1 - names[::-1].index(name):]
        else:
            if name == "body":
                open_ = [e for e in open_ if e[0] != "head"]
            label = " ".join(a or b or c for a, b, c in LABEL.findall(m["attributes"]))
            inside = any(content for _, (_, _, content) in open_)
            furniture = name in FURNITURE or name == "header" and not inside or (
                bool(COMMENT_LABEL.search(label)) if name in CONTENT else
                name != "body" and bool(FURNITURE_LABEL.search(LAYOUT_LABEL.sub("", label))))
            role = xxhash.xxh64_intdigest(f"{open_[-1][1][0] if open_ else 0} {name} {label}".encode()) >> 1
            open_.append((name, (role, furniture, name in CONTENT and not furniture)))
        around = tuple(e for _, e in open_)
    if at < len(page):
        yield Run(page[at:], around, links > 0)


def elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row of ELEMENTS for each role on each page."""
    names = [c.split()[0] for c in ELEMENTS.split(", ")]
    for batch in batches:
        rows = []
        for url, page in zip(batch["url"], batch["html"]):
            found: dict[int, list] = {}
            last: tuple = ()
            for run in runs_of(page or ""):
                if run is None:
                    continue
                size = len(run.text) - run.text.count(" ")
                barred = inside = False
                for depth, (role, furniture, content) in enumerate(run.around):
                    barred, inside = barred or furniture, inside or content
                    e = found.setdefault(role, [run.around[depth - 1][0] if depth else 0, 0, 0, 0, xxhash.xxh64(), barred, inside])
                    e[1] += len(last) <= depth or last[depth][0] != role
                    e[2] += size
                    e[3] += size * run.linked
                    e[4].update(run.text)
                last = run.around
            key = xxhash.xxh64_intdigest(f"{url}\n{page}".encode()) >> 1
            rows += [(host_of(url), role, e[0], key, e[1], e[2], e[3], e[4].intdigest() >> 1, *e[5:]) for role, e in found.items()]
        yield pd.DataFrame(rows, columns=names)


def site_templates(pages: DataFrame, min_pages: int = 4, min_share: float = 0.5) -> DataFrame:
    """The template of each host with at least ``min_pages`` pages: (host, slots, closed).

    Roles with one occurrence vector form a class. It is valid if it is on
    ``min_share`` of the pages and each role keeps its place in the role around
    it. Of the valid roles, the slots are those of an article or main element;
    on sites without one, those that differ between pages and aren't mostly
    links. Furniture is never a slot. ``closed`` holds the other valid roles.
    """
    found = pages.select("url", "html").mapInPandas(elements, ELEMENTS)
    roles = found.groupBy("host", "role").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
        (F.min("parent") == F.max("parent")).alias("placed"), (F.min("content") == F.max("content")).alias("alike"),
        F.sum("chars").alias("chars"), F.sum("linked").alias("linked"),
        F.bool_or("furniture").alias("furniture"), F.bool_or("in_content").alias("in_content"))
    idle = F.col("alike") | (2 * F.col("linked") > F.col("chars"))
    classes = roles.groupBy("host", "pages", "vector").agg(
        F.bool_and("placed").alias("valid"), F.collect_list(F.struct("role", "furniture", "in_content", idle.alias("idle"))).alias("roles"))
    sites = classes.groupBy("host").agg(F.max("pages").alias("site_pages"), F.collect_list(F.struct("pages", "valid", "roles")).alias("classes"))
    nested = F.flatten(F.transform(F.filter("classes", lambda c: c["valid"] & (c["pages"] >= min_share * F.col("site_pages"))),
                                   lambda c: c["roles"]))
    templates = (sites.where(F.col("site_pages") >= min_pages).select("host", nested.alias("roles"))
                 .withColumn("article", F.exists("roles", lambda r: r["in_content"] & ~r["furniture"])))

    def is_slot(r):
        return ~r["furniture"] & F.when(F.col("article"), r["in_content"]).otherwise(~r["idle"])

    return templates.select("host", *(F.transform(F.filter("roles", keep), lambda r: r["role"]).alias(name)
                                      for name, keep in (("slots", is_slot), ("closed", lambda r: ~is_slot(r)))))


def _in_slot(run: Run, slots: frozenset[int], closed: frozenset[int]) -> bool:
    """Whether the innermost template role around ``run`` is a slot."""
    return next((role in slots for role, *_ in reversed(run.around) if role in slots or role in closed), False)


def _within_article(run: Run) -> bool:
    """Whether ``run`` is in an article or main element and in no furniture inside
    that; what lies around the element doesn't matter."""
    first = next((i for i, (*_, content) in enumerate(run.around) if content), None)
    return first is not None and not any(furniture for _, furniture, _ in run.around[first:])


def text_of(page: str | None, slots: frozenset[int] = frozenset(), closed: frozenset[int] = frozenset()) -> str:
    """Main text of a page: what the template's ``slots`` hold, without furniture.

    A page on which they hold nothing, as one of another layout or of a site
    without a template, gives the text of its article or main element, or all
    its text if it has neither. If the only article lies in what looks like
    furniture (a form around the page, a menu never closed) and holds more than
    all the rest, it is the text."""
    runs = list(runs_of(page or ""))
    size = lambda some: sum(len(r.text.strip()) for k, r in zip(some, runs) if k)
    free = [r is not None and not any(furniture for _, furniture, _ in r.around) for r in runs]
    article = [f and any(content for *_, content in r.around) for f, r in zip(free, runs)]
    kept = [f and _in_slot(r, slots, closed) for f, r in zip(free, runs)]
    enclosed = [] if size(article) else [r is not None and _within_article(r) for r in runs]
    if size(enclosed) > size(free):
        kept = enclosed
    elif not size(kept):
        kept = article if any(article) else free
    blocks, block = [], []
    for keep, run in (*zip(kept, runs), (False, None)):
        if run is None:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            block = []
        elif keep:
            block.append(run.text)
    return "\n".join(b for b in blocks if b)


def extract_texts(pages: DataFrame) -> DataFrame:
    """Main text of each row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars (code points). Character references
    are decoded, white space in a block becomes one space and blocks are joined
    by newlines; nothing is cut. Null and empty pages have an empty text. Hosts
    with few pages, and rows without a host, do without a template; repeated
    rows give repeated results.
    """
    @F.pandas_udf("string")
    def host(urls: pd.Series) -> pd.Series:
        return urls.map(host_of, na_action=None)

    @F.pandas_udf("string")
    def text(htmls: pd.Series, slots: pd.Series, closed: pd.Series) -> pd.Series:
        some = lambda roles: frozenset(() if roles is None else roles)
        return pd.Series([text_of(h, some(s), some(c)) for h, s, c in zip(htmls, slots, closed)], dtype=object)

    templates = broadcast_if_small(cut_lineage(site_templates(pages)), 100_000)
    rows = pages.select("page_id", "url", "html", host("url").alias("host")).join(templates, "host", "left")
    return rows.select("page_id", "url", text("html", "slots", "closed").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_texts(table(spark, data_dir, "pages"))
