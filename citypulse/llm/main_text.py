"""The main text of web pages, told from page furniture by a style tree of each site.

The pages of one host are merged into a tree: elements with the same path of tags, classes and
ids are one node. What varies from page to page is what a site publishes, what repeats is
its frame. A node's content importance is therefore one less the mean entropy of its texts
over the pages that show them, and its presentation importance is the entropy of the
layouts found below it. Hosts with few pages lean on the tree of all hosts.

Pages also say what a part is for, by tags such as ``nav`` and ``article`` and by names such as
``cookie-notice``. That counts for more than the entropy, which thus decides on all parts that
say nothing. Branches of low importance are cut out of each page; the rest is its text.

Only checksums of texts leave the pages, summed up per host, node and text, so a host with a
third of all pages is no hot spot. The tree of a site grows with its templates, not its pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.sources.lake import materialize

# Elements whose content is never text of the page.
UNSEEN = "script|style|title|textarea|select|button|noscript|template|iframe|svg|math|object|video|audio|canvas"
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta q rp rt ruby "
    "s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID = {"hr", "area", "base", "col", "embed", "param", "track"}
# Elements that end when the one on the left begins.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "thead", "tbody"},
}
# Words in tags, classes, ids and roles that tell what a part is for.
FURNITURE = set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar header masthead footer contentinfo "
    "aside sidebar complementary widget ad ads advert adverts advertisement advertising sponsor sponsored promo promotion "
    "banner cookie cookies consent gdpr notice popup modal dialog newsletter subscribe signup share sharing social related "
    "recommended comment comments disqus replies respond form search login".split()
)
MAIN = {"article", "main"}
# Furniture that may hold articles of its own: previews and readers' posts.
OWN_ARTICLES = set("aside sidebar related recommended comment comments disqus replies respond nav menu footer promo sponsored".split())
NEGATED = {"has", "no", "with", "without"}  # as in "content-with-sidebar"

ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|<[!?][^>]*+(?:>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

LEAN, UNKNOWN = 5.0, 0.7  # pages' worth of trust in the wider tree, and the importance of what no tree knows
SAID, LEAST = 0.6, 0.5  # share of a part's declared purpose in its importance, and the least to stay


@dataclass
class Element:
    """An open element: its node in the site's tree, its purpose (-1 furniture, 0 unsaid, 1 main) and its layout."""

    tag: str
    node: int
    purpose: int = 0
    words: frozenset = frozenset()
    children: list[str] = field(default_factory=list)


@dataclass
class Block:
    """A stretch of text without block-level markup inside."""

    node: int
    parent: int
    purpose: int
    text: str


def _number(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), seed & (2**64 - 1)) >> 1


@lru_cache(50_000)
def _named(node: int, purpose: int, held: frozenset, tag: str, attributes: str) -> tuple[str, int, int, frozenset]:
    """Label, node, purpose and telling words of an element, from those of its parent."""
    names = [a or b or c for _, a, b, c in NAMES.findall(attributes)] if "=" in attributes else []
    label = re.sub(r"\d+", "#", " ".join([tag, *names]))
    words = set()
    for name in [tag, *" ".join(names).split()]:
        parts = {w.lower() for w in WORDS.findall(name)}
        words |= parts if not parts & NEGATED else set()
    inside_main = purpose == 1
    if tag not in ("html", "body"):
        # An article's own header holds its title.
        furniture = words & FURNITURE - ({"header"} if inside_main else set())
        if furniture:
            purpose, held = -1, held | furniture
        elif tag in MAIN and not held & OWN_ARTICLES:
            purpose = 1
    return label, _number(label, node), purpose, frozenset(held)


def read_page(html: str, layouts: list[tuple[int, str]] | None = None) -> Iterator[Block]:
    """Blocks of text of a page, in order. Elements and their child elements are added to ``layouts``."""
    stack, text, end = [Element("", 0)], [], 0

    def block() -> list[Block]:
        found = " ".join("".join(text).split())
        text.clear()
        return [Block(stack[-1].node, stack[-2].node if len(stack) > 1 else 0, stack[-1].purpose, found)] if found else []

    def close(size: int) -> None:
        for element in stack[size:]:
            if layouts is not None and element.children:
                layouts.append((element.node, " ".join(element.children)))
        del stack[size:]

    for found in MARKUP.finditer(html):
        if found.start() > end:
            text.append(unescape(html[end : found.start()]))
        end = found.end()
        closing, tag, attributes = found.group(2, 3, 4)
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
        if tag in INLINE or tag == "br":
            continue
        if text:
            yield from block()
        if closing:
            places = [i for i, element in enumerate(stack) if element.tag == tag]
            if places:
                close(places[-1])
            continue
        ended = ENDED_BY.get(tag, ()) if stack[-1].tag != "p" else {"p"}
        while stack[-1].tag in ended:
            close(len(stack) - 1)
            ended = ENDED_BY.get(tag, ())
        above = stack[-1]
        label, *rest = _named(above.node, above.purpose, above.words, tag, attributes)
        above.children.append(label)
        if tag not in VOID:
            stack.append(Element(tag, *rest))
    text.append(unescape(html[end:]))
    yield from block()
    close(0)


def _summed(batches):
    """Per page, node and text or layout: how often it occurs there. Texts and layouts are checksums."""
    for batch in batches:
        rows = []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            layouts: list[tuple[int, str]] = []
            blocks = Counter((b.node, b.parent, b.purpose, _number(b.text)) for b in read_page(html or "", layouts))
            known: set[int] = set()
            for (node, parent, purpose, content), n in blocks.items():
                rows.append((host, node, parent, purpose, content, n, n * math.log(n), int(node not in known)))
                known.add(node)
            rows += [(host, node, None, None, _number(layout), n, n * math.log(n), 0) for (node, layout), n in Counter(layouts).items()]
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(COUNTED.names, r, strict=True)) for r in rows], COUNTED)


COUNTED = pa.schema([
    ("host", pa.string()), ("node", pa.int64()), ("parent", pa.int64()), ("purpose", pa.int32()), ("content", pa.int64()),
    ("n", pa.int64()), ("n_log_n", pa.float64()), ("pages", pa.int64()),
])


def host_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))


def _importance(sums: DataFrame, *site: str) -> tuple[DataFrame, DataFrame]:
    """Content importance of nodes with text, presentation importance of nodes with children."""
    text = F.col("parent").isNotNull()
    n, spread = F.col("n"), F.log("n") - F.col("n_log_n") / F.col("n")
    pages, total = F.sum("pages"), F.sum("n")
    content = sums.where(text).groupBy(*site, "node", "parent", "purpose").agg(
        F.when(pages > 1, 1 - F.avg(spread) / F.log(pages)).otherwise(1.0).alias("content"), pages.alias("pages")
    )
    layout = sums.where(~text).groupBy(*site, F.col("node").alias("parent")).agg(
        F.when(total > 1, (F.log(total) - F.sum(n * F.log(n)) / total) / F.log(total)).otherwise(1.0).alias("layout")
    )
    return content, layout


def _leaning(own: Column, pages: Column, wider: Column) -> Column:
    """``own`` importance as far as ``pages`` bear it out, else the ``wider`` tree's."""
    weight = F.greatest(pages - 1, F.lit(0))
    return (weight * own + LEAN * wider) / (weight + LEAN)


def cut_nodes(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The nodes of low importance of every host: host, cut (array of nodes)."""
    schema = "host string, node long, parent long, purpose int, content long, n long, n_log_n double, pages long"
    rows = pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html")).mapInArrow(_summed, schema)
    added = [F.sum(c).alias(c) for c in ("n", "n_log_n", "pages")]
    sums = materialize(rows.groupBy("host", "node", "parent", "purpose", "content").agg(*added), "site-texts")
    everywhere = sums.groupBy("node", "parent", "purpose", "content").agg(*added)
    content, layout = _importance(sums, "host")
    wide_content, wide_layout = _importance(everywhere)
    wide = wide_content.join(wide_layout, "parent", "left").select(
        "node", _leaning((2 * F.col("content") + F.coalesce("layout", "content")) / 3, F.col("pages"), F.lit(UNKNOWN)).alias("wider")
    )
    measured = (2 * F.col("content") + F.coalesce("layout", "content")) / 3
    found = content.join(layout, ["host", "parent"], "left").join(wide, "node").select(
        "host", "node", (SAID * (1 + F.col("purpose")) / 2 + (1 - SAID) * _leaning(measured, F.col("pages"), F.col("wider"))).alias("importance")
    )
    return found.where(F.col("importance") < LEAST).groupBy("host").agg(F.collect_set("node").alias("cut"))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: key, url, text.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined in page order by one space. Malformed and cut off markup is read as far as it
    goes. A page without html or main text gives an empty text; pages without a host form one
    site. Other columns are not read, and rows that repeat a key have rows of their own.
    """
    cut = materialize(cut_nodes(pages, url, html), "site-furniture")

    def extract(batches):
        for batch in batches:
            texts = []
            for page, nodes in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                gone = frozenset(nodes or ())
                texts.append(" ".join([b.text for b in read_page(page or "") if b.node not in gone]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])

    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"), host_of(F.col(url)).alias("host"))
    rows = rows.join(cut, "host", "left").select("id", "url", "html", "cut")
    return rows.mapInArrow(extract, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string").withColumnRenamed("id", key)
