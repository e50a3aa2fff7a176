"""Extract the main text of web pages with a style tree of each site.

The pages of a host are merged into one tree, whose nodes are elements with the same tag, classes and
place. A node's importance comes from how its presentation (the order of its children) and its texts
differ between the host's pages: menus, notices and footers look and read the same everywhere, articles do
not. Branches of low importance are removed from every page, and so are elements whose tag, role or
class says that they hold no article text, which also covers hosts with too few pages to compare.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

LEAST_PAGES = 10  # pages of a host that must hold a branch before its importance counts
LEAST_IMPORTANCE = 0.5
SPREAD = 64  # tasks that may share the pages of one host
PRESENTATION = 0.9  # to the power of the number of presentations: the weight of a branch's texts

# Elements that hold no article text, and words in classes, ids and roles that say the same.
NOISE_TAGS = frozenset(
    "aside button datalist dialog fieldset footer form frameset head iframe input menu nav noscript object optgroup option "
    "script select style svg template textarea title".split())
NOISE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer login menu modal nav navbar navigation newsletter notice notification "
    "pager pagination popup promo promotion related replies respond search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
HEADERS = frozenset(("header", "masthead"))  # noise, except within an article
ARTICLES = frozenset(("article", "main"))
PAGE = ARTICLES | {"html", "body"}  # no class of theirs makes the whole page noise, unless it is all the class says

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title".split())  # tags inside them are text
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split())
TEXT = INLINE | frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())  # belong to their branch unless they have a class
# Which open elements a new one closes, and the elements that shield them.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SHIELDS = frozenset("ul ol dl table body article main section div blockquote".split())

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^"'>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Element(NamedTuple):
    tag: str
    branch: str  # path of the nearest element that the style tree has a node for
    noise: bool
    article: bool
    children: list[str]  # tags of the children, repeated ones once


class Block(NamedTuple):
    branch: str
    article: bool
    text: str


@lru_cache(maxsize=4096)
def names_of(attributes: str) -> tuple[tuple[str, ...], frozenset[str]]:
    """Classes, ids and roles of an element, and the words in them."""
    found = [name.lower() for _, *values in NAMED.findall(attributes) for name in "".join(values).split()]
    return tuple(sorted(found)), frozenset(word for name in found for word in re.split("[-_]+", name))


def opened(tag: str, attributes: str, parent: Element) -> Element:
    names, words = names_of(attributes) if attributes else ((), frozenset())
    noise = tag in NOISE_TAGS or bool(NOISE_NAMES.intersection(names if tag in PAGE else words))
    noise |= not parent.article and tag not in PAGE and bool(HEADERS & (words | {tag}))
    own = tag not in PAGE and (names or tag not in TEXT)
    branch = f"{parent.branch}>{tag}.{'.'.join(names)}" if own else parent.branch
    return Element(tag, branch, noise or parent.noise, parent.article or tag in ARTICLES, [])


def read_page(html: str) -> tuple[list[Block], list[tuple[str, str]]]:
    """The texts of a page outside of noise, block by block, and the presentation of its branches."""
    stack = [Element("", "", False, False, [])]
    blocks: list[Block] = []
    looks: list[tuple[str, str]] = []
    text: list[str] = []

    def end_block() -> None:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            blocks.append(Block(stack[-1].branch, stack[-1].article, words))

    def close(depth: int) -> None:
        while len(stack) > depth:
            gone = stack.pop()
            if gone.branch != stack[-1].branch and not gone.noise:
                looks.append((gone.branch, " ".join(gone.children)))

    at = 0
    while at < len(html):
        found = TAG.search(html, at)
        if not stack[-1].noise:
            text.append(html[at : found.start() if found else len(html)])
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        elif tag == "br" and not stack[-1].noise:
            text.append(" ")
        if found[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), None)
            if depth:
                close(depth)
            continue
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag == "p" and tag not in INLINE or stack[k].tag in CLOSES.get(tag, ()):
                close(k)
            elif stack[k].tag in SHIELDS:
                break
        if stack[-1].children[-1:] != [tag]:
            stack[-1].children.append(tag)
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        stack.append(opened(tag, found[3], stack[-1]))
    end_block()
    close(1)
    return blocks, looks


@lru_cache(maxsize=1 << 16)
def number(name: str) -> int:
    return int.from_bytes(blake2b(name.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page shows of each branch: one row for each presentation and each different text."""
    for batch in batches:
        seen: list[tuple] = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            blocks, looks = read_page(html)
            rows = {(number(branch), False, number(look)) for branch, look in looks}
            rows |= {(number(block.branch), True, number(block.text)) for block in blocks if block.branch}
            seen += [(host, *row) for row in rows]
        columns = zip(*seen) if seen else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.bool_(), pa.int64()))], ["host", "branch", "is_text", "value"])


def host_of(url: str) -> Column:
    """The host of an address, lower case and without port; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return F.when(host != "", host)


def branch_importance(pages: DataFrame) -> DataFrame:
    """(host, branch, pages, importance) of the style tree of every host; importance is from 0 to 1.

    Of a branch on M pages, a text on c of them adds log c / log M to what is common; presentations
    weigh more the more there are. Takes (host, html); rows with a null count for nothing.
    """
    seen = pages.dropna().mapInArrow(_observe, "host string, branch long, is_text boolean, value long")
    counts = seen.groupBy("host", "branch", "is_text", "value").agg(F.count("*").alias("c"))
    text, look = F.col("is_text"), ~F.col("is_text")
    sums = counts.groupBy("host", "branch").agg(
        F.sum(F.when(look, F.col("c"))).alias("pages"),
        F.count(F.when(look, 1)).alias("looks"),
        F.sum(F.when(look, F.col("c") * F.log("c"))).alias("alike"),
        F.avg(F.when(text, F.log("c"))).alias("common"),
    ).where("pages > 1 and common is not null")
    most = F.log("pages")
    texts, presentation = 1 - F.col("common") / most, 1 - F.col("alike") / F.col("pages") / most
    weight = F.pow(F.lit(PRESENTATION), "looks")
    return sums.select("host", "branch", "pages", F.least(F.lit(1.0), weight * texts + (1 - weight) * presentation).alias("importance"))


def main_text(html: str, noise: set[int]) -> str:
    """The article of a page: its blocks joined by spaces, without the branches given by number.

    If the page marks its article, texts elsewhere are left out.
    """
    blocks, _ = read_page(html)
    if any(block.article for block in blocks):
        blocks = [block for block in blocks if block.article]
    if noise:
        blocks = [block for block in blocks if not noise.intersection(map(number, ancestors(block.branch)))]
    return " ".join(block.text for block in blocks)


@lru_cache(maxsize=4096)
def ancestors(branch: str) -> tuple[str, ...]:
    """A branch and those it lies in."""
    parts = branch.split(">")
    return tuple(">".join(parts[:k]) for k in range(2, len(parts) + 1))


@F.arrow_udf(StringType())
def extracted(html: pa.Array, noise: pa.Array) -> pa.Array:
    return pa.array([main_text(page or "", set(branches or ())) for page, branches in zip(html.to_pylist(), noise.to_pylist())], pa.string())


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of all pages (page_id, url, html); text is the article in page order.

    Character references are decoded and white space within a block becomes one space. Null and empty
    pages, and pages without an article, give an empty text. Pages whose url is null or names no host
    are read without a style tree. Repeated rows are kept, and count as pages of their own.
    """
    pages = pages.select("page_id", "url", "html", host_of("url").alias("host"))
    poor = branch_importance(pages.select("host", "html")).where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
    noise = poor.groupBy("host").agg(F.collect_list("branch").alias("noise"))
    # A host may have a large share of all pages: they are dealt out, and its branches repeated for each share.
    # Host and share are one key, as a join on two would deal out pages by host alone.
    noise = noise.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    noise = noise.select(F.struct("host", "share").alias("place"), "noise")
    share = F.pmod(F.xxhash64("url", "page_id"), F.lit(SPREAD)).cast("int")
    pages = pages.withColumn("place", F.struct("host", share.alias("share")))
    texts = pages.join(noise, "place", "left").select("page_id", "url", extracted("html", "noise").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
