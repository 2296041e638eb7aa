"""The main text of web pages: what sets a page apart from the nearest page of its site, within what markup leaves open."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.llm.common import broadcast_if_small, checkpointed, runs, starts, text_key
from foilwatch.llm.language_id import address_host

#: Pages with this share of their text in common are versions of one article.
SAME_ARTICLE = 0.8
#: How many pages on either side are looked at for the nearest one with another article.
NEIGHBOURS = 4
#: Pages that one step compares with their neighbours.
CELL = 4096

# Where text stands: outside the article, anywhere, in the page's main part, in the article.
_OUT, _OPEN, _MAIN, _ARTICLE = range(4)

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = set(
    "article aside blockquote body center dialog div dl fieldset figure footer form header html main menu nav ol section "
    "table tbody td template tfoot th thead tr ul".split()
)
_BLOCKS = _CONTAINERS | set("address caption dd details dt figcaption h1 h2 h3 h4 h5 h6 hr legend li option p pre summary title".split())
_NEVER_TEXT = set(
    "aside button canvas datalist dialog footer form iframe label menu nav noscript object script select style svg template "
    "textarea title".split()
)
#: Words in classes, ids and roles of elements that hold no part of an article.
_SIDE_WORDS = set(
    "ad ads adsense advert advertisement adverts advertising alert alertdialog banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog discussion disqus footer form gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notices notification overlay pager pagination popup promo promotion recommended related "
    "replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar "
    "widget".split()
)
#: Words in those of elements that hold one.
_MAIN_WORDS = {"article", "content", "entry", "main", "post", "story"}
#: Names with these words describe a layout, as in "has-sidebar".
_LAYOUT_WORDS = {"has", "layout", "no", "with", "without"}


class _Page(HTMLParser):
    """Collects a page's blocks of text with their places and containers. Each container has its own list of open
    elements, so that an end tag without a start closes nothing outside, and work stays linear."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        self.pieces: list[str] = []
        self.place = _OUT
        self.scopes: list[tuple[str, int, list[tuple[str, int]], Counter, int]] = [("", _OPEN, [], Counter(), 0)]
        self.containers = 0
        self.open: Counter = Counter()

    def here(self) -> int:
        _, place, inner, _, _ = self.scopes[-1]
        return inner[-1][1] if inner else place

    def handle_data(self, data: str) -> None:
        place = self.here()
        if place != _OUT:
            self.pieces.append(data)
            self.place = max(self.place, place)

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((text, self.place, self.scopes[-1][4]))
        self.pieces, self.place = [], _OUT

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_block()
            self.leave("p")
        if tag in _VOID:
            self.pieces.append(" " if tag == "br" else "")
            return
        if tag in ("li", "dt", "dd", "option"):
            self.leave(tag)
        place = _OPEN if tag == "body" else self.here()
        if place != _OUT:
            place = _entered(tag, {key: value or "" for key, value in attrs}, place)
        if tag in _CONTAINERS:
            self.containers += 1
            self.scopes.append((tag, place, [], Counter(), self.containers))
            self.open[tag] += 1
        else:
            self.scopes[-1][2].append((tag, place))
            self.scopes[-1][3][tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
        if tag not in _CONTAINERS:
            self.leave(tag)
            return
        while self.open[tag]:
            closed = self.scopes.pop()[0]
            self.open[closed] -= 1
            if closed == tag:
                break

    def leave(self, tag: str) -> None:
        """Closes the innermost such element of this container, if there is one, and all inside it."""
        _, _, inner, counts, _ = self.scopes[-1]
        while counts[tag]:
            closed, _ = inner.pop()
            counts[closed] -= 1
            if closed == tag:
                break

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)  # the inherited one stops at unknown sections


def _entered(tag: str, attributes: dict[str, str], place: int) -> int:
    """The place of text in an element that stands at `place`."""
    if tag in _NEVER_TEXT or "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return _OUT
    words: set[str] = set()
    if tag not in ("html", "body"):
        for name in " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split():
            parts = {x.lower() for x in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
            words |= set() if parts & _LAYOUT_WORDS else parts
    if words & _SIDE_WORDS:
        return _OUT
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return _ARTICLE
    if (tag == "header" or "header" in words) and place != _ARTICLE and not words & _MAIN_WORDS:
        return _OUT
    return max(place, _MAIN) if tag == "main" or words & _MAIN_WORDS else place


def _marked_blocks(html: str | None) -> tuple[list[str], list[int], bool]:
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    best = max((place for _, place, _ in page.blocks), default=_OPEN)
    found = [(text, container) for text, place, container in page.blocks if place == best]
    return [text for text, _ in found], [container for _, container in found], best == _ARTICLE


def page_blocks(html: str | None) -> tuple[list[str], bool]:
    """The blocks of text that may belong to a page's article, in order, and whether markup says so for
    certain. Character references are decoded and white space is one blank. If the page has an
    article element, its blocks are all, else those of its main part, else all but menus and the like."""
    blocks, _, certain = _marked_blocks(html)
    return blocks, certain


def page_regions(html: str | None) -> tuple[list[str], list[int]]:
    """A page's blocks (see `page_blocks`) and the region of each. The site repeats regions as a whole. In
    a marked article they are the blocks of one container, so that a sentence which recurs in running
    text is no region. Elsewhere each block is one."""
    blocks, containers, certain = _marked_blocks(html)
    numbers: dict[int, int] = {}
    return blocks, [numbers.setdefault(x, len(numbers)) for x in (containers if certain else range(len(blocks)))]


def _parsed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for series in batches:
        yield pd.DataFrame([page_regions(html) for html in series], columns=["blocks", "regions"])


def common_subsequence(a: list[int], b: list[int]) -> list[int]:
    """Positions in `a` of a longest common subsequence with `b`. A bit for each item of `a` holds a row
    of the usual table, and halving `b` finds the way back in linear memory."""
    begin = 0
    while begin < min(len(a), len(b)) and a[begin] == b[begin]:
        begin += 1
    end = 0
    while end < min(len(a), len(b)) - begin and a[-1 - end] == b[-1 - end]:
        end += 1
    both = set(a[begin : len(a) - end]) & set(b[begin : len(b) - end])
    places = [k for k in range(begin, len(a) - end) if a[k] in both]
    inner = _halved([a[k] for k in places], [x for x in b[begin : len(b) - end] if x in both])
    return [*range(begin), *(places[k] for k in inner), *range(len(a) - end, len(a))]


def _lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of `b` and each beginning of `a`."""
    where: dict[int, int] = {}
    for k, item in enumerate(a):
        where[item] = where.get(item, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for item in b:
        hit = row & where.get(item, 0)
        row = ((row + hit) | (row - hit)) & full
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(a) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(1 - bits[: len(a)].astype(np.int64))])


def _halved(a: list[int], b: list[int]) -> list[int]:
    if not a or not b:
        return []
    if len(b) == 1:
        return [a.index(b[0])] if b[0] in a else []
    half = len(b) // 2
    cut = int(np.argmax(_lengths(a, b[:half]) + _lengths(a[::-1], b[half:][::-1])[::-1]))
    return _halved(a[:cut], b[:half]) + [cut + k for k in _halved(a[cut:], b[half:])]


def _in_cells(pages: DataFrame, order: list[str]) -> DataFrame:
    """Deals rows in this order into `cell`s of CELL rows, each with the nearest rows of the cells beside it,
    which are not its `own`. `place` numbers all rows. No site is too large for that."""
    ordered = checkpointed(pages.repartitionByRange(*order).sortWithinPartitions(*order))
    numbered = ordered.withColumn("_id", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_id", 33))
    sizes = numbered.groupBy("_part").count()
    before = sizes.selectExpr("_part", "sum(count) over (order by _part) - count as _before")  # a row for each partition
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before")
    cells = F.array_distinct(F.transform(F.array(*[F.lit(k) for k in (0, -NEIGHBOURS, NEIGHBOURS)]), lambda k: F.floor((F.col("place") + k) / CELL)))
    return (
        numbered.join(F.broadcast(before), "_part")
        .withColumn("place", place)
        .withColumn("cell", F.explode(cells))
        .withColumn("own", F.col("cell") == F.floor(F.col("place") / CELL))
        .drop("_id", "_part", "_before")
    )


def shared_blocks(pages: DataFrame) -> DataFrame:
    """(site, page, shared): the blocks that a page shares with the nearest page of its site.

    `pages` has site, path, page (a key of its blocks and regions), blocks and regions. A site's pages stand in the order of their
    paths. The nearest page is the one, of a few on either side, whose path begins like the page's own
    the longest; versions of the same article are passed over. `shared` holds positions of blocks that a
    longest common subsequence of the two pages aligns, if it aligns all blocks of their region.
    """
    hashes, sizes = (F.transform("blocks", f) for f in (lambda x: F.xxhash64(x), lambda x: F.char_length(x)))
    light = pages.select("site", "page", F.struct("path", hashes.alias("hashes"), sizes.alias("sizes"), "regions").alias("first"))
    # Empty pages go after grouping: a condition on blocks before it would parse each page once more.
    light = light.groupBy("site", "page").agg(F.min("first").alias("first")).select("site", "page", "first.*").where(F.size("hashes") > 0)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, ["cell"]):
            edges, found = [*starts(run, ["cell"]), run.num_rows], []
            for begin, end in zip(edges, edges[1:], strict=False):
                rows = run.slice(begin, end - begin).to_pylist()
                for k, row in enumerate(rows):
                    beside = [x for x in rows[max(k - NEIGHBOURS, 0) : k + NEIGHBOURS + 1] if x is not row and x["site"] == row["site"]]
                    beside.sort(key=lambda x: (-len(os.path.commonprefix([x["path"], row["path"]])), abs(x["place"] - row["place"])))
                    for other in beside if row["own"] else []:
                        shared = common_subsequence(row["hashes"], other["hashes"])
                        if sum(row["sizes"][x] for x in shared) < SAME_ARTICLE * sum(row["sizes"]):
                            regions, common = row["regions"], set(shared)
                            own = {region for x, region in enumerate(regions) if x not in common}
                            shared = [x for x in shared if regions[x] not in own]
                            if shared:
                                found.append((row["site"], row["page"], shared))
                            break
            if found:
                site, page, shared = zip(*found, strict=True)
                columns = [pa.array(site), pa.array(page, pa.binary()), pa.array(shared, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["site", "page", "shared"])

    return (
        _in_cells(light, ["site", "path", "page"])
        .repartition("cell")
        .sortWithinPartitions("cell", "place")
        .mapInArrow(compare, "site string, page binary, shared array<int>")
    )


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def with_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Adds the main text of each page: its blocks in order, a line each.

    Each page is compared with the nearest page of its site, and the regions that both share go (see
    `shared_blocks`). Menus, headers, footers, sidebars, notices, adverts, forms, comments and hidden parts, which
    may differ from page to page, go by their elements, classes and roles, and all outside a marked article.

    A null or empty page, or one without an article, has an empty text. Pages without a readable
    address, or alone on their site, are judged by their markup. Other columns, and repeated rows,
    stay as they are.
    """
    blocks, regions = F.col("_found.blocks"), F.col("_found.regions")
    keys = {"_site": address_host(F.col(url_column)), "_page": text_key(F.concat_ws("\n", blocks, regions.cast("array<string>")))}
    parse = F.pandas_udf(_parsed, "blocks array<string>, regions array<int>")
    parsed = pages.withColumn("_found", parse(html_column)).withColumns(keys)
    compared = parsed.where(F.col("_site") != "").select(
        F.col("_site").alias("site"), F.col("_page").alias("page"), url_path(F.col(url_column)).alias("path"), "_found.*"
    )
    shared = shared_blocks(compared).select(F.col("site").alias("_on"), F.col("page").alias("_of"), F.col("shared").alias("_shared"))
    shared = broadcast_if_small(shared, F.size("_shared") + 4)
    own = F.filter(blocks, lambda _, k: ~F.array_contains("_shared", k))
    text = F.concat_ws("\n", F.when(F.col("_shared").isNull(), blocks).otherwise(own))
    return (
        parsed.join(shared, (F.col("_site") == F.col("_on")) & (F.col("_page") == F.col("_of")), "left")
        .withColumn(text_column, text)
        .drop("_found", "_site", "_page", "_on", "_of", "_shared")
    )
