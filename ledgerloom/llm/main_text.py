"""The main text of web pages, without what surrounds it.

Two things tell the main text from its surroundings.  Markup that names its
role decides where it exists: text inside ``article`` or ``main`` is kept, and
menus, side columns, forms, adverts, notices and comments go.  On pages that
do not mark their article, the other pages of the site decide: each page is
paired with the page of its host whose path is nearest, the text lines of both
are aligned by their longest common subsequence, and the lines that both have
are deleted.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.urls import address_parts
from ledgerloom.scratch import Scratch

# Elements without text for readers; their content is skipped unread.
UNREAD = {"script", "style", "noscript", "template", "iframe", "svg", "head", "title", "textarea", "select", "object"}
# Elements around the main text.
FRINGE = {"nav", "aside", "footer", "form", "button", "dialog", "menu"}
# Words in the class, id or role of an element that mark it as surroundings.
FRINGE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
                "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe"}
# Elements that stand inside a line of text; all others begin a new one.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that end when another one of their kind begins, unless one of these lies between.
REPEATED = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
            "th": {"tr", "table"}, "option": {"select"}}

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def text_lines(page: str) -> tuple[list[str], list[bool]]:
    """The lines of a page outside of marked surroundings, and whether each is in an article.

    Character references are decoded, and white space within a line is one
    space.  Unclosed elements end with the element around them.
    """
    lines, marks, line = [], [], []
    stack = [("", False, False)]  # (element, in surroundings, in an article)

    def finish() -> None:
        if line:
            text = " ".join(html.unescape("".join(line)).split())
            line.clear()
            if text:
                lines.append(text)
                marks.append(stack[-1][2])

    at = 0
    while at < len(page):
        token = TOKEN.search(page, at)
        if not stack[-1][1]:
            line.append(page[at:token.start() if token else len(page)])
        if not token:
            break
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        if name == "br":
            line.append(" ")
        if name not in INLINE:
            finish()
        if token[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    if stack[i][1] != stack[i - 1][1]:
                        finish()
                    del stack[i:]
                    break
            continue
        if name in UNREAD:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            continue
        around = REPEATED.get(name)
        for i in range(len(stack) - 1, 0, -1) if around or name not in INLINE else ():
            if stack[i][0] == (name if around else "p"):
                del stack[i:]
                break
            if stack[i][0] in (around or ()) or not around and stack[i][0] not in INLINE:
                break
        _, fringe, article = stack[-1]
        if not fringe:
            named = {w for m in NAMES.finditer(token[3]) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
            # The header of an article holds its title.
            fringe = name in FRINGE or name == "header" and not article or not named.isdisjoint(FRINGE_NAMES)
            if fringe:
                finish()
        stack.append((name, fringe, article or name in ("article", "main")))
    finish()
    return lines, marks


def _common_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` with every beginning of ``b``."""
    row = np.zeros(len(b) + 1, np.int64)
    for line in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == line)))
    return row


def shared_lines(own: list[int], other: list[int]) -> list[int]:
    """Places in ``own`` of a longest common subsequence with ``other``.

    One half of ``own`` goes with a beginning of ``other`` and the other half
    with the rest, so memory grows with the number of lines only.
    """
    a, b = np.array(own, np.int64), np.array(other, np.int64)
    places, b = np.flatnonzero(np.isin(a, b)), b[np.isin(b, a)]
    found, parts = [], [(places, b)]
    while parts:
        places, b = parts.pop()
        if len(places) == 1 or not len(b):
            found.extend(places[np.isin(a[places], b)].tolist())
            continue
        half = len(places) // 2
        first, last = places[:half], places[half:]
        cut = int(np.argmax(_common_lengths(a[first], b) + _common_lengths(a[last][::-1], b[::-1])[::-1]))
        parts += [(part, rest) for part, rest in ((first, b[:cut]), (last, b[cut:])) if len(part)]
    return sorted(found)


def _lines(pages: DataFrame) -> DataFrame:
    """(row_id, page_id, url, lines, marked): the lines of the marked article, or all of a page that marks none.

    Equal rows have the same row_id.
    """
    fields = pa.schema([("row_id", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()),
                        ("lines", pa.list_(pa.string())), ("marked", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found, marked = [], []
                for page in part.column(3).to_pylist():
                    lines, marks = text_lines(page or "")
                    marked.append(any(marks))
                    found.append([x for x, m in zip(lines, marks) if m] if marked[-1] else lines)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(found, fields[3].type), pa.array(marked)],
                                                 schema=fields)

    rows = pages.select(F.xxhash64("page_id", "url", "html"), F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string"))
    return rows.mapInArrow(run, "row_id long, page_id long, url string, lines array<string>, marked boolean")


def _shared_start(one: Column, other: Column) -> Column:
    """Number of path parts that two addresses have in common from the start."""
    same = F.zip_with(F.split(one, "/"), F.split(other, "/"), lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.coalesce(F.array_position(same, False), F.size(same) + 1)


def nearest_pages(places: DataFrame, scratch: Scratch) -> DataFrame:
    """(row_id, near_id): the neighbour in path order that shares more path parts, within the host.

    ``places`` has (row_id, host, path).  The order is cut into ranges, so a
    host with very many pages is spread over tasks; the first and last page of
    each range are matched with those of the ranges beside it.
    """
    key = F.struct("host", "path", "row_id")
    ranged = scratch.table(places.repartitionByRange("host", "path", "row_id").select(
        F.spark_partition_id().alias("range"), key.alias("page")))
    inside = Window.partitionBy("range").orderBy("page")
    ends = ranged.groupBy("range").agg(F.min("page").alias("low"), F.max("page").alias("high"))
    # One row for each range, so the whole list is as short as the number of partitions.
    beside = Window.partitionBy(F.lit(0)).orderBy("range")
    ends = ends.select("range", F.lag("high").over(beside).alias("below"), F.lead("low").over(beside).alias("above"))
    both = ranged.withColumn("before", F.lag("page").over(inside)).withColumn("after", F.lead("page").over(inside)).join(
        F.broadcast(ends), "range").select("page", F.coalesce("before", "below").alias("before"),
                                           F.coalesce("after", "above").alias("after"))

    def closeness(side: str) -> Column:
        here = F.col("page.host") == F.col(f"{side}.host")
        return F.when(here, _shared_start(F.col("page.path"), F.col(f"{side}.path"))).otherwise(0)

    before, after = F.coalesce(closeness("before"), F.lit(0)), F.coalesce(closeness("after"), F.lit(0))
    return both.select(F.col("page.row_id").alias("row_id"), F.when(before >= after, F.col("before.row_id")).otherwise(
        F.col("after.row_id")).alias("near_id"), F.greatest(before, after).alias("close")).where("close > 0").drop("close")


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Lines are joined by an empty line, in page order.  Pages that mark an
    article give all of it, also lines that other pages have.  On the others,
    lines go that the page with the nearest path on the same host has in the
    same order; a page without any line of its own is a copy and stays whole.
    Pages without a host are not compared.  NULL and empty pages give an empty
    text; repeated rows give repeated results; other columns are ignored.
    """
    @F.arrow_udf("array<int>")
    def shared(own: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([shared_lines(a, b) for a, b in zip(own.to_pylist(), other.to_pylist())], pa.list_(pa.int32()))

    # Pages are read twice, so that only what is deleted has to be stored, not their texts.
    lines = _lines(pages)
    with Scratch(pages.sparkSession) as scratch:
        host, path = address_parts(F.col("url"))
        unmarked = scratch.table(lines.where("not marked and size(lines) > 0").select(
            "row_id", host.alias("host"), path.alias("path"),
            F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes")).where("host != ''").dropDuplicates(["row_id"]))
        near = nearest_pages(unmarked.select("row_id", "host", "path"), scratch)
        own = unmarked.select("row_id", "hashes")
        other = own.select(F.col("row_id").alias("near_id"), F.col("hashes").alias("near_hashes"))
        gone = scratch.result(near.join(own, "row_id").join(other, "near_id").select(
            "row_id", F.size("hashes").alias("n"), shared("hashes", "near_hashes").alias("gone")).where(
            "size(gone) > 0 and size(gone) < n").drop("n"))
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line, i: ~F.array_contains("gone", i)))
    return lines.join(gone, "row_id", "left").select("page_id", "url", F.array_join(kept, "\n\n").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
