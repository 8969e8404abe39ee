"""Main text of web pages, by wrappers induced from the pages of each host.

Pages of one host share a template. Every page's element tree is aligned with a
reference tree of its host by simple tree matching; a place that shows the same
text on nearly all different pages belongs to the template, and places whose
text varies hold the content. Elements whose tag names a menu, a form or the like
are never content. Nor are those whose class does, unless they hold nearly all of
the page: such a class tells of the layout, as in "with-sidebar".
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.scratch import materialise, text_slices

#: A place is template if it shows one text on this share of at least so many different pages.
TEMPLATE_SHARE = 0.9
TEMPLATE_PAGES = 8
#: An element with more than this share of a page's text is not furniture by its class.
WHOLE_SHARE = 0.8

#: Elements that start a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot
th thead tr ul""".split())
#: Elements whose content is never main text, and those that hold no markup.
NOT_TEXT = frozenset("""aside audio button canvas datalist dialog embed footer form head header iframe map menu nav noscript
object picture search select svg template video""".split())
RAW = frozenset("script style title textarea xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark page furniture.
FURNITURE = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo
related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: An opened element of the first kind ends an open one of the second inside the same container.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_CONTAINERS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

#: An attribute's quotes count only behind its equals sign; elsewhere a stray quote is part of a name.
_ATTRIBUTE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_TAG = re.compile(rf"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)(?:>|\Z)|[!?][^>]*>)""", re.S)
_ATTRIBUTES = re.compile(_ATTRIBUTE)


class Page(NamedTuple):
    """Block elements in page order: parent, label and kind of each; and the text blocks with their element."""

    parents: list[int]
    labels: list[str]
    furniture: list[bool]
    article: list[bool]
    blocks: list[tuple[int, str]]

    def content(self) -> list[tuple[int, str]]:
        """Text blocks outside page furniture; of the articles alone where the page marks any."""
        blocks = [block for block in self.blocks if not self.furniture[block[0]]]
        return [block for block in blocks if self.article[block[0]]] or blocks


def parse(source: str) -> Page:
    """Read a page as browsers do for the purpose of its text: unclosed and stray tags are fine."""
    page = Page([-1], ["html"], [False], [False], [])
    tags, at, words, position = ["html"], [0], [], 0
    named_so = [False]  # furniture by class, id or role alone

    def flush() -> None:
        text = " ".join("".join(words).split())
        if text:
            page.blocks.append((at[-1], text))
        words.clear()

    def close(depth: int) -> None:
        flush()
        del tags[depth:], at[depth:]

    while match := _TAG.search(source, position):
        words.append(html.unescape(source[position:match.start()]))
        position = match.end()
        ending, name, attributes = match.groups()[:3]
        if name is None:
            continue
        name = name.lower()
        if ending:
            if name in tags[1:]:
                close(len(tags) - 1 - tags[::-1].index(name))
            elif name == "p":
                flush()
            continue
        if name in RAW:
            end = re.compile(rf"</{name}[\s/>]", re.I).search(source, position)
            position = end.start() if end else len(source)
            continue
        if name == "br":
            words.append(" ")
        marks = {key.lower(): value.strip("\"'").lower() for key, value in reversed(_ATTRIBUTES.findall(attributes))}
        named = {word for key in ("class", "id", "role") if key in marks for word in re.split(r"[^a-z0-9]+", marks[key])}
        hidden = "hidden" in marks
        odd = bool(named & FURNITURE or hidden)
        if name in VOID and name != "hr" or not (name in BLOCKS or name in NOT_TEXT or odd):
            continue
        flush()
        if name == "hr" or name in ("html", "body") and name in tags[1:] + ["html"]:
            continue
        if name in BLOCKS and "p" in tags and not any(tag in ("td", "th", "button", "object") for tag in tags[tags.index("p"):]):
            close(tags.index("p"))
        for depth in range(len(tags) - 1, 0, -1):
            if tags[depth] in _CONTAINERS.get(name, ()):
                break
            if tags[depth] in _ENDS.get(name, ()):
                close(depth)
                break
        above = at[-1]
        article = page.article[above] or name in ("article", "main")
        # A heading area inside an article belongs to it.
        furniture = page.furniture[above] or name in NOT_TEXT and not (name == "header" and article) \
            or hidden
        page.parents.append(above)
        page.labels.append(f"{name}.{'.'.join(sorted(named))}" if named else name)
        page.furniture.append(furniture)
        page.article.append(article)
        named_so.append(bool(named & FURNITURE) and name not in ("body", "main", "article")
                        and not (page.article[above] and named & FURNITURE == {"header"}))
        if name not in VOID:
            tags.append(name)
            at.append(len(page.parents) - 1)
    words.append(html.unescape(source[position:]))
    flush()
    sizes = [0] * len(page.parents)
    for node, text in page.blocks:
        sizes[node] += 0 if page.furniture[node] else len(text)
    for node in range(len(sizes) - 1, 0, -1):
        sizes[page.parents[node]] += sizes[node]
    for node in range(1, len(sizes)):
        page.furniture[node] |= page.furniture[page.parents[node]] or named_so[node] and sizes[node] <= WHOLE_SHARE * sizes[0]
    return page


@lru_cache(maxsize=4096)
def align(tree: tuple[tuple[int, str], ...], reference: tuple[tuple[int, str], ...]) -> dict[int, int]:
    """Simple tree matching: the largest top-down, order-keeping match of two trees.

    Trees are (parent, label) pairs in page order. Returns the node of
    ``reference`` for each matched node of ``tree``.
    """
    children = []
    for nodes in (tree, reference):
        below: list[list[int]] = [[] for _ in nodes]
        for node, (parent, _) in enumerate(nodes):
            if parent >= 0:
                below[parent].append(node)
        children.append(below)
    # Pairs of inner nodes that may match, parents first; a leaf that matches counts one.
    pairs, todo = [], [(0, 0)] if tree and reference and tree[0][1] == reference[0][1] else []
    while todo:
        a, b = todo.pop()
        pairs.append((a, b))
        todo += [(x, y) for x in children[0][a] if children[0][x] for y in children[1][b]
                 if children[1][y] and tree[x][1] == reference[y][1]]
    sizes: dict[tuple[int, int], tuple[int, list[list[int]]]] = {}
    for a, b in reversed(pairs):
        table = [[0] * (len(children[1][b]) + 1)]
        for x in children[0][a]:
            row = [0]
            for place, y in enumerate(children[1][b]):
                size = 0 if tree[x][1] != reference[y][1] else sizes[x, y][0] if (x, y) in sizes else 1
                row.append(max(row[-1], table[-1][place + 1], table[-1][place] + size))
            table.append(row)
        sizes[a, b] = 1 + table[-1][-1], table

    matched: dict[int, int] = {}
    todo = pairs[:1]
    while todo:
        a, b = todo.pop()
        matched[a] = b
        left, right = children[0][a], children[1][b]
        i, j = len(left), len(right)
        table = sizes[a, b][1] if left and right else []
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((left[i], right[j]))
    return matched


def _outline(page: Page) -> str:
    """The element tree as text: parent and label of each block element."""
    return "\n".join(f"{parent} {label}" for parent, label in zip(page.parents, page.labels))


@lru_cache(maxsize=4096)
def _tree(outline: str) -> tuple[tuple[int, str], ...]:
    return tuple((int(parent), label) for parent, _, label in (line.partition(" ") for line in outline.split("\n")))


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _outlines(pages: DataFrame) -> DataFrame:
    """host, outline, digest of the content, and the elements that hold it with a digest of their text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, 1)):
            rows = []
            for source in part.column(1).to_pylist():
                page = parse(source)
                texts: dict[int, str] = {}
                for node, text in page.content():
                    texts[node] = texts.get(node, "") + "\n" + text
                rows.append((_outline(page), _digest("\n".join(texts.values())), list(texts), [_digest(t) for t in texts.values()]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(values, kind) for values, kind in zip(zip(*rows), [
                    pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]))],
                names=["host", "outline", "page", "nodes", "texts"])

    return pages.select("host", "html").mapInArrow(
        run, "host string, outline string, page long, nodes array<int>, texts array<long>")


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """For each host: the outline of its reference page, and the places there that belong to the template.

    The reference is the host's most frequent outline. Pages with equal content
    count once, so copies of an article do not turn it into template.
    """
    outlines = materialise(_outlines(pages).dropDuplicates(["host", "page"]), "page-outlines")
    references = (outlines.groupBy("host", "outline").count()
                  .groupBy("host").agg(F.max_by("outline", F.struct("count", "outline")).alias("reference")))
    references = materialise(references, "reference-pages")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for host, outline, nodes, texts, reference in zip(*(column.to_pylist() for column in batch.columns)):
                places = align(_tree(outline), _tree(reference))
                found += [(host, places[node], text) for node, text in zip(nodes, texts) if node in places]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*found)], names=["host", "place", "text"])

    shown = (outlines.join(references, "host").select("host", "outline", "nodes", "texts", "reference")
             .mapInArrow(run, "host string, place long, text long"))
    template = (shown.groupBy("host", "place", "text").count()
                .groupBy("host", "place").agg(F.max("count").alias("same"), F.sum("count").alias("pages"))
                .where(f"pages >= {TEMPLATE_PAGES} AND same >= {TEMPLATE_SHARE} * pages")
                .groupBy("host").agg(F.collect_list("place").alias("template")))
    return references.join(template, "host", "left")


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page (columns page_id, url, html) as text, with its length n_chars.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by a newline. Null html and pages
    without content give an empty text. Pages whose url is null or has no host
    are treated as one host. Other columns are left out.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit("")).alias("host"),
                         F.coalesce("html", F.lit("")).alias("html"))
    wrappers = materialise(induce_wrappers(pages), "wrappers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, 2)):
            texts = []
            for source, reference, template in zip(*(part.column(at).to_pylist() for at in (2, 3, 4))):
                page = parse(source)
                blocks = page.content()
                if template:
                    places = align(_tree(_outline(page)), _tree(reference))
                    blocks = [block for block in blocks if places.get(block[0]) not in template]
                texts.append("\n".join(text for _, text in blocks))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return (pages.join(wrappers, "host", "left").select("page_id", "url", "html", "reference", "template")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def extracted_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
