"""Main text of web pages by wrapper induction over the pages of a host.

Each page becomes a tree of its block elements, in which runs of like siblings
(the paragraphs of a text) count as one node.  Simple tree matching aligns the
trees of a host.  An aligned node whose text is the same on several pages belongs
to the template; the smallest part of the page that holds all containers with
much varying text, or the article around them, is the content.  Elements that are never content by their tag, class, id or role
(menus, adverts, comments and so on) are left out on every page.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.bpe import small_batches
from slotwise.llm.common import stored

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
FLOW = frozenset("h1 h2 h3 h4 h5 h6 p ul ol li dl dt dd blockquote pre table tr td th figure figcaption".split())
NEVER = frozenset("head script style noscript template iframe svg nav footer aside form button select textarea dialog menu object canvas".split())
DEEPEST = 150
#: Words of a class, id or role that mark parts beside the main text.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|sidebar|nav|navbar|navigation|menu|breadcrumbs?|footer|masthead|site-header|comments?|"
    r"disqus|replies|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|share|social|related|complementary|contentinfo|search)(?:$|[\s_-])", re.IGNORECASE)
#: Elements that hold the main text whatever their class says, and classes that
#: only describe a page or a post.
WHOLE = frozenset("html body main article".split())
ABOUT = re.compile(r"(?:^|(?<=\s))(?:no|has|with|without|tag|category|post|page)-\S+", re.IGNORECASE)
#: Varying text of a container, as a share of the largest, from which it counts.
MUCH = 0.25
#: An open element on the left ends where one of those on the right starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


class Node:
    """A block element: its name, the nodes in it and its own text in order."""

    __slots__ = ("name", "tag", "children", "parts", "beside")

    def __init__(self, name: str, tag: str, beside: bool):
        self.name, self.tag, self.beside = name, tag, beside
        self.children: list[Node] = []
        self.parts: list = []  # strings and, at their place, child nodes


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("", "", False)
        self.open = [self.root]
        self.skipped: list[str] = []  # inline elements beside the text that are open

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag in ("br", "hr"):
                self.open[-1].parts.append(" ")
            return
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        beside = bool(marks and tag not in WHOLE and BESIDE.search(ABOUT.sub("", marks)))
        if tag in INLINE:
            if self.skipped or beside:
                self.skipped.append(tag)
            return
        self.skipped.clear()
        if any(n.tag == "p" for n in self.open[-3:]):  # a paragraph ends where a block starts
            self._close("p")
        if tag in ENDS and self.open[-1].tag != "p":
            for n in reversed(self.open[1:]):
                if tag in ENDS.get(n.tag, ()):
                    self._close(n.tag)
                    break
                if n.tag in ("ul", "ol", "dl", "table"):
                    break
        inside = any(n.tag in ("article", "main") for n in self.open)
        beside = beside or tag in NEVER or (tag == "header" and not inside)
        node = Node(f"{tag}.{marks.split()[0]}" if marks else tag, tag, beside)
        top = self.open[-1]
        if len(self.open) < DEEPEST:
            top.children.append(node)
            top.parts.append(node)
        elif not beside:  # still deeper elements count as part of this one
            node.children, node.parts = top.children, top.parts
        self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in INLINE:
            if tag in self.skipped:
                del self.skipped[len(self.skipped) - 1 - self.skipped[::-1].index(tag):]
        elif tag not in VOID:
            self.skipped.clear()
            self._close(tag)

    def _close(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return

    def handle_data(self, data):
        if not self.skipped:
            self.open[-1].parts.append(data)


def parse(html: str) -> Node:
    """The block tree of a page; broken or cut markup gives what can be read."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def _own_text(node: Node) -> str:
    return " ".join("".join(p if isinstance(p, str) else " " for p in node.parts).split())


# A skeleton is [name, children]; its nodes are numbered in preorder, and each
# has figures over the pages: smallest and largest text checksum, text length and
# number of pages.


def skeleton(nodes: list[Node]) -> tuple[list, list[tuple[int, int, int, int]]]:
    """Shape and figures of like siblings taken as one node."""
    texts = [t for n in nodes if (t := _own_text(n))]
    mark = zlib.crc32("\n".join(texts).encode("utf-8", "replace"))
    children, figures = [], [(mark, mark, sum(map(len, texts)), 1)]
    runs: list[list[Node]] = []
    for child in (c for n in nodes for c in n.children if not c.beside):
        if runs and runs[-1][0].name == child.name:
            runs[-1].append(child)
        else:
            runs.append([child])
    merged: dict[tuple[str, ...], None] = {}
    for run in runs:
        if len(runs) > 24:  # long mixed sequences repeat: one node for each name
            if (run[0].name,) in merged:
                continue
            merged[run[0].name,] = None
            run = [c for r in runs for c in r if c.name == run[0].name]
        shape, found = skeleton(run)
        children.append(shape)
        figures += found
    return [nodes[0].name, children], figures


def match(a: list, b: list, memo: dict) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: size of the largest order-keeping match of two
    trees with equal roots, and which children it pairs."""
    key = id(a), id(b)
    if key not in memo:
        if a[0] != b[0]:
            memo[key] = 0, []
        else:
            m, n = len(a[1]), len(b[1])
            best = [[0] * (n + 1) for _ in range(m + 1)]
            for i in range(m):
                for j in range(n):
                    best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + match(a[1][i], b[1][j], memo)[0])
            pairs, i, j = [], m, n
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((i, j))
            memo[key] = 1 + best[m][n], pairs[::-1]
    return memo[key]


def _with_figures(shape: list, figures: Iterator) -> list:
    """[name, children, low, high, length, pages] from a shape and its figures."""
    own = next(figures)
    return [shape[0], [_with_figures(c, figures) for c in shape[1]], *own]


def _sum_figures(a: list, b: list) -> list:
    return [min(a[0], b[0]), max(a[1], b[1]), a[2] + b[2], a[3] + b[3]]


def _align(a: list, b: list, memo: dict) -> None:
    """Merge tree ``b`` into ``a``: figures where they match, else new nodes."""
    a[2:] = _sum_figures(a[2:], b[2:])
    at, last = 0, 0
    merged = []
    for i, j in [*match(a, b, memo)[1], (len(a[1]), len(b[1]))]:
        merged += a[1][at:i] + b[1][last:j]
        if i < len(a[1]):
            _align(a[1][i], b[1][j], memo)
            merged.append(a[1][i])
        at, last = i + 1, j + 1
    a[1] = merged


def induce(trees: list[list]) -> tuple[str, list[str]]:
    """Path of the node that holds the content and paths of the template's nodes.

    Without varying text (one page, or copies of one) there is no evidence:
    the longest text counts as content and nothing as template."""
    whole = trees[0]
    for tree in trees[1:]:
        if tree[0] == whole[0]:
            _align(whole, tree, {})
    mass, constant = {}, []

    def walk(node: list, parent: str) -> None:
        path = f"{parent}/{node[0]}"
        # What a single page of several has is no template.
        varies = node[2] != node[3] or node[5] == 1 < whole[5]
        group = parent if node[0].split(".")[0] in FLOW else path
        old = mass.get(group, (0, 0))
        mass[group] = old[0] + node[4] * varies, old[1] + node[4]
        if node[4] and not varies:
            constant.append(path)
        for child in node[1]:
            walk(child, path)

    walk(whole, "")
    most = max(mass, key=mass.__getitem__)
    if not mass[most][0]:
        return most, []
    held = [path.split("/") for path, (varying, _) in mass.items() if varying >= MUCH * mass[most][0]]
    steps = os.path.commonprefix(held)
    around = [i for i, step in enumerate(steps) if step.split(".")[0] in ("article", "main")]
    content = "/".join(steps[: around[-1] + 1] if around else steps)
    flows = lambda path: path.startswith(content + "/") and path.rsplit("/", 1)[1].split(".")[0] in FLOW
    return content, [p for p in constant if p != content and not flows(p)]


def content_text(root: Node, content: str, template: frozenset[str]) -> str:
    """White space collapsed, blocks joined by one space, in page order.  A
    page without the host's content node gives all its text that is left."""
    found: list[str] = []

    def collect(node: Node, path: str, inside: bool) -> None:
        inside = inside or path == content
        taken = inside and path not in template
        block: list[str] = []
        for part in node.parts:
            if isinstance(part, str):
                block.append(part)
                continue
            if taken:
                found.append("".join(block))
            block = []
            if not part.beside:
                collect(part, f"{path}/{part.name}", inside)
        if taken:
            found.append("".join(block))

    collect(root, "/", False)
    if not any(map(str.strip, found)) and content != "/":
        content = "/"
        found.clear()
        collect(root, "/", True)
    return " ".join(" ".join(found).split())


_STATS = "host string, shape string, figures array<array<long>>"


def induce_wrappers(pages: DataFrame, host_column: str, html_column: str = "html") -> DataFrame:
    """One row per host: the path of its ``content`` and the ``template`` paths.

    Tasks first merge the figures of pages with the same tree, so a host
    brings as many rows as it has different trees in a task, not pages."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], list[list[int]]] = {}

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([h for h, _ in seen], pa.string()), pa.array([s for _, s in seen], pa.string()),
                pa.array(list(seen.values()), pa.list_(pa.list_(pa.int64())))], ["host", "shape", "figures"])

        for batch in small_batches(batches):
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not html:
                    continue
                shape, figures = skeleton([parse(html)])
                key = host, json.dumps(shape, ensure_ascii=False)
                old = seen.get(key)
                seen[key] = [_sum_figures(x, y) for x, y in zip(old, figures)] if old else [list(f) for f in figures]
            if len(seen) > 5000:
                yield rows()
                seen.clear()
        yield rows()

    def wrapper(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("shape", kind="stable")
        trees = [_with_figures(json.loads(s), iter([list(map(int, f)) for f in figures])) for s, figures in zip(group["shape"], group["figures"])]
        content, template = induce(trees)
        return pd.DataFrame({"host": [group["host"].iloc[0]], "content": [content], "template": [template]})

    stats = pages.select(F.col(host_column).alias("host"), F.col(html_column).alias("html")).mapInArrow(collect, _STATS)
    return stats.groupBy("host").applyInPandas(wrapper, "host string, content string, template array<string>")


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: id, url and ``text`` (empty if there is none).

    Defined cases: null or empty html gives empty text; pages without a url
    form one host; repeated rows repeat their text; an empty table gives an
    empty result; other columns are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^\w+://([^/?#:]*)", 1))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), F.col(html_column).alias("html"))
    wrappers = stored(induce_wrappers(rows, "host"), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            html, content, template = (batch.column(k).to_pylist() for k in (2, 3, 4))
            texts = [content_text(parse(h), c or "/", frozenset(t or ())) if h else "" for h, c, t in zip(html, content, template)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    id_type = pages.schema[id_column].dataType.simpleString()
    found = rows.join(wrappers, "host", "left").select("id", "url", "html", "content", "template")
    return found.mapInArrow(extract, f"id {id_type}, url string, text string").withColumnRenamed("id", id_column)
