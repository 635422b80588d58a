"""Extract the main text of web pages by tag-path ratios.

Text nodes with the same path from the root share a layout role. For each path
of a page, text length and punctuation are summed over its nodes: articles have
long, punctuated nodes, menus have short bare ones. The fused ratio, smoothed
along the path with that of the enclosing element, marks the content paths by a
threshold relative to the page's best. The article is the element that holds
most text on these paths, and all its blocks are kept, short ones too.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are recognised by element, or by a role, class or id that names
nothing else, such as "share-buttons". Names that only contain such a word, such
as "share-price", are weak evidence: the ratios decide.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is not part of the text, or not of an article.
RAW = frozenset("script style noscript template iframe object svg math canvas textarea title xmp".split())
ASIDE = frozenset("nav footer aside form header menu dialog button select".split())
#: Words in role, class or id that mark page furniture and reader comments.
FURNITURE = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies
 complementary consent disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related
 search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words that say where or how something is placed, not what it is.
PLACE = frozenset("""area article bar block body bottom box button buttons column container content entry global group icon icons inner item items left
 link links list main outer page panel post primary right row secondary section site slot sticky text thread top unit wrap wrapper""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run inside a line of text.
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp s samp small span strike strong sub
 sup time tt u var wbr br""".split())
#: An opening tag that ends an open one of the same group, up to the nearest element of its scope.
_CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_SCOPE = frozenset("ul ol dl table body html article section div main".split())

_TAG = re.compile(r"""<(?:(/?)([A-Za-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|!--|[!?/][^>]*>?)""")
_MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")
_POINTS = re.compile(r"[.,;:!?。，、؟]")

#: How surely an element is page furniture.
SURE, DOUBTFUL = 2, 1


class Page:
    """The text blocks of a page outside of sure furniture, and its block elements as a numbered tree.

    Element 0 is the root, and each element has a higher number than its parent.
    Elements with the same tags from the root down share a path number.
    """

    def __init__(self, source: str):
        self.parent, self.path, self.article, self.doubtful = [0], [0], [0], [False]
        self.above = [0]  # the enclosing path of each path
        self._paths: dict[tuple[int, str], int] = {}
        self.blocks = list(self._read(source))

    def _add(self, parent: int, tag: str, doubtful: bool) -> int:
        key = self.path[parent], tag
        if key not in self._paths:
            self._paths[key] = len(self.above)
            self.above.append(key[0])
        new = len(self.parent)
        self.parent.append(parent)
        self.path.append(self._paths[key])
        self.article.append(new if tag in ("article", "main") else self.article[parent])
        self.doubtful.append(doubtful)
        return new

    def _read(self, source: str) -> Iterator[tuple[int, str]]:
        """Blocks in page order, each with the number of its element."""
        stack: list[tuple[str, int, bool]] = []  # open elements: tag, number, and whether this one began furniture
        opened: Counter[str] = Counter()
        skipped, words, now = 0, [], 0
        at, size = 0, len(source)

        def flush() -> Iterator[tuple[int, str]]:
            text = _SPACE.sub(" ", html.unescape("".join(words))).strip()
            words.clear()
            if text:
                yield now, text

        def close(to: int) -> None:
            nonlocal skipped
            while len(stack) > to:
                name, _, furniture = stack.pop()
                opened[name] -= 1
                skipped -= furniture

        while at < size:
            less = source.find("<", at)
            less = size if less < 0 else less
            if less > at and not skipped:
                words.append(source[at:less])
            if less == size:
                break
            m = _TAG.match(source, less)
            if not m:  # a bare '<'
                if not skipped:
                    words.append("<")
                at = less + 1
                continue
            at = m.end()
            if m[0] == "<!--":
                end = source.find("-->", at)
                at = size if end < 0 else end + 3
                continue
            if not m[2]:
                continue
            tag = m[2].lower()
            if tag in INLINE:
                # Only furniture and what it holds is followed; other inline markup just goes.
                if m[1] and opened[tag]:
                    k = len(stack) - 1
                    while stack[k][0] in INLINE and stack[k][0] != tag:
                        k -= 1
                    if stack[k][0] == tag:
                        close(k)
                elif tag == "br" and not skipped:
                    words.append(" ")
                elif not m[1] and tag not in VOID and (skipped or m[3] and _furniture(tag, m[3], self.article[now] > 0) == SURE):
                    stack.append((tag, now, not skipped))
                    opened[tag] += 1
                    skipped += stack[-1][2]
                continue
            if not skipped:
                yield from flush()
            if m[1]:
                if opened[tag]:
                    close(next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag))
            elif tag in RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(source, at)
                at = end.end() if end else size
            elif tag not in VOID:
                closes = ("p", *_CLOSED_BY.get(tag, ()))
                if any(opened[name] for name in closes):
                    for k in range(len(stack) - 1, -1, -1):
                        if stack[k][0] in closes:
                            close(k)
                            break
                        if stack[k][0] in _SCOPE:
                            break
                around = stack[-1][1] if stack else 0
                marked = _furniture(tag, m[3], self.article[around] > 0)
                stack.append((tag, self._add(around, tag, marked == DOUBTFUL), marked == SURE))
                opened[tag] += 1
                skipped += marked == SURE
            now = stack[-1][1] if stack else 0
        if not skipped:
            yield from flush()

    def content_paths(self, least: float) -> set[int]:
        """Paths whose smoothed ratio of text and punctuation is at least that share of the best one's."""
        nodes, chars, points = Counter(), Counter(), Counter()
        for element, text in self.blocks:
            path = self.path[element]
            nodes[path] += 1
            chars[path] += len(text)
            points[path] += len(_POINTS.findall(text))
        ratio = {p: chars[p] / n * (1 + points[p] / n) for p, n in nodes.items()}
        around: dict[int, list[float]] = defaultdict(list)
        for p, r in ratio.items():
            around[self.above[p]].append(r)
        means = {p: sum(rs) / len(rs) for p, rs in around.items()}
        smooth = {p: (2 * r + means[self.above[p]]) / 3 for p, r in ratio.items()}
        best = max(smooth.values(), default=0)
        return {p for p, r in smooth.items() if r >= least * best}

    def held(self, elements: Iterable[int]) -> list[int]:
        """How many of the elements each element holds, itself included."""
        counts = [0] * len(self.parent)
        for e in elements:
            counts[e] += 1
        for e in range(len(counts) - 1, 0, -1):
            counts[self.parent[e]] += counts[e]
        return counts


def _furniture(tag: str, marks: str, inside: bool) -> int:
    """SURE or DOUBTFUL for page furniture, else 0; inside: an article's own header is no furniture."""
    if tag in ASIDE and not (tag == "header" and inside):
        return SURE
    if not marks or tag in ("html", "body", "main"):
        return 0
    if _HIDDEN.search(marks):
        return SURE
    found = 0
    for m in _MARKS.finditer(marks):
        for name in (m[1] or m[2] or m[3] or "").split():
            words = {w.lower() for w in _WORD.findall(name)}
            if inside or not words.isdisjoint(("article", "entry", "post")):
                words.discard("header")
            if not words.isdisjoint(FURNITURE):
                found = max(found, SURE if words <= FURNITURE | PLACE else DOUBTFUL)
    return 0 if tag == "article" and found == DOUBTFUL else found


def main_blocks(source: str, least: float = 0.25) -> list[str]:
    """The article's blocks in page order; least: share of the best path's ratio that marks content."""
    page = Page(source)
    paths = page.content_paths(least)
    content = [(e, len(text)) for e, text in page.blocks if page.path[e] in paths]
    if not content:
        return []
    sizes: Counter[int] = Counter()
    for e, size in content:
        sizes[page.article[e]] += size
    holder = max(sizes, key=sizes.get)
    if not holder:  # outside of article and main: the innermost element around all content there
        around = page.held(page.parent[e] for e, _ in content if not page.article[e])
        holder = max(e for e, n in enumerate(around) if n == around[0])
    held = page.held(e for e, _ in content)
    kept = [holder == 0] + [False] * (len(held) - 1)
    for e in range(1, len(held)):
        kept[e] = e == holder or kept[page.parent[e]] and not (page.doubtful[e] and not held[e])
    return [text for e, text in page.blocks if kept[e]]


def main_text(page: Column) -> Column:
    """Main text of a column of pages, blocks joined by a blank line; '' for null, empty and bare pages."""
    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series(["\n\n".join(main_blocks(p or "")) for p in batch], dtype=object)

    return extract(page)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
