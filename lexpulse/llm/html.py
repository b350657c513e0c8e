"""Main text of web pages, by a style tree merged over the pages of each host."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.llm.storage import stored
from lexpulse.llm.urls import url_host

#: Branches below this importance are removed, on hosts with enough different pages to tell.
LEAST_IMPORTANCE, LEAST_PAGES = 0.3, 5
#: An element that its name marks as no content is content all the same on hosts where it holds this share of the important text.
LEAST_SHARE = 0.3

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var".split()
)
#: What these hold is never shown as text.
_HIDDEN = frozenset("head iframe noscript object script style svg template".split())
#: Marks that also hold for an article inside, such as a teaser; those of the others end there.
_ASIDE = frozenset("aside button dialog footer menu nav select textarea".split())
_NOISE_ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())
_NOISE_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner\w*|menu\w*|nav\w*|sidebar\w*|footer\w*|header|masthead|"
    r"breadcrumbs?|cookies?|consent|notices?|popup|modal|newsletter|subscri\w*|comments?|comment-?list|respond|disqus|"
    r"share|sharing|social|related|widget\w*|login|signup|pagination|pager)(?![a-z])",
    re.IGNORECASE,
)
_MAIN = frozenset(["article", "main"])
_WHOLE = _MAIN | {"html", "body"}
#: Follows an element in a branch that seems to be no content; names hold no white space.
_MARK = "\n"
_BY_NAME = "\t" + _MARK
_COMMENT = re.compile(r"(?<![\w-])comment(-body)?(?![\w-])", re.IGNORECASE)


class _Page(HTMLParser):
    """Blocks of text with the branch each lies on: element names and classes from the root."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
        self.blocks: list[tuple[str, str]] = []
        self.words: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            self.words.append(" ")
            return
        if tag in _INLINE:
            return
        self._end_block()
        if tag != "p" and self.open[-1][0] == "p" or tag == "p" == self.open[-1][0] or tag == "li" == self.open[-1][0]:
            self.open.pop()
        _, path, hidden, main = self.open[-1]
        named = " ".join(value or "" for key, value in attrs if key in ("class", "id"))
        role = next((value for key, value in attrs if key == "role"), None)
        if tag in _MAIN and _BY_NAME in path and not _COMMENT.search(named) and all(x[0] != "article" for x in self.open):
            path = path.replace(_BY_NAME, "")
        path = f"{path}/{'.'.join([tag, *named.split()])}"
        if tag in _ASIDE or role in _NOISE_ROLES:
            path += _MARK
        elif tag == "form" or tag == "header" and not main or tag not in _WHOLE and _NOISE_NAMES.search(named):
            path += _BY_NAME
        self.open.append((tag, path, hidden or tag in _HIDDEN, main or tag in _MAIN))

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE or tag in _VOID:
            return
        self._end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        self.words.append(data)

    def _end_block(self) -> None:
        if self.words:
            text = " ".join("".join(self.words).split())
            self.words = []
            _, path, hidden, main = self.open[-1]
            if text and not hidden:
                self.blocks.append((f"{'+' if main else '-'}{path}", text))


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """``(branch, text)`` for each block of visible text, in page order.

    Branches in an ``article`` or ``main`` element start with ``+``, others with ``-``.
    A line feed follows each element that seems to be no content by its name, role or
    class. What stands around an article does not mark it, unless it is an aside or the
    article is a comment.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page._end_block()
    return page.blocks


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each page, and a digest that copies of a page share though their surroundings differ."""
    for batch in batches:
        pages, branches, texts = [], [], []
        for html in batch.column("html"):
            blocks = page_blocks(html.as_py())
            plain = [block for block in blocks if _MARK not in block[0]]
            mostly = 2 * sum(len(text) for _, text in plain) >= sum(len(text) for _, text in blocks)
            own = repr(sorted(set(plain if mostly else blocks))).encode("utf-8", "replace")
            pages.append(hashlib.blake2b(own, digest_size=8).digest())
            branches.append([branch for branch, _ in blocks])
            texts.append([text for _, text in blocks])
        out = batch.drop_columns(["html"]).append_column("page", pa.array(pages, pa.binary()))
        out = out.append_column("branches", pa.array(branches, pa.list_(pa.string())))
        yield out.append_column("texts", pa.array(texts, pa.list_(pa.string())))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``page`` (a digest), ``branches`` and ``texts`` (of its blocks) in place of ``html``."""
    others = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema if f.name != "html")
    schema = f"{others}, page binary, branches array<string>, texts array<string>"
    return stored(pages.mapInArrow(_parsed, schema), "blocks")


def style_tree(parsed: DataFrame) -> DataFrame:
    """``(host, branch, chars, importance)`` for every branch of each host's merged style tree.

    ``importance`` is from 0 to 1, and null on hosts with few pages. A text found in k of
    a host's m different pages has the entropy log k / log m. Content importance is one
    less its mean over the branch's texts; presentation importance is the entropy of how
    many texts the pages hold there. A branch of varied texts or varied layout is
    content, one that repeats itself is not. Copies of a page count once. ``chars``
    is the length of all texts on the branch.
    """
    blocks = parsed.select("host", "page", F.explode(F.arrays_zip("branches", "texts")).alias("b"))
    features = blocks.select(
        "host", "page", F.col("b.branches").alias("branch"), F.xxhash64("b.texts").alias("content"), F.length("b.texts").alias("chars")
    )
    features = stored(features.distinct(), "style_tree")
    sizes = features.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("m")).where(F.col("m") >= LEAST_PAGES)
    texts = features.groupBy("host", "branch", "content").agg(F.count("*").alias("k"), F.sum("chars").alias("chars"))
    texts = texts.groupBy("host", "branch").agg(F.avg(F.ln("k")).alias("repeated"), F.sum("chars").alias("chars"))
    layouts = features.groupBy("host", "branch", "page").agg(F.count("*").alias("texts"))
    layouts = layouts.groupBy("host", "branch", "texts").agg(F.count("*").alias("c"))
    layouts = layouts.groupBy("host", "branch").agg(F.sum("c").alias("n"), F.sum(F.expr("c * ln(c)")).alias("s"))
    importance = F.when(F.col("m").isNotNull(), F.greatest(F.expr("1 - repeated / ln(m)"), F.expr("(ln(n) - s / n) / ln(m)")))
    tree = texts.join(layouts, ["host", "branch"]).join(sizes, "host", "left")
    return stored(tree.select("host", "branch", "chars", importance.alias("importance")), "importance")


def overruled_marks(tree: DataFrame) -> DataFrame:
    """``(host, path)`` of marked elements that hold at least ``LEAST_SHARE`` of their host's important text.

    Each text weighs its length times its branch's importance, or its length alone on hosts with few pages.
    """
    weighed = tree.select("host", "branch", (F.col("chars") * F.coalesce("importance", F.lit(1.0))).alias("weight"))
    totals = weighed.groupBy("host").agg(F.sum("weight").alias("total"))
    marked = weighed.where(F.col("branch").contains(_MARK)).withColumn("parts", F.split(F.expr("substring(branch, 2)"), _MARK))
    path = F.explode(F.expr("transform(sequence(1, size(parts) - 1), i -> array_join(slice(parts, 1, i), '\n'))"))
    marked = marked.select("host", "weight", path.alias("path")).groupBy("host", "path").agg(F.sum("weight").alias("weight"))
    return marked.join(totals, "host").where(F.col("weight") >= LEAST_SHARE * F.col("total")).select("host", "path")


def _is_content(branch: str, overruled: set[str]) -> bool:
    """Whether every mark in the branch is overruled."""
    return _MARK not in branch or all(branch[1:i] in overruled for i, c in enumerate(branch) if c == _MARK)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        columns = (batch.column(c).to_pylist() for c in ("branches", "texts", "removed", "overruled"))
        for branches, own, removed, overruled in zip(*columns):
            removed, overruled = set(removed or ()), set(overruled or ())
            kept = [(b, text) for b, text in zip(branches, own) if b not in removed and _is_content(b, overruled)]
            main = [text for branch, text in kept if branch[0] == "+"]
            texts.append("\n\n".join(main or [text for _, text in kept]))
        yield batch.select(["id", "url"]).append_column("text", pa.array(texts, pa.string()))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: ``id_col``, ``url_col`` and ``text``, the page's main text.

    Branches of low importance in the host's style tree are removed. So are elements that seem to
    be no content by their name, role or class, unless they hold much of the host's
    important text. If the page has an article or main element, only that counts. White space in a block becomes one space, and
    blocks are joined by an empty line. Null and empty pages, and pages without
    content, give an empty text. Repeated rows get equal texts. Other columns are ignored.
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.coalesce(url_host(F.col(url_col)), F.lit("")).alias("host"),
        F.col(html_col).alias("html"),
    )
    parsed = parsed_pages(rows)
    tree = style_tree(parsed)
    low = tree.where(F.col("importance") < LEAST_IMPORTANCE).select("host", F.col("branch").alias("removed"))
    found = low.unionByName(overruled_marks(tree).withColumnRenamed("path", "overruled"), allowMissingColumns=True)
    found = stored(found.groupBy("host").agg(*(F.collect_list(c).alias(c) for c in ("removed", "overruled"))), "removed")
    joined = parsed.join(found, "host", "left").select("id", "url", "branches", "texts", "removed", "overruled")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    out = joined.mapInArrow(_texts, f"id {kinds['id']}, url {kinds['url']}, text string")
    return out.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
