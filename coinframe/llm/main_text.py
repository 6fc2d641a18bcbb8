"""Extract the main text of web pages as the best-scoring run of their tokens.

A page is a sequence of words and tags. Words score above zero and tags below,
and one linear scan finds the contiguous region with the highest sum. How much
each tag costs is learned from pages that mark their article themselves: tags
that mostly stand outside articles cost most. Text of navigation, forms,
adverts, notices, comments and the like never counts, wherever it stands.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>|[^<]+|<", re.S | re.I)
MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements that are part of a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OUTSIDE = frozenset("aside button dialog footer form head header menu nav select".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination paywall popup promo related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
ARTICLE = frozenset(["article", "main"])

# Elements whose end tag may be left out, with the tags that begin after their end.
CELLS, ROWS, TERMS = frozenset(["td", "th"]), frozenset("tr tbody thead tfoot".split()), frozenset(["dd", "dt"])
ENDED_BY = {
    "p": frozenset("address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul "
                   "li dd dt td th tr tbody thead tfoot".split()),
    "li": frozenset(["li"]), "dd": TERMS, "dt": TERMS, "td": CELLS | ROWS, "th": CELLS | ROWS, "tr": ROWS, "tbody": ROWS - {"tr"}, "thead": ROWS - {"tr"}, "tfoot": ROWS - {"tr"},
    "option": frozenset(["option", "optgroup"]), "optgroup": frozenset(["optgroup"]),
}
# Tags inside these belong to them and end nothing around them.
HOLDERS = ("ul", "ol", "menu", "dl", "table", "select", "button", "object")

WORD_SCORE = 1.0
DEFAULT_TAG_SCORE = -2.0
WORST_TAG_SCORE = -12.0


def _is_outside(name: str, attributes: str, in_article: bool) -> bool:
    if name in OUTSIDE and not (in_article and name == "header"):
        return True
    if not attributes or name in ARTICLE or name in ("html", "body"):
        return False
    return any(word in OUTSIDE_WORDS for value in MARK.findall(attributes) for word in re.split(r"[^a-z]+", value.lower()))


class _Open:
    """Elements open inside a left-out one whose end tag may be missing."""

    def __init__(self, name: str):
        self.name, self.names, self.counts = name, [], Counter()

    def ends_before(self, name: str, closing: bool) -> bool:
        """Take the next tag; whether the element has ended before it."""
        if closing:
            if self.counts[name]:
                while True:
                    last = self.names.pop()
                    self.counts[last] -= 1
                    if last == name:
                        return False
            return name not in INLINE and name not in VOID and name not in ("p", self.name)  # the end of an element around it
        if name in ENDED_BY[self.name] and not any(self.counts[x] for x in HOLDERS):
            return True
        if name not in VOID:
            self.names.append(name)
            self.counts[name] += 1
        return False


def tokens(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """(kind, value, in an article, left out) for each tag (kind ``/`` when closing) and text of a page."""
    article, skipped, depth = 0, "", 0
    inner: _Open | None = None
    for m in TOKEN.finditer(page):
        name = m[3]
        if name is None:
            if m[1] is None and m[0][0] != "<" or m[0] == "<":
                yield "text", m[0], article > 0, depth > 0
            continue
        name, closing = name.lower(), bool(m[2])
        if depth and inner:
            nested = inner.counts[name] > 0
            if inner.ends_before(name, closing) or closing and name == skipped and not nested:
                depth = 0
                if closing and name == skipped:
                    yield "/", name, article > 0, False
                    continue
        if name in ARTICLE and not closing:
            article, depth = article + 1, 0  # an element left open before the article ends here
        elif depth:
            if not inner and name == skipped and name not in VOID:
                depth += -1 if closing else 1
        elif not closing and name not in VOID and _is_outside(name, m[4], article > 0):
            skipped, depth = name, 1
            inner = _Open(name) if name in ENDED_BY else None
        yield "/" if closing else "tag", name, article > 0, depth > 0
        if name in ARTICLE and closing:
            article = max(0, article - 1)


def tag_counts(page: str) -> Counter:
    """How often each tag stands inside and outside the article, for a page that marks one."""
    found = [(name, inside and name not in ARTICLE) for kind, name, inside, _ in tokens(page) if kind != "text"]
    return Counter(found) if any(name in ARTICLE for name, _ in found) else Counter()


def tag_scores(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """A tag's score from its (inside, outside) counts: the log-odds of standing inside, kept below zero."""
    return {name: max(WORST_TAG_SCORE, min(-0.1, 2 * math.log((inside + 1) / (outside + 1)))) for name, (inside, outside) in counts.items()}


def main_text(page: str, scores: dict[str, float]) -> str:
    """The text blocks of the best region, joined by a blank line."""
    parts = list(tokens(page))
    marked = any(kind == "tag" and name in ARTICLE for kind, name, *_ in parts)
    blocks: list[tuple[int, str]] = []
    line: list[str] = []
    begin = 0
    best, best_sum, start, total = (0, 0), 0.0, 0, 0.0
    for i, (kind, value, inside, left_out) in enumerate([*parts, ("tag", "", False, False)]):
        if kind == "text":
            if left_out:
                continue
            words = len(value.split())
            total += words * WORD_SCORE * (1 if inside or not marked else -1)
            if not line:
                begin = i
            line.append(value)
        else:
            total += scores.get(value, DEFAULT_TAG_SCORE) if not (marked and inside) else -0.1
            if value == "br":
                line.append(" ")
            elif value not in INLINE:
                text = " ".join(html.unescape("".join(line)).split())
                if text:
                    blocks.append((begin, text))
                line = []
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best_sum:
            best, best_sum = (start, i), total
    return "\n\n".join(text for at, text in blocks if best[0] <= at <= best[1]) if best_sum else ""


def learn_tag_scores(pages: DataFrame) -> dict[str, float]:
    """Tag scores from all pages that mark their article; the table of counts has a row per tag name."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                total.update(tag_counts(page or ""))
        yield pa.RecordBatch.from_pylist([{"tag": name, "inside": inside, "n": n} for (name, inside), n in total.items() if name in KNOWN_TAGS],
                                         schema=pa.schema([("tag", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    counts = pages.select("html").mapInArrow(count, "tag string, inside boolean, n long").groupBy("tag").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outside"))
    return tag_scores({r.tag: (r.inside, r.outside) for r in counts.collect()})


# Tag names that get a score of their own; this also bounds the table of counts.
KNOWN_TAGS = INLINE | VOID | OUTSIDE | ARTICLE | frozenset(
    "address blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup html legend li ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split())


def extract_main_text(pages: DataFrame, scores: dict[str, float]) -> DataFrame:
    """(page_id, url, text, n_chars) for every row; a page without main text, or null, gives an empty text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", scores) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page, without menus, adverts, comments and other furniture."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_main_text(pages, learn_tag_scores(pages))
