"""Main text of web pages.

Every page is compared with the pages of the same host whose URL paths are next to its own and whose texts
are others: text lines are aligned by their longest common subsequence. Lines that the nearest page has too
belong to the site; the page's text is what is left. As pages may share sentences too, a part (``div``,
``section``, list and the like) with lines of the page's own also keeps shared lines between them, and those
before and after them that only one of the other pages has.

Markup then checks what was found. Parts whose element, role or class says that they are something else
are never text; they would go after any comparison, so they are left out of it. Where own text lies in marked
articles (``article`` or ``main``), text beside them goes, and all their lines stay but boxes that the site
repeats.
"""

from __future__ import annotations

import os.path
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.llm.words import text_blocks

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_OTHER_PARTS = set(
    "head nav footer aside form script style noscript template button select textarea iframe svg canvas object dialog menu video audio".split()
)
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br wbr img".split())
_PARTS = {"article", "main", "section", "div", "td", "ul", "ol"}
_CLOSED_BY_BLOCKS = {"p", "li", "dt", "dd"}
#: Words in a class, id or role that name something beside the article.
_OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|"
    r"sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|footer|site-header|masthead|comments?|replies|disqus|respond|share|sharing|social|"
    r"related|recommended|newsletter|subscribe|signup|login|search|pagination|complementary|contentinfo|skip-link)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Pages that share this part of their characters are copies: what they share tells nothing about the site.
_COPY = 0.9


class _Blocks(HTMLParser):
    """Text blocks in page order, each with the numbers of the marked article and of the part it lies in, or 0.

    An article has the number of its outermost part.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = []  # element, leave out, article, part
        self.count = 0
        self.titled: dict[int, int] = {}  # parts with the headline of an article
        self.found: list[tuple[int, int, str]] = []
        self.pieces: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.found.append((*(self.open[-1][2:] if self.open else (0, 0)), text))
        self.pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._end_block()
            while self.open and self.open[-1][0] in _INLINE:
                self.open.pop()
            if self.open and self.open[-1][0] in _CLOSED_BY_BLOCKS and tag not in ("ul", "ol", "dl"):
                self.open.pop()
        elif tag == "br":
            self.pieces.append(" ")
        if tag in _VOID:
            return
        _, out, article, part = self.open[-1] if self.open else ("", False, 0, 0)
        named = any(key in ("class", "id", "role") and value and _OTHER_NAMES.search(value) for key, value in attrs)
        header = tag == "header" and not article
        if tag in _PARTS:
            self.count += 1
            part = self.count
        if not article and tag in ("article", "main"):
            article = part
        if tag == "h1" and article:
            self.titled[part] = article
        self.open.append((tag, out or header or tag in _OTHER_PARTS or named and tag not in ("html", "body", "main"), article, part))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.pieces.append(data)


def page_lines(html: str | None) -> list[tuple[int, int, str]]:
    """All text blocks of a page, each with the numbers of its marked article and of its part, or 0.

    The part that holds an article's headline counts as the article's outermost one.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return [(article, parser.titled.get(part, part), text) for article, part, text in parser.found]


def page_blocks(html: str | None) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the blocks of the article or else of the whole page."""
    found = page_lines(html)
    articles, parts, lines = ([line[k] for line in found] for k in range(3))
    return any(articles), main_lines(articles, parts, lines, [])


def own_places(parts: Sequence[int], shared: set[int], repeated: set[int]) -> set[int]:
    """Places of a page's own lines, given those of lines that the nearest page has and that all compared pages have.

    Lines outside all parts (0) count one by one.
    """
    own = [i for i in range(len(parts)) if i not in shared]
    first, last = {parts[i]: i for i in reversed(own)}, {parts[i]: i for i in own}
    beside = {i for i in shared if parts[i] and parts[i] in first and (i not in repeated or first[parts[i]] < i < last[parts[i]])}
    return beside.union(own)


def main_lines(articles: Sequence[int], parts: Sequence[int], lines: Sequence[str], shared: Sequence[set[int]]) -> list[str]:
    """The main text among a page's lines, given the places of those it shares with other pages, nearest page first."""
    repeated = set.intersection(*shared) if shared else set()
    own = own_places(parts, shared[0] if shared else set(), repeated)
    if not any(articles):
        return [lines[i] for i in sorted(own)]
    chosen = {articles[i] for i in own} - {0}
    if not chosen:
        chosen, repeated = set(articles) - {0}, set()
    # A single line may be repeated by chance. Lines outside boxes are the article's.
    sizes = Counter(parts)
    kept = {part for i, part in enumerate(parts) if i not in repeated or sizes[part] == 1 or part == articles[i]}
    return [line for article, part, line in zip(articles, parts, lines, strict=True) if article in chosen and part in kept]


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both lists."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    ends: list[int] = []
    last: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, last[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                last.append(link)
            else:
                ends[k], last[k] = j, link
    out, link = set(), last[-1] if last else None
    while link:
        out.add(link[0])
        link = link[1]
    return out


def _host_and_path(url: str | None) -> tuple[str, str]:
    try:
        parts = urlsplit(url or "")
        return parts.netloc.lower(), parts.path.rstrip("/")
    except ValueError:
        return "", url or ""


def _code(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _codes(lines: list[str]) -> tuple[int, list[int]]:
    """Codes of a whole page text and of its lines."""
    return _code("\n".join(lines)), [_code(line) for line in lines]


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where pages with text stand in their host, with the codes of their lines."""
    for block in text_blocks(batches, "html"):
        rows = []
        for url, html in zip(block["url"].to_pylist(), block["html"], strict=True):
            lines = [line for *_, line in page_lines(html.as_py())]
            if url and lines:
                rows.append((*_host_and_path(url), *_codes(lines)))
        kinds = {"host": pa.string(), "path": pa.string(), "text": pa.int64(), "codes": pa.list_(pa.int64())}
        yield pa.record_batch([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "html"):
        found = [page_lines(html.as_py()) for html in block["html"]]
        articles, parts, lines = ([[line[k] for line in page] for page in found] for k in range(3))
        hosts = [_host_and_path(url)[0] if url else None for url in block["url"].to_pylist()]
        columns = [block["page_id"], block["url"], pa.array(hosts, pa.string()), pa.array([_code("\n".join(page)) for page in lines], pa.int64())]
        columns += [pa.array(numbers, pa.list_(pa.int32())) for numbers in (articles, parts)] + [pa.array(lines, pa.list_(pa.string()))]
        yield pa.record_batch(columns, ["page_id", "url", "host", "text", "articles", "parts", "lines"])


def site_lines(lines: list[str], path: str, others: Sequence[tuple[str, list[int]]]) -> list[set[int]]:
    """Places of lines that the page shares with each of ``others`` (path, codes of lines) that is no copy of it, nearest first."""
    codes, total = [_code(line) for line in lines], sum(map(len, lines))
    nearest = sorted(others, key=lambda o: -len(os.path.commonprefix([path, o[0]])))
    found = [shared_lines(codes, other) for _, other in nearest]
    return [shared for shared in found if sum(len(lines[i]) for i in shared) < _COPY * total]


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for row in batch.drop_columns(["page_id", "url"]).to_pylist():
            others = [(o["path"], o["codes"]) for o in (row["before"], row["after"]) if o]
            shared = site_lines(row["lines"], row["path"], others) if others else []
            texts.append("\n\n".join(main_lines(row["articles"], row["parts"], row["lines"], shared)))
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _neighbours(outlines: DataFrame) -> DataFrame:
    """For every distinct text of a host the texts ``before`` and ``after`` it in the order of URL paths.

    Paths are sorted over ranges of all hosts together, so a large host is spread over many tasks. Only
    the first and last text of each range are compared across ranges.
    """
    parts = int(outlines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = outlines.groupBy("host", "text").agg(F.min("path").alias("path"), F.min("codes").alias("codes"))
    ranged = texts.repartitionByRange(parts, "host", "path", "text").withColumn("range", F.spark_partition_id()).checkpoint()
    entry = F.struct("host", "path", "text", "codes")
    edges = ranged.groupBy("range").agg(F.min(entry).alias("first"), F.max(entry).alias("last"))
    # One row per range.
    beside = Window.orderBy("range")
    edges = edges.select("range", F.lag("last").over(beside).alias("before_range"), F.lead("first").over(beside).alias("after_range"))
    within = Window.partitionBy("range").orderBy("host", "path", "text")
    near = ranged.withColumns({"before": F.lag(entry).over(within), "after": F.lead(entry).over(within)}).join(F.broadcast(edges), "range")
    sides = {side: F.coalesce(side, f"{side}_range") for side in ("before", "after")}
    return near.select("host", "text", "path", *[F.when(other["host"] == F.col("host"), other).alias(side) for side, other in sides.items()])


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by an empty line. A null, empty or text-free page gives an empty text. Pages of one host with
    equal texts are compared with the same neighbours; a page without URL, alone in its host or only among
    copies keeps all its lines. Other columns are ignored.
    """
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    neighbours = _neighbours(rows.select("url", "html").mapInArrow(_outline, "host string, path string, text long, codes array<long>"))
    read = rows.mapInArrow(_read, f"page_id {kind}, url string, host string, text long, articles array<int>, parts array<int>, lines array<string>")
    return read.join(neighbours, ["host", "text"], "left").drop("host", "text").mapInArrow(_main_text, f"page_id {kind}, url string, text string")
