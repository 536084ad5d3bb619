"""The main text of web pages.

A page is read into lines of text, one per block. Those in containers that
are boilerplate by their tag (menus, footers, scripts) or are sections of
comments are left out. A form or a container named like boilerplate is judged
by its content: one that holds most of the page's text, and not mainly links,
is a wrapper around the page, whatever its name.

Templates give themselves away by repetition. All pages are put in order of
host and URL path, and each is compared with the nearest pages on either side
that are not copies of it. Their lines are aligned by longest common
subsequence, and what they share is deleted. Only the article that a page
declares is exempt, also when the page wraps it in a form or in a container
named like boilerplate. Text around it, such as a title above the declared
body, stays if the comparison shows that it is the page's own.

Pages are numbered along that order with a distributed sort, and neighbours
found by joining on the numbers, so one host may hold any share of all pages.
Only hashes of the lines are sorted and joined, not the texts.
"""

import re
from bisect import bisect_left
from collections import Counter
from html.parser import HTMLParser
from typing import Hashable, Iterable, Iterator, List, NamedTuple, Optional, Sequence, Tuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.ordering import with_positions
from postpulse.sources.store import stored

# Elements whose text is never part of an article.
DROPPED = frozenset(
    "aside button canvas datalist dialog footer form head iframe map menu nav noscript object option script select "
    "style svg template textarea title".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Elements that an end tag may lack, and what then ends them.
IMPLIED_END = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|notification|pagination|popup|promo\w*|related|respond|search|share|sharing|"
    r"sidebar|skip-link|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I
)
# Of these, sections of comments, in which no article is looked for.
COMMENTS_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond)(?=$|[\s_-])", re.I)
# Names that tell how a page is laid out or what it allows, such as has-sidebar or comments-open.
LAYOUT_NAME = re.compile(
    r"(?:^|(?<=\s))(?:(?:has|no|with|without|is)[_-][\w-]+|[\w-]+[_-](?:open|opened|closed|enabled|disabled|allowed|on|off)|"
    r"content(?:-sidebar)+-wrap)(?=$|\s)", re.I
)
BOILERPLATE_ROLE = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
ARTICLE_NAME = re.compile(r"(?:^|\s)(?:article|post|entry|story)-?(?:body|content|text)(?=$|\s)", re.I)
SPACE = re.compile(r"\s+")
# Whether text is left out: no; unless it is in a declared article further in; in any case.
KEPT, OUTSIDE, NEVER = range(3)


class Block(NamedTuple):
    text: str
    wrappers: Optional[int]
    """Containers named like boilerplate around the declared article that the block is in; null outside articles."""
    doubtful: Tuple[int, ...]
    """Numbers of the containers between the block and its article or the page that may be boilerplate."""
    linked: int
    """Characters that are links."""


class Element(NamedTuple):
    """An open element, with what holds inside it."""

    tag: str
    dropped: int
    article: bool
    wrappers: int
    doubtful: Tuple[int, ...]


class PageBlocks(HTMLParser):
    """Collects the blocks that are not boilerplate for certain."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: List[Block] = []
        self.text: List[str] = []
        self.linked, self.in_link, self.containers = 0, False, 0
        self.open: List[Element] = [Element("", KEPT, False, 0, ())]

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            inside = self.open[-1]
            self.blocks.append(Block(text, inside.wrappers if inside.article else None, inside.doubtful, self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: List[Tuple[str, Optional[str]]]) -> None:
        if tag in INLINE:
            self.in_link |= tag == "a"
            if tag == "br":
                self.text.append(" ")
            if not attrs or tag in VOID:
                return
        else:
            self.end_block()
        if tag in VOID:
            return
        if tag in IMPLIED_END and self.open[-1].tag in IMPLIED_END[tag]:
            self.open.pop()
        _, dropped, article, wrappers, doubtful = self.open[-1]
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        role = (named.get("role") or "").lower()
        declared = tag not in INLINE and (tag == "article" or named.get("itemprop") == "articleBody" or bool(ARTICLE_NAME.search(names)))
        if declared and dropped == OUTSIDE:
            dropped, doubtful = KEPT, ()
        boilerplate = tag not in ("html", "body", "article", "main") and bool(BOILERPLATE_NAME.search(LAYOUT_NAME.sub("", names)))
        if (
            dropped == NEVER or (tag in DROPPED and tag != "form") or (tag == "header" and not article) or role in BOILERPLATE_ROLE
            or "hidden" in named or named.get("aria-hidden") == "true"
            or (boilerplate and bool(COMMENTS_NAME.search(LAYOUT_NAME.sub("", names))))
            or (tag == "article" and bool(re.search(r"comment", names, re.I)))
        ):
            dropped = NEVER
        elif boilerplate or tag == "form" or role == "form":
            dropped = OUTSIDE
            wrappers += boilerplate
            self.containers += 1
            doubtful += (self.containers,)
        if tag in INLINE:
            if dropped != NEVER and doubtful == self.open[-1].doubtful:
                return
            # Part of a line is too little to be a page's wrapper.
            dropped = NEVER
        self.open.append(Element(tag, dropped, article or declared, wrappers, doubtful))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.in_link &= tag != "a"
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
            if tag in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1].dropped != NEVER:
            self.text.append(data)
            self.linked += len(data) if self.in_link else 0


def _length(texts: Iterable[str]) -> int:
    return sum(map(len, texts))


def without_boilerplate(blocks: Sequence[Block]) -> List[Block]:
    """The blocks outside doubtful containers, and those in containers that hold most of the page's text and few links."""
    held, linked = Counter(), Counter()
    for block in blocks:
        for container in block.doubtful:
            held[container] += len(block.text)
            linked[container] += block.linked
    total = sum(len(block.text) for block in blocks)
    wrapping = {container for container, size in held.items() if 2 * size > total and 2 * linked[container] <= size}
    return [block for block in blocks if wrapping.issuperset(block.doubtful)]


def page_lines(html: Optional[str]) -> Tuple[List[str], List[bool]]:
    """The lines of a page's text, and for each whether it is in the declared article."""
    parser = PageBlocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = without_boilerplate(parser.blocks)
    loose = [block for block in blocks if block.wrappers is None]
    # Articles in boilerplate, such as teasers in a sidebar, give way to those further out and to a longer text beside them.
    outermost = min((block.wrappers for block in blocks if block.wrappers is not None), default=0)
    article = [block for block in blocks if block.wrappers == outermost]
    if article and (outermost == 0 or _length(b.text for b in article) >= _length(b.text for b in loose)):
        # Beside an article, a container named like boilerplate is no wrapper, and links lead elsewhere.
        blocks = [b for b in blocks if b.wrappers == outermost or (b.wrappers is None and not b.doubtful and 2 * b.linked <= len(b.text))]
    else:
        blocks = loose
    return [block.text for block in blocks], [block.wrappers is not None for block in blocks]


def page_blocks(html: Optional[str]) -> Tuple[List[str], bool]:
    """The text of a page that has no neighbours to compare it with, and whether it is a declared article."""
    lines, inside = page_lines(html)
    return [lines[i] for i in own_lines(lines, [len(line) for line in lines], inside, [])], any(inside)


def common_lines(a: Sequence[Hashable], b: Sequence[Hashable]) -> List[int]:
    """Places in ``a`` of a longest common subsequence with ``b``; an n-th repeat only matches an n-th repeat."""

    def numbered(lines: Sequence[Hashable]) -> List[Tuple[Hashable, int]]:
        seen: Counter = Counter()
        out = []
        for line in lines:
            out.append((line, seen[line]))
            seen[line] += 1
        return out

    place = {line: j for j, line in enumerate(numbered(b))}
    # Each line has one partner at most, so the longest rising run of partners is the subsequence.
    ends, at, before = [], [], {}
    for i, line in enumerate(numbered(a)):
        j = place.get(line)
        if j is None:
            continue
        k = bisect_left(ends, j)
        before[i] = at[k - 1] if k else None
        ends[k:k + 1], at[k:k + 1] = [j], [i]
    out, i = [], at[-1] if at else None
    while i is not None:
        out.append(i)
        i = before[i]
    return out[::-1]


def are_copies(a: Sequence[Hashable], a_sizes: Sequence[int], b: Sequence[Hashable], b_sizes: Sequence[int]) -> bool:
    """Whether two pages have most of the text of each in common; sizes are the lengths of the lines."""
    return 2 * sum(a_sizes[i] for i in common_lines(a, b)) > max(sum(a_sizes), sum(b_sizes))


def own_lines(
    lines: Sequence[Hashable], sizes: Sequence[int], inside: Sequence[bool], neighbours: Sequence[Optional[Sequence[Hashable]]]
) -> List[int]:
    """Places of the lines that are in the declared article (``inside``) or not shared with a neighbour.

    A neighbour that holds most of their text is a copy of the page and tells
    nothing about the template. Without any other, a declared article stands
    alone, and a page that declares none stays whole.
    """
    shared, compared = set(), False
    for other in neighbours:
        if other is None:
            continue
        common = common_lines(lines, other)
        if 2 * sum(sizes[i] for i in common) <= sum(sizes):
            shared.update(common)
            compared = True
    outside = compared or not any(inside)
    return [i for i, exempt in enumerate(inside) if exempt or (outside and i not in shared)]


# Width of the ranges of positions in which runs of copies are looked for first.
RANGE = 1000


def around_copies(starts: DataFrame) -> DataFrame:
    """(position, before, after) from (position, starts): the places next to the run of copies that each position is in.

    Runs are found inside ranges of positions; one row per range tells where those reaching further begin and end.
    """
    marked = starts.select("position", F.floor(F.col("position") / RANGE).alias("_range"), F.when(F.col("starts"), F.col("position")).alias("_start"))
    inside = Window.partitionBy("_range").orderBy("position")
    ranges = Window.orderBy("_range")
    edges = marked.groupBy("_range").agg(F.min("_start").alias("_first"), F.max("_start").alias("_last")).select(
        "_range",
        F.last("_last", ignorenulls=True).over(ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("_last"),
        F.first("_first", ignorenulls=True).over(ranges.rowsBetween(1, Window.unboundedFollowing)).alias("_first"),
    )
    own = marked.select(
        "position", "_range",
        F.last("_start", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("_own"),
        F.min("_start").over(inside.rowsBetween(1, Window.unboundedFollowing)).alias("_next"),
    )
    return own.join(edges, "_range").select(
        "position", (F.coalesce("_own", "_last") - 1).alias("before"), F.coalesce("_next", "_first").alias("after")
    )


READ = "page_id long, url string, lines array<string>, inside array<boolean>"


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    Lines have character references decoded and white space runs turned into
    one space; they are joined in page order by a line feed. A null or empty
    page has an empty text. Pages without a URL or host are neighbours of each
    other. Repeated rows are returned as often as they occur. Other columns
    are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_lines(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([t for t, _ in found], pa.list_(pa.string())), pa.array([i for _, i in found], pa.list_(pa.bool_()))],
                ["page_id", "url", "lines", "inside"],
            )

    @F.udf("array<int>", useArrow=True)
    def own(hashes: List[int], sizes: List[int], inside: List[bool], before: Optional[List[int]], after: Optional[List[int]]) -> List[int]:
        return own_lines(hashes, sizes, inside, [before, after])

    @F.udf("boolean", useArrow=True)
    def copies(hashes: List[int], sizes: List[int], before: Optional[List[int]], before_sizes: Optional[List[int]]) -> bool:
        return before is not None and are_copies(hashes, sizes, before, before_sizes)

    texts = stored(
        pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
        .mapInArrow(read, READ)
        .withColumn("row", F.monotonically_increasing_id()),
        "page_lines", compression="zstd",
    )
    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    path = F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
    # Text in an article is no template, so a line inside one and a line outside are never the same.
    hashed = texts.select(
        "row", "page_id", "url", "inside", host.alias("host"), path.alias("path"),
        F.zip_with("lines", "inside", lambda line, inside: F.xxhash64(line, inside)).alias("hashes"),
        F.transform("lines", F.length).alias("sizes"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("host", "path", "url", "page_id")]
    numbered = stored(
        with_positions(hashed, [*order, F.col("hashes")], position_type="long").select("position", "row", "host", "hashes", "sizes", "inside"),
        "page_order",
    )

    def neighbour(at: Column, name: str, *columns: str) -> DataFrame:
        return numbered.select(at.alias(name), "host", *(F.col(c).alias(f"{name}_{c}") for c in columns))

    previous = numbered.select((F.col("position") - 1).alias("before"), "position", "host", "hashes", "sizes").join(
        neighbour(F.col("position"), "before", "hashes", "sizes"), ["before", "host"], "left"
    )
    starts = stored(previous.select("position", (~copies("hashes", "sizes", "before_hashes", "before_sizes")).alias("starts")), "page_runs")
    compared = (
        numbered.join(around_copies(starts), "position")
        .join(neighbour(F.col("position"), "before", "hashes"), ["before", "host"], "left")
        .join(neighbour(F.col("position"), "after", "hashes"), ["after", "host"], "left")
        .select("row", F.size("hashes").alias("_lines"), own("hashes", "sizes", "inside", "before_hashes", "after_hashes").alias("own"))
    )
    # Texts are joined only to the pages that lose a line.
    cut = stored(compared.filter(F.size("own") < F.col("_lines")).select("row", "own"), "page_cuts")
    left = F.when(F.col("own").isNull(), F.col("lines")).otherwise(F.transform("own", lambda i: F.get("lines", i)))
    return texts.join(cut, "row", "left").select("page_id", "url", F.array_join(left, "\n").alias("text"))
