"""Main text of web pages, with site templates found by comparing pages of neighbouring addresses.

Within each host, pages are ordered by address and every page is aligned with the nearest different pages
before and after it by the longest common subsequence of their text lines. Copies and address variants of a page
share all their lines, so they are no neighbours of each other. What different neighbours share is template and
is deleted line by line. Copied articles share lines as well, so in a marked article a line goes only if both
neighbours have it and if most lines of its part (a container such as ``div.teaser``) are shared; text standing
directly in the article stays.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# A quote opens a value only right after an equals sign; elsewhere it is a character like others.
VALUE = r"""(?>"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<!?(/?)([A-Za-z][^\s/>]*)((?:[^>=]++|=\s*+{VALUE}?+)*+)>|<[!?][^>]*>", re.S
)
ATTRIBUTE = re.compile(rf"([^\s/>=]+)(?:\s*=\s*({VALUE}))?")
READ = {"class", "id", "role", "style", "hidden", "aria-hidden"}

# Pages are copies of each other if less than this share of either's text is its own: in articles, and on pages
# that mark none, where menus can outweigh the text.
OWN_SHARE = {True: 0.2, False: 0.05}
HELD_BYTES = 1 << 26

RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object"}
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
# Words in a class, id or role that name something beside the article.
BESIDE = set(
    "ad ads advert advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer sidebar aside cookie cookies consent gdpr notice notices alert popup modal overlay "
    "newsletter subscribe signup login comment comments reply replies disqus share sharing social related "
    "recommended widget toolbar pagination pager search complementary contentinfo".split()
)
# Words that leave open what a name stands for: a list of related posts is a related part.
NEUTRAL = {"area", "list", "posts", "articles", "stories"}
# First words of names that describe a page's layout, such as has-sidebar.
LAYOUT = {"has", "no", "with", "without", "is"}

# How far an element is beside the article: RESERVE is left out only if the page marks other text as its article.
TEXT, RESERVE, NAMED, OUT = range(4)


def _named_beside(tag: str, attributes: dict[str, str], inside: bool) -> tuple[bool, bool]:
    """Whether a class, id or role names a part beside the article, and whether a whole name does.

    Within an article only whole names count, and no ids of headings and sections: these repeat their titles.
    """
    names = [n for k in ("class", "role") for n in attributes.get(k, "").split()]
    if not inside or tag == "div" and "section" not in names:
        names += attributes.get("id", "").split()
    words = [[w for w in re.split(r"[^a-z0-9]+", n) if w and not w.isdigit()] for n in names]
    words = [w for w in words if w and w[0] not in LAYOUT]
    beside = BESIDE - {"header"} if inside else BESIDE
    whole = any(not beside.isdisjoint(w) and (beside | NEUTRAL).issuperset(w) for w in words)
    return whole or not inside and any(not beside.isdisjoint(w) for w in words), whole


def page_lines(html: str | None) -> list[tuple[str, bool, str]]:
    """``(container, in_article, text)`` for each run of text between block boundaries, beside parts left out.

    A name does not leave out an element that holds the page's article, however it is called.
    """
    if not html:
        return []
    # All elements: [number of the parent, how far beside the article, by a whole name]
    elements: list[list] = [[0, TEXT, False]]
    # Open elements: (tag, number, container name, within an article)
    stack: list[tuple[str, int, str, bool]] = [("", 0, "", False)]
    lines: list[tuple[int, tuple[str, bool, str]]] = []
    pieces: list[str] = []
    at = 0

    def line() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            lines.append((stack[-1][1], (stack[-1][2], stack[-1][3], text)))

    while True:
        m = MARKUP.search(html, at)
        pieces.append(html[at : m.start() if m else len(html)])
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag or m[0].startswith("<!"):
            continue
        if tag in RAW and not m[1]:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        found = ATTRIBUTE.findall(m[3]) if m[3] else ()
        attributes = {k.lower(): v.strip("\"'").lower() for k, v in found if k.lower() in READ}
        if tag in INLINE and not attributes and (m[1] == "" or all(s[0] != tag for s in stack)):
            continue
        if tag not in INLINE or attributes:
            line()
        if m[1]:
            if any(s[0] == tag for s in stack):
                line()
                while stack[-1][0] != tag:
                    stack.pop()
                stack.pop()
            continue
        if tag in VOID:
            continue
        if tag not in INLINE and stack[-1][0] == "p" or tag == "li" and stack[-1][0] == "li":
            stack.pop()  # these elements may stay unclosed
        if tag in ("p", "li") and not attributes or m[3].endswith("/") and tag in INLINE:
            continue
        _, parent, container, inside = stack[-1]
        hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in attributes.get("style", "").replace(" ", "")
        beside, whole = TEXT, False
        if tag in ("html", "body"):
            pass
        elif hidden or tag in ASIDE or tag == "header" and not inside:
            beside = NAMED if tag == "form" and not hidden else OUT
        elif tag not in ("article", "main") and attributes:
            named, whole = _named_beside(tag, attributes, inside)
            beside = NAMED if named else TEXT
        if tag in ("article", "main"):
            container, inside = "", True
            for _, k, _, _ in stack:
                if elements[k][1] in (RESERVE, NAMED):
                    elements[k][1] = RESERVE if elements[k][2] and tag == "article" else TEXT
        else:
            names = re.split(r"[^a-z0-9]+", " ".join(attributes.get(k, "") for k in ("class", "id", "role")))
            if any(names) or tag in ("section", "header"):
                container = ".".join([tag, *sorted(n for n in names if n and not n.isdigit())])
        stack.append((tag, len(elements), container, inside))
        elements.append([parent, beside, whole])
    line()
    for element in elements:
        element[1] = max(element[1], elements[element[0]][1])
    marked = any(x[1] for k, x in lines if elements[k][1] == TEXT)
    return [x for k, x in lines if elements[k][1] <= (TEXT if marked else RESERVE)]


class Page:
    """The lines of a page's article, or all its lines if it marks none."""

    def __init__(self, html: str | None):
        lines = page_lines(html)
        self.marked = any(inside for _, inside, _ in lines)
        lines = [x for x in lines if x[1] or not self.marked]
        self.parts, self.lines = [x[0] for x in lines], [x[2] for x in lines]
        self.size = sum(map(len, self.lines))

    def shared(self, other: Page | None) -> set[int] | None:
        """Positions of the lines that ``other`` has as well; None if there is no other page or it is a copy."""
        if other is None or self.lines == other.lines:
            return None
        common = common_lines(self.lines, other.lines)
        same = sum(len(self.lines[k]) for k in common)
        own = OWN_SHARE[self.marked and other.marked]
        return common if self.size - same > own * self.size and other.size - same > own * other.size else None

    def text(self, before: Page | None = None, after: Page | None = None) -> str:
        """The lines that are no template in view of the neighbouring pages."""
        found = [x for x in (self.shared(before), self.shared(after)) if x is not None]
        if self.marked:
            shared = found[0] & found[1] if len(found) == 2 else set()
            sizes, votes = Counter(self.parts), Counter(self.parts[k] for k in shared)
            gone = {k for k in shared if self.parts[k] and 2 * votes[self.parts[k]] > sizes[self.parts[k]]}
        else:
            gone = set().union(*found)
        return " ".join(x for k, x in enumerate(self.lines) if k not in gone)


def main_text(html: str | None) -> str:
    """The page's article, or all its text if it marks none."""
    return Page(html).text()


def _common_lengths(a: list, b: list) -> np.ndarray:
    """For each ``j`` from 0 to the length of ``b``, the length of a longest common subsequence of ``a`` and ``b[:j]``.

    The lengths grow by at most one from each ``j`` to the next; where they do, ``level`` has a zero bit.
    """
    places: dict = defaultdict(int)
    for j, x in enumerate(b):
        places[x] |= 1 << j
    level = every = (1 << len(b)) - 1
    for x in a:
        if same := level & places.get(x, 0):
            level = (level + same | level - same) & every
    bits = np.frombuffer((level ^ every).to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.concatenate([[0], np.cumsum(np.unpackbits(bits, count=len(b), bitorder="little"), dtype=np.int64)])


def common_lines(a: list, b: list) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    The first list is halved and the second is cut where both halves have most in common, so memory stays in
    proportion to the lists however often lines repeat (Hirschberg, 1975).
    """
    both = set(a).intersection(b)
    places = [k for k, x in enumerate(a) if x in both]
    a, b = [a[k] for k in places], [x for x in b if x in both]
    found = set()
    work = [(0, len(a), 0, len(b))]
    while work:
        low, high, left, right = work.pop()
        while low < high and left < right and a[low] == b[left]:
            found.add(low)
            low, left = low + 1, left + 1
        while low < high and left < right and a[high - 1] == b[right - 1]:
            found.add(high - 1)
            high, right = high - 1, right - 1
        if low == high or left == right:
            continue
        if high - low == 1:
            if a[low] in b[left:right]:
                found.add(low)
            continue
        middle, other = (low + high) // 2, b[left:right]
        before = _common_lengths(a[low:middle], other)
        after = _common_lengths(a[middle:high][::-1], other[::-1])[::-1]
        cut = left + int(np.argmax(before + after))
        work += [(low, middle, left, cut), (middle, high, cut, right)]
    return {places[k] for k in found}


def _host(url) -> F.col:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


class Held:
    """Rows of pages that wait for the next different page; many of them wait on disk."""

    def __init__(self, schema: pa.Schema):
        self.file = SpooledTemporaryFile(max_size=HELD_BYTES)
        self.writer = pa.ipc.new_stream(self.file, schema)

    def take(self) -> Iterator[pa.RecordBatch]:
        self.writer.close()
        self.file.seek(0)
        with self.file:
            yield from pa.ipc.open_stream(self.file)


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", result_col: str = "main_text") -> DataFrame:
    """Add the main text: blocks in page order, joined by single spaces, character references decoded.

    A null or empty page gives an empty text. Pages without an address count as one host. Repeated rows
    stay repeated. A column that is already called ``result_col`` is replaced; all others pass through.

    Pages are dealt by ranges of host and address, so a host of any size spreads over tasks. The first page
    of a range has no page before it, the last none after it.
    """
    kept = [f for f in pages.schema.fields if f.name.lower() != result_col.lower()]
    names = [f.name for f in kept]
    html_name = next(c for c in pages.columns if c.lower() == html_col.lower())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ``run`` stands for the latest pages, which are copies of each other, ``before`` for those before them.
        host, before, run, held = None, None, None, None

        def finished(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*(rows.column(n) for n in names), pa.array(texts, pa.string())], [*names, result_col])

        def released(after: Page | None) -> Iterator[pa.RecordBatch]:
            for rows in held.take() if held else ():
                yield finished(rows, [Page(x.as_py()).text(before, after) for x in rows.column(html_name)])

        for batch in batches:
            texts: list[str] = []
            open_pages: list[Page] = []
            for name, html in zip(batch.column("__host").to_pylist(), batch.column(html_name)):
                page = Page(html.as_py())
                new_host = name != host
                if new_host or run and run.lines and page.lines and page.shared(run) is not None:
                    after = None if new_host else page
                    yield from released(after)
                    held = None
                    texts += [x.text(before, after) for x in open_pages]
                    open_pages = []
                    host, before, run = name, None if new_host else run, page
                elif not run.lines:
                    run = page
                open_pages.append(page)
            if texts:
                yield finished(batch.slice(0, len(texts)), texts)
            if open_pages:
                held = held or Held(batch.schema)
                held.writer.write_batch(batch.slice(len(texts)))
        yield from released(None)

    rows = pages.select("*", _host(F.col(url_col)).alias("__host"))
    order = ["__host", F.col(url_col), F.xxhash64(html_col)]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    out = rows.mapInArrow(extract, StructType([*kept, StructField(result_col, StringType())]))
    return out.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*pages.columns, result_col])])
