"""Secret scan that looks through nested encodings.

Each text is the first entry of a worklist. An entry is scanned for secrets, then every percent-encoded,
backslash-escaped, base64 or compressed stretch in it is decoded and joins the worklist as a layer of
its own, until nothing new decodes. Content that the same stretch of text gave before is skipped, so
encodings that lead back to themselves end. Decoded bytes that are no UTF-8 stay in the layer as surrogates,
so compressed data can be told back from them whatever it was written in. Each layer keeps, per character, the stretch of the original text that it
stems from, which is what the reported spans point at.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

KINDS = ["assign", "access", "hex"]
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(
    r"\\u([0-9A-Fa-f]{4})|((?:\\x[0-9A-Fa-f]{2})+)|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});|\\([abfnrtv0\\'\"])"
)
SIMPLE = dict(zip("abfnrtv0\\'\"", "\a\b\f\n\r\t\v\0\\'\""))
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# Lines of base64; the first may follow other text.
WRAPPED = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++={0,2}+(?![^\s\"'<,;)]))++"
)
# Escape characters that were escaped over and over, as in %252525. All layers between differ in the number of
# repeats alone, so those beyond the first few are cut out at once.
CHAIN = re.compile(r"%(?:25){8}((?:25)+)|\\(?:u005[Cc]|x5[Cc]){8}((?:u005[Cc]|x5[Cc])+)|&(?:#38;|#x26;){8}((?:#38;|#x26;)+)")
# The first bytes of gzip, bzip2, xz and zlib streams.
PACKED = re.compile(rb"\x1f\x8b\x08|BZh[1-9](?:1AY&SY|\x17rE8P\x90)|\xfd7zXZ\x00|x[\x01\x5e\x9c\xda]")
PIECE = 1 << 16

SPANS = "array<struct<kind:string,start:int,end:int,layer:int>>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the secrets that are plainly visible in ``text``."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


class Layer:
    """A decoded text and, for runs of its characters, the stretch of the original text behind them.

    ``runs`` holds ``(position, start, end, even)`` in order of position. In an even run, character
    ``position + i`` stems from original character ``start + i``; otherwise the whole run stems from
    the whole stretch. A ``window`` is one of several that a long stream is read in.
    """

    def __init__(self, text: str, runs: list[tuple[int, int, int, bool]], depth: int, window: bool = False):
        self.text, self.runs, self.depth, self.window = text, runs, depth, window
        self.starts = [r[0] for r in runs]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The original stretch of the layer's characters ``start`` to ``end``."""

        def place(i: int) -> tuple[int, int]:
            at, low, high, even = self.runs[bisect_right(self.starts, i) - 1]
            return (low + i - at, low + i - at + 1) if even else (low, high)

        return place(start)[0], place(end - 1)[1]

    def key(self) -> tuple[str | bytes, int, int]:
        """Content and stretch; long content by its digest."""
        text = self.text if len(self.text) < 200 else hashlib.sha256(_bytes(self.text)).digest()
        return text, self.runs[0][1], self.runs[-1][2]


def _splice(layer: Layer, parts: list[tuple[int, int, str]]) -> Layer:
    """The layer's text with each ``(start, end, decoded)`` put in place of its stretch."""
    text, runs, done, size = [], [], 0, 0

    def keep(start: int, end: int) -> None:
        nonlocal size
        first = max(0, bisect_right(layer.starts, start) - 1)
        for k in range(first, len(layer.runs)):
            at, low, high, even = layer.runs[k]
            stop = min(end, layer.starts[k + 1] if k + 1 < len(layer.runs) else len(layer.text))
            if at >= end:
                break
            begin = max(at, start)
            if begin < stop:
                runs.append((size, low + begin - at if even else low, low + stop - at if even else high, even))
                size += stop - begin
        text.append(layer.text[start:end])

    for start, end, decoded in parts:
        keep(done, start)
        if decoded:
            runs.append((size, *layer.origin(start, end), False))
            text.append(decoded)
            size += len(decoded)
        done = end
    keep(done, len(layer.text))
    return Layer("".join(text), runs, layer.depth + 1)


def _text(data: bytes) -> str:
    return data.decode("utf-8", "surrogateescape")


def _bytes(text: str) -> bytes:
    """The bytes behind a decoded text."""
    try:
        return text.encode("utf-8", "surrogateescape")
    except UnicodeEncodeError:
        return text.encode("utf-8", "surrogatepass")


class Inflated:
    """The joined contents of the compressed streams at the start of ``pieces``, which take up ``used`` bytes."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.used = pieces, 0

    def __iter__(self) -> Iterator[bytes]:
        rest = b""
        while True:
            while len(rest) < 10 and (more := next(self.pieces, b"")):
                rest += more
            if not (magic := PACKED.match(rest)):
                return
            kind = magic[0][:1]
            reader = bz2.BZ2Decompressor() if kind == b"B" else lzma.LZMADecompressor() if kind == b"\xfd" else zlib.decompressobj(wbits=47)
            while not reader.eof:
                rest = rest or next(self.pieces, b"")
                if not rest:
                    return
                self.used += len(rest)
                try:
                    yield from self._read(reader, rest)
                except (zlib.error, OSError, lzma.LZMAError, EOFError):
                    return
                rest = b""
            rest = reader.unused_data.lstrip(b"\0")
            self.used -= len(rest)

    @staticmethod
    def _read(reader, data: bytes) -> Iterator[bytes]:
        while True:
            out = reader.decompress(data, PIECE)
            if out:
                yield out
            data = getattr(reader, "unconsumed_tail", b"")
            if reader.eof or not data and (reader.needs_input if hasattr(reader, "needs_input") else len(out) < PIECE):
                return


def _windows(pieces: Iterator[bytes], size: int, outer: bytes = b"") -> Iterator[tuple[bytes, bool]]:
    """``(content, whether it is one of several)`` in overlapping windows, which start at a line if they can.

    A long stream that is compressed once more is read through at once, as a window would cut it.
    """
    held, several = bytearray(), False
    for piece in pieces:
        held += piece
        if len(held) < size:
            continue
        if not several and PACKED.match(held) and held != outer:
            first = bytes(held)
            inner = _windows(iter(Inflated(chain([first], pieces))), size, first)
            if (found := next(inner, None)) is not None:
                yield from chain([found], inner)
                return
        several = True
        yield bytes(held), True
        overlap = size // 4
        cut = held.rfind(b"\n", len(held) - 2 * overlap, len(held) - overlap) + 1 or len(held) - overlap
        del held[:cut]
    if held:
        yield bytes(held), several


def _unpacked(layer: Layer, depth: int, window: int) -> Iterator[Layer]:
    """The contents of the compressed stretches in a decoded layer."""
    data, at, place, done = _bytes(layer.text), 0, 0, 0
    while m := PACKED.search(data, at):
        start = m.start()

        def inflated() -> Inflated:
            return Inflated(data[k : k + PIECE] for k in range(start, len(data), PIECE))

        stream, used, origin = inflated(), 0, None
        for content, several in _windows(iter(stream), window):
            if origin is None:
                if several:  # the end of the stream shows only once it is read
                    stream = inflated()
                    deque(stream, maxlen=0)
                used = stream.used
                place, done = place + len(_text(data[done:start])), start
                origin = layer.origin(place, place + len(_text(data[start : start + used])))
            yield Layer(_text(content), [(0, *origin, False)], depth, several)
        at = max(start + used, m.end())


def _base64_stretches(text: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, characters)`` of each line of base64 and of consecutive lines of one width with their shorter last."""
    for m in BASE64.finditer(text):
        yield *m.span(), m[0]
    for m in WRAPPED.finditer(text):
        lines = [(x.start() + m.start(), x.end() + m.start(), x[0]) for x in re.finditer(r"\S+", m[0])]
        first = 0
        while first < len(lines):
            last, width = first, len(lines[first][2])
            while last + 1 < len(lines) and len(lines[last + 1][2]) == width and not lines[last][2].endswith("="):
                last += 1
            if last + 1 < len(lines) and len(lines[last + 1][2]) < width and not lines[last][2].endswith("="):
                last += 1
            if last > first and width >= 16:
                yield lines[first][0], lines[last][1], "".join(x[2] for x in lines[first : last + 1])
            first = last + 1


def _layers(layer: Layer, window: int) -> Iterator[Layer]:
    """The texts that decoding one kind of encoding in ``layer`` gives."""
    text = layer.text
    repeats = [(*m.span(m.lastindex), "") for m in CHAIN.finditer(text)]
    if repeats:
        yield _splice(layer, repeats)
    if "%" in text and not repeats:
        parts = [(*m.span(), _text(bytes.fromhex(m[0].replace("%", "")))) for m in PERCENT.finditer(text)]
        if parts:
            yield _splice(layer, parts)
    if ("\\" in text or "&#" in text) and not repeats:
        parts, coded = [], False
        for m in ESCAPE.finditer(text):
            if m[5]:
                parts.append((*m.span(), SIMPLE[m[5]]))
                continue
            if m[2]:
                parts.append((*m.span(), _text(bytes.fromhex(m[2].replace("\\x", "")))))
                coded = True
                continue
            code = int(m[4]) if m[4] else int(m[1] or m[3], 16)
            if code < 0x110000 and not 0xD800 <= code < 0xE000:
                parts.append((*m.span(), chr(code)))
                coded = True
        if coded:  # line breaks and quotes alone hide nothing
            yield _splice(layer, parts)
    if "\0" in text and text.strip("\0"):
        # UTF-16 and UTF-32 write the characters that secrets consist of with NULs between them.
        if len(layer.runs) == 1 and not layer.runs[0][3]:
            yield Layer(text.replace("\0", ""), layer.runs, layer.depth + 1)
        else:
            yield _splice(layer, [(*m.span(), "") for m in re.finditer("\0+", text)])
    for start, end, token in _base64_stretches(text):
        token = token.rstrip("=")
        if len(token) % 4 == 1:
            token = token[:-1]
        try:
            data = base64.b64decode(token + "=" * (-len(token) % 4), altchars=b"-_" if "-" in token or "_" in token else None)
        except (binascii.Error, ValueError):
            continue
        decoded = Layer(_text(data), [(0, *layer.origin(start, end), False)], layer.depth + 1)
        if PACKED.match(data):  # base64 of compressed data counts as one encoding
            yield from _unpacked(decoded, decoded.depth, window)
        yield decoded
    if layer.depth:
        yield from _unpacked(layer, layer.depth + 1, window)


def scan_text(text: str | None, window_bytes: int = 1 << 24) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, layer)`` of every secret; layer 0 is the text as it stands.

    Positions count code points of the original text, the end exclusive. A secret inside an encoded
    stretch gets that stretch as its span. A span found in several layers counts once, at the first.
    """
    if not text:
        return []
    found: dict[tuple[str, int, int], int] = {}
    seen = set()

    def scan(first: Layer) -> None:
        work = deque([first])
        while work:
            layer = work.popleft()
            for kind, start, end in find_secrets(layer.text):
                span = (kind, *(layer.origin(start, end) if layer.depth else (start, end)))
                found[span] = min(layer.depth, found.get(span, layer.depth))
            for new in _layers(layer, window_bytes):
                key = new.key()
                if key not in seen:
                    seen.add(key)
                    if new.window:
                        scan(new)  # at once, so that one window is held at a time
                    else:
                        work.append(new)

    whole = Layer(text, [(0, 0, len(text), True)], 0)
    seen.add(whole.key())
    scan(whole)
    order = {kind: k for k, kind in enumerate(KINDS)}
    return [(*span, depth) for span, depth in sorted(found.items(), key=lambda x: (x[0][1], order[x[0][0]], x[0][2]))]


def redact(text: str | None, spans: list[tuple[str, int, int, int]], mark: str = "[{kind}]") -> str | None:
    """``text`` with each run of overlapping spans replaced by a mark that names its first kind."""
    if not text or not spans:
        return text
    out, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            out += [text[done:start], mark.format(kind=kind)]
        done = max(done, end)
    return "".join(out) + text[done:]


def scan_secrets(
    docs: DataFrame,
    text_col: str = "text",
    spans_col: str = "secret_spans",
    redacted_col: str | None = None,
    window_bytes: int = 1 << 24,
) -> DataFrame:
    """Add an array column with the spans of :func:`scan_text` and, if named, the redacted text.

    A null or empty text has no spans. Rows are judged one by one, so repeated rows, ties and sizes of
    sources do not matter. What a compressed stretch inflates to is read in
    overlapping windows of ``window_bytes``, so its size does not matter either. Columns of the given names are replaced, all others pass.
    """
    schema = f"spans {SPANS}, redacted string"

    @pandas_udf(schema)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            spans = [scan_text(x, window_bytes) for x in texts]
            yield pd.DataFrame({
                "spans": [[dict(zip(("kind", "start", "end", "layer"), s)) for s in x] for x in spans],
                "redacted": [redact(t, s) for t, s in zip(texts, spans)] if redacted_col else None,
            })

    out = docs.withColumn("__secrets", scan(F.col(text_col)))
    if redacted_col:
        out = out.withColumn(redacted_col, F.col("__secrets.redacted"))
    return out.withColumn(spans_col, F.col("__secrets.spans")).drop("__secrets")
