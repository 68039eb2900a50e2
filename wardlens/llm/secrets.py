"""Secret scanning through nested encodings.

A worklist starts with the text itself. Each layer is scanned, then unwrapped
once by every decoder that finds something in it: percent codes, backslash
escapes, and base64, whose bytes may be compressed. New layers join the list
until nothing new appears; a layer seen before is not taken up again, so
encodings that contain themselves end. Every character of a layer remembers
which span of the original text it came from.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import chain, islice

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_access = re.compile(r"AKIA[A-Z0-9]{16,}")
_hex = re.compile(r"[0-9a-f]{24,}")
_percent = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_escape = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
_base64 = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_line_below = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_-]+)")
_separator = re.compile(r"[+/_-]")
_padding = re.compile(r"={0,2}")
_control = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f]")
_standard = str.maketrans("-_", "+/")
#: Bytes of text that uncompressed base64 must hold; fewer can be valid by chance.
LEAST_BYTES = 12
#: Compressed data is unpacked and scanned in pieces of about this size. They overlap, so that no secret is cut.
PIECE_CHARACTERS, OVERLAP = 1 << 20, 1 << 12

Span = tuple[int, int]
#: A piece of a layer to replace: its span, the decoded text, the part of the span behind each decoded character, and
#: further text from the same span, if it is too much to hold at once.
Piece = tuple[int, int, str, list[Span], Iterable[tuple[str, int]]]


def find(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand openly in a text."""
    for m in _assign.finditer(text):
        if len(m[2]) >= 6:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", _access), ("hex", _hex)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def _spread(text: str, start: int, at: Callable[[int], int]) -> list[Span]:
    """Spans of characters by their UTF-8 bytes, where at() gives the encoded offset of a byte."""
    spans, byte = [], 0
    for c in text:
        size = len(c.encode())
        spans.append((start + at(byte), start + max(at(byte + size), at(byte) + 1)))
        byte += size
    return spans


def from_percent(text: str) -> Iterator[Piece]:
    for m in _percent.finditer(text) if "%" in text else ():
        try:
            decoded = bytes.fromhex(m[0].replace("%", "")).decode()
        except UnicodeDecodeError:
            continue
        yield m.start(), m.end(), decoded, _spread(decoded, m.start(), lambda b: 3 * b), ()


def from_escapes(text: str) -> Iterator[Piece]:
    for m in _escape.finditer(text) if "\\" in text else ():
        c = chr(int(m[1] or m[2], 16))
        if not "\ud800" <= c <= "\udfff":
            yield m.start(), m.end(), c, [m.span()], ()


def _packed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0)


def _inflated(data: bytes) -> Iterator[tuple[bytes, int]]:
    """What compressed data holds up to its end or first error, bit by bit, and how many bytes of data that took so far."""
    stream = zlib.decompressobj(47)
    with suppress(zlib.error):
        for at in range(0, len(data), 4096):
            left = data[at : at + 4096]
            while left and not stream.eof:
                plain, left = stream.decompress(left, PIECE_CHARACTERS), stream.unconsumed_tail
                yield plain, min(at + 4096, len(data)) - len(left) - len(stream.unused_data)


def _unpacked(data: bytes) -> Iterator[tuple[str, int]]:
    """The text that compressed data begins with, in pieces that overlap, and how many bytes of data each needed."""
    held, tail, used = b"", "", 0
    for plain, used in _inflated(data):
        held += plain
        if len(held) >= PIECE_CHARACTERS:
            text = _leading_text(held)
            if not text:
                return
            yield tail + text, used
            held, tail = held[len(text.encode()) :], text[-OVERLAP:]
            if len(held) > 3:  # not the beginning of a character
                return
    if text := _leading_text(held):
        yield tail + text, used


def _leading_text(data: bytes) -> str:
    """The valid UTF-8 that data begins with; empty if most of it is control characters."""
    try:
        text = data.decode()
    except UnicodeDecodeError as e:
        text = data[: e.start].decode()
    return text if 2 * len(_control.findall(text)) <= len(text) else ""


def _places(text: str, start: int, end: int) -> Iterator[int]:
    """Offsets of the base64 characters from start to end and, if a line ends there, of the lines that continue it.

    Such lines are equally long but for the last; the first may begin behind other text.
    """
    yield from range(start, end)
    size, first = end - start, True
    while (below := _line_below.match(text, end)) and (first or len(below[1]) <= size):
        yield from range(*below.span(1))
        if len(below[1]) < size:
            return
        size, first, end = len(below[1]), False, below.end()


def _unwrapped(text: str, start: int, end: int) -> Piece | None:
    """The text behind the base64 characters from start on, as far as they hold text. More are read while all do."""
    size = 64
    while True:
        places = list(islice(_places(text, start, end), size))
        more = len(places) == size
        places = places[: len(places) - (len(places) % 4 == 1)]
        data = base64.b64decode("".join(map(text.__getitem__, places)).translate(_standard) + "=" * (-len(places) % 4))
        if _packed(data):
            if more:
                size = sys.maxsize
                continue
            decoded, used = next(_unpacked(data), ("", 0))
            if decoded:
                further = len(decoded) + OVERLAP >= PIECE_CHARACTERS // 4
                used = max(n for _, n in _inflated(data)) if further else used
                stop = _padding.match(text, places[min(-(-used * 4 // 3), len(places)) - 1] + 1).end()
                return start, stop, decoded, [(start, stop)] * len(decoded), islice(_unpacked(data), 1, None) if further else ()
        decoded = _leading_text(data)
        used = len(decoded.encode())
        if not more or used < len(data) - 3:
            break
        size *= 8
    if used < LEAST_BYTES:
        return None
    ends = [*(p - start for p in places[: -(-used * 4 // 3)]), places[-(-used * 4 // 3) - 1] + 1 - start]
    stop = _padding.match(text, start + ends[-1]).end()
    return start, stop, decoded, _spread(decoded, start, lambda b: ends[min(-(-b * 4 // 3), len(ends) - 1)]), ()


def from_base64(text: str) -> Iterator[Piece]:
    """Base64 of text, at once or after decompression, in both alphabets and over several lines.

    Other characters of the alphabets, such as a path, may stand before it, so it is looked for behind each separator too.
    """
    at = 0
    while run := _base64.search(text, at):
        at = run.end()
        for start in chain([run.start()], (s.end() for s in _separator.finditer(text, run.start(), run.end() - 15))):
            if run.end() - start >= 16 and (piece := _unwrapped(text, start, run.end())):
                yield piece
                at = piece[1]
                break


DECODERS = (from_percent, from_escapes, from_base64)


def _placed(further: Iterable[tuple[str, int]], whole: Span) -> Iterator[tuple[str, list[Span]]]:
    """Layers of further text, all of whose characters came from one span."""
    for text, _ in further:
        yield text, [whole] * len(text)


def scan(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) in the original text, in order of start and kind; null counts as empty.

    Secrets of inner layers have the span of the encoded characters that they came from.
    """
    found: set[tuple[str, int, int]] = set()
    seen: set[bytes] = set()
    work: list[Iterator[tuple[str, list[Span] | None]]] = [iter([(text or "", None)])]
    while work:
        layer, origin = next(work[-1], (None, None))
        if layer is None:
            work.pop()
            continue
        mark = hashlib.sha256(layer.encode("utf-8", "replace")).digest()
        if mark in seen:
            continue
        seen.add(mark)
        for kind, start, end in find(layer):
            found.add((kind, start, end) if origin is None else (kind, min(s for s, _ in origin[start:end]), max(e for _, e in origin[start:end])))
        for decoder in DECODERS:
            pieces = list(decoder(layer))
            if not pieces:
                continue
            source = origin or [(i, i + 1) for i in range(len(layer))]
            parts, spans, last = [], [], 0
            for start, end, decoded, inner, further in pieces:
                whole = source[start][0], source[end - 1][1]
                parts += layer[last:start], decoded
                spans += source[last:start]
                spans += [(source[s][0], source[min(e, len(source)) - 1][1]) for s, e in inner]
                last = end
                if further:
                    work.append(_placed(further, whole))
            work.append(iter([("".join(parts) + layer[last:], spans + source[last:])]))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def secret_spans(text: Column) -> Column:
    """A struct (open, all) of span lists: secrets readable in the text itself, and those with all inner layers."""
    form = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"open {form}, all {form}")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        named = lambda rows: [dict(zip(("kind", "start", "end"), r, strict=True)) for r in rows]
        order = lambda f: (f[1], KINDS.index(f[0]))
        for texts in batches:
            yield pd.DataFrame({"open": [named(sorted(find(t or ""), key=order)) for t in texts], "all": [named(scan(t)) for t in texts]})

    return spans(text)


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by [SECRET]; overlapping spans become one. A null text stays null."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series, found: pd.Series) -> pd.Series:
        def clean(t: str | None, rows: list) -> str | None:
            if t is None or rows is None or not len(rows):
                return t
            parts, last = [], 0
            for start, end in sorted((r["start"], r["end"]) for r in rows):
                if start >= last:
                    parts += t[last:start], "[SECRET]"
                last = max(last, end)
            return "".join(parts) + t[last:]

        return pd.Series([clean(t, r) for t, r in zip(texts, found, strict=True)], dtype=object)

    return replace(text, spans)
