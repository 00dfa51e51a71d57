"""Decode one layer of text encoding: escapes, base64, hexadecimal or compression.

A layer is a string that preserves invalid UTF-8 bytes as surrogates, so binary content can pass
from one decoder to the next. Each layer can map its spans back to offsets in the document.
"""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import zstandard

_ESCAPES = {
    "url": r"(?:%[0-9A-Fa-f]{2})+",
    "unicode": r"\\u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\x[0-9A-Fa-f]{2}",
    "backslash": r"""\\["'/\\]""",
    "entity": r"&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|colon|equals);",
    # Full-width forms of ASCII, the no-break space, and zero-width characters.
    "lookalike": "[\uff01-\uff5e\xa0\u200b-\u200d\u2060\ufeff]",
}
_ESCAPE = re.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in _ESCAPES.items())
)

# The shortest secret is 12 bytes, which is 16 characters in base64 and 24 in hexadecimal.
_BASE64 = re.compile(
    r"(?:[A-Za-z0-9+/_-]{60,}\r?\n)+[A-Za-z0-9+/_-]*=*|[A-Za-z0-9+/_-]{16,}=*"
)
_HEX = re.compile(r"[0-9A-Fa-f]{24,}")
_PRINTABLE_RUN = re.compile(r"[^\x00-\x08\x0e-\x1f\udc80-\udcff]{12}")
_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n=")

# Magic bytes at the start of each compression format.
_COMPRESSION_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)

# Any text with an inner layer matches at least one of these patterns.
ENCODED_PATTERNS = (*_ESCAPES.values(), _BASE64.pattern)

Span = tuple[int, int]


@dataclass(frozen=True)
class Layer:
    """Text decoded with ``encoding`` from the ``source`` span of an ``outer`` layer.

    ``edits`` holds (inner span, outer span) pairs; text between edits was copied verbatim and maps
    back character by character. Without edits, every span maps to the whole ``source``.
    """

    text: str
    encoding: str = ""
    outer: "Layer | None" = None
    source: Span = (0, 0)
    edits: tuple[tuple[Span, Span], ...] = ()

    def locate(self, start: int, end: int) -> Span:
        """Map a span of this layer's text back to its span in the original document."""
        for layer in self.lineage():
            if layer.edits:
                start = layer._outer_span(start)[0]
                end = layer._outer_span(end - 1)[1]
            else:
                start, end = layer.source
        return start, end

    def lineage(self) -> Iterator["Layer"]:
        """Yield this layer and its outer layers, excluding the original document."""
        layer = self
        while layer.outer:
            yield layer
            layer = layer.outer

    def _outer_span(self, offset: int) -> Span:
        edit_index = bisect_right(self.edits, offset, key=lambda edit: edit[0][0]) - 1
        (_, inner_end), outer = self.edits[edit_index]
        outer_offset = outer[1] + offset - inner_end
        return outer if offset < inner_end else (outer_offset, outer_offset + 1)


def decode_inner_layers(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Yield all layers from one decoding step, decompressing at most ``max_bytes`` per stream."""
    yield from _unescape_lines(layer)
    for encoding, span, content in _decode_blobs(layer.text):
        text = _decode_utf8(content)
        if _PRINTABLE_RUN.search(text) or _COMPRESSION_MAGIC.search(content):
            yield Layer(text, encoding, layer, span)
    if layer.outer:
        content = memoryview(layer.text.encode("utf-8", "surrogateescape"))
        for magic in _COMPRESSION_MAGIC.finditer(content):
            if inflated := _decompress(
                magic.lastgroup, content[magic.start() :], max_bytes
            ):
                yield Layer(
                    _decode_utf8(inflated), magic.lastgroup, layer, (0, len(layer.text))
                )


def _unescape_lines(layer: Layer) -> Iterator[Layer]:
    """Yield a layer for each line that contains escapes, decoding each escape once."""
    text, line_end = layer.text, 0
    while first_escape := _ESCAPE.search(text, line_end):
        cursor = text.rfind("\n", 0, first_escape.start()) + 1
        line_end = text.find("\n", first_escape.end()) + 1 or len(text)
        parts = []
        edits = [((0, 0), (cursor, cursor))]
        kinds = set()
        size = 0
        for escape in _ESCAPE.finditer(text, cursor, line_end):
            decoded = _decode_escape(escape.lastgroup, escape[0])
            parts += [text[cursor : escape.start()], decoded]
            size += escape.start() - cursor + len(decoded)
            edits.append(((size - len(decoded), size), escape.span()))
            kinds.add(escape.lastgroup)
            cursor = escape.end()
        if line := "".join(parts) + text[cursor:line_end]:
            yield Layer(line, "+".join(sorted(kinds)), layer, edits=tuple(edits))


def _decode_escape(kind: str, escape: str) -> str:
    match kind:
        case "url":
            return _decode_utf8(bytes.fromhex(escape.replace("%", "")))
        case "unicode":
            return chr(int(escape[2:], 16)).encode("utf-8", "replace").decode()
        case "backslash":
            return escape[1]
        case "entity":
            return html.unescape(escape)
    return (
        ""
        if unicodedata.category(escape) == "Cf"
        else unicodedata.normalize("NFKC", escape)
    )


def _decode_blobs(text: str) -> Iterator[tuple[str, Span, bytes]]:
    """Decode each run of base64 or hexadecimal characters at every alignment.

    The payload may start partway through a run, for example in a URL path.
    """
    for run in _BASE64.finditer(text):
        encoded = run[0].translate(_STANDARD_BASE64)
        for offset in range(4):
            dangling = (len(encoded) - offset) % 4 == 1
            payload = encoded[offset : len(encoded) - dangling]
            yield "base64", run.span(), binascii.a2b_base64(payload + "==")
        for hex_run in _HEX.finditer(text, *run.span()):
            for offset in range(2):
                dangling = (len(hex_run[0]) - offset) % 2
                payload = hex_run[0][offset : len(hex_run[0]) - dangling]
                yield "hex", hex_run.span(), bytes.fromhex(payload)


def _decompress(encoding: str, stream: memoryview, max_bytes: int) -> bytes:
    """Decompress a stream, returning empty bytes if the magic bytes were a false positive."""
    try:
        match encoding:
            case "bzip2":
                return bz2.BZ2Decompressor().decompress(stream, max_bytes)
            case "xz":
                return lzma.LZMADecompressor().decompress(stream, max_bytes)
            case "zstd":
                return (
                    zstandard.ZstdDecompressor().stream_reader(stream).read(max_bytes)
                )
        return zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(stream, max_bytes)
    except (OSError, lzma.LZMAError, zlib.error, zstandard.ZstdError):
        return b""


def _decode_utf8(content: bytes) -> str:
    return content.decode("utf-8", "surrogateescape")
