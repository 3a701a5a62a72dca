"""Decoders that remove one layer of encoding and map decoded spans back to source offsets.

Bytes are represented as Latin-1 strings (one character per byte) so that every decoder and regex works on every layer.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import sys
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple

import zstandard

# The shortest secret is 16 bytes, or 22 base64 characters. Line-wrapped base64 has at least 60 characters per line.
_BASE64_CHAR = r"[A-Za-z0-9+/_-]"
_BASE64 = re.compile(
    rf"(?:{_BASE64_CHAR}{{60,}}\r?\n)+{_BASE64_CHAR}*|{_BASE64_CHAR}{{22,}}"
)
_LINE_BREAK = re.compile(r"\r?\n")

_URL_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")

# Invisible characters: NUL (removing it also recovers ASCII from UTF-16), the soft hyphen and zero-width characters.
_INVISIBLE_CHARS = "\x00\xad\u200b\u200c\u200d\u2060\ufeff"
_UNICODE_ESCAPE = re.compile(
    r"[\\%]u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}|\\x([0-9A-Fa-f]{2})"
    r"|&#[xX]([0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});"
    # Invisible and full-width characters, first as UTF-8 byte sequences and then as literal characters.
    r"|(?P<bytes>\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\xef[\xbc\xbd][\x80-\xbf])"
    f"|(?P<plain>[{_INVISIBLE_CHARS}\uff01-\uff5e])"
)

# A run of characters used in secrets, base64 and escapes that is long enough to contain a secret. Escapes are only
# decoded within these runs, to avoid copying a large binary layer for each byte that looks like an escape.
_PRINTABLE_RUN = re.compile(
    f"[\t\n\r -~\x80-\xbf\xc2\xe2\xef{_INVISIBLE_CHARS}\uff01-\uff5e]{{16,}}"
)

# Magic bytes of each compression format.
_COMPRESSION_MAGIC = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)"
    r"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)

# Decompress in small chunks so that a corrupt stream still yields the data before the corruption.
_DECOMPRESS_CHUNK_BYTES = 256

# Text with no match for this pattern has no further layers to decode.
ANY_ENCODING_PATTERN = "|".join(
    [
        f"{_BASE64_CHAR}{{22}}",
        _URL_ESCAPE.pattern,
        _UNICODE_ESCAPE.pattern,
        _COMPRESSION_MAGIC.pattern,
    ]
)

Span = tuple[int, int]


class DecodedText(NamedTuple):
    """The result of decoding one layer. `source` maps a decoded span to the corresponding span in the encoded text."""

    encoding: str
    text: str
    source: Callable[[int, int], Span]


def unwrap(text: str, max_bytes: int) -> Iterator[DecodedText]:
    """Yield every candidate decoding of one layer. Decompression stops soon after its output exceeds `max_bytes`."""
    for segment in _PRINTABLE_RUN.finditer(text):
        if _URL_ESCAPE.search(segment[0]):
            yield _decode_escapes(
                "url", segment, _URL_ESCAPE, lambda escape: chr(int(escape[0][1:], 16))
            )
        if _UNICODE_ESCAPE.search(segment[0]):
            yield _decode_escapes(
                "unicode", segment, _UNICODE_ESCAPE, _decode_unicode_escape
            )
    for match in _BASE64.finditer(text):
        # Unrelated letters may directly precede the payload, so try all four base64 alignments.
        yield from (_decode_base64(match, offset) for offset in range(4))
    for header in _COMPRESSION_MAGIC.finditer(text):
        yield _decompress_stream(header, max_bytes)


def _decode_escapes(
    encoding: str,
    segment: re.Match,
    pattern: re.Pattern,
    unescape: Callable[[re.Match], str],
) -> DecodedText:
    """Decode a text segment by replacing each match of `pattern` with at most one character."""
    # For each replacement, track its start and end in the decoded text and its span in the source text.
    starts = [0]
    ends = [0]
    source_spans = [(segment.start(), segment.start())]

    def replace(match: re.Match) -> str:
        character = unescape(match)
        starts.append(ends[-1] + segment.start() + match.start() - source_spans[-1][1])
        ends.append(starts[-1] + len(character))
        source_spans.append(
            (segment.start() + match.start(), segment.start() + match.end())
        )
        return character

    def get_source_span(position: int) -> Span:
        index = bisect_right(starts, position) - 1
        source_offset = source_spans[index][1] + position - ends[index]
        return (
            source_spans[index]
            if position < ends[index]
            else (source_offset, source_offset + 1)
        )

    decoded = pattern.sub(replace, segment[0])
    return DecodedText(
        encoding,
        decoded,
        lambda start, end: (get_source_span(start)[0], get_source_span(end - 1)[1]),
    )


def _decode_unicode_escape(escape: re.Match) -> str:
    if escape.lastgroup in ("bytes", "plain"):
        character = escape["plain"] or escape["bytes"].encode("latin-1").decode()
        return (
            ""
            if character in _INVISIBLE_CHARS
            else unicodedata.normalize("NFKC", character)[0]
        )
    code_point = int(
        escape[escape.lastindex], 10 if escape.lastgroup == "decimal" else 16
    )
    return chr(code_point) if code_point <= sys.maxunicode else "\ufffd"


def _decode_base64(match: re.Match, offset: int) -> DecodedText:
    single_line = _decode_escapes("lines", match, _LINE_BREAK, lambda _: "")
    payload = single_line.text[offset:]
    data = base64.urlsafe_b64decode(
        payload[: len(payload) - (len(payload) % 4 == 1)] + "=="
    )

    def get_source_span(start: int, end: int) -> Span:
        return single_line.source(offset + 4 * start // 3, offset + (4 * end + 2) // 3)

    return DecodedText("base64", data.decode("latin-1"), get_source_span)


def _decompress_stream(header: re.Match, max_bytes: int) -> DecodedText:
    """Decompress the readable part of the stream starting at `header`. Every output span maps to the whole stream."""
    decompressor = {
        "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
        "zlib": zlib.decompressobj,
        "bzip2": bz2.BZ2Decompressor,
        "xz": lzma.LZMADecompressor,
        "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    }[header.lastgroup]()
    data, end = bytearray(), header.start()
    with suppress(zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
        while (
            end < len(header.string) and len(data) <= max_bytes and not decompressor.eof
        ):
            chunk = header.string[end : end + _DECOMPRESS_CHUNK_BYTES].encode(
                "latin-1", "replace"
            )
            end += len(chunk)
            # Zstandard accepts no output limit and does not need one: a chunk expands to at most 8 MiB.
            limit_args = (
                () if header.lastgroup == "zstd" else (max_bytes + 1 - len(data),)
            )
            data += decompressor.decompress(chunk, *limit_args)
        end -= len(decompressor.unused_data)
    return DecodedText(
        header.lastgroup, data.decode("latin-1"), lambda *_: (header.start(), end)
    )
