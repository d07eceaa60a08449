"""Recursive decoding of nested encodings in a text, tracking the source offsets of each decoded byte."""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import struct
import unicodedata
import zlib
from collections import deque
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain
from typing import NamedTuple

import numpy as np

_ESCAPE = re.compile(
    rb"""%(?P<url>[0-9A-Fa-f]{2})
    | \\(?P<unicode>x[0-9A-Fa-f]{2} | u[0-9A-Fa-f]{4} | U000[0-9A-Fa-f]{5} | [\\/"'nrt])
    | &(?P<html>\#[0-9]{1,7} | \#[xX][0-9A-Fa-f]{1,6} | amp | quot | apos | equals | colon | sol | plus | lowbar);
    # In UTF-8: no-break, ideographic and invisible spaces, soft hyphens, full-width and mathematical letters.
    | \xc2[\xa0\xad] | \xe3\x80\x80 | \xe2\x80[\x8b-\x8d] | \xe2\x81\xa0 | \xef\xbb\xbf
    | \xef\xbc[\x81-\xbf] | \xef\xbd[\x80-\x9e] | \xf0\x9d[\x90-\x9f][\x80-\xbf]""",
    re.VERBOSE,
)
_CONTROL_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t"}

# 22 characters encode 16 bytes, the minimum secret length. Runs of 60 or more may be line-wrapped, as in email.
_BASE64 = re.compile(rb"[\w+/-]{22,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+")
_URL_SAFE = bytes.maketrans(b"-_", b"+/")

# UTF-16 (used for encoded PowerShell commands) has a null byte between ASCII characters in either byte order.
_UTF16 = re.compile(rb"[\t-~](?:\0[\t-~]){15,}+")

# Magic bytes of each compression format. A zip entry's header ends with the file name and extra field lengths.
_MAGIC = re.compile(
    rb"""\x1f(?P<gzip>\x8b\x08) | x(?P<zlib>[\x01\x5e\x9c\xda]) | B(?P<bzip2>Zh[1-9]1AY) | \xfd(?P<xz>7zXZ\0)
    | PK\x03\x04.{4}\x08\0.{16}(?P<zip>.{4})""",
    re.VERBOSE | re.DOTALL,
)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=1 << 27),
    "zip": lambda: zlib.decompressobj(-zlib.MAX_WBITS),
}
# Keep chunks small: decompressors copy unconsumed input, and "x^" is more often a formula than a zlib header.
_DECOMPRESS_CHUNK_BYTES = 1 << 12


class Layer(NamedTuple):
    """Decoded bytes, where byte ``i`` maps to ``starts[i]:ends[i]`` in the original input."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    encodings: tuple[str, ...] = ()
    beyond_budget: bool = False

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of this layer to its span in the original input."""
        return int(self.starts[start]), int(self.ends[end - 1])


def decode_layers(original: bytes, budget: int) -> Iterator[Layer]:
    """Yield the original input and every layer that can be decoded from it, in breadth-first order.

    Content already seen for the same source span is a cycle and is skipped. Layers that exceed the remaining
    ``budget`` of decoded bytes are flagged ``beyond_budget`` and not decoded further. Each one halves the
    remaining budget, so any number of decompression bombs together cost at most twice the budget.
    """
    offsets = np.arange(len(original) + 1, dtype=np.int32)
    worklist = deque([Layer(original, offsets[:-1], offsets[1:])])
    seen = set()
    while worklist:
        layer = worklist.popleft()
        yield layer
        decompressed = (
            _decompress(layer, magic, budget + 1)
            for magic in _MAGIC.finditer(layer.data)
        )
        for child in chain(
            _unescape_lines(layer),
            _decode_base64_runs(layer),
            _decode_utf16_runs(layer),
            decompressed,
        ):
            if not (child and child.data):
                continue
            dedup_key = (blake2b(child.data).digest(), child.origin(0, len(child.data)))
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(child.data) > budget:
                budget //= 2
                yield child._replace(beyond_budget=True)
            else:
                budget -= len(child.data)
                worklist.append(child)


def _unescape_lines(layer: Layer) -> Iterator[Layer]:
    """Yield each line that contains escape sequences, with one level of escaping decoded."""
    data, end = layer.data, 0
    while first_match := _ESCAPE.search(data, end):
        start = data.rfind(b"\n", 0, first_match.start()) + 1
        end = data.find(b"\n", first_match.end()) + 1 or len(data)
        parts = []
        start_indices = []
        end_indices = []
        encodings = set()
        for escape in _ESCAPE.finditer(data, start, end):
            literal_indices = range(start, escape.start())
            decoded = _decode_escape(escape)
            parts += (data[start : escape.start()], decoded)
            start_indices += (literal_indices, [escape.start()] * len(decoded))
            end_indices += (literal_indices, [escape.end() - 1] * len(decoded))
            encodings.add(escape.lastgroup or "unicode")
            start = escape.end()
        yield Layer(
            b"".join([*parts, data[start:end]]),
            layer.starts[
                np.fromiter(chain(*start_indices, range(start, end)), np.int32)
            ],
            layer.ends[np.fromiter(chain(*end_indices, range(start, end)), np.int32)],
            (*layer.encodings, "+".join(sorted(encodings))),
        )


def _decode_escape(escape: re.Match) -> bytes:
    if escape["url"]:
        return binascii.unhexlify(escape["url"])
    if escape["html"]:
        return html.unescape(escape[0].decode()).encode()
    if code := escape["unicode"]:
        if len(code) == 1:
            return _CONTROL_ESCAPES.get(code, code)
        return (
            binascii.unhexlify(code[1:])
            if code[:1] == b"x"
            else chr(int(code[1:], 16)).encode(errors="replace")
        )
    character = escape[0].decode()
    return (
        b""
        if unicodedata.category(character) == "Cf"
        else unicodedata.normalize("NFKC", character).encode()
    )


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    """Decode each standard or URL-safe base64 run at all four alignments, since it may start with unrelated text."""
    for match in _BASE64.finditer(layer.data):
        encoded = match[0].translate(_URL_SAFE, b"\r\n")
        offsets = match.start() + np.flatnonzero(
            np.frombuffer(match[0], np.uint8) > ord("\r")
        )
        for alignment in range(4):
            aligned = encoded[alignment:]
            data = binascii.a2b_base64(aligned + b"A" * (-len(aligned) % 4))[
                : len(aligned) * 3 // 4
            ]
            char_indices = alignment + np.arange(len(data)) * 4 // 3
            starts = layer.starts[offsets[char_indices]]
            ends = layer.ends[offsets[char_indices + 1]]
            yield Layer(data, starts, ends, (*layer.encodings, "base64"))


def _decode_utf16_runs(layer: Layer) -> Iterator[Layer]:
    for match in _UTF16.finditer(layer.data) if b"\0" in layer.data else ():
        ascii_idx = slice(*match.span(), 2)
        yield Layer(
            layer.data[ascii_idx],
            layer.starts[ascii_idx],
            layer.ends[ascii_idx],
            (*layer.encodings, "utf16"),
        )


def _decompress(layer: Layer, magic: re.Match, limit: int) -> Layer | None:
    """Decompress up to ``limit`` bytes of the stream starting at ``magic``, or return None if it is invalid.

    Every output byte maps to the source span of the whole stream.
    """
    decompressor, data, end = (
        _DECOMPRESSORS[magic.lastgroup](),
        bytearray(),
        magic.start(),
    )
    if magic["zip"]:
        end = magic.end() + sum(struct.unpack("<HH", magic["zip"]))
    while (
        len(data) < limit
        and not decompressor.eof
        and (chunk := layer.data[end : end + _DECOMPRESS_CHUNK_BYTES])
    ):
        end += len(chunk)
        try:
            data += decompressor.decompress(chunk, limit - len(data))
        except (zlib.error, lzma.LZMAError, OSError):
            return None
    span = layer.origin(
        magic.start(),
        end - len(decompressor.unused_data) if decompressor.eof else len(layer.data),
    )
    starts, ends = (np.broadcast_to(np.int32(offset), len(data)) for offset in span)
    return Layer(bytes(data), starts, ends, (*layer.encodings, magic.lastgroup))
