"""Decode archived HTTP payloads to text.

Archives store payloads as they were transferred: possibly chunked, possibly compressed, and in
whichever charset the server used.
"""

import codecs
import re
import zlib
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Guards against decompression bombs, where a few kilobytes expand beyond executor memory.
MAX_DECOMPRESSED_BYTES = 256 << 20

# The zlib wbits values to try for each coding. Servers send "deflate" with or without a header.
WITH_HEADER = 32 + zlib.MAX_WBITS
BARE = -zlib.MAX_WBITS
COMPRESSION_FORMATS = {
    "gzip": [WITH_HEADER],
    "x-gzip": [WITH_HEADER],
    "deflate": [WITH_HEADER, BARE],
}
UNSUPPORTED_CODINGS = frozenset(["br", "compress", "zstd"])
CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n"
)

BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
CHARSET_PATTERN = r"""charset\s*=\s*["']?([\w.:-]+)"""
# Browsers scan this many bytes for a meta tag, and treat ASCII and ISO-8859-1 as Windows-1252.
META_PRESCAN_BYTES = 1024
CHARSET_SUPERSETS = {"ascii": "cp1252", "iso8859-1": "cp1252"}


def extract_body_text(
    message: str | Column, max_unpacked_bytes: int = MAX_DECOMPRESSED_BYTES
) -> Column:
    """Decode a capture's ``response`` or ``request`` to text, using its ``payload`` and ``fields``.

    The charset comes from the byte order mark, the HTTP header or a meta tag, in that order, and
    defaults to UTF-8. Invalid bytes become U+FFFD. Truncated payloads yield partial text, and those
    the crawler already decoded are read as is. Returns null if the payload is null, uses Brotli,
    Zstandard or LZW, or decompresses to more than ``max_unpacked_bytes``.
    """

    def decode_payload(
        payload: bytes | None, headers: Mapping[str, str]
    ) -> bytes | None:
        body = payload and _decode_body(payload, headers, max_unpacked_bytes)
        return (
            None
            if body is None
            else _transcode_to_utf8(body, headers.get("content-type", ""))
        )

    def decode_batch(payloads: pa.Array, fields: pa.Array) -> pa.Array:
        headers = (
            {name: value or "" for name, value in pairs or []}
            for pairs in fields.to_pylist()
        )
        return pa.array(map(decode_payload, payloads.to_pylist(), headers), pa.string())

    message = F.col(message) if isinstance(message, str) else message
    return F.arrow_udf(decode_batch, "string")(message["payload"], message["fields"])


def _decode_body(
    body: bytes, headers: Mapping[str, str], max_bytes: int
) -> bytes | None:
    """Decode the declared content and transfer codings in reverse order of application."""
    codings = (
        f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}"
    )
    for coding in map(str.strip, reversed(codings.lower().split(","))):
        if coding in UNSUPPORTED_CODINGS:
            return None
        if coding == "chunked" and CHUNK_HEADER_PATTERN.match(body):
            body = _dechunk_body(body)
        for wbits in COMPRESSION_FORMATS.get(coding, []):
            try:
                body = zlib.decompressobj(wbits).decompress(body, max_bytes + 1)
            except zlib.error:
                continue
            if len(body) > max_bytes:
                return None
            break
    return body


def _dechunk_body(body: bytes) -> bytes:
    chunks, position = [], 0
    while (header := CHUNK_HEADER_PATTERN.match(body, position)) and (
        size := int(header[1], 16)
    ):
        position = header.end() + size
        chunks.append(body[header.end() : position])
    return b"".join(chunks)


def _transcode_to_utf8(body: bytes, content_type: str) -> bytes:
    """Transcode a body to UTF-8 from the first usable declared charset."""
    bom_charsets = [
        charset for bom, charset in BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    meta_charsets = re.findall(
        rf"<meta\s[^>]*?{CHARSET_PATTERN}",
        body[:META_PRESCAN_BYTES].lower().decode("latin-1"),
    )
    for label in [
        *bom_charsets,
        *re.findall(CHARSET_PATTERN, content_type.lower()),
        *meta_charsets,
    ]:
        try:
            charset = codecs.lookup(label).name
            return body.decode(
                CHARSET_SUPERSETS.get(charset, charset), "replace"
            ).encode()
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace").encode()
