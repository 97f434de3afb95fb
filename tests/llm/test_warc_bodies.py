"""Tests for decoding archived payloads. All responses, including corrupt ones, are synthetic."""

import gzip
import zlib

from tallyhouse.llm.html_text import extract_text
from tallyhouse.llm.warc_bodies import extract_body_text
from tallyhouse.llm.warc_captures import assemble_captures
from tallyhouse.llm.warc_files import read_records
from tests.compare import assert_rows_equal

MESSAGE_SCHEMA = "n int, response struct<payload: binary, fields: map<string, string>>"
PAGE = "<p>café “crème”\r\n0\r\n"
CHUNKED = {"transfer-encoding": "chunked"}
GZIP = {"content-encoding": "GZIP"}


def chunked(body: bytes) -> bytes:
    chunks = [body[start : start + 11] for start in range(0, len(body), 11)]
    return b"".join(
        b"%X;x=y\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def test_decodes_http_encodings_and_charsets(frame):
    utf8_body = PAGE.encode()
    cyrillic_html = "<META charset='KOI8-R'>чай"
    cases = [
        (utf8_body, None, PAGE),
        (chunked(utf8_body), CHUNKED, PAGE),
        (chunked(gzip.compress(utf8_body)), CHUNKED | GZIP, PAGE),
        (zlib.compress(utf8_body), {"content-encoding": "deflate"}, PAGE),
        (
            zlib.compress(utf8_body, wbits=-15),
            {"content-encoding": "identity, deflate"},
            PAGE,
        ),
        (utf8_body, CHUNKED | GZIP, PAGE),
        (chunked(utf8_body)[:12], CHUNKED, "<p>ca"),
        (
            PAGE.encode("cp1252"),
            {"content-type": "text/html; Charset=ISO-8859-1"},
            PAGE,
        ),
        (PAGE.encode("utf-16"), {"content-type": "text/html; charset=utf-8"}, PAGE),
        (
            cyrillic_html.encode("koi8-r"),
            {"content-type": "text/html; charset=unheard-of"},
            cyrillic_html,
        ),
        (b"a\xff", {"content-type": "charset=base64"}, "a�"),
        (b"+2AA-", {"content-type": "charset=utf-7"}, "+2AA-"),
        (b"", {"content-type": None}, ""),
        (None, GZIP, None),
        (utf8_body, {"content-encoding": "br"}, None),
        (gzip.compress(b"a" * 1000), GZIP, "a" * 1000),
        (gzip.compress(b"a" * 1001), GZIP, None),
    ]
    messages_df = frame(
        MESSAGE_SCHEMA, (-1, None), *[(n, case[:2]) for n, case in enumerate(cases)]
    )
    expected = [(-1, None), *[(n, case[2]) for n, case in enumerate(cases)]]
    assert_rows_equal(
        messages_df.select("n", extract_body_text("response", max_unpacked_bytes=1000)),
        expected,
    )


def test_extracts_visible_text_from_archive(spark, tmp_path):
    http_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    block = http_headers + chunked(gzip.compress(PAGE.encode()))
    (tmp_path / "crawl.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <r>\r\n"
        b"Content-Type: application/http\r\nContent-Length: %d\r\n\r\n%b"
        % (len(block), block)
    )
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    pages_df = captures_df.select(extract_body_text("response").alias("html"))
    assert_rows_equal(extract_text(pages_df).select("text"), [("café “crème” 0",)])
