"""Tests for writing, reading and assembling WARC archives, using synthetic pages and corrupt files."""

import base64
import hashlib
import zlib

import pytest
from pyspark import TaskContext

from tallyhouse.llm import queries, warc_files
from tallyhouse.llm.warc_captures import assemble_captures, resolve_revisits
from tallyhouse.llm.warc_files import read_records, write_archives
from tests.compare import assert_rows_equal, sorted_rows
from tests.llm.corpus import with_extra_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(
    record_type: str,
    record_id: str,
    *concurrent_ids: str,
    block: str = "",
    more: str = "",
) -> str:
    links = "".join(
        f"WARC-Concurrent-To: <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{links}{more}"
    return f"{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"


def run_round_trip(spark, pages_df, data_dir):
    pages_df.write.parquet(f"{data_dir}/pages.parquet")
    return queries.warc_round_trip(spark, str(data_dir)).drop(
        "target_uri", "request_line"
    )


def test_round_trip_handles_edge_case_pages(spark, frame, tmp_path):
    nested_record = make_warc_record(
        "response", "fake", block="HTTP/1.1 200 OK\r\n\r\nx"
    )
    htmls = [
        None,
        "",
        "é😀\0",
        nested_record,
        "\r\n\r\n",
        "long " * 1_000_000,
        *["same"] * 50,
        "é😀\0",
    ]
    pages = [
        (n - 3, f"http://example.org/{n}\r\nWARC-Type: x", html)
        for n, html in enumerate(htmls)
    ]
    expected = [(None, 4, "74ZZAVLTGW5IRU3XKXSBKFF6WA54JGPM", "response", None)]
    for page_id, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = min(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        )
        stored_as = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *stored_as))
    pages_df = frame(
        PAGE_SCHEMA, *pages, pages[0], pages[1], (None, None, "same")
    ).repartition(3)
    assert_rows_equal(run_round_trip(spark, pages_df, tmp_path), expected)


def test_round_trip_handles_empty_input(spark, frame, tmp_path):
    assert_rows_equal(run_round_trip(spark, frame(PAGE_SCHEMA), tmp_path), [])


def test_small_payloads_are_not_deduplicated_and_each_record_is_a_gzip_member(
    spark, frame, tmp_path
):
    rows = [
        (n, "https://example.org/a b?c#d", html)
        for n, html in enumerate(["ab", "ab", "éa", "éa"])
    ]
    pages_df = with_extra_columns(
        frame(PAGE_SCHEMA, *rows), "text", "content", "original"
    ).coalesce(1)
    archive_dir = tmp_path / "my archives"
    assert_rows_equal(
        write_archives(pages_df, str(archive_dir), min_revisit_bytes=3).select(
            "captures"
        ),
        [(4,)],
    )
    records_df = with_extra_columns(
        read_records(spark, str(archive_dir)), "capture_id", "request", "is_first"
    )
    captures_df = resolve_revisits(assemble_captures(records_df))
    actual_df = captures_df.select(
        "record_type", "response.payload", "original.response.payload"
    )
    assert_rows_equal(
        actual_df,
        [
            *[("response", b"ab", None)] * 2,
            ("response", "éa".encode(), None),
            ("revisit", b"", "éa".encode()),
        ],
    )
    assert set(sorted_rows(captures_df.select("request.start_line"))) == {
        ("GET /a%20b?c HTTP/1.1",)
    }

    (archive,) = archive_dir.iterdir()
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(warc_files.GZIP_FORMAT)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(members) == 12
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(archive_dir))


def test_concurrent_links_resolve_bidirectionally_and_across_files(
    spark, tmp_path, either_size
):
    http_header = "Content-Type: application/http\r\n"
    fields_header = "Content-Type: application/warc-fields\r\n"
    records_a = [
        make_warc_record("warcinfo", "info"),
        make_warc_record(
            "metadata", "m2", "q1", block="hops: 1\r\n", more=fields_header
        ),
        make_warc_record(
            "response",
            "r1",
            "q1",
            block="HTTP/1.0 404 Gone\nA: 1\nA: 2\n\nbody",
            more=http_header,
        ),
        make_warc_record("request", "q3", "r2"),
        make_warc_record("revisit", "r3", more="WARC-Refers-To:\r\n <elsewhere>\r\n"),
    ]
    records_b = [
        make_warc_record("request", "q1"),
        make_warc_record("metadata", "m1", "r1", "q1"),
        make_warc_record("response", "r2"),
        make_warc_record("request", "q2", "r2"),
        make_warc_record("request", "unanswered", "lost"),
        records_a[2],
    ]
    for name, records in {"a": records_a, "b": records_b}.items():
        (tmp_path / f"{name}.warc").write_bytes("".join(records).encode())
    captures_df = resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path)))
    )
    columns = [
        "record_id",
        "request.record_id",
        "metadata.record_id",
        "response.fields.a",
        "refers_to",
    ]
    assert_rows_equal(
        captures_df.select(*columns, "response.payload", "original").toDF(*"abcdefg"),
        [
            ("<r1>", "<q1>", ["<m1>", "<m2>"], "1, 2", None, b"body", None),
            ("<r2>", "<q2>", [], None, None, b"", None),
            ("<r3>", None, [], None, "<elsewhere>", b"", None),
        ],
    )


@pytest.mark.parametrize(
    "content",
    [make_warc_record("response", "r", block="0123456789")[:-9], "no archive"],
)
def test_corrupt_archive_fails_the_job(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content.encode())
    with pytest.raises(Exception, match="damaged.warc"):
        read_records(spark, str(tmp_path)).count()


def test_write_task_retry_does_not_duplicate_records(
    spark, frame, tmp_path, monkeypatch
):
    original_capture = warc_files._capture

    def fail_first_attempt(page, date):
        if page["page_id"] == 5 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        return original_capture(page, date)

    monkeypatch.setattr(warc_files, "_capture", fail_first_attempt)
    write_archives(
        frame(PAGE_SCHEMA, *[(n, None, f"page {n}") for n in range(9)]), str(tmp_path)
    )
    assert read_records(spark, str(tmp_path)).count() == 27
