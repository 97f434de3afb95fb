"""Write and read web archives in the WARC 1.1 format.

Tasks stream the files one record at a time, through Arrow's file systems (local, HDFS, S3, GCS).
"""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import slice_text_batches
from tallyhouse.llm.tables import Store, scratch, store
from tallyhouse.sources import files

# Defined by the WARC specification.
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS_TYPE = "application/warc-fields"
HTTP_TYPE = "application/http"
BLANK_LINE = b"\r\n\r\n"

# Metadata record field that stores the page ID.
PAGE_ID_FIELD = "page-id"
GZIP_LEVEL, GZIP_FORMAT = 1, 16 + zlib.MAX_WBITS
BATCH_BYTES = 4 << 20

RECORD_TYPES = {
    "file": pa.string(),
    "record_id": pa.string(),
    "record_type": pa.string(),
    "target_uri": pa.string(),
    "date": pa.string(),
    "concurrent_to": pa.list_(pa.string()),
    "refers_to": pa.string(),
    # The start line and headers of an HTTP message, or the fields of a metadata record.
    "start_line": pa.string(),
    "fields": pa.map_(pa.string(), pa.string()),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "payload": pa.binary(),
}
RECORD_SCHEMA = """file string, record_id string, record_type string, target_uri string,
    date string, concurrent_to array<string>, refers_to string, start_line string,
    fields map<string, string>, payload_bytes bigint, payload_digest string, payload binary"""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive each ``page_id``, ``url`` and ``html`` as request, response and metadata records.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest ID gets the response record,
    and the others get a revisit record that references it. A null URL becomes ``about:blank``, and
    a page with a null ID is never written as a revisit. Duplicate rows are written again with the
    same record IDs. Other columns are ignored.

    ``folder`` must be new or empty. Each partition is written to one ``.warc.gz`` with a gzip
    member per record. Files are renamed into place once complete, so task retries are idempotent.
    Returns each ``file`` and its number of ``captures``.
    """
    spark = pages.sparkSession
    if files.list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    output_uri = files.ensure_dir(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("text"),
    ).withColumn("content", F.unhex(F.sha2("text", 256)))
    with scratch(spark, "revisits") as step:
        captures_df = hashed_df.join(
            _find_revisits(hashed_df, min_revisit_bytes, step),
            ["page_id", "content"],
            "left",
        )
        manifest_df = captures_df.mapInArrow(
            lambda batches: _write_file(batches, output_uri, date),
            "file string, captures bigint",
        )
        return store(manifest_df, "archives")


def read_records(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``folder``, returning one row per record.

    Field names are lowercased, and the values of repeated fields are joined with commas. The
    payload is the raw, undecoded body after the HTTP headers. Its size and base32 SHA-1 digest are
    computed from the bytes read; if ``payloads`` is false, they are kept and the payload is
    dropped. A truncated or malformed file fails the job.
    """
    files_df = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    paths_df = files_df.select(F.col("_metadata.file_path"))
    return paths_df.mapInArrow(
        lambda batches: _read_files(batches, payloads), RECORD_SCHEMA
    )


def _find_revisits(rows: DataFrame, min_bytes: int, step: Store) -> DataFrame:
    """Map pages with duplicate payloads to the lowest-ID ``original``. No payload is shuffled."""
    eligible_df = rows.filter(
        F.col("page_id").isNotNull() & (F.length("text") >= min_bytes)
    )
    digests_df = step(eligible_df.drop("text"), "payload-digests")
    original = F.min(F.struct("page_id", "url")).alias("original")
    groups_df = digests_df.groupBy("content").agg(
        original, F.max("page_id").alias("last")
    )
    originals_df = step(
        groups_df.filter(F.col("last") > F.col("original.page_id")), "originals"
    )
    duplicates_df = digests_df.join(originals_df, "content").filter(
        F.col("page_id") > F.col("original.page_id")
    )
    return step(
        duplicates_df.select("page_id", "content", "original").distinct(), "revisits"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (
        page for batch in slice_text_batches(batches) for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    fs, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    capture_count = 1
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as output:
        output.write(_capture(first_page, date))
        for capture_count, page in enumerate(pages, 2):
            output.write(_capture(page, date))
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {"file": [f"{folder}/{filename}"], "captures": [capture_count]}
    )


def _capture(page: dict, date: str) -> bytes:
    """Serialize a page as gzipped request, response (or revisit) and metadata records."""
    url = _encode_url(page["url"])
    payload = page["text"]
    original = page["original"]
    ids = _record_ids(page, page["content"])
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    response_fields = common_fields | {
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": f"{HTTP_TYPE};msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    if original is None:
        response = _serialize_record(
            "response", ids[0], response_fields, http_head + payload
        )
    else:
        response_fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_ids(original, page["content"])[0],
            "WARC-Refers-To-Target-URI": _encode_url(original["url"]),
        }
        response = _serialize_record("revisit", ids[0], response_fields, http_head)

    common_fields["WARC-Concurrent-To"] = ids[0]
    host, _, target = url.partition("#")[0].partition("//")[2].partition("/")
    request = _serialize_headers(f"GET /{target} HTTP/1.1", {"Host": host})
    metadata = (
        "" if page["page_id"] is None else f"{PAGE_ID_FIELD}: {page['page_id']}\r\n"
    )
    return (
        _serialize_record(
            "request",
            ids[1],
            common_fields | {"Content-Type": f"{HTTP_TYPE};msgtype=request"},
            request,
        )
        + response
        + _serialize_record(
            "metadata",
            ids[2],
            common_fields | {"Content-Type": FIELDS_TYPE},
            metadata.encode(),
        )
    )


def _record_ids(page: dict, content: bytes) -> list[str]:
    """Derive three deterministic IDs from a page, so any task can reference its records."""
    seed = hashlib.sha384(
        f"{page['page_id']} {page['url']} ".encode() + content
    ).digest()
    return [
        f"<{uuid.UUID(bytes=seed[offset : offset + 16], version=4).urn}>"
        for offset in (0, 16, 32)
    ]


def _encode_url(url: str) -> str:
    return quote(url, safe=punctuation)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [start_line, *[f"{name}: {value}" for name, value in fields.items()]]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _serialize_record(
    kind: str, record_id: str, fields: Mapping[str, str], block: bytes
) -> bytes:
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        **fields,
        "Content-Length": len(block),
    }
    return zlib.compress(
        _serialize_headers(VERSION, headers) + block + BLANK_LINE,
        GZIP_LEVEL,
        GZIP_FORMAT,
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
        fs, path = FileSystem.from_uri(uri)
        with io.BufferedReader(fs.open_input_stream(path), BATCH_BYTES) as stream:
            for fields, block in _parse_records(stream, uri):
                rows.append(_record_to_row(uri, fields, block, payloads))
                buffered_bytes += len(block) + sum(map(len, fields.values()))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(RECORD_TYPES))
                    )
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(RECORD_TYPES)))


def _parse_records(
    stream: io.BufferedReader, uri: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and block. Blocks are length-delimited, so they are binary-safe."""
    for line in stream:
        if line.isspace():
            continue
        header = bytearray()
        while (header_line := stream.readline()).strip(b"\r\n"):
            header += header_line
        fields = _fields(header)
        if (
            not line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"{uri} has a malformed record")
        block = stream.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError(f"{uri} ends inside a record")
        yield fields, block


def _fields(block: bytes) -> dict[str, str]:
    fields: dict[str, str] = {}
    name = ""
    for line in block.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _record_to_row(
    uri: str, header: dict[str, str], block: bytes, payloads: bool
) -> tuple:
    content_type = header.get("content-type", "").lower()
    start_line, fields, payload = None, {}, block
    if content_type.startswith(HTTP_TYPE):
        uses_bare_lf = not block[: block.find(b"\n")].endswith(b"\r")
        http_head, _, payload = block.partition(b"\n\n" if uses_bare_lf else BLANK_LINE)
        raw_start_line, _, raw_headers = http_head.partition(b"\n")
        start_line = raw_start_line.decode(errors="replace").strip()
        fields = _fields(raw_headers)
    elif content_type.startswith(FIELDS_TYPE):
        fields, payload = _fields(block), b""
    concurrent_to = header.get("warc-concurrent-to")
    return (
        uri,
        *map(
            header.get, ("warc-record-id", "warc-type", "warc-target-uri", "warc-date")
        ),
        concurrent_to.split(", ") if concurrent_to else [],
        header.get("warc-refers-to"),
        start_line,
        list(fields.items()),
        len(payload),
        _digest(payload),
        payload if payloads else None,
    )
