"""Tests for file, table and database sources. All malformed files are synthetic test data."""

import csv

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyhouse.errors import MissingColumnsError
from tallyhouse.plans.lookups import Lookup
from tallyhouse.sources import csv_files, exports, files, json_files, keyed_table
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.published import Published
from tallyhouse.sources.rejects import RejectLog
from tallyhouse.sources.table import Table
from tests.builders import EDGE_CASE_STRINGS, day, parse_timestamp
from tests.compare import assert_rows_equal

MIXED_TYPES_SCHEMA = "id bigint, text string, at timestamp_ntz, money decimal(18,4)"
KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def awkward(frame):
    texts = enumerate([*EDGE_CASE_STRINGS, None, "x" * 40_000])
    rows = [
        (n, text, "2024-03-31 02:30:00.000001", "99999999999999.9999")
        for n, text in texts
    ]
    return frame(MIXED_TYPES_SCHEMA, *rows, rows[0], (None, None, None, None))


def with_failing_column(df):
    return df.withColumn("value", F.raise_error("the job broke off").cast("int"))


def test_csv_round_trip_preserves_values(spark, awkward, tmp_path):
    csv_files.write_csv(awkward, f"{tmp_path}/csv")
    assert_rows_equal(
        csv_files.read_csv_typed(spark, f"{tmp_path}/csv", MIXED_TYPES_SCHEMA), awkward
    )


def test_gzip_csv_limits_rows_per_file_and_preserves_values(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "COMPRESSED_FILE_ROWS", 2)
    csv_files.write_csv(awkward.coalesce(1), f"{tmp_path}/csv", gzip=True)
    assert len(list(tmp_path.glob("csv/*.csv.gz"))) == (awkward.count() + 1) // 2
    assert_rows_equal(
        csv_files.read_csv_typed(spark, f"{tmp_path}/csv", MIXED_TYPES_SCHEMA), awkward
    )


@pytest.mark.parametrize(
    "line",
    [
        "2024,,",
        "2024-01-01 soon,,",
        ",2024-01-01 10:00+03,",
        ',,"1,5"',
        ",,1000",
        ',,""',
        ",",
    ],
)
def test_typed_csv_read_fails_on_malformed_value(spark, tmp_path, line):
    (tmp_path / "in.csv").write_text(f"day,at,price\n{line}\n")
    schema = "day date, at timestamp_ntz, price decimal(4,2)"
    with pytest.raises(Exception, match="(?i)malformed"):
        csv_files.read_csv_typed(spark, f"{tmp_path}/in.csv", schema).collect()


def test_csv_by_header_preserves_values_except_empty_strings(spark, awkward, tmp_path):
    csv_files.write_csv(awkward.select(*reversed(awkward.columns)), f"{tmp_path}/csv")
    expected_df = awkward.withColumn("text", F.nullif("text", F.lit("")))
    assert_rows_equal(
        csv_files.read_csv_by_header(spark, f"{tmp_path}/csv", MIXED_TYPES_SCHEMA).rows,
        expected_df,
    )


def test_csv_by_header_preserves_leading_zeros(spark, tmp_path):
    (tmp_path / "in.csv").write_text("value,key\n,007\n,08\n")
    result = csv_files.read_csv_by_header(spark, f"{tmp_path}/in.csv", KEY_VALUE_SCHEMA)
    assert result.inferred_types == {"value": "string", "key": "int"}
    assert_rows_equal(result.rows, [("007", None), ("08", None)])


def test_schema_inference_uses_all_rows(spark, tmp_path):
    csv_body = "1,1,1,2024-01-01,true\n" * 5000 + "4294967296,1.5,x,,\n"
    (tmp_path / "in.csv").write_text(f"id,price,code,day,flag\n{csv_body}")
    inferred_df = csv_files.read_csv_inferred(spark, f"{tmp_path}/in.csv")
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "date",
        "boolean",
    ]


@pytest.mark.parametrize(
    "lines", [['3,"Card'], ['"3,Card'], ['3,"Card', "4,Cash", '5,"Card']]
)
def test_both_csv_readers_fail_on_unclosed_quote(spark, tmp_path, lines):
    (tmp_path / "in.csv").write_text(
        "\n".join(["value,key", "1,a", *lines, *["9,b"] * 100])
    )
    path = f"{tmp_path}/in.csv"
    schema = "value int, key string"
    with pytest.raises(Exception, match="(?i)malformed|unescaped quote"):
        csv_files.read_csv_typed(spark, path, schema).collect()
    with pytest.raises(Exception, match="(?i)malformed|unescaped quote"):
        csv_files.read_csv_by_header(spark, path, schema).rows.collect()


def test_large_csv_without_multiline_values_is_split_into_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "10000")
    (tmp_path / "in.csv").write_text("key,value\n" + '"a ""b"", c",1\n"",\n' * 3000)
    df = csv_files.read_csv_typed(spark, f"{tmp_path}/in.csv", KEY_VALUE_SCHEMA)
    assert df.select(F.spark_partition_id()).distinct().count() > 4
    assert_rows_equal(df, [('a "b", c', 1), ("", None)] * 3000)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_split_into_partitions(
    spark, tmp_path, configure, line_end
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    texts = [*EDGE_CASE_STRINGS, "\n\n", 'a\n"b"\n' * 5] * 15 + [
        "many blocks\n" * 300,
        "last",
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    for name in ("a.csv", "b.csv"):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(
                file, quoting=csv.QUOTE_NONNUMERIC, lineterminator=line_end
            )
            writer.writerows([("key", "value", "again"), *rows])
    # Within values, the file's line terminator is normalized to LF, whether or not the file is split.
    rows = [
        (key.replace(line_end, "\n"), n, key.replace(line_end, "\n"))
        for key, n, _ in rows
    ]
    schema = f"{KEY_VALUE_SCHEMA}, again string"
    typed_df = csv_files.read_csv_typed(spark, str(tmp_path), schema)
    assert typed_df.select(F.spark_partition_id()).distinct().count() > 10
    assert_rows_equal(typed_df, rows * 2)
    by_header_df = csv_files.read_csv_by_header(spark, f"{tmp_path}/a.csv", schema).rows
    assert_rows_equal(
        by_header_df, [(key or None, value, key or None) for key, value, _ in rows]
    )


@pytest.mark.parametrize(
    "content, error",
    [
        ("key\na\n", MissingColumnsError),
        ("key,value,x\na,1,2\n", ValueError),
        ("key,value\na,b\n", ValueError),
    ],
)
def test_csv_by_header_rejects_schema_mismatch(spark, tmp_path, content, error):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(error):
        csv_files.read_csv_by_header(spark, f"{tmp_path}/in.csv", KEY_VALUE_SCHEMA)


def test_parse_reports_maps_columns_by_each_report_header(frame):
    windows_body = "\N{BYTE ORDER MARK}value;extra\r\n2;z\r\n"
    bodies = ['key;value\n"a;b";1\n\nc;x\nshort', windows_body, "key;value", "", None]
    reports_df = frame("id int, body string", *enumerate(bodies))
    expected = [(0, "a;b", 1), (0, "c", None), (0, "short", None), (1, None, 2)]
    assert_rows_equal(
        csv_files.parse_reports(reports_df, "body", KEY_VALUE_SCHEMA), expected
    )


def test_json_round_trip_preserves_values(awkward, tmp_path):
    assert_rows_equal(
        json_files.round_trip_json_records(awkward, f"{tmp_path}/json"), awkward
    )


def test_parse_pages_preserves_all_items_despite_duplicate_json_keys(frame):
    body = '{"items": [{"key": "007", "x": 1, "x": 2}, null, {"key": 8, "value": 3}]}'
    pages_df = json_files.parse_pages(
        frame("body string", (body,)), "body", "items", KEY_VALUE_SCHEMA
    )
    assert_rows_equal(
        pages_df.select(F.inline("items")), [("007", None), (None, None), ("8", 3)]
    )


def test_reads_json_array_files(spark, tmp_path):
    (tmp_path / "in.json").write_text('[{"key": "007"},\n {"key": "b", "value": 2}]')
    result_df = json_files.read_json_records(
        spark, f"{tmp_path}/in.json", KEY_VALUE_SCHEMA, arrays=True
    )
    assert_rows_equal(result_df, [("007", None), ("b", 2)])


def test_failed_writes_leave_table_unchanged(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path))
    df = frame(KEY_VALUE_SCHEMA, ("a", 1))
    table.replace(df)
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="broke off"):
            write(with_failing_column(table.read()))
        assert_rows_equal(table.read(), df)
    table.append(table.read())
    assert_rows_equal(table.read(), [("a", 1), ("a", 1)])


def test_retried_tasks_write_and_count_rows_exactly_once(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    df = spark.range(0, 1000, numPartitions=2).withColumn("half", F.col("id") % 2)
    for table in (
        Table(spark, f"{tmp_path}/own"),
        Published(spark, str(tmp_path), "out", "half"),
    ):
        assert table.replace(df.mapInArrow(fail_on_first_attempt, df.schema)) == 1000
        assert_rows_equal(table.read(), df)
    lookup = Lookup(df.mapInArrow(fail_on_first_attempt, df.schema))
    assert lookup.count == 1000
    assert_rows_equal(lookup.rows, df)


def test_merge_rewrites_only_affected_partitions(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), partition=F.col("key"))
    keys = [*EDGE_CASE_STRINGS, None]
    table.replace(
        frame(KEY_VALUE_SCHEMA, ("untouched", 0), *[(key, 1) for key in keys])
    )
    untouched_files = table.read(["untouched"]).inputFiles()
    table.merge(
        frame(KEY_VALUE_SCHEMA, *[(key, 2) for key in keys]),
        lambda existing_df, batch_df: batch_df,
    )
    assert_rows_equal(table.read(), [("untouched", 0), *[(key, 2) for key in keys]])
    assert table.read(["untouched"]).inputFiles() == untouched_files


def test_conflicting_concurrent_write_is_rejected(spark, frame, tmp_path, monkeypatch):
    slow_writer = Table(spark, str(tmp_path))
    fast_writer = Table(spark, str(tmp_path))
    original_save = slow_writer._save
    monkeypatch.setattr(
        slow_writer,
        "_save",
        lambda *args: original_save(*args)
        + fast_writer.append(frame(KEY_VALUE_SCHEMA, ("b", 2))),
    )
    with pytest.raises(RuntimeError, match="another job"):
        slow_writer.append(frame(KEY_VALUE_SCHEMA, ("a", 1)))
    assert_rows_equal(fast_writer.read(), [("b", 2)])


def test_append_rejects_schema_mismatch(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(frame(KEY_VALUE_SCHEMA, ("a", 1)))
    with pytest.raises(ValueError, match="holds"):
        table.append(frame("key string, value string", ("a", "1")))


def test_old_versions_stay_readable_and_are_listed_as_superseded(
    spark, frame, tmp_path
):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame(KEY_VALUE_SCHEMA, ("a", 1)))
    old_version_df = table.read()
    table.replace(frame(KEY_VALUE_SCHEMA, ("b", 2)))
    table.append(frame(KEY_VALUE_SCHEMA, ("c", 3)))
    assert_rows_equal(old_version_df, [("a", 1)])
    assert table.superseded_folders() == [f"{tmp_path}/v000001"]


def test_keyed_table_reads_are_consistent_across_compactions(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_COMPACTION", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], [F.desc("value")])
    expected = {}
    for batch in (
        [(1, 5), (1, 1)],
        [(1, 3), (None, 1)],
        [],
        [(None, 2), (-(2**32), 1)],
        [(2, 1)],
    ):
        table.upsert(frame("key bigint, value int", *batch))
        for key, value in batch:
            expected[key] = max(value, expected.get(key, value))
        assert_rows_equal(table.read(), expected.items())
    assert len(Table(spark, str(tmp_path)).manifest().folders["0"]) == 1


def test_parquet_readers_see_only_current_published_rows(spark, frame, tmp_path):
    table = Published(spark, str(tmp_path), "out")
    df = frame(KEY_VALUE_SCHEMA, ("b", 2), ("c", 3))
    table.replace(frame(KEY_VALUE_SCHEMA, ("a", 1)))
    table.replace(df)
    with pytest.raises(Exception, match="broke off"):
        table.replace(with_failing_column(df))
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), df)
    assert_rows_equal(pq.read_table(f"{tmp_path}/out"), df)
    assert table.superseded_folders() == [f"{tmp_path}/_publishing/out/v000001"]


def test_next_write_completes_interrupted_partition_swap(
    spark, frame, tmp_path, monkeypatch
):
    table = Published(spark, str(tmp_path), "out", "key")
    original_rename = files.rename
    table.replace(frame(KEY_VALUE_SCHEMA, ("a", 1), ("b", 1), ("c", 1)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files,
            "rename",
            lambda *args: 1 / 0 if "new/key=b" in args[1] else original_rename(*args),
        )
        table.replace(frame(KEY_VALUE_SCHEMA, ("a", 2), ("b", 2)), ["a", "b"])
    table.replace(frame(KEY_VALUE_SCHEMA, ("d", 3)), ["c", "d"])
    assert_rows_equal(spark.read.parquet(table.path), [(2, "a"), (2, "b"), (3, "d")])


def test_empty_rerun_clears_only_its_own_snapshot(spark, frame, tmp_path):
    first_date = day("2025-03-18")
    second_date = day("2025-03-19")
    for run_date in (first_date, second_date):
        assert (
            exports.export_snapshot(
                frame(KEY_VALUE_SCHEMA, ("a", 1)), str(tmp_path), run_date
            )
            == 1
        )
    assert (
        exports.export_snapshot(frame(KEY_VALUE_SCHEMA), str(tmp_path), second_date)
        == 0
    )
    assert_rows_equal(
        exports.snapshot_table(spark, str(tmp_path)).read(), [(first_date, "a", 1)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/snapshots"), [("a", 1, first_date)]
    )


def test_csv_report_has_header_and_local_timestamps(spark, frame, tmp_path):
    df = frame("at timestamp, hidden int", ("2024-01-01T21:00Z", 1))
    exports.export_csv_report(df, str(tmp_path))
    exports.export_csv_report(df, str(tmp_path), ["at"], zone="Europe/Moscow")
    report_files = (tmp_path / "report").rglob("*.csv")
    lines = {line for file in report_files for line in file.read_text().splitlines()}
    assert lines == {"at", "2024-01-02 00:00:00.000000"}
    assert_rows_equal(
        exports.read_report(spark, str(tmp_path)),
        [(parse_timestamp("2024-01-02T00:00"),)],
    )


def test_reject_log_isolates_jobs_and_is_idempotent_per_batch(spark, frame, tmp_path):
    reject_log = RejectLog(spark, str(tmp_path))
    rejects_df = frame("batch_id int, sku string", (1, "007"), (1, "007"))
    reject_log.append("ours", rejects_df)
    reject_log.append("theirs", frame("batch_id int, day date", (1, "2024-01-01")))
    assert reject_log.append("ours", rejects_df) == 0
    assert_rows_equal(reject_log.read("ours", "sku string"), [("ours", 1, "007")] * 2)
    assert_rows_equal(
        reject_log.read("theirs", "day date"), [("theirs", 1, day("2024-01-01"))]
    )
