"""Tests for the recruiting load and reports. All people, phone numbers and malformed payloads are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from tallyhouse.recruiting import reports
from tallyhouse.recruiting.entities import (
    APPLICANT,
    APPLICANT_LOG,
    ENTITIES,
    VACANCY,
    VACANCY_LOG,
)
from tallyhouse.recruiting.load import RecruitingTables
from tests.builders import day, parse_timestamp
from tests.compare import assert_rows_equal

NOON = "2024-03-01T12:00:00Z"


@pytest.fixture
def records(dataset):
    def build(*raw_records, run_date="2024-03-02"):
        rows = [
            {
                "record_id": record_id,
                "entity": entity,
                "run_date": run_date,
                "payload": (
                    json.dumps(payload) if isinstance(payload, dict) else payload
                ),
            }
            for record_id, (entity, payload) in enumerate(raw_records)
        ]
        return dataset("recruiting_records", *rows)

    return build


def test_load_cleans_records_reports_counts_and_keeps_latest(
    spark, records, tmp_path, as_if_large
):
    tables = RecruitingTables(spark, f"{tmp_path}/tables")
    raw_df = records(
        ("vacancy", {"id": 12, "position": "Buyer", "money": "100"}),
        ("vacancy", {"id": "1.2e1", "position": "Senior buyer"}),
        ("vacancy", '{"id": 13, "posi'),
        (
            "applicant",
            {
                "id": " 5.9 ",
                "first_name": " Ann",
                "middle_name": "May",
                "phone": "0012",
            },
        ),
        ("applicant", {"id": "n/a"}),
        ("vacancy_log", {"vac_id": 12, "state": "OPEN", "created": NOON}),
        (
            "vacancy_log",
            {"vac_id": 12.0, "state": "HOLD", "created": "2024-03-01T15:00+03:00"},
        ),
        ("vacancy_log", {"vac_id": 13, "created": NOON}),
        ("applicant_log", {"vacancy": 99, "applicant_id": 5, "created": NOON}),
        ("applicant_log", {"vacancy": 12, "applicant_id": 5, "created": "soon"}),
        ("applicant_log", {"applicant_id": 5, "created": NOON}),
    )
    counts = tables.load(raw_df, handoff_dir=f"{tmp_path}/handoff")
    expected = [(3, 1, 0, 1, 0), (2, 1, 0, 1, 0), (3, 0, 1, 1, 0), (3, 1, 1, 1, 0)]
    assert list(counts.values()) == expected
    assert_rows_equal(
        tables.read(VACANCY).select("position", "money"), [("Senior buyer", None)]
    )
    assert_rows_equal(tables.read(APPLICANT), [(5, "Ann  May", None, "0012")])
    assert_rows_equal(
        tables.read(VACANCY_LOG), [(12, "HOLD", parse_timestamp(NOON), None)]
    )
    assert_rows_equal(
        tables.read(APPLICANT_LOG), [(99, 5, parse_timestamp(NOON), None, None)]
    )

    snapshots = [tables.read(entity) for entity in ENTITIES]
    late_df = records(
        ("vacancy", {"id": 12, "position": "Draft"}), run_date="2024-03-01"
    )
    for batch_df in (raw_df.union(late_df), records()):
        tables.load(batch_df)
    for entity, snapshot_df in zip(ENTITIES, snapshots):
        assert_rows_equal(tables.read(entity), snapshot_df)


def test_orphan_log_is_pending_until_parent_loads_and_rerun_writes_no_rows(
    spark, records, tmp_path
):
    def load(batch_df):
        return tables.load(batch_df, [VACANCY, VACANCY_LOG])["vacancy_log"]

    def count_written_rows():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    tables = RecruitingTables(spark, str(tmp_path))
    logs_df = records(
        *[
            ("vacancy_log", {"vac_id": n, "state": "OPEN", "created": NOON})
            for n in (1, 2)
        ]
    )
    vacancy_df = records(("vacancy", {"id": 1}), run_date="2024-03-03")
    assert load(logs_df) == (2, 0, 2, 0, 0)
    assert load(vacancy_df) == (0, 0, 0, 1, 0)
    assert_rows_equal(
        tables.read(VACANCY_LOG), [(1, "OPEN", parse_timestamp(NOON), None)]
    )
    assert_rows_equal(tables.pending(VACANCY_LOG).read().select("vacancy_id"), [(2,)])

    count_before_rerun = count_written_rows()
    assert load(logs_df.union(vacancy_df)) == (2, 0, 1, 0, 0)
    assert count_written_rows() == count_before_rerun


def test_funnel_measures_application_from_first_event(frame):
    events_df = frame(
        "vacancy_id int, applicant_id int, changed_at timestamp, status string",
        (1, 1, "2024-01-31T12:00Z", None),
        (1, 1, "2024-02-02T00:00Z", "Offer"),
        (1, 1, "2024-02-09T00:00Z", "Offer"),
        (1, 2, "2024-01-05T00:00Z", None),
    )
    assert_rows_equal(
        reports.hiring_funnel(events_df), [(day("2024-01-01"), "Offer", 1, 0.5, 1.5)]
    )


def test_time_in_state_ends_at_report_time(frame, either_size):
    changes_df = frame(
        "vacancy_id int, state string, changed_at timestamp",
        (1, "OPEN", "2024-01-01T00:00:00.4Z"),
        (1, None, "2024-01-01T00:00:05Z"),
        (1, "HOLD", "2024-01-01T00:00:10Z"),
        (1, "OPEN", "2024-01-01T00:00:30.4Z"),
        (1, "CLOSED", "2024-01-01T00:01:00Z"),
    )
    result_df = reports.time_in_state(changes_df, parse_timestamp("2024-01-01T00:01Z"))
    expected = [("OPEN", 2, 39), ("HOLD", 1, 20)]
    assert_rows_equal(
        result_df.select("state", "times_entered", "total_seconds"), expected
    )
