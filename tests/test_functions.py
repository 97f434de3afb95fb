"""Tests for column expressions. The malformed input values are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, numbers, payloads, text
from tests.builders import day, parse_timestamp


@pytest.fixture
def check(frame):
    """Return a helper that asserts an expression maps each input to its expected value."""

    def assert_expression(expression, expected: dict, data_type: str = "string"):
        df = frame(f"value {data_type}", *[(value,) for value in expected])
        results = (
            df.select(expression("value").alias("result"))
            .toArrow()["result"]
            .to_pylist()
        )
        assert dict(zip(expected, results)) == expected

    return assert_expression


def test_numeric_id(check):
    valid = {
        "12": 12,
        " 12.7 ": 12,
        "1.2e1": 12,
        "-3.9": -3,
        "9007199254740993.5": 2**53 + 1,
    }
    nines = "9" * 30
    valid |= {
        f"12.{nines}": 12,
        f" -1.2{nines}e1": -12,
        f"12{nines}E-30": 12,
        f".{nines}": 0,
    }
    invalid = dict.fromkeys([nines, ".", "1.2.3"])
    invalid |= dict.fromkeys(
        [None, "", "n/a", "NaN", "0x1F", "1e19", "1e999", "١٢", "1 2"]
    )
    check(numbers.numeric_id, valid | invalid)


def test_money_rounds_half_away_from_zero(check):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.0049": Decimal(1),
        None: None,
    }
    check(numbers.to_money, expected, "decimal(18,4)")


def test_safe_ratio_handles_zero_negative_and_null_denominators(check):
    def make_ratio(**options):
        return lambda denominator: numbers.safe_ratio(F.lit(6), denominator, **options)

    check(make_ratio(), {4: 1.5, 0: None, -2: None, None: None}, "int")
    check(make_ratio(allow_negative=True), {0: None, -2: -3.0}, "int")
    check(make_ratio(default=0.0), {0: 0.0, None: 0.0}, "int")


def test_flag_is_true_only_for_the_integer_one(check):
    true_cases = dict.fromkeys(["1", "01", " 1 ", "+1"], True)
    check(
        text.flag_to_boolean,
        true_cases | dict.fromkeys(["0", "1.0", "11", "yes", "", None], False),
    )


def test_is_positive_id(check):
    invalid = dict.fromkeys(
        ["0", "000", "-1", "+1", " 1", "1\n", "1.5", "", "٧"], False
    )
    check(text.is_positive_id, {"007": True, "10": True} | invalid)


def test_full_name_trims_only_leading_and_trailing_whitespace(frame):
    names_df = frame(
        "first string, last string, middle string",
        ("Ann", None, "May"),
        ("\t Bo", "Li\N{NO-BREAK SPACE}", "\n"),
        (None, None, None),
    )
    full_names = names_df.select(text.full_name("first", "last", "middle")).collect()
    assert [name for (name,) in full_names] == ["Ann  May", "Bo Li", ""]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_iso_instant_ignores_session_time_zone(check, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    valid = {
        "2024-03-10": parse_timestamp("2024-03-10T00:00Z"),
        "2024-03-10T02:30": parse_timestamp("2024-03-10T02:30Z"),
        "2024-03-10 05:30+03": parse_timestamp("2024-03-10T02:30Z"),
        "2024-03-10T05:30:00,25+0300": parse_timestamp("2024-03-10T02:30:00.25Z"),
        "2024-03-09T21:30:00-05:00": parse_timestamp("2024-03-10T02:30Z"),
    }
    invalid = [
        "2024",
        "10:30",
        "20240310",
        "2024-02-30",
        "2024-03-10T25:00",
        "",
        "asap",
        None,
    ]
    check(dates.iso_instant, valid | dict.fromkeys(invalid))


def test_to_local_timestamp_during_session_time_zone_dst_overlap(check, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    expected = {
        "2024-11-03T05:30Z": parse_timestamp("2024-11-03T08:30"),
        "2024-11-03T06:30Z": parse_timestamp("2024-11-03T09:30"),
    }
    check(
        lambda value: dates.to_local_timestamp(value, "Europe/Moscow"),
        expected,
        "timestamp",
    )


def test_report_window_spans_46_full_days(check):
    boundary_cases = {
        "2024-01-23T23:59:59.999999": False,
        "2024-01-24T00:00": True,
        "2024-03-09T23:59:59.999999": True,
        "2024-03-10T00:00": False,
        None: False,
    }
    window = dates.ReportWindow()
    check(
        lambda value: window.holds(value, day("2024-03-10")),
        boundary_cases,
        "timestamp_ntz",
    )


def test_parse_json_object_requires_a_single_complete_object(check):
    def parse(value):
        return payloads.parse_json_object(value, "struct<id string, rank int>")

    valid = {
        ' {"id": "007", "rank": 2, "other": []}\n': {"id": "007", "rank": 2},
        '{"id": 12.50, "rank": "high"}': {"id": "12.5", "rank": None},
        "{}": {"id": None, "rank": None},
        '{"id": "007", "rank": "2", "other": 1, "other": 2}': {"id": "007", "rank": 2},
        '{"id": "a", "id": "b", "rank": "high"}': {"id": "b", "rank": None},
    }
    invalid = [
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}]',
        "{},{}",
        "{'id': 1}",
        "[{}]",
        "7",
        "",
        None,
    ]
    invalid += [
        '{"a": 1, "a": 2} x',
        '{"a": 1, "a": 2, "id": tru}',
        '{"id": "\\x"}',
        '{"id": NaN}',
    ]
    check(parse, valid | dict.fromkeys(invalid))


def test_split_delimited_record(check):
    def parse(value):
        return payloads.split_delimited_record(value, ";")

    long_text = 'a"' * 20_000
    expected = {
        'a;"b;c";"say ""hi""";; d ;""': ["a", "b;c", 'say "hi"', None, " d ", None],
        '5" pipe;': ['5" pipe', None],
        '"' + long_text.replace('"', '""') + '"': [long_text],
    }
    check(parse, expected)
