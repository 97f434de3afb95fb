"""Tests for the generic operators, using hand-written rows and brute-force reference results."""

import datetime
import itertools
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhouse.errors import MissingColumnsError, DuplicateKeyError
from tallyhouse.operators import (
    aggregates,
    columns,
    filters,
    intervals,
    keyed,
    ordering,
    sets,
)
from tallyhouse.operators.constraints import Constraints, enforce_constraints
from tallyhouse.operators.graph import connected_components
from tests.builders import day, parse_timestamp
from tests.compare import assert_rows_equal, get_physical_plan

KEYED_SCHEMA = "key string, a int, b int"


def test_insert_if_absent_keeps_existing_rows_and_lowest_new_row_per_key(frame):
    target_df = frame(KEYED_SCHEMA, ("x", 9, 9), (None, 9, 9))
    batch_df = frame(
        KEYED_SCHEMA,
        ("x", 1, 1),
        (None, 1, 1),
        ("y", None, 0),
        ("y", 2, 5),
        ("y", 2, 3),
    )
    expected = [("x", 9, 9), (None, 9, 9), ("y", 2, 3)]
    assert_rows_equal(keyed.insert_if_absent(target_df, batch_df, ["key"]), expected)


def test_upsert_writes_nulls_and_matches_null_keys(frame):
    target_df = frame(KEYED_SCHEMA, ("x", 1, 1), (None, 2, 2), ("kept", 3, 3))
    batch_df = frame(KEYED_SCHEMA, ("x", None, 7), (None, 8, 8), ("new", 9, 9))
    expected = [("x", None, 1), (None, 8, 2), ("kept", 3, 3), ("new", 9, 9)]
    assert_rows_equal(keyed.upsert(target_df, batch_df, ["key"], ["a"]), expected)


def test_upsert_raises_on_duplicate_key(frame):
    with pytest.raises(DuplicateKeyError):
        keyed.upsert(
            frame(KEYED_SCHEMA),
            frame(KEYED_SCHEMA, (None, 1, 1), (None, 1, 1)),
            ["key"],
        )


def test_guarded_upsert_skips_entire_batch_on_duplicate_key(frame):
    batch_df = frame(KEYED_SCHEMA, ("x", 1, 1), ("x", 2, 2), ("clean", 3, 3))
    result_df, duplicates_df = keyed.guarded_upsert(
        frame(KEYED_SCHEMA, ("old", 0, 0)), batch_df, ["key"]
    )
    assert_rows_equal(result_df, [("old", 0, 0)])
    assert_rows_equal(duplicates_df, [("x", 1, 1, 2), ("x", 2, 2, 2)])


def test_new_surrogate_keys_start_after_current_max(frame, either_size):
    dimension_df = frame("id int, name string", (7, "m"), (2, "z"))
    members_df = frame("name string", ("c",), ("a",), ("b",))
    expected = [(8, "a"), (9, "b"), (10, "c")]
    assert_rows_equal(
        keyed.assign_surrogate_keys(dimension_df, members_df, "id"), expected
    )


def test_running_totals_and_next_values_within_groups(frame, either_size):
    rng = random.Random(1)
    teams = ["big"] * 5 + ["small", None]
    rows = [
        (rng.choice(teams), position, rng.randint(-5, 9)) for position in range(300)
    ]
    df = frame("team string, at int, value int", *rows)
    expected_totals, expected_next = [], []
    for team in set(teams):
        team_rows = [row for row in rows if row[0] == team]
        expected_totals += [
            (*row, x)
            for row, x in zip(
                team_rows, itertools.accumulate(row[2] for row in team_rows)
            )
        ]
        expected_next += [
            (*row, x)
            for row, x in itertools.zip_longest(
                team_rows, [row[1] for row in team_rows[1:]]
            )
        ]
    assert_rows_equal(
        ordering.with_running_totals(df, ["at"], {"sum": F.col("value")}, ["team"]),
        expected_totals,
    )
    assert_rows_equal(
        ordering.with_next_value(df, ["team"], "at", "next"), expected_next
    )


def test_ties_share_a_rank(frame, either_size):
    scores = [None] * 40 + [5] * 60 + list(range(30))

    def compute_rank(score):
        return (
            1
            if score is None
            else 1 + sum(other is None or other > score for other in scores)
        )

    df = frame("id int, score int", *enumerate(scores))
    expected = [(i, score, compute_rank(score)) for i, score in enumerate(scores)]
    assert_rows_equal(
        ordering.rank_by_metric(df, "score", "rank", nulls_first=True), expected
    )


def test_sort_by_list_puts_unlisted_values_last(frame, either_size):
    sizes_df = frame("size string", ("S",), (None,), ("XL",), ("L",), ("M",))
    result = ordering.sort_by_list(sizes_df, "size", ["S", "M", "L"]).collect()
    assert result == [("S", 1), ("M", 2), ("L", 3), ("XL", 4), (None, 5)]


def test_interval_operators_match_brute_force(frame, either_size):
    choice = random.Random(2).choice
    teams = ["a", "b", None]
    dates = [None] + [day("2024-01-01") + datetime.timedelta(n) for n in range(25)]

    def covers(period, team, date):
        return (
            None not in (*period, date)
            and period[1] == team
            and period[2] <= date <= period[3]
        )

    periods = [(n, choice(teams), choice(dates), choice(dates)) for n in range(60)]
    periods.append((60, "a", day("0001-01-01"), day("9999-12-31")))
    events = [(choice(teams), choice(dates), choice(range(-9, 10))) for _ in range(30)]
    event_keys = {event[:2] for event in events if None not in event}
    periods_df = frame("id int, team string, start_date date, end_date date", *periods)
    events_df = frame("team string, date date, value int", *events)
    events_by_period = {
        period: [event[1:] for event in events if covers(period, *event[:2])]
        for period in periods
    }

    assert_rows_equal(
        intervals.with_interval_totals(
            periods_df, events_df, {"sum": "value"}, on=["team"]
        ),
        [
            (*period, sum(value for _, value in matches))
            for period, matches in events_by_period.items()
        ],
    )
    assert_rows_equal(
        intervals.range_join(periods_df, events_df, on=["team"]),
        [
            (*period, *event)
            for period, matches in events_by_period.items()
            for event in matches or [(None, None)]
        ],
    )
    assert_rows_equal(
        intervals.with_active_interval_totals(
            frame("team string, date date", *event_keys),
            periods_df,
            {"count": F.lit(1)},
            on=["team"],
        ),
        [(*key, sum(covers(period, *key) for period in periods)) for key in event_keys],
    )


def test_connected_components_of_shuffled_chain_star_and_cycle(frame, either_size):
    chain = random.Random(3).sample(range(1000, 1100), 100)
    edges = list(itertools.pairwise(chain)) + [
        (2**40, leaf) for leaf in range(100, 200)
    ]
    edges += [(-1, 2), (2, 3), (3, -1), (3, 2), (9, 9)]
    components = [chain, [2**40, *range(100, 200)], [-1, 2, 3]]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_rows_equal(
        connected_components(frame("a bigint, b bigint", *edges)), expected
    )


def test_connected_components_without_edges(frame):
    assert_rows_equal(connected_components(frame("a bigint, b bigint")), [])


def test_expand_copies_round_trips_large_counts(frame):
    counts_df = frame(
        "name string, copies bigint", ("few", 2), ("block", 10_000), ("many", 25_001)
    )
    assert_rows_equal(sets.count_copies(sets.expand_copies(counts_df)), counts_df)


def test_null_keys_do_not_violate_unique_constraint(frame):
    batch_df = frame(
        KEYED_SCHEMA,
        (None, 1, 1),
        (None, 1, 1),
        ("x", 2, 2),
        ("x", 1, 2),
        ("long", 1, 1),
    )
    constraints = Constraints(unique={"key": ["key"]}, max_length={"key": 3})
    accepted_df, rejected_df = enforce_constraints(
        frame(KEYED_SCHEMA), batch_df, constraints
    )
    assert_rows_equal(accepted_df, [(None, 1, 1), (None, 1, 1), ("x", 1, 2)])
    assert_rows_equal(
        rejected_df, [("x", 2, 2, "key", 1), ("long", 1, 1, "max_length:key", 1)]
    )


@pytest.mark.parametrize(
    "function, filled, blank",
    [
        ("sum", 3, 0),
        ("count", 2, 0),
        ("avg", 1.5, None),
        ("min", 1, None),
        ("max", 2, None),
    ],
)
def test_aggregates_drop_null_keys_and_skip_null_values(frame, function, filled, blank):
    df = frame(
        "key string, a int", ("x", 1), ("x", 2), ("x", None), ("y", None), (None, 5)
    )
    result_df = aggregates.aggregate_grouped(df, ["key"], "a", function)
    assert_rows_equal(result_df, [("x", filled), ("y", blank)])


def test_column_profile(frame):
    df = frame("name string, size int", ("é😀", 10), ("é😀", 10), ("", None), (None, 7))
    assert_rows_equal(
        aggregates.profile_columns(df),
        [("name", 4, 1, 1, 2, 4), ("size", 4, 1, 0, 2, 0)],
    )
    assert_rows_equal(
        aggregates.profile_columns(frame("name string")), [("name", 0, 0, 0, 0, 0)]
    )


def test_infer_column_roles_prefers_well_known_date_name(frame):
    df = frame("opened date, dt timestamp, day string, shop_id int, x float")
    roles = columns.infer_column_roles(df)
    assert (roles.date, roles.dimensions, roles.metrics) == ("dt", ["day"], ["x"])
    assert (
        columns.infer_column_roles(frame("x int, opened date, closed date")).date
        == "opened"
    )


def test_select_required_reports_all_missing_columns(frame):
    with pytest.raises(MissingColumnsError, match="c, d"):
        columns.select_required(frame(KEYED_SCHEMA), ["a", "c", "d"])


def test_coerce_temporal_keeps_column_as_string_if_any_value_is_unparseable(frame):
    df = frame(
        "created string, due_date string, candidate_id int",
        ("2024-01-02", "2024-01-03", 5),
        (None, "asap", 6),
    )
    expected = [
        (parse_timestamp("2024-01-02T00:00Z"), "2024-01-03", 5),
        (None, "asap", 6),
    ]
    assert_rows_equal(columns.coerce_temporal(df, ["date", "created"]), expected)
    with pytest.raises(ValueError, match="due_date"):
        columns.coerce_temporal(df, ["date"], strict=True)


def test_date_filter_is_noop_when_bound_or_column_is_missing(frame):
    df = frame("date date", ("2024-01-01",), (None,))
    assert filters.filter_date_range(df, None, day("2020-01-01")) is df
    assert (
        filters.filter_date_range(df, day("2020-01-01"), day("2020-01-02"), "other")
        is df
    )
    assert (
        filters.filter_date_range(df, datetime.date.min, datetime.date.max).count() == 1
    )
    assert_rows_equal(filters.snapshot_as_of(df, day("2023-12-31")), [])


def test_copies_column_is_not_used_as_weight_by_default(frame):
    df = frame("k int, copies int", (1, 3), (2, 0), (2, 1))
    assert_rows_equal(keyed.duplicate_rows(df, ["k"]), [(2, 0, 2), (2, 1, 2)])
    assert_rows_equal(keyed.duplicate_rows(df, ["k"], weight="copies"), [(1, 3, 3)])
    assert_rows_equal(keyed.upsert(df.limit(0), df.filter("k = 1"), ["k"]), [(1, 3)])
    assert_rows_equal(keyed.guarded_upsert(df.limit(0), df, ["k"])[0], [])


def test_clean_ids_reports_dropped_row_count(frame):
    observation = Observation()
    cleaned_df = filters.clean_ids(
        frame("id string", ("12.7",), ("n/a",), (None,)), ["id", "absent"], observation
    )
    assert_rows_equal(cleaned_df, [(12,)])
    assert observation.get == {"read": 3, "dropped": 2}


def test_range_join_balances_skewed_date_without_materializing_input(
    spark, frame, as_if_large
):
    day_offset = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 200).cast("int")
    )
    sales_df = spark.range(0, 6000, numPartitions=8).select(
        F.date_add(F.lit("2024-01-01"), day_offset).alias("date")
    )
    periods_df = frame("start_date date, end_date date", ("2024-01-01", "2024-12-31"))
    joined_df = intervals.range_join(periods_df, sales_df)
    assert "Range (0, 6000" in get_physical_plan(joined_df)
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 0.3 * 6000
