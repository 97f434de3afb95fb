"""Tests for execution planning: broadcasts, salting, scans and shuffles."""

import re
import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import StepsFailedError
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.lookups import JOIN_TYPES, Lookup, lookup_join
from tallyhouse.plans.workspace import get_shared_dir, new_work_dir
from tallyhouse.reporting import queries as reports
from tallyhouse.warehouse import direct
from tests.compare import assert_rows_equal, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return skewed rows (a third with key 0, a third null) and a lookup with a wider key type."""
    key = (
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") % 3 == 1, F.col("id") % 500)
        .cast("int")
    )
    df = spark.range(0, 6000, numPartitions=8).select("id", key.alias("key"))
    lookup_df = spark.range(600).select(
        F.nullif(F.col("id") % 300, F.lit(7)).alias("key"), "id"
    )
    return df, lookup_df.withColumnRenamed("id", "value")


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_matches_plain_join(skewed, either_size, how, nulls_match):
    df, lookup_df = skewed
    right_df = lookup_df.withColumnRenamed("key", "other")
    condition = F.expr("key <=> other" if nulls_match else "key = other")
    expected_df = df.join(right_df, condition, how).drop("other")
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how, nulls_match=nulls_match), expected_df
    )


@pytest.mark.parametrize("costly_rows", [False, True])
def test_hot_key_is_spread_across_partitions(skewed, as_if_large, costly_rows):
    df, lookup_df = skewed
    joined_df = lookup_join(df, lookup_df, ["key"], costly_rows=costly_rows)
    assert_rows_equal(joined_df, df.join(lookup_df, "key").select(*joined_df.columns))
    partition_ids_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .select("task")
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert partition_ids_df.distinct().count() > 1


def test_broadcast_depends_on_measured_bytes(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    assert Lookup(spark.range(100).withColumn("text", F.lit("x" * 10))).fits_broadcast
    assert not Lookup(
        spark.range(100).withColumn("text", F.lit("x" * 2000))
    ).fits_broadcast


def test_partial_deduplication_runs_before_single_shuffle(spark, small_dir):
    plan = get_physical_plan(direct.sales_by_category_region(spark, small_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "row_number(), 1, Partial" in plan
    assert "weather_condition" not in plan


def test_snapshot_date_filter_is_pushed_down(spark, small_dir):
    assert "EqualTo(date,2024-12-31)" in get_physical_plan(
        reports.stock_snapshot_as_of(spark, small_dir)
    )


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = new_work_dir(spark, "job")
    second_dir = new_work_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(get_shared_dir(spark))


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_shared_dir(SimpleNamespace(conf=conf, sparkContext=context))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_steps_run_concurrently_and_failures_are_isolated(spark):
    barrier = threading.Barrier(2, timeout=30)
    finished = []

    def failing_step():
        barrier.wait()
        raise OSError("disk full")

    with pytest.raises(StepsFailedError, match="disk full") as exc_info:
        run_concurrently(
            spark,
            {"bad": failing_step, "good": lambda: finished.append(barrier.wait())},
        )
    assert list(exc_info.value.failures) == ["bad"]
    assert finished
