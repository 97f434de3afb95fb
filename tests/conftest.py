"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import lookups
from tallyhouse.plans.workspace import CHECKPOINT_SETTING
from tallyhouse.session import build_session
from tests import builders

# The tests run thousands of jobs that are too short to benefit from the optimising JIT compiler.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Multi-file copies of the small datasets with nulls, duplicates, skew and edge-case text."""
    dirty_dir = tmp_path_factory.mktemp("rough")
    builders.write_dirty_datasets(small_dir, dirty_dir)
    return str(dirty_dir)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and row tuples."""
    return lambda schema, *rows: builders.make_df(spark, schema, rows)


@pytest.fixture
def dataset(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a named raw dataset from dicts. Missing columns are null."""
    return lambda name, *rows: builders.dataset(spark, name, rows)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config for one test, restoring the original values afterwards."""
    original_conf: dict[str, str] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(
    configure: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force the large-data code paths by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(lookups, "TINY_LOOKUP_BYTES", 0)
    monkeypatch.setattr(lookups, "MIN_HOT_ROWS", 2)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
