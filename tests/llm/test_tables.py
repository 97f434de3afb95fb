"""Tests for the intermediate tables materialized between job steps."""

import pytest
from pyspark import TaskContext

from tallyhouse.llm.tables import STEP_SETTINGS, scratch, store
from tallyhouse.sources import files
from tests.compare import assert_rows_equal


def test_scratch_tolerates_task_retries_and_deletes_only_intermediate_tables(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    input_df = spark.range(100)
    with scratch(spark, "job") as materialize:
        intermediate_df = materialize(
            input_df.repartition("id").mapInArrow(
                fail_on_first_attempt, input_df.schema
            ),
            "rows",
        )
        intermediate_files = intermediate_df.inputFiles()
        result_df = store(intermediate_df, "result")
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )
    assert_rows_equal(result_df, input_df)


def test_failed_step_restores_session_config(spark):
    original_conf = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    with pytest.raises(Exception, match="broke off"):
        store(
            spark.range(1).selectExpr("int(raise_error('the job broke off')) AS id"),
            "result",
        )
    assert {name: spark.conf.get(name) for name in STEP_SETTINGS} == original_conf
