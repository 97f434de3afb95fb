"""A log of rejected rows shared across jobs."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import anti_join
from tallyhouse.plans.workspace import materialize
from tallyhouse.sources.formats import JSON
from tallyhouse.sources.table import Table

BATCHES_PER_PARTITION = 256


def batch_partition() -> Column:
    """Return an expression that partitions a table by ranges of ``batch_id``."""
    return F.call_function("div", F.col("batch_id"), F.lit(BATCHES_PER_PARTITION))


class RejectLog:
    """Rejected rows of any schema, stored as JSON with their job name and batch id.

    Each job has its own table under the log directory, so jobs can write concurrently without
    affecting each other's entries. Input rows must have a ``batch_id`` column.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def append(self, job_name: str, df: DataFrame) -> int:
        """Append ``df`` to the job's log, skipping batches that are already logged."""
        table = self._table(job_name)
        entries_df = _to_log_entries(job_name, df)
        if table.exists():
            entries_df = materialize(entries_df)
            entries_df = anti_join(
                entries_df, table.read_near(entries_df), ["batch_id"]
            )
        return table.append(entries_df)

    def withdraw(self, job_name: str, batches_df: DataFrame) -> None:
        """Remove the entries for the given batches so they can be logged again."""
        table = self._table(job_name)
        if table.exists():
            partitions = table.partitions_of(batches_df)
            table.replace_partitions(
                anti_join(table.read(partitions), batches_df, ["batch_id"]), partitions
            )

    def read(self, job_name: str, schema: str) -> DataFrame:
        """Read a job's entries as ``job``, ``batch_id`` and the columns in ``schema``."""
        entries_df = (
            self._table(job_name)
            .read()
            .withColumn("entry", F.from_json("entry", schema))
        )
        return entries_df.select("job", "batch_id", "entry.*")

    def _table(self, job_name: str) -> Table:
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", job_name, re.ASCII):
            raise ValueError(
                f"a job label must be usable as a folder name, unlike {job_name!r}"
            )
        return Table(self._spark, f"{self._path}/{job_name}", batch_partition())


def _to_log_entries(job_name: str, df: DataFrame) -> DataFrame:
    entry_json = F.to_json(
        F.struct(*df.drop("batch_id").columns), dict(JSON.write_options)
    )
    return df.select(
        F.lit(job_name).alias("job"),
        F.col("batch_id").cast("bigint"),
        entry_json.alias("entry"),
    )
