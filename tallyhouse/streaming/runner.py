"""Run a job on each micro-batch of newly arrived files.

These jobs accept arbitrarily late data, so no watermark could bound Spark's state store. State is
kept in the stored tables instead, and the checkpoint only tracks which files have been processed.
Spark replays the last batch after an interruption, so every job is written to be idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.table import Table, empty_dataframe


class StreamJob(ABC):
    """Base class for jobs that update ``table`` as Parquet files for ``dataset`` arrive.

    A job's tables and checkpoint are stored under ``root`` and must be managed as a unit.
    """

    dataset: str
    table: Table | KeyedTable

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent to handle replays."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before its batches reach ``apply``. Defaults to a no-op."""
        return stream_df

    def read(self) -> DataFrame:
        """Read the current result."""
        return self.table.read()

    def start(
        self,
        landing_path: str,
        *,
        every: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start streaming the unprocessed files in ``landing_path``, a directory or glob.

        ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query stops once
        all available files are processed. ``max_files`` caps the number of files per micro-batch.
        """
        # By default Spark ignores files more than a week older than the newest one it has seen.
        reader = self.spark.readStream.schema(SCHEMAS[self.dataset]).option(
            "maxFileAge", "36500d"
        )
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            self.prepare(reader.parquet(landing_path))
            .writeStream.foreachBatch(lambda batch, _: self.apply(batch))
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing_path: str, *, max_files: int | None = None) -> DataFrame:
        """Process all available files and return the current result."""
        self.start(landing_path, max_files=max_files).awaitTermination()
        if not self.table.exists():
            self.apply(empty_dataframe(self.spark, SCHEMAS[self.dataset]))
        return self.read()
