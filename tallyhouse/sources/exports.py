"""Export CSV reports and dated snapshots as plain directories for users and downstream systems."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import drop_timezone
from tallyhouse.sources.formats import CSV
from tallyhouse.sources.published import Published

REPORT = "report"
SNAPSHOTS = "snapshots"


def export_csv_report(
    df: DataFrame, path: str, columns: Sequence[str] | None = None, zone: str = "UTC"
) -> int:
    """Overwrite the CSV files in ``<path>/report``, with timestamps as local times in ``zone``."""
    report_df = drop_timezone(df.select(*(columns or df.columns)), zone)
    return Published(df.sparkSession, path, REPORT, file_format=CSV).replace(report_df)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the current report at ``path`` using the schema it was written with."""
    return Published(spark, path, REPORT, file_format=CSV).read()


def snapshot_table(spark: SparkSession, path: str) -> Published:
    """Return the table at ``<path>/snapshots``, partitioned by ``snapshot_date``."""
    return Published(spark, path, SNAPSHOTS, partition="snapshot_date")


def export_snapshot(df: DataFrame, path: str, run_date: datetime.date) -> int:
    """Write the ``run_date`` snapshot, overwriting only that partition, even if ``df`` is empty."""
    snapshot_df = df.select(F.lit(run_date).alias("snapshot_date"), "*")
    return snapshot_table(df.sparkSession, path).replace(
        snapshot_df, [run_date.isoformat()]
    )
