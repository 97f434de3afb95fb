"""A job's internal, versioned Parquet table with atomic overwrite, append and upsert.

Spark can't overwrite a directory that the same plan reads, and a failed overwrite leaves it empty.
Each write therefore goes to a new version directory and commits by adding a manifest that lists
the table's current data directories::

    orders/v000001/part=2024-12-01/*.parquet
    orders/v000001/part=2025-01-01/*.parquet
    orders/v000002/part=2025-01-01/*.parquet     an upsert that touched only January
    orders/v000002/_manifest.json                December from v000001, January from v000002

Readers use the latest manifest, so an interrupted write has no effect. Concurrent writers are not
supported. This module never deletes files; ``superseded_folders`` lists what is safe to delete.
Use ``Published`` for output that external tools read.
"""

import datetime
import json
import re
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyhouse.plans.workspace import materialize_with_metrics
from tallyhouse.sources import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MANIFEST = "_manifest.json"
# The manifest marks a write as committed, so Spark's _SUCCESS file isn't needed.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""


@dataclass(frozen=True)
class Manifest:
    """A table snapshot after a commit: its data directories by partition and its commit count."""

    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    version: str = ""
    writes: int = 0
    tag: str | None = None

    def folders_of(self, partitions: Iterable[str] | None = None) -> list[str]:
        selected = self.folders if partitions is None else sorted(set(partitions))
        return [folder for part in selected for folder in self.folders.get(part, [])]


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that Spark knows is empty, so it can optimize away joins and unions."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
    )


class Table:
    """A versioned Parquet table stored at ``path``.

    ``partition`` is a low-cardinality expression over the table's columns, such as a month. Its
    string value identifies a row's partition, and reads and upserts scan only the partitions they
    need. Rows are rebalanced by partition before writing, to avoid every task writing a small file
    to every partition.

    All write methods return the number of rows written.
    """

    def __init__(self, spark: SparkSession, path: str, partition: Column | None = None):
        self.spark = spark
        self.path = path
        self._partition = partition

    def manifest(self) -> Manifest:
        """Return the latest committed manifest, or an empty one if there are no commits."""
        for version in reversed(self._versions()):
            path = f"{self.path}/{version}/{_MANIFEST}"
            if files.exists(self.spark, path):
                return Manifest(**json.loads(files.read_text(self.spark, path)))
        return Manifest()

    def exists(self) -> bool:
        return self.manifest().writes > 0

    def partitions(self) -> list[str]:
        """Return the table's partition values in sorted order."""
        return sorted(self.manifest().folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``, one per partition directory."""
        if self._partition is None:
            return [_UNPARTITIONED]
        values_df = df.select(self._partition.alias(_PARTITION_COLUMN)).distinct()
        rows = values_df.select(F.col(_PARTITION_COLUMN).cast("string")).collect()
        return sorted({value or NULL_PARTITION for (value,) in rows})

    def read(
        self, partitions: Iterable[str] | None = None, as_of: Manifest | None = None
    ) -> DataFrame:
        """Read all or the given partitions from the latest snapshot or the ``as_of`` manifest.

        Later writes don't change the result.
        """
        manifest = as_of or self.manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(manifest.schema).toNullable()
        paths = [f"{self.path}/{folder}" for folder in manifest.folders_of(partitions)]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_months(self, start: datetime.date, end: datetime.date) -> DataFrame:
        """Read the months overlapping ``start`` through ``end`` from a month-partitioned table."""
        lower = start.replace(day=1).isoformat()
        upper = end.isoformat()
        return self.read(
            month for month in self.partitions() if lower <= month <= upper
        )

    def read_near(
        self, batch: DataFrame, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the existing rows in the partitions that ``batch`` maps to.

        Before the first write, return an empty DataFrame with ``schema`` (default: the batch's).
        """
        if not self.exists():
            return empty_dataframe(self.spark, schema or batch.schema)
        return self.read(self.partitions_of(batch))

    def replace(self, df: DataFrame, tag: str | None = None) -> int:
        """Overwrite the table atomically. ``tag`` identifies the writer in the manifest."""
        return self._write(df, kept={}, tag=tag)

    def append(self, df: DataFrame) -> int:
        """Append rows atomically without rewriting existing files."""
        return self._write(df, kept=self.manifest().folders)

    def replace_partitions(self, df: DataFrame, partitions: Iterable[str]) -> int:
        """Overwrite the given partitions with ``df``. Those that receive no rows become empty."""
        truncated = {part: [] for part in partitions}
        return self._write(df, kept=self.manifest().folders | truncated)

    def merge(
        self, batch: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> int:
        """Overwrite the partitions that ``batch`` maps to with ``merge_fn(existing, batch)``."""
        if not self.exists():
            return self.replace(
                merge_fn(empty_dataframe(self.spark, batch.schema), batch)
            )
        batch, metrics = materialize_with_metrics(batch, count=F.count("*"))
        if not metrics["count"]:
            return 0
        partitions = self.partitions_of(batch)
        return self.replace_partitions(
            merge_fn(self.read(partitions), batch), partitions
        )

    def superseded_folders(self) -> list[str]:
        """Return old, unreferenced version directories for the owner's retention policy to delete."""
        manifest = self.manifest()
        versions = self._versions()
        older_versions = (
            versions[: versions.index(manifest.version)] if manifest.writes else []
        )
        referenced = {folder.split("/")[0] for folder in manifest.folders_of()}
        return [
            f"{self.path}/{version}"
            for version in older_versions
            if version not in referenced
        ]

    def _versions(self) -> list[str]:
        names = files.list_dir(self.spark, self.path)
        return sorted(
            (n for n in names if re.fullmatch(r"v\d+", n)), key=lambda n: int(n[1:])
        )

    def _write(
        self, df: DataFrame, kept: dict[str, list[str]], tag: str | None = None
    ) -> int:
        """Write a new version and commit a manifest listing the ``kept`` and new directories."""
        base_manifest, schema = self.manifest(), df.schema
        if any(kept.values()):
            stored_schema = StructType.fromJson(base_manifest.schema).simpleString()
            if schema.simpleString() != stored_schema:
                raise ValueError(
                    f"{self.path} holds {stored_schema}, not {schema.simpleString()}"
                )

        version = (
            f"v{max((int(name[1:]) for name in self._versions()), default=0) + 1:06d}"
        )
        row_count = self._save(df, f"{self.path}/{version}")
        added = self._folders_in(version) if row_count else {}
        folders = kept | {
            part: [*kept.get(part, []), folder] for part, folder in added.items()
        }
        if self.manifest().version != base_manifest.version:
            raise RuntimeError(
                f"another job wrote to {self.path} meanwhile; run this one again"
            )
        manifest = Manifest(
            schema.jsonValue(), folders, version, base_manifest.writes + 1, tag
        )
        path = f"{self.path}/{version}/{_MANIFEST}"
        files.write_text_atomic(self.spark, path, json.dumps(asdict(manifest)))
        return row_count

    def _save(self, df: DataFrame, path: str) -> int:
        is_partitioned = self._partition is not None
        df = self._labelled(df) if is_partitioned else df
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
            path, partitionBy=[_PARTITION_COLUMN] if is_partitioned else None
        )
        return observation.get["rows"]

    def _labelled(self, df: DataFrame) -> DataFrame:
        df = df.select("*", self._partition.alias(_PARTITION_COLUMN))
        if isinstance(df.schema[_PARTITION_COLUMN].dataType, StringType):
            # Some file systems reject certain characters. Spark escapes the encoded value again.
            df = df.withColumn(_PARTITION_COLUMN, F.url_encode(_PARTITION_COLUMN))
        # Unlike repartition, rebalancing splits a large partition over many tasks.
        return df.hint("rebalance", _PARTITION_COLUMN)

    def _folders_in(self, version: str) -> dict[str, str]:
        if self._partition is None:
            return {_UNPARTITIONED: version}
        return {
            unquote_plus(
                unquote(name.removeprefix(f"{_PARTITION_COLUMN}="))
            ): f"{version}/{name}"
            for name in files.list_dir(self.spark, f"{self.path}/{version}")
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }
