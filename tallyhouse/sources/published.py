"""Output for external tools: a plain directory at a fixed path containing exactly the current rows.

New files are written to a staging directory and swapped in by rename, so a failed build leaves the
published data unchanged::

    marts/sales_overview/month=2025-01-01/*.parquet      published data
    marts/_publishing/sales_overview/v000002/new/        staged build, until it is swapped in
    marts/_publishing/sales_overview/v000002/old/        files replaced by that build
    marts/_publishing/sales_overview/v000002/plan.json   written once the build is complete

The next write completes an interrupted swap. Replaced files are left to the owner's retention
policy. A directory is briefly missing between its two renames, and for longer on stores that
implement rename as a copy.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.sources.formats import PARQUET, FileFormat
from tallyhouse.sources.table import NULL_PARTITION, empty_dataframe


class Published:
    """A table published at ``<root>/<name>``. Concurrent writers are not supported.

    ``partition`` is the partition column. Its values must be dates or URL-encoded strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        partition: str | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.path = f"{root}/{name}"
        self._spark = spark
        self._builds = f"{root}/_publishing/{name}"
        self._partition = partition
        self._format = file_format

    def labels(self) -> list[str]:
        """Return the published partition values in order."""
        return self._labels_in(self.path)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all or the given partitions, using the types they were written with."""
        _, plan = self._last_build()
        if not plan:
            raise FileNotFoundError(f"nothing has been published as {self.path}")
        schema = StructType.fromJson(plan["schema"]).toNullable()
        paths = (
            [self.path]
            if partitions is None
            else [self.path + self._folder(x) for x in partitions]
        )
        if not paths:
            return empty_dataframe(self._spark, schema)
        reader = (
            self._format.reader(self._spark)
            .schema(schema)
            .option("basePath", self.path)
        )
        return reader.load(paths).to(schema)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        *,
        sorted_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> int:
        """Overwrite the table, or only the given ``partitions``, and return the written row count.

        Each file is sorted by the ``sorted_by`` columns. Empty partitions get a zero-row file so
        readers can still discover the schema. ``notes`` is metadata saved for the next writer.
        """
        self.resume()
        versions = files.list_dir(self._spark, self._builds)
        build_dir = (
            f"{self._builds}/v{int(versions[-1][1:]) + 1 if versions else 1:06d}"
        )
        partition_cols = [self._partition] if self._partition else []
        sorted_df = (
            df.sortWithinPartitions(*partition_cols, *sorted_by) if sorted_by else df
        )
        observation = Observation()
        observed_df = sorted_df.observe(observation, F.count("*").alias("rows"))
        self._format.writer(observed_df).save(
            f"{build_dir}/new", partitionBy=partition_cols or None
        )

        folders = [""]
        if partition_cols:
            staged = self._labels_in(f"{build_dir}/new")
            to_publish = (
                (staged or [NULL_PARTITION])
                if partitions is None
                else sorted({*partitions, *staged})
            )
            empty_df = empty_dataframe(self._spark, df.drop(*partition_cols).schema)
            for part in set(to_publish) - set(staged):
                self._format.writer(empty_df).save(
                    f"{build_dir}/new{self._folder(part)}"
                )
            if partitions is not None:
                folders = [self._folder(part) for part in to_publish]
        plan = {
            "schema": df.schema.jsonValue(),
            "folders": folders,
            "notes": notes or {},
        }
        files.write_text_atomic(self._spark, f"{build_dir}/plan.json", json.dumps(plan))
        self._swap(build_dir, folders)
        return observation.get["rows"]

    def resume(self) -> dict[str, Any]:
        """Complete the latest build's swap if it was interrupted, and return that build's notes."""
        build_dir, plan = self._last_build()
        if plan:
            self._swap(build_dir, plan["folders"])
        return plan.get("notes", {})

    def superseded_folders(self) -> list[str]:
        """Return older build directories. They and the files they replaced are safe to delete."""
        latest_dir, _ = self._last_build()
        build_dirs = [
            f"{self._builds}/{name}"
            for name in files.list_dir(self._spark, self._builds)
        ]
        return [build_dir for build_dir in build_dirs if build_dir < latest_dir]

    def _swap(self, build_dir: str, folders: Sequence[str]) -> None:
        for folder in folders:
            if files.exists(self._spark, f"{build_dir}/new{folder}"):
                if files.exists(self._spark, self.path + folder):
                    files.rename(
                        self._spark, self.path + folder, f"{build_dir}/old{folder}"
                    )
                files.rename(
                    self._spark, f"{build_dir}/new{folder}", self.path + folder
                )
        files.ensure_dir(self._spark, self.path)

    def _last_build(self) -> tuple[str, dict[str, Any]]:
        """Return the latest complete build's directory and plan, both empty if there is none."""
        for version in reversed(files.list_dir(self._spark, self._builds)):
            build_dir = f"{self._builds}/{version}"
            if files.exists(self._spark, f"{build_dir}/plan.json"):
                return build_dir, json.loads(
                    files.read_text(self._spark, f"{build_dir}/plan.json")
                )
        return "", {}

    def _folder(self, partition_value: str) -> str:
        return f"/{self._partition}={quote(partition_value, safe='+')}"

    def _labels_in(self, path: str) -> list[str]:
        prefix = f"{self._partition}="
        names = files.list_dir(self._spark, path)
        return [
            unquote(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]
