"""Detect CSV record boundaries from quote parity.

Quotes in a value are escaped by doubling, so a line ends inside a value if and only if the running
quote count is odd. Counting quotes needs no parser and can run in parallel within a file.
"""

from typing import NamedTuple

from pyspark.sql import Column, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.errors import MalformedFileError
from tallyhouse.plans.lookups import Lookup, lookup_join
from tallyhouse.plans.workspace import new_work_dir


class CsvReadSpec(NamedTuple):
    """The path and additional reader options for a CSV input."""

    path: str
    options: dict[str, bool]


def ensure_splittable(spark: SparkSession, path: str) -> CsvReadSpec:
    """Validate quoting in the files at ``path`` and ensure large files can be read in parallel.

    Spark can only split files without multiline values, so large files that have them are split
    beforehand. Raises ``MalformedFileError`` on an unclosed quote, which would make a parser read
    the rest of the file as one value.
    """
    unbalanced_df = spark.read.text(path).filter(_has_unbalanced_quotes())
    counts_df = unbalanced_df.groupBy(
        "_metadata.file_path", "_metadata.file_size"
    ).count()
    path_if_malformed = F.when(F.col("count") % 2 == 1, F.col("file_path"))
    malformed_path, max_file_size = counts_df.agg(
        F.min(path_if_malformed), F.max("file_size")
    ).first()
    if malformed_path:
        raise MalformedFileError(
            f"{malformed_path} is malformed: a quote is never closed"
        )
    if (
        max_file_size or 0
    ) > spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes():
        splits_dir = _split_at_record_boundaries(spark, path)
        return CsvReadSpec(splits_dir, {"multiLine": True, "recursiveFileLookup": True})
    return CsvReadSpec(path, {"multiLine": max_file_size is not None})


def _has_unbalanced_quotes() -> Column:
    """Return a boolean column that is true for lines with an odd number of quotes."""
    return (
        F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    ) % 2 == 1


def _split_at_record_boundaries(spark: SparkSession, path: str) -> str:
    """Write each file block to its own file, with the header, and return the output directory.

    If a block starts inside a quoted value, the rest of that record goes to the previous split.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    file_window = Window.partitionBy("file").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    unbalanced_count = F.col("uneven")
    closing_line = F.col("closing")
    starts_in_quotes = F.col("is_inside")
    last_split_start = F.last(
        F.when(~starts_in_quotes | (unbalanced_count > 0), F.col("block")),
        ignorenulls=True,
    )
    block_lookup = Lookup(
        lines_df.groupBy("file", "block")
        .agg(
            F.count_if(_has_unbalanced_quotes()).alias("uneven"),
            F.min(F.when(_has_unbalanced_quotes(), F.col("line"))).alias("closing"),
            F.min_by("value", "line").alias("header"),
        )
        .withColumn(
            "is_inside",
            F.coalesce(F.sum(unbalanced_count).over(preceding_window), F.lit(0)) % 2
            == 1,
        )
        .withColumns(
            {
                "previous": last_split_start.over(preceding_window),
                "header": F.first("header").over(file_window),
            }
        )
    )
    is_continuation = starts_in_quotes & (
        closing_line.isNull() | (F.col("line") <= closing_line)
    )
    split_id = F.when(is_continuation, F.col("previous")).otherwise(F.col("block"))
    assigned_df = lookup_join(lines_df, block_lookup, ["file", "block"]).select(
        *lines_df.columns, split_id.alias("piece")
    )
    headers_df = block_lookup.rows.filter("block > 0").select(
        "file", F.lit(-1), F.lit(-1), "header", "block"
    )

    splits_dir = new_work_dir(spark, "csv-pieces")
    splits_df = assigned_df.union(headers_df).withColumn(
        "piece", F.concat_ws("-", F.md5("file"), "piece")
    )
    sorted_df = splits_df.repartition("piece").sortWithinPartitions(
        "piece", "block", "line"
    )
    sorted_df.select("value", "piece").write.partitionBy("piece").text(splits_dir)
    return splits_dir
