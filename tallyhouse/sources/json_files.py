"""JSON sources. Schemas are always explicit: inference would turn digit-only text into numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.payloads import parse_json_object
from tallyhouse.sources.formats import JSON
from tallyhouse.sources.published import Published


def parse_pages(
    pages_df: DataFrame, body_col: str, field: str, item_schema: str
) -> DataFrame:
    """Replace ``body_col`` with a ``readable`` flag and the ``items`` array parsed from ``field``.

    A response body is readable if it is one valid JSON object. ``items`` is null if the array is
    missing.
    """
    other_cols = [name for name in pages_df.columns if name != body_col]
    parsed_page = parse_json_object(
        body_col, f"struct<`{field}`: array<struct<{item_schema}>>>"
    )
    return pages_df.select(*other_cols, parsed_page.alias("_page")).select(
        *other_cols,
        F.col("_page").isNotNull().alias("readable"),
        F.col("_page")[field].alias("items"),
    )


def read_json_pages(
    spark: SparkSession, path: str, field: str, item_schema: str
) -> DataFrame:
    """Read response pages from ``path``, one per line, and explode them into one row per item."""
    return parse_pages(spark.read.text(path), "value", field, item_schema).select(
        F.inline("items")
    )


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str, *, arrays: bool = False
) -> DataFrame:
    """Read one JSON record per line or, with ``arrays``, one array of records per file."""
    return JSON.reader(spark).schema(schema).option("multiLine", arrays).load(path)


def round_trip_json_records(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``<path>/records`` with ``df`` as JSON and read it back with the same types."""
    table = Published(df.sparkSession, path, "records", file_format=JSON)
    table.replace(df)
    return table.read()
