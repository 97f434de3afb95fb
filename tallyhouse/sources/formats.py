"""File formats with the read and write options needed for lossless round trips."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with matching read and write options."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.name).options(**self.read_options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.name).options(**self.write_options)


# Spark's text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With a sentinel that never occurs in the data, an unquoted empty field reads as null and "" as an
# empty string. U+FFFF is a reserved Unicode noncharacter.
_NULL_SENTINEL = "\uffffnull\uffff"

PARQUET = FileFormat("parquet")
CSV = FileFormat(
    "csv",
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
        "nullValue": _NULL_SENTINEL,
    },
    write_options={**_CSV_DIALECT, **_TIMESTAMP_OPTIONS},
)
JSON = FileFormat(
    "json", read_options={"mode": "FAILFAST"}, write_options=_TIMESTAMP_OPTIONS
)
