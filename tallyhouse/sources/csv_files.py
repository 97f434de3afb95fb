"""CSV readers and writers. Large files are read in parallel, and unclosed quotes are rejected."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.errors import MissingColumnsError
from tallyhouse.functions import evaluate_once
from tallyhouse.functions.payloads import split_delimited_record
from tallyhouse.operators.sets import union_by_name
from tallyhouse.sources import files
from tallyhouse.sources.csv_quotes import ensure_splittable
from tallyhouse.sources.formats import CSV

# Gzip files are not splittable, so cap the number of rows per file.
COMPRESSED_FILE_ROWS = 200_000
# At the default level, compression takes longer than the rest of the write.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Spark's CSV parser reads "1,5" as 15 and "2024" as a date, so cast these types explicitly.
_LOOSELY_PARSED = (DecimalType, DateType, TimestampNTZType)
_DATE_AND_CLOCK_TIME = r"\A *\d{4}-\d\d?-\d\d?([T ][\d:.]+)? *\z"


class HeaderScanResult(NamedTuple):
    """Rows of a schemaless file parsed with the target schema, and each column's inferred type."""

    rows: DataFrame
    inferred_types: dict[str, str]


def write_csv(
    rows: DataFrame, path: str, separator: str = ",", *, gzip: bool = False
) -> None:
    """Write a new directory of CSV files with headers, in a format that round-trips every value.

    With ``gzip``, files are compressed and capped in rows so large tables can be read in parallel.
    """
    writer = CSV.writer(rows).option("sep", separator)
    if gzip:
        writer = writer.options(**_GZIP, maxRecordsPerFile=COMPRESSED_FILE_ROWS)
    writer.save(path)


def read_csv_typed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV columns by position, skipping the header. Reading a malformed value fails the job.

    An unquoted empty field is null; a quoted one is an empty string.
    """
    return _load_strict(_build_reader(spark, path), path, StructType.fromDDL(schema))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with column names from the header and types inferred in a pass over the data.

    Empty fields are null, quoted or not. All files in a directory must have the same header.
    """
    return _build_header_reader(spark, path).option("inferSchema", True).load()


def read_csv_by_header(spark: SparkSession, path: str, target: str) -> HeaderScanResult:
    """Read schemaless CSV into the ``target`` schema, matching columns by header name.

    Types are inferred from all values, returned, and used to reject text in non-string columns.
    Values are then parsed directly into the target types, because casting from an inferred type
    would lose leading zeros and decimal precision and apply a time zone to naive timestamps.
    """
    target_schema = StructType.fromDDL(target)
    reader = _build_header_reader(spark, path)
    inferred_df = reader.option("inferSchema", True).load()
    if missing_cols := [
        name for name in target_schema.names if name not in inferred_df.columns
    ]:
        raise MissingColumnsError(path, missing_cols)
    if extra_cols := [
        name for name in inferred_df.columns if name not in target_schema.names
    ]:
        raise ValueError(
            f"{path} has columns that its target lacks: {', '.join(extra_cols)}"
        )
    for field in target_schema:
        is_string = inferred_df.schema[field.name].dataType == StringType()
        if is_string and field.dataType != StringType():
            is_malformed = (
                F.col(field.name).isNotNull() & _try_cast_field(field).isNull()
            )
            if invalid_row := inferred_df.filter(is_malformed).first():
                raise ValueError(
                    f"{path}: {field.name} holds the text {invalid_row[field.name]!r}"
                )
    read_schema = StructType([target_schema[name] for name in inferred_df.columns])
    typed_df = _load_strict(reader, path, read_schema)
    return HeaderScanResult(
        typed_df.select(*target_schema.names), dict(inferred_df.dtypes)
    )


def read_csv_delimited(
    spark: SparkSession, paths: Sequence[str], separator: str = ";"
) -> DataFrame:
    """Union reports with different schemas by column name, reading all values as strings.

    Each path is a file, or a directory of files with the same header, with one record per line.
    """
    return union_by_name(
        _build_header_reader(spark, path).option("sep", separator).load()
        for path in paths
    )


def parse_reports(
    reports_df: DataFrame, body: str, schema: str, separator: str = ";"
) -> DataFrame:
    """Parse each report in the ``body`` column (a header, then one record per line) into rows.

    Columns are resolved against each report's own header. Missing columns, empty fields and values
    that cannot be cast become null. The other columns of ``reports_df`` are preserved.
    """
    passthrough_cols = [name for name in reports_df.columns if name != body]
    header = F.regexp_extract(body, r"\A\uFEFF?[\r\n]*([^\r\n]*)", 1)
    lines = F.array_remove(F.split(body, r"\r?\n"), "")
    target_schema = StructType.fromDDL(schema)
    positions = [
        F.array_position("_names", name).cast("int") - 1 for name in target_schema.names
    ]
    records_df = (
        reports_df.withColumn("_names", split_delimited_record(header, separator))
        .withColumn("_positions", F.array(*positions))
        .select(
            *passthrough_cols,
            "_positions",
            F.posexplode(lines).alias("_line_no", "_line"),
        )
        .filter(F.col("_line_no") > 0)
        .withColumn(
            "_fields", evaluate_once(split_delimited_record("_line", separator))
        )
    )
    typed_cols = [
        F.get("_fields", F.get("_positions", i))
        .try_cast(field.dataType)
        .alias(field.name)
        for i, field in enumerate(target_schema)
    ]
    return records_df.select(*passthrough_cols, *typed_cols)


def _load_strict(reader: DataFrameReader, path: str, schema: StructType) -> DataFrame:
    fields_to_cast = [
        field for field in schema if isinstance(field.dataType, _LOOSELY_PARSED)
    ]
    read_fields = [
        StructField(f.name, StringType()) if f in fields_to_cast else f for f in schema
    ]

    def cast_or_raise(field: StructField) -> Column:
        error = F.raise_error(
            F.concat(F.lit(f"{path}: malformed {field.name}: "), field.name)
        )
        return F.when(
            F.isnotnull(field.name), F.coalesce(_try_cast_field(field), error)
        )

    df = reader.schema(StructType(read_fields)).load()
    return df.withColumns(
        {field.name: cast_or_raise(field) for field in fields_to_cast}
    )


def _try_cast_field(field: StructField) -> Column:
    """Cast the field's string column to its declared type, returning null for malformed values."""
    raw_value = F.col(field.name)
    if isinstance(field.dataType, (DateType, TimestampNTZType)):
        raw_value = F.when(raw_value.rlike(_DATE_AND_CLOCK_TIME), raw_value)
    return raw_value.try_cast(field.dataType)


def _build_reader(spark: SparkSession, path: str) -> DataFrameReader:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no CSV input at {path}")
    read_spec = ensure_splittable(spark, path)
    return CSV.reader(spark).options(path=read_spec.path, **read_spec.options)


def _build_header_reader(spark: SparkSession, path: str) -> DataFrameReader:
    return _build_reader(spark, path).options(nullValue="", enforceSchema=False)
