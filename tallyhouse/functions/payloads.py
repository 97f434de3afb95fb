"""Parsers for JSON documents and delimited records stored in string columns."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions import ColumnOrName, evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: ColumnOrName, data_type: str) -> Column:
    """Parse JSON ``text`` as ``data_type`` (a struct or map type), wrapped in ``evaluate_once``.

    Return null unless the entire string is a single valid JSON object. A missing or mistyped field
    becomes null without affecting other fields. For duplicate keys, the last value is used.
    """
    # Spark stops parsing after the first value and ignores trailing content. Parsing the object as
    # the first of exactly two array elements ensures that nothing follows it.
    array_json = F.concat(F.lit("["), text, F.lit(",null]"))
    array_type = f"array<{data_type}>"
    # Variant parsing is fastest, but does not support duplicate keys or values over 128 MiB.
    parsed = F.coalesce(
        F.try_variant_get(F.try_parse_json(array_json), "$", array_type),
        _parse_large_json(array_json, array_type),
    )
    validated = F.filter(F.array(parsed), lambda values: F.size(values) == 2)
    return evaluate_once(F.get(F.flatten(validated), 0))


def split_delimited_record(record: ColumnOrName, separator: str) -> Column:
    """Split a single-line record into any number of fields, converting empty fields to null.

    Quoted fields may contain the separator, as well as quotes escaped by doubling.
    """
    escaped_sep = re.escape(separator)
    field_pattern = f'("(?:[^"]++|"")*+"|[^{escaped_sep}]*+){escaped_sep}'
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(separator)), F.lit(field_pattern), 1
    )
    return F.transform(raw_fields, _unquote)


def _parse_large_json(text: Column, data_type: str) -> Column:
    """Parse valid JSON of any size as ``data_type``, matching variant casting behavior."""
    # The parser misses syntax errors in values it converts, but detects them in values it skips.
    wrapped_json = F.concat(F.lit('{"skipped":'), text, F.lit(',"is_valid":true}'))
    is_valid = F.from_json(wrapped_json, "is_valid boolean", _STRICT_JSON_OPTIONS)[
        "is_valid"
    ]
    parsed = F.from_json(
        text, _with_string_values(DataType.fromDDL(data_type)), _STRICT_JSON_OPTIONS
    )
    return F.when(is_valid, parsed.try_cast(data_type))


def _with_string_values(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_string_values(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_values(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(StringType(), _with_string_values(data_type.valueType))
    return StringType()


def _unquote(raw: Column) -> Column:
    is_quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) > 1)
    unquoted = F.replace(
        raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(raw.isin("", '""'), None).when(is_quoted, unquoted).otherwise(raw)
