"""Field extraction from stored JSON objects, using the JVM parser wherever it is lossless."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    from_json,
    get,
    isnotnull,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from syncframe.functions.objects import Field, to_field_paths, split_json
from syncframe.operators.frames import with_pushdown_barrier

_TEXT = StringType()
# Matches the output for values Spark's parser reserializes: floats, -0, arrays and objects.
_RESERIALIZED_PATTERN = r'(?s)\A([\[{].*|0|-?\d+\.\d+(E-?\d+)?|"?-?Infinity"?)\z'
_SURROGATE_ESCAPE_PATTERN = r"\\u[dD][89a-fA-F]"


def with_json_fields(
    rows: DataFrame, column: str, fields: Sequence[Field]
) -> DataFrame:
    """Add `fields`: the given fields, as strings, from `column`, which must be a valid JSON object.

    Spark's parser preserves strings, booleans and integers exactly. An object falls back to
    Python only if Spark cannot parse it or might reformat one of the extracted values.
    """
    paths = to_field_paths(fields)
    options = {"columnNameOfCorruptRecord": "_unread"}
    parsed = from_json(
        column, _build_string_schema(paths).add("_unread", _TEXT), options
    )
    parsed_rows = with_pushdown_barrier(rows, struct(parsed.alias("_read")))
    jvm_values = array(*(reduce(Column.getField, path, col("_read")) for path in paths))
    needs_fallback = (
        isnotnull("_read._unread")
        | exists(jvm_values, lambda value: value.rlike(_RESERIALIZED_PATTERN))
        | (col(column).contains("\\u") & col(column).rlike(_SURROGATE_ESCAPE_PATTERN))
    )
    fallback_values = get(
        split_json(when(needs_fallback, col(column)), fields)["elements"], 0
    )["fields"]
    return with_pushdown_barrier(
        parsed_rows, struct(coalesce(fallback_values, jvm_values).alias("fields"))
    ).drop("_read")


def _build_string_schema(paths: Sequence[tuple[str, ...]]) -> StructType:
    """Build a nested schema with a string leaf field for each path."""
    schema = StructType()
    for name in dict.fromkeys(path[0] for path in paths):
        subpaths = [path[1:] for path in paths if path[0] == name]
        schema.add(name, _TEXT if () in subpaths else _build_string_schema(subpaths))
    return schema
