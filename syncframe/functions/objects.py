"""Column expressions for JSON payloads and schemaless JSON objects.

Objects are stored and shuffled as strings, which is much cheaper than using map columns. Output
is *canonical JSON* (compact, with sorted keys and plain decimal numbers), so equal values
serialize to identical strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    create_map,
    lit,
    struct,
    substring,
    try_element_at,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from syncframe.functions import json_text
from syncframe.functions.json_text import JsonReader

cloudpickle.register_pickle_by_value(json_text)

# A top-level key or a path to a nested field.
Field = str | tuple[str, ...]

_TEXT = StringType()
_TEXTS = ArrayType(StringType())
_ELEMENT_SCHEMA = (
    StructType()
    .add("is_object", "boolean")
    .add("text", _TEXT)
    .add("fields", _TEXTS)
    .add("overflows", "boolean")
)
_SPLIT_SCHEMA = (
    StructType().add("shape", _TEXT).add("elements", ArrayType(_ELEMENT_SCHEMA))
)

_TYPE_BY_FIRST_CHARACTER = {
    '"': "string",
    "{": "object",
    "[": "array",
    "n": "null",
    "t": "boolean",
    "f": "boolean",
}


def split_json(
    text: Column | str, fields: Sequence[Field] = (), keep_text: Column | bool = False
) -> Column:
    """Parse strict JSON into ``struct<shape, elements>``, returning null for invalid input.

    `shape` is 'array', 'scalar' or 'object'; an object is treated as a single element. Each
    element has an `is_object` flag, the requested `fields` as strings in the given order, and its
    own `text` if `keep_text` is true. Strings are decoded; other values keep their raw JSON.
    `overflows` is true if the element contains a number out of range for canonical JSON.
    """
    return _apply_reader_udf(
        partial(JsonReader.split, paths=to_field_paths(fields)),
        _SPLIT_SCHEMA,
        text,
        lit(keep_text),
    )


def written_elements(text: Column | str) -> Column:
    """Return the raw text of each element, or null if the input is not a JSON array."""
    return _apply_reader_udf(JsonReader.written_elements, _TEXTS, text)


def json_to_map(text: Column | str) -> Column:
    """Convert a JSON object to a map of top-level keys to canonical JSON values."""
    return _apply_reader_udf(JsonReader.members, MapType(_TEXT, _TEXT), text)


def merge_properties(objects: Column | str) -> Column:
    """Shallow-merge an array of JSON objects, skipping missing entries.

    Later values fully overwrite earlier ones, even when the later value is JSON null.
    """
    return _apply_reader_udf(JsonReader.merged, _TEXT, objects)


def merge_cumulatively(objects: Column | str) -> Column:
    """Return the cumulative `merge_properties` result at each index of a JSON object array."""
    return _apply_reader_udf(JsonReader.merged_so_far, _TEXTS, objects, rows_at_once=64)


def normalize_json(text: Column | str) -> Column:
    """Convert a JSON object to canonical JSON."""
    return merge_properties(array(text))


def json_type(value: Column | str) -> Column:
    """Return the type of a canonical JSON value, such as 'string' or 'number'."""
    type_map = create_map(
        *(lit(x) for pair in _TYPE_BY_FIRST_CHARACTER.items() for x in pair)
    )
    return coalesce(try_element_at(type_map, substring(value, 1, 1)), lit("number"))


def to_field_paths(fields: Sequence[Field]) -> list[tuple[str, ...]]:
    return [(field,) if isinstance(field, str) else field for field in fields]


def _apply_reader_udf(
    method: Callable,
    return_type: DataType,
    *input_cols: Column | str,
    rows_at_once: int = 512,
) -> Column:
    """Apply a `JsonReader` method to each row using an Arrow UDF.

    Results can be much larger than the input, so they are returned to Spark in small batches.
    """
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def read_json(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parse_row = partial(method, JsonReader())
        for batch in batches:
            for start in range(0, len(batch), rows_at_once):
                columns = batch.slice(start, rows_at_once).flatten()
                values = (column.to_numpy(zero_copy_only=False) for column in columns)
                yield pa.array(list(map(parse_row, *values)), arrow_type)

    return read_json(struct(*input_cols))
