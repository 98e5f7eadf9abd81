"""Serialize rows as JSON documents for the CRM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import collect_list, concat_ws, sort_array, struct, to_json

# By default, Spark omits null fields, truncates to milliseconds and rejects long strings.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "maxStringLen": str(2**31 - 1),
}


def to_json_document(value: Column) -> Column:
    """Serialize a struct or an array of structs as compact JSON using `JSON_OPTIONS`."""
    return to_json(value, JSON_OPTIONS)


def concat_ordered(text: Column, rank: Column) -> Column:
    """Aggregate `text` values into a comma-separated string, ordered by `rank`."""
    ranked_values = collect_list(struct(rank.alias("rank"), text.alias("text")))
    return concat_ws(",", sort_array(ranked_values)["text"])
