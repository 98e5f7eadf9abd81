"""Recovery of valid records from rejected requests, so one bad element does not discard the rest.

Each element is revalidated as a single-element array, using the checks for its request log. Rebuilt
requests therefore pass the same validation rules that rejected the originals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from syncframe.functions.documents import concat_ordered
from syncframe.operators.properties import with_json_fields


def validate_elements(
    rejected: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    id_field: str,
    key: Column,
) -> DataFrame:
    """Validate `parts`, returning one row per element with `pos`, `element`, `record_id`, `fault`.

    Valid elements get a 1-based `resend_no` that separates duplicates of a `key` within a request.
    `key` is an expression over the output of `validate`; null keys never count as duplicates.
    """
    request_columns = rejected.drop("parts", "reason", "body").columns
    element_requests = rejected.select(
        *request_columns, posexplode("parts").alias("pos", "element")
    ).withColumns(
        {"body": concat(lit("["), "element", lit("]")), "seq": struct("seq", "pos")}
    )
    is_valid = isnull("reason")
    json_object = when(col("element").startswith("{"), col("element"))
    derived_columns = {"seq": col("seq.seq"), "key": key, "object": json_object}
    # A request body is a single column value, so its size bounds each window partition.
    key_window = Window.partitionBy("seq", "key", is_valid).orderBy("pos")
    resend_no = when(
        is_valid, when(isnull("key"), 1).otherwise(row_number().over(key_window))
    )
    return with_json_fields(
        validate(element_requests).withColumns(derived_columns), "object", [id_field]
    ).select(
        *request_columns,
        "pos",
        "element",
        col("fields")[0].alias("record_id"),
        col("reason").alias("fault"),
        resend_no.alias("resend_no"),
    )


def rebuild_requests(elements: DataFrame) -> DataFrame:
    """Build one request per original request and `resend_no`, keeping valid elements verbatim."""
    request_columns = elements.drop("pos", "element", "record_id", "fault").columns
    body = concat(lit("["), concat_ordered(col("element"), col("pos")), lit("]"))
    return (
        elements.filter(isnull("fault"))
        .groupBy(*request_columns)
        .agg(body.alias("body"))
    )
