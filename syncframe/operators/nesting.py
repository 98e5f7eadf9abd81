"""Parent-child joins and nesting (e.g. orders and line items), and JSON serialization of rows.

`join_keys` maps each parent column to the child column it is joined on.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_replace,
    shiftright,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from syncframe.entities import ITEM_JOIN_KEYS, PROVENANCE_COLUMNS
from syncframe.functions.documents import concat_ordered, to_json_document
from syncframe.functions.names import quoted
from syncframe.functions.times import floor_div
from syncframe.operators.joins import lookup_join, semi_join
from syncframe.operators.selection import with_delivery_pos

JoinKeyMapping = Mapping[str, str]

# Struct column added by `nest_children`, holding the `count` and `json` of a parent's children.
NESTED_COLUMN = "_nested"
# Children are serialized in blocks whose ids differ only in this many low-order bits.
BLOCK_BITS = 14


def filter_children(
    parents: DataFrame, children: DataFrame, join_keys: JoinKeyMapping = ITEM_JOIN_KEYS
) -> DataFrame:
    """Return the children that have a matching row in `parents`."""
    keys = parents.select(
        *(col(parent).alias(child) for parent, child in join_keys.items())
    )
    return semi_join(children, keys, keys.columns)


def with_child_aggregates(
    parents: DataFrame,
    children: DataFrame,
    join_keys: JoinKeyMapping = ITEM_JOIN_KEYS,
    **aggregates: Column,
) -> DataFrame:
    """Add aggregates over each parent's children; they are null for a parent with no children.

    Children are aggregated before the join, so duplicate parent keys do not cause fan-out.
    """
    child_aggregates = children.groupBy(*_parent_key_columns(join_keys)).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return lookup_join(parents, child_aggregates, list(join_keys))


def with_parent_weights(
    parents: DataFrame, children: DataFrame, join_keys: JoinKeyMapping = ITEM_JOIN_KEYS
) -> DataFrame:
    """Add `weight`: the number of children plus one for the parent."""
    with_counts = with_child_aggregates(
        parents, children, join_keys, weight=count(lit(1)) + 1
    )
    return with_counts.withColumn("weight", coalesce("weight", lit(1)))


def join_children(
    parents: DataFrame, children: DataFrame, join_keys: JoinKeyMapping = ITEM_JOIN_KEYS
) -> DataFrame:
    """Left-join parents to children, with each child as an `item` struct (null if unmatched)."""
    joined = parents.join(_key_by_parent(children, join_keys), list(join_keys), "left")
    return joined.select(*map(quoted, parents.columns), "item")


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    join_keys: JoinKeyMapping = ITEM_JOIN_KEYS,
    order_by: str = "id",
) -> DataFrame:
    """Add `NESTED_COLUMN`, with each parent's full child rows as a JSON array (null if none).

    Blocks of consecutive children are sorted and serialized separately, which spreads a large
    parent across many tasks. The final task only concatenates the serialized blocks.
    """
    sort_key = col(order_by)
    blocks = children.groupBy(
        *join_keys.values(), shiftright(sort_key, BLOCK_BITS).alias("_block")
    ).agg(
        count(lit(1)).alias("_count"),
        concat_ordered(document_of(children), sort_key).alias("_text"),
    )
    json_array = concat(lit("["), concat_ordered(col("_text"), col("_block")), lit("]"))
    nested = struct(F.sum("_count").alias("count"), json_array.alias("json"))
    metadata = {"child": get_document_schema(children).json()}
    with_nested = with_child_aggregates(
        parents, blocks, join_keys, **{NESTED_COLUMN: nested}
    )
    return with_nested.withMetadata(NESTED_COLUMN, metadata)


def document_of(rows: DataFrame) -> Column:
    """Serialize each row as a JSON document, excluding the provenance columns.

    Children from `nest_children` are appended as the last field, ``items``.
    """
    document = to_json_document(
        struct(*map(quoted, rows.drop(*PROVENANCE_COLUMNS, NESTED_COLUMN).columns))
    )
    if NESTED_COLUMN not in rows.columns:
        return document
    items = coalesce(col(NESTED_COLUMN)["json"], lit("null"))
    return concat(regexp_replace(document, r"\}\z", ',"items":'), items, lit("}"))


def get_document_schema(rows: DataFrame) -> StructType:
    """Return the schema for parsing the JSON produced by `document_of`."""
    schema = StructType(list(rows.drop(*PROVENANCE_COLUMNS, NESTED_COLUMN).schema))
    if NESTED_COLUMN not in rows.columns:
        return schema
    child_schema = StructType.fromJson(
        json.loads(rows.schema[NESTED_COLUMN].metadata["child"])
    )
    return schema.add("items", ArrayType(child_schema))


def build_json_batches(rows: DataFrame, size: int, by: Sequence[str] = ()) -> DataFrame:
    """Batch each group, in delivery order, into JSON arrays of up to `size` documents.

    Returns the `by` columns, a 1-based `batch_no`, `row_count` and `body`.
    """
    if size < 1:
        raise ValueError(f"a batch must hold at least one row, got {size!r}")
    position = col("delivery_pos")
    documents = concat_ordered(document_of(rows), position)
    return (
        with_delivery_pos(rows, by)
        .groupBy(*by, (floor_div(position - 1, size) + 1).alias("batch_no"))
        .agg(
            count(lit(1)).alias("row_count"),
            concat(lit("["), documents, lit("]")).alias("body"),
        )
    )


def _key_by_parent(children: DataFrame, join_keys: JoinKeyMapping) -> DataFrame:
    return children.select(*_parent_key_columns(join_keys), struct("*").alias("item"))


def _parent_key_columns(join_keys: JoinKeyMapping) -> list[Column]:
    return [col(child).alias(parent) for parent, child in join_keys.items()]
