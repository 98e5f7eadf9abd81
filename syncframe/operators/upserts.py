"""Upsert webhook records into a buffer."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, min_by, when

from syncframe.entities import PROVENANCE_COLUMNS, ROW_ID
from syncframe.functions.names import quoted
from syncframe.operators.frames import union_all
from syncframe.operators.joins import lookup_join, semi_join, rows_missing
from syncframe.operators.transitions import TOUCHED_COLUMN


def upsert_replace(
    buffer: DataFrame, records: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert `records` (`seq` and a `record` struct) into the buffer in `seq` order.

    A record overwrites all columns except the row id in every row with its business key, even
    with nulls and regardless of dates. It is inserted if its key has no match or contains a null.

    Only each key's first record (for the row id) and last record matter, so a single aggregation
    finds both. Their sequence numbers are stored in `PROVENANCE_COLUMNS`, which makes the result
    independent of how the records are batched and of the order in which batches are applied.
    """
    missing_columns = {
        name: lit(None).cast("bigint")
        for name in PROVENANCE_COLUMNS
        if name not in buffer.columns
    }
    buffer = buffer.drop(TOUCHED_COLUMN).withColumns(missing_columns)
    has_null_key = reduce(or_, (col("record")[name].isNull() for name in key))
    net_records = _compute_net_records(records.filter(~has_null_key), key)
    existing_rows = semi_join(
        buffer, net_records, key
    )  # Limits the keys shuffled for small batches.
    inserted = union_all(
        [
            rows_missing(net_records, existing_rows, key).select("_net.*"),
            records.filter(has_null_key).select(
                "record.*", *(col("seq").alias(name) for name in PROVENANCE_COLUMNS)
            ),
        ]
    )
    return union_all(
        [
            _replace_matched_rows(buffer, net_records, key),
            inserted.withColumn(TOUCHED_COLUMN, lit(True)),
        ]
    )


def _compute_net_records(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Reduce each key's records to `_net`, the result of upserting them into an empty table."""
    net_record = (
        max_by("record", "seq")
        .withField(ROW_ID, min_by(col("record")[ROW_ID], "seq"))
        .withField("first_seq", F.min("seq"))
        .withField("last_seq", F.max("seq"))
    )
    return records.groupBy(*(col("record")[name].alias(name) for name in key)).agg(
        net_record.alias("_net")
    )


def _replace_matched_rows(
    buffer: DataFrame, net_records: DataFrame, key: Sequence[str]
) -> DataFrame:
    incoming = col("_net")
    is_matched = incoming.isNotNull()
    is_newer = is_matched & (
        isnull("last_seq") | (incoming["last_seq"] > col("last_seq"))
    )
    is_earlier_insert = incoming["first_seq"] < col("first_seq")
    updates = {}
    for name in net_records.schema["_net"].dataType.names:
        should_update = is_earlier_insert if name in (ROW_ID, "first_seq") else is_newer
        updates[name] = when(should_update, incoming[name]).otherwise(col(quoted(name)))
    return (
        lookup_join(buffer, net_records, key)
        .withColumns(updates | {TOUCHED_COLUMN: is_matched})
        .drop("_net")
    )
