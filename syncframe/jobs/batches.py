"""Read and write delivered batches as JSON Lines. Reading files by name gives delivery order.

Each line holds one row, or one order with all its items. A single poll's batch is an output of
its commit. Batches for logged polls are stored per buffer, partitioned by poll.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit, regexp_extract, zeroifnull

from syncframe.entities import Entity
from syncframe.operators.nesting import document_of, get_document_schema
from syncframe.operators.selection import sort_for_delivery
from syncframe.sources.store import Transaction, Layout, Version

BATCH_OUTPUT = "batch"
# Identifies the logged poll that a row belongs to.
POLL_COLUMN = "_poll"

RECEIPT_SCHEMA = """
    seq bigint, heroku_id bigint, sync_status string, last_modified_date timestamp,
    last_synced_date timestamp, item_count bigint"""


def write_documents(
    change: Transaction,
    rows: DataFrame,
    name: str = BATCH_OUTPUT,
    layout: Layout = None,
) -> None:
    """Attach rows to the commit as JSON documents, including null fields."""
    change.attach(
        name,
        *_prepare_batch_output(rows, layout or {}),
        json_of=get_document_schema(rows),
    )


def batches_table(entity: Entity) -> str:
    return f"{entity.table}_batches"


def write_batches(
    change: Transaction, entity: Entity, rows: DataFrame, polls: Iterable[int]
) -> None:
    """Write the batches for `polls` in a single pass, partitioned by `POLL_COLUMN`."""
    batch_output = _prepare_batch_output(rows, {"poll": col(POLL_COLUMN)})
    change.add(
        batches_table(entity),
        *batch_output,
        json_of=get_document_schema(rows.drop(POLL_COLUMN)),
    )
    change.list_subfolders(batches_table(entity), [f"poll={seq}" for seq in polls])


def get_batch_paths(version: Version, entity: Entity) -> dict[int, str]:
    """Return the batch directory for each logged poll that has been served, keyed by `seq`."""
    return {
        int(path.rpartition("=")[2]): path
        for path in version.paths(batches_table(entity))
    }


def read_batches(version: Version, entity: Entity) -> DataFrame:
    """Read the documents delivered to all logged polls in one scan, adding `POLL_COLUMN`."""
    seq = regexp_extract("_metadata.file_path", r"/poll=(-?\d+)/[^/]*\z", 1)
    return version.read(batches_table(entity)).withColumn(POLL_COLUMN, seq.cast("long"))


def receipts(version: Version, entity: Entity) -> DataFrame:
    """Return one `RECEIPT_SCHEMA` record for each row delivered to a logged poll."""
    empty_df = version.store.spark.createDataFrame([], RECEIPT_SCHEMA)
    if not version.has(batches_table(entity)):
        return empty_df
    documents_df = read_batches(version, entity)
    item_count = (
        zeroifnull(array_size("items")) if "items" in documents_df.columns else lit(0)
    )
    receipts_df = documents_df.withColumns(
        {"seq": col(POLL_COLUMN), "item_count": item_count.cast("long")}
    )
    return receipts_df.select(*empty_df.columns)


def _prepare_batch_output(rows: DataFrame, layout: Layout) -> tuple[DataFrame, Layout]:
    """Return documents in delivery order with partition columns, and a layout on those columns."""
    partition_cols = [expr.alias(name) for name, expr in layout.items()]
    document = document_of(rows.drop(POLL_COLUMN)).alias("document")
    documents_df = sort_for_delivery(rows, layout.values()).select(
        document, *partition_cols
    )
    return documents_df, {name: col(name) for name in layout}
