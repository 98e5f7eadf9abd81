"""Input readers, store helpers and the default as-of time shared by all plans."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from syncframe.entities import ROW_ID, Entity, get_buffer_entities
from syncframe.operators.frames import union_all
from syncframe.operators.requests import (
    check_failure_reports,
    check_mirror_requests,
    extract_deletion_ids,
    extract_failure_ids,
    mirror_rows,
)
from syncframe.session import new_scratch_dir
from syncframe.sources.snapshots import SCHEMAS, repartition_small_input
from syncframe.sources.store import Layout, Store, Version

# The default as-of time for plans is fixed so that runs are reproducible.
DEFAULT_AS_OF = datetime(2024, 1, 25, tzinfo=UTC)

SYNC_COLUMNS = (ROW_ID, "shop", "sync_status", "last_modified_date", "last_synced_date")


def open_tables(spark: SparkSession, data_dir: str) -> Version:
    """Open a snapshot directory, or a store's latest version, for reading."""
    latest = Store(spark, data_dir).latest()
    return latest if latest.number else Store(spark, data_dir, seed=data_dir).version(0)


def open_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> Store:
    """Open a writable store seeded from the snapshot, in a new scratch directory by default."""
    return Store(spark, store_dir or new_scratch_dir(spark, "store"), seed=data_dir)


def written(
    store: Store, table: str, rows: DataFrame, layout: Layout = None
) -> DataFrame:
    """Commit `rows` to the store as `table` and read the table back."""
    return store.commit(lambda txn: txn.write(table, rows, layout)).read(table)


def read_log(tables: Version | Store, log_table: str) -> DataFrame:
    """Read a request log, repartitioning it if needed so that parsing uses all cores."""
    return repartition_small_input(tables.read(log_table), "seq")


def change_records(tables: Version | Store, with_properties: bool = False) -> DataFrame:
    """Read the change records from all well-formed mirror upserts."""
    return mirror_rows(
        check_mirror_requests(read_log(tables, "mirror_requests"), with_properties)
    )


def read_deletion_ids(tables: Version | Store) -> DataFrame:
    """Read the ids from all well-formed mirror deletions."""
    return extract_deletion_ids(check_mirror_requests(tables.read("mirror_requests")))


def read_failure_ids(tables: Version | Store) -> DataFrame:
    """Read the entries from all well-formed failure reports."""
    return extract_failure_ids(
        check_failure_reports(read_log(tables, "failure_reports"))
    )


def get_declared_schemas() -> dict[Entity, StructType]:
    """Return each buffer's schema, for plans that validate webhooks without reading the buffers."""
    return {
        entity: StructType.fromDDL(SCHEMAS[entity.table])
        for entity in get_buffer_entities()
    }


def union_entities(
    entities: Sequence[Entity], get_entity_df: Callable[[Entity], DataFrame]
) -> DataFrame:
    """Union one DataFrame per entity, adding a leading `entity` column."""
    return union_all(
        get_entity_df(e).select(lit(e.name).alias("entity"), "*") for e in entities
    )


def read_all_buffers(tables: Version | Store, sandbox: bool = False) -> DataFrame:
    """Union the shared columns of the three buffers, adding an `entity` column."""
    entities = get_buffer_entities(sandbox)
    return union_entities(
        entities, lambda entity: tables.read(entity.table).select(*SYNC_COLUMNS)
    )
