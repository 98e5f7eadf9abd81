"""Apply the CRM's upsert and deletion requests to the mirror tables.

A separate *history* table holds every record and deletion, plus each row's state before its first
request. Both tables are bucketed by key, so a batch reads and writes only the buckets of its keys,
even if it arrives late and some keys have to be replayed from their initial state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit

from syncframe.entities import MIRROR_KEY, MIRROR_TABLE
from syncframe.functions.names import (
    folder_name,
    is_valid_table_name,
    mirror_target_table,
)
from syncframe.jobs.journal import ingest_requests, read_entries_since
from syncframe.operators.frames import save_measured, save_scratch, union_all
from syncframe.operators.joins import lookup_join, semi_join, rows_missing
from syncframe.operators.mirror import MIRROR_COLUMNS, replay_mirror, soft_delete
from syncframe.operators.requests import (
    check_mirror_requests,
    extract_deletion_ids,
    mirror_rows,
)
from syncframe.session import run_in_parallel
from syncframe.sources.store import Transaction, Layout, BucketSelection, Version

MIRROR_JOURNAL = "mirror_journal"
HISTORY_TABLE = "mirror_key_history"
REPAIRED_TABLE = "mirror_repaired_keys"
INVALID_ENTITY_TABLE = "mirror_misnamed"
NAMESPACES = ("mirror", "mirror_sandbox")

# Table marker indicating that all mirror properties are normalized JSON.
NORMAL = "normal"
# Values of the history table's `kind` column.
ORIGIN = "origin"
RECORD = "record"
DELETION = "deletion"


def mirror_layout() -> Layout:
    """Return a layout with one partition per environment and entity."""
    return {"table": folder_name(mirror_target_table())}


def ingest_mirror_requests(
    change: Transaction,
    requests: DataFrame,
    journal: str = MIRROR_JOURNAL,
    with_properties: bool = True,
) -> DataFrame:
    """Validate and journal new mirror requests, and return them."""
    return ingest_requests(
        change, journal, requests, lambda df: check_mirror_requests(df, with_properties)
    )


def apply_mirror_requests(change: Transaction, requests: DataFrame) -> None:
    """Apply new requests as if all requests so far had arrived in `seq` order.

    The first run rewrites the entire mirror with normalized JSON. A key with a later request already
    applied is replayed from its initial state, unless that would undo a repair (`record_repairs`).
    """
    new_entries = _to_history_entries(ingest_mirror_requests(change, requests))
    is_normalized = change.has(MIRROR_TABLE, NORMAL)
    buckets = (
        change.region(MIRROR_TABLE, new_entries, MIRROR_KEY)
        if is_normalized
        else BucketSelection(MIRROR_KEY)
    )
    initial_state = mirror = change.read(MIRROR_TABLE, buckets)
    entries = new_entries
    if (
        history := get_late_arrival_history(change, HISTORY_TABLE, new_entries, buckets)
    ) is not None:
        if change.has(REPAIRED_TABLE):
            history = rows_missing(
                history, change.read(REPAIRED_TABLE, buckets), MIRROR_KEY
            )
        initial_rows = (
            filter_by_kind(history, ORIGIN)
            .select(*MIRROR_COLUMNS)
            .dropDuplicates(list(MIRROR_KEY))
        )
        initial_state = save_scratch(
            union_all([rows_missing(mirror, history, MIRROR_KEY), initial_rows])
        )
        entries = union_all([new_entries, history])

    def write_mirror() -> None:
        records = filter_by_kind(entries, RECORD)
        deletions = filter_by_kind(entries, DELETION)
        updated_mirror = replay_mirror(
            initial_state, records, deletions, is_normal=is_normalized
        )
        change.write(MIRROR_TABLE, updated_mirror, mirror_layout(), buckets)
        change.mark(MIRROR_TABLE, NORMAL)

    run_in_parallel(
        change.store.spark,
        [write_mirror, partial(_append_history, change, mirror, new_entries)],
    )


def apply_deletions(change: Transaction, requests: DataFrame) -> None:
    """Apply only the deletions in `requests`, leaving all stored properties unchanged.

    If the store has already ingested upserts, the deletions are ordered among them by `seq`.
    """
    requests = requests.filter(col("http_method") == "DELETE")
    if change.has(MIRROR_TABLE, NORMAL):
        apply_mirror_requests(change, requests)
        return
    deletions = extract_deletion_ids(ingest_mirror_requests(change, requests))
    buckets = change.region(MIRROR_TABLE, deletions, MIRROR_KEY)
    mirror = _with_last_seq(change.read(MIRROR_TABLE, buckets))
    latest_deletions = deletions.groupBy(*MIRROR_KEY).agg(F.max("seq").alias("seq"))
    updated_mirror = lookup_join(
        soft_delete(mirror, latest_deletions), latest_deletions, MIRROR_KEY
    ).select(*MIRROR_COLUMNS, greatest("last_seq", "seq").alias("last_seq"))
    writes = [
        partial(change.write, MIRROR_TABLE, updated_mirror, mirror_layout(), buckets),
        partial(
            _append_history,
            change,
            mirror,
            latest_deletions.withColumn("kind", lit(DELETION)),
        ),
    ]
    run_in_parallel(change.store.spark, writes)


def record_repairs(change: Transaction, rows: DataFrame) -> None:
    """Record that these rows were modified by something other than a request.

    They can no longer be rebuilt from the history, so late requests apply to their current state.
    """
    change.put(REPAIRED_TABLE, rows.select(*MIRROR_KEY), MIRROR_KEY)


def filter_by_kind(history: DataFrame, kind: str) -> DataFrame:
    return history.filter(col("kind") == kind).drop("kind")


def get_late_arrival_history(
    version: Version, table: str, new_entries: DataFrame, region: BucketSelection
) -> DataFrame | None:
    """Return the full history of keys whose `new_entries` may be out of order, or None if there are none."""
    if not version.has(table):
        return None
    history = version.read(table, region)
    recent_keys = read_entries_since(history, new_entries).select(*MIRROR_KEY)
    late_keys, metrics = save_measured(
        semi_join(recent_keys, new_entries, MIRROR_KEY).distinct()
    )
    return (
        save_scratch(semi_join(history, late_keys, MIRROR_KEY))
        if metrics["rows"]
        else None
    )


def _to_history_entries(validated: DataFrame) -> DataFrame:
    rows_by_kind = {
        RECORD: mirror_rows(validated),
        DELETION: extract_deletion_ids(validated),
    }
    entries = union_all(
        rows.withColumn("kind", lit(kind)) for kind, rows in rows_by_kind.items()
    )
    return entries.select("kind", "seq", *MIRROR_COLUMNS)


def _append_history(change: Transaction, mirror: DataFrame, entries: DataFrame) -> None:
    unchanged = (
        _with_last_seq(mirror).filter(isnull("last_seq")).select(*MIRROR_COLUMNS)
    )
    initial_rows = semi_join(unchanged, entries, MIRROR_KEY).withColumn(
        "kind", lit(ORIGIN)
    )
    change.add(HISTORY_TABLE, union_all([entries, initial_rows]), key=MIRROR_KEY)


def _with_last_seq(mirror: DataFrame) -> DataFrame:
    if "last_seq" in mirror.columns:
        return mirror
    return mirror.withColumn("last_seq", lit(None).cast("long"))


def publish_tables(change: Transaction, mirror: DataFrame) -> None:
    """Store mirror rows as one table per environment and entity, such as ``mirror.account``.

    Rows whose entity is no valid table name are set aside in `MISNAMED_TABLE`.
    """
    is_valid = is_valid_table_name(col("entity"))
    change.write_each(
        mirror.filter(is_valid).select(*MIRROR_COLUMNS), mirror_target_table()
    )
    change.write(INVALID_ENTITY_TABLE, mirror.filter(~is_valid))


def list_published_tables(version: Version) -> list[tuple[str, str]]:
    """Return the namespace and entity of every table written by `publish_tables`."""
    name_parts = (name.partition(".") for name in sorted(version.tables))
    return [
        (namespace, entity)
        for namespace, _, entity in name_parts
        if namespace in NAMESPACES
    ]


def read_published_table(version: Version, namespace: str, entity: str) -> DataFrame:
    """Read one published table without listing or opening any other table's files."""
    if (namespace, entity) not in list_published_tables(version):
        raise LookupError(
            f"no table {entity!r} has been published in namespace {namespace!r}"
        )
    return version.read(f"{namespace}.{entity}").drop("sandbox", "entity")
