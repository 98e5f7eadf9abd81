"""Record-level reports on how the change log affects the mirror snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from syncframe.entities import MIRROR_KEY, MIRROR_TABLE
from syncframe.operators import mirror_history
from syncframe.operators.frames import materialize
from syncframe.operators.joins import lookup_join
from syncframe.operators.mirror import get_change_outcomes, is_live
from syncframe.plans.inputs import (
    change_records,
    read_deletion_ids,
    open_store,
    open_tables,
    written,
)
from syncframe.sources.store import Store


def mirror_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each change record was inserted, merged or dropped, and why."""
    store = open_tables(spark, data_dir).store
    outcomes_df = get_change_outcomes(
        store.read_seed(MIRROR_TABLE), change_records(store)
    )
    record_date = col("last_modified_date").alias("record_date")
    return outcomes_df.select(
        "seq", "pos", *MIRROR_KEY, record_date, "held_date", "outcome"
    )


def mirror_version_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store every version of each record with its validity period (SCD Type 2)."""
    store = open_store(spark, data_dir, store_dir)
    return written(
        store,
        "mirror_history",
        mirror_history.build_version_history(*_read_inputs(store)),
    )


def mirror_property_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level feed of accepted changes, with old and new values."""
    return mirror_history.get_property_changes(
        *_read_inputs(open_tables(spark, data_dir).store)
    )


def mirror_property_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property of the final mirror with the request that last set it."""
    return mirror_history.build_property_lineage(
        *_read_inputs(open_tables(spark, data_dir).store)
    )


def mirror_lost_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties missing from the mirror because every change containing them was dropped."""
    return mirror_history.find_lost_properties(
        *_read_inputs(open_tables(spark, data_dir).store)
    )


def mirror_resurrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that undelete a record, explicitly or by omitting the flag (`by_omission`).

    A deletion does not update the modification date, so even a redelivered old change can undo it.
    `deleted_seq` is the request that last soft-deleted the record, or null if seeded as deleted.
    """
    store = open_tables(spark, data_dir).store
    mirror_df = store.read_seed(MIRROR_TABLE)
    return mirror_history.find_undeleted_records(
        mirror_df, change_records(store), read_deletion_ids(store)
    )


def deletion_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview deletions, classifying each requested id as flagged, already deleted or unknown."""
    tables = open_tables(spark, data_dir)
    deletions_df = materialize(
        read_deletion_ids(tables).select("seq", "pos", *MIRROR_KEY)
    )
    log_position = struct("seq", "pos")
    mirror_df = tables.read(MIRROR_TABLE).select(
        *MIRROR_KEY, is_live().alias("is_live")
    )
    first_deletions_df = deletions_df.groupBy(*MIRROR_KEY).agg(
        F.min(log_position).alias("first")
    )
    outcome = (
        when(isnull("first"), "unknown")
        .when(col("is_live") & (col("first") == log_position), "flagged")
        .otherwise("already_deleted")
    )
    joined_df = lookup_join(
        deletions_df, first_deletions_df.join(mirror_df, list(MIRROR_KEY)), MIRROR_KEY
    )
    return joined_df.select(*deletions_df.columns, outcome.alias("outcome"))


def _read_inputs(store: Store) -> tuple[DataFrame, DataFrame]:
    """Read the seed mirror snapshot and the change records with their properties."""
    changes_df = materialize(change_records(store, with_properties=True))
    return store.read_seed(MIRROR_TABLE), changes_df
