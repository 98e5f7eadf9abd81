"""Plans that write mirror tables or tables derived from the change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from syncframe.entities import MIRROR_KEY, MIRROR_TABLE
from syncframe.functions.objects import normalize_json
from syncframe.functions.times import in_utc, instant
from syncframe.functions.values import as_flag, as_rounded_long, as_text
from syncframe.jobs.mirror import (
    ingest_mirror_requests,
    apply_deletions,
    apply_mirror_requests,
    mirror_layout,
    record_repairs,
    publish_tables,
    list_published_tables,
    read_published_table,
)
from syncframe.operators.frames import materialize, union_all
from syncframe.operators.mirror import (
    MIRROR_COLUMNS,
    MIRROR_VALUE_COLUMNS,
    is_live,
    compute_net_patches,
    rebuild_by_modified_date,
    replay_mirror,
    upsert_if_newer,
)
from syncframe.operators.properties import with_json_fields
from syncframe.operators.requests import (
    check_mirror_requests,
    extract_deletion_ids,
    mirror_rows,
)
from syncframe.plans.inputs import change_records, open_store, read_log, written
from syncframe.sources.snapshots import repartition_small_input
from syncframe.sources.store import Transaction, BucketSelection

WEEKLY_TIMESTAMPS = tuple(datetime(2024, 2, day, tzinfo=UTC) for day in (1, 8, 15))

# Maps each column of the typed accounts table to its property path and parser.
ACCOUNT_COLUMNS = {
    "account_name": ("Name", as_text),
    "email": ("Email__c", as_text),
    "parent_id": ("ParentId", as_text),
    "city": (("Address", "city"), as_text),
    "country": (("Address", "country"), as_text),
    "heroku_id": ("HerokuId__c", as_rounded_long),
    "points": ("Points__c", as_rounded_long),
    "opt_in": ("OptIn__c", as_flag),
}


def mirror_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert change records into the mirror, skipping those older than the stored record."""
    store = open_store(spark, data_dir, store_dir)
    upserts_df = read_log(store, "mirror_requests").filter(
        col("http_method") != "DELETE"
    )
    version = store.commit(partial(apply_mirror_requests, requests=upserts_df))
    return version.read(MIRROR_TABLE).select(*MIRROR_COLUMNS)


def mirror_delete(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Soft-delete the mirror records listed in deletion requests."""
    store = open_store(spark, data_dir, store_dir)
    version = store.commit(
        partial(apply_deletions, requests=store.read("mirror_requests"))
    )
    return version.read(MIRROR_TABLE).select(*MIRROR_COLUMNS)


def mirror_replay_with_deletes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recover the mirror by replaying all upserts and deletes on its snapshot in arrival order."""
    store = open_store(spark, data_dir, store_dir)
    step = partial(apply_mirror_requests, requests=read_log(store, "mirror_requests"))
    return store.commit(step).read(MIRROR_TABLE).select(*MIRROR_COLUMNS, "last_seq")


def mirror_rebuild_by_date(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the mirror in modification date order to correct for late-arriving changes."""
    store = open_store(spark, data_dir, store_dir)
    changes_df = materialize(change_records(store, with_properties=True))
    rebuilt_df = rebuild_by_modified_date(store.read_seed(MIRROR_TABLE), changes_df)
    return written(store, "mirror_rebuilt", rebuilt_df, mirror_layout())


def mirror_weekly_snapshots(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    moments: Sequence[datetime] = WEEKLY_TIMESTAMPS,
) -> DataFrame:
    """Store point-in-time mirror snapshots at `moments`, parsing and replaying the log once."""
    store, moments = open_store(spark, data_dir, store_dir), sorted(
        set(map(in_utc, moments))
    )
    snapshot_time = explode(array(*map(instant, moments)))
    is_before_snapshot = col("received_at") < col("as_of")
    requests_df = read_log(store, "mirror_requests").filter(
        col("received_at") < instant(moments[-1])
    )
    checked_df = materialize(
        check_mirror_requests(requests_df, with_properties=True).drop("body")
    )
    snapshots_df = replay_mirror(
        store.read_seed(MIRROR_TABLE).withColumn("as_of", snapshot_time),
        mirror_rows(checked_df)
        .withColumn("as_of", snapshot_time)
        .filter(is_before_snapshot),
        extract_deletion_ids(checked_df)
        .withColumn("as_of", snapshot_time)
        .filter(is_before_snapshot),
        key=["as_of", *MIRROR_KEY],
    )
    partition_value = coalesce(
        *(when(col("as_of") == m, f"{m:%Y%m%dT%H%M%SZ}") for m in moments)
    )
    output_df = snapshots_df.select("as_of", *MIRROR_COLUMNS)
    return written(store, "mirror_snapshots", output_df, {"snapshot": partition_value})


def mirror_refresh_sandbox(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the sandbox from production, preserving newer sandbox edits.

    Production rows are unchanged. Returns the sandbox rows with the `action` taken for each.
    """

    def refresh_sandbox(txn: Transaction) -> None:
        mirror_df = txn.read(MIRROR_TABLE)
        sandbox_df = mirror_df.filter("sandbox")
        production_df = mirror_df.filter(~col("sandbox"))
        merged_df = txn.attach(
            "actions", upsert_if_newer(sandbox_df, production_df, ["entity", "id"])
        )
        refreshed_df = merged_df.withColumn("sandbox", lit(True))
        updated_mirror_df = union_all(
            [production_df, refreshed_df.select(*MIRROR_COLUMNS)]
        )
        txn.write(
            MIRROR_TABLE,
            updated_mirror_df,
            mirror_layout(),
            BucketSelection(MIRROR_KEY),
        )
        record_repairs(
            txn, refreshed_df.filter(col("action").isin("inserted", "updated"))
        )

    return (
        open_store(spark, data_dir, store_dir).commit(refresh_sandbox).output("actions")
    )


def mirror_namespace_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the mirror as one table per environment and entity, and read each back by name."""
    store = open_store(spark, data_dir, store_dir)
    version = store.commit(lambda txn: publish_tables(txn, txn.read(MIRROR_TABLE)))

    def with_table_labels(df: DataFrame, namespace: str, entity: str) -> DataFrame:
        label_columns = lit(namespace).alias("namespace"), lit(entity).alias("entity")
        return df.select(*label_columns, "id", *MIRROR_VALUE_COLUMNS)

    table_dfs = [
        with_table_labels(read_published_table(version, *name), *name)
        for name in list_published_tables(version)
    ]
    return union_all(
        table_dfs or [with_table_labels(version.read(MIRROR_TABLE).limit(0), "", "")]
    )


def mirror_change_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse raw upsert bodies into a typed change table with one row per record."""
    store = open_store(spark, data_dir, store_dir)
    table = "mirror_changes"
    upserts_df = read_log(store, "mirror_requests").filter(
        col("http_method") != "DELETE"
    )

    def append_changes(txn: Transaction) -> None:
        changes_df = mirror_rows(
            ingest_mirror_requests(txn, upserts_df, f"{table}_journal")
        )
        normalized_df = changes_df.withColumn(
            "properties", normalize_json("properties")
        )
        txn.add(table, normalized_df.select("seq", "pos", *MIRROR_COLUMNS))

    return store.commit(append_changes).read(table)


def mirror_log_compaction(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compact the change log to one net patch per record, producing the same mirror state."""
    store = open_store(spark, data_dir, store_dir)
    changes_df = materialize(change_records(store, with_properties=True))
    patches_df = compute_net_patches(store.read_seed(MIRROR_TABLE), changes_df)
    return written(store, "mirror_compacted_log", patches_df)


def mirror_typed_accounts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the live production accounts as a typed table, counting values that fail to parse."""
    store = open_store(spark, data_dir, store_dir)
    is_live_production_account = (
        (col("entity") == "account") & ~col("sandbox") & is_live()
    )
    accounts_df = repartition_small_input(
        store.read(MIRROR_TABLE).filter(is_live_production_account), "id"
    )
    paths, parsers = zip(*ACCOUNT_COLUMNS.values())
    raw_values = [col("fields")[index] for index in range(len(paths))]
    parsed_values = [parse(raw) for parse, raw in zip(parsers, raw_values)]
    bad_field_count = sum(
        (raw.isNotNull() & parsed.isNull()).cast("int")
        for raw, parsed in zip(raw_values, parsed_values)
    )
    typed_df = with_json_fields(accounts_df, "properties", paths).select(
        "id",
        "last_modified_date",
        *(value.alias(name) for name, value in zip(ACCOUNT_COLUMNS, parsed_values)),
        bad_field_count.alias("bad_fields"),
    )
    return written(store, "typed_accounts", typed_df)
