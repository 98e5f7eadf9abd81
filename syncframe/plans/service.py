"""End-to-end service runs: concurrent pollers, mixed streams and outage recovery."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, zeroifnull

from syncframe.entities import (
    MIRROR_TABLE,
    ROW_ID,
    ROW_KEY,
    Entity,
    get_buffer_entities,
)
from syncframe.functions.names import mirror_namespace, mirror_target_table
from syncframe.jobs.batches import receipts
from syncframe.jobs.extract import serve_logged_polls
from syncframe.jobs.recovery import RecoveryLogs, recover
from syncframe.operators.frames import union_all
from syncframe.operators.joins import lookup_join
from syncframe.operators.mirror import MIRROR_VALUE_COLUMNS
from syncframe.plans.feedback import get_failure_outcomes
from syncframe.plans.inputs import (
    read_all_buffers,
    open_store,
    union_entities,
    read_log,
)
from syncframe.plans.streams import Feed
from syncframe.session import run_in_parallel
from syncframe.sources.store import Version
from syncframe.streaming.service import (
    INBOUND_LOGS,
    start_crm_request_stream,
    start_inbound_request_stream,
)


def concurrent_extract_claims(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
) -> DataFrame:
    """Serve all logged polls as concurrent requests, assigning each business key to only one.

    The buffers are processed by concurrent writers sharing one store. If another writer commits a
    claim or an edit to a buffer in the meantime, that buffer's polls are retried against the new
    state to avoid lost updates. Returns each poll's rows with their final stored status.
    """
    store = open_store(spark, data_dir, store_dir)
    entities = get_buffer_entities(sandbox)
    serve = partial(
        serve_logged_polls, poll_requests=store.read("poll_requests"), exclusive=True
    )
    run_in_parallel(spark, [partial(serve, store, entity) for entity in entities])
    version = store.latest()
    status_agg = F.min("sync_status").alias("stored_status")
    statuses = read_all_buffers(version, sandbox).groupBy(*ROW_KEY).agg(status_agg)
    return lookup_join(
        union_entities(entities, partial(receipts, version)), statuses, ROW_KEY
    ).select("seq", *ROW_KEY, "last_modified_date", "item_count", "stored_status")


def service_replay(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
) -> DataFrame:
    """Recover all tables and poll batches by replaying every log over the snapshot in time order.

    Returns the union of all recovered table and batch rows. `target` names the table, such as
    ``buffer.orders``, ``mirror.account`` or, with the poll's `poll_seq`, ``batch.orders``.
    """
    store = open_store(spark, data_dir, store_dir)
    logs = RecoveryLogs(
        read_log(store, "mirror_requests"),
        read_log(store, "webhook_requests"),
        read_log(store, "failure_reports"),
        store.read("delivery_acks"),
        store.read("poll_requests"),
    )
    recover(store, logs, sandbox)
    version = store.latest()

    def with_target_and_id(df: DataFrame, namespace: str) -> DataFrame:
        target = concat(lit(f"{namespace}."), "entity")
        return df.withColumns({"target": target, "row_id": col(ROW_ID).cast("string")})

    recovered = [
        with_target_and_id(read_all_buffers(version, sandbox), "buffer"),
        with_target_and_id(
            union_entities(get_buffer_entities(sandbox), partial(receipts, version)),
            "batch",
        ),
        version.read(MIRROR_TABLE).withColumns(
            {"target": mirror_target_table(), "row_id": col("id")}
        ),
    ]
    state_cols = ["sync_status", "last_modified_date", "last_synced_date", "is_deleted"]
    return union_all(recovered).select(
        "target", col("seq").alias("poll_seq"), "row_id", *state_cols
    )


def serve_both_environments(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    store_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Process production and sandbox polls and reports from the ``crm_requests`` landing log.

    Returns each buffer row's status with its `deliveries` and `reports` counts.
    """
    store = open_store(spark, data_dir, store_dir)
    requests = Feed(landing_dir).stream(store, "crm_requests")
    start_crm_request_stream(store, requests, every).awaitTermination()
    version = store.latest()

    def get_outcomes(sandbox: bool) -> DataFrame:
        delivered = union_entities(
            get_buffer_entities(sandbox), partial(receipts, version)
        )
        delivery_counts = delivered.groupBy(*ROW_KEY).count()
        return lookup_join(
            get_failure_outcomes(version, sandbox), delivery_counts, ROW_KEY
        ).select(
            lit(sandbox).alias("sandbox"),
            *ROW_KEY,
            "sync_status",
            zeroifnull("count").alias("deliveries"),
            "reports",
        )

    return union_all(map(get_outcomes, (False, True)))


def serve_inbound_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
    feed: Feed = Feed(),
) -> DataFrame:
    """Stream webhooks, failure reports and mirror requests together into the buffers and mirror.

    Returns the result of `read_current_rows`.
    """
    store = open_store(spark, data_dir, store_dir)
    streams = {log: feed.stream(store, log) for log in INBOUND_LOGS}
    start_inbound_request_stream(store, streams, feed.every, sandbox).awaitTermination()
    return read_current_rows(store.latest(), sandbox)


def read_current_rows(version: Version, sandbox: bool = False) -> DataFrame:
    """Read the keys and state of all buffer and mirror rows, labelled by `area` and `entity`."""

    def read_buffer_rows(entity: Entity) -> DataFrame:
        key = col(entity.key_column).cast("string").alias("record_key")
        state_cols = ["sync_status", "last_modified_date", "last_synced_date"]
        return version.read(entity.table).select(ROW_ID, "shop", key, *state_cols)

    buffers = union_entities(get_buffer_entities(sandbox), read_buffer_rows)
    mirror = version.read(MIRROR_TABLE).select(
        mirror_namespace().alias("area"),
        "entity",
        col("id").alias("record_key"),
        *MIRROR_VALUE_COLUMNS,
    )
    return union_all([buffers.select(lit("buffer").alias("area"), "*"), mirror])
