"""Entry points that run streaming jobs and return the resulting tables on termination.

By default, each job processes the logs available in the data directory; pass a `Feed` to
override this. A rerun with the same `store_dir` reads only the files added since the last run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from syncframe.entities import MIRROR_TABLE, ROW_ID, Entity, get_buffer_entities
from syncframe.jobs.batches import receipts
from syncframe.operators.mirror import MIRROR_COLUMNS
from syncframe.operators.selection import DELIVERY_ORDER, with_delivery_pos
from syncframe.plans.feedback import get_ack_outcomes, get_failure_outcomes
from syncframe.plans.inputs import open_store, union_entities
from syncframe.sources.landing import read_payloads
from syncframe.sources.snapshots import stream_snapshot
from syncframe.sources.store import Store, Version
from syncframe.streaming import monitors, sync


@dataclass(frozen=True)
class Feed:
    """Source and trigger settings for a request stream.

    Attributes:
        landing_dir: Directory where a gateway writes JSON Lines, with one subdirectory per log.
        every: Trigger interval, such as '1 minute'. If set, the job runs until it is stopped.
        files_per_batch: Maximum number of files per micro-batch; 0 means no limit.
    """

    landing_dir: str | None = None
    every: str | None = None
    files_per_batch: int = 0

    def stream(self, store: Store, log: str) -> DataFrame:
        if self.landing_dir is None:
            return stream_snapshot(store.spark, store.seed, log, self.files_per_batch)
        options = (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )
        # Use a glob pattern so the subdirectory need not exist until its first file arrives.
        pattern = f"{self.landing_dir}/{{{log}}}"
        return read_payloads(store.spark, pattern, log, streaming=True, **options)


def stream_mirror_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Apply a stream of upserts and deletes to the mirror."""
    store = open_store(spark, data_dir, store_dir)
    version = _run_stream(store, sync.follow_mirror_requests, feed, "mirror_requests")
    return version.read(MIRROR_TABLE).select(*MIRROR_COLUMNS)


def stream_failure_reports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
    feed: Feed = Feed(),
) -> DataFrame:
    """Escalate buffer row statuses from streamed failure reports, counting each exactly once."""
    store = open_store(spark, data_dir, store_dir)
    job = partial(sync.follow_failure_reports, sandbox=sandbox)
    return get_failure_outcomes(
        _run_stream(store, job, feed, "failure_reports"), sandbox
    )


def stream_acknowledge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
    feed: Feed = Feed(),
) -> DataFrame:
    """Mark buffer rows as synced from a stream of acks, which may be late or duplicated."""
    store = open_store(spark, data_dir, store_dir)
    job = partial(sync.follow_acks, sandbox=sandbox)
    return get_ack_outcomes(_run_stream(store, job, feed, "delivery_acks"), sandbox)


def stream_webhook_upserts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
    feed: Feed = Feed(),
) -> DataFrame:
    """Upsert a single webhook stream into all three buffers and return their sync state."""
    store = open_store(spark, data_dir, store_dir)
    job = partial(sync.follow_webhooks, sandbox=sandbox)
    version = _run_stream(store, job, feed, "webhook_requests")

    def read_sync_state(entity: Entity) -> DataFrame:
        key = col(entity.key_column).cast("string").alias("business_key")
        state_cols = [
            "sync_status",
            "last_modified_date",
            "last_synced_date",
            "last_seq",
        ]
        return version.read(entity.table).select(ROW_ID, "shop", key, *state_cols)

    return union_entities(get_buffer_entities(sandbox), read_sync_state)


def stream_extract_rows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
    feed: Feed = Feed(),
) -> DataFrame:
    """Serve a stream of customer and product polls and return the rows delivered to each."""
    store, (*entities, _) = open_store(spark, data_dir, store_dir), get_buffer_entities(
        sandbox
    )
    job = partial(sync.stream_extract, entities=entities)
    version = _run_stream(store, job, feed, "poll_requests")
    columns = ["seq", "sync_status", *DELIVERY_ORDER]
    delivered = union_entities(
        entities, lambda e: receipts(version, e).select(*columns)
    )
    ranked = with_delivery_pos(delivered, by=["seq"])
    return ranked.select("seq", "entity", "delivery_pos", ROW_ID, "sync_status")


def stream_extract_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
    feed: Feed = Feed(),
) -> DataFrame:
    """Serve a stream of budget-limited order polls and return the rows delivered to each."""
    store, (*_, orders) = open_store(spark, data_dir, store_dir), get_buffer_entities(
        sandbox
    )
    job = partial(sync.stream_extract, entities=[orders])
    version = _run_stream(store, job, feed, "poll_requests")
    return receipts(version, orders).select("seq", ROW_ID, "sync_status", "item_count")


def stream_request_rates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Monitor mirror traffic: requests, rejections, records and bytes per table and hour."""
    store = open_store(spark, data_dir, store_dir)
    version = _run_stream(store, monitors.track_request_rates, feed, "mirror_requests")
    return version.read(monitors.RATES_TABLE)


def stream_resent_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Detect duplicate failure reports that would escalate the same rows again."""
    store = open_store(spark, data_dir, store_dir)
    version = _run_stream(store, monitors.track_resends, feed, "failure_reports")
    return version.read(monitors.RESENDS_TABLE)


def stream_failure_recovery(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Match failure reports with acknowledgements to find failures resolved within a day."""
    store = open_store(spark, data_dir, store_dir)
    logs = ["failure_reports", "delivery_acks"]
    version = _run_stream(store, monitors.track_recoveries, feed, *logs)
    return version.read(monitors.RECOVERIES_TABLE)


def stream_mirror_edit_bursts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Group each mirror record's changes into bursts to detect sync loops and frequent updates."""
    store = open_store(spark, data_dir, store_dir)
    version = _run_stream(store, monitors.track_edit_bursts, feed, "mirror_requests")
    return version.read(monitors.BURSTS_TABLE)


def stream_mirror_staleness(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Track each mirror record's latest modification date and number of stale changes."""
    store = open_store(spark, data_dir, store_dir)
    version = _run_stream(store, monitors.track_staleness, feed, "mirror_requests")
    return version.read(monitors.STALENESS_TABLE)


def _run_stream(
    store: Store, job: Callable[..., StreamingQuery], feed: Feed, *logs: str
) -> Version:
    job(
        store, *(feed.stream(store, log) for log in logs), every=feed.every
    ).awaitTermination()
    return store.latest()
