"""Streaming versions of the sync jobs.

These jobs do not use watermarks: staleness is determined per row, with no limit on lateness.
Each passes the trigger interval `every` to `runner.start_batch_query` and returns the running query.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from syncframe.entities import Entity, get_buffer_entities, buffer_table
from syncframe.jobs.extract import serve_logged_polls
from syncframe.jobs.feedback import apply_acks, apply_failure_reports
from syncframe.jobs.mirror import apply_mirror_requests
from syncframe.jobs.webhooks import apply_webhooks
from syncframe.session import run_in_parallel
from syncframe.sources.store import Transaction, Store
from syncframe.streaming.runner import start_batch_query


def follow_mirror_requests(
    store: Store, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of upserts and deletes to the mirror, handling out-of-order arrivals."""
    return start_batch_query(
        store, "mirror_requests", requests, apply_mirror_requests, every
    )


def follow_webhooks(
    store: Store, requests: DataFrame, every: str | None = None, sandbox: bool = False
) -> StreamingQuery:
    """Update the three buffer tables from a single stream of shop webhooks."""
    process_batch = partial(apply_webhooks, entities=get_buffer_entities(sandbox))
    return start_batch_query(
        store, buffer_table("webhooks", sandbox), requests, process_batch, every
    )


def follow_failure_reports(
    store: Store, reports: DataFrame, every: str | None = None, sandbox: bool = False
) -> StreamingQuery:
    """Escalate the status of failed buffer rows, ignoring duplicate deliveries of a report."""
    process_batch = partial(apply_failure_reports, sandbox=sandbox)
    return start_batch_query(
        store, buffer_table("failure_reports", sandbox), reports, process_batch, every
    )


def follow_acks(
    store: Store, acks: DataFrame, every: str | None = None, sandbox: bool = False
) -> StreamingQuery:
    """Mark buffer rows as synced from acks that may be late or duplicated."""
    process_batch = partial(apply_acks, sandbox=sandbox)
    return start_batch_query(
        store, buffer_table("acks", sandbox), acks, process_batch, every
    )


def stream_extract(
    store: Store, polls: DataFrame, entities: Sequence[Entity], every: str | None = None
) -> StreamingQuery:
    """Serve polls for `entities` in `seq` order, so each poll sees the claims made by earlier ones.

    Batches and claims are committed atomically, so a restart resumes from the unanswered polls.
    """

    def process_batch(_: Transaction, batch: DataFrame) -> None:
        run_in_parallel(
            store.spark,
            [partial(serve_logged_polls, store, e, batch) for e in entities],
        )

    query_name = "-".join(["polls", *(entity.table for entity in entities)])
    return start_batch_query(store, query_name, polls, process_batch, every)
