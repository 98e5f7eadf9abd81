"""Rebuild the full service state from a snapshot and all request logs.

The result is equivalent to processing every request in timestamp order, with ties ordered as
webhooks, failure reports, acks, then polls (see `jobs.interleaving`). The three buffers and the
mirror are independent and are rebuilt in parallel.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from syncframe.entities import ROW_ID, Entity, get_buffer_entities, buffer_table
from syncframe.jobs.extract import paginate_polls
from syncframe.jobs.feedback import (
    admit_failure_reports,
    failure_journal,
    record_acks,
    tally_reports,
)
from syncframe.jobs.interleaving import Period, answer_between, assign_periods
from syncframe.jobs.mirror import apply_mirror_requests
from syncframe.jobs.webhooks import admit_webhooks, webhook_journal
from syncframe.operators.frames import save_scratch, union_all
from syncframe.operators.requests import extract_failure_ids, extract_webhook_records
from syncframe.operators.scan import running_max, with_running_aggregates
from syncframe.operators.selection import filter_by_entity
from syncframe.operators.transitions import (
    count_reports,
    get_latest_acks,
    apply_feedback_in_time_order,
)
from syncframe.operators.upserts import upsert_replace
from syncframe.session import run_in_parallel, temporary_scratch
from syncframe.sources.store import Transaction, Store, Version


class RecoveryLogs(NamedTuple):
    """Logs of all requests that the service received after the snapshot."""

    mirror_requests: DataFrame
    webhook_requests: DataFrame
    failure_reports: DataFrame
    delivery_acks: DataFrame
    poll_requests: DataFrame


def recover(store: Store, logs: RecoveryLogs, sandbox: bool = False) -> None:
    """Replay `logs` into a store that holds only seed data. An interrupted recovery is safe to rerun."""

    def recover_mirror() -> None:
        step = partial(apply_mirror_requests, requests=logs.mirror_requests)
        store.commit(step, "recover-mirror")

    def recover_buffers() -> None:
        step = partial(_ingest_logs, logs=logs, sandbox=sandbox)
        store.commit(step, f"recover-{buffer_table('logs', sandbox)}")
        replays = [
            partial(_replay_logs, store, entity, logs)
            for entity in get_buffer_entities(sandbox)
        ]
        with temporary_scratch(store.spark):
            run_in_parallel(store.spark, replays)

    run_in_parallel(store.spark, [recover_mirror, recover_buffers])


def _ingest_logs(change: Transaction, logs: RecoveryLogs, sandbox: bool) -> None:
    """Parse the buffer logs once and write the journals and state tables that later jobs resume from."""

    def ingest_failure_reports() -> None:
        failure_ids = admit_failure_reports(change, logs.failure_reports, sandbox)
        tally_reports(change, count_reports(failure_ids), sandbox)

    tasks = [
        lambda: admit_webhooks(
            change, logs.webhook_requests, get_buffer_entities(sandbox)
        ),
        ingest_failure_reports,
        lambda: record_acks(change, logs.delivery_acks, sandbox),
    ]
    run_in_parallel(change.store.spark, tasks)


def _replay_logs(store: Store, entity: Entity, logs: RecoveryLogs) -> None:
    """Replay an entity's logs with one commit per page of polls. The last also applies all later requests."""
    apply_period, get_keys = _build_replay_functions(
        store.latest(), entity, filter_by_entity(logs.delivery_acks, entity)
    )
    replay_page = partial(
        answer_between, entity=entity, advance=apply_period, named=get_keys
    )
    for polls, period in assign_periods(
        paginate_polls(filter_by_entity(logs.poll_requests, entity))
    ):
        step = partial(replay_page, polls=polls, whole=period)
        store.commit(step, f"recover-{entity.table}-{min(polls, default='')}")


def _build_replay_functions(
    version: Version, entity: Entity, acks: DataFrame
) -> tuple[
    Callable[[DataFrame, Period], DataFrame], Callable[[Period], list[DataFrame]]
]:
    """Build functions to apply a period's webhooks, failure reports and acks, and to list their keys."""
    webhooks = filter_by_entity(version.read(webhook_journal(entity.sandbox)), entity)
    reports = filter_by_entity(version.read(failure_journal(entity.sandbox)), entity)
    # Store the running maximum version on each ack, so that a period needs only its own acks.
    with_max = with_running_aggregates(
        acks, [ROW_ID], ["acked_at"], newest=running_max("delivered_modified_date")
    )
    acks = save_scratch(
        with_max.withColumn("delivered_modified_date", with_max["newest"])
    )

    def apply_period(buffer: DataFrame, period: Period) -> DataFrame:
        period_webhooks, period_reports = (
            log.filter(period.holds("received_at")) for log in (webhooks, reports)
        )
        updated_buffer = upsert_replace(
            buffer, extract_webhook_records(period_webhooks, entity), entity.key
        )
        latest_acks = get_latest_acks(acks.filter(period.holds("acked_at")))
        return apply_feedback_in_time_order(
            updated_buffer,
            period_webhooks,
            extract_failure_ids(period_reports),
            latest_acks,
        )

    def get_keys(period: Period) -> list[DataFrame]:
        period_webhooks, period_reports = (
            log.filter(period.holds("received_at")) for log in (webhooks, reports)
        )
        records = extract_webhook_records(period_webhooks, entity).select("record.*")
        feedback = union_all(
            [extract_failure_ids(period_reports), acks.filter(period.holds("acked_at"))]
        )
        return [records.select(*entity.key), feedback.select(ROW_ID)]

    return apply_period, get_keys
