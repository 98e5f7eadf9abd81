"""Apply the CRM's feedback to the buffers: failure reports and acknowledgements."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl2, struct, zeroifnull

from syncframe.entities import (
    ROW_ID,
    ROW_KEY,
    Entity,
    PollRequest,
    get_buffer_entities,
    buffer_table,
)
from syncframe.jobs.batches import write_documents
from syncframe.jobs.extract import PICKS_OUTPUT
from syncframe.jobs.journal import ingest_requests, filter_new_requests
from syncframe.operators.extraction import select_due_rows, build_row_batch
from syncframe.operators.frames import save_scratch, union_all
from syncframe.operators.joins import lookup_join, semi_join, rows_missing
from syncframe.operators.requests import check_failure_reports, extract_failure_ids
from syncframe.operators.selection import filter_by_entity
from syncframe.operators.transitions import (
    TOUCHED_COLUMN,
    acknowledge,
    claim,
    count_reports,
    escalate,
    get_latest_acks,
    replay_failures,
)
from syncframe.session import run_in_parallel
from syncframe.sources.store import Transaction, BucketSelection

_FAILURE_KEY = ("seq", *ROW_KEY)


def failure_journal(sandbox: bool = False) -> str:
    """Return the name of an environment's failure report journal; see `jobs.journal`."""
    return buffer_table("failure_journal", sandbox)


def confirmed_table(sandbox: bool = False) -> str:
    """Return the name of the table holding the latest CRM-acknowledged version of each buffer row."""
    return buffer_table("confirmed", sandbox)


def reported_table(sandbox: bool = False) -> str:
    """Return the name of the table holding each buffer row's `reports` count and pre-failure `old_status`."""
    return buffer_table("reported", sandbox)


def _applied_failures_table(sandbox: bool) -> str:
    """Return the name of the table of row failures that a cycle applied before the rest of their report."""
    return buffer_table("spent_failures", sandbox)


def admit_failure_reports(
    change: Transaction, reports: DataFrame, sandbox: bool = False
) -> DataFrame:
    """Journal new failure reports and return the unapplied failures; see `extract_failure_ids`."""
    failure_ids = extract_failure_ids(
        ingest_requests(
            change, failure_journal(sandbox), reports, check_failure_reports
        )
    )
    return _get_unapplied_failures(change, failure_ids, sandbox)


def tally_reports(
    change: Transaction, counts: DataFrame, sandbox: bool = False
) -> None:
    """Add the output of `count_reports` to `reported_table`, with the statuses from before this commit."""
    base_version = change.store.version(change.number)
    table = reported_table(sandbox)
    statuses = union_all(
        base_version.read(entity.table).select(
            lit(entity.name).alias("entity"), ROW_ID, "sync_status"
        )
        for entity in get_buffer_entities(sandbox)
    )
    totals = (
        lookup_join(statuses, counts, ROW_KEY, "inner")
        .groupBy(*ROW_KEY, "reports")
        .agg(F.min("sync_status").alias("old_status"))
    )
    if change.has(table):
        existing = change.read(table, change.region(table, counts, ROW_KEY))
        existing = existing.select(
            *ROW_KEY, struct("reports", "old_status").alias("known")
        )
        totals = lookup_join(totals, existing, ROW_KEY).select(
            *ROW_KEY,
            (col("reports") + zeroifnull("known.reports")).alias("reports"),
            nvl2("known", "known.old_status", "old_status").alias("old_status"),
        )
    change.put(table, totals, ROW_KEY)


def apply_failure_reports(
    change: Transaction,
    reports: DataFrame,
    sandbox: bool = False,
    as_one_call: bool = False,
) -> None:
    """Escalate the status of the buffer rows referenced by new failure reports.

    Each report escalates a row by one step. With `as_one_call`, all reports count as a single
    step, so that a CRM outage does not fail rows permanently.
    """
    counts = save_scratch(
        count_reports(admit_failure_reports(change, reports, sandbox))
    )
    updates = _build_buffer_updates(
        change, escalate if as_one_call else replay_failures, counts, sandbox
    )
    run_in_parallel(
        change.store.spark, [*updates, partial(tally_reports, change, counts, sandbox)]
    )


def record_acks(
    change: Transaction, acks: DataFrame, sandbox: bool = False
) -> DataFrame:
    """Upsert the latest acks into `confirmed_table` and return the inserted or updated rows."""
    table = confirmed_table(sandbox)
    latest = get_latest_acks(acks)
    if not change.has(table):
        change.put(table, latest, ROW_KEY)
        return change.read(table)
    existing = semi_join(
        change.read(table, change.region(table, acks, ROW_KEY)), acks, ROW_KEY
    )
    new_acks = save_scratch(
        get_latest_acks(union_all([existing, latest])).exceptAll(existing)
    )
    change.put(table, new_acks, ROW_KEY)
    return new_acks


def apply_acks(change: Transaction, acks: DataFrame, sandbox: bool = False) -> None:
    """Mark acknowledged rows as synced.

    An ack applies only if it is later, or for a newer version, than all previous acks for its row.
    A duplicate ack therefore cannot undo a later failure, and a late one never moves a date back.
    """
    new_acks = record_acks(change, acks, sandbox)
    run_in_parallel(
        change.store.spark,
        _build_buffer_updates(change, acknowledge, new_acks, sandbox),
    )


def run_cycle(
    change: Transaction,
    entity: Entity,
    poll: PollRequest,
    reports: DataFrame,
    acks: DataFrame,
) -> None:
    """Deliver a batch of customers or products and apply the CRM's feedback on it.

    Feedback applies only to delivered rows, and a failure takes precedence over an acknowledgement.
    Applied feedback is recorded so that no later cycle or other job reapplies it to those rows.
    """
    buffer = change.read(entity.table)
    sandbox = entity.sandbox
    selected = change.attach(PICKS_OUTPUT, select_due_rows(buffer, entity.key, poll))
    batch = build_row_batch(buffer, selected, entity.key)
    claimed = claim(buffer, selected, entity.key)
    delivered_ids = save_scratch(batch.select(ROW_ID))

    def record_batch_failures() -> DataFrame:
        new_reports = filter_new_requests(
            change, failure_journal(sandbox), filter_by_entity(reports, entity)
        )
        failure_ids = _get_unapplied_failures(
            change, extract_failure_ids(check_failure_reports(new_reports)), sandbox
        )
        batch_failures = semi_join(failure_ids, delivered_ids, [ROW_ID]).select(
            *_FAILURE_KEY
        )
        return change.add(_applied_failures_table(sandbox), batch_failures)

    def record_batch_acks() -> DataFrame:
        batch_acks = semi_join(filter_by_entity(acks, entity), delivered_ids, [ROW_ID])
        return record_acks(change, batch_acks, sandbox)

    tasks = [
        partial(write_documents, change, batch),
        record_batch_failures,
        record_batch_acks,
    ]
    _, failed, confirmed = run_in_parallel(change.store.spark, tasks)
    tally_reports(change, count_reports(failed), sandbox)
    updated_buffer = acknowledge(
        escalate(claimed, failed), rows_missing(confirmed, failed, [ROW_ID])
    )
    change.write(
        entity.table,
        updated_buffer.drop(TOUCHED_COLUMN),
        region=BucketSelection(entity.key),
    )


def _get_unapplied_failures(
    change: Transaction, named: DataFrame, sandbox: bool
) -> DataFrame:
    table = _applied_failures_table(sandbox)
    return (
        rows_missing(named, change.read(table), _FAILURE_KEY)
        if change.has(table)
        else named
    )


def _build_buffer_updates(
    change: Transaction,
    transition: Callable[[DataFrame, DataFrame], DataFrame],
    named: DataFrame,
    sandbox: bool,
) -> list[Callable[[], None]]:
    def update_buffer(entity: Entity) -> None:
        entity_feedback = filter_by_entity(named, entity)
        change.update(
            entity.table, lambda buffer: transition(buffer, entity_feedback), entity.key
        )

    return [partial(update_buffer, entity) for entity in get_buffer_entities(sandbox)]
