"""Streaming jobs that handle multiple request types, with one commit per micro-batch."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from syncframe.entities import (
    MIRROR_TABLE,
    ROW_ID,
    Entity,
    get_buffer_entities,
    buffer_table,
)
from syncframe.jobs.extract import paginate_polls, get_unanswered_polls
from syncframe.jobs.feedback import (
    admit_failure_reports,
    failure_journal,
    tally_reports,
)
from syncframe.jobs.interleaving import Period, answer_between, assign_periods
from syncframe.jobs.journal import read_entries_since
from syncframe.jobs.mirror import NORMAL, apply_mirror_requests
from syncframe.jobs.webhooks import admit_webhooks, webhook_journal
from syncframe.operators.frames import save_scratch, union_all
from syncframe.operators.joins import with_match_flag, semi_join
from syncframe.operators.requests import extract_failure_ids, extract_webhook_records
from syncframe.operators.selection import filter_by_entity
from syncframe.operators.transitions import (
    TOUCHED_COLUMN,
    count_reports,
    escalate_after_edits,
    replay_failures,
)
from syncframe.operators.upserts import upsert_replace
from syncframe.session import run_in_parallel
from syncframe.sources.landing import filter_readable_requests
from syncframe.sources.store import Transaction, Store
from syncframe.streaming.runner import start_batch_query

INBOUND_LOGS = ("mirror_requests", "webhook_requests", "failure_reports")


def start_crm_request_stream(
    store: Store, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Serve polls and apply failure reports in timestamp order within each environment.

    `requests` is the ``crm_requests`` landing log. On timestamp ties, reports precede polls.
    """

    def process_entity(
        change: Transaction, entity: Entity, polls: DataFrame, named: DataFrame
    ) -> None:
        def get_failures(period: Period) -> DataFrame:
            return filter_by_entity(named, entity).filter(period.holds("received_at"))

        def apply_failures(buffer: DataFrame, period: Period) -> DataFrame:
            return replay_failures(buffer, count_reports(get_failures(period)))

        def get_row_ids(period: Period) -> list[DataFrame]:
            return [get_failures(period).select(ROW_ID)]

        for page, page_period in assign_periods(
            paginate_polls(filter_by_entity(polls, entity), by_time=True)
        ):
            answer_between(
                change,
                entity,
                get_unanswered_polls(change, entity, page),
                apply_failures,
                get_row_ids,
                page_period,
            )

    def process_environment(
        change: Transaction, batch: DataFrame, sandbox: bool
    ) -> None:
        env_requests = batch.filter(col("sandbox") == sandbox)
        polls = env_requests.filter(col("kind") == "poll").withColumnRenamed(
            "received_at", "as_of"
        )
        reports = env_requests.filter(col("kind") == "report")[
            "seq", "received_at", "entity", "body"
        ]
        failure_ids = admit_failure_reports(change, reports, sandbox)
        tasks = [
            partial(process_entity, change, e, polls, failure_ids)
            for e in get_buffer_entities(sandbox)
        ]
        tasks.append(
            partial(tally_reports, change, count_reports(failure_ids), sandbox)
        )
        run_in_parallel(store.spark, tasks)

    def process_batch(change: Transaction, batch: DataFrame) -> None:
        process = partial(process_environment, change, batch)
        run_in_parallel(
            store.spark, [partial(process, sandbox) for sandbox in (False, True)]
        )

    return start_batch_query(store, "crm_requests", requests, process_batch, every)


def start_inbound_request_stream(
    store: Store,
    logs: Mapping[str, DataFrame],
    every: str | None = None,
    sandbox: bool = False,
) -> StreamingQuery:
    """Update the buffers and mirror from all `INBOUND_LOGS` streams, with no limit on lateness.

    A webhook overrides the effect of any failure reports received before it.
    """

    def process_batch(change: Transaction, batch: DataFrame) -> None:
        mirror_requests, webhooks, reports = (
            batch.filter(col("log") == log).select(
                *filter_readable_requests(logs[log]).columns
            )
            for log in INBOUND_LOGS
        )
        # Logs arrive independently, so a target often has no input. Skip it if already initialized.
        tasks = []
        if not (
            change.has(MIRROR_TABLE, NORMAL) and mirror_requests.select("seq").isEmpty()
        ):
            tasks.append(partial(apply_mirror_requests, change, mirror_requests))
        buffers_exist = all(
            change.has(entity.table) for entity in get_buffer_entities(sandbox)
        )
        if not (
            buffers_exist
            and webhooks.select("seq").union(reports.select("seq")).isEmpty()
        ):
            tasks.append(partial(_apply_to_buffers, change, webhooks, reports, sandbox))
        run_in_parallel(store.spark, tasks)

    combined_logs = union_all(
        logs[log].withColumn("log", lit(log)) for log in INBOUND_LOGS
    )
    return start_batch_query(
        store, buffer_table("inbound", sandbox), combined_logs, process_batch, every
    )


def _apply_to_buffers(
    change: Transaction, webhooks: DataFrame, reports: DataFrame, sandbox: bool
) -> None:
    spark = change.store.spark
    entities = get_buffer_entities(sandbox)
    ingest_tasks = [
        partial(admit_webhooks, change, webhooks, entities),
        partial(admit_failure_reports, change, reports, sandbox),
    ]
    edits, failure_ids = run_in_parallel(spark, ingest_tasks)
    tails = _read_journal_tails(change, edits, failure_ids, sandbox)
    tasks = [
        partial(_apply_to_buffer, change, entity, edits, failure_ids, tails)
        for entity in entities
    ]
    run_in_parallel(
        spark,
        [*tasks, partial(tally_reports, change, count_reports(failure_ids), sandbox)],
    )


def _read_journal_tails(
    change: Transaction, edits: DataFrame, named: DataFrame, sandbox: bool
) -> list[DataFrame]:
    """Read the webhooks and failure reports that can affect a batch, pruning by file statistics.

    An edited row takes its values from its latest webhook, whose `seq` is at least the batch's
    minimum, and ignores failures before that webhook. Only a later webhook overrides a new failure.
    """
    webhooks = change.read(webhook_journal(sandbox))
    reports = change.read(failure_journal(sandbox))
    timestamps = union_all(
        log.select("received_at")
        for log in (read_entries_since(webhooks, edits), named)
    )
    min_micros = lit(timestamps.agg(F.min(unix_micros("received_at"))).first()[0]).cast(
        "long"
    )
    is_recent = col("received_at") >= timestamp_micros(min_micros)
    return [webhooks.filter(is_recent), reports.filter(is_recent)]


def _apply_to_buffer(
    change: Transaction,
    entity: Entity,
    edits: DataFrame,
    named: DataFrame,
    tails: list[DataFrame],
) -> None:
    """Apply edits and failures, fully rebuilding edited rows since a late webhook can change their IDs."""
    webhooks, reports = (filter_by_entity(tail, entity) for tail in tails)
    key_columns = {name: col("record")[name] for name in entity.key}
    incoming, recent = (
        extract_webhook_records(log, entity).withColumns(key_columns)
        for log in (edits, webhooks)
    )
    edited_keys = save_scratch(incoming.select(*key_columns).distinct())
    named = filter_by_entity(named, entity)
    null_key_records = incoming.filter(reduce(or_, map(isnull, key_columns)))
    records = union_all(
        [semi_join(recent, edited_keys, entity.key), null_key_records]
    ).drop(*key_columns)

    failed_keys = semi_join(change.read(entity.table), named, [ROW_ID]).select(
        *key_columns
    )
    region = change.region(
        entity.table, union_all([edited_keys, failed_keys]), entity.key
    )
    buffer = change.read(entity.table, region)
    if "last_seq" in buffer.columns:
        flagged = with_match_flag(buffer, edited_keys, entity.key, TOUCHED_COLUMN)
        buffer = flagged.withColumn(
            "last_seq", when(~col(TOUCHED_COLUMN), col("last_seq"))
        )
    upserted = upsert_replace(buffer, records, entity.key)
    updated_buffer = escalate_after_edits(
        upserted, webhooks, named, extract_failure_ids(reports)
    )
    change.write(entity.table, updated_buffer.drop(TOUCHED_COLUMN), region=region)
