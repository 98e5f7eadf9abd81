"""Apply the CRM's acks and failure reports to the buffers and report the outcomes."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, nvl2, zeroifnull

from syncframe.entities import (
    CUSTOMERS,
    ROW_ID,
    ROW_KEY,
    Entity,
    PollRequest,
    get_buffer_entities,
)
from syncframe.functions.status import is_modified_since_sync, is_pending
from syncframe.jobs.extract import PICKS_OUTPUT, build_commit_label
from syncframe.jobs.feedback import (
    apply_acks,
    apply_failure_reports,
    confirmed_table,
    reported_table,
    run_cycle,
)
from syncframe.operators.joins import with_match_flag, lookup_join
from syncframe.operators.selection import filter_by_entity
from syncframe.operators.timelines import build_status_history
from syncframe.operators.transitions import get_dead_letters, get_first_reports
from syncframe.plans.inputs import (
    DEFAULT_AS_OF,
    read_all_buffers,
    open_store,
    open_tables,
    union_entities,
    read_log,
    read_failure_ids,
)
from syncframe.session import run_in_parallel
from syncframe.sources.store import Transaction, Version


def report_failures(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
) -> DataFrame:
    """Mark buffer rows for retry on their first failure report and as failed on their second."""
    store = open_store(spark, data_dir, store_dir)
    reports_df = read_log(store, "failure_reports")
    version = store.commit(
        partial(apply_failure_reports, reports=reports_df, sandbox=sandbox)
    )
    return get_failure_outcomes(version, sandbox)


def escalate_in_one_call(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
) -> DataFrame:
    """Apply a backlog of failure reports as one call, so an outage escalates each row only once."""
    store = open_store(spark, data_dir, store_dir)
    reports_df = read_log(store, "failure_reports")
    step = partial(
        apply_failure_reports, reports=reports_df, sandbox=sandbox, as_one_call=True
    )
    return get_failure_outcomes(store.commit(step), sandbox).select(
        *ROW_KEY, (col("reports") > 0).alias("reported"), "old_status", "sync_status"
    )


def acknowledge_deliveries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sandbox: bool = False,
) -> DataFrame:
    """Record successful deliveries in the buffers; a row modified in flight stays pending."""
    store = open_store(spark, data_dir, store_dir)
    step = partial(apply_acks, acks=store.read("delivery_acks"), sandbox=sandbox)
    return get_ack_outcomes(store.commit(step), sandbox)


def sync_round_trip(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Deliver all pending customers, apply feedback, and flag rows pending for the next poll."""
    store = open_store(spark, data_dir, store_dir)
    feedback = {
        "reports": read_log(store, "failure_reports"),
        "acks": store.read("delivery_acks"),
    }
    step = partial(run_cycle, entity=CUSTOMERS, poll=PollRequest(as_of), **feedback)
    version = store.commit(step, build_commit_label("cycle", as_of))
    customers_df = version.read(CUSTOMERS.table)
    selected_df = version.output(PICKS_OUTPUT)
    pending_next = is_pending(as_of).eqNullSafe(True).alias("pending_next")
    return with_match_flag(
        customers_df, selected_df, CUSTOMERS.key, "delivered"
    ).select(ROW_ID, "delivered", "sync_status", "last_synced_date", pending_next)


def dead_letter_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store permanently failed rows in full for repair, with the report that marked them failed."""
    store = open_store(spark, data_dir, store_dir)
    entities = get_buffer_entities()
    first_reports_df = get_first_reports(read_failure_ids(store))

    def write_dead_letters(txn: Transaction, entity: Entity) -> None:
        dead_letters_df = get_dead_letters(
            store.read_seed(entity.table), filter_by_entity(first_reports_df, entity)
        )
        txn.write(f"dead_{entity.plural}", dead_letters_df)

    def write_all_dead_letters(txn: Transaction) -> None:
        run_in_parallel(
            spark, [partial(write_dead_letters, txn, entity) for entity in entities]
        )

    version = store.commit(write_all_dead_letters)
    columns = [ROW_ID, "shop", "reports", "failed_seq", "failed_at", "error_text"]
    return union_entities(
        entities, lambda e: version.read(f"dead_{e.plural}").select(*columns)
    )


def failure_report_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failure report entry to the buffer row it references, if any."""
    tables = open_tables(spark, data_dir)
    buffers_df = read_all_buffers(tables).select(
        *ROW_KEY, lit(True).alias("matched"), "shop", "sync_status"
    )
    failure_ids_df = read_failure_ids(tables).select("seq", "pos", *ROW_KEY)
    return lookup_join(failure_ids_df, buffers_df, ROW_KEY).withColumn(
        "matched", isnotnull("matched")
    )


def buffer_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every status transition from applying failure reports and acks chronologically."""
    tables = open_tables(spark, data_dir)
    buffers_df = read_all_buffers(tables.store.version(0))
    return build_status_history(
        buffers_df, read_failure_ids(tables), tables.read("delivery_acks")
    )


def get_failure_outcomes(version: Version, sandbox: bool = False) -> DataFrame:
    """Return each buffer row's status before its first report, current status and report count."""
    buffers_df = read_all_buffers(version, sandbox)
    table = reported_table(sandbox)
    if version.has(table):
        buffers_df = lookup_join(buffers_df, version.read(table), ROW_KEY)
    else:
        buffers_df = buffers_df.withColumns(
            {"reports": lit(None).cast("long"), "old_status": lit(None)}
        )
    return buffers_df.select(
        *ROW_KEY,
        nvl2("reports", "old_status", "sync_status").alias("old_status"),
        "sync_status",
        zeroifnull("reports").alias("reports"),
    )


def get_ack_outcomes(version: Version, sandbox: bool = False) -> DataFrame:
    """Return each buffer row's sync state, whether it was `acked`, and whether it changed since."""
    confirmed_df = version.read(confirmed_table(sandbox))
    pending_again = (col("acked") & is_modified_since_sync()).eqNullSafe(True)
    return with_match_flag(
        read_all_buffers(version, sandbox), confirmed_df, ROW_KEY, "acked"
    ).select(
        *ROW_KEY,
        "sync_status",
        "last_synced_date",
        "acked",
        pending_again.alias("pending_again"),
    )
