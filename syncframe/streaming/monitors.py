"""Streaming monitors for request traffic, each maintaining a table in the store.

Results must not depend on micro-batch boundaries or on how late a request arrives, which rules
out watermarks. Unbounded state is therefore kept in tables rather than executor memory, and
each micro-batch rewrites only the buckets that contain its keys.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    sha2,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from syncframe.entities import MIRROR_KEY, MIRROR_TABLE, ROW_ID, ROW_KEY
from syncframe.functions.times import shift_timestamp, truncate_to_utc_hour
from syncframe.jobs.mirror import (
    ORIGIN,
    RECORD,
    ingest_mirror_requests,
    filter_by_kind,
    get_late_arrival_history,
)
from syncframe.operators.frames import materialize, union_all
from syncframe.operators.joins import semi_join, rows_missing
from syncframe.operators.mirror_history import compute_staleness
from syncframe.operators.requests import (
    check_failure_reports,
    check_mirror_requests,
    extract_failure_ids,
    mirror_rows,
)
from syncframe.operators.timelines import (
    merge_bursts,
    with_recovery_time,
    find_resent_requests,
)
from syncframe.sources.landing import filter_readable_requests
from syncframe.sources.store import Transaction, Store
from syncframe.streaming.runner import start_batch_query

RATES_TABLE = "request_rates"
RESENDS_TABLE = "resent_reports"
RECOVERIES_TABLE = "failure_recoveries"
BURSTS_TABLE = "edit_bursts"
STALENESS_TABLE = "record_staleness"

RESEND_WINDOW = timedelta(minutes=10)
RECOVERY_WINDOW = timedelta(hours=24)
BURST_GAP = timedelta(minutes=30)


def track_request_rates(
    store: Store, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count requests, rejections, records and bytes per mirror table, HTTP method and hour.

    State is only one row per group, so Spark's built-in streaming aggregation can hold it.
    """
    group_key = ["sandbox", "entity", "http_method", "hour_start"]
    body_bytes = coalesce(octet_length("body"), lit(0)).cast("bigint")
    rates = (
        check_mirror_requests(filter_readable_requests(requests))
        .withColumn("hour_start", truncate_to_utc_hour("received_at"))
        .groupBy(*group_key)
        .agg(
            count(lit(1)).alias("requests"),
            count("reason").alias("refused"),
            F.sum(coalesce("element_count", lit(0))).alias("elements"),
            F.sum(body_bytes).alias("body_bytes"),
            F.max(body_bytes).alias("max_body_bytes"),
        )
    )

    def process_batch(txn: Transaction, updated_rates: DataFrame) -> None:
        txn.put(RATES_TABLE, updated_rates, group_key)

    return start_batch_query(
        store, RATES_TABLE, rates, process_batch, every, output_mode="update"
    )


def track_resends(
    store: Store,
    reports: DataFrame,
    every: str | None = None,
    within: timedelta = RESEND_WINDOW,
) -> StreamingQuery:
    """Track failure reports that duplicate the entity and body of a report up to `within` earlier."""
    seen_table = f"{RESENDS_TABLE}_seen"
    dedup_key = ["entity", "digest"]
    received_at = col("received_at")

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        digests = batch.select(
            "seq", "entity", received_at, sha2("body", 256).alias("digest")
        )
        requests = incoming = txn.add(seen_table, digests.dropna())
        is_affected = lit(True)
        if txn.has(RESENDS_TABLE):
            # A late request can fall between two known duplicates, changing the later one's row.
            min_time = _min_time_literal(incoming, received_at)
            recent = txn.read(seen_table).filter(
                received_at >= shift_timestamp(min_time, -within)
            )
            requests = semi_join(recent, incoming, dedup_key)
            is_affected = received_at >= min_time
        resends = find_resent_requests(requests.distinct(), dedup_key, within)
        txn.put(RESENDS_TABLE, resends.filter(is_affected).drop("digest"), ["seq"])

    return start_batch_query(store, RESENDS_TABLE, reports, process_batch, every)


def track_recoveries(
    store: Store,
    reports: DataFrame,
    acks: DataFrame,
    every: str | None = None,
    within: timedelta = RECOVERY_WINDOW,
) -> StreamingQuery:
    """Match each reported failure to the next ack for its row, regardless of arrival order."""
    acks_table = f"{RECOVERIES_TABLE}_acks"

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        batch_reports = batch.filter(isnotnull("seq")).select(
            "seq", "received_at", "entity", "body"
        )
        failure_ids = extract_failure_ids(check_failure_reports(batch_reports))
        failures = failure_ids.select("seq", *ROW_KEY, "received_at").dropna()
        candidate_acks = txn.add(
            acks_table, batch.select(*ROW_KEY, "acked_at").dropna().distinct()
        )
        if txn.has(RECOVERIES_TABLE):
            cutoff = shift_timestamp(
                _min_time_literal(batch, coalesce("received_at", "acked_at")), -within
            )
            recent_failures = txn.read(RECOVERIES_TABLE).filter(
                col("received_at") >= cutoff
            )
            affected_failures = semi_join(
                recent_failures.drop("recovered_at"), candidate_acks, ROW_KEY
            )
            failures = materialize(union_all([affected_failures, failures]))
            recent_acks = txn.read(acks_table).filter(col("acked_at") > cutoff)
            candidate_acks = semi_join(recent_acks, failures, ROW_KEY)
        recoveries = with_recovery_time(failures.distinct(), candidate_acks, within)
        txn.put(RECOVERIES_TABLE, recoveries, ["seq", ROW_ID])

    return start_batch_query(
        store, RECOVERIES_TABLE, union_all([reports, acks]), process_batch, every
    )


def track_edit_bursts(
    store: Store,
    requests: DataFrame,
    every: str | None = None,
    gap: timedelta = BURST_GAP,
) -> StreamingQuery:
    """Sessionize each mirror record's changes into bursts. A late change can merge two bursts."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        bursts = mirror_rows(check_mirror_requests(batch)).select(
            *MIRROR_KEY,
            col("received_at").alias("first_at"),
            col("received_at").alias("last_at"),
            lit(1).alias("change_count"),
        )
        if txn.has(BURSTS_TABLE):
            incoming = materialize(bursts)
            existing = txn.read(
                BURSTS_TABLE, txn.region(BURSTS_TABLE, incoming, MIRROR_KEY)
            )
            bursts = union_all([semi_join(existing, incoming, MIRROR_KEY), incoming])
        txn.put(BURSTS_TABLE, merge_bursts(bursts, MIRROR_KEY, gap), MIRROR_KEY)

    return start_batch_query(store, BURSTS_TABLE, requests, process_batch, every)


def track_staleness(
    store: Store, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count the changes accepted and the changes dropped as stale for each mirror record.

    Counts start from the seed snapshot and are updated incrementally. A key that receives an
    out-of-order request is recomputed from its full history.
    """
    journal_table = f"{STALENESS_TABLE}_journal"
    history_table = f"{STALENESS_TABLE}_history"
    version_columns = [*MIRROR_KEY, "last_modified_date"]
    aggregations = [
        F.max("last_modified_date").alias("last_modified_date"),
        F.sum("accepted_records").alias("accepted_records"),
        F.sum("dropped_records").alias("dropped_records"),
        F.max("max_late_seconds").alias("max_late_seconds"),
    ]

    def compute_updated_counts(txn: Transaction, records: DataFrame) -> DataFrame:
        region = txn.region(history_table, records, MIRROR_KEY)
        seed_rows = filter_by_kind(txn.read(history_table, region), ORIGIN).select(
            *version_columns
        )
        seed_rows = semi_join(seed_rows, records, MIRROR_KEY)
        existing = semi_join(txn.read(STALENESS_TABLE, region), records, MIRROR_KEY)
        if (
            history := get_late_arrival_history(txn, history_table, records, region)
        ) is not None:
            existing = rows_missing(existing, history, MIRROR_KEY)
            records = union_all([records, filter_by_kind(history, RECORD)])
        existing = materialize(existing)
        increments = compute_staleness(
            union_all([existing, rows_missing(seed_rows, existing, MIRROR_KEY)]),
            records,
        )
        return union_all([existing, increments]).groupBy(*MIRROR_KEY).agg(*aggregations)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        validated = ingest_mirror_requests(
            txn, batch, journal_table, with_properties=False
        )
        records = mirror_rows(validated).select("seq", *version_columns)
        history_entries = [records.withColumn("kind", lit(RECORD))]
        if txn.has(history_table):
            counts = compute_updated_counts(txn, records)
        else:
            seed_rows = store.read_seed(MIRROR_TABLE).select(*version_columns)
            history_entries.append(seed_rows.withColumn("kind", lit(ORIGIN)))
            counts = compute_staleness(seed_rows, records)
        txn.put(STALENESS_TABLE, counts, MIRROR_KEY)
        txn.add(history_table, union_all(history_entries), key=MIRROR_KEY)

    return start_batch_query(store, STALENESS_TABLE, requests, process_batch, every)


def _min_time_literal(rows: DataFrame, timestamp: Column) -> Column:
    """Return the minimum timestamp as a literal so that filters on it can skip whole files."""
    min_micros = rows.agg(unix_micros(F.min(timestamp))).first()[0]
    return timestamp_micros(lit(min_micros).cast("bigint"))
