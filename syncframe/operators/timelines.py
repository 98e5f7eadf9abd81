"""Match events for the same row or record by time, without many-to-many joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    getbit,
    isnotnull,
    isnull,
    length,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from syncframe.entities import ROW_ID, ROW_KEY
from syncframe.functions.status import FAILED, RETRY, SYNCED, status_after_failures
from syncframe.functions.times import (
    MILLISECOND,
    elapsed_units,
    period_number,
    shift_timestamp,
)
from syncframe.operators.frames import union_all
from syncframe.operators.joins import find_skewed_keys, lookup_join, rows_missing
from syncframe.operators.scan import (
    running_max,
    running_min,
    running_row_number,
    with_running_aggregates,
    total,
)

# Maximum number of acks per row to search as a single array. Rows with more use an index.
FEW_ACKS = 64


def build_status_history(
    buffers: DataFrame, failures: DataFrame, acks: DataFrame
) -> DataFrame:
    """Return one row per failure report or ack of a buffer row, with its status before and after.

    Events are ordered by time, then by kind (failures before acks), then by `seq`.
    """
    sort_columns = ["event_time", "is_ack", "seq"]
    events = union_all(
        [
            failures.select(*ROW_KEY, "seq", col("received_at").alias("event_time")),
            acks.select(*ROW_KEY, col("acked_at").alias("event_time")),
        ]
    ).withColumn("is_ack", isnull("seq"))
    matched_events = lookup_join(
        events.distinct(), buffers.select(*ROW_KEY, "sync_status"), ROW_KEY, "inner"
    )
    previous_event = running_max(struct(*sort_columns)).before()
    steps = with_running_aggregates(
        matched_events,
        ROW_KEY,
        sort_columns,
        step_no=running_row_number(),
        previous=previous_event,
    )
    # The status after an event follows from its kind and the kind of the previous event.
    status_after = (
        when(col("is_ack"), SYNCED)
        .when(isnull("previous"), status_after_failures(col("sync_status"), lit(1)))
        .when(col("previous.is_ack"), RETRY)
        .otherwise(FAILED)
    )
    steps = steps.withColumn("status_after", status_after)
    previous_statuses = steps.select(
        *ROW_KEY,
        (col("step_no") + 1).alias("step_no"),
        col("status_after").alias("handed_on"),
    )
    return steps.join(previous_statuses, [*ROW_KEY, "step_no"], "left").select(
        *ROW_KEY,
        "step_no",
        "event_time",
        when(col("is_ack"), "ack").otherwise("failure").alias("event_kind"),
        coalesce("handed_on", "sync_status").alias("status_before"),
        "status_after",
    )


def with_recovery_time(
    failures: DataFrame, acks: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Add `recovered_at`: the time of the row's first ack within `max_delay` after a failure."""
    queries = failures.withColumn("_from", unix_micros("received_at") + 1)
    matched = _with_next_ack(queries, acks, ROW_KEY)
    is_within_delay = col("acked_at") <= shift_timestamp(col("received_at"), max_delay)
    return matched.select(
        *failures.columns, when(is_within_delay, col("acked_at")).alias("recovered_at")
    )


def with_ack_time(edits: DataFrame, acks: DataFrame) -> DataFrame:
    """Add `acked_at`: the row's first ack at or after `received_at` for this or a newer version.

    `edits` must be deduplicated, and is read more than once.
    """
    acks = acks.dropna(subset=[ROW_ID, "delivered_modified_date"])
    skewed_keys, max_ack_count = find_skewed_keys(acks, ROW_KEY, FEW_ACKS)
    if not max_ack_count:
        return _match_acks_by_list(edits, acks)
    unskewed_inputs = [
        rows_missing(rows, skewed_keys, ROW_KEY) for rows in (edits, acks)
    ]
    skewed_inputs = [
        lookup_join(rows, skewed_keys, ROW_KEY, "inner") for rows in (edits, acks)
    ]
    return union_all(
        [_match_acks_by_list(*unskewed_inputs), _match_acks_by_index(*skewed_inputs)]
    )


def find_resent_requests(
    requests: DataFrame, dedup_key: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Return requests received within `max_gap` of the previous one with the same `dedup_key`."""
    sort_columns = ["received_at", "seq"]
    with_previous = with_running_aggregates(
        requests,
        dedup_key,
        sort_columns,
        previous=running_max(struct(*sort_columns)).before(),
    )
    is_within_gap = col("received_at") <= shift_timestamp(
        col("previous.received_at"), max_gap
    )
    return with_previous.filter(is_within_gap).select(
        *requests.columns,
        col("previous.seq").alias("previous_seq"),
        elapsed_units("previous.received_at", "received_at", MILLISECOND).alias(
            "gap_ms"
        ),
    )


def merge_bursts(
    bursts: DataFrame, key: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge each key's bursts (`first_at`, `last_at`, `change_count`) at most `max_gap` apart.

    Bursts that start in the same time bucket of that length always merge, so they are
    pre-aggregated before the shuffle. The window then sees one row per bucket, even for hot keys.
    """
    aggregates = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("change_count").alias("change_count"),
    ]
    buckets = bursts.groupBy(
        *key, period_number("first_at", max_gap).alias("burst")
    ).agg(*aggregates)
    window = Window.partitionBy(*key).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "opens", col("first_at") > shift_timestamp(previous_end, max_gap)
        )
        .withColumn("burst", count_if("opens").over(window))
        .groupBy(*key, "burst")
        .agg(*aggregates)
        .drop("burst")
    )


def _with_next_ack(queries: DataFrame, acks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the group's first `acked_at` at or after `_from` (epoch micros) using a reverse scan."""
    ack_events = acks.select(*by, "acked_at", unix_micros("acked_at").alias("_from"))
    # The hash tiebreaker lets the scan split between query rows with the same timestamp.
    sort_columns = {
        "_back": -col("_from"),
        "_asks": isnull("acked_at"),
        "_tie": xxhash64("*"),
    }
    events = union_all([ack_events, queries]).withColumns(sort_columns)
    scanned = with_running_aggregates(
        events, by, list(sort_columns), _next=running_min("acked_at")
    )
    return scanned.filter("_asks").select(
        *queries.columns, col("_next").alias("acked_at")
    )


def _match_acks_by_list(edits: DataFrame, acks: DataFrame) -> DataFrame:
    def confirms_edit(ack: Column) -> Column:
        covers_version = ack["delivered_modified_date"] >= col("last_modified_date")
        return covers_version & (ack["acked_at"] >= col("received_at"))

    ack_list = collect_list(struct("acked_at", "delivered_modified_date")).alias(
        "_acks"
    )
    first_acked_at = array_min(F.filter("_acks", confirms_edit)["acked_at"]).alias(
        "acked_at"
    )
    return lookup_join(edits, acks.groupBy(*ROW_KEY).agg(ack_list), ROW_KEY).select(
        *edits.columns, first_acked_at
    )


def _match_acks_by_index(edits: DataFrame, acks: DataFrame) -> DataFrame:
    """Match edits using a Fenwick tree over each row's acks, ranked by descending version.

    The acks that cover an edit's version are the first `_rank` of them. That prefix consists
    of at most log2(n) tree nodes, and each ack belongs to at most as many. Within a node only
    time matters, so the search reduces to a next-ack lookup.
    """
    edit_columns = edits.drop("count").columns
    points = union_all(
        [
            acks.distinct().withColumn("_age", -unix_micros("delivered_modified_date")),
            edits.withColumn("_age", -unix_micros("last_modified_date")),
        ]
    ).dropna(subset="_age")
    is_ack = isnotnull("acked_at")
    rank = col("_rank")
    sort_columns = ["_age", "acked_at", "received_at"]
    ranked = with_running_aggregates(
        points, ROW_KEY, sort_columns, _rank=total(is_ack.cast("int"))
    )

    heights = sequence(lit(0), length(F.bin("count")) - 1)
    ranked = ranked.withColumn("_height", explode(heights))
    ack_nodes = _assign_tree_nodes(ranked.filter(is_ack), rank - 1, bit=0)
    edit_nodes = _assign_tree_nodes(ranked.filter(~is_ack), rank, bit=1).select(
        *edit_columns, "_node", unix_micros("received_at").alias("_from")
    )
    matched = _with_next_ack(edit_nodes, ack_nodes, [*ROW_KEY, "_node"])
    return (
        union_all([matched, edits])
        .groupBy(*edit_columns)
        .agg(F.min("acked_at").alias("acked_at"))
    )


def _assign_tree_nodes(points: DataFrame, number: Column, bit: int) -> DataFrame:
    """Keep rows where the bit of `number` at `_height` equals `bit`, and add their `_node` id.

    One number is less than another if and only if, at some height, it has a 0 where the other
    has a 1 and all higher bits match: that is, if both map to the same node.
    """
    height = col("_height")
    prefix = call_function("shiftright", number, height).bitwiseOR(1)
    node = call_function("shiftleft", prefix, height)
    return points.filter(getbit(number, height) == bit).withColumn("_node", node)
