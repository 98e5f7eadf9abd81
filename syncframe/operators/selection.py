"""Filter, sort and limit the buffer rows that are due for delivery."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, monotonically_increasing_id

from syncframe.entities import ROW_ID, Entity, PollRequest, validate_limit
from syncframe.functions.status import FAILED, is_pending
from syncframe.functions.times import instant
from syncframe.operators.scan import running_row_number, with_running_aggregates, total

# Both sort orders are ascending with nulls last. The alphabetical order of the statuses happens
# to match their priority: 'not synced', 'retry', 'synced', 'syncing'.
PRIORITY_ORDER = ("sync_status", "last_modified_date", ROW_ID)
DELIVERY_ORDER = ("last_modified_date", ROW_ID)

# Spark's top-k merges its results in a single task, so only use it up to this limit.
TOP_K_LIMIT = 20_000
# Maximum number of partitions merged by that task, regardless of cluster size.
TOP_K_FAN_IN = 64


def filter_by_entity(rows: DataFrame, entity: Entity) -> DataFrame:
    """Return the log rows for the given entity."""
    return rows.filter(col("entity") == entity.name)


def filter_pending(
    rows: DataFrame, as_of: datetime, lease_hours: float = 0
) -> DataFrame:
    """Return new rows, retries, rows modified since their last sync, and expired claims."""
    # The full predicate compares two columns, so it cannot be pushed down to Parquet.
    # This status filter can.
    not_failed = ~col("sync_status").eqNullSafe(FAILED)
    return rows.filter(not_failed & is_pending(as_of, lease_hours))


def filter_modified_since(rows: DataFrame, from_time: datetime | None) -> DataFrame:
    """Return rows last modified at or after `from_time`, or all rows if it is None."""
    if from_time is None:
        return rows
    return rows.filter(col("last_modified_date") >= instant(from_time))


def filter_due(rows: DataFrame, poll: PollRequest) -> DataFrame:
    """Return the rows that are eligible for the given poll."""
    return filter_modified_since(
        filter_pending(rows, poll.as_of, poll.lease_hours), poll.from_time
    )


def sort_by_priority(
    rows: DataFrame, order: Sequence[str] = PRIORITY_ORDER
) -> DataFrame:
    """Sort rows in the order that polls select them."""
    return rows.orderBy(*map(asc_nulls_last, order))


def sort_for_delivery(rows: DataFrame, by: Iterable[Column] = ()) -> DataFrame:
    """Sort rows by the `by` columns, then in CRM delivery order (oldest edit first)."""
    return rows.orderBy(*by, *map(asc_nulls_last, DELIVERY_ORDER))


def with_delivery_pos(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `delivery_pos`, each row's 1-based position in delivery order within its group."""
    return with_running_aggregates(
        rows, by, DELIVERY_ORDER, delivery_pos=running_row_number()
    )


def take_first(
    rows: DataFrame, limit: int | None, order: Sequence[str] = PRIORITY_ORDER
) -> DataFrame:
    """Return the first `limit` rows in priority order, or all rows if `limit` is None."""
    validate_limit(limit)
    if limit is None:
        return rows
    if limit <= TOP_K_LIMIT:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        candidates = rows.coalesce(parallelism)
        if parallelism > TOP_K_FAN_IN:
            candidates = _limit_per_partition(candidates, limit, order).repartition(
                TOP_K_FAN_IN
            )
        return sort_by_priority(candidates, order).limit(limit)
    ranked = with_running_aggregates(rows, (), order, queue_pos=running_row_number())
    return ranked.filter(col("queue_pos") <= limit).drop("queue_pos")


def running_weight(
    rows: DataFrame,
    by: Sequence[str] = (),
    order: Sequence[str] = PRIORITY_ORDER,
    largest: int | None = None,
) -> DataFrame:
    """Add `queue_pos` and `running_weight`, the inclusive running sum of `weight` in `order`."""
    return with_running_aggregates(
        rows,
        by,
        order,
        largest,
        queue_pos=running_row_number(),
        running_weight=total("weight"),
    )


def take_within_budget(
    rows: DataFrame,
    budget: int | None,
    order: Sequence[str] = PRIORITY_ORDER,
    largest: int | None = None,
) -> DataFrame:
    """Return the longest prefix of the queue whose total `weight` is at most `budget`.

    Rows are never skipped, so the result is empty if the first row exceeds the budget.
    `largest` is an optional upper bound on the row count.
    """
    validate_limit(budget)
    if budget is None:
        return rows
    queue = running_weight(rows, (), order, largest)
    return queue.filter(col("running_weight") <= budget).drop(
        "queue_pos", "running_weight"
    )


def _limit_per_partition(
    rows: DataFrame, limit: int, order: Sequence[str]
) -> DataFrame:
    # The lower 33 bits of this id are the row's index within its partition.
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    sorted_rows = rows.sortWithinPartitions(*map(asc_nulls_last, order))
    return (
        sorted_rows.withColumn("_place", row_index)
        .filter(col("_place") < limit)
        .drop("_place")
    )
