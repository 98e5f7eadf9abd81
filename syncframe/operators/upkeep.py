"""Buffer maintenance: identify rows to archive and requeue stuck rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from syncframe.entities import ITEM_JOIN_KEYS, ORDERS, ROW_ID
from syncframe.functions.status import FAILED, NOT_SYNCED, STATUSES, SYNCED, SYNCING
from syncframe.functions.times import instant
from syncframe.operators.extraction import ID_JOIN_KEY
from syncframe.operators.joins import with_match_flag, lookup_join
from syncframe.operators.transitions import TOUCHED_COLUMN

PLACE = "_place"
CAUSE = "_cause"
ACTION = "_action"


def with_order_destination(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Add `PLACE`: 'archive' for an order that no poll can deliver or claim again, else 'buffer'.

    An order is archived if it is synced and was last modified before `cutoff`, unless it shares
    its id or business key with an active order: a poll selecting that order would include both.
    """
    modified_date = col("last_modified_date")
    is_inactive = (modified_date < instant(cutoff)) & (
        modified_date <= col("last_synced_date")
    )
    is_archive_candidate = ((col("sync_status") == SYNCED) & is_inactive).eqNullSafe(
        True
    )
    active_orders = orders.filter(~is_archive_candidate)
    flagged = with_match_flag(orders, active_orders, ID_JOIN_KEY, "_by_id")
    flagged = with_match_flag(flagged, active_orders, ORDERS.key, "_by_key")
    destination = when(
        is_archive_candidate & ~col("_by_id") & ~col("_by_key"), "archive"
    ).otherwise("buffer")
    return flagged.withColumn(PLACE, destination).drop("_by_id", "_by_key")


def with_item_destination(items: DataFrame, routed_orders: DataFrame) -> DataFrame:
    """Add `PLACE`: the parent orders' destination, 'both' if they differ, 'buffer' for orphans."""
    join_columns = (
        col(parent).alias(child) for parent, child in ITEM_JOIN_KEYS.items()
    )
    destination = (
        when(F.min(PLACE) == F.max(PLACE), F.min(PLACE)).otherwise("both").alias(PLACE)
    )
    keys_to_archive = (
        routed_orders.groupBy(*join_columns)
        .agg(destination)
        .filter(col(PLACE) != "buffer")
    )
    routed_items = lookup_join(items, keys_to_archive, list(ITEM_JOIN_KEYS.values()))
    return routed_items.withColumn(PLACE, coalesce(PLACE, lit("buffer")))


def requeue_stranded(
    buffer: DataFrame, latest_acks: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Repair the rows that no poll would ever select, adding their `CAUSE` and the `ACTION` taken.

    A row is 'confirmed' as synced if `latest_acks` (see `get_latest_acks`) covers its version,
    'held' if a null in its `key` prevents it from being claimed, and 'requeued' otherwise.
    """
    status = col("sync_status")
    modified_date = col("last_modified_date")
    acked_version = col("_version")
    cause = (
        when(status == FAILED, "failed")
        .when((status == SYNCING) & modified_date.isNull(), "undated_claim")
        .when((status == SYNCED) & isnull("last_synced_date"), "never_arrived")
        .when(~status.isin(*STATUSES), "unknown_status")
    )
    action = (
        when(cause.isNull(), None)
        .when(acked_version >= modified_date, "confirmed")
        .when(reduce(or_, map(isnull, key)), "held")
        .otherwise("requeued")
    )
    is_confirmed, is_requeued = (
        col(ACTION).eqNullSafe(value) for value in ("confirmed", "requeued")
    )
    updates = {
        "sync_status": when(is_confirmed, SYNCED)
        .when(is_requeued, NOT_SYNCED)
        .otherwise(status),
        "last_synced_date": when(is_confirmed, acked_version).otherwise(
            col("last_synced_date")
        ),
        TOUCHED_COLUMN: is_confirmed | is_requeued,
    }
    versions = latest_acks.select(
        ROW_ID, col("delivered_modified_date").alias("_version")
    )
    classified = lookup_join(buffer, versions, [ROW_ID]).withColumns(
        {CAUSE: cause, ACTION: action}
    )
    return classified.withColumns(updates).drop("_version")
