"""Row selection and batch building for poll requests. See `transitions.claim` for claiming rows.

Selection reads only a few narrow columns. Full rows are fetched by key afterwards, so wide
columns are never part of the queue sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from syncframe.entities import ITEM_JOIN_KEYS, ORDERS, PollRequest
from syncframe.functions.status import status_after_claim
from syncframe.operators.frames import save_scratch
from syncframe.operators.joins import lookup_join, semi_join
from syncframe.operators.nesting import (
    filter_children,
    nest_children,
    with_parent_weights,
)
from syncframe.operators.selection import (
    PRIORITY_ORDER,
    TOP_K_LIMIT,
    filter_due,
    running_weight,
    take_first,
    take_within_budget,
)

# Join keys between delivered and selected orders. The CRM treats order ids as global, so by
# default it also receives other shops' orders with a selected id; those are not claimed.
ID_JOIN_KEY = ("id",)
SHOP_ID_JOIN_KEY = tuple(ITEM_JOIN_KEYS)
_ID_JOIN_MAPPING = {name: ITEM_JOIN_KEYS[name] for name in ID_JOIN_KEY}

# Webhooks can repeat a row id, so the key columns break any remaining ties.
ORDER_QUEUE_COLUMNS = (*PRIORITY_ORDER, *ORDERS.key, "id")


def select_due_rows(
    buffer: DataFrame, key: Sequence[str], poll: PollRequest
) -> DataFrame:
    """Return the queue columns and keys of the first due rows, up to the poll's limit."""
    queue_cols = (*PRIORITY_ORDER, *key)
    return take_first(
        filter_due(buffer, poll).select(*queue_cols), poll.limit, queue_cols
    )


def build_order_queue(
    orders: DataFrame, items: DataFrame, poll: PollRequest
) -> DataFrame:
    """Return the queue columns, keys and `weight` of all due orders."""
    return with_parent_weights(
        filter_due(orders, poll).select(*ORDER_QUEUE_COLUMNS), items
    )


def select_weighted_orders(
    weighted_orders: DataFrame, poll: PollRequest, largest: int | None = None
) -> DataFrame:
    """Like `select_orders`, for orders that already have a `weight`; `largest` bounds the count."""
    queue = filter_due(weighted_orders, poll).select(*ORDER_QUEUE_COLUMNS, "weight")
    if _is_small_poll(poll):
        queue = take_first(queue, poll.limit, ORDER_QUEUE_COLUMNS)
        largest = poll.limit
    return take_within_budget(queue, poll.limit, ORDER_QUEUE_COLUMNS, largest)


def select_orders(
    orders: DataFrame, items: DataFrame, poll: PollRequest
) -> tuple[DataFrame, DataFrame]:
    """Return the queue columns and keys of the first complete orders that fit the poll's budget.

    Also returns a superset of the items of all orders with a selected id. For a small budget,
    these are filtered and saved to scratch storage so the items table is scanned only once.
    """
    queue = filter_due(orders, poll).select(*ORDER_QUEUE_COLUMNS)
    if poll.limit is None:
        return queue, items
    max_orders = poll.limit if _is_small_poll(poll) else None
    if max_orders is not None:
        queue = save_scratch(take_first(queue, max_orders, ORDER_QUEUE_COLUMNS))
        items = save_scratch(filter_children(queue, items, _ID_JOIN_MAPPING))
    return (
        take_within_budget(
            with_parent_weights(queue, items),
            poll.limit,
            ORDER_QUEUE_COLUMNS,
            max_orders,
        ),
        items,
    )


def select_orders_per_shop(
    orders: DataFrame, items: DataFrame, poll: PollRequest, budgets: DataFrame
) -> DataFrame:
    """Select orders from each shop's queue within its `budget`, keeping the weight columns."""
    queue = lookup_join(
        build_order_queue(orders, items, poll), budgets, ["shop"], "inner"
    )
    weighted_queue = running_weight(
        queue, ["shop"], [name for name in ORDER_QUEUE_COLUMNS if name != "shop"]
    )
    return weighted_queue.filter(col("running_weight") <= col("budget")).drop("budget")


def build_row_batch(
    buffer: DataFrame, selected_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return exactly the rows claimed by `selected_keys`, with their updated status.

    A selected key that contains a null counts toward the batch limit but matches no rows.
    """
    claimed = semi_join(buffer, selected_keys, key)
    return claimed.withColumn("sync_status", status_after_claim(col("sync_status")))


def build_order_batch(
    orders: DataFrame,
    items: DataFrame,
    selected_keys: DataFrame,
    match_on: Sequence[str] = ID_JOIN_KEY,
) -> DataFrame:
    """Return orders matching `selected_keys` on `match_on`, with items and unchanged status."""
    delivered = semi_join(orders, selected_keys, match_on)
    # Saved ids have a known size, so a small poll filters the items without shuffling them.
    ids = selected_keys if "id" in match_on else save_scratch(delivered.select("id"))
    return with_nested_items(delivered, items, ids)


def with_nested_items(orders: DataFrame, items: DataFrame, ids: DataFrame) -> DataFrame:
    """Nest items in orders whose `id` is in `ids`. No other items are shuffled."""
    return nest_children(orders, filter_children(ids, items, _ID_JOIN_MAPPING))


def _is_small_poll(poll: PollRequest) -> bool:
    """Return whether the poll's budget is small enough for top-k selection.

    Every order has a weight of at least 1, so the budget also caps the number of candidates.
    """
    return poll.limit is not None and poll.limit <= TOP_K_LIMIT
