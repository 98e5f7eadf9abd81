"""Serve the CRM's poll requests.

A poll writes its batch and its claims, and commits both atomically under one label. A row is
therefore never claimed without being delivered, and retrying a poll returns the same batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when

from syncframe.entities import (
    ITEM_JOIN_KEYS,
    LINE_ITEMS,
    ORDERS,
    ROW_ID,
    Entity,
    PollRequest,
    get_buffer_entities,
    buffer_table,
)
from syncframe.functions.names import folder_name, quoted
from syncframe.functions.status import status_after_claim
from syncframe.jobs.batches import (
    BATCH_OUTPUT,
    POLL_COLUMN,
    get_batch_paths,
    batches_table,
    read_batches,
    write_batches,
    write_documents,
)
from syncframe.operators import extraction
from syncframe.operators.extraction import ID_JOIN_KEY, ORDER_QUEUE_COLUMNS
from syncframe.operators.frames import save_measured, save_scratch, union_all
from syncframe.operators.joins import (
    lookup_join,
    semi_join,
    rows_missing,
    prefilter_by_keys,
)
from syncframe.operators.nesting import join_children, with_parent_weights
from syncframe.operators.selection import (
    PRIORITY_ORDER,
    filter_by_entity,
    filter_pending,
)
from syncframe.operators.transitions import claim
from syncframe.session import run_in_parallel
from syncframe.sources.store import Transaction, Store, Version

# Name of the commit output that holds the queue columns and keys of the rows a poll selected.
PICKS_OUTPUT = "picks"

# Page size for fetching, serving and committing logged polls.
POLLS_PER_COMMIT = 32

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def serve_poll(
    store: Store,
    entity: Entity,
    poll: PollRequest,
    label: str | None = None,
    match_on: Sequence[str] = ID_JOIN_KEY,
) -> Version:
    """Serve one poll. Identical polls are deduplicated unless each has a distinct `label`."""
    step = partial(answer_poll, entity=entity, poll=poll, match_on=match_on)
    return store.commit(
        step, label or build_commit_label(f"extract-{entity.table}", poll, *match_on)
    )


def answer_poll(
    change: Transaction,
    entity: Entity,
    poll: PollRequest,
    match_on: Sequence[str] = ID_JOIN_KEY,
) -> None:
    """Select, deliver and claim a batch. `match_on` applies to orders; see `extraction.build_order_batch`."""
    buffer = change.read(entity.table)
    if has_line_items(entity):
        selected, items = extraction.select_orders(
            buffer, read_line_items(change, entity), poll
        )
        selected = change.attach(PICKS_OUTPUT, selected)
        batch = extraction.build_order_batch(buffer, items, selected, match_on)
    else:
        selected = change.attach(
            PICKS_OUTPUT, extraction.select_due_rows(buffer, entity.key, poll)
        )
        pruned_buffer = change.read(
            entity.table, change.region(entity.table, selected, entity.key)
        )
        batch = extraction.build_row_batch(pruned_buffer, selected, entity.key)
    writes = [
        partial(write_documents, change, batch),
        partial(store_claims, change, entity, selected),
    ]
    run_in_parallel(change.store.spark, writes)


def store_claims(change: Transaction, entity: Entity, picks: DataFrame) -> None:
    """Claim every buffer row whose business key appears in `picks`."""
    change.update(
        entity.table, lambda buffer: claim(buffer, picks, entity.key), entity.key
    )


def answer_poll_per_shop(
    change: Transaction, orders: Entity, poll: PollRequest, budgets: DataFrame
) -> None:
    """Select orders per shop and deliver them partitioned by shop. `budgets` has `shop` and `budget`."""
    buffer = change.read(orders.table)
    items = read_line_items(change, orders)
    selected = change.attach(
        PICKS_OUTPUT, extraction.select_orders_per_shop(buffer, items, poll, budgets)
    )
    batch = extraction.build_order_batch(buffer, items, selected, [ROW_ID])
    write_documents(change, batch, layout={"shop_folder": folder_name(col("shop"))})
    store_claims(change, orders, selected)


def extract_with_dependencies(
    change: Transaction, orders: Entity, poll: PollRequest
) -> dict[Entity, DataFrame]:
    """Serve an order poll along with the pending customers and products that its orders reference.

    Each buffer's batch is written to the output ``batch-<entity>``. Returns the selection per entity.
    """
    customers, products, _ = get_buffer_entities(orders.sandbox)
    buffer = change.read(orders.table)
    selected, items = extraction.select_orders(
        buffer, read_line_items(change, orders), poll
    )
    selected = {orders: save_scratch(selected)}
    batches = {orders: extraction.build_order_batch(buffer, items, selected[orders])}
    delivered = semi_join(buffer, selected[orders], ID_JOIN_KEY)
    order_items = join_children(delivered.select(*ITEM_JOIN_KEYS).distinct(), items)
    for entity, references in {
        customers: delivered,
        products: order_items.select("item.*"),
    }.items():
        rows = change.read(entity.table)
        pending_keys = filter_pending(rows, poll.as_of, poll.lease_hours).select(
            *entity.key
        )
        selected[entity] = save_scratch(semi_join(pending_keys, references, entity.key))
        batches[entity] = extraction.build_row_batch(rows, selected[entity], entity.key)

    writes = []
    for entity, batch in batches.items():
        writes.append(
            partial(write_documents, change, batch, f"{BATCH_OUTPUT}-{entity.name}")
        )
        writes.append(partial(store_claims, change, entity, selected[entity]))
    run_in_parallel(change.store.spark, writes)
    return selected


def answer_in_turn(
    change: Transaction,
    entity: Entity,
    polls: Mapping[int, PollRequest],
    exclusive: bool = False,
    taken: DataFrame | None = None,
) -> None:
    """Serve logged polls in `seq` order, with each poll seeing the claims of earlier ones.

    Only the queue columns are carried between polls. Line items are counted once, all batches are
    written in one pass (see `batches.get_batch_paths`), and so are all claims. Polls that were
    already served are skipped. Use `exclusive` for concurrent pollers: each receives exactly the
    rows with the business keys it selected, and none selects a key that is already `taken`.
    """
    polls = get_unanswered_polls(change, entity, polls)
    if not polls:
        return
    buffer = change.read(entity.table)
    selected_by_poll = {}
    queue = buffer.select(*_queue_columns(entity), "last_synced_date")
    if taken is not None:
        queue = rows_missing(queue, taken, entity.key)
    if has_line_items(entity):
        queue = with_parent_weights(queue, read_line_items(change, entity))
    for seq, poll in sorted(polls.items()):
        queue, metrics = save_measured(queue)
        selected_by_poll[seq] = save_scratch(
            select_batch(queue, entity, poll, metrics["rows"])
        )
        queue = (rows_missing if exclusive else claim)(
            queue, selected_by_poll[seq], entity.key
        )

    selected = union_poll_batches(selected_by_poll)
    join_keys = ID_JOIN_KEY if has_line_items(entity) and not exclusive else entity.key
    rows = get_selected_rows(buffer, entity, selected_by_poll, join_keys)
    ids = selected if "id" in join_keys else rows
    writes = [
        partial(deliver, change, entity, rows, ids, polls),
        partial(store_claims, change, entity, selected),
    ]
    run_in_parallel(change.store.spark, writes)


def get_selected_rows(
    buffer: DataFrame,
    entity: Entity,
    picks: Mapping[int, DataFrame],
    match_on: Sequence[str],
) -> DataFrame:
    """Return the buffer rows that each poll receives, tagged with `POLL_COLUMN`.

    Assumes that polls run in the order of `picks` and that only claims modify the rows.
    """
    indexed_selections = enumerate(picks.items())
    selected = union_poll_batches(
        {seq: rows.withColumn("_turn", lit(i)) for i, (seq, rows) in indexed_selections}
    )
    rows = buffer.join(
        selected.select(*match_on, POLL_COLUMN, "_turn").distinct(), list(match_on)
    )
    # An order's status reflects only earlier polls' claims; other rows also reflect the current poll's.
    status = status_after_claim(col("sync_status"))
    if has_line_items(entity):
        first_claims = selected.groupBy(*entity.key).agg(
            F.min("_turn").alias("_claimed")
        )
        rows = lookup_join(rows, first_claims, entity.key)
        status = when(col("_claimed") < col("_turn"), status).otherwise(
            col("sync_status")
        )
    return rows.withColumn("sync_status", status).select(
        *map(quoted, buffer.columns), POLL_COLUMN
    )


def get_unanswered_polls(
    version: Version, entity: Entity, polls: Mapping[int, PollRequest]
) -> dict[int, PollRequest]:
    batch_paths = get_batch_paths(version, entity)
    return {seq: poll for seq, poll in polls.items() if seq not in batch_paths}


def select_batch(
    queue: DataFrame, entity: Entity, poll: PollRequest, largest: int
) -> DataFrame:
    """Select a poll's rows from a queue of at most `largest` rows. Orders need a `weight` column."""
    if has_line_items(entity):
        return extraction.select_weighted_orders(queue, poll, largest)
    return extraction.select_due_rows(queue, entity.key, poll)


def union_poll_batches(rows_by_poll: Mapping[int, DataFrame]) -> DataFrame:
    """Union the rows of several polls, adding each poll's `seq` as `POLL_COLUMN`."""
    batches = rows_by_poll.items()
    return union_all(
        rows.withColumn(POLL_COLUMN, lit(seq).cast("long")) for seq, rows in batches
    )


def deliver(
    change: Transaction,
    entity: Entity,
    rows: DataFrame,
    ids: DataFrame,
    polls: Mapping[int, PollRequest],
) -> None:
    """Write rows tagged with `POLL_COLUMN` as the batches of `polls`.

    Orders are written with their line items nested, and must all appear in `ids`.
    """
    if has_line_items(entity):
        order_ids = ids.select(col("id").alias(ITEM_JOIN_KEYS["id"]))
        items, _ = prefilter_by_keys(
            read_line_items(change, entity), order_ids, order_ids.columns
        )
        rows = extraction.with_nested_items(rows, items, ids)
    write_batches(change, entity, rows, polls)


def paginate_polls(
    poll_requests: DataFrame, by_time: bool = False
) -> Iterator[dict[int, PollRequest]]:
    """Yield pages of up to `POLLS_PER_COMMIT` polls, ordered by `seq` (by `as_of` first if `by_time`)."""

    def micros_to_datetime(micros: int | None) -> datetime | None:
        return None if micros is None else _EPOCH + timedelta(microseconds=micros)

    as_of_micros = unix_micros("as_of").alias("clock")
    parameters = poll_requests.select(
        "seq", as_of_micros, "datalength", unix_micros("fromtime")
    )
    sort_columns = ["clock", "seq"] if by_time else ["seq"]
    remaining = ordered = parameters.orderBy(*sort_columns)
    while page := remaining.take(POLLS_PER_COMMIT):
        yield {
            seq: PollRequest(
                micros_to_datetime(as_of),
                limit and max(limit, 0),
                from_time=micros_to_datetime(from_time),
            )
            for seq, as_of, limit, from_time in page
        }
        if len(page) < POLLS_PER_COMMIT:
            return
        cursor = (lit(page[-1][name]).cast("long").alias(name) for name in sort_columns)
        remaining = ordered.filter(struct(*sort_columns) > struct(*cursor))


def serve_logged_polls(
    store: Store, entity: Entity, poll_requests: DataFrame, exclusive: bool = False
) -> None:
    """Serve all logged polls for one buffer; see `answer_in_turn`."""
    entity_polls = filter_by_entity(poll_requests, entity)
    delivered = None
    for polls in paginate_polls(entity_polls):
        if exclusive and (version := store.latest()).has(batches_table(entity)):
            poll_seqs = entity_polls.select(col("seq").alias(POLL_COLUMN))
            delivered = semi_join(
                read_batches(version, entity), poll_seqs, [POLL_COLUMN]
            )
        step = partial(
            answer_in_turn,
            entity=entity,
            polls=polls,
            exclusive=exclusive,
            taken=delivered,
        )
        store.commit(step)


def build_commit_label(job: str, *parameters: object) -> str:
    """Build a deterministic commit label from a job name and its parameters."""
    return f"{job}-{hashlib.sha256(repr(parameters).encode()).hexdigest()[:16]}"


def has_line_items(entity: Entity) -> bool:
    return entity.name == ORDERS.name


def read_line_items(version: Version, orders: Entity) -> DataFrame:
    """Read the line items from the same environment as `orders`."""
    return version.read(buffer_table(LINE_ITEMS, orders.sandbox))


def _queue_columns(entity: Entity) -> Sequence[str]:
    return (
        ORDER_QUEUE_COLUMNS
        if has_line_items(entity)
        else (*PRIORITY_ORDER, *entity.key)
    )
