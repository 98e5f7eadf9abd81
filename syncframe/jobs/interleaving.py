"""Serve logged polls interleaved with the other requests that modify a buffer.

Only polls depend on rows they do not reference, so all requests between two polls are applied in
bulk. Only the rows that those requests reference are carried between polls with all their columns;
the rest can only be claimed. Line items are counted once, and batches and buffer are written once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from syncframe.entities import ITEM_JOIN_KEYS, Entity, PollRequest
from syncframe.functions.times import instant
from syncframe.jobs.extract import (
    deliver,
    has_line_items,
    read_line_items,
    union_poll_batches,
    select_batch,
    get_selected_rows,
)
from syncframe.operators.extraction import (
    ID_JOIN_KEY,
    ORDER_QUEUE_COLUMNS,
    build_row_batch,
)
from syncframe.operators.frames import save_measured, save_scratch, union_all
from syncframe.operators.joins import (
    lookup_join,
    semi_join,
    rows_missing,
    prefilter_by_keys,
)
from syncframe.operators.transitions import TOUCHED_COLUMN, claim
from syncframe.session import run_in_parallel
from syncframe.sources.store import Transaction, BucketSelection


class Period(NamedTuple):
    """A time interval from `start` (exclusive) to `end` (inclusive). None means unbounded."""

    start: datetime | None
    end: datetime | None

    def holds(self, column: str) -> Column:
        after_start = col(column) > instant(self.start) if self.start else lit(True)
        return (
            after_start & (col(column) <= instant(self.end))
            if self.end
            else after_start
        )

    def cut_at(self, polls: Iterable[PollRequest]) -> Iterator[Period]:
        """Yield the period up to each poll, then the remainder. Out-of-order polls get an empty period."""
        watermark = self.start
        for poll in polls:
            period = Period(watermark, max(poll.as_of, watermark or poll.as_of))
            yield period
            watermark = period.end
        yield Period(watermark, self.end)


def assign_periods(
    pages: Iterator[dict[int, PollRequest]],
) -> Iterator[tuple[dict[int, PollRequest], Period]]:
    """Yield each page of polls with the period up to its last poll. The final period is open-ended."""
    watermark = None
    for polls, next_page in pairwise(chain([next(pages, {})], pages, [None])):
        *_, remainder = Period(watermark, None).cut_at(polls.values())
        yield polls, Period(watermark, remainder.start if next_page else None)
        watermark = remainder.start


def answer_between(
    change: Transaction,
    entity: Entity,
    polls: Mapping[int, PollRequest],
    advance: Callable[[DataFrame, Period], DataFrame],
    named: Callable[[Period], Iterable[DataFrame]],
    whole: Period = Period(None, None),
) -> None:
    """Replay the period `whole` against a buffer, serving `polls` in the given order.

    `advance` applies the non-poll requests of a subperiod to the buffer. `named` returns DataFrames
    of keys, using the buffer's column names, that match every row `advance` needs for a period.
    """
    *periods, remainder = whole.cut_at(polls.values())
    buffer = change.read(entity.table)
    selected_by_poll = {}
    batches = {}

    def write_buffer(state: DataFrame) -> None:
        change.write(
            entity.table,
            advance(state, remainder).drop(TOUCHED_COLUMN),
            region=BucketSelection(entity.key),
        )

    def apply_claims(rows: DataFrame) -> DataFrame:
        return (
            claim(rows, union_all(selected_by_poll.values()), entity.key)
            if selected_by_poll
            else rows
        )

    if not polls:
        write_buffer(buffer)
        return
    affected, unaffected = _split_by_keys(
        buffer, named(Period(whole.start, remainder.start))
    )
    base_queue = unaffected
    base_metrics = {"rows": 0}
    weights = None
    if has_line_items(entity):
        weights = _compute_item_weights(change, entity)
        base_queue, base_metrics = save_measured(_with_weights(unaffected, weights))
    for (seq, poll), period in zip(polls.items(), periods):
        affected, metrics = save_measured(
            advance(affected, period).drop(TOUCHED_COLUMN)
        )
        queue = affected
        if has_line_items(entity):
            queue = _with_weights(
                affected, semi_join(weights, affected, list(ITEM_JOIN_KEYS))
            )
        queue = union_all([queue, apply_claims(base_queue)])
        selected_by_poll[seq] = save_scratch(
            select_batch(queue, entity, poll, base_metrics["rows"] + metrics["rows"])
        )
        if has_line_items(entity):
            batches[seq] = semi_join(affected, selected_by_poll[seq], ID_JOIN_KEY)
        else:
            batches[seq] = build_row_batch(affected, selected_by_poll[seq], entity.key)
        affected = claim(affected, selected_by_poll[seq], entity.key)

    selected = union_poll_batches(selected_by_poll)
    join_keys = ID_JOIN_KEY if has_line_items(entity) else entity.key
    candidates, _ = prefilter_by_keys(unaffected, selected, join_keys)
    rows = union_all(
        [
            union_poll_batches(batches),
            get_selected_rows(candidates, entity, selected_by_poll, join_keys),
        ]
    )
    claimable, unmatched = prefilter_by_keys(unaffected, selected, entity.key)
    writes = [
        partial(deliver, change, entity, rows, selected, polls),
        partial(
            write_buffer, union_all([affected, apply_claims(claimable), unmatched])
        ),
    ]
    run_in_parallel(change.store.spark, writes)


def _split_by_keys(
    rows: DataFrame, named: Iterable[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that match any key in `named` and those that match none."""
    matching = []
    for keys in named:
        keys = save_scratch(keys.distinct())
        matching.append(semi_join(rows, keys, keys.columns))
        rows = rows_missing(rows, keys, keys.columns)
    return union_all(matching), rows


def _compute_item_weights(change: Transaction, orders: Entity) -> DataFrame:
    order_keys = (col(child).alias(parent) for parent, child in ITEM_JOIN_KEYS.items())
    weight = (count(lit(1)) + 1).alias("weight")
    return save_scratch(
        read_line_items(change, orders).groupBy(*order_keys).agg(weight)
    )


def _with_weights(orders: DataFrame, weights: DataFrame) -> DataFrame:
    queue = orders.select(*ORDER_QUEUE_COLUMNS, "last_synced_date")
    return lookup_join(queue, weights, list(ITEM_JOIN_KEYS)).fillna({"weight": 1})
