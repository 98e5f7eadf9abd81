"""Write a stream to a store with one commit per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from syncframe.sources.landing import (
    UNREADABLE_TABLE,
    filter_readable_requests,
    get_unreadable_lines,
)
from syncframe.sources.snapshots import repartition_small_input
from syncframe.sources.store import Transaction, Store


def start_batch_query(
    store: Store,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies `process_batch` to each micro-batch with exactly-once semantics.

    `every` is the trigger interval, such as '1 minute'. If omitted, the query stops once caught up.
    After a restart, Spark replays any batch it had not checkpointed as complete. Commits are
    labelled with the batch ID, so the store can skip batches it has already committed. The
    checkpoint is kept under the store root so that it always stays with the data.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"stream-{name}-{batch_id}"
        if store.find(label):
            # Stateful operators save their state only when their output is consumed.
            batch.write.save(format="noop", mode="append")
        else:
            with _cache_landed_batch(batch):
                store.commit(
                    lambda txn: process_batch(txn, _prepare_batch(txn, batch)), label
                )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=store.root / f"streams/{name}")


@contextmanager
def _cache_landed_batch(batch: DataFrame) -> Iterator[None]:
    """Cache a landing batch. Filters are not pushed into it, so each use would reparse every line."""
    with ExitStack() as stack:
        if "unreadable" in batch.columns:
            stack.callback(batch.persist().unpersist)
        yield


def _prepare_batch(txn: Transaction, batch: DataFrame) -> DataFrame:
    """Quarantine unreadable lines from `read_payloads` and repartition to parse bodies in parallel."""
    # All streams share this table, so skip empty writes to avoid unnecessary commit conflicts.
    if "unreadable" in batch.columns and not get_unreadable_lines(batch).isEmpty():
        txn.add(UNREADABLE_TABLE, get_unreadable_lines(batch))
    batch = filter_readable_requests(batch)
    return repartition_small_input(batch, "seq") if "body" in batch.columns else batch
