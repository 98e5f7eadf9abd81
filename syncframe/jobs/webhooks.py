"""Apply the shops' webhooks to the buffers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from syncframe.entities import Entity, buffer_table
from syncframe.jobs.journal import ingest_requests
from syncframe.operators.requests import check_webhooks, extract_webhook_records
from syncframe.operators.transitions import TOUCHED_COLUMN
from syncframe.operators.upserts import upsert_replace
from syncframe.session import run_in_parallel
from syncframe.sources.store import Transaction


def webhook_journal(sandbox: bool = False) -> str:
    """Return the name of an environment's webhook journal; see `jobs.journal`."""
    return buffer_table("webhook_journal", sandbox)


def admit_webhooks(
    change: Transaction, requests: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    """Validate and journal new webhooks, parsing them with the current schemas of the entities' tables."""
    schemas = {entity: change.read(entity.table).schema for entity in entities}
    validate = partial(check_webhooks, schemas=schemas)
    return ingest_requests(
        change, webhook_journal(entities[0].sandbox), requests, validate
    )


def upsert_records(change: Transaction, entity: Entity, records: DataFrame) -> None:
    """Upsert records from `requests.extract_webhook_records` into an entity's buffer."""
    buckets = change.region(entity.table, records.select("record.*"), entity.key)
    updated_buffer = upsert_replace(
        change.read(entity.table, buckets), records, entity.key
    )
    change.write(entity.table, updated_buffer.drop(TOUCHED_COLUMN), region=buckets)


def apply_webhooks(
    change: Transaction, requests: DataFrame, entities: Sequence[Entity]
) -> None:
    """Upsert new webhook records into the buffers of `entities`, which must share an environment."""
    validated = admit_webhooks(change, requests, entities)
    upserts = [
        partial(upsert_records, change, e, extract_webhook_records(validated, e))
        for e in entities
    ]
    run_in_parallel(change.store.spark, upserts)
