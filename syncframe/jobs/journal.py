"""Request journals, which record the logged requests that a store has accepted or rejected.

A journal is committed atomically with the tables that its requests modified, so each request is
applied exactly once. Its ``verdict=refused`` partitions serve as the quarantine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from syncframe.operators.joins import rows_missing
from syncframe.operators.requests import get_rejected_requests
from syncframe.sources.store import Transaction, Version


def verdict() -> Column:
    """Return a column that labels each validated request as 'accepted' or 'refused'."""
    return when(isnull("reason"), "accepted").otherwise("refused")


def ingest_requests(
    change: Transaction,
    journal: str,
    requests: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Validate the requests that are not yet in the journal, append them to it and return them.

    Accepted requests are stored as typed records, so no body is parsed twice. Rejected requests
    are stored with their rejection reason and raw body.
    """
    validated = validate(filter_new_requests(change, journal, requests))
    entries = validated.withColumn("body", when(isnotnull("reason"), col("body")))
    return change.add(journal, entries, layout={"verdict": verdict()})


def filter_new_requests(
    version: Version, journal: str, requests: DataFrame
) -> DataFrame:
    """Return the requests whose `seq` is not in the journal."""
    if not version.has(journal):
        return requests
    return rows_missing(
        requests, read_entries_since(version.read(journal), requests), ["seq"]
    )


def read_entries_since(journal: DataFrame, requests: DataFrame) -> DataFrame:
    """Return entries from the lowest `seq` in `requests` onward, skipping older data via file statistics."""
    min_seq = requests.agg(F.min("seq")).first()[0]
    return journal.filter(col("seq") >= lit(min_seq))


def read_quarantined(version: Version, journal: str) -> DataFrame:
    """Read the quarantined requests in full, each with its rejection `reason`."""
    return get_rejected_requests(version.read(journal))
