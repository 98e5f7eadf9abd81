"""Sync status transitions for buffer rows.

=============  ====================================  ===========  ==============
sync_status    pending when                          after claim  after failure
=============  ====================================  ===========  ==============
not synced     always                                syncing      retry
retry          always                                retry        failed
synced         modified after ``last_synced_date``   syncing      retry
syncing        lease from last modification expired  syncing      retry
null           always                                syncing      retry
failed         never                                 syncing      failed
anything else  never                                 syncing      retry
=============  ====================================  ===========  ==============

An acknowledgement sets any status to ``synced``.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from syncframe.functions.times import in_utc, instant

NOT_SYNCED = "not synced"
RETRY = "retry"
SYNCED = "synced"
SYNCING = "syncing"
FAILED = "failed"
STATUSES = (NOT_SYNCED, RETRY, SYNCED, SYNCING, FAILED)


def is_modified_since_sync() -> Column:
    """Return whether the row changed after its last sync, or null if either date is null."""
    return col("last_modified_date") > col("last_synced_date")


def is_pending(as_of: datetime, lease_hours: float = 0) -> Column:
    """Return true for rows pending delivery, and false or null otherwise."""
    return reduce(or_, _pending_conditions(as_of, lease_hours).values())


def pending_reason(as_of: datetime, lease_hours: float = 0) -> Column:
    """Return the reason a row is pending delivery, or null if it is not pending."""
    conditions = _pending_conditions(as_of, lease_hours)
    return coalesce(
        *(when(condition, reason) for reason, condition in conditions.items())
    )


def status_after_claim(status: Column) -> Column:
    """Return ``syncing``, but preserve ``retry`` so that a second failure can be detected."""
    return when(status == RETRY, RETRY).otherwise(SYNCING)


def status_after_failures(status: Column, failure_count: Column) -> Column:
    """Return the status after `failure_count` consecutive failures. A null count means zero."""
    retries_exhausted = (failure_count > 1) | status.isin(RETRY, FAILED)
    return when(
        failure_count > 0, when(retries_exhausted, FAILED).otherwise(RETRY)
    ).otherwise(status)


def _pending_conditions(as_of: datetime, lease_hours: float) -> dict[str, Column]:
    status = col("sync_status")
    lease_cutoff = instant(in_utc(as_of) - timedelta(hours=lease_hours))
    return {
        "new": status.isNull() | (status == NOT_SYNCED),
        "retry": status == RETRY,
        "changed": (status == SYNCED) & is_modified_since_sync(),
        "lease_expired": (status == SYNCING)
        & (col("last_modified_date") <= lease_cutoff),
    }
