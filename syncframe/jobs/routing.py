"""Route each logged request to its target's partition or to the quarantine."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnull, lit, when
from pyspark.sql.types import StructType

from syncframe.entities import Entity
from syncframe.functions.names import folder_name, mirror_target_table
from syncframe.jobs.journal import read_entries_since, verdict
from syncframe.operators.frames import union_all
from syncframe.operators.joins import rows_missing
from syncframe.operators.requests import (
    check_failure_reports,
    check_mirror_requests,
    check_webhooks,
)
from syncframe.sources.store import Transaction

ROUTED_TABLE = "routed_requests"

# HTTP response codes for accepted and rejected requests.
ACCEPTED_STATUS, REFUSED_STATUS = 204, 500


def route(
    change: Transaction,
    logs: Mapping[str, DataFrame],
    schemas: Mapping[Entity, StructType],
) -> None:
    """Validate and append the requests that have not been routed yet, with their bodies unchanged.

    `logs` maps any of the sources 'mirror', 'webhook' and 'failure' to its requests. The output is
    partitioned as ``verdict=<accepted or refused>/log=<source>/table=<target>``.
    """
    validators = {
        "mirror": check_mirror_requests,
        "webhook": lambda requests: check_webhooks(requests, schemas),
        "failure": check_failure_reports,
    }
    status = when(isnull("reason"), ACCEPTED_STATUS).otherwise(REFUSED_STATUS)

    def route_source(source: str, requests: DataFrame) -> DataFrame:
        if change.has(ROUTED_TABLE):
            already_routed = change.read(ROUTED_TABLE).filter(col("source") == source)
            requests = rows_missing(
                requests, read_entries_since(already_routed, requests), ["seq"]
            )
        target = (
            mirror_target_table()
            if source == "mirror"
            else concat(lit("buffer."), "entity")
        )
        return validators[source](requests).select(
            lit(source).alias("source"),
            target.alias("target"),
            status.alias("status_code"),
            "reason",
            "element_count",
            *requests.columns,
        )

    layout = {
        "verdict": verdict(),
        "log": col("source"),
        "table": folder_name(col("target")),
    }
    change.add(
        ROUTED_TABLE,
        union_all(route_source(*log) for log in logs.items()),
        layout=layout,
    )
