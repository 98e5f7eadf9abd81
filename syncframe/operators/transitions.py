"""Status transitions for buffer rows: claims, failures and acknowledgements.

Each operator returns the full updated table plus `TOUCHED_COLUMN`, which is true for the rows
referenced by the input. This lets a job skip rewriting the parts of a table with no such rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    get,
    isnotnull,
    lit,
    min_by,
    nvl2,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from syncframe.entities import ROW_ID, ROW_KEY
from syncframe.functions.status import (
    FAILED,
    RETRY,
    SYNCED,
    status_after_claim,
    status_after_failures,
)
from syncframe.operators.frames import save_scratch
from syncframe.operators.joins import with_match_flag, lookup_join
from syncframe.operators.scan import running_row_number, with_running_aggregates

TOUCHED_COLUMN = "_touched"
WRITE_TIME_COLUMN = "_written"


def claim(buffer: DataFrame, picks: DataFrame, key: Sequence[str]) -> DataFrame:
    """Claim every row whose business key appears in `picks`, whether or not it is pending."""
    status = col("sync_status")
    new_status = when(col(TOUCHED_COLUMN), status_after_claim(status)).otherwise(status)
    flagged = with_match_flag(buffer.drop(TOUCHED_COLUMN), picks, key, TOUCHED_COLUMN)
    return flagged.withColumn("sync_status", new_status)


def count_reports(named: DataFrame) -> DataFrame:
    """Count the distinct failure reports per entity and row id, as `reports`."""
    return (
        named.filter(isnotnull(ROW_ID))
        .groupBy(*ROW_KEY)
        .agg(count_distinct("seq").alias("reports"))
    )


def replay_failures(buffer: DataFrame, counts: DataFrame) -> DataFrame:
    """Advance each row's status one step towards 'failed' for each of its `reports` in `counts`."""
    failure_counts = counts.select(ROW_ID, col("reports").alias(TOUCHED_COLUMN))
    return lookup_join(
        buffer.drop(TOUCHED_COLUMN), failure_counts, [ROW_ID]
    ).withColumns(
        {
            "sync_status": status_after_failures(
                col("sync_status"), col(TOUCHED_COLUMN)
            ),
            TOUCHED_COLUMN: isnotnull(TOUCHED_COLUMN),
        }
    )


def escalate(buffer: DataFrame, ids: DataFrame) -> DataFrame:
    """Apply exactly one failure to each row in `ids`, ignoring duplicate ids."""
    return replay_failures(
        buffer, ids.select(ROW_ID).distinct().withColumn("reports", lit(1))
    )


def get_latest_acks(acks: DataFrame) -> DataFrame:
    """Return the latest version acked by the CRM and the latest ack time per entity and row id."""
    return (
        acks.filter(isnotnull(ROW_ID))
        .groupBy(*ROW_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("delivered_modified_date", "acked_at")
            )
        )
    )


def acknowledge(buffer: DataFrame, latest: DataFrame) -> DataFrame:
    """Mark the rows in `latest` (see `get_latest_acks`) as synced up to the acked version.

    The sync date is that version's modification date rather than the wall-clock time, so an
    edit made during delivery stays pending.
    """
    is_acked = isnotnull(TOUCHED_COLUMN)
    acked_versions = latest.select(
        ROW_ID,
        lit(True).alias(TOUCHED_COLUMN),
        col("delivered_modified_date").alias("_version"),
    )
    updates = {
        "sync_status": when(is_acked, SYNCED).otherwise(col("sync_status")),
        "last_synced_date": when(is_acked, col("_version")).otherwise(
            col("last_synced_date")
        ),
        TOUCHED_COLUMN: is_acked,
    }
    return (
        lookup_join(buffer.drop(TOUCHED_COLUMN), acked_versions, [ROW_ID])
        .withColumns(updates)
        .drop("_version")
    )


def apply_feedback_in_time_order(
    buffer: DataFrame, webhooks: DataFrame, named: DataFrame, latest: DataFrame
) -> DataFrame:
    """Apply failures and acks as if they had been interleaved with `webhooks` in time order.

    The webhooks must already be applied. Each one overwrote its entire row, so earlier feedback
    is ignored. The latest remaining ack resets the status, and two subsequent failures are
    enough to reach 'failed', so no other history is needed.
    """
    feedback_by_row = (
        _get_latest_failures(named)
        .join(latest, ROW_ID, "full")
        .select(
            ROW_ID,
            struct("failed_at", "acked_at", "delivered_modified_date").alias(
                "_answers"
            ),
        )
    )
    feedback = col("_answers")
    written_at = col(WRITE_TIME_COLUMN)

    def is_active_failure(failed_at: Column) -> Column:
        return ~(
            (failed_at < written_at) | (failed_at <= feedback["acked_at"])
        ).eqNullSafe(True)

    is_acked = coalesce(
        feedback["acked_at"] >= written_at, feedback["acked_at"].isNotNull()
    )
    status = when(is_acked, SYNCED).otherwise(col("sync_status"))
    synced_date = when(is_acked, feedback["delivered_modified_date"]).otherwise(
        col("last_synced_date")
    )
    failure_count = array_size(F.filter(feedback["failed_at"], is_active_failure))
    updates = {
        "sync_status": status_after_failures(status, failure_count),
        "last_synced_date": synced_date,
        TOUCHED_COLUMN: feedback.isNotNull(),
    }
    with_feedback = lookup_join(
        buffer.drop(TOUCHED_COLUMN), save_scratch(feedback_by_row), [ROW_ID]
    )
    return (
        with_write_time(with_feedback, webhooks)
        .withColumns(updates)
        .drop("_answers", WRITE_TIME_COLUMN)
    )


def escalate_after_edits(
    updated_buffer: DataFrame,
    webhooks: DataFrame,
    new_failures: DataFrame,
    all_failures: DataFrame,
) -> DataFrame:
    """Apply the failures received at or after the webhook that last wrote each row.

    Rows flagged in `TOUCHED_COLUMN` were just rewritten, so they are checked against
    `all_failures`. Other rows already reflect their earlier failures and only need `new_failures`.
    """

    def get_failure_times(named: DataFrame, output_column: str) -> DataFrame:
        return _get_latest_failures(named).withColumnRenamed("failed_at", output_column)

    with_failures = lookup_join(
        lookup_join(updated_buffer, get_failure_times(new_failures, "_new"), [ROW_ID]),
        get_failure_times(all_failures, "_ever"),
        [ROW_ID],
    )
    failure_times = when(col(TOUCHED_COLUMN), col("_ever")).otherwise(col("_new"))
    failure_count = array_size(
        F.filter(
            failure_times,
            lambda failed_at: ~(failed_at < col(WRITE_TIME_COLUMN)).eqNullSafe(True),
        )
    )
    updates = {
        "sync_status": status_after_failures(col("sync_status"), failure_count),
        TOUCHED_COLUMN: col(TOUCHED_COLUMN) | isnotnull("_new"),
    }
    return (
        with_write_time(with_failures, webhooks)
        .withColumns(updates)
        .drop("_new", "_ever", WRITE_TIME_COLUMN)
    )


def with_write_time(buffer: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Add `WRITE_TIME_COLUMN`: the `received_at` of the last webhook to write each row, if any."""
    write_times = webhooks.select("seq", lit(0).cast("long"), "received_at")
    # Most rows have a null `last_seq`. Salt the join key so they do not all go to one task.
    salted = buffer.withColumn("_salt", nvl2("last_seq", lit(0), xxhash64(ROW_ID)))
    join_key = ["last_seq", "_salt"]
    return lookup_join(
        salted, write_times.toDF(*join_key, WRITE_TIME_COLUMN), join_key
    ).drop("_salt")


def get_first_reports(named: DataFrame) -> DataFrame:
    """Return the report count (`reports`) and up to two `first_reports` per entity and row id."""
    reports = (
        named.filter(isnotnull(ROW_ID))
        .groupBy(*ROW_KEY, "seq", "received_at")
        .agg(min_by("error_text", "pos").alias("error_text"))
    )
    report = struct(
        col("seq").alias("failed_seq"),
        col("received_at").alias("failed_at"),
        "error_text",
    )
    first_two = sort_array(collect_list(when(col("place") <= 2, report)))
    return (
        with_running_aggregates(reports, ROW_KEY, ["seq"], place=running_row_number())
        .groupBy(*ROW_KEY)
        .agg(F.max("place").alias("reports"), first_two.alias("first_reports"))
    )


def get_dead_letters(buffer: DataFrame, first_reports: DataFrame) -> DataFrame:
    """Return the full rows that end as 'failed', with the report that caused the transition.

    `first_reports` is the output of `get_first_reports`.
    """
    status = col("sync_status")
    cause_index = when(status == FAILED, None).when(status == RETRY, 0).otherwise(1)
    return (
        lookup_join(buffer, first_reports.drop("entity"), [ROW_ID])
        .withColumn("_cause", get("first_reports", cause_index))
        .withColumn("sync_status", status_after_failures(status, col("reports")))
        .filter(status == FAILED)
        .withColumn("reports", coalesce("reports", lit(0)))
        .select("*", "_cause.*")
        .drop("first_reports", "_cause")
    )


def _get_latest_failures(named: DataFrame) -> DataFrame:
    """Collect the timestamps of the latest two failure reports per row id into `failed_at`."""
    window = Window.partitionBy(ROW_ID).orderBy(desc("received_at"))
    return (
        named.select(ROW_ID, "seq", "received_at")
        .distinct()
        .withColumn("place", row_number().over(window))
        .filter(
            col("place") <= 2
        )  # Spark applies this limit before the shuffle as well.
        .groupBy(ROW_ID)
        .agg(collect_list("received_at").alias("failed_at"))
    )
