"""Change history of mirror records: versions, property changes, lineage and lost properties.

Every operator takes the stored mirror and its change records (see `requests.mirror_rows`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from syncframe.entities import MIRROR_KEY
from syncframe.functions.objects import (
    json_to_map,
    merge_cumulatively,
    merge_properties,
)
from syncframe.functions.times import SECOND, elapsed_units, floor_div
from syncframe.operators.frames import materialize, repartition_fixed, union_all
from syncframe.operators.joins import apply_with_skew_split
from syncframe.operators.mirror import (
    KEY_HASH,
    HASHED_RECORD_KEY,
    get_accepted_versions,
    get_change_outcomes,
    is_accepted,
    is_live,
    with_version_outcomes,
    union_versions,
    with_arrival_order,
)
from syncframe.operators.scan import (
    running_max,
    running_row_number,
    with_running_aggregates,
)

# Maximum number of versions of one record collected into a single row. A key with at most this
# many versions is processed by one task after a single shuffle.
BLOCK = 128

_BLOCK_KEY = [*HASHED_RECORD_KEY, "block"]
_PROPERTY_KEY = ["_property_hash", *HASHED_RECORD_KEY, "property_name"]


def with_property_map(rows: DataFrame) -> DataFrame:
    """Replace `properties` with `members`, a map of property names to normalized JSON values.

    Spark loses partitioning information when rows pass through Python, so an operator that
    later groups by property saves a shuffle by calling this before grouping by record.
    """
    return rows.withColumn("members", json_to_map("properties")).drop("properties")


def explode_property_map(rows: DataFrame) -> DataFrame:
    """Explode `members` into one row per entry, with `property_name` and `value_json` columns."""
    entries = explode_outer("members").alias("property_name", "value_json")
    return rows.select("*", entries).drop("members").filter(isnotnull("property_name"))


def build_version_history(mirror: DataFrame, records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per record version, with its validity period."""

    def build_snapshots(versions: DataFrame, largest: int) -> DataFrame:
        accepted = get_accepted_versions(versions, HASHED_RECORD_KEY, largest).drop(
            "number"
        )
        numbered = with_running_aggregates(
            accepted,
            HASHED_RECORD_KEY,
            ["arrival"],
            largest,
            number=running_row_number(),
        )
        blocks = _group_into_blocks(numbered, "seq", "last_modified_date", "is_deleted")
        dates = col("versions.last_modified_date")
        next_date = lit(None).cast("timestamp")
        if largest > BLOCK:
            blocks = repartition_fixed(materialize(blocks), _BLOCK_KEY)
            next_starts = blocks.select(
                *HASHED_RECORD_KEY, col("block") - 1, dates[0]
            ).toDF(*_BLOCK_KEY, "next")
            blocks = blocks.join(next_starts, _BLOCK_KEY, "left")
            next_date = col("next")
        with_valid_to = blocks.withColumn(
            "valid_to", array_append(F.slice(dates, 2, BLOCK), next_date)
        )
        exploded = inline_outer(arrays_zip("versions", "merged", "valid_to"))
        return _with_cumulative_merge(with_valid_to, largest).select(
            *MIRROR_KEY, exploded
        )

    return _apply_per_record(mirror, records, build_snapshots).select(
        *MIRROR_KEY,
        col("versions.number").alias("version_no"),
        "versions.seq",
        col("versions.last_modified_date").alias("valid_from"),
        "valid_to",
        # Only a key's first version can have a null date, so `valid_to` is null only for the last.
        isnull("valid_to").alias("is_current"),
        "versions.is_deleted",
        col("merged").alias("properties"),
    )


def get_property_changes(mirror: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per property changed by an accepted record, with its old and new values."""

    def with_previous_value(versions: DataFrame, largest: int) -> DataFrame:
        accepted = get_accepted_versions(
            with_property_map(versions), HASHED_RECORD_KEY, largest
        )
        writes = _explode_hashed_properties(accepted).select(
            *_PROPERTY_KEY, "arrival", "seq", "value_json"
        )
        previous = running_max(struct("arrival", "value_json")).before()
        return with_running_aggregates(
            writes, _PROPERTY_KEY, ["arrival"], largest, previous=previous
        )

    old = col("previous.value_json")
    new = col("value_json")
    return (
        _apply_per_record(mirror, records, with_previous_value)
        .filter(isnotnull("seq") & ~new.eqNullSafe(old))
        .select(
            *MIRROR_KEY,
            "seq",
            "property_name",
            old.alias("old_value"),
            new.alias("new_value"),
        )
    )


def build_property_lineage(mirror: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per property of the final mirror, with the request that last set it."""

    def get_latest_writes(versions: DataFrame, largest: int) -> DataFrame:
        writes = _explode_hashed_properties(
            get_accepted_versions(
                with_property_map(versions), HASHED_RECORD_KEY, largest
            )
        )
        return writes.groupBy(*_PROPERTY_KEY).agg(
            max_by("value_json", "arrival").alias("value_json"),
            F.max("seq").alias("source_seq"),
            count("seq").alias("writes"),
        )

    return _apply_per_record(mirror, records, get_latest_writes).drop(
        "_property_hash", KEY_HASH
    )


def find_lost_properties(mirror: DataFrame, records: DataFrame) -> DataFrame:
    """Return the properties that appear only in dropped records, each with its latest value."""

    def aggregate_properties(versions: DataFrame, largest: int) -> DataFrame:
        outcomes = with_version_outcomes(versions, HASHED_RECORD_KEY, largest)
        if largest <= BLOCK:
            # Most keys have no dropped records; filter them out to avoid parsing their JSON.
            all_accepted = bool_and(is_accepted()).over(
                Window.partitionBy(*HASHED_RECORD_KEY)
            )
            outcomes = outcomes.withColumn("intact", all_accepted).filter(
                ~col("intact")
            )
        by_property = _explode_hashed_properties(with_property_map(outcomes)).groupBy(
            *_PROPERTY_KEY
        )
        return by_property.agg(
            max_by("value_json", "seq").alias("value_json"),
            count(lit(1)).alias("dropped_records"),
            F.max("seq").alias("last_seq"),
            bool_or(is_accepted()).alias("arrived"),
        )

    lost_properties = _apply_per_record(mirror, records, aggregate_properties).filter(
        ~col("arrived")
    )
    return lost_properties.drop("_property_hash", KEY_HASH, "arrived")


def find_undeleted_records(
    mirror: DataFrame, records: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Return accepted records that restore a soft-deleted row, with the request that deleted it."""
    versions = union_versions(mirror.drop("properties"), records)
    delete_events = with_arrival_order(deletions).withColumn("is_deleted", lit(True))
    events = union_all(
        [
            with_version_outcomes(versions, HASHED_RECORD_KEY).filter(is_accepted()),
            delete_events,
        ]
    ).select(*HASHED_RECORD_KEY, "arrival", "seq", "is_deleted", "outcome")
    previous = running_max(struct("arrival", "seq", "is_deleted")).before()
    return (
        with_running_aggregates(
            events, HASHED_RECORD_KEY, ["arrival"], previous=previous
        )
        .filter((col("outcome") == "updated") & col("previous.is_deleted") & is_live())
        .select(
            *MIRROR_KEY,
            "seq",
            col("previous.seq").alias("deleted_seq"),
            isnull("is_deleted").alias("by_omission"),
        )
    )


def compute_staleness(mirror: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the latest date, accepted/dropped counts and max lateness per key in `records`."""
    modified_date = col("last_modified_date")
    held_date = col("held_date")
    lateness = when(~is_accepted(), elapsed_units(modified_date, held_date, SECOND))
    return (
        get_change_outcomes(mirror, records)
        .groupBy(*HASHED_RECORD_KEY)
        .agg(
            F.max(when(is_accepted(), modified_date).otherwise(held_date)).alias(
                "last_modified_date"
            ),
            count_if(is_accepted()).alias("accepted_records"),
            count_if(~is_accepted()).alias("dropped_records"),
            F.max(lateness).alias("max_late_seconds"),
        )
        .drop(KEY_HASH)
    )


def _apply_per_record(
    mirror: DataFrame,
    records: DataFrame,
    operator: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    return apply_with_skew_split(
        union_versions(mirror, records), [KEY_HASH], BLOCK, operator
    )


def _explode_hashed_properties(versions: DataFrame) -> DataFrame:
    sort_prefix = xxhash64(KEY_HASH, "property_name")
    return explode_property_map(versions).withColumn("_property_hash", sort_prefix)


def _group_into_blocks(numbered: DataFrame, *extra_columns: str) -> DataFrame:
    """Group each key's versions, numbered from 1, into sorted blocks of up to `BLOCK` versions."""
    versions = sort_array(collect_list(struct("number", "properties", *extra_columns)))
    block = floor_div(col("number") - 1, BLOCK).alias("block")
    return numbered.groupBy(*HASHED_RECORD_KEY, block).agg(versions.alias("versions"))


def _with_cumulative_merge(blocks: DataFrame, largest: int) -> DataFrame:
    """Add `merged`: the cumulatively merged properties as of each version in a block.

    Each block starts from the previous block's final state. Those states are computed
    recursively, treating the net change of each full block as a single version.
    """
    initial_state = lit("{}")
    if largest > BLOCK:
        net_changes = blocks.filter(size("versions") == BLOCK).select(
            *HASHED_RECORD_KEY,
            (col("block") + 1).alias("number"),
            merge_properties("versions.properties").alias("properties"),
        )
        exploded = inline_outer(arrays_zip("versions.number", "merged")).alias(
            "block", "start"
        )
        end_states = _with_cumulative_merge(
            _group_into_blocks(net_changes), largest // BLOCK
        ).select(*HASHED_RECORD_KEY, exploded)
        blocks = blocks.join(end_states, _BLOCK_KEY, "left")
        initial_state = coalesce("start", initial_state)
    states = merge_cumulatively(array_prepend("versions.properties", initial_state))
    return blocks.withColumn("merged", F.slice(states, 2, BLOCK))
