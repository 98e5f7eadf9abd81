"""Merge CRM changes into the mirror.

A record with a new key is inserted. A record with an existing key is accepted only if its date is
at least the stored date, and then overwrites the typed columns and the properties it contains.
A rejected record is dropped entirely, so the outcome depends on arrival order.

A log is replayed without looping over requests. A key's stored row and its change records are
its *versions*. A rejected version never advances the key's date, so the stored date before any
version is the maximum earlier date, and one ordered scan determines all outcomes
(`with_version_outcomes`). Accepted versions are then merged (`aggregate_versions`). For
non-skewed keys, both steps share a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from syncframe.entities import MIRROR_KEY
from syncframe.functions.objects import merge_properties, normalize_json
from syncframe.functions.times import floor_div
from syncframe.operators.frames import union_all
from syncframe.operators.joins import (
    apply_with_skew_split,
    with_match_flag,
    semi_join,
    rows_missing,
)
from syncframe.operators.scan import (
    running_max,
    running_min,
    running_row_number,
    with_running_aggregates,
)
from syncframe.operators.transitions import TOUCHED_COLUMN

ENVELOPE_COLUMNS = ("created_date", "last_modified_date", "is_deleted")
MIRROR_VALUE_COLUMNS = (
    "created_date",
    "last_modified_date",
    "properties",
    "is_deleted",
)
MIRROR_COLUMNS = (*MIRROR_KEY, *MIRROR_VALUE_COLUMNS)

# Spark sorts fastest on the eight-byte prefix of the first column, which CRM ids tend to share.
# Versions are therefore grouped by key hash first, then by the key itself.
KEY_HASH = "_key_hash"
HASHED_RECORD_KEY = (KEY_HASH, *MIRROR_KEY)

# Maximum number of versions of one key collected into a single row.
FOLD_LIMIT = 2048

_MIN_LONG = -(2**63)


def union_versions(
    mirror: DataFrame, records: DataFrame, key: Sequence[str] = MIRROR_KEY
) -> DataFrame:
    """Union stored rows, whose `seq` is null, with change records."""
    return with_arrival_order(
        union_all([mirror, records.withColumn("last_seq", col("seq"))]), key
    )


def with_arrival_order(rows: DataFrame, key: Sequence[str] = MIRROR_KEY) -> DataFrame:
    """Add the columns used to group and order versions: `KEY_HASH` and `arrival`."""
    arrival = coalesce("seq", lit(_MIN_LONG))
    return rows.withColumns({KEY_HASH: xxhash64(*key), "arrival": arrival})


def is_live() -> Column:
    """True for a mirror row that is not flagged as deleted."""
    return ~col("is_deleted").eqNullSafe(True)


def is_accepted() -> Column:
    """True if the `outcome` from `with_version_outcomes` means the version was applied."""
    return col("outcome").isin("inserted", "updated")


def with_version_outcomes(
    versions: DataFrame, by: Sequence[str], largest: int | None = None
) -> DataFrame:
    """Add each version's `number`, the key's previously stored date (`held_date`) and `outcome`.

    The outcome is 'inserted' or 'updated' for an accepted version. A rejected one is 'frozen'
    (the key's first version has no date, so it never changes), 'undated' or 'stale'.
    """
    modified_date = col("last_modified_date")
    stored_date = col("held_date")
    scanned = with_running_aggregates(
        versions,
        by,
        ["arrival"],
        largest,
        number=running_row_number(),
        _first=running_min("arrival").before(),
        _first_dated=running_min(
            when(modified_date.isNotNull(), col("arrival"))
        ).before(),
        held_date=running_max(modified_date).before(),
    )
    outcome = (
        when(isnull("_first"), "inserted")
        .when(stored_date.isNull(), "frozen")
        .when(modified_date.isNull(), "undated")
        .when(modified_date < stored_date, "stale")
        .otherwise("updated")
    )
    return (
        scanned.withColumn(
            "held_date", when(col("_first_dated") == col("_first"), stored_date)
        )
        .withColumn("outcome", outcome)
        .drop("_first", "_first_dated")
    )


def get_change_outcomes(mirror: DataFrame, records: DataFrame) -> DataFrame:
    """Return only the change records, with the columns added by `with_version_outcomes`."""
    versions = union_versions(mirror.select(*MIRROR_KEY, "last_modified_date"), records)
    return with_version_outcomes(versions, HASHED_RECORD_KEY).filter(isnotnull("seq"))


def get_accepted_versions(
    versions: DataFrame, by: Sequence[str], largest: int
) -> DataFrame:
    """Return the accepted versions, each with its `number` among all versions of its key."""
    return (
        with_version_outcomes(versions, by, largest)
        .filter(is_accepted())
        .drop("held_date", "outcome")
    )


def aggregate_versions(
    versions: DataFrame,
    by: Sequence[str],
    largest: int,
    order: Sequence[str] = ("arrival",),
) -> DataFrame:
    """Aggregate each key's versions into one row. `number` must increase with `order`.

    The row has the typed columns of the last version, `last_seq`, the `versions` count, and the
    property `layers` still to be merged. Up to `largest` versions per key are first merged in
    parallel, in blocks of consecutive versions, until at most `FOLD_LIMIT` remain.
    """
    sorted_versions = sort_array(
        collect_list(struct(*order, *MIRROR_VALUE_COLUMNS))
    ).alias("run")
    totals = F.sum("versions").alias("versions"), F.max("last_seq").alias("last_seq")
    latest_cols = {
        name: element_at("run", -1)[name] for name in (*order, *ENVELOPE_COLUMNS)
    }

    def collect_versions(rows: DataFrame, *block_cols: Column) -> DataFrame:
        grouped = rows.groupBy(*by, *block_cols).agg(sorted_versions, *totals)
        return grouped.withColumns(
            latest_cols | {"layers": col("run.properties")}
        ).drop("run")

    rows = versions.withColumn("versions", lit(1))
    while largest > FOLD_LIMIT:
        blocks = collect_versions(
            rows, floor_div(col("number"), FOLD_LIMIT).alias("number")
        )
        rows = blocks.withColumn("properties", merge_properties("layers"))
        largest = largest // FOLD_LIMIT + 1
    return collect_versions(rows)


def replay_mirror(
    mirror: DataFrame,
    records: DataFrame,
    deletions: DataFrame,
    key: Sequence[str] = MIRROR_KEY,
    is_normal: bool = False,
) -> DataFrame:
    """Return the mirror after applying change records and deletions in `seq` order.

    A deletion soft-deletes a row unless a later record is accepted for it. `last_seq` is the last
    request that affected the row. Rows not referenced by any request are not replayed; their
    properties JSON is normalized, unless `is_normal` indicates that it already is.
    """
    changes = union_all([records, deletions])
    untouched = rows_missing(mirror, changes, key)
    if not is_normal:
        untouched = untouched.withColumn("properties", normalize_json("properties"))
    replayed = replay_versions(
        semi_join(mirror, changes, key), records, deletions, key, mirror
    )
    return union_all([replayed, untouched]).select(*replayed.columns)


def replay_versions(
    mirror: DataFrame,
    records: DataFrame,
    deletions: DataFrame,
    key: Sequence[str] = MIRROR_KEY,
    whole: DataFrame | None = None,
) -> DataFrame:
    """Like `replay_mirror`, for a subset of the `whole` mirror; its versions share one shuffle."""
    group_cols = [KEY_HASH, *key]
    latest_deletions = (
        with_arrival_order(deletions, key)
        .groupBy(*group_cols)
        .agg(F.max("seq").alias("deleted_seq"))
    )

    def replay_split(versions: DataFrame, largest: int) -> DataFrame:
        accepted = get_accepted_versions(versions, group_cols, largest)
        return aggregate_versions(accepted, group_cols, largest).join(
            latest_deletions, group_cols, "left"
        )

    last_seq = greatest("last_seq", "deleted_seq")
    output_cols = {
        "properties": merge_properties("layers"),
        "is_deleted": when(last_seq == col("deleted_seq"), True).otherwise(
            col("is_deleted")
        ),
        "last_seq": last_seq,
    }
    superset = None if whole is None else union_versions(whole, records, key)
    rows = apply_with_skew_split(
        union_versions(mirror, records, key),
        [KEY_HASH],
        FOLD_LIMIT,
        replay_split,
        superset,
    )
    return rows.withColumns(output_cols).select(*key, *MIRROR_VALUE_COLUMNS, "last_seq")


def compute_net_patches(mirror: DataFrame, records: DataFrame) -> DataFrame:
    """Combine each key's accepted records into a single equivalent `patch`."""

    def aggregate_changes(versions: DataFrame, largest: int) -> DataFrame:
        accepted = get_accepted_versions(versions, HASHED_RECORD_KEY, largest)
        return aggregate_versions(
            accepted.filter(isnotnull("seq")), HASHED_RECORD_KEY, largest
        )

    versions = union_versions(mirror.drop("properties"), records)
    return apply_with_skew_split(
        versions, [KEY_HASH], FOLD_LIMIT, aggregate_changes
    ).select(
        *MIRROR_KEY,
        *ENVELOPE_COLUMNS,
        merge_properties("layers").alias("patch"),
        col("versions").alias("accepted_records"),
        "last_seq",
    )


def rebuild_by_modified_date(mirror: DataFrame, records: DataFrame) -> DataFrame:
    """Rebuild the mirror by merging all versions in modification date order, rejecting none."""
    modified_micros = coalesce(unix_micros("last_modified_date"), lit(_MIN_LONG))
    order_cols = ["dated", "arrival"]

    def aggregate_in_date_order(versions: DataFrame, largest: int) -> DataFrame:
        numbered = with_running_aggregates(
            versions,
            HASHED_RECORD_KEY,
            order_cols,
            largest,
            number=running_row_number(),
        )
        return aggregate_versions(numbered, HASHED_RECORD_KEY, largest, order_cols)

    versions = union_versions(mirror, records).withColumn("dated", modified_micros)
    return (
        apply_with_skew_split(versions, [KEY_HASH], FOLD_LIMIT, aggregate_in_date_order)
        .withColumn("properties", merge_properties("layers"))
        .select(*MIRROR_COLUMNS, "versions")
    )


def full_outer_join_mirrors(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join two mirrors, with values in structs `held` (existing), `given` (incoming)."""
    values = struct(*MIRROR_VALUE_COLUMNS)
    existing = existing.select(*key, values.alias("held"))
    incoming = incoming.select(*key, values.alias("given"))
    return existing.join(incoming, list(key), "full")


def upsert_if_newer(
    mirror: DataFrame, rows: DataFrame, key: Sequence[str] = MIRROR_KEY
) -> DataFrame:
    """Upsert one mirror table into another, recording the result for each key in `action`."""
    existing, incoming = col("held"), col("given")
    is_newer = incoming["last_modified_date"] >= existing["last_modified_date"]
    action = (
        when(existing.isNull(), "inserted")
        .when(incoming.isNull(), "untouched")
        .when(is_newer, "updated")
        .otherwise("kept")
    )
    accepted = when(existing.isNull() | is_newer, incoming)
    properties = merge_properties(array(existing["properties"], accepted["properties"]))
    return (
        full_outer_join_mirrors(mirror, rows, key)
        .withColumn(
            "next", coalesce(accepted, existing).withField("properties", properties)
        )
        .select(*key, action.alias("action"), "next.*")
    )


def soft_delete(
    mirror: DataFrame, ids: DataFrame, key: Sequence[str] = MIRROR_KEY
) -> DataFrame:
    """Set `is_deleted` and `TOUCHED_COLUMN` on rows matching `ids`, and change nothing else."""
    flagged = with_match_flag(mirror, ids, key, TOUCHED_COLUMN)
    return flagged.withColumn("is_deleted", col(TOUCHED_COLUMN) | col("is_deleted"))
