"""Skew-resistant running aggregates over ordered groups of any size.

A window function processes each group in one task, or the whole table if it is unpartitioned.
`with_running_aggregates` first range-partitions oversized groups into *slices*, using sampled
boundaries. The window then runs per slice, and each result is combined with the aggregate of the
preceding slices. Sampling only affects load balancing: any boundaries give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from syncframe.functions.documents import JSON_OPTIONS, to_json_document
from syncframe.operators.frames import (
    with_pushdown_barrier,
    materialize,
    save_measured,
    repartition_fixed,
)
from syncframe.session import get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.syncframe.scan.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16
# Caps the sample, the slice boundaries and the broadcast aggregates, regardless of table size.
MAX_SLICES = 16_384

_GROUP = "_scan_group"
_PLACE = "_scan_place"
_SLICE = "_scan_slice"


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A cumulative aggregate of `value` in a group, with a function to combine partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before(self) -> RunningAggregate:
        """Return a copy that excludes the current row; it yields null for a group's first row."""
        return replace(self, last_row=-1)


def total(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_row_number() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within a group."""
    return total(lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    max_group_size: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, ordered by `order_by` (ascending, nulls last).

    Aggregates run within each `group_by` group, or over the whole table if `group_by` is empty.
    Rows are shuffled once. They are materialized first, unless `max_group_size`, a known upper
    bound on rows per group, is at most the minimum slice size.
    """
    spark = rows.sparkSession
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    row_count = 0
    if max_group_size is None or max_group_size > min_slice_rows:
        rows, metrics = save_measured(rows, materialize)
        row_count = metrics["rows"]
    num_partitions = get_shuffle_partitions(spark)
    num_slices = min(
        row_count // min_slice_rows, num_partitions * SLICES_PER_PARTITION, MAX_SLICES
    )

    keyed = rows.withColumns(
        {_PLACE: _sort_key(group_by, order_by), _GROUP: xxhash64(lit(0), *group_by)}
    )
    boundaries = (
        _sample_slice_boundaries(keyed, num_slices * SAMPLES_PER_SLICE / row_count)
        if num_slices > 1
        else []
    )
    if group_by and not boundaries:
        return _apply_window_aggregates(rows, group_by, order_by, aggregates)
    sliced = _assign_slices(keyed, boundaries)
    partition_by = [_GROUP, _SLICE, *group_by]
    if not boundaries:
        return _apply_window_aggregates(
            sliced, partition_by, order_by, aggregates
        ).drop(_GROUP, _SLICE)
    repartitioned = repartition_fixed(
        sliced, partition_by, min(num_partitions, 2 * num_slices)
    )
    windowed = _apply_window_aggregates(
        repartitioned, partition_by, order_by, aggregates
    )
    return _merge_preceding_slices(windowed, sliced, group_by, aggregates).drop(
        _GROUP, _SLICE
    )


def _sort_key(group_by: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build a struct that sorts by `group_by`, then by `order_by` with nulls last."""
    parts = [
        *map(col, group_by),
        *(part for name in order_by for part in (isnull(name), col(name))),
    ]
    return struct(*(part.alias(f"_{index}") for index, part in enumerate(parts)))


def _sample_slice_boundaries(keyed: DataFrame, fraction: float) -> list[Row]:
    """Return sorted boundaries that split large groups evenly, as `group` and `place` (JSON)."""

    def is_boundary(row: Column, index: Column) -> Column:
        slice_start = get("sample", index - SAMPLES_PER_SLICE)
        return (index % SAMPLES_PER_SLICE == 0) & (slice_start[_GROUP] == row[_GROUP])

    return (
        keyed.sample(min(1.0, fraction), seed=0)
        .agg(sort_array(collect_list(struct(_PLACE, _GROUP))).alias("sample"))
        .select(inline(F.filter("sample", is_boundary)))
        .select(
            col(_GROUP).alias("group"), to_json_document(col(_PLACE)).alias("place")
        )
        .collect()
    )


def _assign_slices(keyed: DataFrame, boundaries: list[Row]) -> DataFrame:
    """Assign slice ids by binary search over `boundaries`. Rows of unsplit groups get null."""
    level_type = ArrayType(keyed.schema[_PLACE].dataType)
    is_split_group = col(_GROUP).isin(
        sorted({boundary.group for boundary in boundaries})
    )
    sliced = keyed.withColumn(_SLICE, when(is_split_group, 0))
    # Each iteration descends one level of the search tree and appends one bit to the slice id.
    for height in reversed(range(len(boundaries).bit_length())):
        level_json = ",".join(
            boundary.place
            for boundary in boundaries[2**height - 1 :: 2 ** (height + 1)]
        )
        boundary = get(
            from_json(lit(f"[{level_json}]"), level_type, JSON_OPTIONS), _SLICE
        )
        next_bit = when(boundary <= col(_PLACE), 1).otherwise(0)
        sliced = sliced.withColumn(_SLICE, col(_SLICE) * 2 + next_bit)
    with_barrier = with_pushdown_barrier(sliced, struct(_GROUP, _SLICE))
    return with_barrier.drop(_PLACE, sliced[_GROUP], sliced[_SLICE])


def _apply_window_aggregates(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*map(asc_nulls_last, order_by))
    return rows.withColumns(
        {
            name: agg.aggregate(agg.value).over(
                window.rowsBetween(Window.unboundedPreceding, agg.last_row)
            )
            for name, agg in aggregates.items()
        }
    )


def _merge_preceding_slices(
    windowed: DataFrame,
    sliced: DataFrame,
    group_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Combine each row's aggregates with those of the preceding slices in its group.

    The broadcast table has at most two rows per slice boundary.
    """
    join_key = struct(_SLICE, *group_by)
    prefix = col("_scan_carried")
    window = Window.partitionBy(_GROUP, *group_by).orderBy(_SLICE)
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_columns = [
        agg.aggregate(name).over(window).alias(name) for name, agg in aggregates.items()
    ]
    prefix_aggregates = (
        sliced.filter(isnotnull(_SLICE))
        .groupBy(_SLICE, _GROUP, *group_by)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            join_key.alias("_scan_key"), struct(*prefix_columns).alias("_scan_carried")
        )
    )
    return (
        windowed.join(
            broadcast(prefix_aggregates), join_key == col("_scan_key"), "left"
        )
        .withColumns(
            {
                name: agg.combine(prefix[name], col(name))
                for name, agg in aggregates.items()
            }
        )
        .drop("_scan_key", "_scan_carried")
    )
