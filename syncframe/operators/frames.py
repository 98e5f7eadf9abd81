"""Helpers to combine DataFrames and persist intermediate results that survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, count, inline_outer, lit

from syncframe.session import (
    get_checkpoint_dir,
    new_scratch_dir,
    get_shuffle_partitions,
)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    frames = list(frames)
    if len(frames) <= 1:
        return frames[0]
    mid = len(frames) // 2
    return union_all(frames[:mid]).unionByName(
        union_all(frames[mid:]), allowMissingColumns=True
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint rows to the shared directory so later plans reuse them without recomputing."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def save_scratch(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but writes Parquet so the actual size determines the join strategy.

    A checkpoint inherits its plan's size estimate, which filters never reduce and each self-join
    squares. A written table has an accurate size, so Spark broadcasts it if it is small.
    """
    path = new_scratch_dir(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_measured(
    rows: DataFrame,
    save: Callable[[DataFrame], DataFrame] = save_scratch,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, int]]:
    """Save rows, collecting the row count (as `rows`) and the `aggregates` in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    saved = save(rows.observe(observation, count(lit(1)).alias("rows"), *metrics))
    return saved, observation.get


def repartition_fixed(
    rows: DataFrame, partition_cols: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition rows into a fixed number of partitions, by default the shuffle partition count.

    Adaptive query execution would otherwise coalesce partitions by compressed size. The rows of
    a hot key compress so well that they would end up in a single task again.
    """
    return rows.repartition(
        num_partitions or get_shuffle_partitions(rows.sparkSession), *partition_cols
    )


def with_pushdown_barrier(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, blocking predicate pushdown on them.

    Catalyst pushes a filter below a projection by copying the projected expression, so an
    expensive one would be evaluated several times per row. A generator prevents this.
    """
    return rows.select("*", inline_outer(array(struct_col)))
