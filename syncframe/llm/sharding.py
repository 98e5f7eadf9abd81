"""Assign rows to shards with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count; no hash ring or lookup table is needed.
When shards are added, rows move only to the new shards, and only enough to keep them balanced.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from syncframe.operators.scan import running_row_number, with_running_aggregates

# The multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key, in about ln(num_shards) iterations per key."""
    states = keys.astype(np.uint64)
    result = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        states = states * np.uint64(_MULTIPLIER) + np.uint64(1)
        targets = (result[active_indices] + 1) * (2.0**31 / ((states >> 33) + 1))
        in_range = targets < num_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        result[active_indices] = targets[in_range]
    return result


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return a key's zero-based shard.

    Keys are hashed as strings, so their type can safely be widened. Null is a valid key.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(
        xxhash64((col(key) if isinstance(key, str) else key).cast("string"))
    )


def assign_shards(
    rows: DataFrame, num_shards: int, key: str = "doc_id", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add `shard` and `slot`, a consecutive zero-based row number within the shard.

    Slots are ordered by key (nulls last), then by `tie_break`. Rows with the same key share a shard
    but get distinct slots. Numbering a large shard is distributed across tasks.
    """
    sort_cols = {
        f"order_{index}": col(name) for index, name in enumerate([key, *tie_break])
    }
    sharded = rows.drop("shard", "slot").select(
        struct("*").alias("row"),
        shard_for_key(key, num_shards).alias("shard"),
        *(column.alias(name) for name, column in sort_cols.items()),
    )
    numbered = with_running_aggregates(
        sharded, ["shard"], list(sort_cols), place=running_row_number()
    )
    return numbered.select("row.*", "shard", (col("place") - 1).alias("slot"))


def get_reassigned_rows(
    rows: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Filter to the rows that move to a new shard when `num_shards` grows to `new_num_shards`."""
    return rows.filter(shard_for_key(key, new_num_shards) >= num_shards)


def write_shards(
    rows: DataFrame, output_dir: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet to a new directory, partitioned by shard, in files of roughly equal size."""
    sharded = rows.withColumn("shard", shard_for_key(key, num_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
