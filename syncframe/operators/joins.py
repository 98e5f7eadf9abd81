"""Many-to-one joins that stay balanced under key skew.

The lookup side has one row per key, so joins never duplicate rows, and a key containing a null
matches nothing. Spark broadcasts the lookup side if it is small enough; otherwise adaptive query
execution (AQE) splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    greatest,
    isnotnull,
    lit,
    shiftright,
    xxhash64,
)

from syncframe.functions.names import quoted
from syncframe.operators.frames import save_measured, union_all

# The Bloom filter in `prefilter_by_keys` has at most 2 ** PREFILTER_BITS 64-bit words.
PREFILTER_BITS = 19


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `lookup`, which has one row per key, appending its non-key columns."""
    return _join(
        rows, lookup, on, how, [name for name in lookup.columns if name not in on]
    )


def semi_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `keys`."""
    return _join(rows, keys.select(*on).distinct(), on, "left_semi")


def rows_missing(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `keys` (an anti join)."""
    return _join(rows, keys.select(*on).distinct(), on, "left_anti")


def with_match_flag(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in `keys`."""
    flagged_keys = keys.select(*on).distinct().withColumn(flag_col, lit(True))
    return lookup_join(rows, flagged_keys, on).withColumn(flag_col, isnotnull(flag_col))


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for `keys` and definite non-matches, without shuffling them.

    This keeps most rows of a wide table out of an exact join when `keys` is too large to
    broadcast. Each key sets three bits in a Bloom filter of bounded size; the false positive
    rate rises as it fills.
    """
    if (
        rows.select(*on).dtypes != keys.select(*on).dtypes
    ):  # Equal values would hash differently.
        return rows, rows.limit(0)
    key_hash = xxhash64(*on)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    word = shiftright(key_hash, 64 - PREFILTER_BITS)
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bitmap = broadcast(
        keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (word == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)
    return rows.join(bitmap, might_match, "left_semi"), rows.join(
        bitmap, might_match, "left_anti"
    )


def find_skewed_keys(
    rows: DataFrame, on: Sequence[str], threshold: int
) -> tuple[DataFrame, int]:
    """Return keys with more than `threshold` rows, with their `count`, and the max count (or 0)."""
    counts = rows.groupBy(*on).count().filter(col("count") > threshold)
    skewed_keys, metrics = save_measured(counts, largest=F.max("count"))
    return skewed_keys, metrics["largest"] or 0


def apply_with_skew_split(
    rows: DataFrame,
    on: Sequence[str],
    threshold: int,
    operator: Callable[[DataFrame, int], DataFrame],
    superset: DataFrame | None = None,
) -> DataFrame:
    """Apply a per-key operator separately to keys with at most `threshold` rows and to the rest.

    The operator receives an upper bound on the rows per key in each split. It can then use the
    direct path for most of the data, and only skewed keys pay the cost of being spread across
    tasks. If given, keys are counted in `superset`, a cheaper-to-compute superset of the rows.
    """
    skewed_keys, max_count = find_skewed_keys(
        rows if superset is None else superset, on, threshold
    )
    if not max_count:
        return operator(rows, threshold)
    splits = (rows_missing(rows, skewed_keys, on), threshold), (
        semi_join(rows, skewed_keys, on),
        max_count,
    )
    return union_all(operator(*split) for split in splits)


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    added_cols: Sequence[str] = (),
) -> DataFrame:
    # AQE splits a hot key only if both sides come directly from a shuffle, which is not the case
    # if `lookup` is still partitioned by the aggregation that produced it. Wrapping the key in an
    # identity expression that Catalyst does not optimize away forces a shuffle on that side.
    rekeyed = lookup.withColumns({name: greatest(name, name) for name in on})
    return rows.join(rekeyed, list(on), how).select(
        *map(quoted, [*rows.columns, *added_cols])
    )
