"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    split,
    substring,
    unhex,
)
from pyspark.sql.types import ArrayType, StructType

from syncframe.operators.frames import save_measured, save_scratch
from syncframe.operators.joins import lookup_join
from syncframe.session import temporary_scratch, tune_session

SaveFn = Callable[[DataFrame], DataFrame]

BROADCAST_ROWS_SETTING = "spark.syncframe.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spark's default batch sizes assume short rows. Document batches would use hundreds of megabytes.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def configure_batch_sizes(spark: SparkSession) -> SparkSession:
    """Apply `BATCH_SETTINGS` to the session without overriding existing values."""
    for key, value in BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return tune_session(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from `data_dir` with batch sizes tuned for long texts."""
    return configure_batch_sizes(spark).read.parquet(f"{data_dir}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small literal DataFrame. Unlike `createDataFrame`, it needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 in `text_or_empty` with U+FFFD. Spark accepts it, but Python does not."""
    return make_valid_utf8(text_or_empty(column))


def extract_words(text: Column) -> Column:
    """Split text on ASCII whitespace and drop empty tokens."""
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def text_digest(column: str = "text") -> Column:
    """Hash text to a 128-bit join or grouping key, treating null as the empty string."""
    return unhex(substring(sha2(text_or_empty(column), 256), 1, 32))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[SaveFn]:
    """Delete the block's scratch tables on exit, except those saved with the yielded function.

    Those tables belong to the enclosing scope, or stay in the checkpoint directory if there is none.
    """
    outer_context = copy_context()
    with temporary_scratch(spark):
        yield partial(outer_context.run, save_scratch)


def materialize_lookup(
    rows: DataFrame, weight: Column | None = None, save: SaveFn = save_scratch
) -> DataFrame:
    """Materialize a narrow lookup table to join to the corpus, counting rows during the write.

    Tables of up to `BROADCAST_ROWS_SETTING` rows are broadcast to avoid shuffling the texts.
    Larger ones use a shuffle join. A row containing an array counts as `weight` rows.
    """
    spark = tune_session(rows.sparkSession)
    broadcast_limit = int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    lookup_df, metrics = save_measured(
        rows, save, weight=F.sum(lit(1) if weight is None else weight)
    )
    return (
        broadcast(lookup_df)
        if (metrics["weight"] or 0) <= broadcast_limit
        else lookup_df
    )


def join_texts(docs: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Join `text` onto `digests_df`, which has one row per `digest` with a `copies` count.

    Only texts with multiple copies are shuffled for deduplication, each at most once per task.
    """
    texts_df = docs.select(text_digest().alias("digest"), sanitize_utf8().alias("text"))
    unique_df = lookup_join(
        texts_df, digests_df.filter(col("copies") == 1), ["digest"], "inner"
    )
    duplicates_df = lookup_join(
        texts_df, digests_df.filter(col("copies") > 1), ["digest"], "inner"
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates(["digest"]))
