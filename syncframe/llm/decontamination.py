"""Detect documents that contain exact or approximate matches of benchmark items.

The benchmark is indexed (see `cgk`) and sent to the tasks, so the corpus is searched without a
shuffle. A large benchmark is split into size-bounded blocks, with one corpus scan per block.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    octet_length,
    size,
    sort_array,
    struct,
)

from syncframe.llm.batches import RaggedArray, hash_words, map_texts
from syncframe.llm.cgk import EditDistanceIndex
from syncframe.llm.corpus import sanitize_utf8, materialize_lookup, text_digest
from syncframe.operators.frames import save_measured, save_scratch, union_all
from syncframe.operators.joins import lookup_join
from syncframe.operators.scan import with_running_aggregates, total

LEAKS_SCHEMA = (
    "array<struct<item_id: long, edits: long, first_word: long, end_word: long>>"
)

_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_WIDE_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]+"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.15,
    recall: float = 0.99,
    min_words: int = 5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Add a `leaks` column listing the `benchmark` items (`item_id`, `text`) in each document.

    Texts are compared word by word, ignoring case and punctuation. A match may have up to
    `edit_share` of the item's words inserted, deleted or replaced. Exact matches are always found,
    and `recall` is the fraction found at the edit limit. Every leak is verified by exact edit
    distance and reports the item ID, edit count and word span of the best match.

    Items with no text or fewer than `min_words` words are ignored as too short to indicate a leak.
    Duplicate items count once, and items without an ID are reported with a null ID. Documents
    without text have no leaks. At most `block_bytes` of items, plus one item, are indexed at a time.
    """
    if not (0 <= edit_share < 1 and 0 < recall <= 1 and min_words > 0):
        raise ValueError("need 0 <= edit_share < 1, 0 < recall <= 1 and min_words > 0")

    def build_leaks_column(block_df: DataFrame) -> Column:
        items = (
            block_df.select("item_id", "text")
            .toArrow()
            .sort_by("text")
            .sort_by("item_id")
        )
        items = items.filter(hash_normalized_words(items["text"]).sizes >= min_words)
        if not items.num_rows:
            return array().cast(LEAKS_SCHEMA)
        index = EditDistanceIndex(
            hash_normalized_words(items["text"]), edit_share, recall
        )
        item_ids = items["item_id"].combine_chunks()
        return map_texts("text", lambda: _make_search_fn(index, item_ids), LEAKS_SCHEMA)

    blocks = _split_benchmark(benchmark, block_bytes)
    if len(blocks) == 1:
        return docs.withColumn("leaks", sort_array(build_leaks_column(blocks[0])))
    digest = text_digest().alias("digest")
    matches_df = union_all(
        save_scratch(
            docs.select(digest, explode(build_leaks_column(block_df)).alias("leak"))
        )
        for block_df in blocks
    )
    leaks_df = matches_df.groupBy("digest").agg(
        sort_array(collect_set("leak")).alias("leaks")
    )
    keyed_df = docs.drop("leaks").select(struct("*").alias("row"), digest)
    joined_df = lookup_join(
        keyed_df, materialize_lookup(leaks_df, size("leaks")), ["digest"]
    )
    return joined_df.select(
        "row.*", coalesce("leaks", array().cast(LEAKS_SCHEMA)).alias("leaks")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents flagged by `find_leaks` and return the rest unchanged."""
    annotated_df = find_leaks(
        docs.select(struct("*").alias("row"), "text"), benchmark, **options
    )
    return annotated_df.filter(size("leaks") == 0).select("row.*")


def hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Hash words, ignoring case and punctuation. Unspaced scripts are tokenized by character."""
    casefolded = [
        text.casefold().encode().translate(_PUNCTUATION) for text in texts.to_pylist()
    ]
    normalized = pc.replace_substring_regex(
        pa.array(casefolded, pa.string()), _WIDE_PUNCTUATION, " "
    )
    return hash_words(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items_df = benchmark.select(
        col("item_id").cast("long"), sanitize_utf8().alias("text")
    )
    text_bytes = octet_length("text")
    items_df, metrics = save_measured(
        items_df.filter(text_bytes > 0).distinct(), size=F.sum(text_bytes)
    )
    num_blocks = -(-(metrics["size"] or 1) // block_bytes)
    if num_blocks == 1:
        return [items_df]
    offsets_df = save_scratch(
        with_running_aggregates(
            items_df, [], ["item_id", "text"], end=total(text_bytes)
        )
    )
    block_id = floor((col("end") - 1) / block_bytes)
    return [offsets_df.filter(block_id == i) for i in range(num_blocks)]


def _make_search_fn(
    index: EditDistanceIndex, item_ids: pa.Array
) -> Callable[[pa.Array], pa.Array]:
    def search(texts: pa.Array) -> pa.Array:
        text_idx, item_idx, *match_fields = index.search(hash_normalized_words(texts))
        leaks = pa.StructArray.from_arrays(
            [item_ids.take(item_idx), *match_fields],
            ["item_id", "edits", "first_word", "end_word"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), leaks
        )

    return search
