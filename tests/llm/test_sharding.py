from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from syncframe.llm.sharding import (
    assign_shards,
    jump_hash,
    get_reassigned_rows,
    shard_for_key,
    write_shards,
)
from tests.llm.texts import (
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_documents,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@given(st.lists(st.integers(0, 2**64 - 1), max_size=20), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, num_shards):
    expected = [reference_jump_hash(key, num_shards) for key in keys]
    assert jump_hash(np.array(keys, np.uint64), num_shards).tolist() == expected


def test_shards_are_balanced_and_keys_move_only_to_new_shard():
    keys = np.random.default_rng(0).integers(2**64, size=250_000, dtype=np.uint64)
    before = jump_hash(keys, 24)
    after = jump_hash(keys, 25)
    assert set(after[before != after]) == {24}
    assert np.bincount(after) == pytest.approx([10_000] * 25, rel=0.04)


def test_slots_are_contiguous_with_skewed_keys(shuffled):
    rows = (
        [(n, "x") for n in range(200)]
        + [(7, "again")] * 100
        + make_edge_case_documents()
    )
    docs_df = make_documents_df(shuffled, rows)
    sharded_rows = assign_shards(
        docs_df.selectExpr("*", "'old' AS shard", "'old' AS slot"), 3
    ).collect()

    assert to_sorted_tuples(row[:-2] for row in sharded_rows) == to_sorted_tuples(
        docs_df.collect()
    )
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == len(
        {doc_id for doc_id, _ in rows}
    )
    slots_by_shard = defaultdict(list)
    for row in sorted(
        sharded_rows, key=lambda row: (row.doc_id is None, row.doc_id or 0, row.slot)
    ):
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == [0, 1, 2]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_adding_shards_moves_only_reassigned_rows(spark, tmp_path):
    docs_df = make_documents_df(spark, [(n, "x") for n in range(300)], clashing=False)
    write_shards(docs_df, f"{tmp_path}/shards", 4)
    stored_df = spark.read.parquet(f"{tmp_path}/shards").withColumn(
        "grown", shard_for_key("doc_id", 6)
    )
    assert stored_df.count() == 300
    moved_rows = stored_df.filter("shard != grown")["doc_id", "text"].collect()
    assert moved_rows and to_sorted_tuples(moved_rows) == to_sorted_tuples(
        get_reassigned_rows(docs_df, 4, 6).collect()
    )


def test_accepts_empty_table_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        shard_for_key("doc_id", 0)
