"""Document scoring with an n-gram language model trained on the corpus itself.

N-grams are not pruned, so the model is about as large as the corpus and does not fit on a single
machine. Counts are fetched with a distributed lookup instead:

1. Documents are packed into *blocks* of a few megabytes.
2. Each block sends its distinct n-grams and local training counts to *shards*, partitioned by
   hash. A frequent n-gram contributes only one entry per block, which avoids skew across shards.
3. Each shard sums the counts and returns the totals to the requesting blocks.
4. Each block builds the part of the `BackoffAutomaton` reachable from its texts and scores them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    monotonically_increasing_id,
)

from syncframe.llm import varints
from syncframe.llm.backoff import (
    BackoffAutomaton,
    TrainingStats,
    extract_ngrams,
    append_end_tokens,
)
from syncframe.llm.batches import RaggedArray, sizes_to_offsets, hash_words, slice_texts
from syncframe.llm.corpus import sanitize_utf8
from syncframe.operators.frames import save_measured, repartition_fixed
from syncframe.session import get_shuffle_partitions

SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 2,
    strength: float = 20.0,
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Train on documents where `held_out` is false or null, then score all documents.

    Tokens are ASCII-lowercased words plus an end token; a null text has only the end token.
    Each input row yields one `SCORES_SCHEMA` row. Duplicate rows each count toward training.
    `n_known` counts the tokens seen in training. `score` is the text's log10 probability under
    the model with the given `order` and `strength` (see `backoff`), and `base_score` is its
    unigram-only log10 probability. Both are 0 if there is no training text.
    """
    if order < 1 or strength <= 0:
        raise ValueError("order and strength must be positive")
    blocks, metrics = save_measured(
        _pack_blocks(docs, held_out, block_bytes), size=F.sum("size")
    )
    training_stats = _compute_training_stats(blocks)
    # Each shard receives about as many entries as one full block sends.
    num_shards = max(
        get_shuffle_partitions(docs.sparkSession), (metrics["size"] or 0) // block_bytes
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, packed in _iter_blocks(batches):
            yield _Block(packed, order).requests(number, num_shards)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        totals = varints.unpack(
            responses.sort_by("shard")["totals"].combine_chunks()
        ).values
        return _Block(block["packed"][0].as_py(), order).scores(
            totals, training_stats, strength
        )

    requests = blocks.mapInArrow(
        build_requests, "block long, shard int, hashes binary, counts binary"
    )
    responses = (
        repartition_fixed(requests, ["shard"])
        .groupBy("shard")
        .applyInArrow(_answers, "block long, shard int, totals binary")
    )
    blocks, responses = (repartition_fixed(df, ["block"]) for df in (blocks, responses))
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, SCORES_SCHEMA)
    )


def _pack_blocks(docs: DataFrame, held_out: Column, block_bytes: int) -> DataFrame:
    """Return one row per compressed Arrow block. Block ids are stable only once materialized."""

    def serialize_block(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.concat_batches(chunks)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        return pa.record_batch(
            {"packed": [sink.getvalue().to_pybytes()], "size": [block.nbytes]}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_bytes = [], 0
        for batch in batches:
            for row_slice in slice_texts(batch["text"], block_bytes // 16 + 1):
                chunks.append(batch[row_slice])
                buffered_bytes += chunks[-1].nbytes
                if buffered_bytes >= block_bytes:
                    yield serialize_block(chunks)
                    chunks, buffered_bytes = [], 0
        if chunks:
            yield serialize_block(chunks)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(held_out, lit(False)).alias("held_out"),
        sanitize_utf8().alias("text"),
    )
    blocks = texts.mapInArrow(pack_partition, "packed binary, size long")
    return blocks.withColumn("block", monotonically_increasing_id())


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for number, packed in chain.from_iterable(
        zip(b["block"], b["packed"]) for b in batches
    ):
        yield number.as_py(), packed.as_py()


def _compute_training_stats(blocks: DataFrame) -> TrainingStats:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, packed in _iter_blocks(batches):
            block = _Block(packed, order=1)
            counts = block.training_counts()
            columns = {"word": block.hashes.view(np.int64), "count": counts}
            yield pa.record_batch(columns).filter(counts > 0)

    word_counts = blocks.mapInArrow(count_words, "word long, count int")
    num_tokens, vocab_size = word_counts.agg(
        F.sum("count"), count_distinct("word")
    ).first()
    return TrainingStats(num_tokens or 0, vocab_size)


def _answers(requests: pa.Table) -> pa.Table:
    """Sum one shard's n-gram counts and return each request's totals in the order requested."""
    hashes = varints.unpack_ascending(requests["hashes"].combine_chunks())
    unique_hashes, inverse = np.unique(hashes.values, return_inverse=True)
    totals = np.zeros(len(unique_hashes), np.uint64)
    np.add.at(
        totals, inverse, varints.unpack(requests["counts"].combine_chunks()).values
    )
    responses = varints.pack(RaggedArray(totals[inverse], hashes.bounds))
    return requests.select(["block", "shard"]).append_column("totals", responses)


class _Block:
    """A deserialized block: its documents, their tokens, and n-gram `hashes` of every order."""

    def __init__(self, packed: bytes, order: int):
        batch = pa.ipc.open_stream(packed).read_next_batch()
        self.rows = batch.select(["doc_id", "held_out"])
        self.tokens = append_end_tokens(hash_words(batch["text"]))
        self.orders = extract_ngrams(self.tokens, order)
        self.hashes = np.concatenate([ngrams.hashes for ngrams in self.orders])

    def training_counts(self) -> np.ndarray:
        held_out = self.rows["held_out"].to_numpy(zero_copy_only=False)
        train_mask = np.repeat(~held_out, self.tokens.sizes)
        counts = (
            np.bincount(
                ngrams.ending[train_mask & (ngrams.ending >= 0)],
                minlength=len(ngrams.hashes),
            )
            for ngrams in self.orders
        )
        return np.concatenate(list(counts)).astype(np.int32)

    def requests(self, number: int, num_shards: int) -> pa.RecordBatch:
        """Build one request per shard. Hashes are range-partitioned, so they ascend across rows."""
        sort_order = np.argsort(self.hashes, kind="stable")
        hashes = self.hashes[sort_order]
        shard_ids = ((hashes >> 32) * num_shards >> 32).astype(np.int32)
        shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        offsets = np.append(shard_starts, len(hashes))
        return pa.record_batch(
            {
                "block": np.full(len(shard_starts), number),
                "shard": shard_ids[shard_starts],
                "hashes": varints.pack_ascending(RaggedArray(hashes, offsets)),
                "counts": varints.pack(
                    RaggedArray(self.training_counts()[sort_order], offsets)
                ),
            }
        )

    def scores(
        self, totals: np.ndarray, training_stats: TrainingStats, strength: float
    ) -> pa.Table:
        """Return `SCORES_SCHEMA` rows, given corpus-wide n-gram counts in ascending hash order."""
        counts = np.empty(len(self.hashes), np.int64)
        counts[np.argsort(self.hashes, kind="stable")] = totals
        counts = np.split(
            counts,
            sizes_to_offsets([len(ngrams.hashes) for ngrams in self.orders])[1:-1],
        )
        automaton = BackoffAutomaton(self.orders, counts, training_stats, strength)
        symbols = self.orders[0].ending

        def sum_by_doc(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, self.tokens.bounds[:-1])

        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "held_out": self.rows["held_out"],
                "n_tokens": self.tokens.sizes,
                "n_known": sum_by_doc(np.minimum(counts[0], 1)[symbols]),
                "train_tokens": np.full(len(self.tokens), training_stats.tokens),
                "base_score": sum_by_doc(
                    np.log10(training_stats.unigram_probability(counts[0]))[symbols]
                ),
                "score": sum_by_doc(automaton.traverse(symbols)),
            }
        )
