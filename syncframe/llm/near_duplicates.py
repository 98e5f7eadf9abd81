"""Near-duplicate detection based on the Jaccard similarity of word shingles.

Identical texts are deduplicated into one *node*. Nodes whose circulant MinHash signatures (see
`minhash`) match on a band share an LSH *bucket*. A bucket may contain much of the corpus, so it is
split into bounded-size *tiles* and compared in two passes that avoid enumerating all of its pairs:

1. Each bucket is partitioned into tiles, and each tile emits a spanning forest of its candidate
   pairs. This is linear in the bucket size and resolves the groups almost completely.
2. In buckets that still contain multiple groups, nodes outside the largest group are compared with
   all other nodes, and every cross-group candidate pair is emitted.

A candidate pair becomes an edge only if its exact Jaccard similarity meets the threshold. The
resulting groups are identical to those produced by verifying every pair in every bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from syncframe.llm.batches import (
    map_texts,
    split_words,
    iter_struct_rows,
    word_shingles,
)
from syncframe.llm.corpus import (
    materialize_lookup,
    text_digest,
    join_texts,
    working_tables,
)
from syncframe.llm.minhash import (
    CirculantMinHash,
    parity_sketch,
    find_candidate_pairs,
    shingle_sets,
)
from syncframe.operators.frames import save_measured, save_scratch, repartition_fixed
from syncframe.operators.graph import connected_components
from syncframe.operators.joins import lookup_join, semi_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    `miss_chance` is the probability that a pair exactly at `threshold` shares no bucket; it drops
    sharply for more similar pairs. Raising `band_rows` reduces false positives but adds bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-5
    band_rows: int = 6
    tile_nodes: int = 512

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("need 0 < threshold <= 1 and 0 < miss_chance < 1")
        if min(self.shingle_words, self.band_rows, self.tile_nodes) < 1:
            raise ValueError("shingle_words, band_rows and tile_nodes must be positive")

    @property
    def bands(self) -> int:
        band_miss_prob = max(1 - self.threshold**self.band_rows, self.miss_chance)
        return math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob))

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the minimum id in the connected component, and that document is `kept`.
    A text shorter than a shingle counts as one shingle. A text without words matches nothing.
    Rows are grouped by text, so rows sharing an id may end up in different groups, and duplicate
    rows get the same result. Null ids sort last.
    """
    return _assign_groups(docs, config).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate each group to one unmodified row with the minimum id, even if rows are repeated.

    Documents without words belong to no group and are always retained.
    """
    key = struct("doc_id", "digest").alias("key")
    with working_tables(docs.sparkSession) as save_result:
        grouped = save_scratch(
            _assign_groups(docs, config).filter(col("n_shingles") > 0)
        )
        representatives = grouped.groupBy("group").agg(
            F.min(when(col("kept"), key)).alias("winner"), count("*").alias("rows")
        )
        duplicates = lookup_join(
            grouped, representatives.filter(col("rows") > 1), ["group"], "inner"
        )
        is_representative = (key == col("winner")).alias("wins")
        keep_flags = materialize_lookup(
            duplicates.select(key, is_representative).distinct(), save=save_result
        )

    join_key = struct(col("doc_id").alias("doc_id"), text_digest().alias("digest"))
    rows = docs.select(struct("*").alias("row"), join_key.alias("key"))
    unique_rows = lookup_join(rows, keep_flags, ["key"]).filter(isnull("wins"))
    deduped_rows = lookup_join(
        rows, keep_flags.filter("wins"), ["key"], "inner"
    ).dropDuplicates(["key"])
    return unique_rows.unionByName(deduped_rows).select("row.*")


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with working_tables(docs.sparkSession) as save_result:
        nodes = save_scratch(_build_nodes(docs, config))
        clustered = lookup_join(
            nodes.drop("buckets"), _cluster_nodes(docs, nodes, config), ["node"]
        )
        clustered = clustered.withColumn("group", coalesce("group", "node"))
        min_ids = clustered.groupBy("group").agg(F.min("first_id").alias("least_id"))
        text_groups = save_result(
            lookup_join(clustered, min_ids, ["group"]).select(
                "digest", "size", "group", "least_id"
            )
        )
    component_id = when(col("size") > 0, col("least_id")).otherwise(col("doc_id"))
    return lookup_join(
        docs.select("doc_id", text_digest().alias("digest")), text_groups, ["digest"]
    ).select(
        "doc_id",
        "digest",
        "group",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _build_nodes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text. The `node` ids are stable only once materialized."""

    def make_summarizer():
        hasher = CirculantMinHash(config.bands, config.band_rows)
        return lambda texts: hasher.summarize(
            list(shingle_sets(texts, config.shingle_words))
        )

    summary = map_texts(
        "text", make_summarizer, "struct<size: long, buckets: array<long>>"
    )
    return (
        docs.select("doc_id", text_digest().alias("digest"), summary.alias("summary"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("summary.size").alias("size"),
            first("summary.buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign a `group` to each `node` that shares a bucket with another node."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize_lookup(
        node_buckets.groupBy("bucket").count().filter(col("count") > 1)
    )
    members = save_scratch(
        lookup_join(node_buckets, shared_buckets, ["bucket"], "inner")
    )
    candidate_nodes = semi_join(
        nodes.select("node", "digest", "copies", "size"), members, ["node"]
    )
    candidates = join_texts(docs, materialize_lookup(candidate_nodes))
    candidates = save_scratch(
        candidates.select("node", "size", "text", _sketch_column(config))
    )

    groups = candidates.select("node", col("node").alias("group"))
    for spanning in (True, False):
        if spanning:
            tiles = _disjoint_tiles(members, config.tile_nodes)
        else:
            tiles = _covering_tiles(
                lookup_join(members, groups, ["node"]), config.tile_nodes
            )
        pairs, metrics = save_measured(
            _generate_candidates(tiles, candidates, config, spanning)
        )
        if metrics["rows"]:
            groups = materialize_lookup(
                _merged(groups, _verify_pairs(pairs, candidates, config))
            )
    return groups


def _sketch_column(config: SimilarityConfig) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, config.shingle_words)
        return pa.array([parity_sketch(elements) for elements in sets], pa.binary())

    return map_texts("text", lambda: compute_sketches, "binary").alias("sketch")


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "node"), num_blocks)


def _disjoint_tiles(members: DataFrame, tile_nodes: int) -> DataFrame:
    tile_id = xxhash64("bucket", _block_id(ceil(col("count") / tile_nodes)))
    return members.select(tile_id.alias("tile"), "node", col("node").alias("group"))


def _covering_tiles(members: DataFrame, tile_nodes: int) -> DataFrame:
    """Build two-block tiles that cover every cross-group node pair in each bucket.

    Nodes outside the largest group are hashed into the first blocks. The remaining blocks hold the
    largest group and do not need to be compared with each other.
    """
    group_sizes = members.groupBy("bucket", "group").agg(count("*").alias("nodes"))
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(struct("nodes", "group")).alias("largest"), count("*").alias("groups")
    )
    unresolved = lookup_join(
        members, bucket_stats.filter(col("groups") > 1), ["bucket"], "inner"
    )
    num_rest_blocks = ceil((col("count") - col("largest.nodes")) / tile_nodes)
    num_largest_blocks = ceil(col("largest.nodes") / tile_nodes)
    in_largest = col("group") == col("largest.group")
    block_id = when(
        in_largest, num_rest_blocks + _block_id(num_largest_blocks)
    ).otherwise(_block_id(num_rest_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_largest, num_rest_blocks).otherwise(
            num_rest_blocks + num_largest_blocks
        )
        - 1,
    )
    tile_id = xxhash64("bucket", least("block", "other"), greatest("block", "other"))
    return (
        unresolved.select(
            "*", block_id.alias("block"), explode(paired_blocks).alias("other")
        )
        .filter(col("block") != col("other"))
        .select(tile_id.alias("tile"), "node", "group")
    )


def _generate_candidates(
    tiles: DataFrame, candidates: DataFrame, config: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return the distinct candidate node pairs (`a`, `b`) to verify."""
    threshold = config.exact_threshold

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_type = pa.struct({"a": pa.int64(), "b": pa.int64()})
        for batch in batches:
            pairs = set()
            for members in iter_struct_rows(batch["members"]):
                pairs.update(find_candidate_pairs(members, threshold, spanning))
            yield pa.RecordBatch.from_struct_array(pa.array(list(pairs), pair_type))

    # The same nodes often collide in many bands, so deduplicate tiles with identical members.
    member_list = sort_array(collect_list(struct("node", "group"))).alias("roster")
    distinct_tiles = tiles.groupBy("tile").agg(member_list).select("roster").distinct()
    tile_members = distinct_tiles.select(
        xxhash64("roster").alias("tile"), inline("roster")
    )
    with_sketches = lookup_join(
        tile_members, candidates.select("node", "size", "sketch"), ["node"], "inner"
    )
    members = collect_list(struct("node", "group", "size", "sketch")).alias("members")
    grouped = repartition_fixed(with_sketches, ["tile"]).groupBy("tile").agg(members)
    return grouped.mapInArrow(generate_pairs, "a long, b long").distinct()


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter pairs by exact Jaccard similarity, computed on word shingles rather than hashes."""
    width = config.shingle_words
    threshold = config.exact_threshold

    def filter_by_jaccard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(2)(
            lambda text: set(word_shingles(split_words(text), width))
        )
        for batch in batches:
            mask = []
            for texts in zip(batch["text_a"], batch["text_b"]):
                left, right = (get_shingles(text.as_py()) for text in texts)
                overlap = len(left & right)
                mask.append(overlap >= threshold * (len(left) + len(right) - overlap))
            yield batch.select(["a", "b"]).filter(pa.array(mask, pa.bool_()))

    # The lower node id `a` appears in the most pairs. Join its text last to avoid shuffling copies.
    for side in "ba":
        texts = candidates.select(
            col("node").alias(side), col("text").alias(f"text_{side}")
        )
        pairs = lookup_join(pairs, texts, [side], "inner")
    return pairs.mapInArrow(filter_by_jaccard, "a long, b long")


def _merged(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups connected by `edges` and return each node's updated group."""
    for side in "ab":
        edges = lookup_join(
            edges, groups.withColumnRenamed("node", side), [side], "inner"
        )
        edges = edges.withColumn(side, col("group")).drop("group")
    components = connected_components(edges).withColumnRenamed("node", "group")
    joined = lookup_join(groups, components, ["group"])
    return joined.select("node", coalesce("component", "group").alias("group"))
