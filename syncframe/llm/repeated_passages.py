"""Find and remove passages that are exact or near duplicates of an earlier passage in the corpus.

Tokens are word shingles, and subsequences are compared by the similarity of their token sets.

1. Reduce every text to its `compact_windows` under each of several hash functions.
2. Hash the windows that share a min-hash into a few buckets. The first window in each bucket is an
   *origin*, and each window references the origins that precede it. A passage shared by half the
   corpus therefore produces one row per occurrence rather than one per pair.
3. Run an interval join per text to find subsequences where enough hashes have an earlier match.
   Verify each one by comparing its tokens with the aligned subsequence in each of its origins.
4. That resolves most repeats. Verify the remaining subsequences against all earlier windows with
   the same min-hashes, in `window_tiles` of bounded size. A skewed min-hash that exceeds one tile
   is first partitioned by rare token, since any two similar subsequences share at least one.

Identical texts are processed once. `place` is a word's global position in corpus order:
`rank * stride + word index`, where the stride exceeds the length of every text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    array_position,
    array_size,
    arrow_udf,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from syncframe.llm.batches import (
    RaggedArray,
    hash_shingles,
    hash_words,
    concat_ranges,
    slice_by_size,
    permute_hashes,
    split_words,
    iter_struct_rows,
    slice_texts,
)
from syncframe.llm.compact_windows import (
    compact_windows,
    find_overlaps_vectorized,
    find_overlaps,
    find_similar_pairs,
    merge_periodic_windows,
)
from syncframe.llm.corpus import (
    WORD_PATTERN,
    SaveFn,
    materialize_lookup,
    text_digest,
    text_or_empty,
    join_texts,
    working_tables,
)
from syncframe.llm.window_tiles import Tiles
from syncframe.operators.frames import (
    with_pushdown_barrier,
    save_measured,
    save_scratch,
    repartition_fixed,
    union_all,
)
from syncframe.operators.joins import (
    find_skewed_keys,
    lookup_join,
    semi_join,
    rows_missing,
)
from syncframe.operators.scan import running_row_number, with_running_aggregates

_PAIR_FIELDS = "source", "shift", "first", "last"
_PASSAGE_FIELDS = "first_word", "end_word", "source"
# An interval of start positions, with their shared min-hash and the word index of its token.
_UNCERTAIN_FIELDS = "key", "word", "first", "last"
_UNCONFIRMED = re.compile(b"\0+")
_SEGMENT_FIELDS = "place", "lead", "offers", "asks", "excerpt"
_SEGMENT_WORDS = 256
_SEGMENT_BATCH_SIZE = 1024
# Token frequencies for a skewed min-hash are estimated from a sample of tile size / this factor.
_COUNT_SAMPLING_FACTOR = 4


@dataclass(frozen=True)
class RepetitionConfig:
    """Match criteria and near-duplicate search settings for repeated passages.

    A span of `min_words` words repeats another if the Jaccard similarity of their shingles reaches
    `threshold`. A span is verified if at least `agreeing` of the `hashes` have an earlier match;
    the defaults give 97% recall for spans exactly at the threshold. It is compared with the aligned
    span in every earlier window that shares one of its min-hashes: first in up to `origins` windows
    per hash, then in the rest, about `tile_windows` at a time (neighbouring windows count as one).
    These two settings only control how the work is split; they do not change which words are found.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    agreeing: int = 2
    origins: int = 3
    tile_windows: int = 2048

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.agreeing <= self.hashes
        ):
            raise ValueError(
                "need 0 < shingle_words <= min_words and 0 < agreeing <= hashes"
            )
        if not (0 < self.threshold <= 1 and self.origins > 0 and self.tile_windows > 0):
            raise ValueError(
                "need 0 < threshold <= 1, origins > 0 and tile_windows > 0"
            )

    @property
    def width(self) -> int:
        """The number of tokens in a span of `min_words` words."""
        return self.min_words - self.shingle_words + 1

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def find_repeated_passages(
    docs: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Add a `passages` column of word spans that repeat earlier text, sorted by start position.

    Each passage has `first_word`, `end_word` (exclusive) and the `source_id` of the earlier
    document; passages with different sources may overlap. Earlier means a lower ID (nulls last) or
    a lower position in the same text, so first occurrences are never listed. Rows with the same ID
    and text count as one document and get the same result. Null or short texts have no passages.
    """
    with working_tables(docs.sparkSession) as save_result:
        texts, metrics = save_measured(_distinct_texts(docs), longest=F.max("size"))
        stride = (metrics["longest"] or 0) + 1
        numbered = with_running_aggregates(
            texts.drop("size"), [], ["first_id", "digest"], rank=running_row_number()
        )
        ranked = materialize_lookup(numbered)

        def lookup_texts(ranks: DataFrame) -> DataFrame:
            selected = materialize_lookup(semi_join(ranked, ranks, ["rank"]))
            return join_texts(docs, selected).select("rank", "text")

        with working_tables(docs.sparkSession) as save_verified:
            windows = save_scratch(
                _build_windows(join_texts(docs, ranked), stride, repetition)
            )
            repeated_windows = _with_first_occurrences(windows, repetition.origins)
            candidates = save_scratch(
                _find_candidates(repeated_windows, stride, repetition)
            )
            candidate_ranks = candidates.select(
                explode(array_append("pairs.source", col("rank")))
            )
            candidate_texts = save_scratch(lookup_texts(candidate_ranks.toDF("rank")))
            verified = save_verified(
                _verify_candidates(candidates, candidate_texts, repetition)
            )
            unresolved = save_verified(
                _find_unresolved_segments(windows, verified, stride, repetition.origins)
            )

        excerpts = save_scratch(
            _extract_excerpts(unresolved, lookup_texts(unresolved), stride, repetition)
        )
        passages = verified.select("rank", inline("passages")).unionByName(
            _tile_passages(_build_tiles(excerpts, repetition), stride, repetition)
        )
        return _attach_passages(docs, ranked, passages, repetition, save_result)


def remove_repeated_passages(
    docs: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Run `find_repeated_passages`, remove the passages from `text` and add an `n_cut_words` count.

    Each passage is removed along with its trailing whitespace. Null text stays null.
    """

    @arrow_udf("struct<text: string, words: long>")
    def remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
        rows = zip(texts, iter_struct_rows(passages))
        results = [
            _cut(text.as_py(), spans) if spans else (None, 0) for text, spans in rows
        ]
        return pa.array(results, pa.struct({"text": pa.string(), "words": pa.int64()}))

    result = remove_passages(
        when(F.size("passages") > 0, make_valid_utf8("text")), "passages"
    )
    return find_repeated_passages(docs, repetition).withColumns(
        {"text": coalesce(result["text"], "text"), "n_cut_words": result["words"]}
    )


def _distinct_texts(docs: DataFrame) -> DataFrame:
    size = octet_length(text_or_empty()).alias("size")
    return (
        docs.select("doc_id", text_digest().alias("digest"), size)
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
    )


def _build_windows(
    texts: DataFrame, stride: int, repetition: RepetitionConfig
) -> DataFrame:
    """Return each window's min-hash (`key`), token position (`place`) and interval (`extent`).

    `extent` packs the interval as `length * width + offset of the token from the interval start`.
    """

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[row_slice] for row_slice in slice_texts(batch["text"])):
                tokens = hash_shingles(
                    hash_words(chunk["text"]), repetition.shingle_words
                )
                global_offsets = chunk["rank"].to_numpy() * stride - tokens.bounds[:-1]
                for seed in range(repetition.hashes):
                    hashes = RaggedArray(
                        permute_hashes(tokens.values, seed), tokens.bounds
                    )
                    windows = compact_windows(hashes, repetition.width)
                    token_idx, first, last = merge_periodic_windows(
                        windows, hashes, repetition.width
                    )
                    yield pa.record_batch(
                        {
                            "key": hashes.values[token_idx].view(np.int64),
                            "place": token_idx
                            + global_offsets[tokens.owners(token_idx)],
                            "extent": (last - first) * repetition.width
                            + token_idx
                            - first,
                        }
                    )

    return texts.select("rank", "text").mapInArrow(
        generate_windows, "key long, place long, extent long"
    )


def _first_occurrences(n_buckets: int) -> Column:
    """Build an aggregate that returns the minimum `place` in each hash bucket of a `key` group."""
    bucket = pmod(xxhash64("key", "place"), n_buckets)
    first_positions = (F.min(when(bucket == i, col("place"))) for i in range(n_buckets))
    return array(*first_positions).alias("origins")


def _with_first_occurrences(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Return the rows whose `key` occurred earlier, each with the `origins` that precede it."""
    keys = rows.groupBy("key").agg(
        _first_occurrences(n_buckets), count("*").alias("count")
    )
    # Few keys recur, so a shuffle hash join is cheaper than sorting all rows for a merge join.
    keys = keys.filter(col("count") > 1).drop("count").hint("shuffle_hash")
    recurring = lookup_join(rows, keys, ["key"], "inner")
    earlier_origins = F.filter("origins", lambda origin: origin < col("place"))
    return recurring.filter(array_min("origins") < col("place")).withColumn(
        "origins", earlier_origins
    )


def _rank(place: str, stride: int) -> Column:
    return call_function("div", col(place), lit(stride))


def _build_list_struct_types(**lists: tuple[str, ...]) -> tuple[pa.DataType, str]:
    """Return the Arrow and Spark types for a struct of lists of structs with int64 fields."""
    arrow_fields = {
        n: pa.list_(pa.struct(dict.fromkeys(fields, pa.int64())))
        for n, fields in lists.items()
    }
    spark_fields = (
        f"{n}: array<struct<{': long, '.join(fields)}: long>>"
        for n, fields in lists.items()
    )
    return pa.struct(arrow_fields), f"struct<{', '.join(spark_fields)}>"


def _find_candidates(
    windows: DataFrame, stride: int, repetition: RepetitionConfig
) -> DataFrame:
    """Return each text's candidate passage `pairs` and unverified intervals (`doubtful`)."""
    arrow_type, spark_type = _build_list_struct_types(
        pairs=_PAIR_FIELDS, doubtful=_UNCERTAIN_FIELDS
    )

    @arrow_udf(spark_type)
    def join_intervals(windows: pa.Array) -> pa.Array:
        lists = []
        results = _join_intervals(windows, stride, repetition)
        for (text_idx, *fields), names in zip(
            results, (_PAIR_FIELDS, _UNCERTAIN_FIELDS)
        ):
            bounds = np.searchsorted(text_idx, np.arange(len(windows) + 1))
            values = pa.StructArray.from_arrays(fields, names)
            lists.append(pa.ListArray.from_arrays(bounds, values))
        return pa.StructArray.from_arrays(lists, type=arrow_type)

    per_text = (
        repartition_fixed(windows.withColumn("rank", _rank("place", stride)), ["rank"])
        .groupBy("rank")
        .agg(collect_list(struct("key", "place", "extent", "origins")).alias("windows"))
        .filter(F.size("windows") >= repetition.agreeing)
    )
    joined = with_pushdown_barrier(per_text, join_intervals("windows"))
    return joined.filter(F.size("doubtful") > 0).select("rank", "pairs", "doubtful")


def _join_intervals(
    windows: pa.ListArray, stride: int, repetition: RepetitionConfig
) -> tuple:
    """Return the candidate pairs and unverified intervals for a batch of texts.

    Each result is a 2D array with text indices in the first row, followed by one row per field.
    """
    *int_fields, origins = windows.flatten().flatten()
    key, place, extent = (field.to_numpy() for field in int_fields)
    word, (length, token_offset) = place % stride, np.divmod(extent, repetition.width)
    first = _parent_indices(windows) * stride + word - token_offset
    last = first + length
    overlaps = find_overlaps_vectorized(first, last, repetition.agreeing)

    window, (source, source_word) = _parent_indices(origins), np.divmod(
        origins.flatten().to_numpy(), stride
    )
    aligned = np.array(
        [source, source_word - word[window], first[window], last[window]]
    )
    # Start positions past the token are periodic repeats; see `merge_periodic_windows`.
    periodic = np.array(
        [place // stride, -token_offset - 1, first + token_offset + 1, last]
    )[:, length > token_offset]
    pairs = _intersect_intervals(
        overlaps, _merge_intervals_by_label(np.hstack([aligned, periodic])), stride
    )
    _, _, shift, low, high = pairs
    np.maximum(low, -shift, out=low)
    return pairs[:, low <= high], _intersect_intervals(
        overlaps, np.array([key, word, first, last]), stride
    )


def _merge_intervals_by_label(rows: np.ndarray) -> np.ndarray:
    """Merge intervals with equal labels. `rows` holds two label rows, then two rows of bounds."""
    label_a, label_b, first, last = rows
    edges = np.array(
        [np.tile(label_a, 2), np.tile(label_b, 2), np.append(first, last + 1)]
    )
    order = np.lexsort(edges[::-1])
    is_end = np.where(order < len(first), 1, -1).cumsum() == 0
    return np.array([*edges[:, order[np.roll(is_end, 1)]], edges[2, order[is_end]] - 1])


def _intersect_intervals(
    overlaps: np.ndarray, rows: np.ndarray, stride: int
) -> np.ndarray:
    """Intersect labelled intervals with `overlaps`; return text-relative bounds, sorted by text."""
    *labels, first, last = rows
    begin = np.searchsorted(overlaps[1], first)
    end = np.searchsorted(overlaps[0], last, side="right")
    interval_idx = np.repeat(np.arange(len(first)), end - begin)
    overlap_idx = concat_ranges(begin, end - begin)
    text_idx, low = np.divmod(
        np.maximum(first[interval_idx], overlaps[0, overlap_idx]), stride
    )
    high = np.minimum(last[interval_idx], overlaps[1, overlap_idx]) - text_idx * stride
    intersections = np.array(
        [text_idx, *(label[interval_idx] for label in labels), low, high]
    )
    return intersections[:, np.argsort(text_idx, kind="stable")]


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _verify_candidates(
    candidates: DataFrame, candidate_texts: DataFrame, repetition: RepetitionConfig
) -> DataFrame:
    """Return each text's confirmed `passages` and remaining unconfirmed intervals (`leftovers`)."""
    arrow_type, spark_type = _build_list_struct_types(
        passages=_PASSAGE_FIELDS, leftovers=_UNCERTAIN_FIELDS
    )

    @arrow_udf("array<string>")
    def extract_source_excerpts(texts: pa.Array, pairs: pa.Array) -> pa.Array:
        results, previous, words = [], None, []
        for text, text_pairs in zip(texts, iter_struct_rows(pairs)):
            if text != previous:
                previous, words = text, split_words(text.as_py())
            spans = (
                (a + shift, b + shift + repetition.min_words)
                for _, shift, a, b in text_pairs
            )
            results.append([b" ".join(words[low:high]) for low, high in spans])
        return pa.array(results, pa.list_(pa.string()))

    @arrow_udf(spark_type)
    def verify(texts: pa.Array, pairs: pa.Array, doubtful: pa.Array) -> pa.Array:
        results = []
        for row_slice in slice_texts(texts):
            tokens = hash_shingles(
                hash_words(texts[row_slice]), repetition.shingle_words
            )
            matches = _match_pairs(tokens, pairs[row_slice], repetition)
            rows = zip(
                tokens.sizes.tolist(), matches, iter_struct_rows(doubtful[row_slice])
            )
            results.extend(_verify(*row, repetition) for row in rows)
        return pa.array(results, arrow_type)

    # Extract excerpts on the source side so that only the words being compared are shuffled.
    pairs_by_source = (
        candidates.select("rank", explode("pairs").alias("pair"))
        .groupBy("rank", col("pair.source").alias("source"))
        .agg(collect_list("pair").alias("pairs"))
    )
    with_source = lookup_join(
        pairs_by_source,
        candidate_texts.withColumnRenamed("rank", "source"),
        ["source"],
        "inner",
    )
    pairs_with_excerpts = zip_with(
        "pairs", "excerpts", lambda pair, words: pair.withField("excerpt", words)
    )
    source_excerpts = (
        repartition_fixed(
            with_source.withColumn(
                "excerpts", extract_source_excerpts("text", "pairs")
            ),
            ["rank"],
        )
        .groupBy("rank")
        .agg(flatten(collect_list(pairs_with_excerpts)).alias("pairs"))
    )
    texts = candidate_texts.join(candidates.drop("pairs"), "rank").join(
        source_excerpts, "rank", "left"
    )
    results = texts.select("rank", verify("text", "pairs", "doubtful").alias("result"))
    return results.select("rank", "result.*")


def _match_pairs(
    tokens: RaggedArray, pairs: pa.ListArray, repetition: RepetitionConfig
) -> list[dict]:
    """Return a dict per text mapping each matched pair to the intervals that meet the threshold."""
    matches = [defaultdict(list) for _ in range(len(tokens))]
    width = repetition.width
    *int_fields, excerpts = pairs.flatten().flatten()
    columns = np.array(
        [_parent_indices(pairs), *(field.to_numpy() for field in int_fields)]
    )
    for row_slice in slice_texts(excerpts):
        source_tokens = hash_shingles(
            hash_words(excerpts[row_slice]), repetition.shingle_words
        )
        valid_idx = np.flatnonzero(source_tokens.sizes >= width)
        parent_idx, _, _, first, last = valid_pairs = columns[:, row_slice][
            :, valid_idx
        ]
        sizes = np.minimum(last - first + width, source_tokens.sizes[valid_idx])
        left = tokens.values.take(
            concat_ranges(tokens.bounds[parent_idx] + first, sizes)
        )
        right = source_tokens.values.take(
            concat_ranges(source_tokens.bounds[valid_idx], sizes)
        )
        pair_idx, low, high = find_similar_pairs(
            left, right, sizes, width, repetition.exact_threshold
        )
        text_indices, *labels = valid_pairs[:, pair_idx].tolist()
        intervals = zip(
            (first[pair_idx] + low).tolist(), (first[pair_idx] + high).tolist()
        )
        for text_idx, pair, interval in zip(text_indices, zip(*labels), intervals):
            matches[text_idx][pair].append(interval)
    return matches


def _verify(
    n_tokens: int, matches: dict, doubtful: list[tuple], repetition: RepetitionConfig
) -> tuple:
    if not matches:
        return [], doubtful
    by_source = defaultdict(list)
    confirmed = bytearray(n_tokens)
    for (source, _, first, last), intervals in sorted(matches.items()):
        if confirmed.find(0, first, last + 1) < 0:
            continue
        for low, high in intervals:
            by_source[source].append((low, high + repetition.min_words - 1))
            confirmed[low : high + 1] = b"\1" * (high + 1 - low)
    passages = [
        (first, last + 1, source)
        for source, spans in by_source.items()
        for first, last in find_overlaps(spans)
    ]
    unconfirmed = [
        (key, word, gap.start(), gap.end() - 1)
        for key, word, first, last in doubtful
        for gap in _UNCONFIRMED.finditer(confirmed, first, last + 1)
    ]
    return passages, unconfirmed


def _find_unresolved_segments(
    windows: DataFrame, verified: DataFrame, stride: int, n_buckets: int
) -> DataFrame:
    """Group the windows that still need comparing into per-text segments (`stretches`).

    Segments hold probes for unconfirmed start positions (`asks`) and potential sources (`offers`).
    Origins have already been checked, so probes preceded only by origins are dropped.
    """
    place = col("place")
    word = col("place") % stride
    unconfirmed = (
        verified.select("rank", inline("leftovers"))
        .groupBy("key", (col("rank") * stride + col("word")).alias("place"))
        .agg(collect_list(struct("word", "first", "last")).alias("asks"))
    )
    keys = materialize_lookup(
        unconfirmed.groupBy("key").agg(F.max("place").alias("latest"))
    )
    candidates = save_scratch(
        lookup_join(windows, keys, ["key"], "inner").filter(place <= col("latest"))
    )
    is_unchecked = (place < col("latest")) & (array_position("origins", place) == 0)
    sources = lookup_join(
        candidates,
        candidates.groupBy("key").agg(_first_occurrences(n_buckets)),
        ["key"],
    ).filter(is_unchecked)
    sources = save_scratch(sources.select("key", "place", word.alias("offer")))
    earliest = sources.groupBy("key").agg(F.min("place").alias("earliest"))
    probes = lookup_join(unconfirmed, earliest, ["key"], "inner").filter(
        place > col("earliest")
    )

    def to_segment_offset(position: Column) -> Column:
        return (position - word).cast("int")

    def to_probe_offsets(probe: Column) -> Column:
        return struct(
            *(
                to_segment_offset(probe[name]).alias(name)
                for name in ("word", "first", "last")
            )
        )

    source_offsets = transform(sort_array("offers"), to_segment_offset).alias("offers")
    probe_offsets = transform("asks", to_probe_offsets).alias("asks")
    combined = sources.unionByName(probes, allowMissingColumns=True)
    return (
        combined.withColumn("rank", _rank("place", stride))
        .repartition("rank")
        .groupBy("rank", "key", floor(word / _SEGMENT_WORDS))
        .agg(
            F.min("place").alias("place"),
            collect_list("offer").alias("offers"),
            flatten(collect_list("asks")).alias("asks"),
        )
        .groupBy("rank")
        .agg(
            collect_list(struct("key", "place", source_offsets, probe_offsets)).alias(
                "stretches"
            )
        )
    )


def _extract_excerpts(
    unresolved: DataFrame, texts: DataFrame, stride: int, repetition: RepetitionConfig
) -> DataFrame:
    """Return one row per segment, with an `excerpt` covering every span that contains its tokens.

    `lead` is the segment's word offset within the excerpt.
    """
    before = repetition.width - 1
    after = repetition.min_words

    @arrow_udf("array<string>")
    def extract_context(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = []
        for text, text_spans in zip(texts, iter_struct_rows(spans)):
            words = split_words(text.as_py())
            results.append(
                [
                    b" ".join(words[max(a - before, 0) : b + after])
                    for a, b in text_spans
                ]
            )
        return pa.array(results, pa.list_(pa.string()))

    def get_span(segment: Column) -> Column:
        first = segment["place"] % stride
        last = first + array_max(concat(segment["offers"], segment["asks"]["word"]))
        return struct(first.alias("first"), last.alias("last"))

    with_excerpts = zip_with(
        "stretches",
        "excerpts",
        lambda segment, words: segment.withField("excerpt", words),
    )
    return (
        lookup_join(texts, unresolved, ["rank"], "inner")
        .withColumn(
            "excerpts", extract_context("text", transform("stretches", get_span))
        )
        .select(inline_outer(with_excerpts))
        .withColumn("lead", least(col("place") % stride, lit(before)))
    )


def _build_tiles(excerpts: DataFrame, repetition: RepetitionConfig) -> DataFrame:
    """Group segments into tiles so each probe shares a tile with every source it could match."""
    skewed_keys, max_count = find_skewed_keys(
        excerpts, ["key"], repetition.tile_windows
    )
    segments = rows_missing(excerpts, skewed_keys, ["key"]).select(
        "key", *_SEGMENT_FIELDS
    )
    if max_count:
        annotated = _with_rare_tokens(
            lookup_join(excerpts, skewed_keys, ["key"], "inner"), repetition
        )
        partitioned = save_scratch(_partition_by_rare_token(save_scratch(annotated)))
        segments = segments.unionByName(
            _assign_tiles(partitioned, repetition.tile_windows),
            allowMissingColumns=True,
        )
    tile_keys = segments.drop(*_SEGMENT_FIELDS).columns
    sorted_segments = sort_array(collect_list(struct(*_SEGMENT_FIELDS))).alias(
        "stretches"
    )
    return (
        repartition_fixed(segments, tile_keys)
        .groupBy(*tile_keys)
        .agg(sorted_segments)
        .select("stretches")
    )


def _with_rare_tokens(
    skewed_segments: DataFrame, repetition: RepetitionConfig
) -> DataFrame:
    """Return each segment with its `rare` tokens, in one row per role (probe or source).

    Identical sources are deduplicated, keeping the earliest. A key has `count` segments, and the
    same small sample of them is replicated to each of its blocks to estimate token frequencies.
    """
    settings = repetition.shingle_words, repetition.width, repetition.exact_threshold

    def add_rare_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            rare_tokens = Tiles(block["stretches"], *settings).rare_tokens()
            keys = pa.repeat(block["key"][0], len(rare_tokens))
            segments = block["stretches"].flatten()
            yield pa.record_batch(
                {"key": keys, "stretch": segments, "rare": rare_tokens}
            )

    row_hash = xxhash64("place", "key")
    n_blocks = ceil(col("count") / repetition.tile_windows)
    probes = skewed_segments.filter(F.size("asks") > 0).drop("offers")
    sources = (
        skewed_segments.filter(F.size("offers") > 0)
        .groupBy("key", "count", "lead", "offers", "excerpt")
        .agg(F.min("place").alias("place"))
    )
    sample = (
        skewed_segments.filter(pmod(row_hash, n_blocks * _COUNT_SAMPLING_FACTOR) == 0)
        .drop("offers", "asks")
        .withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
    )
    salted = union_all([probes, sources]).withColumn("block", pmod(row_hash, n_blocks))
    blocks = (
        repartition_fixed(union_all([salted, sample]), ["key", "block"])
        .groupBy("key", "block")
        .agg(collect_list(struct(*_SEGMENT_FIELDS)).alias("stretches"))
    )
    segment_type = blocks.schema["stretches"].dataType.elementType.simpleString()
    rare_type = "array<struct<token: long, least: long, most: long>>"
    annotated = blocks.mapInArrow(
        add_rare_tokens, f"key long, stretch {segment_type}, rare {rare_type}"
    )
    return annotated.filter(F.size("rare") > 0).select("key", "stretch.*", "rare")


def _partition_by_rare_token(segments: DataFrame) -> DataFrame:
    """Assign segments to a `part` for each rare token and size on which a probe matches a source.

    The tokens of a shared passage have the same sources, so they collapse into one partition.
    Most tokens have no match, so the join runs without the excerpts. Segments arrive in a few
    large blocks and explode into dozens of tokens each, so they are repartitioned first.
    """
    segment_keys = ["key", "place", "is_source"]
    join_keys = ["token", "size"]
    position_bound = col("place") + coalesce(
        array_min("offers"), array_max("asks.word")
    )
    segments = segments.withColumns(
        {"is_source": isnull("asks"), "reach": position_bound}
    )
    tokens = repartition_fixed(segments, segment_keys).select(
        *segment_keys, "reach", inline("rare")
    )
    tokens = tokens.withColumn("token", xxhash64("key", "token"))
    sources = tokens.filter("is_source").withColumnRenamed("least", "size")
    source_index = sources.groupBy(*join_keys).agg(
        F.min("reach").alias("earliest"), bit_xor(xxhash64("place")).alias("part")
    )
    size_in_range = col("size").between(col("least"), col("most"))
    matched_probes = save_scratch(
        tokens.filter(~col("is_source"))
        .join(source_index, "token")
        .filter(size_in_range & (col("earliest") < col("reach")))
        .select(*segment_keys, *join_keys, "part")
    )
    matched_sources = lookup_join(
        sources,
        matched_probes.select(*join_keys, "part").distinct(),
        join_keys,
        "inner",
    )
    partitions = (
        union_all([matched_probes, matched_sources])
        .groupBy(*segment_keys)
        .agg(collect_set("part").alias("parts"))
    )
    assigned = lookup_join(segments, partitions, segment_keys, "inner")
    return assigned.select("key", explode("parts").alias("part"), *_SEGMENT_FIELDS)


def _assign_tiles(segments: DataFrame, tile_windows: int) -> DataFrame:
    """Hash probes and sources into blocks; each tile pairs a probe block with a source block."""
    group_keys = ["key", "part"]
    block_counts = segments.groupBy(*group_keys).agg(
        ceil(count("asks") / tile_windows).alias("rows"),
        ceil(count("offers") / tile_windows).alias("columns"),
    )
    skewed_groups = materialize_lookup(
        block_counts.filter(col("rows") * col("columns") > 1)
    )

    def salt_and_replicate(role_col: str, salt_col: str, replica_col: str) -> DataFrame:
        block = pmod(xxhash64("part", "place"), coalesce(salt_col, lit(1)))
        replicas = explode(sequence(lit(0), coalesce(replica_col, lit(1)) - 1))
        with_counts = lookup_join(
            segments.filter(isnotnull(role_col)), skewed_groups, group_keys
        )
        return with_counts.withColumn(salt_col, block).withColumn(replica_col, replicas)

    return salt_and_replicate("asks", "rows", "columns").unionByName(
        salt_and_replicate("offers", "columns", "rows")
    )


def _tile_passages(
    tiles: DataFrame, stride: int, repetition: RepetitionConfig
) -> DataFrame:
    """Return passages for the unconfirmed subsequences that match an earlier one in their tile."""
    settings = repetition.shingle_words, repetition.width, repetition.exact_threshold

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_lists in (batch["stretches"] for batch in batches):
            for row_slice in slice_by_size(
                segment_lists.value_lengths().to_numpy(), _SEGMENT_BATCH_SIZE
            ):
                repeats = Tiles(segment_lists[row_slice], *settings).repeats()
                yield pa.record_batch(repeats, names=["first", "last", "origin"])

    repeats = tiles.mapInArrow(find_repeats, "first long, last long, origin long")
    word_bounds = col("first") % stride, col("last") % stride + repetition.min_words
    passages = repeats.select(
        _rank("first", stride), *word_bounds, _rank("origin", stride)
    )
    return passages.toDF("rank", *_PASSAGE_FIELDS)


def _attach_passages(
    docs: DataFrame,
    ranked: DataFrame,
    matches: DataFrame,
    repetition: RepetitionConfig,
    save: SaveFn,
) -> DataFrame:
    """Join each text's passages to its first document; duplicates get one full-text passage."""
    arrow_type, spark_type = _build_list_struct_types(
        passages=("first_word", "end_word", "source_id")
    )

    @arrow_udf(spark_type)
    def merge_passages(passages: pa.Array) -> pa.Array:
        return pa.array(
            [(_merged(spans),) for spans in passages.to_pylist()], arrow_type
        )

    source_ids = ranked.select(
        col("rank").alias("source"), col("first_id").alias("source_id")
    )
    per_text = (
        lookup_join(matches, source_ids, ["source"])
        .groupBy("rank")
        .agg(
            collect_list(struct("first_word", "end_word", "source_id")).alias(
                "passages"
            )
        )
        .select(
            "rank", sort_array(merge_passages("passages")["passages"]).alias("passages")
        )
    )
    affected = lookup_join(ranked, per_text, ["rank"]).filter(
        "copies > 1 OR passages IS NOT NULL"
    )
    weight = 1 + coalesce(array_size("passages"), lit(0))
    affected = materialize_lookup(
        affected.select("digest", "first_id", "passages"), weight, save
    )

    rows = docs.drop("passages").select(
        struct("*").alias("row"), text_digest().alias("digest")
    )
    is_duplicate = isnotnull("first_id") & ~col("first_id").eqNullSafe(
        col("row.doc_id")
    )
    n_words = regexp_count("row.text", lit(WORD_PATTERN))
    full_span = array(struct(lit(0), n_words, "first_id"))
    passages_type = affected.schema["passages"].dataType
    duplicate_passages = F.filter(
        full_span.cast(passages_type), lambda p: p["end_word"] >= repetition.min_words
    )
    passages = coalesce(
        when(is_duplicate, duplicate_passages), "passages", array().cast(passages_type)
    )
    return lookup_join(rows, affected, ["digest"]).select(
        "row.*", passages.alias("passages")
    )


def _merged(passages: list[dict]) -> list[tuple]:
    by_source = defaultdict(list)
    for passage in passages:
        by_source[passage["source_id"]].append(
            (passage["first_word"], passage["end_word"] - 1)
        )
    return [
        (a, b + 1, source)
        for source, spans in by_source.items()
        for a, b in find_overlaps(spans)
    ]


def _cut(text: str, passages: list[tuple]) -> tuple[str, int]:
    data = np.frombuffer(text.encode(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts = np.append(
        np.flatnonzero(np.diff(in_word, prepend=False) & in_word), len(data)
    )
    keep_mask = np.ones(len(data), bool)
    n_cut_words = 0
    for first, last in find_overlaps((first, end - 1) for first, end, _ in passages):
        keep_mask[starts[first] : starts[last + 1]] = False
        n_cut_words += last + 1 - first
    return str(data[keep_mask], "utf-8"), n_cut_words
