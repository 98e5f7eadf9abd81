"""Document quality filtering by heuristic rules and similarity to trusted text, in pure Spark SQL.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted on the
trusted documents and another on the whole corpus, as in importance resampling (Xie et al., 2023).
A document's score is the log-likelihood ratio of the two, divided by its number of n-grams.
Only bucket counts are shuffled, and the model has a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from syncframe.llm.corpus import (
    WORD_PATTERN,
    materialize_lookup,
    text_or_empty,
    extract_words,
)
from syncframe.operators.frames import with_pushdown_barrier, save_scratch
from syncframe.operators.joins import lookup_join

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Weights are stored as fixed-point integers so that their sums are exact.
_UNITS_PER_NAT = 10_000
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log probability ratios of trusted text to the full corpus."""

    weights: tuple[int, ...]


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    stratify_by: str | None = None,
    bucket_bits: int = 16,
    smoothing: float = 5.0,
) -> QualityModel:
    """Fit weights from the n-gram counts of all `docs` and of those with a `trusted` `doc_id`.

    Corpus counts are scaled to the size of the trusted text separately for each value of the
    `stratify_by` column, so that a language is not penalized for having few trusted documents.
    `smoothing` is added to both counts, so low-count buckets get weights near zero. All weights
    are 0 if there is no trusted text. Null ids are never trusted, and duplicate ids in `trusted`
    count once.
    """
    trusted_ids = materialize_lookup(
        trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    )
    stratum = (xxhash64(stratify_by) if stratify_by else lit(0)).alias("stratum")
    texts = lookup_join(
        docs.select("doc_id", stratum, text_or_empty().alias("text")),
        trusted_ids,
        ["doc_id"],
    )
    counts = save_scratch(
        _with_ngrams(texts)
        .select(
            "stratum", "trusted", explode(concat("unigrams", "bigrams")).alias("ngram")
        )
        .groupBy("stratum", _bucket(col("ngram"), 1 << bucket_bits).alias("bucket"))
        .agg(F.count("trusted").alias("target"), F.count("*").alias("raw"))
    )
    scales = counts.groupBy("stratum").agg(
        (F.sum("target") / F.sum("raw")).alias("scale")
    )
    expected = F.sum((col("raw") * col("scale")).cast("decimal(28,6)"))
    weight = (
        log((F.sum("target") + smoothing) / (expected + smoothing)) * _UNITS_PER_NAT
    )
    scaled = lookup_join(counts, materialize_lookup(scales), ["stratum"])
    weights = dict(scaled.groupBy("bucket").agg(F.round(weight).cast("int")).collect())
    return QualityModel(
        tuple(weights.get(bucket, 0) for bucket in range(1 << bucket_bits))
    )


def fit_to_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit with `quality` = 1 and `toxic` != 1 (or null) as trusted, stratified by `lang` if present."""
    trusted = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    return fit_quality_model(docs, trusted, "lang" if "lang" in docs.columns else None)


def evaluate_quality(
    docs: DataFrame, model: QualityModel, min_score: float = -0.2
) -> DataFrame:
    """Add quality metrics and filter flags to each document.

    - `n_words`, `word_chars` (characters in words) and `n_symbols` (`SYMBOL_PATTERN` matches).
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: words covered by 5-grams that occur more than once in the text.
    - `base_failed`: fewer than `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` of them repeated.
    - `score`: the log-likelihood ratio in nats per n-gram, or 0 if there are no words.
    - `kept`: not `base_failed`, and a score of at least `min_score`.

    A null or empty text has no words and is not kept.
    """
    text = col("text")
    words = col("words")
    n_words = col("n_words")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": _let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _let(_window_hashes(), _count_repeated_words),
    }
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("score") >= min_score),
    }
    metrics = [count.cast("long").alias(name) for name, count in counts.items()]
    metrics.append(_quality_score(model).alias("score"))

    added_cols = [*counts, *flags, "score"]
    rows = docs.drop(*added_cols).select(
        struct("*").alias("row"), text_or_empty().alias("text")
    )
    with_metrics = with_pushdown_barrier(_with_ngrams(rows), struct(*metrics))
    return with_metrics.withColumns(flags).select("row.*", *added_cols)


def drop_low_quality(docs: DataFrame, model: QualityModel, **options) -> DataFrame:
    """Return the unmodified documents that `evaluate_quality` marks as `kept`."""
    rows = docs.select(struct("*").alias("document"), "text")
    return evaluate_quality(rows, model, **options).filter("kept").select("document.*")


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Add `words` and the 64-bit hashes of the `unigrams` and `bigrams`, each computed once."""
    num_bigrams = greatest(size("unigrams") - 1, lit(0))
    adjacent = F.slice("unigrams", 1, num_bigrams), F.slice("unigrams", 2, num_bigrams)
    columns = {
        "words": extract_words(col("text")),
        "unigrams": transform("words", lambda word: xxhash64(word)),
        "bigrams": zip_with(*adjacent, lambda left, right: xxhash64(left, right)),
    }
    for name, expr in columns.items():
        df = with_pushdown_barrier(df, struct(expr.alias(name)))
    return df


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `body` references it."""
    return transform(array(value), body)[0]


def _bucket(ngram: Column, num_buckets: int) -> Column:
    return ngram.bitwiseAND(num_buckets - 1)


def _quality_score(model: QualityModel) -> Column:
    # A string is much cheaper to pass to Spark than a list, and is constant-folded into an array.
    weights = split(lit(",".join(map(str, model.weights))), ",").cast("array<double>")

    def add_weight(acc: Column, ngram: Column) -> Column:
        return acc + get(weights, _bucket(ngram, len(model.weights)))

    total = aggregate(
        "bigrams", aggregate("unigrams", lit(0.0), add_weight), add_weight
    )
    return total / greatest(size("unigrams") + size("bigrams"), lit(1)) / _UNITS_PER_NAT


def _window_hashes() -> Column:
    """Hash each five-word window using the bigrams at its first, third and fourth words."""
    num_windows = greatest(size("bigrams") - 3, lit(0))
    first, third, fourth = (
        F.slice("bigrams", start, num_windows) for start in (1, 3, 4)
    )
    four_grams = zip_with(first, third, lambda left, right: xxhash64(left, right))
    return zip_with(four_grams, fourth, lambda left, right: left.bitwiseXOR(right))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Sorting by hash makes duplicates adjacent."""

    def sort_starts_by_hash(mask: Column) -> Column:
        sort_keys = transform(
            windows, lambda window, start: window.bitwiseOR(mask) - mask + start
        )
        return transform(sort_array(sort_keys), lambda key: key.bitwiseAND(mask))

    def find_duplicate_starts(starts: Column) -> Column:
        def is_duplicate(start: Column, idx: Column) -> Column:
            return windows[start].isin(
                *(windows[get(starts, idx + offset)] for offset in (-1, 1))
            )

        return sort_array(F.filter(starts, is_duplicate))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return least(start - get(starts, idx - 1), lit(_WINDOW_WORDS))

        zero = lit(0).cast("long")
        return aggregate(
            transform(starts, count_new_words), zero, lambda acc, x: acc + x
        )

    # Replace each hash's low bits with its start offset so the sort operates on plain integers.
    mask = F.pow(2, length(F.bin(size(windows)))).cast("long") - 1
    num_repeated = _let(
        _let(_let(mask, sort_starts_by_hash), find_duplicate_starts),
        count_covered_words,
    )
    return when(size(array_distinct(windows)) < size(windows), num_repeated).otherwise(
        0
    )
