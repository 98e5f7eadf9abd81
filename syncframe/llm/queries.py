"""Predefined queries over the corpus operators. Each takes a session and a Parquet data directory.

The tables are `documents` (`doc_id`, `text`), `pages` (`page_id`, `url`, `html`), `benchmark`
(`item_id`, `text`) and `labels` (`doc_id`, `quality`, `toxic`).
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from syncframe.llm import (
    decontamination,
    language_model,
    near_duplicates,
    quality,
    repeated_passages,
    secret_scan,
    sharding,
    tokenization,
    url_filter,
    warc,
)
from syncframe.llm.corpus import read_table, text_or_empty
from syncframe.llm.url_filter import ALLOW, BLOCK
from syncframe.session import new_scratch_dir

NUM_SHARDS = 24
FOLDS, HELD_OUT_FOLD = 5, 1

# Crawl policy rules as (verdict, host, path).
SITE_POLICY = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]

# URL patterns for gambling, adult, pharmacy and spam sites, ads, and non-content pages.
BLOCKED_PATTERNS = [
    "^casino^",
    "^bets^",
    "^poker^",
    "||adult^",
    "^porn^",
    "^xxx^",
    "^pills^",
    "^viagra^",
    "||spam^",
    "||ads^",
    "^adserver^",
    "/banners/*.gif^",
    "/wp-admin/",
    "/wp-login.php^",
    "^phpsessid=",
]


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query. Not all queries have a SQL version."""
    return files(__package__).joinpath(f"sql/{name}.sql").read_text("utf-8")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `contaminated` flag and the benchmark items it quotes."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        to_json("leaks").alias("leaks"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return tokenization.round_trip(docs, tokenization.load_model()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-rule match counts, rule match digest and all secret spans."""

    def count_matches(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents")
    rule_matches = F.filter("secrets", lambda span: span["bits"].isNull())
    model = secret_scan.fit_to_corpus(docs)
    return secret_scan.find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(
            count_matches(rule.kind).alias(f"n_{rule.kind}")
            for rule in secret_scan.RULES
        ),
        sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams and flag the one to keep in each group."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(
        docs, near_duplicates.SimilarityConfig(shingle_words=2)
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated passages and its text with those passages removed."""
    docs = read_table(spark, data_dir, "documents")
    return repeated_passages.remove_repeated_passages(docs).select(
        "doc_id",
        (size("passages") > 0).alias("has_repeats"),
        "n_cut_words",
        to_json("passages").alias("passages"),
        "text",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard under `NUM_SHARDS + 1` shards."""
    text = text_or_empty().cast("binary")
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(
        doc_sizes, NUM_SHARDS, tie_break=["text_crc32", "size"]
    )
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", NUM_SHARDS + 1)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on four of the five folds."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    docs = read_table(spark, data_dir, "documents")
    scores = language_model.score_documents(docs, fold == HELD_OUT_FOLD)
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against `SITE_POLICY`, falling back to `BLOCKED_PATTERNS`."""
    rules = url_filter.compile_rule_lists(
        spark, SITE_POLICY, [(BLOCK, p) for p in BLOCKED_PATTERNS]
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.evaluate_urls(pages, rules).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, similarity to those labelled high quality, and verdict."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_to_labels(docs, labels)
    return quality.evaluate_quality(docs.select("doc_id", "text"), model).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives in a scratch directory and return the records read back."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, new_scratch_dir(spark, "archives"))
    return warc.extract_captures(warc.read_archives(archives)).drop("payload")
