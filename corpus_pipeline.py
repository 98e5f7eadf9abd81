"""Convert a raw corpus to token IDs: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Columns other than `text` are passed through, and may
be null and have any name. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from syncframe.llm import (
    decontamination,
    near_duplicates,
    quality,
    secret_scan,
    tokenization,
)
from syncframe.llm.corpus import (
    read_table,
    text_or_empty,
    configure_batch_sizes,
    working_tables,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or differ too much from those labelled as good.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together. If there are no
    labels, only the rules apply.
    """
    model = quality.fit_to_labels(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping the lowest ID per group.

    Duplicate rows are reduced to one, and null IDs rank last. All texts without words are kept.
    """
    configure_batch_sizes(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item anywhere in their text.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars` if present.

    No rows are dropped, and null texts stay null.
    """
    configure_batch_sizes(spark)
    redacted_df = secret_scan.redact_secrets(docs, secret_scan.fit_to_corpus(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize `text`, replacing it with `ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if the IDs decode to the original text. No rows are dropped. Null and
    empty texts produce no token IDs.
    """
    configure_batch_sizes(spark)
    decoded_df = tokenization.round_trip(docs, tokenization.load_model())
    return decoded_df.withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "round_trip": col("decoded") == text_or_empty(),
        }
    ).drop("text", "decoded")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on `documents`, materializing each output as Parquet in the shared directory.

    Once a stage's output is written, its working tables and the previous output are deleted.
    """

    def run_stages(stages: list[tuple]) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        with working_tables(spark) as materialize:
            return materialize(stage(spark, run_stages(upstream_stages), sf_dir))

    return run_stages(STAGES)
