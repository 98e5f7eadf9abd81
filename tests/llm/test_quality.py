import math
import re
from collections import Counter

import pytest

from syncframe.llm.corpus import read_table
from syncframe.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    fit_to_labels,
    evaluate_quality,
)
from tests.llm.texts import (
    TextGenerator,
    make_documents_df,
    to_sorted_tuples,
    is_jvm_only,
    make_edge_case_documents,
    split_into_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_metrics_match_reference_and_plan_is_jvm_only(shuffled):
    generator = TextGenerator(1)
    fragments = ["a ", "a ", "b ", "A ", "\n", "\r\n", "<🙂>", "\t", " "]
    rows = [(n, "".join(generator.choices(fragments, k=n))) for n in range(200)]
    rows += [
        (300, "la " * 40_000),
        (301, "a b c d e " * 2 + generator.text(40)),
        *make_edge_case_documents(),
    ]
    docs = make_documents_df(shuffled, rows)
    result = evaluate_quality(
        docs, fit_quality_model(docs, ids(shuffled, []), bucket_bits=4)
    )

    assert result.columns == [*docs.columns, *METRIC_COLUMNS, "kept", "score"]
    assert is_jvm_only(result)
    expected = [
        (n, *reference_metrics(text), not reference_metrics(text)[-1], 0.0)
        for n, text in rows
    ]
    assert to_sorted_tuples(
        result["doc_id", *METRIC_COLUMNS, "kept", "score"].collect()
    ) == to_sorted_tuples(expected)


def test_scores_are_mean_log_likelihood_ratios(spark):
    good_text = "the cat sat on a mat by one red door"
    spam_text = "buy now buy cheap now win big buy it now"
    rows = [(n, good_text) for n in range(20)] + [
        (n, spam_text) for n in [*range(20, 40), None]
    ]
    docs = make_documents_df(spark, rows)
    model = fit_quality_model(
        docs, ids(spark, [*range(10), 0, None, 77]), smoothing=1.0
    )

    def get_ngrams(text):
        return [
            *split_into_words(text),
            *zip(split_into_words(text), split_into_words(text)[1:]),
        ]

    target_counts = Counter(get_ngrams(good_text) * 10)
    raw_counts = Counter(ngram for _, text in rows for ngram in get_ngrams(text))
    for text, score in (
        evaluate_quality(docs, model)["text", "score"].distinct().collect()
    ):
        log_ratios = [
            math.log((target_counts[ngram] + 1) / (raw_counts[ngram] * 10 / 41 + 1))
            for ngram in get_ngrams(text)
        ]
        assert score == pytest.approx(sum(log_ratios) / len(log_ratios), abs=1e-4)
    filtered_docs = drop_low_quality(docs, model)
    assert to_sorted_tuples(filtered_docs.collect()) == to_sorted_tuples(
        docs.filter("doc_id < 20").collect()
    )


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    docs = read_table(spark, sample_dir("sf0.01"), "documents")
    labels = read_table(spark, sample_dir("sf0.01"), "labels")
    model = fit_to_labels(docs, labels.filter("doc_id % 2 = 0"))
    held_out = evaluate_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    predictions = held_out.filter("NOT base_failed").selectExpr("quality", "int(kept)")
    keep_rate_by_label = dict(predictions.groupBy("quality").avg("kept").collect())
    assert keep_rate_by_label[1] > 0.97 and keep_rate_by_label[0] < 0.25


def test_empty_table(spark):
    docs = make_documents_df(spark, [])
    model = fit_quality_model(docs, ids(spark, [1]), bucket_bits=4)
    assert evaluate_quality(docs, model).collect() == []
