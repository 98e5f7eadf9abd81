"""Tests for invalid UTF-8 input, such as text crawled with the wrong character encoding."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from syncframe.llm import queries
from tests.llm.texts import TextGenerator, to_sorted_tuples
from tests.side_by_side import run_cases_concurrently

# Synthetic data: a Latin-1 letter, an invalid byte, a fake password and a truncated UTF-8 sequence.
INVALID_UTF8 = b" caf\xe9 \xff password=correct-horse-42 \xe2\x82"
PLAN_NAMES = """benchmark_leaks token_round_trip secret_spans near_duplicate_groups texts_without_repeats
    language_model_scores url_verdicts quality_verdicts""".split()


def make_corrupt_tables():
    generator = TextGenerator(1)
    item, passage, prefix = (
        generator.text(count).encode() + INVALID_UTF8 for count in (20, 90, 30)
    )
    texts = [
        passage,
        passage + b" more",
        prefix + b" " + passage,
        prefix + b" " + item,
        INVALID_UTF8,
    ]
    return {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "benchmark": {"item_id": [1], "text": [item]},
        "labels": {"doc_id": [0], "quality": [1], "toxic": [0]},
        "pages": {
            "page_id": [1],
            "url": [b"http://a.com/de/caf\xe9"],
            "html": [INVALID_UTF8],
        },
    }


def write_corpus(corpus_dir, repair):
    def to_arrow_array(values):
        if not isinstance(values[0], bytes):
            return pa.array(values)
        if repair:
            return pa.array([value.decode(errors="replace") for value in values])
        return pa.array(values).view(pa.string())

    for name, columns in make_corrupt_tables().items():
        table = pa.table(
            {name: to_arrow_array(values) for name, values in columns.items()}
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    corpus_dirs = [
        write_corpus(tmp_path_factory.mktemp("corpus"), repair)
        for repair in (False, True)
    ]

    def run_on_both_corpora(name):
        return [
            to_sorted_tuples(getattr(queries, name)(spark, corpus_dir).collect())
            for corpus_dir in corpus_dirs
        ]

    yield from run_cases_concurrently(
        request, lambda name: partial(run_on_both_corpora, name)
    )


@pytest.mark.parametrize("name", PLAN_NAMES)
def test_invalid_bytes_are_read_as_replacement_characters(results, name):
    corrupt_rows, repaired_rows = results(name=name)
    assert corrupt_rows == repaired_rows != []


def test_archives_preserve_invalid_bytes(spark, tmp_path):
    [page] = queries.archived_pages(
        spark, write_corpus(tmp_path, repair=False)
    ).collect()
    assert (page.payload_bytes, page.url) == (
        len(INVALID_UTF8),
        "http://a.com/de/caf%EF%BF%BD",
    )
