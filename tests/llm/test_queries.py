"""Check the built-in queries on the sample tables against SQL or plain Python references."""

import base64
import hashlib
import zlib
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from syncframe.llm import queries
from tests.llm.texts import to_sorted_tuples, lowercase_ascii, split_into_words


@pytest.fixture(scope="module")
def folder(sample_dir):
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def column(folder):
    """Return a function that reads a table column into a dict keyed by the table's ID column."""

    def read_column(table_name, column_name):
        table = pq.read_table(f"{folder}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column


def test_near_duplicate_groups_match_reference_sql(spark, folder):
    query = queries.get_reference_sql("near_duplicate_groups")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").to_view("documents")
        expected = connection.sql(query).fetchall()
    assert not all(kept for *_, kept in expected)
    assert to_sorted_tuples(
        queries.near_duplicate_groups(spark, folder).collect()
    ) == to_sorted_tuples(expected)


def test_flags_documents_containing_benchmark_items_but_not_unrelated_ones(
    spark, folder, column
):
    def get_shingles(text):
        words = text.casefold().split()
        return set(zip(*(words[offset:] for offset in range(5))))

    texts = column("documents", "text")
    items = column("benchmark", "text").values()
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    item_shingles = set().union(*map(get_shingles, items))
    overlapping_ids = {
        doc_id for doc_id, text in texts.items() if get_shingles(text) & item_shingles
    }
    result = queries.benchmark_leaks(spark, folder).filter("contaminated").collect()
    assert set() < exact_match_ids <= {row.doc_id for row in result} <= overlapping_ids


def test_no_duplicate_fifty_word_spans_remain(spark, folder, column):
    def count_spans(texts):
        word_lists = (split_into_words(lowercase_ascii(text)) for text in texts)
        return Counter(
            hash(tuple(words[i : i + 50]))
            for words in word_lists
            for i in range(len(words) - 49)
        )

    texts = column("documents", "text")
    result = queries.texts_without_repeats(spark, folder).collect()
    counts_before = count_spans(texts.values())
    counts_after = count_spans(row.text for row in result)
    assert max(counts_before.values()) > 1 and all(
        counts_after[span_hash] <= 1 for span_hash in counts_before
    )
    assert all(row.has_repeats == (row.text != texts[row.doc_id]) for row in result)


def test_documents_are_sized_and_distributed_across_all_shards(spark, folder, column):
    texts = column("documents", "text")
    slots_by_shard = defaultdict(list)
    for row in queries.document_shards(spark, folder).collect():
        data = texts.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
        assert row.grown_shard in (row.shard, queries.NUM_SHARDS)
        slots_by_shard[row.shard].append(row.slot)
    assert not texts and sorted(slots_by_shard) == list(range(queries.NUM_SHARDS))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_url_patterns_block_only_when_no_site_rule_matches(spark, folder):
    verdicts = queries.url_verdicts(spark, folder).collect()
    assert all(
        row.rule or row.verdict == "block" for row in verdicts if "casino" in row.host
    )
    assert {row.verdict for row in verdicts if not (row.rule or row.pattern)} == {
        "allow"
    }
    assert {row.rule for row in verdicts if row.pattern} == {None}


def test_archived_pages_round_trip_with_payload_digest(spark, folder, column):
    expected = [
        (
            page_id,
            len(html.encode()),
            base64.b32encode(hashlib.sha1(html.encode()).digest()),
        )
        for page_id, html in column("pages", "html").items()
    ]
    result = queries.archived_pages(spark, folder).collect()
    assert to_sorted_tuples(
        (*row[:2], row.payload_digest.encode()) for row in result
    ) == to_sorted_tuples(expected)
