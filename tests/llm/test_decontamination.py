import pyarrow as pa
import pytest

from syncframe.llm.cgk import EditDistanceIndex
from syncframe.llm.decontamination import (
    hash_normalized_words,
    drop_contaminated,
    find_leaks,
)
from tests.llm.texts import (
    TextGenerator,
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_documents,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(item, words, anywhere):
    """Return the edit distance from `item` to `words`, or to their best-matching span if `anywhere`."""
    row = [0 if anywhere else i for i in range(len(words) + 1)]
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (item_word != text_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def hash_texts(texts):
    return hash_normalized_words(pa.array([" ".join(words) for words in texts]))


def test_matches_have_exact_edit_distance_and_meet_recall_target():
    generator = TextGenerator(1)
    items = [generator.words(generator.randint(8, 70)) for _ in range(150)]
    quoted_item_ids = [text_id % len(items) for text_id in range(600)]
    texts = [
        generator.words(generator.randint(0, 30))
        + generator.edited(
            items[item_id], int(0.15 * len(items[item_id])) + (text_id >= 500) * 3
        )
        + generator.words(generator.randint(0, 30))
        for text_id, item_id in enumerate(quoted_item_ids)
    ]
    matches = (
        EditDistanceIndex(hash_texts(items), edit_share=0.15, recall=0.99)
        .search(hash_texts(texts))
        .T.tolist()
    )

    for text_id, item_id, edits, start, end in matches:
        assert edits == reference_edit_distance(
            items[item_id], texts[text_id], anywhere=True
        )
        assert edits == reference_edit_distance(
            items[item_id], texts[text_id][start:end], anywhere=False
        )
        assert edits <= 0.15 * len(items[item_id])
    expected = {
        (text_id, item_id)
        for text_id, item_id in enumerate(quoted_item_ids)
        if reference_edit_distance(items[item_id], texts[text_id], anywhere=True)
        <= 0.15 * len(items[item_id])
    }
    assert 500 <= len(expected) < 600
    assert len(
        expected & {(text_id, item_id) for text_id, item_id, *_ in matches}
    ) >= 0.97 * len(expected)


@pytest.mark.parametrize("seed", range(3))
def test_exact_matches_are_always_found(seed):
    generator = TextGenerator(seed)
    items = [generator.words(size) for size in (1, 2, 3, 5, 8, 400)] + [
        ["la"] * 30,
        ["la", "le"] * 9,
    ]
    texts = [
        generator.words(n) + item + generator.words(n % 2)
        for n, item in enumerate(items)
    ]
    matches = (
        EditDistanceIndex(hash_texts(items), 0.1, 0.5, seed)
        .search(hash_texts(texts))
        .T.tolist()
    )
    assert {(i, i, 0) for i in range(len(items))} <= {
        tuple(match[:3]) for match in matches
    }


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_finds_leaks_regardless_of_case_punctuation_and_block_size(
    shuffled, block_bytes
):
    generator = TextGenerator(2)
    long_item = generator.words(40)
    question = "Wie heißt die größte Straße, die zur École führt?"
    items = [
        (1, question),
        (1, question),
        (2, " ".join(long_item)),
        (None, "北京是中国的首都吗"),
    ]
    items += [(4, None), (5, "one"), (6, "")]
    rows = [
        (1, f"{generator.text(9)} «{question.upper().replace(',', '')}»!!"),
        (2, " ".join(generator.words(20_000) + long_item[:17] + long_item[18:])),
        (3, "问题:北京是中国的首都吗?是的"),
        (4, " ".join(long_item[:25])),
        (5, " ".join(long_item[25:])),
        (None, f"{question} {' '.join(long_item)}"),
    ]
    docs = make_documents_df(shuffled, rows + make_edge_case_documents())
    benchmark = shuffled.createDataFrame(items, ITEMS_SCHEMA)
    result = find_leaks(docs, benchmark, block_bytes=block_bytes)

    assert result.columns == [*docs.columns, "leaks"]
    actual = [
        (doc_id, to_sorted_tuples(leaks))
        for doc_id, leaks in result["doc_id", "leaks"].collect()
    ]
    assert len(actual) == docs.count()
    assert {doc_id: leaks for doc_id, leaks in actual if leaks} == {
        1: [(1, 0, 9, 18)],
        2: [(2, 1, 20_000, 20_039)],
        3: [(None, 0, 2, 11)],
        None: [(1, 0, 0, 9), (2, 0, 9, 49)],
    }


def test_only_contaminated_documents_are_dropped(spark):
    item = TextGenerator(3).text(20)
    docs = make_documents_df(
        spark, [(1, f"see {item}"), *make_edge_case_documents(100)]
    )
    clean_docs = drop_contaminated(
        docs, spark.createDataFrame([(1, item)], ITEMS_SCHEMA)
    )
    assert to_sorted_tuples(clean_docs.collect()) == to_sorted_tuples(
        docs.filter("NOT doc_id <=> 1").collect()
    )


def test_empty_tables(spark):
    no_items, one_item = (
        spark.createDataFrame(rows, ITEMS_SCHEMA) for rows in ([], [(1, "a b c d e")])
    )
    assert (
        find_leaks(make_documents_df(spark, [(1, "a b c d e")]), no_items).first().leaks
        == []
    )
    assert find_leaks(make_documents_df(spark, []), one_item).collect() == []
