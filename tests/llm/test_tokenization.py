import hashlib

import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from syncframe.llm.piece_model import PieceModel
from syncframe.llm.queries import token_round_trip
from syncframe.llm.tokenization import decode, encode, load_model
from tests.llm.texts import TextGenerator, make_documents_df, make_edge_case_documents


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.serialized)


@given(text=st.text("  aet=-.\n\té日🦖", min_size=1, max_size=60))
def test_bpe_merge_matches_sentencepiece(model, library, text):
    assert model.merge(" " + text) == library.encode(text)


def test_encode_and_decode_match_sentencepiece(shuffled, model, library):
    generator = TextGenerator(1)
    pieces = [*model.ids, *" \n▁�" * 2000, "<s>", "</s>", "<unk>", "<0x41>"]
    rows = [
        (n, "".join(generator.choices(pieces, k=generator.randint(1, 40))))
        for n in range(600)
    ]
    rows += [(600 + n, " " * n + "a" + " " * n) for n in range(40)] + [
        (700, "ab" * 20_000)
    ]
    docs_df = make_documents_df(shuffled, rows + make_edge_case_documents())
    result = decode(encode(docs_df, model, verify=False), model).collect()

    assert len(result) == docs_df.count()
    for row in result:
        assert row.ids == library.encode(row.text or "")
        assert (
            row.decoded == library.decode(row.ids) == (row.text or "").replace("▁", " ")
        )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    generator = TextGenerator(2)
    common_ids = [0, 1, 2, 35, 259, 264, 28705, 3 + 0xC3, 3 + 0xA9, 3 + 0xED, 3 + 0xF0]
    id_lists = [
        generator.choices(common_ids + [generator.randrange(32_000)], k=n % 9)
        for n in range(1500)
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, 264]]], "ids array<int>"
    )
    for ids, decoded in decode(ids_df, model).collect():
        assert decoded == library.decode(
            [token_id for token_id in ids or [] if token_id is not None]
        )


def test_mismatch_with_sentencepiece_fails_job(spark):
    corrupt_model = load_model()
    del corrupt_model.costs[" the"]
    with pytest.raises(PythonException, match="differently"):
        encode(make_documents_df(spark, [(1, "on the mat")]), corrupt_model).collect()


def test_rejects_non_bpe_model(model):
    unigram_proto = model.serialized + b"\x12\x02\x18\x01"
    with pytest.raises(ValueError, match="BPE"):
        PieceModel(unigram_proto)


def test_empty_table(spark, model):
    assert decode(encode(make_documents_df(spark, []), model), model).collect() == []


def test_round_trip_digests_match_sentencepiece_on_sample_data(
    spark, sample_dir, library
):
    docs = pq.read_table(f"{sample_dir('sf0.001')}/documents.parquet").to_pydict()
    expected = {}
    for doc_id, ids in zip(docs["doc_id"], library.encode(docs["text"])):
        hash_inputs = ",".join(map(str, ids)), library.decode(ids)
        expected[doc_id] = [
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        ]
    result_df = token_round_trip(spark, sample_dir("sf0.001"))
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert {doc_id: values for doc_id, *values in result_df.collect()} == expected
