import pytest
import sentencepiece
from pyspark.sql.functions import length

import corpus_pipeline
from syncframe.llm.tokenization import load_model
from syncframe.session import get_checkpoint_dir
from syncframe.sources.files import HadoopDirectory
from tests.llm.texts import (
    TextGenerator,
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_documents,
)


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(rows, trusted_ids=(), benchmark_items=()):
        tables = {
            "documents": make_documents_df(spark, rows).withColumn(
                "n_chars", length("text")
            ),
            "labels": spark.createDataFrame(
                [(doc_id, 1, 0) for doc_id in trusted_ids],
                "doc_id long, quality int, toxic int",
            ),
            "benchmark": spark.createDataFrame(
                list(enumerate(benchmark_items)), "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_each_stage_processes_previous_stage_output(spark, write_corpus):
    generator = TextGenerator(1)
    clean = [(n, generator.text(200)) for n in range(60)]
    item = generator.text(30)
    prefix = generator.text(90)
    low_quality = [
        (100 + n, "!! ".join(generator.words(200)).upper()) for n in range(10)
    ]
    duplicates = [(200, clean[0][1]), (201, clean[1][1] + " more")]
    # The password is a fake test value.
    leaks = [
        (300, f"{generator.text(80)} {item}"),
        (400, f"{prefix} password=correct-horse-42"),
    ]
    corpus_dir = write_corpus(
        clean + low_quality + duplicates + leaks + make_edge_case_documents(2000),
        range(30),
        [item],
    )

    docs, dropped_by_stage = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    schema = docs.schema
    ids_before = {row.doc_id for row in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        ids_after = {row.doc_id for row in docs.collect()}
        dropped_by_stage.append(ids_before - ids_after)
        ids_before = ids_after

    assert dropped_by_stage == [
        {*range(100, 110), *range(9001, 9007)},
        {200, 201},
        {300},
        set(),
        set(),
    ]
    assert docs.filter("doc_id = 9007").count() == 2
    redacted = f"{prefix} password=[SECRET]"
    token_ids = sentencepiece.SentencePieceProcessor(
        model_proto=load_model().serialized
    ).encode(redacted)
    result = docs.filter("doc_id = 400 OR NOT round_trip")["ids", "n_tokens", "n_chars"]
    assert to_sorted_tuples(result.collect()) == [
        (token_ids, len(token_ids), len(redacted))
    ]


def test_run_keeps_input_and_output_and_cleans_up_intermediates(spark, write_corpus):
    generator = TextGenerator(2)
    checkpoint_dir = HadoopDirectory(spark, get_checkpoint_dir(spark))
    text = generator.text(200)
    corpus_dir = write_corpus(
        [(1, text), (2, f"{text} more"), (3, generator.text(200))]
    )
    entries_before = set(checkpoint_dir.names_in(""))
    result = corpus_pipeline.run(spark, corpus_dir)

    assert len(set(checkpoint_dir.names_in("")) - entries_before) == 1
    assert sorted(row.doc_id for row in result.collect()) == [1, 3]
    assert spark.read.parquet(f"{corpus_dir}/documents.parquet").count() == 3


def test_empty_tables(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([])).collect() == []
