"""End-to-end tests for the corpus pipeline, using synthetic documents with one case per stage."""

import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from costlake.llm.documents import checkpoint_step
from tests.llm.corpus import documents, edge_case_rows, generate_prose, table


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": table(spark, "doc_id long, quality int", labels),
        "benchmark": table(
            spark, "item_id long, text string", enumerate(benchmark_items)
        ),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_cases(spark, tmp_path, piece_model):
    passage = generate_prose("passage", 60)
    benchmark_item = generate_prose("item", 30)
    texts = {100 + i: generate_prose(i, 100 * (i + 1)) for i in range(30)}
    junk_texts = {
        200 + i: generate_prose(-i).upper().replace(" ", "!! ") for i in range(1, 15)
    }
    texts |= {
        301: texts[129] + " too",
        302: f"{generate_prose('a')} {passage}",
        303: f"{generate_prose('b')}|{passage}",
        304: f"{generate_prose('c')} {benchmark_item} {generate_prose('d')}",
    }
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id in (*range(100, 130), *range(201, 211))
    ]
    rows = [*texts.items(), *junk_texts.items(), *edge_case_rows()]
    data_dir = write_tables(spark, tmp_path, rows, labels, [benchmark_item])

    docs = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids = texts.keys() | junk_texts.keys()
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(junk_texts), {301}, set(), {304}, set()]
    ):
        assert docs.dtypes == source_df.dtypes
        assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
        docs = checkpoint_step(stage(spark, docs, data_dir), name)
        expected_ids -= removed_ids
        assert {
            row.doc_id for row in docs.filter("doc_id >= 100").collect()
        } == expected_ids

    library = SentencePieceProcessor(model_file=str(piece_model))
    texts[303] = f"{generate_prose('b')}|"
    for row in docs.filter("doc_id >= 100").collect():
        assert row.ids == library.encode(texts[row.doc_id], add_eos=True)


@pytest.mark.usefixtures("piece_model")
def test_empty_input_produces_empty_output(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert (result.columns, result.count()) == (["doc_id", "ids", "n_tokens"], 0)
