"""End-to-end tests for the four pipeline stages, using sample documents with injected test cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS
from tests.support import read_rows, collect_sorted_rows


def write_tables(output_dir, sample_dir, documents):
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    schema = pa.schema(
        [*schema, *((name, pa.string()) for name in CONFLICTING_COLUMN_NAMES)]
    )
    pq.write_table(
        pa.Table.from_pylist(documents, schema), output_dir / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet"), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_each_stage_drops_its_injected_cases_and_keeps_clean_documents(
    spark, sample_dir, tmp_path
):
    documents = read_rows(sample_dir, "documents")
    clean_ids = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if row["quality"]
    }
    original = next(
        row for row in documents if row["doc_id"] in clean_ids and row["n_chars"] > 3000
    )
    # The injected texts are synthetic or deliberately corrupted.
    injected_cases = {
        "language_id": {1001: None, 1002: "12 34 56", 1003: "ελληνικά γράμματα"},
        "quality": {1004: original["text"].replace(" ", " @@@ ")},
        "near_dedup": {1005: original["text"], 1006: f"{original['text']} and"},
    }
    documents += [
        {"doc_id": key, "text": text}
        for cases in injected_cases.values()
        for key, text in cases.items()
    ]
    documents += [original, *({"text": text} for text in EDGE_CASE_TEXTS)]
    data_dir = write_tables(tmp_path, sample_dir, documents)

    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        input_ids = {row.doc_id for row in docs_df.collect()}
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        dropped_ids = input_ids - {row.doc_id for row in docs_df.collect()} - {None}
        assert {doc_id for doc_id in dropped_ids if doc_id > 1000} == set(
            injected_cases.get(name, ())
        )
        assert name == "near_dedup" or not dropped_ids & clean_ids
        assert name == "packing" or docs_df.exceptAll(source_df).isEmpty()
    assert (
        not dropped_ids
        and docs_df.filter(f"doc_id = {original['doc_id']} AND start = 0").count() == 1
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(docs_df)


@pytest.mark.parametrize("documents", [[], [{}]], ids=["no rows", "only nulls"])
def test_empty_or_all_null_input_produces_no_sequences(
    spark, sample_dir, tmp_path, documents
):
    assert corpus_pipeline.run(
        spark, write_tables(tmp_path, sample_dir, documents)
    ).isEmpty()
