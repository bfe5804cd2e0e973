"""Tests for each pipeline stage, using synthetic documents with injected test cases."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, length, lit

import corpus_pipeline
from marketframe.llm.queries import BYTE_TOKENIZER
from marketframe.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    make_documents_df,
    is_one_pass,
    make_low_quality_text,
    make_document_rows,
    make_prose,
)
from tests.support import make_df, collect_sorted_rows

PASSAGE = make_prose(200, 70)
ITEM = make_prose(201, 30)
LONG = make_prose(202, 2_000)
CLEAN_DOCS = make_document_rows(make_prose(n, 60 + 40 * n) for n in range(60))
LOW_QUALITY_DOCS = make_document_rows(
    (make_low_quality_text(n, 60 + 90 * n) for n in range(24)), first=100
)
INJECTED_DOCS = [
    (200, LONG),
    (201, f"{LONG} more"),
    (202, CLEAN_DOCS[3][1]),
    (203, f"{PASSAGE} {make_prose(203, 90)}"),
    (204, f"{make_prose(204, 90)}{PASSAGE}"),
    (205, f"{make_prose(205, 200)} {ITEM.lower()}"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = make_df(
        DOCUMENTS_DDL, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS
    ).withColumn("n_chars", length("text"))
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    docs.write.parquet(f"{path}/documents.parquet")
    make_df("doc_id bigint, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    make_df("item_id bigint, text string", [(1, ITEM)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_changes_only_expected_documents(spark, folder, plain_ids):
    docs, changed_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, folder), name)
        assert docs.dtypes == input_df.dtypes
        changed_ids.append(
            sorted(
                row[0]
                for row in {*collect_sorted_rows(input_df)}
                - {*collect_sorted_rows(docs)}
            )
        )
    assert changed_ids == [
        [doc_id for doc_id, _ in LOW_QUALITY_DOCS],
        [201, 202],
        [204],
        [205],
    ]
    assert (204, make_prose(204, 90), len(make_prose(204, 90))) in collect_sorted_rows(
        docs
    )

    assert collect_sorted_rows(
        corpus_pipeline.clean_documents(spark, folder)
    ) == collect_sorted_rows(docs)
    token_counts_df = (
        corpus_pipeline.run(spark, folder).groupBy("doc_id").agg(F.sum("length"))
    )
    expected = [
        (doc_id, len(plain_ids(BYTE_TOKENIZER, text)) + 1)
        for doc_id, text, _ in collect_sorted_rows(docs)
    ]
    assert collect_sorted_rows(token_counts_df) == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_extra_columns_on_edge_case_rows(spark, folder, name, stage):
    rows = [
        *make_document_rows(EDGE_CASE_TEXTS, first=300),
        CLEAN_DOCS[0],
        CLEAN_DOCS[0],
        (None, make_prose(400, 80)),
    ]
    map_col = create_map(lit("key"), lit(1))
    docs = make_documents_df(rows).withColumns(
        {"original": map_col, "n_chars": lit(None).cast("long")}
    )
    output_df = stage(spark, docs, folder)
    assert output_df.dtypes == docs.dtypes
    result = output_df.collect()
    assert [row[2:-1] for row in result] == [docs.first()[2:-1]] * len(result)
    # SimHash deduplication drops two of the three blank texts and the duplicate row.
    assert len(result) == len(rows) - 3 * (name == "simhash_dedup")
    assert {(300, None), rows[-1]} <= {row[:2] for row in result}


def test_all_edge_case_rows_are_packed(spark, folder, plain_ids):
    rows = [
        *make_document_rows(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    pieces = corpus_pipeline.pack_sequences(
        spark, make_documents_df(rows), folder
    ).filter("start = 0")
    expected = [
        (doc_id, len(plain_ids(BYTE_TOKENIZER, text)) + 1) for doc_id, text in rows
    ]
    assert collect_sorted_rows(pieces, "doc_id", "doc_tokens") == expected


@pytest.mark.parametrize("name", ["quality_classifier", "decontamination"])
def test_filter_stage_runs_in_one_pass_without_shuffle(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert is_one_pass(dict(corpus_pipeline.STAGES)[name](spark, docs, folder))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, folder, name, stage):
    assert stage(spark, make_df(DOCUMENTS_DDL, []), folder).collect() == []
