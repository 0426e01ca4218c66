"""Test the five pipeline stages on a synthetic corpus with one case per stage, and on edge-case rows."""

import os

import pytest

from corpus_pipeline import STAGES, run
from fleetgrid.llm.sentence_pieces import load_lattice
from tests.llm.support import (
    to_multiset,
    corpus,
    lines,
    make_edge_case_documents,
    make_minimal_corpus,
    generate_text,
)

ITEM = generate_text("item", 30)
NOTICE = lines("notice", 30)

CLEAN_DOCS = {seed: generate_text(seed, 120) for seed in range(100)}
TOXIC_DOCS = {
    seed: f"{generate_text(seed, 60)} zwonk zwirb zwonk" for seed in range(100, 130)
}
BOILERPLATE_DOCS = {seed: "\n".join(lines(seed, 20) + NOTICE) for seed in (200, 201)}
DUPLICATE_DOCS = {
    202: BOILERPLATE_DOCS[200],
    300: CLEAN_DOCS[1],
    301: CLEAN_DOCS[2] + " more",
}
CONTAMINATED_DOCS = {400: f"{generate_text(400, 900)} {ITEM} {generate_text(401, 50)}"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
        if doc_id % 3
    ]
    dataframes = {
        "documents": make_minimal_corpus(
            spark,
            list(
                (
                    CLEAN_DOCS
                    | TOXIC_DOCS
                    | BOILERPLATE_DOCS
                    | DUPLICATE_DOCS
                    | CONTAMINATED_DOCS
                ).items()
            ),
        ),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id bigint, text string"),
    }
    for name, df in dataframes.items():
        df.write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


def test_applies_all_stages_and_cleans_up_intermediate_checkpoints(spark, tables):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_entries = set(os.listdir(checkpoint_dir))
    processor = load_lattice().processor
    texts = {
        row.doc_id: processor.decode(row.token_ids)
        for row in run(spark, tables).collect()
    }
    deduplicated_lines = texts.pop(201).split("\n")
    assert texts == CLEAN_DOCS | {200: BOILERPLATE_DOCS[200]}
    assert deduplicated_lines[:20] == lines(201, 20)
    assert len(deduplicated_lines) < 28
    assert len(set(os.listdir(checkpoint_dir)) - existing_entries) == 1


@pytest.mark.parametrize("name, function", STAGES)
def test_edge_case_rows(spark, tables, name, function):
    duplicate_doc_ids = (9006, 9007, 2**63 - 1)
    documents = [
        document
        for document in make_edge_case_documents()
        if document[0] not in duplicate_doc_ids
    ]
    result_df = function(spark, corpus(spark, documents), tables)
    if name == "sentencepiece":
        assert to_multiset(
            result_df.select("doc_id", "round_trip").collect()
        ) == to_multiset((doc_id, True) for doc_id, _ in documents)
    else:
        expected = set(documents) if name == "ngram_jaccard_join" else documents
        assert result_df.dtypes == make_minimal_corpus(spark, []).dtypes
        assert to_multiset(result_df.collect()) == to_multiset(
            (*document, None, None, None) for document in expected
        )


@pytest.mark.parametrize("name, function", STAGES)
def test_empty_table(spark, tables, name, function):
    assert function(spark, corpus(spark, []), tables).collect() == []
