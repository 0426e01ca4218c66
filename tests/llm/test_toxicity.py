"""Test ordinal regression on synthetic data with known parameters, and toxicity grading on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from fleetgrid.llm.corpus import read_table
from fleetgrid.llm.ordinal import OrdinalModel, CooMatrix
from fleetgrid.llm.toxicity import (
    Examples,
    ToxicityModel,
    score_toxicity,
    drop_toxic_documents,
)
from tests.llm.support import (
    to_multiset,
    corpus,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic insults, keyed by toxicity grade.
INSULTS_BY_GRADE = {0: [], 1: ["zwonk", "zwirb"], 3: ["xyxxle", "xuxxor"]}


def make_graded_text(seed, grade):
    rng = random.Random(seed)
    words = generate_text(seed, rng.randrange(5, 300)).split() + INSULTS_BY_GRADE[
        grade
    ] * rng.randint(1, 2)
    return " ".join(rng.sample(words, len(words)))


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, grade int")
    )


@pytest.fixture(scope="module")
def model(spark):
    grades = [(doc_id, (0, 0, 1, 3)[doc_id % 4]) for doc_id in range(200)]
    documents = [
        (doc_id, make_graded_text(doc_id, grade)) for doc_id, grade in grades
    ] + make_edge_case_documents()
    edge_case_grades = [
        (None, 3),
        (9001, 0),
        (9002, None),
        (9005, 0),
        (9005, 0),
        (3, 0),
        (777_777, 3),
    ]
    return ToxicityModel.fit(
        Examples.sample(
            corpus(spark, documents), labels(spark, grades + edge_case_grades)
        )
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-1.0, 0.5, 2.5])
    dense = rng.poisson(0.4, (20_000, 4)).astype(float)
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = CooMatrix(*np.nonzero(dense), dense[dense > 0], dense.shape)
    fitted = OrdinalModel.fit(features, grades, penalty=0.1)
    assert fitted.weights == pytest.approx(weights, abs=0.07)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.07)
    assert fitted.probabilities(features).mean(axis=0) == pytest.approx(
        np.bincount(grades) / len(grades), abs=0.01
    )


def test_predicts_grades_of_unseen_documents(spark, model):
    grades = {doc_id: (0, 1, 3)[doc_id % 3] for doc_id in range(1000, 1090)}
    scores = score_toxicity(
        corpus(spark, [(n, make_graded_text(n, grade)) for n, grade in grades.items()]),
        model,
    ).collect()
    assert {row.doc_id: row.grade for row in scores} == grades
    assert all(
        abs(row.severity - row.grade) < 0.5 and row.toxic == (row.grade > 0)
        for row in scores
    )


def test_edge_case_rows_are_not_toxic_and_long_text_is_not_truncated(spark, model):
    clean_docs = make_edge_case_documents()
    toxic_doc = (1, generate_text("calm", 100_000) + " XYXXLE! Xuxxor!" * 3)
    documents_df = corpus(spark, [*clean_docs, toxic_doc])
    scores = score_toxicity(documents_df, model).select("doc_id", "toxic").collect()
    assert to_multiset(scores) == to_multiset(
        [*((doc_id, False) for doc_id, _ in clean_docs), (1, True)]
    )
    assert to_multiset(
        drop_toxic_documents(documents_df, model).select("doc_id", "text").collect()
    ) == to_multiset(clean_docs)


def test_detects_insults_next_to_unicode_punctuation_and_whitespace(spark, model):
    texts = ['né "xyxxle" - xuxxor!', "né “xyxxle”—xuxxor…", "né\xa0«xyxxle»😀xuxxor"]
    scores = score_toxicity(corpus(spark, list(enumerate(texts))), model).collect()
    assert [(row.severity, row.toxic) for row in scores] == [
        (pytest.approx(scores[0].severity), True)
    ] * 3


def test_empty_table(spark, model):
    assert score_toxicity(corpus(spark, []), model).collect() == []


@pytest.mark.parametrize("grades", [[], [(1, 0), (2, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, grades):
    documents_df = corpus(spark, [(1, "some text"), (2, None)])
    fitted = ToxicityModel.fit(
        Examples.sample(documents_df, labels(spark, grades)).graded_by_amount()
    )
    assert to_multiset(score_toxicity(documents_df, fitted).collect()) == to_multiset(
        [(1, 0.0, 0, False), (2, 0.0, 0, False)]
    )


def test_sample_respects_document_and_term_limits(spark):
    grades = [(doc_id, doc_id % 2) for doc_id in range(100)]
    documents_df = corpus(
        spark, [(doc_id, make_graded_text(doc_id, grade)) for doc_id, grade in grades]
    )
    assert Examples.sample(
        documents_df, labels(spark, grades), max_documents=40, max_terms=2
    ).counts.shape == (40, 3)


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    documents_df = read_table(spark, large_dir, "documents")
    labels_df = read_table(spark, large_dir, "labels").withColumnRenamed(
        "toxic", "grade"
    )
    fitted = ToxicityModel.fit(
        Examples.sample(
            documents_df, labels_df.filter("doc_id % 4 > 0")
        ).graded_by_amount()
    )
    assert fitted.regression.grades.tolist() == [0, 1, 2]
    predictions_df = (
        score_toxicity(documents_df, fitted)
        .drop("grade")
        .join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    )
    toxic_rate_by_grade = dict(
        predictions_df.groupBy("grade").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert toxic_rate_by_grade[1] > 0.9
    assert toxic_rate_by_grade[0] < 0.01
