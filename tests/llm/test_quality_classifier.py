import random

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.fitting import minimise_lbfgs, sigmoid
from tallyhouse.llm.quality_classifier import (
    drop_low_grades,
    fit_grade_model,
    grade_documents,
    ordinal_loss,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    records,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted

RATING_SCHEMA = "doc_id bigint, grade double"
GRADES = [1.0, 2.0, 4.0, 5.0]


def generate_graded_texts(seed, count):
    """Generate texts and their grades, injecting more spam into lower-grade texts."""
    rng = random.Random(seed)
    grades = rng.choices(GRADES, k=count)
    spam_counts = dict(zip(GRADES, (60, 25, 6, 0), strict=True))
    return [
        generate_prose(rng, 100 - spam_counts[grade]) + " BUY!!" * spam_counts[grade]
        for grade in grades
    ], grades


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = generate_graded_texts(seed=10, count=400)
    ratings_df = create_df(
        spark, RATING_SCHEMA, *enumerate(grades), (0, None), (None, 9.0), (9999, 9.0)
    )
    return fit_grade_model(
        add_conflicting_columns(documents(spark, texts), "grade", "draw"), ratings_df
    )


def test_ordinal_loss_and_gradients_match_cumulative_link_reference():
    rng = np.random.default_rng(0)
    levels = rng.integers(4, size=9)

    def reference_loss(params):
        cumulative_probs = sigmoid(
            params[3:, None] - np.r_[-np.inf, params[:3], np.inf]
        )
        return -np.log(-np.diff(cumulative_probs)[range(9), levels]).sum()

    params = np.r_[-1, 0.5, 2, rng.normal(size=9)]
    loss, score_grad, threshold_grad = ordinal_loss(params[3:], params[:3], levels)
    numeric_grad = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(12)
    ]
    assert loss == pytest.approx(reference_loss(params))
    assert np.r_[threshold_grad, score_grad] == pytest.approx(numeric_grad, abs=1e-6)


def test_lbfgs_converges_on_ill_conditioned_problem():
    scales = np.array([1.0, 100.0, 10_000.0])
    optimum = np.array([3.0, -2.0, 0.5])

    def objective(params):
        return scales @ (params - optimum) ** 2, 2 * scales * (params - optimum)

    assert minimise_lbfgs(objective, np.zeros(3), tolerance=1e-12) == pytest.approx(
        optimum, abs=1e-4
    )


def test_predicts_grades_for_held_out_texts(spark, model):
    texts, grades = generate_graded_texts(seed=11, count=200)
    predictions = records(grade_documents(documents(spark, texts), model, min_grade=4))
    assert model.grades.tolist() == GRADES
    assert (np.diff(model.thresholds) > 0).all()
    assert (
        np.abs(
            np.subtract([row["expected_grade"] for row in predictions], grades)
        ).mean()
        < 0.1
    )
    assert [row["kept"] for row in predictions] == [grade >= 4 for grade in grades]


def test_grades_edge_case_long_and_duplicate_texts(spark, model):
    clean_text = generate_prose(random.Random(12), 100_000)
    docs_df = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, clean_text + " BUY!!" * 300_000]), "kept"
    )
    predictions = records(
        grade_documents(docs_df.union(docs_df), model, min_grade=4).drop("text")
    )
    assert predictions[::2] == predictions[1::2]
    assert predictions[0]["expected_grade"] == predictions[2]["expected_grade"]
    assert all(1 <= row["expected_grade"] <= 5 for row in predictions)
    assert predictions[-1]["kept"] is False
    assert grade_documents(docs_df.limit(0), model, min_grade=4).count() == 0


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [f"text {number}" for number in range(30)])
    ratings_df = docs_df.selectExpr("doc_id", "doc_id AS grade")
    baseline = fit_grade_model(docs_df, ratings_df, max_examples=5)
    refit = fit_grade_model(
        docs_df.union(docs_df).repartition(3),
        ratings_df.union(ratings_df),
        max_examples=5,
    )
    assert len(baseline.grades) == 5
    assert (baseline.grades == refit.grades).all() and (
        baseline.weights == refit.weights
    ).all()


def test_training_with_single_grade_or_no_ratings(spark):
    docs_df = add_conflicting_columns(documents(spark, ["a", None]), "kept")
    single_grade_model = fit_grade_model(
        docs_df, create_df(spark, RATING_SCHEMA, (1, 3.0))
    )
    assert {
        row["expected_grade"]
        for row in records(grade_documents(docs_df, single_grade_model, 3))
    } == {3.0}
    assert drop_low_grades(docs_df, single_grade_model, min_grade=4).count() == 0

    empty_model = fit_grade_model(docs_df, create_df(spark, RATING_SCHEMA))
    assert {
        row["expected_grade"]
        for row in records(grade_documents(docs_df, empty_model, 3))
    } == {None}
    assert collect_sorted(
        drop_low_grades(docs_df, empty_model, min_grade=4)
    ) == collect_sorted(docs_df)


def test_predictions_match_held_out_sample_labels(spark, test_data):
    corpus = str(test_data / "sf0.1")
    docs_df, labels_df = (
        jobs.read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    model = jobs.train_quality_model(docs_df, labels_df.where("doc_id % 4 > 0"))
    held_out_df = docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id")
    pass_rates_df = grade_documents(held_out_df, model, jobs.CLEAN).selectExpr(
        "avg(int(kept)) FILTER (WHERE quality = 1 AND toxic = 0)",
        "avg(int(kept)) FILTER (WHERE quality = 0)",
        "avg(int(kept)) FILTER (WHERE toxic = 1)",
    )
    clean_rate, low_quality_rate, toxic_rate = pass_rates_df.first()
    assert clean_rate > 0.98 and low_quality_rate < 0.02 and toxic_rate < 0.15
