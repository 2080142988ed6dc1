"""Grade text quality using ordinal regression on hashed features.

Uses the cumulative link model from McCullagh, "Regression Models for Ordinal Data" (1980). All
grades share one score, and the probability of a given grade or higher is sigmoid(score - threshold).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, inline, lit, xxhash64

from tallyhouse.llm.fitting import BlockSparseMatrix, dot, minimise_lbfgs, sigmoid
from tallyhouse.llm.rows import with_struct_fields
from tallyhouse.llm.text_features import FEATURE_BITS, extract_hashed_features
from tallyhouse.llm.words import group_into_lists, apply_text_batch_udf

MIN_FEATURE_SCALE = 0.1


@dataclass(frozen=True)
class GradeModel:
    """An ordinal model with ascending ``grades`` and ascending thresholds for all but the lowest."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        features = extract_hashed_features(texts)
        products = self.weights[features.numbers] * features.values
        scores = np.bincount(features.texts, products, len(texts))
        tail_probabilities = sigmoid(
            scores[:, None] - np.r_[-np.inf, self.thresholds, np.inf]
        )
        return -np.diff(tail_probabilities)[:, : len(self.grades)]


def fit_grade_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = 5000,
    l2_penalty: float = 0.003,
    text: str = "text",
    seed: int = 0,
) -> GradeModel:
    """Fit a model to ``ratings``, which has a ``doc_id`` and a numeric ``grade`` (higher is better).

    Training runs in a single task on the full texts of at most ``max_examples`` ratings, sampled by
    a seeded hash. ``l2_penalty`` is the L2 regularisation strength.

    Ratings with no grade or no matching document are ignored. All distinct ratings of a document
    are used, and duplicate rows count once. Null text is treated as empty. With only one grade, the
    model always predicts it; with none, an empty model is returned.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            model = _fit_ordinal_regression(
                pa.Table.from_batches(batches).sort_by("draw"), l2_penalty
            )
            yield pa.record_batch(
                {name: [values] for name, values in vars(model).items()}
            )

    examples = _sample_training_examples(documents, ratings, max_examples, text, seed)
    model_schema = (
        "grades array<double>, thresholds array<double>, weights array<float>"
    )
    fitted = examples.coalesce(1).mapInArrow(fit_partition, model_schema).toArrow()
    if not len(fitted):
        return GradeModel(
            np.empty(0), np.empty(0), np.zeros(1 << FEATURE_BITS, np.float32)
        )
    return GradeModel(*(column[0].values.to_numpy() for column in fitted.columns))


def grade_documents(
    documents: DataFrame,
    model: GradeModel,
    min_grade: float,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, the ``tail_probability`` of ``min_grade`` or better, and ``kept``.

    A document is kept if its tail probability is at least ``min_probability``. Full texts are scored
    without a shuffle. Null text is treated as empty, and identical texts get identical grades. An
    empty model predicts nulls and keeps every document.
    """
    return with_struct_fields(
        documents, _predict_quality(model, min_grade, min_probability, text)
    )


def drop_low_grades(
    documents: DataFrame,
    model: GradeModel,
    min_grade: float,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Filter to the documents that ``grade_documents`` marks as ``kept``, without adding columns."""
    return documents.where(
        _predict_quality(model, min_grade, min_probability, text)["kept"]
    )


def ordinal_loss(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``levels`` and its score and threshold gradients."""
    edges = np.r_[-np.inf, thresholds, np.inf]
    lower_margin = scores - edges[levels]
    upper_margin = edges[levels + 1] - scores
    # Factor sigmoid(lower_margin) - sigmoid(-upper_margin) to avoid cancellation when both are near 1.
    gap_factor = -np.expm1(-np.diff(edges)[levels])
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(gap_factor)
    )
    grad_lower = sigmoid(-lower_margin) + (1 / gap_factor - 1)
    grad_upper = -sigmoid(-upper_margin) - (1 / gap_factor - 1)
    grad_edges = np.bincount(
        np.r_[levels, levels + 1], np.r_[grad_lower, grad_upper], len(edges)
    )
    return loss.sum(), -grad_lower - grad_upper, grad_edges[1:-1]


def _fit_ordinal_regression(examples: pa.Table, l2_penalty: float) -> GradeModel:
    grades, levels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return GradeModel(grades, np.empty(0), weights)

    matrix = BlockSparseMatrix(examples["numbers"], examples["values"])
    num_thresholds = len(grades) - 1
    scales = _compute_feature_scales(matrix, levels)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_thresholds = params[:num_thresholds]
        coefs = params[num_thresholds:]
        scores = matrix.times(coefs * scales)
        loss, grad_scores, grad_thresholds = ordinal_loss(
            scores, _to_ordered_thresholds(raw_thresholds), levels
        )
        grad_raw = (
            grad_thresholds[::-1].cumsum()[::-1] * np.r_[1, np.exp(raw_thresholds[1:])]
        )
        gradient = np.r_[
            grad_raw, matrix.gradient(grad_scores) * scales + l2_penalty * coefs
        ]
        return loss + l2_penalty * dot(coefs, coefs) / 2, gradient

    solution = minimise_lbfgs(
        objective, np.zeros(num_thresholds + len(matrix.features))
    )
    weights[matrix.features] = solution[num_thresholds:] * scales
    return GradeModel(
        grades, _to_ordered_thresholds(solution[:num_thresholds]), weights
    )


def _compute_feature_scales(
    matrix: BlockSparseMatrix, levels: np.ndarray
) -> np.ndarray:
    """Compute scales that weaken regularisation for features strongly overrepresented in a grade.

    Without scaling, the model overfits to an example's many noisy features instead of learning its
    few informative words. The idea is from Wang and Manning, "Baselines and Bigrams" (2012).
    """
    observed = np.stack(
        [matrix.occurrences(levels == level) for level in np.unique(levels)]
    )
    expected = np.outer(np.bincount(levels) / len(levels), observed.sum(axis=0))
    return np.log((observed + 1) / (expected + 1)).max(axis=0) ** 3 + MIN_FEATURE_SCALE


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Convert a first threshold followed by log gaps into monotonically increasing thresholds."""
    return np.r_[raw_thresholds[0], np.exp(raw_thresholds[1:])].cumsum()


def _sample_training_examples(
    documents: DataFrame, ratings: DataFrame, max_examples: int, text: str, seed: int
) -> DataFrame:
    """Sample examples with their ``grade``, features and a deterministic sort key, ``draw``."""
    sort_key = xxhash64(lit(seed), "doc_id", "grade").alias("draw")
    sampled_ratings = (
        ratings.select("doc_id", col("grade").cast("double"))
        .dropna()
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "grade", sort_key)
        .orderBy("draw")
        .limit(max_examples)
    )
    # The join fans out when different texts share an ID, so the limit is applied again below.
    sample = (
        documents.select("doc_id", col(text).alias("text"))
        .join(broadcast(sampled_ratings), "doc_id")
        .select(xxhash64("draw", "text").alias("draw"), "grade", "text")
        .distinct()
    )
    features = apply_text_batch_udf(
        _extract_feature_lists, "numbers array<int>, values array<float>", "text"
    )
    examples = sample.select("draw", "grade", inline(array(features)))
    return examples.orderBy("draw").limit(max_examples)


def _extract_feature_lists(texts: pa.Array) -> pa.StructArray:
    text_indices, feature_ids, values = extract_hashed_features(texts)
    order = np.argsort(text_indices, kind="stable")
    fields = {
        "numbers": group_into_lists(
            feature_ids[order].astype(np.int32), text_indices[order], len(texts)
        ),
        "values": group_into_lists(
            values[order].astype(np.float32), text_indices[order], len(texts)
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _predict_quality(
    model: GradeModel, min_grade: float, min_probability: float, text: str
) -> Column:
    def predict_batch(texts: pa.Array) -> pa.StructArray:
        probabilities = model.probabilities(texts)
        tail_probabilities = probabilities[:, model.grades >= min_grade].sum(axis=1)
        null_mask = np.full(len(texts), not len(model.grades))
        fields = {
            "expected_grade": pa.array(
                (probabilities * model.grades).sum(axis=1), mask=null_mask
            ),
            "tail_probability": pa.array(tail_probabilities, mask=null_mask),
            "kept": null_mask | (tail_probabilities >= min_probability),
        }
        return pa.record_batch(fields).to_struct_array()

    return apply_text_batch_udf(
        predict_batch,
        "expected_grade double, tail_probability double, kept boolean",
        text,
    )
