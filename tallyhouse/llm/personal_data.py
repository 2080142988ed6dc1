"""Detect and redact PII using weak supervision, without hand-labelled spans.

Labelers vote on candidate spans. Expectation-maximisation, as in Dawid and Skene (1979), estimates
each labeler's reliability from their agreement. The resulting probabilistic labels train a
classifier that also uses a span's shape and context words as features.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline_outer
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.fitting import BlockSparseMatrix, dot, minimise_lbfgs, sigmoid
from tallyhouse.llm.labelers import PII_KINDS, LABELERS, Candidate, Labeler, candidates
from tallyhouse.llm.rows import hash_uniform, with_struct_fields
from tallyhouse.llm.words import apply_text_udf
from tallyhouse.operators.joins import skew_join
from tallyhouse.storage.scratch import Scratch

NUM_FEATURES = 1 << 18
# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    certain: bool
    probability: float


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression on hashed candidate features, with the labelers used to train it."""

    labelers: Mapping[str, Labeler]
    reliabilities: Mapping[str, float]
    weights: np.ndarray

    def probability(self, span: Candidate) -> float:
        _, features = _extract_votes_and_features(span, self.labelers)
        return float(sigmoid(self.weights[features].sum()))


def fit_span_classifier(
    documents: DataFrame,
    labelers: Mapping[str, Labeler] = LABELERS,
    max_examples: int = 50_000,
    l2_penalty: float = 0.1,
    text: str = "text",
) -> SpanClassifier:
    """Estimate labeler reliabilities from all candidates, then train the classifier.

    Spark counts each vote pattern, of which there are at most ``3 ** len(labelers)``. The classifier
    is fitted on the driver, on at most ``max_examples`` distinct candidates sampled evenly across
    vote patterns. If there are no candidates, as in an empty table, the labelers keep their prior
    reliability and the classifier predicts 0.5 for every span.
    """

    def extract_examples(content: str) -> list[tuple]:
        return [
            _extract_votes_and_features(span, labelers) for span in candidates(content)
        ]

    example_schema = "struct<votes array<int>, features array<int>>"
    examples = apply_text_udf(extract_examples, f"array<{example_schema}>", text)
    example_counts = (
        documents.select(inline_outer(examples)).groupBy("votes", "features").count()
    )
    with Scratch(documents.sparkSession) as scratch:
        distinct_examples = scratch.save(example_counts).dropna()
        patterns = distinct_examples.groupBy("votes").agg(
            F.sum("count").alias("spans"), count("*").alias("variants")
        )
        pattern_counts = patterns.toArrow()
        sort_key = hash_uniform("votes", "features") * col("variants")
        sample = (
            skew_join(distinct_examples, patterns, "votes")
            .orderBy(sort_key)
            .limit(max_examples)
            .toArrow()
        )

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(labelers))
        )

    reliabilities = estimate_reliabilities(
        to_vote_matrix(pattern_counts), pattern_counts["spans"].to_numpy()
    )
    vote_scores = to_vote_matrix(sample) @ _log_odds(reliabilities)
    weights = _fit_weights(
        BlockSparseMatrix(sample["features"]), vote_scores, l2_penalty
    )
    return SpanClassifier(
        labelers, dict(zip(labelers, reliabilities, strict=True)), weights
    )


def find_personal_data(
    documents: DataFrame,
    classifier: SpanClassifier,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add the detected PII ``spans``, sorted by kind and start, and the ``redacted`` text.

    Offsets are in code points and end-exclusive. A ``certain`` span, a validated match of a strict
    pattern, is always kept, even if it overlaps another. Any other candidate is kept if its
    probability exceeds ``threshold`` and it overlaps no certain or higher-probability selected span;
    ties go to the earlier span. Redaction replaces spans with placeholders such as ``[EMAIL]``.

    Full texts are scanned in linear time, without a shuffle. Null text is treated as empty: it has
    no spans and is redacted to an empty string. Identical texts produce identical spans.
    """

    def detect_and_redact(content: str) -> tuple[list[Span], str]:
        spans = _detect_spans(content, classifier, threshold)
        return spans, redact(content, spans)

    span_schema = "struct<kind string, start bigint, end bigint, certain boolean, probability double>"
    result = apply_text_udf(
        detect_and_redact, f"struct<spans array<{span_schema}>, redacted string>", text
    )
    return with_struct_fields(documents, result)


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote pattern ``counts``.

    Each row of ``votes`` is one pattern, with 1 for PII, -1 for non-PII and 0 for an abstention.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    total_votes = counts @ np.abs(votes) + PRIOR_VOTES
    while True:
        pii_probability = sigmoid(votes @ _log_odds(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probability + (votes < 0) * (1 - pii_probability)
        )
        # Clamp at 0.5 so a poor labeler can get zero weight but never has its votes inverted.
        updated = np.maximum(
            (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / total_votes, 0.5
        )
        if np.abs(updated - reliabilities).max() < 1e-7:
            return updated
        reliabilities = updated


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder. Overlapping spans share the first span's placeholder."""
    segments, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            segments += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*segments, text[cursor:]])


def _detect_spans(
    text: str, classifier: SpanClassifier, threshold: float
) -> list[Span]:
    scored = (
        Span(
            span.kind, span.start, span.end, span.certain, classifier.probability(span)
        )
        for span in candidates(text)
    )
    selected, covered = [], np.zeros(len(text), bool)
    for span in sorted(
        scored, key=lambda span: (not span.certain, -span.probability, span.start)
    ):
        if (
            span.certain
            or span.probability > threshold
            and not covered[span.start : span.end].any()
        ):
            covered[span.start : span.end] = True
            selected.append(span)
    return sorted(selected, key=lambda span: (PII_KINDS.index(span.kind), span.start))


def _fit_weights(
    matrix: BlockSparseMatrix, vote_scores: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to the soft labels derived from the votes."""
    targets = sigmoid(vote_scores)

    def objective(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        scores = matrix.times(coefs)
        loss = (np.logaddexp(0, scores) - targets * scores).sum() + l2_penalty * dot(
            coefs, coefs
        ) / 2
        return loss, matrix.gradient(sigmoid(scores) - targets) + l2_penalty * coefs

    weights = np.zeros(NUM_FEATURES, np.float32)
    weights[matrix.features] = minimise_lbfgs(objective, np.zeros(len(matrix.features)))
    return weights


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _extract_votes_and_features(
    span: Candidate, labelers: Mapping[str, Labeler]
) -> tuple[list[int], list[int]]:
    """Return a span's votes and hashed features for its votes, shape, length, words and context."""
    votes = {
        name: {True: 1, False: -1, None: 0}[labeler(span)]
        for name, labeler in labelers.items()
    }
    feature_groups = {
        "shape": [re.sub("[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span.value))],
        "length": [len(span.value) // 4],
        "word": sorted(set(re.findall(r"\b[^\W\d_]+\b", span.value))),
        "before": span.before,
        "after": span.after,
    }
    names = [
        f"{span.kind} {group} {value}"
        for group in feature_groups
        for value in feature_groups[group]
    ]
    names += [f"{name} {vote}" for name, vote in votes.items() if vote]
    return list(votes.values()), [
        xxh3_64_intdigest(name.encode()) % NUM_FEATURES for name in names
    ]
