"""Detect and redact PII using weak supervision (Ratner et al., 2016).

Labeling functions vote on candidate spans. Expectation-maximisation over the vote patterns of the whole corpus
estimates each labeler's reliability without ground truth. The resulting soft labels train a logistic span classifier
on each span's shape, words and context, so it can also recognise spans on which every labeler abstains.
"""

import math
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import lengths_to_segment_ids
from barwright.llm.pii_labelers import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    Candidate,
    find_candidates,
)
from barwright.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    sanitize_text,
    iter_text_chunks,
    apply_text_udf,
    select_texts,
)
from barwright.session import ScratchSpace

# Log-odds that a candidate is PII before any votes are counted.
PRIOR_LOG_ODDS = math.log(0.2 / 0.8)

_NUM_HASHED_FEATURES = 1 << 16
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, probability: double>>"
)

Span = tuple[str, int, int, float]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _apply_labelers(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS.values()]


def _extract_features(span: Candidate) -> list[int]:
    shape = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]+", "a", span.value))
    names = [f"shape {shape}", f"length {len(span.value).bit_length()}"]
    names += [f"word {word}" for word in span.words[:1] + span.words[-1:]]
    names += [f"near {word}" for word in span.before] + [
        f"after {word}" for word in span.before[-1:]
    ]
    return sorted(
        {
            zlib.crc32(f"{span.kind} {name}".encode()) % _NUM_HASHED_FEATURES
            for name in names
        }
    )


def compute_vote_log_odds(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior log-odds of PII for each row of votes, assuming the votes are independent."""
    return PRIOR_LOG_ODDS + votes @ np.log(reliabilities / (1 - reliabilities))


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    prior_reliability: float = 0.9,
    prior_weight: float = 20,
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation over the patterns in ``votes``.

    Only agreement and conflict are informative, so patterns with fewer than two votes are excluded. Each estimate
    starts at ``prior_reliability``, which counts as ``prior_weight`` votes, and is clipped above chance and below 1.
    """
    is_informative = np.count_nonzero(votes, axis=1) > 1
    votes = votes[is_informative]
    counts = counts[is_informative]
    reliabilities = np.full(votes.shape[1], prior_reliability)
    for _ in range(1000):
        pii_probs = _sigmoid(compute_vote_log_odds(votes, reliabilities))[:, None]
        expected_correct = counts @ (
            pii_probs * (votes > 0) + (1 - pii_probs) * (votes < 0)
        )
        updated = np.clip(
            (expected_correct + prior_weight * prior_reliability)
            / (counts @ np.abs(votes) + prior_weight),
            0.51,
            0.99,
        )
        if np.allclose(updated, reliabilities, rtol=0, atol=1e-9):
            break
        reliabilities = updated
    return reliabilities


def _train_logistic_regression(
    features: Sequence[list[int]],
    log_odds: np.ndarray,
    l2_penalty: float = 0.3,
    steps: int = 200,
) -> np.ndarray:
    """Fit logistic regression on soft labels with AdaGrad. Votes are withheld, so the features must predict them."""
    weights = np.zeros(_NUM_HASHED_FEATURES)
    grad_sq_sum = np.full(_NUM_HASHED_FEATURES, 1e-2)
    if not features:
        return weights
    feature_idx = np.concatenate(features)
    row_idx = lengths_to_segment_ids([len(row) for row in features])
    labels = _sigmoid(log_odds)
    for _ in range(steps):
        errors = (
            _sigmoid(PRIOR_LOG_ODDS + np.bincount(row_idx, weights[feature_idx]))
            - labels
        )
        gradient = (
            np.bincount(feature_idx, errors[row_idx], _NUM_HASHED_FEATURES)
            + l2_penalty * weights
        )
        grad_sq_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(grad_sq_sum)
    return weights


def _merge_overlapping_spans(spans: Sequence[Span]) -> list[list]:
    """Merge overlapping spans into sorted ``[start, end, kind]`` intervals, each with the kind of its first span."""
    merged = []
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end, kind])
    return merged


@dataclass(frozen=True)
class SpanClassifier:
    """PII classifier holding the ``reliabilities`` of the `LABELERS`, in order, and the hashed feature ``weights``."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def spans_in(self, text: str) -> list[Span]:
        """Return the base spans and accepted candidates, sorted by kind and then by start.

        Among overlapping candidates, the most probable is kept. A candidate may strictly contain base spans, but may
        not overlap one in any other way.
        """
        spans, accepted = [], []
        for span in find_candidates(text):
            if span.kind in BASE_KINDS:
                spans.append((*span[:3], 1.0))
                continue
            log_odds = (
                compute_vote_log_odds(
                    np.array(_apply_labelers(span)), self.reliabilities
                )
                + self.weights[_extract_features(span)].sum()
            )
            if log_odds >= 0:
                accepted.append((*span[:3], float(_sigmoid(log_odds))))
        covered = _merge_overlapping_spans(spans)
        for kind, start, end, probability in sorted(
            accepted, key=lambda span: (-span[3], span[1] - span[2])
        ):
            overlapping = slice(
                bisect_right(covered, start, key=lambda interval: interval[1]),
                bisect_left(covered, [end]),
            )
            if all(
                other_kind in BASE_KINDS
                and start <= other_start
                and other_end <= end
                and other_end - other_start < end - start
                for other_start, other_end, other_kind in covered[overlapping]
            ):
                covered[overlapping] = [[start, end, kind]]
                spans.append((kind, start, end, probability))
        kind_order = list(KINDS)
        return sorted(spans, key=lambda span: (kind_order.index(span[0]), span[1]))

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and ``spans``, with ``kind``, ``start``, ``end`` and ``probability``.

        Valid matches of the `BASE_KINDS` are always included and may overlap. A null or empty text has no spans.
        """
        return map_texts(
            select_texts(docs),
            lambda texts: {"spans": list(map(self.spans_in, texts))},
            _SPANS_SCHEMA,
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span with a tag like ``[EMAIL]``, preserving all other columns. A null text stays null."""
        redacted = apply_text_udf(
            docs.sparkSession, lambda texts: list(map(self._redacted, texts)), "string"
        )
        return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))

    def _redacted(self, text: str) -> str:
        parts, position = [], 0
        for start, end, kind in _merge_overlapping_spans(self.spans_in(text)):
            parts += [text[position:start], f"[{kind.upper()}]"]
            position = end
        return "".join([*parts, text[position:]])


def _featurize_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for _, texts in iter_text_chunks(batches):
        spans = [span for text in texts for span in find_candidates(text)]
        yield {
            "kind": [span.kind for span in spans],
            "votes": [_apply_labelers(span) for span in spans],
            "features": [_extract_features(span) for span in spans],
        }


def fit_span_classifier(docs: DataFrame, max_examples: int = 24_000) -> SpanClassifier:
    """Fit a span classifier on the unlabelled ``text`` of the documents.

    Reliabilities are estimated from the votes on all candidates, which form only a few hundred distinct patterns. The
    classifier is trained on at most ``max_examples`` distinct candidates, sampled by hash with an equal quota per
    kind. If there are no candidates, it falls back to the votes at their prior reliability.
    """
    schema = "kind string, votes array<tinyint>, features array<int>"
    featurized = map_batches(
        docs.select(sanitize_text()), _featurize_candidates, schema
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.store(featurized.groupBy(*featurized.columns).count())
        aggregates = F.sum("count").alias("spans"), F.count("*").alias("examples")
        patterns = examples.groupBy("kind", "votes").agg(*aggregates).collect()
        kind_counts = Counter()
        for pattern in patterns:
            kind_counts[pattern.kind] += pattern.examples
        kind_count = F.map_from_arrays(
            F.lit(list(KINDS)), F.lit([kind_counts[kind] for kind in KINDS])
        )[F.col("kind")]
        approx_rank_in_kind = (
            F.xxhash64(*featurized.columns) / 2.0**64 + 0.5
        ) * kind_count
        sample = (
            examples.filter(~F.col("kind").isin(*BASE_KINDS))
            .orderBy(approx_rank_in_kind)
            .limit(max_examples)
            .collect()
        )

    def to_vote_matrix(rows: list) -> np.ndarray:
        return np.array([row.votes for row in rows]).reshape(-1, len(LABELERS))

    reliabilities = estimate_reliabilities(
        to_vote_matrix(patterns), np.array([pattern.spans for pattern in patterns])
    )
    weights = _train_logistic_regression(
        [row.features for row in sample],
        compute_vote_log_odds(to_vote_matrix(sample), reliabilities),
    )
    return SpanClassifier(reliabilities, weights)
