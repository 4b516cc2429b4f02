"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line has a latent good/bad label. Its log-odds depend on its own features and those of its two neighbours, and a
coupling term encourages adjacent labels to agree. Forward-backward gives each line's marginal probability of being
good, and a document's score is the mean of these marginals, weighted by line length.

Labels exist only at document level, and a bad document still has some good lines. The CRF is therefore fitted by
minimizing the log loss of the scores through its marginals (Domke, 2013), so it can still distinguish those lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.llm.arrays import (
    list_array,
    counts_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from rackledger.llm.line_features import (
    FEATURE_COUNT,
    LineFeatures,
    extract_line_features,
)
from rackledger.llm.runtime import prepare_session
from rackledger.llm.texts import iter_chunks

_MAX_LOG_ODDS = 30.0
_FINITE_DIFF_STEP = 1e-4
_SCORE_MARGIN = 1e-3


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _forward_messages(
    odds: np.ndarray, coupling_factor: float, position: np.ndarray
) -> np.ndarray:
    """Compute the forward messages: the odds that each line is good, given the preceding lines.

    A line maps its incoming message ``m`` to ``(a m + b) / (c m + 1)``. These maps compose, so a parallel prefix scan
    processes all documents at once, and a document of a million lines takes twenty steps.
    """
    prev_odds = np.roll(odds, 1)
    is_first = position == 0
    a = np.where(is_first, 0.0, prev_odds)
    b = np.where(is_first, 1.0, 1 / coupling_factor)
    c = a / coupling_factor
    stride, active = 1, np.flatnonzero(position)
    while len(active):
        a1, b1, c1 = a[active], b[active], c[active]
        a0 = a[active - stride]
        b0 = b[active - stride]
        c0 = c[active - stride]
        scale = c1 * b0 + 1
        a[active], b[active], c[active] = (
            (a1 * a0 + b1 * c0) / scale,
            (a1 * b0 + b1) / scale,
            (c1 * a0 + c0) / scale,
        )
        stride *= 2
        active = active[position[active] >= stride]
    return b


def line_marginals(
    log_odds: np.ndarray, coupling: float, offsets: np.ndarray
) -> np.ndarray:
    """Return P(good) per line, given unary ``log_odds`` and a pairwise ``coupling`` score for equal adjacent labels."""
    odds = np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    coupling_factor = np.exp(np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    doc_idx = offsets_to_row_indices(offsets)
    line_idx = np.arange(len(odds))
    forward = _forward_messages(odds, coupling_factor, line_idx - offsets[doc_idx])
    backward = _forward_messages(
        odds[::-1], coupling_factor, (offsets[doc_idx + 1] - 1 - line_idx)[::-1]
    )[::-1]
    return _sigmoid(np.log(forward * odds * backward))


def _length_weights(lines: LineFeatures) -> np.ndarray:
    return (
        lines.lengths
        / row_sums(lines.lengths, lines.offsets)[offsets_to_row_indices(lines.offsets)]
    )


def _with_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the design matrix: an intercept plus the current, previous and next line's features (0 if absent)."""
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[offsets[:-1]] = 0
    next_features[offsets[1:] - 1] = 0
    return np.hstack(
        [
            np.ones((len(features), 1), features.dtype),
            features,
            prev_features,
            next_features,
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """CRF weights and the statistics used to standardize their input features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    coupling: float

    def marginals(self, lines: LineFeatures) -> np.ndarray:
        current_term, prev_term, next_term = (
            self.weights[1:].reshape(3, -1)
            @ ((lines.features - self.centre) / self.scale).T
        )
        prev_term[lines.offsets[1:] - 1] = 0
        next_term[lines.offsets[:-1]] = 0
        log_odds = (
            self.weights[0]
            + current_term
            + np.roll(prev_term, 1)
            + np.roll(next_term, -1)
        )
        return line_marginals(log_odds, self.coupling, lines.offsets)


class _Objective(NamedTuple):
    """Mean log loss of the document scores plus a ridge penalty. The last parameter is the coupling."""

    inputs: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray
    ridge: np.ndarray

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = self.inputs @ parameters[:-1]
        coupling = parameters[-1]
        marginals = line_marginals(log_odds, coupling, self.offsets)
        scores = row_sums(marginals * self.shares, self.offsets)
        likelihoods = np.where(self.labels, scores, 1 - scores) + _SCORE_MARGIN
        grad_marginals = (np.where(self.labels, -1, 1) / likelihoods)[
            offsets_to_row_indices(self.offsets)
        ] * self.shares

        # Marginals are a gradient, so their Jacobian is symmetric and one finite difference gives the vector-Jacobian product.
        grad_log_odds = (
            line_marginals(
                log_odds + _FINITE_DIFF_STEP * grad_marginals, coupling, self.offsets
            )
            - marginals
        ) / _FINITE_DIFF_STEP
        grad_coupling = (
            grad_marginals
            @ (
                line_marginals(log_odds, coupling + _FINITE_DIFF_STEP, self.offsets)
                - marginals
            )
            / _FINITE_DIFF_STEP
        )
        gradient = np.append(grad_log_odds @ self.inputs, grad_coupling) / len(
            self.labels
        )
        return (
            -np.log(likelihoods).mean() + self.ridge @ parameters**2 / 2,
            gradient + self.ridge * parameters,
        )


def _minimize(objective: _Objective, tolerance: float) -> np.ndarray:
    """Run BFGS with a backtracking line search, from zero until the loss improves by less than ``tolerance``."""
    identity = np.eye(len(objective.ridge))
    parameters = np.zeros(len(identity))
    inverse_hessian = identity
    loss, gradient = objective(parameters)
    while True:
        step = -inverse_hessian @ gradient
        while (trial := objective(parameters + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
            if -gradient @ step < tolerance:
                return parameters
        if loss - trial[0] < tolerance:
            return parameters + step
        grad_delta = trial[1] - gradient
        if (curvature := step @ grad_delta) > 0:
            projection = identity - np.outer(step, grad_delta) / curvature
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
        parameters, (loss, gradient) = parameters + step, trial


def _collect_training_lines(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> tuple[LineFeatures, np.ndarray]:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                lines = extract_line_features(texts)
                label_batch = batch[rows].select(["doc_id", "label"])
                features = list_array(
                    lines.features.ravel(), lines.offsets * FEATURE_COUNT
                )
                yield label_batch.append_column("features", features).append_column(
                    "lengths", list_array(lines.lengths, lines.offsets)
                )

    valid_labels = labels.filter(F.col("label").isNotNull()).join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.min(F.col("label").cast("int")) > 0).alias("label")
    )
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = texts.groupBy(F.col("doc_id").cast("long"), "label").agg(
        F.min("text").alias("text")
    )
    schema = "doc_id long, label boolean, features array<float>, lengths array<long>"
    table = texts.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")

    features = table["features"].combine_chunks()
    lengths = table["lengths"].combine_chunks()
    lines = LineFeatures(
        features.flatten().to_numpy().reshape(-1, FEATURE_COUNT),
        lengths.flatten().to_numpy(),
        counts_to_offsets(lengths.value_lengths().to_numpy()),
    )
    return lines, table["label"].to_numpy()


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    ridge: float = 1e-3,
    tolerance: float = 1e-6,
) -> QualityModel:
    """Fit the CRF to ``labels`` (doc_id, and ``label``: 1 for good). Features come from the document text only.

    Trains to convergence on at most ``max_documents`` labelled documents, sampled by a hash of their ids. Null labels
    and ids are dropped, and an id with conflicting labels is treated as bad. If there are no labels, the model scores
    every text 0.5.
    """
    prepare_session(documents.sparkSession)
    lines, targets = _collect_training_lines(documents, labels, max_documents)
    if not len(targets):
        return QualityModel(
            np.zeros(FEATURE_COUNT),
            np.ones(FEATURE_COUNT),
            np.zeros(3 * FEATURE_COUNT + 1),
            0.0,
        )

    features = lines.features.astype(np.float64)
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    inputs = _with_neighbour_features((features - mean) / scale, lines.offsets)
    # Regularize the neighbour weights more strongly so that a line is scored mainly on its own features.
    penalties = ridge * np.repeat(
        [0.01, 1, 10, 1], [1, FEATURE_COUNT, 2 * FEATURE_COUNT, 1]
    )
    parameters = _minimize(
        _Objective(inputs, _length_weights(lines), lines.offsets, targets, penalties),
        tolerance,
    )
    return QualityModel(mean, scale, parameters[:-1], float(parameters[-1]))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` struct with the document's ``score`` (0 to 1) and ``lines``, the P(good) of each line.

    A null or empty text is scored as a single empty line. Rows are scored independently, including duplicates.
    Other columns pass through, and an existing ``quality`` column is replaced.
    """
    prepare_session(documents.sparkSession)

    @F.arrow_udf("score double, lines array<double>")
    def score_batch(column: pa.Array) -> pa.Array:
        scored_chunks = []
        for _, texts in iter_chunks(column):
            lines = extract_line_features(texts)
            marginals = model.marginals(lines)
            scores = np.clip(
                row_sums(marginals * _length_weights(lines), lines.offsets), 0, 1
            )
            fields = [pa.array(scores), list_array(marginals, lines.offsets)]
            scored_chunks.append(pa.StructArray.from_arrays(fields, ["score", "lines"]))
        return pa.concat_arrays(scored_chunks)

    return documents.withColumn("quality", score_batch("text"))
