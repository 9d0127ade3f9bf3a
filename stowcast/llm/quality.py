"""Document quality scoring with a linear-chain conditional random field (Lafferty et al., 2001).

The CRF labels each line good or bad using its own features, those of adjacent lines and a learned
transition penalty for label changes. Forward-backward computes each line's probability of being
good, and the document score is the length-weighted mean of these probabilities.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowcast.llm.chains import has_predecessor, forward_backward, sigmoid
from stowcast.llm.fitting import minimize_lbfgs
from stowcast.llm.groups import clean_binary_labels, sample_texts
from stowcast.llm.line_features import FEATURES, Lines, add_neighbour_features
from stowcast.llm.ragged import (
    from_list_array,
    offsets_to_row_ids,
    row_sums,
    to_list_array,
    to_struct_array,
)
from stowcast.llm.tasks import map_text
from stowcast.operators.joins import broadcast_if_small
from stowcast.sources.scratch import materialize
from stowcast.sources.tables import create_local_table

_SHARE_OF_TEXT_INDEX = FEATURES.index("share_of_text")

# Ridge multiplier for neighbour weights. Most training lines resemble their neighbours, so stronger
# regularisation is needed for a line's own features to dominate when the two disagree.
_NEIGHBOUR_RIDGE = 30

_RESULT_SCHEMA = (
    "struct<score double, lines array<struct<start long, stop long, good double>>>"
)


@dataclass(frozen=True)
class QualitySettings:
    """Ridge penalty and size limits for the training sample, which is fitted on the driver."""

    documents_per_label: int = 3000
    lines_per_label: int = 100_000
    ridge: float = 0.3


@dataclass(frozen=True)
class LineCRF:
    """A fitted linear-chain CRF over lines."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    switch_penalty: float

    def marginals(self, lines: Lines) -> np.ndarray:
        """Return each line's marginal probability of being good."""
        design_matrix = add_neighbour_features(
            (lines.features - self.centre) / self.spread, lines.bounds
        )
        unary_scores = (design_matrix * self.weights).sum(axis=1)
        return forward_backward(unary_scores, lines.bounds, self.switch_penalty)[0]


def _infer_line_labels(
    design_matrix: np.ndarray,
    shares: np.ndarray,
    offsets: np.ndarray,
    doc_labels: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Infer line labels from document labels.

    All lines of a good document are labelled good. A bad document may also contain good lines, so
    its lines are classified by a logistic regression trained on the document labels, with line
    weights normalised so that each document counts once.
    """
    inherited_labels = doc_labels[offsets_to_row_ids(offsets)]
    design_matrix = np.column_stack([design_matrix, np.ones(len(design_matrix))])
    shares = shares / row_sums(shares, offsets)[offsets_to_row_ids(offsets)]
    # Balance the class weights so that the minority class is not ignored.
    class_counts = np.where(inherited_labels, doc_labels.sum(), (~doc_labels).sum())
    weights = shares * len(doc_labels) / (2 * class_counts)

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ coefs
        loss = (
            weights @ (np.logaddexp(0, logits) - inherited_labels * logits)
            + ridge * coefs @ coefs / 2
        )
        return (
            loss,
            (weights * (sigmoid(logits) - inherited_labels)) @ design_matrix
            + ridge * coefs,
        )

    return inherited_labels | (
        design_matrix
        @ minimize_lbfgs(loss_and_gradient, np.zeros(design_matrix.shape[1]))
        > 0
    )


def fit_line_crf(
    features: np.ndarray, offsets: np.ndarray, doc_labels: np.ndarray, ridge: float
) -> LineCRF:
    """Fit a CRF by maximising the ridge-penalised conditional likelihood of inferred line labels."""
    mean = features.sum(axis=0) / max(len(features), 1)
    variance = ((features - mean) ** 2).sum(axis=0) / max(len(features), 1)
    std = np.maximum(np.sqrt(variance), 0.02)
    scaled_features = (features - mean) / std
    labels = _infer_line_labels(
        scaled_features, features[:, _SHARE_OF_TEXT_INDEX], offsets, doc_labels, ridge
    )
    design_matrix = add_neighbour_features(scaled_features, offsets)
    num_switches = np.count_nonzero(
        has_predecessor(offsets) & (labels != np.roll(labels, 1))
    )
    observed_stats = np.append(labels @ design_matrix, -num_switches)
    penalties = np.full(len(observed_stats), ridge)
    penalties[len(FEATURES) : 3 * len(FEATURES)] *= _NEIGHBOUR_RIDGE

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, expected_switches, log_partition = forward_backward(
            design_matrix @ params[:-1], offsets, params[-1]
        )
        expected_stats = np.append(marginals @ design_matrix, -expected_switches)
        loss = log_partition - observed_stats @ params + penalties @ params**2 / 2
        return loss, expected_stats - observed_stats + penalties * params

    fitted_params = minimize_lbfgs(
        loss_and_gradient, np.zeros(len(observed_stats)), tolerance=1e-4
    )
    return LineCRF(mean, std, fitted_params[:-1], float(fitted_params[-1]))


def _extract_flat_features(texts: pa.Array) -> pa.Array:
    lines = Lines.of(texts)
    return to_list_array(lines.features.ravel(), lines.bounds * len(FEATURES))


def _allocate_line_budget(
    doc_sizes: list[tuple[int, int, int]], budget: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(doc_id, lines to sample)`` within a per-label line budget.

    ``doc_sizes`` contains ``(doc_id, label, num_lines)`` tuples, which are processed in order. A
    document larger than half the budget is capped at an equal share, so it neither displaces other
    documents nor gets dropped when it is its label's only example. All others are included in
    full. A document that exceeds the remaining budget is skipped, and later ones may still fit.
    """
    docs_per_label = Counter(label for _, label, num_lines in doc_sizes if num_lines)
    lines_used = Counter()
    for doc_id, label, num_lines in doc_sizes:
        if 2 * num_lines > budget:
            num_lines = min(num_lines, max(budget // docs_per_label[label], 1))
        if lines_used[label] + num_lines <= budget:
            lines_used[label] += num_lines
            yield doc_id, num_lines


def _sample_training_lines(sample_df: DataFrame, budget: int) -> DataFrame:
    """Return ``doc_id, label, features`` for a sample of at most ``budget`` lines per label."""
    flat_features = map_text(_extract_flat_features, "array<double>")
    features_df = materialize(
        sample_df.select("doc_id", "label", flat_features.alias("features"))
    )
    num_features = len(FEATURES)
    doc_hash = F.xxhash64("doc_id")
    num_lines = (F.size("features") / num_features).cast("int")
    doc_sizes = sorted(
        features_df.select(doc_hash, "doc_id", "label", num_lines).collect()
    )
    allocations = list(_allocate_line_budget([row[1:] for row in doc_sizes], budget))
    allocations_df = create_local_table(
        sample_df.sparkSession, allocations, "doc_id long, taken int"
    )

    # Take a contiguous slice at a hash-based offset so that sampled lines keep their neighbours.
    start_line = F.pmod(doc_hash, num_lines - F.col("taken") + 1).cast("int")
    feature_slice = F.slice(
        "features", start_line * num_features + 1, F.col("taken") * num_features
    )
    selected_df = features_df.join(
        broadcast_if_small(allocations_df, len(allocations)), "doc_id"
    )
    return selected_df.select("doc_id", "label", feature_slice.alias("features"))


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> LineCRF:
    """Fit a CRF on a bounded sample of documents whose ``quality`` in ``labels_df`` is 0 or 1.

    Null and conflicting labels are ignored. With no usable labels, the model gives every line a
    0.5 probability of being good.
    """
    valid_labels_df = clean_binary_labels(labels_df, "quality").join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    sample_df = sample_texts(
        docs_df, valid_labels_df, "label", settings.documents_per_label
    )
    training_table = (
        _sample_training_lines(sample_df, settings.lines_per_label)
        .toArrow()
        .sort_by("doc_id")
    )

    values, offsets = from_list_array(training_table["features"].combine_chunks())
    features = values.reshape(-1, len(FEATURES))
    doc_labels = training_table["label"].to_numpy() == 1
    return fit_line_crf(features, offsets // len(FEATURES), doc_labels, settings.ridge)


def score_quality(docs_df: DataFrame, model: LineCRF) -> DataFrame:
    """Return ``doc_id, score, lines`` for each row, based only on that row's full text.

    ``lines`` contains each non-blank line's ``start`` and ``stop`` offsets in code points and its
    probability of being ``good``. Null, empty or blank text has no lines and scores zero. Null ids
    and duplicate rows are preserved, and empty input produces an empty result.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        good_probs = model.marginals(lines)
        total_lengths = row_sums(lines.lengths, lines.bounds)
        spans = to_struct_array(
            start=lines.starts, stop=lines.starts + lines.lengths, good=good_probs
        )
        scores = row_sums(good_probs * lines.lengths, lines.bounds) / np.maximum(
            total_lengths, 1
        )
        return to_struct_array(score=scores, lines=to_list_array(spans, lines.bounds))

    result_col = map_text(score_batch, _RESULT_SCHEMA).alias("scored")
    return docs_df.select("doc_id", result_col).select("doc_id", "scored.*")
