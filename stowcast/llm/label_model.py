"""A generative model of labelling function votes given a latent 0/1 label (Ratner et al., 2016).

Labelling functions (LFs) that detect the same signal are correlated, so treating them as
independent would double-count evidence. Each LF may therefore depend on one other LF as well as
on the label. The dependencies form a maximum mutual information forest (Chow and Liu, 1968) and
are estimated jointly with the LF accuracies by expectation maximisation (EM).

The input is pre-aggregated: each distinct vote pattern in the corpus with its document count.
"""

from dataclasses import dataclass

import numpy as np

from stowcast.llm.chains import sigmoid

UNLABELLED = -1
_VOTE_THRESHOLDS = (1, 2, 3)
_EM_ITERATIONS = 100
_PSEUDO_COUNT = 1.0


@dataclass(frozen=True)
class LabelModel:
    """The fitted joint distribution of the label and the votes."""

    prior: float
    parents: np.ndarray
    """Index of each LF's parent in the dependency forest, or its own index if it has none."""
    firing: np.ndarray
    """Probability that an LF fires, indexed by label, parent vote and LF."""
    positive_shares: np.ndarray
    """For each LF, the probability of label 1 given that it fires."""
    correlations: np.ndarray
    """Pairwise LF correlations, conditional on the label."""

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and each row of boolean votes."""
        lf_indices = np.arange(len(self.parents))
        fire_probs = self.firing[
            :, _parent_votes(votes, self.parents).astype(int), lf_indices
        ]
        log_priors = np.log([[1 - self.prior], [self.prior]])
        return log_priors + np.log(np.where(votes, fire_probs, 1 - fire_probs)).sum(
            axis=-1
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of boolean votes."""
        log_neg, log_pos = self.log_joint(votes)
        return sigmoid(log_pos - log_neg)


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents != np.arange(len(parents)))


def _joint_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted document counts for each LF pair, indexed ``[label, vote_i, vote_j, i, j]``."""
    one_hot = np.stack([~votes, votes]).astype(float)
    return np.einsum("yp,api,bpj->yabij", weights, one_hot, one_hot, optimize=True)


def _learn_dependency_forest(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the Chow-Liu forest, keeping edges that exceed a BIC penalty."""
    marginal_i = joint.sum(axis=2, keepdims=True)
    marginal_j = joint.sum(axis=1, keepdims=True)
    total = marginal_i.sum(axis=1, keepdims=True)
    mutual_info = (
        joint * np.log((joint * total + 1e-9) / (marginal_i * marginal_j + 1e-9))
    ).sum((0, 1, 2))
    gain = mutual_info - np.log(total.sum(axis=0).max(initial=0) + 2)

    parents = np.arange(len(gain))
    visited = np.zeros(len(gain), bool)
    best_gain = np.zeros(len(gain))
    while not visited.all():
        node = np.where(visited, -1, best_gain).argmax()
        visited[node] = True
        improved = ~visited & (gain[node] > best_gain)
        parents[improved], best_gain[improved] = node, gain[node][improved]
    return parents


def _maximization_step(
    votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray
) -> LabelModel:
    weights = np.stack([1 - posterior, posterior]) * counts
    doc_counts = weights.sum(axis=1, keepdims=True)
    fire_counts = weights @ votes
    joint = _joint_counts(votes, weights)
    parents = _learn_dependency_forest(joint)

    # Shrink rates towards those of broader groups, so an LF that never fires adds no evidence.
    overall_rates = (fire_counts.sum(axis=0) + _PSEUDO_COUNT) / (
        doc_counts.sum() + 2 * _PSEUDO_COUNT
    )
    label_rates = (fire_counts + _PSEUDO_COUNT * overall_rates) / (
        doc_counts + _PSEUDO_COUNT
    )
    parent_fired = _parent_votes(votes, parents)
    fire_probs = [
        (weights @ (votes & mask) + _PSEUDO_COUNT * label_rates)
        / (weights @ mask + _PSEUDO_COUNT)
        for mask in (~parent_fired, parent_fired)
    ]

    expected = (
        fire_counts[:, :, None]
        * fire_counts[:, None, :]
        / np.maximum(doc_counts[:, :, None], 1e-9)
    )
    covariance = (joint[:, 1, 1] - expected).sum(axis=0)
    std_dev = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
    return LabelModel(
        prior=float((doc_counts[1, 0] + 0.5) / (doc_counts.sum() + 2)),
        parents=parents,
        firing=np.stack(fire_probs, axis=1),
        positive_shares=(fire_counts[1] + 0.5) / (fire_counts.sum(axis=0) + 1),
        correlations=covariance / np.outer(std_dev, std_dev),
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, vote_weights: np.ndarray
) -> LabelModel:
    """Fit a label model to rows of boolean ``votes``, each observed in ``counts`` documents.

    ``labels`` is 0 or 1 for labelled rows and ``UNLABELLED`` otherwise. EM is initialised from a
    weighted vote at several thresholds, where ``vote_weights`` gives each LF's weight for or
    against label 1. The fit with the highest likelihood is returned, since a single run can
    mistake the agreement of two correlated LFs for the label.
    """
    is_unlabelled = labels == UNLABELLED

    def run_em(posterior: np.ndarray) -> LabelModel:
        for _ in range(_EM_ITERATIONS):
            model = _maximization_step(
                votes, counts, np.where(is_unlabelled, posterior, labels)
            )
            previous = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - previous).max(initial=0) < 1e-6:
                break
        return model

    def log_likelihood(model: LabelModel) -> float:
        log_neg, log_pos = model.log_joint(votes)
        log_observed = np.where(labels == 1, log_pos, log_neg)
        return counts @ np.where(
            is_unlabelled, np.logaddexp(log_neg, log_pos), log_observed
        )

    initial_posteriors = [
        (votes @ vote_weights >= threshold).astype(float)
        for threshold in _VOTE_THRESHOLDS
    ]
    return max(
        map(run_em, [initial_posteriors[0], *filter(np.any, initial_posteriors[1:])]),
        key=log_likelihood,
    )
