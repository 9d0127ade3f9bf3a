"""Toxicity classification with weak supervision.

1. Lexicon and regex labeling functions (LFs) are applied to every document. In addition to the
   built-in LFs, lexicons are mined from any labelled documents to cover corpus-specific abuse.
2. A generative label model estimates the LFs' accuracies and dependencies from their votes on the
   whole corpus. It assigns each document a probability of being toxic.
3. A linear classifier is trained on those soft labels. Its features are the LF votes and
   individual terms, including terms that are in no lexicon but co-occur with lexicon terms.

Exact and near duplicates are not independent evidence, so each step deduplicates its training data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowcast.llm.chains import sigmoid
from stowcast.llm.fitting import minimize_lbfgs
from stowcast.llm.groups import clean_binary_labels, sample_texts
from stowcast.llm.label_model import UNLABELLED, LabelModel, fit_label_model
from stowcast.llm.ragged import (
    from_list_array,
    row_ids_to_offsets,
    offsets_to_row_ids,
    row_sums,
    to_list_array,
)
from stowcast.llm.simhash import find_near_duplicates
from stowcast.llm.tasks import map_text
from stowcast.llm.terms import (
    select_covering_terms,
    find_terms,
    find_discriminative_terms,
)
from stowcast.llm.voters import BUILTIN_LABELING_FUNCTIONS, LabelingFunction
from stowcast.operators.joins import broadcast_if_small
from stowcast.sources.scratch import materialize
from stowcast.sources.tables import create_local_table

# Limits the number of distinct vote patterns, the only data the label model collects to the driver.
MAX_LABELING_FUNCTIONS = 20

# Sample weight of a labelled document. Upweighting keeps the latent label from drifting toward
# whichever type of toxic text the most LFs agree on.
_KNOWN_LABEL_WEIGHT = 10


@dataclass(frozen=True)
class ToxicitySettings:
    """Size limits for single-process training, and the classifier's ridge penalty."""

    documents_per_label: int = 3000
    """Maximum sample size per label, for both lexicon mining and classifier training."""
    mined_lexicons: int = 6
    ridge: float = 0.05


@dataclass(frozen=True)
class ToxicityFeaturizer:
    """Extracts binary text features: the LF votes, followed by term presence indicators."""

    voters: tuple[LabelingFunction, ...]
    further_terms: tuple[str, ...] = ()

    @cached_property
    def terms(self) -> list[str]:
        return sorted(set(self.further_terms).union(*(lf.terms for lf in self.voters)))

    def votes(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask per text, with one bit set for each LF that fires."""
        fired = self._fired(
            texts, *find_terms(texts, pa.array(self.terms, pa.string()))
        )
        return pa.array(fired @ (1 << np.arange(len(self.voters))))

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices of all texts, and each text's offsets into them."""
        term_ids, offsets = find_terms(texts, pa.array(self.terms, pa.string()))
        row_ids, lf_ids = np.nonzero(self._fired(texts, term_ids, offsets))
        term_pairs = offsets_to_row_ids(offsets) << 32 | term_ids + len(self.voters)
        pairs = np.sort(np.append(row_ids << 32 | lf_ids, term_pairs))
        return pairs & 0xFFFFFFFF, row_ids_to_offsets(pairs >> 32, len(texts))

    @cached_property
    def _lexicons(self) -> list[np.ndarray]:
        lexicons = (set(lf.terms) for lf in self.voters)
        return [
            np.array([term in lexicon for term in self.terms], bool)
            for lexicon in lexicons
        ]

    def _fired(
        self, texts: pa.Array, term_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        fired = np.zeros((len(texts), len(self.voters)), bool)
        row_ids = offsets_to_row_ids(offsets)
        for lf_id, lf in enumerate(self.voters):
            if lf.pattern:
                fired[:, lf_id] = pc.match_substring_regex(texts, lf.pattern)
            fired[row_ids[self._lexicons[lf_id][term_ids]], lf_id] = True
        return fired


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier and the label model that produced its training labels."""

    panel: ToxicityFeaturizer
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def voter_accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each LF's votes, keyed by LF name."""
        positive_rates = zip(
            self.panel.voters, self.label_model.positive_shares.tolist()
        )
        return {
            lf.name: rate if lf.leaning > 0 else 1 - rate for lf, rate in positive_rates
        }


def _find_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, component_id`` per non-null id; near duplicates share a component."""
    groups = find_near_duplicates(docs).filter(F.col("doc_id").isNotNull())
    return materialize(
        groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    )


def _deduplicate_within_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate rows in the same group that differ only in ``doc_id``, keeping the smallest id.

    Near duplicates with different labels or votes are kept, as the few changed words carry signal.
    """
    value_columns = [column for column in df.columns if column != "doc_id"]
    grouped = df.join(groups, "doc_id").groupBy("component_id", *value_columns)
    return grouped.agg(F.min("doc_id").alias("doc_id")).select(df.columns)


def _mine_labeling_functions(
    docs: DataFrame,
    known_labels: DataFrame,
    groups: DataFrame,
    settings: ToxicitySettings,
) -> list[LabelingFunction]:
    """Mine terms and split them round-robin into lexicon LFs, so each gives separate evidence."""
    deduplicated = materialize(_deduplicate_within_groups(known_labels, groups))
    sample = sample_texts(docs, deduplicated, "label", settings.documents_per_label)
    terms = select_covering_terms(sample, find_discriminative_terms(sample))
    num_lfs = min(settings.mined_lexicons, len(terms))
    return [
        LabelingFunction(f"mined_{i + 1}", tuple(terms[i::num_lfs]))
        for i in range(num_lfs)
    ]


def infer_posterior_labels(
    docs: DataFrame,
    known_labels: DataFrame,
    groups: DataFrame,
    lfs: Sequence[LabelingFunction],
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model on all documents and return it with ``doc_id, posterior`` for every row.

    ``known_labels`` holds ground truth as ``doc_id, label``. ``groups`` holds ``doc_id,
    component_id``; documents in a component with the same votes and label are counted once.
    """
    votes_df = docs.select(
        "doc_id", map_text(ToxicityFeaturizer(tuple(lfs)).votes, "long").alias("votes")
    )
    votes_df = materialize(
        votes_df.join(known_labels, "doc_id", "left").fillna({"label": UNLABELLED})
    )
    deduplicated = _deduplicate_within_groups(votes_df, groups).unionByName(
        votes_df.filter(F.col("doc_id").isNull())
    )
    pattern_counts = deduplicated.groupBy("votes", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in pattern_counts.columns)

    votes = (patterns[:, None] >> np.arange(len(lfs)) & 1).astype(bool)
    weights = counts * np.where(labels == UNLABELLED, 1, _KNOWN_LABEL_WEIGHT)
    model = fit_label_model(
        votes, weights, labels, np.array([lf.leaning for lf in lfs])
    )
    posterior = np.where(labels == UNLABELLED, model.posterior(votes), labels)
    rows = zip(patterns.tolist(), labels.tolist(), posterior.tolist())
    lookup_df = create_local_table(
        docs.sparkSession, rows, "votes long, label int, posterior double"
    )
    labelled = votes_df.join(
        broadcast_if_small(lookup_df, len(patterns)), ["votes", "label"]
    )
    return model, labelled.select("doc_id", "posterior")


def _fit_classifier(
    sample: DataFrame, featurizer: ToxicityFeaturizer, ridge: float
) -> np.ndarray:
    """Fit logistic regression to the posteriors; return the feature weights, then the intercept."""
    features = map_text(
        lambda texts: to_list_array(*featurizer.features(texts)), "array<long>"
    )
    rows = sample.select("doc_id", "posterior", "weight", features.alias("features"))
    rows = rows.toArrow().sort_by("doc_id")
    feature_ids, offsets = from_list_array(rows["features"].combine_chunks())
    targets, weights = rows["posterior"].to_numpy(), rows["weight"].to_numpy()
    row_ids, weights = offsets_to_row_ids(offsets), weights / weights.min(
        initial=np.inf
    )

    # Term features are numerous and mostly noise, so regularize them more strongly than the votes.
    penalties = ridge * np.repeat(
        [1.0, 3.0, 1.0], [len(featurizer.voters), len(featurizer.terms), 1]
    )
    # Absent evidence in the sample, assume that texts are non-toxic and that the LFs are correct.
    prior = np.zeros(len(penalties))
    prior[: len(featurizer.voters)], prior[-1] = [
        3 * lf.leaning for lf in featurizer.voters
    ], -2
    # Zero the prior for LFs that fire in the sample, or the terms would have no signal left to fit.
    prior[feature_ids] = 0

    def loss(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = row_sums(coefs[feature_ids], offsets) + coefs[-1]
        errors = weights * (sigmoid(logits) - targets)
        delta = coefs - prior
        gradient = np.append(
            np.bincount(feature_ids, errors[row_ids], len(coefs) - 1), errors.sum()
        )
        value = (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + penalties @ delta**2 / 2
        )
        return value, gradient + penalties * delta

    return minimize_lbfgs(loss, prior)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lfs: Sequence[LabelingFunction] = BUILTIN_LABELING_FUNCTIONS,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model to the LF votes on ``docs`` and optional ``labels`` with ``toxic`` 0 or 1.

    Null and conflicting labels are ignored. With no documents, the model uses the LF priors.
    """
    if len(lfs) + settings.mined_lexicons > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"There can be at most {MAX_LABELING_FUNCTIONS} voters, mined lexicons included"
        )
    groups = _find_duplicate_groups(docs)
    if labels is None:
        known_labels = create_local_table(
            docs.sparkSession, [], "doc_id long, label int"
        )
    else:
        known_labels = materialize(clean_binary_labels(labels, "toxic"))
        lfs = [*lfs, *_mine_labeling_functions(docs, known_labels, groups, settings)]

    label_model, posteriors = infer_posterior_labels(docs, known_labels, groups, lfs)
    hard_labels = posteriors.withColumn(
        "label", (F.col("posterior") >= 0.5).cast("int")
    )
    deduplicated = materialize(_deduplicate_within_groups(hard_labels, groups))
    sample = sample_texts(docs, deduplicated, "label", settings.documents_per_label)
    featurizer = ToxicityFeaturizer(
        tuple(lfs), tuple(find_discriminative_terms(sample))
    )
    coefs = _fit_classifier(sample, featurizer, settings.ridge)
    return ToxicityModel(featurizer, label_model, coefs[:-1], float(coefs[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` per row, where ``score`` is the probability that the text is toxic.

    Null or empty texts get the same low score as any text with no active features. Null ids and
    duplicate rows are preserved, and empty input produces an empty result.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        feature_ids, offsets = model.panel.features(texts)
        return pa.array(
            sigmoid(row_sums(model.weights[feature_ids], offsets) + model.intercept)
        )

    return docs.select("doc_id", map_text(score_batch, "double").alias("score"))
