"""A generative label model that estimates the accuracy of noisy voters from their agreement.

Each voter votes yes, votes no or abstains. Each has a conditional probability table given the latent class, optionally
also conditioned on one parent voter so that correlated voters are not double-counted. Spark aggregates the rows into
one count per vote pattern, and expectation-maximisation (EM) runs on those counts.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit, tanh

NO, ABSTAIN, YES = 0, 1, 2

_MAX_PATTERNS = 2_000_000
_MAX_ITERATIONS = 200
_LINKING_ITERATIONS = 3
_TOLERANCE = 1e-6
# Prior pseudo-counts by class and vote. They assume that voters are better than chance.
_PRIOR_VOTES = np.array([[0.5, 0.5, 0.05], [0.05, 0.5, 0.5]])


@dataclass(frozen=True)
class VoteCounts:
    """Distinct patterns of ``votes``, one per row, with their ``counts`` and ``labels`` (NaN if unlabelled)."""

    votes: np.ndarray
    counts: np.ndarray
    labels: np.ndarray

    def by_class(self, posteriors: np.ndarray) -> np.ndarray:
        """Return the expected counts per class, using the label where known and the posterior otherwise."""
        posteriors = np.where(np.isnan(self.labels), posteriors, self.labels)
        return self.counts * np.stack((1 - posteriors, posteriors))

    def cross_table(
        self, weights: np.ndarray, voter_a: int, voter_b: int
    ) -> np.ndarray:
        """Return a weighted contingency table indexed by class, vote of ``voter_a`` and vote of ``voter_b``."""
        cells = 3 * self.votes[:, voter_a] + self.votes[:, voter_b]
        return (
            np.stack([np.bincount(cells, row, 9) for row in weights])
            .reshape(2, 3, 3)
            .astype(float)
        )


def count_votes(
    df: DataFrame, votes: Column, num_voters: int, label: Column | None = None
) -> VoteCounts:
    """Count rows per vote pattern and label, skipping null vote arrays.

    The number of patterns is bounded by the number of voters, regardless of the row count.
    """
    label_col = (lit(None) if label is None else label).cast("double")
    patterns = (
        df.select(votes.alias("votes"), label_col.alias("label"))
        .groupBy("votes", "label")
        .count()
    )
    table = patterns.limit(_MAX_PATTERNS + 1).toArrow()
    if len(table) > _MAX_PATTERNS:
        raise ValueError(
            f"The voters give more than {_MAX_PATTERNS} patterns of votes; use fewer."
        )
    # Filter after collecting, because filtering in Spark would evaluate the votes twice.
    table = table.filter(table["votes"].is_valid())
    matrix = (
        table["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.int8)
        .reshape(-1, num_voters)
    )
    labels = table["label"].to_numpy()
    order = np.lexsort((labels, *matrix.T))
    return VoteCounts(matrix[order], table["count"].to_numpy()[order], labels[order])


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``tables[voter, class, parent_vote, vote]`` holds conditional probabilities. A root voter is its own parent.
    """

    balance: float
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray

    @property
    def prior_odds(self) -> float:
        """The prior log odds of the positive class."""
        return float(np.log(self.balance / (1 - self.balance)))

    @property
    def evidence(self) -> np.ndarray:
        """The log-likelihood ratios, indexed by voter, parent vote and vote."""
        return np.log(self.tables[:, 1] / self.tables[:, 0])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        evidence = self.evidence[
            np.arange(len(self.parents)), votes[:, self.parents], votes
        ]
        return 0.5 + 0.5 * np.tanh((self.prior_odds + evidence.sum(axis=1)) / 2)

    def posterior_column(self, votes: Column) -> Column:
        """Return :meth:`posterior` as a Spark expression over a column of vote arrays."""
        log_odds = lit(self.prior_odds)
        for voter, (parent, evidence) in enumerate(
            zip(self.parents.tolist(), self.evidence)
        ):
            log_odds += get(
                lit(evidence.ravel().tolist()), 3 * votes[parent] + votes[voter]
            )
        return 0.5 + 0.5 * tanh(log_odds / 2)


def _m_step(
    vote_counts: VoteCounts, posteriors: np.ndarray, parents: np.ndarray
) -> LabelModel:
    """Estimate the model parameters from each pattern's posterior probability of being positive."""
    weights = vote_counts.by_class(posteriors)
    joint = np.stack(
        [
            vote_counts.cross_table(weights, parent, voter)
            for voter, parent in enumerate(parents)
        ]
    )
    marginal = joint.sum(axis=2) + _PRIOR_VOTES
    accuracies = (marginal[:, 0, NO] + marginal[:, 1, YES]) / marginal[
        :, :, [NO, YES]
    ].sum(axis=(1, 2))
    marginal = (marginal / marginal.sum(axis=2, keepdims=True))[:, :, None, :]
    joint[parents == np.arange(len(parents))] = 0
    # Back off to the voter's marginal distribution for rarely observed parent votes.
    tables = (joint + marginal) / (joint.sum(axis=3, keepdims=True) + 1)
    return LabelModel(
        float((weights[1].sum() + 1) / (weights.sum() + 2)), parents, tables, accuracies
    )


def _run_em(
    vote_counts: VoteCounts, posteriors: np.ndarray, parents: np.ndarray
) -> LabelModel:
    for _ in range(_MAX_ITERATIONS):
        model = _m_step(vote_counts, posteriors, parents)
        posteriors, previous = model.posterior(vote_counts.votes), posteriors
        if np.abs(posteriors - previous).max(initial=0) < _TOLERANCE:
            break
    return model


def compute_voter_correlations(
    vote_counts: VoteCounts, posteriors: np.ndarray
) -> np.ndarray:
    """Return each voter pair's mutual information normalised by its joint entropy, both conditioned on the class."""
    weights = vote_counts.by_class(posteriors)
    correlations = np.zeros((vote_counts.votes.shape[1],) * 2)
    for i, j in combinations(range(len(correlations)), 2):
        joint = vote_counts.cross_table(weights, i, j) + 1e-9
        conditional = joint / joint.sum(axis=(1, 2), keepdims=True)
        independent = conditional.sum(axis=1, keepdims=True) * conditional.sum(
            axis=2, keepdims=True
        )
        entropy = -(joint * np.log(conditional)).sum()
        correlations[i, j] = correlations[j, i] = (
            joint * np.log(conditional / independent)
        ).sum() / (entropy + 1)
    return correlations


def _build_max_spanning_forest(
    correlations: np.ndarray, min_correlation: float, accuracies: np.ndarray
) -> np.ndarray:
    """Return each voter's parent in a maximum spanning forest (Chow and Liu, 1968).

    Each tree is rooted at its most accurate voter.
    """
    parents = np.arange(len(correlations))
    visited = np.zeros(len(correlations), bool)
    while not visited.all():
        edge_weights = np.where(visited[:, None] & ~visited, correlations, -1)
        parent, voter = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        if edge_weights[parent, voter] < min_correlation:
            parent = voter = np.where(visited, -1, accuracies).argmax()
        parents[voter], visited[voter] = parent, True
    return parents


def fit_label_model(
    vote_counts: VoteCounts,
    posteriors: np.ndarray,
    min_correlation: float | None = None,
) -> LabelModel:
    """Fit the model with EM, starting from an initial posterior per pattern. Known labels are held fixed.

    Voters are conditionally independent given the class unless ``min_correlation`` is set, in which case voters whose
    :func:`compute_voter_correlations` score reaches it are linked. Dependencies are learned before the first fit, so
    that agreement among correlated voters is not mistaken for accuracy, and relearned from the fitted posteriors.
    With empty input, the model reduces to a majority vote.
    """
    independent_parents = np.arange(vote_counts.votes.shape[1])
    if min_correlation is None:
        return _run_em(vote_counts, posteriors, independent_parents)
    for _ in range(_LINKING_ITERATIONS):
        accuracies = _m_step(vote_counts, posteriors, independent_parents).accuracies
        model = _run_em(
            vote_counts,
            posteriors,
            _build_max_spanning_forest(
                compute_voter_correlations(vote_counts, posteriors),
                min_correlation,
                accuracies,
            ),
        )
        posteriors = model.posterior(vote_counts.votes)
    return model
