"""A generative label model for weak supervision, and a linear classifier for its inferred labels.

The true label is latent. Given that label, each labeling function (LF) fires with its own
probability, which reflects its accuracy and may also depend on one other LF. These dependencies
form a tree of the strongest correlations (Chow and Liu, 1968), so redundant LFs are not counted as
independent evidence. The input is a histogram of vote patterns, not individual documents.
"""

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1

# Priors, each with a pseudo-count of one document: the firing rate of a labeling function for
# each class, and the prevalence of the positive class.
_PRIOR_RATES = np.array([0.01, 0.5])
_PRIOR_SHARE = 0.1
_MOST_ITERATIONS, _SETTLED = 500, 1e-6


@dataclass(frozen=True)
class LabelModel:
    """Tree-structured model of labeling function votes.

    ``rates[label, lf, parent_vote]`` is the firing probability. The root is its own parent.
    """

    positive_share: float
    parents: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit the model to vote patterns, their counts and labels by expectation maximisation.

        Labels may all be ``UNKNOWN``. Labeled rows get at least as much total weight as unlabeled
        rows, which aligns the latent class with the known labels.
        """
        is_labeled = labels != UNKNOWN
        labeled_weight = max(
            1, counts[~is_labeled].sum() / max(1, counts[is_labeled].sum())
        )
        weights = counts * np.where(is_labeled, labeled_weight, 1.0)
        posteriors = 1 - 0.5 ** votes.sum(axis=1)
        for _ in range(_MOST_ITERATIONS):
            soft_labels = np.where(is_labeled, labels, posteriors)
            model = cls._most_likely(
                votes, np.stack([1 - soft_labels, soft_labels]) * weights
            )
            previous_posteriors = posteriors
            posteriors = model.posterior(votes)
            if np.allclose(previous_posteriors, posteriors, atol=_SETTLED):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        log_likelihood_neg, log_likelihood_pos = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        prior_odds = self.positive_share / (1 - self.positive_share)
        return sigmoid(log_likelihood_pos - log_likelihood_neg + np.log(prior_odds))

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights_by_class: np.ndarray
    ) -> "LabelModel":
        class_totals = weights_by_class.sum(axis=1)
        marginal_rates = (weights_by_class @ votes + _PRIOR_RATES[:, None]) / (
            class_totals[:, None] + 1
        )
        parents = _maximum_spanning_tree(
            _conditional_mutual_information(votes, weights_by_class)
        )
        parent_masks = [_parent_votes(votes, parents) == vote for vote in (0, 1)]
        rates = [
            (weights_by_class @ (votes & mask) + marginal_rates)
            / (weights_by_class @ mask + 1)
            for mask in parent_masks
        ]
        rates = np.stack(rates, axis=2).clip(1e-12, 1 - 1e-12)
        return cls(
            (class_totals[1] + _PRIOR_SHARE) / (class_totals.sum() + 1), parents, rates
        )


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Fit logistic regression to soft targets by Newton's method; return intercept and weights."""
    # One pseudo-observation with all-zero features keeps the intercept finite for any targets.
    design = np.c_[
        np.ones(len(features) + 1), np.vstack([features, np.zeros(features.shape[1])])
    ]
    targets, counts = np.append(targets, _PRIOR_SHARE), np.append(counts, 1)
    penalties = np.append(0, np.full(features.shape[1], l2_penalty))

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MOST_ITERATIONS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (counts * (probs - targets)) + penalties * weights
        hessian = (design.T * (counts * probs * (1 - probs))) @ design
        step = np.linalg.lstsq(hessian + np.diag(penalties), gradient)[0]
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < _SETTLED:
            break
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents != np.arange(len(parents)))).astype(int)


def _conditional_mutual_information(
    votes: np.ndarray, weights_by_class: np.ndarray
) -> np.ndarray:
    """Return each LF pair's mutual information given the class, scaled by the total row weight."""
    mutual_info = np.zeros((votes.shape[1],) * 2)
    for weights in weights_by_class:
        for a in (votes, ~votes):
            for b in (votes, ~votes):
                joint_counts = (a.T * weights) @ b + 1e-9
                expected_counts = (
                    np.outer(weights @ a, weights @ b) / (weights.sum() + 1e-9) + 1e-9
                )
                mutual_info += joint_counts * np.log(joint_counts / expected_counts)
    return mutual_info


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(
            in_tree[:, None] & ~in_tree, edge_weights.round(6), -np.inf
        )
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
