"""A generative label model that combines labeling function (LF) votes into a label probability.

Each vote depends on the latent label and optionally on one other LF, so correlated LFs are not
double-counted. The dependencies form a forest of the strongest correlations, as in tree-augmented
naive Bayes (Friedman, Geiger and Goldszmidt, 1997). Fitting by expectation maximisation needs only
the document count for each combination of votes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_STEPS = 100

# Ignore weaker dependencies, which would let votes be explained by other LFs instead of the label.
MIN_CORRELATION = 0.3

# Pseudocount of documents added to each label, with the vote rates of the overall corpus.
_SMOOTHING = 1.0


@dataclass(frozen=True)
class LabelModel:
    """The distribution of labeling function votes given each label.

    Attributes:
        prior: The prior probabilities of labels 0 and 1.
        joint: Pairwise vote probabilities given the label, indexed by label, two LFs and whether
            each of them votes.
        polarities: For each LF, 1 if it votes for label 1 and -1 if it votes for label 0.
    """

    prior: np.ndarray
    joint: np.ndarray
    polarities: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of `votes`."""
        votes = votes.astype(np.intp)
        rates = self._rates()[:, None, :]
        likelihoods = np.where(votes, rates, 1 - rates)
        log_probs = np.log(self.prior)[:, None] + np.log(likelihoods).sum(axis=2)
        for i, j in self.dependencies():
            pair_likelihoods = self.joint[:, i, j, votes[:, i], votes[:, j]]
            log_probs += np.log(
                pair_likelihoods / (likelihoods[..., i] * likelihoods[..., j])
            )
        return np.exp(log_probs[1] - np.logaddexp(*log_probs))

    def dependencies(self) -> list[tuple[int, int]]:
        """Return the LF pairs that are modelled jointly, which form a maximum spanning forest."""
        weights, edges = np.abs(self.correlations()), []
        in_tree = np.arange(len(weights)) == 0
        while not in_tree.all():
            cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -1)
            edges.append(divmod(int(cut_weights.argmax()), len(weights)))
            in_tree[edges[-1][1]] = True
        return [edge for edge in edges if weights[edge] >= MIN_CORRELATION]

    def accuracies(self) -> np.ndarray:
        """Return the probability that each LF is correct when it votes."""
        vote_probs = self.prior[:, None] * self._rates()
        return np.where(
            self.polarities > 0, vote_probs[1], vote_probs[0]
        ) / vote_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the correlation between each pair of LFs, controlling for the label."""
        rates = self._rates()
        conditional_covariance = (
            self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariance = np.tensordot(self.prior, conditional_covariance, 1)
        return covariance / np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))

    def _rates(self) -> np.ndarray:
        return np.diagonal(self.joint[..., 1, 1], axis1=1, axis2=2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Fit a model to rows of `votes` weighted by `counts`; `labels` is 0, 1, or NaN if unlabeled.

    Unlabeled rows are initialised by majority vote. Labeled rows keep their labels and are
    upweighted to at least the total weight of the unlabeled rows, so that the latent variable stays
    aligned with those labels.
    """
    is_labeled = ~np.isnan(labels)
    labeled_weight = max(
        counts[~is_labeled].sum() / max(counts[is_labeled].sum(), 1), 1
    )
    weights = np.where(is_labeled, labeled_weight, 1) * counts
    posteriors = np.where(is_labeled, labels, votes @ polarities > 0)
    for _ in range(MAX_STEPS):
        model = _estimate_parameters(
            votes, weights * np.stack([1 - posteriors, posteriors]), polarities
        )
        previous = posteriors
        posteriors = np.where(is_labeled, labels, model.posterior(votes))
        if np.allclose(previous, posteriors, atol=1e-4):
            break
    return model


def _estimate_parameters(
    votes: np.ndarray, label_weights: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    one_hot = np.stack([~votes, votes], axis=2).astype(float)
    pair_counts = np.stack(
        [
            np.tensordot(w[:, None, None] * one_hot, one_hot, (0, 0))
            for w in label_weights
        ]
    )
    marginals = (np.tensordot(label_weights.sum(axis=0), one_hot, 1) + 0.5) / (
        label_weights.sum() + 1
    )
    pseudocounts = np.einsum("ia,jb->ijab", marginals, marginals)
    lf_idx = np.arange(len(marginals))
    pseudocounts[lf_idx, lf_idx] = marginals[:, :, None] * np.eye(2)
    totals = label_weights.sum(axis=1) + _SMOOTHING
    joint = (
        pair_counts.transpose(0, 1, 3, 2, 4) + _SMOOTHING * pseudocounts
    ) / totals.reshape(2, 1, 1, 1, 1)
    return LabelModel(totals / totals.sum(), joint, polarities)
