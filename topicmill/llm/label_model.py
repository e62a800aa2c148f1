"""A generative model that combines noisy, correlated labelling functions (LFs) into probabilities.

Based on Ratner et al., "Data Programming" (2016). The true class is latent. Given the class, each
LF fires at its own rate, which may also depend on one other LF. These dependencies form the tree
of maximum mutual information (Chow and Liu, 1968), so redundant LFs count roughly once.
Expectation maximization fits the rates and the tree, holding any known labels fixed.
"""

import warnings
from dataclasses import dataclass

import numpy as np

from topicmill.llm.linear import sigmoid

_SMOOTHING = 0.1


@dataclass(frozen=True)
class LabelModel:
    """``joint[y, i, a, j, b]`` is the probability of class y with LF i in state a and j in state b.

    An LF either fires (1) for its class in ``targets`` or abstains (0). The root is its own parent.
    """

    targets: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each LF is correct when it fires."""
        fire_probs = np.einsum("yii->yi", self.joint[:, :, 1, :, 1])
        return fire_probs[self.targets, np.arange(len(self.targets))] / fire_probs.sum(
            axis=0
        )

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs after controlling for the class."""
        pair_probs = self.joint[:, :, 1, :, 1]
        priors = self.joint.sum(axis=(2, 4))
        marginals = self.joint[:, :, 1].sum(axis=3)
        covariance = (pair_probs - marginals * marginals.swapaxes(1, 2) / priors).sum(
            axis=0
        )
        variance = (marginals - marginals**2 / priors).sum(axis=0)
        return covariance / np.sqrt(variance * variance.T)

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of a 0/1 matrix with one column per LF."""
        lf_ids = np.arange(len(self.parents))
        votes = votes.astype(np.intp)
        parent_votes = votes[:, self.parents]
        pair_probs = self.joint[:, lf_ids, votes, self.parents, parent_votes]
        parent_probs = self.joint.sum(axis=2)[:, lf_ids, self.parents, parent_votes]
        # The root's entry is already the joint probability of its vote and the class.
        log_probs = np.log(
            pair_probs / np.where(self.parents == lf_ids, 1, parent_probs)
        ).sum(axis=2)
        return sigmoid(log_probs[1] - log_probs[0])


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    targets: np.ndarray,
    tolerance: float = 1e-6,
    max_iterations: int = 1000,
) -> LabelModel:
    """Fit the model on vote patterns weighted by ``counts``, each labelled 0, 1 or NaN.

    Unlabelled patterns are initialized by majority vote. Stops when the mean absolute change in
    the posteriors is at most ``tolerance``, and warns if not converged after ``max_iterations``.
    """
    is_unlabelled = np.isnan(labels)
    posteriors = np.where(is_unlabelled, votes @ (2 * targets - 1) > 0, labels)
    one_hot = (
        np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * len(targets)) * 1.0
    )
    for _ in range(max_iterations):
        pair_counts = [
            one_hot.T * (counts * probs) @ one_hot
            for probs in (1 - posteriors, posteriors)
        ]
        joint = (
            np.reshape(pair_counts, (2, len(targets), 2, len(targets), 2)) + _SMOOTHING
        )
        joint /= counts.sum() + 8 * _SMOOTHING
        model = LabelModel(targets, joint, _build_chow_liu_tree(joint))
        previous, posteriors = posteriors, np.where(
            is_unlabelled, model.posteriors(votes), labels
        )
        if counts @ np.abs(posteriors - previous) <= tolerance * counts.sum():
            return model
    warnings.warn(
        f"the label model still moved after {max_iterations} iterations", stacklevel=2
    )
    return model


def _build_chow_liu_tree(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the spanning tree of maximum mutual information given the class."""
    priors = joint.sum(axis=(2, 4), keepdims=True)
    independent = (
        joint.sum(axis=4, keepdims=True) * joint.sum(axis=2, keepdims=True) / priors
    )
    mutual_info = (joint * np.log(joint / independent)).sum(axis=(0, 2, 4))
    parents = np.zeros(len(mutual_info), np.intp)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
