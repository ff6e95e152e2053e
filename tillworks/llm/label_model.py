"""A generative label model that assigns probabilistic labels to unlabelled documents.

As in data programming (Ratner et al., 2016), the class is latent and labelling functions (LFs) cast
noisy votes. LFs that use the same words are correlated, and double-counting them would make the
model overconfident. Given the class, each LF may therefore depend on one other, forming a Chow-Liu
tree (Chow and Liu, 1968) that is estimated jointly with the parameters by expectation maximisation.
The input is a count per vote pattern, so its size does not scale with the corpus.
"""

from dataclasses import dataclass

import numpy as np

from tillworks.llm.logistic import sigmoid

_PSEUDO_COUNT = 0.1
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """Tree-structured model where ``joint[y, i, a, j, b]`` is P(class = y, LF i = a, LF j = b).

    An LF is 1 if it fires and 0 if it abstains. ``classes`` holds the class that each LF votes for,
    and ``parents`` the LF that each depends on. The first LF is the root and is its own parent.
    """

    joint: np.ndarray
    classes: np.ndarray
    parents: np.ndarray

    @classmethod
    def estimate(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        posteriors: np.ndarray,
        classes: np.ndarray,
    ) -> "LabelModel":
        """Estimate the most likely model given each vote pattern's class 1 posterior (M-step)."""
        # Smooth with pseudo-counts from independent, uniform votes to avoid zero probabilities.
        n_lfs = len(classes)
        smoothing = np.ones((n_lfs, 2, n_lfs, 2))
        smoothing[np.arange(n_lfs), :, np.arange(n_lfs)] = 2 * np.eye(2)
        one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * n_lfs)
        expected_counts = [
            one_hot.T * (counts * prob) @ one_hot
            for prob in (1 - posteriors, posteriors)
        ]
        joint = (
            np.reshape(expected_counts, (2, *smoothing.shape))
            + _PSEUDO_COUNT * smoothing
        )
        joint /= joint[:, 0, :, 0].sum()
        return cls(
            joint,
            classes,
            _maximum_spanning_tree(_conditional_mutual_information(joint)),
        )

    @property
    def prior(self) -> float:
        """The prior probability of class 1."""
        return float(_marginals(self.joint)[1, 0].sum())

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each LF when it fires."""
        fire_probs = _marginals(self.joint)[:, :, 1]
        return fire_probs[self.classes, np.arange(len(self.classes))] / fire_probs.sum(
            axis=0
        )

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs, controlling for the class."""
        fire_probs = _marginals(self.joint)[:, :, 1]
        priors = np.array([1 - self.prior, self.prior])
        covariance = (
            self.joint[:, :, 1, :, 1].sum(axis=0) - fire_probs.T / priors @ fire_probs
        )
        return covariance / np.sqrt(
            np.outer(covariance.diagonal(), covariance.diagonal())
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        marginals = _marginals(self.joint)
        log_probs = np.log(marginals[:, 0, votes[:, 0]])
        for child, parent in list(enumerate(self.parents))[1:]:
            pair_probs = self.joint[:, child, votes[:, child], parent, votes[:, parent]]
            log_probs += np.log(pair_probs / marginals[:, parent, votes[:, parent]])
        return sigmoid(log_probs[1] - log_probs[0])


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, classes: np.ndarray
) -> LabelModel:
    """Fit the model by EM to vote patterns weighted by ``counts``, starting from a majority vote.

    ``labels`` holds each row's class where known and NaN otherwise. It may be entirely NaN.
    """
    has_label = ~np.isnan(labels)
    posteriors = np.where(has_label, labels, sigmoid(3.0 * votes @ (2 * classes - 1)))
    for _ in range(_MAX_ITERATIONS):
        model = LabelModel.estimate(votes, counts, posteriors, classes)
        previous = posteriors
        posteriors = np.where(has_label, labels, model.posterior(votes))
        if np.allclose(previous, posteriors, rtol=0, atol=1e-6):
            break
    return model


def _marginals(joint: np.ndarray) -> np.ndarray:
    return np.einsum("yiaia->yia", joint)


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    """Compute the mutual information of each pair of LFs, conditioned on the class."""
    marginals = _marginals(joint)
    independent_joint = np.einsum(
        "yia,yjb,y->yiajb", marginals, marginals, 1 / marginals[:, 0].sum(axis=1)
    )
    return (joint * np.log(np.where(joint > 0, joint / independent_joint, 1))).sum(
        axis=(0, 2, 4)
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents
