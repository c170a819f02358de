"""One-versus-one linear support vector machines."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

# The odds that a binary classifier is correct are modeled as e ** (MARGIN_ODDS * margin).
MARGIN_ODDS = 4.0


def fit_binary_svm(
    features: np.ndarray,
    labels: np.ndarray,
    cost: float = 1.0,
    passes: int = 30,
    tolerance: float = 0.02,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss on labels of 1 and -1, and return its weights.

    Uses dual coordinate descent (Hsieh et al., "A dual coordinate descent method for large-scale
    linear SVM", 2008). Both classes have equal total weight, regardless of their sample counts.
    """
    class_ids = (labels > 0).astype(int)
    regularization = np.bincount(class_ids)[class_ids] / (cost * len(features))
    hessian_diag = np.einsum("ij,ij->i", features, features) + regularization
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(features))
    rng = np.random.default_rng(0)
    for _ in range(passes):
        max_step = 0.0
        for i in rng.permutation(len(features)):
            gradient = (
                labels[i] * (features[i] @ weights) - 1 + regularization[i] * duals[i]
            )
            if step := max(-duals[i], -gradient / hessian_diag[i]):
                duals[i] += step
                weights += np.float32(step * labels[i]) * features[i]
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier with one binary SVM per class pair, stored as a row of `weights`."""

    classes: Sequence[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, classes: Sequence[str]
    ) -> Self:
        """Fit a binary SVM for each pair of `classes`, ignoring samples with other labels."""
        pair_weights = []
        for positive, negative in combinations(classes, 2):
            mask = (labels == positive) | (labels == negative)
            pair_weights.append(
                fit_binary_svm(
                    features[mask], np.where(labels[mask] == positive, 1, -1)
                )
            )
        return cls(
            classes, np.array(pair_weights, np.float32).reshape(-1, features.shape[1])
        )

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes for each sample, and its confidence.

        The confidence is the class's lowest pairwise probability, which also breaks ties.
        """
        votes = np.zeros((len(self.classes), len(features)))
        min_margins = np.full_like(votes, np.inf)
        class_pairs = combinations(range(len(self.classes)), 2)
        for (positive, negative), margins in zip(
            class_pairs, self.weights @ features.T
        ):
            for class_idx, class_margins in ((positive, margins), (negative, -margins)):
                votes[class_idx] += class_margins > 0
                min_margins[class_idx] = np.minimum(
                    min_margins[class_idx], class_margins
                )
        confidences = (1 + np.tanh(MARGIN_ODDS * min_margins / 2)) / 2
        best_idx = np.argmax(votes + confidences / 2, axis=0)
        return (
            np.array(self.classes, object)[best_idx],
            confidences[best_idx, np.arange(len(features))],
        )
