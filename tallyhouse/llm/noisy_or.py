"""Noisy-OR multiple-instance learning: a bag is positive if at least one of its instances is.

An instance is positive with probability ``p = sigmoid(bias + sum of its feature weights)``, so a
bag is positive with probability ``1 - product(1 - p)``. See Viola, Platt and Zhang, "Multiple
Instance Boosting" (2005).
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.words import splitmix64_mix

_STEPS = 400
_LEARNING_RATE = 0.3
# Adam's epsilon. Gradients below this take shorter steps, so a small penalty does not overshoot.
_DAMPING = 0.1
# Probability that a bag is positive regardless of its features. Avoids overfitting to such bags.
_LEAK = 0.003
# Above this hazard a negative bag's loss grows only logarithmically, to tolerate label noise.
_LABEL_NOISE_HAZARD = 5.0


@dataclass(frozen=True)
class Bags:
    """Labelled bags in sparse form.

    Feature ``features[k]`` occurs in instance ``instances[k]``, and instance ``i`` belongs to bag
    ``owners[i]``. ``plain`` counts each bag's additional instances that have no features.
    """

    labels: np.ndarray
    plain: np.ndarray
    owners: np.ndarray
    instances: np.ndarray
    features: np.ndarray


def hazard(logits: np.ndarray | float) -> np.ndarray:
    """Return ``-log(1 - sigmoid(logits))``. Under noisy-OR, a bag's instance hazards add up."""
    return np.logaddexp(0, logits)


def probability(hazards: np.ndarray) -> np.ndarray:
    """Return the probability that an instance or bag with the given hazard is positive."""
    return 0.0 - np.expm1(-hazards)


def fit_noisy_or(
    bags: Bags, initial_weights: np.ndarray, penalties: np.ndarray, bias: float
) -> np.ndarray:
    """Fit the feature weights by maximizing the bag likelihood with Adam.

    Features that occur in exactly the same instances are redundant, so their ``initial_weights``
    are divided by the size of the group. Weights stay non-negative, so adding features to an
    instance cannot mask positive evidence. ``penalties`` are per-feature L1 coefficients, which
    drive the weights of features explained by others to zero.
    """
    weights = initial_weights / _count_identical_features(bags, len(initial_weights))
    momentum = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        gradient = _compute_gradient(bags, weights, bias) + penalties
        momentum += (gradient - momentum) * max(0.1, 1 / step)
        second_moment += (gradient**2 - second_moment) * max(0.05, 1 / step)
        lr = _LEARNING_RATE * (1 - step / _STEPS)
        weights = np.maximum(
            weights - lr * momentum / (np.sqrt(second_moment) + _DAMPING), 0
        )
    return weights


def _count_identical_features(bags: Bags, num_features: int) -> np.ndarray:
    """For each feature, count the features with the same set of instances, including itself."""
    digests = np.zeros(num_features, np.uint64)
    np.add.at(
        digests, bags.features, splitmix64_mix((bags.instances + 1).astype(np.uint64))
    )
    _, group_ids, group_sizes = np.unique(
        digests, return_inverse=True, return_counts=True
    )
    return group_sizes[group_ids]


def _compute_gradient(bags: Bags, weights: np.ndarray, bias: float) -> np.ndarray:
    """Compute the gradient of the loss with respect to the weights."""
    hazards = hazard(
        bias + np.bincount(bags.instances, weights[bags.features], len(bags.owners))
    )
    bag_hazards = np.bincount(
        bags.owners, hazards, len(bags.labels)
    ) + bags.plain * hazard(bias)
    positive_grad = -np.exp(-bag_hazards) / (probability(bag_hazards) + _LEAK)
    bag_grad = np.where(
        bags.labels, positive_grad, 1 / (1 + bag_hazards / _LABEL_NOISE_HAZARD)
    )
    logit_grad = bag_grad[bags.owners] * probability(hazards)
    return np.bincount(bags.features, logit_grad[bags.instances], len(weights))
