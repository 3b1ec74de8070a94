"""Named families of candidate models for model selection in the training jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from wardlens.learn.base import Learner
from wardlens.learn.bayes import NaiveBayes
from wardlens.learn.boosting import AdaBoost, GradientBoosting
from wardlens.learn.composite import EmbeddingNeighbours, OnEmbedding, Stack
from wardlens.learn.forest import RandomForest
from wardlens.learn.net import NeuralNet

Candidates = dict[str, Learner]
# Either built-in family names or a mapping of names to custom learners.
Families = Sequence[str] | Mapping[str, Learner]

# Hyperparameter grids for each family; later parameters in a grid vary fastest.
TREE_COUNTS = (100, 200)
ADABOOST_DEPTHS = (2, 5)
ADABOOST_RATES = (0.1, 0.25, 0.5)
GRADIENT_DEPTH = 5
GRADIENT_LOSSES = {"log": ("none", "balanced"), "cross_entropy": ("none",)}
GRADIENT_RATES = (0.01, 0.05, 0.1, 0.5)
GRADIENT_PENALTIES = (1, 5, 9, 13)
GRADIENT_FEATURE_SHARES = (0.5, 0.75)
NETS = (
    NeuralNet((100, 50, 25, 10), dropout=0.2),
    NeuralNet((100, 50, 10)),
    NeuralNet((20, 20, 10, 10), dropout=0.2),
    NeuralNet((20, 10, 10)),
    NeuralNet((20, 20, 10, 10), leaky=True, dropout=0.2),
    NeuralNet((20, 10, 10), leaky=True),
)
NEIGHBOUR_COUNTS = (3, 5, 7)


def adaboost() -> Candidates:
    return {
        f"adaboost/{depth}/{rate}/{n_trees}": AdaBoost(n_trees, depth, rate)
        for depth, rate, n_trees in product(
            ADABOOST_DEPTHS, ADABOOST_RATES, TREE_COUNTS
        )
    }


def gradient() -> Candidates:
    """Return the gradient boosting grid.

    Cross entropy equals log loss on 0/1 labels, so candidates that differ only in the loss name
    compare equal and are fitted once.
    """
    param_grid = (
        GRADIENT_RATES,
        GRADIENT_PENALTIES,
        GRADIENT_FEATURE_SHARES,
        TREE_COUNTS,
    )
    return {
        f"gradient/{loss}/{rate}/{l2}/{feature_share}/{n_trees}/{weighting}": GradientBoosting(
            n_trees,
            GRADIENT_DEPTH,
            rate,
            l2,
            feature_share,
            balanced=weighting == "balanced",
        )
        for loss, class_weights in GRADIENT_LOSSES.items()
        for rate, l2, feature_share, n_trees, weighting in product(
            *param_grid, class_weights
        )
    }


def nets() -> Candidates:
    return {"-".join(map(str, net.hidden)) + "-leaky" * net.leaky: net for net in NETS}


def net_neighbours() -> Candidates:
    return {
        f"{name}/knn{k}": EmbeddingNeighbours(net, k)
        for (name, net), k in product(nets().items(), NEIGHBOUR_COUNTS)
    }


def baselines() -> Candidates:
    return {
        "naive_bayes": NaiveBayes(),
        "random_forest": RandomForest(),
        "gradient": GradientBoosting(),
    }


def ensembles() -> Candidates:
    """Return a deep-tree baseline and three ensembles that stack boosted trees on other models."""
    net = NeuralNet()
    return {
        "deep": GradientBoosting(depth=10),
        "embedding": OnEmbedding(net),
        "augmented": Stack((net,), GradientBoosting(), keep_features=True),
        "stack": Stack((net, NaiveBayes(), RandomForest())),
    }


FAMILIES: dict[str, Callable[[], Candidates]] = {
    family.__name__: family
    for family in (adaboost, gradient, nets, net_neighbours, baselines, ensembles)
}


def candidates_of(families: Families) -> Candidates:
    """Return the candidates of the named families in order, or a copy of a custom learner mapping."""
    if not families:
        raise ValueError("there are no candidates to choose from")
    if isinstance(families, Mapping):
        return dict(families)
    unknown = [family for family in families if family not in FAMILIES]
    if unknown:
        raise ValueError(f"unknown families {unknown}; choose from {list(FAMILIES)}")
    return {
        name: learner
        for family in families
        for name, learner in FAMILIES[family]().items()
    }
