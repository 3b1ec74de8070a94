"""Feed-forward neural networks, trained with full-batch gradient descent.

Each pass sums the training gradient and the validation loss, then takes one step with layer-wise
gradient normalisation (Ginsburg et al. 2019). Dropout masks and the validation split are derived
from hashes of the row keys, so the fitted network does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import functions as F

from wardlens.functions.sampling import random_key
from wardlens.functions.sparse import SparseRows
from wardlens.learn.base import Learner, Model, per_row, sigmoid
from wardlens.learn.passes import ROW_HASH_SEED, Block, State, Step, run_passes
from wardlens.operators.labels import count_classes
from wardlens.operators.matrix import Matrix
from wardlens.operators.numbering import add_row_numbers

LEAKY_SLOPE = 0.01
MIN_IMPROVEMENT = 1e-5
MOMENTUM = 0.7
BATCH_NORM_MOMENTUM = 0.9
# Input weights start small, so that rare features add little noise.
INPUT_WEIGHT_SCALE = 0.25
# Batch size for matrix multiplications. It does not affect the result.
FORWARD_BATCH_ROWS = 4096


@dataclass(frozen=True)
class NeuralNet(Learner):
    """A network of ``hidden`` ReLU layers, the first optionally leaky, and a two-class softmax.

    ``dropout`` applies before the last hidden layer, in training only. A stratified
    ``validation_share`` of the rows is held out for early stopping: training ends after
    ``patience`` passes without improvement in validation loss, and the best weights are kept.
    """

    hidden: tuple[int, ...] = (100, 50, 10)
    leaky: bool = False
    dropout: float = 0.0
    learning_rate: float = 0.1
    validation_share: float = 0.3
    patience: int = 10
    max_passes: int = 1000
    seed: int = 0

    @staticmethod
    def fit_together(
        learners: Sequence[NeuralNet], matrix: Matrix, fitted: Mapping[Learner, Model]
    ) -> list[Model]:
        class_counts = count_classes(matrix.rows)
        feature_ids = matrix.entries().distinct().toArrow()["feature_id"].to_numpy()
        fractions = {net.validation_share for net in learners}
        thresholds = {
            frac: _compute_validation_thresholds(matrix, class_counts, frac)
            for frac in fractions
        }
        initial_models = (
            _initialize_model(net, matrix.width, np.sort(feature_ids), class_counts)
            for net in learners
        )
        fits = [
            _NetFit(net, next(initial_models), thresholds[net.validation_share])
            for net in learners
        ]
        return run_passes(matrix, fits)


@dataclass(frozen=True, eq=False)
class NetModel(Model):
    weights: list[np.ndarray]
    biases: list[np.ndarray]
    first_slope: float

    def score(self, matrix: Matrix, column: str = "score") -> Matrix:
        return matrix.with_column(column, per_row(matrix, self.outputs)[0])

    @staticmethod
    def score_together(
        models: Sequence[NetModel], matrix: Matrix, column: str
    ) -> Matrix:
        """Score all models in one UDF, so a task does not start a Python worker per model."""

        def predict(rows: SparseRows) -> np.ndarray:
            return np.column_stack([model.outputs(rows)[:, 0] for model in models])

        return matrix.with_column(column, per_row(matrix, predict))

    def embed(self, matrix: Matrix, score_column: str = "net_score") -> Matrix:
        """Add the last hidden layer's activations as ``embedding``, and the network's score."""
        outputs = matrix.with_column("embedding", per_row(matrix, self.outputs))
        scored = outputs.with_column(score_column, F.col("embedding")[0])
        return scored.with_column(
            "embedding", F.slice("embedding", 2, self.embedding_width)
        )

    @property
    def embedding_width(self) -> int:
        return len(self.weights[-1])

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.weights, *self.biases]

    def with_parameters(self, parameters: list[np.ndarray]) -> NetModel:
        n_layers = len(self.weights)
        return replace(
            self, weights=parameters[:n_layers], biases=parameters[n_layers:]
        )

    def outputs(self, rows: SparseRows) -> np.ndarray:
        """Return each row's probability of label 1, followed by its embedding."""
        embeddings = np.empty((len(rows), self.embedding_width))
        for start in range(0, len(rows), FORWARD_BATCH_ROWS):
            batch = np.arange(start, min(start + FORWARD_BATCH_ROWS, len(rows)))
            # The low-order bits of a matrix product depend on the other rows in the batch. Round
            # to float32 so that identical rows get identical results.
            activations = self.hidden_layers(rows.take(batch))[-1]
            embeddings[batch] = np.float32(
                np.minimum(activations, np.finfo(np.float32).max)
            )
        weight_diff = np.diff(self.weights[-1]).ravel()
        bias_diff = np.diff(self.biases[-1])
        return np.column_stack(
            [sigmoid((embeddings * weight_diff).sum(axis=1) + bias_diff), embeddings]
        )

    def hidden_layers(
        self, inputs: SparseRows, dropout_mask: np.ndarray | float = 1.0
    ) -> list:
        """Return the inputs and hidden activations, with dropout before the last hidden layer."""
        layers = [inputs]
        for depth, (weights, bias) in enumerate(zip(self.weights[:-1], self.biases)):
            if 0 < depth == len(self.weights) - 2:
                layers[-1] = layers[-1] * dropout_mask
            pre_activation = (
                layers[-1] @ weights if depth else inputs.times(weights)
            ) + bias
            floor = (
                pre_activation * self.first_slope
                if self.first_slope and depth == 0
                else 0
            )
            layers.append(np.maximum(pre_activation, floor))
        return layers


@dataclass(frozen=True)
class _GradientStep(Step):
    """Aggregates one flat vector: the validation loss, followed by every parameter's gradient."""

    net: NeuralNet
    model: NetModel
    validation_limits: tuple[int, int]
    number: int

    @property
    def n_bytes(self) -> int:
        return 8 * (1 + sum(array.size for array in self.model.parameters))

    def measure(self, block: Block, state: State) -> np.ndarray:
        sums = np.zeros(1 + sum(array.size for array in self.model.parameters))
        _, gradient = self.conclude(sums)
        is_validation = block.draws.view(np.int64) < np.take(
            self.validation_limits, block.labels
        )
        validation = np.flatnonzero(is_validation)
        training = np.flatnonzero(~is_validation)
        predicted = self.model.outputs(block.inputs.take(validation))[:, 0]
        likelihoods = np.where(block.labels[validation] == 1, predicted, 1 - predicted)
        sums[0] = -np.log(likelihoods + 1e-15).sum()
        for start in range(0, len(training), FORWARD_BATCH_ROWS):
            self._back_propagate(
                block, training[start : start + FORWARD_BATCH_ROWS], gradient
            )
        return sums

    def conclude(self, sums: np.ndarray) -> tuple[float, NetModel]:
        """Return the validation loss and the gradient, as views shaped like the parameters."""
        parameters = self.model.parameters
        _, *flat_grads, _ = np.split(
            sums, np.cumsum([1, *(array.size for array in parameters)])
        )
        grads = [
            grad.reshape(array.shape) for grad, array in zip(flat_grads, parameters)
        ]
        return sums[0], self.model.with_parameters(grads)

    def _back_propagate(
        self, block: Block, batch: np.ndarray, gradient: NetModel
    ) -> None:
        """Accumulate a batch's gradient, touching only the input columns present in the batch."""
        model = self.model
        dropout_mask = self._kept(block.draws[batch])
        layers = model.hidden_layers(block.inputs.take(batch), dropout_mask)
        logits = layers[-1] @ model.weights[-1] + model.biases[-1]
        error = sigmoid(logits[:, 1] - logits[:, 0]) - block.labels[batch]
        delta = np.column_stack([-error, error])
        for depth in reversed(range(1, len(layers))):
            gradient.weights[depth] += layers[depth].T @ delta
            gradient.biases[depth] += delta.sum(axis=0)
            slope = model.first_slope if depth == 1 else 0
            active = layers[depth] > 0
            delta = delta @ model.weights[depth].T
            delta *= np.where(active, 1, slope) if slope else active
            if depth == len(layers) - 2:
                delta *= dropout_mask
        layers[0].add_transposed_times(delta, gradient.weights[0])
        gradient.biases[0] += delta.sum(axis=0)

    def _kept(self, row_hashes: np.ndarray) -> np.ndarray | float:
        """Return this pass's inverted dropout mask, with one factor per row and unit."""
        if not self.net.dropout or len(self.net.hidden) < 2:
            return 1.0
        rng = np.random.default_rng([self.net.seed, self.number])
        hash_multipliers = (
            rng.integers(2**64, size=self.net.hidden[-2], dtype=np.uint64) | 1
        )
        return (
            np.outer(row_hashes, hash_multipliers) / 2.0**64 >= self.net.dropout
        ) / (1 - self.net.dropout)


class _NetFit:
    def __init__(
        self, net: NeuralNet, initial: NetModel, validation_limits: tuple[int, int]
    ):
        self.net = net
        self.validation_limits = validation_limits
        self.current = self.best = initial
        self.best_loss = np.inf
        self.n_passes = self.best_pass = 0
        self.velocities = [0.0] * len(initial.parameters)
        self.squared_norms = np.zeros(len(initial.weights))

    def step(self, iteration: int) -> _GradientStep | None:
        stop_early = self.n_passes - self.best_pass >= self.net.patience
        if stop_early or self.n_passes >= self.net.max_passes:
            return None
        return _GradientStep(self.net, self.current, self.validation_limits, iteration)

    def apply(self, step_result: tuple[float, NetModel]) -> None:
        loss, gradient = step_result
        self.n_passes += 1
        # Without validation rows the loss is always 0, so the latest weights count as the best.
        if loss <= self.best_loss * (1 - MIN_IMPROVEMENT):
            self.best, self.best_loss, self.best_pass = (
                self.current,
                loss,
                self.n_passes,
            )
        squared_norms = np.reshape(
            [np.vdot(grad, grad) for grad in gradient.parameters], (2, -1)
        ).sum(0)
        self.squared_norms += (1 - BATCH_NORM_MOMENTUM) * (
            squared_norms - self.squared_norms
        )
        norms = (
            np.sqrt(self.squared_norms / (1 - BATCH_NORM_MOMENTUM**self.n_passes))
            + 1e-12
        )
        momentum_terms = zip(self.velocities, gradient.parameters, np.tile(norms, 2))
        self.velocities = [
            MOMENTUM * velocity + grad / norm for velocity, grad, norm in momentum_terms
        ]
        param_velocities = zip(self.current.parameters, self.velocities)
        updated_params = [
            array - self.net.learning_rate * velocity
            for array, velocity in param_velocities
        ]
        self.current = self.current.with_parameters(updated_params)

    def result(self) -> NetModel:
        return self.best.with_parameters(
            [np.float32(array) for array in self.best.parameters]
        )


def _initialize_model(
    net: NeuralNet, width: int, feature_ids: np.ndarray, class_counts: tuple[int, int]
) -> NetModel:
    """Build a model with He-initialised weights and output biases set from the class priors.

    Features absent from the training data keep zero weights, so they are ignored when scoring.
    """
    rng = np.random.default_rng(net.seed)
    widths = (len(feature_ids), *net.hidden, 2)
    weights = [
        np.float32(rng.normal(0, np.sqrt(2 / max(n_in, 1)), (n_in, n_out)))
        for n_in, n_out in zip(widths, widths[1:])
    ]
    input_weights = np.zeros((width, widths[1]), np.float32)
    input_weights[feature_ids] = INPUT_WEIGHT_SCALE * weights[0]
    biases = [np.full(n_units, 0.1, np.float32) for n_units in net.hidden]
    log_priors = np.log(np.float32(class_counts) + 1)
    return NetModel(
        [input_weights, *weights[1:]], [*biases, log_priors], LEAKY_SLOPE * net.leaky
    )


def _compute_validation_thresholds(
    matrix: Matrix, class_counts: tuple[int, int], fraction: float
) -> tuple[int, int]:
    """Return, for each class, the row hash below which exactly ``fraction`` of its rows fall."""
    hashes_df = matrix.rows.select(
        "label", random_key(matrix.keys, ROW_HASH_SEED).alias("draw")
    )
    ranked_df, _ = add_row_numbers(hashes_df, ["label", "draw"], "rank")
    cutoff_ranks = [
        start + min(round(fraction * n), n - 1)
        for start, n in zip((0, class_counts[0]), class_counts)
        if n
    ]
    thresholds = dict(
        ranked_df.where(F.col("rank").isin(cutoff_ranks)).drop("rank").collect()
    )
    return thresholds.get(0, 0), thresholds.get(1, 0)
