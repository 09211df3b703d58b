"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A *bag* is a non-empty row of feature vectors, and only bags have labels. Each instance is encoded,
then a tanh branch (``detector``) and a sigmoid branch (``gate``) determine its attention weight
within the bag. The attention-weighted mean of the encodings is used to score the bag.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import Ragged


@dataclass(frozen=True)
class TrainingSettings:
    """Layer sizes and hyperparameters for training with Adam on random mini-batches of bags."""

    encoding_size: int = 24
    attention_size: int = 12
    steps: int = 800
    bags_per_step: int = 48
    learning_rate: float = 0.01
    weight_decay: float = 2e-4


class Activations(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``logits`` are per bag; the rest are per instance."""

    encoded: np.ndarray
    detected: np.ndarray
    gated: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


class GatedAttention(NamedTuple):
    """The weights of the network, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    detector: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    scorer: np.ndarray
    scorer_bias: np.ndarray

    @classmethod
    def initial(cls, num_features: int, settings: TrainingSettings) -> "GatedAttention":
        """Initialise the network with small random weights from a fixed seed."""
        rng = np.random.default_rng(0)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        encoding_size = settings.encoding_size
        attention_size = settings.attention_size
        return cls(
            encoder=init_weights(num_features, encoding_size),
            encoder_bias=np.zeros(encoding_size),
            detector=init_weights(encoding_size, attention_size),
            gate=init_weights(encoding_size, attention_size),
            focus=init_weights(attention_size),
            scorer=init_weights(encoding_size),
            scorer_bias=np.zeros(1),
        )

    def forward(self, bags: Ragged) -> Activations:
        """Run the forward pass on a batch of bags."""
        encoded = np.tanh(bags.values @ self.encoder + self.encoder_bias)
        detected = np.tanh(encoded @ self.detector)
        gated = sigmoid(encoded @ self.gate)
        # Both factors are bounded, so this exponential cannot overflow.
        exp_scores = np.exp((detected * gated) @ self.focus)
        attention = exp_scores / np.repeat(
            bags.holding(exp_scores).sums(), bags.lengths
        )
        pooled = bags.holding(attention[:, None] * encoded).sums()
        logits = pooled @ self.scorer + self.scorer_bias
        return Activations(encoded, detected, gated, attention, pooled, logits)

    def gradients(self, bags: Ragged, labels: np.ndarray) -> "GatedAttention":
        """Compute the gradients of the mean log loss by backpropagation."""
        encoded, detected, gated, attention, pooled, logits = self.forward(bags)
        bag_indices = bags.owners()
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        weighted_grad = grad_logits[bag_indices] * attention
        grad_scores = weighted_grad * ((encoded - pooled[bag_indices]) @ self.scorer)
        grad_product = np.outer(grad_scores, self.focus)
        grad_detector = grad_product * gated * (1 - detected**2)
        grad_gate = grad_product * detected * gated * (1 - gated)
        grad_encoded = np.outer(weighted_grad, self.scorer)
        grad_encoded += grad_detector @ self.detector.T + grad_gate @ self.gate.T
        grad_encoder = grad_encoded * (1 - encoded**2)
        return GatedAttention(
            encoder=bags.values.T @ grad_encoder,
            encoder_bias=grad_encoder.sum(axis=0),
            detector=encoded.T @ grad_detector,
            gate=encoded.T @ grad_gate,
            focus=grad_scores @ (detected * gated),
            scorer=grad_logits @ pooled,
            scorer_bias=grad_logits.sum(keepdims=True),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def train(
    bags: Ragged, labels: np.ndarray, settings: TrainingSettings
) -> GatedAttention:
    """Fit the network to bags labelled 0 or 1. Training is deterministic."""
    network = GatedAttention.initial(bags.values.shape[1], settings)
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    rng = np.random.default_rng(1)
    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(len(bags), size=settings.bags_per_step)
        gradients = network.gradients(bags.take(batch_indices), labels[batch_indices])
        bias_correction = np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        step_size = (
            settings.learning_rate * bias_correction * (1 - step / (settings.steps + 1))
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            gradient = gradient + settings.weight_decay * weights
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
