"""A two-layer neural network calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
NUM_STEPS = 1500
BATCH_SIZE = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.001
# Every nth row is held out from training to fit the temperature.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.1, 10, 201)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _add_bias_column(values: np.ndarray) -> np.ndarray:
    return np.pad(values, ((0, 0), (0, 1)), constant_values=1)


@dataclass(frozen=True)
class Network:
    """Feature standardisation statistics, layer weights (including biases) and a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        inputs = _add_bias_column((features - self.mean) / self.scale)
        return _add_bias_column(np.tanh(inputs @ self.hidden)) @ self.output

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probabilities of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def _train_with_adam(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Minimise the cross-entropy with Adam."""
    rng = np.random.default_rng(seed)
    input_dim = features.shape[1] + 1
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    inputs = _add_bias_column((features - mean) / scale)
    hidden = rng.normal(0, input_dim**-0.5, (input_dim, HIDDEN_UNITS))
    output = np.zeros(HIDDEN_UNITS + 1)
    moments = [
        (np.zeros_like(layer), np.zeros_like(layer)) for layer in (hidden, output)
    ]
    for step in range(1, NUM_STEPS + 1):
        batch_idx = rng.integers(len(labels), size=BATCH_SIZE)
        activations = np.tanh(inputs[batch_idx] @ hidden)
        error = (
            _sigmoid(activations @ output[:-1] + output[-1]) - labels[batch_idx]
        ) / BATCH_SIZE
        gradients = (
            inputs[batch_idx].T @ (np.outer(error, output[:-1]) * (1 - activations**2)),
            np.append(activations.T @ error, error.sum()),
        )
        lr = (
            LEARNING_RATE
            * (1 - step / NUM_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for layer, gradient, (moment1, moment2) in zip(
            (hidden, output), gradients, moments
        ):
            gradient += WEIGHT_DECAY * layer
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.001 * (gradient**2 - moment2)
            layer -= lr * moment1 / (np.sqrt(moment2) + 1e-8)
    return Network(mean, scale, hidden, output)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises cross-entropy. Platt's soft targets keep it above 0."""
    n_pos = labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))
    scaled = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train and calibrate on pre-shuffled rows. With no rows, the network always predicts 0.5."""
    dim = features.shape[1]
    if not len(labels):
        return Network(np.zeros(dim), np.ones(dim), np.zeros((dim + 1, 1)), np.zeros(2))
    is_holdout = np.arange(1, len(labels) + 1) % CALIBRATION_STRIDE == 0
    network = _train_with_adam(features[~is_holdout], labels[~is_holdout], seed)
    if not is_holdout.any():
        return network
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)
