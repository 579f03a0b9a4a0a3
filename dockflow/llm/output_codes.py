"""Error-correcting output codes with loss-weighted decoding (Escalera, Pujol and Radeva, 2010).

Each class has a codeword of +1 and -1 values, and one binary classifier predicts each bit. The
codewords differ in many bits, so the correct one remains nearest despite a few classifier errors.
"""

from dataclasses import dataclass, replace

import numpy as np

RANDOM_CODES = 32
TEMPERATURES = np.geomspace(0.01, 10, 61)
# L2 penalty on each bit's scale and bias, relative to sample weights that sum to 1.
RIDGE = 1e-3


def least_distance(codewords: np.ndarray) -> int:
    """Return the minimum pairwise Hamming distance of two or more codewords."""
    distances = (codewords.shape[1] - codewords @ codewords.T) // 2
    return int(distances[np.triu_indices(len(codewords), 1)].min())


def make_codewords(n_classes: int, max_bits: int) -> np.ndarray:
    """Build an exhaustive code if it fits ``max_bits``, else pick the best random balanced code."""
    if 2 ** (n_classes - 1) - 1 <= max_bits:
        split_masks = np.arange(1, 2 ** max(n_classes - 1, 0))
        return 2.0 * (split_masks >> np.arange(n_classes)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced = np.tile(2.0 * (np.arange(n_classes)[:, None] % 2) - 1, max_bits)
    best = max(
        (rng.permuted(balanced, axis=0) for _ in range(RANDOM_CODES)),
        key=least_distance,
    )
    if not least_distance(best):
        raise ValueError(
            f"{max_bits} bits are too few to tell {n_classes} classes apart"
        )
    return best


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Decoder:
    """Decodes classifier outputs (one column per bit, then a bias multiplier) into classes.

    ``trust`` holds the weight of each bit in each class's distance.
    """

    codewords: np.ndarray
    scale: np.ndarray
    bias: np.ndarray
    trust: np.ndarray
    temperature: float = 1.0

    def margins(self, outputs: np.ndarray) -> np.ndarray:
        """Return each bit's margin, clipped to [-1, 1] so that no single classifier dominates."""
        return np.clip(
            outputs[:, :-1] * self.scale + outputs[:, -1:] * self.bias, -1, 1
        )

    def distances(self, outputs: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of the margins against each class's codeword."""
        margins = self.margins(outputs)
        is_positive = self.codewords > 0
        pos_weights = (self.trust * is_positive).T
        neg_weights = (self.trust * ~is_positive).T
        return np.exp(-margins) @ pos_weights + np.exp(margins) @ neg_weights

    def probabilities(self, outputs: np.ndarray) -> np.ndarray:
        """Return the class probabilities; the nearest codeword has the highest."""
        return np.exp(_log_softmax(-self.distances(outputs) / self.temperature))


def fit_decoder(
    codewords: np.ndarray, outputs: np.ndarray, labels: np.ndarray
) -> Decoder:
    """Fit a decoder with balanced class weights. The examples must cover every class.

    Each bit is scaled to its targets by least squares, and weighted for each class by its accuracy
    on that class's examples.
    """
    class_counts = np.bincount(labels, minlength=len(codewords))
    targets = codewords[labels]
    sample_weights = 1 / (class_counts[labels] * len(codewords))
    coefs = np.zeros((2, codewords.shape[1]))
    for bit, target in enumerate(targets.T):
        inputs = outputs[:, [bit, -1]]
        weighted = inputs.T * sample_weights
        coefs[:, bit] = np.linalg.solve(
            weighted @ inputs + RIDGE * np.eye(2), weighted @ target
        )
    decoder = Decoder(codewords, *coefs, trust=np.ones_like(codewords))

    correct_counts = np.full(codewords.shape, 0.5)
    np.add.at(correct_counts, labels, decoder.margins(outputs) * targets > 0)
    decoder = replace(
        decoder, trust=correct_counts / correct_counts.sum(axis=1, keepdims=True)
    )
    distances = decoder.distances(outputs)
    smoothing = 1 / (class_counts[labels] + 2)

    def cross_entropy(temperature: float) -> float:
        """Compute the loss with Platt's soft targets to avoid overconfidence on separable data."""
        log_p = _log_softmax(-distances / temperature)
        label_log_p = log_p[np.arange(len(labels)), labels]
        return -sample_weights @ (
            (1 - smoothing) * label_log_p + smoothing * log_p.mean(axis=1)
        )

    return replace(decoder, temperature=float(min(TEMPERATURES, key=cross_entropy)))
