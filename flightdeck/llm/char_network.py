"""A small character convolutional network in numpy: tells windows of text apart.

Characters and a mark for those inside the finding are embedded, one layer of
filters slides over the window, each filter keeps its strongest response, and a
logistic unit weighs them. Small enough to train on Spark's driver in seconds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BEFORE, INSIDE, AFTER = 24, 40, 8
WIDTH = 5
FILTERS = 24
EMBEDDING = 8


def encode_window(text: str, start: int, end: int) -> np.ndarray:
    """Character codes of a finding and its surroundings, in places of fixed meaning.

    Findings longer than the window show their first and last characters.
    Printable ASCII has its own codes, everything else shares one; 0 is no character.
    """
    inside = text[start:end]
    if len(inside) > INSIDE:
        inside = inside[: INSIDE // 2] + inside[-(INSIDE // 2) :]
    window = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + inside.ljust(INSIDE, "\0") + text[end : end + AFTER].ljust(AFTER, "\0")
    codes = np.frombuffer(window.encode("utf-32-le"), np.uint32)
    return np.where(codes == 0, 0, np.where((codes >= 32) & (codes < 127), codes - 30, 1)).astype(np.uint8)


@dataclass
class CharNetwork:
    """Weights of a trained network, the calibration of its scores, and its threshold."""

    weights: list[np.ndarray]
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def _forward(self, codes: np.ndarray):
        embedding, filters, filter_bias, out, out_bias = self.weights
        inside = np.zeros((len(codes), codes.shape[1], 1), np.float32)
        inside[:, BEFORE : BEFORE + INSIDE] = 1
        signal = np.concatenate([embedding[codes], inside], axis=2)
        places = signal.shape[1] - WIDTH + 1
        patches = np.concatenate([signal[:, k : k + places] for k in range(WIDTH)], axis=2)
        responses = patches @ filters + filter_bias
        strongest = responses.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(responses, strongest[:, None], 1)[:, 0], 0)
        return patches, strongest, pooled, pooled @ out + out_bias[0]

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability of each window, in blocks of bounded memory."""
        scores = [self._forward(codes[at : at + 512])[3] for at in range(0, len(codes), 512)]
        scores = np.concatenate(scores) if scores else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.shift, -30, 30)))


def _initial(random: np.random.Generator) -> CharNetwork:
    channels = (EMBEDDING + 1) * WIDTH
    return CharNetwork([
        random.normal(0, 0.3, (97, EMBEDDING)).astype(np.float32),
        random.normal(0, channels**-0.5, (channels, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        random.normal(0, FILTERS**-0.5, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    ])


def _gradients(network: CharNetwork, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    embedding, filters, _, out, _ = network.weights
    patches, strongest, pooled, scores = network._forward(codes)
    error = ((1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels) / len(codes)).astype(np.float32)
    through = error[:, None] * out * (pooled > 0)
    chosen = np.take_along_axis(patches, strongest[:, :, None], 1)
    to_patches = through[:, :, None] * filters.T[None]
    to_embedding = np.zeros_like(embedding)
    for k in range(WIDTH):
        part = to_patches[:, :, k * (EMBEDDING + 1) : k * (EMBEDDING + 1) + EMBEDDING]
        np.add.at(to_embedding, np.take_along_axis(codes, strongest + k, 1), part)
    return [to_embedding, np.einsum("nfc,nf->cf", chosen, through), through.sum(axis=0), pooled.T @ error, error.sum(keepdims=True)]


def train(codes: np.ndarray, labels: np.ndarray, recall: float, epochs: int = 12, seed: int = 5) -> CharNetwork:
    """Train on two thirds of the windows; calibrate and set the threshold on the rest.

    A window counts as found where it is more likely positive than not, or
    from a lower probability if finding the share ``recall`` of the held-out positive windows takes that.
    """
    random = np.random.default_rng(seed)
    order = random.permutation(len(codes))
    held, used = order[: len(codes) // 3], order[len(codes) // 3 :]
    network = _initial(random)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(used), max(1, len(used) // 64)):
            step += 1
            for weight, (mean, square), slope in zip(network.weights, moments, _gradients(network, codes[batch], labels[batch])):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weight -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    scores, truth = network._forward(codes[held])[3], labels[held]
    for _ in range(200):
        wrong = 1 / (1 + np.exp(-np.clip(network.slope * scores + network.shift, -30, 30))) - truth
        network.slope = max(0.05, network.slope - 0.1 * float((wrong * scores).mean()))
        network.shift -= 0.1 * float(wrong.mean())
    found = np.sort(network.probabilities(codes[held][truth == 1]))
    if len(found):
        network.threshold = min(0.5, float(found[int((1 - recall) * len(found))]))
    return network
