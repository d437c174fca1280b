"""A small convolutional network over byte windows (based on Kim, EMNLP 2014), trained with Adam in NumPy."""

import numpy as np

PAD_BYTE = ord(" ")
FILTER_WIDTHS = (2, 3, 4)
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
WINDOWS_PER_BATCH = 64

_EMBEDDING_SIZE = 8
_LEARNING_RATE = 0.02
_TRUNCATED_FRACTION = 0.3


class ByteCnn:
    """Classifier with byte embeddings, convolution filters of several widths, global max pooling and a softmax.

    All filters share one matrix, with the narrower ones zero-padded, so a single multiplication applies them all.
    """

    def __init__(self, num_classes: int, filters_per_width: int, seed: int):
        self._random = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, filters_per_width)
        self._in_use = (
            np.arange(MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None]
            < widths * _EMBEDDING_SIZE
        )
        initial_weights = {
            "embeddings": self._random.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
            "filters": self._random.normal(0, 0.2, self._in_use.shape) * self._in_use,
            "filter_bias": np.zeros(len(widths)),
            "output": self._random.normal(0, 0.1, (len(widths), num_classes)),
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each byte window, in batches sized to fit the CPU cache."""
        pooled = np.empty(
            (len(windows), self._in_use.shape[1]), self.weights["filters"].dtype
        )
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            pooled[batch] = self._convolve(_extract_byte_ngrams(windows[batch])).max(
                axis=0
            )
        return self._classify(pooled)[1]

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Train on class-balanced mini-batches, randomly truncating some windows to simulate short texts."""
        label_order = np.argsort(labels, kind="stable")
        class_counts = np.bincount(labels)
        first_moments, second_moments = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_labels = self._random.integers(
                len(class_counts), size=WINDOWS_PER_BATCH
            )
            batch_indices = label_order[
                np.cumsum(class_counts)[batch_labels]
                - 1
                - self._random.integers(class_counts[batch_labels])
            ]
            lengths = (
                MAX_FILTER_WIDTH
                + self._random.random((WINDOWS_PER_BATCH, 1))
                * windows.shape[1]
                / _TRUNCATED_FRACTION
            )
            batch = np.where(
                np.arange(windows.shape[1]) < lengths, windows[batch_indices], PAD_BYTE
            )
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(batch, batch_labels).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss. They flow only to the n-grams selected by max pooling."""
        ngrams = _extract_byte_ngrams(windows)
        rows = np.arange(len(windows))
        feature_maps = self._convolve(ngrams)
        features, logit_grad = self._classify(feature_maps.max(axis=0))
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)
        feature_grad = logit_grad @ self.weights["output"].T * (features > 0)
        argmax_ngrams = ngrams[feature_maps.argmax(axis=0), rows[:, None]]
        conv_inputs = self.weights["embeddings"][argmax_ngrams].reshape(
            *feature_grad.shape, -1
        )
        conv_input_grad = feature_grad[:, :, None] * self.weights["filters"].T
        embedding_grad = np.zeros_like(self.weights["embeddings"])
        np.add.at(
            embedding_grad,
            argmax_ngrams.ravel(),
            conv_input_grad.reshape(-1, _EMBEDDING_SIZE),
        )
        return {
            "embeddings": embedding_grad,
            "filters": np.einsum("wfi,wf->if", conv_inputs, feature_grad)
            * self._in_use,
            "filter_bias": feature_grad.sum(axis=0),
            "output": features.T @ logit_grad,
            "output_bias": logit_grad.sum(axis=0),
        }

    def _convolve(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the feature maps, with shape (position, window, filter)."""
        embedded = (
            self.weights["embeddings"]
            .take(ngrams, axis=0)
            .reshape(-1, MAX_FILTER_WIDTH * _EMBEDDING_SIZE)
        )
        return (embedded @ self.weights["filters"]).reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _extract_byte_ngrams(windows: np.ndarray) -> np.ndarray:
    """Return sliding byte n-grams, with shape (position, window, MAX_FILTER_WIDTH)."""
    return np.lib.stride_tricks.sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0)
