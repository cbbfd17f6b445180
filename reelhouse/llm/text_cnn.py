"""A small NumPy text CNN over hashed word embeddings (Kim, 2014).

Each word is hashed both in full and by its byte prefixes, so inflected forms share the weights of
their stem. Embeddings have two channels. The static channel holds each hash's log-count ratio
between the classes; without it, max pooling would initially route gradients to arbitrary words.
The trainable channel is learned jointly with the filters.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reelhouse.llm.arrays import lengths_to_offsets, concat_ranges, unpack_binary
from reelhouse.llm.numerics import sigmoid
from reelhouse.llm.words import ALPHANUMERIC, hash_strings, splitmix64, split_words

STEM_BYTES = (3, 4, 5, 6, 7, 8)
_HASHES_PER_WORD = 1 + len(STEM_BYTES)


@dataclass(frozen=True)
class NetworkSettings:
    buckets: int = 1 << 18
    """Number of hash buckets (embedding rows) for full words, and again for each stem length."""
    learned_dimensions: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    texts_per_step: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.5
    weight_decay: float = 1e-3
    smoothing: float = 10.0
    """Pseudo-count added to every hash, split between the classes by the overall positive rate."""
    seed: int = 0


def _embedding_indices(vocabulary: pa.Array, buckets: int) -> np.ndarray:
    """Return the embedding table indices of each word and its stems."""
    data, offsets = unpack_binary(vocabulary)
    prefix_bytes = sliding_window_view(np.pad(data, (0, 8)), 8)[offsets[:-1]]
    prefixes = prefix_bytes.view("<u8")[:, 0]
    lengths = np.diff(offsets)
    hashes = [hash_strings(vocabulary.to_numpy(zero_copy_only=False))]
    for size in STEM_BYTES:
        hashes.append(
            splitmix64(
                prefixes << (64 - 8 * np.minimum(lengths, size)).astype(np.uint64)
            )
        )
    indices = [
        (h % buckets).astype(np.int32) + i * buckets for i, h in enumerate(hashes)
    ]
    return np.stack(indices, axis=1)


@dataclass
class TextNetwork:
    """Binary classifier that predicts P(label = 1) for each text, independently of its batch."""

    settings: NetworkSettings
    ratios: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    """One array per filter width, with shape (width, filters, embedding dimensions)."""
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the network with compression, since most rows of its tables are zero."""
        arrays = {
            f"filters_{index}": kernel for index, kernel in enumerate(self.filters)
        }
        arrays |= {
            name: value for name, value in vars(self).items() if hasattr(value, "shape")
        }
        np.savez_compressed(
            buffer := BytesIO(), settings=json.dumps(asdict(self.settings)), **arrays
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> TextNetwork:
        arrays = dict(np.load(BytesIO(data)))
        settings = NetworkSettings(**json.loads(arrays.pop("settings").item()))
        filters = [
            arrays.pop(f"filters_{index}") for index in range(len(settings.widths))
        ]
        return cls(settings, filters=filters, **arrays)

    def predict(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts, ALPHANUMERIC)
        indices = _embedding_indices(words.vocabulary, self.settings.buckets)
        vectors = self.embed(indices, self.ratios[indices]).take(words.codes, axis=0)
        return self.classify(self.pool(vectors, words.counts))[1]

    def embed(self, indices: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        learned = sum(self.embeddings.take(column, axis=0) for column in indices.T)
        return np.hstack([ratios, learned], dtype=np.float32)

    def line_up(self, vectors: np.ndarray, lengths: np.ndarray):
        """Pack texts into one sequence, zero-padded so that no filter spans two texts.

        Returns the sequence, the offsets of each text's filter positions, and each word's position.
        """
        padding = max(self.settings.widths)
        offsets = lengths_to_offsets(lengths + padding)
        positions = concat_ranges(offsets[:-1] + padding, lengths)
        packed = np.zeros((offsets[-1] + padding, vectors.shape[1]), np.float32)
        packed[positions] = vectors
        return packed, offsets, positions

    def convolve(self, packed: np.ndarray, kernel: np.ndarray) -> np.ndarray:
        n_positions = len(packed) - max(self.settings.widths)
        feature_maps = kernel[0] @ packed[:n_positions].T
        for shift in range(1, len(kernel)):
            feature_maps += kernel[shift] @ packed[shift : shift + n_positions].T
        return feature_maps

    def pool(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Convolve and max-pool the word vectors, returning one value per text and filter."""
        packed, offsets, _ = self.line_up(vectors, lengths)
        feature_maps = (self.convolve(packed, kernel) for kernel in self.filters)
        return np.vstack(
            [np.maximum.reduceat(x, offsets[:-1], axis=1) for x in feature_maps]
        ).T

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the predicted probabilities."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, sigmoid(
            (hidden @ self.output + self.output_bias).astype(np.float64)
        )

    def dense_parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.output, self.filter_bias, self.output_bias]

    def gradients(self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray):
        """Return mean cross-entropy gradients w.r.t. `dense_parameters` and the word vectors."""
        packed, offsets, positions = self.line_up(vectors, lengths)
        feature_maps = np.vstack(
            [self.convolve(packed, kernel) for kernel in self.filters]
        )
        max_indices = np.array(
            [
                a + feature_maps[:, a:b].argmax(axis=1)
                for a, b in zip(offsets, offsets[1:])
            ]
        )
        hidden, scores = self.classify(
            feature_maps[np.arange(len(feature_maps)), max_indices]
        )

        grad_logits = (scores - labels) / len(labels)
        grad_pooled = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_packed = np.zeros_like(packed)
        grad_filters = []
        per_kernel = (
            np.hsplit(x, len(self.filters)) for x in (max_indices, grad_pooled)
        )
        for kernel, starts, grad in zip(self.filters, *per_kernel):
            windows = starts + np.arange(len(kernel))[:, None, None]
            grad_filters.append(np.einsum("tf,wtfd->wfd", grad, packed[windows]))
            np.add.at(grad_packed, windows, np.einsum("tf,wfd->wtfd", grad, kernel))
        grad_dense = [
            *grad_filters,
            grad_logits @ hidden,
            grad_pooled.sum(axis=0),
            grad_logits.sum(keepdims=True),
        ]
        return grad_dense, grad_packed[positions]


def _init_network(settings: NetworkSettings, ratios: np.ndarray, rng) -> TextNetwork:
    embedding_dim = _HASHES_PER_WORD + settings.learned_dimensions
    hidden_dim = len(settings.widths) * settings.filters_per_width
    filters = []
    for width in settings.widths:
        kernel = rng.normal(0, 0.1, (width, settings.filters_per_width, embedding_dim))
        kernel[:, :, :_HASHES_PER_WORD] += 1 / _HASHES_PER_WORD
        filters.append((kernel / width).astype(np.float32))
    return TextNetwork(
        settings,
        ratios,
        embeddings=np.zeros((len(ratios), settings.learned_dimensions), np.float32),
        filters=filters,
        filter_bias=np.zeros(hidden_dim),
        output=np.full(hidden_dim, 1 / hidden_dim),
        output_bias=np.zeros(1),
    )


def fit_network(
    texts: pa.Array, labels: np.ndarray, settings: NetworkSettings
) -> TextNetwork:
    """Train the network with Adam on class-balanced mini-batches.

    If either class has no examples, the network predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(settings.seed)
    words = split_words(texts, ALPHANUMERIC)
    word_indices = _embedding_indices(words.vocabulary, settings.buckets)
    codes = np.split(words.codes, words.bounds[1:-1])
    doc_freqs = np.zeros((2, _HASHES_PER_WORD * settings.buckets), np.float32)
    for text_codes, label in zip(codes, labels):
        doc_freqs[label, word_indices[text_codes]] += 1
    pos_rate = (int(labels.sum()) + 1) / (len(labels) + 2)

    def log_count_ratio(negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
        prior = settings.smoothing
        return np.log1p(positive / (prior * pos_rate)) - np.log1p(
            negative / (prior * (1 - pos_rate))
        )

    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    network = _init_network(settings, log_count_ratio(*doc_freqs), rng)
    if not all(len(members) for members in class_indices):
        network.output[:], network.output_bias[:] = 0, np.log(pos_rate / (1 - pos_rate))
        return network

    parameters = network.dense_parameters()
    n_decayed = len(network.filters) + 1
    first_moments, second_moments = (
        [np.zeros_like(p) for p in parameters] for _ in range(2)
    )
    for step in range(1, settings.steps + 1):
        batch = np.concatenate(
            [rng.choice(c, settings.texts_per_step // 2) for c in class_indices]
        )
        lengths = np.array([len(codes[i]) for i in batch])
        indices = word_indices[np.concatenate([codes[i] for i in batch])]
        # Use leave-one-out ratios to avoid label leakage and match inference on unseen texts.
        word_labels = np.repeat(labels[batch], lengths).astype(np.float32)[:, None]
        ratios = log_count_ratio(
            doc_freqs[0][indices] - (1 - word_labels),
            doc_freqs[1][indices] - word_labels,
        )
        grad_dense, grad_vectors = network.gradients(
            network.embed(indices, ratios), lengths, labels[batch]
        )

        lr = settings.learning_rate * min(1, 2 * (1 - (step - 1) / settings.steps))
        for index, (param, grad) in enumerate(zip(parameters, grad_dense)):
            grad = grad + settings.weight_decay * param * (index < n_decayed)
            first_moments[index] += 0.1 * (grad - first_moments[index])
            second_moments[index] += 0.01 * (grad**2 - second_moments[index])
            denominator = np.sqrt(second_moments[index] / (1 - 0.99**step)) + 1e-8
            param -= lr * first_moments[index] / (1 - 0.9**step) / denominator
        active_words = np.flatnonzero(grad_vectors[:, -1])
        grad_embeddings = grad_vectors[active_words, None, _HASHES_PER_WORD:]
        np.subtract.at(
            network.embeddings,
            indices[active_words],
            settings.embedding_rate * grad_embeddings,
        )
    return network
