"""Toxicity classifier that scores sliding word windows and is trained on text-level labels.

A text's score is the maximum of its window scores. Training uses multiple-instance learning: it
scores every window and backpropagates through the top k, so no span-level labels are needed.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from railtide.llm import gru
from railtide.llm.batches import WordBatch, sizes_to_offsets, places, run_bounds
from railtide.llm.word_inputs import (
    FEATURE_KINDS,
    SHARED_EMBEDDING_ROWS,
    EmbeddingBags,
    FeatureIndex,
    Windows,
    scatter_add_rows,
    tokenize_words,
    select_features,
    build_sliding_windows,
)

_WINDOW_BATCH_SIZE = 512
# Features over 20 times as common in toxic texts are warm-started towards the toxic class.
_INFORMATIVE_LOG_ODDS = 3.0
_WARM_START_SCALE = 0.1
# Random initialisation lets the network distinguish words from the first training step.
_INIT_NOISE_SCALES = {"word": 0.05, "characters": 0.005}


@dataclass(frozen=True)
class Architecture:
    """Network hyperparameters. Windows of ``width`` words start every ``stride`` words. Each
    feature kind has ``embedding``-dimensional embeddings and at most ``own_rows`` dedicated rows.
    """

    width: int = 32
    stride: int = 24
    embedding: int = 6
    hidden: int = 8
    own_rows: int = 20_000

    def __post_init__(self):
        if not 0 < self.stride <= self.width:
            raise ValueError(
                "stride must be from 1 to width, or words would be skipped"
            )


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters.

    Each step samples ``texts_per_class`` texts per label and trains on the ``worst_windows``
    highest-scoring windows of each. Embeddings use plain SGD, which keeps rare features small.
    """

    steps: int = 200
    texts_per_class: int = 16
    worst_windows: int = 3
    rate: float = 0.02
    embedding_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityNetwork:
    """GRU window classifier with one embedding table per feature kind.

    Each of the ``tables`` holds dedicated rows for the sorted ``keys``, followed by shared rows.
    """

    architecture: Architecture
    weights: gru.Weights
    keys: dict[str, np.ndarray]
    tables: dict[str, np.ndarray]

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's ``score``, ``n_windows`` and top window offset (``worst_word``)."""
        words = tokenize_words(texts)
        windows = self.windows(words)
        logits = self.logits(words, self.vectors(self.embed(words)), windows)
        offsets = run_bounds(windows.text)
        top_indices = np.lexsort((-logits, windows.text))[offsets[:-1]]
        return {
            "score": np.where(
                words.counts > 0, gru.sigmoid(logits[top_indices].astype(float)), 0.0
            ),
            "n_windows": np.diff(offsets),
            "worst_word": windows.start[top_indices] - words.bounds[:-1],
        }

    def windows(self, words: WordBatch) -> Windows:
        return build_sliding_windows(
            words, self.architecture.width, self.architecture.stride
        )

    def embed(self, words: WordBatch) -> dict[str, EmbeddingBags]:
        return {
            kind: EmbeddingBags(words.distinct, kind, self._indexes[kind])
            for kind in FEATURE_KINDS
        }

    def vectors(self, bags: dict[str, EmbeddingBags]) -> np.ndarray:
        """Return the input vector of each distinct word, plus a final zero row for padding."""
        embeddings = np.hstack(
            [bags[kind].vectors(self.tables[kind]) for kind in FEATURE_KINDS]
        )
        return np.pad(embeddings, ((0, 1), (0, 0)))

    def word_grid(self, words: WordBatch, windows: Windows) -> np.ndarray:
        """Return a (time step, window) matrix of word IDs, padded with -1."""
        steps = np.arange(self.architecture.width)[:, None]
        mask = steps < windows.length
        word_ids = np.full(mask.shape, -1)
        word_ids[mask] = words.ids[(windows.start + steps)[mask]]
        return word_ids

    def logits(
        self, words: WordBatch, vectors: np.ndarray, windows: Windows
    ) -> np.ndarray:
        logits = []
        for start in range(0, len(windows.text), _WINDOW_BATCH_SIZE):
            word_ids = self.word_grid(
                words, windows.pick(slice(start, start + _WINDOW_BATCH_SIZE))
            )
            logits.append(
                gru.forward(
                    self.weights, vectors.take(word_ids, axis=0), word_ids >= 0
                )[0]
            )
        return np.concatenate(logits)

    @cached_property
    def _indexes(self) -> dict[str, FeatureIndex]:
        return {kind: FeatureIndex(self.keys[kind]) for kind in FEATURE_KINDS}


def train_network(
    texts: pa.Array,
    labels: np.ndarray,
    architecture: Architecture,
    schedule: TrainingSchedule,
) -> ToxicityNetwork:
    """Fit a network to texts labelled 0 and 1. Both labels must occur."""
    rng = np.random.default_rng(schedule.seed)
    words = tokenize_words(texts)
    network = _init_network(words, labels, architecture, rng)
    optimiser = gru.Adam(network.weights)
    ids_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(schedule.steps):
        batch_ids = np.concatenate(
            [rng.choice(ids, schedule.texts_per_class) for ids in ids_by_class]
        )
        weight_grads, table_grads = _compute_gradients(
            network,
            _take_texts(words, batch_ids),
            labels[batch_ids],
            schedule.worst_windows,
        )
        decay = min(1, 2 * (1 - step / schedule.steps))
        optimiser.update(weight_grads, schedule.rate * decay)
        for kind, gradient in table_grads.items():
            network.tables[kind] -= schedule.embedding_rate * decay * gradient
    return ToxicityNetwork(architecture, network.weights, network.keys, network.tables)


def _init_network(
    words: WordBatch,
    labels: np.ndarray,
    architecture: Architecture,
    rng: np.random.Generator,
) -> ToxicityNetwork:
    """Build a network with embeddings warm-started along the logit gradient, scaled by log odds."""
    dim = architecture.embedding
    weights = gru.init_weights(len(FEATURE_KINDS) * dim, architecture.hidden, rng)
    _, trace = gru.forward(
        weights, np.zeros((1, 1, len(FEATURE_KINDS) * dim)), np.ones((1, 1), bool)
    )
    directions = gru.backward(weights, trace, np.ones(1))[1].reshape(
        len(FEATURE_KINDS), dim
    )
    keys, tables = {}, {}
    for kind, direction in zip(FEATURE_KINDS, directions):
        keys[kind], log_odds = select_features(
            words, labels, kind, architecture.own_rows
        )
        magnitudes = _WARM_START_SCALE * np.maximum(log_odds - _INFORMATIVE_LOG_ODDS, 0)
        table = rng.normal(
            0, _INIT_NOISE_SCALES[kind], (len(log_odds) + SHARED_EMBEDDING_ROWS, dim)
        )
        table[: len(log_odds)] += np.outer(
            magnitudes, direction / np.linalg.norm(direction)
        )
        tables[kind] = table.astype(np.float32)
    return ToxicityNetwork(architecture, weights, keys, tables)


def _take_texts(words: WordBatch, text_ids: np.ndarray) -> WordBatch:
    counts = words.counts[text_ids]
    used_ids, ids = np.unique(
        words.ids[places(counts, words.bounds[text_ids])], return_inverse=True
    )
    return WordBatch(words.distinct.take(used_ids), ids, sizes_to_offsets(counts))


def _compute_gradients(
    network: ToxicityNetwork, words: WordBatch, labels: np.ndarray, top_k: int
) -> tuple[gru.Weights, dict[str, np.ndarray]]:
    """Compute cross-entropy gradients, softmax-weighted over each text's ``top_k`` windows."""
    bags = network.embed(words)
    windows = network.windows(words)
    vectors = network.vectors(bags)
    order = np.lexsort((-network.logits(words, vectors, windows), windows.text))
    top_windows = windows.pick(order[places(np.bincount(windows.text)) < top_k])
    word_ids = network.word_grid(words, top_windows)
    logits, trace = gru.forward(
        network.weights, vectors.take(word_ids, axis=0), word_ids >= 0
    )
    max_logits = logits[run_bounds(top_windows.text)[:-1]]
    exp_logits = np.exp(logits - max_logits[top_windows.text])
    errors = (
        (gru.sigmoid(max_logits) - labels)
        / np.bincount(top_windows.text, exp_logits)
        / len(labels)
    )
    logit_grads = (errors[top_windows.text] * exp_logits).astype(np.float32)
    weight_grads, input_grads = gru.backward(network.weights, trace, logit_grads)
    vector_grads = scatter_add_rows(
        word_ids[word_ids >= 0], input_grads[word_ids >= 0], len(words.distinct)
    )
    grads_by_kind = dict(
        zip(FEATURE_KINDS, np.hsplit(vector_grads, len(FEATURE_KINDS)))
    )
    return weight_grads, {
        kind: bags[kind].gradient(grads_by_kind[kind], len(network.tables[kind]))
        for kind in FEATURE_KINDS
    }
