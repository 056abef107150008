"""A bidirectional GRU with attention pooling that outputs one logit per input window.

Inputs have shape (step, window, feature). Internally, both directions are batched together and the
window axis comes last, so that every operation works on long contiguous rows.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Inputs and activations cached by the forward pass for backpropagation."""

    read: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    values: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise the network weights.

    Rows of ``input``, ``recurrent`` and ``bias`` are ordered as update gate, reset gate and
    candidate state.
    """
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.3 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        # Row 0 produces each step's attention score, row 1 its output value.
        "heads": np.tile(rng.normal(0, 0.3, 2 * hidden_size), (2, 1)),
        "offset": np.full(1, -2.0),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ForwardCache]:
    """Return per-window logits and the cache. Padding steps, where ``mask`` is false, are ignored."""
    hidden_size = weights["recurrent"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1).transpose(0, 1, 3, 2)
    bidir_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    state = np.zeros((2, hidden_size, inputs.shape[1]), inputs.dtype)
    steps = []
    bidir_states = np.empty((len(inputs), *state.shape), inputs.dtype)
    for step, step_inputs in enumerate(bidir_inputs):
        input_proj = weights["input"] @ step_inputs + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate_proj = hidden_proj[:, 2 * hidden_size :]
        update *= bidir_mask[step]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * candidate_proj)
        steps.append((state, update, reset, candidate_proj, candidate))
        state = np.add(state, update * (candidate - state), out=bidir_states[step])
    states = np.concatenate([bidir_states[:, 0], bidir_states[::-1, 1]], axis=1)
    scores, values = (weights["heads"] @ states).transpose(1, 0, 2)
    scores = np.where(mask, scores, -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * values).sum(axis=0) + weights["offset"]
    return logits, ForwardCache(bidir_inputs, steps, states, attention, values)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the loss gradients for the weights and the inputs."""
    hidden_size = weights["recurrent"].shape[2]
    d_values = cache.attention * d_logits
    d_scores = d_values * (cache.values - (cache.attention * cache.values).sum(axis=0))
    d_head_outputs = np.stack([d_scores, d_values], axis=1)
    d_states = weights["heads"].T @ d_head_outputs
    d_bidir_states = np.stack(
        [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
    )
    d_input_proj, d_hidden_proj, d_state = [], [], 0
    for (state, update, reset, candidate_proj, candidate), d_output in zip(
        cache.steps[::-1], d_bidir_states[::-1]
    ):
        d_state = d_state + d_output
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - state) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
        d_hidden_proj.append(
            np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        )
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj[-1]
    d_input_proj = np.stack(d_input_proj[::-1])
    d_hidden_proj = np.stack(d_hidden_proj[::-1])
    prev_states = np.stack([step[0] for step in cache.steps])
    gradients = {
        "input": (d_input_proj @ cache.read.mT).sum(axis=0),
        "recurrent": (d_hidden_proj @ prev_states.mT).sum(axis=0),
        "bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "heads": (d_head_outputs @ cache.states.mT).sum(axis=0),
        "offset": d_logits.sum(keepdims=True),
    }
    d_bidir_inputs = d_input_proj.mT @ weights["input"]
    return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *param.shape)) for name, param in weights.items()
        }
        self._updates = 0

    def update(self, gradients: Weights, learning_rate: float) -> None:
        self._updates += 1
        learning_rate *= np.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
