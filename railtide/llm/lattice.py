"""Subword segmentation lattices over a fixed vocabulary, with forward-backward inference."""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np

from railtide.llm.batches import (
    sizes_to_offsets,
    lookup_sorted,
    places,
    run_bounds,
    runs,
)


def read_vocabulary(path: Path) -> list[bytes]:
    """Read a ``.tiktoken`` vocabulary, adding all single bytes so that any text can be encoded."""
    tokens = {
        base64.b64decode(line.split()[0]) for line in path.read_bytes().splitlines()
    }
    return sorted((tokens | {bytes([value]) for value in range(256)}) - {b""})


class PieceTrie:
    """A byte-level trie of the vocabulary that supports vectorised traversal."""

    def __init__(self, tokens: Sequence[bytes]):
        self.size = len(tokens)
        prefixes = sorted(
            {token[:end] for token in tokens for end in range(len(token) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._steps = np.sort(transitions)
        self._children = np.argsort(transitions) + 1
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[token] for token in tokens]] = np.arange(len(tokens))

    def pieces(self) -> list[bytes]:
        """Reconstruct the vocabulary. Relies on parents having smaller ids than their children."""
        prefixes = [b""]
        for transition in self._steps[np.argsort(self._children)].tolist():
            prefixes.append(prefixes[transition >> 8] + bytes([transition & 255]))
        return [prefixes[node] for node in np.argsort(self.piece_at)[-self.size :]]

    def descend(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the next byte, or 0 (the root) if there is none."""
        return lookup_sorted(self._steps, self._children, nodes << 8 | next_bytes, 0)


class Lattice:
    """A graph with a node at every byte boundary of each word and an arc per matching token."""

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]):
        self._trie = trie
        self._lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._content = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        self._starts = sizes_to_offsets(self._lengths + 1)[:-1]
        self._ends = self._starts + self._lengths

    def log_likelihood(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log probability over all segmentations, one column per model."""
        return self._forward(self._arcs(), log_probabilities)[self._ends]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute expected token counts under one model, with ``weights`` as word frequencies."""
        arcs = list(self._arcs())
        forward = self._forward(arcs, log_probabilities)
        backward = np.full_like(forward, -np.inf)
        backward[self._ends] = np.log(weights) - forward[self._ends]
        counts = np.zeros(self._trie.size)
        for source, target, token_ids in reversed(arcs):
            suffix_scores = log_probabilities[token_ids] + backward[target]
            backward[source] = np.logaddexp(backward[source], suffix_scores)
            np.add.at(counts, token_ids, np.exp(forward[source] + suffix_scores))
        return counts

    def _forward(self, arcs, log_probabilities: np.ndarray) -> np.ndarray:
        shape = (len(self._content), *log_probabilities.shape[1:])
        forward = np.full(shape, -np.inf)
        forward[self._starts] = 0
        for source, target, token_ids in arcs:
            prefix_scores = forward.take(source, axis=0) + log_probabilities.take(
                token_ids, axis=0
            )
            group_starts = run_bounds(target)[:-1]
            forward[target[group_starts]] = np.logaddexp.reduceat(
                prefix_scores, group_starts
            )
        return forward

    def _arcs(self) -> Iterator[np.ndarray]:
        """Yield arc sources, targets and token ids, grouped by ascending end offset."""
        cursor = places(self._lengths, self._starts)
        end = np.repeat(self._ends, self._lengths)
        node = np.zeros_like(cursor)
        arcs_by_length = [np.empty((3, 0), np.int32)]
        while len(node):
            node = self._trie.descend(node, self._content[cursor])
            cursor = cursor + 1
            token_ids = self._trie.piece_at[node]
            target = cursor[token_ids >= 0]
            arcs_by_length.append(
                np.int32(
                    [target - len(arcs_by_length), target, token_ids[token_ids >= 0]]
                )
            )
            active = (node > 0) & (cursor < end)
            node = node[active]
            cursor = cursor[active]
            end = end[active]
        arcs = np.hstack(arcs_by_length)
        offsets = places(self._lengths + 1)[arcs[1]]
        order = np.argsort(offsets << 32 | arcs[1])
        return (
            arcs.take(order[start:stop], axis=1) for start, stop in runs(offsets[order])
        )
