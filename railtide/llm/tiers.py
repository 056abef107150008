"""Pack token sequences into windows of several sizes, and windows into balanced training steps.

The method follows Yao et al., "Hierarchical Balance Packing" (2025).
"""

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

from railtide.llm.tokenizing import ID_TYPE

_LENGTH_KEY = attrgetter("length")

# Maximum number of best-fitting pieces, or open steps, to try when separating duplicate documents.
_MAX_CANDIDATES = 64


class Piece(NamedTuple):
    """A contiguous slice of token ids from one input row."""

    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def part(self, offset: int, length: int) -> "Piece":
        """Return a slice of at most ``length`` tokens starting at ``offset``."""
        ids = self.ids[offset * ID_TYPE.itemsize : (offset + length) * ID_TYPE.itemsize]
        return self._replace(
            start=self.start + offset, length=len(ids) // ID_TYPE.itemsize, ids=ids
        )


PackedWindow = list[Piece]


class TierBuffers:
    """Pieces waiting to be packed, each buffered in the smallest tier that fits it."""

    def __init__(self, tiers: Sequence[int], pieces: Iterable[Piece]):
        self._shelves: dict[int, list[Piece]] = {tier: [] for tier in sorted(tiers)}
        for piece in pieces:
            for offset in range(0, piece.length, max(tiers)):
                self._route(piece.part(offset, max(tiers)))

    def windows(self, tier: int) -> Iterator[PackedWindow]:
        """Yield the packed windows of one tier. All larger tiers must be packed first.

        Each window is filled greedily with the longest pieces that fit, from its own tier and then
        from smaller ones, avoiding duplicate documents where possible. Any remaining capacity is
        filled by splitting a piece, so only the last window of the pool can be partially filled.
        """
        buffers = [buffer for size, buffer in self._shelves.items() if size <= tier]
        while buffers[-1]:
            window, remaining = [], tier
            for buffer in reversed(buffers):
                while num_fitting := bisect_right(buffer, remaining, key=_LENGTH_KEY):
                    window.append(
                        buffer.pop(
                            _find_first_non_duplicate(
                                buffer, range(num_fitting)[::-1], window
                            )
                        )
                    )
                    remaining -= window[-1].length
            if remaining and any(buffers):
                buffer = next(filter(None, buffers))
                shortest = buffer.pop(
                    _find_first_non_duplicate(buffer, range(len(buffer)), window)
                )
                window.append(shortest.part(0, remaining))
                self._route(shortest.part(remaining, shortest.length))
            yield window

    def _route(self, piece: Piece) -> None:
        tier = next(size for size in self._shelves if piece.length <= size)
        insort(self._shelves[tier], piece, key=_LENGTH_KEY)


def _has_duplicate_document(piece: Piece, others: Iterable[Piece]) -> bool:
    """Return whether any of ``others`` comes from another copy of the piece's document."""
    return any(
        other.doc_tokens == piece.doc_tokens
        and other.doc_id == piece.doc_id
        and other.row_id != piece.row_id
        for other in others
    )


def _find_first_non_duplicate(
    buffer: list[Piece], indices: range, window: PackedWindow
) -> int:
    """Search up to ``_MAX_CANDIDATES`` indices for a non-duplicate, falling back to the first."""
    return next(
        (
            i
            for i in indices[:_MAX_CANDIDATES]
            if not _has_duplicate_document(buffer[i], window)
        ),
        indices[0],
    )


def attention_cost(window: PackedWindow) -> int:
    """Estimate a window's self-attention cost, which is quadratic in each piece's length."""
    return sum(piece.length**2 for piece in window)


def build_balanced_steps(
    windows: Iterable[PackedWindow], step_size: int
) -> list[list[PackedWindow]]:
    """Group windows of similar cost into steps of ``step_size`` windows.

    The last step holds the remainder and any partially filled window. Duplicate documents have equal
    cost and would sort together, so each window goes to the first step where it adds no duplicate.
    """
    sorted_windows = sorted(windows, key=_window_load, reverse=True)
    steps, open_steps = [], []
    for window in sorted_windows[:-1]:
        if (
            step := next(
                (
                    candidate
                    for candidate in open_steps
                    if _has_no_duplicates(window, candidate)
                ),
                None,
            )
        ) is None:
            step = open_steps.pop(0) if len(open_steps) == _MAX_CANDIDATES else []
            open_steps.append(step)
        step.append(window)
        if len(step) == step_size:
            steps.append(step)
            open_steps.remove(step)
    remainder = sorted(
        chain(*open_steps, sorted_windows[-1:]), key=_window_load, reverse=True
    )
    return steps + [
        remainder[offset : offset + step_size]
        for offset in range(0, len(remainder), step_size)
    ]


def _window_load(window: PackedWindow) -> tuple[int, int]:
    return sum(map(_LENGTH_KEY, window)), attention_cost(window)


def _has_no_duplicates(window: PackedWindow, step: list[PackedWindow]) -> bool:
    return not any(_has_duplicate_document(piece, chain(*step)) for piece in window)


def assign_rank(window_index: int, num_ranks: int) -> int:
    """Assign a step's windows to ranks in zigzag order to balance the cost per rank."""
    round_index, offset = divmod(window_index, num_ranks)
    return num_ranks - 1 - offset if round_index % 2 else offset
