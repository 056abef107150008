"""Exact pattern matching by convolution, using the number-theoretic transform (NTT).

A block matches a window at an offset if their sum of squared differences is zero. That sum expands
to two sums of squares minus twice the cross-correlation, which one convolution computes for all
offsets. Arithmetic is modular, so there is no rounding error. Arrays hold one sequence per column.
"""

import numpy as np

# (prime, primitive root) pairs. Each prime is below 2**31 and has roots of unity of order 2**26.
_PRIMES = ((2013265921, 31), (1811939329, 13), (469762049, 3))
MAX_WINDOW_SIZE = 1 << 26


def match_blocks(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return whether each block matches its window at each offset. Symbols must be in [0, 2**31).

    A sum must be zero if it is divisible by primes whose product exceeds it. Primes are applied
    until their product exceeds the largest possible sum, rechecking only the remaining candidates.
    """
    if len(windows) > MAX_WINDOW_SIZE:
        raise ValueError(
            f"A window may hold {MAX_WINDOW_SIZE} symbols, not {len(windows)}"
        )
    matches = np.ones((len(windows) - len(blocks) + 1, blocks.shape[1]), bool)
    max_sum = len(blocks) * int(max(blocks.max(initial=0), windows.max(initial=0))) ** 2
    for prime, root in _PRIMES:
        candidates = np.flatnonzero(matches.any(axis=0))
        if not (max_sum and len(candidates)):
            break
        sums = squared_differences(
            blocks[:, candidates], windows[:, candidates], prime, root
        )
        matches[:, candidates] &= sums == 0
        max_sum //= prime
    return matches


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int, root: int
) -> np.ndarray:
    """Sum ``(block[j] - window[offset + j]) ** 2`` over ``j`` at each offset, modulo ``prime``."""
    blocks, windows = (
        _reduce_mod(operand.astype(np.uint64), prime) for operand in (blocks, windows)
    )
    size = 1 << (len(windows) - 1).bit_length()
    root_of_unity = pow(root, (prime - 1) // size, prime)
    powers = _modular_powers(root_of_unity, size // 2, prime)
    spectra = [
        _forward(_zero_pad(operand, size), powers, prime)
        for operand in (blocks[::-1], windows)
    ]
    product = _reduce_mod(spectra[0] * spectra[1], prime)
    scaled_convolution = _inverse_ntt(
        product, _modular_powers(pow(root_of_unity, -1, prime), size // 2, prime), prime
    )
    cross_term = scaled_convolution[len(blocks) - 1 : len(windows)] * (
        -2 * pow(size, -1, prime) % prime
    )

    prefix_sums = np.cumsum(_reduce_mod(windows * windows, prime), axis=0)
    square_sums = prefix_sums[len(blocks) - 1 :] + _reduce_mod(
        blocks * blocks, prime
    ).sum(axis=0)
    square_sums[1:] -= prefix_sums[: len(square_sums) - 1]
    return _reduce_mod(square_sums + cross_term, prime)


def _forward(values: np.ndarray, powers: np.ndarray, prime: int) -> np.ndarray:
    """Compute the forward NTT in place, in the bit-reversed order that ``_inverse_ntt`` expects."""
    for level in reversed(range(len(values).bit_length() - 1)):
        low, high, twiddles = _butterflies(values, powers, level)
        difference = (low + prime - high) * twiddles
        low[...], high[...] = _reduce_mod_once(low + high, prime), _reduce_mod(
            difference, prime
        )
    return values


def _inverse_ntt(values: np.ndarray, powers: np.ndarray, prime: int) -> np.ndarray:
    """Compute the unnormalised inverse NTT in place. The result is scaled by the transform size."""
    for level in range(len(values).bit_length() - 1):
        low, high, twiddles = _butterflies(values, powers, level)
        product = _reduce_mod(high * twiddles, prime)
        low[...], high[...] = _reduce_mod_once(low + product, prime), _reduce_mod_once(
            low + prime - product, prime
        )
    return values


def _butterflies(
    values: np.ndarray, powers: np.ndarray, level: int
) -> tuple[np.ndarray, ...]:
    half = 1 << level
    pairs = values.reshape(-1, 2, half, values.shape[1])
    return pairs[:, 0], pairs[:, 1], powers[:: len(powers) // half, None]


def _modular_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, _reduce_mod(powers * pow(base, len(powers), prime), prime)]
        )
    return powers


def _zero_pad(values: np.ndarray, size: int) -> np.ndarray:
    padded = np.zeros((size, values.shape[1]), np.uint64)
    padded[: len(values)] = values
    return padded


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than the modulo operator.
    return values - values // prime * prime


def _reduce_mod_once(values: np.ndarray, prime: int) -> np.ndarray:
    """Fast ``_reduce_mod`` for values below ``2 * prime``. Relies on unsigned wraparound."""
    return np.minimum(values, values - prime)
