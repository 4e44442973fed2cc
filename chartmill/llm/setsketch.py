"""SetSketch registers (Ertl, SetSketch: Filling the Gap between MinHash and HyperLogLog).

Every element draws an exponentially distributed value for each register, and a register stores the logarithm of
the minimum, truncated to an integer. Sketches merge by element-wise maximum, and the probability that two sets
have the same value in a register is at least their Jaccard similarity.
"""

import numpy as np

from chartmill.llm.arrays import GOLDEN_RATIO_64, mix64, parent_indices

# The paper's two-byte configuration: the base of the logarithm, and the rate of the exponential distribution.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

_POINTS_PER_BATCH = 2**15


def _compute_register_minima(
    elements: np.ndarray, set_indices: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute the minimum value in each register of each set.

    Each element generates its values in ascending order, with exponential spacings, and assigns each to a random
    register. It can therefore stop early, at the first value that exceeds every register minimum of its set.
    """
    minima = np.full((set_indices[-1] + 1, num_registers), np.inf)
    seeds = elements
    last_points = np.zeros(len(elements))
    while len(seeds):
        steps = np.arange(
            1,
            min(max(_POINTS_PER_BATCH // len(seeds), 1), num_registers) + 1,
            dtype=np.uint64,
        )
        states = seeds + GOLDEN_RATIO_64 * steps[:, None]
        random_bits = mix64(states)
        uniform = ((random_bits >> 20).view(np.int64) + 0.5) / 2**44
        register_indices = (random_bits & 0xFFFFF).view(np.int64) * num_registers >> 20
        points = last_points - np.cumsum(np.log(uniform), axis=0)
        np.minimum.at(
            minima.ravel(),
            (set_indices * num_registers + register_indices).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        seeds = states[-1][active]
        last_points = points[-1][active]
        set_indices = set_indices[active]
    return minima / (RATE * num_registers)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def sketch(elements: np.ndarray, offsets: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute a row of registers for each set of 64-bit elements. Large sets are sketched in batches and merged."""
    registers = np.zeros((len(offsets) - 1, num_registers), REGISTER_DTYPE)
    set_indices = parent_indices(offsets)
    for start in range(0, len(elements), _POINTS_PER_BATCH):
        batch = slice(start, start + _POINTS_PER_BATCH)
        rows = slice(set_indices[batch][0], set_indices[batch][-1] + 1)
        levels = np.floor(
            1
            - np.log(
                _compute_register_minima(
                    elements[batch], set_indices[batch] - rows.start, num_registers
                )
            )
            / np.log(BASE)
        )
        registers[rows] = merge(
            registers[rows],
            np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE),
        )
    return registers


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity for pairs of sketches of non-empty sets.

    The joint likelihood counts the registers in which the left sketch is greater, smaller and equal. It is
    concave in the similarity, so its maximum is found by ternary search.
    """
    counts = np.stack(
        [
            (left > right).sum(axis=1),
            (left < right).sum(axis=1),
            (left == right).sum(axis=1),
        ]
    )
    relative_sizes = np.stack([left_size, right_size]) / (left_size + right_size)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        unequal_probs = -np.log1p(
            -(relative_sizes - relative_sizes[::-1] * similarity) * (BASE - 1) / BASE
        ) / np.log(BASE)
        probs = np.vstack([unequal_probs, 1 - unequal_probs.sum(axis=0)])
        return (counts * np.log(np.maximum(probs, 1e-300))).sum(axis=0)

    low = np.zeros(len(left))
    high = relative_sizes.min(axis=0) / relative_sizes.max(axis=0)
    for _ in range(24):
        mid_low = (2 * low + high) / 3
        mid_high = (low + 2 * high) / 3
        is_increasing = log_likelihood(mid_low) < log_likelihood(mid_high)
        low = np.where(is_increasing, mid_low, low)
        high = np.where(is_increasing, high, mid_high)
    return (low + high) / 2
