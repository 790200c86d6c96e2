"""SetSketch (Ertl, 2021): a sketch whose registers are both mergeable and locality-sensitive.

Each element draws an exponential value for every register. A register stores the minimum, quantized
to an integer on a negative log scale. The sketch of a union is therefore the element-wise maximum
of the sketches, and the fraction of equal registers approximates the Jaccard similarity.
"""

import numpy as np

from ledgerline.llm.arrays import GOLDEN_GAMMA, lengths_to_run_ids, mix64

# The paper's parameters for two-byte registers: m, b and a.
NUM_REGISTERS = 256
BASE = 1.001
RATE = 20.0

_SETS_PER_BATCH = 32
_GRID_POINTS = 8
_GRID_REFINEMENTS = 4


def _compute_register_minima(sets: list[np.ndarray]) -> np.ndarray:
    """Compute each set's register minima. Each element assigns ascending, exponentially spaced
    points to random registers, and stops once a point is too large to lower any register.
    """
    elements = np.concatenate(sets)
    set_ids = lengths_to_run_ids([len(members) for members in sets])
    minima = np.full((len(sets), NUM_REGISTERS), np.inf)
    last_points = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        steps = np.arange(
            num_draws, num_draws + max(1, num_draws // 2), dtype=np.uint64
        )
        bits = mix64(elements + GOLDEN_GAMMA * steps[:, None])
        uniform = ((bits >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53
        points = last_points - np.cumsum(np.log(uniform), axis=0)
        register_indices = set_ids * NUM_REGISTERS + (
            bits.view(np.int64) & (NUM_REGISTERS - 1)
        )
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        num_draws += len(steps)
    return minima / (RATE * NUM_REGISTERS)


def compute_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. An empty set yields all zeros."""
    batch_starts = range(0, len(sets), _SETS_PER_BATCH)
    minima = np.concatenate(
        [
            _compute_register_minima(sets[start : start + _SETS_PER_BATCH])
            for start in batch_starts
        ]
    )
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, 2**16 - 1).astype(
        np.uint16
    )


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability a set's register is greater, given its exclusive share of the union."""
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the joint maximum-likelihood Jaccard estimate for each pair of non-empty sets.

    Unlike counting equal registers, this also uses which register is greater and the set sizes.
    The log-likelihood is concave, so an iteratively refined grid search finds the maximum.
    """
    num_greater, num_less = (
        (a > b).sum(axis=1) for a, b in ((left, right), (right, left))
    )
    u = left_sizes / (left_sizes + right_sizes)
    v = 1 - u
    low = np.zeros(len(u))
    high = np.minimum(u / v, v / u)
    for _ in range(_GRID_REFINEMENTS):
        step = (high - low) / (_GRID_POINTS + 1)
        grid = low + step * np.arange(1, _GRID_POINTS + 1)[:, None]
        p_greater = _greater_register_probability(u - v * grid)
        p_less = _greater_register_probability(v - u * grid)
        log_likelihood = num_greater * np.log(p_greater) + num_less * np.log(p_less)
        log_likelihood += (NUM_REGISTERS - num_greater - num_less) * np.log(
            1 - p_greater - p_less
        )
        low = low + step * log_likelihood.argmax(axis=0)
        high = low + 2 * step
    return (low + high) / 2
