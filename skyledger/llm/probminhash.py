"""Weighted word shingles, ProbMinHash signatures (Ertl, 2020) and exact probability Jaccard.

A profile is the sorted array of a text's shingle hashes, including duplicates. A shingle's weight
is its occurrence count. If no shingle repeats, probability Jaccard equals standard Jaccard.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from skyledger.llm.batches import split_words
from skyledger.llm.hashing import GOLDEN_GAMMA, combine_hashes, mix64

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_NO_ARRIVAL = np.uint64(np.float32(np.inf).view(np.uint32)) << np.uint64(32)
_COLUMNS_PER_PRODUCT = 4096


def compute_shingle_profiles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return one profile per text. Texts under ``width`` words get one shingle, or none if blank."""
    words = split_words(texts)
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text to complete short shingles and stop them from crossing into the next text.
    lengths = np.diff(words.bounds)
    padded = np.insert(hashes[words.codes], np.repeat(words.bounds[1:], width), 0)
    shingles = padded
    for offset in range(1, width):
        shingles = combine_hashes(shingles[:-1], padded[offset:])
    starts = words.bounds[:-1] + width * np.arange(len(lengths))
    stops = starts + np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return [np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)]


def weighted_shingles(
    profiles: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each profile's distinct shingles as parallel arrays: profile index, shingle, weight."""
    shingles = np.concatenate(profiles)
    profile_ids = np.repeat(
        np.arange(len(profiles)), [len(profile) for profile in profiles]
    )
    is_run_start = np.ones(len(shingles), bool)
    is_run_start[1:] = (shingles[1:] != shingles[:-1]) | (
        profile_ids[1:] != profile_ids[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    return (
        profile_ids[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )


def compute_signatures(
    profiles: Sequence[np.ndarray], num_registers: int
) -> np.ndarray:
    """Compute one ProbMinHash signature row per profile.

    The per-register collision probability of two signatures is their profiles' probability Jaccard.

    Each shingle seeds a Poisson process whose rate is its weight. Every arrival is assigned to a
    random register, which keeps the earliest shingle. A shingle is dropped once its arrival time
    exceeds the maximum over its text's registers, so long texts cost about one arrival per shingle.
    """
    profile_ids, shingles, weights = weighted_shingles(profiles)
    # Registers pack the arrival time above 32 bits of the shingle hash, so one minimum sets both.
    registers = np.full((len(profiles), num_registers), _NO_ARRIVAL)
    last_arrival_times = np.zeros(len(shingles))
    num_arrivals = 0
    while len(shingles):
        arrival_indices = np.arange(
            num_arrivals, num_arrivals + 1 + num_arrivals // 2, dtype=np.uint64
        )
        num_arrivals += len(arrival_indices)
        random_bits = mix64(shingles + (arrival_indices[:, None] + 1) * GOLDEN_GAMMA)
        interarrival_times = (
            -np.log(((random_bits >> 32).astype(np.uint32) + 0.5) / 2**32) / weights
        )
        arrival_times = last_arrival_times + np.cumsum(interarrival_times, axis=0)
        register_ids = profile_ids * num_registers + (
            (random_bits & _LOW_32_BITS_MASK) * num_registers >> 32
        ).view(np.int64)
        time_bits = (
            arrival_times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
        )
        np.minimum.at(
            registers.ravel(),
            register_ids.ravel(),
            (time_bits | shingles >> 32).ravel(),
        )
        active = np.flatnonzero(time_bits[-1] <= registers.max(axis=1)[profile_ids])
        profile_ids = profile_ids[active]
        shingles = shingles[active]
        weights = weights[active]
        last_arrival_times = arrival_times[-1, active]
    return registers & _LOW_32_BITS_MASK


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key, seeded so keys differ across bands."""
    keys = np.tile(
        mix64(np.arange(1, num_bands + 1, dtype=np.uint64)), (len(signatures), 1)
    )
    for registers in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = combine_hashes(keys, registers)
    return keys.view(np.int64)


def probability_jaccard(first: np.ndarray, second: np.ndarray) -> float:
    """Return the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``."""
    (left, x), (right, y) = (
        np.unique(profile, return_counts=True) for profile in (first, second)
    )
    _, left_indices, right_indices = np.intersect1d(
        left, right, assume_unique=True, return_indices=True
    )
    # Sorted by descending x / y, the maximum is the x term up to shingle i and the y term after it.
    order = np.argsort(y[right_indices] / x[left_indices])
    x = x[left_indices][order]
    y = y[right_indices][order]
    x_terms = len(first) - x.sum() + np.cumsum(x)
    y_terms = len(second) - np.cumsum(y)
    return float(np.sum(1 / (x_terms / x + y_terms / y)))


def similarity_upper_bounds(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return an upper bound on the probability Jaccard of every pair of left and right profiles.

    If shared shingles account for fractions ``a`` and ``b`` of two profiles, their similarity is
    at most ``1 / (1 / a + 1 / b - 1)``. The bound is exact if no shingle repeats.
    """
    weighted_sides = [weighted_shingles(left), weighted_shingles(right)]
    shared_shingles = np.intersect1d(weighted_sides[0][1], weighted_sides[1][1])
    a, b = np.zeros((2, len(left), len(right)))
    for start in range(0, len(shared_shingles), _COLUMNS_PER_PRODUCT):
        columns = shared_shingles[start : start + _COLUMNS_PER_PRODUCT]
        x = _build_weight_matrix(columns, len(left), *weighted_sides[0])
        y = _build_weight_matrix(columns, len(right), *weighted_sides[1])
        a += x @ np.sign(y).T
        b += np.sign(x) @ y.T
    a /= np.array([len(profile) for profile in left])[:, None]
    b /= np.array([len(profile) for profile in right])
    return np.divide(a * b, a + b - a * b, out=np.zeros_like(a), where=a > 0)


def _build_weight_matrix(
    columns: np.ndarray,
    num_rows: int,
    profile_ids: np.ndarray,
    shingles: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    in_range = np.flatnonzero((shingles >= columns[0]) & (shingles <= columns[-1]))
    column_indices = np.searchsorted(columns, shingles[in_range])
    is_match = columns[column_indices] == shingles[in_range]
    matrix = np.zeros((num_rows, len(columns)), np.float32)
    matrix[profile_ids[in_range[is_match]], column_indices[is_match]] = weights[
        in_range[is_match]
    ]
    return matrix
