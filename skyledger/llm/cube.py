"""The cube method of balanced sampling (Deville and Tillé, 2004) for one block of documents.

The two balancing variables are document size and the constant 1, so a sample preserves both
the expected word count and the expected document count.
"""

import numpy as np
from numpy.random import Generator

MAX_LANDING_UNITS = 12

_STEPS_FOR_LARGEST = 64
_PROBABILITY_TOLERANCE = 1e-9
# Landing-phase cost of being off by one document, as a fraction of the mean document size.
_DOC_COUNT_ERROR_SCALE = 0.02


def fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``MAX_LANDING_UNITS`` are fractional.

    Each step moves within the null space of the two constraints to a face of the unit cube,
    preserving ``sum(probs)`` and ``sum(probs * sizes)``. The largest documents are processed first,
    each balanced against all the others, because a small subset could not offset them. Disjoint
    triples of adjacent documents are then updated in vectorized steps.
    """
    probs = probs.astype(float)
    sizes = sizes.astype(float)
    for _ in range(_STEPS_FOR_LARGEST):
        units = fractional_indices(probs)
        if (
            len(units) <= MAX_LANDING_UNITS
            or (direction := _project_largest_axis(sizes[units])) is None
        ):
            break
        probs[units] = _take_random_step(probs[units][None], direction[None], rng)[0]
    while (excess := len(units := fractional_indices(probs)) - MAX_LANDING_UNITS) > 0:
        triples = units[: 3 * min(excess, len(units) // 3)].reshape(-1, 3)
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _take_random_step(probs[triples], directions, rng)
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: Generator
) -> np.ndarray:
    """Round the remaining probabilities to 0 or 1, minimizing word and document count error."""
    units = fractional_indices(probs)
    if not len(units):
        return probs
    outcomes = (rng.permutation(2 ** len(units))[:, None] >> np.arange(len(units))) & 1
    errors = outcomes - probs[units]
    word_count_error = np.abs(errors @ sizes[units]) / max(sizes[units].mean(), 1)
    cost = word_count_error + _DOC_COUNT_ERROR_SCALE * np.abs(errors.sum(axis=1))
    rounded_probs = probs.copy()
    rounded_probs[units] = outcomes[np.argmin(cost.round(9))]
    return rounded_probs


def _project_largest_axis(sizes: np.ndarray) -> np.ndarray | None:
    """Project the largest document's axis onto the null space; return None if it is near zero."""
    largest_idx = sizes.argmax()
    centered = sizes - sizes.mean()
    direction = -1 / len(sizes) - centered * centered[largest_idx] / (
        np.sum(centered**2) or 1
    )
    direction[largest_idx] += 1
    return direction if direction[largest_idx] > _PROBABILITY_TOLERANCE else None


def _take_random_step(
    position: np.ndarray, direction: np.ndarray, rng: Generator
) -> np.ndarray:
    """Randomly move each row forward or backward to a cube face, preserving its expected value."""
    forward = _max_step_size(position, direction)
    backward = _max_step_size(position, -direction)
    step = np.where(
        rng.random(len(position)) * (forward + backward) < backward, forward, -backward
    )
    updated = position + step[:, None] * direction
    return np.where(
        np.abs(updated - updated.round()) < _PROBABILITY_TOLERANCE,
        updated.round(),
        updated,
    )


def _max_step_size(position: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step each row can take before a coordinate reaches 0 or 1."""
    distance = np.where(direction > 0, 1 - position, position)
    with np.errstate(divide="ignore"):
        return (distance / np.abs(direction)).min(axis=1)
