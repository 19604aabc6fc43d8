"""Deterministic random values derived from a seed and a row key, stable across retries and repartitioning."""

from __future__ import annotations

import random

_SHUFFLE_ROUNDS = 40


def draw(namespace: str, seed: int, *keys: str) -> str:
    """Return a uniformly distributed 64-bit hash. Different namespaces give independent values."""
    return f"xxhash64('{namespace}', bigint({seed}), {', '.join(keys)})"


def uniform(namespace: str, seed: int, *keys: str) -> str:
    """Return a uniform random value in (0, 1]."""
    return f"((shiftrightunsigned({draw(namespace, seed, *keys)}, 11) + 1) / {2**53}D)"


def sample_distinct_indices(
    count: int, size: str, namespace: str, seed: int, *keys: str
) -> str:
    """Sample ``count`` indices uniformly without replacement from ``0 .. size - 1``, or all if there are fewer.

    Uses Floyd's algorithm (Bentley and Floyd, 1987), which needs one draw per index regardless of the range size.
    """
    candidate = f"pmod({draw(namespace, seed, *keys, 'top')}, top + 1)"
    step = (
        f"array_append(taken, IF(array_contains(taken, {candidate}), top, {candidate}))"
    )
    upper_bounds = f"sequence(bigint({size}) - {count}, {size} - 1)"
    sampled = f"aggregate({upper_bounds}, CAST(array() AS array<bigint>), (taken, top) -> {step})"
    return f"IF({size} <= {count}, sequence(0L, {size} - 1), {sampled})"


def permute_index(index: str, size: int, seed: str) -> str:
    """Map an index in ``0 .. size - 1`` to its position in a random permutation of that range.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each row computes its position independently, so a
    new permutation needs no sort.
    """
    size = max(size, 1)
    rng = random.Random(seed)
    pivots = ", ".join(f"{rng.getrandbits(62)}L" for _ in range(_SHUFFLE_ROUNDS))
    partner = f"pmod(pivot - place, {size}L)"
    step = f"IF(xxhash64(pivot, greatest(place, {partner})) < 0, {partner}, place)"
    return f"aggregate(array({pivots}), bigint({index}), (place, pivot) -> {step})"
