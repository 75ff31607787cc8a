"""Deterministic random numbers derived from a seed and trial number, so draws are reproducible across tasks."""

from collections.abc import Iterator

import numpy as np

# XXH64 primes used to hash a four-byte input.
PRIME_1, PRIME_2, PRIME_3, PRIME_5 = map(
    np.uint64,
    (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5),
)


def generate_uniform_draws(seeds: np.ndarray, num_trials: int) -> Iterator[np.ndarray]:
    """Yield an array of uniform draws in [0, 1) for each 64-bit seed, with one draw per trial.

    Each draw uses the top 53 bits of the XXH64 hash of its 1-based trial number.
    """
    scaled_trial_ids = np.arange(1, num_trials + 1, dtype=np.uint64) * PRIME_1
    for initial_state in seeds.view(np.uint64) + (PRIME_5 + np.uint64(4)):
        hashes = scaled_trial_ids ^ initial_state
        hashes = (hashes << 23 | hashes >> 41) * PRIME_2 + PRIME_3
        for shift, prime in ((33, PRIME_2), (29, PRIME_3)):
            hashes ^= hashes >> shift
            hashes *= prime
        hashes ^= hashes >> 32
        yield (hashes >> 11).view(np.int64) * 2.0**-53
