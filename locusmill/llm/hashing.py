"""Vectorized hashing of 64-bit integer arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
NOT_FOUND = -1


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * MULTIPLIERS[0]
    values = (values ^ values >> 27) * MULTIPLIERS[1]
    return values ^ values >> 31


def window_hashes(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word, truncating it at the end of its text."""
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    combined = hashes.copy()
    for step in range(1, width):
        np.add(
            combined[:-step] * GOLDEN_GAMMA,
            hashes[step:],
            out=combined[:-step],
            where=remaining[:-step] > step,
        )
    return mix(combined)


class HashTable:
    """An immutable linear-probing hash table from keys of one or more 64-bit integers to non-negative integers.

    It is backed by flat arrays, so it is far smaller than a dict, serializes as raw buffers and supports vectorized
    lookups. Keys are compared in full, so a collision costs an extra probe but never returns a wrong value.
    """

    def __init__(self, keys: Sequence[np.ndarray], values: np.ndarray):
        keys = [np.asarray(part, np.uint64) for part in keys]
        self._bits = (2 * len(values) + 1).bit_length()
        entries = np.full(1 << self._bits, NOT_FOUND)
        pending = np.arange(len(values))
        slots = self._home_slots(keys)
        while len(pending):
            is_free = entries[slots] == NOT_FOUND
            entries[slots[is_free]] = pending[is_free]
            collided = entries[slots] != pending
            pending = pending[collided]
            slots = self._next_slots(slots[collided])
        self._keys = [np.append(part, np.uint64(0))[entries] for part in keys]
        self._values = np.append(values, NOT_FOUND).astype(np.int32)[entries]

    def get(self, *keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``NOT_FOUND`` if the key is missing."""
        keys = [part.astype(np.uint64, copy=False) for part in keys]
        results = np.empty(len(keys[0]), np.int64)
        pending, slots = np.arange(len(results)), self._home_slots(keys)
        while len(pending):
            results[pending] = slot_values = self._values[slots]
            mismatched = np.logical_or.reduce(
                [stored[slots] != part for stored, part in zip(self._keys, keys)]
            )
            retry = np.flatnonzero(mismatched & (slot_values != NOT_FOUND))
            pending, slots, keys = (
                pending[retry],
                self._next_slots(slots[retry]),
                [part[retry] for part in keys],
            )
        return results

    def _home_slots(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        hashed = mix(keys[0])
        for part in keys[1:]:
            hashed = (hashed + part) * GOLDEN_GAMMA
        return (hashed >> (64 - self._bits)).view(np.int64)

    def _next_slots(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self._bits) - 1)
