"""Shingle sets and their one-permutation MinHash signatures (Li, Owen and Zhang 2012; Shrivastava 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from locusmill.llm.hashing import GOLDEN_GAMMA, mix, window_hashes
from locusmill.llm.spans import NON_WHITESPACE, Spans, run_starts, sorted_distinct


@dataclass(frozen=True)
class MinHash:
    """MinHash locality-sensitive hashing (LSH) over shingles of ``shingle_words`` words.

    Texts are near-duplicates if their shingle sets have a Jaccard similarity of at least ``min_percent`` percent.
    Two sets with similarity s share no bucket with probability about ``(1 - s ** band_rows) ** bands``. With the
    defaults, this false negative rate is 5 in a million at the threshold and 5 in 100 million at 80%.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
        """
        words = Spans.of_runs(pc.ascii_lower(texts), NON_WHITESPACE)
        shingle_hashes = window_hashes(words.hashes(), words.bounds, self.shingle_words)
        return [
            sorted_distinct(
                shingle_hashes[start:end][
                    : max(1, end - start - self.shingle_words + 1)
                ]
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with the minimum hash in each bin. The signature of an empty set is meaningless."""
        n_bins = self.bands * self.band_rows
        hashes = np.concatenate(sets)
        cells = np.repeat(
            np.arange(len(sets)) * n_bins, [len(shingles) for shingles in sets]
        ) + _assign_bins(hashes, n_bins)
        min_indices = np.flatnonzero(run_starts(cells))
        signatures = np.zeros((len(sets), n_bins), np.uint64)
        filled = np.zeros((len(sets), n_bins), bool)
        signatures.flat[cells[min_indices]], filled.flat[cells[min_indices]] = (
            hashes[min_indices],
            True,
        )
        _densify(signatures, filled)
        return signatures

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with an LSH bucket key for each band of its signature."""
        keys = np.arange(self.bands, dtype=np.uint64) * GOLDEN_GAMMA
        for row in (
            self.signatures(sets)
            .reshape(len(sets), self.band_rows, self.bands)
            .swapaxes(0, 1)
        ):
            keys = mix(keys + row)
        return keys.view(np.int64)

    def is_similar(self, n_common, size, other_size):
        """Check the Jaccard threshold given the intersection size and both set sizes. Accepts arrays or Columns."""
        return 100 * n_common >= self.min_percent * (size + other_size - n_common)


def _assign_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_bins) >> 32).view(np.int64)


def _densify(signatures: np.ndarray, filled: np.ndarray) -> None:
    """Fill empty bins in place by optimal densification. Each bin has its own probe sequence, shared by all sets."""
    n_bins = filled.shape[1]
    rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for attempt in count(1):
        if not len(rows):
            return
        source_bins = _assign_bins(
            mix((bins + attempt * n_bins).astype(np.uint64) * GOLDEN_GAMMA), n_bins
        )
        found = filled[rows, source_bins]
        signatures[rows[found], bins[found]] = signatures[
            rows[found], source_bins[found]
        ]
        rows, bins = rows[~found], bins[~found]
