"""Words in a batch of texts as byte ranges, so NumPy can process them without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from locusmill.llm.columns import WHITESPACE
from locusmill.llm.hashing import mix

# Maximum span length for which the bytes and the length fit into two 64-bit integers.
PACKED_BYTES = 15
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(ascii_chars: str) -> np.ndarray:
    """Return a boolean lookup table that matches the given ASCII characters and all non-ASCII bytes."""
    return np.array([byte >= 0x80 or chr(byte) in ascii_chars for byte in range(256)])


NON_WHITESPACE = byte_class(
    "".join(chr(code) for code in range(0x80) if chr(code) not in WHITESPACE)
)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint byte ranges of ``data``. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_runs(cls, texts: pa.Array, byte_mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes that match ``byte_mask`` within each text."""
        data, offsets = text_bytes(texts)
        is_match = np.frombuffer(data.tobytes().translate(byte_mask.tobytes()), bool)
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(is_match[1:], is_match[:-1], out=is_boundary[1:-1])
        return cls.between(data, offsets, is_boundary, is_match)

    @classmethod
    def between(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        is_boundary: np.ndarray,
        keep_mask: np.ndarray | None,
    ) -> Spans:
        """Split the texts at ``is_boundary``. If given, ``keep_mask`` filters the spans by their start position."""
        is_boundary[offsets] = True
        split_points = np.flatnonzero(is_boundary)
        starts, ends = split_points[:-1], split_points[1:]
        if keep_mask is not None:
            indices = np.flatnonzero(keep_mask[starts])
            starts, ends = starts[indices], ends[indices]
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each span belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def cut(self, max_bytes: int) -> Spans:
        """Split long spans into chunks of at most ``max_bytes``."""
        n_chunks = -((self.starts - self.ends) // max_bytes)
        starts = np.repeat(self.starts, n_chunks) + max_bytes * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        ends = np.minimum(starts + max_bytes, np.repeat(self.ends, n_chunks))
        return Spans(self.data, starts, ends, lengths_to_offsets(n_chunks)[self.bounds])

    def values(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the bytes of the selected spans (all by default). ``indices`` must be in ascending order."""
        offsets = np.append(
            np.column_stack([self.starts[indices], self.ends[indices]]), len(self.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def distinct(
        self, indices: np.ndarray | slice = slice(None)
    ) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the selected spans, returning the distinct values and each span's index into them."""
        encoded = self.values(indices).dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )

    def packed(self) -> tuple[np.ndarray, np.ndarray]:
        """Pack each span into two 64-bit integers. This is lossless for spans of at most ``PACKED_BYTES``."""
        padded = np.concatenate([self.data, np.zeros(16, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        lengths = np.minimum(self.ends - self.starts, PACKED_BYTES + 1)
        low = uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        high = uint64_view[self.starts + 8] & LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
        return low, high | lengths.astype(np.uint64) << 56

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        low, high = self.packed()
        hashes = mix(mix(low) + high)
        long_indices = np.flatnonzero(self.ends - self.starts > PACKED_BYTES)
        long_values = self.values(long_indices).to_numpy(zero_copy_only=False)
        hashes[long_indices] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_values), np.uint64, len(long_indices)
        )
        return hashes
