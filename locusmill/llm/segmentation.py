"""Subword segmentation lattices and the forward-backward algorithm over them (Kudo 2018)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from locusmill.llm.hashing import NOT_FOUND, HashTable
from locusmill.llm.spans import lengths_to_offsets

# This byte never occurs in valid UTF-8, so no piece can span it.
END_OF_WORD = b"\xff"


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice with a node at each byte boundary of a word and an arc for each matching piece.

    ``steps`` holds arrays of (source, target, piece) in topological order, each with at most one arc per word.
    """

    first_nodes: np.ndarray
    last_nodes: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Run the forward algorithm, returning one row per word and one column per column of piece probabilities."""
        return self._path_sums(self.first_nodes, self.steps, log_probabilities)[
            self.last_nodes
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting each segmentation by its posterior probability."""
        reversed_steps = (
            (target, source, piece) for source, target, piece in reversed(self.steps)
        )
        forward = self._path_sums(self.first_nodes, self.steps, log_probabilities)
        backward = self._path_sums(self.last_nodes, reversed_steps, log_probabilities)
        backward += np.repeat(
            np.log(word_counts) - forward[self.last_nodes],
            self.last_nodes - self.first_nodes + 1,
        )
        source, target, piece = map(np.concatenate, zip(*self.steps, strict=True))
        weights = np.exp(forward[source] + log_probabilities[piece] + backward[target])
        return np.bincount(piece, weights, len(log_probabilities))

    def _path_sums(
        self,
        start_nodes: np.ndarray,
        steps: Iterable[tuple],
        log_probabilities: np.ndarray,
    ) -> np.ndarray:
        log_sums = np.full(
            (self.last_nodes[-1] + 1, *log_probabilities.shape[1:]), -np.inf
        )
        log_sums[start_nodes] = 0
        for source, target, piece in steps:
            incoming = log_sums.take(source, axis=0) + log_probabilities.take(
                piece, axis=0
            )
            log_sums[target] = np.logaddexp(log_sums.take(target, axis=0), incoming)
        return log_sums


class PieceTrie:
    """A vocabulary stored as a byte trie. All single bytes are added as pieces, so every word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        single_bytes = (bytes([byte]) for byte in range(256))
        self.pieces = sorted(
            {
                piece
                for piece in (*pieces, *single_bytes)
                if piece and END_OF_WORD not in piece
            }
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._children = HashTable([list(children)], np.array(list(children.values())))
        self._piece_at = np.full(len(children) + 1, NOT_FOUND)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def lattice(self, words: Sequence[bytes]) -> Lattice:
        data = np.frombuffer(END_OF_WORD.join(words) + END_OF_WORD, np.uint8)
        offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        steps, sources = [], offsets[:-1]
        while len(sources := sources[data[sources] != END_OF_WORD[0]]):
            steps.extend(self._arcs_from(sources, data))
            sources = sources + 1
        return Lattice(offsets[:-1], offsets[1:] - 1, steps)

    def _arcs_from(self, sources: np.ndarray, data: np.ndarray) -> Iterator[tuple]:
        nodes = np.zeros(len(sources), np.int64)
        length = 0
        while len(sources):
            nodes = self._children.get(nodes << 8 | data[sources + length])
            active = np.flatnonzero(nodes != NOT_FOUND)
            sources = sources[active]
            nodes = nodes[active]
            length = length + 1
            pieces = self._piece_at[nodes]
            if len(matches := np.flatnonzero(pieces != NOT_FOUND)):
                yield sources[matches], sources[matches] + length, pieces[matches]
