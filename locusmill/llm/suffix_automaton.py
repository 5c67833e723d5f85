"""A generalised suffix automaton over sequences of word ids (Blumer et al. 1987).

It accepts every substring of every sequence, with at most two states per word. A state represents a substring and
those of its suffixes that have the same end positions; its suffix link points to the state of the next shorter suffix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from locusmill.llm.hashing import NOT_FOUND, HashTable
from locusmill.llm.spans import lengths_to_offsets, concat_ranges

ROOT = 0


class SuffixAutomaton:
    """Matches windows of the indexed sequences. A window is a ``width``-word n-gram, or an entire shorter sequence."""

    def __init__(self, sequences: Sequence[Sequence[int]], width: int):
        builder = _AutomatonBuilder()
        prefix_states = [builder.add(sequence) for sequence in sequences]
        self._lengths = np.array(builder.lengths, np.int32)
        self._links = np.array(builder.links, np.int32)
        keys = np.fromiter(
            (
                state << 32 | word
                for state, arcs in enumerate(builder.arcs)
                for word in arcs
            ),
            np.uint64,
        )
        self._arcs = HashTable(
            [keys],
            np.fromiter(
                (target for arcs in builder.arcs for target in arcs.values()), np.int32
            ),
        )

        # A state contains at most one window, so the state id also serves as the window id.
        window_states = self._nearest_ancestors(
            self._lengths[self._links] < width
        ).tolist()
        seq_ids_by_state = defaultdict(set)
        for seq_id, states in enumerate(prefix_states):
            for state in states[width - 1 :] or states[-1:]:
                seq_ids_by_state[window_states[state]].add(seq_id)
        seq_counts = np.array(
            [
                len(seq_ids_by_state.get(state, ()))
                for state in range(len(self._lengths))
            ]
        )
        self._holder_bounds = lengths_to_offsets(seq_counts)
        self._holders = np.fromiter(
            (
                seq_id
                for state in sorted(seq_ids_by_state)
                for seq_id in seq_ids_by_state[state]
            ),
            np.int32,
        )
        self._nearest_window = self._nearest_ancestors(seq_counts > 0)
        self.window_lengths = np.minimum(self._lengths, width)

    def longest_matches(
        self, words: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word in a batch of texts.

        Unknown words are passed as ``NOT_FOUND``. Matching restarts at each bigram the automaton does not accept, so
        the segments between those positions are independent and are advanced together in vectorised steps.
        """
        states = np.zeros(len(words), np.int64)
        known_positions = np.flatnonzero(words != NOT_FOUND)
        states[known_positions] = self._arcs.get(words[known_positions])
        lengths = (words != NOT_FOUND).astype(np.int64)

        extends_match = np.zeros(len(words) + 1, bool)
        bigram_ends = known_positions[1:][np.diff(known_positions) == 1]
        extends_match[bigram_ends] = (
            self._step(states[bigram_ends - 1], words[bigram_ends]) != NOT_FOUND
        )
        extends_match[text_offsets] = False
        positions = np.flatnonzero(extends_match[1:] & ~extends_match[:-1]) + 1
        while len(positions):
            states[positions], lengths[positions] = self._advance(
                states[positions - 1], lengths[positions - 1], words[positions]
            )
            positions = positions[extends_match[positions + 1]] + 1
        return states, lengths

    def occurrences(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and window id of every occurrence, given the longest matches."""
        positions = np.arange(len(states))
        windows = self._nearest_window[states]
        matches = [(positions[:0], windows[:0])]
        while len(active := np.flatnonzero(windows != ROOT)):
            positions = positions[active]
            windows = windows[active]
            is_full_match = self.window_lengths[windows] <= lengths[positions]
            matches.append((positions[is_full_match], windows[is_full_match]))
            windows = self._nearest_window[self._links[windows]]
        end_positions, windows = map(np.concatenate, zip(*matches, strict=True))
        return end_positions, windows

    def holders(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of the sequences that contain any of the given windows."""
        starts = self._holder_bounds[windows]
        return np.unique(
            self._holders[
                concat_ranges(starts, self._holder_bounds[windows + 1] - starts)
            ]
        )

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return self._arcs.get(states << 32 | words)

    def _advance(
        self, states: np.ndarray, lengths: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one known word per segment, following suffix links until a transition for it exists."""
        targets = self._step(states, words)
        while len(unmatched := np.flatnonzero(targets == NOT_FOUND)):
            states[unmatched] = self._links[states[unmatched]]
            lengths[unmatched] = self._lengths[states[unmatched]]
            targets[unmatched] = self._step(states[unmatched], words[unmatched])
        return targets, lengths + 1

    def _nearest_ancestors(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each state's nearest marked suffix-link ancestor (including itself), or the root if there is none."""
        ancestors = np.where(
            is_marked, np.arange(len(is_marked), dtype=np.int32), self._links
        )
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors


class _AutomatonBuilder:
    """Builds the automaton with the online construction algorithm. The root's suffix link points to itself."""

    def __init__(self):
        self.arcs: list[dict[int, int]] = [{}]
        self.lengths, self.links = [0], [ROOT]

    def add(self, sequence: Sequence[int]) -> list[int]:
        """Add a sequence, and return the state of each of its prefixes."""
        states = [ROOT]
        for word in sequence:
            states.append(self._extend(states[-1], word))
        return states[1:]

    def _extend(self, state: int, word: int) -> int:
        if word in self.arcs[state]:
            return self._direct_target(state, word)
        new_state = self._new_state({}, self.lengths[state] + 1, ROOT)
        while word not in self.arcs[state]:
            self.arcs[state][word] = new_state
            state = self.links[state]
        if self.arcs[state][word] != new_state:
            self.links[new_state] = self._direct_target(state, word)
        return new_state

    def _direct_target(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.arcs[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new_state(
            dict(self.arcs[target]), self.lengths[state] + 1, self.links[target]
        )
        self.links[target] = clone
        while self.arcs[state].get(word) == target:
            self.arcs[state][word] = clone
            state = self.links[state]
        return clone

    def _new_state(self, arcs: dict[int, int], length: int, link: int) -> int:
        self.arcs.append(arcs)
        self.lengths.append(length)
        self.links.append(link)
        return len(self.arcs) - 1
