"""A deterministic finite automaton built from a BPE merge list (Berglund, Martens and van der Merwe 2024).

Its arcs are labelled with tokens, and it accepts exactly the token sequences that the merges can produce. It starts
as a single state with a self-loop for each base symbol. Each merge of ``left`` and ``right`` then adds a gadget:

- wherever a ``left`` arc can be followed by a ``right`` arc, an arc for the merged token spans both;
- all ``left`` arcs are redirected to a copy of their target state that has no ``right`` arc.

All arcs for a token share one target, so the transition table stores only a target per token and each state's missing
arcs. A state with no ``right`` arc never gains arcs for tokens that later merges build starting with ``right``. Columns
are ordered so that these tokens are contiguous, which reduces each row to a short list of gaps (missing column ranges).
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

START_STATE = 0


class TokenAutomaton:
    """A BPE encoder. ``labels`` maps token ids to bytes, and ``merges`` lists (left, right, merged) in rank order."""

    def __init__(
        self, labels: Mapping[int, bytes], merges: Sequence[tuple[int, int, int]]
    ):
        symbols = set(labels) - {merged for _, _, merged in merges}
        _validate_merges(symbols, merges)
        self._columns, gap_ends = _column_order(max(labels) + 1, symbols, merges)
        self._targets = [START_STATE] * len(self._columns)
        self._gaps = [array("i")]
        reachable_tokens = set(symbols)
        for (left, right, merged), gap_end in zip(merges, gap_ends, strict=True):
            if {left, right} <= reachable_tokens and self.step(
                self._targets[left], right
            ) is not None:
                self._add_gadget(left, right, merged, gap_end)
                reachable_tokens.add(merged)
        self._drop_unreachable_states()
        self._tokens = {labels[token]: token for token in reachable_tokens}
        # Maximum label length for each three-byte prefix. The search for an arc starts at this length.
        self._longest = {
            label[:3]: len(label)
            for label in sorted(self._tokens, key=len)
            if len(label) > 2
        }

    def step(self, state: int, token: int) -> int | None:
        """Return the next state for ``token``, or None if ``state`` has no such transition."""
        return (
            None
            if bisect_right(self._gaps[state], self._columns[token]) % 2
            else self._targets[token]
        )

    def encode(self, word: bytes) -> list[int]:
        """Return the tokens on the unique accepted path whose labels concatenate to ``word``.

        Tries the longest arc first and backtracks at dead ends. Each prefix also has a unique accepted path, so no
        position is reached twice and the running time is linear in the word length.
        """
        get_token = self._tokens.get
        get_max_length = self._longest.get
        step = self.step
        tokens: list[int] = []
        stack: list[tuple[int, int]] = []
        state, start, size = START_STATE, 0, len(word)
        end = min(size, get_max_length(word[:3], 2))
        while start < size:
            token = get_token(word[start:end])
            if token is not None and (target := step(state, token)) is not None:
                tokens.append(token)
                stack.append((state, start))
                state = target
                start = end
                end = min(size, end + get_max_length(word[end : end + 3], 2))
            elif end > start + 1:
                end -= 1
            elif stack:
                tokens.pop()
                end = start - 1
                state, start = stack.pop()
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
        return tokens

    def _add_gadget(self, left: int, right: int, merged: int, gap_end: int) -> None:
        gaps = self._gaps[self._targets[left]]
        gap_start = self._columns[right]
        lo = bisect_left(gaps, gap_start)
        hi = bisect_right(gaps, gap_end)
        endpoints = array("i", [gap_start] * (lo % 2 == 0) + [gap_end] * (hi % 2 == 0))
        self._targets[merged] = self._targets[right]
        self._targets[left] = len(self._gaps)
        self._gaps.append(gaps[:lo] + endpoints + gaps[hi:])

    def _drop_unreachable_states(self) -> None:
        new_ids = {
            state: new_id
            for new_id, state in enumerate(sorted({START_STATE, *self._targets}))
        }
        self._gaps = [self._gaps[state] for state in new_ids]
        self._targets = [new_ids[state] for state in self._targets]


def _validate_merges(symbols: set[int], merges: Sequence[tuple[int, int, int]]) -> None:
    known_tokens = set(symbols)
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError("each merge must make a new token of two earlier ones")
        known_tokens.add(merged)


def _column_order(
    n_tokens: int, symbols: set[int], merges: Sequence[tuple]
) -> tuple[list[int], list[int]]:
    """Return each token's column and, for each merge, the end of the gap that starts at its ``right`` token's column.

    Columns are in pre-order: each token is followed by its right extensions, latest merge first, recursively.
    """
    subtree_sizes = [1] * n_tokens
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    columns, offset = [0] * n_tokens, 0
    for symbol in sorted(symbols):
        columns[symbol], offset = offset, offset + subtree_sizes[symbol]
    gap_ends = []
    for left, right, merged in merges:
        # If left == right, the gap also covers the merged token, since the first two of three equal tokens merge.
        gap_ends.append(columns[right] + subtree_sizes[right])
        subtree_sizes[left] -= subtree_sizes[merged]
        columns[merged] = columns[left] + subtree_sizes[left]
    return columns, gap_ends
