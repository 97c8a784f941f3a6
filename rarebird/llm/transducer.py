"""A sorted vocabulary as a minimal acyclic transducer from terms to their ordinals.

Terms that begin or end alike share states, so the machine stays small beside
its terms, and the numbers on a term's arcs add up to its place in the sorted
vocabulary.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np


class TermTransducer:
    """Gives the ordinal of a term, from 0, and the term of an ordinal."""

    def __init__(self, terms: Iterable[bytes]):
        """Built state by state from distinct ``terms`` in ascending order of their bytes."""
        self._known: dict[tuple, int] = {}
        self._arcs: list[tuple[int, int, int]] = []
        self._final: list[bool] = []
        self._sizes: list[int] = []
        #: States along the last term that later terms may still add to: (byte before it, whether a term ends, arcs).
        path: list[tuple[int, list[bool], list[tuple[int, int]]]] = [(0, [False], [])]
        last, self.longest = b"", 0
        for term in terms:
            shared = len(os.path.commonprefix((last, term)))
            self._close(path, shared)
            path += [(byte, [False], []) for byte in term[shared:]]
            path[-1][1][0] = True
            last, self.longest = term, max(self.longest, len(term))
        self._close(path, 0)
        self.root = self._state(*path[0][1:])
        arcs = np.array(sorted(self._arcs), dtype=np.int64).reshape(-1, 3)
        self.keys, self.targets, self.before = arcs[:, 0].copy(), arcs[:, 1].astype(np.int32), arcs[:, 2].copy()
        self.final = np.array(self._final)
        self.size = self._sizes[self.root]
        del self._known, self._arcs, self._final, self._sizes

    def _close(self, path: list, depth: int) -> None:
        while len(path) > depth + 1:
            byte, final, arcs = path.pop()
            path[-1][2].append((byte, self._state(final, arcs)))

    def _state(self, final: list[bool], arcs: list[tuple[int, int]]) -> int:
        """The state that accepts the same endings as the given one; a new one if there is none."""
        like = (final[0], *arcs)
        if like not in self._known:
            state = self._known[like] = len(self._sizes)
            size = int(final[0])
            for byte, target in arcs:
                self._arcs.append((state << 8 | byte, target, size))
                size += self._sizes[target]
            self._final.append(final[0])
            self._sizes.append(size)
        return self._known[like]

    def ordinals(self, words: list[bytes]) -> np.ndarray:
        """The ordinal of each word, -1 for those that are no term; all words move through the machine together."""
        found = np.full(len(words), -1, dtype=np.int64)
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        here = np.flatnonzero(sizes <= self.longest)
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        at, left = (np.cumsum(sizes) - sizes)[here], sizes[here]
        state, ordinal = np.full(len(here), self.root, dtype=np.int64), np.zeros(len(here), dtype=np.int64)
        while len(here):
            done = left == 0
            ends = done & self.final[state]
            found[here[ends]] = ordinal[ends]
            on = ~done
            here, at, left, state, ordinal = here[on], at[on], left[on], state[on], ordinal[on]
            if not len(here) or not len(self.keys):
                break
            key = state << 8 | text[at]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[arc] == key
            arc = arc[on]
            here, at, left = here[on], at[on] + 1, left[on] - 1
            state, ordinal = self.targets[arc].astype(np.int64), ordinal[on] + self.before[arc]
        return found

    def term(self, ordinal: int) -> bytes:
        """The term of an ordinal below ``size``."""
        state, term = self.root, bytearray()
        while ordinal or not self.final[state]:
            first, end = np.searchsorted(self.keys, (state << 8, (state + 1) << 8))
            arc = first + np.searchsorted(self.before[first:end], ordinal, side="right") - 1
            term.append(int(self.keys[arc]) & 255)
            ordinal -= int(self.before[arc])
            state = int(self.targets[arc])
        return bytes(term)
