"""A generalised suffix automaton that matches any word n-gram from a set of sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton over sequences of word IDs, with an index of their windows.

    A window is any ``window`` consecutive words of a sequence, or the whole sequence if shorter.
    Each window belongs to one state, and ``holders`` maps ``(state, size)`` to sequence indices.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], window: int):
        self.window = window
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = self._extend(state, word)
        self._index_windows(sequences)

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state(self.length[last] + 1, ROOT, {})
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the successor exactly one word longer than ``state``, cloning if necessary."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _index_windows(self, sequences: Sequence[Sequence[int]]) -> None:
        """Precompute suffix-link shortcuts from each state to the windows that end there."""
        states_by_length = sorted(
            range(1, len(self.length)), key=self.length.__getitem__
        )
        self._full = list(range(len(self.length)))
        for state in states_by_length:
            if self.length[self.link[state]] >= self.window:
                self._full[state] = self._full[self.link[state]]
        self._short = [ROOT] * len(self.length)
        postings = defaultdict(list)
        for sequence_idx, sequence in enumerate(sequences):
            states = [state for state, _ in self.stream(sequence)]
            for state in {self._full[state] for state in states[self.window - 1 :]}:
                postings[state, self.window].append(sequence_idx)
            if 0 < len(sequence) < self.window:
                self._short[states[-1]] = states[-1]
                postings[states[-1], len(sequence)].append(sequence_idx)
        for state in states_by_length:
            self._short[state] = self._short[state] or self._short[self.link[state]]
        self.holders = dict(postings)

    def stream(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions = self.moves
        link = self.link
        length = self.length
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(word, ROOT)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def windows(
        self, words: Sequence[int]
    ) -> Iterator[tuple[int, int, tuple[int, int]]]:
        """Yield the last word's position, match length and ``holders`` key of each window match."""
        for position, (state, match_length) in enumerate(self.stream(words)):
            if match_length >= self.window:
                yield position, match_length, (self._full[state], self.window)
            short_state = self._short[state]
            while short_state:
                if self.length[short_state] <= match_length:
                    yield position, match_length, (
                        short_state,
                        self.length[short_state],
                    )
                short_state = self._short[self.link[short_state]]
