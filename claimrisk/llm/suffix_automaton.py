"""A generalised suffix automaton for matching substrings of multiple sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton built incrementally (Blumer et al., 1985), restarting from the root for each sequence.

    Each state represents the substrings that share a set of end positions. ``moves`` holds its transitions, ``longest``
    the length of its longest substring, and ``link`` its suffix link.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each symbol, yield the state and length of the longest suffix that occurs in an indexed sequence."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(symbol, ROOT)
            length = length + 1 if state != ROOT else 0
            yield state, length

    def suffix_states(self, state: int, min_length: int = 1) -> Iterator[int]:
        """Yield ``state`` and its suffix-link ancestors while their longest substring is at least ``min_length``."""
        while self.longest[state] >= min_length:
            yield state
            state = self.link[state]

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._solid_target(last, symbol)
        new_state = self._add_state(self.longest[last] + 1, {}, ROOT)
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._solid_target(last, symbol)
        return new_state

    def _solid_target(self, source: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``source`` plus ``symbol``, cloning one if needed."""
        target = self.moves[source][symbol]
        if self.longest[target] == self.longest[source] + 1:
            return target
        clone = self._add_state(
            self.longest[source] + 1, dict(self.moves[target]), self.link[target]
        )
        self.link[target] = clone
        while source >= 0 and self.moves[source].get(symbol) == target:
            self.moves[source][symbol] = clone
            source = self.link[source]
        return clone

    def _add_state(
        self, max_length: int, transitions: dict[int, int], suffix_link: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
