"""Generalized suffix automaton over a collection of byte strings (Blumer et al., 1985)."""

from collections.abc import Iterable

ROOT = 0


class SuffixAutomaton:
    """An automaton that recognizes exactly the substrings of the input texts, starting at `ROOT`.

    Each state represents substrings with the same set of end positions. Per state, `moves` holds
    the transitions, `length` the length of the longest substring, and `link` the suffix link, which
    points to the state of the longest suffix that belongs to a different state.
    """

    def __init__(self, texts: Iterable[bytes]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for text in texts:
            state = ROOT
            for byte in text:
                state = self._extend(state, byte)

    def state_of(self, substring: bytes) -> int:
        """Return the state reached by `substring`, which must occur in one of the texts."""
        state = ROOT
        for byte in substring:
            state = self.moves[state][byte]
        return state

    def _extend(self, state: int, byte: int) -> int:
        if byte in self.moves[state]:
            return self._isolate(state, byte)
        new_state = self._add({}, ROOT, self.length[state] + 1)
        while state >= 0 and byte not in self.moves[state]:
            self.moves[state][byte] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._isolate(state, byte)
        return new_state

    def _isolate(self, state: int, byte: int) -> int:
        """Return the state whose longest string is that of `state` plus `byte`; clone if needed."""
        target = self.moves[state][byte]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(byte) == target:
            self.moves[state][byte] = clone
            state = self.link[state]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.length.append(length)
        return len(self.moves) - 1
