"""Exact byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of
its own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Each prefix thus
has a unique last token: the one that ends there and is compatible with the preceding last token.
"""

import math
from collections.abc import Iterable, Mapping

from matchcast.llm.suffix_automaton import ROOT, SuffixAutomaton

_PAIR_CACHE_SIZE = 300_000

# A token's id and its length in bytes.
Match = tuple[int, int]


class MergeTable:
    """BPE merge rules and a suffix automaton of the tokens. The vocabulary needs all 256 bytes."""

    def __init__(self, ids: Mapping[bytes, int], merges: Iterable[tuple[bytes, bytes]]):
        self._stride = max(ids.values()) + 1
        self._ranks: dict[int, int] = {}
        self._verdicts: dict[int, bool] = {}
        # For each token, the rank of the merge that creates it and its left and right parts.
        self._born = [-1] * self._stride
        self._left = [-1] * self._stride
        self._right = [-1] * self._stride
        tokens = [bytes([byte]) for byte in range(256)]
        for rank, (first, second) in enumerate(merges):
            left = ids[first]
            right = ids[second]
            merged = ids[first + second]
            parts_exist = all(
                len(part) == 1 or self._born[ids[part]] >= 0 for part in (first, second)
            )
            # Skip unreachable merges, where earlier merges keep the parts from ever being adjacent.
            if parts_exist and self.compatible(left, right):
                self._ranks[left * self._stride + right] = rank
                self._born[merged], self._left[merged], self._right[merged] = (
                    rank,
                    left,
                    right,
                )
                tokens.append(first + second)
        self._automaton = SuffixAutomaton(tokens)
        self._matches = _matches_by_state(
            self._automaton, {token: ids[token] for token in tokens}
        )

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids produced by applying merges in rank order. Runs in linear time."""
        transitions = self._automaton.moves
        link = self._automaton.link
        length = self._automaton.length
        matches = self._matches
        pair_cache = self._verdicts
        stride = self._stride
        last_tokens: list[Match] = [(-1, 0)]
        state, match_length = ROOT, 0
        for end, byte in enumerate(piece, 1):
            while byte not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state][byte]
            match_length += 1
            for match in matches[state]:
                token, size = match
                if size > match_length:
                    continue
                if size == end:
                    break
                pair_key = last_tokens[end - size][0] * stride + token
                is_compatible = pair_cache.get(pair_key)
                if is_compatible or (is_compatible is None and self._judge(pair_key)):
                    break
            last_tokens.append(match)

        ids, end = [], len(piece)
        while end:
            token, size = last_tokens[end]
            ids.append(token)
            end -= size
        ids.reverse()
        return ids

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the two tokens' concatenated text encodes to exactly these two tokens.

        Merges on both sides of the token boundary are undone, latest first. The pair is
        incompatible if the tokens then adjacent at the boundary would have merged earlier. For
        merges of equal rank, the leftmost is applied first.
        """
        rank_limit = math.inf
        while self._ranks.get(left * self._stride + right, math.inf) >= rank_limit:
            if self._born[left] > self._born[right]:
                rank_limit = self._born[left]
                left = self._right[left]
            elif self._born[right] >= 0:
                rank_limit = self._born[right] + 1
                right = self._left[right]
            else:
                return True
        return False

    def _judge(self, pair_key: int) -> bool:
        if len(self._verdicts) >= _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        is_compatible = self._verdicts[pair_key] = self.compatible(
            *divmod(pair_key, self._stride)
        )
        return is_compatible


def _matches_by_state(
    automaton: SuffixAutomaton, ids: Mapping[bytes, int]
) -> list[tuple[Match, ...]]:
    """Return, for each state, the tokens that are suffixes of its longest string, longest first."""
    matches: list[tuple[Match, ...]] = [()] * len(automaton.length)
    for token, token_id in ids.items():
        matches[automaton.state_of(token)] = ((token_id, len(token)),)
    for state in sorted(
        range(ROOT + 1, len(matches)), key=automaton.length.__getitem__
    ):
        matches[state] += matches[automaton.link[state]]
    return matches
