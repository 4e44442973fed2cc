"""A generalised suffix automaton: the minimal automaton that accepts every token substring of a set of items."""

import bisect
from collections.abc import Sequence

import numpy as np
import pandas as pd

from chartmill.llm import arrays

_TOKEN_BITS = 32
# Sentinel that sorts after every real transition and leads to the root.
_NO_TRANSITION = (2**62, 0)


class _AutomatonBuilder:
    """The online construction of Blumer et al., restarted at the root for every item."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.longest = [-1], [0]

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.links) - 1

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.links[target], self.longest[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token], state = clone, self.links[state]
        return clone

    def extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._new_state({}, 0, self.longest[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token], state = new_state, self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state


class SuffixAutomaton:
    """Finds substrings of the items in texts. A window of item ``i`` is ``window_sizes[i]`` consecutive tokens."""

    def __init__(self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]):
        builder = _AutomatonBuilder()
        for tokens in items:
            state = 0
            for token in tokens:
                state = builder.extend(state, token)
        transitions = [
            (state << _TOKEN_BITS | symbol, target)
            for state, outgoing in enumerate(builder.moves)
            for symbol, target in outgoing.items()
        ]
        keys, self._targets = np.array([*sorted(transitions), _NO_TRANSITION]).T.copy()
        self._moves = pd.Index(keys)
        self._links = np.maximum(builder.links, 0)
        self._longest = np.array(builder.longest)
        self._limits = np.array(window_sizes, np.int64)
        self._mark_windows(builder, items, window_sizes)

    def _mark_windows(
        self,
        builder: _AutomatonBuilder,
        items: Sequence[Sequence[int]],
        window_sizes: Sequence[int],
    ) -> None:
        """Mark each state with the items that have a window in it, and record its nearest marked suffix state."""
        marks = set()
        for item_idx, (tokens, window_size) in enumerate(
            zip(items, window_sizes, strict=True)
        ):
            state = 0
            for prefix_length, token in enumerate(tokens, 1):
                state = builder.moves[state][token]
                while builder.longest[builder.links[state]] >= window_size:
                    state = builder.links[state]
                if prefix_length >= window_size:
                    marks.add((state, item_idx))
        states, self._marked_items = np.array(sorted(marks), np.int64).reshape(-1, 2).T
        self._mark_bounds = np.searchsorted(states, np.arange(len(self._links) + 1))
        nearest = np.where(
            np.diff(self._mark_bounds) > 0, np.arange(len(self._links)), self._links
        )
        while (nearest[nearest] != nearest).any():
            nearest = nearest[nearest]
        self._nearest_marked = nearest

    def _move(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each state and token, or the root where there is no transition."""
        return self._targets[self._moves.get_indexer(states << _TOKEN_BITS | tokens)]

    def scan(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state after each token in a batch of texts, and the length of the longest match ending there.

        Unknown tokens are -1. A match never spans a bigram that is absent from all items. Unigram and bigram
        matches therefore use vectorised lookups, and only tokens that may extend them are processed sequentially.
        """
        states = self._move(np.zeros_like(tokens), tokens)
        lengths = np.minimum(states, 1)
        bigram_states = np.zeros(len(tokens) + 1, np.int64)
        bigram_starts = np.flatnonzero(lengths[:-1] & lengths[1:])
        bigram_states[bigram_starts + 1] = self._move(
            states[bigram_starts], tokens[bigram_starts + 1]
        )
        bigram_states[offsets] = 0
        match_ends = np.flatnonzero(bigram_states)
        states[match_ends], lengths[match_ends] = bigram_states[match_ends], 2
        self._walk(
            match_ends[bigram_states[match_ends - 1] > 0].tolist(),
            tokens.data,
            states.data,
            lengths.data,
        )
        return states, lengths

    def _walk(
        self,
        positions: list[int],
        tokens: memoryview,
        states: memoryview,
        lengths: memoryview,
    ) -> None:
        """Extend the previous match by each position's token, following suffix links until a transition exists."""
        transition_keys = self._moves.to_numpy().data
        targets = self._targets.data
        suffix_links = self._links.data
        max_lengths = self._longest.data
        for pos in positions:
            state, length = states[pos - 1], lengths[pos - 1]
            while (
                transition_keys[
                    idx := bisect.bisect_left(
                        transition_keys, key := state << _TOKEN_BITS | tokens[pos]
                    )
                ]
                != key
            ):
                state = suffix_links[state]
                length = max_lengths[state]
            states[pos], lengths[pos] = targets[idx], length + 1

    def windows(
        self, states: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, list[set]]:
        """Given ``scan`` output, return the longest window size ending at each token and each text's matched items."""
        window_sizes = np.zeros(len(states), np.int64)
        items_by_text = [set() for _ in offsets[1:]]
        positions = np.flatnonzero(self._nearest_marked[states])
        matches, match_indices = np.unique(
            states[positions] << _TOKEN_BITS | lengths[positions], return_inverse=True
        )
        text_indices = (
            np.searchsorted(offsets, positions[np.argsort(match_indices)], "right") - 1
        )
        match_offsets = arrays.lengths_to_offsets(np.bincount(match_indices))
        max_window_sizes = np.zeros(len(matches), np.int64)
        for match_idx, match in enumerate(matches.tolist()):
            state, length = divmod(match, 2**_TOKEN_BITS)
            matched_items = []
            while state := self._nearest_marked[state]:
                candidate_items = self._marked_items[
                    self._mark_bounds[state] : self._mark_bounds[state + 1]
                ]
                matched_items += candidate_items[
                    self._limits[candidate_items] <= length
                ].tolist()
                state = self._links[state]
            max_window_sizes[match_idx] = self._limits[matched_items].max(initial=0)
            for text_idx in set(
                text_indices[
                    match_offsets[match_idx] : match_offsets[match_idx + 1]
                ].tolist()
            ):
                items_by_text[text_idx].update(matched_items)
        window_sizes[positions] = max_window_sizes[match_indices]
        return window_sizes, items_by_text
