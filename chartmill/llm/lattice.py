"""Segmentation lattice over a vocabulary of subword pieces, with Viterbi and N-best search.

Nodes are the positions between characters and edges are pieces. Scores are integers, so that sums are exact
and tie-breaking is deterministic regardless of how the words are batched.
"""

import heapq
import itertools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd

from chartmill.llm import arrays

NO_PIECE = -1
IMPOSSIBLE_SCORE = -(2**61)

_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class PieceTrie:
    """A trie of pieces. Transition ``steps[i]`` maps a (node, character) to node ``i + 1``, which may end a piece."""

    steps: pd.Index
    pieces: np.ndarray
    depth: int

    @classmethod
    def of(cls, piece_ids: Mapping[str, int]) -> "PieceTrie":
        prefixes = sorted(
            {piece[:length] for piece in piece_ids for length in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = pd.Index(
            [
                nodes[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        return cls(
            transitions,
            np.array(
                [piece_ids.get(prefix, NO_PIECE) for prefix in prefixes], np.int32
            ),
            max(map(len, piece_ids)),
        )

    def matches(
        self, codepoints: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each piece length with the start positions and ids of the pieces that match within a word."""
        starts = np.arange(len(codepoints))
        nodes = np.zeros(len(codepoints), np.int64)
        remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - starts
        for length in range(1, self.depth + 1):
            nodes = (
                self.steps.get_indexer(
                    nodes << _CODE_POINT_BITS | codepoints[starts + length - 1]
                )
                + 1
            )
            matched = np.flatnonzero(self.pieces[nodes] != NO_PIECE)
            yield length, starts[matched], self.pieces[nodes[matched]]
            active = np.flatnonzero((nodes > 0) & (remaining_chars[starts] > length))
            starts, nodes = starts[active], nodes[active]


class Lattice:
    """The concatenated lattices of a batch of words, after the forward Viterbi pass.

    ``pieces[length - 1, end]`` is the piece that ends at a node. ``forward`` is the best score from the first
    node to each node, ``step`` the length of the last piece on that path, and ``margin`` the score gap to the
    second-best last piece. Ties go to the longer piece.
    """

    def __init__(
        self,
        codepoints: np.ndarray,
        offsets: np.ndarray,
        trie: PieceTrie,
        scores: np.ndarray,
        unk_id: int,
    ):
        self.scores = np.append(scores, IMPOSSIBLE_SCORE)
        self.pieces = np.full((trie.depth, len(codepoints) + 1), NO_PIECE, np.int32)
        self.pieces[0, 1:] = unk_id
        max_ends = np.arange(1, len(codepoints) + 1)
        for length, starts, pieces in trie.matches(codepoints, offsets):
            self.pieces[length - 1, starts + length] = pieces
            max_ends[starts] = starts + length
        # Every path goes through the nodes that no piece spans, so the segments between them are scored in parallel.
        self._gates = np.flatnonzero(
            np.append(0, np.maximum.accumulate(max_ends))
            == np.arange(len(codepoints) + 1)
        )
        self.forward, self.step, self.margin = np.zeros(
            (3, len(codepoints) + 1), np.int64
        )
        self._advance()

    def _advance(self) -> None:
        nodes = self._gates[:-1] + 1
        ends = self._gates[1:]
        for depth in itertools.count(1):
            if not len(nodes):
                break
            lengths = np.arange(min(depth, len(self.pieces)), 0, -1)[:, None]
            totals = (
                self.forward[nodes - lengths] * (lengths < depth)
                + self.scores[self.pieces[lengths - 1, nodes]]
            )
            best = totals.argmax(axis=0), np.arange(len(nodes))
            self.forward[nodes], self.step[nodes] = totals[best], lengths[best[0], 0]
            totals[best] = IMPOSSIBLE_SCORE
            self.margin[nodes] = self.forward[nodes] - totals.max(axis=0)
            active = np.flatnonzero(nodes < ends)
            nodes, ends = nodes[active] + 1, ends[active]
        self.forward[1:] += np.repeat(
            arrays.lengths_to_offsets(self.forward[self._gates[1:]])[:-1],
            np.diff(self._gates),
        )

    def best_path(self) -> np.ndarray:
        """Backtrack along the best path and return the end node of each piece."""
        on_path = np.zeros(len(self.forward), bool)
        nodes, starts = self._gates[1:], self._gates[:-1]
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self.step[nodes]
            nodes, starts = nodes[nodes > starts], starts[nodes > starts]
        return np.flatnonzero(on_path)

    def ranked_paths(self, nodes: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Yield every path through the given words, best first, as its score and 1-based piece end positions.

        ``nodes`` holds the node after each character of the words. This is an A* search from the last node to
        the first. The forward score is an exact heuristic for the rest of a partial path, so the search only
        expands the paths that it yields.
        """
        forward = [
            0,
            *np.cumsum(self.forward[nodes] - self.forward[nodes - 1]).tolist(),
        ]
        incoming_scores = self.scores[self.pieces[:, nodes]].T
        tiebreaker = itertools.count()
        heap = [(-forward[-1], len(nodes), next(tiebreaker), 0, None)]
        while heap:
            _, node, _, path_score, tail = heapq.heappop(heap)
            if node == 0:
                ends = []
                while tail:
                    end, tail = tail
                    ends.append(end)
                yield path_score, ends
                continue
            for length, score in enumerate(incoming_scores[node - 1].tolist(), 1):
                if score != IMPOSSIBLE_SCORE:
                    priority = forward[node - length] + score + path_score
                    heapq.heappush(
                        heap,
                        (
                            -priority,
                            node - length,
                            next(tiebreaker),
                            path_score + score,
                            (node, tail),
                        ),
                    )
