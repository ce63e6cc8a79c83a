"""Streaming Viterbi segmentation of text into subword pieces."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0
# Trie key that stores the score and text of the piece ending at a node.
_TERMINAL_KEY = ""


@dataclass(slots=True, eq=False)
class _LatticeNode:
    """A character boundary, with the score, last piece and backpointer of its best path."""

    position: int
    score: float
    piece: str
    previous: _LatticeNode | None


def _find_common_ancestor(nodes: set[_LatticeNode]) -> _LatticeNode:
    """Return the latest node shared by the paths to all ``nodes``. Empties the set."""
    while len(nodes) > 1:
        latest = max(nodes, key=lambda node: node.position)
        nodes.remove(latest)
        nodes.add(latest.previous)
    return nodes.pop()


def _commit(end: _LatticeNode) -> Iterator[str]:
    """Return the pieces from the last commit to ``end``, and unlink that part of the path."""
    pieces, node = [], end
    while node.previous:
        pieces.append(node.piece)
        node = node.previous
    end.previous = None
    return reversed(pieces)


def survive_merging(priorities: Mapping[str, float], left: str, right: str) -> bool:
    """Return whether byte-pair encoding (BPE) splits ``left + right`` into exactly those pieces.

    ``left`` may be "". The BPE output is the only segmentation in which every adjacent pair passes
    this check (Berglund and van der Merwe, 2023).
    """
    symbols, boundary = list(left + right), len(left)
    while len(symbols) > 1:
        pair_priorities = [
            priorities.get(a + b, -math.inf) for a, b in pairwise(symbols)
        ]
        merge_index = pair_priorities.index(max(pair_priorities))
        if pair_priorities[merge_index] == -math.inf:
            break
        if merge_index + 1 == boundary:
            return False
        symbols[merge_index] += symbols.pop(merge_index + 1)
        boundary -= merge_index < boundary
    return len(symbols) == 1 + bool(left)


class StreamingViterbi:
    """Segments text into the pieces that maximise the sum of their ``scores``.

    If ``may_follow`` is given, every adjacent pair of pieces must satisfy that predicate. An
    out-of-vocabulary character is emitted as its own piece.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        may_follow: Callable[[str, str], bool] | None = None,
    ):
        self._tree: dict = {}
        for piece, score in scores.items():
            node = self._tree
            for char in piece:
                node = node.setdefault(char, {})
            node[_TERMINAL_KEY] = (score, piece)
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._longest = max(map(len, scores))
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._may_follow = may_follow

    def cut(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces once later input cannot change them. Ties go to the longer last piece.

        The active window holds the start nodes of partially matched pieces, so its size is bounded
        by the longest piece. Every future path passes through one of these nodes, so everything
        before their common ancestor is final. The ancestor search runs once per maximum piece
        length and backs off while the paths have not converged, which keeps the runtime linear.
        """
        may_follow = self._may_follow
        current, active, next_commit = _LatticeNode(0, 0.0, "", None), [], self._longest
        for position, char in enumerate(characters, 1):
            active.append((current, self._tree))
            next_active = []
            best_score = -math.inf
            best_piece = char
            previous = current
            for start, trie_node in active:
                if trie_node := trie_node.get(char):
                    next_active.append((start, trie_node))
                    score, piece = trie_node.get(_TERMINAL_KEY) or (-math.inf, "")
                    score += start.score
                    if score > best_score and (
                        not may_follow or may_follow(start.piece, piece)
                    ):
                        best_score = score
                        best_piece = piece
                        previous = start
            if (
                char not in self._characters
                and current.score + self._unknown_score > best_score
            ):
                best_score = current.score + self._unknown_score
                best_piece = char
                previous = current
            active, current = next_active, _LatticeNode(
                position, best_score, best_piece, previous
            )
            if position == next_commit:
                ancestor = _find_common_ancestor(
                    {current, *(start for start, _ in active)}
                )
                yield from _commit(ancestor)
                next_commit += max(self._longest, position - ancestor.position)
        yield from _commit(current)
