"""Winnowing and banded local sequence alignment."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MATCH_SCORE, EDIT_COST = 2, 1


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each window (Schleimer, Wilkerson and Aiken, 2003).

    Any run of ``window_size`` consecutive hashes therefore contains a selected hash. A shorter
    sequence is treated as a single window.
    """
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(windows.argmin(1) + np.arange(len(windows)))


def align(pattern: Sequence, text: Sequence, band: range) -> tuple[int, dict[int, int]]:
    """Return the best local alignment's score and matched positions (Smith and Waterman, 1981).

    Pattern position ``i`` can only align with text position ``j`` if ``j - i`` is in ``band``.
    """
    # Each cell holds a score and its traceback: a linked list of matches, most recent first.
    best = empty = (0, None)
    prev_row = [empty] * (len(band) + 1)
    for position, token in enumerate(pattern):
        row = [empty] * (len(band) + 1)
        left = empty
        text_start = position + band.start
        for offset in range(
            max(0, -text_start), min(len(band), len(text) - text_start)
        ):
            diagonal = prev_row[offset]
            above = prev_row[offset + 1]
            source = left if left[0] > above[0] else above
            source = source if source[0] > diagonal[0] else diagonal
            left = (
                (source[0] - EDIT_COST, source[1]) if source[0] > EDIT_COST else empty
            )
            if (
                text[text_start + offset] == token
                and diagonal[0] + MATCH_SCORE >= left[0]
            ):
                left = (
                    diagonal[0] + MATCH_SCORE,
                    (position, text_start + offset, diagonal[1]),
                )
                best = left if left[0] > best[0] else best
            row[offset] = left
        prev_row = row
    (score, traceback), matches = best, {}
    while traceback:
        position, matches[position], traceback = traceback
    return score, matches
