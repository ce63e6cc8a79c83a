"""License detection: find candidates with winnowed fingerprints, then verify by banded alignment.

Every task holds a small inverted index of template fingerprints and looks up each text's
three-word shingles in it. Hits on nearby diagonals mark candidate regions, and word-level
alignment runs only on those regions. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyshop.llm.kernels.alignment import align, winnow
from tallyshop.llm.kernels.ragged import lookup_indices
from tallyshop.llm.kernels.words import Words, hash_shingles
from tallyshop.llm.license_templates import TEMPLATES, Template
from tallyshop.llm.tasks import with_text_columns

SHINGLE_SIZE = 3
# Short templates use smaller winnowing windows so that they retain several fingerprints.
MAX_WINDOW = 4
MIN_FINGERPRINT_SHARE = 0.3
# Maximum distance, in words, that an alignment may drift from the diagonals of its hits.
MAX_DRIFT = 16


class _Match(NamedTuple):
    score: int
    coverage: float
    license: str
    first_word: int
    last_word: int


class _Pattern:
    """A template compiled to word hashes and fingerprints."""

    def __init__(self, template: Template):
        hashes = Words.without_punctuation(
            pa.array([template.text, template.verbatim])
        ).hashes
        self.license, (self.words, verbatim) = template.license, (
            row.tolist() for row in hashes
        )
        spans = (
            range(start, start + len(verbatim)) for start in range(len(self.words))
        )
        spans = [
            span for span in spans if self.words[span.start : span.stop] == verbatim
        ]
        if len(self.words) < SHINGLE_SIZE or not spans:
            raise ValueError(
                f"{template} needs {SHINGLE_SIZE} words, and its verbatim part in them."
            )
        self.verbatim = spans[0]
        self.drift = min(MAX_DRIFT, len(self.words) // 2)
        shingles = hash_shingles(hashes, SHINGLE_SIZE)[0]
        positions = winnow(
            shingles, min(MAX_WINDOW, len(shingles) // (2 * MAX_WINDOW) + 1)
        )
        self.fingerprints = list(zip(shingles[positions].tolist(), positions.tolist()))

    def bands(self, diagonals: list[int]) -> Iterator[range]:
        """Yield an alignment band around each cluster of diagonals with enough fingerprint hits."""
        clusters = []
        for diagonal in sorted(diagonals):
            if not clusters or diagonal - clusters[-1][0] > self.drift:
                clusters.append([])
            clusters[-1].append(diagonal)
        for cluster in clusters:
            if len(cluster) >= MIN_FINGERPRINT_SHARE * len(self.fingerprints):
                yield range(cluster[0] - self.drift, cluster[-1] + self.drift + 1)

    def match(self, words: np.ndarray, band: range) -> _Match | None:
        """Return the best alignment in the band if its verbatim phrase is intact, else None."""
        offset = max(band.start, 0)
        window = words[offset : band.stop + len(self.words)].tolist()
        if any(self.words[pos] not in window for pos in self.verbatim):
            return None
        score, alignment = align(
            self.words, window, range(band.start - offset, band.stop - offset)
        )
        shifts = {
            alignment[pos] - pos if pos in alignment else None for pos in self.verbatim
        }
        if not alignment or None in shifts or len(shifts) > 1:
            return None
        first_word = offset + min(alignment.values())
        last_word = offset + max(alignment.values())
        return _Match(
            score, len(alignment) / len(self.words), self.license, first_word, last_word
        )


def _drop_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    """Greedily select the best non-overlapping matches and return them in text order."""
    selected, covered = [], set()
    for match in sorted(matches, key=lambda m: (-m.score, -m.coverage, *m[2:])):
        positions = range(match.first_word, match.last_word + 1)
        if covered.isdisjoint(positions):
            covered.update(positions)
            selected.append(match)
    return sorted(selected, key=lambda m: m.first_word)


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float):
        postings = defaultdict(list)
        for pattern in map(_Pattern, templates):
            for fingerprint, template_pos in pattern.fingerprints:
                postings[fingerprint].append((pattern, template_pos))
        self._fingerprints = np.array(list(postings), np.uint64)
        self._postings = list(postings.values())
        self._min_coverage = min_coverage

    def _matches(self, words: np.ndarray, hits: np.ndarray) -> list[_Match]:
        """Find the matches in one text. ``hits`` holds each shingle's fingerprint index, or -1."""
        diagonals_by_pattern = defaultdict(list)
        for text_pos in np.flatnonzero(hits >= 0).tolist():
            for pattern, template_pos in self._postings[hits[text_pos]]:
                diagonals_by_pattern[pattern].append(text_pos - template_pos)
        candidates = (
            pattern.match(words, band)
            for pattern, diagonals in diagonals_by_pattern.items()
            for band in pattern.bands(diagonals)
        )
        matches = [
            match
            for match in candidates
            if match and match.coverage >= self._min_coverage
        ]
        return _drop_overlapping_matches(matches)

    def __call__(self, texts: pa.Array) -> dict:
        words = Words.without_punctuation(texts)
        shingles = hash_shingles(words.hashes, SHINGLE_SIZE)
        hits = shingles.holding(lookup_indices(self._fingerprints, shingles.values))
        matches_by_row = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(hits.where(hits.values >= 0).sizes):
            for match in self._matches(words.hashes[row], hits[row]):
                span = words.span(row, match.first_word, match.last_word)
                matches_by_row[row].append((match.license, match.coverage, *span))
        licenses = [
            sorted({license for license, *_ in matches}) for matches in matches_by_row
        ]
        return {"licenses": licenses, "license_matches": matches_by_row}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Scan each document's full text and add ``licenses`` (sorted) and ``license_matches``.

    Each match has a ``license``, a ``coverage`` (the fraction of template words matched), and
    zero-based ``start`` and ``end`` code point offsets. Case, punctuation and line breaks are
    ignored. Overlaps are resolved by alignment score, then coverage, then license name.

    Null or empty texts have no matches. Rows are scanned independently, so duplicates are
    preserved. Existing output columns are overwritten.
    """
    match_type = "struct<license: string, coverage: double, start: long, end: long>"
    schema = f"licenses array<string>, license_matches array<{match_type}>"
    return with_text_columns(docs, _LicenseScanner(templates, min_coverage), schema)
