"""Vectorised 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyshop.llm.kernels.ragged import RaggedArray, ranges

_SPACE_BYTE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]
_LOWERCASE_WHITESPACE_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
_SYMBOL_TO_SPACE_TABLE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte for byte in _BYTES
)
# Masks that keep the first n bytes of a little-endian integer, for n from 0 to 8.
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that decorrelates similar 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def combine_hashes(*hash_arrays: np.ndarray) -> np.ndarray:
    """Combine arrays of hashes element-wise. The result depends on the argument order."""
    combined = hash_arrays[0].copy()
    for hashes in hash_arrays[1:]:
        combined *= _GOLDEN
        combined += hashes
    return mix64(combined)


def encode_utf8(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text. Null texts become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)
    return RaggedArray(values[offsets[0] : offsets[-1]], offsets - offsets[0])


def _encode_with_trailing_space(texts: pa.Array) -> RaggedArray:
    return encode_utf8(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )


class Words:
    """A batch of texts split into words. Null texts have no words."""

    def __init__(self, text: RaggedArray, normalised: np.ndarray):
        """Find the word boundaries in ``normalised``.

        It must align with ``text`` byte for byte, with spaces between words and after each text.
        """
        self._text = text
        padded = np.concatenate([normalised, np.zeros(8, np.uint8)])
        self._eight_bytes_from = np.ndarray(len(normalised), "<u8", padded, strides=1)
        boundaries = np.flatnonzero(np.diff(normalised != _SPACE_BYTE, prepend=False))
        self._starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - self._starts
        self._offsets = np.searchsorted(self._starts, text.offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters and split on ASCII whitespace."""
        text = _encode_with_trailing_space(texts)
        return cls(
            text,
            np.frombuffer(
                text.values.tobytes().translate(_LOWERCASE_WHITESPACE_TABLE), np.uint8
            ),
        )

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> Words:
        """Lowercase the texts and split on whitespace and common punctuation."""
        text = _encode_with_trailing_space(pc.utf8_lower(texts))
        normalised = np.frombuffer(
            bytearray(text.values).translate(_SYMBOL_TO_SPACE_TABLE), np.uint8
        )
        lead_offsets = np.flatnonzero(normalised >= 0xC2)
        first = normalised[lead_offsets]
        second = normalised[lead_offsets + 1]
        # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 and E3 80 for general and CJK punctuation.
        widths = np.select(
            [first == 0xC2, np.isin(first, (0xE2, 0xE3)) & (second == 0x80)], [2, 3]
        )
        normalised[ranges(lead_offsets, widths)] = _SPACE_BYTE
        return cls(text, normalised)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix64(
            self._eight_bytes_from[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )

    @cached_property
    def hashes(self) -> RaggedArray:
        """The hash of each full word, with one row per text."""
        hashes = self._read(self._starts, self._lengths) + self._lengths.view(np.uint64)
        long_words = np.flatnonzero(self._lengths > 8)
        extra_blocks = (self._lengths[long_words] - 1) // 8
        offsets = 8 * ranges(np.ones_like(extra_blocks), extra_blocks)
        indices = np.repeat(long_words, extra_blocks)
        block_hashes = self._read(
            self._starts[indices] + offsets, self._lengths[indices] - offsets
        )
        positional_hashes = mix64(block_hashes + offsets.view(np.uint64))
        hashes[long_words] += RaggedArray.from_sizes(
            positional_hashes, extra_blocks
        ).sums(np.uint64)
        return RaggedArray(mix64(hashes), self._offsets)

    def stems(self, size: int) -> RaggedArray:
        """Hash the first ``size`` bytes (at most 8) of each word."""
        return RaggedArray(
            self._read(self._starts, np.minimum(self._lengths, size)), self._offsets
        )

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self._text.values & 0xC0 == 0x80)

    def span(self, row: int, first_word: int, last_word: int) -> tuple[int, int]:
        """Return the zero-based start and end code point offsets of an inclusive word range."""
        first_word = self._offsets[row] + first_word
        last_word = self._offsets[row] + last_word
        end_byte = self._starts[last_word] + self._lengths[last_word]
        offsets = np.array(
            [self._text.offsets[row], self._starts[first_word], end_byte]
        )
        base, start, end = (
            offsets - np.searchsorted(self._continuation_bytes, offsets)
        ).tolist()
        return start - base, end - base


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words. Shorter rows yield one shingle, or none if empty."""
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    shingles = combine_hashes(
        *(padded[i : len(padded) - width + i] for i in range(width))
    )
    counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    starts = words.offsets[:-1] + width * np.arange(len(words))
    return RaggedArray.from_sizes(shingles[ranges(starts, counts)], counts)
