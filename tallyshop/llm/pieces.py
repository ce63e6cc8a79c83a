"""Shuffle-free SentencePiece encoding (using streaming Viterbi) and decoding.

The ``sentencepiece`` package is only used to read the model file. For a unigram model, the search
finds the most likely segmentation. A BPE model has merge priorities instead of probabilities, so
two pieces may only be adjacent if BPE would leave them unmerged, and the single remaining path is
the BPE segmentation. In both cases the token ids match the package's output for the same text.

Text is never normalised, and a literal space marker (U+2581) is encoded as that character rather
than as a space. With byte fallback, encoding is therefore lossless.
"""

from __future__ import annotations

import functools
import os
from array import array
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyshop.llm.kernels.ragged import RaggedArray
from tallyshop.llm.kernels.viterbi import StreamingViterbi, survive_merging
from tallyshop.llm.kernels.words import encode_utf8
from tallyshop.llm.tasks import prepare_workers, with_text_columns

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# Per-worker LRU cache sizes for encoded short segments and for piece adjacency checks.
CACHED_SEGMENTS = 1 << 18
CACHED_PAIRS = 1 << 18
MAX_CACHED_CHARS = 32
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model that is shipped to the executors."""

    content: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a local model file, defaulting to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Name a SentencePiece model file, or set TOKENIZER_DIR.")
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
            ).read_bytes()
        )


def _build_segmenter(scores: dict[str, float]) -> StreamingViterbi:
    """Build the Viterbi segmenter. All-integer scores are treated as BPE merge priorities."""
    if not all(score.is_integer() for score in scores.values()):
        return StreamingViterbi(scores)
    may_follow = functools.lru_cache(CACHED_PAIRS)(
        functools.partial(survive_merging, scores)
    )
    return StreamingViterbi(dict.fromkeys(scores, 0.0), may_follow)


def _byte_pairs(text: np.ndarray) -> np.ndarray:
    return text[:-1].astype(np.uint16) << 8 | text[1:]


class Codec:
    """Encodes and decodes batches with one model."""

    def __init__(self, model: PieceModel):
        processor = SentencePieceProcessor(model_proto=model.content)
        token_ids = list(range(len(processor)))
        scores = processor.get_score(token_ids)
        self._unknown = processor.unk_id()
        self._byte_ids = {}
        self._prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""
        self._ids = {}
        token_bytes = [b""] * len(token_ids)
        for token_id, piece in enumerate(processor.id_to_piece(token_ids)):
            if processor.is_byte(token_id):
                token_bytes[token_id] = bytes([int(piece.strip("<>"), 16)])
                self._byte_ids[token_bytes[token_id][0]] = token_id
            elif processor.is_unknown(token_id):
                token_bytes[token_id] = "\N{REPLACEMENT CHARACTER}".encode()
            elif not processor.is_control(token_id) and not processor.is_unused(
                token_id
            ):
                piece = piece.replace(_SPACE_MARK, " ")
                self._ids[piece], token_bytes[token_id] = token_id, piece.encode()
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self.viterbi = _build_segmenter(
            {piece: scores[token_id] for piece, token_id in self._ids.items()}
        )
        self._remembered = functools.lru_cache(CACHED_SEGMENTS)(self._packed_ids)
        # All paths converge at a character boundary whose byte pair occurs in no piece.
        self._separates = np.arange(1 << 16) & 0xC0 != 0x80
        for piece in self._ids:
            self._separates[_byte_pairs(np.frombuffer(piece.encode(), np.uint8))] = (
                False
            )

    def _packed_ids(self, segment: str) -> bytes:
        ids = array("i")
        for piece in self.viterbi.cut(segment):
            if piece in self._ids or not self._byte_ids:
                ids.append(self._ids.get(piece, self._unknown))
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split at boundaries no piece can span; return the segments and each text's offset."""
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        text = encode_utf8(
            pc.binary_join_element_wise(prefixes, texts.cast(pa.string()), "")
        )
        is_boundary = np.zeros(len(text.values) + 1, bool)
        is_boundary[1:-1] = self._separates.take(_byte_pairs(text.values))
        is_boundary[text.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(text.values)
        segments = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
        return segments, np.searchsorted(boundaries, text.offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, returning null for a null text."""
        segments, segment_offsets = self._segments(texts)
        segments = segments.dictionary_encode()
        packed = [
            (
                self._remembered(segment)
                if len(segment) <= MAX_CACHED_CHARS
                else self._packed_ids(segment)
            )
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        raw = encode_utf8(pa.array(packed, pa.large_binary()))
        ids_by_segment = RaggedArray(
            raw.values.view(np.intc), raw.offsets // np.intc().itemsize
        )
        ids = ids_by_segment.take(segments.indices.to_numpy())
        offsets = pa.array(ids.offsets[segment_offsets], pa.int32())
        return pa.ListArray.from_arrays(offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, returning null for a null list."""
        rows = RaggedArray.from_arrow(ids)
        in_vocab = (rows.values >= 0) & (rows.values < len(self._spellings))
        token_ids = np.where(in_vocab, rows.values, self._unknown).astype(np.int32)
        token_bytes = encode_utf8(self._spellings.take(token_ids))
        texts = RaggedArray(token_bytes.values, token_bytes.offsets[rows.offsets])
        decoded = [
            str(text, "utf-8", "replace").removeprefix(self._prefix) for text in texts
        ]
        return pa.array(decoded, pa.string(), mask=np.asarray(ids.is_null()))


@functools.lru_cache(maxsize=1)
def _get_codec(model: PieceModel) -> Codec:
    """Return the worker's shared codec, so its caches are reused across tasks."""
    return Codec(model)


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full text, adding ``token_ids``, their count ``n_tokens``, and a ``round_trip``
    flag indicating whether decoding restores the text.

    A null text gives null ids and an empty text gives an empty list; both count 0 tokens. Rows are
    encoded independently, so duplicates are kept. Existing columns with these names are replaced.
    """

    def encode_texts(texts: pa.Array) -> dict:
        ids = _get_codec(model).encode(texts)
        return {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids).fill_null(0),
            "round_trip": pc.equal(_get_codec(model).decode(ids), texts).fill_null(
                True
            ),
        }

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_text_columns(docs, encode_texts, schema)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing one.

    A null list gives null text, and control ids are skipped. Null or unknown ids and invalid UTF-8
    bytes decode to the replacement character.
    """
    prepare_workers(df.sparkSession)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _get_codec(model).decode(ids)

    return df.withColumn("text", decode_ids("token_ids"))
