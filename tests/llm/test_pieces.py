"""Test streaming Viterbi against exhaustive search and SentencePiece, and codec round trips."""

import functools
import itertools
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyshop.llm.kernels.viterbi import StreamingViterbi
from tallyshop.llm.pieces import Codec, PieceModel, decode, encode
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def codecs(model):
    return Codec(model), SentencePieceProcessor(model_proto=model.content)


def random_scores(rng, alphabet):
    multichar_pieces = {
        "".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(60)
    }
    return {
        piece: -rng.randrange(1000, 9000) / 1024
        for piece in sorted({*alphabet, *multichar_pieces})
    }


def make_unigram_model(scores) -> PieceModel:
    """Build a unigram model from piece scores, serialised in the protobuf wire format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    normalizer_spec = encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    return PieceModel(b"".join(pieces) + normalizer_spec)


def test_streaming_viterbi_finds_optimal_segmentation():
    rng = random.Random(1)
    scores = random_scores(rng, "abc")
    viterbi = StreamingViterbi(scores)

    @functools.cache
    def compute_best_score(text):
        candidate_scores = (
            scores[p] + compute_best_score(text[len(p) :])
            for p in scores
            if text.startswith(p)
        )
        return max(candidate_scores, default=0)

    for length in range(120):
        text = "".join(rng.choices("abc", k=length))
        pieces = list(viterbi.cut(text))
        assert ("".join(pieces), sum(map(scores.get, pieces))) == (
            text,
            compute_best_score(text),
        )


def test_streaming_viterbi_emits_pieces_incrementally(codecs):
    chars_read = itertools.count()
    infinite_stream = (
        character
        for character, _ in zip(itertools.cycle("internationalisation"), chars_read)
    )
    emitted_text = "".join(
        itertools.islice(codecs[0].viterbi.cut(infinite_stream), 1000)
    )
    assert next(chars_read) - len(emitted_text) < 64


def test_unigram_encoding_matches_sentencepiece():
    rng = random.Random(2)
    model = make_unigram_model(random_scores(rng, "abé\N{LOWER ONE EIGHTH BLOCK}"))
    texts = ["".join(rng.choices("abé ", k=length)) for length in range(100)]
    expected = SentencePieceProcessor(model_proto=model.content).encode(texts)
    assert Codec(model).encode(pa.array(texts)).to_pylist() == expected


def test_bpe_encoding_matches_sentencepiece(codecs):
    (codec, reference), rng = codecs, random.Random(3)
    texts = [
        reference.decode(rng.choices(range(3, len(reference)), k=30))
        for _ in range(1000)
    ]
    texts += ["".join(rng.choices(" aae=-\n😀", k=300)) for _ in range(100)]
    texts += [character * length for character in " a=" for length in range(70)]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@settings(deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text() | st.text("a \N{LOWER ONE EIGHTH BLOCK}")))
def test_arbitrary_text_round_trips_with_both_decoders(codecs, texts):
    codec, reference = codecs
    token_ids = codec.encode(pa.array(["skipped", *texts])[1:])
    assert codec.decode(token_ids).to_pylist() == texts
    assert [reference.decode(row) or "" for row in token_ids.to_pylist()] == texts


def test_edge_case_and_duplicate_rows_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, "one", "<s> <unk> <0x41>", "  two spaces  "]
    encoded_df = encode(
        documents(spark, texts).withColumn("n_tokens", F.lit("own")), model
    )
    rows = collect_dicts(decode(encoded_df.drop("text"), model))
    assert [row["text"] for row in rows] == texts
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"] or [])
        for row in rows
    )
    assert [row["token_ids"] for row in rows[:2]] == [None, []]


def test_invalid_token_ids_decode_to_replacement_characters(spark, model):
    lone_lead_byte = 3 + 0xC3
    token_ids = [1, None, -1, 10**6, lone_lead_byte, 2]
    tokens_df = spark.createDataFrame([(token_ids,)], "token_ids array<int>")
    assert collect_tuples(decode(tokens_df, model).select("text")) == [
        ("\N{REPLACEMENT CHARACTER}" * 4,)
    ]
