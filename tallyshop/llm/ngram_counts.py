"""Compute the training-set counts of the n-grams ending at each token of a corpus.

Counts are neither pruned nor broadcast. Documents are stored in chunks of about half a million
tokens. Each chunk counts its n-grams locally and fetches their global counts through
``count_exchange``. N-gram orders are processed one at a time to limit disk usage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.llm.count_exchange import (
    QUESTIONS,
    unpack_response_counts,
    exchange_counts,
    build_count_requests,
)
from tallyshop.llm.kernels.packing import pack, unpack
from tallyshop.llm.kernels.ragged import RaggedArray
from tallyshop.llm.kernels.words import Words, combine_hashes
from tallyshop.llm.tasks import (
    discarding_shuffles,
    prepare_workers,
    repartition_and_group,
    text_slices,
)
from tallyshop.primitives.frames import union_with_label
from tallyshop.workspace import materialize

CHUNK_TOKENS = 1 << 19
RANGE_TOKENS = 1 << 21

# Sentinel hashes for start-of-text padding and the end-of-text token.
_START, _END = 1, 2
_CHUNK = "documents array<struct<doc_id: long, training: boolean, n_tokens: long>>"
_CHUNK += ", vocabulary binary, tokens binary"


class Chunk:
    """A batch of ``documents``, as ``(doc_id, training, n_tokens)``, and their token hashes."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.documents = pa.Table.from_struct_array(row["documents"][0].values)
        vocabulary = unpack(row["vocabulary"][0].as_py(), np.uint64)
        sizes = self.documents["n_tokens"].to_numpy()
        self.tokens = RaggedArray.from_sizes(
            vocabulary[unpack(row["tokens"][0].as_py())], sizes
        )
        self.is_training = np.repeat(self.documents["training"].to_numpy(), sizes)

    def preceding(self, values: np.ndarray, at_start: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``at_start`` for the first."""
        shifted = np.roll(values, 1)
        shifted[self.tokens.offsets[:-1]] = at_start
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram of length ``order`` ending at each token."""
        hashes = self.tokens.values
        for _ in range(order - 1):
            hashes = combine_hashes(self.preceding(hashes, _START), self.tokens.values)
        return hashes


def _serialize_chunk(
    documents: list[pa.StructArray], tokens: list[np.ndarray]
) -> pa.RecordBatch:
    all_docs = pa.concat_arrays(documents)
    encoded = pa.array(np.hstack(tokens)).dictionary_encode()
    return pa.record_batch(
        {
            "documents": pa.ListArray.from_arrays([0, len(all_docs)], all_docs),
            "vocabulary": [pack(encoded.dictionary.to_numpy())],
            "tokens": [pack(encoded.indices.to_numpy())],
        }
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    documents, tokens = [], []
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        words = Words.between_spaces(rows["text"]).hashes
        metadata = rows.drop_columns("text").append_column(
            "n_tokens", pa.array(words.sizes + 1)
        )
        documents.append(metadata.to_struct_array())
        tokens.append(np.insert(words.values, words.offsets[1:], _END))
        if sum(map(len, tokens)) >= size:
            yield _serialize_chunk(documents, tokens)
            documents, tokens = [], []
    if any(map(len, tokens)):
        yield _serialize_chunk(documents, tokens)


def _build_ngram_requests(chunks: DataFrame, order: int, bits: int) -> DataFrame:
    """Build count requests for all n-grams in each chunk, including their local training counts."""

    def iter_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            chunk = Chunk(row)
            ngrams = chunk.ngrams(order)
            unique_ngrams, counts = np.unique(ngrams, return_counts=True)
            held_out_ngrams, held_out_counts = np.unique(
                ngrams[~chunk.is_training], return_counts=True
            )
            counts[np.searchsorted(unique_ngrams, held_out_ngrams)] -= held_out_counts
            yield from build_count_requests(
                row["chunk"][0], unique_ngrams, counts, bits
            ).to_batches()

    return chunks.mapInArrow(iter_requests, QUESTIONS)


@dataclass(frozen=True)
class CorpusTotals:
    """Document count, token count and vocabulary size of the training set."""

    texts: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized chunks and their n-gram counts for each order up to ``order``."""

    order: int
    totals: CorpusTotals
    chunks: DataFrame
    answers: DataFrame

    def map_chunks(
        self, func: Callable[[Chunk, list[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each chunk and its per-token counts, one array per n-gram order."""
        orders = range(1, self.order + 1)

        def process_chunk(row: pa.Table, responses: pa.Table) -> pa.Table:
            chunk, counts = Chunk(row), []
            for order in orders:
                _, inverse = np.unique(chunk.ngrams(order), return_inverse=True)
                counts.append(
                    unpack_response_counts(
                        responses.filter(pc.field("order") == order)
                    )[inverse]
                )
            return func(chunk, counts)

        chunks = repartition_and_group(self.chunks, "chunk")
        responses = repartition_and_group(self.answers, "asker")
        return chunks.cogroup(responses).applyInArrow(process_chunk, schema)


def count_ngrams(docs: DataFrame, is_training: Column, order: int) -> CountedCorpus:
    """Count n-grams in rows where ``is_training`` is true, and look up the counts for all rows.

    Text is tokenized on ASCII whitespace, with A to Z lowercased and one end-of-text token
    appended. Tokens and n-grams are identified by 64-bit hashes.
    """
    spark = prepare_workers(docs.sparkSession)
    chunk_size = CHUNK_TOKENS
    training_flag = F.coalesce(is_training, F.lit(False)).alias("training")
    rows = docs.select(
        F.col("doc_id").cast("long"), training_flag, F.col("text").cast("string")
    )
    chunks = rows.mapInArrow(lambda batches: _iter_chunks(batches, chunk_size), _CHUNK)
    chunks = materialize(chunks.withColumn("chunk", F.monotonically_increasing_id()))
    sums = (
        F.count_if("training"),
        F.sum(F.expr("IF(training, n_tokens, 0)")),
        F.sum("n_tokens"),
    )
    sums = chunks.select(F.inline("documents")).agg(*sums).first()
    n_train_docs, n_train_tokens, total_tokens = (value or 0 for value in sums)
    bits = (total_tokens // RANGE_TOKENS).bit_length()
    with discarding_shuffles(spark):
        responses = {
            n: exchange_counts(partial(_build_ngram_requests, chunks, n), bits)
            for n in range(1, order + 1)
        }
    totals = CorpusTotals(
        n_train_docs,
        n_train_tokens,
        responses[1].agg(F.sum("occurring")).first()[0] or 0,
    )
    return CountedCorpus(order, totals, chunks, union_with_label(responses, "order"))
