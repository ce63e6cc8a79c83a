"""Aggregate local hash counts and return to each requester the global counts of its own hashes.

A requester (``asker``) range-partitions its sorted hashes and local counts by hash prefix. Each
range sums the counts it receives and responds to every requester in the order of its hashes.
Requests (``QUESTIONS``) and responses (``ANSWERS``) are shuffled as packed arrays, at a few bytes
per hash. A requester sends each hash only once, so frequent hashes do not cause skew.

With very many ranges, those arrays would shrink to single hashes. To bound the fan-out, requesters
send to a limited number of coarser ranges, where relays merge the requests and forward them.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshop.llm.kernels.packing import pack, unpack
from tallyshop.llm.kernels.ragged import RaggedArray
from tallyshop.llm.tasks import repartition_and_group
from tallyshop.workspace import materialize

# Maximum number of additional hash prefix bits consumed per step.
BITS_PER_STEP = 11

QUESTIONS = "range long, asker long, gaps binary, counts binary"
# The ``occurring`` column sums to the number of hashes with a nonzero count.
ANSWERS = "range long, asker long, counts binary, occurring long"


def build_count_requests(
    asker: pa.Scalar, hashes: np.ndarray, counts: np.ndarray, prefix_bits: int
) -> pa.Table:
    """Build ``QUESTIONS`` rows for sorted, distinct hashes, one per prefix of ``prefix_bits`` bits."""
    ranges, starts = np.unique(hashes >> 1 >> (63 - prefix_bits), return_index=True)
    parts = [slice(*bounds) for bounds in pairwise([*starts, len(hashes)])]
    return pa.table(
        {
            "range": ranges.astype(np.int64),
            "asker": pa.repeat(asker, len(parts)),
            "gaps": [
                pack(np.diff(hashes[part], prepend=np.uint64(0))) for part in parts
            ],
            "counts": [pack(counts[part]) for part in parts],
        }
    )


def unpack_response_counts(answers: pa.Table) -> np.ndarray:
    """Unpack the counts from all of one requester's ``ANSWERS`` rows, in hash order."""
    return np.hstack(
        [unpack(packed.as_py()) for packed in answers.sort_by("range")["counts"]]
    )


class _CountAggregator:
    """Aggregates requests into distinct ``hashes`` and their summed ``counts``."""

    def __init__(self, questions: pa.Table):
        request_hashes = [
            unpack(deltas.as_py(), np.uint64).cumsum() for deltas in questions["gaps"]
        ]
        local_counts = [unpack(counts.as_py()) for counts in questions["counts"]]
        self.hashes, indices = np.unique(np.hstack(request_hashes), return_inverse=True)
        self.counts = np.bincount(indices, np.hstack(local_counts))
        self._asked = RaggedArray.from_sizes(
            indices, np.array([len(hashes) for hashes in request_hashes])
        )
        self._senders = questions.select(["range", "asker"])

    def answers(self, global_counts: np.ndarray, num_nonzero: int) -> pa.Table:
        """Build an ``ANSWERS`` row for each request from the global count of each hash."""
        counts = pa.array(pack(global_counts[indices]) for indices in self._asked)
        nonzero_column = pa.array([num_nonzero] + [0] * (len(counts) - 1), pa.int64())
        return self._senders.append_column("counts", counts).append_column(
            "occurring", nonzero_column
        )


def _build_responses(questions: pa.Table) -> pa.Table:
    aggregator = _CountAggregator(questions)
    return aggregator.answers(aggregator.counts, np.count_nonzero(aggregator.counts))


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    return _CountAggregator(questions).answers(
        unpack_response_counts(answers), sum(answers["occurring"].to_pylist())
    )


def exchange_counts(
    build_requests: Callable[[int], DataFrame], final_bits: int, bits_read: int = 0
) -> DataFrame:
    """Run the count exchange and return the materialized ``ANSWERS`` rows.

    ``build_requests`` takes a prefix length in bits and returns the ``QUESTIONS`` rows for it.
    All requests for one range at ``final_bits`` must fit in a single task.
    """
    prefix_bits = min(bits_read + BITS_PER_STEP, final_bits)
    if prefix_bits == final_bits:
        return materialize(
            repartition_and_group(build_requests(prefix_bits), "range").applyInArrow(
                _build_responses, ANSWERS
            )
        )
    relay_id = F.pmod(F.xxhash64("asker"), F.lit(2 ** (final_bits - prefix_bits)))
    relay_groups = repartition_and_group(
        materialize(build_requests(prefix_bits).withColumn("relay", relay_id)),
        "range",
        "relay",
    )

    def forward_requests(next_prefix_bits: int) -> DataFrame:
        def merge_requests(questions: pa.Table) -> pa.Table:
            aggregator = _CountAggregator(questions)
            return build_count_requests(
                questions["relay"][0],
                aggregator.hashes,
                aggregator.counts,
                next_prefix_bits,
            )

        return relay_groups.applyInArrow(merge_requests, QUESTIONS)

    parent_range = F.shiftright("range", min(BITS_PER_STEP, final_bits - prefix_bits))
    responses = exchange_counts(forward_requests, final_bits, prefix_bits).withColumn(
        "coarser", parent_range
    )
    cogrouped = relay_groups.cogroup(
        repartition_and_group(responses, "coarser", "asker")
    )
    return materialize(cogrouped.applyInArrow(_relay_responses, ANSWERS))
