"""Resample sources to target mixture weights using only built-in Spark functions.

Tokens are summed by source and each source is assigned a sampling rate. A document is emitted
``floor(rate)`` times, plus once more with probability equal to the rate's fractional part. No step
holds all sources in one task, so sources can be as fine-grained as web domains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.llm.lots import lot
from tallyshop.primitives.frames import global_aggregates
from tallyshop.primitives.ordering import SortedPartitions, ordinal_rank
from tallyshop.workspace import materialize


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def compute_source_sizes(docs: DataFrame, token_count: Column) -> DataFrame:
    """Return one ``(source, source_size)`` row per source, treating null as its own source."""
    return docs.groupBy("source").agg(
        F.coalesce(F.sum(token_count), F.lit(0)).alias("source_size")
    )


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weight`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = ordinal_rank(sources, "_turn", [F.asc_nulls_last("source")])
    weight_index = ((F.col("_turn") - 1) % len(weights)).cast("int")
    weight = F.lit([float(w) for w in weights])[weight_index]
    return ranked.withColumn("weight", weight).drop("_turn", "_turn_total")


def compute_sampling_rates(
    sources: DataFrame, token_fraction: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add a token ``target`` and sampling ``rate`` to ``(source, source_size, weight)`` rows.

    A budget of ``token_fraction`` of all tokens is allocated by weight. Each target is capped at
    ``max_rate`` times the source size, and the excess is redistributed by weight; if all sources
    are capped, the mix falls short of the budget. A source with no tokens or no positive weight
    gets a target of zero.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")
    limit = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_rate)
    ).otherwise(0.0)
    with_limits = sources.select("source", "source_size", weight).withColumn(
        "limit", limit
    )
    cumulative = SortedPartitions(
        with_limits, [F.try_divide("limit", "weight"), "source"]
    ).running_sums(
        {
            "limits": F.col("limit"),
            "weights": F.col("weight"),
            "sizes": F.col("source_size"),
        }
    )
    # Water-filling: assuming all preceding sources are capped, compute tokens per unit of weight
    # for the rest. A wrong assumption can only underestimate, so the maximum is the true level.
    remaining_tokens = F.col("sizes_total") * token_fraction - (
        F.col("limits") - F.col("limit")
    )
    remaining_weight = F.col("weights_total") - F.col("weights") + F.col("weight")
    level = F.max(
        F.when(F.col("weight") > 0, F.try_divide(remaining_tokens, remaining_weight))
    )
    target = F.least(
        "limit", global_aggregates(cumulative, level=level)["level"] * F.col("weight")
    )
    targets = cumulative.select(
        "source", "source_size", "weight", target.alias("target")
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # Materialize so Spark knows the size of the rates table and can broadcast it if it is small.
    return materialize(targets.withColumn("rate", rate))


def resample_by_source(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Upsample or downsample ``docs`` by each source's ``rate``, leaving row contents unchanged.

    Sampling uses a hash of ``doc_id`` and the seed, so it is deterministic across reruns and task
    retries. Rows with the same id, including null, get the same random value. Rows whose source is
    missing from ``rates`` are dropped.
    """
    nested = docs.select(
        F.struct("*").alias("row"), "doc_id", F.col("source").alias("own_source")
    )
    with_rates = nested.join(
        rates.select("source", "rate"), F.expr("own_source <=> source")
    )
    n_copies = F.floor("rate").cast("int") + (
        lot(["doc_id"], seed) < F.col("rate") % 1
    ).cast("int")
    return with_rates.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), n_copies))
    ).select("row.*")
