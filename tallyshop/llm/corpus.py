"""Table loading, label mapping and source mixing shared by the corpus jobs and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tallyshop.llm import mixing, toxicity
from tallyshop.session import apply_job_settings
from tallyshop.sources.tables import table_path

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPETITIONS = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return apply_job_settings(spark).read.parquet(table_path(data_dir, name))


def train_toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityChain:
    """Train a classifier chain that predicts spam (labelled ``quality = 0``), then toxicity."""
    category_labels = labels.selectExpr("doc_id", "quality = 0 AS spam", "toxic")
    return toxicity.train_chain(docs, category_labels, ["spam", "toxic"])


def compute_mix_rates(docs: DataFrame, token_count: Column) -> DataFrame:
    """Compute sampling rates for a ``SOURCE_WEIGHTS`` mix with as many tokens as ``docs``."""
    sources = mixing.with_round_robin_weights(
        mixing.compute_source_sizes(docs, token_count), SOURCE_WEIGHTS
    )
    return mixing.compute_sampling_rates(sources, max_rate=MAX_REPETITIONS)
