"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in the
shared directory, so losing an executor recomputes at most part of one stage. All stages except the
last preserve the input columns. See the individual operators for how nulls, duplicates and empty
input are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyshop.llm import language, minhash, mixing, pieces, toxicity
from tallyshop.llm.corpus import compute_mix_rates, read_table, train_toxicity_chain
from tallyshop.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity chain trained on ``labels``. No-op without labels."""
    return toxicity.drop_toxic(
        docs, train_toxicity_chain(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or match no labelled language with confidence."""
    return language.filter_by_language(docs, language.train_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target. Copies keep their id."""
    return mixing.resample_by_source(
        docs, compute_mix_rates(docs, mixing.word_count("text"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and flag whether the encoding round-trips."""
    return pieces.encode(docs, pieces.PieceModel.load()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the corpus directory ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
