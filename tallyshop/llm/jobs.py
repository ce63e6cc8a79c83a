"""Built-in jobs that run on a corpus directory containing these Parquet tables:

- ``documents``: ``doc_id``, ``text``, ``lang`` and ``source``;
- ``labels``: ``doc_id`` and binary (0/1) ``quality`` and ``toxic``, for a subset of the documents;
- ``embeddings``: ``vec_id`` and ``embedding``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.llm import (
    language,
    language_model,
    licenses,
    minhash,
    mixing,
    neighbours,
    pieces,
    sharding,
    spot_signatures,
    toxicity,
)
from tallyshop.llm.corpus import compute_mix_rates, read_table, train_toxicity_chain
from tallyshop.workspace import materialize, resolve_output_folder


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in a fold. CRC-32 lets other tools reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document by its spot signatures."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", spot_signatures.fingerprint("text").alias("fingerprint")
    )


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose spot signatures are at least 75% similar."""
    return spot_signatures.find_similar_documents(
        read_table(spark, data_dir, "documents")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding a third of them out from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    identifier = language.train_identifier(docs.where(~F.col("held_out")))
    predictions = language.identify_languages(docs, identifier)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Predict spam and toxicity probabilities for every document, and reject the toxic ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chain = train_toxicity_chain(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, chain, threshold).drop("text")


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Resample the sources by weight and report the number of words sampled from each document.

    Copies are counted per input row, including rows with a duplicate or null id.
    """
    docs = read_table(spark, data_dir, "documents")
    size = mixing.word_count("text").alias("size")
    # Materialize the row ids so they stay stable across repartitioning and task retries.
    row_id = F.monotonically_increasing_id().alias("row_number")
    doc_sizes = materialize(docs.select(row_id, "doc_id", "source", size))
    rates = compute_mix_rates(doc_sizes, F.col("size"))
    copy_counts = (
        mixing.resample_by_source(doc_sizes, rates, seed)
        .groupBy("row_number")
        .agg(F.count("*").alias("copies"))
    )
    with_rates = doc_sizes.join(rates, doc_sizes["source"].eqNullSafe(rates["source"]))
    with_copies = with_rates.join(copy_counts, "row_number", "left").fillna(0, "copies")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return with_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Write documents to balanced shards, with few reassignments when the shard count changes."""
    docs = read_table(spark, data_dir, "documents")
    shard_table = sharding.ShardTable.numbered(shards)
    folder = resolve_output_folder(spark, output_dir, "document_shards")
    return sharding.write_shards(docs, shard_table, folder, "documents")


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the k largest inner products for each vector whose id is divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % every == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, with the span and coverage of each notice."""
    docs = read_table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs).select("doc_id", "licenses", "license_matches")


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Score every document under an n-gram model, holding a seventh of them out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = language_model.score_documents(docs, ~_in_fold(2, 7), order)
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), *scores.columns[2:]
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, pieces.PieceModel.load(model_file)).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles are at least 75% similar, keeping one per cluster."""
    return minhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
