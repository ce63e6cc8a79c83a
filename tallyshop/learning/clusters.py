"""K-means customer clustering, as an alternative to the rule-based segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.numbers import as_double
from tallyshop.operators.rfm import rfm_base
from tallyshop.primitives.frames import top_k, global_aggregates
from tallyshop.workspace import materialize

RFM_MEASURES = ("recency", "frequency", "monetary")
FEATURE_COLUMNS = tuple(f"z_{measure}" for measure in RFM_MEASURES)


def build_standardized_rfm(sales: DataFrame) -> DataFrame:
    """Return z-scores (sample stddev) of log-scaled RFM measures for buyers with dated orders."""
    log_measures = [
        F.log1p(F.greatest(as_double(name), F.lit(0))).alias(name)
        for name in RFM_MEASURES
    ]
    customers = (
        rfm_base(sales).where(F.isnotnull("recency")).select("user_id", *log_measures)
    )
    agg_exprs = {}
    for name in RFM_MEASURES:
        agg_exprs[f"mean_{name}"] = F.avg(name)
        agg_exprs[f"spread_{name}"] = F.when(F.max(name) > F.min(name), F.stddev(name))
    stats = global_aggregates(customers, **agg_exprs)
    z_scores = [
        ((F.col(name) - stats[f"mean_{name}"]) / stats[f"spread_{name}"]).alias(feature)
        for name, feature in zip(RFM_MEASURES, FEATURE_COLUMNS)
    ]
    return customers.select("user_id", *z_scores).fillna(
        0.0, subset=list(FEATURE_COLUMNS)
    )


def cluster_customers(
    sales: DataFrame, k: int = 3, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return the customers with their ``cluster_no``, and each cluster's size and centroid.

    Clusters are numbered from 1 in ascending order of mean spend.
    """
    features = materialize(build_standardized_rfm(sales))
    features = features.withColumn(
        "features", array_to_vector(F.array(*FEATURE_COLUMNS))
    )
    if features.isEmpty():
        predictions = features.withColumn("prediction", F.lit(0))
    else:
        predictions = (
            KMeans(k=k, seed=seed, maxIter=50, tol=1e-2)
            .fit(features)
            .transform(features)
        )
    means = [F.avg(feature).alias(feature) for feature in FEATURE_COLUMNS]
    clusters = predictions.groupBy("prediction").agg(
        F.count("*").alias("customers"), *means
    )
    ranked = top_k(clusters, k, *reversed(FEATURE_COLUMNS)).withColumnRenamed(
        "place", "cluster_no"
    )
    ranked = materialize(ranked)
    assignments = predictions.join(
        F.broadcast(ranked.select("prediction", "cluster_no")), "prediction"
    )
    return assignments.select("user_id", *FEATURE_COLUMNS, "cluster_no"), ranked.drop(
        "prediction"
    )
