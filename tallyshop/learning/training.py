"""Model training, persistence and evaluation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.folders import Folder
from tallyshop.functions.numbers import as_double, ratio
from tallyshop.primitives.frames import alias_columns, union_by_name, to_long
from tallyshop.primitives.ordering import SortedPartitions


def fit_and_save(
    stages: Sequence[Estimator | Transformer],
    train_df: DataFrame,
    output_dir: str,
    name: str,
) -> PipelineModel:
    """Fit a pipeline to data with a ``label`` column, save it, and return the reloaded model.

    Applies Laplace smoothing: one featureless row for each label (0 and 1) acts as a prior, so the
    coefficients stay finite even for a shop with little history or only one class.
    """
    prior = train_df.sparkSession.range(2, numPartitions=1).toDF("label")
    smoothed = union_by_name([train_df, prior]).fillna(0)
    model = Pipeline(stages=list(stages)).fit(smoothed)
    with Folder(train_df.sparkSession, output_dir).replacing() as staging_dir:
        model.save(f"{staging_dir}/{name}")
    return PipelineModel.load(f"{output_dir}/{name}")


def compute_roc_auc(
    df: DataFrame, label_col: str, scores: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact ROC AUC of each named score, or null unless both labels 0 and 1 occur.

    The AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties
    counting half. It is computed with a single running sum over the sorted scores.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts = (
        to_long(
            df,
            {name: as_double(score) for name, score in scores.items()},
            keep=[label_col],
        )
        .groupBy(F.col("column_name").alias("scorer"), "value")
        .agg(
            *alias_columns(
                positives=F.sum(label_col), negatives=F.sum(1 - F.col(label_col))
            )
        )
    )
    ranked = SortedPartitions(counts, ["value"], by=["scorer"]).running_sums(
        {"beaten": negatives}
    )
    concordant_pairs = F.sum(positives * (F.col("beaten") - negatives / 2))
    return ranked.groupBy("scorer").agg(
        F.sum(positives + negatives).alias("scored_rows"),
        F.sum(positives).alias("positives"),
        ratio(concordant_pairs, as_double(F.sum(positives)) * F.sum(negatives)).alias(
            "roc_auc"
        ),
    )
