"""Machine learning jobs on sales data. Jobs with a cutoff train only on data from before it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.learning.clusters import cluster_customers
from tallyshop.learning.customer_outlook import predict_churn, predict_value
from tallyshop.learning.forecast import forecast_revenue
from tallyshop.learning.recommendations import recommend
from tallyshop.learning.return_risk import predict_returns
from tallyshop.learning.training import compute_roc_auc
from tallyshop.shop import Shop
from tallyshop.sources.tables import store_table
from tallyshop.workspace import resolve_output_folder

RETURNS_CUTOFF = date(2024, 1, 1)
CUTOFF = date(2024, 7, 1)


def customer_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign customers to three clusters using RFM features and save the cluster means."""
    assignments_df, cluster_means_df = cluster_customers(Shop(spark, data_dir).sales)
    store_table(
        cluster_means_df,
        resolve_output_folder(spark, output_dir, "clusters"),
        "cluster_means",
    )
    return assignments_df


def return_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = RETURNS_CUTOFF,
) -> DataFrame:
    """Score the return risk of post-cutoff delivered items; save the model, scores and ROC AUC."""
    folder = resolve_output_folder(spark, output_dir, "return_risk")
    scored_df = predict_returns(Shop(spark, data_dir).sales, cutoff, folder)
    scored_df = store_table(scored_df, folder, "return_scores")
    score_columns = {
        "model": F.col("return_probability"),
        "baseline": F.col("baseline_probability"),
    }
    store_table(
        compute_roc_auc(scored_df, "is_returned", score_columns),
        folder,
        "return_quality",
    )
    return scored_df.drop("baseline_probability")


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Score each customer's churn risk; save the model, scores and ROC AUC."""
    folder = resolve_output_folder(spark, output_dir, "churn")
    scored_df = predict_churn(Shop(spark, data_dir).sales, cutoff, folder)
    scored_df = store_table(scored_df, folder, "churn_scores")
    score_columns = {
        "model": F.col("churn_probability"),
        "baseline": F.col("idle_days"),
    }
    store_table(
        compute_roc_auc(scored_df, "churned", score_columns), folder, "churn_quality"
    )
    return scored_df.drop("idle_days")


def customer_future_value(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each customer's revenue in the 180 days from the cutoff, and save the model."""
    folder = resolve_output_folder(spark, output_dir, "customer_value")
    return predict_value(Shop(spark, data_dir).sales, cutoff, folder)


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, months: int = 6
) -> DataFrame:
    """Forecast each category's monthly revenue from its trend and shop-wide seasonality."""
    return forecast_revenue(Shop(spark, data_dir).clean_sales, cutoff, months)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Generate and save the top ten ranked product recommendations for each customer."""
    recommendations_df = recommend(Shop(spark, data_dir).sales, cutoff)
    return store_table(
        recommendations_df,
        resolve_output_folder(spark, output_dir, "offers"),
        "recommendations",
    )
