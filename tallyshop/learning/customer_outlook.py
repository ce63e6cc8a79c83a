"""Predict customer churn and revenue over the 180 days after a cutoff.

To prevent data leakage, the models are trained on earlier cutoffs whose label windows end no later
than the prediction cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.numbers import as_double, total
from tallyshop.functions.times import DAY, elapsed_time, timestamp_literal
from tallyshop.learning.training import fit_and_save
from tallyshop.operators.customers import order_totals
from tallyshop.operators.revenue import filter_dated_sales
from tallyshop.primitives.frames import global_aggregates
from tallyshop.workspace import materialize

HORIZON = timedelta(days=180)

# Training uses the latest complete horizon and the same season one year earlier.
SEASONAL_LAG = timedelta(days=365)

# Prior weight, in orders, for shrinking a customer's average order value towards the global mean.
PRIOR_ORDERS = 10


def _build_features() -> dict[str, Column]:
    return {
        "log_orders": F.log("orders"),
        "log_recent_orders": F.log1p("recent_orders"),
        "log_idle_months": F.log1p(F.col("idle_days") / 30),
        "log_tenure_months": F.log1p(F.col("tenure_days") / 30),
        "other_season": as_double(F.col("days_back") == HORIZON.days),
    }


def _fit_glm(
    family: str, train_df: DataFrame, model_dir: str, name: str
) -> PipelineModel:
    """Fit and save a generalised linear model, which needs only a few passes over the data."""
    assembler = VectorAssembler(inputCols=list(_build_features()), outputCol="features")
    regression = GeneralizedLinearRegression(family=family, regParam=1e-3, tol=1e-3)
    return fit_and_save([assembler, regression], train_df, model_dir, name)


def build_customer_histories(
    sales: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return customer features and outcomes at the training cutoffs and at ``cutoff``."""
    age = elapsed_time(
        F.col("order_created_at"), timestamp_literal(cutoff), DAY
    ) - F.col("days_back")
    orders = (
        order_totals(filter_dated_sales(sales))
        .withColumn("days_back", F.explode(F.lit([0, HORIZON.days, SEASONAL_LAG.days])))
        .withColumn("age", age)
        .where(F.col("age") > -HORIZON.days)
    )
    is_past = F.col("age") > 0
    past_age = F.when(is_past, F.col("age"))
    histories = orders.groupBy("days_back", "user_id").agg(
        F.count(past_age).alias("orders"),
        F.sum(F.exp(-past_age / HORIZON.days)).alias("recent_orders"),
        F.min(past_age).alias("idle_days"),
        F.max(past_age).alias("tenure_days"),
        as_double(total(F.when(is_past, F.col("revenue")))).alias("past_revenue"),
        F.count_if(~is_past).alias("next_orders"),
        as_double(total(F.when(~is_past, F.col("revenue")))).alias("next_revenue"),
    )
    customers = materialize(histories.where(F.col("orders") > 0)).withColumns(
        _build_features()
    )
    return customers.where(F.col("days_back") > 0), customers.where(
        F.col("days_back") == 0
    )


def predict_churn(sales: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Return each customer's churn probability, actual outcome and ``idle_days``.

    Churn means placing no orders within the horizon. The model is saved in ``model_dir``.
    """
    train_df, scoring_df = build_customer_histories(sales, cutoff)
    churned = (F.col("next_orders") == 0).cast("int")
    model = _fit_glm(
        "binomial", train_df.withColumn("label", churned), model_dir, "churn_model"
    )
    return model.transform(scoring_df).select(
        "user_id",
        churned.alias("churned"),
        F.col("prediction").alias("churn_probability"),
        "idle_days",
    )


def predict_value(sales: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Return each customer's predicted and actual revenue.

    A Poisson regression predicts the order count, which is far less noisy than revenue. The model
    is saved in ``model_dir``.
    """
    train_df, scoring_df = build_customer_histories(sales, cutoff)
    labelled_df = train_df.withColumnRenamed("next_orders", "label")
    model = _fit_glm("poisson", labelled_df, model_dir, "value_model")

    past_spend = F.greatest("past_revenue", F.lit(0.0))
    global_mean = global_aggregates(
        scoring_df, value=F.sum(past_spend) / F.sum("orders")
    )["value"]
    order_value = (past_spend + PRIOR_ORDERS * global_mean) / (
        F.col("orders") + PRIOR_ORDERS
    )
    return model.transform(scoring_df).select(
        "user_id",
        F.col("next_revenue").alias("actual_revenue"),
        (F.col("prediction") * order_value).alias("predicted_revenue"),
    )
