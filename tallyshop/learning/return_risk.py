"""Predict the return risk of delivered items from historical orders."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.numbers import as_double
from tallyshop.functions.times import timestamp_literal
from tallyshop.learning.training import fit_and_save
from tallyshop.operators.revenue import filter_dated_sales
from tallyshop.primitives.frames import alias_columns, global_aggregates
from tallyshop.primitives.skew import skew_aware_join, with_group_aggregates
from tallyshop.workspace import materialize

CATEGORICAL_FEATURES = (
    "product_category",
    "product_brand",
    "product_department",
    "user_traffic_source",
)

# Feature hashing keeps the model size fixed as the catalogue grows.
NUM_HASH_FEATURES = 2**15

# Precision of the Gaussian prior on each weight, which shrinks rare brands towards the average.
PRIOR_PRECISION = 20.0

TYPICAL_PRICE = 40.0
TYPICAL_AGE = 40.0

# Cap the basket size so that a few bulk orders cannot dominate its weight.
LARGE_BASKET_SIZE = 4


def _build_numeric_features() -> dict[str, Column]:
    """Build features centred on a typical item, so missing values can be imputed with 0."""
    price = as_double("unit_price")
    age = F.col("user_age")
    return {
        "price_level": F.when(price > 0, F.log2(price / TYPICAL_PRICE)),
        "age_level": F.when(age.between(0, 120), (age - TYPICAL_AGE) / 10),
        "basket_level": F.log2(
            F.least(F.col("basket_items"), F.lit(LARGE_BASKET_SIZE))
        ),
    }


def _get_delivered_items(sales: DataFrame) -> DataFrame:
    """Return deduplicated, dated, delivered items with only the features known at order time."""
    base_columns = [
        "order_item_id",
        "order_created_at",
        *CATEGORICAL_FEATURES,
        "is_returned",
    ]
    inputs = filter_dated_sales(sales).select(
        *base_columns, "order_id", "unit_price", "user_age", "is_delivered"
    )
    # Basket size includes undelivered items, as excluding them would leak future information.
    items = materialize(inputs.distinct())
    items = with_group_aggregates(items, ["order_id"], basket_items=F.count("*"))
    delivered = items.where(F.col("is_delivered") == 1)
    return materialize(
        delivered.select(
            *base_columns, *alias_columns(**_build_numeric_features())
        ).fillna(0.0)
    )


def predict_returns(sales: DataFrame, cutoff: date, output_dir: str) -> DataFrame:
    """Fit a logistic regression to items ordered before ``cutoff``, and score the later ones.

    The model is saved in ``output_dir``. For comparison, ``baseline_probability`` is the return
    rate of the item's category in the training data.
    """
    items = _get_delivered_items(sales)
    is_before_cutoff = F.col("order_created_at") < timestamp_literal(cutoff)
    train_df = items.where(is_before_cutoff).withColumnRenamed("is_returned", "label")

    features = [*CATEGORICAL_FEATURES, *_build_numeric_features()]
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    reg_param = PRIOR_PRECISION / max(train_df.count(), 1)
    regression = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=20, tol=1e-4
    )
    model = fit_and_save([hasher, regression], train_df, output_dir, "return_model")

    category_rates = train_df.groupBy("product_category").agg(
        F.avg("label").alias("category_rate")
    )
    overall_rate = global_aggregates(train_df, rate=F.avg("label"))["rate"]
    test_df = skew_aware_join(
        items.where(~is_before_cutoff), category_rates, "product_category", "left"
    )
    return model.transform(test_df).select(
        "order_item_id",
        "is_returned",
        vector_to_array(F.col("probability"))[1].alias("return_probability"),
        F.coalesce("category_rate", overall_rate).alias("baseline_probability"),
    )
