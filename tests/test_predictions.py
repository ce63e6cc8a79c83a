"""Verify that models beat their baselines on held-out sales and have no temporal data leakage."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tallyshop.learning.clusters import FEATURE_COLUMNS, cluster_customers
from tallyshop.learning.recommendations import PRIOR_PURCHASES
from tallyshop.plans import predictions
from tallyshop.plans.catalog import JOBS
from tallyshop.plans.customers_sql import RFM_BASE, RFM_SCORES
from tallyshop.plans.modelling_sql import SALES
from tallyshop.schemas import SALES_SCHEMA
from tests.odd_shop import generate_edge_case_tables
from tests.support import assert_rows_equal, at, run_sql, collect_tuples, write_shop

CUTOFF = datetime.combine(predictions.CUTOFF, datetime.min.time())
ML_JOBS = [name for name, job in JOBS.items() if job.__module__ == predictions.__name__]


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def split_sales_at_cutoff(shop_dir, days=None) -> tuple[pd.DataFrame, pd.DataFrame]:
    columns = (
        "user_id, product_id, product_category, order_month, amount::DOUBLE AS amount"
    )
    query = f"WITH {SALES} SELECT {columns}, order_created_at AS time FROM sales"
    sales = run_sql(query, shop_dir).to_pandas()
    holdout = sales[sales.time >= CUTOFF]
    if days:
        holdout = holdout[holdout.time < CUTOFF + pd.Timedelta(days=days)]
    return sales[sales.time < CUTOFF], holdout


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def read_roc_auc_scores(spark, path) -> dict:
    return dict(
        collect_tuples(spark.read.parquet(str(path)).select("scorer", "roc_auc"))
    )


@pytest.fixture(params=["medium_shop", "large_shop"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_cluster_inertia_is_no_worse_than_rule_based_segments(spark, folder, tmp_path):
    assignments = table(predictions.customer_clusters(spark, folder, str(tmp_path)))
    assignments = assignments.set_index("user_id").sort_index()
    rfm = (
        run_sql(RFM_BASE, folder).to_pandas().set_index("user_id").sort_index().dropna()
    )
    log_rfm = np.log1p(rfm[["recency", "frequency", "monetary"]].clip(lower=0))
    features = assignments[list(FEATURE_COLUMNS)]
    np.testing.assert_allclose(
        features, (log_rfm - log_rfm.mean()) / log_rfm.std(), atol=1e-9
    )

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    segments = run_sql(RFM_SCORES, folder).to_pandas().set_index("user_id").segment
    assert compute_inertia(assignments.cluster_no) <= compute_inertia(segments)
    centroids = features.groupby(assignments.cluster_no).mean()
    assert (
        list(centroids.index) == [1, 2, 3]
        and centroids.z_monetary.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) + 1 == assignments.cluster_no).mean() >= 0.95
    saved_centroids = pd.read_parquet(tmp_path / "cluster_means.parquet").sort_values(
        "cluster_no"
    )
    np.testing.assert_allclose(saved_centroids[list(FEATURE_COLUMNS)], centroids)
    assert saved_centroids.customers.sum() == len(assignments)


@pytest.mark.parametrize(
    "amounts", [[5] * 4, [5] * 30 + [6] + [900] * 30], ids=["one", "three"]
)
def test_distinct_points_get_separate_clusters_when_k_is_large_enough(spark, amounts):
    rows = [(user, 1, at("2023-01-01"), amount) for user, amount in enumerate(amounts)]
    schema = "user_id long, order_id long, order_created_at timestamp_ntz, revenue int"
    assignments_df, _ = cluster_customers(
        spark.createDataFrame(rows, schema).to(SALES_SCHEMA)
    )
    expected = [
        (user, sorted(set(amounts)).index(x) + 1) for user, x in enumerate(amounts)
    ]
    assert_rows_equal(assignments_df.select("user_id", "cluster_no"), expected)


def test_return_model_auc_beats_category_rate_baseline(spark, folder, tmp_path):
    query = f"""
    WITH {SALES}
    SELECT DISTINCT order_item_id, product_category, is_returned, year(order_month) < 2024 AS trains
    FROM sales WHERE is_delivered = 1 AND order_month IS NOT NULL
    """
    items = run_sql(query, folder).to_pandas().set_index("order_item_id").sort_index()
    train = items[items.trains]
    holdout = items[~items.trains]
    return_rates = train.groupby("product_category").is_returned.mean()
    baseline = holdout.product_category.map(return_rates).fillna(
        train.is_returned.mean()
    )

    scored = table(predictions.return_prediction(spark, folder, str(tmp_path)))
    scored = scored.set_index("order_item_id").sort_index()
    assert scored.is_returned.equals(holdout.is_returned)
    auc_scores = {
        "model": roc_auc(holdout.is_returned, scored.return_probability),
        "baseline": roc_auc(holdout.is_returned, baseline),
    }
    assert auc_scores["model"] > auc_scores["baseline"]
    assert read_roc_auc_scores(
        spark, tmp_path / "return_quality.parquet"
    ) == pytest.approx(auc_scores)


def test_churn_model_is_calibrated_and_no_worse_than_recency_baseline(
    spark, folder, tmp_path
):
    train, holdout = split_sales_at_cutoff(folder, days=180)
    recency = CUTOFF - train.groupby("user_id").time.max()
    scored = table(predictions.churn_prediction(spark, folder, str(tmp_path)))
    scored = scored.set_index("user_id").sort_index()
    assert list(scored.churned) == list(~recency.index.isin(holdout.user_id))
    auc_scores = {
        "model": roc_auc(scored.churned, scored.churn_probability),
        "baseline": roc_auc(scored.churned, recency),
    }
    assert auc_scores["model"] >= auc_scores["baseline"]
    assert abs(scored.churn_probability.mean() - scored.churned.mean()) < 0.05
    assert read_roc_auc_scores(
        spark, tmp_path / "churn_quality.parquet"
    ) == pytest.approx(auc_scores)


def test_predicted_value_beats_past_spend_on_top_decile_revenue(spark, folder):
    train, holdout = split_sales_at_cutoff(folder, days=180)
    past_spend = train.groupby("user_id").amount.sum()
    actual = (
        holdout.groupby("user_id").amount.sum().reindex(past_spend.index, fill_value=0)
    )
    scored = table(predictions.customer_future_value(spark, folder))
    scored = scored.set_index("user_id").sort_index()
    np.testing.assert_allclose(scored.actual_revenue, actual)
    decile_size = -(-len(past_spend) // 10)
    top_user_ids = scored.predicted_revenue.nlargest(decile_size).index
    assert (
        actual[top_user_ids].sum()
        > actual[past_spend.nlargest(decile_size).index].sum()
    )
    assert 0.75 < scored.predicted_revenue.sum() / actual.sum() < 1.25


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    train, holdout = split_sales_at_cutoff(folder)
    revenue = (
        pd.concat([train, holdout])
        .groupby(["product_category", "order_month"])
        .amount.sum()
    )
    forecast = table(predictions.revenue_forecast(spark, folder))
    assert len(forecast) == 6 * train.product_category.nunique()
    for category, month, actual, baseline, _ in forecast.itertuples(index=False):
        assert actual == pytest.approx(revenue.get((category, month), 0))
        assert baseline == pytest.approx(
            revenue.get((category, month.replace(year=2023)), 0)
        )
    errors = (
        forecast.filter(like="revenue").sub(forecast.actual_revenue, axis=0).abs().sum()
    )
    assert errors.forecast_revenue < errors.baseline_revenue


def test_recommendations_beat_best_seller_baseline(spark, folder):
    train, holdout = split_sales_at_cutoff(folder)
    buyer_counts = train.groupby("product_id").user_id.nunique()
    best_sellers = buyer_counts.sort_values(
        ascending=False, kind="stable"
    ).index.tolist()
    baseline = {
        (user, product)
        for user, purchased in train.groupby("user_id").product_id.agg(set).items()
        for product in [
            p for p in best_sellers[: 10 + len(purchased)] if p not in purchased
        ][:10]
    }
    recommendations = set(
        collect_tuples(predictions.product_recommendations(spark, folder).drop("place"))
    )
    holdout_purchases = set(zip(holdout.user_id, holdout.product_id))
    assert len(recommendations) == len(baseline)
    assert len(recommendations & holdout_purchases) > len(baseline & holdout_purchases)


def test_recommendations_match_brute_force_scoring(wide_spark, odd_shop):
    purchases = split_sales_at_cutoff(odd_shop)[0].drop_duplicates(
        ["user_id", "product_id"]
    )
    product_stats = purchases.groupby("product_id").product_category.agg(
        ["size", "first"]
    )
    category_counts = product_stats["first"].map(
        purchases.product_category.value_counts()
    )
    expected = []
    for user, user_purchases in purchases.groupby("user_id"):
        category_affinity = product_stats["first"].map(
            user_purchases.product_category.value_counts()
        )
        score = (category_affinity * (product_stats["size"] / category_counts)).fillna(
            0
        )
        score += PRIOR_PURCHASES * (product_stats["size"] / len(purchases))
        top_products = (
            score.drop(user_purchases.product_id)
            .sort_values(ascending=False, kind="stable")
            .index[:10]
        )
        expected += [
            (user, rank, product) for rank, product in enumerate(top_products, start=1)
        ]
    assert_rows_equal(
        predictions.product_recommendations(wide_spark, odd_shop), expected
    )


def assert_same_predictions(
    spark, job, left_dir: str, right_dir: str, label_col: str
) -> None:
    results = [
        table(JOBS[job](spark, shop_dir).drop(label_col))
        for shop_dir in (left_dir, right_dir)
    ]
    left, right = (
        df.sort_values(list(df.columns), ignore_index=True) for df in results
    )
    pd.testing.assert_frame_equal(left, right, rtol=1e-6)
    assert (
        len(left)
        and np.isfinite(left.iloc[:, -1]).all()
        and (left.iloc[:, -1] >= 0).all()
    )


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        ("churn_prediction", "churned"),
        ("customer_future_value", "actual_revenue"),
        ("revenue_forecast", "actual_revenue"),
        ("product_recommendations", "none"),
    ],
)
def test_orders_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, odd_shop, tmp_path, job, outcome
):
    tables = generate_edge_case_tables(seed=1)
    dated_orders = [order for order in tables["shop_orders"] if order["created_at"]]
    tables["shop_orders"] = [
        order for order in dated_orders if order["created_at"] < CUTOFF
    ]
    assert_same_predictions(
        spark, job, odd_shop, write_shop(tmp_path, **tables), outcome
    )


def test_scored_item_outcomes_do_not_leak_into_return_predictions(
    spark, odd_shop, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    dated_orders = [order for order in tables["shop_orders"] if order["created_at"]]
    scored_order_ids = {
        order["order_id"] for order in dated_orders if order["created_at"].year >= 2024
    }
    for item in tables["order_items"]:
        if item["order_id"] in scored_order_ids:
            item.update(status="Returned", shipped_at=None, returned_at=CUTOFF)
    modified_shop_dir = write_shop(tmp_path, **tables)
    assert_same_predictions(
        spark, "return_prediction", odd_shop, modified_shop_dir, "is_returned"
    )


@pytest.mark.parametrize("job", ML_JOBS)
def test_empty_shop_returns_no_predictions(spark, empty_shop, job):
    assert JOBS[job](spark, empty_shop).isEmpty()
