"""Web traffic analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyshop.operators import traffic
from tallyshop.shop import Shop


def tag_event_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each web event as registered or anonymous so the segments can be analyzed separately."""
    shop = Shop(spark, data_dir)
    return traffic.tag_event_users(shop.events, shop.users)


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session funnel (product view, cart, purchase) by month, user type and channel."""
    shop = Shop(spark, data_dir)
    return traffic.session_funnel(shop.events, shop.users)


def anonymous_event_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anonymous events by cause: unknown account, not yet or never registered, logged out."""
    shop = Shop(spark, data_dir)
    return traffic.anonymous_event_causes(shop.events, shop.users)


def bot_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect devices whose request rate is too high for a human user."""
    return traffic.bot_devices(Shop(spark, data_dir).events)


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order and its revenue to a channel using last-touch attribution."""
    shop = Shop(spark, data_dir)
    return traffic.order_attribution(shop.sales, shop.events)


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices by shared logins so that anonymous events can be linked to accounts."""
    shop = Shop(spark, data_dir)
    return traffic.identity_groups(shop.events, shop.users)
