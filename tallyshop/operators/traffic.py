"""Web traffic analytics: identity resolution, session conversion and order attribution.

The data is skewed: nearly half of all events have no user, and one account, device or session can
make up much of the rest. These operators never shuffle all events for one key to a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.labels import matches_label, fill_unknown
from tallyshop.functions.numbers import as_double, ratio
from tallyshop.functions.times import month_start
from tallyshop.operators.customers import order_totals
from tallyshop.primitives.frames import alias_columns, union_by_name
from tallyshop.primitives.graph import connected_components
from tallyshop.primitives.ordering import SortedPartitions
from tallyshop.primitives.skew import skew_aware_join, with_group_aggregates
from tallyshop.primitives.timeline import find_burst_candidate_keys, sliding_sum
from tallyshop.workspace import materialize


def _user_type(is_registered: Column) -> Column:
    return F.when(is_registered, "registered").otherwise("anonymous")


def distinct_user_ids(users: DataFrame) -> DataFrame:
    """Return the distinct user ``id`` values."""
    return users.select("id").distinct()


def tag_event_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_type``: ``registered`` if the event's user exists, else ``anonymous``.

    Duplicate user ids cause join fan-out; pass ``distinct_user_ids(users)`` to prevent that.
    Events with a null user id bypass the join and its shuffle.
    """
    registered_users = users.select(
        F.col("id").alias("user_id"), F.lit(True).alias("_known")
    )
    joined = skew_aware_join(
        events.where(F.isnotnull("user_id")), registered_users, "user_id", "left"
    )
    all_events = union_by_name([joined, events.where(F.isnull("user_id"))])
    return all_events.select(
        *events.columns, _user_type(F.col("_known")).alias("user_type")
    )


def session_funnel(events: DataFrame, users: DataFrame) -> DataFrame:
    """Count sessions at each funnel step (view, cart, purchase) by month, user type and channel.

    A session converts if and only if a cart event falls between its first view and last purchase.
    Min/max aggregates therefore replace a per-session sort, and duplicate events have no effect.
    """
    valid_events = events.dropna(subset=["session_id", "created_at"])
    sort_key = F.struct("created_at", "id")

    def get_step_key(event_type: str) -> Column:
        return F.when(matches_label("event_type", event_type), sort_key)

    sessions = materialize(
        tag_event_users(valid_events, distinct_user_ids(users))
        .groupBy("session_id")
        .agg(
            month_start(F.min("created_at")).alias("session_month"),
            _user_type(F.bool_or(F.col("user_type") == "registered")).alias(
                "user_type"
            ),
            F.min_by(fill_unknown("traffic_source"), sort_key).alias("traffic_source"),
            F.min(get_step_key("product")).alias("first_view"),
            F.max(get_step_key("cart")).alias("last_cart"),
            F.max(get_step_key("purchase")).alias("last_purchase"),
        )
    )
    first_view = F.col("first_view")
    last_purchase = F.col("last_purchase")
    group_cols = ["session_month", "user_type", "traffic_source"]
    carts = valid_events.where(matches_label("event_type", "cart")).select(
        "session_id", sort_key.alias("cart")
    )
    purchases = (
        carts.join(sessions.where(first_view < last_purchase), "session_id")
        .where(F.col("cart").between(first_view, last_purchase))
        .groupBy(group_cols)
        .agg(F.count_distinct("session_id").alias("purchased"))
    )
    funnel = sessions.groupBy(group_cols).agg(
        F.count("*").alias("sessions"),
        F.count(first_view).alias("viewed"),
        F.count_if(F.col("last_cart") > first_view).alias("carted"),
    )
    funnel = funnel.join(purchases, group_cols, "left").fillna(0, subset=["purchased"])
    return funnel.withColumn("conversion_rate", ratio("purchased", "sessions"))


def anonymous_event_causes(events: DataFrame, users: DataFrame) -> DataFrame:
    """Count anonymous events by month and cause, inferred from each device's full login history."""
    registered_users = users.groupBy(F.col("id").alias("user_id")).agg(
        F.min("created_at").alias("signed_up_at"), F.lit(True).alias("is_member")
    )
    events = events.withColumn("event_month", month_start("created_at"))
    logins = (
        events.where(F.isnotnull("user_id"))
        .groupBy("user_id", "device_id", "event_month")
        .agg(F.count("*").alias("events"))
    )
    logins = materialize(skew_aware_join(logins, registered_users, "user_id", "left"))
    member_devices = (
        logins.where("is_member")
        .groupBy("device_id")
        .agg(
            F.min("signed_up_at").alias("signed_up_at"),
            F.lit(True).alias("has_members"),
        )
    )

    logged_out = events.where(F.isnull("user_id")).withColumn("events", F.lit(1))
    logged_out = skew_aware_join(logged_out, member_devices, "device_id", "left")
    device_cause = (
        F.when(F.isnull("device_id"), "no_device")
        .when(F.isnull("has_members"), "never_registered")
        .when(F.col("created_at") < F.col("signed_up_at"), "pre_signup")
        .otherwise("logged_out")
    )
    classified = union_by_name(
        [
            logins.where(F.isnull("is_member")).withColumn(
                "cause", F.lit("unknown_account")
            ),
            logged_out.withColumn("cause", device_cause),
        ]
    )
    metrics = alias_columns(
        n_events=F.sum("events"), devices=F.count_distinct("device_id")
    )
    return classified.groupBy("event_month", "cause").agg(*metrics)


def bot_devices(
    events: DataFrame,
    window_duration: timedelta = timedelta(seconds=60),
    min_burst: int = 20,
) -> DataFrame:
    """Find devices with at least ``min_burst`` events within ``window_duration``, and their peaks.

    A coarse count filters out most devices, so only the candidates' events are shuffled and sorted.
    """
    valid_events = events.dropna(subset=["device_id", "created_at"])
    candidates = materialize(
        find_burst_candidate_keys(
            valid_events, "device_id", "created_at", window_duration, min_burst
        )
    )
    counts_by_timestamp = materialize(
        valid_events.join(candidates, "device_id", "left_semi")
        .select(
            "id", "device_id", "created_at", F.isnotnull("user_id").alias("has_user")
        )
        .distinct()
        .groupBy("device_id", "created_at")
        .agg(*alias_columns(events=F.count("*"), logged_in=F.count_if("has_user")))
    )
    bursts = sliding_sum(
        counts_by_timestamp,
        "device_id",
        "created_at",
        "events",
        window_duration,
        "burst",
    )
    device_stats = bursts.groupBy("device_id").agg(
        F.max("burst").alias("peak_events"),
        F.min(F.struct(-F.col("burst"), "created_at"))["created_at"].alias("peak_at"),
        F.sum("events").alias("n_events"),
        F.sum("logged_in").alias("logged_in_events"),
    )
    return device_stats.where(F.col("peak_events") >= min_burst)


def order_attribution(
    sales: DataFrame, events: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Attribute each order to the buyer's last touch with a traffic source within ``lookback``."""
    touches = events.dropna(subset=["user_id", "created_at", "traffic_source"]).select(
        "user_id",
        F.col("created_at").alias("at"),
        F.struct("created_at", "id", "traffic_source").alias("touch"),
        F.spark_partition_id().alias("input_split"),
    )
    orders = order_totals(sales).withColumnRenamed("order_created_at", "at")
    # Nulls sort first, so an undated order precedes all events, and an event precedes an order with
    # the same timestamp. The input split acts as a salt to spread duplicate events across partitions.
    sort_cols = ["at", "order_id", "input_split"]
    timeline = SortedPartitions(
        union_by_name([orders, touches]), sort_cols, by=["user_id"]
    )
    attributed_orders = timeline.greatest_before("touch", "last_touch").where(
        F.isnotnull("order_id")
    )
    last_touch = F.col("last_touch")
    attributed_touch = F.when(
        last_touch["created_at"] >= F.col("at") - lookback, last_touch
    )
    return attributed_orders.select(
        "order_id",
        "user_id",
        as_double("revenue").alias("revenue"),
        attributed_touch["id"].alias("event_id"),
        attributed_touch["created_at"].alias("event_at"),
        attributed_touch["traffic_source"].alias("traffic_source"),
    )


def identity_groups(events: DataFrame, users: DataFrame) -> DataFrame:
    """Assign each device to its connected component in the device-user login graph."""
    device_events = events.where(F.isnotnull("device_id"))
    device_user_pairs = materialize(
        device_events.select("device_id", "user_id").distinct()
    )
    logins = materialize(
        skew_aware_join(
            device_user_pairs, distinct_user_ids(users).toDF("user_id"), "user_id"
        )
    )
    # Link each device to its user's lowest device id to avoid generating all device pairs.
    edges = with_group_aggregates(logins, ["user_id"], first_device=F.min("device_id"))
    components = connected_components(edges.select("device_id", "first_device"))

    component_members = materialize(
        union_by_name([device_user_pairs.select("device_id").distinct(), logins])
        .join(components.toDF("device_id", "component"), "device_id", "left")
        .withColumn("component", F.coalesce("component", "device_id"))
    )
    is_device = F.isnull("user_id")
    group_aggs = dict(
        group_id=F.min("device_id"),
        group_devices=F.count_if(is_device),
        group_users=F.count_distinct("user_id"),
        first_user_id=F.min("user_id"),
    )
    with_group_stats = with_group_aggregates(
        component_members, ["component"], **group_aggs
    )
    return with_group_stats.where(is_device).select("device_id", *group_aggs)
