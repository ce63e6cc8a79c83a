"""SCD Type 2 history of order items, with a validity interval for each version.

Changes to a frequently updated item are sorted across the cluster rather than in a single task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.times import timestamp_literal
from tallyshop.incremental.items import ITEM_SCHEMA
from tallyshop.primitives.frames import union_by_name
from tallyshop.primitives.ordering import SortedPartitions

_STATE_COLUMNS = ITEM_SCHEMA.names[1:]


def _filter_state_changes(timeline: DataFrame) -> DataFrame:
    """Keep ``(id, changed_at, state)`` rows that change state; add the old state as ``before``."""
    timestamped = timeline.withColumn("mark", F.struct("changed_at", "state")).drop(
        "state"
    )
    with_previous = SortedPartitions(
        timestamped, ["changed_at"], by=["id"]
    ).greatest_before("mark", "earlier")
    states = with_previous.selectExpr(
        "id", "changed_at", "mark.state", "earlier.state AS before"
    )
    return states.where("NOT state <=> before")


def item_history(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the item history, with one row per maximal interval in which an item existed unchanged.

    Versions start at 1. ``valid_from`` is null for rows from the initial snapshot. ``valid_to`` is
    exclusive, and null for current versions. Timestamp ties are broken by the highest update id.
    """
    state = F.struct(*_STATE_COLUMNS)
    initial_states = items.distinct().select("id", state.alias("state"))
    latest_state = F.max_by(
        F.when(F.col("change_type") != "delete", state), "update_id"
    ).alias("state")
    changes = updates.groupBy(F.col("item_id").alias("id"), "changed_at").agg(
        latest_state
    )
    changed_ids = updates.select(F.col("item_id").alias("id")).distinct()

    transitions = _filter_state_changes(
        union_by_name([initial_states.join(changed_ids, "id", "left_semi"), changes])
    )
    opens_version = F.isnotnull("state").cast("int")
    transitions = SortedPartitions(transitions, ["changed_at"], by=["id"]).running_sums(
        {"opened": opens_version}
    )
    opened_version = F.when(opens_version == 1, F.col("opened"))
    closed_version = F.when(F.isnotnull("before"), F.col("opened") - opens_version)
    boundaries = transitions.select(
        "*",
        F.posexplode(F.array(opened_version, closed_version)).alias(
            "closes", "version_no"
        ),
    )
    versions = (
        boundaries.where(F.isnotnull("version_no"))
        .groupBy("id", F.col("version_no").cast("int").alias("version_no"))
        .agg(
            F.min_by("state", "closes").alias("state"),
            F.min_by("changed_at", "closes").alias("valid_from"),
            F.max(F.when(F.col("closes") == 1, F.col("changed_at"))).alias("valid_to"),
        )
    )
    unchanged = initial_states.join(changed_ids, "id", "left_anti").withColumn(
        "version_no", F.lit(1)
    )
    history = union_by_name([versions, unchanged])
    return history.select("id", "version_no", "state.*", "valid_from", "valid_to")


def items_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return a point-in-time snapshot of the items, including changes made exactly at ``as_of``."""
    has_started = F.isnull("valid_from") | (
        F.col("valid_from") <= timestamp_literal(as_of)
    )
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > timestamp_literal(as_of))
    return history.where(has_started & not_expired).select(ITEM_SCHEMA.names)
