"""Traffic metrics maintained incrementally from the deduplicated stream of web events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.labels import matches_label
from tallyshop.functions.times import HOUR, hour_start, time_bucket
from tallyshop.operators.traffic import distinct_user_ids, tag_event_users
from tallyshop.primitives.frames import alias_columns, union_by_name
from tallyshop.primitives.timeline import merge_intervals
from tallyshop.schemas import COUNT, ID, TEXT, TIME, build_schema
from tallyshop.shop import Shop
from tallyshop.sources.versioned import SnapshotTable, IntervalTable
from tallyshop.streaming.job import StreamJob, update_running_totals, deduplicate_stream
from tallyshop.workspace import short_lived_tables

LATENESS_THRESHOLD = timedelta(minutes=10)
VISIT_GAP = timedelta(minutes=30)

_HOUR_SCHEMA = build_schema(
    hour_start=TIME, user_type=TEXT, n_events=COUNT, purchases=COUNT, late_events=COUNT
)
_VISIT_SCHEMA = build_schema(
    user_id=ID,
    visit_start=TIME,
    visit_end=TIME,
    n_events=COUNT,
    purchases=COUNT,
    first_slot=COUNT,
    last_slot=COUNT,
)


class HourlyTraffic(StreamJob):
    """Counts registered and anonymous events per hour of event time, including late events."""

    inputs = ("web_events",)

    def __init__(self, shop: Shop, folder: str):
        super().__init__(shop, folder)
        self.hours = SnapshotTable(self.spark, f"{folder}/hourly_traffic", _HOUR_SCHEMA)

    def prepare(self, events: DataFrame) -> DataFrame:
        event_time = F.col("created_at")
        derived_cols = alias_columns(
            hour_start=hour_start(event_time),
            is_purchase=matches_label("event_type", "purchase"),
            is_late=F.col("received_at") > event_time + LATENESS_THRESHOLD,
        )
        return deduplicate_stream(
            events.where(event_time.isNotNull()).select("id", "user_id", *derived_cols)
        )

    def apply(self, batch_id: int, rows: DataFrame) -> None:
        key = ["hour_start", "user_type"]
        active_users = self.shop.users.join(
            rows.select(F.col("user_id").alias("id")), "id", "left_semi"
        )
        grouped_events = tag_event_users(rows, distinct_user_ids(active_users)).groupBy(
            key
        )
        increments = grouped_events.agg(
            F.count("*").alias("n_events"),
            F.count_if("is_purchase").alias("purchases"),
            F.count_if("is_late").alias("late_events"),
        )
        self.hours.replace(
            batch_id,
            update_running_totals(self.hours.read(before=batch_id), increments, key),
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class UserVisits(StreamJob):
    """Sessionizes each user's events into visits that end when inactivity exceeds ``VISIT_GAP``.

    Spark's session windows require a watermark, which drops late events. Instead, each batch is
    merged with its users' stored visits, so a late event can extend a visit or merge two. Visits
    are indexed by the hourly slots in which an event could be merged into them, so each batch reads
    only the visits that cover its slots.
    """

    inputs = ("web_events",)

    def __init__(self, shop: Shop, folder: str):
        super().__init__(shop, folder)
        key = ["user_id", "visit_start"]
        self.visits = IntervalTable(self.spark, f"{folder}/visits", _VISIT_SCHEMA, key)

    def prepare(self, events: DataFrame) -> DataFrame:
        purchases = (
            matches_label("event_type", "purchase").cast("int").alias("purchases")
        )
        valid_events = events.dropna(subset=["user_id", "created_at"])
        return deduplicate_stream(
            valid_events.select("id", "user_id", "created_at", purchases)
        )

    def apply(self, batch_id: int, rows: DataFrame) -> None:
        event_time, one = F.col("created_at"), F.lit(1)
        event_intervals = rows.withColumns(
            {
                "visit_start": event_time,
                "visit_end": event_time,
                "n_events": one,
                "new_events": one,
            }
        )
        sum_cols = ["n_events", "purchases", "new_events"]
        lookup_keys = rows.select(
            "user_id", time_bucket(event_time, HOUR).alias("slot")
        ).distinct()
        slot_bounds = {
            "first_slot": time_bucket(F.col("visit_start") - VISIT_GAP, HOUR),
            "last_slot": time_bucket(F.col("visit_end") + VISIT_GAP, HOUR),
        }
        with short_lived_tables(self.spark) as materialize_temp:
            existing_visits = materialize_temp(
                self.visits.matching(lookup_keys, before=batch_id)
            )
            intervals = union_by_name([existing_visits, event_intervals])
            visits = materialize_temp(
                merge_intervals(
                    intervals, *self.visits.key, "visit_end", VISIT_GAP, sum_cols
                )
            )
            superseded_visits = existing_visits.join(
                visits, self.visits.key, "left_anti"
            )
            upserts = visits.where(F.col("new_events") > 0).withColumns(slot_bounds)
            self.visits.merge(batch_id, upserts, deletes=superseded_visits)

    def result(self) -> DataFrame:
        return self.visits.read().drop("first_slot", "last_slot")
