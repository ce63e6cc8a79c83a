"""Tests for connected components on chains, star graphs and edge cases."""

from pyspark.sql import functions as F

from tallyshop.operators.traffic import identity_groups
from tallyshop.primitives.graph import connected_components
from tests.support import assert_rows_equal, make_table_df


def test_long_chain_star_and_pair_form_three_components(spark):
    chain_edges = [(n, n + 1) for n in range(1500)]
    star_edges = [(-1, -n) for n in range(2, 1000)]
    corner_cases = [(2**62, -(2**62)), (-(2**62), 2**62), (7777, 7777), (8888, None)]
    components_df = connected_components(
        spark.createDataFrame(chain_edges + star_edges + corner_cases, "a long, b long")
    )
    summary_df = components_df.groupBy("component").agg(
        F.min("vertex"), F.max("vertex"), F.count("*")
    )
    assert_rows_equal(
        summary_df.drop("component"),
        [(0, 1500, 1501), (-999, -1, 999), (-(2**62), 2**62, 2)],
    )


def test_device_and_user_with_same_id_are_distinct_vertices(spark):
    logins = [(1, 2), (2, 1), (3, 2), (4, 99), (5, 99), (6, None), (None, 1)]
    events_df = make_table_df(
        spark, "web_events", *({"device_id": d, "user_id": u} for d, u in logins)
    )
    users_df = make_table_df(spark, "shop_users", {"id": 1}, {"id": 2}, {"id": 2})
    linked_devices = [(1, 1, 2, 1, 2), (3, 1, 2, 1, 2), (2, 2, 1, 1, 1)]
    unlinked_devices = [(device, device, 1, 0, None) for device in (4, 5, 6)]
    assert_rows_equal(
        identity_groups(events_df, users_df), linked_devices + unlinked_devices
    )
