"""Tests that compare time-bucketed operators with brute-force results."""

import random
from datetime import timedelta

import pytest

from tallyshop.primitives.timeline import (
    merge_intervals,
    find_burst_candidate_keys,
    sliding_sum,
)
from tests.support import assert_rows_equal, at

SCHEMA = "key int, time timestamp_ntz, id int"


def events(start: str, step: timedelta, num_steps: int):
    """Generate events on a coarse time grid so many fall on or 1 microsecond off a window edge."""
    rng = random.Random(3)
    offsets = [timedelta(microseconds=n) for n in (0, 0, 1, -1)]
    return [
        (
            rng.choice([1, 1, 2, 3]),
            at(start) + rng.randrange(num_steps) * step + rng.choice(offsets),
            event_id,
        )
        for event_id in range(300)
    ]


@pytest.mark.parametrize("start", ["1969-12-31 23:45", "2023-03-12 01:45"])
def test_sliding_sum_includes_window_end_and_excludes_start(wide_spark, start):
    window = timedelta(seconds=60)
    events_by_key_and_time = {
        row[:2]: row for row in events(start, timedelta(seconds=20), 100)
    }
    rows = list(events_by_key_and_time.values())
    expected = [
        (
            *row,
            sum(
                r[2]
                for r in rows
                if r[0] == row[0] and row[1] - window < r[1] <= row[1]
            ),
        )
        for row in rows
    ]
    df = wide_spark.createDataFrame(rows, SCHEMA)
    assert_rows_equal(sliding_sum(df, "key", "time", "id", window, "sum"), expected)


def test_burst_candidates_are_found_regardless_of_bucket_alignment(spark):
    start = at("2023-01-01")
    second = timedelta(seconds=1)
    burst_events = [
        (key, start + (key + n) * second, 0) for key in range(400) for n in (0, 30, 59)
    ]
    sparse_events = [(-1, start + n * 3600 * second, 0) for n in range(50)]
    df = spark.createDataFrame(burst_events + sparse_events, SCHEMA)
    assert_rows_equal(
        find_burst_candidate_keys(df, "key", "time", 60 * second, rows=3),
        zip(range(400)),
    )


def test_merge_intervals_treats_max_gap_as_inclusive(wide_spark):
    gap = timedelta(minutes=30)
    intervals = [
        (key, time, time + gap * (5 if event_id % 20 == 0 else 0), 1)
        for key, time, event_id in events("2023-03-11", gap, 300)
    ]
    expected = []
    for key, start, end, count in sorted(intervals):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, start, previous_end, previous_count = expected.pop()
            end = max(end, previous_end)
            count = count + previous_count
        expected.append((key, start, end, count))
    df = wide_spark.createDataFrame(
        intervals, "key int, a timestamp_ntz, b timestamp_ntz, n int"
    )
    assert_rows_equal(merge_intervals(df, "key", "a", "b", gap, ["n"]), expected)
