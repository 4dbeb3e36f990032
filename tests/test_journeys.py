"""Visits and page moves on made-up app logs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from storepulse.plans import journeys
from storepulse.session import fresh_dir
from storepulse.sources.tables import LOG_REQUESTS


@pytest.fixture(scope="module")
def logs_dir(spark):
    at = lambda day, hour, minute: dt.datetime(2024, 1, day, hour, minute)
    event = lambda mid, **more: {"type": "event", "mid": mid, **more}
    logs = [
        (1, at(1, 8, 0), event("a", itemid=9)),  # before any start
        (2, at(1, 9, 0), {"type": "startup", "mid": "a"}),
        (3, at(1, 9, 5), event("a", itemid=1, pgid=1, npgid=2)),
        (4, at(3, 7, 0), event("a", itemid=1, pgid=1, npgid=1)),  # two days on, same visit
        (5, at(3, 7, 0), event("a", itemid="2", pgid="1", npgid=2)),  # quoted numbers are no integers
        (6, at(3, 7, 30), {"type": "startup", "mid": "a"}),
        (7, at(3, 7, 30), event("a", itemid=3, pgid=1, npgid=2)),  # same time, later seq
        (8, at(3, 7, 30), {"type": "startup", "mid": "A"}),
        (9, at(3, 8, 0), event("", pgid=1, npgid=2)),
    ]
    rows = [(seq, time, "10.0.0.1", "agent", "form", "logString=" + json.dumps(log)) for seq, time, log in logs]
    rows += [rows[2], (10, at(3, 9, 0), None, None, None, None)]
    folder = fresh_dir(spark, "test-journeys")
    spark.createDataFrame(rows, LOG_REQUESTS).write.parquet(f"{folder}/log_requests.parquet")
    return folder


def test_visits_last_until_the_next_start(spark, logs_dir):
    found = sorted(map(tuple, journeys.launch_visits(spark, logs_dir).collect()))
    start, second = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 3, 7, 30)
    assert found == [(2, "a", start, 3, 1, dt.datetime(2024, 1, 3, 7)), (6, "a", second, 1, 1, second),
                     (8, "A", second, 0, 0, second)]


def test_page_moves_count_replays_once(spark, logs_dir):
    found = sorted(map(tuple, journeys.page_flow(spark, logs_dir).collect()))
    assert found == [(1, 1, 1, 1, 0.25), (1, 2, 3, 1, 0.75)]


def test_visits_broadcast_no_rows_of_devices(spark, logs_dir):
    plan = journeys.launch_visits(spark, logs_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
