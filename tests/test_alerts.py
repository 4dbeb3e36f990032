"""Alerts on devices that several accounts use, against plain counting; logs come late, twice, and in batches that fail."""

from __future__ import annotations

import datetime as dt
import json
import random
from urllib.parse import quote_plus

import pytest

from storepulse.session import fresh_dir
from storepulse.sources.tables import LOG_REQUESTS
from storepulse.streaming.alerts import AlertSink, read_alerts, start_account_alerts

START = dt.datetime(2024, 1, 1, 11, 50, tzinfo=dt.timezone.utc)


def _logs(seed: int) -> list[tuple[int, dt.datetime, str, str]]:
    """(seq, time, device, account), made up for the test: whole minutes, so
    that many lie exactly five minutes apart, on both sides of noon, where a stretch ends."""
    pick = random.Random(seed)
    return [(i, START + dt.timedelta(minutes=pick.randrange(30)), pick.choice(["d1", "d1", "D1", "d2"]),
             pick.choice(["1", "2", "3", "01", " 1"])) for i in range(60)]


def _land(spark, folder, logs):
    body = lambda mid, uid: "logString=" + quote_plus(json.dumps({"mid": mid, "uid": uid}))
    rows = [(seq, at, None, None, None, body(mid, uid)) for seq, at, mid, uid in logs]
    names = ["seq", "received_at", "remote_addr", "user_agent", "content_type", "body"]
    assert LOG_REQUESTS.names == names
    spark.createDataFrame(rows, LOG_REQUESTS).coalesce(1).write.mode("append").parquet(folder)


def _counted(logs, accounts, minutes):
    back = dt.timedelta(minutes=minutes)
    seen = {seq: (mid, len({u for _, t, m, u in logs if m == mid and at - back <= t <= at})) for seq, at, mid, _ in logs}
    return {(seq, mid, n) for seq, (mid, n) in seen.items() if n >= accounts}


class FailsOnce(AlertSink):
    """Stops after the alerts of its second batch are stored, before the batch counts as done."""
    batches = 0

    def __call__(self, batch, batch_id):
        FailsOnce.batches += 1
        if FailsOnce.batches == 2:
            load = type(self.uses).write_part

            def stop(table, rows, number, kind="load"):
                if table.path == self.uses.path:
                    raise RuntimeError("stopped before the uses were stored")
                load(table, rows, number, kind)

            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(type(self.uses), "write_part", stop)
                super().__call__(batch, batch_id)
        super().__call__(batch, batch_id)


@pytest.mark.parametrize("accounts, minutes", [(3, 5), (2, 70)])
def test_alerts_match_plain_counting_in_any_order(spark, accounts, minutes):
    run, logs = fresh_dir(spark, "test-alerts"), _logs(minutes)
    late_first = sorted(logs, key=lambda r: hash((r[0] * 7919) % 61))
    for part in (late_first[:25], late_first[20:45], late_first[40:]):  # some logs come twice
        _land(spark, f"{run}/requests", part)
    FailsOnce.batches = 0
    start = lambda sink=None: start_account_alerts(spark, f"{run}/requests", f"{run}/out", f"{run}/checkpoint", accounts,
                                                   minutes, max_files=1, sink=sink)
    with pytest.raises(Exception, match="stopped before the uses were stored"):
        start(FailsOnce(f"{run}/out", accounts, minutes)).awaitTermination()
    start().awaitTermination()
    found = [(r["seq"], r["mid"], r["accounts_seen"]) for r in read_alerts(spark, f"{run}/out").collect()]
    assert len(found) == len(set(found)) and set(found) == _counted(logs, accounts, minutes)
    assert found


def test_logs_without_a_device_or_account_raise_nothing(spark):
    run = fresh_dir(spark, "test-alerts")
    _land(spark, f"{run}/requests", [(1, START, "d", "1"), (2, START, "d", ""), (3, START, "", "2"), (4, START, None, "3"),
                                     (5, START, "d", None), (6, START, "d", 7), (7, START, "d", "2")])
    start_account_alerts(spark, f"{run}/requests", f"{run}/out", f"{run}/checkpoint", accounts=2).awaitTermination()
    assert {(r["seq"], r["accounts_seen"]) for r in read_alerts(spark, f"{run}/out").collect()} == {(1, 2), (7, 2)}
