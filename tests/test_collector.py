"""Collector: form decoding, JSON checks, stamping and routing.

All request bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from urllib.parse import quote

from storepulse.operators import collector as co

RECEIVED = dt.datetime(2024, 1, 1, 16, 0, 0, 123456)
RECEIVED_MS = 1704124800123


def _requests(spark, bodies):
    rows = [(i, RECEIVED, "10.0.0.1", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "seq bigint, received_at timestamp, remote_addr string, body string")


def _encoded(obj) -> str:
    return quote(json.dumps(obj), safe="")


def test_routes_and_reasons(spark):
    bodies = [
        "logString=" + _encoded({"type": "startup", "mid": "m1"}),
        "sdk=3&logString=" + _encoded({"type": "Startup", "mid": "m1"}) + "&x=1",
        "logString=" + json.dumps({"type": " startup", "mid": "m1"}),
        "logString=" + _encoded({"mid": "m1"}),
        "logString=" + _encoded({"type": None}),
        "logString=" + _encoded({"type": 3}),
        "logString=%7B%22type%22%3A",
        "logString=" + _encoded([1, 2]),
        "data=" + _encoded({"type": "startup"}),
        "",
        None,
        "logString=" + _encoded({"type": "event"}) + "&logString=" + _encoded({"type": "startup"}),
    ]
    got = {r["seq"]: (r["outcome"], r["reason"]) for r in co.collect(_requests(spark, bodies)).collect()}
    assert got == {
        0: ("startup", None), 1: ("event", None), 2: ("event", None), 3: ("rejected", "no_type"),
        4: ("rejected", "no_type"), 5: ("event", None), 6: ("rejected", "bad_json"),
        7: ("rejected", "bad_json"), 8: ("rejected", "no_log_field"), 9: ("rejected", "no_log_field"),
        10: ("rejected", "no_log_field"), 11: ("event", None),
    }


def test_stamp_replaces_client_time_and_keeps_members(spark):
    bodies = [
        "logString=" + _encoded({"type": "startup", "ts": "123", "ext": {"net": "5g", "tags": ["a"]}, "n": 1.5}),
        "logString=" + _encoded({"type": "event", "ts": 99, "text": "äö 漢字"}),
        "logString=" + _encoded({"mid": "m"}),
    ]
    rows = {r["seq"]: r for r in co.collect(_requests(spark, bodies)).collect()}
    first = json.loads(rows[0]["stamped"])
    assert first == {"type": "startup", "ts": RECEIVED_MS, "ext": {"net": "5g", "tags": ["a"]}, "n": 1.5}
    assert rows[0]["members"] == 4
    assert json.loads(rows[1]["stamped"])["ts"] == RECEIVED_MS
    assert json.loads(rows[1]["stamped"])["text"] == "äö 漢字"
    assert json.loads(rows[2]["stamped"]) == {"mid": "m", "ts": RECEIVED_MS}
    assert rows[2]["log_date"] == dt.date(2024, 1, 1)


def test_decoding_keeps_text_byte_for_byte(spark):
    text = '{"type":"event","note":"a+b c%"}'
    body = "logString=" + quote(text, safe="")
    row = co.extract_logs(_requests(spark, [body])).first()
    assert row["log_text"] == text and row["is_json"]


def test_stray_percent_keeps_the_value(spark):
    body = 'logString={"type":"event","rate":"50%"}&x=1'
    row = co.extract_logs(_requests(spark, [body])).first()
    assert row["log_text"] == '{"type":"event","rate":"50%"}' and row["is_json"]
