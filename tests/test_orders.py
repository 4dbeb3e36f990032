"""Order extraction, checks, masking and keyed upserts.

All rows here are made up for the tests; phone numbers are invented.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from storepulse.functions.text import mask_phone
from storepulse.operators import changes as ch
from storepulse.operators import orders as od
from storepulse.sources.tables import CHANGE_ENTRIES

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _image(**cols):
    return [{"name": k, "value": v} for k, v in cols.items()]


def _entry(seq, table, op, images, entry_type="ROWDATA"):
    return (seq, T0, "log.1", seq * 10, "shopdb", table, entry_type, op,
            [{"before": [], "after": img} for img in images])


def _changes(spark, entries):
    return spark.createDataFrame(entries, CHANGE_ENTRIES)


def test_phone_mask_is_positional(spark):
    cases = {"10012345678": "100****5678", "+8610012345678": "+86****2345678", "12345": "123****",
             "12": "12****", "": "****", None: None}
    df = spark.createDataFrame([(k,) for k in cases], "tel string")
    got = {r["tel"]: r["m"] for r in df.select("tel", mask_phone(F.col("tel")).alias("m")).collect()}
    assert got == cases


def test_create_time_and_amount_checks(spark):
    rows = [
        ("1", "12.50", "2024-01-01 9:05:00"),
        ("2", "12.5", "2024-01-01 10:05:00"),
        ("3", "", "2024-01-01 10:05:00"),
        ("4", "1.00", "2024-01-01"),
        ("5", "1.00", "2024-02-30 10:00:00"),
        ("", "1.00", "2024-01-01 10:00:00"),
        ("7", None, None),
        ("8", "abc", "2024-01-01 24:00:00"),
        ("9", "1.00", "2024-01-01 10:00:00\n"),
    ]
    df = spark.createDataFrame(rows, "id string, total_amount string, create_time string")
    got = {r["id"]: r for r in od.check_orders(df).collect()}
    assert got["1"]["create_hour"] == "09" and got["1"]["amount"] == decimal.Decimal("12.50")
    assert got["1"]["create_date"] == dt.date(2024, 1, 1) and got["1"]["reason"] is None
    assert got["2"]["amount"] == decimal.Decimal("12.50")
    assert got["3"]["reason"] == "bad_amount"
    assert got["4"]["reason"] == "bad_create_time" and got["4"]["create_date"] is None
    assert got["5"]["reason"] == "bad_create_time"
    assert got[""]["reason"] == "no_id"
    assert got["7"]["reason"] == "bad_amount"
    assert got["8"]["reason"] == "bad_amount"
    assert got["9"]["reason"] == "bad_create_time"


def test_only_row_data_inserts_into_orders_count(spark):
    order = dict(id="1", total_amount="10.00", create_time="2024-01-01 10:00:00", consignee_tel="10012345678")
    entries = [
        _entry(1, None, None, [], entry_type="TRANSACTIONBEGIN"),
        _entry(2, "order_info", "INSERT", [_image(**order), _image(**{**order, "id": "2"}),
                                           _image(**{**order, "id": "3"})]),
        _entry(3, "order_info", "UPDATE", [_image(**{**order, "total_amount": "99.00"})]),
        _entry(4, "order_info", "DELETE", [[]]),
        _entry(5, "user_info", "INSERT", [_image(id="9")]),
        _entry(2, "order_info", "INSERT", [_image(**order), _image(**{**order, "id": "2"}),
                                           _image(**{**order, "id": "3"})]),
    ]
    table = od.orders_from_changes(_changes(spark, entries))
    got = {r["id"]: r for r in table.collect()}
    assert sorted(got) == ["1", "2", "3"]
    assert all(r["total_amount"] == decimal.Decimal("10.00") for r in got.values())
    assert got["1"]["consignee_tel"] == "100****5678"
    rows = ch.order_insert_rows(_changes(spark, entries))
    assert rows.count() == 3


def test_row_json_keeps_last_value_and_skips_nulls(spark):
    entries = [_entry(1, "order_info", "INSERT", [[{"name": "a", "value": "1"}, {"name": "b", "value": None},
                                                  {"name": "a", "value": "2"}]]),
               _entry(2, "order_info", "DELETE", [[]])]
    rows = ch.flatten_rows(_changes(spark, entries))
    json, members = ch.image_json(F.col("after"))
    got = {r["seq"]: r for r in rows.select("seq", json.alias("j"), members.alias("m")).collect()}
    assert got[1]["j"] == '{"a":"2"}' and got[1]["m"] == 1
    assert got[2]["j"] == "{}" and got[2]["m"] == 0
