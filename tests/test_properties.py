"""Operators against brute-force Python versions on generated rows.

All rows here are generated for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse.functions.text import mask_phone
from storepulse.functions.time import local_time_parts
from storepulse.operators import startups as su

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

DAY0 = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)

startup = st.tuples(st.sampled_from(["a", "b", "c", "d"]),
                    st.integers(min_value=0, max_value=3 * 86_400_000 - 1),
                    st.integers(min_value=0, max_value=3))
startups = st.lists(startup, min_size=1, max_size=40)


def _frame(spark, rows):
    records = [(part, off, dt.datetime(2024, 1, 5, 0, 0, 5 * batch), "t",
                json.dumps({"mid": mid, "ts": DAY0 + t}))
               for off, ((mid, t, batch), part) in enumerate(zip(rows, [i % 3 for i in range(len(rows))]))]
    return spark.createDataFrame(records, "partition int, offset bigint, timestamp timestamp, topic string, value string")


def _brute_first(rows, by_batch: bool):
    best = {}
    for off, ((mid, t, batch), part) in enumerate(zip(rows, [i % 3 for i in range(len(rows))])):
        day = (DAY0 + t) // 86_400_000
        rank = ((batch,) if by_batch else ()) + (DAY0 + t, part, off)
        key = (day, mid)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, DAY0 + t)
    return {(dt.date(1970, 1, 1) + dt.timedelta(days=k[0]), k[1]): v[1] for k, v in best.items()}


@SETTINGS
@given(rows=startups)
def test_first_start_matches_brute_force(spark, rows):
    valid = su.valid_startups(_frame(spark, rows)).repartition(3)
    got = {(r["log_date"], r["mid"]): r["ts"] for r in su.dau_rows(valid).collect()}
    assert got == _brute_first(rows, by_batch=False)


@SETTINGS
@given(rows=startups)
def test_first_batch_wins_matches_brute_force(spark, rows):
    valid = su.with_micro_batch(su.valid_startups(_frame(spark, rows)))
    first = su.first_start_per_key(valid, ["log_date", "mid"], su.DAU_COLUMNS,
                                   order=("batch_start", "ts", "partition", "offset"))
    got = {(r["log_date"], r["mid"]): r["ts"] for r in first.collect()}
    assert got == _brute_first(rows, by_batch=True)
    unseen = su.unseen_startups(valid).count()
    first_batch = {}
    for mid, t, batch in rows:
        key = ((DAY0 + t) // 86_400_000, mid)
        first_batch[key] = min(first_batch.get(key, batch), batch)
    assert unseen == sum(1 for mid, t, batch in rows if first_batch[((DAY0 + t) // 86_400_000, mid)] == batch)


@SETTINGS
@given(tels=st.lists(st.one_of(st.none(), st.text(max_size=16)), min_size=1, max_size=20))
def test_phone_mask_matches_brute_force(spark, tels):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tels)], "i int, tel string")
    got = dict(df.select("i", mask_phone(F.col("tel")).alias("m")).collect())
    assert got == {i: (None if t is None else t[:3] + "****" + t[7:]) for i, t in enumerate(tels)}


def _brute_time(text):
    import re
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})", text or "")
    if not m:
        return None, None
    y, mo, d, h, mi, s = map(int, m.groups())
    try:
        day = dt.date(y, mo, d)
    except ValueError:
        return None, None
    if h > 23 or mi > 59 or s > 59:
        return None, None
    return day, f"{h:02d}"


time_text = st.one_of(
    st.builds(lambda y, mo, d, h, mi, s, pad: f"{y:04d}-{mo:02d}-{d:02d} {h:0{pad}d}:{mi:02d}:{s:02d}",
              st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61), st.sampled_from([1, 2])),
    st.text(max_size=20), st.none(), st.just("2024-01-01 10:00:00\n"))


@SETTINGS
@given(texts=st.lists(time_text, min_size=1, max_size=20))
def test_create_time_parts_match_brute_force(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    day, hour = local_time_parts(F.col("t"))
    got = {r["i"]: (r["d"], r["h"]) for r in df.select("i", day.alias("d"), hour.alias("h")).collect()}
    assert got == {i: _brute_time(t) for i, t in enumerate(texts)}
