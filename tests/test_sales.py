"""Sale rows: ages, keyword matching, paging and pie statistics.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storepulse.operators import sales as sa

DAY = dt.date(2024, 3, 1)


def _rows(spark, rows):
    return spark.createDataFrame(
        rows, "order_detail_id bigint, sku_name string, user_age int, user_gender string, dt date")


def test_age_in_whole_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 3, 1),), (dt.date(2000, 3, 2),), (dt.date(2004, 2, 29),),
                                (dt.date(2025, 1, 1),), (None,)], "b date")
    got = [r["a"] for r in df.select(sa.age_years(F.col("b"), F.lit(DAY)).alias("a")).collect()]
    assert got == [24, 23, 20, -1, None]


def test_age_bands_and_shares(spark):
    rows = _rows(spark, [(1, "x", 19, "F", DAY), (2, "x", 20, "M", DAY), (3, "x", 30, "f", DAY),
                         (4, "x", 31, None, DAY)])
    got = {r["band"]: (r["count"], r["share"]) for r in sa.age_bands(rows).collect()}
    assert got == {"under_20": (1, 0.25), "20_to_30": (2, 0.5), "over_30": (1, 0.25)}
    split = {r["user_gender"]: r["count"] for r in sa.gender_split(rows).collect()}
    assert split == {"F": 1, "M": 1, "f": 1, None: 1}


def test_empty_matches_still_list_the_bands(spark):
    rows = _rows(spark, [])
    got = {r["band"]: (r["count"], r["share"]) for r in sa.age_bands(rows).collect()}
    assert got == {"under_20": (0, None), "20_to_30": (0, None), "over_30": (0, None)}


def test_keyword_tokens_any_order_and_case(spark):
    rows = _rows(spark, [(1, "Cold-Brew Kettle", 1, "M", DAY), (2, "KETTLE cold", 1, "M", DAY),
                         (3, "Kettle", 1, "M", DAY), (4, "cold kettle", 1, "M", dt.date(2024, 3, 2)),
                         (5, "ÜBER Kettle", 1, "M", DAY)])
    hits = sorted(r["order_detail_id"] for r in sa.keyword_matches(rows, DAY, "  kettle COLD ").collect())
    assert hits == [1, 2]
    assert sa.keyword_matches(rows, DAY, "").count() == 4
    assert [r["order_detail_id"] for r in sa.keyword_matches(rows, DAY, "über").collect()] == [5]


def test_pages_are_numbered_from_one(spark):
    rows = _rows(spark, [(i, "x", 1, "M", DAY) for i in range(10, 0, -1)])
    page2 = sa.page_of(rows, 2, 4).orderBy("position").collect()
    assert [(r["position"], r["order_detail_id"]) for r in page2] == [(5, 5), (6, 6), (7, 7), (8, 8)]
    assert sa.page_of(rows, 4, 4).count() == 0
