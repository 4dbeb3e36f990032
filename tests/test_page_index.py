"""Pages read from the index of positions equal those found by sorting the day."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storepulse.operators import page_index
from storepulse.plans import sales
from storepulse.session import fresh_dir
from tests.compare import rows_of_df


def test_indexed_pages_equal_sorted_pages(spark, small_dir, monkeypatch):
    monkeypatch.setattr(page_index, "SHELF_ROWS", 7)
    run = fresh_dir(spark, "test-pages")
    table, index = f"{run}/sales", f"{run}/pages"
    sales.sale_detail(spark, small_dir, table)
    sales.write_sale_pages(spark, table, index)
    (day, rows), = (spark.read.parquet(table).where("dt is not null").groupBy("dt").count()
                    .orderBy(F.desc("count"), "dt").limit(1).collect())
    assert rows > 14
    for date, page, size in [(None, 1, 20), (day, 1, 5), (day, 2, 5), (day, 3, 7), (day, -(-rows // 5), 5), (day, rows, 5)]:
        found = sales.sale_page(spark, small_dir, date, page=page, size=size, sale_table=table, page_index=index)
        assert rows_of_df(found) == rows_of_df(sales.sale_page(spark, small_dir, date, page=page, size=size, sale_table=table))
    scan = page_index.indexed_page(spark, index, day, 2, 5)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in scan and "shelf" in scan.split("PartitionFilters")[1]


def test_rows_without_a_day_and_odd_pages(spark):
    index = f"{fresh_dir(spark, 'test-pages')}/pages"
    rows = spark.createDataFrame([(2, "2024-03-01"), (1, "2024-03-01"), (3, None)], "order_detail_id long, dt string")
    page_index.write_page_index(rows.withColumn("dt", F.col("dt").cast("date")), index)
    stored = spark.read.parquet(index).orderBy("position").select("order_detail_id", "position").collect()
    assert list(map(tuple, stored)) == [(1, 1), (2, 2)]
    with pytest.raises(ValueError):
        page_index.indexed_page(spark, index, None, 0, 5)
