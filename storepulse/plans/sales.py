"""Sales search reports over the sale-detail rows.

Sale rows join each order line to its order (latest valid version from the
change log), its buyer and its product.  Searches pick the rows of one
order date whose product name contains every keyword token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sales as sa
from ..operators.name_index import matching_names, write_name_index
from ..operators.page_index import indexed_page, write_page_index
from ..operators.upsert import write_partitions
from ..session import fresh_dir
from ..sources.tables import read_table
from .common import orders, report_date

DEFAULT_PAGE_SIZE = 20


def sales(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Sale rows with numeric ids: read from ``table``, a stored sale-detail
    table, when given, else computed from the raw inputs."""
    if table is not None:
        stored = spark.read.parquet(table).select(*sa.SALE_COLUMNS)
        return stored.withColumns({c: F.col(c).cast("bigint") for c in sa.TEXT_IDS})
    return sa.sale_rows(read_table(spark, base_dir, "order_details"),
                        orders(spark, base_dir, ["user_id", "create_date"]),
                        read_table(spark, base_dir, "user_profiles"),
                        read_table(spark, base_dir, "skus"))


def write_sale_detail(rows: DataFrame, target: str) -> None:
    """Write the sale-detail table partitioned by order date, replacing the
    dates it holds."""
    write_partitions(rows, "dt", target)


def sale_detail(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Build the sale-detail table (ids as text), write it by dt and read it back."""
    location = target or fresh_dir(spark, "sale-detail")
    write_sale_detail(sa.as_text_ids(sales(spark, base_dir)), location)
    return spark.read.parquet(location).select(*sa.SALE_COLUMNS)


def write_sale_names(spark: SparkSession, sale_table: str, path: str) -> None:
    """Index the product names of a stored sale-detail table for searches."""
    write_name_index(spark.read.parquet(sale_table), "sku_name", path)


def write_sale_pages(spark: SparkSession, sale_table: str, path: str) -> None:
    """Number the rows of a stored sale-detail table within their day, for deep pages."""
    write_page_index(sales(spark, "", sale_table), path)


def _matches(spark: SparkSession, base_dir: str, date, keyword: str | None,
             sale_table: str | None = None, name_index: str | None = None) -> DataFrame:
    """Sale rows of a date that match; with ``name_index`` the names are looked
    up there instead of searching the name of every row."""
    rows = sales(spark, base_dir, sale_table)
    day = report_date(date, rows, "dt")
    if name_index and (keyword or "").strip():
        lowered = matching_names(spark, name_index, keyword).withColumnRenamed("name", "sku_name")
        return rows.where(F.col("dt") == F.lit(day)).join(lowered, "sku_name", "left_semi").select(*rows.columns)
    return sa.keyword_matches(rows, day, keyword)


def sale_search(spark: SparkSession, base_dir: str, date=None, keyword: str | None = None,
                sale_table: str | None = None, name_index: str | None = None) -> DataFrame:
    """Sale rows of a date whose product name holds every keyword token."""
    return _matches(spark, base_dir, date, keyword, sale_table, name_index).select("order_detail_id", "sku_name", "dt")


def sale_search_total(spark: SparkSession, base_dir: str, date=None, keyword: str | None = None,
                      sale_table: str | None = None, name_index: str | None = None) -> DataFrame:
    """Number of matching sale rows (0 when none)."""
    return _matches(spark, base_dir, date, keyword, sale_table, name_index).agg(F.count(F.lit(1)).alias("total"))


def sale_page(spark: SparkSession, base_dir: str, date=None, keyword: str | None = None,
              page: int = 1, size: int = DEFAULT_PAGE_SIZE, sale_table: str | None = None,
              page_index: str | None = None) -> DataFrame:
    """One page of matches in line-id order, numbered from 1.

    With ``page_index`` a page of all sales of a day is read from where it
    lies; the matches of a keyword have other positions and are still sorted."""
    if page_index and not (keyword or "").strip():
        day = report_date(date, spark.read.parquet(page_index), "dt")
        return indexed_page(spark, page_index, day, page, size).select("position", *sa.SALE_COLUMNS)
    rows = sa.page_of(_matches(spark, base_dir, date, keyword, sale_table), page, size)
    return rows.select("position", *sa.SALE_COLUMNS)


def sale_age_bands(spark: SparkSession, base_dir: str, date=None, keyword: str | None = None,
                   sale_table: str | None = None, name_index: str | None = None) -> DataFrame:
    """Matches per buyer age band with their share."""
    return sa.age_bands(_matches(spark, base_dir, date, keyword, sale_table, name_index))


def sale_gender_split(spark: SparkSession, base_dir: str, date=None, keyword: str | None = None,
                      sale_table: str | None = None, name_index: str | None = None) -> DataFrame:
    """Matches per stored buyer gender code with their share."""
    return sa.gender_split(_matches(spark, base_dir, date, keyword, sale_table, name_index))


def sale_search_report(spark: SparkSession, base_dir: str, date=None, keyword: str | None = None,
                       page: int = 1, size: int = DEFAULT_PAGE_SIZE, sale_table: str | None = None) -> DataFrame:
    """The search endpoint's answer in one row: the match count, one page of
    rows, and the age-band and gender statistics.

    All four parts come from one set of matches, stacked and folded by one
    aggregate; the arrays are bounded by the page size and the number of
    bands and gender codes.
    """
    rows = sales(spark, base_dir, sale_table)
    day = report_date(date, rows, "dt")
    matches = sa.keyword_matches(rows, day, keyword)
    band_order = F.array_position(F.array(*[F.lit(b) for b in [*sa.BANDS, sa.UNKNOWN]]), F.col("band"))
    parts = [
        matches.agg(F.count(F.lit(1)).alias("total")),
        sa.page_of(matches, page, size).select(F.struct("position", *sa.SALE_COLUMNS).alias("_detail")),
        sa.age_bands(matches).select(F.struct(band_order.alias("i"), "band", "count", "share").alias("_band")),
        sa.gender_split(matches).select(F.struct("user_gender", "count", "share").alias("_gender")),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    report = stacked.agg(
        F.coalesce(F.max("total"), F.lit(0)).alias("total"),
        F.sort_array(F.collect_list("_detail")).alias("detail"),
        F.transform(F.sort_array(F.collect_list("_band")),
                    lambda b: F.struct(b["band"].alias("band"), b["count"].alias("count"),
                                       b["share"].alias("share"))).alias("age_bands"),
        F.sort_array(F.collect_list("_gender")).alias("genders"))
    return report.select(F.lit(day).alias("dt"), F.lit(keyword or "").alias("keyword"),
                         "total", "detail", "age_bands", "genders")


