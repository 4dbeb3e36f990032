"""Sale detail: order lines joined to their order, buyer and product.

Join plan.  Orders are first joined to buyers (both keyed by user; a heavy
buyer is split by adaptive skew-join handling), then order lines are joined
to that on the order id.  The product catalog is a fixed-size table, so the
optimizer broadcasts it when its measured size is under the broadcast
threshold; a hot product then costs nothing extra.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import contains_all_tokens

SALE_COLUMNS = ["order_detail_id", "order_id", "user_id", "sku_id", "user_gender", "user_age",
                "user_level", "sku_price", "sku_name", "sku_tm_id", "dt"]
#: Columns that the stored sale-detail table holds as text.
TEXT_IDS = ["order_detail_id", "order_id", "user_id", "sku_id", "sku_tm_id"]

BANDS = ["under_20", "20_to_30", "over_30"]
UNKNOWN = "unknown"


def numeric_id(text: Column) -> Column:
    """An id as BIGINT when the text is exactly how that number is written in
    decimal ('7', not '007' or '+7'); null for anything else."""
    number = text.try_cast("bigint")
    return F.when(number.cast("string") == text, number)


def age_years(birthday: Column, at: Column) -> Column:
    """Whole years completed from ``birthday`` to ``at`` (negative when the
    birthday is later); null without a birthday."""
    before_birthday = (F.month(at) < F.month(birthday)) | (
        (F.month(at) == F.month(birthday)) & (F.dayofmonth(at) < F.dayofmonth(birthday)))
    return (F.year(at) - F.year(birthday) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def sale_rows(lines: DataFrame, orders: DataFrame, users: DataFrame, skus: DataFrame) -> DataFrame:
    """One row per order line whose order, buyer and product all exist.

    ``orders`` has the order table's text columns ``id``, ``user_id`` and
    ``create_date``; ids that are not decimal digits never match.
    """
    buyers = users.select(F.col("id").alias("_uid"), F.col("gender").alias("user_gender"),
                          "birthday", F.col("user_level").try_cast("int").alias("user_level"))
    keyed = (orders.select(numeric_id(F.col("id")).alias("order_id"),
                           numeric_id(F.col("user_id")).alias("user_id"),
                           F.col("create_date").alias("dt"))
             .where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull()))
    with_buyer = keyed.join(buyers, keyed["user_id"] == buyers["_uid"]).drop("_uid")
    products = skus.select(F.col("id").alias("_sku"), F.col("tm_id").alias("sku_tm_id"))
    sold = (lines.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id",
                         F.col("order_price").cast("decimal(18,2)").alias("sku_price"), "sku_name")
            .join(with_buyer, "order_id")
            .join(products, F.col("sku_id") == F.col("_sku")).drop("_sku"))
    return sold.select("order_detail_id", "order_id", "user_id", "sku_id", "user_gender",
                       age_years(F.col("birthday"), F.col("dt")).alias("user_age"),
                       "user_level", "sku_price", "sku_name", "sku_tm_id", "dt")


def as_text_ids(rows: DataFrame) -> DataFrame:
    """The sale-detail table's text form of the four ids and the brand."""
    return rows.select(*[F.col(c).cast("string").alias(c) if c in TEXT_IDS else F.col(c) for c in SALE_COLUMNS])


def keyword_matches(rows: DataFrame, date: dt.date, keyword: str | None) -> DataFrame:
    """Sale rows of ``date`` whose lower-cased product name contains every
    token of the lower-cased keyword; a blank keyword matches every row."""
    return rows.where((F.col("dt") == F.lit(date)) & contains_all_tokens(F.col("sku_name"), keyword or ""))


def page_of(matches: DataFrame, page: int, size: int) -> DataFrame:
    """Rows ``(page-1)*size+1`` to ``page*size`` in line-id order, numbered.

    The sort is a top-k with an offset: each task keeps at most
    ``page*size`` rows, so no global sort of all matches is needed.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    start = (page - 1) * size
    picked = matches.orderBy("order_detail_id").offset(start).limit(size)
    position = F.row_number().over(Window.orderBy("order_detail_id")) + F.lit(start)
    return picked.withColumn("position", position.cast("bigint"))


def band_of(age: Column) -> Column:
    return (F.when(age.isNull(), F.lit(UNKNOWN)).when(age < 20, F.lit(BANDS[0]))
             .when(age <= 30, F.lit(BANDS[1])).otherwise(F.lit(BANDS[2])))


def age_bands(matches: DataFrame) -> DataFrame:
    """Count and share of matches per age band; the three bands always
    appear, 'unknown' only when some buyer has no birthday."""
    age = F.col("user_age")
    counts = matches.agg(
        *[F.count(F.when(band_of(age) == b, 1)).alias(b) for b in [*BANDS, UNKNOWN]],
        F.count(F.lit(1)).alias("_total"))
    stacked = counts.select(
        F.inline(F.array(*[F.struct(F.lit(b).alias("band"), F.col(f"`{b}`").alias("count"))
                           for b in [*BANDS, UNKNOWN]])), "_total")
    stacked = stacked.where((F.col("band") != UNKNOWN) | (F.col("count") > 0))
    share = F.when(F.col("_total") > 0, F.col("count") / F.col("_total"))
    return stacked.select("band", F.col("count").cast("bigint"), share.cast("double").alias("share"))


def gender_split(matches: DataFrame) -> DataFrame:
    """Count and share of matches per stored gender code (null is its own code)."""
    per = matches.groupBy("user_gender").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    return per.select("user_gender", "count", (F.col("count") / total).cast("double").alias("share"))
