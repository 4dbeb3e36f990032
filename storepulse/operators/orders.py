"""Orders: parse, validate, mask and keep the latest version per order.

An order row is valid when its ``id`` is non-empty, ``total_amount`` is a
decimal number and ``create_time`` reads 'yyyy-MM-dd H:mm:ss'.  The order
table keeps, per id, the valid row with the highest ``(seq, row_pos)``:
later inserts of the same id replace earlier ones, redeliveries change
nothing, and updates and deletes are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import decimal_amount, mask_phone
from ..functions.time import local_time_parts
from ..sources.tables import ORDER_COLUMNS
from .changes import image_value

ORDER_TABLE_COLUMNS = [*ORDER_COLUMNS, "create_date", "create_hour"]

NO_ID, BAD_AMOUNT, BAD_CREATE_TIME = "no_id", "bad_amount", "bad_create_time"


def order_fields(rows: DataFrame, image_col: str = "after") -> DataFrame:
    """Unpack the 18 order columns from an after-image, verbatim as text."""
    image = F.col(image_col)
    return rows.select(*[c for c in rows.columns if c != image_col],
                       *[image_value(image, c).alias(c) for c in ORDER_COLUMNS])


def check_orders(orders: DataFrame) -> DataFrame:
    """Add ``amount`` (decimal), ``create_date``, ``create_hour`` and
    ``reason``, the first failing check or null for a valid row."""
    day, hour = local_time_parts(F.col("create_time"))
    df = (orders.withColumn("amount", decimal_amount(F.col("total_amount")))
                .withColumn("create_date", day)
                .withColumn("create_hour", hour))
    reason = (F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit(NO_ID))
               .when(F.col("amount").isNull(), F.lit(BAD_AMOUNT))
               .when(F.col("create_date").isNull(), F.lit(BAD_CREATE_TIME)))
    return df.withColumn("reason", reason)


def _masked_phone(masked: bool) -> Column:
    """The masked phone; a phone that is masked already stays as it is, since
    masking a short one again would lengthen it."""
    return F.col("consignee_tel") if masked else mask_phone(F.col("consignee_tel"))


def load_ready(checked: DataFrame, *keep: str, masked: bool = False) -> DataFrame:
    """Valid rows shaped like the order table, phone masked, plus the
    ``seq`` and ``row_pos`` that decide which version wins and any ``keep``
    columns.  ``masked`` says that the phones are masked already."""
    return (checked.where(F.col("reason").isNull())
            .withColumn("total_amount", F.col("amount"))
            .withColumn("consignee_tel", _masked_phone(masked))
            .select("seq", "row_pos", *ORDER_TABLE_COLUMNS, *keep))


def latest_per_order(ready: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per id: the version with the highest ``(seq, row_pos)``.

    A grouped ``max`` over a struct led by the version keys; partial
    aggregation before the shuffle keeps a much-redelivered order cheap.
    """
    columns = columns or ORDER_TABLE_COLUMNS
    payload = [c for c in columns if c not in ("id", "seq", "row_pos")]
    latest = F.max(F.struct("seq", "row_pos", *payload)).alias("_v")
    return (ready.groupBy("id").agg(latest)
            .select(*[F.col("id") if c == "id" else F.col(f"_v.{c}").alias(c) for c in columns]))


def rejects(checked: DataFrame, *keep: str, masked: bool = False) -> DataFrame:
    """Invalid rows with their reason and a masked phone, never the clear one.
    ``masked`` says that the phones are masked already."""
    return (checked.where(F.col("reason").isNotNull())
            .select("seq", "row_pos", "id", "reason",
                    _masked_phone(masked).alias("consignee_tel"), *keep))


def orders_from_changes(changes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The order table computed from a change log: latest valid version per
    id.  Redelivered entries need no separate de-duplication because the
    per-id ``max`` is idempotent."""
    from .changes import order_insert_rows
    rows = order_insert_rows(changes, dedup=False)
    ready = load_ready(check_orders(order_fields(rows)))
    return latest_per_order(ready, columns)
