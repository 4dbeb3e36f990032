"""Collector requests: extract, stamp and route app logs.

Each request body is a URL-encoded form whose first ``logString`` field
holds one JSON app log.  The collector stamps the log with its receive
time (member ``ts``, epoch milliseconds), archives it, and routes it to the
startup topic when ``type`` is exactly 'startup' and to the event topic for
any other non-null type.  Requests that cannot be routed are quarantined
with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import is_json_object, member, with_parsed
from ..functions.text import form_field
from ..functions.time import timestamp_date_utc, timestamp_millis_utc

LOG_FIELD = "logString"
STARTUP, EVENT, REJECTED = "startup", "event", "rejected"
NO_LOG_FIELD, BAD_JSON, NO_TYPE = "no_log_field", "bad_json", "no_type"


def distinct_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """One request per ``seq``: replayed captures are exact copies."""
    cols = list(dict.fromkeys(["seq", *columns]))
    return requests.select(*cols).dropDuplicates(["seq"])


def extract_logs(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``log_text`` (the decoded logString field), the parsed ``_log``
    VARIANT and ``is_json`` (the text is a JSON object)."""
    df = requests.withColumn("log_text", form_field(F.col(body_col), LOG_FIELD))
    df = with_parsed(df, "log_text", "_log")
    return df.withColumn("is_json", is_json_object(F.col("log_text"), F.col("_log")))


def stamp_logs(logs: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Add ``ts`` (receive time in epoch ms, truncated), ``stamped`` (the log
    with member ts replaced by it, every other member unchanged, JSON types
    kept) and ``members``; both are null unless the log is a JSON object."""
    ts = timestamp_millis_utc(F.col(time_col))
    as_map = F.try_variant_get(F.col("_log"), "$", "map<string,variant>")
    stamped = F.map_concat(F.map_filter(as_map, lambda k, v: k != "ts"),
                           F.create_map(F.lit("ts"), ts.cast("variant")))
    ok = F.col("is_json")
    return (logs.withColumn("ts", ts)
                .withColumn("stamped", F.when(ok, F.to_json(stamped)))
                .withColumn("members", F.when(ok, F.size(stamped)).cast("int")))


def route_logs(logs: DataFrame) -> DataFrame:
    """Add ``topic`` ('startup', 'event' or null), ``outcome`` ('startup',
    'event' or 'rejected') and ``reason`` (null unless rejected)."""
    kind = member(F.col("_log"), "type")
    kind_type = F.schema_of_variant(kind)
    type_text = F.when(kind_type == "STRING", F.variant_get(kind, "$", "string"))
    has_type = kind.isNotNull() & (kind_type != "VOID")
    topic = (F.when(~F.col("is_json"), F.lit(None).cast("string"))
              .when(type_text == STARTUP, F.lit(STARTUP))
              .when(has_type, F.lit(EVENT)))
    reason = (F.when(F.col("log_text").isNull(), F.lit(NO_LOG_FIELD))
               .when(~F.col("is_json"), F.lit(BAD_JSON))
               .when(topic.isNull(), F.lit(NO_TYPE)))
    return (logs.withColumn("topic", topic)
                .withColumn("reason", reason)
                .withColumn("outcome", F.coalesce(F.col("topic"), F.lit(REJECTED))))


def collect(requests: DataFrame) -> DataFrame:
    """The whole collector step on distinct requests: extract, stamp, route,
    and tag each request with ``log_date``, the UTC date it was received."""
    logs = route_logs(stamp_logs(extract_logs(requests)))
    return logs.withColumn("log_date", timestamp_date_utc(F.col("received_at")))
