"""Oracle SQL for DuckDB: an independent statement of what each report returns.

Each constant is a complete DuckDB query over the raw input tables
registered as views under their own names (``startup_messages``,
``change_entries``, ...).  The tests run both the Spark query and its SQL
on the same tables and compare the results.  Where a query has a date
parameter the SQL uses the same default, the latest date with data.
"""

from __future__ import annotations

# --- shared common table expressions -------------------------------------

_TEXT_FIELDS = ["uid", "appid", "area", "os", "ch", "type", "vs"]


def _json_text(field: str) -> str:
    return (f"CASE WHEN json_type(value, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string(value, '$.{field}') END")


# Valid startups with UTC log_date and two-digit log_hour.
VALID_STARTUPS_CTE = f"""
src AS (
    SELECT "partition", "offset", "timestamp", value,
           COALESCE(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj
    FROM startup_messages
),
typed AS (
    SELECT *,
        CASE WHEN is_obj THEN {_json_text('mid')} END AS mid_s,
        CASE WHEN NOT is_obj THEN NULL
             WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract(value, '$.ts') AS BIGINT)
             WHEN json_type(value, '$.ts') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(value, '$.ts'), '[0-9]+')
                  THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT)
        END AS ts_v
    FROM src
),
valid AS (
    SELECT "partition", "offset", "timestamp", mid_s AS mid, ts_v AS ts,
        {", ".join(f"{_json_text(f)} AS {f}" for f in _TEXT_FIELDS)},
        DATE '1970-01-01' + CAST(floor(ts_v / 86400000) AS INTEGER) AS log_date,
        lpad(CAST(CAST(floor((((ts_v % 86400000) + 86400000) % 86400000) / 3600000) AS INTEGER) AS VARCHAR), 2, '0') AS log_hour
    FROM typed
    WHERE is_obj AND mid_s IS NOT NULL AND mid_s <> '' AND ts_v IS NOT NULL
),
dau AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, "partition", "offset") AS rn
        FROM valid) WHERE rn = 1
)"""

_DAU_COLS = "mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts"

# Five-second arrival batches of valid startups.
BATCHED_CTE = """
batched AS (
    SELECT *, make_timestamp(CAST(floor(epoch_us("timestamp") / 5000000) * 5000000 AS BIGINT)) AS batch_start
    FROM valid
),
firsts AS (
    SELECT log_date, mid, min(batch_start) AS first_batch FROM batched GROUP BY log_date, mid
)"""

_ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
                 "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
                 "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]


def _image(field: str) -> str:
    return f"list_filter(after, lambda x: x.name = '{field}')[-1].value"


_TIME_RE = "([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})"

# Inserted order rows (redelivered entries once), checked, and the latest valid version per id.
ORDER_ROWS_CTE = f"""
entries AS (
    SELECT DISTINCT ON (seq) * FROM change_entries
),
inserts AS (
    SELECT seq, executed_at, unnest("rows").after AS after, generate_subscripts("rows", 1) AS row_pos
    FROM entries
    WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND operation = 'INSERT'
),
fields AS (
    SELECT seq, CAST(row_pos AS INTEGER) AS row_pos, executed_at, len(after) AS n_columns,
        {", ".join(f"{_image(f)} AS {f}" for f in _ORDER_FIELDS)}
    FROM inserts
),
checked AS (
    SELECT *,
        CASE WHEN trim(total_amount) <> '' THEN TRY_CAST(total_amount AS DECIMAL(18,2)) END AS amount,
        CASE WHEN regexp_full_match(create_time, '{_TIME_RE}')
              AND TRY_CAST(regexp_extract(create_time, '{_TIME_RE}', 1) AS DATE) IS NOT NULL
              AND CAST(regexp_extract(create_time, '{_TIME_RE}', 2) AS INTEGER) <= 23
              AND CAST(regexp_extract(create_time, '{_TIME_RE}', 3) AS INTEGER) <= 59
              AND CAST(regexp_extract(create_time, '{_TIME_RE}', 4) AS INTEGER) <= 59
             THEN TRUE ELSE FALSE END AS time_ok
    FROM fields
),
dated AS (
    SELECT *,
        CASE WHEN time_ok THEN CAST(regexp_extract(create_time, '{_TIME_RE}', 1) AS DATE) END AS create_date,
        CASE WHEN time_ok THEN lpad(regexp_extract(create_time, '{_TIME_RE}', 2), 2, '0') END AS create_hour,
        CASE WHEN id IS NULL OR id = '' THEN 'no_id'
             WHEN amount IS NULL THEN 'bad_amount'
             WHEN NOT time_ok THEN 'bad_create_time' END AS reason,
        substr(consignee_tel, 1, 3) || '****' || substr(consignee_tel, 8) AS masked_tel
    FROM checked
),
orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) AS rn
        FROM dated WHERE reason IS NULL) WHERE rn = 1
)"""

# --- startup reports ------------------------------------------------------

STARTUP_PARSE_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}
SELECT t."partition", t."offset",
    CASE WHEN r IS NULL THEN t.mid_s END AS mid,
    {", ".join(f"CASE WHEN r IS NULL THEN {_json_text(f)} END AS {f}" for f in _TEXT_FIELDS)},
    CASE WHEN r IS NULL THEN t.ts_v END AS ts, r AS reason
FROM (SELECT *, CASE WHEN NOT is_obj THEN 'bad_json'
                     WHEN mid_s IS NULL OR mid_s = '' THEN 'no_mid'
                     WHEN ts_v IS NULL THEN 'bad_ts' END AS r FROM typed) t
"""

STARTUP_DATE_HOUR_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}
SELECT "partition", "offset", ts, log_date, log_hour FROM valid
"""

DAU_TABLE_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}
SELECT {_DAU_COLS} FROM dau
"""

DAU_FIRST_START_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}, {BATCHED_CTE.strip()}
SELECT batch_start, log_date, mid, ts, "partition", "offset" FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_start, log_date, mid ORDER BY ts, "partition", "offset") AS rn
    FROM batched) WHERE rn = 1
"""

DAU_UNSEEN_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}, {BATCHED_CTE.strip()}
SELECT b."partition", b."offset", b.batch_start, b.log_date, b.mid, b.ts
FROM batched b JOIN firsts f ON b.log_date = f.log_date AND b.mid = f.mid AND b.batch_start = f.first_batch
"""

DAU_INCREMENTAL_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}, {BATCHED_CTE.strip()}
SELECT {_DAU_COLS}, batch_start FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY batch_start, ts, "partition", "offset") AS rn
    FROM batched) WHERE rn = 1
"""

DAU_FILTER_COUNTS_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}, {BATCHED_CTE.strip()},
tagged AS (
    SELECT b.batch_start, b.log_date, b.mid, b.batch_start = f.first_batch AS unseen
    FROM batched b JOIN firsts f USING (log_date, mid)
)
SELECT batch_start, CAST(count(*) AS BIGINT) AS rows_in,
    CAST(count(*) FILTER (WHERE unseen) AS BIGINT) AS rows_unseen,
    CAST(count(DISTINCT (log_date, mid)) FILTER (WHERE unseen) AS BIGINT) AS rows_kept
FROM tagged GROUP BY batch_start
"""

DAU_TOTAL_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}, day AS (SELECT max(log_date) AS d FROM valid)
SELECT (SELECT d FROM day) AS log_date,
    CAST(count(DISTINCT mid) AS BIGINT) AS dau
FROM valid WHERE log_date = (SELECT d FROM day)
"""

DAU_HOURLY_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}, day AS (SELECT max(log_date) AS d FROM valid)
SELECT log_hour, CAST(count(*) AS BIGINT) AS dau FROM dau
WHERE log_date = (SELECT d FROM day) GROUP BY log_hour
"""

NEW_DEVICES_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}, day AS (SELECT max(log_date) AS d FROM valid),
firsts AS (SELECT mid, min(log_date) AS first_date FROM valid GROUP BY mid)
SELECT (SELECT d FROM day) AS log_date,
    CAST(count(*) FILTER (WHERE first_date = (SELECT d FROM day)) AS BIGINT) AS new_devices
FROM firsts
"""

DAU_DAILY_SERIES_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()},
firsts AS (SELECT mid, min(log_date) AS first_date FROM valid GROUP BY mid),
daily AS (SELECT log_date, count(DISTINCT mid) AS dau FROM valid GROUP BY log_date),
news AS (SELECT first_date AS log_date, count(*) AS n FROM firsts GROUP BY first_date)
SELECT d.log_date, CAST(d.dau AS BIGINT) AS dau, CAST(COALESCE(n.n, 0) AS BIGINT) AS new_devices
FROM daily d LEFT JOIN news n USING (log_date)
"""

DAU_CHANGE_RATIO_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()},
daily AS (SELECT log_date, count(DISTINCT mid) AS dau FROM valid GROUP BY log_date)
SELECT d.log_date, CAST(d.dau AS BIGINT) AS dau, CAST(COALESCE(p.dau, 0) AS BIGINT) AS prev_dau,
    CASE WHEN COALESCE(p.dau, 0) <> 0 THEN (d.dau - p.dau) / CAST(p.dau AS DOUBLE) END AS change
FROM daily d LEFT JOIN daily p ON p.log_date = d.log_date - 1
"""

CUMULATIVE_DEVICES_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()},
firsts AS (SELECT mid, min(log_date) AS first_date FROM valid GROUP BY mid),
days AS (SELECT DISTINCT log_date FROM valid)
SELECT d.log_date, CAST((SELECT count(*) FROM firsts f WHERE f.first_date <= d.log_date) AS BIGINT) AS devices_to_date
FROM days d
"""

LAUNCH_COUNT_DAILY_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}
SELECT log_date, CAST(count(DISTINCT (mid, ts)) AS BIGINT) AS launches,
    CAST(count(DISTINCT mid) AS BIGINT) AS devices
FROM valid GROUP BY log_date
"""

HOURLY_ACTIVE_DEVICES_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}
SELECT log_date, log_hour, CAST(count(DISTINCT mid) AS BIGINT) AS active_devices
FROM valid GROUP BY log_date, log_hour
"""

NEW_USERS_DAILY_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()},
firsts AS (SELECT uid, min(log_date) AS first_date FROM valid WHERE uid IS NOT NULL AND uid <> '' GROUP BY uid)
SELECT first_date AS log_date, CAST(count(*) AS BIGINT) AS new_users FROM firsts GROUP BY first_date
"""

DAU_BY_DIMENSION_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}
SELECT log_date, os, area, ch, vs, CAST(count(*) AS BIGINT) AS devices FROM dau
GROUP BY log_date, os, area, ch, vs
"""

DEVICE_FIRST_SEEN_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}
SELECT mid, min(ts) AS first_ts, min(log_date) AS first_date, max(log_date) AS last_date,
    CAST(count(DISTINCT log_date) AS INTEGER) AS active_days
FROM valid GROUP BY mid
"""

DAU_HOURLY_STREAM_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}
SELECT log_date, log_hour, CAST(count(*) AS BIGINT) AS dau FROM dau GROUP BY log_date, log_hour
"""

DAU_VS_YESTERDAY_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}, day AS (SELECT max(log_date) AS d FROM valid),
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))
SELECT h.hour,
    CAST((SELECT count(*) FROM dau WHERE log_date = (SELECT d FROM day) AND log_hour = h.hour) AS BIGINT) AS today,
    CAST((SELECT count(*) FROM dau WHERE log_date = (SELECT d FROM day) - 1 AND log_hour = h.hour) AS BIGINT) AS yesterday
FROM hours h
"""

DEVICE_RETENTION_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()},
days AS (SELECT DISTINCT mid, log_date FROM valid),
firsts AS (SELECT mid, min(log_date) AS cohort_date FROM days GROUP BY mid),
aged AS (SELECT f.cohort_date, d.log_date - f.cohort_date AS age FROM days d JOIN firsts f USING (mid))
SELECT cohort_date,
    CAST(count(*) FILTER (WHERE age = 0) AS BIGINT) AS new_devices,
    CAST(count(*) FILTER (WHERE age = 1) AS BIGINT) AS day1,
    CAST(count(*) FILTER (WHERE age = 7) AS BIGINT) AS day7,
    count(*) FILTER (WHERE age = 1) / CAST(count(*) FILTER (WHERE age = 0) AS DOUBLE) AS day1_rate,
    count(*) FILTER (WHERE age = 7) / CAST(count(*) FILTER (WHERE age = 0) AS DOUBLE) AS day7_rate
FROM aged GROUP BY cohort_date
"""

# --- order reports --------------------------------------------------------

CDC_ORDER_INSERTS_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}
SELECT seq, row_pos, executed_at, id, total_amount, create_time, province_id,
    CAST(n_columns AS INTEGER) AS n_columns
FROM fields
"""

ORDER_PARSE_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}
SELECT seq, row_pos, id, amount AS total_amount, amount IS NOT NULL AS amount_ok FROM dated
"""

ORDER_MASK_PHONE_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}
SELECT seq, row_pos, masked_tel AS consignee_tel FROM dated
"""

ORDER_DATE_HOUR_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}
SELECT seq, row_pos, create_date, create_hour, time_ok FROM dated
"""

ORDER_REJECTS_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}
SELECT seq, row_pos, id, reason, masked_tel AS consignee_tel FROM dated WHERE reason IS NOT NULL
"""

_ORDER_TABLE_COLS = ", ".join(
    "masked_tel AS consignee_tel" if f == "consignee_tel" else
    "amount AS total_amount" if f == "total_amount" else f for f in _ORDER_FIELDS)

ORDER_TABLE_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}
SELECT {_ORDER_TABLE_COLS}, create_date, create_hour FROM orders
"""

ORDER_UPSERT_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}
SELECT id, create_date, create_hour, amount AS total_amount, masked_tel AS consignee_tel,
    order_status, user_id, province_id
FROM orders
"""

ORDER_STREAM_RESTART_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}
SELECT id, amount AS total_amount, create_date, create_hour, masked_tel AS consignee_tel FROM orders
"""

ORDER_AMOUNT_TOTAL_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}, day AS (SELECT max(create_date) AS d FROM orders)
SELECT (SELECT d FROM day) AS create_date, CAST(sum(amount) AS DOUBLE) AS amount
FROM orders WHERE create_date = (SELECT d FROM day)
"""

ORDER_AMOUNT_HOURLY_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}, day AS (SELECT max(create_date) AS d FROM orders)
SELECT create_hour, CAST(sum(amount) AS DOUBLE) AS amount
FROM orders WHERE create_date = (SELECT d FROM day) GROUP BY create_hour
"""

ORDER_DAILY_SUMMARY_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}
SELECT create_date, CAST(count(*) AS BIGINT) AS orders, CAST(sum(amount) AS DOUBLE) AS amount,
    CAST(count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS BIGINT) AS buyers
FROM orders GROUP BY create_date
"""

FIRST_ORDER_FLAG_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()},
ranked AS (
    SELECT id, user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY create_date, create_hour, substr(create_time, -5), id) AS rn
    FROM orders)
SELECT id, user_id, CASE WHEN user_id IS NULL OR user_id = '' THEN NULL ELSE rn = 1 END AS is_first FROM ranked
"""

PROVINCE_SALES_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()},
per AS (SELECT province_id, count(*) AS n, sum(amount) AS amt FROM orders GROUP BY province_id)
SELECT p.id AS province_id, p.name, CAST(COALESCE(per.n, 0) AS BIGINT) AS order_count,
    COALESCE(CAST(per.amt AS DOUBLE), 0.0) AS amount
FROM provinces p LEFT JOIN per ON per.province_id = CAST(p.id AS VARCHAR)
"""

PROVINCE_SALES_DAILY_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}
SELECT o.create_date, p.id AS province_id, CAST(count(*) AS BIGINT) AS orders,
    CAST(sum(o.amount) AS DOUBLE) AS amount
FROM orders o JOIN provinces p ON o.province_id = CAST(p.id AS VARCHAR)
GROUP BY o.create_date, p.id
"""

ORDER_AMOUNT_HOURLY_STREAM_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}
SELECT create_date, create_hour, CAST(count(*) AS BIGINT) AS orders, CAST(sum(amount) AS DOUBLE) AS amount
FROM orders GROUP BY create_date, create_hour
"""

ORDER_AMOUNT_VS_YESTERDAY_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}, day AS (SELECT max(create_date) AS d FROM orders),
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))
SELECT h.hour,
    CAST(COALESCE((SELECT sum(amount) FROM orders WHERE create_date = (SELECT d FROM day) AND create_hour = h.hour), 0) AS DOUBLE) AS today,
    CAST(COALESCE((SELECT sum(amount) FROM orders WHERE create_date = (SELECT d FROM day) - 1 AND create_hour = h.hour), 0) AS DOUBLE) AS yesterday
FROM hours h
"""

# --- dashboard ------------------------------------------------------------

DAILY_TOTALS_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}, {ORDER_ROWS_CTE.strip()},
day AS (SELECT max(log_date) AS d FROM valid),
firsts AS (SELECT mid, min(log_date) AS first_date FROM valid GROUP BY mid)
SELECT 1 AS position, 'dau' AS id, 'Daily active devices' AS name,
    CAST((SELECT count(DISTINCT mid) FROM valid WHERE log_date = (SELECT d FROM day)) AS DOUBLE) AS value
UNION ALL
SELECT 2, 'new_mid', 'New devices',
    CAST((SELECT count(*) FROM firsts WHERE first_date = (SELECT d FROM day)) AS DOUBLE)
UNION ALL
SELECT 3, 'order_amount', 'Order amount',
    CAST((SELECT sum(amount) FROM orders WHERE create_date = (SELECT d FROM day)) AS DOUBLE)
"""

HOURLY_DENSE_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}, {ORDER_ROWS_CTE.strip()},
day AS (SELECT max(log_date) AS d FROM valid),
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))
SELECT h.hour,
    CAST((SELECT count(*) FROM dau WHERE log_date = (SELECT d FROM day) AND log_hour = h.hour) AS BIGINT) AS dau,
    CAST(COALESCE((SELECT sum(amount) FROM orders WHERE create_date = (SELECT d FROM day) AND create_hour = h.hour), 0) AS DOUBLE) AS order_amount
FROM hours h
"""

HOURLY_MAP_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}, {ORDER_ROWS_CTE.strip()},
day AS (SELECT max(log_date) AS d FROM valid),
dau_hours AS (SELECT log_hour AS hour, CAST(count(*) AS DOUBLE) AS v FROM dau
              WHERE log_date = (SELECT d FROM day) GROUP BY log_hour),
amount_hours AS (SELECT create_hour AS hour, CAST(sum(amount) AS DOUBLE) AS v FROM orders
                 WHERE create_date = (SELECT d FROM day) GROUP BY create_hour)
SELECT 'dau' AS metric,
    COALESCE((SELECT map_from_entries(list(struct_pack(k := hour, v := v))) FROM dau_hours),
             MAP {{}}::MAP(VARCHAR, DOUBLE)) AS hours
UNION ALL
SELECT 'order_amount',
    COALESCE((SELECT map_from_entries(list(struct_pack(k := hour, v := v))) FROM amount_hours),
             MAP {{}}::MAP(VARCHAR, DOUBLE))
"""

# --- collector ------------------------------------------------------------

# Distinct requests with their decoded logString field and JSON checks.
REQUESTS_CTE = """
requests AS (
    SELECT DISTINCT ON (seq) seq, received_at, remote_addr, body FROM log_requests
),
form_fields AS (
    SELECT seq, received_at, remote_addr, body,
        list_filter(string_split(body, '&'), lambda f: split_part(f, '=', 1) = 'logString') AS hits
    FROM requests
),
logs AS (
    SELECT seq, received_at, remote_addr,
        CASE WHEN body IS NOT NULL AND len(hits) > 0 THEN
            CASE WHEN strpos(hits[1], '=') > 0
                 THEN url_decode(replace(substr(hits[1], strpos(hits[1], '=') + 1), '+', ' ')) ELSE '' END
        END AS log_text
    FROM form_fields
),
checked_logs AS (
    SELECT *,
        COALESCE(CASE WHEN json_valid(log_text) THEN json_type(log_text) = 'OBJECT' END, false) AS is_json
    FROM logs
),
routed AS (
    SELECT *,
        CASE WHEN NOT is_json THEN NULL
             WHEN json_type(log_text, '$.type') = 'VARCHAR' AND json_extract_string(log_text, '$.type') = 'startup' THEN 'startup'
             WHEN json_type(log_text, '$.type') IS NOT NULL AND json_type(log_text, '$.type') <> 'NULL' THEN 'event'
        END AS topic,
        CASE WHEN log_text IS NULL THEN 'no_log_field' WHEN NOT is_json THEN 'bad_json' END AS pre_reason
    FROM checked_logs
),
outcomes AS (
    SELECT *, COALESCE(pre_reason, CASE WHEN topic IS NULL THEN 'no_type' END) AS reason,
        COALESCE(topic, 'rejected') AS outcome,
        CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS log_date
    FROM routed
)"""

LOG_INGEST_SQL = f"""
WITH {REQUESTS_CTE.strip()}
SELECT seq, log_text, is_json, pre_reason AS reason FROM outcomes
"""

LOG_ROUTE_SQL = f"""
WITH {REQUESTS_CTE.strip()}
SELECT seq, topic FROM outcomes WHERE is_json
"""

LOG_REJECTS_SQL = f"""
WITH {REQUESTS_CTE.strip()}
SELECT seq, reason, received_at, remote_addr FROM outcomes WHERE reason IS NOT NULL
"""

LOG_ROUTE_DAILY_COUNTS_SQL = f"""
WITH {REQUESTS_CTE.strip()}
SELECT log_date, outcome, CAST(count(*) AS BIGINT) AS requests FROM outcomes GROUP BY log_date, outcome
"""

EVENT_COUNTS_DAILY_SQL = f"""
WITH {REQUESTS_CTE.strip()}
SELECT log_date,
    CASE WHEN json_type(log_text, '$.evid') = 'VARCHAR' THEN json_extract_string(log_text, '$.evid') END AS evid,
    CAST(count(*) AS BIGINT) AS events,
    CAST(count(DISTINCT CASE WHEN json_type(log_text, '$.mid') = 'VARCHAR'
                             THEN json_extract_string(log_text, '$.mid') END) AS BIGINT) AS devices
FROM outcomes WHERE topic = 'event' GROUP BY ALL
"""

# --- sales ----------------------------------------------------------------

SALE_ROWS_CTE = """
sale AS (
    SELECT d.id AS order_detail_id, o.oid AS order_id, u.id AS user_id, d.sku_id,
        u.gender AS user_gender,
        CASE WHEN u.birthday IS NOT NULL THEN CAST(
            year(o.create_date) - year(u.birthday)
            - CASE WHEN (month(o.create_date), day(o.create_date)) < (month(u.birthday), day(u.birthday))
                   THEN 1 ELSE 0 END AS INTEGER) END AS user_age,
        TRY_CAST(u.user_level AS INTEGER) AS user_level,
        CAST(d.order_price AS DECIMAL(18,2)) AS sku_price, d.sku_name, s.tm_id AS sku_tm_id,
        o.create_date AS dt
    FROM order_details d
    JOIN (SELECT CAST(id AS BIGINT) AS oid, CAST(user_id AS BIGINT) AS uid, create_date FROM orders
          WHERE regexp_full_match(id, '[0-9]+') AND regexp_full_match(user_id, '[0-9]+')) o ON d.order_id = o.oid
    JOIN user_profiles u ON u.id = o.uid
    JOIN skus s ON s.id = d.sku_id
),
day AS (SELECT max(dt) AS d FROM sale),
matches AS (SELECT * FROM sale WHERE dt = (SELECT d FROM day))"""

SALE_SEARCH_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}, {SALE_ROWS_CTE.strip()}
SELECT order_detail_id, sku_name, dt FROM matches
"""

SALE_SEARCH_TOTAL_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}, {SALE_ROWS_CTE.strip()}
SELECT CAST(count(*) AS BIGINT) AS total FROM matches
"""

SALE_PAGE_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}, {SALE_ROWS_CTE.strip()}
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY order_detail_id) AS BIGINT) AS position, *
    FROM matches) WHERE position BETWEEN 1 AND 20
"""

SALE_AGE_BANDS_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}, {SALE_ROWS_CTE.strip()},
banded AS (
    SELECT CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN 'under_20'
                WHEN user_age <= 30 THEN '20_to_30' ELSE 'over_30' END AS band FROM matches),
bands AS (SELECT * FROM (VALUES ('under_20'), ('20_to_30'), ('over_30'), ('unknown')) t(band)),
counted AS (
    SELECT b.band, (SELECT count(*) FROM banded x WHERE x.band = b.band) AS n FROM bands b)
SELECT band, CAST(n AS BIGINT) AS count,
    CASE WHEN (SELECT count(*) FROM matches) > 0 THEN n / CAST((SELECT count(*) FROM matches) AS DOUBLE) END AS share
FROM counted WHERE band <> 'unknown' OR n > 0
"""

SALE_GENDER_SPLIT_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}, {SALE_ROWS_CTE.strip()}
SELECT user_gender, CAST(count(*) AS BIGINT) AS count,
    count(*) / CAST((SELECT count(*) FROM matches) AS DOUBLE) AS share
FROM matches GROUP BY user_gender
"""

SALE_DETAIL_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}, {SALE_ROWS_CTE.strip()}
SELECT CAST(order_detail_id AS VARCHAR) AS order_detail_id, CAST(order_id AS VARCHAR) AS order_id,
    CAST(user_id AS VARCHAR) AS user_id, CAST(sku_id AS VARCHAR) AS sku_id, user_gender, user_age,
    user_level, sku_price, sku_name, CAST(sku_tm_id AS VARCHAR) AS sku_tm_id, dt
FROM sale
"""

PAGE_FLOW_SQL = f"""
WITH {REQUESTS_CTE.strip()},
moves AS (
    SELECT CAST(log_text->>'$.pgid' AS BIGINT) AS pgid, CAST(log_text->>'$.npgid' AS BIGINT) AS npgid,
        CASE WHEN json_type(log_text, '$.mid') = 'VARCHAR' THEN nullif(log_text->>'$.mid', '') END AS mid
    FROM outcomes
    WHERE topic = 'event' AND json_type(log_text, '$.pgid') IN ('BIGINT', 'UBIGINT')
      AND json_type(log_text, '$.npgid') IN ('BIGINT', 'UBIGINT')
)
SELECT pgid, npgid, count(*) AS moves, count(DISTINCT mid) AS devices,
    count(*) / CAST(sum(count(*)) OVER (PARTITION BY pgid) AS DOUBLE) AS share
FROM moves GROUP BY pgid, npgid
"""

LAUNCH_VISITS_SQL = f"""
WITH {REQUESTS_CTE.strip()},
device_logs AS (
    SELECT seq, received_at, topic, log_text->>'$.mid' AS mid,
        CASE WHEN json_type(log_text, '$.itemid') IN ('BIGINT', 'UBIGINT') THEN log_text->>'$.itemid' END AS item
    FROM outcomes
    WHERE topic IS NOT NULL AND json_type(log_text, '$.mid') = 'VARCHAR' AND log_text->>'$.mid' <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE topic = 'startup') OVER (PARTITION BY mid ORDER BY received_at, seq) AS visit
    FROM device_logs
)
SELECT max(seq) FILTER (WHERE topic = 'startup') AS seq, mid,
    max(received_at) FILTER (WHERE topic = 'startup') AS started_at,
    count(*) FILTER (WHERE topic = 'event') AS events,
    count(DISTINCT item) FILTER (WHERE topic = 'event') AS items, max(received_at) AS last_at
FROM numbered WHERE visit > 0 GROUP BY mid, visit
"""

BRAND_REPEAT_BUYERS_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()},
per_user AS (
    SELECT s.tm_id, o.user_id, count(DISTINCT o.id) AS n
    FROM order_details d JOIN skus s ON s.id = d.sku_id JOIN orders o ON o.id = CAST(d.order_id AS VARCHAR)
    WHERE o.user_id <> '' GROUP BY ALL
)
SELECT tm_id, count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS repeat_buyers,
    count(*) FILTER (WHERE n > 1) / CAST(count(*) AS DOUBLE) AS repeat_rate
FROM per_user GROUP BY tm_id
"""

BUYER_CONVERSION_DAILY_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}, {ORDER_ROWS_CTE.strip()},
active AS (SELECT DISTINCT log_date AS day, uid AS person FROM valid WHERE uid <> ''),
bought AS (SELECT DISTINCT create_date AS day, user_id AS person FROM orders WHERE user_id <> '')
SELECT COALESCE(a.day, b.day) AS day, count(a.person) AS active_users, count(b.person) AS buyers,
    count(CASE WHEN b.person IS NOT NULL THEN a.person END) AS active_buyers,
    count(CASE WHEN b.person IS NOT NULL THEN a.person END) / CAST(nullif(count(a.person), 0) AS DOUBLE) AS conversion
FROM active a FULL JOIN bought b ON a.day = b.day AND a.person = b.person GROUP BY 1
"""

ORDER_STATUS_CHANGES_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()},
updates AS (
    SELECT executed_at, unnest("rows").before AS before, unnest("rows").after AS after
    FROM entries WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND operation = 'UPDATE'
),
changed AS (
    SELECT CAST(executed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT {_image('id')}) AS n FROM updates
    WHERE {_image('id')} <> ''
      AND {_image('order_status').replace('after', 'before')} IS DISTINCT FROM {_image('order_status')}
    GROUP BY 1
),
amounts AS (SELECT create_date AS day, CAST(sum(amount) AS DOUBLE) AS order_amount FROM orders GROUP BY 1)
SELECT day, COALESCE(n, 0) AS changed_orders, order_amount FROM changed FULL JOIN amounts USING (day)
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()},
payment_rows AS (
    SELECT seq, unnest("rows").after AS after, generate_subscripts("rows", 1) AS row_pos
    FROM entries WHERE entry_type = 'ROWDATA' AND table_name = 'payment_info' AND operation = 'INSERT'
),
payments AS (
    SELECT seq, row_pos, {_image('id')} AS id, {_image('order_id')} AS order_id,
        TRY_CAST(nullif(trim({_image('total_amount')}), '') AS DECIMAL(18,2)) AS amount
    FROM payment_rows
),
latest AS (
    SELECT * FROM payments WHERE id <> '' AND order_id <> '' AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) = 1
),
paid AS (SELECT order_id, count(*) AS n, sum(amount) AS total FROM latest GROUP BY order_id)
SELECT COALESCE(o.id, p.order_id) AS order_id, o.amount AS order_amount, COALESCE(p.n, 0) AS payments,
    COALESCE(p.total, 0) AS paid_amount,
    CASE WHEN o.id IS NULL THEN 'no_order' WHEN p.n IS NULL THEN 'unpaid'
         WHEN o.amount = p.total THEN 'paid' ELSE 'mismatch' END AS outcome
FROM orders o FULL JOIN paid p ON o.id = p.order_id
"""

ORDER_MIRROR_SQL = f"""
WITH entries AS (SELECT DISTINCT ON (seq) * FROM change_entries),
images AS (
    SELECT seq, executed_at, operation, unnest("rows").before AS before, unnest("rows").after AS after,
        generate_subscripts("rows", 1) AS row_pos
    FROM entries WHERE entry_type = 'ROWDATA' AND table_name = 'order_info'
),
changes AS (
    SELECT *, {_image('id')} AS id, false AS gone FROM images WHERE operation IN ('INSERT', 'UPDATE')
    UNION ALL
    SELECT *, {_image('id').replace('after', 'before')} AS id, true FROM images
    WHERE operation = 'DELETE' OR operation = 'UPDATE' AND {_image('id')} <> ''
      AND {_image('id').replace('after', 'before')} <> {_image('id')}
),
latest AS (
    SELECT * FROM changes WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) = 1
),
fields AS (
    SELECT {", ".join(f"{_image(f)} AS {f}" for f in _ORDER_FIELDS)}, executed_at AS changed_at
    FROM latest WHERE NOT gone
)
SELECT id, consignee, substr(consignee_tel, 1, 3) || '****' || substr(consignee_tel, 8) AS consignee_tel,
    total_amount, order_status, user_id, payment_way, delivery_address, order_comment, out_trade_no, trade_body,
    create_time, operate_time, expire_time, tracking_no, parent_order_id, img_url, province_id, changed_at
FROM fields
"""

LIVE_DASHBOARD_SQL = f"""
WITH {REQUESTS_CTE.strip()}, {ORDER_ROWS_CTE.strip()},
starts AS (
    SELECT log_date AS day, log_text->>'$.mid' AS mid, min(received_at) AS first_at FROM outcomes
    WHERE topic = 'startup' AND json_type(log_text, '$.mid') = 'VARCHAR' AND log_text->>'$.mid' <> ''
    GROUP BY ALL
),
devices AS (
    SELECT day, strftime(first_at AT TIME ZONE 'UTC', '%H') AS hour, count(*) AS dau FROM starts GROUP BY ALL
),
amounts AS (
    SELECT create_date AS day, create_hour AS hour, CAST(sum(amount) AS DOUBLE) AS order_amount FROM orders GROUP BY ALL
)
SELECT day, hour, COALESCE(dau, 0) AS dau, COALESCE(order_amount, 0) AS order_amount
FROM devices FULL JOIN amounts USING (day, hour)
"""

PURCHASES_CTE = """
purchases AS (
    SELECT o.user_id, d.sku_id, o.create_date, o.create_time
    FROM order_details d JOIN orders o ON o.id = CAST(d.order_id AS VARCHAR) WHERE o.user_id <> ''
)"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {ORDER_ROWS_CTE.strip()}, {PURCHASES_CTE.strip()},
bought AS (SELECT DISTINCT user_id, sku_id FROM purchases WHERE sku_id IN (SELECT id FROM skus)),
scored AS (
    SELECT mine.user_id, new.sku_id, count(*) AS score
    FROM bought mine JOIN bought theirs ON theirs.sku_id = mine.sku_id AND theirs.user_id <> mine.user_id
    JOIN bought new ON new.user_id = theirs.user_id
    WHERE NOT EXISTS (FROM bought b WHERE b.user_id = mine.user_id AND b.sku_id = new.sku_id)
    GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, sku_id) AS INTEGER) AS rank, sku_id, score
FROM scored QUALIFY rank <= 10
"""

INTEREST_TO_PURCHASE_SQL = f"""
WITH {REQUESTS_CTE.strip()}, {ORDER_ROWS_CTE.strip()}, {PURCHASES_CTE.strip()},
events AS (
    SELECT CAST(log_text->>'$.itemid' AS BIGINT) AS itemid, log_text->>'$.evid' AS evid, log_text->>'$.uid' AS uid,
        min(received_at) AS first_at
    FROM outcomes
    WHERE topic = 'event' AND json_type(log_text, '$.itemid') IN ('BIGINT', 'UBIGINT')
      AND json_type(log_text, '$.evid') = 'VARCHAR' AND json_type(log_text, '$.uid') = 'VARCHAR'
      AND log_text->>'$.evid' <> '' AND log_text->>'$.uid' <> ''
    GROUP BY ALL
),
found AS (
    SELECT *, EXISTS (FROM purchases p WHERE p.user_id = e.uid AND p.sku_id = e.itemid
        AND epoch_us(p.create_date + CAST(split_part(p.create_time, ' ', 2) AS INTERVAL)) > epoch_us(e.first_at)) AS later
    FROM events e
)
SELECT itemid, evid, count(*) AS users, count(*) FILTER (WHERE later) AS buyers,
    count(*) FILTER (WHERE later) / CAST(count(*) AS DOUBLE) AS rate
FROM found GROUP BY itemid, evid
"""

ORDER_HISTORY_SQL = f"""
WITH entries AS (SELECT DISTINCT ON (seq) * FROM change_entries),
images AS (
    SELECT seq, executed_at, operation, unnest("rows").before AS before, unnest("rows").after AS after,
        generate_subscripts("rows", 1) AS row_pos
    FROM entries WHERE entry_type = 'ROWDATA' AND table_name = 'order_info'
),
changes AS (
    SELECT *, {_image('id')} AS changed_id, false AS gone FROM images WHERE operation IN ('INSERT', 'UPDATE')
    UNION ALL
    SELECT *, {_image('id').replace('after', 'before')} AS changed_id, true FROM images
    WHERE operation = 'DELETE' OR operation = 'UPDATE' AND {_image('id')} <> ''
      AND {_image('id').replace('after', 'before')} <> {_image('id')}
),
spans AS (
    SELECT *, count(*) FILTER (WHERE NOT gone) OVER past AS version, lead(executed_at) OVER steps AS valid_to
    FROM changes WHERE changed_id <> ''
    WINDOW steps AS (PARTITION BY changed_id ORDER BY seq, row_pos),
        past AS (PARTITION BY changed_id ORDER BY seq, row_pos ROWS UNBOUNDED PRECEDING)
),
fields AS (
    SELECT version, executed_at AS valid_from, valid_to, {", ".join(f"{_image(f)} AS {f}" for f in _ORDER_FIELDS)}
    FROM spans WHERE NOT gone
)
SELECT id, version, valid_from, valid_to, consignee, substr(consignee_tel, 1, 3) || '****' || substr(consignee_tel, 8) AS consignee_tel,
    total_amount, order_status, user_id, payment_way, delivery_address, order_comment, out_trade_no, trade_body,
    create_time, operate_time, expire_time, tracking_no, parent_order_id, img_url, province_id
FROM fields
"""

LIVE_LOAD_COUNTS_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}, {ORDER_ROWS_CTE.strip()},
counts AS (
    SELECT 'dau' AS job, (SELECT count(*) FROM startup_messages) AS rows_read, (SELECT count(*) FROM valid) AS rows_valid,
        (SELECT count(*) FROM dau) AS keys_new
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM dated), (SELECT count(*) FROM dated WHERE reason IS NULL), (SELECT count(*) FROM orders)
)
SELECT job, rows_read, rows_valid, rows_read - rows_valid AS rows_rejected, keys_new FROM counts
"""

ACTIVE_DEVICES_RANGE_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()},
span AS (SELECT max(log_date) + 1 AS last FROM valid)
SELECT CAST(last - 7 AS TIMESTAMP) AS range_start, CAST(last AS TIMESTAMP) AS range_end,
    (SELECT count(DISTINCT mid) FROM valid WHERE log_date >= last - 7 AND log_date < last) AS devices
FROM span
"""

# Figures after every load in full; those that differ from the load before are the updates.
DASHBOARD_UPDATES_SQL = f"""
WITH {VALID_STARTUPS_CTE.strip()}, {ORDER_ROWS_CTE.strip()},
starts AS (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS arrived, * FROM valid),
loaded AS (SELECT CAST(executed_at AT TIME ZONE 'UTC' AS DATE) AS arrived, * FROM dated WHERE reason IS NULL),
devices AS (
    SELECT l.arrived AS load_date, s.log_date AS day, s.log_hour AS hour
    FROM (SELECT DISTINCT arrived FROM starts) l JOIN starts s ON s.arrived <= l.arrived
    QUALIFY row_number() OVER (PARTITION BY l.arrived, log_date, mid ORDER BY ts, "partition", "offset") = 1
),
amounts AS (
    SELECT l.arrived AS load_date, o.create_date AS day, o.create_hour AS hour, o.amount
    FROM (SELECT DISTINCT arrived FROM loaded) l JOIN loaded o ON o.arrived <= l.arrived
    QUALIFY row_number() OVER (PARTITION BY l.arrived, id ORDER BY seq DESC, row_pos DESC) = 1
),
figures AS (
    SELECT load_date, 'dau' AS metric, day, hour, CAST(count(*) AS DECIMAL(28,2)) AS value FROM devices GROUP BY ALL
    UNION ALL
    SELECT load_date, 'order_amount', day, hour, CAST(sum(amount) AS DECIMAL(28,2)) FROM amounts GROUP BY ALL
),
loads AS (SELECT DISTINCT load_date, metric FROM figures),
places AS (SELECT DISTINCT metric, day, hour FROM figures),
steps AS (
    SELECT load_date, metric, day, hour, COALESCE(value, 0) AS new_value,
        COALESCE(lag(COALESCE(value, 0)) OVER (PARTITION BY metric, day, hour ORDER BY load_date), 0) AS old_value
    FROM loads JOIN places USING (metric) LEFT JOIN figures USING (load_date, metric, day, hour)
)
SELECT load_date, metric, day, hour, old_value, new_value FROM steps WHERE old_value <> new_value
"""

# Accounts used on a device in the five minutes up to each of its logs, where there are three or more.
ACCOUNT_SWITCH_ALERTS_SQL = f"""
WITH {REQUESTS_CTE},
uses AS (
    SELECT seq, received_at, json_extract_string(log_text, '$.mid') AS mid, json_extract_string(log_text, '$.uid') AS uid
    FROM checked_logs
    WHERE is_json AND json_type(log_text, '$.mid') = 'VARCHAR' AND json_type(log_text, '$.uid') = 'VARCHAR'
)
SELECT a.seq, a.mid, a.received_at AS alerted_at, count(DISTINCT b.uid) AS accounts_seen
FROM uses a JOIN uses b ON a.mid = b.mid AND b.received_at BETWEEN a.received_at - INTERVAL 5 MINUTE AND a.received_at
WHERE a.mid <> '' AND a.uid <> '' AND b.uid <> ''
GROUP BY ALL HAVING count(DISTINCT b.uid) >= 3
"""


def oracle_queries() -> dict[str, str]:
    """Query name -> oracle SQL, for the queries SQL can state."""
    return {
        "startup_parse": STARTUP_PARSE_SQL,
        "startup_date_hour": STARTUP_DATE_HOUR_SQL,
        "dau_first_start": DAU_FIRST_START_SQL,
        "dau_unseen": DAU_UNSEEN_SQL,
        "dau_incremental": DAU_INCREMENTAL_SQL,
        "dau_filter_counts": DAU_FILTER_COUNTS_SQL,
        "dau_stream": DAU_TABLE_SQL,
        "dau_total": DAU_TOTAL_SQL,
        "dau_hourly": DAU_HOURLY_SQL,
        "new_devices": NEW_DEVICES_SQL,
        "dau_daily_series": DAU_DAILY_SERIES_SQL,
        "dau_change_ratio": DAU_CHANGE_RATIO_SQL,
        "cumulative_devices": CUMULATIVE_DEVICES_SQL,
        "launch_count_daily": LAUNCH_COUNT_DAILY_SQL,
        "hourly_active_devices": HOURLY_ACTIVE_DEVICES_SQL,
        "new_users_daily": NEW_USERS_DAILY_SQL,
        "dau_by_dimension": DAU_BY_DIMENSION_SQL,
        "device_first_seen": DEVICE_FIRST_SEEN_SQL,
        "dau_hourly_stream": DAU_HOURLY_STREAM_SQL,
        "dau_vs_yesterday": DAU_VS_YESTERDAY_SQL,
        "cdc_order_inserts": CDC_ORDER_INSERTS_SQL,
        "order_parse": ORDER_PARSE_SQL,
        "order_mask_phone": ORDER_MASK_PHONE_SQL,
        "order_date_hour": ORDER_DATE_HOUR_SQL,
        "order_rejects": ORDER_REJECTS_SQL,
        "order_stream": ORDER_TABLE_SQL,
        "order_amount_total": ORDER_AMOUNT_TOTAL_SQL,
        "order_amount_hourly": ORDER_AMOUNT_HOURLY_SQL,
        "order_daily_summary": ORDER_DAILY_SUMMARY_SQL,
        "first_order_flag": FIRST_ORDER_FLAG_SQL,
        "province_sales": PROVINCE_SALES_SQL,
        "province_sales_daily": PROVINCE_SALES_DAILY_SQL,
        "order_amount_hourly_stream": ORDER_AMOUNT_HOURLY_STREAM_SQL,
        "order_amount_vs_yesterday": ORDER_AMOUNT_VS_YESTERDAY_SQL,
        "daily_totals": DAILY_TOTALS_SQL,
        "hourly_dense": HOURLY_DENSE_SQL,
        "hourly_map": HOURLY_MAP_SQL,
        "log_ingest": LOG_INGEST_SQL,
        "log_route": LOG_ROUTE_SQL,
        "log_rejects": LOG_REJECTS_SQL,
        "log_route_daily_counts": LOG_ROUTE_DAILY_COUNTS_SQL,
        "sale_search": SALE_SEARCH_SQL,
        "sale_search_total": SALE_SEARCH_TOTAL_SQL,
        "sale_page": SALE_PAGE_SQL,
        "sale_age_bands": SALE_AGE_BANDS_SQL,
        "sale_gender_split": SALE_GENDER_SPLIT_SQL,
        "sale_detail": SALE_DETAIL_SQL,
        "event_counts_daily": EVENT_COUNTS_DAILY_SQL,
        "device_retention": DEVICE_RETENTION_SQL,
        "page_flow": PAGE_FLOW_SQL,
        "launch_visits": LAUNCH_VISITS_SQL,
        "brand_repeat_buyers": BRAND_REPEAT_BUYERS_SQL,
        "buyer_conversion_daily": BUYER_CONVERSION_DAILY_SQL,
        "order_status_changes": ORDER_STATUS_CHANGES_SQL,
        "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
        "order_mirror": ORDER_MIRROR_SQL,
        "live_dashboard": LIVE_DASHBOARD_SQL,
        "live_load_counts": LIVE_LOAD_COUNTS_SQL,
        "active_devices_range": ACTIVE_DEVICES_RANGE_SQL,
        "dashboard_updates": DASHBOARD_UPDATES_SQL,
        "order_history": ORDER_HISTORY_SQL,
        "product_recommendations": PRODUCT_RECOMMENDATIONS_SQL,
        "interest_to_purchase": INTEREST_TO_PURCHASE_SQL,
        "account_switch_alerts": ACCOUNT_SWITCH_ALERTS_SQL,
    }
