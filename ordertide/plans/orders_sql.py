"""Oracle SQL (DuckDB dialect) for the order reports, used as test oracles.

Written in a different shape from the Spark plans: redeliveries are removed
with NOT EXISTS, the last change per key with ROW_NUMBER, refunds with a
correlated NOT EXISTS.  Tables are registered as views under their own names.
"""

# Change elements of valid, non-DDL messages whose payload was not seen
# earlier on the same topic and partition.
CANAL_ELEMENTS_SQL = """
msgs AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, payload FROM canal_messages),
valid AS (
  SELECT * FROM msgs
  WHERE json_valid(payload)
    AND payload->>'$.type' IN ('INSERT', 'UPDATE', 'DELETE')
    AND coalesce(TRY_CAST(payload->>'$.isDdl' AS BOOLEAN), false) = false),
firsts AS (
  SELECT * FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM valid e
                    WHERE e.topic = v.topic AND e.kafka_partition = v.kafka_partition
                      AND e.payload = v.payload AND e.kafka_offset < v.kafka_offset)),
elems AS (
  SELECT kafka_partition, kafka_offset, payload->>'$.table' AS tbl, payload->>'$.type' AS type,
         TRY_CAST(payload->>'$.es' AS BIGINT) AS es,
         i AS pos, payload->'$.data'->(i::INTEGER) AS e
  FROM firsts, range(CAST(json_array_length(payload->'$.data') AS BIGINT)) t(i))
"""

ORDER_CURRENT_ROWS_SQL = """
WITH """ + CANAL_ELEMENTS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY e->>'order_code'
                               ORDER BY kafka_partition DESC, kafka_offset DESC, pos DESC) AS rn
  FROM elems WHERE tbl = 'ec_oms_order' AND e->>'order_code' IS NOT NULL)
SELECT e->>'order_code' AS order_code, e->>'shop_code' AS shop_code, e->>'shop_name' AS shop_name,
       e->>'shop_order_id' AS shop_order_id, e->>'storehouse_name' AS storehouse_name,
       e->>'buyer_nick' AS buyer_nick, e->>'province' AS province, e->>'city' AS city,
       TRY_CAST(e->>'order_type' AS INTEGER) AS order_type,
       TRY_CAST(e->>'order_status' AS INTEGER) AS order_status,
       TRY_CAST(e->>'order_pay_amt' AS DECIMAL(20,2)) AS order_pay_amt,
       TRY_CAST(e->>'order_received_amt' AS DECIMAL(20,2)) AS order_received_amt,
       try_strptime(e->>'create_time', '%Y-%m-%d %H:%M:%S') AS create_time,
       try_strptime(e->>'update_time', '%Y-%m-%d %H:%M:%S') AS update_time
FROM ranked WHERE rn = 1 AND type <> 'DELETE'
"""

STATUS_CURRENT_ROWS_SQL = """
WITH """ + CANAL_ELEMENTS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY TRY_CAST(e->>'status_id' AS BIGINT)
                               ORDER BY kafka_partition DESC, kafka_offset DESC, pos DESC) AS rn
  FROM elems WHERE tbl = 'ec_oms_order_status' AND TRY_CAST(e->>'status_id' AS BIGINT) IS NOT NULL)
SELECT TRY_CAST(e->>'status_id' AS BIGINT) AS status_id, e->>'order_code' AS order_code,
       TRY_CAST(e->>'order_type' AS INTEGER) AS order_type,
       TRY_CAST(e->>'order_status' AS INTEGER) AS order_status,
       TRY_CAST(e->>'handle_type' AS INTEGER) AS handle_type,
       try_strptime(e->>'pay_time', '%Y-%m-%d %H:%M:%S') AS pay_time
FROM ranked WHERE rn = 1 AND type <> 'DELETE'
"""

# Joined rows with the placed / refunded flags.
JOINED_ROWS_SQL = """
o AS (""" + ORDER_CURRENT_ROWS_SQL + """),
s AS (""" + STATUS_CURRENT_ROWS_SQL + """),
j AS (
  SELECT s.status_id, s.order_code, o.buyer_nick, o.province, o.city, o.order_pay_amt,
         o.order_received_amt, s.order_type, s.order_status, s.pay_time,
         coalesce(s.order_type IN (1, 3) AND s.order_status NOT IN (1, 2, 3), false) AS placed,
         coalesce(s.order_type IN (1, 3) AND s.order_status = 4, false) AS refunded
  FROM s JOIN o ON s.order_code = o.order_code)
"""

CURRENT_ORDER_STATUS_JOIN_SQL = "WITH " + JOINED_ROWS_SQL + """
SELECT status_id, order_code, buyer_nick, province, city, order_pay_amt, order_received_amt,
       order_type, order_status, pay_time FROM j
"""

EFFECTIVE_ORDERS_SQL = "WITH " + JOINED_ROWS_SQL + """
SELECT status_id, order_code, buyer_nick, province, city, order_pay_amt, order_received_amt,
       order_type, order_status, pay_time
FROM j WHERE placed AND NOT EXISTS (SELECT 1 FROM j r WHERE r.refunded AND r.order_code = j.order_code)
"""

ORDERS_REFUND_FLAG_SQL = "WITH " + JOINED_ROWS_SQL + """
SELECT status_id, order_code, buyer_nick,
       EXISTS (SELECT 1 FROM j r WHERE r.refunded AND r.order_code = j.order_code) AS has_refund
FROM j WHERE placed
"""

AREA_SALES_SQL = "WITH " + JOINED_ROWS_SQL + """,
p AS (SELECT *, NOT EXISTS (SELECT 1 FROM j r WHERE r.refunded AND r.order_code = j.order_code) AS eff
      FROM j WHERE placed)
SELECT province, city,
       CAST(sum(order_pay_amt) AS DECIMAL(38,2)) AS order_pay_amt,
       CAST(sum(order_received_amt) AS DECIMAL(38,2)) AS order_received_amt,
       count(DISTINCT order_code) AS order_cnt,
       CAST(sum(CASE WHEN eff THEN order_pay_amt END) AS DECIMAL(38,2)) AS eff_pay_amt,
       CAST(sum(CASE WHEN eff THEN order_received_amt END) AS DECIMAL(38,2)) AS eff_actual_amt,
       count(DISTINCT CASE WHEN eff THEN order_code END) AS eff_order_cnt
FROM p GROUP BY province, city
"""

AREA_CUSTOMERS_SQL = "WITH " + JOINED_ROWS_SQL + """,
p AS (SELECT *, EXISTS (SELECT 1 FROM j r WHERE r.refunded AND r.order_code = j.order_code) AS rf
      FROM j WHERE placed)
SELECT province, city, count(DISTINCT buyer_nick) AS cntn_cus_qty,
       count(DISTINCT CASE WHEN rf THEN buyer_nick END) AS rfnd_cus_qty,
       count(DISTINCT CASE WHEN NOT rf THEN buyer_nick END) AS cus_qty
FROM p GROUP BY province, city
"""


def _with_cut(sql: str, cut: str) -> str:
    """The same query over messages read before a cut time."""
    return sql.replace("FROM canal_messages)",
                       f"FROM canal_messages WHERE kafka_ts < TIMESTAMPTZ '{cut}+00')")


# Typed columns of the order rows, from a JSON element ``x`` of ``data``.
def _order_values(x: str) -> str:
    return f"""{x}->>'order_code' AS order_code, {x}->>'shop_code' AS shop_code, {x}->>'shop_name' AS shop_name,
       {x}->>'shop_order_id' AS shop_order_id, {x}->>'storehouse_name' AS storehouse_name,
       {x}->>'buyer_nick' AS buyer_nick, {x}->>'province' AS province, {x}->>'city' AS city,
       TRY_CAST({x}->>'order_type' AS INTEGER) AS order_type,
       TRY_CAST({x}->>'order_status' AS INTEGER) AS order_status,
       TRY_CAST({x}->>'order_pay_amt' AS DECIMAL(20,2)) AS order_pay_amt,
       TRY_CAST({x}->>'order_received_amt' AS DECIMAL(20,2)) AS order_received_amt,
       try_strptime({x}->>'create_time', '%Y-%m-%d %H:%M:%S') AS create_time,
       try_strptime({x}->>'update_time', '%Y-%m-%d %H:%M:%S') AS update_time"""


def _status_values(x: str) -> str:
    return f"""TRY_CAST({x}->>'status_id' AS BIGINT) AS status_id, {x}->>'order_code' AS order_code,
       TRY_CAST({x}->>'order_type' AS INTEGER) AS order_type,
       TRY_CAST({x}->>'order_status' AS INTEGER) AS order_status,
       TRY_CAST({x}->>'handle_type' AS INTEGER) AS handle_type,
       try_strptime({x}->>'pay_time', '%Y-%m-%d %H:%M:%S') AS pay_time"""


def _ingest_sql(table: str, values, cols: list[str]) -> str:
    """Changelog of one table: every element of every distinct valid message
    (redeliveries kept); an update element also yields its previous image,
    built column by column from ``old`` where the key is present."""
    prev = "json_object(" + ", ".join(
        f"'{c}', CASE WHEN list_contains(json_keys(o), '{c}') THEN o->'{c}' ELSE e->'{c}' END" for c in cols) + ")"
    return f"""
WITH msgs AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, payload FROM canal_messages),
valid AS (
  SELECT * FROM msgs
  WHERE json_valid(payload) AND payload->>'$.table' = '{table}'
    AND payload->>'$.type' IN ('INSERT', 'UPDATE', 'DELETE')
    AND coalesce(TRY_CAST(payload->>'$.isDdl' AS BOOLEAN), false) = false),
elems AS (
  SELECT kafka_partition, kafka_offset, payload->>'$.type' AS type, i AS pos,
         payload->'$.data'->(i::INTEGER) AS e, payload->'$.old'->(i::INTEGER) AS o,
         make_timestamp(CAST(payload->>'$.es' AS BIGINT) * 1000) AS commit_ts
  FROM valid, range(CAST(json_array_length(payload->'$.data') AS BIGINT)) t(i)),
rows AS (
  SELECT *, e AS img, CASE type WHEN 'INSERT' THEN '+I' WHEN 'DELETE' THEN '-D' ELSE '+U' END AS op FROM elems
  UNION ALL
  SELECT *, {prev} AS img, '-U' AS op FROM elems WHERE type = 'UPDATE')
SELECT {values('img')}, op, kafka_partition, kafka_offset, CAST(pos AS INTEGER) AS elem_pos, commit_ts FROM rows
"""


ORDER_COLS = ["order_code", "shop_code", "shop_name", "shop_order_id", "storehouse_name", "buyer_nick", "province",
              "city", "order_type", "order_status", "order_pay_amt", "order_received_amt", "create_time", "update_time"]
STATUS_COLS = ["status_id", "order_code", "order_type", "order_status", "handle_type", "pay_time"]

CANAL_ORDER_INGEST_SQL = _ingest_sql("ec_oms_order", _order_values, ORDER_COLS)
CANAL_STATUS_INGEST_SQL = _ingest_sql("ec_oms_order_status", _status_values, STATUS_COLS)

CANAL_REDELIVERY_DEDUPE_SQL = """
WITH m AS (SELECT DISTINCT * FROM canal_messages)
SELECT * FROM m
WHERE NOT EXISTS (SELECT 1 FROM m e WHERE e.topic = m.topic AND e.kafka_partition = m.kafka_partition
                  AND e.payload = m.payload AND e.kafka_offset < m.kafka_offset)
"""

SHOP_PAID_SUM_REPORT_SQL = """
SELECT shop_code, CAST(sum(order_pay_amt) AS DECIMAL(38,2)) AS order_pay_amt
FROM (""" + ORDER_CURRENT_ROWS_SQL + """) WHERE order_status >= 3 GROUP BY shop_code
"""

WAREHOUSE_REVENUE_REPORT_SQL = """
WITH o AS (""" + ORDER_CURRENT_ROWS_SQL + """), s AS (""" + STATUS_CURRENT_ROWS_SQL + """)
SELECT o.storehouse_name AS warehouse_name, CAST(sum(o.order_pay_amt) AS DECIMAL(38,2)) AS order_pay_amt
FROM o JOIN s ON o.order_code = s.order_code
WHERE o.storehouse_name IS NOT NULL GROUP BY o.storehouse_name
"""

SHOP_TOP_TWO_DAILY_SQL = """
WITH o AS (""" + ORDER_CURRENT_ROWS_SQL + """), s AS (""" + STATUS_CURRENT_ROWS_SQL + """),
c AS (SELECT shop_code, order_code, order_pay_amt FROM o
      WHERE order_pay_amt > 0 AND order_code IN (
        SELECT order_code FROM s WHERE CAST(pay_time AS DATE) = DATE '2026-03-15')),
r AS (SELECT *, row_number() OVER (PARTITION BY shop_code ORDER BY order_pay_amt DESC, order_code) AS rank_no FROM c)
SELECT shop_code, CAST(rank_no AS INTEGER) AS rank_no, order_code, order_pay_amt FROM r WHERE rank_no <= 2
"""

PROVINCE_NAME_CLEAN_SQL = """
SELECT order_code, province, replace(province, '省', '') AS province_clean FROM (""" + ORDER_CURRENT_ROWS_SQL + """)
"""

UNNEST_PAY_AMOUNT_PARTS_SQL = """
SELECT order_code, order_pay_amt, k
FROM (SELECT order_code, order_pay_amt,
             unnest(list_distinct(string_split(CAST(order_pay_amt AS VARCHAR), '.'))) AS k
      FROM (""" + ORDER_CURRENT_ROWS_SQL + """) WHERE order_pay_amt IS NOT NULL)
"""

ORDER_CALENDAR_ATTRIBUTES_SQL = """
WITH d AS (SELECT order_code, CAST(create_time AS DATE) AS create_date FROM (""" + ORDER_CURRENT_ROWS_SQL + """)
           WHERE create_time IS NOT NULL)
SELECT order_code, create_date,
       CAST(date_trunc('month', create_date) AS DATE) AS month_start,
       last_day(create_date) AS month_end,
       CAST(date_trunc('month', create_date) - INTERVAL 1 MONTH AS DATE) AS prev_month_start,
       CAST(date_trunc('month', create_date) - INTERVAL 1 DAY AS DATE) AS prev_month_end,
       CAST(date_trunc('month', create_date) + INTERVAL 1 MONTH AS DATE) AS next_month_start,
       CAST(day(last_day(create_date)) AS INTEGER) AS days_in_month,
       (year(create_date) % 4 = 0 AND (year(create_date) % 100 <> 0 OR year(create_date) % 400 = 0)) AS is_leap_year,
       ['星期日', '星期一', '星期二', '星期三', '星期四', '星期五', '星期六'][dayofweek(create_date) + 1] AS weekday_name
FROM d
"""

ORDER_DUE_DATES_SQL = """
SELECT order_code, create_time, create_time + INTERVAL 5 DAY AS plus_5_days,
       create_time + INTERVAL 1 MONTH AS due_ts, create_time - INTERVAL 1 YEAR AS prev_year_ts
FROM (""" + ORDER_CURRENT_ROWS_SQL + """) WHERE create_time IS NOT NULL
"""

ORDER_PAYMENT_LEAD_TIMES_SQL = """
WITH o AS (""" + ORDER_CURRENT_ROWS_SQL + """), s AS (""" + STATUS_CURRENT_ROWS_SQL + """),
p AS (SELECT order_code, min(pay_time) AS end_ts FROM s GROUP BY order_code),
x AS (SELECT o.order_code, o.create_time AS st, p.end_ts AS en,
             epoch_ms(p.end_ts) - epoch_ms(o.create_time) AS diff_ms
      FROM o JOIN p ON o.order_code = p.order_code
      WHERE o.create_time IS NOT NULL AND p.end_ts IS NOT NULL),
y AS (SELECT *, CAST(trunc(diff_ms / 86400000.0) AS BIGINT) AS days, CAST(trunc(diff_ms / 3600000.0) AS BIGINT) AS hours,
             CAST(trunc(diff_ms / 60000.0) AS BIGINT) AS minutes, CAST(trunc(diff_ms / 1000.0) AS BIGINT) AS seconds FROM x)
SELECT order_code, diff_ms, days, hours, minutes, seconds,
       CAST((year(en) * 12 + month(en)) - (year(st) * 12 + month(st)) AS INTEGER) AS months,
       CAST(date_diff('day', CAST(st AS DATE), CAST(en AS DATE)) + 1 AS INTEGER) AS inclusive_days,
       concat(days, '天', hours - 24 * days, '小时', minutes - 60 * hours, '分', seconds - 60 * minutes, '秒。') AS label
FROM y
"""

ORDER_DEADLINE_FLAGS_SQL = """
SELECT order_code,
       (TIMESTAMP '2026-03-31 00:00:00' - create_time) < INTERVAL 7 DAY AS within_limit,
       trunc((epoch_ms(TIMESTAMP '2026-03-31 00:00:00') - epoch_ms(create_time)) / 86400000.0) >= 7 AS is_due,
       CAST(create_time AS DATE) = DATE '2026-03-31' AS same_day,
       date_trunc('hour', create_time) = TIMESTAMP '2026-03-31 00:00:00' AS same_hour,
       create_time <= update_time AS in_order
FROM (""" + ORDER_CURRENT_ROWS_SQL + """) WHERE create_time IS NOT NULL
"""

DAILY_AREA_REPORT_DIFF_SQL = """
WITH b AS (""" + _with_cut(AREA_SALES_SQL, "2026-03-15 00:00:00") + """),
a AS (""" + _with_cut(AREA_SALES_SQL, "2026-03-16 00:00:00") + """),
j AS (SELECT b.province AS bp, b.city AS bc, a.province AS ap, a.city AS ac,
             b.order_pay_amt AS b1, b.order_received_amt AS b2, b.order_cnt AS b3, b.eff_pay_amt AS b4,
             b.eff_actual_amt AS b5, b.eff_order_cnt AS b6,
             a.order_pay_amt AS a1, a.order_received_amt AS a2, a.order_cnt AS a3, a.eff_pay_amt AS a4,
             a.eff_actual_amt AS a5, a.eff_order_cnt AS a6,
             b.order_cnt IS NOT NULL AS in_b, a.order_cnt IS NOT NULL AS in_a
      FROM b FULL OUTER JOIN a ON b.province IS NOT DISTINCT FROM a.province AND b.city IS NOT DISTINCT FROM a.city),
d AS (SELECT *, in_b AND in_a AND b1 IS NOT DISTINCT FROM a1 AND b2 IS NOT DISTINCT FROM a2 AND b3 = a3
                AND b4 IS NOT DISTINCT FROM a4 AND b5 IS NOT DISTINCT FROM a5 AND b6 = a6 AS same FROM j)
SELECT '-' AS op, bp AS province, bc AS city, b1 AS order_pay_amt, b2 AS order_received_amt, b3 AS order_cnt,
       b4 AS eff_pay_amt, b5 AS eff_actual_amt, b6 AS eff_order_cnt FROM d WHERE in_b AND NOT same
UNION ALL
SELECT '+', ap, ac, a1, a2, a3, a4, a5, a6 FROM d WHERE in_a AND NOT same
"""

AREA_SALES_REPORT_SQL = """
WITH s AS (""" + AREA_SALES_SQL + """), c AS (""" + AREA_CUSTOMERS_SQL + """)
SELECT concat_ws('_', s.province, s.city) AS rowkey, s.*, c.cntn_cus_qty, c.rfnd_cus_qty, c.cus_qty
FROM s JOIN c ON s.province IS NOT DISTINCT FROM c.province AND s.city IS NOT DISTINCT FROM c.city
"""

KEYED_TABLE_SCAN_SQL = """
SELECT rowkey, CAST(cus_qty AS VARCHAR) AS cus_qty, province, city
FROM (""" + AREA_SALES_REPORT_SQL + """) WHERE province IS NOT NULL AND city IS NOT NULL
"""
