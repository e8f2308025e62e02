"""DuckDB SQL for the jobs over order changes, shipping, campaigns and user spend.

Written in a different shape from the Spark plans: numbered changes are joined
to their predecessors, and daily states are looked up for every single day.
"""

from ordertide.plans.lines_sql import DISPATCH_LINES_INGEST_SQL
from ordertide.plans.misc_sql import EXPRESS_ACTIVE_DAYS_SQL, EXPRESS_CURRENT_ROWS_SQL
from ordertide.plans.orders_sql import CANAL_ELEMENTS_SQL, ORDER_CURRENT_ROWS_SQL, STATUS_CURRENT_ROWS_SQL
from ordertide.plans.topics_sql import ORDER_LOG_INGEST_SQL

# Every order change with its number, row and commit time.
ORDER_CHANGES_SQL = CANAL_ELEMENTS_SQL + """,
changes AS (
  SELECT e->>'order_code' AS code, type, es, kafka_partition, kafka_offset, pos,
         row_number() OVER (PARTITION BY e->>'order_code' ORDER BY kafka_partition, kafka_offset, pos) AS n,
         struct_pack(
           order_code := e->>'order_code', shop_code := e->>'shop_code', shop_name := e->>'shop_name',
           shop_order_id := e->>'shop_order_id', storehouse_name := e->>'storehouse_name',
           buyer_nick := e->>'buyer_nick', province := e->>'province', city := e->>'city',
           order_type := TRY_CAST(e->>'order_type' AS INTEGER),
           order_status := TRY_CAST(e->>'order_status' AS INTEGER),
           order_pay_amt := TRY_CAST(e->>'order_pay_amt' AS DECIMAL(20,2)),
           order_received_amt := TRY_CAST(e->>'order_received_amt' AS DECIMAL(20,2)),
           create_time := try_strptime(e->>'create_time', '%Y-%m-%d %H:%M:%S'),
           update_time := try_strptime(e->>'update_time', '%Y-%m-%d %H:%M:%S')) AS r
  FROM elems WHERE tbl = 'ec_oms_order' AND e->>'order_code' IS NOT NULL),
pairs AS (
  SELECT c.*, p.n IS NOT NULL AS had, p.r AS old
  FROM changes c LEFT JOIN changes p ON p.code = c.code AND p.n = c.n - 1 AND p.type <> 'DELETE')
"""

ORDER_HISTORY_SQL = "WITH " + ORDER_CHANGES_SQL + """,
turns AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY n) AS k FROM pairs
  WHERE CASE WHEN type = 'DELETE' THEN had ELSE NOT had OR r IS DISTINCT FROM old END)
SELECT unnest(t.r), (SELECT count(*) FROM turns u WHERE u.code = t.code AND u.k <= t.k AND u.type <> 'DELETE') AS version_no,
       epoch_ms(t.es) AS valid_from, epoch_ms(x.es) AS valid_to, x.k IS NULL AS is_current
FROM turns t LEFT JOIN turns x ON x.code = t.code AND x.k = t.k + 1
WHERE t.type <> 'DELETE'
"""

WAREHOUSE_BACKLOG_DAILY_SQL = "WITH " + ORDER_CHANGES_SQL + """,
states AS (
  SELECT day, type, r
  FROM range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY) d(day)
  JOIN changes ON epoch_ms(es) < day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY day, code ORDER BY n DESC) = 1)
SELECT CAST(day AS DATE) AS day, r.storehouse_name AS storehouse_name, r.order_status AS order_status,
       count(*) AS order_cnt, CAST(sum(r.order_pay_amt) AS DECIMAL(38,2)) AS order_pay_amt
FROM states WHERE type <> 'DELETE' GROUP BY ALL
"""

ORDER_WORKLIST_LOG_SQL = "WITH " + ORDER_CHANGES_SQL + """,
keyed AS (
  SELECT *, type <> 'DELETE' AND had AND r.order_status IS NOT DISTINCT FROM old.order_status AS same FROM pairs)
SELECT kafka_partition, kafka_offset, CAST(pos AS INTEGER) AS elem_pos, 0 AS seq, old.order_status AS order_status,
       code AS order_code, true AS is_delete, NULL AS shop_code, NULL AS order_pay_amt, NULL AS update_time
FROM keyed WHERE had AND NOT same
UNION ALL
SELECT kafka_partition, kafka_offset, CAST(pos AS INTEGER), 1, r.order_status, code, false, r.shop_code,
       r.order_pay_amt, r.update_time
FROM keyed WHERE type <> 'DELETE' AND NOT (
  same AND r.shop_code IS NOT DISTINCT FROM old.shop_code AND r.order_pay_amt IS NOT DISTINCT FROM old.order_pay_amt
  AND r.update_time IS NOT DISTINCT FROM old.update_time)
"""

# Without the percentiles, which are approximate.
CHANGE_DELAY_COUNTS_SQL = """
WITH delays AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, date_trunc('hour', kafka_ts) AS hour_start,
         epoch_us(kafka_ts) // 1000 - TRY_CAST(payload->>'$.es' AS BIGINT) AS delay
  FROM canal_messages
  WHERE json_valid(payload) AND coalesce(payload->>'$.isDdl', 'false') = 'false')
SELECT topic, hour_start, count(*) AS message_cnt, count(*) FILTER (delay > 5000) AS late_cnt,
       max(delay) AS max_delay_ms
FROM delays WHERE delay IS NOT NULL GROUP BY ALL
"""

ORDER_STATUS_RECONCILE_SQL = """
WITH o AS (""" + ORDER_CURRENT_ROWS_SQL + """), s AS (""" + STATUS_CURRENT_ROWS_SQL + """),
counted AS (
  SELECT order_code, order_type, order_status,
         (SELECT count(*) FROM s WHERE s.order_code = o.order_code) AS status_rows FROM o)
SELECT order_code, 'no_status' AS issue, order_status, status_rows FROM counted WHERE status_rows = 0
UNION ALL
SELECT order_code, 'orphan_status', NULL, count(*) FROM s
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_code = s.order_code) GROUP BY order_code
UNION ALL
SELECT order_code, 'status_missing', order_status, status_rows FROM counted c
WHERE status_rows > 0 AND NOT EXISTS (
  SELECT 1 FROM s WHERE s.order_code = c.order_code AND s.order_status IS NOT DISTINCT FROM c.order_status)
UNION ALL
SELECT order_code, 'type_differs', order_status, status_rows FROM counted c
WHERE EXISTS (SELECT 1 FROM s WHERE s.order_code = c.order_code AND s.order_type IS DISTINCT FROM c.order_type)
"""

WAREHOUSE_SHIP_TIMES_SQL = "WITH " + CANAL_ELEMENTS_SQL + """,
o AS (""" + ORDER_CURRENT_ROWS_SQL + """), s AS (""" + STATUS_CURRENT_ROWS_SQL + """),
paid AS (SELECT order_code, min(pay_time) AS pay_ts FROM s GROUP BY order_code),
shipped AS (
  SELECT e->>'order_code' AS order_code, min(es) AS ship_ms FROM elems
  WHERE tbl = 'ec_oms_order_status' AND type <> 'DELETE' AND TRY_CAST(e->>'order_status' AS INTEGER) = 5
  GROUP BY ALL),
times AS (
  SELECT storehouse_name, CAST(trunc((ship_ms - epoch_ms(pay_ts)) / 1000.0) AS BIGINT) AS sec
  FROM o JOIN paid USING (order_code) JOIN shipped USING (order_code)
  WHERE ship_ms IS NOT NULL AND pay_ts IS NOT NULL),
sorted AS (SELECT storehouse_name, count(*) AS n, list_sort(list(sec)) AS t FROM times GROUP BY ALL)
SELECT storehouse_name, n AS shipped_cnt, t[(n + 1) // 2] AS median_sec, t[(9 * n + 9) // 10] AS p90_sec,
       t[n] AS max_sec
FROM sorted
"""

CAMPAIGN_NIGHT_SALES_SQL = """
WITH sold AS (
  SELECT *, CAST(create_time AS TIME) > TIME '22:00:00' OR CAST(create_time AS TIME) < TIME '06:00:00' AS night
  FROM (""" + ORDER_CURRENT_ROWS_SQL + """)
  WHERE create_time > TIMESTAMP '2026-03-10' AND create_time < TIMESTAMP '2026-03-20')
SELECT shop_code, count(*) AS order_cnt, CAST(sum(order_pay_amt) AS DECIMAL(38,2)) AS order_pay_amt,
       count(*) FILTER (night) AS night_cnt,
       CAST(sum(order_pay_amt) FILTER (night) AS DECIMAL(38,2)) AS night_pay_amt
FROM sold GROUP BY shop_code
"""

UNSHIPPED_VALUE_REPORT_SQL = """
WITH events AS (
  SELECT d.logistics_order_code AS code, d.send_time, l.arrival_ts
  FROM (""" + DISPATCH_LINES_INGEST_SQL + """) d JOIN socket_lines l USING (line_no)),
waiting AS (SELECT * FROM events e WHERE NOT EXISTS (SELECT 1 FROM events x WHERE x.code = e.code AND x.send_time = 2)),
known AS (SELECT DISTINCT * FROM warehouse_orders WHERE logistics_order_code IN (SELECT code FROM waiting)),
since AS (
  SELECT shop_name, min(arrival_ts) AS waiting_since
  FROM known JOIN waiting ON code = logistics_order_code GROUP BY shop_name)
SELECT k.shop_name, count(DISTINCT logistics_order_code) AS open_cnt, sum(order_pay) AS open_pay,
       any_value(waiting_since) AS waiting_since
FROM known k JOIN since ON since.shop_name IS NOT DISTINCT FROM k.shop_name GROUP BY k.shop_name
"""

USER_SPEND_DAILY_SQL = """
WITH log AS (
  SELECT user_id, CAST(log_ts AS DATE) AS day, order_amount
  FROM (""" + ORDER_LOG_INGEST_SQL + """) i
  JOIN (SELECT DISTINCT * FROM json_records WHERE topic = 'app.order_log') r USING (kafka_partition, kafka_offset)
  WHERE log_ts IS NOT NULL AND user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, record_value ORDER BY kafka_offset) = 1),
days AS (SELECT user_id, day, count(*) AS order_cnt, sum(order_amount) AS amount FROM log GROUP BY ALL)
SELECT *, (SELECT sum(order_amount) FROM log WHERE log.user_id = days.user_id AND log.day <= days.day
           AND date_trunc('month', log.day) = date_trunc('month', days.day)) AS month_amount
FROM days
"""

EXPRESS_MONTH_COVERAGE_SQL = """
SELECT express_code, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT pk_express_id) AS contract_cnt,
       CAST(count(DISTINCT day) AS INTEGER) AS covered_days
FROM (""" + EXPRESS_ACTIVE_DAYS_SQL + """) JOIN (""" + EXPRESS_CURRENT_ROWS_SQL + """) USING (pk_express_id)
GROUP BY ALL
"""
