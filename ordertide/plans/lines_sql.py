"""Oracle SQL (DuckDB dialect) for the socket-feed jobs, used as test
oracles.  Split fields drop trailing empty fields; integers are sign and
digits only; nothing is trimmed unless the job says so."""

INT_RE = "'[+-]?[0-9]+'"
DEC_RE = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _fields(channel: str) -> str:
    return f"""(SELECT line_no, arrival_ts, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
   FROM socket_lines WHERE channel = '{channel}')"""


def _int(x: str, default: str = "0", typ: str = "INTEGER") -> str:
    inner = f"CASE WHEN regexp_full_match({x}, {INT_RE}) THEN TRY_CAST({x} AS {typ}) END"
    return inner if default is None else f"coalesce({inner}, {default})"


def _dec(x: str, typ: str) -> str:
    return f"coalesce(CASE WHEN regexp_full_match({x}, {DEC_RE}) THEN TRY_CAST({x} AS {typ}) END, 0)"


ORDER_LINES_INGEST_SQL = f"""
SELECT line_no, arrival_ts, {_int('f[1]')} AS order_code, {_dec('f[2]', 'FLOAT')} AS payment,
       f[3] AS platform, {_int('f[4]', None, 'BIGINT')} AS timestamp1
FROM {_fields('order')} WHERE len(f) >= 3
"""

STATUS_LINES_INGEST_SQL = f"""
SELECT line_no, arrival_ts, {_int('f[1]')} AS order_code, f[2] AS pay_time, {_int('f[3]')} AS handle_type,
       {_int('f[4]', None, 'BIGINT')} AS timestamp2
FROM {_fields('order_status')} WHERE len(f) >= 3
"""

DISPATCH_LINES_INGEST_SQL = f"""
SELECT line_no, arrival_ts, f[1] AS logistics_order_code, f[2] AS dispatch_time, {_int('f[3]')} AS send_time,
       {_int('f[4]')} AS num,
       CASE WHEN regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS dispatch_ts
FROM {_fields('dispatch')} WHERE len(f) >= 4
"""

PAYMENT_LINES_INGEST_SQL = f"""
SELECT * FROM (
  SELECT line_no, arrival_ts, trim(f[1]) AS id, {_dec('trim(f[2])', 'DOUBLE')} AS payment,
         CASE WHEN regexp_full_match(trim(f[3]), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(trim(f[3]), '%Y-%m-%d %H:%M:%S') END AS paytime
  FROM {_fields('payment')} WHERE len(f) >= 3) WHERE paytime IS NOT NULL
"""

PAY_TIME_NORMALIZE_SQL = f"""
WITH p AS (SELECT line_no, trim(f[3]) AS raw_text
           FROM (SELECT line_no, string_split(line, ',') AS f FROM socket_lines WHERE channel = 'payment')
           WHERE len(f) >= 3),
t AS (SELECT *, coalesce(
        CASE WHEN regexp_full_match(raw_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             THEN try_strptime(raw_text, '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_full_match(raw_text, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             THEN try_strptime(raw_text, '%Y/%m/%d %H:%M:%S') END,
        CASE WHEN regexp_full_match(raw_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN try_strptime(raw_text, '%Y-%m-%d') END) AS ts FROM p)
SELECT line_no, raw_text, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text, epoch(ts)::BIGINT AS epoch_sec,
       CAST(strftime(ts, '%Y%m%d%H%M%S') AS BIGINT) AS compact, ts IS NOT NULL AS is_valid
FROM t
"""

_KEYED = f"""(SELECT line_no, arrival_ts, trim(f[1]) AS key, f[2] AS v FROM {_fields('keyed_value')} WHERE len(f) >= 2)"""

KEYED_VALUE_WINDOW_AVERAGE_SQL = f"""
SELECT key, time_bucket(INTERVAL 20 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 20 SECOND, arrival_ts) + INTERVAL 20 SECOND AS window_end,
       avg({_int('v', '0', 'BIGINT')}) AS avg_value
FROM {_KEYED} GROUP BY 1, 2, 3
"""

KEYED_VALUE_WINDOW_REPORT_SQL = f"""
SELECT *, '[' || strftime(window_start, '%Y-%m-%d %H:%M:%S') || '-' || strftime(window_end, '%Y-%m-%d %H:%M:%S')
          || '] : ' || key AS label
FROM ({KEYED_VALUE_WINDOW_AVERAGE_SQL})
"""

COUNTDOWN_ITERATION_SQL = f"""
WITH RECURSIVE v AS (SELECT line_no, {_int('v', None, 'BIGINT')} AS start_value FROM {_KEYED}),
loop AS (SELECT line_no, start_value, start_value - 1 AS cur, 1 AS rounds FROM v WHERE start_value IS NOT NULL
         UNION ALL
         SELECT line_no, start_value, cur - 1, rounds + 1 FROM loop WHERE cur > 0)
SELECT line_no, start_value, cur AS final_value, CAST(rounds AS BIGINT) AS rounds FROM loop WHERE cur <= 0
"""

_SCORE = """(SELECT line_no, line, string_split(line, '|') AS f FROM socket_lines WHERE channel = 'user_score')"""

CHANGELOG_TEXT_INGEST_SQL = f"""
SELECT line_no, CASE f[1] WHEN 'INSERT' THEN '+I' ELSE '-D' END AS op, f[2] AS name, CAST(f[3] AS INTEGER) AS score
FROM {_SCORE}
WHERE len(f) = 3 AND f[1] IN ('INSERT', 'DELETE') AND regexp_full_match(f[3], {INT_RE})
  AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

USER_SCORE_CHANGELOG_SYNC_SQL = f"""
SELECT name AS rowkey, name, score FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY line_no DESC) AS rn FROM ({CHANGELOG_TEXT_INGEST_SQL}))
WHERE rn = 1 AND op = '+I'
"""

ORDER_STATUS_ALL_VERSIONS_SQL = f"""
SELECT o.order_code, o.line_no AS order_line_no, s.line_no AS status_line_no, o.payment, o.platform, o.timestamp1,
       s.pay_time, s.handle_type, s.timestamp2
FROM ({ORDER_LINES_INGEST_SQL}) o JOIN ({STATUS_LINES_INGEST_SQL}) s ON o.order_code = s.order_code
"""

ORDER_STATUS_WINDOW_JOIN_SQL = f"""
SELECT o.order_code, o.line_no AS order_line_no, s.line_no AS status_line_no,
       time_bucket(INTERVAL 60 SECOND, o.arrival_ts) AS window_start, o.payment, o.platform, s.pay_time, s.handle_type
FROM ({ORDER_LINES_INGEST_SQL}) o JOIN ({STATUS_LINES_INGEST_SQL}) s
  ON o.order_code = s.order_code
 AND time_bucket(INTERVAL 60 SECOND, o.arrival_ts) = time_bucket(INTERVAL 60 SECOND, s.arrival_ts)
"""

ORDER_LATEST_PAYMENT_SQL = f"""
SELECT order_code, line_no, payment, platform, timestamp1 FROM (
  SELECT *, row_number() OVER (PARTITION BY order_code ORDER BY timestamp1 DESC NULLS LAST, line_no DESC) AS rn
  FROM ({ORDER_LINES_INGEST_SQL})) WHERE rn = 1
"""

PLATFORM_SIDE_OUTPUTS_SQL = f"""
SELECT line_no, CASE platform WHEN 'Yanwei' THEN 'side_a' WHEN 'Chenyan' THEN 'side_b' ELSE 'main' END AS route,
       order_code, payment,
       CASE platform WHEN 'Yanwei' THEN 'Yanwei-tag' WHEN 'Chenyan' THEN 'Chenyan-tag' ELSE platform END AS platform
FROM ({ORDER_LINES_INGEST_SQL}) WHERE platform IN ('Yanwei', 'Chenyan', 'Feiqi')
"""

DISPATCH_SHIPPED_SPLIT_SQL = f"""
SELECT line_no, CASE WHEN send_time = 2 THEN 'is_send' ELSE 'no_send' END AS route, logistics_order_code,
       dispatch_time, send_time, num
FROM ({DISPATCH_LINES_INGEST_SQL})
"""

# Payments with the largest paytime among earlier lines (a global window is
# fine for an oracle) and their lateness class.
_CLASSIFIED = f"""
WITH p AS ({PAYMENT_LINES_INGEST_SQL}),
m AS (SELECT *, max(paytime) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
             time_bucket(INTERVAL 10 SECOND, paytime) AS window_start FROM p),
c AS (SELECT *, window_start + INTERVAL 10 SECOND AS window_end,
             CASE WHEN wm IS NULL OR wm < window_start + INTERVAL 10 SECOND THEN 'on_time'
                  WHEN wm < window_start + INTERVAL 12 SECOND THEN 'late_accepted' ELSE 'dropped' END AS lateness
      FROM m)
"""

PAYMENT_LATE_ROWS_SQL = _CLASSIFIED + """
SELECT line_no, id, payment, paytime, window_start FROM c WHERE lateness = 'dropped'
"""

PAYMENT_WINDOW_FINAL_TOTALS_SQL = _CLASSIFIED + """
SELECT id, window_start, window_end, sum(payment) AS payment_total FROM c WHERE lateness <> 'dropped'
GROUP BY id, window_start, window_end
"""

PAYMENT_WINDOW_LATENESS_SQL = _CLASSIFIED + """,
w AS (SELECT id, window_start, window_end, sum(payment) FILTER (WHERE lateness = 'on_time') AS on_sum,
             count(*) FILTER (WHERE lateness = 'on_time') AS on_cnt
      FROM c WHERE lateness <> 'dropped' GROUP BY 1, 2, 3),
f AS (
  SELECT id, window_start, window_end, 0 AS fire_no, on_sum AS payment_sum FROM w WHERE on_cnt > 0
  UNION ALL
  SELECT c.id, c.window_start, c.window_end,
         CAST((w.on_cnt > 0)::INTEGER + row_number() OVER (PARTITION BY c.id, c.window_start ORDER BY c.line_no) - 1
              AS INTEGER),
         coalesce(w.on_sum, 0) + sum(c.payment) OVER (PARTITION BY c.id, c.window_start ORDER BY c.line_no)
  FROM c JOIN w ON c.id = w.id AND c.window_start = w.window_start WHERE c.lateness = 'late_accepted')
SELECT id, window_start, window_end, CAST(fire_no AS INTEGER) AS fire_no, payment_sum,
       '[' || strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') || '-' || strftime(window_end, '%Y-%m-%d %H:%M:%S.%g')
       || ') : ' || id AS label
FROM f
"""

_STARTS = f"""
WITH d AS ({DISPATCH_LINES_INGEST_SQL}),
n AS (SELECT *, min(CASE WHEN send_time <> 1 THEN line_no END)
                  OVER (PARTITION BY logistics_order_code ORDER BY line_no
                        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS end_line FROM d),
s AS (SELECT n.*, e.arrival_ts AS end_ts FROM n LEFT JOIN d e ON e.line_no = n.end_line WHERE n.send_time = 1)
"""

DISPATCH_SHIP_MATCH_SQL = _STARTS + """
SELECT logistics_order_code, line_no AS start_line_no, end_line AS end_line_no, dispatch_time,
       epoch_ms(end_ts) - epoch_ms(arrival_ts) AS gap_ms
FROM s WHERE end_ts IS NOT NULL AND end_ts - arrival_ts < INTERVAL 10 SECOND
"""

DISPATCH_SHIP_TIMEOUTS_SQL = _STARTS + """
SELECT logistics_order_code, line_no AS start_line_no, dispatch_time, arrival_ts + INTERVAL 10 SECOND AS timeout_ts
FROM s WHERE end_ts IS NULL OR end_ts - arrival_ts >= INTERVAL 10 SECOND
"""

ORDER_DETAIL_ENRICH_SQL = f"""
WITH o AS ({ORDER_LINES_INGEST_SQL}), s AS ({STATUS_LINES_INGEST_SQL}),
b AS (SELECT o.*, s.line_no AS s_line, s.arrival_ts AS s_ts, s.pay_time, s.handle_type, s.timestamp2
      FROM o ASOF LEFT JOIN s ON o.order_code = s.order_code AND o.line_no > s.line_no),
f AS (SELECT o.line_no, s.line_no AS s_line, s.arrival_ts AS s_ts, s.pay_time, s.handle_type, s.timestamp2
      FROM o ASOF LEFT JOIN s ON o.order_code = s.order_code AND o.line_no < s.line_no),
x AS (SELECT b.*, f.s_line AS f_line, f.s_ts AS f_ts, f.pay_time AS f_pay_time, f.handle_type AS f_handle,
             f.timestamp2 AS f_ts2,
             b.s_line IS NOT NULL AND b.arrival_ts - b.s_ts < INTERVAL 5 MINUTE AS back,
             f.s_line IS NOT NULL AND f.s_ts - b.arrival_ts < INTERVAL 5 MINUTE AS fwd
      FROM b JOIN f ON b.line_no = f.line_no)
SELECT order_code, line_no AS order_line_no,
       CASE WHEN back THEN s_line ELSE f_line END AS status_line_no,
       CASE WHEN back THEN line_no ELSE f_line END AS emit_line_no,
       payment, platform,
       CASE WHEN back THEN pay_time ELSE f_pay_time END AS pay_time,
       CASE WHEN back THEN handle_type ELSE f_handle END AS handle_type,
       timestamp1, CASE WHEN back THEN timestamp2 ELSE f_ts2 END AS timestamp2
FROM x WHERE back OR fwd
"""

PLATFORM_TYPE_ENRICH_SQL = f"""
WITH o AS ({ORDER_LINES_INGEST_SQL}),
p AS (SELECT *, row_number() OVER () AS file_pos FROM platforms),
first AS (SELECT platform, min(update_ts) AS f FROM p GROUP BY platform),
e AS (SELECT o.*, CASE WHEN first.f <= o.arrival_ts THEN o.arrival_ts
                       ELSE o.arrival_ts + to_microseconds(CAST(10000000 * ceil(
                              (epoch_us(first.f) - epoch_us(o.arrival_ts)) / 10000000.0) AS BIGINT)) END AS emit_ts
      FROM o JOIN first ON o.platform = first.platform),
ok AS (SELECT * FROM e WHERE emit_ts - arrival_ts < INTERVAL 10 MINUTE),
v AS (SELECT ok.line_no, p.type, row_number() OVER (PARTITION BY ok.line_no ORDER BY p.update_ts DESC, p.file_pos DESC) AS rn
      FROM ok JOIN p ON p.platform = ok.platform AND p.update_ts <= ok.emit_ts)
SELECT ok.line_no, ok.order_code, ok.payment, ok.platform, v.type, ok.emit_ts
FROM ok JOIN v ON ok.line_no = v.line_no AND v.rn = 1
"""

ORDER_RUNNING_PAYMENT_SQL = f"""
SELECT order_code, order_line_no,
       sum(CAST(payment AS DOUBLE)) OVER (PARTITION BY order_code ORDER BY emit_line_no, order_line_no
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_payment
FROM ({ORDER_DETAIL_ENRICH_SQL})
"""

PLATFORM_RUNNING_TOTAL_SQL = f"""
SELECT platform, order_line_no,
       sum(CAST(payment AS DOUBLE)) OVER (PARTITION BY platform ORDER BY emit_line_no, order_line_no
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS platform_total
FROM ({ORDER_DETAIL_ENRICH_SQL})
"""

ORDER_RUNNING_EXTREMES_SQL = f"""
WITH e AS ({ORDER_DETAIL_ENRICH_SQL})
SELECT order_code, order_line_no,
       max(payment) OVER (PARTITION BY order_code ORDER BY emit_line_no, order_line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_payment,
       (SELECT e2.order_line_no FROM e e2
        WHERE e2.order_code = e.order_code
          AND (e2.emit_line_no < e.emit_line_no
               OR (e2.emit_line_no = e.emit_line_no AND e2.order_line_no <= e.order_line_no))
        ORDER BY e2.payment, e2.emit_line_no, e2.order_line_no LIMIT 1) AS min_order_line_no
FROM e
"""
