"""Oracle SQL (DuckDB dialect) for the JSON-topic jobs, used as oracles."""

_OBJ = "json_valid({v}) AND json_type({v}) = 'OBJECT'"

ORDER_LOG_INGEST_SQL = """
SELECT record_value->>'user_id' AS user_id, TRY_CAST(record_value->>'order_amount' AS DOUBLE) AS order_amount,
       coalesce(try_strptime(record_value->>'log_ts', '%Y-%m-%d %H:%M:%S.%f'),
                try_strptime(record_value->>'log_ts', '%Y-%m-%d %H:%M:%S')) AS log_ts,
       kafka_partition, kafka_offset, kafka_ts
FROM (SELECT DISTINCT * FROM json_records)
WHERE topic = 'app.order_log' AND record_value IS NOT NULL AND """ + _OBJ.format(v="record_value")

_UPSERTS = """
u AS (SELECT kafka_partition, kafka_offset, kafka_ts, record_key->>'order_code' AS order_code, record_value
      FROM (SELECT DISTINCT * FROM json_records)
      WHERE topic = 'oms.upsert_order' AND json_valid(record_key) AND json_type(record_key) = 'OBJECT'
        AND record_key->>'order_code' IS NOT NULL
        AND (record_value IS NULL OR (json_valid(record_value) AND json_type(record_value) = 'OBJECT'))),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_code
                                                     ORDER BY kafka_partition DESC, kafka_offset DESC) AS rn FROM u)
         WHERE rn = 1)
"""

_ROW = """order_code, record_value->>'shop_name' AS shop_name,
       TRY_CAST(record_value->>'order_status' AS BIGINT) AS order_status,
       TRY_CAST(record_value->>'pay_amt' AS DECIMAL(12,2)) AS pay_amt"""

UPSERT_CURRENT_ROWS_SQL = "WITH " + _UPSERTS + "SELECT " + _ROW + " FROM last WHERE record_value IS NOT NULL"

UPSERT_KEY_RETENTION_SQL = ("WITH " + _UPSERTS + "SELECT " + _ROW + ", kafka_ts AS last_write_ts FROM last "
                            "WHERE record_value IS NOT NULL "
                            "AND kafka_ts > TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 1 DAY")

UPSERT_ORDERS_FILTERED_SQL = "SELECT * FROM (" + UPSERT_CURRENT_ROWS_SQL + ") WHERE order_status = 3"

UPSERT_SHOP_STATUS_SUM_SQL = ("SELECT shop_name, CAST(sum(pay_amt) AS DECIMAL(38,2)) AS pay_amt FROM ("
                              + UPSERT_ORDERS_FILTERED_SQL + ") GROUP BY shop_name")

UPSERT_LOG_INGEST_SQL = "WITH " + _UPSERTS + """,
r AS (SELECT kafka_partition, kafka_offset, order_code,
             CASE WHEN record_value IS NOT NULL THEN struct_pack(
               order_code := order_code,
               shop_name := record_value->>'shop_name',
               order_status := TRY_CAST(record_value->>'order_status' AS BIGINT),
               pay_amt := TRY_CAST(record_value->>'pay_amt' AS DECIMAL(12,2))) END AS row
      FROM u),
p AS (SELECT *, lag(row) OVER (PARTITION BY order_code ORDER BY kafka_partition, kafka_offset) AS prev FROM r)
SELECT prev.order_code, prev.shop_name, prev.order_status, prev.pay_amt, '-D' AS op, kafka_partition, kafka_offset
FROM p WHERE row IS NULL AND prev IS NOT NULL
UNION ALL
SELECT row.order_code, row.shop_name, row.order_status, row.pay_amt, '+I', kafka_partition, kafka_offset
FROM p WHERE row IS NOT NULL AND prev IS NULL
UNION ALL
SELECT prev.order_code, prev.shop_name, prev.order_status, prev.pay_amt, '-U', kafka_partition, kafka_offset
FROM p WHERE row IS NOT NULL AND prev IS NOT NULL AND row IS DISTINCT FROM prev
UNION ALL
SELECT row.order_code, row.shop_name, row.order_status, row.pay_amt, '+U', kafka_partition, kafka_offset
FROM p WHERE row IS NOT NULL AND prev IS NOT NULL AND row IS DISTINCT FROM prev
"""


def _latest(topic: str, fields: str) -> str:
    return f"""(SELECT * FROM (
  SELECT record_value->>'order_code' AS order_code, {fields},
         row_number() OVER (PARTITION BY record_value->>'order_code'
                            ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM (SELECT DISTINCT * FROM json_records)
  WHERE topic = '{topic}' AND record_value IS NOT NULL AND json_valid(record_value)
    AND json_type(record_value) = 'OBJECT' AND record_value->>'order_code' IS NOT NULL) WHERE rn = 1)"""


LATEST_AMOUNT_STATUS_UPSERT_SQL = f"""
SELECT s.order_code, s.order_type, s.order_status, s.handle_type, a.pay_amt
FROM {_latest('oms.status_codes', "TRY_CAST(record_value->>'order_type' AS BIGINT) AS order_type, "
              "TRY_CAST(record_value->>'order_status' AS BIGINT) AS order_status, "
              "TRY_CAST(record_value->>'handle_type' AS BIGINT) AS handle_type")} s
JOIN {_latest('oms.order_amount', "TRY_CAST(record_value->>'pay_amt' AS DECIMAL(12,2)) AS pay_amt")} a
  ON s.order_code = a.order_code
"""

ORDER_TYPE_AMOUNT_SUM_SQL = f"""
SELECT coalesce(CAST(order_type AS VARCHAR), '') AS rowkey, order_type,
       CAST(sum(pay_amt) AS DECIMAL(38,2)) AS pay_amt
FROM ({LATEST_AMOUNT_STATUS_UPSERT_SQL}) GROUP BY order_type
"""

ORDER_LOG_PARTITION_LOAD_SQL = """
SELECT user_id, order_amount, strftime(log_ts, '%Y-%m-%d') AS dt, strftime(log_ts, '%H') AS hr,
       strftime(log_ts, '%M') AS mm
FROM (""" + ORDER_LOG_INGEST_SQL + """) WHERE log_ts IS NOT NULL
"""

ORDER_LOG_READY_PARTITIONS_SQL = """
WITH l AS (""" + ORDER_LOG_INGEST_SQL + """),
wm AS (SELECT max(log_ts) - INTERVAL 5 SECOND AS w FROM l),
g AS (SELECT strftime(log_ts, '%Y-%m-%d') AS dt, strftime(log_ts, '%H') AS hr, strftime(log_ts, '%M') AS mm,
             count(*) AS row_cnt FROM l WHERE log_ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT dt, hr, mm, strptime(dt || ' ' || hr || ':' || mm || ':00', '%Y-%m-%d %H:%M:%S') AS partition_time, row_cnt,
       coalesce(strptime(dt || ' ' || hr || ':' || mm || ':00', '%Y-%m-%d %H:%M:%S') <= (SELECT w FROM wm), false)
         AS committed
FROM g
"""
