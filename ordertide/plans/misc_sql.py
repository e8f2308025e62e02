"""Oracle SQL (DuckDB dialect) for the replication, rate and warehouse
jobs, used as test oracles."""

_CHANGES = """
snap AS (SELECT * FROM express_snapshot),
cut AS (SELECT max(snapshot_pos) AS p FROM snap),
ch AS (SELECT DISTINCT binlog_pos, op, pk_express_id,
              CASE WHEN op = 'd' THEN "before" ELSE "after" END AS img
       FROM express_changes WHERE binlog_pos > (SELECT p FROM cut)),
log AS (
  SELECT 'r' AS op, snapshot_pos AS pos, pk_express_id, data_id, express_code, express_name, start_time, end_time,
         etl_datetime FROM snap
  UNION ALL
  SELECT op, binlog_pos, pk_express_id, img.data_id, img.express_code, img.express_name, img.start_time,
         img.end_time, img.etl_datetime FROM ch)
"""

EXPRESS_SNAPSHOT_THEN_CHANGES_SQL = "WITH " + _CHANGES + " SELECT * FROM log"

EXPRESS_CURRENT_ROWS_SQL = "WITH " + _CHANGES + """,
last AS (SELECT *, row_number() OVER (PARTITION BY pk_express_id ORDER BY pos DESC) AS rn FROM log)
SELECT pk_express_id, data_id, express_code, express_name, start_time, end_time, etl_datetime
FROM last WHERE rn = 1 AND op <> 'd'
"""

EXPRESS_ACTIVE_DAYS_SQL = """
WITH c AS (""" + EXPRESS_CURRENT_ROWS_SQL + """),
t AS (SELECT pk_express_id,
             CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN CAST(try_strptime(start_time, '%Y-%m-%d %H:%M:%S') AS DATE) END AS s,
             CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN CAST(try_strptime(end_time, '%Y-%m-%d %H:%M:%S') AS DATE) END AS e FROM c)
SELECT pk_express_id, CAST(d AS DATE) AS day
FROM t, generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY) g(d)
WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s
"""

RATE_CONVERSION_ASOF_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY currency, update_time ORDER BY line_no DESC) AS rn
                          FROM currency_rates) WHERE rn = 1)
SELECT o.order_id, o.price, o.currency, r.conversion_rate, o.order_time,
       CAST(o.price * r.conversion_rate AS DECIMAL(38,4)) AS converted_price
FROM rate_orders o ASOF LEFT JOIN r ON o.currency = r.currency AND o.order_time >= r.update_time
"""

WAREHOUSE_PARTITION_READ_SQL = "SELECT * FROM warehouse_orders WHERE dt = '2026-03-10'"
