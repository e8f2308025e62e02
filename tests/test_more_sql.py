"""Socket-feed, topic, replication, rate and warehouse jobs compared with SQL
written independently."""

import pytest

from ordertide.plans import express, lines, misc_sql as M, lines_sql as LQ, rates, topics, topics_sql as TQ, warehouse
from tests.oracle import assert_same, duck

CASES = [
    (lines.order_lines_ingest, LQ.ORDER_LINES_INGEST_SQL),
    (lines.status_lines_ingest, LQ.STATUS_LINES_INGEST_SQL),
    (lines.dispatch_lines_ingest, LQ.DISPATCH_LINES_INGEST_SQL),
    (lines.payment_lines_ingest, LQ.PAYMENT_LINES_INGEST_SQL),
    (lines.pay_time_normalize, LQ.PAY_TIME_NORMALIZE_SQL),
    (lines.keyed_value_window_average, LQ.KEYED_VALUE_WINDOW_AVERAGE_SQL),
    (lines.keyed_value_window_report, LQ.KEYED_VALUE_WINDOW_REPORT_SQL),
    (lines.countdown_iteration, LQ.COUNTDOWN_ITERATION_SQL),
    (lines.changelog_text_ingest, LQ.CHANGELOG_TEXT_INGEST_SQL),
    (lines.user_score_changelog_sync, LQ.USER_SCORE_CHANGELOG_SYNC_SQL),
    (lines.order_status_all_versions, LQ.ORDER_STATUS_ALL_VERSIONS_SQL),
    (lines.order_status_window_join, LQ.ORDER_STATUS_WINDOW_JOIN_SQL),
    (lines.order_latest_payment, LQ.ORDER_LATEST_PAYMENT_SQL),
    (lines.platform_side_outputs, LQ.PLATFORM_SIDE_OUTPUTS_SQL),
    (lines.dispatch_shipped_split, LQ.DISPATCH_SHIPPED_SPLIT_SQL),
    (topics.order_log_ingest, TQ.ORDER_LOG_INGEST_SQL),
    (topics.upsert_current_rows, TQ.UPSERT_CURRENT_ROWS_SQL),
    (topics.upsert_key_retention, TQ.UPSERT_KEY_RETENTION_SQL),
    (topics.upsert_orders_filtered, TQ.UPSERT_ORDERS_FILTERED_SQL),
    (topics.upsert_shop_status_sum, TQ.UPSERT_SHOP_STATUS_SUM_SQL),
    (topics.upsert_log_ingest, TQ.UPSERT_LOG_INGEST_SQL),
    (topics.latest_amount_status_upsert, TQ.LATEST_AMOUNT_STATUS_UPSERT_SQL),
    (topics.order_type_amount_sum, TQ.ORDER_TYPE_AMOUNT_SUM_SQL),
    (express.express_snapshot_then_changes, M.EXPRESS_SNAPSHOT_THEN_CHANGES_SQL),
    (express.express_current_rows, M.EXPRESS_CURRENT_ROWS_SQL),
    (express.express_active_days, M.EXPRESS_ACTIVE_DAYS_SQL),
    (rates.rate_conversion_asof, M.RATE_CONVERSION_ASOF_SQL),
    (warehouse.warehouse_partition_read, M.WAREHOUSE_PARTITION_READ_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql)
