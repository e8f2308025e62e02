"""Jobs over order changes, shipping, campaigns and user spend: SQL comparisons and small cases."""

import datetime as dt
import json

import pytest

from ordertide.plans import express, fulfilment, history, history_sql as Q, orders, topics
from tests.oracle import assert_same, duck

CASES = [
    (history.order_history, Q.ORDER_HISTORY_SQL),
    (history.warehouse_backlog_daily, Q.WAREHOUSE_BACKLOG_DAILY_SQL),
    (history.order_worklist_log, Q.ORDER_WORKLIST_LOG_SQL),
    (fulfilment.order_status_reconcile, Q.ORDER_STATUS_RECONCILE_SQL),
    (fulfilment.warehouse_ship_times, Q.WAREHOUSE_SHIP_TIMES_SQL),
    (fulfilment.unshipped_value_report, Q.UNSHIPPED_VALUE_REPORT_SQL),
    (fulfilment.campaign_night_sales, Q.CAMPAIGN_NIGHT_SALES_SQL),
    (topics.user_spend_daily, Q.USER_SPEND_DAILY_SQL),
    (express.express_month_coverage, Q.EXPRESS_MONTH_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql)


def test_delay_counts_match_sql(spark, odd):
    found = history.change_delay_report(spark, odd)
    assert_same(found, duck(odd), Q.CHANGE_DELAY_COUNTS_SQL, found.columns[:5])


def messages(spark, changes):
    """Made-up change messages of order A: (type, status, amount, commit second)."""
    rows = [("oms.order", 0, at, dt.datetime(2026, 3, 1), "A", json.dumps({
        "type": kind, "table": "ec_oms_order", "isDdl": False, "es": 1_772_323_200_000 + 1000 * second,
        "data": [{"order_code": "A", "order_status": status, "order_pay_amt": amount}]}))
        for at, (kind, status, amount, second) in enumerate(changes)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, "
                                       "msg_key string, payload string")


LIFE = [("INSERT", "2", "5.00", 0), ("UPDATE", "2", "5.00", 1), ("UPDATE", "3", "5.00", 2), ("DELETE", "3", "5.00", 3),
        ("DELETE", "3", "5.00", 4), ("INSERT", None, None, 5), ("UPDATE", None, "7.00", 86_400)]


def test_versions_of_a_recreated_order(spark):
    rows = history.order_versions(history.order_changes(messages(spark, LIFE))).orderBy("version_no").collect()
    seconds = [(r.valid_from.second, r.valid_to and r.valid_to.second) for r in rows]
    assert [(r.version_no, r.order_status, r.is_current) for r in rows] == [
        (1, 2, False), (2, 3, False), (3, None, False), (4, None, True)]
    assert seconds == [(0, 2), (2, 3), (5, 0), (0, None)]


def test_worklist_leaves_one_live_key(spark):
    rows = history.worklist_records(history.order_changes(messages(spark, LIFE))).orderBy("kafka_offset", "seq").collect()
    assert [(r.kafka_offset, r.seq, r.order_status, r.is_delete) for r in rows] == [
        (0, 1, 2, False), (2, 0, 2, True), (2, 1, 3, False), (3, 0, 3, True), (5, 1, None, False), (6, 1, None, False)]


def test_backlog_counts_days_without_changes(spark):
    found = history.daily_backlog(history.order_changes(messages(spark, LIFE)), "2026-03-01", "2026-03-04")
    rows = [(r.day.day, r.order_status, r.order_cnt, r.order_pay_amt and float(r.order_pay_amt))
            for r in found.orderBy("day").collect()]
    assert rows == [(1, None, 1, None), (2, None, 1, 7.0), (3, None, 1, 7.0), (4, None, 1, 7.0)]


def test_current_versions_are_the_current_rows(spark, odd):
    now = history.order_history(spark, odd).where("is_current")
    want = orders.order_current_rows(spark, odd)
    assert now.select(want.columns).exceptAll(want).isEmpty()
    assert now.count() == want.count()


def test_month_coverage_merges_overlaps(spark):
    times = [(1, 9, "2016-01-25", "2016-03-10"), (2, 9, "2016-03-05", "2016-03-12"), (3, None, "2016-02-02", "2016-02-02"),
             (4, 9, "2016-06-02", "2016-06-01")]
    ranges = spark.createDataFrame(times, "pk_express_id long, express_code long, start string, end string")
    rows = express.month_coverage(ranges).orderBy("express_code", "month").collect()
    assert [(r.express_code, r.month.month, r.contract_cnt, r.covered_days) for r in rows] == [
        (None, 2, 1, 1), (9, 1, 1, 7), (9, 2, 1, 29), (9, 3, 2, 12)]


def test_delay_percentiles_lie_within_a_hundredth_of_the_ranks(spark):
    steps = [("INSERT", "2", None, second) for second in range(100)]
    row, = history.change_delays(messages(spark, steps)).collect()
    assert row.message_cnt == 100
    assert 49_000 <= row.max_delay_ms - row.p50_delay_ms <= 51_000
    assert 0 <= row.max_delay_ms - row.p99_delay_ms <= 2_000
