"""Event-time and enrichment jobs compared with SQL written independently."""

import pytest

from ordertide.plans import lines, lines_sql as LQ
from tests.oracle import assert_same, duck

CASES = [
    (lines.payment_late_rows, LQ.PAYMENT_LATE_ROWS_SQL),
    (lines.payment_window_final_totals, LQ.PAYMENT_WINDOW_FINAL_TOTALS_SQL),
    (lines.payment_window_lateness, LQ.PAYMENT_WINDOW_LATENESS_SQL),
    (lines.dispatch_ship_match, LQ.DISPATCH_SHIP_MATCH_SQL),
    (lines.dispatch_ship_timeouts, LQ.DISPATCH_SHIP_TIMEOUTS_SQL),
    (lines.order_detail_enrich, LQ.ORDER_DETAIL_ENRICH_SQL),
    (lines.platform_type_enrich, LQ.PLATFORM_TYPE_ENRICH_SQL),
    (lines.order_running_payment, LQ.ORDER_RUNNING_PAYMENT_SQL),
    (lines.platform_running_total, LQ.PLATFORM_RUNNING_TOTAL_SQL),
    (lines.order_running_extremes, LQ.ORDER_RUNNING_EXTREMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql)


def test_keyed_scan_matches_sql(spark, sf01):
    from ordertide.plans import orders, orders_sql
    assert_same(orders.keyed_table_scan(spark, sf01), duck(sf01), orders_sql.KEYED_TABLE_SCAN_SQL)
