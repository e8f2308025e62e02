"""More order-table jobs compared with SQL written independently."""

import pytest

from ordertide.plans import orders, orders_sql as Q
from tests.oracle import assert_same, duck

CASES = [
    (orders.canal_order_ingest, Q.CANAL_ORDER_INGEST_SQL),
    (orders.canal_status_ingest, Q.CANAL_STATUS_INGEST_SQL),
    (orders.canal_redelivery_dedupe, Q.CANAL_REDELIVERY_DEDUPE_SQL),
    (orders.shop_paid_sum_report, Q.SHOP_PAID_SUM_REPORT_SQL),
    (orders.warehouse_revenue_report, Q.WAREHOUSE_REVENUE_REPORT_SQL),
    (orders.shop_top_two_daily, Q.SHOP_TOP_TWO_DAILY_SQL),
    (orders.province_name_clean, Q.PROVINCE_NAME_CLEAN_SQL),
    (orders.unnest_pay_amount_parts, Q.UNNEST_PAY_AMOUNT_PARTS_SQL),
    (orders.order_calendar_attributes, Q.ORDER_CALENDAR_ATTRIBUTES_SQL),
    (orders.order_due_dates, Q.ORDER_DUE_DATES_SQL),
    (orders.order_payment_lead_times, Q.ORDER_PAYMENT_LEAD_TIMES_SQL),
    (orders.order_deadline_flags, Q.ORDER_DEADLINE_FLAGS_SQL),
    (orders.daily_area_report_diff, Q.DAILY_AREA_REPORT_DIFF_SQL),
    (orders.area_sales_report, Q.AREA_SALES_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql)
