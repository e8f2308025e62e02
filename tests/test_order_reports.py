"""Order reports rebuilt from change messages agree with SQL written another way."""

import pytest

from ordertide.plans import orders, orders_sql
from tests.oracle import assert_same, duck

CASES = [
    (orders.order_current_rows, orders_sql.ORDER_CURRENT_ROWS_SQL),
    (orders.status_current_rows, orders_sql.STATUS_CURRENT_ROWS_SQL),
    (orders.current_order_status_join, orders_sql.CURRENT_ORDER_STATUS_JOIN_SQL),
    (orders.effective_orders, orders_sql.EFFECTIVE_ORDERS_SQL),
    (orders.orders_refund_flag, orders_sql.ORDERS_REFUND_FLAG_SQL),
    (orders.area_sales, orders_sql.AREA_SALES_SQL),
    (orders.area_customers, orders_sql.AREA_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql)
