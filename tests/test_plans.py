"""Physical plans stay native and read only what they need."""

import re

import pytest

from ordertide.plans import express, lines, orders, rates, topics, warehouse

NATIVE = [orders.area_sales, orders.area_customers, orders.area_report, orders.effective_orders,
          orders.daily_area_report_diff, orders.shop_top_paid, orders.warehouse_revenue,
          lines.order_status_latest_pairs, lines.order_detail_enrich, lines.order_running_payment,
          lines.order_running_extremes, lines.payment_window_lateness, lines.dispatch_ship_match,
          lines.platform_type_enrich, topics.upsert_log_ingest, topics.latest_amount_status_upsert,
          express.express_replication, rates.rate_conversion_asof]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_no_python_and_no_pair_explosion(spark, sf01, job):
    text = plan_text(job(spark, sf01))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas", "MapInPandas"]:
        assert bad not in text, bad


# A window whose spec starts with an ordering (or with the frame) has no
# partition: all its rows meet in one task.
UNPARTITIONED = re.compile(r"windowspecdefinition\((specifiedwindowframe|[^,()]+ (ASC|DESC))")


@pytest.mark.parametrize("job", [orders.area_sales, lines.order_status_latest_pairs, lines.order_running_payment,
                                 lines.order_detail_enrich, lines.dispatch_ship_match, topics.upsert_log_ingest],
                         ids=["area_sales", "latest_pairs", "running_payment", "enrich", "ship_match", "upsert_log"])
def test_no_unpartitioned_window(spark, sf01, job):
    assert not UNPARTITIONED.search(plan_text(job(spark, sf01)))


def test_prefix_maximum_orders_only_block_summaries(spark, sf01):
    """The lateness watermark needs one global order, but only over the small
    table of per-block maxima."""
    text = plan_text(lines.payment_window_lateness(spark, sf01))
    hits = UNPARTITIONED.findall(text)
    assert len(hits) == 1
    assert re.search(r"max\(_bmax#\d+\) windowspecdefinition\(_blk", text)


def test_partition_filter_reaches_scan(spark, sf01):
    text = plan_text(warehouse.warehouse_partition_read(spark, sf01))
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2026-03-10)]" in text


def test_change_messages_scan_is_pruned(spark, sf01):
    text = plan_text(orders.area_sales(spark, sf01))
    assert "ReadSchema: struct<topic:string,kafka_partition:int,kafka_offset:bigint,payload:string>" in text
    assert "msg_key" not in text and "kafka_ts" not in text
