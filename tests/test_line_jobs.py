"""Socket-feed jobs checked against row-by-row models of their definitions."""

import pytest

from ordertide.plans import lines
from tests import models
from tests.models import us


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf01", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_latest_pairs(spark, base):
    o, s = rows(lines.order_lines_ingest(spark, base)), rows(lines.status_lines_ingest(spark, base))
    got = {(r["order_code"], r["order_line_no"], r["status_line_no"], r["emit_line_no"])
           for r in lines.order_status_latest_pairs(spark, base).collect()}
    assert got == models.latest_pairs(o, s)


def test_buffered_enrich(spark, base):
    o, s = rows(lines.order_lines_ingest(spark, base)), rows(lines.status_lines_ingest(spark, base))
    got = {(r["order_line_no"], r["status_line_no"], r["emit_line_no"])
           for r in lines.order_detail_enrich(spark, base).collect()}
    assert got == models.buffered_enrich(o, s, 5 * 60_000_000)


def test_stale_pairs(spark, base):
    o, s = rows(lines.order_lines_ingest(spark, base)), rows(lines.status_lines_ingest(spark, base))
    got = {(r["order_code"], r["order_line_no"], r["status_line_no"])
           for r in lines.order_status_stale_pairs(spark, base).collect()}
    assert got == models.stale_pairs(o, s)


def test_ship_match_and_timeouts(spark, base):
    d = rows(lines.dispatch_lines_ingest(spark, base))
    match, timeout = models.ship_matches(d)
    assert {(r["start_line_no"], r["end_line_no"]) for r in lines.dispatch_ship_match(spark, base).collect()} == match
    assert {r["start_line_no"] for r in lines.dispatch_ship_timeouts(spark, base).collect()} == timeout


def test_reminders(spark, base):
    d = rows(lines.dispatch_lines_ingest(spark, base))
    got = {(r["logistics_order_code"], r["line_no"], us(r["emit_ts"]), r["kind"])
           for r in lines.dispatch_reminders(spark, base).collect()}
    assert got == models.reminders(d)


def test_lateness(spark, base):
    p = rows(lines.payment_lines_ingest(spark, base))
    late, fires, totals = models.lateness(p)
    assert {r["line_no"] for r in lines.payment_late_rows(spark, base).collect()} == late
    got = {((r["id"], us(r["window_start"])), r["fire_no"]): r["payment_sum"]
           for r in lines.payment_window_lateness(spark, base).collect()}
    assert got.keys() == fires.keys()
    assert all(abs(got[k] - fires[k]) < 1e-6 for k in fires)
    tot = {(r["id"], us(r["window_start"])): r["payment_total"]
           for r in lines.payment_window_final_totals(spark, base).collect()}
    assert tot.keys() == totals.keys() and all(abs(tot[k] - totals[k]) < 1e-6 for k in totals)
