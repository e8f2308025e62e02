"""Running totals, late-dimension lookup, round-trip laws and estimates."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from ordertide.plans import express, lines, orders, topics
from ordertide.streaming import topics as stream_topics
from tests import models
from tests.models import us


@pytest.fixture(scope="module", params=["sf01", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_running_totals(spark, base):
    e = [r.asDict() for r in lines.order_detail_enrich(spark, base).collect()]
    want = models.running(e, "order_code", ["emit_line_no", "order_line_no"], "payment")
    got = {r.order_line_no: r.running_payment for r in lines.order_running_payment(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k][0]) < 1e-6 for k in want)
    ext = {r.order_line_no: (r.max_payment, r.min_order_line_no) for r in lines.order_running_extremes(spark, base).collect()}
    assert all(ext[k] == (want[k][1], want[k][2]) for k in want)
    plat = models.running(e, "platform", ["emit_line_no", "order_line_no"], "payment")
    got_p = {r.order_line_no: r.platform_total for r in lines.platform_running_total(spark, base).collect()}
    assert all(abs(got_p[k] - plat[k][0]) < 1e-6 for k in plat)


def test_platform_enrich(spark, base):
    o = [r.asDict() for r in lines.order_lines_ingest(spark, base).collect()]
    # The dimension's file order breaks ties on equal update times.
    p = [r.asDict() for r in spark.read.parquet(f"{base}/platforms.parquet").collect()]
    want = models.platform_enrich(o, p)
    got = {r.line_no: (r.type, us(r.emit_ts)) for r in lines.platform_type_enrich(spark, base).collect()}
    assert got == want
    expired = {r.line_no for r in lines.platform_type_expired(spark, base).collect()}
    assert expired == {r["line_no"] for r in o} - set(want)


def test_order_log_json_round_trip(spark, base):
    log = topics.order_log_ingest(spark, base)
    pub = topics.order_log_json_publish(spark, base)
    back = pub.select("kafka_partition", "kafka_offset", F.from_json("value", "user_id string, order_amount double, log_ts string").alias("v"))
    back = back.select("kafka_partition", "kafka_offset", "v.user_id", "v.order_amount",
                       F.to_timestamp("v.log_ts", "yyyy-MM-dd HH:mm:ss.SSS").alias("log_ts"))
    cols = ["kafka_partition", "kafka_offset", "user_id", "order_amount", "log_ts"]
    assert back.exceptAll(log.select(*cols)).count() == 0 and log.select(*cols).exceptAll(back).count() == 0


def test_replication_records_parse_back(spark, base):
    recs = express.express_replication(spark, base)
    log = express.express_snapshot_then_changes(spark, base)
    schema = ("before struct<pk_express_id bigint, data_id string, express_code bigint, express_name string, "
              "start_time string, end_time string, etl_datetime timestamp>, after struct<pk_express_id bigint, "
              "data_id string, express_code bigint, express_name string, start_time string, end_time string, "
              "etl_datetime timestamp>, op string")
    parsed = recs.select("pos", "seq", "op", F.from_json("value", schema).alias("v"))
    creates = parsed.where("op = 'c'").select("pos", "v.after.*")
    want = log.where(F.col("op").isin("r", "c", "u")).drop("op")
    assert creates.exceptAll(want.select(*creates.columns)).count() == 0
    assert want.select(*creates.columns).exceptAll(creates).count() == 0
    for r in recs.limit(50).collect():
        assert set(json.loads(r.value)) == {"before", "after", "op"}


def test_keyed_scan_round_trip(spark, sf01):
    report = orders.area_sales_report(spark, sf01).where("province IS NOT NULL AND city IS NOT NULL")
    want = report.select("rowkey", F.col("cus_qty").cast("string").alias("cus_qty"), "province", "city")
    got = orders.keyed_table_scan(spark, sf01)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_approx_buyers_within_tolerance(spark, base):
    est = orders.approx_area_buyers(spark, base).withColumnRenamed("province", "p").withColumnRenamed("city", "c")
    exact = orders.area_customers(spark, base)
    j = exact.join(est, exact.province.eqNullSafe(est.p) & exact.city.eqNullSafe(est.c), "full_outer")
    assert j.where("p IS NULL AND c IS NULL AND buyers_est IS NULL").count() == 0
    bad = j.where(F.abs(F.col("buyers_est") - F.col("cntn_cus_qty")) > F.greatest(F.lit(2.0), F.col("cntn_cus_qty") * 0.05))
    assert bad.count() == 0


def test_shop_sum_stream_restart(spark, odd):
    import os
    src = spark.read.parquet(os.path.join(odd, "json_records.parquet"))
    stage, live = tempfile.mkdtemp(prefix="json-stage-"), tempfile.mkdtemp(prefix="json-live-")
    for i in range(3):
        src.where(F.col("kafka_offset") % 3 == i).coalesce(1).write.parquet(f"{stage}/p{i}")
    def publish(i):
        f = [n for n in os.listdir(f"{stage}/p{i}") if n.endswith(".parquet")][0]
        os.link(f"{stage}/p{i}/{f}", f"{live}/json_records-{i}.parquet")
    root = tempfile.mkdtemp(prefix="shop-sum-")
    publish(0)
    stream_topics.upsert_shop_sum_stream(spark, live, root, max_files=1)
    publish(1); publish(2)
    out = stream_topics.upsert_shop_sum_stream(spark, live, root, max_files=1)
    want = topics.upsert_shop_status_sum(spark, odd)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_shop_sum_log_replays_to_the_present_sums(spark, odd):
    log = topics.shop_status_sum_log(spark, odd)
    last = log.groupBy("key").agg(F.max_by(F.struct("value"), F.struct("kafka_partition", "kafka_offset")).alias("last"))
    got = last.where("last.value IS NOT NULL").select(F.from_json("last.value", "shop_name string, pay_amt decimal(38,2)").alias("r"))
    want = topics.upsert_shop_status_sum(spark, odd)
    assert log.where("value IS NULL").count() > 0
    assert sorted(map(str, got.select("r.*").collect())) == sorted(map(str, want.collect()))
