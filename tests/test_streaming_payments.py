"""The streaming payment windows equal the batch job across batches and a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from ordertide.plans import lines
from ordertide.streaming.payments import PaymentWindowJob, payment_window_stream


def test_payment_stream_matches_batch(spark, odd):
    src = spark.read.parquet(os.path.join(odd, "socket_lines.parquet"))
    qs = src.approxQuantile("line_no", [0.33, 0.66], 0.0)
    bounds = [None] + qs + [None]
    stage, live = tempfile.mkdtemp(prefix="pay-stage-"), tempfile.mkdtemp(prefix="pay-live-")
    for i in range(3):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("line_no") > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col("line_no") <= bounds[i + 1])
        src.where(cond).coalesce(1).write.parquet(f"{stage}/p{i}")

    def publish(i):
        f = [n for n in os.listdir(f"{stage}/p{i}") if n.endswith(".parquet")][0]
        os.link(f"{stage}/p{i}/{f}", f"{live}/socket_lines-{i}.parquet")
        os.utime(f"{live}/socket_lines-{i}.parquet", (1_000_000 + i, 1_000_000 + i))

    root = tempfile.mkdtemp(prefix="pay-stream-")
    publish(0)
    payment_window_stream(spark, live, root, max_files=1)
    publish(1); publish(2)
    got = payment_window_stream(spark, live, root, max_files=1)
    want = lines.payment_window_final_totals(spark, odd)
    key = ["id", "window_start"]
    g = {tuple(r[k] for k in key): r.payment_total for r in got.collect()}
    w = {tuple(r[k] for k in key): r.payment_total for r in want.collect()}
    assert g.keys() == w.keys() and all(abs(g[k] - w[k]) < 1e-6 for k in w)
    late = PaymentWindowJob(spark, root).late.read()
    assert {r.line_no for r in late.collect()} == {r.line_no for r in lines.payment_late_rows(spark, odd).collect()}
