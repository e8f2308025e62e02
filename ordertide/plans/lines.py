"""Jobs over the socket text feeds (orders, statuses, dispatches, payments,
keyed values and a text changelog).

Per-key ordering is by ``line_no`` (arrival order); per-key lookups are cut
into blocks of ``BLOCK_SECONDS`` of arrival time so a hot key (one order
code can hold a large share of the lines) is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.operators import joins, keyed, patterns
from ordertide.operators.sequence import prefix_max_before, time_block
from ordertide.sinks.serving import refresh_table
from ordertide.sources import lines as L
from ordertide.sources.tables import read_table

BLOCK_SECONDS = 3600
MINUTE_US = 60_000_000
DAY_US = 86_400_000_000


def socket_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "socket_lines")


def _block(col: str = "arrival_ts"):
    return time_block(col, BLOCK_SECONDS)


# ----------------------------------------------------------- ingest jobs
def order_lines_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines parsed with lenient number rules (bad numbers become 0)."""
    return L.parse_orders(socket_lines(spark, base_dir))[0]


def status_lines_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-status lines parsed into typed rows."""
    return L.parse_statuses(socket_lines(spark, base_dir))[0]


def dispatch_lines_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistics dispatch lines parsed into typed events."""
    return L.parse_dispatches(socket_lines(spark, base_dir))[0]


def payment_lines_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment lines with trimmed fields and a strictly parsed event time."""
    return L.parse_payments(socket_lines(spark, base_dir))[0]


def line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected line of every parser, tagged with the feed."""
    sl = socket_lines(spark, base_dir)
    parts = [(n, p(sl)[1]) for n, p in [("order", L.parse_orders), ("order_status", L.parse_statuses),
                                         ("dispatch", L.parse_dispatches), ("payment", L.parse_payments),
                                         ("keyed_value", L.parse_keyed_values),
                                         ("user_score", L.parse_changelog_text)]]
    out = None
    for n, df in parts:
        df = df.withColumn("feed", F.lit(n))
        out = df if out is None else out.unionByName(df)
    return out


def changelog_text_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """INSERT/DELETE text changelog lines as +I/-D rows."""
    return L.parse_changelog_text(socket_lines(spark, base_dir))[0]


def user_score_changelog_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving table ``user_score_serving``, keyed by name, after applying the text changelog in order:
    a key's last change decides; a delete removes it whatever its score."""
    ch = changelog_text_ingest(spark, base_dir)
    last = keyed.latest_per_key(ch, ["name"], ["line_no"])
    rows = last.where(F.col("op") == "+I").select(F.col("name").alias("rowkey"), "name", "score")
    return refresh_table(spark, rows, "user_score_serving", ["rowkey"])


def pay_time_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mixed payment-time text cleaned into typed forms and a validity flag."""
    pay = L.channel(socket_lines(spark, base_dir), "payment").withColumn("_f", F.split(F.col("line"), ",", -1))
    pay = pay.where(F.size("_f") >= 3).withColumn("raw_text", F.trim(F.get(F.col("_f"), 2)))
    cols = L.normalize_times(F.col("raw_text"))
    return pay.select("line_no", "raw_text", *[c.alias(n) for n, c in cols.items()])


# ------------------------------------------------------------- windows
def keyed_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.parse_keyed_values(socket_lines(spark, base_dir))[0]


def keyed_value_window_average(spark: SparkSession, base_dir: str, size: str = "20 seconds") -> DataFrame:
    """Average value per key in tumbling windows of arrival time."""
    kv = keyed_values(spark, base_dir)
    g = kv.groupBy("key", F.window("arrival_ts", size).alias("w")).agg(F.avg("value").alias("avg_value"))
    return g.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "avg_value")


def keyed_value_window_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window averages with a printable label ``[start-end] : key``."""
    a = keyed_value_window_average(spark, base_dir)
    fmt = "yyyy-MM-dd HH:mm:ss"
    label = F.concat(F.lit("["), F.date_format("window_start", fmt), F.lit("-"),
                     F.date_format("window_end", fmt), F.lit("] : "), F.col("key"))
    return a.withColumn("label", label)


def countdown_iteration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feedback loop that subtracts one per round until a value is <= 0.

    Every value takes at least one round; values above 1 take ``v`` rounds and
    end at 0, others end at ``v - 1`` after one round.  The loop's fixed point
    is computed in closed form, so it costs one projection regardless of how
    many rounds it represents (see ``ordertide.operators.iterate`` for the
    general round-by-round operator).
    """
    kv = keyed_values(spark, base_dir).where(F.col("value_or_null").isNotNull())
    v = F.col("value_or_null")
    return kv.select("line_no", v.alias("start_value"),
                     F.when(v <= 1, v - 1).otherwise(F.lit(0).cast("bigint")).alias("final_value"),
                     F.when(v <= 1, F.lit(1).cast("bigint")).otherwise(v).alias("rounds"))


# --------------------------------------------------------- order joins
def _orders_statuses(spark, base_dir):
    sl = socket_lines(spark, base_dir)
    return L.parse_orders(sl)[0], L.parse_statuses(sl)[0]


def order_status_all_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order version joined with every status version of its code.

    A hot code yields m x n rows; adaptive execution splits the skewed join
    partition, so the hot key is spread over several tasks."""
    o, s = _orders_statuses(spark, base_dir)
    j = (o.select("order_code", F.col("line_no").alias("order_line_no"), "payment", "platform", "timestamp1")
         .join(s.select("order_code", F.col("line_no").alias("status_line_no"), "pay_time", "handle_type",
                        "timestamp2"), "order_code"))
    return j.select("order_code", "order_line_no", "status_line_no", "payment", "platform", "timestamp1",
                    "pay_time", "handle_type", "timestamp2")


def order_status_window_join(spark: SparkSession, base_dir: str, size: str = "60 seconds") -> DataFrame:
    """Order and status pairs of the same code in the same tumbling window."""
    o, s = _orders_statuses(spark, base_dir)
    ow = o.select("order_code", F.col("line_no").alias("order_line_no"), "payment", "platform", "arrival_ts")
    sw = s.select("order_code", F.col("line_no").alias("status_line_no"), "pay_time", "handle_type", "arrival_ts")
    j = joins.window_pairs(ow, sw, ["order_code"], "arrival_ts", size)
    return j.select("order_code", "order_line_no", "status_line_no", "window_start", "payment", "platform",
                    "pay_time", "handle_type")


def _two_sided(o: DataFrame, s: DataFrame, left_tag: str, right_tag: str) -> DataFrame:
    op = F.struct("payment", "platform", "timestamp1",
                  F.lit(None).cast("string").alias("pay_time"), F.lit(None).cast("int").alias("handle_type"),
                  F.lit(None).cast("bigint").alias("timestamp2"))
    sp = F.struct(F.lit(None).cast("float").alias("payment"), F.lit(None).cast("string").alias("platform"),
                  F.lit(None).cast("bigint").alias("timestamp1"), "pay_time", "handle_type", "timestamp2")
    return (o.select("order_code", F.lit(left_tag).alias("side"), "line_no", F.col("arrival_ts").alias("ts"),
                     op.alias("payload"))
            .unionByName(s.select("order_code", F.lit(right_tag).alias("side"), "line_no",
                                  F.col("arrival_ts").alias("ts"), sp.alias("payload"))))


def order_status_latest_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order or status arrival paired with the other side's newest row."""
    o, s = _orders_statuses(spark, base_dir)
    rows = _two_sided(o, s, "L", "R")
    p = joins.latest_pairs(rows, ["order_code"], time_block("ts", BLOCK_SECONDS), DAY_US)
    return p.select("order_code", F.col("l_line_no").alias("order_line_no"),
                    F.col("r_line_no").alias("status_line_no"), "emit_line_no",
                    F.col("l_payload.payment").alias("payment"), F.col("l_payload.platform").alias("platform"),
                    F.col("r_payload.pay_time").alias("pay_time"), F.col("r_payload.handle_type").alias("handle_type"))


def enriched_orders(spark: SparkSession, base_dir: str, ttl_us: int = 5 * MINUTE_US) -> DataFrame:
    """Order lines enriched once with a status (see ``order_detail_enrich``),
    keeping the emit time for downstream running totals."""
    o, s = _orders_statuses(spark, base_dir)
    rows = _two_sided(o, s, "F", "U")
    e = joins.buffered_enrich(rows, ["order_code"], time_block("ts", BLOCK_SECONDS), ttl_us)
    return e.select("order_code", F.col("f_line_no").alias("order_line_no"),
                    F.col("u_line_no").alias("status_line_no"), "emit_line_no", "emit_ts",
                    F.col("f_payload.payment").alias("payment"), F.col("f_payload.platform").alias("platform"),
                    F.col("u_payload.pay_time").alias("pay_time"), F.col("u_payload.handle_type").alias("handle_type"),
                    F.col("f_payload.timestamp1").alias("timestamp1"),
                    F.col("u_payload.timestamp2").alias("timestamp2"))


def order_detail_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order line once, with the newest earlier status or else the first
    later one, within five minutes."""
    return enriched_orders(spark, base_dir).drop("emit_ts")


def order_running_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running payment total per order code over the enriched stream."""
    e = enriched_orders(spark, base_dir)
    r = keyed.running_sum(e.withColumn("payment_d", F.col("payment").cast("double")), ["order_code"],
                          ["emit_line_no", "order_line_no"], "payment_d", "running_payment",
                          time_block("emit_ts", BLOCK_SECONDS))
    return r.select("order_code", "order_line_no", "running_payment")


def order_running_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum payment and the row of the running minimum per code."""
    e = enriched_orders(spark, base_dir)
    r = keyed.running_extremes(e, ["order_code"], ["emit_line_no", "order_line_no"], "payment", "order_line_no",
                               "max_payment", "min_order_line_no", time_block("emit_ts", BLOCK_SECONDS))
    return r.select("order_code", "order_line_no", "max_payment", "min_order_line_no")


def platform_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched payments folded into a running total per platform."""
    e = enriched_orders(spark, base_dir)
    r = keyed.running_sum(e.withColumn("payment_d", F.col("payment").cast("double")), ["platform"],
                          ["emit_line_no", "order_line_no"], "payment_d", "platform_total",
                          time_block("emit_ts", BLOCK_SECONDS))
    return r.select("platform", "order_line_no", "platform_total")


def order_latest_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest order line per code by its business timestamp."""
    o = order_lines_ingest(spark, base_dir).select("order_code", "line_no", "payment", "platform", "timestamp1")
    return keyed.latest_per_key(o, ["order_code"], ["timestamp1", "line_no"])


def kept_pairs(o: DataFrame, s: DataFrame) -> DataFrame:
    """Joined order and status lines that do not go back in time."""
    kept = joins.stale_pair_filter(o, s, "order_code", "timestamp1", "timestamp2", DAY_US)
    oc = o.select(F.col("line_no").alias("l_line_no"), "payment", "platform", "timestamp1")
    sc = s.select(F.col("line_no").alias("r_line_no"), "pay_time", "handle_type", "timestamp2")
    j = kept.join(oc, "l_line_no").join(sc, "r_line_no")
    return j.select("order_code", F.col("l_line_no").alias("order_line_no"),
                    F.col("r_line_no").alias("status_line_no"), "payment", "platform", "timestamp1",
                    "pay_time", "handle_type", "timestamp2")


def order_status_stale_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined order-status rows that do not go back in time."""
    return kept_pairs(*_orders_statuses(spark, base_dir))


def latest_kept_pairs(o: DataFrame, s: DataFrame) -> DataFrame:
    """Each order's kept pair with the latest pay time."""
    p = kept_pairs(o, s).withColumn(
        "_hi", F.greatest("order_line_no", "status_line_no")).withColumn(
        "_lo", F.least("order_line_no", "status_line_no"))
    return keyed.latest_per_key(p, ["order_code"], ["pay_time", "_hi", "_lo"])


def platform_latest_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment per platform over each order's latest kept pair."""
    latest = latest_kept_pairs(*_orders_statuses(spark, base_dir))
    return latest.groupBy("platform").agg(F.sum(F.col("payment").cast("double")).alias("payment"))


# Platforms routed to side outputs, and the one kept on the main output.
SIDE_ROUTES = [("Yanwei", "side_a", "Yanwei-tag"), ("Chenyan", "side_b", "Chenyan-tag"), ("Feiqi", "main", None)]


def platform_side_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines routed by platform; unmatched platforms are dropped."""
    from ordertide.operators.routing import route
    o = order_lines_ingest(spark, base_dir)
    rules = [(F.col("platform") == p, r, F.lit(tag) if tag else F.col("platform")) for p, r, tag in SIDE_ROUTES]
    routed = route(o, rules, None)
    return routed.select("line_no", "route", "order_code", "payment", "platform")


def platform_type_enrich(spark: SparkSession, base_dir: str, retry_s: int = 10, ttl_s: int = 600):
    """Platform type from a late-arriving dimension, retrying misses."""
    return platform_type_enrich_outputs(spark, base_dir, retry_s, ttl_s)[0]


def platform_type_expired(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose platform never arrived, or arrived ten minutes or
    more after them (the enrichment's second output)."""
    return platform_type_enrich_outputs(spark, base_dir)[1].select(
        "line_no", "order_code", "payment", "platform", "arrival_ts")


def platform_type_enrich_outputs(spark: SparkSession, base_dir: str, retry_s: int = 10, ttl_s: int = 600):
    o = order_lines_ingest(spark, base_dir).select("line_no", "order_code", "payment", "platform",
                                                    F.col("arrival_ts"))
    dim = read_table(spark, base_dir, "platforms").withColumn("_file_pos", F.monotonically_increasing_id())
    emitted, expired = joins.dimension_enrich(o, dim, "platform", "arrival_ts", "update_ts", ["_file_pos"],
                                              ["type"], retry_s * 1_000_000, ttl_s * 1_000_000)
    return emitted.select("line_no", "order_code", "payment", "platform", "type", "emit_ts"), expired


# ------------------------------------------------------------ dispatch
def _dispatch(spark, base_dir):
    return dispatch_lines_ingest(spark, base_dir).withColumn("ts", F.col("arrival_ts"))


def dispatch_shipped_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dispatch events split into shipped and not-shipped routes."""
    from ordertide.operators.routing import route
    d = dispatch_lines_ingest(spark, base_dir)
    r = route(d, [(F.col("send_time") == 2, "is_send", None)], "no_send")
    return r.select("line_no", "route", "logistics_order_code", "dispatch_time", "send_time", "num")


def _ship_matches(spark, base_dir, within_s=10):
    d = _dispatch(spark, base_dir)
    return patterns.followed_by(d, ["logistics_order_code"], _block("ts"), F.col("send_time") == 1,
                                F.col("send_time") != 1, within_s * 1_000_000)


def dispatch_ship_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unshipped events matched with the next shipped event within 10 s."""
    m = _ship_matches(spark, base_dir).where("matched")
    return m.select("logistics_order_code", F.col("line_no").alias("start_line_no"),
                    F.col("end.line_no").alias("end_line_no"), "dispatch_time",
                    (F.unix_millis(F.col("end.ts")) - F.unix_millis(F.col("ts"))).alias("gap_ms"))


def dispatch_ship_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unshipped events with no shipped event within 10 s."""
    m = _ship_matches(spark, base_dir).where(~F.col("matched"))
    return m.select("logistics_order_code", F.col("line_no").alias("start_line_no"), "dispatch_time",
                    (F.col("ts") + F.expr("interval 10 seconds")).alias("timeout_ts"))


def dispatch_reminders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open dispatches re-emitted every 60 s until shipped or rescheduled."""
    d = _dispatch(spark, base_dir).select("logistics_order_code", "line_no", "ts",
                                          (F.col("send_time") == 2).alias("shipped"),
                                          F.col("dispatch_time").alias("version"))
    horizon = d.agg(F.max("ts")).first()[0]
    return patterns.reminders(d, "logistics_order_code", MINUTE_US, DAY_US, horizon).select(
        "logistics_order_code", "line_no", "emit_ts", "kind")


# ------------------------------------------------------------ lateness
def classify_payments(p: DataFrame, size: str = "10 seconds", delay_s: int = 0, lateness_s: int = 2,
                      block_lines: int = 1_000_000, carry_max=None) -> DataFrame:
    """Payments with their event-time window and lateness class.

    ``wm`` is the largest paytime over all earlier lines (and ``carry_max``,
    the largest of earlier input not in ``p``) minus ``delay``; a row is on
    time when ``wm`` is before its window end, accepted late within
    ``lateness`` after it, dropped beyond.  The prefix maximum is computed per
    block of ``block_lines`` line numbers with a carry-in, so a busy minute is
    no larger a task than a quiet one.
    """
    p = prefix_max_before(p, ["line_no"], F.floor(F.col("line_no") / block_lines), "paytime", "_max_before")
    if carry_max is not None:
        p = p.withColumn("_max_before", F.greatest("_max_before", F.lit(carry_max).cast("timestamp")))
    wm = F.col("_max_before") - F.expr(f"interval {delay_s} seconds")
    w = F.window("paytime", size)
    p = p.withColumn("window_start", w["start"]).withColumn("window_end", w["end"])
    end = F.col("window_end")
    cls = (F.when(F.col("_max_before").isNull() | (wm < end), F.lit("on_time"))
           .when(wm < end + F.expr(f"interval {lateness_s} seconds"), F.lit("late_accepted"))
           .otherwise(F.lit("dropped")))
    return p.withColumn("lateness", cls).drop("_max_before")


def classified_payments(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    return classify_payments(payment_lines_ingest(spark, base_dir), **kw)


def payment_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment rows that came too late for their window."""
    c = classified_payments(spark, base_dir).where(F.col("lateness") == "dropped")
    return c.select("line_no", "id", "payment", "paytime", "window_start")


def payment_window_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every firing of the 10 s payment windows: one on-time firing with the
    on-time sum, then one re-firing per accepted late row.

    One pass over the classified rows, with windows over (id, window) only:
    the first on-time row of a window carries the on-time firing, each late
    row its own re-firing.
    """
    c = classified_payments(spark, base_dir).where(F.col("lateness") != "dropped")
    key = ["id", "window_start", "window_end"]
    on_time = F.col("lateness") == "on_time"
    whole = Window.partitionBy(*key)
    by_kind = Window.partitionBy(*key, "lateness").orderBy("line_no")
    on_sum = F.sum(F.when(on_time, F.col("payment"))).over(whole)
    has_on = F.max(on_time.cast("int")).over(whole)
    rank = F.row_number().over(by_kind)
    late_run = F.sum("payment").over(by_kind.rowsBetween(Window.unboundedPreceding, 0))
    staged = c.select(*key, on_time.alias("on"), on_sum.alias("on_sum"), has_on.alias("has_on"),
                      rank.alias("rk"), late_run.alias("late_run"))
    fires = (staged.where(~F.col("on") | (F.col("rk") == 1))
             .select(*key,
                     F.when(F.col("on"), F.lit(0)).otherwise(F.col("has_on") + F.col("rk") - 1).cast("int")
                     .alias("fire_no"),
                     F.when(F.col("on"), F.col("on_sum"))
                     .otherwise(F.coalesce(F.col("on_sum"), F.lit(0.0)) + F.col("late_run")).alias("payment_sum")))
    fmt = "yyyy-MM-dd HH:mm:ss.SSS"
    label = F.concat(F.lit("["), F.date_format("window_start", fmt), F.lit("-"),
                     F.date_format("window_end", fmt), F.lit(") : "), F.col("id"))
    return fires.withColumn("label", label)


def payment_window_final_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final payment total per key and window over counted rows."""
    c = classified_payments(spark, base_dir).where(F.col("lateness") != "dropped")
    return c.groupBy("id", "window_start", "window_end").agg(F.sum("payment").alias("payment_total"))
