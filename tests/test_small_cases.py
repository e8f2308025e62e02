"""Small hand-built cases with known answers.  All rows here are made up for
the tests; times are UTC."""

import datetime as dt
import json
from decimal import Decimal
import random
import tempfile

from pyspark.sql import functions as F

from ordertide.functions.calendar import day_range, elapsed, shift
from ordertide.operators.changes import group_sum_changes
from ordertide.operators.joins import stale_pair_filter
from ordertide.plans import lines, orders, rates, topics

T0 = dt.datetime(2021, 4, 21, 10, 0, 0)


def folder_with(spark, **tables):
    """Write each (rows, ddl) pair as ``<name>.parquet`` in a fresh folder."""
    d = tempfile.mkdtemp(prefix="cases-")
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{d}/{name}.parquet")
    return d


SOCKET = "line_no bigint, channel string, arrival_ts timestamp, line string"


def socket(spark, rows):
    return folder_with(spark, socket_lines=(rows, SOCKET))


def test_asof_rates_stated_case(spark):
    day = lambda n: dt.datetime(2015, 1, n)
    D = Decimal
    rates_rows = [(1, "RMB", D(114), day(1)), (2, "RMB", D(115), day(3)), (3, "RMB", D(116), day(19)),
                  (4, "Euro", D(119), day(3)), (5, "USD", D(99), day(3)), (6, "USD", D(100), day(3)),
                  (7, "Euro", D(118), day(3))]
    order_rows = [("1", D(29), "RMB", day(2)), ("2", D(19), "RMB", day(3)), ("3", D(33), "RMB", day(11)),
                  ("4", D(55), "RMB", day(21)), ("5", D(1), "USD", day(3)), ("6", D(1), "Euro", day(3)),
                  ("7", D(1), "USD", day(2)), ("8", D(1), None, day(5)), ("9", D(1), "rmb", day(5))]
    r = spark.createDataFrame(rates_rows, "line_no long, currency string, conversion_rate decimal(32,2), update_time timestamp")
    o = spark.createDataFrame(order_rows, "order_id string, price decimal(32,2), currency string, order_time timestamp")
    got = {x.order_id: x.conversion_rate for x in rates.converted_from(o, r).collect()}
    want = {"1": 114, "2": 115, "3": 115, "4": 116, "5": 100, "6": 118, "7": None, "8": None, "9": None}
    assert {k: (None if v is None else int(v)) for k, v in got.items()} == want


def test_latest_pair_stated_case(spark):
    rows = [(1, "order_status", T0, "7,s0,1,1"), (2, "order_status", T0 + dt.timedelta(seconds=1), "7,s1,1,2"),
            (3, "order", T0 + dt.timedelta(seconds=2), "7,50,JD,3"),
            (4, "order_status", T0 + dt.timedelta(seconds=3), "7,s3,1,4"),
            (5, "order", T0 + dt.timedelta(seconds=4), "7,100,JD,5")]
    got = {(r.pay_time, r.payment) for r in lines.order_status_latest_pairs(spark, socket(spark, rows)).collect()}
    assert got == {("s0", 50.0), ("s1", 50.0), ("s3", 50.0), ("s3", 100.0)}


def test_late_data_case(spark):
    pays = [(10, 2), (5, 5), (50, 10), (10, 4), (6, 11), (10, 6), (7, 12), (8, 4), (20, 15), (9, 3), (20, 22)]
    rows = [(i + 1, "payment", T0 + dt.timedelta(seconds=i),
             f"A,{p},{(T0 + dt.timedelta(seconds=s)).strftime('%Y-%m-%d %H:%M:%S')}") for i, (p, s) in enumerate(pays)]
    d = socket(spark, rows)
    fires = {(r.window_start.second, r.fire_no): r.payment_sum for r in lines.payment_window_lateness(spark, d).collect()}
    assert fires == {(0, 0): 15.0, (0, 1): 25.0, (0, 2): 35.0, (10, 0): 83.0, (20, 0): 20.0}
    assert {r.line_no for r in lines.payment_late_rows(spark, d).collect()} == {8, 10}


def test_stale_pair_case(spark):
    # Arrivals: order a=5 (1), status b=5 (2), status b=1 (3), order a=6 (4), status b=6 (5), order a=4 (6).
    # Pairs by (later line, earlier line) and the last kept pair:
    # (1,2)=(5,5) keep; (1,3)=(5,1) drop; (4,2)=(6,5) keep; (4,3)=(6,1) drop; (1,5)=(5,6) drop; (4,5)=(6,6) keep;
    # (6,2), (6,3), (6,5) all have a=4 < 6: drop.
    left = spark.createDataFrame([(1, 1, T0, 5), (1, 4, T0, 6), (1, 6, T0, 4)],
                                 "k int, line_no long, arrival_ts timestamp, t1 long")
    right = spark.createDataFrame([(1, 2, T0, 5), (1, 3, T0, 1), (1, 5, T0, 6)],
                                  "k int, line_no long, arrival_ts timestamp, t2 long")
    kept = {(r.l_line_no, r.r_line_no) for r in stale_pair_filter(left, right, "k", "t1", "t2").collect()}
    assert kept == {(1, 2), (4, 2), (4, 5)}
    # A day later the kept state has lapsed: the next pair passes as a first.
    late = T0 + dt.timedelta(days=1)
    left2 = left.unionByName(spark.createDataFrame([(1, 7, late, 1)], left.schema))
    kept2 = {(r.l_line_no, r.r_line_no) for r in stale_pair_filter(left2, right, "k", "t1", "t2").collect()}
    assert (7, 2) in kept2 and (7, 3) not in kept2


def test_window_join_and_average(spark):
    rows = []
    for i, k in enumerate([1, 2, 3, 4, 4]):
        rows.append((2 * i + 1, "order", T0 + dt.timedelta(seconds=i), f"{k},1.0,JD,1"))
        rows.append((2 * i + 2, "order_status", T0 + dt.timedelta(seconds=i), f"{k},x,1,1"))
    for j, v in enumerate([10, 20, 5, 40]):
        rows.append((100 + j, "keyed_value", T0 + dt.timedelta(seconds=j), f"k,{v}"))
    d = socket(spark, rows)
    assert lines.order_status_window_join(spark, d).count() == 7
    assert [r.avg_value for r in lines.keyed_value_window_average(spark, d).collect()] == [18.75]


def test_countdown_case(spark):
    rows = [(i, "keyed_value", T0, f"k,{i}") for i in range(0, 1001)] + [(5000, "keyed_value", T0, "k,x"),
                                                                        (5001, "keyed_value", T0, "k")]
    out = lines.countdown_iteration(spark, socket(spark, rows))
    finals = sorted(r.final_value for r in out.collect())
    assert finals == [-1] + [0] * 1000
    assert out.agg(F.max("rounds")).first()[0] == 1000


def test_text_changelog_case(spark):
    rows = [(1, "user_score", T0, "INSERT|Alice|12"), (2, "user_score", T0, "INSERT|Bob|5"),
            (3, "user_score", T0, "DELETE|Alice|12"), (4, "user_score", T0, ""), (5, "user_score", T0, "UPSERT|Eve|1"),
            (6, "user_score", T0, "INSERT|Eve|x"), (7, "user_score", T0, "INSERT|Eve|1|extra"),
            (8, "user_score", T0, "DELETE|Zed|3")]
    d = socket(spark, rows)
    assert [(r.rowkey, r.score) for r in lines.user_score_changelog_sync(spark, d).collect()] == [("Bob", 5)]
    assert lines.changelog_text_ingest(spark, d).count() == 4


def test_dispatch_case(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    ev = [("A", 1, 0), ("A", 2, 1), ("B", 1, 2), ("B", 1, 3), ("C", 2, 4), ("D", 2, 200)]
    rows = [(i + 1, "dispatch", at(s), f"{k},2021-04-21 09:00:00,{st},1") for i, (k, st, s) in enumerate(ev)]
    d = socket(spark, rows)
    assert {(r.logistics_order_code, r.start_line_no) for r in lines.dispatch_ship_match(spark, d).collect()} == {("A", 1)}
    to = {(r.start_line_no, r.timeout_ts) for r in lines.dispatch_ship_timeouts(spark, d).collect()}
    assert to == {(3, at(12)), (4, at(13))}
    rem = lines.dispatch_reminders(spark, d).collect()
    events = {(r.logistics_order_code, r.line_no) for r in rem if r.kind == "event"}
    assert events == {("A", 1), ("A", 2), ("B", 3)}
    assert sorted(r.emit_ts for r in rem if r.kind == "reminder") == [at(62), at(122), at(182)]


def test_upsert_filter_sum_case(spark):
    seq = [(1, "Tmall", 3, 10), (1, "Tmall", 3, 20), (1, "Tmall", 4, 20), (2, "JD", 3, 20), (2, "JD", 3, 50),
           (3, "Tmall", 3, 20), (3, "Tmall", 3, 50)]
    rows = [("oms.upsert_order", 0, i, T0, json.dumps({"order_code": str(o)}),
             json.dumps({"order_code": str(o), "shop_name": s, "order_status": st, "pay_amt": a}))
            for i, (o, s, st, a) in enumerate(seq)]
    rows.append(("oms.upsert_order", 0, 99, T0, "not-json", "{}"))
    d = folder_with(spark, json_records=(rows, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, "
                                               "record_key string, record_value string"))
    got = {r.shop_name: float(r.pay_amt) for r in topics.upsert_shop_status_sum(spark, d).collect()}
    assert got == {"JD": 50.0, "Tmall": 50.0}
    ops = [r.op for r in topics.upsert_log_ingest(spark, d).orderBy("kafka_offset", F.col("op").desc()).collect()]
    assert ops == ["+I", "-U", "+U", "-U", "+U", "+I", "-U", "+U", "+I", "-U", "+U"]
    assert topics.upsert_rejects(spark, d).count() == 1


def _canal(table, type_, data, old=None, **extra):
    m = {"data": data, "old": old, "type": type_, "table": table, "isDdl": False, "es": 1000, "ts": 1000}
    m.update(extra)
    return json.dumps(m)


def test_change_messages_case(spark):
    o = lambda code, status, amt, **kw: dict({"order_code": code, "shop_code": "S1", "buyer_nick": "x",
                                              "province": "P", "city": "C", "order_type": "1",
                                              "order_status": status, "order_pay_amt": amt,
                                              "order_received_amt": amt}, **kw)
    msgs = [
        _canal("ec_oms_order", "INSERT", [o("o1", "5", "12.50"), o("o2", "5", "12.12")]),
        _canal("ec_oms_order", "UPDATE", [o("o1", "5", "12.50", buyer_nick="y")], old=[{"buyer_nick": None}]),
        _canal("ec_oms_order", "INSERT", [o("o3", "5", None)]),
        '{"data": [{"order_code": "o9"', 
        json.dumps({"data": None, "type": "ALTER", "isDdl": True, "table": "ec_oms_order"}),
        _canal("ec_oms_order", "DELETE", [o("o2", "5", "12.12")]),
    ]
    rows = [("oms.order", 0, i, T0, None, m) for i, m in enumerate(msgs)]
    rows.append(("oms.order", 0, 10, T0, None, msgs[0]))  # a redelivery of the first insert
    d = folder_with(spark, canal_messages=(rows, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, "
                                                 "msg_key string, payload string"))
    ch = orders.canal_order_ingest(spark, d)
    upd = {r.op: r.buyer_nick for r in ch.where("kafka_offset = 1").collect()}
    assert upd == {"-U": None, "+U": "y"}
    cur = {r.order_code: r.buyer_nick for r in orders.order_current_rows(spark, d).collect()}
    assert cur == {"o1": "y", "o3": "x"}
    assert orders.canal_quarantine(spark, d).count() == 1
    parts = {(r.order_code, r.k) for r in orders.unnest_pay_amount_parts(spark, d).collect()}
    assert parts == {("o1", "12"), ("o1", "50")}


def test_calendar_cases(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 25), dt.datetime(2016, 3, 10)),
                                (dt.datetime(2016, 6, 1), dt.datetime(2016, 6, 29)),
                                (dt.datetime(2016, 1, 31), dt.datetime(2016, 1, 30))], "s timestamp, e timestamp")
    days = [len(r[0]) for r in df.select(day_range(F.col("s"), F.col("e"))).collect()]
    assert days == [46, 29, 0]
    inc = [r[0] for r in df.select(elapsed(F.col("s"), F.col("e"))["inclusive_days"]).collect()]
    assert inc[1] == 29
    shifted = df.select(shift(F.col("s"), "day", 5), shift(F.col("s"), "month", 1)).collect()
    assert shifted[0][0] == dt.datetime(2016, 1, 30) and shifted[2][1] == dt.datetime(2016, 2, 29)


def test_filter_then_upsert_case(spark):
    from ordertide.operators.routing import route, split_routes
    from ordertide.operators.user import map_batches
    from ordertide.sinks.serving import apply_upserts
    orders_df = spark.createDataFrame([(1, 10.0, "JD"), (2, 20.0, "Tmall"), (3, 30.0, "JD"), (4, 40.0, "JD"),
                                       (4, 50.0, "Tmall"), (5, 1.0, None)], "order_code int, payment double, platform string")
    routed = split_routes(route(orders_df, [(F.col("platform") == "JD", "jd", None)], "other"), ["jd", "other"])
    assert routed["other"].count() == 3
    jd = routed["jd"].select(F.col("order_code").cast("string").alias("rowkey"),
                             F.col("payment").cast("string").alias("payment"), F.lit(False).alias("_deleted"))
    table = spark.createDataFrame([("9", "1.0")], "rowkey string, payment string")
    table = apply_upserts(table, jd, ["rowkey"])
    table = apply_upserts(table, spark.createDataFrame([("9", None, True)], "rowkey string, payment string, _deleted boolean"),
                          ["rowkey"])
    assert sorted(map(tuple, table.collect())) == [("1", "10.0"), ("3", "30.0"), ("4", "40.0")]
    doubled = map_batches(orders_df, lambda b: b.assign(payment=b.payment * 2), orders_df.schema.simpleString()[7:-1])
    assert doubled.agg(F.sum("payment")).first()[0] == 302.0


def test_iterate_until_matches_closed_form(spark):
    from ordertide.operators.iterate import iterate_until
    df = spark.createDataFrame([(i, i) for i in range(-2, 26)], "id int, v long")
    out = iterate_until(df, lambda d: d.withColumn("v", F.col("v") - 1), lambda d: F.col("v") <= 0, 40, 7)
    got = {r.id: (r.v, r.rounds) for r in out.collect()}
    assert got == {i: ((i - 1, 1) if i <= 1 else (0, i)) for i in range(-2, 26)}


def test_csv_and_keyed_log(spark):
    from ordertide.sinks.topics import upsert_records
    from ordertide.sources.tables import read_csv
    d = tempfile.mkdtemp(prefix="csv-")
    with open(f"{d}/rates.csv", "w") as f:  # made-up rows for the test
        f.write("RMB,114,2015-01-01 00:00:00\nUSD,x,2015-01-03 00:00:00\n")
    rows = read_csv(spark, f"{d}/rates.csv", "currency string, rate decimal(32,2), update_time timestamp").collect()
    assert [(r.currency, r.rate) for r in rows] == [("RMB", Decimal(114)), ("USD", None)]
    ch = spark.createDataFrame([("a", 1, "+I"), ("a", 1, "-U"), ("a", 2, "+U"), ("a", 2, "-D")], "k string, v int, op string")
    log = [(r.key, r.value) for r in upsert_records(ch, ["k"], ["k", "v"]).collect()]
    assert log == [('{"k":"a"}', '{"k":"a","v":1}'), ('{"k":"a"}', '{"k":"a","v":2}'), ('{"k":"a"}', None)]


def test_overwrite_twice_keeps_exactly_the_input(spark, odd):
    from ordertide.plans import warehouse
    src = warehouse.warehouse_orders(spark, odd)
    target = tempfile.mkdtemp(prefix="overwrite-") + "/t"
    spark.createDataFrame([("x", 1.0, "old", "2000-01-01")], warehouse.SCHEMA).write.parquet(target)
    warehouse.overwrite_table(spark, src, target)
    again = warehouse.overwrite_table(spark, src, target)
    assert again.exceptAll(src).count() == 0 and src.exceptAll(again).count() == 0


def test_stale_pairs_random_against_model(spark):
    import random
    from tests import models
    rng = random.Random(7)
    left_rows, right_rows = [], []
    t = T0
    for line in range(1, 400):
        t = t + dt.timedelta(hours=rng.choice([0, 1, 3, 30]))  # some gaps exceed the one-day lapse
        k = rng.choice([1, 1, 1, 2, 3])
        v = rng.choice([None, 1, 2, 2, 3, 5, 5, 8])  # made-up values with many ties and nulls
        (left_rows if rng.random() < 0.55 else right_rows).append((k, line, t, v))
    left = spark.createDataFrame(left_rows, "order_code int, line_no long, arrival_ts timestamp, timestamp1 long")
    right = spark.createDataFrame(right_rows, "order_code int, line_no long, arrival_ts timestamp, timestamp2 long")
    got = {(r.order_code, r.l_line_no, r.r_line_no)
           for r in stale_pair_filter(left, right, "order_code", "timestamp1", "timestamp2").collect()}
    o = [dict(order_code=k, line_no=n, arrival_ts=a, timestamp1=v) for k, n, a, v in left_rows]
    s = [dict(order_code=k, line_no=n, arrival_ts=a, timestamp2=v) for k, n, a, v in right_rows]
    assert got == models.stale_pairs(o, s)


def test_latest_pairs_random_against_model(spark):
    import random
    from ordertide.operators.joins import latest_pairs
    from ordertide.operators.sequence import time_block
    from tests import models
    rng = random.Random(11)
    rows, o, s = [], [], []
    t = T0
    for line in range(1, 500):
        t = t + dt.timedelta(hours=rng.choice([0, 1, 5, 23, 30]))  # gaps around the one-day expiry
        k = rng.choice([1, 1, 2, 3])
        side = "L" if rng.random() < 0.5 else "R"
        rows.append((k, side, line, t))
        (o if side == "L" else s).append(dict(order_code=k, line_no=line, arrival_ts=t))
    df = spark.createDataFrame(rows, "order_code int, side string, line_no long, ts timestamp").withColumn(
        "payload", F.struct(F.col("line_no").alias("n")))
    got = {(r.order_code, r.l_line_no, r.r_line_no, r.emit_line_no)
           for r in latest_pairs(df, ["order_code"], time_block("ts", 7 * 3600)).collect()}
    assert got == models.latest_pairs(o, s)


def test_console_sinks(spark, capsys):
    from ordertide.sinks.console import console_stream, show_rows
    df = spark.createDataFrame([(2, "b"), (1, "a")], "k int, v string")
    show_rows(df, 5, ["k"])
    printed = [line.replace(" ", "") for line in capsys.readouterr().out.splitlines()]
    assert printed.index("|1|a|") < printed.index("|2|b|")
    stream = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    assert console_stream(stream, 3) is not None


def test_running_aggregates_hot_key_across_blocks(spark):
    import random
    from ordertide.operators.keyed import running_extremes, running_sum
    from ordertide.operators.sequence import time_block
    from tests import models
    rng = random.Random(5)
    rows, t = [], T0
    for n in range(1, 600):
        t = t + dt.timedelta(minutes=rng.choice([1, 7, 45, 130]))
        k = 1 if rng.random() < 0.6 else rng.choice([2, 3, 4])  # key 1 is hot and spans many hours
        rows.append((k, n, n, t, float(rng.choice([5, 5, 10, 20, 1, 1]))))
    df = spark.createDataFrame(rows, "order_code int, emit_line_no long, order_line_no long, emit_ts timestamp, "
                                     "payment double")
    block = time_block("emit_ts", 3600)
    sums = {r.order_line_no: r.s for r in running_sum(df, ["order_code"], ["emit_line_no", "order_line_no"],
                                                         "payment", "s", block).collect()}
    ext = {r.order_line_no: (r.mx, r.mn) for r in running_extremes(
        df, ["order_code"], ["emit_line_no", "order_line_no"], "payment", "order_line_no", "mx", "mn", block).collect()}
    want = models.running([dict(order_code=k, emit_line_no=e, order_line_no=o, payment=p) for k, e, o, _, p in rows],
                          "order_code", ["emit_line_no", "order_line_no"], "payment")
    assert all(abs(sums[k] - want[k][0]) < 1e-9 for k in want)
    assert all(ext[k] == (want[k][1], want[k][2]) for k in want)


def test_group_sum_changes_replay_to_the_sums_after_every_change(spark):
    rng, live, log = random.Random(3), {}, []
    states, sums = {}, lambda: {g: (sum(a for h, a in live.values() if h == g and a is not None)
                                    if any(a is not None for h, a in live.values() if h == g) else None)
                                for g in {h for h, _ in live.values()}}
    for pos in range(120):
        row, new = rng.randrange(8), (rng.choice(["a", "b", None]), rng.choice([None, 1, 2, 3]))
        old = live.pop(row, None)
        if old is not None:
            log.append((*old, "-D" if rng.random() < 0.4 else "-U", pos))
        if old is None or log[-1][2] == "-U":
            log.append((*new, "+I" if old is None else "+U", pos))
            live[row] = new
        states[pos] = sums()
    changes = spark.createDataFrame(log, "g string, amount int, op string, pos long").withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    found = group_sum_changes(changes, ["g"], "amount", ["pos"], F.floor(F.col("pos") / 10)).collect()
    held = {}
    for pos in range(120):
        for r in (r for r in found if r.pos == pos):
            assert (r.op == "+I") == (r.g not in held)
            held.pop(r.g, None) if r.op == "-D" else held.update({r.g: r.amount})
        assert held == states[pos]


def test_redeliveries_found_without_sorting_messages(spark):
    ddl = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key string, payload string"
    rows = [("t", 0, 1, T0, "k", "a"), ("t", 0, 2, T0, "k", "b"), ("t", 0, 2, T0, "k", "b"), ("t", 0, 3, T0, "k", "a"),
            ("t", 0, 4, T0, "k", "b"), ("t", 1, 3, T0, None, "a"), ("t", 1, 5, T0, "k", "{"), ("t", 1, 5, T0, "k", "{")]
    d = folder_with(spark, canal_messages=(rows, ddl))
    kept = orders.canal_redelivery_dedupe(spark, d)
    assert sorted((r.kafka_partition, r.kafka_offset, r.payload) for r in kept.collect()) == [
        (0, 1, "a"), (0, 2, "b"), (1, 3, "a"), (1, 5, "{")]
    # Messages stored once reach the result through a hash join; only copies are grouped whole.
    plan = kept._jdf.queryExecution().executedPlan().toString()
    once = plan[plan.index("Union"):plan.index("SortAggregate")]
    assert "ShuffledHashJoin" in once and "Sort [" not in once
