"""Keyed tables against a plain dictionary, batch by batch.  All rows are made up for the tests."""

import json
import os
import random

from ordertide.sinks.keyed_table import KeyedTable, matching, publish_rows, side_by_side


def held(df):
    return {(r.k, r.part): r.v for r in df.collect()}


def test_batches_equal_a_dictionary(spark, tmp_path):
    rng, model, states, changes = random.Random(7), {}, [], []
    table = KeyedTable(spark, str(tmp_path), "k string, part int, v long", ["k", "part"], ["k"], buckets=4)
    assert held(table.read()) == {}
    names = [None, "", "a", "b", "é"]
    for batch in range(18):
        keys = {(rng.choice(names), rng.choice([None, 1, 2])) for _ in range(rng.randrange(5))}
        changes.append([(*k, rng.randrange(99), rng.random() < 0.4) for k in keys])
        table.merge(spark.createDataFrame(changes[-1], "k string, part int, v long, _gone boolean"), batch)
        states.append(dict(model))
        for k, part, v, gone in changes[-1]:
            model.pop((k, part), None)
            if not gone:
                model[k, part] = v
    assert held(table.read()) == model
    assert [r for r in table._cover(0, 17)] == [(0, 15), (16, 16), (17, 17)]
    for batch in (1, 4, 6, 16, 17):
        assert held(table.read(before=batch)) == states[batch]
    some = spark.createDataFrame([("a",), (None,)], "k string")
    assert held(table.read(keys=some)) == {k: v for k, v in model.items() if k[0] in ("a", None)}
    # A replayed batch, also one that completes a larger run, changes nothing.
    for batch in (15, 17):
        table.merge(spark.createDataFrame(changes[batch], "k string, part int, v long, _gone boolean"), batch)
    assert held(table.read()) == model and held(table.read(before=16)) == states[16]


def test_an_update_writes_only_the_buckets_of_its_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k long, v string", ["k"], buckets=16)
    table.merge(spark.range(20_000).selectExpr("id AS k", "repeat('x', 50) AS v"), 0)
    table.merge(spark.range(3).selectExpr("id AS k", "'new' AS v"), 1)

    def files(run):
        return [os.path.join(d, f) for d, _, names in os.walk(f"{table.path}/run={run}") for f in names if f.endswith(".parquet")]

    assert len(files("0-0")) == 16 and len(files("1-1")) <= 3
    assert sum(map(os.path.getsize, files("1-1"))) < 5000
    assert table.read().where("v = 'new'").count() == 3 and table.read().count() == 20_000


def test_two_writers_fill_one_row_in_either_order(spark, tmp_path):
    sales = KeyedTable(spark, f"{tmp_path}/sales", "k string, total long", ["k"])
    visits = KeyedTable(spark, f"{tmp_path}/visits", "k string, visitors long, since string", ["k"])
    both = lambda: sorted(map(tuple, side_by_side(sales.read(), visits.read(), key=["k"]).collect()), key=str)
    visits.merge(spark.createDataFrame([("a", 3, None), (None, 4, "x")], "k string, visitors long, since string"), 0)
    assert both() == [("a", None, 3, None), (None, None, 4, "x")]
    sales.merge(spark.createDataFrame([("a", 10), ("b", None)], "k string, total long"), 0)
    assert both() == [("a", 10, 3, None), ("b", None, None, None), (None, None, 4, "x")]
    visits.merge(spark.createDataFrame([("a", None, None, True)], "k string, visitors long, since string, _gone boolean"), 1)
    assert both() == [("a", 10, None, None), ("b", None, None, None), (None, None, 4, "x")]


def test_a_refresh_stores_differences_and_its_log_replays_to_the_rows(spark, tmp_path):
    states = [[("a", 1, "x"), (None, 2, None), ("c", None, "y")], [("a", 1, "x"), ("c", 3, "y"), ("d", None, None)], [], [("a", 1, "x")]]
    wanted = [3, 3, 3, 1]
    for batch, (state, changed) in enumerate(zip(states, wanted)):
        rows = spark.createDataFrame(state, "k string, n long, v string")
        assert sorted(map(tuple, publish_rows(spark, rows, str(tmp_path), ["k"]).collect()), key=str) == sorted(state, key=str)
        assert spark.read.schema("key string, value string").parquet(f"{tmp_path}/log/batch={batch}").count() == changed
        replayed = {}
        for r in spark.read.parquet(f"{tmp_path}/log").orderBy("batch").collect():
            replayed[r.key] = r.value
        assert sorted((tuple(json.loads(v).values()) for v in replayed.values() if v), key=str) == sorted(state, key=str)


def test_null_keys_match(spark):
    rows = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "k string, v long")
    keys = spark.createDataFrame([(None,), ("a",)], "k string")
    assert matching(rows, keys, ["k"]).count() == 2 and matching(rows, keys, ["k"], "left_anti").first().v == 3
