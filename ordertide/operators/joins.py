"""Time- and order-aware joins.

* ``asof_join``: each fact gets the version in force at its time.
* ``window_pairs``: all pairs with the same key in the same tumbling window.
* ``latest_pairs``: each arrival pairs with the other side's newest row;
  early rows wait for the first partner; rows expire after a TTL.
* ``buffered_enrich``: each fact once, with the newest earlier update or else
  the first later one, within a TTL.
* ``stale_pair_filter``: drop joined rows whose timestamps go backwards
  relative to the last kept row of the same key.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.operators.sequence import neighbors, scan_by_key, time_block

DAY_US = 86_400_000_000


def _us(c: Column) -> Column:
    return F.unix_micros(c)


# ------------------------------------------------------------------ as-of
def validity_intervals(versions: DataFrame, key: list[str], ts: str, tiebreak: list[str]) -> DataFrame:
    """Versions as ``[_from, _until)`` intervals per key; among versions with
    the same time the one last in ``tiebreak`` order wins."""
    last_per_time = (versions.groupBy(*key, ts)
                     .agg(F.max_by(F.struct(*versions.columns), F.struct(*tiebreak)).alias("_r"))
                     .select("_r.*"))
    w = Window.partitionBy(*key).orderBy(ts)
    return (last_per_time.withColumn("_from", F.col(ts))
            .withColumn("_until", F.lead(ts).over(w)))


def asof_join(facts: DataFrame, versions: DataFrame, key: list[str], fact_ts: str, version_ts: str,
              tiebreak: list[str], values: list[str], bucket_s: int = 86_400) -> DataFrame:
    """Left join each fact to the version with the largest ``version_ts`` at
    or before ``fact_ts`` (inclusive) for the same key.

    Versions become validity intervals, so each fact matches at most one row.
    Both sides are cut into buckets of ``bucket_s`` seconds, an interval being
    repeated in every bucket it covers between the first and last fact, and
    joined on key and bucket: no fact is tested against a key's whole history.
    Spark broadcasts the intervals if their size in bytes allows it.
    """
    iv = validity_intervals(versions.where(F.col(version_ts).isNotNull()), key, version_ts, tiebreak).select(
        *[F.col(k).alias("_k_" + k) for k in key], "_from", "_until",
        *[F.col(v).alias("_v_" + v) for v in values])
    first, last = facts.agg(F.min(time_block(fact_ts, bucket_s)), F.max(time_block(fact_ts, bucket_s))).first()
    start = F.greatest(time_block("_from", bucket_s), F.lit(first).cast("bigint"))
    end = F.least(time_block("_until", bucket_s), F.lit(last).cast("bigint"))
    iv = iv.withColumn("_b", F.explode(F.when(start <= end, F.sequence(start, end))))
    same = [F.col(k) == F.col("_k_" + k) for k in key]
    in_range = (F.col("_from") <= F.col(fact_ts)) & (F.col("_until").isNull() | (F.col(fact_ts) < F.col("_until")))
    j = facts.withColumn("_bucket", time_block(fact_ts, bucket_s)).join(
        iv, [*same, F.col("_bucket") == F.col("_b"), in_range], "left")
    return j.select(*facts.columns, *[F.col("_v_" + v).alias(v) for v in values],
                    F.col("_from").alias("_version_ts"))


# ---------------------------------------------------------- window pairs
def window_pairs(left: DataFrame, right: DataFrame, key: list[str], ts: str, size: str) -> DataFrame:
    """Every (left, right) pair with equal key in the same tumbling window.

    ``left`` and ``right`` must not share column names except the key."""
    lw = left.withColumn("window_start", F.window(ts, size)["start"])
    rw = right.withColumn("window_start", F.window(ts, size)["start"]).drop(ts) if ts in right.columns else right
    return lw.join(rw, [*key, "window_start"])


# ---------------------------------------------------------- latest pairs
def latest_pairs(rows: DataFrame, key: list[str], block: Column, ttl_us: int = DAY_US) -> DataFrame:
    """Pairs of a two-sided arrival stream.

    ``rows`` has ``side`` ('L' or 'R'), ``line_no`` (unique, arrival order),
    ``ts`` (arrival time) and ``payload`` (a struct).  On an arrival x: if
    the other side has unexpired waiting rows, x pairs with each of them and
    the queue empties; otherwise, if the other side's newest row is unexpired,
    x pairs with it; otherwise x waits.  Rows expire ``ttl_us`` after arrival.

    A row waits exactly when the other side's newest earlier row is missing or
    expired; a waiting row is released by the first later arrival of the other
    side (if that comes within the TTL); any other arrival pairs with the
    other side's newest row unless it releases a queue.  Those three facts
    need only each row's nearest neighbours, found without per-key windows.
    Returns ``l_line_no, r_line_no, emit_line_no, l_payload, r_payload``.
    """
    me = F.struct("line_no", "ts", "payload")
    n = neighbors(rows, key, ["line_no"], block,
                  prev={"prev_l": (F.col("side") == "L", me), "prev_r": (F.col("side") == "R", me)},
                  nxt={"next_l": (F.col("side") == "L", me), "next_r": (F.col("side") == "R", me)})
    is_l = F.col("side") == "L"
    prev_other = F.when(is_l, F.col("prev_r")).otherwise(F.col("prev_l"))
    prev_same = F.when(is_l, F.col("prev_l")).otherwise(F.col("prev_r"))
    next_other = F.when(is_l, F.col("next_r")).otherwise(F.col("next_l"))
    t = _us(F.col("ts"))
    n = n.select(*key, "side", "line_no", "ts", "payload", prev_other.alias("po"),
                 prev_same.alias("ps"), next_other.alias("no"))
    waits = F.col("po").isNull() | (t - _us(F.col("po.ts")) >= ttl_us)
    # (a) a waiting row released by the next arrival of the other side
    released = waits & F.col("no").isNotNull() & (_us(F.col("no.ts")) - t < ttl_us)
    # (b) a non-waiting arrival that does not release a queue pairs with the
    #     newest other row.  (a) needs a waiting row and (b) a non-waiting
    #     one, so every row emits at most one pair and one pass suffices.
    p_after_same = F.col("ps").isNull() | (F.col("po.line_no") > F.col("ps.line_no"))
    p_waited = F.col("ps").isNull() | (_us(F.col("po.ts")) - _us(F.col("ps.ts")) >= ttl_us)
    latest = ~waits & ~(p_after_same & p_waited)
    me = F.struct("line_no", "ts", "payload")
    other = F.when(released, F.col("no")).when(latest, F.col("po"))
    emit = F.when(released, F.col("no.line_no")).when(latest, F.col("line_no"))
    both = n.select(*key, "side", me.alias("me"), other.alias("other"), emit.alias("emit_line_no")).where(
        F.col("other").isNotNull())
    l = F.when(F.col("side") == "L", F.col("me")).otherwise(F.col("other"))
    r = F.when(F.col("side") == "L", F.col("other")).otherwise(F.col("me"))
    return both.select(*key, l["line_no"].alias("l_line_no"), r["line_no"].alias("r_line_no"),
                       "emit_line_no", l["payload"].alias("l_payload"), r["payload"].alias("r_payload"))


# -------------------------------------------------------- buffered enrich
def buffered_enrich(rows: DataFrame, key: list[str], block: Column, ttl_us: int) -> DataFrame:
    """Each fact ('F' rows) once, with the newest earlier update ('U' rows)
    if it arrived less than ``ttl_us`` before, else the first later update
    arriving less than ``ttl_us`` after; facts with neither are not emitted.

    ``rows`` has ``side``, ``line_no``, ``ts`` and ``payload``.  Returns
    ``f_line_no, u_line_no, emit_line_no, emit_ts, f_payload, u_payload``.
    """
    me = F.struct("line_no", "ts", "payload")
    is_u = F.col("side") == "U"
    n = neighbors(rows, key, ["line_no"], block, prev={"pu": (is_u, me)}, nxt={"nu": (is_u, me)})
    t = _us(F.col("ts"))
    facts = n.where(F.col("side") == "F")
    back = F.col("pu").isNotNull() & (t - _us(F.col("pu.ts")) < ttl_us)
    fwd = F.col("nu").isNotNull() & (_us(F.col("nu.ts")) - t < ttl_us)
    partner = F.when(back, F.col("pu")).when(fwd, F.col("nu"))
    emit = F.when(back, F.struct("line_no", "ts")).when(fwd, F.struct(F.col("nu.line_no"), F.col("nu.ts")))
    out = facts.select(*key, F.col("line_no").alias("f_line_no"), partner.alias("u"), emit.alias("e"),
                       F.col("payload").alias("f_payload"))
    return out.where(F.col("u").isNotNull()).select(
        *key, "f_line_no", F.col("u.line_no").alias("u_line_no"),
        F.col("e.line_no").alias("emit_line_no"), F.col("e.ts").alias("emit_ts"),
        "f_payload", F.col("u.payload").alias("u_payload"))


# ------------------------------------------------ late-dimension enrich
def dimension_enrich(facts: DataFrame, dim: DataFrame, key: str, fact_ts: str, dim_ts: str,
                     tiebreak: list[str], values: list[str], retry_us: int, ttl_us: int):
    """Look up a changing dimension that may arrive after the facts.

    A fact at ``t`` whose key first appears at ``f`` is emitted at ``t`` when
    ``f <= t``, else at the first retry ``t + k * retry`` that reaches ``f``;
    it expires when that is ``ttl`` or more after ``t`` or the key never
    appears.  The value is the dimension's version in force at the emit time.
    Returns ``(emitted, expired)``.
    """
    first_seen = dim.groupBy(key).agg(F.min(dim_ts).alias("_first"))
    t = _us(F.col(fact_ts))
    f = _us(F.col("_first"))
    wait = F.when(f <= t, F.lit(0)).otherwise(F.ceil((f - t) / F.lit(retry_us)) * F.lit(retry_us))
    with_first = facts.join(first_seen, key, "left")
    emit_us = t + wait
    ok = F.col("_first").isNotNull() & (emit_us - t < ttl_us)
    staged = with_first.withColumn("emit_ts", F.timestamp_micros(emit_us.cast("bigint")))
    emitted = staged.where(ok).drop("_first")
    expired = staged.where(~ok | F.col("_first").isNull()).drop("_first", "emit_ts")
    enriched = asof_join(emitted, dim, [key], "emit_ts", dim_ts, tiebreak, values).drop("_version_ts")
    return enriched, expired


# ------------------------------------------------------ stale-pair filter
def stale_pair_filter(left: DataFrame, right: DataFrame, key: str, l_ts: str, r_ts: str,
                      ttl_us: int = DAY_US) -> DataFrame:
    """Kept rows of the unbounded join of ``left`` and ``right`` on ``key``.

    Joined rows are taken per key in arrival order of their later line (ties
    by the earlier line).  The first passes; a later one passes only when both
    its timestamps are at least those of the last kept row; the kept state
    lapses ``ttl_us`` after it was last set.

    The decision is sequential per key, so each key's lines (not its m x n
    joined rows) are scanned in order, generating only the kept pairs.  Within
    one arrival the kept partners are the other side's prefix-maximum records
    at or above the current threshold; records never decrease, so they are a
    suffix found by binary search, and a key with n lines costs O(n log n)
    plus its output.  Both inputs need ``line_no``, ``arrival_ts`` and the
    timestamp column; a null timestamp counts as 0.
    Returns ``(key, l_line_no, r_line_no)``.
    """
    l = left.select(F.col(key), F.lit("L").alias("side"), "line_no",
                    F.unix_micros("arrival_ts").alias("t"), F.coalesce(F.col(l_ts), F.lit(0)).cast("bigint").alias("v"))
    r = right.select(F.col(key), F.lit("R").alias("side"), "line_no",
                     F.unix_micros("arrival_ts").alias("t"), F.coalesce(F.col(r_ts), F.lit(0)).cast("bigint").alias("v"))

    def new_scan():
        # Per side: the lines whose value is at least every earlier value of
        # that side, in arrival order, and those values, which never decrease.
        lines = {"L": array("q"), "R": array("q")}
        tops = {"L": array("q"), "R": array("q")}
        kept = None  # (left value, right value, time it was set)

        def scan(rows):
            nonlocal kept
            if rows is None:
                return
            for k, side, line, t, v in zip(*[rows[c] for c in (key, "side", "line_no", "t", "v")]):
                other = "R" if side == "L" else "L"
                if kept is not None and t >= kept[2] + ttl_us:
                    kept = None
                start = 0
                if kept is not None:
                    mine, theirs = kept[:2] if side == "L" else kept[1::-1]
                    start = bisect_left(tops[other], theirs) if v >= mine else len(tops[other])
                if start < len(tops[other]):
                    best = tops[other][-1]
                    kept = (v, best, t) if side == "L" else (best, v, t)
                    for n in range(start, len(lines[other])):
                        yield (k, line, lines[other][n]) if side == "L" else (k, lines[other][n], line)
                if not tops[side] or v >= tops[side][-1]:
                    lines[side].append(line)
                    tops[side].append(v)

        return scan

    schema = f"{key} {dict(left.dtypes)[key]}, l_line_no bigint, r_line_no bigint"
    return scan_by_key(l.unionByName(r), key, ["line_no"], new_scan, schema)
