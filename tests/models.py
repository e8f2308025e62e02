"""Row-by-row models of the sequential operators, written straight from their
definitions, used to check the parallel Spark implementations."""

from __future__ import annotations

from collections import defaultdict

DAY_US = 86_400_000_000


def us(ts) -> int:
    import calendar
    return calendar.timegm(ts.utctimetuple()) * 1_000_000 + ts.microsecond


def latest_pairs(orders, statuses, ttl=DAY_US):
    """orders/statuses: lists of dicts with order_code, line_no, arrival_ts."""
    ev = [("L", r) for r in orders] + [("R", r) for r in statuses]
    ev.sort(key=lambda e: e[1]["line_no"])
    st = defaultdict(lambda: {"qL": [], "qR": [], "L": None, "R": None})
    out = set()
    for side, r in ev:
        s = st[r["order_code"]]
        other = "R" if side == "L" else "L"
        t = us(r["arrival_ts"])
        q = [w for w in s["q" + other] if t < us(w["arrival_ts"]) + ttl]
        if q:
            for w in q:
                pair = (r, w) if side == "L" else (w, r)
                out.add((r["order_code"], pair[0]["line_no"], pair[1]["line_no"], r["line_no"]))
            s["q" + other] = []
        elif s[other] is not None and t < us(s[other]["arrival_ts"]) + ttl:
            w = s[other]
            pair = (r, w) if side == "L" else (w, r)
            out.add((r["order_code"], pair[0]["line_no"], pair[1]["line_no"], r["line_no"]))
        else:
            s["q" + side].append(r)
        s[side] = r
    return out


def buffered_enrich(orders, statuses, ttl):
    by = defaultdict(list)
    for r in statuses:
        by[r["order_code"]].append(r)
    out = set()
    for o in orders:
        t = us(o["arrival_ts"])
        ss = sorted(by[o["order_code"]], key=lambda r: r["line_no"])
        before = [s for s in ss if s["line_no"] < o["line_no"]]
        after = [s for s in ss if s["line_no"] > o["line_no"]]
        if before and t - us(before[-1]["arrival_ts"]) < ttl:
            out.add((o["line_no"], before[-1]["line_no"], o["line_no"]))
        elif after and us(after[0]["arrival_ts"]) - t < ttl:
            out.add((o["line_no"], after[0]["line_no"], after[0]["line_no"]))
    return out


def stale_pairs(orders, statuses, ttl=DAY_US):
    by_o, by_s = defaultdict(list), defaultdict(list)
    for r in orders:
        by_o[r["order_code"]].append(r)
    for r in statuses:
        by_s[r["order_code"]].append(r)
    kept = set()
    for k in set(by_o) & set(by_s):
        pairs = [(o, s) for o in by_o[k] for s in by_s[k]]
        pairs.sort(key=lambda p: (max(p[0]["line_no"], p[1]["line_no"]), min(p[0]["line_no"], p[1]["line_no"])))
        last = None
        for o, s in pairs:
            later = o if o["line_no"] > s["line_no"] else s
            t = us(later["arrival_ts"])
            a, b = o["timestamp1"] or 0, s["timestamp2"] or 0
            if last is not None and t >= last[2] + ttl:
                last = None
            if last is None or (a >= last[0] and b >= last[1]):
                kept.add((k, o["line_no"], s["line_no"]))
                last = (a, b, t)
    return kept


def ship_matches(events, within_us=10_000_000):
    by = defaultdict(list)
    for e in events:
        by[e["logistics_order_code"]].append(e)
    match, timeout = set(), set()
    for k, es in by.items():
        es.sort(key=lambda e: e["line_no"])
        for i, e in enumerate(es):
            if e["send_time"] != 1:
                continue
            end = next((x for x in es[i + 1:] if x["send_time"] != 1), None)
            if end is not None and us(end["arrival_ts"]) - us(e["arrival_ts"]) < within_us:
                match.add((e["line_no"], end["line_no"]))
            else:
                timeout.add(e["line_no"])
    return match, timeout


def reminders(events, every=60_000_000, expire=DAY_US):
    horizon = max(us(e["arrival_ts"]) for e in events)
    by = defaultdict(list)
    for e in events:
        by[e["logistics_order_code"]].append(e)
    out = set()
    for k, es in by.items():
        es.sort(key=lambda e: e["line_no"])
        store, timer = None, None
        items = [(us(e["arrival_ts"]), 0, e) for e in es]
        i = 0
        while True:
            nxt_t = items[i][0] if i < len(items) else None
            if timer is not None and timer <= horizon and (nxt_t is None or timer < nxt_t):
                if store is not None and timer >= store[2] + expire:
                    store = None
                if store is not None:
                    out.add((k, store[0], timer, "reminder"))
                    timer = timer + every
                else:
                    timer = None
                continue
            if i >= len(items):
                break
            t, _, e = items[i]
            i += 1
            if store is not None and t >= store[2] + expire:
                store, timer = None, None
            if e["send_time"] != 2:
                if store is None:
                    out.add((k, e["line_no"], t, "event"))
                    store = (e["line_no"], e["dispatch_time"], t)
                    timer = t + every
                elif e["dispatch_time"] != store[1]:
                    timer = None
            elif store is not None:
                out.add((k, e["line_no"], t, "event"))
                timer = None
    return out


def lateness(payments, size_us=10_000_000, lateness_us=2_000_000):
    ps = sorted(payments, key=lambda p: p["line_no"])
    mx = None
    late, fires, totals = set(), {}, defaultdict(float)
    on_sum, on_cnt, late_seq = defaultdict(float), defaultdict(int), defaultdict(list)
    for p in ps:
        t = us(p["paytime"])
        start = t - t % size_us
        end = start + size_us
        key = (p["id"], start)
        if mx is None or mx < end:
            on_sum[key] += p["payment"]
            on_cnt[key] += 1
            totals[key] += p["payment"]
        elif mx < end + lateness_us:
            late_seq[key].append(p["payment"])
            totals[key] += p["payment"]
        else:
            late.add(p["line_no"])
        mx = t if mx is None else max(mx, t)
    for key in set(on_cnt) | set(late_seq):
        n = 0
        s = on_sum.get(key, 0.0)
        if on_cnt.get(key, 0):
            fires[(key, 0)] = s
            n = 1
        for v in late_seq.get(key, []):
            s += v
            fires[(key, n)] = s
            n += 1
    return late, fires, dict(totals)


def running(rows, key, order, value):
    """Running sum, max and earliest argmin of ``value`` per key."""
    out = {}
    state = {}
    for r in sorted(rows, key=lambda r: tuple(r[o] for o in order)):
        k = r[key]
        s = state.setdefault(k, {"sum": 0.0, "max": None, "min": None})
        v = r[value]
        s["sum"] += float(v)
        s["max"] = v if s["max"] is None else max(s["max"], v)
        if s["min"] is None or v < s["min"][0]:
            s["min"] = (v, r["order_line_no"])
        out[r["order_line_no"]] = (s["sum"], s["max"], s["min"][1])
    return out


def platform_enrich(orders, platforms, retry_us=10_000_000, ttl_us=600_000_000):
    first = {}
    for i, p in enumerate(platforms):
        t = us(p["update_ts"])
        first[p["platform"]] = min(first.get(p["platform"], t), t)
    out = {}
    for o in orders:
        f = first.get(o["platform"])
        if f is None:
            continue
        t = us(o["arrival_ts"])
        emit = t if f <= t else t + retry_us * -(-(f - t) // retry_us)
        if emit - t >= ttl_us:
            continue
        versions = [(us(p["update_ts"]), i, p["type"]) for i, p in enumerate(platforms)
                    if p["platform"] == o["platform"] and us(p["update_ts"]) <= emit]
        out[o["line_no"]] = (max(versions)[2], emit)
    return out
