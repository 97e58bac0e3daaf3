"""Variant-typed jobs against plain-Python readings of the same payloads (odd tables)."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from fleetlens.plans import nodes, reputation, windows

NOW = dt.datetime(2026, 11, 4)


def naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def load(s):
    try:
        return json.loads(s)
    except ValueError:
        return None


def isint(x):
    return isinstance(x, int) and not isinstance(x, bool) and -(2**63) <= x < 2**63


@pytest.fixture(scope="module")
def odd(data_root):
    folder = f"{data_root}/odd"
    logs = pq.read_table(f"{folder}/node_logs.parquet").to_pylist()
    conns = {c["id"]: c for c in pq.read_table(f"{folder}/peer_connections.parquet").to_pylist()}
    rows = []
    for log in logs:
        d = load(log["logs"])
        c = conns.get(log["peer_connection_id"])
        if isinstance(d, dict) and c is not None:
            rows.append((log, d, c))
    return folder, rows


def test_profiling_samples(spark, odd):
    folder, rows = odd
    want = set()
    for log, d, c in rows:
        tg, nm, tm = d.get("target"), d.get("name"), d.get("time")
        if c["peer_id"] is None or d.get("msg") != "tracing.profiling":
            continue
        if isinstance(tg, str) and isinstance(nm, str) and isinstance(tm, str) and re.fullmatch(r"[+-]?[0-9]+", tm):
            if -(2**63) <= int(tm) < 2**63:
                want.add((log["id"], c["peer_id"], "tracing.profiling", naive(log["created_at"]), tg, nm, int(tm)))
    assert {tuple(r) for r in windows.profiling_samples(spark, folder).collect()} == want


def entry_fields(e):
    rep = e.get("reputation") if isinstance(e, dict) and isint(e.get("reputation")) else None
    con = e.get("connected") if isinstance(e, dict) and isinstance(e.get("connected"), bool) else None
    return rep, con


def peerset(d):
    s = d.get("state")
    if not isinstance(s, dict) or not isinstance(s.get("peerset"), dict):
        return None
    n = s["peerset"].get("nodes")
    return n if isinstance(n, dict) else None


def test_peerset_edges(spark, odd):
    folder, rows = odd
    want = set()
    for log, d, c in rows:
        if d.get("msg") == "system.network_state" and peerset(d) is not None:
            for k, e in peerset(d).items():
                want.add((log["id"], c["peer_id"], k, *entry_fields(e), naive(log["created_at"])))
    assert {tuple(r) for r in reputation.peerset_edges(spark, folder).collect()} == want


def test_reputation_latest(spark, odd):
    folder, rows = odd
    best = {}
    for log, d, c in rows:
        t = naive(log["created_at"])
        if d.get("msg") == "system.network_state" and t > NOW - dt.timedelta(hours=1):
            if c["peer_id"] not in best or (t, log["id"]) > best[c["peer_id"]][0]:
                best[c["peer_id"]] = ((t, log["id"]), d)
    want = set()
    for k, ((t, _), d) in best.items():
        n = peerset(d)
        if n:
            keys = sorted(n)
            fields = [entry_fields(n[x]) for x in keys]
            want.add((k, tuple(keys), tuple(f[0] for f in fields), tuple(f[1] for f in fields), t))
    got = {(r[0], tuple(r[1]), tuple(r[2]), tuple(r[3]), r[4]) for r in reputation.reputation_latest(spark, folder, now="2026-11-04 00:00:00").collect()}
    assert got == want


def test_node_status(spark, odd):
    folder, rows = odd

    def num(x):
        if isint(x):
            return x
        if isinstance(x, str) and re.fullmatch(r"[0-9]+", x) and int(x) < 2**63:
            return int(x)
        return None

    state = {}
    for log, d, c in rows:
        if c["peer_id"] is None or d.get("msg") != "system.interval":
            continue
        e = state.setdefault(c["peer_id"], {})
        t = naive(log["created_at"])
        for field in ("height", "peers"):
            v = num(d.get(field))
            if v is not None and (field not in e or (t, log["id"]) > e[field][0]):
                e[field] = ((t, log["id"]), v)
    want = set()
    for p, e in state.items():
        h, q = e.get("height"), e.get("peers")
        want.add((p, h and h[1], h and h[0][0], q and q[1], q and q[0][0]))
    assert {tuple(r) for r in nodes.node_status(spark, folder).collect()} == want
