"""History reports against plain-Python readings of the same tables."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from fleetlens.plans import history
from tests.helpers import rows_of

HOUR = dt.timedelta(hours=1)
NOW = dt.datetime(2026, 11, 4)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def stored(request, data_root):
    """Folder, connections by id, and logs as ``(id, created_at, payload or None, connection)``."""
    import pyarrow.parquet as pq

    folder = f"{data_root}/{request.param}"
    conns = {c["id"]: c for c in pq.read_table(f"{folder}/peer_connections.parquet").to_pylist()}
    logs = []
    for row in pq.read_table(f"{folder}/node_logs.parquet").to_pylist():
        try:
            payload = json.loads(row["logs"])
        except ValueError:
            payload = None
        at = row["created_at"].replace(tzinfo=None)
        logs.append((row["id"], at, payload if isinstance(payload, dict) else {}, conns.get(row["peer_connection_id"])))
    return folder, conns, logs


def whole(value):
    if isinstance(value, str) and value.isascii() and value.isdigit():
        value = int(value)
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def hour_of(at):
    return at.replace(minute=0, second=0, microsecond=0)


def test_node_silences(spark, stored):
    folder, _, logs = stored
    times = defaultdict(list)
    for _, at, _, conn in logs:
        if conn and conn["peer_id"] is not None:
            times[conn["peer_id"]].append(at)
    expected = []
    for peer, seen in times.items():
        seen.sort()
        expected += [(peer, a, b, (b - a) // dt.timedelta(seconds=1)) for a, b in zip(seen, seen[1:]) if b - a > HOUR]
        if NOW - seen[-1] > HOUR:
            expected.append((peer, seen[-1], None, (NOW - seen[-1]) // dt.timedelta(seconds=1)))
    assert expected and rows_of(history.node_silences(spark, folder, now=NOW)) == sorted(expected, key=repr)


def test_chain_sync_lag(spark, stored):
    folder, _, logs = stored
    reports = defaultdict(list)
    for i, at, payload, conn in logs:
        height = whole(payload.get("height"))
        if conn and None not in (conn["peer_id"], conn["chain"], height) and payload.get("msg") == "system.interval":
            reports[conn["chain"].strip(" ").lower()].append((at, i, conn["peer_id"], height))
    groups = defaultdict(list)
    for chain, rows in reports.items():
        for at, i, peer, height in rows:
            groups[chain, peer, hour_of(at)].append((at, i, max(r[3] for r in rows if r[0] <= at) - height))
    expected = [(*k, len(v), max(r[2] for r in v), max(v)[2]) for k, v in groups.items()]
    assert expected and rows_of(history.chain_sync_lag(spark, folder)) == sorted(expected, key=repr)


def test_node_timeline(spark, stored):
    folder, conns, logs = stored
    peer = min((i, c["peer_id"]) for i, c in conns.items() if c["peer_id"] is not None)[1]
    hours = defaultdict(lambda: ([], [], [], []))
    for _, at, payload, conn in logs:
        if conn and conn["peer_id"] == peer:
            sent, peers, heights, _ = hours[hour_of(at)]
            sent.append(conn["id"])
            if payload.get("msg") == "system.interval":
                peers += [whole(payload.get("peers"))] if whole(payload.get("peers")) is not None else []
                heights += [whole(payload.get("height"))] if whole(payload.get("height")) is not None else []
        elif conn and payload.get("msg") == "system.network_state":
            entry = payload
            for key in ("state", "peerset", "nodes", peer, "reputation"):
                entry = entry.get(key) if isinstance(entry, dict) else None
            if type(entry) is int:
                hours[hour_of(at)][3].append(entry)

    def mean(values):
        return round(sum(values) / len(values), 6) if values else None

    expected = [(h, len(s), len(set(s)), mean(p), max(t, default=None), len(r), mean(r)) for h, (s, p, t, r) in hours.items()]
    assert expected and rows_of(history.node_timeline(spark, folder)) == sorted(expected, key=repr)


def test_log_field_catalog(spark, stored):
    folder, _, logs = stored
    names = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    found = defaultdict(list)
    for _, at, payload, conn in logs:
        msg = payload.get("msg") if isinstance(payload.get("msg"), str) else None
        for field, value in payload.items():
            found[msg, field, names[type(value)]].append((at, conn and conn["peer_id"]))
    expected = [(*k, len(v), len({p for _, p in v} - {None}), min(v, key=lambda r: r[0])[0], max(v, key=lambda r: r[0])[0])
                for k, v in found.items()]
    assert rows_of(history.log_field_catalog(spark, folder)) == sorted(expected, key=repr)
    assert spark.sql("SELECT count(*) FROM node_logs JOIN peer_connections c ON c.id = peer_connection_id").first()[0] > 0
