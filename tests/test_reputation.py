"""Latest snapshots, history entries and connected components."""

import datetime as dt
import json

from fleetlens.operators.graph import connected_components
from fleetlens.operators.reputation import reputation_history, reputation_latest
from fleetlens.sources.tables import SCHEMAS

NOW = dt.datetime(2024, 1, 2)


def state(reporter, nodes):
    # Made-up network-state payload for the test.
    return json.dumps({"msg": "system.network_state", "state": {"peerId": reporter, "peerset": {"nodes": nodes}}})


def setup(spark, logs):
    conns = spark.createDataFrame(
        [(1, "a:1", "A", NOW, False, None, None, None, None, None, None),
         (2, "b:2", "B", NOW, False, None, None, None, None, None, None)], SCHEMAS["peer_connections"])
    rows = [(i, NOW - dt.timedelta(seconds=s), p, c) for i, (s, p, c) in enumerate(logs)]
    return spark.createDataFrame(rows, SCHEMAS["node_logs"]), conns


def test_empty_latest_snapshot_hides_reporter(spark):
    logs, conns = setup(spark, [
        (30, state("A", {"X": {"reputation": 5, "connected": True}}), 1),
        (10, state("A", {}), 1),
        (20, state("B", {"Z": {"reputation": "7", "connected": "yes"}, "Y": {"reputation": -2, "connected": False}}), 2),
    ])
    out = reputation_latest(logs, conns, NOW, 3600).collect()
    assert len(out) == 1
    row = out[0]
    assert (row["reporting_peer"], row["remote_peer"], row["reputation"], row["connected"]) == (
        "B", ["Y", "Z"], [-2, None], [False, None])


def test_history_reads_requested_peers_entry(spark):
    logs, conns = setup(spark, [
        (30, state("A", {"X": {"reputation": -5, "connected": True}, "Y": {"reputation": -900, "connected": False}}), 1),
    ])
    out = {r["peer_id"]: r["reputation"] for r in reputation_history(logs, conns, end_time=NOW).collect()}
    assert out == {"X": -5, "Y": -900}


def test_components(spark):
    vertices = spark.createDataFrame([(v,) for v in "abcdefg"], "id string")
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("f", "e")], "src string, dst string")
    got = {r["id"]: r["component"] for r in connected_components(vertices, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", "g": "g"}
