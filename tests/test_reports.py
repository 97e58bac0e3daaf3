"""Node and benchmark reports against small results written by hand."""

import json

import pytest

from fleetlens.plans import benchmarks, nodes
from tests.helpers import norm, rows_of, ts, write_tables

PEER = "12D3KooWAlpha"


def at(clock: str):
    return ts(f"2026-01-01T{clock}+00:00")


def connection(number, peer, created, name):
    return (number, f"10.0.0.{number}:30333", peer, at(created), False, name, "Dev", "1.0", True, 1767225600000, "node")


def log(number, clock, conn, **payload):
    return (number, at(clock), json.dumps(payload), conn)


def profile(number, clock, conn, time, target="txpool", name="import"):
    return log(number, clock, conn, msg="tracing.profiling", target=target, name=name, time=time)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: one node with two connections, one connection without a node, one benchmark run."""
    missing = {"notConnectedPeers": {"a": {}, "b": {}}}
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("reports")),
        peer_connections=[connection(1, PEER, "00:00", "old"), connection(2, PEER, "01:00", "new"), connection(3, None, "02:00", "x")],
        node_logs=[
            log(1, "03:00", 1, msg="system.interval", peers=4, height=10, network_state=missing),
            log(2, "03:00", 1, msg="system.interval", peers=4, height=10, network_state=missing),
            log(3, "04:00", 2, msg="system.interval", peers=5),
            log(4, "04:00", 3, msg="system.interval", peers=9, height=99),
            profile(5, "05:00", 2, 1_000_000),
            profile(6, "05:10", 2, "3000000"),
            profile(7, "05:20", 1, 2_000_000),
            profile(8, "05:20", 2, 8_000_000, target="sync"),
            profile(9, "05:30", 2, 7_000_000),
            profile(10, "05:15", 3, 7_000_000),
        ],
        bench_runs=[(1, json.dumps({"node": {"peerId": PEER}}), at("05:00"))],
        bench_markers=[(1, 1, "load", "start", at("05:00")), (2, 1, "load", "end", at("05:30")), (3, 1, "open", "start", at("05:00"))],
    )


def test_search_gives_the_newest_logs_of_identified_nodes(spark, folder):
    found = nodes.search_logs(spark, folder, end=at("05:00"), limit=2)
    assert sorted(r["id"] for r in found.collect()) == [2, 3]
    found = nodes.search_logs_by_msg(spark, folder, start=at("03:00"), end=at("05:00"))
    assert [r["id"] for r in found.collect()] == [3]
    found = nodes.search_logs_by_target(spark, folder, end=at("05:30"))
    assert sorted(r["id"] for r in found.collect()) == [5, 6, 7]


def test_peer_counts_count_repeated_reports_once(spark, folder):
    found = nodes.peer_counts(spark, folder, end=at("06:00"))
    expected = [("10.0.0.1:30333", PEER, 1, norm(at("03:00")), 4, 2), ("10.0.0.2:30333", PEER, 2, norm(at("04:00")), 5, None)]
    assert rows_of(found) == expected


def test_overview_takes_the_newest_connection_and_each_newest_value(spark, folder):
    label = "new (12D3Ko...WAlpha)"
    assert rows_of(nodes.node_directory(spark, folder)) == [(PEER, label, "new", "Dev", True, norm(at("00:00")))]
    assert rows_of(nodes.node_overview(spark, folder)) == [(PEER, label, "Dev", True, 10, 5)]


def test_benchmark_timings_lie_strictly_inside_closed_steps(spark, folder):
    found = benchmarks.benchmark_timings(spark, folder)
    assert rows_of(found.select("start_id", "id", "target", "time_ms")) == [(1, 6, "txpool", 3.0), (1, 7, "txpool", 2.0), (1, 8, "sync", 8.0)]
    assert rows_of(benchmarks.benchmark_targets(spark, folder)) == [(1, "sync"), (1, "txpool")]


def test_benchmark_series_and_summary_follow_time(spark, folder):
    series = {r["span"]: [(norm(p["created_at"]), p["time_ms"]) for p in r["points"]] for r in benchmarks.benchmark_series(spark, folder).collect()}
    assert series == {"txpool::import": [(norm(at("05:10")), 3.0), (norm(at("05:20")), 2.0)], "sync::import": [(norm(at("05:20")), 8.0)]}
    summary = benchmarks.benchmark_span_summary(spark, folder)
    assert rows_of(summary) == [(1, 1, "sync::import", 1, 8.0, 8.0, 8.0, 8.0, 8.0), (1, 1, "txpool::import", 2, 2.0, 3.0, 2.5, 5.0, 2.0)]
