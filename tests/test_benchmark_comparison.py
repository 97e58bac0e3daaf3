"""Benchmark runs compared with the run before them. All telemetry is made up."""

import datetime as dt
import json

from fleetlens.plans.benchmarks import benchmark_comparison
from tests.helpers import write_tables

DAY = dt.datetime(2024, 1, 1)


def at(minute):
    return DAY + dt.timedelta(minutes=minute)


def profile(number, minute, conn, time, name="import", **more):
    return (number, at(minute), json.dumps({"msg": "tracing.profiling", "target": "pool", "name": name, "time": time, **more}), conn)


def test_runs_are_compared_with_the_latest_earlier_one(spark, scratch):
    connections = [(i, "a:1", p, DAY, False, *[None] * 6) for i, p in ((1, "P1"), (2, "P1"), (3, "P2"))]
    setup = lambda peer: json.dumps({"node": {"peerId": peer}})
    # The run with the greatest id is the earliest.
    runs = [(1, setup("P1"), at(10)), (2, setup("P2"), at(20)), (3, setup("P1"), at(0)), (4, "{}", at(5))]
    markers = [
        (1, 1, "sync", "start", at(10)), (2, 1, "sync", "start", at(12)), (3, 1, "sync", "end", at(15)), (4, 1, "open", "start", at(10)),
        (5, 2, "sync", "begin", at(20)), (6, 2, "sync", "end", at(25)), (7, 3, "sync", "start", at(0)), (8, 3, "sync", "end", at(5)),
        (9, 2, "Sync", "start", at(20)), (10, 2, "Sync", "end", at(25)),
    ]
    logs = [
        profile(1, 1, 1, "0"), profile(2, 13, 1, "2000000"), profile(3, 14, 2, "4000000"), profile(4, 15, 1, "9"), profile(5, 13, 3, "9"),
        profile(6, 21, 3, "6000000"), profile(7, 22, 3, 7), profile(8, 22, 3, "5", name=None), profile(9, 22, 3, "1000000", name="seal"),
    ]
    folder = write_tables(spark, scratch, peer_connections=connections, bench_runs=runs, bench_markers=markers, node_logs=logs)
    got = {tuple(r) for r in benchmark_comparison(spark, folder).collect()}
    assert got == {
        (3, "sync", "pool", "import", 1, 0.0, None, None, None),
        (1, "sync", "pool", "import", 2, 3.0, 3, 0.0, None),
        (2, "sync", "pool", "import", 1, 6.0, 1, 3.0, 1.0),
        (2, "sync", "pool", "seal", 1, 1.0, None, None, None),
        (2, "Sync", "pool", "import", 1, 6.0, None, None, None),
        (2, "Sync", "pool", "seal", 1, 1.0, None, None, None),
    }
