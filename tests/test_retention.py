"""Retention order, cutoff edge and idempotence on stored tables."""

import datetime as dt

from fleetlens.plans import maintenance
from tests.helpers import write_tables

NOW = dt.datetime(2024, 1, 10)
CUT = NOW - dt.timedelta(hours=3)


def tables(spark, folder):
    conns = [
        (1, "a:1", "P1", CUT, False, None, None, None, None, None, None),
        (2, "b:2", "P2", CUT, True, None, None, None, None, None, None),
        (3, "c:3", "P3", CUT, True, None, None, None, None, None, None),
        (4, "d:4", None, CUT, False, None, None, None, None, None, None),
    ]
    logs = [
        (10, CUT, "{}", 1),  # exactly at the cutoff: kept
        (11, CUT - dt.timedelta(microseconds=1), "{}", 1),  # just older: removed
        (12, CUT - dt.timedelta(days=5), "{}", 2),  # old audit log: kept
        (13, CUT - dt.timedelta(days=5), "{}", 4),  # old, connection left without logs
    ]
    return write_tables(spark, folder, peer_connections=conns, node_logs=logs)


def test_expire_and_purge(spark, scratch):
    folder = tables(spark, scratch)
    survivors = sorted(r["id"] for r in maintenance.expire_logs(spark, folder, now=NOW).collect())
    assert survivors == [10, 12]
    kept = {r["id"]: (r["logs_kept"], r["audit"]) for r in maintenance.retention_purge(spark, folder, now=NOW).collect()}
    assert kept == {1: (1, False), 2: (1, True)}
