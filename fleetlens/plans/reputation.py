"""Jobs: peer reputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.time import EPOCH
from fleetlens.operators import graph
from fleetlens.operators import reputation as op
from fleetlens.operators.logs import known_peers
from fleetlens.plans.common import Tables

LOOK_BACK_S = 3600


def logged_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All node identities that ever connected."""
    return known_peers(Tables(spark, tables_dir).peer_connections)


def latest_network_state(spark: SparkSession, tables_dir: str, *, now, max_age_s: float = LOOK_BACK_S) -> DataFrame:
    """Newest network-state snapshot per reporter within the look-back."""
    t = Tables(spark, tables_dir)
    return op.latest_network_state(t.node_logs, t.peer_connections, now, max_age_s)


def peerset_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All snapshots expanded to reputation edges."""
    t = Tables(spark, tables_dir)
    return op.peerset_edges(t.node_logs, t.peer_connections)


def reputation_latest(spark: SparkSession, tables_dir: str, *, now, max_age_s: float = LOOK_BACK_S,
                      limit: int = 100) -> DataFrame:
    """How each node currently rates its peers."""
    t = Tables(spark, tables_dir)
    return op.reputation_latest(t.node_logs, t.peer_connections, now, max_age_s, limit)


def reputation_logged(spark: SparkSession, tables_dir: str, *, now, max_age_s: float = LOOK_BACK_S,
                      limit: int = 100) -> DataFrame:
    """Latest ratings restricted to known remote peers."""
    t = Tables(spark, tables_dir)
    return op.reputation_logged(t.node_logs, t.peer_connections, now, max_age_s, limit)


def reputation_history(spark: SparkSession, tables_dir: str, *, start=EPOCH, end, limit: int = 1000) -> DataFrame:
    """Score history of every rated peer."""
    t = Tables(spark, tables_dir)
    return op.reputation_history(t.node_logs, t.peer_connections, start, end, limit).select(
        "peer_id", "reporting_peer", "ts", "reputation", "connected"
    )


def reputation_series(spark: SparkSession, tables_dir: str, *, now, minutes: float = 60) -> DataFrame:
    """Recent labelled score series between known nodes."""
    t = Tables(spark, tables_dir)
    return op.reputation_series(t.node_logs, t.peer_connections, now, minutes)


def reputation_received_summary(spark: SparkSession, tables_dir: str, *, now,
                                max_age_s: float = LOOK_BACK_S) -> DataFrame:
    """How the network currently rates each peer."""
    t = Tables(spark, tables_dir)
    return op.reputation_received_summary(t.node_logs, t.peer_connections, now, max_age_s)


def peer_network_components(spark: SparkSession, tables_dir: str, *, now, max_age_s: float = LOOK_BACK_S) -> DataFrame:
    """Connected groups of the current peer graph."""
    t = Tables(spark, tables_dir)
    return graph.peer_network_components(t.node_logs, t.peer_connections, now, max_age_s)


def approx_distinct_remote_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct remote peers rated per reporter."""
    t = Tables(spark, tables_dir)
    return op.approx_distinct_remote_peers(t.node_logs, t.peer_connections)
