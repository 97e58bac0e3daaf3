"""Jobs: outages, sync lag, node timelines and the field catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import history as op
from fleetlens.plans.common import Tables


def node_silences(spark: SparkSession, tables_dir: str, *, now, threshold_s: int = 3600) -> DataFrame:
    """Outages: periods in which a node sent nothing over any connection."""
    t = Tables(spark, tables_dir)
    return op.node_silences(t.node_logs, t.peer_connections, now, threshold_s)


def chain_sync_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each node's height trails the best height known on its chain, by hour."""
    t = Tables(spark, tables_dir)
    return op.chain_sync_lag(t.node_logs, t.peer_connections)


def node_timeline(spark: SparkSession, tables_dir: str, peer_id: str | None = None) -> DataFrame:
    """One node's history by hour; without ``peer_id``, that of the identified connection with the lowest id."""
    t = Tables(spark, tables_dir)
    if peer_id is None:
        first = t.peer_connections.filter("peer_id IS NOT NULL").agg(op.F.min_by("peer_id", "id")).first()
        peer_id = first[0] or ""
    return op.node_timeline(t.node_logs, t.peer_connections, peer_id)


def log_field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make ``node_logs`` and ``peer_connections`` available to SQL by name, and list the payload fields."""
    t = Tables(spark, tables_dir)
    t.node_logs.createOrReplaceTempView("node_logs")
    t.peer_connections.createOrReplaceTempView("peer_connections")
    return op.log_field_catalog(spark.table("node_logs"), spark.table("peer_connections"))
