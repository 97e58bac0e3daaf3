"""Jobs: node listing, log search and node status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.time import EPOCH
from fleetlens.operators import nodes as op
from fleetlens.plans.common import Tables


def list_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest connection per node, unidentified connections as one row."""
    return op.list_nodes(Tables(spark, tables_dir).peer_connections)


def node_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node picker entries."""
    return op.node_directory(Tables(spark, tables_dir).peer_connections)


def log_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored logs per node and message type."""
    t = Tables(spark, tables_dir)
    return op.log_stats(t.node_logs, t.peer_connections).select("peer_id", "log_type", "qty")


def search_logs(spark: SparkSession, tables_dir: str, *, start=EPOCH, end, limit: int = op.PAGE_SIZE) -> DataFrame:
    """Each node's newest logs in ``(start, end)``."""
    t = Tables(spark, tables_dir)
    return op.search_logs(t.node_logs, t.peer_connections, start_time=start, end_time=end, limit=limit)


def search_logs_by_msg(spark: SparkSession, tables_dir: str, msg: str = "system.interval", *, start=EPOCH, end,
                       limit: int = op.PAGE_SIZE) -> DataFrame:
    """Each node's newest logs of one message type."""
    t = Tables(spark, tables_dir)
    return op.search_logs(t.node_logs, t.peer_connections, msg=msg, start_time=start, end_time=end, limit=limit)


def search_logs_by_target(spark: SparkSession, tables_dir: str, msg: str = "tracing.profiling", target: str = "txpool",
                          *, start=EPOCH, end, limit: int = op.PAGE_SIZE) -> DataFrame:
    """Each node's newest profiling logs of one target."""
    t = Tables(spark, tables_dir)
    return op.search_logs(t.node_logs, t.peer_connections, msg=msg, target=target, start_time=start, end_time=end,
                          limit=limit)


def peer_counts(spark: SparkSession, tables_dir: str, *, start=EPOCH, end, limit: int = op.PAGE_SIZE) -> DataFrame:
    """Peer counts from distinct interval reports."""
    t = Tables(spark, tables_dir)
    return op.peer_counts(t.node_logs, t.peer_connections, start_time=start, end_time=end, limit=limit)


def node_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest height and peer count per node."""
    t = Tables(spark, tables_dir)
    return op.node_status(t.node_logs, t.peer_connections)


def node_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overview row per identified node."""
    t = Tables(spark, tables_dir)
    return op.node_overview(t.node_logs, t.peer_connections)


def daily_log_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log volume per node, day and message type."""
    t = Tables(spark, tables_dir)
    return op.daily_log_counts(t.node_logs, t.peer_connections)
