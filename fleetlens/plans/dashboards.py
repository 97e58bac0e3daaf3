"""Jobs: dashboard series, pickers and legend statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import dashboards as op
from fleetlens.plans.common import Tables



def round_series(spark: SparkSession, tables_dir: str, *, ip_prefix: str, start,
                 end) -> DataFrame:
    """Voting rounds of matching nodes over a closed range."""
    t = Tables(spark, tables_dir)
    return op.round_series(t.node_logs, t.peer_connections, ip_prefix, start, end)


def peer_count_series(spark: SparkSession, tables_dir: str, *, ip_prefix: str, start,
                      end) -> DataFrame:
    """Peer counts of matching nodes over a closed range."""
    t = Tables(spark, tables_dir)
    return op.peer_count_series(t.node_logs, t.peer_connections, ip_prefix, start, end)


def node_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts of connections that logged anything."""
    t = Tables(spark, tables_dir)
    return op.node_hosts(t.node_logs, t.peer_connections)


def span_time_series(spark: SparkSession, tables_dir: str, target: str = "txpool", name: str = "author_block",
                     *, start, end) -> DataFrame:
    """One span's time in microseconds over a closed range."""
    return op.span_time_series(Tables(spark, tables_dir).node_logs, target, name, start, end)


def profiling_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct profiling targets."""
    return op.profiling_targets(Tables(spark, tables_dir).node_logs)


def profiling_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct profiled spans per target."""
    return op.profiling_spans(Tables(spark, tables_dir).node_logs)


def series_summary(spark: SparkSession, tables_dir: str, *, start, end) -> DataFrame:
    """Legend statistics of each connection's peer-count series."""
    t = Tables(spark, tables_dir)
    return op.peer_count_summary(t.node_logs, t.peer_connections, start, end)
