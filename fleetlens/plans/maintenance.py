"""Jobs: retention, orphan removal and storage accounting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.time import to_utc_text
from fleetlens.operators import maintenance as op
from fleetlens.plans.common import Tables
from fleetlens.plans.store import LOG_STORE_DDL, overwrite_partitions, read_log_store, staged_by_date, write_log_store
from fleetlens.session import configure, run_dir
from fleetlens.sources.tables import SCHEMAS, table_path


def expire_log_store(spark: SparkSession, store: str, connections: DataFrame, now,
                     hours: float = op.RETENTION_HOURS) -> list:
    """Expire old non-audit logs of the log store at ``store`` in place.

    Only dates up to the cutoff's date can hold expired rows; of those, only
    dates that actually lose rows are rewritten, from survivors staged first.
    Returns the rewritten dates.
    """
    configure(spark)
    cutoff = dt.datetime.fromisoformat(to_utc_text(now)) - dt.timedelta(hours=hours)
    logs = read_log_store(spark, store).filter(F.col("event_date") <= F.lit(cutoff.date()))
    expired = op.expired_logs(logs, connections, now, hours)
    dates = [r["event_date"] for r in expired.select("event_date").distinct().collect()]
    if dates:
        survivors = op.expire_logs(logs.filter(F.col("event_date").isin(dates)), connections, now, hours)
        with staged_by_date(spark, survivors, "expire-staging") as staged:
            overwrite_partitions(spark, store, LOG_STORE_DDL, staged, [d.isoformat() for d in dates])
    return dates


def expire_logs(spark: SparkSession, tables_dir: str, *, now, hours: float = op.RETENTION_HOURS) -> DataFrame:
    """Copy the logs into a date-partitioned store, expire it, return the survivors."""
    t = Tables(spark, tables_dir)
    store = run_dir(spark, "log-store")
    write_log_store(t.node_logs, store, mode="overwrite")
    expire_log_store(spark, store, t.peer_connections, now, hours)
    return read_log_store(spark, store).select("id", "peer_connection_id", "created_at")


def drop_orphan_connections(spark: SparkSession, tables_dir: str, out: str | None = None,
                            removed_out: str | None = None) -> DataFrame:
    """Write a connection snapshot without orphans and the removed ids; return the survivors."""
    t = Tables(spark, tables_dir)
    path = out or run_dir(spark, "connections")
    removed_path = removed_out or run_dir(spark, "removed-connections")
    op.drop_orphan_connections(t.peer_connections, t.node_logs).write.parquet(path)
    op.orphan_connections(t.peer_connections, t.node_logs).select("id").write.parquet(removed_path)
    return spark.read.schema(SCHEMAS["peer_connections"]).parquet(path).select("id", "peer_id", "audit", "created_at")


def retention_purge(spark: SparkSession, tables_dir: str, *, now, hours: float = op.RETENTION_HOURS) -> DataFrame:
    """Expire logs, then drop connections left without logs, rewriting both tables.

    The log store is rewritten first (only affected dates); the connection
    table is then written as a new snapshot from the surviving logs.
    """
    t = Tables(spark, tables_dir)
    store = run_dir(spark, "log-store")
    write_log_store(t.node_logs, store, mode="overwrite")
    expire_log_store(spark, store, t.peer_connections, now, hours)
    survivors = read_log_store(spark, store)
    conns_path = run_dir(spark, "connections")
    op.drop_orphan_connections(t.peer_connections, survivors).write.parquet(conns_path)
    conns = spark.read.schema(SCHEMAS["peer_connections"]).parquet(conns_path)
    return op.kept_per_connection(conns, survivors)


STORED_TABLES = [
    "peer_connections", "node_logs", "node_sessions", "node_frames",
    "bench_runs", "bench_markers", "feed_commands", "feed_cursors",
]


def table_sizes(spark: SparkSession, tables_dir: str, limit: int = 1000) -> DataFrame:
    """Storage used per stored table, largest first."""
    configure(spark)
    return op.table_sizes(spark, {n: table_path(tables_dir, n) for n in STORED_TABLES}, limit)
