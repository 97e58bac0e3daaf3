"""Dashboard series, picker lists and legend statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.payload import json_decimal_like, json_long_or_digits, json_text, may_contain
from fleetlens.functions.time import ts_lit
from fleetlens.operators.logs import of_type, parsed, with_connection


def _closed(start, end) -> Column:
    return F.col("created_at").between(ts_lit(start), ts_lit(end))


def metric_series(
    logs: DataFrame, connections: DataFrame, msg: str, field: str, ip_prefix: str, start, end, name: str
) -> DataFrame:
    """``(id, time, <name>)`` for ``msg`` logs of connections whose address starts with ``ip_prefix``.

    The prefix is plain text, so '10.0.0.1' also matches '10.0.0.12:30000'.
    The time range includes both ends. ``field`` is read as a JSON integer or
    a digit string.
    """
    conns = connections.filter(F.col("ip_addr").startswith(F.lit(ip_prefix)))
    rows = with_connection(of_type(logs.filter(_closed(start, end)), msg), conns, ["ip_addr"], identified_only=False)
    return rows.select(
        "id", F.col("created_at").alias("time"), json_long_or_digits("v", f"$.{field}").alias(name)
    ).orderBy("time", "id")


def round_series(logs: DataFrame, connections: DataFrame, ip_prefix: str, start, end) -> DataFrame:
    """Voting rounds announced by matching nodes, in time order."""
    return metric_series(
        logs, connections, "afg.announcing_blocks_to_voted_peers", "round", ip_prefix, start, end, "round"
    )


def peer_count_series(logs: DataFrame, connections: DataFrame, ip_prefix: str, start, end) -> DataFrame:
    """Connected-peer counts reported by matching nodes, in time order."""
    return metric_series(logs, connections, "system.interval", "peers", ip_prefix, start, end, "peer_count")


def node_hosts(logs: DataFrame, connections: DataFrame) -> DataFrame:
    """Distinct hosts (address up to the first ':') of connections that logged anything."""
    active = logs.select(F.col("peer_connection_id").alias("id")).distinct()
    return (
        connections.join(active, "id", "left_semi")
        .select(F.substring_index("ip_addr", ":", 1).alias("host"))
        .distinct()
    )


def span_time_series(logs: DataFrame, target: str, name: str, start, end) -> DataFrame:
    """One span's time in microseconds across all nodes and message types.

    ``value = time / 1000`` as ``decimal(28,6)``, rounded half away from zero.
    """
    rows = parsed(logs.filter(_closed(start, end)).filter(may_contain("logs", target)))
    rows = rows.filter((json_text("v", "$.target") == F.lit(target)) & (json_text("v", "$.name") == F.lit(name)))
    micros = json_decimal_like("v", "$.time", "decimal(38,12)") * F.lit(0.001).cast("decimal(4,3)")
    return rows.select(
        "id", F.col("created_at").alias("time"), F.round(micros, 6).cast("decimal(28,6)").alias("value")
    ).orderBy("time", "id")


def profiling_targets(logs: DataFrame) -> DataFrame:
    """Distinct targets of profiling logs, including null."""
    return of_type(logs, "tracing.profiling").select(json_text("v", "$.target").alias("target")).distinct()


def profiling_spans(logs: DataFrame, target: str | None = None) -> DataFrame:
    """Distinct (target, name) of profiling logs that have a target."""
    rows = of_type(logs, "tracing.profiling").select(
        json_text("v", "$.target").alias("target"), json_text("v", "$.name").alias("name")
    )
    rows = rows.filter(F.col("target").isNotNull())
    if target is not None:
        rows = rows.filter(F.col("target") == F.lit(target))
    return rows.distinct()


def series_summary(series: DataFrame, keys: list[str], value: str, order: list[str]) -> DataFrame:
    """Legend statistics per series: points, min, max, avg, total and current value.

    Null values are ignored; ``current`` is the value of the newest point by ``order``.
    """
    points = series.filter(F.col(value).isNotNull())
    return points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.avg(value).alias("avg"),
        F.sum(F.col(value).cast("decimal(38,0)")).try_cast("bigint").alias("total"),
        F.max(F.struct(*order, F.col(value).alias("v")))["v"].alias("current"),
    )


def peer_count_summary(logs: DataFrame, connections: DataFrame, start, end) -> DataFrame:
    """Legend statistics of each connection's peer-count series in a closed range."""
    reports = of_type(logs.filter(_closed(start, end)), "system.interval").select(
        F.col("peer_connection_id").alias("connection_id"),
        "created_at",
        "id",
        json_long_or_digits("v", "$.peers").alias("value"),
    )
    stats = series_summary(reports, ["connection_id"], "value", ["created_at", "id"])
    addrs = connections.select(F.col("id").alias("connection_id"), "ip_addr")
    return stats.join(addrs, "connection_id").select(
        "connection_id", "ip_addr", "points", "min", "max", "avg", "total", "current"
    )
