"""Node listing, log search and node status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.payload import is_object, json_long, json_long_or_digits, json_text, may_contain, peer_label
from fleetlens.functions.time import EPOCH, ts_lit
from fleetlens.operators.logs import of_type, parsed, with_connection

CONNECTION_COLUMNS = [
    "id", "ip_addr", "peer_id", "created_at", "audit", "name", "chain", "version",
    "authority", "startup_time", "implementation",
]

PAGE_SIZE = 10_000


def _check_limit(limit: int) -> int:
    if not isinstance(limit, int) or limit < 1:
        raise ValueError("limit must be a positive integer")
    return limit


def list_nodes(connections: DataFrame) -> DataFrame:
    """Newest connection per peer id (greatest created_at, then id), all columns.

    Connections without a peer id collapse into one null-peer row, listed last.
    """
    latest = F.max(F.struct("created_at", "id", F.struct(*CONNECTION_COLUMNS).alias("row")))
    return (
        connections.groupBy("peer_id")
        .agg(latest["row"].alias("row"))
        .select("row.*")
        .orderBy(F.asc_nulls_last("peer_id"))
    )


def node_directory(connections: DataFrame) -> DataFrame:
    """Picker entries for identified nodes: label, name, chain, authority, start time."""
    nodes = list_nodes(connections.filter(F.col("peer_id").isNotNull()))
    return nodes.select(
        "peer_id",
        peer_label("name", "peer_id").alias("label"),
        "name",
        "chain",
        "authority",
        F.timestamp_millis("startup_time").alias("started_at"),
    )


def log_stats(logs: DataFrame, connections: DataFrame) -> DataFrame:
    """Per identified peer and message type, the number of stored logs.

    The count is over the msg value, so the group of logs without msg counts 0.
    """
    return (
        with_connection(parsed(logs).select("peer_connection_id", "msg"), connections)
        .groupBy("peer_id", F.col("msg").alias("log_type"))
        .agg(F.count("msg").alias("qty"))
    )


def search_logs(
    logs: DataFrame,
    connections: DataFrame,
    msg: str | None = None,
    target: str | None = None,
    start_time: str | dt.datetime = EPOCH,
    end_time: str | dt.datetime | None = None,
    limit: int = PAGE_SIZE,
    peer_id: str | None = None,
) -> DataFrame:
    """Each identified peer's newest logs strictly inside ``(start_time, end_time)``.

    ``target`` only applies together with ``msg``. At most ``limit`` rows per
    peer, newest first (ties by greater id). ``peer_id=None`` means all peers.
    """
    _check_limit(limit)
    if end_time is None:
        end_time = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    in_range = (F.col("created_at") > ts_lit(start_time)) & (F.col("created_at") < ts_lit(end_time))
    rows = logs.filter(in_range)
    if msg is None:
        rows = parsed(rows)
    elif target is None:
        rows = of_type(rows, msg)
    else:
        rows = of_type(rows.filter(may_contain("logs", target)), msg).filter(json_text("v", "$.target") == F.lit(target))
    conns = connections if peer_id is None else connections.filter(F.col("peer_id") == F.lit(peer_id))
    joined = with_connection(rows, conns, ["peer_id", "ip_addr"])
    order = Window.partitionBy("peer_id").orderBy(F.desc("created_at"), F.desc("id"))
    return (
        joined.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= limit)
        .select("id", "ip_addr", "peer_id", "msg", "created_at", "logs")
    )


def peer_counts(
    logs: DataFrame,
    connections: DataFrame,
    start_time: str | dt.datetime = EPOCH,
    end_time: str | dt.datetime | None = None,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Connected and not-connected peer counts from distinct interval reports.

    Reports equal in connection, time and payload (as JSON values) count once.
    """
    _check_limit(limit)
    if end_time is None:
        end_time = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    in_range = (F.col("created_at") > ts_lit(start_time)) & (F.col("created_at") < ts_lit(end_time))
    reports = (
        of_type(logs.filter(in_range), "system.interval")
        .withColumn("canonical", F.to_json("v"))
        .dropDuplicates(["peer_connection_id", "created_at", "canonical"])
    )
    path = "$.network_state.notConnectedPeers"
    not_connected = F.when(
        is_object("v", path), F.size(F.try_variant_get("v", path, "map<string,variant>"))
    )
    rows = with_connection(reports, connections, ["peer_id", "ip_addr"]).select(
        "ip_addr",
        "peer_id",
        F.col("peer_connection_id").alias("connection_id"),
        F.col("created_at").alias("ts"),
        json_long("v", "$.peers").alias("peers_connected"),
        not_connected.cast("bigint").alias("not_connected"),
    )
    order = Window.partitionBy("peer_id").orderBy("connection_id", "ts")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit).drop("rank")


def interval_fields(logs: DataFrame) -> DataFrame:
    """``system.interval`` logs with ``height`` and ``peers`` read as longs.

    A JSON integer or a string of decimal digits counts; anything else is null.
    """
    return of_type(logs, "system.interval").select(
        "id",
        "created_at",
        "peer_connection_id",
        json_long_or_digits("v", "$.height").alias("height"),
        json_long_or_digits("v", "$.peers").alias("peers"),
    )


def _latest_present(field: str):
    pick = F.when(F.col(field).isNotNull(), F.struct("created_at", "id", F.col(field).alias("value")))
    return F.max(pick)


def node_status(logs: DataFrame, connections: DataFrame) -> DataFrame:
    """Latest height and latest peer count per identified peer.

    Each comes from the newest interval report that carries it, so the two may
    come from different reports.
    """
    reports = with_connection(interval_fields(logs), connections)
    return (
        reports.groupBy("peer_id")
        .agg(_latest_present("height").alias("h"), _latest_present("peers").alias("p"))
        .select(
            "peer_id",
            F.col("h.value").alias("height"),
            F.col("h.created_at").alias("height_at"),
            F.col("p.value").alias("peers"),
            F.col("p.created_at").alias("peers_at"),
        )
    )


def node_overview(logs: DataFrame, connections: DataFrame) -> DataFrame:
    """One row per identified node: label, chain, authority, height and peers."""
    directory = node_directory(connections).select("peer_id", "label", "chain", "authority")
    status = node_status(logs, connections).select("peer_id", "height", "peers")
    return directory.join(status, "peer_id", "left")


def daily_log_counts(logs: DataFrame, connections: DataFrame) -> DataFrame:
    """Log rows, payload bytes and contributing connections per peer, UTC day and msg.

    Unidentified connections form one null-peer group.
    """
    rows = with_connection(parsed(logs), connections, identified_only=False)
    return (
        rows.groupBy("peer_id", F.to_date("created_at").alias("event_date"), "msg")
        .agg(
            F.count(F.lit(1)).alias("logs"),
            F.sum(F.octet_length("logs")).cast("bigint").alias("payload_bytes"),
            F.countDistinct("peer_connection_id").alias("connections"),
        )
    )
