"""Shared steps over the log fact table and the connection dimension.

``node_logs`` holds no peer id: a log's node is found through its connection,
so an identity learned late also applies to the connection's earlier logs.
The connection table grows with the fleet, so it is joined by key and left to
adaptive execution, which broadcasts it only when the shuffled side proves
small and splits hot connections (one connection may hold a tenth of all
logs) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.payload import json_text, may_contain, parse_payload

LOG_COLUMNS = ["id", "created_at", "logs", "peer_connection_id"]


def parsed(logs: DataFrame, *needles: str) -> DataFrame:
    """Logs with the payload parsed once (``v``) and its top-level ``msg`` as text.

    ``needles`` are strings one of which every wanted payload must contain;
    rows without any are dropped before parsing (see ``may_contain``).
    """
    if needles:
        logs = logs.filter(may_contain("logs", *needles))
    v = parse_payload("logs")
    return logs.select(*LOG_COLUMNS, v.alias("v")).withColumn("msg", json_text("v", "$.msg"))


def of_type(logs: DataFrame, msg: str) -> DataFrame:
    """Parsed logs whose top-level msg equals ``msg`` exactly."""
    return parsed(logs, msg).filter(F.col("msg") == F.lit(msg))


def connection_columns(connections: DataFrame, columns: list[str], identified_only: bool) -> DataFrame:
    """Connection id as ``peer_connection_id`` plus ``columns``."""
    conns = connections
    if identified_only:
        conns = conns.filter(F.col("peer_id").isNotNull())
    return conns.select(F.col("id").alias("peer_connection_id"), *[F.col(c) for c in columns])


def with_connection(
    logs: DataFrame,
    connections: DataFrame,
    columns: list[str] | None = None,
    identified_only: bool = True,
) -> DataFrame:
    """Attach connection columns (default ``peer_id``) to each log.

    With ``identified_only`` logs of connections without a peer id are dropped.
    """
    cols = columns or ["peer_id"]
    return logs.join(connection_columns(connections, cols, identified_only), "peer_connection_id", "inner")


def known_peers(connections: DataFrame) -> DataFrame:
    """Distinct non-null peer ids, compared exactly."""
    return connections.select("peer_id").filter(F.col("peer_id").isNotNull()).distinct()


def newest(order: list[str | Column], value: Column) -> Column:
    """Aggregate: ``value`` of the row with the greatest ``order`` tuple.

    Built on ``max`` of a struct, which skips nulls and combines map-side, so
    a hot key never gathers its rows in one place.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.max(F.struct(*cols, value.alias("value")))["value"]
