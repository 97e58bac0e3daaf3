"""How nodes fared over time: outages, sync lag, one node's timeline, and what payloads carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.payload import json_long, json_long_or_digits, json_string, may_contain, parse_payload
from fleetlens.functions.time import ts_lit
from fleetlens.operators.logs import of_type, with_connection
from fleetlens.operators.nodes import interval_fields

MINUTE_US = 60_000_000


def node_silences(logs: DataFrame, connections: DataFrame, now, threshold_s: int = 3600) -> DataFrame:
    """Periods of more than ``threshold_s`` in which a node sent nothing over any connection.

    A silence that still lasts at ``now`` has a null ``silent_until``. Two logs
    within one slot of ``threshold_s`` are never that far apart, so each slot is
    first reduced to its first and last log and only slots are put in order.
    """
    if threshold_s < 1:
        raise ValueError("threshold_s must be at least one second")
    slot = F.floor(F.unix_micros("created_at") / F.lit(threshold_s * 1_000_000))
    slots = with_connection(logs.select("created_at", "peer_connection_id"), connections).groupBy(
        "peer_id", slot.alias("slot")
    ).agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("silent_from"))
    following = F.lead("first_at").over(Window.partitionBy("peer_id").orderBy("slot"))
    gaps = slots.withColumn("silent_until", following)
    length = F.unix_micros(F.coalesce("silent_until", ts_lit(now))) - F.unix_micros("silent_from")
    return gaps.filter(length > threshold_s * 1_000_000).select(
        "peer_id", "silent_from", "silent_until", F.floor(length / 1_000_000).cast("bigint").alias("seconds")
    )


def chain_sync_lag(logs: DataFrame, connections: DataFrame) -> DataFrame:
    """Per chain, node and hour: reports, greatest lag and last lag behind the chain's best height so far.

    The best height up to a report is the greater of the best of all earlier
    minutes and the best so far within its own minute, so no task has to order
    all reports of a chain. A lag beyond 64 bits is null.
    """
    reports = with_connection(interval_fields(logs).filter("height IS NOT NULL"), connections, ["peer_id", "chain"])
    reports = reports.filter("chain IS NOT NULL").select(
        F.lower(F.trim("chain")).alias("chain"), "peer_id", "id", "created_at", "height",
        F.floor(F.unix_micros("created_at") / MINUTE_US).alias("minute"),
    )
    before = Window.partitionBy("chain").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = reports.groupBy("chain", "minute").agg(F.max("height").alias("top")).select(
        "chain", "minute", F.max("top").over(before).alias("earlier_best"))
    within = Window.partitionBy("chain", "minute").orderBy("created_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.greatest(F.max("height").over(within), "earlier_best")
    lags = reports.join(minutes, ["chain", "minute"]).withColumn("lag", F.try_subtract(best, F.col("height")))
    return lags.groupBy("chain", "peer_id", F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"), F.max("lag").alias("max_lag"),
        F.max(F.struct("created_at", "id", "lag"))["lag"].alias("last_lag"),
    )


def node_timeline(logs: DataFrame, connections: DataFrame, peer_id: str) -> DataFrame:
    """One node hour by hour: its logs, connections, peers and height, and the scores other nodes gave it."""
    own = connections.filter(F.col("peer_id") == F.lit(peer_id))
    others = connections.filter(~F.col("peer_id").eqNullSafe(F.lit(peer_id)))
    sent = with_connection(logs, own).withColumn("v", F.when(may_contain("logs", "system.interval"), parse_payload("logs")))
    is_report = json_string("v", "$.msg") == "system.interval"
    sent = sent.select(
        "created_at", "peer_connection_id",
        F.when(is_report, json_long_or_digits("v", "$.peers")).alias("peers"),
        F.when(is_report, json_long_or_digits("v", "$.height")).alias("height"),
        F.lit(None).cast("bigint").alias("score"),
    )
    states = of_type(logs.filter(may_contain("logs", peer_id)), "system.network_state")
    entry = F.try_variant_get("v", "$.state.peerset.nodes", "map<string,variant>")[F.lit(peer_id)]
    given = with_connection(states, others, identified_only=False).select("created_at", entry.alias("entry")).select(
        "created_at", F.lit(None).cast("bigint").alias("peer_connection_id"), F.lit(None).cast("bigint").alias("peers"),
        F.lit(None).cast("bigint").alias("height"), json_long("entry", "$.reputation").alias("score"),
    ).filter("score IS NOT NULL")
    return sent.unionByName(given).groupBy(F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count("peer_connection_id").alias("logs"), F.countDistinct("peer_connection_id").alias("connections"),
        F.avg("peers").alias("avg_peers"), F.max("height").alias("max_height"),
        F.count("score").alias("ratings"), F.avg("score").alias("avg_reputation"),
    )


def _json_type(value: Column) -> Column:
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (
        F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    )


def log_field_catalog(logs: DataFrame, connections: DataFrame) -> DataFrame:
    """Which top-level fields, with which JSON types, the payloads of each message type carry.

    Payloads are reduced to one row per field, type and node before nodes are
    counted, so a field that every payload has stays small.
    """
    v = parse_payload("logs")
    payloads = logs.select("created_at", "peer_connection_id", v.alias("v")).filter(F.schema_of_variant("v").startswith("OBJECT"))
    fields = payloads.select(
        "created_at", "peer_connection_id", json_string("v", "$.msg").alias("msg"),
        F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("field", "value"),
    ).groupBy("msg", "field", _json_type(F.col("value")).alias("type"), "peer_connection_id").agg(
        F.count(F.lit(1)).alias("logs"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    peers = connections.select(F.col("id").alias("peer_connection_id"), "peer_id")
    return fields.join(peers, "peer_connection_id", "left").groupBy("msg", "field", "type").agg(
        F.sum("logs").alias("logs"), F.countDistinct("peer_id").alias("nodes"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
