"""Peer reputation: how nodes rate the peers in their peer set.

A ``system.network_state`` payload carries ``state.peerset.nodes``, an object
mapping remote peer ids to ``{reputation, connected}``. Each snapshot is a row
of adjacency; expanding it gives weighted, directed edges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.payload import json_bool, json_long, json_string, peer_label
from fleetlens.functions.time import EPOCH, minus_seconds, ts_lit
from fleetlens.operators.logs import known_peers, of_type, with_connection
from fleetlens.operators.nodes import list_nodes

NETWORK_STATE = "system.network_state"
PEERSET = "$.state.peerset.nodes"


def _peerset(v: Column | str) -> Column:
    """The peer set object as ``map<string, variant>``, null when not an object."""
    col = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(col, PEERSET, "map<string,variant>")


def _entry_fields(value: Column) -> list[Column]:
    return [
        json_long(value, "$.reputation").alias("reputation"),
        json_bool(value, "$.connected").alias("connected"),
    ]


def snapshots(logs: DataFrame, connections: DataFrame, since=None) -> DataFrame:
    """Network-state logs with their reporter (the connection's peer id).

    Unidentified connections form one null reporter. ``since`` keeps only
    snapshots strictly newer than it.
    """
    rows = logs if since is None else logs.filter(F.col("created_at") > since)
    states = of_type(rows, NETWORK_STATE)
    return with_connection(states, connections, identified_only=False).withColumnRenamed(
        "peer_id", "reporting_peer"
    )


def latest_snapshots(logs: DataFrame, connections: DataFrame, now, max_age_s: float) -> DataFrame:
    """Per reporter, its newest snapshot newer than ``now - max_age_s`` (ties by id).

    Only the winning payload travels: the choice is a map-side combinable
    ``max`` over ``(created_at, id)``.
    """
    states = snapshots(logs, connections, since=minus_seconds(now, max_age_s))
    best = F.max(F.struct("created_at", "id", "logs"))
    return (
        states.groupBy("reporting_peer")
        .agg(best.alias("s"))
        .select("reporting_peer", F.col("s.id").alias("id"), F.col("s.created_at").alias("created_at"),
                F.col("s.logs").alias("logs"))
    )


def latest_network_state(logs: DataFrame, connections: DataFrame, now, max_age_s: float = 60) -> DataFrame:
    """Each reporter's newest snapshot id and time within the look-back."""
    return latest_snapshots(logs, connections, now, max_age_s).select("reporting_peer", "id", "created_at")


def expand_entries(df: DataFrame, payload: str = "logs") -> DataFrame:
    """One row per peer-set entry of each snapshot: ``remote_peer`` plus its fields."""
    entries = F.explode(F.map_entries(_peerset(F.try_parse_json(payload))))
    return (
        df.select("*", entries.alias("e"))
        .select("*", F.col("e.key").alias("remote_peer"), *_entry_fields(F.col("e.value")))
        .drop("e")
    )


def peerset_edges(logs: DataFrame, connections: DataFrame) -> DataFrame:
    """Every snapshot expanded to one edge per remote peer entry."""
    states = snapshots(logs, connections)
    entries = F.explode(F.map_entries(_peerset("v")))
    return states.select("id", "reporting_peer", F.col("created_at").alias("ts"), entries.alias("e")).select(
        "id",
        "reporting_peer",
        F.col("e.key").alias("remote_peer"),
        *_entry_fields(F.col("e.value")),
        "ts",
    )


def _aligned(entries: Column) -> list[Column]:
    """Split an array of (remote_peer, reputation, connected) into three arrays."""
    return [
        F.transform(entries, lambda e: e["remote_peer"]).alias("remote_peer"),
        F.transform(entries, lambda e: e["reputation"]).alias("reputation"),
        F.transform(entries, lambda e: e["connected"]).alias("connected"),
    ]


def reputation_latest(
    logs: DataFrame, connections: DataFrame, now, max_age_s: float = 60, limit: int = 100
) -> DataFrame:
    """Each reporter's latest snapshot as arrays aligned by remote peer.

    A reporter whose latest snapshot is empty is absent (no older fallback).
    The first ``limit`` reporters by id are kept, null reporter last.
    """
    latest = latest_snapshots(logs, connections, now, max_age_s)
    sorted_entries = F.array_sort(
        F.transform(
            F.map_entries(_peerset(F.try_parse_json("logs"))),
            lambda e: F.struct(
                e["key"].alias("remote_peer"),
                json_long(e["value"], "$.reputation").alias("reputation"),
                json_bool(e["value"], "$.connected").alias("connected"),
            ),
        )
    )
    return (
        latest.select("reporting_peer", sorted_entries.alias("entries"), F.col("created_at").alias("ts"))
        .filter(F.size("entries") > 0)
        .select("reporting_peer", *_aligned(F.col("entries")), "ts")
        .orderBy(F.asc_nulls_last("reporting_peer"))
        .limit(limit)
    )


def reputation_logged(
    logs: DataFrame, connections: DataFrame, now, max_age_s: float = 60, limit: int = 100
) -> DataFrame:
    """``reputation_latest`` keeping only remote peers that are known nodes."""
    latest = latest_snapshots(logs, connections, now, max_age_s)
    known = known_peers(connections).withColumnRenamed("peer_id", "remote_peer")
    edges = expand_entries(latest).join(known, "remote_peer", "left_semi")
    return (
        edges.groupBy("reporting_peer")
        .agg(
            F.array_sort(F.collect_list(F.struct("remote_peer", "reputation", "connected"))).alias("entries"),
            F.max("created_at").alias("ts"),
        )
        .select("reporting_peer", *_aligned(F.col("entries")), "ts")
        .orderBy(F.asc_nulls_last("reporting_peer"))
        .limit(limit)
    )


def reputation_history(
    logs: DataFrame,
    connections: DataFrame,
    start_time=EPOCH,
    end_time=None,
    limit: int = 1000,
    peer_id: str | None = None,
) -> DataFrame:
    """Scores other nodes gave each peer, one per reporter and time.

    Only the requested peer's own entry is read. Snapshots sharing reporter
    and time keep the highest log id. At most ``limit`` rows per peer ordered
    by reporter (null last) then time.
    """
    if end_time is None:
        end_time = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    rows = logs.filter((F.col("created_at") > ts_lit(start_time)) & (F.col("created_at") < ts_lit(end_time)))
    states = snapshots(rows, connections)
    entries = F.explode(F.map_entries(_peerset("v")))
    edges = (
        states.select("id", "reporting_peer", F.col("created_at").alias("ts"), entries.alias("e"))
        .filter(F.schema_of_variant(F.col("e.value")).startswith("OBJECT"))
        .select("id", "reporting_peer", "ts", F.col("e.key").alias("peer_id"), *_entry_fields(F.col("e.value")))
    )
    if peer_id is not None:
        edges = edges.filter(F.col("peer_id") == F.lit(peer_id))
    best = F.max(F.struct("id", "reputation", "connected"))
    per_time = edges.groupBy("peer_id", "reporting_peer", "ts").agg(best.alias("b")).select(
        "peer_id", "reporting_peer", "ts", F.col("b.reputation").alias("reputation"),
        F.col("b.connected").alias("connected"),
    )
    order = Window.partitionBy("peer_id").orderBy(F.asc_nulls_last("reporting_peer"), F.asc("ts"))
    return per_time.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit).drop("rank")


def reputation_series(logs: DataFrame, connections: DataFrame, now, minutes: float = 5) -> DataFrame:
    """Recent scores each known node receives from every other known node.

    The reporter is the snapshot's own ``state.peerId``. One time-ordered
    series of ``(ts, reputation)`` per (peer, reporter), labelled with the
    reporter's name from its newest connection.
    """
    states = of_type(logs.filter(F.col("created_at") > minus_seconds(now, minutes * 60)), NETWORK_STATE)
    known = known_peers(connections)
    entries = F.explode(F.map_entries(_peerset("v")))
    edges = (
        states.select("id", "created_at", json_string("v", "$.state.peerId").alias("reporter"), entries.alias("e"))
        .select("id", "created_at", "reporter", F.col("e.key").alias("peer_id"),
                json_long(F.col("e.value"), "$.reputation").alias("reputation"))
        .filter(F.col("peer_id") != F.col("reporter"))
        .join(known, "peer_id", "left_semi")
        .join(known.withColumnRenamed("peer_id", "reporter"), "reporter", "left_semi")
    )
    series = edges.groupBy("peer_id", "reporter").agg(
        F.array_sort(F.collect_list(F.struct("created_at", "id", "reputation"))).alias("raw")
    )
    names = list_nodes(connections.filter(F.col("peer_id").isNotNull())).select(
        F.col("peer_id").alias("reporter"), "name"
    )
    return series.join(names, "reporter", "left").select(
        "peer_id",
        "reporter",
        peer_label("name", "reporter").alias("label"),
        F.transform("raw", lambda p: F.struct(p["created_at"].alias("ts"), p["reputation"].alias("reputation"))).alias(
            "points"
        ),
    )


def reputation_received_summary(logs: DataFrame, connections: DataFrame, now, max_age_s: float = 60) -> DataFrame:
    """How the network currently rates each peer, from every reporter's latest snapshot."""
    edges = expand_entries(latest_snapshots(logs, connections, now, max_age_s))
    return edges.groupBy("remote_peer").agg(
        F.count(F.lit(1)).alias("reporters"),
        F.min("reputation").alias("min_reputation"),
        F.max("reputation").alias("max_reputation"),
        F.avg("reputation").cast("double").alias("avg_reputation"),
        F.count_if(F.col("connected")).alias("connected_by"),
    )


def approx_distinct_remote_peers(logs: DataFrame, connections: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct remote peers each reporter ever rated, with exact snapshot counts.

    Each snapshot contributes exactly one row at position 0 (or one null row
    when empty), so snapshots are counted in the same single aggregation.
    """
    states = snapshots(logs, connections)
    keys = F.posexplode_outer(F.map_keys(_peerset("v")))
    return (
        states.select("reporting_peer", keys.alias("pos", "remote_peer"))
        .groupBy("reporting_peer")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("remote_peer", precision)).cast("double").alias("remote_peers"),
            F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("snapshots"),
            F.count("remote_peer").alias("entries"),
        )
        .filter(F.col("entries") > 0)
        .drop("entries")
    )
