"""Node status kept current while logs arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.logs import with_connection
from fleetlens.operators.nodes import _latest_present, interval_fields, node_directory
from fleetlens.plans.common import Tables
from fleetlens.session import run_dir
from fleetlens.sources.tables import stream_table
from fleetlens.streaming.sinks import run, snapshot, write_changed


def node_status_updates(logs_stream: DataFrame, connections: DataFrame) -> DataFrame:
    """Streaming aggregate of each peer's latest height and peer count (update mode).

    The state per peer is two ``(created_at, id, value)`` maxima, so a late
    row changes the result only if it is newer than what is held.
    """
    reports = with_connection(interval_fields(logs_stream), connections)
    return reports.groupBy("peer_id").agg(_latest_present("height").alias("h"), _latest_present("peers").alias("p")).select(
        "peer_id",
        F.col("h.value").alias("height"),
        F.col("h.created_at").alias("height_at"),
        F.col("p.value").alias("peers"),
        F.col("p.created_at").alias("peers_at"),
    )


STATUS_SCHEMA = "peer_id string, height long, height_at timestamp, peers long, peers_at timestamp"


def node_status_stream(spark: SparkSession, tables_dir: str, out: str | None = None,
                       checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the status stream over ``node_logs`` and return each peer's current row.

    ``out/changes`` receives, per micro-batch, only the peers whose row changed.
    """
    t = Tables(spark, tables_dir)
    out = out or run_dir(spark, "node-status")
    checkpoint = checkpoint or run_dir(spark, "node-status-checkpoint")
    updates = node_status_updates(stream_table(spark, tables_dir, "node_logs", max_files_per_trigger), t.peer_connections)
    run(updates, lambda df, bid: write_changed(df, out, bid, ["peer_id"]), checkpoint, output_mode="update")
    current = snapshot(spark, f"{out}/current")
    return spark.createDataFrame([], STATUS_SCHEMA) if current is None else current


def node_overview_stream(spark: SparkSession, tables_dir: str, out: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Overview of every identified node, kept current while ``node_logs`` arrives.

    ``out/changes`` receives, per micro-batch, the overview rows whose height or
    peer count changed. Nodes that sent no report yet are in the returned
    overview with nulls.
    """
    t = Tables(spark, tables_dir)
    out = out or run_dir(spark, "node-overview")
    checkpoint = checkpoint or run_dir(spark, "node-overview-checkpoint")
    nodes = node_directory(t.peer_connections).select("peer_id", "label", "chain", "authority")
    updates = node_status_updates(stream_table(spark, tables_dir, "node_logs", max_files_per_trigger), t.peer_connections)

    def emit(df: DataFrame, batch_id: int) -> None:
        write_changed(nodes.join(df.select("peer_id", "height", "peers"), "peer_id"), out, batch_id, ["peer_id"])

    run(updates, emit, checkpoint, output_mode="update")
    current = snapshot(spark, f"{out}/current")
    if current is None:
        current = spark.createDataFrame([], STATUS_SCHEMA)
    return nodes.join(current.select("peer_id", "height", "peers"), "peer_id", "left")
