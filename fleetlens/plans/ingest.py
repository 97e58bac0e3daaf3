"""Jobs: frames to stored logs and connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import ingest as op
from fleetlens.plans.common import Tables
from fleetlens.session import run_dir
from fleetlens.streaming.sinks import exists, write_batch

LOG_COLUMNS = ["connection_id", "seq", "created_at", "msg", "payload"]


def decode_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frame classified as ok, too_large or bad_json."""
    return op.decode_frames(Tables(spark, tables_dir).node_frames).select("connection_id", "seq", "bytes", "status")


def stamp_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded frames with their UTC event time or the reason they have none."""
    return op.stamp_event_time(Tables(spark, tables_dir).node_frames)


def frame_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused frame with its first failing reason."""
    return op.frame_rejects(op.frame_outcomes(Tables(spark, tables_dir).node_frames))


def register_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One connection row per opened session."""
    return op.register_connections(Tables(spark, tables_dir).node_sessions)


def resolve_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peer id and node metadata per session from its first identifying frame."""
    t = Tables(spark, tables_dir)
    claims = op.frame_claims(t.node_frames)
    return op.session_identities(t.node_sessions, claims)


def _upserted(t: Tables) -> DataFrame:
    claims = op.frame_claims(t.node_frames)
    identities = op.session_identities(t.node_sessions, claims)
    return op.upsert_connections(t.peer_connections, t.node_sessions, identities)


def upsert_connections(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the connection table after ingest as a new snapshot and return it."""
    t = Tables(spark, tables_dir)
    path = out or run_dir(spark, "connections")
    _upserted(t).write.parquet(path)
    return spark.read.parquet(path)


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest counters over all frames and sessions."""
    t = Tables(spark, tables_dir)
    return op.ingest_metrics(op.frame_outcomes(t.node_frames), t.node_sessions)


def ingest_frames(spark: SparkSession, frames: DataFrame, sessions: DataFrame, base_connections: DataFrame,
                  store: str, batch_id: int = 0) -> None:
    """Ingest one batch of frames into the folder ``store``.

    Layout: ``claims/`` identity-bearing frames, ``connections/batch_id=N``
    connection snapshots, ``logs/`` accepted logs partitioned by event date,
    ``rejects/`` refused frames with their reason. Frames already stored under
    the same ``(connection_id, seq)`` are skipped, and frames whose session is
    not known yet wait in ``pending/`` for the next batch, so running a batch again
    (a replay after a restart) adds nothing. Writes go claims, then the
    connection snapshot, then logs: a batch cut short is completed by its
    replay.
    """
    known = sessions.select("connection_id").distinct()
    pending_path = f"{store}/pending"
    if exists(spark, pending_path):
        earlier = spark.read.parquet(pending_path).filter(F.col("batch_id") < batch_id)
        waiting = earlier.filter(F.col("batch_id") == earlier.agg(F.max("batch_id")).first()[0]).drop("batch_id")
        frames = frames.unionByName(waiting)
    write_batch(frames.join(known, "connection_id", "left_anti"), pending_path, batch_id)
    frames = frames.join(known, "connection_id", "left_semi")
    classified = op.classify_frames(frames)
    logs_path, rejects_path = f"{store}/logs", f"{store}/rejects"
    claims_path, conns_path = f"{store}/claims", f"{store}/connections"
    fresh = classified
    for path in (logs_path, rejects_path):
        if exists(spark, path):
            fresh = fresh.join(spark.read.parquet(path).select("connection_id", "seq"), ["connection_id", "seq"], "left_anti")
    fresh = fresh.checkpoint()

    claims = op.identity_claims(fresh.filter("decoded"))
    if exists(spark, claims_path):
        claims = claims.join(spark.read.parquet(claims_path).select("connection_id", "seq"), ["connection_id", "seq"], "left_anti")
    claims.write.mode("append").parquet(claims_path)

    previous, touched = base_connections, sessions
    if exists(spark, conns_path):
        snapshots = spark.read.parquet(conns_path)
        last = snapshots.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        if last is not None:
            previous = snapshots.filter(F.col("batch_id") == last).drop("batch_id")
            # Sessions that are new since the last batch become connections even without frames.
            seen = frames.select("connection_id").union(sessions.select("connection_id").join(previous.select(F.col("id").alias("connection_id")), "connection_id", "left_anti"))
            touched = sessions.join(seen.distinct(), "connection_id", "left_semi")
    identities = op.session_identities(touched, spark.read.parquet(claims_path))
    write_batch(op.upsert_connections(previous, touched, identities), conns_path, batch_id)

    accepted = op.accepted_logs(fresh).withColumn("event_date", F.to_date("created_at"))
    accepted.write.mode("append").partitionBy("event_date").parquet(logs_path)
    op.frame_rejects(fresh).write.mode("append").parquet(rejects_path)


def stored_logs(spark: SparkSession, store: str) -> DataFrame:
    """Logs stored by :func:`ingest_frames`."""
    return spark.read.parquet(f"{store}/logs").select(*LOG_COLUMNS)


def latest_connections(spark: SparkSession, store: str) -> DataFrame:
    """The newest connection snapshot written by :func:`ingest_frames`."""
    snapshots = spark.read.parquet(f"{store}/connections")
    last = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.filter(F.col("batch_id") == last).drop("batch_id")


def frame_ingest(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Whole batch ingest of the session frames; returns the stored log rows."""
    t = Tables(spark, tables_dir)
    store = store or run_dir(spark, "ingest")
    ingest_frames(spark, t.node_frames, t.node_sessions, t.peer_connections, store)
    return stored_logs(spark, store)
