"""Continuous ingest of session frames, and running ingest counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.ingest import frame_outcomes
from fleetlens.plans.common import Tables
from fleetlens.plans.ingest import ingest_frames, stored_logs
from fleetlens.session import run_dir
from fleetlens.sources.tables import stream_table
from fleetlens.streaming.sinks import latest_per_key, run, write_batch


def frame_ingest_stream(spark: SparkSession, tables_dir: str, store: str | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest ``node_frames`` read as a file stream into a log store; return the stored logs.

    Every micro-batch runs the same step as the batch ingest, so the stored
    result equals a batch ingest of the same frames however they are split.
    """
    t = Tables(spark, tables_dir)
    store = store or run_dir(spark, "ingest")
    checkpoint = checkpoint or run_dir(spark, "ingest-checkpoint")
    base = t.peer_connections

    def step(batch: DataFrame, batch_id: int) -> None:
        # Sessions are listed again for every batch, since new ones open while the stream runs.
        ingest_frames(spark, batch, Tables(spark, tables_dir).node_sessions, base, store, batch_id)

    run(stream_table(spark, tables_dir, "node_frames", max_files_per_trigger), step, checkpoint)
    return stored_logs(spark, store)


def ingest_counter_updates(frames_stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Running ingest counters (complete mode); replays count once.

    Replays are removed by streaming de-duplication on ``(connection_id,
    seq)``. Without ``lateness`` every key stays in state (exact for any
    arrival order); with it, replays are matched within the watermark.
    """
    frames = frames_stream
    if lateness:
        frames = frames.withWatermark("received_at", lateness)
    classified = frame_outcomes(frames)
    return classified.agg(
        F.count(F.lit(1)).alias("frames"),
        F.coalesce(F.sum(F.when(F.col("status") != "too_large", F.col("bytes"))), F.lit(0)).cast("bigint").alias(
            "bytes_received"
        ),
        F.count_if(F.col("decoded")).alias("messages_decoded"),
        F.count_if(F.col("status") != "ok").alias("rejected"),
    )


def ingest_metrics_stream(spark: SparkSession, tables_dir: str, lateness: str | None = None, out: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the counters over ``node_frames`` as a stream; return the latest totals."""
    configure_tables = Tables(spark, tables_dir)
    out = out or run_dir(spark, "ingest-counters")
    checkpoint = checkpoint or run_dir(spark, "ingest-counters-checkpoint")
    frames = stream_table(configure_tables.spark, tables_dir, "node_frames", max_files_per_trigger)
    run(ingest_counter_updates(frames, lateness), lambda df, bid: write_batch(df.withColumn("k", F.lit(0)), out, bid),
        checkpoint, output_mode="complete")
    return latest_per_key(spark.read.parquet(out), ["k"]).drop("k")
