"""Explicit schemas for the collector's tables and a reader for each.

Every table is read with a declared schema, so no job pays for schema
inference and a column that changes type fails loudly instead of silently.
Tables are Parquet, one file or folder per table under a common root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # One row per stored node connection (session); identity filled in later.
    "peer_connections": (
        "id BIGINT, ip_addr STRING, peer_id STRING, created_at TIMESTAMP, audit BOOLEAN, "
        "name STRING, chain STRING, version STRING, authority BOOLEAN, startup_time BIGINT, "
        "implementation STRING"
    ),
    # Stored telemetry: created_at is event time taken from the payload's ts.
    "node_logs": "id BIGINT, created_at TIMESTAMP, logs STRING, peer_connection_id BIGINT",
    # Sessions as opened at the collector.
    "node_sessions": (
        "connection_id BIGINT, ip_addr STRING, path STRING, opened_at TIMESTAMP, closed_at TIMESTAMP"
    ),
    # Raw inbound frames, ordered per session by seq.
    "node_frames": (
        "connection_id BIGINT, seq BIGINT, received_at TIMESTAMP, kind STRING, payload BINARY"
    ),
    # Recorded benchmark runs; setup is a JSON document.
    "bench_runs": "id BIGINT, setup STRING, created_at TIMESTAMP",
    # Phase markers of benchmark runs.
    "bench_markers": "id BIGINT, benchmark_id BIGINT, name STRING, phase STRING, created_at TIMESTAMP",
    # Subscribe / unsubscribe commands of live-feed clients.
    "feed_commands": "subscriber STRING, seq BIGINT, received_at TIMESTAMP, body STRING",
    # Last record delivered per feed key.
    "feed_cursors": "peer_id STRING, msg STRING, created_at TIMESTAMP, id BIGINT",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream.

    A table stored as a folder of Parquet files is streamed from that folder,
    so each new file becomes new input. A table stored as a single file is
    streamed from its parent folder with a file-name filter.
    """
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.replace("file:", "", 1)
    if (local.startswith("/") or "://" not in path) and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)
