"""Jobs: benchmark runs, markers, intervals and timings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import benchmarks as op
from fleetlens.plans.common import Tables
from fleetlens.session import configure


def list_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All runs newest first with the node under test."""
    return op.list_benchmarks(Tables(spark, tables_dir).bench_runs)


def list_benchmark_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markers per run ordered by step name."""
    return op.list_benchmark_events(Tables(spark, tables_dir).bench_markers)


def benchmark_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiling targets each run's node ever logged."""
    t = Tables(spark, tables_dir)
    return op.benchmark_targets(t.bench_runs, t.node_logs, t.peer_connections)


def benchmark_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening markers paired with their closing markers."""
    return op.benchmark_intervals(Tables(spark, tables_dir).bench_markers)


def _timings(spark: SparkSession, tables_dir: str, limit: int) -> DataFrame:
    t = Tables(spark, tables_dir)
    return op.benchmark_timings(t.bench_runs, t.bench_markers, t.node_logs, t.peer_connections, limit)


def benchmark_timings(spark: SparkSession, tables_dir: str, limit: int = op.TIMING_FETCH) -> DataFrame:
    """Profiling timings inside each benchmark interval, in milliseconds."""
    return _timings(spark, tables_dir, limit).select("start_id", "id", "created_at", "target", "name", "time_ms")


def benchmark_series(spark: SparkSession, tables_dir: str, limit: int = op.TIMING_FETCH) -> DataFrame:
    """Chronological timing series per interval and span."""
    return op.benchmark_series(_timings(spark, tables_dir, limit))


def benchmark_span_summary(spark: SparkSession, tables_dir: str, limit: int = op.TIMING_FETCH) -> DataFrame:
    """Summary statistics per interval and span."""
    return op.benchmark_span_summary(_timings(spark, tables_dir, limit))


def record_benchmarks(spark: SparkSession, runs_path: str, new: DataFrame, now) -> DataFrame:
    """Append new runs to the run table at ``runs_path`` and return the appended rows.

    ``new(source_id, setup)``: ids continue after the table's largest id.
    """
    configure(spark)
    current = spark.read.schema("id BIGINT, setup STRING, created_at TIMESTAMP").parquet(runs_path)
    added = op.add_benchmarks(current, new, now)
    added.select("id", "setup", "created_at").write.mode("append").parquet(runs_path)
    return added


def record_benchmark_events(spark: SparkSession, markers_path: str, runs: DataFrame, new: DataFrame,
                            rejected_path: str) -> DataFrame:
    """Append accepted markers to the marker table, write rejected ones aside, return both."""
    configure(spark)
    current = spark.read.schema(
        "id BIGINT, benchmark_id BIGINT, name STRING, phase STRING, created_at TIMESTAMP"
    ).parquet(markers_path)
    result = op.add_benchmark_events(current, new, runs).checkpoint()
    result.filter("accepted").select("id", "benchmark_id", "name", "phase", "created_at").write.mode(
        "append"
    ).parquet(markers_path)
    result.filter("NOT accepted").write.mode("append").parquet(rejected_path)
    return result


def benchmark_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's mean time per step and span beside the previous run's, to find slowdowns."""
    t = Tables(spark, tables_dir)
    return op.benchmark_comparison(t.bench_runs, t.bench_markers, t.node_logs, t.peer_connections)
