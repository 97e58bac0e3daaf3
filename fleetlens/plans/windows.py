"""Jobs: profiling samples and windowed aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import windows as op
from fleetlens.plans.common import Tables

INTERVAL_S = 60


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return op.profiling_samples(t.node_logs, t.peer_connections)


def profiling_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable timing samples of identified nodes."""
    return _samples(spark, tables_dir)


def anchored_windows(spark: SparkSession, tables_dir: str, interval_s: int = INTERVAL_S) -> DataFrame:
    """Samples in windows anchored at each feed key's first sample."""
    return op.anchored_windows(_samples(spark, tables_dir), interval_s).select(
        "id", "peer_id", "created_at", "window_end", "is_open"
    )


def window_mean(spark: SparkSession, tables_dir: str, interval_s: int = INTERVAL_S) -> DataFrame:
    """Integer mean per node, span and epoch window."""
    return op.window_agg(_samples(spark, tables_dir), "mean", interval_s)


def window_median(spark: SparkSession, tables_dir: str, interval_s: int = INTERVAL_S) -> DataFrame:
    """Upper median per node, span and epoch window."""
    return op.window_agg(_samples(spark, tables_dir), "median", interval_s)


def window_min(spark: SparkSession, tables_dir: str, interval_s: int = INTERVAL_S) -> DataFrame:
    """Smallest time per node, span and epoch window."""
    return op.window_agg(_samples(spark, tables_dir), "min", interval_s)


def window_max(spark: SparkSession, tables_dir: str, interval_s: int = INTERVAL_S) -> DataFrame:
    """Largest time per node, span and epoch window."""
    return op.window_agg(_samples(spark, tables_dir), "max", interval_s)


def window_p90(spark: SparkSession, tables_dir: str, interval_s: int = INTERVAL_S) -> DataFrame:
    """Rank 90th percentile per node, span and epoch window."""
    return op.window_agg(_samples(spark, tables_dir), "percentile90", interval_s)


def window_agg_first(spark: SparkSession, tables_dir: str, kind: str = "median",
                     interval_s: int = INTERVAL_S) -> DataFrame:
    """Closed windows anchored at each key's first sample, as the live feed cuts them."""
    return op.window_agg(_samples(spark, tables_dir), kind, interval_s, origin="first", closed_only=True)


def approx_span_p90(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily 90th percentile per span across all nodes."""
    return op.approx_span_p90(Tables(spark, tables_dir).node_logs)


def profiling_series(spark: SparkSession, tables_dir: str, *, now, minutes: float = 60) -> DataFrame:
    """Recent profiling points per node, target and span."""
    t = Tables(spark, tables_dir)
    return op.profiling_series(t.node_logs, t.peer_connections, now, minutes)
