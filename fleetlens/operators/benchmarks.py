"""Benchmark runs of monitored nodes, their phase markers and timings.

A run's ``setup`` JSON names the node under test at ``node.peerId``. Markers
open a step (any phase but exactly 'end') or close it ('end'). A step's
interval runs from its opening marker to the lowest-id closing marker of the
same run and name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.payload import json_number_or_signed_digits, json_signed_digits, json_string, json_text, may_contain, parse_payload
from fleetlens.functions.time import ts_lit
from fleetlens.operators.logs import LOG_COLUMNS
from fleetlens.operators.sequence import with_position

TIMING_FETCH = 100_000


def run_peer(runs: DataFrame) -> DataFrame:
    """Runs with ``peer_id`` = ``setup.node.peerId`` when it is a JSON string."""
    return runs.withColumn("peer_id", json_string(F.try_parse_json("setup"), "$.node.peerId"))


def add_benchmarks(current: DataFrame, new: DataFrame, now) -> DataFrame:
    """New runs with fresh ids after the current maximum and ``created_at = now``.

    ``new(source_id, setup)``; ids follow ascending ``source_id``.
    """
    top = current.agg(F.max("id").alias("m")).first()["m"] or 0
    numbered = with_position(new, ["source_id"])
    return numbered.select(
        "source_id",
        (F.lit(top) + F.col("position")).cast("bigint").alias("id"),
        "setup",
        ts_lit(now).alias("created_at"),
    )


def add_benchmark_events(current: DataFrame, new: DataFrame, runs: DataFrame) -> DataFrame:
    """New markers: accepted when their run exists, with fresh ids; rejected otherwise.

    ``new(source_id, benchmark_id, name, phase, created_at)``. Accepted rows
    are numbered after the current maximum id in ascending ``source_id``.
    """
    top = current.agg(F.max("id").alias("m")).first()["m"] or 0
    run_ids = runs.select(F.col("id").alias("benchmark_id")).distinct()
    accepted = with_position(new.join(run_ids, "benchmark_id", "left_semi"), ["source_id"])
    accepted = accepted.select(
        "source_id", (F.lit(top) + F.col("position")).cast("bigint").alias("id"),
        "benchmark_id", "name", "phase", "created_at", F.lit(True).alias("accepted"),
    )
    rejected = new.join(run_ids, "benchmark_id", "left_anti").select(
        "source_id", F.lit(None).cast("bigint").alias("id"),
        "benchmark_id", "name", "phase", "created_at", F.lit(False).alias("accepted"),
    )
    return accepted.unionByName(rejected)


def list_benchmarks(runs: DataFrame) -> DataFrame:
    """All runs newest first (ties by greater id) with the node under test."""
    return run_peer(runs).select("id", "setup", "created_at", "peer_id").orderBy(
        F.desc("created_at"), F.desc("id")
    )


def list_benchmark_events(markers: DataFrame, benchmark_id: int | None = None) -> DataFrame:
    """Markers ordered by run, step name (byte order) and id."""
    rows = markers if benchmark_id is None else markers.filter(F.col("benchmark_id") == F.lit(benchmark_id))
    return rows.select("id", "benchmark_id", "name", "phase", "created_at").orderBy("benchmark_id", "name", "id")


def _run_connections(runs: DataFrame, connections: DataFrame) -> DataFrame:
    """(benchmark_id, peer_connection_id) for every connection of each run's node."""
    peers = run_peer(runs).filter(F.col("peer_id").isNotNull()).select(F.col("id").alias("benchmark_id"), "peer_id")
    conns = connections.filter(F.col("peer_id").isNotNull()).select(
        F.col("id").alias("peer_connection_id"), "peer_id"
    )
    return peers.join(conns, "peer_id")


def benchmark_targets(runs: DataFrame, logs: DataFrame, connections: DataFrame) -> DataFrame:
    """Per run, the sorted distinct non-null targets its node ever logged."""
    run_conns = _run_connections(runs, connections)
    used = run_conns.select("peer_connection_id").distinct()
    targets = (
        logs.join(used, "peer_connection_id", "left_semi")
        .filter(F.col("logs").contains("target") | F.col("logs").contains("\\"))
        .select("peer_connection_id", json_text(F.try_parse_json("logs"), "$.target").alias("target"))
        .filter(F.col("target").isNotNull())
        .distinct()
    )
    return (
        targets.join(run_conns, "peer_connection_id")
        .select("benchmark_id", "target")
        .distinct()
        .orderBy("benchmark_id", "target")
    )


def benchmark_intervals(markers: DataFrame) -> DataFrame:
    """Pair each opening marker with the lowest-id 'end' marker of its run and name."""
    ends = (
        markers.filter(F.col("phase") == "end")
        .groupBy("benchmark_id", "name")
        .agg(F.min(F.struct("id", "created_at")).alias("e"))
    )
    starts = markers.filter(F.col("phase") != "end").select(
        F.col("id").alias("start_id"), "benchmark_id", "name", F.col("created_at").alias("start_at")
    )
    return starts.join(ends, ["benchmark_id", "name"], "left").select(
        "start_id", "benchmark_id", "name", "start_at",
        F.col("e.id").alias("end_id"), F.col("e.created_at").alias("end_at"),
    )


def _samples_inside(logs: DataFrame, steps: DataFrame) -> DataFrame:
    """Profiling logs strictly inside steps of their node, with the payload ``v``; one row for each step a log lies in.

    ``steps(peer_connection_id, start_at, end_at, ...)`` are cut by the hour, so a
    log meets only those of its own hour, and only logs inside one are parsed.
    """
    hour = lambda time: F.date_trunc("hour", time)
    hours = F.sequence(hour("start_at"), hour("end_at"), F.expr("interval 1 hour"))
    steps = steps.filter(F.col("start_at") < F.col("end_at")).withColumn("hour", F.explode(hours))
    candidates = logs.filter(may_contain("logs", "tracing.profiling")).select(*LOG_COLUMNS, hour("created_at").alias("hour"))
    inside = (F.col("created_at") > F.col("start_at")) & (F.col("created_at") < F.col("end_at"))
    found = candidates.join(steps, ["peer_connection_id", "hour"]).filter(inside)
    return found.withColumn("v", parse_payload("logs")).filter(json_text("v", "$.msg") == "tracing.profiling").drop("logs", "hour")


def benchmark_timings(
    runs: DataFrame,
    markers: DataFrame,
    logs: DataFrame,
    connections: DataFrame,
    limit: int = TIMING_FETCH,
) -> DataFrame:
    """Profiling logs of the run's node strictly inside each closed interval.

    At most ``limit`` newest logs per interval; ``time_ms = time / 1e6``.
    """
    intervals = benchmark_intervals(markers).filter(F.col("end_id").isNotNull())
    spans = intervals.join(_run_connections(runs, connections), "benchmark_id").select(
        "start_id", "benchmark_id", "start_at", "end_at", "peer_connection_id"
    )
    order = Window.partitionBy("start_id").orderBy(F.desc("created_at"), F.desc("id"))
    return (
        _samples_inside(logs, spans).select(
            "start_id",
            "benchmark_id",
            "id",
            "created_at",
            json_text("v", "$.target").alias("target"),
            json_text("v", "$.name").alias("name"),
            (json_number_or_signed_digits("v", "$.time") / F.lit(1_000_000.0)).alias("time_ms"),
        )
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= limit)
        .drop("rank")
    )


def _span(timings: DataFrame) -> DataFrame:
    return timings.withColumn(
        "span",
        F.concat(F.coalesce("target", F.lit("undefined")), F.lit("::"), F.coalesce("name", F.lit("undefined"))),
    )


def benchmark_series(timings: DataFrame) -> DataFrame:
    """Per interval and span, the chronological series of ``(created_at, time_ms)``."""
    return (
        _span(timings)
        .groupBy("start_id", "span")
        .agg(F.array_sort(F.collect_list(F.struct("created_at", "id", "time_ms"))).alias("raw"))
        .select(
            "start_id",
            "span",
            F.transform("raw", lambda p: F.struct(p["created_at"].alias("created_at"), p["time_ms"].alias("time_ms")))
            .alias("points"),
        )
    )


def benchmark_span_summary(timings: DataFrame) -> DataFrame:
    """Per interval and span: samples, min, max, mean, total and last time in ms."""
    return (
        _span(timings)
        .groupBy("start_id", "benchmark_id", "span")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.min("time_ms").alias("min_ms"),
            F.max("time_ms").alias("max_ms"),
            F.avg("time_ms").alias("avg_ms"),
            F.sum("time_ms").alias("total_ms"),
            F.max(F.struct("created_at", "id", "time_ms"))["time_ms"].alias("last_ms"),
        )
    )


def benchmark_comparison(runs: DataFrame, markers: DataFrame, logs: DataFrame, connections: DataFrame) -> DataFrame:
    """Mean time of every span in each step of a run, beside that of the run before it.

    Compares with the latest earlier run, of any node, that has timings for the
    same step and span; without one, the ``previous`` columns and ``change``
    are null. A log inside several intervals of a step counts once.
    """
    steps = benchmark_intervals(markers).filter("end_id is not null").withColumnRenamed("name", "step")
    steps = steps.join(_run_connections(runs, connections), "benchmark_id").select(
        "peer_connection_id", "benchmark_id", "step", "start_at", "end_at"
    )
    samples = _samples_inside(logs, steps).select(
        "benchmark_id", "step", "id", json_string("v", "$.target").alias("target"), json_string("v", "$.name").alias("name"),
        json_signed_digits("v", "$.time").alias("time"),
    )
    samples = samples.dropna(subset=["target", "name", "time"]).dropDuplicates(["benchmark_id", "step", "id"])
    span = ["step", "target", "name"]
    means = samples.groupBy("benchmark_id", *span).agg(F.count(F.lit(1)).alias("samples"), (F.avg("time") / 1_000_000).alias("mean_ms"))
    in_order = Window.partitionBy(*span).orderBy("run_at", "benchmark_id")
    dated = means.join(runs.select(F.col("id").alias("benchmark_id"), F.col("created_at").alias("run_at")), "benchmark_id")
    return dated.select(
        "benchmark_id", *span, "samples", "mean_ms",
        F.lag("benchmark_id").over(in_order).alias("previous_id"), F.lag("mean_ms").over(in_order).alias("previous_ms"),
    ).withColumn("change", F.when(F.col("previous_ms") != 0, F.col("mean_ms") / F.nullif("previous_ms", F.lit(0.0)) - 1))
