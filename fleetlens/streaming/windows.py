"""Window aggregates of profiling samples maintained on a stream."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.operators.windows import check_interval, check_kind, profiling_samples
from fleetlens.plans.common import Tables
from fleetlens.session import run_dir
from fleetlens.sources.tables import stream_table
from fleetlens.streaming.sinks import exists, latest_per_key, run, snapshot, write_batch

WINDOW_KEY = ["peer_id", "msg", "target", "name", "created_at"]


def epoch_window_updates(samples: DataFrame, interval_s: int = 60, lateness: str | None = None,
                         ranks: bool = False) -> DataFrame:
    """Streaming aggregates per feed key, span and epoch window (update mode).

    ``latest`` is the time of the window's newest sample. With ``ranks`` the
    state also holds the window's own values (one node, one span, one
    interval), from which the median and the 90th percentile are read. Without
    ``lateness`` every window stays in state, so rows in any order count. With
    it, state older than the watermark is dropped.
    """
    check_interval(interval_s)
    if lateness:
        samples = samples.withWatermark("created_at", lateness)
    window = F.window("created_at", f"{interval_s} seconds")
    stats = [
        F.sum(F.col("time").cast("decimal(38,0)")).alias("total"), F.count("time").alias("samples"),
        F.min("time").alias("min"), F.max("time").alias("max"), F.max("created_at").alias("latest"),
    ]
    if ranks:
        stats.append(F.sort_array(F.collect_list("time")).alias("sorted"))
    rows = samples.groupBy("peer_id", "msg", "target", "name", window.alias("w")).agg(*stats)
    picked = []
    if ranks:
        picked = [F.expr("sorted[CAST(samples div 2 AS INT)]").alias("median"),
                  F.expr("sorted[CAST(9 * samples div 10 AS INT)]").alias("percentile90")]
    return rows.select("peer_id", "msg", "target", "name", F.col("w.end").alias("created_at"), "latest", "samples",
                       F.expr("CAST(total div samples AS BIGINT)").alias("mean"), "min", "max", *picked)


def write_closed_windows(updates: DataFrame, out: str, batch_id: int, values: list[str]) -> None:
    """Append to ``out/closed`` the windows that closed, and closed ones whose ``values`` changed.

    A window closes when any sample at or after its end has arrived. Windows
    still open wait in ``out/open``, one snapshot per micro-batch. Only late
    rows need a look at earlier output, and only at the dates they fall on.
    """
    spark = updates.sparkSession
    updates = updates.select(*WINDOW_KEY, "latest", *values).persist()
    waiting = snapshot(spark, f"{out}/open", before=batch_id)
    held = updates
    if waiting is not None:
        held = updates.unionByName(waiting.join(updates.select(*WINDOW_KEY), WINDOW_KEY, "left_anti"))
    # The window of the newest sample is always open, so the held windows include it.
    newest = held.agg(F.unix_micros(F.max("latest"))).first()[0]
    if newest is not None:
        is_closed = F.col("created_at") <= F.timestamp_micros(F.lit(newest))
        closed = held.filter(is_closed).select(*WINDOW_KEY, *values, F.to_date("created_at").alias("window_date"))
        if exists(spark, f"{out}/closed"):
            dates = [r[0] for r in closed.select("window_date").distinct().collect()]
            earlier = spark.read.parquet(f"{out}/closed").filter((F.col("batch_id") < batch_id) & F.col("window_date").isin(dates))
            shown = latest_per_key(earlier.select("batch_id", *WINDOW_KEY, *values), WINDOW_KEY)
            closed = closed.join(shown, WINDOW_KEY + values, "left_anti")
        write_batch(closed, f"{out}/closed", batch_id, "window_date")
        write_batch(held.filter(~is_closed), f"{out}/open", batch_id)
    updates.unpersist()


def closed_windows(spark: SparkSession, out: str, values: list[str]) -> DataFrame:
    """The current value of every window that :func:`write_closed_windows` has emitted."""
    if not exists(spark, f"{out}/closed"):
        kinds = ["peer_id string", "msg string", "target string", "name string", "created_at timestamp"]
        return spark.createDataFrame([], ", ".join(kinds + [f"`{v}` long" for v in values]))
    return latest_per_key(spark.read.parquet(f"{out}/closed").select("batch_id", *WINDOW_KEY, *values), WINDOW_KEY)


def stream_window_agg(spark: SparkSession, tables_dir: str, interval_s: int = 60, lateness: str | None = None,
                      out: str | None = None, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Mean profiling time per node, span and epoch window over a log stream.

    Each micro-batch emits the windows that closed, and closed windows whose
    mean late rows changed. The result adds the windows that are still open
    now that all available data has been read.
    """
    t = Tables(spark, tables_dir)
    out = out or run_dir(spark, "window-mean")
    checkpoint = checkpoint or run_dir(spark, "window-mean-checkpoint")
    samples = profiling_samples(stream_table(spark, tables_dir, "node_logs", max_files_per_trigger), t.peer_connections)
    run(epoch_window_updates(samples, interval_s, lateness), lambda df, bid: write_closed_windows(df, out, bid, ["mean"]),
        checkpoint, output_mode="update")
    final = closed_windows(spark, out, ["mean"])
    still_open = snapshot(spark, f"{out}/open")
    if still_open is not None:
        final = final.unionByName(still_open.drop("latest"))
    return final.select("peer_id", "msg", "target", "name", F.col("mean").alias("time"), F.lit("").alias("values"), "created_at")


def stream_window_stats(spark: SparkSession, tables_dir: str, interval_s: int = 60, lateness: str | None = None,
                        out: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """All five aggregates per node, span and closed epoch window over a log stream."""
    t = Tables(spark, tables_dir)
    out = out or run_dir(spark, "window-stats")
    checkpoint = checkpoint or run_dir(spark, "window-stats-checkpoint")
    samples = profiling_samples(stream_table(spark, tables_dir, "node_logs", max_files_per_trigger), t.peer_connections)
    values = ["samples", "mean", "median", "min", "max", "percentile90"]
    run(epoch_window_updates(samples, interval_s, lateness, ranks=True),
        lambda df, bid: write_closed_windows(df, out, bid, values), checkpoint, output_mode="update")
    return closed_windows(spark, out, values).select("peer_id", "target", "name", F.col("created_at").alias("window_end"), *values)


OUTPUT_SCHEMA = "peer_id string, msg string, target string, name string, time long, values string, created_at timestamp"
STATE_SCHEMA = "anchor long, emitted long, target array<string>, name array<string>, t array<long>, v array<long>"


def _reduce(values: np.ndarray, kind: str) -> int:
    s = np.sort(values)
    n = len(s)
    if kind == "mean":
        total = sum(int(x) for x in s)
        quotient = abs(total) // n
        return quotient if total >= 0 else -quotient
    if kind == "median":
        return int(s[n // 2])
    if kind == "min":
        return int(s[0])
    if kind == "max":
        return int(s[-1])
    return int(s[(9 * n) // 10])


def anchored_state_function(kind: str, interval_s: int):
    """Per feed key: anchor at the first sample, emit windows once later data closes them."""
    size = interval_s * 1_000_000

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(batches), ignore_index=True)
        if state.exists:
            anchor, emitted, targets, names, ts, vs = state.get
            held = pd.DataFrame({"target": list(targets), "name": list(names), "t": list(ts), "v": list(vs)})
        else:
            anchor, emitted, held = None, None, pd.DataFrame(columns=["target", "name", "t", "v"])
        new = pd.DataFrame({"target": new["target"], "name": new["name"], "t": new["t"], "v": new["time"]})
        if anchor is None:
            anchor = int(new["t"].min())
        rows = pd.concat([held, new], ignore_index=True)
        rows["t"] = rows["t"].astype("int64")
        rows["v"] = rows["v"].astype("int64")
        k = np.maximum(rows["t"].to_numpy() - anchor - 1, 0) // size
        rows["end"] = anchor + (k + 1) * size
        if emitted is not None:
            rows = rows[rows["end"] > emitted]
        out = []
        if len(rows):
            last = int(rows["end"].max())
            closed = rows[rows["end"] < last]
            for (target, name, end), grp in closed.groupby(["target", "name", "end"], sort=True):
                out.append((key[0], key[1], target, name, _reduce(grp["v"].to_numpy(), kind), "", pd.Timestamp(int(end), unit="us")))
            if len(closed):
                emitted = int(closed["end"].max()) if emitted is None else max(emitted, int(closed["end"].max()))
            rows = rows[rows["end"] >= last]
        state.update((anchor, emitted, rows["target"].tolist(), rows["name"].tolist(), rows["t"].tolist(), rows["v"].tolist()))
        if out:
            yield pd.DataFrame(out, columns=["peer_id", "msg", "target", "name", "time", "values", "created_at"])

    return step


def anchored_window_updates(samples: DataFrame, kind: str = "median", interval_s: int = 60) -> DataFrame:
    """Closed anchored windows emitted once per feed key, as the live feed delivers them.

    Only the open window's samples are held per key, so state stays bounded
    by one interval of data even for the busiest node.
    """
    kind = check_kind(kind)
    check_interval(interval_s)
    rows = samples.select("peer_id", "msg", "target", "name", F.unix_micros("created_at").alias("t"), "time")
    return rows.groupBy("peer_id", "msg").applyInPandasWithState(
        anchored_state_function(kind, interval_s), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def stream_window_agg_first(spark: SparkSession, tables_dir: str, kind: str = "median", interval_s: int = 60,
                            out: str | None = None, checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Live-feed aggregates over a log stream with windows anchored per feed key."""
    t = Tables(spark, tables_dir)
    out = out or run_dir(spark, "window-first")
    checkpoint = checkpoint or run_dir(spark, "window-first-checkpoint")
    samples = profiling_samples(stream_table(spark, tables_dir, "node_logs", max_files_per_trigger), t.peer_connections)
    run(anchored_window_updates(samples, kind, interval_s), lambda df, bid: write_batch(df, out, bid), checkpoint)
    if not exists(spark, out):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return spark.read.parquet(out).drop("batch_id")
