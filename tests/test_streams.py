"""Streams over split input with a restart match the batch jobs."""

import os

import pyarrow.parquet as pq

from fleetlens.plans import ingest, nodes
from fleetlens.streaming.ingest import frame_ingest_stream, ingest_metrics_stream
from fleetlens.streaming.status import node_status_stream
from tests.helpers import rows_of


def split_copy(source: str, target: str, name: str, parts: int, upto: int) -> None:
    """Copy table ``name`` into ``target`` as a folder holding the first ``upto`` of ``parts`` slices."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    folder = os.path.join(target, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(upto):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)


def link_rest(source: str, target: str, names: list[str]) -> None:
    for n in names:
        dst = os.path.join(target, f"{n}.parquet")
        if not os.path.exists(dst):
            os.symlink(os.path.join(source, f"{n}.parquet"), dst)


def test_node_status_stream_restart_matches_batch(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    link_rest(source, scratch, ["peer_connections"])
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    split_copy(source, scratch, "node_logs", 4, 2)
    node_status_stream(spark, scratch, out=out, checkpoint=ck, max_files_per_trigger=1)
    split_copy(source, scratch, "node_logs", 4, 4)
    streamed = node_status_stream(spark, scratch, out=out, checkpoint=ck, max_files_per_trigger=1)
    assert rows_of(streamed.select("peer_id", "height", "height_at", "peers", "peers_at")) == rows_of(
        nodes.node_status(spark, source))


def test_frame_ingest_stream_restart_matches_batch(spark, data_root, scratch):
    source = f"{data_root}/odd"
    link_rest(source, scratch, ["peer_connections", "node_sessions"])
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    split_copy(source, scratch, "node_frames", 3, 1)
    frame_ingest_stream(spark, scratch, store=store, checkpoint=ck)
    split_copy(source, scratch, "node_frames", 3, 3)
    streamed = frame_ingest_stream(spark, scratch, store=store, checkpoint=ck)
    assert rows_of(streamed) == rows_of(ingest.frame_ingest(spark, source))


def test_ingest_counters_stream_matches_batch(spark, data_root, scratch):
    source = f"{data_root}/odd"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    split_copy(source, scratch, "node_frames", 3, 2)
    ingest_metrics_stream(spark, scratch, out=out, checkpoint=ck)
    split_copy(source, scratch, "node_frames", 3, 3)
    got = ingest_metrics_stream(spark, scratch, out=out, checkpoint=ck).first()
    batch = ingest.ingest_metrics(spark, source).first()
    rejected = batch["too_large"] + batch["bad_json"] + batch["missing_ts"] + batch["bad_ts"]
    assert (got["bytes_received"], got["messages_decoded"], got["rejected"]) == (
        batch["bytes_received"], batch["messages_decoded"], rejected)


def test_stream_window_mean_restart_matches_batch(spark, data_root, scratch):
    from fleetlens.plans import windows
    from fleetlens.streaming.windows import stream_window_agg

    source = f"{data_root}/odd"
    link_rest(source, scratch, ["peer_connections"])
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    split_copy(source, scratch, "node_logs", 3, 2)
    stream_window_agg(spark, scratch, out=out, checkpoint=ck, max_files_per_trigger=1)
    split_copy(source, scratch, "node_logs", 3, 3)
    streamed = stream_window_agg(spark, scratch, out=out, checkpoint=ck, max_files_per_trigger=1)
    assert rows_of(streamed) == rows_of(windows.window_mean(spark, source))


def test_frames_wait_for_sessions_that_are_listed_later(spark, data_root, scratch):
    source = f"{data_root}/odd"
    link_rest(source, scratch, ["peer_connections"])
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    split_copy(source, scratch, "node_sessions", 3, 1)
    split_copy(source, scratch, "node_frames", 3, 2)
    frame_ingest_stream(spark, scratch, store=store, checkpoint=ck)
    split_copy(source, scratch, "node_sessions", 3, 3)
    split_copy(source, scratch, "node_frames", 3, 3)
    streamed = frame_ingest_stream(spark, scratch, store=store, checkpoint=ck)
    assert rows_of(streamed) == rows_of(ingest.frame_ingest(spark, source))
    assert rows_of(ingest.latest_connections(spark, store)) == rows_of(ingest.upsert_connections(spark, source))


def sample_logs(spark, folder, part, samples):
    """Append made-up profiling payloads ``(id, seconds, time)`` as one more file."""
    import datetime as dt
    import json

    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s), json.dumps(
        {"msg": "tracing.profiling", "target": "t", "name": "n", "time": str(v)}), 1) for i, s, v in samples]
    frame = spark.createDataFrame(rows, "id long, created_at timestamp, logs string, peer_connection_id long")
    frame.coalesce(1).write.mode("append").parquet(f"{folder}/node_logs.parquet")


def test_windows_are_emitted_when_they_close_and_again_only_when_changed(spark, scratch):
    import datetime as dt

    from fleetlens.streaming.windows import stream_window_agg, stream_window_stats
    from tests.helpers import write_tables

    base = dt.datetime(2024, 1, 1)
    write_tables(spark, scratch, peer_connections=[(1, "a:1", "P", base, False, None, None, None, None, None, None)])
    steps = [
        ([(1, 5, 10), (2, 6, 20)], []),  # the first minute is still open
        ([(3, 70, 7)], [(60, 2, 15, 20, 10, 20, 20)]),  # a sample of the second minute closes it
        ([(4, 75, 9), (5, 9, 15)], [(60, 3, 15, 15, 10, 20, 20)]),  # a late sample: new count, same mean
        ([(6, 8, 99)], [(60, 4, 36, 20, 10, 99, 99)]),
        ([(7, 120, 1)], [(120, 2, 8, 9, 7, 9, 9)]),  # exactly at the end of the second minute
    ]
    means = {0: [], 1: [15], 2: [], 3: [36], 4: [8]}
    for batch, (samples, closed) in enumerate(steps):
        sample_logs(spark, scratch, batch, samples)
        final = stream_window_stats(spark, scratch, out=f"{scratch}/stats", checkpoint=f"{scratch}/stats-ck")
        stream_window_agg(spark, scratch, out=f"{scratch}/mean", checkpoint=f"{scratch}/mean-ck")
        expected = [(base + dt.timedelta(seconds=end), *values) for end, *values in closed]
        if batch == 0:
            assert final.count() == 0
            continue
        emitted = spark.read.parquet(f"{scratch}/stats/closed").filter(f"batch_id = {batch}")
        assert rows_of(emitted.select("created_at", "samples", "mean", "median", "min", "max", "percentile90")) == expected
        emitted = spark.read.parquet(f"{scratch}/mean/closed").filter(f"batch_id = {batch}")
        assert [r["mean"] for r in emitted.collect()] == means[batch]
    assert rows_of(final.select("samples", "mean")) == [(2, 8), (4, 36)]


def test_status_streams_emit_changed_nodes_only(spark, scratch):
    import datetime as dt
    import json

    from fleetlens.streaming.status import node_overview_stream
    from tests.helpers import write_tables

    base = dt.datetime(2024, 1, 1)
    write_tables(spark, scratch, peer_connections=[
        (i, "a:1", peer, base, False, "n", "c", None, True, None, None) for i, peer in [(1, "P"), (2, "Q"), (3, "R")]])
    # Made-up interval reports: (id, connection, seconds, height).
    steps = [[(1, 1, 10, 5), (2, 2, 10, 6)], [(3, 1, 5, 4), (4, 2, 11, 7)], [(5, 1, 3, 1)]]
    changed = [["P", "Q"], ["Q"], []]
    for batch, reports in enumerate(steps):
        rows = [(i, base + dt.timedelta(seconds=s), json.dumps({"msg": "system.interval", "height": h}), c) for i, c, s, h in reports]
        spark.createDataFrame(rows, "id long, created_at timestamp, logs string, peer_connection_id long") \
            .coalesce(1).write.mode("append").parquet(f"{scratch}/node_logs.parquet")
        for stream, out in [(node_status_stream, "status"), (node_overview_stream, "overview")]:
            final = stream(spark, scratch, out=f"{scratch}/{out}", checkpoint=f"{scratch}/{out}-ck")
            emitted = spark.read.parquet(f"{scratch}/{out}/changes").filter(f"batch_id = {batch}")
            assert sorted(r["peer_id"] for r in emitted.collect()) == changed[batch]
    assert rows_of(final) == rows_of(nodes.node_overview(spark, scratch))
    assert final.count() == 3
