"""Frame checks, event time and identity resolution."""

import datetime as dt
import json
from fleetlens.sources.tables import SCHEMAS

RECEIVED = dt.datetime(2024, 1, 1)


def frames(spark, payloads, connection_id=1):
    rows = []
    for seq, p in enumerate(payloads):
        data = p if isinstance(p, bytes) else p.encode("utf-8")
        rows.append((connection_id, seq, RECEIVED, "text", bytearray(data)))
    return spark.createDataFrame(rows, SCHEMAS["node_frames"])


def statuses(df):
    return [r["status"] for r in df.orderBy("seq").collect()]


def test_checks_do_not_shuffle_payloads(spark, data_root):
    from fleetlens.plans import ingest

    for job in (ingest.decode_frames, ingest.frame_rejects, ingest.resolve_identity, ingest.ingest_metrics):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        # Above the first aggregate of the copies nothing refers to the payload.
        grouped = [line for line in plan.splitlines() if "Aggregate [connection_id" in line]
        assert grouped and not any("payload" in line or "text" in line for line in grouped)
