"""Size formatting, consecutive numbering and decimal span times."""

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.dashboards import span_time_series
from fleetlens.operators.sequence import with_position


def test_positions_are_consecutive_across_tasks(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("k"))
    out = with_position(df, ["k"]).collect()
    assert sorted(r["position"] for r in out) == list(range(1, 5001))
    assert all(r["position"] == r["k"] + 1 for r in out)


def test_span_time_in_decimal_microseconds(spark):
    base = dt.datetime(2024, 1, 1)
    # Made-up profiling payloads with numeric, string, padded and bad times.
    times = [1234567, "1234567", " 2500.0005 ", "-1.0005", "12ms", 7.5]
    rows = [(i, base, json.dumps({"msg": "x", "target": "t", "name": "n", "time": t}), 1) for i, t in enumerate(times)]
    logs = spark.createDataFrame(rows, "id long, created_at timestamp, logs string, peer_connection_id long")
    got = [r["value"] for r in span_time_series(logs, "t", "n", base, base).orderBy("id").collect()]
    assert got == [decimal.Decimal("1234.567000"), decimal.Decimal("1234.567000"), decimal.Decimal("2.500001"),
                   decimal.Decimal("-0.001001"), None, decimal.Decimal("0.007500")]
