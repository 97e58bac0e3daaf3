"""Intermediate tables written to the cluster's shared folder.

A written table survives lost executors, cuts the lineage, and lets Spark plan
the next step with its true size, so it broadcasts a side only when that side
is small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fleetlens.session import run_dir

# The table replaces the plan that made it, so that plan's shuffle files have no further use.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` under the shared folder, or under ``folder``, and read it back."""
    path = f"{folder}/{label}-{uuid.uuid4().hex[:12]}" if folder else run_dir(df.sparkSession, label)
    schema, conf = df.schema, df.sparkSession.conf
    before = conf.get(_CLEAN_UP, "false")
    conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEAN_UP, before)
    return df.sparkSession.read.schema(schema).parquet(path)
