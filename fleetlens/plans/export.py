"""Jobs: JSON exports of results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import nodes
from fleetlens.plans.common import Tables
from fleetlens.session import run_dir


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines (nulls kept, timestamps as ISO 8601 UTC)."""
    (
        df.write.option("ignoreNullFields", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )


def node_list_json_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the node list as JSON lines and return the lines read back with their ids."""
    t = Tables(spark, tables_dir)
    path = out or run_dir(spark, "node-list-json")
    export_json(nodes.list_nodes(t.peer_connections), path)
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("line"))
