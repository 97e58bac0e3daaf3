"""Session settings every job relies on.

Jobs receive a session they did not build, so each job applies these settings
itself before it plans anything.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that change results, not just speed.
_REQUIRED = {
    # Payload timestamps carry offsets; instants are compared and printed in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Collectors see duplicate keys in node payloads; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for scale: adaptive execution re-plans joins from real shuffle
# sizes (runtime broadcast of small sides, skew splitting of hot keys) and
# coalesces small shuffle partitions.
_ADAPTIVE = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Per-key page limits are applied in each map task before the shuffle,
    # whatever the page size, so a hot node ships at most one page per task.
    "spark.sql.optimizer.windowGroupLimitThreshold": "2147483647",
    # Rows go to Python in batches of a few MB: each is held several times over, by the
    # executor and by its Python workers, and 10,000 long texts would take far more.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the result-affecting and adaptive settings to ``spark``."""
    for key, value in {**_REQUIRED, **_ADAPTIVE}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for written tables and stream checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder, which
    is then recorded as its checkpoint folder; a cluster session must name one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="fleetlens-")
        spark.sparkContext.setCheckpointDir(path)
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under :func:`shared_dir` for one write of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A fresh folder for the intermediate tables of one job, removed with them at the end.

    What the job returns must not read from it.
    """
    path = run_dir(spark, label)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
