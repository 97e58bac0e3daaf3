import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fleetlens.session import configure


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("fleetlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        path = tempfile.mkdtemp(prefix="fleetlens-tests-")
        session.sparkContext.setCheckpointDir(path)
        session.conf.set("spark.checkpoint.dir", path)
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
