import os
import sys
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

# Python-side timestamps are compared in UTC, like the Spark session's.
os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; must be given, there is no default."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="benefit-audit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("benefit-audit-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", work)
    yield session
    session.stop()
