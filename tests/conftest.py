import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
for path in (ROOT, os.path.dirname(os.path.abspath(__file__))):
    if path not in sys.path:
        sys.path.insert(0, path)
# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [ROOT, os.environ.get("PYTHONPATH", "")] if p)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoints = tempfile.mkdtemp(prefix="fleetlake-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fleetlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, "sf0.001")


def rows_of(df, *cols):
    """Collected rows as tuples of the given columns, sorted."""
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="session")
def large_dir():
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, "sf0.1")
