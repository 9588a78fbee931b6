import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from rentlens.session import build_session, ensure_on_workers


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="rentlens-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    ensure_on_workers(s)
    if not s.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="rentlens-test-")
        s.conf.set("spark.checkpoint.dir", root)
        s.sparkContext.setCheckpointDir(root)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch(spark):
    from rentlens.session import run_dir
    return run_dir(spark, "test")
