import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
# Python workers inherit the environment of the JVM started below, so they can import the package
# whatever folder the tests are started from.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (ROOT, os.environ.get("PYTHONPATH")) if p)


@pytest.fixture(scope="session")
def spark():
    from keystream.session import build_session
    ckpt = tempfile.mkdtemp(prefix="keystream-test-ckpt-")
    s = build_session("keystream-tests", master="local[4]",
                      conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": ckpt,
                            "spark.python.unix.domain.socket.enabled": "true"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="keystream-test-")
