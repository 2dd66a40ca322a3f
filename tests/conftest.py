import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from barsignals.session import build_session

    ckpt = tmp_path_factory.mktemp("checkpoints")
    s = build_session(master="local[*]", shuffle_partitions=8, extra={"spark.checkpoint.dir": str(ckpt)})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")
