import os
import tempfile

import pytest

from slatework.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="slatework-test-")
    session = build_session(master="local[8]", shuffle_partitions=8,
                            warehouse_dir=os.path.join(scratch, "warehouse"),
                            app_name="slatework-tests")
    session.sparkContext.setLogLevel("ERROR")
    # Use the configured shared checkpoint folder; only a session without one
    # gets a scratch folder of its own.
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = os.path.join(scratch, "checkpoints")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="slatework-run-")
