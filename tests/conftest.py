import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from sentimill.session import build_session

    scratch = tempfile.mkdtemp(prefix="sentimill-test-")
    session = build_session("local[4]", app_name="sentimill-tests", checkpoint_dir=os.path.join(scratch, "checkpoints"))
    session.conf.set("spark.sentimill.warehouse", os.path.join(scratch, "warehouse"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="sentimill-scratch-")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
