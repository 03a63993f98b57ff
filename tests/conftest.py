import os
import tempfile

import pytest

from dimweave.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dimweave-tests-")
    session = local_session(
        8, app="dimweave-tests", extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")}
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
