import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from starloom.session import local_session

    session = local_session(app="starloom-tests", cores="4", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false"})
    yield session
    session.stop()


def pytest_configure(config):
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
