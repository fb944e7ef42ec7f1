import os
import sys
import tempfile

import pytest

sys.path[:0] = [os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.path.dirname(os.path.abspath(__file__))]

from helpers import DATA_ROOT


@pytest.fixture(scope="session")
def spark():
    from riskloom.session import build_session

    scratch = tempfile.mkdtemp(prefix="riskloom-tests-")
    session = build_session("local[4]", app="riskloom-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.ui.showConsoleProgress": "false"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(DATA_ROOT, "sf0.001")
