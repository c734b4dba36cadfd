import os
import tempfile

import pytest

from sparkrelay.session import build_session, prepare

DATA = os.environ["TEST_DATA_DIR"]

# Python workers import test helpers (stub clients defined in test modules).
_here = os.path.dirname(os.path.abspath(__file__))
os.environ["PYTHONPATH"] = os.pathsep.join(
    [_here, os.path.dirname(_here), *filter(None, os.environ.get("PYTHONPATH", "").split(os.pathsep))])


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", shuffle_partitions=8, extra={"spark.driver.memory": "6g"})
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    prepare(s)
    yield s


@pytest.fixture(scope="session")
def sf01():
    return f"{DATA}/sf0.01"


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA}/sf0.001"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA}/odd"
