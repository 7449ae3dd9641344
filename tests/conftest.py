import tempfile

import pytest

from fgledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", "fgledger-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    })
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fgledger-test-ckpt-"))
    yield s


@pytest.fixture()
def work_dir():
    return tempfile.mkdtemp(prefix="fgledger-test-")
