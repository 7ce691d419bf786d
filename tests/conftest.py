import os
from contextlib import chdir

import pytest

from fieldhouse.runtime import build_session
from tests.awkward import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so use one far from UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Start Spark in a temp directory so Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_edge_case_dataset(
        tmp_path_factory.mktemp("awkward"), int(os.environ.get("TEST_SEED", 0))
    )


@pytest.fixture
def any_key_may_be_hot(monkeypatch):
    """Disable the minimum row count for hot keys so small datasets also exercise skew handling."""
    monkeypatch.setattr("fieldhouse.operators.sequences.MIN_HOT_ROWS", 0)


@pytest.fixture(params=os.environ.get("TEST_DATA_SETS", "awkward,sf0.01").split(","))
def folder(request):
    """Return each path in TEST_DATA_SETS: the edge-case dataset or a TEST_DATA_DIR subdirectory."""
    if request.param == "awkward":
        request.getfixturevalue("any_key_may_be_hot")
        return request.getfixturevalue("awkward")
    return f"{request.getfixturevalue('data_root')}/{request.param}"
