import os

import pytest
from pyspark.sql import SparkSession

from tagtide.operators import skew
from tagtide.session import build_session
from tests.odd_captures import write_edge_case_captures
from tests.support import settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with DST and a half-hour offset, to catch time zone dependent results."""
    session = build_session(
        "tagtide tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_captures(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-input code paths by disabling broadcast joins and salting repeated keys."""
    monkeypatch.setattr(skew, "_HOT_KEY_ROWS", 2)
    with settings(
        spark,
        {
            skew.BROADCAST_BYTES_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def both_join_paths(request):
    if request.param == "salted":
        request.getfixturevalue("as_if_large")
