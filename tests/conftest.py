import os
from pathlib import Path

import pytest

from quayside import Folder, build_session
from tests.support import awkward

LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Skew tests assert on task counts, which must not depend on the machine's core count.
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with DST exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Madrid",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write a small dataset in which nearly every row is an edge case, and return its path."""
    return awkward.write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["awkward", "sample"])
def either_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def out(spark, tmp_path):
    return Folder(spark, tmp_path / "out")


@pytest.fixture
def nothing_is_small(spark):
    """Force the large-input code paths by disabling automatic broadcasts and partition coalescing."""
    for name, value in LARGE_INPUT_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_INPUT_SETTINGS:
        spark.conf.unset(name)
