"""Shared fixtures, including the local Spark session and the test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from broadsheet.operators.skew import BROADCAST_BYTES_SETTING, HEAVY_ROWS_SETTING
from broadsheet.session import build_session, session_settings
from broadsheet.storage.files import StagingFolder
from tests.awkward_data import write_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "broadsheet-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
            # The tests run thousands of tiny jobs, so compilation and checkpoint I/O would otherwise dominate.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    """Run a test on both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def finished_checks():
    return {}


@pytest.fixture
def with_siblings(request, finished_checks):
    """Return a function that runs a ``check(name)`` callback for a test parametrized by ``name``.

    Tiny jobs spend most of their time waiting, so the first case runs the check for all selected names
    concurrently, and each case then reports its own result.
    """

    def get_group_key(item):
        return item.function, repr(
            {key: value for key, value in item.callspec.params.items() if key != "name"}
        )

    def run(check):
        group_key = get_group_key(request.node)
        if group_key not in finished_checks:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            names = [
                item.callspec.params["name"]
                for item in cases
                if get_group_key(item) == group_key
            ]
            with ThreadPoolExecutor(5) as pool:
                finished_checks[group_key] = {
                    name: pool.submit(check, name) for name in names
                }
        finished_checks[group_key][request.node.callspec.params["name"]].result()

    return run


@pytest.fixture
def crash_before_publishing(monkeypatch):
    """Return a function that takes a path substring and makes the next matching write fail just before publishing."""
    original_publish = StagingFolder.publish

    def inject_failure(path_substring):
        def crash_once(staging, target, part=""):
            if path_substring in target:
                monkeypatch.setattr(StagingFolder, "publish", original_publish)
                raise OSError("simulated crash")
            original_publish(staging, target, part)

        monkeypatch.setattr(StagingFolder, "publish", crash_once)

    return inject_failure


@pytest.fixture
def as_if_huge(spark):
    """Force the large-scale code paths by treating groups of over three rows as skewed and disabling broadcasts."""
    settings = {
        HEAVY_ROWS_SETTING: "3",
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "huge"])
def either_scale(request):
    """Run a test once with the default settings and once with ``as_if_huge``."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE partition coalescing so that a test can inspect how rows are distributed."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that both sides are shuffled, as they are with large lookup tables."""
    with session_settings(
        spark,
        {BROADCAST_BYTES_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
