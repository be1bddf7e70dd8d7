import os

import pytest

from brewline.session import build_session
from brewline.sources.warehouse import Warehouse
from tests.support import MANY_TASKS_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The tests run thousands of tiny jobs, for which the JVM's optimizing compiler costs more than it saves.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    scratch_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        # A time zone far from UTC, with a half-hour offset, exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    return build_session("local[*,2]", conf)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_tasks(spark):
    with settings(spark, MANY_TASKS_CONF):
        yield
