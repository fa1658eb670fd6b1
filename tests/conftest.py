"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import pytest

from footfall.session import build_session
from footfall.settings import TASK_ROWS
from footfall.storage.scratch import scratch_scope
from tests.awkward import write_edge_case_tables
from tests.support import LARGE_SCALE_SETTINGS, SMALL_TASK_ROWS, settings

# The tests run thousands of tiny tasks, so tune for fast compilation and small buffers.
SMALL_DATA_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.shuffle.partitions": "8",
    "spark.log.level": "ERROR",
}

# Results must not depend on the session time zone, so test with a fractional-hour UTC offset.
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "America/St_Johns"}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SMALL_DATA_SETTINGS | NON_UTC_SETTINGS)
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def own_scratch():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def large_scale_plans(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def small_tasks(spark):
    with settings(spark, {TASK_ROWS.key: SMALL_TASK_ROWS}):
        yield


@pytest.fixture(params=["ordinary plans", "large-scale plans"])
def both_plans(request, spark):
    with settings(
        spark, LARGE_SCALE_SETTINGS if request.param == "large-scale plans" else {}
    ):
        yield
