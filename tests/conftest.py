from __future__ import annotations

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests import awkward
from tests.support import get_executed_plan, write_tables
from tillroll.runtime import (
    MAX_LISTED_GROUPS,
    MAX_UNSPLIT_GROUP_ROWS,
    build_session,
    session_settings,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # A time zone with daylight saving time exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    params=[
        {},
        {MAX_UNSPLIT_GROUP_ROWS.key: 3},
        {MAX_UNSPLIT_GROUP_ROWS.key: 3, MAX_LISTED_GROUPS.key: 1},
    ],
    ids=["whole", "split", "split and salted"],
)
def any_group_size(spark, request):
    """Run a test with unsplit groups, and with thresholds low enough to treat nearly every group as skewed."""
    with session_settings(spark, request.param):
        yield


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the executed plans of all writes and checkpoints, which don't appear in the final result's plan."""
    plans = []
    write = DataFrame.write.fget
    checkpoint = DataFrame.checkpoint

    def with_plan_capture(action):
        return lambda df: plans.append(get_executed_plan(df)) or action(df)

    monkeypatch.setattr(DataFrame, "write", property(with_plan_capture(write)))
    monkeypatch.setattr(DataFrame, "checkpoint", with_plan_capture(checkpoint))
    return plans


@pytest.fixture
def shuffled_bytes(spark):
    """Return a callable that reports the shuffle bytes written since the test started."""
    sc = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    baseline = get_shuffle_write_bytes()
    return lambda: get_shuffle_write_bytes() - baseline
