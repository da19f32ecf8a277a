import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pytest

from courtcast.plans.features import TEAM_SEASON_FEATURES_SQL, TRAINING_MATCHUPS_SQL
from courtcast.scaling import lookup
from courtcast.session import build_session
from tests.compare import run_sql
from tests.rough_data import write_dirty_copy


def pytest_addoption(parser):
    parser.addoption(
        "--data-dir",
        help="hold the queries to their SQL and brute-force versions on this data folder",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Hundreds of tiny jobs run faster with the optimizing (C2) JIT compiler disabled.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    """Return `--data-dir` if set, else a two-league dataset with added nulls, duplicates, hot keys and outliers."""
    custom_dir = request.config.getoption("--data-dir", None)
    if custom_dir:
        return custom_dir
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(os.environ["TEST_DATA_DIR"], "sf0.01"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def frame(data_dir):
    """Return a function that runs DuckDB SQL on `data_dir` and returns a pandas DataFrame for reference queries."""
    return lambda sql: run_sql(sql, data_dir).to_pandas()


@pytest.fixture(scope="session")
def matchup_frame(frame) -> pd.DataFrame:
    return frame(TRAINING_MATCHUPS_SQL)


@pytest.fixture(scope="session")
def team_season_frame(frame) -> pd.DataFrame:
    return frame(TEAM_SEASON_FEATURES_SQL)


@pytest.fixture(scope="session")
def side_by_side(request):
    """Run `task` concurrently on each selected parameter set of a test, since small jobs leave most cores idle."""

    def run_concurrently(test_func: Callable, task: Callable) -> dict[tuple, Future]:
        cases = [
            tuple(item.callspec.params.values())
            for item in request.session.items
            if item.function is test_func
        ]
        with ThreadPoolExecutor(4) as pool:
            return {case: pool.submit(task, *case) for case in cases}

    return run_concurrently


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths on small tables by disabling auto-broadcast joins and salting hot keys."""
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(lookup, "SAMPLE_FRACTION", 0.5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
