from __future__ import annotations

import os
from pathlib import Path

import hypothesis
import pytest

from basketline.session import build_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.comparison")

# Property tests check correctness, not speed. Disable timing checks so slow imports or a busy machine can't fail them.
hypothesis.settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to verify that results don't depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so tests can inject a failure into the first.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables with edge-case rows added."""
    return odd_tables.write_edge_case_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    return odd_tables.write_empty_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("empty")
    )
