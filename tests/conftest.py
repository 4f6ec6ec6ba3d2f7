"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.building import write_shop
from tests.odd_shop import generate_dirty_tables
from tillroll import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        # Results must not depend on the time zone, so the tests run in one with daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.log.level": "OFF",
    }
    return build_session("local[8]", settings)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def build_shop(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new temporary folder."""
    return lambda **tables: write_shop(tmp_path_factory.mktemp("shop"), **tables)


def get_sample_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_shop(build_shop) -> str:
    return build_shop(**generate_dirty_tables(seed=1))


@pytest.fixture(scope="session")
def hot_shop(build_shop) -> str:
    return build_shop(**generate_dirty_tables(seed=2, hot_share=0.4))


@pytest.fixture(scope="session")
def empty_shop(build_shop) -> str:
    return build_shop()
