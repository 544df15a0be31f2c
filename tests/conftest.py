"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from showshelf.session import build_session
from showshelf.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")

# Thousands of tiny jobs run faster with a small heap and without the optimising JIT compiler.
_SHORT_JOB_JVM_OPTIONS = (
    "-Xmn512m",
    "-XX:+UseParallelGC",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:TieredStopAtLevel=1",
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone far from UTC to catch time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": " ".join(_SHORT_JOB_JVM_OPTIONS),
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of one test."""
    original_settings: dict[str, str | None] = {}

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


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def as_if_skewed(
    as_if_large: None, configure: Callable[[dict[str, str]], None]
) -> None:
    """Extend ``as_if_large`` with low skew join thresholds so tiny skewed partitions are split."""
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
