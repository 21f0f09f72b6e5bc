from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from musterbook.session import create_local_session
from tests import messy
from tests.support import (
    sample_folder,
    override_spark_conf,
    capture_query_plans,
    write_source,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = create_local_session(
        8,
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a large UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins, so that small inputs shuffle like large ones."""
    with override_spark_conf(
        spark,
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture
def executed_plans(spark: SparkSession) -> Callable[[], list[str]]:
    """Return a function that lists the final plan of each query and write that the test has run so far."""
    return capture_query_plans(spark)


@pytest.fixture(scope="session")
def sample_source() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def messy_tables() -> dict[str, list[tuple]]:
    return messy.generate_raw_tables(seed=1)


@pytest.fixture(scope="session")
def messy_source(
    tmp_path_factory: pytest.TempPathFactory, messy_tables: dict[str, list[tuple]]
) -> str:
    return write_source(tmp_path_factory.mktemp("messy"), **messy_tables)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))
