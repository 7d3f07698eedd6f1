"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from riskloom.operators.joins import BROADCAST_LIMIT_SETTING
from riskloom.runtime import build_session
from tests import samples
from tests.support import settings

JVM_OPTIONS = "-XX:+UseParallelGC -Xms1g -Xmn400m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session tuned for thousands of tiny jobs."""
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={spark_dir}",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table_sets(tmp_path_factory) -> dict[str, str]:
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "odd": samples.write_tables(
            tmp_path_factory.mktemp("odd"), **samples.edge_case_rows()
        ),
        "extreme": samples.write_tables(
            tmp_path_factory.mktemp("extreme"), **samples.extreme_rows()
        ),
        "uniform": samples.write_tables(
            tmp_path_factory.mktemp("uniform"), **samples.uniform_rows()
        ),
        "empty": samples.write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["medium", "odd"])
def tables(request, table_sets) -> str:
    """Return the path of the realistic or edge-case dataset, or of one a test selects with ``indirect``."""
    return table_sets[request.param]


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths by disabling partition coalescing and size-based broadcast joins."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_LIMIT_SETTING: "0",
    }
    with settings(spark, overrides):
        yield
