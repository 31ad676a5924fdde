"""Shared SparkSession and extract fixtures."""

import os
from pathlib import Path

import pytest

from tests import extracts
from tillhouse.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        "spark.sql.shuffle.partitions": "4",
        # The tests run thousands of tiny jobs, so compiling the generated code takes longer than running it.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = local_session(8, config, memory="4g")
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample extracts sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_extract(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_extract(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory):
    return extracts.write(
        tmp_path_factory.mktemp("awkward"), extracts.generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return extracts.write(tmp_path_factory.mktemp("empty"), {})
