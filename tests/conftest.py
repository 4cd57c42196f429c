import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from raincheck.session import configure
from raincheck.sources.warehouse import Warehouse
from tests.awkward_rows import EDGE_CASE_TABLES
from tests.support import write_inputs

# Spark settings tuned for small tables on local disk.
SMALL_DATA_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=SMALL_DATA_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample datasets."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample(test_data) -> str:
    """Return the path to a sample dataset large enough for model training."""
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def mixed_data(spark, test_data, tmp_path_factory) -> str:
    """Write the smallest sample dataset plus the edge-case rows and return its path."""
    sample_tables = {
        name: pq.read_table(test_data / "sf0.001" / f"{name}.parquet").to_pylist()
        for name in EDGE_CASE_TABLES
    }
    return write_inputs(
        tmp_path_factory.mktemp("mixed"),
        **{
            name: sample_tables[name] + EDGE_CASE_TABLES[name]
            for name in EDGE_CASE_TABLES
        },
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))
