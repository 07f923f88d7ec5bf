from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marketscope.session import get_session
from marketscope.sources.schemas import TABLE_SCHEMAS
from tests import awkward_data
from tests.support import write_input_file, sample_data_dir


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("marketscope-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark: SparkSession):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spread_out(settings) -> None:
    """Disable partition coalescing and automatic broadcast joins so that small inputs behave like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return three complete data directories: the shared sample, an edge-case dataset and an empty dataset."""
    edge_case_dir: Path = tmp_path_factory.mktemp("awkward")
    empty_dir: Path = tmp_path_factory.mktemp("empty")
    for name, rows in awkward_data.tables().items():
        for part in range(3):
            write_input_file(edge_case_dir, name, rows[part::3])
    for name in TABLE_SCHEMAS:
        write_input_file(empty_dir, name, [])
    return {
        "sample": sample_data_dir("sf0.01"),
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }
