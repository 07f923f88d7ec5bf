import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture(autouse=True)
def few_partitions(settings) -> None:
    """Use multiple shuffle partitions, as a large input would, but few enough to keep the tests fast."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 3,
        }
    )


@pytest.fixture
def nothing_is_small(monkeypatch, settings) -> None:
    """Disable broadcast joins to exercise the code paths for large corpora."""
    monkeypatch.setattr("marketscope.llm.tables._BROADCAST_ROWS", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
