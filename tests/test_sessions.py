"""Test that queries work under different Spark session configs and recover from executor loss."""

import pytest

from marketscope.registry import QUERIES, load_sql_specifications
from tests.support import assert_results_equal, run_sql


@pytest.mark.parametrize(
    "name",
    ["normalize_detail_payloads", "developer_type_comparison", "extraction_backlog"],
)
def test_results_are_unchanged_with_ansi_mode_and_aqe_disabled(
    spark, data_dirs, settings, name
):
    settings({"spark.sql.ansi.enabled": False, "spark.sql.adaptive.enabled": False})
    assert_results_equal(
        QUERIES[name](spark, data_dirs["awkward"]),
        run_sql(data_dirs["awkward"], load_sql_specifications()[name]),
    )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "name", ["clone_candidates", "search_keyword_plan", "lorenz_curves"]
)
def test_results_are_recoverable_after_executor_loss(spark, data_dirs, name):
    result = QUERIES[name](spark, data_dirs["awkward"])
    result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    ), "no step may keep its only copy on executors"
    assert_results_equal(
        result, run_sql(data_dirs["awkward"], load_sql_specifications()[name])
    )
