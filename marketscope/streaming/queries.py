"""Query wrappers that run a streaming job over all fetches in a data directory and return its final table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketscope.sources.scratch import new_scratch_path
from marketscope.sources.store import Store
from marketscope.streaming import details, discovery, visits


def _run_until_caught_up(
    job: Callable[[SparkSession, str, str], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
) -> Store:
    output_dir = new_scratch_path(spark, job.__name__)
    job(spark, data_dir, output_dir).awaitTermination()
    return Store(spark, output_dir)


def stream_discovery_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signals in the incoming fetches that are not already stored."""
    return discovery.new_signals(
        _run_until_caught_up(discovery.start_signals, spark, data_dir)
    )


def stream_sighting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's sighting count and first and last sighting times in the incoming fetches."""
    return discovery.SIGHTING_COUNTS.read(
        _run_until_caught_up(discovery.start_sighting_counts, spark, data_dir)
    )


def stream_task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl's success and failure counts by source and market."""
    return _run_until_caught_up(discovery.start_task_status, spark, data_dir).read(
        discovery.TASK_STATUS
    )


def stream_app_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key metrics and daily market row count of each app saved from the incoming payloads."""
    return details.app_overview(
        _run_until_caught_up(details.start_details, spark, data_dir)
    )


def stream_visit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each visit in the incoming payloads, including missing baselines and markets."""
    return visits.current_visits(
        _run_until_caught_up(visits.start_visits, spark, data_dir)
    )
