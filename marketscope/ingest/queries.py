"""Predefined read-only queries on the crawl state and the collected tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from marketscope.ingest import details, forecast, health, planning
from marketscope.sources.schemas import COLLECTED_TABLES
from marketscope.sources.store import Store


def _load_task_grid(store: Store) -> DataFrame:
    return planning.build_task_grid(
        store.read("crawl_terms"), planning.load_markets(store.read("markets"))
    )


def search_keyword_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's search keywords with their position in the crawl order."""
    store = Store(spark, data_dir)
    return planning.build_keyword_plan(
        store.read("crawl_terms"), planning.load_markets(store.read("markets"))
    )


def open_discovery_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart and search tasks that the crawler still has to fetch or retry."""
    store = Store(spark, data_dir)
    return planning.get_open_tasks(
        _load_task_grid(store), store.read("discovery_tasks")
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return progress against the crawl plan per source and market."""
    store = Store(spark, data_dir)
    return planning.compute_plan_coverage(
        _load_task_grid(store), store.read("discovery_tasks")
    )


def minimal_crawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a small subset of chart and search tasks that still covers every discovered app."""
    return planning.compute_task_set_cover(
        Store(spark, data_dir).read("discovery_signals")
    )


def extraction_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all apps awaiting detail extraction, ranked by fetch priority."""
    return details.prioritize_backlog(Store(spark, data_dir).read("app_queue"))


def backlog_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily estimates of the time to clear the extraction backlog, with failed and throttled request counts."""
    store = Store(spark, data_dir)
    return forecast.forecast_backlog(
        store.read("detail_payloads"),
        store.read("app_queue"),
        store.row_count("markets"),
    )


def baseline_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome that each landed baseline would give its app: failed, skipped for low installs, or saved."""
    payloads = Store(spark, data_dir).read_spread("detail_payloads")
    baselines = details.classify_baselines(payloads, columns=["min_installs"])
    return baselines.select("fetch_id", "app_id", *details.OUTCOME_COLUMNS).distinct()


def collection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each collected table and the number of apps and tasks in each status."""
    return health.compute_status_counts(
        Store(spark, data_dir).read_all(COLLECTED_TABLES)
    )


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discovered and saved app counts per source and market, to show which are worth crawling."""
    tables = Store(spark, data_dir).read_all(
        ["discovery_signals", "app_queue", "apps", "app_country_stats"]
    )
    return health.compute_discovery_funnel(*tables.values())
